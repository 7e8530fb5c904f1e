"""Made-up documents for the tests, odd rows among them."""

import os
import random

import pytest

#: Extra columns whose names the operators also use inside.
SCHEMA = ("doc_id long, text string, lang string, source string, pattern int, component int, "
          "size int, quality string, rank int, stratum int, stays int, mix int, copy int")


def make_docs(spark, texts):
    return spark.createDataFrame(
        [(i, text, "en", None if i == 3 else "web", 7, 7, 7, "q", 1, 2, 3, 4, 5) for i, text in texts],
        SCHEMA)


def sentence(rng, n):
    words = "the river and a town of light over some quiet hills where people walk to market".split()
    return " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Pairs of id and text: nulls, blanks, copies, near copies, a repeated row, a long text."""
    rng = random.Random(5)
    long = sentence(rng, 400)
    near = " ".join(long.split()[:390])
    return [(1, long), (2, long), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "one two"),
            (8, "One  TWO"), (9, sentence(rng, 60)), (9, "second text of this id"), (None, long),
            (10, "héllo wörld 日本語 \U0001f600  x\r\n\n y"), (11, sentence(rng, 60_000)),
            (12, near), (12, near)]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    return make_docs(spark, odd_texts)


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
