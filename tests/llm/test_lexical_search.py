"""Search results against scores computed document by document. All texts are made up."""

import math
import random
import re
from collections import Counter

from plover.llm import lexical_search
from tests.llm.conftest import make_docs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(docs, items, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None and terms(text)]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counted:
            norm = 10 + 90 * c.total() * n_docs // n_words
            scored.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in set(terms(text)) if c[t]), doc_id))
        best = [(doc_id, -score) for score, doc_id in sorted(scored) if score][:k]
        found += [(item_id, rank, doc_id, score) for rank, (doc_id, score) in enumerate(best, 1)]
    return sorted(found)


def test_ranks_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "日本", "Straße", "A", "b2"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: rng.choice([" ", ", ", "-"]).join(rng.choices(words, weights, k=n))
    docs = [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(15)] + [
        (500, None), (501, ""), (502, "?!"), (None, "w5 w6"), (503, "w9 " * 30_000), (504, docs[3][1])]
    items = [(i, text(25)) for i in range(30)] + [
        (30, None), (31, ""), (32, "nowhere"), (33, docs[7][1]), (34, "w299 W299"), (35, "w0")]
    make_docs(spark, docs).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items + items[:2], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    found = lexical_search.document_search(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == expected(docs, items)
    index = lexical_search.build_index(make_docs(spark, docs), segment_words=5_000, block=3)
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k=4).collect()
    assert sorted(map(tuple, found)) == expected(docs, items, k=4)


def test_many_queries_go_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 4)
    docs = [(i, f"t{i} common") for i in range(20)]
    items = [(i, f"t{i}") for i in range(20)]
    found = lexical_search.search(lexical_search.build_index(make_docs(spark, docs)),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(docs, items)


def test_nothing_to_search(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for docs, asked in ((make_docs(spark, []), items), (make_docs(spark, [(1, "a")]), items.limit(0))):
        assert lexical_search.search(lexical_search.build_index(docs), asked).collect() == []


def test_packing():
    import numpy as np

    for values in ([0], [255, 3], [256], [70_000, 1], [2**40]):
        assert lexical_search.unpack(lexical_search.pack(np.array(values))).tolist() == values
