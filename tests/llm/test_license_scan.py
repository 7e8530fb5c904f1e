"""License notices against a plain search. All texts are made up."""

import random
import re

from plover.llm import license_scan
from tests.llm.conftest import make_docs

BREAK = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BASE = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in BREAK.split(lowered) if w]


def places(words, phrase):
    phrase = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def expected(text):
    words = plain_words(text)
    base = {label: places(words, phrase) for label, phrase in BASE.items()}
    starts = [i for found in base.values() for i in found]
    labels = {label for label, phrase, _ in license_scan.NOTICES if places(words, phrase)}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(k for k, found in base.items() if found)), ",".join(sorted(labels)))


def made_up_texts():
    rng = random.Random(11)
    parts = [phrase for _, phrase, _ in license_scan.NOTICES] + (
        "cc by public license general all rights reserved CC-BY the éa \u212a 日本 4.0 x".split())
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(150)]
    return texts + [
        None, "", " -- ", "Licensed under CC BY-NC 4.0.", "license", "rights reserved", "ALL\nRights, reserved!",
        "This work is licensed under the GNU General Public License, version 3.", "cc" * 3, "İ cc by",
        "by " * 20_000 + "cc by", "all rights reserved " * 20_000, "general public licenſe"]


def test_places_and_labels_equal_a_plain_search(spark, tmp_path):
    texts = made_up_texts()
    make_docs(spark, list(enumerate(texts)) + [(0, texts[0])]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert tuple(r)[1:7] == expected(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")


def test_score_is_the_share_of_the_notice(spark):
    docs = make_docs(spark, [(0, "Released under the MIT License."), (1, "the old MIT License"), (2, "MIT")])
    found = {r["doc_id"]: r["found"]["places"] for r in license_scan.with_notices(docs).collect()}
    assert [[p["share"] for p in found[i]] for i in range(3)] == [[1.0], [0.4], []]


def test_no_documents(spark, tmp_path):
    make_docs(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert license_scan.document_licenses(spark, str(tmp_path)).collect() == []
