"""Near duplicates, quality rules, fingerprints, sharding and mixing against plain Python."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from plover.llm import common, mixing, near_duplicates, quality, sharding, spotsigs
from tests.llm.conftest import make_docs

SPACE = r"[\x20\x09-\x0D]+"


def words(text):
    return [w for w in re.split(SPACE, text or "") if w]


def shingles(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_brute_force(spark, docs, odd_texts):
    component = {i: i for i, _ in odd_texts if i is not None}
    sets = [(i, shingles(t)) for i, t in odd_texts if i is not None]
    for _ in component:
        for (a, x), (b, y) in combinations(sets, 2):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                component[a] = component[b] = min(component[a], component[b])
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"]) for r in rows) == Counter(
        (i, len(shingles(t))) for i, t in odd_texts)
    for r in rows:
        if r["doc_id"] is not None:
            assert (r["component_id"], r["kept"]) == (
                component[r["doc_id"]], component[r["doc_id"]] == r["doc_id"]), r
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == sorted(
        [0, *(i for i in component if component[i] == i)])
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_measures_equal_plain_counts(docs, odd_texts):
    def plain(text):
        found, text = words(text), text or ""
        windows = defaultdict(list)
        for i in range(len(found) - 2):
            windows[tuple(found[i : i + 3])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(quality.measures(F.col("text")).alias("m")).select(*[f"m.{n}" for n in names])
    assert Counter(map(tuple, rows.collect())) == Counter(plain(t) for _, t in odd_texts)


def test_binomial_bound_is_exact(spark):
    cases = [(0, 50), (3, 50), (10, 400)]
    table = spark.createDataFrame(cases, "k long, n long")
    got = table.select(quality.chance_of_at_most(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for (k, n), row in zip(cases, got):
        want = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1))
        assert row["p"] == pytest.approx(want, rel=1e-9)


def test_quality_keeps_good_texts_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.without_rejected(docs, none)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 2, 3, 9, 11, 12}
    assert quality.without_rejected(docs.limit(0), none).count() == 0


def test_fingerprints(spark, docs, odd_texts):
    rows = spotsigs.with_next(docs).select(
        "doc_id", "n_chars", "edited", spotsigs.as_text(F.col("prints")).alias("print")).collect()
    assert Counter((r["doc_id"], r["n_chars"]) for r in rows) == Counter(
        (i, len(t or "")) for i, t in odd_texts)
    prints = {r["doc_id"]: r["print"] for r in rows}
    assert prints[1] == prints[2] == prints[None] != prints[11]
    texts = dict(odd_texts)
    edited = next(r["edited"] for r in rows if r["doc_id"] == 11)
    own, following = texts[11], texts[10]
    assert edited == own[: len(own) - len(own) // 3] + following[: len(own) // 3]
    assert spotsigs.with_next(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    docs = make_docs(spark, [(i, "x" * (i % 50)) for i in range(20_000)] + [(None, None), (7, "x")])
    measured = common.saved(sharding.measure(docs), "measured")
    slots = common.saved(sharding.place_slots(sharding.slot_sizes(measured), 4), "map")
    rows = sharding.assign(measured, slots).groupBy("shard").agg(
        F.sum("size").alias("bytes"), F.count("slot").alias("n"), F.max("slot").alias("last"),
        F.count_distinct("slot").alias("different")).collect()
    assert sum(r["n"] for r in rows) == 20_002
    assert all(r["last"] + 1 == r["n"] == r["different"] for r in rows)
    assert max(r["bytes"] for r in rows) < 1.02 * min(r["bytes"] for r in rows)
    # A fifth shard takes its fifth of the bytes; hardly anything else moves.
    sizes = sharding.slot_sizes(measured)
    grown = sharding.place_slots(sizes, 5, slots).alias("new")
    moved = grown.join(slots.alias("old"), "virtual_slot").where("new.shard <> old.shard")
    share = moved.join(sizes, "virtual_slot").agg(F.sum("bytes")).first()[0] / sum(r["bytes"] for r in rows)
    assert 0.19 < share < 0.22


def test_mix_meets_its_targets(spark):
    texts = [(i, "word " * (1 + i % 40)) for i in range(4_000)] + [(3, None), (3, "")]
    docs = make_docs(spark, texts).withColumn(
        "source", F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)),
                               (F.coalesce("doc_id", F.lit(0)) % 3 + 1).cast("int")))
    known, _ = mixing.plan(docs, F.array("source"))
    taken = {r["source"]: r["n"] for r in mixing.mixed(docs).groupBy("source").agg(
        F.sum(F.size(common.words_of(F.col("text")))).alias("n")).collect()}
    for r in known.collect():
        assert taken[r["source"]] == pytest.approx(r["target"], rel=0.01)
    most = mixing.mixed(docs).groupBy("doc_id", "text").count().agg(F.max("count")).first()[0]
    assert most == 2 and mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_targets_of_many_sources_equal_a_plain_loop(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 10)
    rng = random.Random(5)
    sizes = {f"host{i}": int(2 ** rng.uniform(0, 9)) for i in range(300)} | {None: 40, "": 0}
    docs = make_docs(spark, [(i, "word " * n) for i, n in enumerate(sizes.values())]).drop("source").join(
        spark.createDataFrame(list(enumerate(sizes)), "doc_id long, source string"), "doc_id")
    known, plans = mixing.plan(docs, F.array("source"))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    want, left = {}, 1.5 * sum(sizes.values())
    while True:
        unit = left / sum(w for s, w in weights.items() if s not in want)
        full = [s for s, w in weights.items() if s not in want and w * unit > 2 * sizes[s]]
        if not full:
            break
        want |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
    want = {s: want.get(s, w * unit) for s, w in weights.items()}
    assert {r["source"]: r["target"] for r in known.collect()} == pytest.approx(want)
    assert plans.count() == len(sizes)


def test_shared_documents_fill_both_sources(spark):
    # Made-up sources: x can fill its quota only with all it shares with y; z stands alone.
    kinds = {"x": (["x"], 100), "xy": (["y", "x"], 200), "y": (["y"], 500), "z": (["z"], 1_000)}
    docs = spark.createDataFrame(
        [(i, "word " * 5, kinds[k][0]) for i, k in enumerate(k for k, (_, n) in kinds.items() for _ in range(n))],
        "doc_id long, text string, sources array<string>")
    known, plans = mixing.plan(docs, F.col("sources"))
    assert {r["source"]: r["target"] for r in known.collect()} == {"x": 3_000, "y": 4_000, "z": 8_000}
    counted = mixing._copies(docs, F.col("sources"), plans, "mix")
    taken = {"".join(r["key"]): r["n"] for r in counted.groupBy(F.array_sort("sources").alias("key")).agg(
        F.sum(F.col("mix.size") * F.col("mix.copies")).alias("n")).collect()}
    assert taken == {"x": 1_000, "xy": 2_000, "y": 4_000, "z": 8_000}


def _labelled(spark, rows):
    """Made-up texts of 100 words with so many symbols and exclamation marks per word."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = ", ".join(f"{n}: bigint" for n in names)
    return spark.createDataFrame(
        [(i, lang, good, (100, 500, symbols, 0, 0, shouts / 100, 0.0)) for i, (lang, good, symbols, shouts) in enumerate(rows)],
        f"doc_id long, stratum string, good boolean, m struct<{fields}, shouts_per_word: double, capital_share: double>")


def test_cutoffs_hold_their_limit_for_all_rules_together(spark):
    junk = [("en", False, 90, 0), ("en", False, 0, 90)] * 300
    # Each rule alone would reject 1.5% of the good texts at its strict cutoffs, both 3%.
    good = [("en", True, 60 if i % 200 < 3 else 0, 60 if 3 <= i % 200 < 6 else 0) for i in range(4_000)]
    few = [("de", i % 2 == 0, 0 if i % 2 == 0 else 90, 0) for i in range(100)]
    found = {r["stratum"]: r["cutoffs"] for r in quality.proven_cutoffs(_labelled(spark, junk + good + few)).collect()}
    assert set(found) == {"en"}  # 25 good texts prove nothing
    assert found["en"] and all(0.5 < cutoff < 0.9 for cutoff in found["en"].values())
    rejected = [g for g in good if g[2] / 100 > found["en"].get("symbols_per_word", 9)
                or g[3] / 100 > found["en"].get("shouts_per_word", 9)]
    assert len(rejected) < 0.02 * len(good)
    assert quality.proven_cutoffs(_labelled(spark, good)).count() == 0


def _plain_signatures(text):
    found = re.sub(r"[\W_]+", " ", (text or "").lower()).split()
    signs, spot = set(), True
    for i, word in enumerate(found):
        if word in spotsigs.SPOTS:
            spot = True
            continue
        if spot:
            chain = [w for w in found[i:] if w not in spotsigs.SPOTS][:spotsigs.CHAIN_WORDS]
            signs.add(zlib.crc32(" ".join(chain).encode()))
        spot = False
    return signs


def test_fingerprints_of_common_words_and_their_matches(spark):
    rng = random.Random(6)
    vocabulary = spotsigs.SPOTS[:9] * 3 + "river town light hills people market rain road".split()
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 60, 200]))) for _ in range(40)]
    texts = base + [t + " over the market" for t in base] + [t[: len(t) * 9 // 10] for t in base]
    texts += ["the " * 100_000 + "river runs", "a the " * 50_000, None]
    prints = make_docs(spark, list(enumerate(texts))).select(
        "doc_id", spotsigs.signatures(F.col("text")).alias("prints")).cache()
    sets = {r["doc_id"]: set(r["prints"]) for r in prints.collect()}
    assert sets == {i: _plain_signatures(t) for i, t in enumerate(texts)}
    want = {(a, b) for a in sets if a % 3 == 0 for b in sets
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])}
    found = spotsigs.matches(prints.where("doc_id % 3 = 0"), prints).collect()
    assert sorted((r["query"], r["doc_id"]) for r in found) == sorted(want) and len(want) > 60
    for r in found:
        a, b = sets[r["query"]], sets[r["doc_id"]]
        assert r["likeness"] == len(a & b) / len(a | b)
