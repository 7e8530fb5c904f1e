import os
import random
import re

import pytest
from pyspark.sql import functions as F

from plover.operators import baskets as bk
from plover.operators.components import connected_components
from plover.plans import basket_tables as bt
from plover.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (bt.basket_item_lists, bt.BASKET_ITEM_LISTS_SQL),
    (bt.frequent_itemsets, bt.FREQUENT_ITEMSETS_SQL),
    (bt.association_rules, bt.ASSOCIATION_RULES_SQL),
    (bt.rule_lift_report, bt.RULE_LIFT_REPORT_SQL),
    (bt.item_basket_counts, bt.ITEM_BASKET_COUNTS_SQL),
    (bt.basket_size_distribution, bt.BASKET_SIZE_DISTRIBUTION_SQL),
    (bt.dedupe_basket_lines, bt.DEDUPE_BASKET_LINES_SQL),
    (bt.daily_item_units, bt.DAILY_ITEM_UNITS_SQL),
    (bt.clean_basket_lines, bt.CLEAN_BASKET_LINES_SQL),
    (bt.basket_timelines, bt.BASKET_TIMELINES_SQL),
    (bt.item_families, bt.ITEM_FAMILIES_SQL),
    (bt.backtest_association_rules, bt.BACKTEST_ASSOCIATION_RULES_SQL),
    (bt.top_frequent_itemsets, bt.TOP_FREQUENT_ITEMSETS_SQL),
    (bt.top_association_rules, bt.TOP_ASSOCIATION_RULES_SQL),
    (bt.mine_basket_files, bt.MINE_BASKET_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, scale, job, sql):
    source = os.path.join(data_root, scale)
    assert_same(job(spark, source), source, sql)


def _five_baskets(spark):
    rows = [("b1", "a"), ("b1", "b"), ("b1", "c"), ("b2", "a"), ("b2", "b"), ("b3", "a"), ("b3", "c"),
            ("b4", "a"), ("b5", "b"), ("b5", "d"), ("b5", "d")]
    lines = spark.createDataFrame(rows, "basket_id string, item_id string")
    return bk.basket_item_lists(lines)


def test_itemsets_and_rules_on_bounds(spark):
    baskets = _five_baskets(spark)
    sets = {tuple(r["items"]): r["freq"] for r in bk.frequent_itemsets(baskets, 0.4).collect()}
    assert sets == {("a",): 4, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): round(r["confidence"], 6)
             for r in bk.association_rules(baskets, 0.4, 0.5).collect()}
    assert rules == {(("c",), ("a",)): 1.0, (("b",), ("a",)): 0.666667, (("a",), ("b",)): 0.5,
                     (("a",), ("c",)): 0.5}


def test_recommendations_exclude_owned_items(spark):
    baskets = _five_baskets(spark)
    rules = bk.association_rules(baskets, 0.4, 0.5)
    recs = bk.recommend(baskets, rules).collect()
    owned = {r["basket_id"]: set(r["items"]) for r in baskets.collect()}
    got = {(r["basket_id"], r["rank"]): r["item_id"] for r in recs}
    # b4 holds only a: a => b and a => c both at 0.5; lift breaks the tie, then the item.
    assert got[("b4", 1)] in {"b", "c"} and got[("b4", 2)] in {"b", "c"}
    assert got[("b2", 1)] == "c"
    assert got[("b5", 1)] == "a"
    for r in recs:
        assert r["item_id"] not in owned[r["basket_id"]]



def test_rules_that_baskets_meet_are_not_shuffled(spark):
    baskets = spark.createDataFrame([("1", ["a", "b"]), ("2", ["a"])], "basket_id string, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"], 0.7, 1.0)],
                                  "antecedent array<string>, consequent array<string>, confidence double, lift double")
    plan = bk.recommend(baskets, rules)._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\(basket_id.*", plan)
    assert moved and all("REPARTITION_BY_COL" in exchange for exchange in moved)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recommendations_match_brute_force(spark, data_root, scale):
    """Every basket checked against every rule in plain Python."""
    source = os.path.join(data_root, scale)
    lines = read_table(spark, source, "basket_lines")
    baskets = bk.basket_item_lists(lines)
    rules = bk.association_rules(baskets)
    owned = {r["basket_id"]: set(r["items"]) for r in baskets.collect()}
    rule_rows = [(set(r["antecedent"]), r["consequent"][0], r["confidence"], r["lift"]) for r in rules.collect()]
    expected = {}
    for basket, items in owned.items():
        best = {}
        for ante, cand, conf, lift in rule_rows:
            if ante <= items and cand not in items:
                best[cand] = max(best.get(cand, (conf, lift)), (conf, lift))
        ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], -kv[1][1], kv[0]))[:3]
        for rank, (cand, (conf, _)) in enumerate(ranked, start=1):
            expected[(basket, rank)] = (cand, round(conf, 9))
    got = {(r["basket_id"], r["rank"]): (r["item_id"], round(r["confidence"], 9))
           for r in bt.basket_recommendations(spark, source).collect()}
    assert got == expected

def test_top_items_within_error(spark, sf_mid):
    got = {r["item_id"]: r["lines_estimate"] for r in bt.approx_top_items(spark, sf_mid).collect()}
    _, exact = duck(sf_mid, "SELECT item_id, count(*) FROM basket_lines WHERE item_id IS NOT NULL GROUP BY 1")
    total = sum(c for _, c in exact)
    for item, c in exact:
        if c >= 0.015 * total:
            assert item in got
        if c < 0.005 * total:
            assert item not in got
        if item in got:
            assert abs(got[item] - c) <= 0.005 * total


def test_pairs_agree_with_itemsets(spark, sf_mid):
    pairs = bt.item_pair_cooccurrence(spark, sf_mid).collect()
    sets = {tuple(r["items"]): r["freq"] for r in bt.frequent_itemsets(spark, sf_mid).collect()}
    assert {(r["item_a"], r["item_b"]): r["baskets"] for r in pairs} == {k: v for k, v in sets.items() if len(k) == 2}
    for r in pairs:
        assert 0 < r["confidence_ab"] <= 1 and 0 < r["confidence_ba"] <= 1


def test_daily_itemsets_match_per_day_mining(spark, sf_mid):
    from plover.sources.tables import read_table
    from pyspark.sql import functions as F
    from plover.functions.normalize import utc_date

    lines = read_table(spark, sf_mid, "basket_lines")
    got = {(r["day"], tuple(r["items"])): r["freq"] for r in bk.daily_frequent_itemsets(lines).collect()}
    first = lines.groupBy("basket_id").agg(utc_date(F.min("added_at")).alias("day"))
    day = sorted({d for d, _ in got})[0]
    members = first.filter(F.col("day") == day).select("basket_id")
    one_day = bk.basket_item_lists(lines.join(members, "basket_id"))
    want = {(day, tuple(r["items"])): r["freq"] for r in bk.frequent_itemsets(one_day).collect()}
    assert {k: v for k, v in got.items() if k[0] == day} == want


def test_report_lines(spark, sf_mid):
    lines = [r["line"] for r in bt.basket_mining_report(spark, sf_mid).orderBy("line_no").collect()]
    _, items = duck(sf_mid, bt.TOP_FREQUENT_ITEMSETS_SQL)
    _, rules = duck(sf_mid, bt.TOP_ASSOCIATION_RULES_SQL)
    assert lines == [
        "Top 10 frequent items:", *(f"[{','.join(i)}], {freq}" for _, i, freq in sorted(items)), "",
        "Association Rules:", *(f"[{','.join(a)}] => [{','.join(c)}], {conf}" for _, a, c, conf in sorted(rules))]


def test_top_lists_break_ties_by_items(spark):
    sets = spark.createDataFrame([(["b"], 3), (["a", "c"], 3), (["a"], 3), (["z"], 9), (["a", "b"], 3)],
                                 "items array<string>, freq long")
    assert [(r["rank"], "".join(r["items"])) for r in bk.top_itemsets(sets, 4).orderBy("rank").collect()] == [
        (1, "z"), (2, "a"), (3, "ab"), (4, "ac")]
    rules = spark.createDataFrame([(["b"], ["a"], 0.5), (["a"], ["c"], 0.5), (["a"], ["b"], 0.5), (["z"], ["a"], 1.0)],
                                  "antecedent array<string>, consequent array<string>, confidence double")
    assert [r["antecedent"] + r["consequent"] for r in bk.top_rules(rules, 3).orderBy("rank").collect()] == [
        ["z", "a"], ["a", "b"], ["a", "c"]]


def test_rule_measures_match_brute_force(spark):
    baskets = _five_baskets(spark)
    sets = [set(r["items"]) for r in baskets.collect()]
    n = len(sets)

    def share(items):
        return sum(1 for s in sets if items <= s) / n

    got = bk.rule_measures(bk.association_rules(baskets, 0.4, 0.5)).collect()
    assert len(got) == 4
    for r in got:
        x, y = set(r["antecedent"]), set(r["consequent"])
        both, sx, sy = share(x | y), share(x), share(y)
        assert r["consequent_support"] == pytest.approx(sy)
        assert r["leverage"] == pytest.approx(both - sx * sy)
        conf = both / sx
        if conf == 1:
            assert r["conviction"] is None
        else:
            assert r["conviction"] == pytest.approx((1 - sy) / (1 - conf))


def test_components_equal_union_find(spark):
    rng = random.Random(8)
    pairs = [(f"n{rng.randrange(80)}", f"n{rng.randrange(80)}") for _ in range(55)]
    pairs += [(f"p{i:02}", f"p{i + 1:02}") for i in range(40)] + [("hub", f"h{i}") for i in range(50)]
    pairs += [("x", "x"), (None, "x"), ("y", None), pairs[0]]
    parent = {}

    def root(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in pairs:
        if a and b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    found = connected_components(spark.createDataFrame(pairs, "a string, b string")).collect()
    assert {r["node"]: r["component"] for r in found} == {n: root(n) for n in list(parent)}
    assert len(found) == len(parent)
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_itemset_counts_equal_brute_force(spark):
    rng = random.Random(4)
    baskets = [(f"b{i}", sorted({rng.choice("abcdefg") for _ in range(rng.randrange(1, 6))})) for i in range(120)]
    baskets = [(name, items, items[:rng.randrange(len(items) + 1)]) for name, items in baskets]
    wanted = [list(s) for s in {tuple(sorted(rng.sample("abcdefgz", rng.randrange(1, 4)))) for _ in range(60)}]
    df = spark.createDataFrame(baskets, "basket_id string, items array<string>, had array<string>")
    asked = spark.createDataFrame([(w,) for w in wanted], "items array<string>")

    def want(new_only):
        counts = {tuple(w): sum(set(w) <= set(items) and not (new_only and set(w) <= set(had))
                                for _, items, had in baskets) for w in wanted}
        return {w: n for w, n in counts.items() if n}

    for before, new_only in ((None, False), ("had", True)):
        got = {tuple(r["items"]): r["freq"] for r in bk.itemset_counts(df, asked, before).collect()}
        assert got == want(new_only)


def test_daily_units_deal_lines_out_before_repeats_are_sought(spark):
    # Made up: one line repeated, one line without an item.
    lines = spark.createDataFrame(
        [("b1", "i1", 2, "2026-02-01 10:00:00")] * 2 + [("b1", "i1", 1, "2026-02-01 11:00:00"),
                                                       ("b2", None, 1, "2026-02-01 11:00:00")],
        "basket_id string, item_id string, quantity int, added_at string",
    ).withColumn("added_at", F.to_timestamp("added_at"))
    units = bk.daily_item_units(lines)
    assert [tuple(r)[1:] for r in units.collect()] == [("i1", 2, 1, 3)]
    plan = units._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("REPARTITION_BY_COL"):].split("\n\n")[0]
