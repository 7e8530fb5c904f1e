"""Basket building, frequent itemsets, association rules and basket profiles.

Itemsets come from Spark ML's FP-growth, which never lists the item pairs of a
basket: it grows conditional FP-trees per frequent item, so a basket of many
items costs a path in a tree, not all its subsets.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.ids import consecutive_ids
from plover.functions.normalize import trim_ws, utc_date
from plover.operators.components import connected_components
from plover.sources.tables import BASKET_COLUMNS

DEFAULT_SUPPORT = 0.001
DEFAULT_CONFIDENCE = 0.5


def basket_item_lists(lines: DataFrame, basket: str = "basket_id", item: str = "item_id") -> DataFrame:
    """One row per basket with a non-null item: its sorted distinct items and all its lines.

    ``collect_set`` is combined map-side, so a basket of many lines ships at
    most its distinct items from each task.
    """
    return (
        lines.groupBy(basket)
        .agg(
            F.array_sort(F.collect_set(item)).alias("items"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .filter(F.size("items") > 0)
    )


def min_count(n_baskets: int, min_support: float) -> int:
    return int(math.ceil(min_support * n_baskets))


def support_for_count(count: int, n_baskets: int) -> float:
    """A support whose ``ceil(support * n)`` is exactly ``count``."""
    return (count - 0.5) / n_baskets


def fit_fpgrowth(baskets: DataFrame, min_support: float = DEFAULT_SUPPORT,
                 min_confidence: float = DEFAULT_CONFIDENCE, partitions: int | None = None,
                 items: str = "items"):
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    return fp.fit(baskets.select(items))


def frequent_itemsets(baskets: DataFrame, min_support: float = DEFAULT_SUPPORT,
                      partitions: int | None = None) -> DataFrame:
    """Every itemset in at least ``ceil(min_support * N)`` baskets, items sorted."""
    model = fit_fpgrowth(baskets, min_support, partitions=partitions)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))


def association_rules(baskets: DataFrame, min_support: float = DEFAULT_SUPPORT,
                      min_confidence: float = DEFAULT_CONFIDENCE,
                      partitions: int | None = None) -> DataFrame:
    """Rules X => [y] with ``freq(X + y) / freq(X) >= min_confidence``, lift and support."""
    model = fit_fpgrowth(baskets, min_support, min_confidence, partitions)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
        F.col("support").cast("double"),
    )


def rule_measures(rules: DataFrame) -> DataFrame:
    """Add the consequent's basket share, leverage and conviction to each rule.

    All three follow from the rule's support, confidence and lift, so they are
    column expressions on the rules with no further join or shuffle:
    consequent share = confidence / lift, leverage = support - antecedent share
    * consequent share = support * (1 - 1 / lift), conviction = (1 - consequent
    share) / (1 - confidence), null for a rule that always holds.
    """
    share = F.col("confidence") / F.col("lift")
    return rules.select(
        "antecedent", "consequent", "confidence", "lift", "support",
        share.alias("consequent_support"),
        (F.col("support") - F.col("support") / F.col("lift")).alias("leverage"),
        F.when(F.col("confidence") < 1, (F.lit(1.0) - share) / (F.lit(1.0) - F.col("confidence")))
        .alias("conviction"),
    )


def itemset_counts(baskets: DataFrame, itemsets: DataFrame, before: str | None = None) -> DataFrame:
    """(items, freq): in how many baskets each of the given ``itemsets`` stands.

    Each itemset waits at the rarest of its items, so a basket meets it at most once and
    few wait at a common item. A basket's item list is joined once to all that it meets.
    With ``before``, a column with the items a basket had earlier, only baskets count that
    hold the itemset now and did not then. Itemsets in no basket are left out.
    """
    held = baskets.select("basket_id", F.explode("items").alias("item"))
    rarity = held.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    waiting = (
        itemsets.select(F.col("items").alias("wanted"), F.explode("items").alias("item"))
        .join(rarity, "item")
        .groupBy("wanted")
        .agg(F.min_by("item", F.struct("n", "item")).alias("item"))
    )
    met = held.join(waiting, "item").groupBy("basket_id").agg(F.collect_list("wanted").alias("met"))

    def holds(name: str):
        return lambda wanted: F.size(F.array_except(wanted, F.col(name))) == 0

    found = F.filter("met", holds("items"))
    if before:
        found = F.filter(found, lambda wanted: ~holds(before)(wanted))
    return met.join(baskets, "basket_id").select(F.explode(found).alias("items")).groupBy("items").agg(
        F.count(F.lit(1)).alias("freq"))


def item_families(rules: DataFrame) -> DataFrame:
    """(item_id, family, items): items that single-item rules connect, directly or not.

    A family is named after its least item; the direction of a rule does not matter.
    """
    links = rules.filter(F.size("antecedent") == 1).select(
        F.col("antecedent")[0].alias("a"), F.col("consequent")[0].alias("b"))
    members = connected_components(links)
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("items"))
    return members.join(sizes, "component").select(
        F.col("node").alias("item_id"), F.col("component").alias("family"), "items")


def earlier_and_later(baskets: DataFrame, lines: DataFrame, parts: int = 10) -> tuple[DataFrame, DataFrame]:
    """The first ``parts - 1`` of ``parts`` shares of the baskets by their first line, and the rest.

    A basket's first line is the earliest of all its lines, those without an item included;
    equal times go by basket id. The cut lies at an exact rank, and no task ranks all baskets.
    """
    started = lines.groupBy("basket_id").agg(F.min("added_at").alias("_first"))
    ranked = consecutive_ids(baskets.join(started, "basket_id"), [F.col("_first"), F.col("basket_id")], "_rank")
    cut = (parts - 1) * ranked.count() // parts
    return (ranked.filter(F.col("_rank") < cut).drop("_first", "_rank"),
            ranked.filter(F.col("_rank") >= cut).drop("_first", "_rank"))


def backtest_rules(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """How often ``rules`` hold in baskets that they were not mined from."""
    whole = F.array_sort(F.concat("antecedent", "consequent"))
    asked = rules.select("antecedent", "consequent", F.col("confidence").alias("train_confidence"), whole.alias("_all"))
    itemsets = asked.select(F.col("antecedent").alias("items")).union(asked.select("_all")).distinct()
    counts = itemset_counts(baskets, itemsets)
    met = counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("test_baskets"))
    hits = counts.select(F.col("items").alias("_all"), F.col("freq").alias("test_hits"))
    joined = asked.join(met, "antecedent", "left").join(hits, "_all", "left").fillna(0, ["test_baskets", "test_hits"])
    return joined.select(
        "antecedent", "consequent", "train_confidence", "test_baskets", "test_hits",
        F.when(F.col("test_baskets") > 0, F.col("test_hits") / F.col("test_baskets")).alias("test_confidence"))


def top_itemsets(itemsets: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent itemsets; ties by the item lists, shorter prefix first."""
    order = [F.desc("freq"), F.asc("items")]
    head = itemsets.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "items", "freq")


def top_rules(rules: DataFrame, k: int = 10) -> DataFrame:
    """The k most confident rules; ties by antecedent, then consequent."""
    order = [F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    head = rules.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "antecedent", "consequent", "confidence"
    )


def pair_cooccurrence(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Support, both confidences and lift of each frequent item pair.

    Pairs and single items both come from the itemsets; the singles of a
    frequent pair are frequent too, so an inner join finds them.
    """
    singles = itemsets.filter(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), F.col("freq").alias("item_baskets")
    )
    pairs = itemsets.filter(F.size("items") == 2).select(
        F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), F.col("freq").alias("baskets")
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("item_baskets").alias("_na"))
    b = singles.select(F.col("item").alias("item_b"), F.col("item_baskets").alias("_nb"))
    n = F.lit(float(n_baskets))
    joined = pairs.join(a, "item_a").join(b, "item_b")
    return joined.select(
        "item_a", "item_b", "baskets",
        (F.col("baskets") / n).alias("support"),
        (F.col("baskets") / F.col("_na")).alias("confidence_ab"),
        (F.col("baskets") / F.col("_nb")).alias("confidence_ba"),
        (F.col("baskets") * n / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )


def recommend(baskets: DataFrame, rules: DataFrame, k: int = 3, rules_small: bool = True) -> DataFrame:
    """Up to k items per basket from the rules whose antecedent the basket holds.

    Each rule waits at the rarest item of its antecedent, so a basket meets it
    at most once and a very common item has few rules waiting. The basket's own
    item list, joined once to all rules that it meets, then says which of them apply
    and recommend a new item. The rules, one row each, are joined by broadcast when the
    caller has checked that they are few. Baskets are dealt out by id first, so that the
    many rules that they then meet stay where they are.
    """
    baskets_with = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("_baskets"))
    waiting = (
        rules.select("antecedent", F.col("consequent")[0].alias("candidate"), "confidence", "lift",
                     F.explode("antecedent").alias("item"))
        .join(baskets_with, "item")
        .groupBy("antecedent", "candidate", "confidence", "lift")
        .agg(F.min_by("item", F.struct("_baskets", "item")).alias("item"))
    )
    if rules_small:
        waiting = F.broadcast(waiting)
    dealt = baskets.select("basket_id", "items").repartition("basket_id")
    held = dealt.select("basket_id", F.explode("items").alias("item"))
    met = held.join(waiting, "item").groupBy("basket_id").agg(
        F.collect_list(F.struct("antecedent", "candidate", "confidence", "lift")).alias("_met"))
    applying = F.filter("_met", lambda rule: (
        (F.size(F.array_except(rule["antecedent"], F.col("items"))) == 0)
        & ~F.array_contains("items", rule["candidate"])))
    best = met.join(dealt, "basket_id").select("basket_id", F.inline(applying)).groupBy(
        "basket_id", "candidate").agg(F.max(F.struct("confidence", "lift")).alias("_best"))
    order = [F.desc("_best.confidence"), F.desc("_best.lift"), F.asc("candidate")]
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("basket_id").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "basket_id", F.col("rank").cast("int"), F.col("candidate").alias("item_id"),
        F.col("_best.confidence").alias("confidence"),
    )


def basket_timelines(lines: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Lines, first and last stamp, span and largest pause per basket.

    Gaps are found inside (basket, time bucket) groups, then between the
    buckets of a basket, so a basket with a huge share of the lines is spread
    over many tasks instead of one sorted window.
    """
    micros = F.unix_micros("added_at")
    stamps = lines.select("basket_id", micros.alias("_t")).distinct()
    stamps = stamps.withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    inner = Window.partitionBy("basket_id", "_b").orderBy("_t")
    local = stamps.withColumn("_gap", F.col("_t") - F.lag("_t").over(inner))
    buckets = local.groupBy("basket_id", "_b").agg(
        F.min("_t").alias("_lo"), F.max("_t").alias("_hi"), F.max("_gap").alias("_gap")
    )
    across = Window.partitionBy("basket_id").orderBy("_b")
    buckets = buckets.withColumn("_cross", F.col("_lo") - F.lag("_hi").over(across))
    gaps = buckets.groupBy("basket_id").agg(
        F.greatest(F.coalesce(F.max("_gap"), F.lit(0)), F.coalesce(F.max("_cross"), F.lit(0))).alias("_max_gap")
    )
    summary = lines.groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("added_at").alias("first_added"),
        F.max("added_at").alias("last_added"),
    )
    seconds = F.lit(1_000_000)
    out = summary.join(gaps, "basket_id", "left")
    return out.select(
        "basket_id", "lines", "first_added", "last_added",
        F.floor((F.unix_micros("last_added") - F.unix_micros("first_added")) / seconds).cast("long")
        .alias("span_seconds"),
        F.floor(F.coalesce(F.col("_max_gap"), F.lit(0)) / seconds).cast("long").alias("max_gap_seconds"),
    )


def heavy_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items on at least ``share`` of the lines with an item, with their number of lines.

    Every task counts its own lines first, so at most one row per task and item
    is shuffled and the counts can be exact.
    """
    total = lines.agg(F.count("item_id")).first()[0]
    counts = lines.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count(F.lit(1)).cast("double").alias("lines_estimate"))
    return counts.filter(F.col("lines_estimate") >= share * total)


def item_units(lines: DataFrame) -> DataFrame:
    """Baskets, lines and units per stored item, repeats included."""
    return lines.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.count_distinct("basket_id").alias("baskets"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
    )


def daily_item_units(lines: DataFrame) -> DataFrame:
    """Lines, baskets and units per UTC day and item, exact repeats once.

    Hardly any line repeats, so lines are dealt out before repeats are sought: a task then
    remembers the lines of its share, not those of a whole file.
    """
    dealt = lines.filter(F.col("item_id").isNotNull()).repartition(*BASKET_COLUMNS)
    rows = dealt.dropDuplicates(BASKET_COLUMNS)
    return rows.groupBy(utc_date("added_at").alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("basket_id").alias("baskets"),
        F.sum("quantity").cast("long").alias("units"),
    )


def size_distribution(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy(F.size("items").cast("int").alias("size")).agg(F.count(F.lit(1)).alias("baskets"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Each distinct line once, null equal to null, with its number of copies."""
    return lines.groupBy(*BASKET_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def basket_line_problem(lines: DataFrame):
    item = trim_ws("item_id")
    return (
        F.when(F.col("item_id").isNull() | (item == ""), F.lit("bad_item"))
        .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit("bad_quantity"))
    )


def invalid_basket_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", basket_line_problem(lines)).filter(F.col("reason").isNotNull())


def clean_basket_lines(lines: DataFrame) -> DataFrame:
    """Valid lines, exact repeats once, item codes trimmed and upper-cased."""
    valid = lines.filter(basket_line_problem(lines).isNull()).dropDuplicates(BASKET_COLUMNS)
    return valid.select("basket_id", F.upper(trim_ws("item_id")).alias("item_id"), "quantity", "added_at")


def daily_frequent_itemsets(lines: DataFrame, min_support: float = DEFAULT_SUPPORT) -> DataFrame:
    """Frequent itemsets of each UTC day's baskets, a basket dated by its first line.

    Items are prefixed with their basket's day, so itemsets never mix days and
    days that share a count threshold are mined by one FP-growth fit.
    """
    spark = lines.sparkSession
    per_basket = lines.groupBy("basket_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"),
        F.min("added_at").alias("_first"),
    ).filter(F.size("items") > 0)
    dated = per_basket.select(utc_date("_first").alias("day"), "items").cache()
    # One row per calendar day with baskets.
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()
    by_threshold: dict[int, list] = {}
    for row in days:
        by_threshold.setdefault(min_count(row["n"], min_support), []).append(row["day"])
    results = []
    for threshold, members in sorted(by_threshold.items()):
        part = dated.filter(F.col("day").isin(members))
        tagged = part.select(
            F.transform("items", lambda x: F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("|"), x))
            .alias("items")
        )
        n = sum(r["n"] for r in days if r["day"] in members)
        found = frequent_itemsets(tagged, support_for_count(threshold, n))
        results.append(
            found.select(
                F.to_date(F.substring(F.col("items")[0], 1, 10)).alias("day"),
                F.array_sort(F.transform("items", lambda x: F.substring(x, 12, 1 << 30))).alias("items"),
                "freq",
            )
        )
    if not results:
        schema = "day date, items array<string>, freq long"
        return spark.createDataFrame([], schema)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


HEADER = "basket_id,item_id,quantity,added_at"


def legacy_basket_pairs(basket_text: DataFrame, header: str = HEADER) -> DataFrame:
    """(basket, item) by comma position, ignoring quotes; header lines dropped anywhere."""
    fields = F.split("value", ",", -1)
    rows = basket_text.filter(F.col("value") != header).select(fields.alias("_f"))
    return rows.filter((F.size("_f") >= 2) & (F.col("_f")[1] != "")).select(
        F.col("_f")[0].alias("basket_id"), F.col("_f")[1].alias("item_id")
    )

