"""Jobs over basket lines: transactions, itemsets, rules, reports and profiles.

Each job takes a Spark session and the folder holding ``basket_lines.parquet``
(or ``basket_text.parquet`` for raw export lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import baskets as bk
from plover.session import new_output_dir
from plover.sources import store
from plover.sources.tables import read_table

# Rules beyond this many rows are joined by shuffle instead of broadcast. A rule is one row
# of a few item codes and three numbers, a few hundred bytes.
BROADCAST_RULES = 200_000


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "basket_lines")


def _baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions, stored because FP-growth passes over them twice."""
    return store.write_and_read(bk.basket_item_lists(_lines(spark, source_dir)),
                                new_output_dir(spark, "baskets"))


BASKET_ITEM_LISTS_SQL = """
SELECT basket_id, list_sort(list_distinct(list(item_id))) AS items, count(*) AS line_count
FROM basket_lines GROUP BY basket_id HAVING count(item_id) > 0
"""

# Itemsets of the baskets in b, given as (basket_id, item_id) without repeats.
_ITEMSETS_OF_B = """
n AS (SELECT count(DISTINCT basket_id) AS n FROM b),
m AS (SELECT CAST(ceil(0.001 * n) AS BIGINT) AS m FROM n),
f AS (SELECT item_id FROM b GROUP BY item_id HAVING count(*) >= (SELECT m FROM m)),
fb AS (SELECT * FROM b WHERE item_id IN (SELECT item_id FROM f)),
s(basket_id, items, last) AS (
  SELECT basket_id, [item_id], item_id FROM fb
  UNION ALL
  SELECT s.basket_id, list_append(s.items, fb.item_id), fb.item_id
  FROM s JOIN fb ON fb.basket_id = s.basket_id AND fb.item_id > s.last
),
fi AS (SELECT items, count(*) AS freq FROM s GROUP BY items HAVING count(*) >= (SELECT m FROM m))
"""

ITEMSET_CTES = """
WITH RECURSIVE b AS (SELECT DISTINCT basket_id, item_id FROM basket_lines WHERE item_id IS NOT NULL),
""" + _ITEMSETS_OF_B

FREQUENT_ITEMSETS_SQL = ITEMSET_CTES + "SELECT items, freq FROM fi"

_RULES = """,
r AS (SELECT list_filter(fi.items, lambda x: x <> y.y) AS antecedent, [y.y] AS consequent, fi.freq AS f
      FROM fi, unnest(fi.items) AS y(y) WHERE len(fi.items) >= 2)
"""

ASSOCIATION_RULES_SQL = ITEMSET_CTES + _RULES + """
SELECT r.antecedent, r.consequent, r.f / a.freq AS confidence,
       (r.f / a.freq) / (c.freq / (SELECT n FROM n)) AS lift, r.f / (SELECT n FROM n) AS support
FROM r JOIN fi a ON a.items = r.antecedent JOIN fi c ON c.items = r.consequent
WHERE r.f / a.freq >= 0.5
"""

TOP_FREQUENT_ITEMSETS_SQL = f"""
SELECT row_number() OVER (ORDER BY freq DESC, items) AS rank, items, freq
FROM ({FREQUENT_ITEMSETS_SQL}) ORDER BY rank LIMIT 10
"""

TOP_ASSOCIATION_RULES_SQL = f"""
SELECT row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS rank, antecedent, consequent, confidence
FROM ({ASSOCIATION_RULES_SQL}) ORDER BY rank LIMIT 10
"""

MINE_BASKET_FILES_SQL = """
WITH RECURSIVE l AS (SELECT string_split(value, ',') AS f FROM basket_text
                     WHERE value <> 'basket_id,item_id,quantity,added_at'),
b AS (SELECT DISTINCT f[1] AS basket_id, f[2] AS item_id FROM l WHERE len(f) >= 2 AND f[2] <> ''),
""" + _ITEMSETS_OF_B + "SELECT items, freq FROM fi"

RULE_LIFT_REPORT_SQL = f"""
SELECT antecedent, consequent, confidence, lift, support, confidence / lift AS consequent_support,
       support - support / lift AS leverage,
       CASE WHEN confidence < 1 THEN (1 - confidence / lift) / (1 - confidence) END AS conviction
FROM ({ASSOCIATION_RULES_SQL}) rules
"""

ITEM_FAMILIES_SQL = f"""
WITH RECURSIVE links AS (
  SELECT antecedent[1] AS a, consequent[1] AS b FROM ({ASSOCIATION_RULES_SQL}) WHERE len(antecedent) = 1),
ends AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(item_id, other) AS (
  SELECT a, b FROM ends UNION SELECT r.item_id, e.b FROM reached r JOIN ends e ON e.a = r.other)
SELECT item_id, min(other) AS family, count(DISTINCT other) AS items FROM reached GROUP BY item_id
"""

BACKTEST_ASSOCIATION_RULES_SQL = """
WITH RECURSIVE every AS (SELECT DISTINCT basket_id, item_id FROM basket_lines WHERE item_id IS NOT NULL),
ranked AS (
  SELECT basket_id, row_number() OVER (ORDER BY min(added_at), basket_id) AS place, count(*) OVER () AS n
  FROM basket_lines GROUP BY basket_id HAVING count(item_id) > 0),
b AS (SELECT * FROM every WHERE basket_id IN (SELECT basket_id FROM ranked WHERE place <= 9 * n // 10)),
later AS (SELECT basket_id, list(item_id) AS items FROM every
          WHERE basket_id IN (SELECT basket_id FROM ranked WHERE place > 9 * n // 10) GROUP BY basket_id),
""" + _ITEMSETS_OF_B + _RULES + """
SELECT r.antecedent, r.consequent, r.f / a.freq AS train_confidence,
       count(later.basket_id) AS test_baskets,
       count(*) FILTER (WHERE list_has_all(later.items, r.consequent)) AS test_hits,
       count(*) FILTER (WHERE list_has_all(later.items, r.consequent)) / nullif(count(later.basket_id), 0)
         AS test_confidence
FROM r JOIN fi a ON a.items = r.antecedent LEFT JOIN later ON list_has_all(later.items, r.antecedent)
WHERE r.f / a.freq >= 0.5 GROUP BY ALL
"""

ITEM_BASKET_COUNTS_SQL = """
SELECT item_id, count(DISTINCT basket_id) AS baskets, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM basket_lines WHERE item_id IS NOT NULL GROUP BY item_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT size, count(*) AS baskets FROM (
  SELECT CAST(count(DISTINCT item_id) AS INTEGER) AS size FROM basket_lines
  GROUP BY basket_id HAVING count(item_id) > 0)
GROUP BY size
"""

DEDUPE_BASKET_LINES_SQL = """
SELECT basket_id, item_id, quantity, added_at, count(*) AS copies FROM basket_lines GROUP BY ALL
"""

DAILY_ITEM_UNITS_SQL = """
SELECT CAST(added_at AS DATE) AS day, item_id, count(*) AS lines, count(DISTINCT basket_id) AS baskets,
       CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM basket_lines) WHERE item_id IS NOT NULL GROUP BY ALL
"""

_WS = "[\\x{9}-\\x{D}\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_TRIM_ITEM = f"regexp_replace(item_id, '^{_WS}+|{_WS}+$', '', 'g')"

CLEAN_BASKET_LINES_SQL = f"""
SELECT basket_id, upper({_TRIM_ITEM}) AS item_id, quantity, added_at
FROM (SELECT DISTINCT * FROM basket_lines)
WHERE item_id IS NOT NULL AND {_TRIM_ITEM} <> '' AND quantity IS NOT NULL AND quantity > 0
"""

BASKET_TIMELINES_SQL = """
WITH d AS (SELECT DISTINCT basket_id, added_at FROM basket_lines),
g AS (SELECT basket_id, epoch_us(added_at) - lag(epoch_us(added_at)) OVER (PARTITION BY basket_id ORDER BY added_at) AS gap FROM d),
mg AS (SELECT basket_id, coalesce(max(gap), 0) AS gap FROM g GROUP BY basket_id)
SELECT l.basket_id, count(*) AS lines, min(added_at) AS first_added, max(added_at) AS last_added,
  CAST(floor((epoch_us(max(added_at)) - epoch_us(min(added_at))) / 1000000) AS BIGINT) AS span_seconds,
  CAST(floor(any_value(mg.gap) / 1000000) AS BIGINT) AS max_gap_seconds
FROM basket_lines l JOIN mg USING (basket_id) GROUP BY l.basket_id
"""


def basket_item_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each basket's sorted distinct items and its line count."""
    return bk.basket_item_lists(_lines(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str, min_support: float = bk.DEFAULT_SUPPORT
                      ) -> DataFrame:
    return bk.frequent_itemsets(_baskets(spark, source_dir), min_support)


def association_rules(spark: SparkSession, source_dir: str, min_support: float = bk.DEFAULT_SUPPORT,
                      min_confidence: float = bk.DEFAULT_CONFIDENCE) -> DataFrame:
    return bk.association_rules(_baskets(spark, source_dir), min_support, min_confidence)


def rule_lift_report(spark: SparkSession, source_dir: str, min_support: float = bk.DEFAULT_SUPPORT,
                     min_confidence: float = bk.DEFAULT_CONFIDENCE) -> DataFrame:
    """Association rules with support, lift, the consequent's basket share, leverage and conviction."""
    return bk.rule_measures(association_rules(spark, source_dir, min_support, min_confidence))


def item_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Families of items that are bought together, directly or through other items."""
    return bk.item_families(association_rules(spark, source_dir))


def backtest_association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rules mined from the earlier 90% of the baskets, counted in the later 10%."""
    earlier, later = bk.earlier_and_later(_baskets(spark, source_dir), _lines(spark, source_dir))
    rules = store.write_and_read(bk.association_rules(earlier), new_output_dir(spark, "rules"))
    return bk.backtest_rules(rules, later)


def top_frequent_itemsets(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return bk.top_itemsets(frequent_itemsets(spark, source_dir), k)


def top_association_rules(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return bk.top_rules(association_rules(spark, source_dir), k)


def item_pair_cooccurrence(spark: SparkSession, source_dir: str, min_support: float = bk.DEFAULT_SUPPORT
                           ) -> DataFrame:
    baskets = _baskets(spark, source_dir)
    n = baskets.count()
    return bk.pair_cooccurrence(bk.frequent_itemsets(baskets, min_support), n)


def basket_recommendations(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Up to ``k`` further items for each basket, from the rules that its items satisfy."""
    baskets = _baskets(spark, source_dir)
    rules = store.write_and_read(bk.association_rules(baskets), new_output_dir(spark, "rules"))
    small = rules.count() <= BROADCAST_RULES
    return bk.recommend(baskets, rules, k, rules_small=small)


def basket_timelines(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.basket_timelines(_lines(spark, source_dir))


def approx_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items on at least one percent of all basket lines."""
    return bk.heavy_items(_lines(spark, source_dir))


def daily_item_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.daily_item_units(_lines(spark, source_dir))


def item_basket_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.item_units(_lines(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.size_distribution(bk.basket_item_lists(_lines(spark, source_dir)))


def dedupe_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.dedupe_lines(_lines(spark, source_dir))


def clean_basket_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean basket lines, written beside a quarantine of the invalid ones with their reason."""
    lines = _lines(spark, source_dir)
    out = new_output_dir(spark, "clean-basket-lines")
    bk.invalid_basket_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    bk.clean_basket_lines(lines).write.mode("errorifexists").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def daily_frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return bk.daily_frequent_itemsets(_lines(spark, source_dir))


def mine_basket_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent itemsets read straight from raw export lines by comma position."""
    pairs = bk.legacy_basket_pairs(read_table(spark, source_dir, "basket_text"))
    return bk.frequent_itemsets(
        store.write_and_read(bk.basket_item_lists(pairs), new_output_dir(spark, "baskets")))


def basket_report_lines(itemsets_top: DataFrame, rules_top: DataFrame) -> DataFrame:
    """Numbered report lines: the top itemsets, an empty line, then the top rules."""
    def fmt(c):
        return F.concat(F.lit("["), F.array_join(c, ","), F.lit("]"))

    spark = itemsets_top.sparkSession
    heads = spark.createDataFrame(
        [(0, 0, "Top 10 frequent items:"), (1, 0, ""), (2, 0, "Association Rules:")],
        "section int, rank int, line string",
    )
    items = itemsets_top.select(
        F.lit(0).alias("section"), "rank",
        F.concat(fmt("items"), F.lit(", "), F.col("freq").cast("string")).alias("line"),
    )
    rules = rules_top.select(
        F.lit(2).alias("section"), "rank",
        F.concat(fmt("antecedent"), F.lit(" => "), fmt("consequent"), F.lit(", "),
                 F.col("confidence").cast("string")).alias("line"),
    )
    body = heads.unionByName(items).unionByName(rules)
    # At most 23 rows: numbering them in one window is safe.
    from pyspark.sql import Window

    order = Window.orderBy("section", "rank")
    return body.select(F.row_number().over(order).cast("int").alias("line_no"), "line")


def basket_mining_report(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Write the top-10 itemsets and rules report as one text file; fail if it exists."""
    baskets = _baskets(spark, source_dir)
    model = bk.fit_fpgrowth(baskets)
    mined = model.freqItemsets.persist()  # the rules are derived from the same itemsets
    itemsets = mined.select(F.array_sort("items").alias("items"), F.col("freq").cast("long"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", F.col("confidence").cast("double")
    )
    lines = store.write_and_read(
        basket_report_lines(bk.top_itemsets(itemsets), bk.top_rules(rules)),
        new_output_dir(spark, "basket-report-lines"))
    mined.unpersist()
    store.write_lines(lines, output or new_output_dir(spark, "basket-report"))
    return lines
