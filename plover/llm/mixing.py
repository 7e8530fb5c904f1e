"""Mix sources to target weights by min-cost flow.

A document may belong to several sources. Documents with the same sources form a
pattern, and only the patterns' word counts enter the flow network: each pattern
supplies its words once for free, each further copy at a higher price, and sends them
to any of its sources, up to each source's quota. The cheapest flow that fills the
quotas says how many words of each pattern to take. Whole documents are then chosen in
a seeded order until the words are reached.

A source that shares no document with another has only one way to fill its quota. Such
sources and their patterns stay in Spark tables, however many there are. Only sources that
do share documents enter the network.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.ids import consecutive_ids
from plover.llm.common import free_name, read_source, saved, words_of

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
SEED = 7
#: The network of patterns that tie sources together is solved on the driver. More than this
#: many is an error in the source column.
MAX_PATTERNS = 100_000
#: Tables of sources or patterns up to this many rows are joined by broadcast.
BROADCAST_ROWS = 100_000
#: Cells in which the words of a pattern are summed to find where its selection ends.
CELLS = 4_096
#: Documents per pattern that may close the gap left at the end of the seeded order.
FILLERS = 3


def _small(table: DataFrame) -> DataFrame:
    """``table``, a saved one, marked for a broadcast join if it has few rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def targets(sizes: DataFrame) -> DataFrame:
    """Add the ``target``, the words wanted, to each ``source`` and its ``source_size``.

    Sources in code-point order, null last, weigh 3, 1, 2, 3, ... and share 150% of all
    words. No target exceeds twice its source; the excess is shared out again by weight.
    """
    weights = F.array(*map(F.lit, WEIGHTS))
    known = saved(
        consecutive_ids(sizes, [F.asc_nulls_last("source")], "place").select(
            "source", "source_size", weights[(F.col("place") % len(WEIGHTS)).cast("int")].alias("weight")),
        "sources")
    total = known.agg(F.sum("source_size")).first()[0] or 0
    most, unit = F.col("source_size") * MAX_COPIES, 0.0
    while True:
        # What a unit of weight gets grows with each source that is full, until no more are.
        full = F.col("weight") * F.lit(unit) > most
        held, weight = known.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        following = (TOTAL_SHARE * total - (held or 0)) / weight if weight else unit
        if following <= unit:
            break
        unit = following
    target = F.when(full, most.cast("double")).otherwise(F.col("weight") * F.lit(unit))
    return known.select("source", "source_size", target.alias("target"))


def route(patterns: dict[str, tuple[list, int]], quotas: dict[str | None, int]) -> dict[str, int]:
    """Words to take of each pattern, given its sources and size, at the least repetition.

    A copy's price depends on its number alone. So the first copies are sent as far as
    quotas allow, rerouting earlier words where that makes room, then the second copies.
    """
    free = dict(quotas)
    sent = {p: dict.fromkeys(sources, 0) for p, (sources, _) in patterns.items()}
    senders = {s: set() for s in quotas}
    for _ in range(MAX_COPIES):
        for pattern, (_, supply) in patterns.items():
            while supply:
                came, queue, end = {("p", pattern): None}, deque([("p", pattern)]), None
                while queue and end is None:
                    kind, node = at = queue.popleft()
                    if kind == "s" and free[node] > 0:
                        end = at
                        break
                    following = (("s", s) for s in sent[node]) if kind == "p" else (
                        ("p", p) for p in senders[node])
                    for nxt in following:
                        if nxt not in came:
                            came[nxt] = at
                            queue.append(nxt)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                steps = list(zip(path, path[1:]))
                words = min([supply, free[end[1]],
                             *(sent[b][a] for (kind, a), (_, b) in steps if kind == "s")])
                for (kind, a), (_, b) in steps:
                    pattern_of, source, change = (a, b, words) if kind == "p" else (b, a, -words)
                    sent[pattern_of][source] += change
                    (senders[source].add if sent[pattern_of][source] else senders[source].discard)(
                        pattern_of)
                free[end[1]] -= words
                supply -= words
    return {p: sum(to.values()) for p, to in sent.items()}


def _rows(docs: DataFrame, sources: Column) -> list[Column]:
    order = F.xxhash64(F.lit(SEED), "doc_id", "text")
    return [
        F.to_json(F.array_sort(F.array_distinct(sources))).alias("pattern"),
        F.size(words_of(F.col("text"))).cast("long").alias("size"),
        F.pmod(order, F.lit(CELLS)).cast("int").alias("cell"),
        order.alias("order"),
    ]


def _taken(patterns: DataFrame, known: DataFrame) -> DataFrame:
    """Words to take of each pattern: ``pattern``, ``size`` and ``taken``."""
    spark = patterns.sparkSession
    members = patterns.select("pattern", "size", F.explode("sources").alias("source"), (F.size("sources") > 1).alias("ties"))
    tied = saved(members.where("ties").select(F.col("source").alias("tied")).distinct(), "tied-sources")
    quota = F.bround("target").cast("long")
    same = F.col("source").eqNullSafe(F.col("tied"))
    alone = members.join(_small(tied), same, "left_anti").select("pattern", "size", F.col("source").alias("of")).join(
        _small(known), F.col("of").eqNullSafe(F.col("source"))
    ).select("pattern", "size", F.least(F.col("size") * MAX_COPIES, quota).alias("taken"))
    if tied.isEmpty():
        return alone
    inside = members.join(_small(tied), same, "left_semi").select("pattern").distinct()
    found = patterns.join(inside, "pattern").limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources that share documents")
    quotas = known.join(_small(tied), same, "left_semi").select("source", quota).collect()
    routed = route({r["pattern"]: (r["sources"], r["size"]) for r in found}, dict(map(tuple, quotas)))
    return alone.union(spark.createDataFrame(
        [(r["pattern"], r["size"], routed[r["pattern"]]) for r in found], "pattern string, size long, taken long"))


def plan(docs: DataFrame, sources: Column) -> tuple[DataFrame, DataFrame]:
    """Decide how often each document is taken; ``sources`` is an array column.

    Returns two tables. The first has a row per source: ``source``,
    ``source_size`` and ``target``. The second has a row per pattern: everyone's
    ``copies`` and, for one copy more, the end of the seeded order (``last_cell``,
    ``last_order``) and the ``fillers`` beyond it.
    """
    rows = saved(docs.select(F.array_distinct(sources).alias("sources"), *_rows(docs, sources)), "sizes")
    patterns = saved(rows.groupBy("pattern").agg(
        F.sum("size").alias("size"), F.any_value("sources").alias("sources")), "patterns")
    known = saved(targets(patterns.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(
        F.sum("size").alias("source_size"))), "targets")
    whole = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size"))).otherwise(0).cast("long")
    due = saved(_taken(patterns, known).select(
        "pattern", whole.alias("copies"), (F.col("taken") - whole * F.col("size")).alias("rest")), "due")

    upto = Window.partitionBy("pattern").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = (
        rows.groupBy("pattern", "cell").agg(F.sum("size").alias("words"))
        .withColumn("through", F.sum("words").over(upto)).join(_small(due), "pattern")
    )
    # The cell in which the order ends; the documents in it are taken one by one.
    last = saved(cells.where("rest > 0 and through > rest").groupBy("pattern").agg(
        F.min_by(F.struct("cell", (F.col("rest") - F.col("through") + F.col("words")).alias("left")),
                 "cell").alias("last")).select("pattern", "last.*"), "last-cells")
    within = Window.partitionBy("pattern").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        rows.join(_small(last), ["pattern", "cell"])
        .withColumn("through", F.sum("size").over(within))
        .groupBy("pattern", "cell", "left")
        .agg(F.max(F.when(F.col("through") <= F.col("left"), F.struct("through", "order"))).alias("end"))
    )
    plans = saved(due.join(ends, "pattern", "left").select(
        "pattern", "copies", F.coalesce("cell", F.lit(-1)).alias("last_cell"), F.col("end.order").alias("last_order"),
        F.array().cast("array<long>").alias("fillers"),
        F.coalesce(F.col("left") - F.coalesce("end.through", F.lit(0)), F.lit(0)).alias("gap")), "plans")
    for _ in range(FILLERS):
        gaps = plans.where("gap > 0")
        if gaps.isEmpty():
            break
        fitting = (
            rows.select("pattern", "size", "cell", "order").join(_small(gaps), "pattern")
            .where(~_chosen(F.struct("cell", "order"), F.struct("last_cell", "last_order", "fillers")))
            .where("size > 0 and size < 2 * gap")
            .groupBy("pattern")
            .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "size", "order")).alias("best"))
        )
        found = F.col("best").isNotNull()
        plans = saved(plans.join(fitting, "pattern", "left").select(
            "pattern", "copies", "last_cell", "last_order",
            F.when(found, F.array_append("fillers", F.col("best.order"))).otherwise(F.col("fillers")).alias("fillers"),
            (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap")), "plans")
    return known, plans.drop("gap")


def _chosen(row: Column, end: Column) -> Column:
    """Whether the seeded order reaches a document before its pattern's words are taken."""
    at_end = (row["cell"] == end["last_cell"]) & (row["order"] <= end["last_order"])
    return (F.coalesce((row["cell"] < end["last_cell"]) | at_end, F.lit(False))
            | F.array_contains(end["fillers"], row["order"]))


def _copies(docs: DataFrame, sources: Column, patterns: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of each document's size and copies."""
    key = free_name(docs, "pattern")
    own = docs.withColumn(name, F.struct(*_rows(docs, sources))).withColumn(key, F.col(name)["pattern"])
    each = patterns.select(F.col("pattern").alias(key), F.struct(
        "copies", "last_cell", "last_order", "fillers").alias(f"{key}_plan"))
    m, p = F.col(name), F.col(f"{key}_plan")
    return own.join(_small(each), key).withColumn(
        name, F.struct(m["size"].alias("size"), (p["copies"] + _chosen(m, p).cast("long")).alias("copies"))
    ).drop(key, f"{key}_plan")


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, from no to two times."""
    sources, name = F.array("source"), free_name(docs, "mix")
    _, patterns = plan(docs, sources)
    counted = _copies(docs, sources, patterns, name)
    copy = free_name(counted, "copy")
    return counted.where(F.col(name)["copies"] > 0).withColumn(
        copy, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)["copies"]))
    ).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every row of ``documents``.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
    Null, empty and blank texts have no words. Rows without a source form a source of
    their own. Rows that repeat id and text are taken alike. An empty table gives an
    empty result.
    """
    docs = read_source(spark, folder, "documents").select("doc_id", "source", "text")
    known, patterns = plan(docs, F.array("source"))
    counted = _copies(docs, F.array("source"), patterns, "mix").drop("text")
    known = known.withColumnRenamed("source", "of")
    return counted.join(_small(known), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", F.col("mix.size").alias("size"), "source_size", "target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "source")
