"""Merkle manifest of a dataset: one root digest, and a short proof for every record.

Records are the leaves of hash trees, one tree for each language. Consecutive nodes
are hashed in runs, level by level, until one is left, the tree's root; the roots of
all trees are the leaves of a last tree. Whoever knows its root can check any record
with the digests that flank its path, without reading the other records.

A tree is cut into aligned blocks of leaves. A block holds each of its levels as one
string of hexadecimal digests, so that parents are hashes of fixed-width substrings
and the siblings of a node are the substrings on its two sides. Each block ends in one
node, and these nodes form the leaves of the next, much smaller round. A tree of any
size thus takes few rounds, and no task sees more than one block at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import read_source, saved

#: Consecutive nodes that become one parent.
RUN = 2
#: Levels that a block spans. It holds RUN ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 10
#: Characters of one digest.
DIGEST = 64
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

_LOCAL_BITS = 33


def record_digest(*values: str) -> Column:
    """SHA-256 of columns or SQL expressions that can't be confused.

    Each value counts as its length in bytes, a colon and itself, null as a dash.
    """
    parts = [f"coalesce(concat(octet_length(string({v})), ':', string({v})), '-')" for v in values]
    return F.expr(f"sha2(concat({', '.join(parts)}), 256)")


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position`` in the node's tree, by ``order``, and the tree's ``size``.

    Rows are dealt out by ranges of tree and order, so a large tree spreads over many
    tasks. Their places follow from the row counts of each tree in each range.
    """
    spark = nodes.sparkSession
    keys = ["tree", *order]
    ranged = saved(
        nodes.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id()),
        "manifest-order",
    ).withColumn("range", F.shiftright("place", _LOCAL_BITS))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ranged.groupBy("tree", "range")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select("tree", "range",
                (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    )
    return ranged.join(parts, ["tree", "range"]).withColumn(
        "position", F.col("place") + F.col("shift")).drop("place", "range", "shift")


#: The level above the last of ``levels``: every run of its digests, hashed.
_NEXT_LEVEL = f"""
    binary(array_join(transform(
      sequence(0, (octet_length(element_at(levels, -1)) - 1) div {RUN * DIGEST}),
      run -> sha2(substring(element_at(levels, -1), {RUN * DIGEST} * run + 1, {RUN * DIGEST}), 256)), ''))"""

#: All levels of a block of ``members``, from the leaves up to ``height``. The strings of
#: digests are binary, as those are cut without a search.
_LEVELS = f"""
    aggregate(sequence(0, height), array(binary(array_join(members.digest, ''))),
      (levels, i) -> if(i = 0, levels, concat(levels, array({_NEXT_LEVEL}))))"""

#: For each level below the top, what stands in its run before and after ``m``'s ancestor ``at``.
_FLANKS = f"""
    transform(
      transform(slice(sequence(0, height), 1, height),
                i -> struct(levels[i] as level, int(m.place div int(power({RUN}, i))) as at)),
      x -> struct(
        string(substring(x.level, {DIGEST} * (x.at - x.at % {RUN}) + 1, {DIGEST} * (x.at % {RUN}))) as before,
        string(substring(x.level, {DIGEST} * (x.at + 1) + 1, {DIGEST} * ({RUN - 1} - x.at % {RUN}))) as after))"""


def _round(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Blocks of ``nodes`` (tree, position, size, digest and what each carries), hashed to the top.

    A block's ``members`` hold their flanks in the block and the ``carried`` columns.
    """
    span = RUN ** BLOCK_LEVELS
    needed = " + ".join(f"int(size > {RUN ** i})" for i in range(BLOCK_LEVELS))
    members = f"sort_array(collect_list(struct(int(position % {span}) as place, digest, {', '.join(carried)})))"
    kept = ", ".join(f"m.{c} as {c}" for c in carried)
    blocks = (
        nodes.groupBy("tree", F.expr(f"position div {span}").alias("block"))
        .agg(F.expr(members).alias("members"), F.first("size").alias("size"))
        .selectExpr("*", f"{needed} as height")
    )
    return saved(
        blocks.selectExpr("*", f"{_LEVELS} as levels").selectExpr(
            "tree", "block", f"(size - 1) div {span} + 1 as blocks",
            "string(element_at(levels, -1)) as top",
            f"transform(members, m -> struct({_FLANKS} as path, m.digest as digest, {kept})) as members"),
        "manifest-blocks",
    )


def _climb(nodes: DataFrame, carried: list[str]) -> list[DataFrame]:
    """The rounds of blocks that lead from ``nodes`` to one root for each tree."""
    rounds = [_round(nodes, carried)]
    while rounds[-1].where("blocks > 1").limit(1).count():
        tops = rounds[-1].select("tree", F.col("block").alias("position"),
                                 F.col("blocks").alias("size"), F.col("top").alias("digest"),
                                 F.col("block").alias("below"))
        rounds.append(_round(tops, ["below"]))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame, known: list[str]) -> DataFrame:
    """Members of the first round with their whole ``path``, and the columns ``known`` above.

    ``above`` has for each tree the path that starts at its root.
    """
    paths = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        found = blocks.select("tree", "block", "members").join(
            paths.withColumnRenamed("path", "upper"), ["tree", "block"])
        rows = found.select("tree", "upper", *known, F.inline("members"))
        rows = rows.withColumn("path", F.concat("path", "upper")).drop("upper")
        paths = rows.withColumnRenamed("below", "block").drop("digest") if "below" in rows.columns else rows
    return paths


def with_proofs(leaves: DataFrame, order: list[str], carried: list[str]) -> DataFrame:
    """Prove every leaf of a forest.

    ``leaves`` has ``tree`` (string), ``digest`` and the columns ``order`` and
    ``carried``. Leaves of a tree stand by ``order``, then by digest; trees by their
    names, as bytes. Returns the ``carried`` columns, ``digest``, ``subroot`` (of the
    tree), ``root`` (of all) and ``path``: for each level up to the root the digests
    ``before`` and ``after`` the node that the leaf leads to, empty where it stands alone.
    An empty table gives an empty result.
    """
    rounds = _climb(_numbered(leaves, [*order, "digest"]), carried)
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"),
                                 F.col("top").alias("digest"))
    last = _climb(_numbered(subroots, ["name"]), ["name"])
    none = F.array().cast("array<struct<before:string,after:string>>")
    root = last[-1].select("tree", F.col("top").alias("root"), none.alias("path"))
    above = _descend(last, root, ["root"]).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return _descend(rounds, above, ["subroot", "root"]).drop("tree")


def folded(digest: str, path: str) -> Column:
    """The root that a leaf's digest leads to along ``path``; both are SQL expressions."""
    return F.expr(f"aggregate({path}, {digest}, (node, level) -> "
                  "sha2(concat(level.before, node, level.after), 256))")


def proof_digest(path: str) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.expr(f"sha2(array_join(transform({path}, level -> concat(level.before, level.after)), ''), 256)")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every row of ``documents``, and test the proofs on tampered records.

    A record is tampered with if 7 divides the CRC-32 of its id: its ``n_chars`` is one
    too high, unless it is null. Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``, which is false exactly for changed
    records. Null values count as such and a null language is a tree of its own, the first.
    Repeated rows are leaves of their own side by side; rows without an id come first. An
    empty table gives an empty result.
    """
    docs = read_source(spark, folder, "documents").select(*LEAF_COLUMNS)
    changed = ["n_chars + 1" if c == "n_chars" else c for c in LEAF_COLUMNS]
    tampered = F.expr("crc32(string(doc_id)) % 7 = 0")
    leaves = saved(
        docs.select(
            # An empty name for null, which no language has, puts it first.
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), "doc_id",
            record_digest(*LEAF_COLUMNS).alias("digest"),
            F.when(tampered, record_digest(*changed)).alias("tampered")),
        "leaves",
    )
    proven = with_proofs(leaves, ["doc_id"], ["doc_id", "tampered"])
    return proven.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        proof_digest("path").alias("proof_sha256"),
        folded("coalesce(tampered, digest)", "path").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
