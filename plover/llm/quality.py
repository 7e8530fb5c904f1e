"""Quality rules whose cutoffs carry a proven limit on false rejections.

Each rule rejects a text if one measure of it exceeds a cutoff. Labelled texts choose the
cutoffs, separately for each language. A quarter of them proposes for each rule the cutoff
that rejects the most junk for the fewest good texts. The others test all rules
together: an exact binomial test has to show that they reject less than 2% of good texts.
Tests run from cutoffs relaxed as far as possible to the proposed ones. The first that
fails ends the row, so a row needs no correction for its length; the error probability of
5% is shared among the languages. The strictest cutoffs that pass are used. Too few
labels prove nothing, and then the rules reject nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.llm.common import bind, free_name, read_source, saved, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05
#: Good texts that one more rejected junk text may cost is 1 / this.
GOOD_TEXT_WEIGHT = 20

#: The cutoffs tried for each rule, lenient ones last.
CUTOFFS = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2, 2.0],
    "shouts_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.2, 2.0],
    "capital_share": [0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6],
    "repeat_share": [0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45],
    "dup_lines_per_100_words": [0.5, 1.0, 2.0, 3.0, 5.0, 8.0, 12.0],
    "chars_per_word": [6.5, 7.0, 7.5, 8.0, 9.0, 10.0, 12.0, 15.0],
}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    n = F.size(words)

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twins = bind(ordered, lambda o: F.flatten(F.filter(
            F.zip_with(F.slice(o, 1, F.size(o) - 1), F.slice(o, 2, F.size(o)),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"]))),
            lambda pair: pair.isNotNull())))
        return F.size(F.array_distinct(F.flatten(
            F.transform(twins, lambda i: F.array(i, i + 1, i + 2)))))

    def count(hashes: Column) -> Column:
        two = F.zip_with(hashes, F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
        three = F.slice(F.zip_with(two, F.slice(hashes, 3, n), lambda a, b: F.xxhash64(a, b)), 1, n - 2)
        return bind(three, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
                    .otherwise(covered(w)))

    return F.when(n < 4, 0).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), count)).cast("long")


def measures(text: Column) -> Column:
    """All measures of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = lambda found: F.length(text) - F.length(F.translate(text, found, ""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    duplicate_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counted = bind(words_of(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        _repeated_words(words).alias("n_repeat_words")))
    letters = F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long")

    def all_of(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        return F.struct(
            c["n_words"].alias("n_words"),
            letters.alias("word_chars"),
            chars(SYMBOLS).cast("long").alias("n_symbols"),
            duplicate_lines.cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            (chars("!?") / n).alias("shouts_per_word"),
            (chars("ABCDEFGHIJKLMNOPQRSTUVWXYZ") / F.greatest(letters, F.lit(1)))
            .alias("capital_share"),
        )

    return bind(counted, all_of)


def _rule_values(m: Column) -> dict[str, Column]:
    n = F.greatest(m["n_words"], F.lit(1))
    return {
        "symbols_per_word": m["n_symbols"] / n,
        "shouts_per_word": m["shouts_per_word"],
        "capital_share": m["capital_share"],
        "repeat_share": m["n_repeat_words"] / n,
        "dup_lines_per_100_words": 100 * m["n_dup_lines"] / n,
        "chars_per_word": m["word_chars"] / n,
    }


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (
        100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` draws that each hit with ``p``."""
    first = F.log(F.lit(1 - p)) * n
    start = F.struct(first.alias("log"), F.exp(first).alias("sum"))

    def add(state, i):
        log = state["log"] + F.log((n - i + 1) / i * (p / (1 - p)))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    return F.when(k < 1, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1)).cast("long")), start,
                    add, lambda s: s["sum"]))


def proven_cutoffs(labelled: DataFrame) -> DataFrame:
    """The cutoffs of each stratum that labels can prove safe together.

    ``labelled`` has ``doc_id``, ``stratum``, ``good`` (boolean) and the struct ``m`` of
    measures. Texts that the base rules reject have no say. Returns ``stratum`` and
    ``cutoffs``, a map from rule to cutoff; rules that would reject nothing are missing.
    """
    exceeded = F.array(*[
        F.size(F.filter(F.array(*map(F.lit, CUTOFFS[rule])), lambda c: c < value))
        for rule, value in _rule_values(F.col("m")).items()])
    # How many of its cutoffs a text exceeds, for each rule. Texts alike in that are counted
    # together. Rows that share an id play the same part.
    texts = saved(
        labelled.where(~base_failed(F.col("m")) & F.col("good").isNotNull())
        .groupBy("stratum", "good", exceeded.alias("exceeded"),
                 (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("proposes"))
        .agg(F.count(F.lit(1)).alias("texts")),
        "labelled-texts",
    )
    grid = texts.sparkSession.createDataFrame(
        [(number, rule, step, float(cutoff)) for number, (rule, cutoffs) in enumerate(CUTOFFS.items())
         for step, cutoff in enumerate(cutoffs)], "number int, rule string, step int, cutoff double")
    # A text that exceeds its first n cutoffs is rejected at the steps below n.
    worth = F.sum(F.when(F.col("good"), -GOOD_TEXT_WEIGHT).otherwise(1) * F.col("texts"))
    proposed = (
        texts.where("proposes").select("stratum", "good", "texts", F.posexplode("exceeded").alias("number", "n"))
        .join(F.broadcast(grid), "number").where("step < n")
        .groupBy("stratum", "number", "step").agg(worth.alias("worth")).where("worth > 0")
        .groupBy("stratum", "number").agg(F.max_by("step", F.struct("worth", "step")).alias("step"))
        .groupBy("stratum").agg(F.collect_list(F.struct("number", "step")).alias("steps"))
    )
    # Relaxed by so many steps, the rules still reject a text; -1 if they never do.
    still = F.array_max(F.transform("steps", lambda rule: F.get("exceeded", rule["number"]) - rule["step"] - 1))
    relaxed = F.explode(F.sequence(F.lit(0), F.lit(max(map(len, CUTOFFS.values())))))
    tried = (
        texts.where("good and not proposes").join(proposed, "stratum")
        .groupBy("stratum", F.greatest(still, F.lit(-1)).alias("still")).agg(F.sum("texts").alias("texts"))
        .select("*", relaxed.alias("relaxed"))
        .groupBy("stratum", "relaxed")
        .agg(F.sum("texts").alias("n"), F.sum(F.when(F.col("still") >= F.col("relaxed"), F.col("texts"))
                                              .otherwise(0)).alias("lost"))
    )
    strata = max(1, proposed.count())
    chance = chance_of_at_most(F.col("lost"), F.col("n"), MAX_FALSE_REJECTION)
    passes = F.when(F.col("lost") < F.col("n") * MAX_FALSE_REJECTION, chance <= ERROR_PROBABILITY / strata)
    lenient_first = Window.partitionBy("stratum").orderBy(F.desc("relaxed"))
    strictest = (
        tried.withColumn("proven", F.min(F.coalesce(passes, F.lit(False))).over(lenient_first))
        .where("proven").groupBy("stratum").agg(F.min("relaxed").alias("relaxed"))
    )
    return saved(
        proposed.join(strictest, "stratum")
        .select("stratum", "relaxed", F.inline("steps")).withColumn("step", F.col("step") + F.col("relaxed"))
        .join(F.broadcast(grid), ["number", "step"])
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")),
        "cutoffs",
    )


def judge(measured: DataFrame, name: str, labels: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to the struct column ``name`` of measures.

    ``measured`` has ``doc_id``, ``lang`` and that column; ``labels`` has ``doc_id``
    and ``quality`` (1 good, 0 junk). A null language is a stratum of its own;
    labels without a document or a value have no say.
    """
    stratum = F.coalesce("lang", F.lit(""))
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    labelled = measured.select("doc_id", stratum.alias("stratum"), F.col(name).alias("m")).join(
        good, "doc_id")
    own, cutoffs = free_name(measured, "stratum"), free_name(measured, "cutoffs")
    proven = proven_cutoffs(labelled).select(
        F.col("stratum").alias(own), F.col("cutoffs").alias(cutoffs))
    m = F.col(name)
    exceeded = F.lit(False)
    for rule, value in _rule_values(m).items():
        exceeded = exceeded | F.coalesce(value > F.col(cutoffs)[rule], F.lit(False))
    return (
        measured.join(proven, stratum == F.col(own), "left")
        .withColumn(name, m.withField("base_failed", base_failed(m))
                    .withField("kept", ~base_failed(m) & ~exceeded))
        .drop(own, cutoffs)
    )


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the proven cutoffs, unchanged."""
    name = free_name(docs, "quality")
    measured = saved(docs.withColumn(name, measures(F.col("text"))), "measured")
    return judge(measured, name, labels).where(F.col(name)["kept"]).select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``, learnt from ``labels``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and two further measures. Null and
    empty texts have no words and fail. An empty table gives an empty result.
    """
    measured = saved(
        read_source(spark, folder, "documents")
        .select("doc_id", "lang", measures(F.col("text")).alias("quality")), "measured")
    labels = read_source(spark, folder, "labels")
    return judge(measured, "quality", labels).select("doc_id", "quality.*")
