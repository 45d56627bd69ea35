"""Quality rules whose cutoffs come with a guarantee.

Conventional heuristics (repeated words, symbols, shouting, repeated lines) say
how far a text breaks the usual limits.  How far is too far is settled on labelled
documents: a cutoff is used only if an exact binomial test shows that it rejects
few good texts of its stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from scorelake.llm.common import read_table, stored

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[^#*$%&|<>]+"

# What usual web-text rules allow: symbols per word, share of words in repeated
# windows, share of repeated lines, share of capitals among ASCII letters.
LIMITS = {"symbols": 0.1, "repeats": 0.3, "lines": 0.3, "capitals": 0.3}
# Cutoffs on the largest value / limit, tried from the mildest.
CUTOFFS = [9.0, 6.0, 4.0, 3.0, 2.5, 2.0, 1.75, 1.5, 1.25, 1.0]
# Texts of up to so many words share a stratum.
STRATA = [200, 1000]
FALSE_REJECTIONS, ERROR = 0.05, 0.05


def repeated_words(words: str) -> Column:
    """Words in 3-word windows that occur twice or more, the first time included.

    Windows are sorted by hash, so that equal ones are neighbours."""
    return F.expr(f"""
        aggregate(array(array_sort(transform(slice({words}, 1, greatest(size({words}) - 2, 0)),
                    (w, i) -> struct(xxhash64(w, {words}[i + 1], {words}[i + 2]) as h, i as i)))),
            0L, (none, s) -> cast(size(array_distinct(flatten(transform(
                filter(s, (x, k) -> x.h = get(s, k - 1).h or x.h = get(s, k + 1).h),
                x -> array(x.i, x.i + 1, x.i + 2))))) as bigint))""")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Documents with their ``text`` replaced by counts, NULL as an empty text:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals, n_ascii_letters."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    letters = lambda kind: F.length(F.regexp_replace("_text", kind, "")).cast("long")
    return (docs.withColumn("_text", text)
            .withColumns({"_words": F.array_remove(F.split("_text", SPACE + "+"), ""), "_lines": lines})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": letters(SYMBOLS),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words("_words"),
                "n_capitals": letters("[^A-Z]+"),
                "n_ascii_letters": letters("[^A-Za-z]+"),
                "n_lines": F.size("_lines").cast("long")})
            .drop("text", "_text", "_words", "_lines"))


def excess() -> Column:
    """The largest of the rules' values, in units of their limits."""
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    values = {"symbols": share("n_symbols", "n_words"), "repeats": share("n_repeat_words", "n_words"),
              "lines": share("n_dup_lines", "n_lines"), "capitals": share("n_capitals", "n_ascii_letters")}
    return F.greatest(*(values[rule] / limit for rule, limit in LIMITS.items()))


def stratum() -> Column:
    return sum((F.col("n_words") > most).cast("int") for most in STRATA)


def binomial_tail(k: str, n: str, p: float) -> Column:
    """P(at most k of n) for a chance of p, exact: terms are added by their ratio,
    in logarithms so that none vanishes."""
    return F.expr(f"""
        aggregate(sequence(0L, {k}), struct({n} * ln(1 - {p}D) as term, cast(0 as double) as total),
            (a, i) -> struct(a.term + ln(({n} - i) / (i + 1D) * {p}D / (1 - {p}D)) as term, a.total + exp(a.term) as total),
            a -> a.total)""")


def safe_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """(stratum, cutoff) from labelled documents (stratum, excess, good).

    Tests each stratum's cutoffs in order, mildest first, and stops at the first
    that isn't shown to reject less than ``false_rejections`` of good texts; strata
    share ``error`` equally.  So with probability 1 - ``error`` every cutoff that
    passed keeps its promise, whichever is taken: the one with the fewest wrong
    verdicts, the mildest if equal.  A stratum with too few good documents gets none.
    """
    level = error / (len(STRATA) + 1)
    over = lambda kind: F.array(*(F.count_if(kind & (F.col("excess") > c)) for c in CUTOFFS))
    good = F.col("good")
    counts = labelled.groupBy("stratum").agg(F.count_if(good).alias("n"), F.arrays_zip(
        over(good).alias("k"), over(~good).alias("caught"), F.array(*map(F.lit, CUTOFFS)).alias("cutoff")).alias("at"))
    tested = (counts.select("stratum", "n", F.posexplode("at").alias("step", "at")).select("stratum", "n", "step", "at.*")
              .withColumn("safe", F.when(F.col("k") < F.col("n"), binomial_tail("k", "n", false_rejections) <= level)
                          .otherwise(False)))
    stop = tested.where("not safe").groupBy("stratum").agg(F.min("step").alias("stop"))
    return (tested.join(F.broadcast(stop), "stratum", "left").where("stop is null or step < stop")
            .groupBy("stratum").agg(F.max_by("cutoff", F.struct(F.col("caught") - F.col("k"), "cutoff")).alias("cutoff")))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge documents (doc_id, text) by rules calibrated on ``labels`` (doc_id,
    quality: 1 is good).

    Adds the counts of ``text_statistics``, base_failed (under 50 words, or over half
    of the words repeated) and kept.  Texts that fail the base never count in the
    calibration.  NULL and empty texts fail it.  Contradicting labels count as bad.  Documents without a label, and
    labels without a document or a value, only don't take part in the calibration.
    """
    counted = stored(text_statistics(docs.select("doc_id", "text"))
                     .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
                     .withColumns({"excess": excess(), "stratum": stratum()}), "quality")
    judged = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = safe_cutoffs(counted.where("not base_failed").join(judged, "doc_id"))
    return (counted.join(F.broadcast(cutoffs), "stratum", "left")  # a row per stratum
            .withColumn("kept", ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("excess") <= F.col("cutoff")))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "excess", "stratum", "cutoff")
