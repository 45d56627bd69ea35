"""Jobs that watch the monthly extracts: implausible values, histories, drift and arrears."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from scorelake import config as C
from scorelake.functions.dates import month_start
from scorelake.functions.parse import blank_to_null, parse_number, parse_timestamp
from scorelake.operators.cleaning import PLAUSIBLE_BOUNDS, value_check
from scorelake.operators.drift import population_shift
from scorelake.operators.history import next_month_state, versions
from scorelake.operators.relational import latest_per_key, union_all
from scorelake.session import folder_path
from scorelake.sources.readers import read_raw
from scorelake.sources.writers import store_table


def _month(period: str | Column) -> Column:
    """First day of a month given as MMYYYY; NULL for any other text."""
    text = F.trim(period)
    return F.when(text.rlike("^[0-9]{6}$"), month_start(text))


def plausibility_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Set aside rows of the profile and contract extracts with unreadable or implausible
    values, and report each rule's outcome.

    Accepted rows and quarantined ones, these with the names of their failing columns, are
    stored per table; a missing value is no failure.
    """
    reports = []
    for table, bounds in PLAUSIBLE_BOUNDS.items():
        raw = read_raw(spark, root, table)
        failing = F.filter(F.array(*[F.when(value_check(c, *b).isin("unreadable", "outside"), F.lit(c)) for c, b in bounds.items()]),
                           lambda name: name.isNotNull())
        judged = raw.withColumn("failing_columns", failing)
        bad = F.size("failing_columns") > 0
        store_table(judged.filter(~bad).drop("failing_columns"), folder_path(spark, root, "quarantine", table, "accepted"))
        store_table(judged.filter(bad), folder_path(spark, root, "quarantine", table, "quarantined"))
        outcomes = ["missing", "unreadable", "outside", "plausible"]
        counts = judged.agg(F.count_if(bad).alias("n_quarantined"), *[
            F.count_if(value_check(c, *b) == o).alias(f"{c}_{o}") for c, b in bounds.items() for o in outcomes])
        reports.append(counts.select(F.inline(F.array(*[F.struct(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), *[F.col(f"{c}_{o}").alias(f"n_{o}") for o in outcomes],
            F.col("n_quarantined")) for c in bounds]))))
    return union_all(reports)


HISTORY_STATE = ["id_tiers_siebel", "csp_mkt", "secteur_activite"]


def build_profile_history(raw: DataFrame) -> DataFrame:
    """Versions of each customer's CRM key, job class and sector.  Of several rows for a
    month the latest extraction counts, then the smallest state."""
    rows = raw.filter(F.col("tiers_client").isNotNull()).select(
        "tiers_client", _month("periode_trt").alias("month"), parse_timestamp("date_trt_extr").alias("date_trt_extr"),
        *[blank_to_null(c).alias(c) for c in HISTORY_STATE]).filter(F.col("month").isNotNull())
    months = latest_per_key(rows, ["tiers_client", "month"], [("date_trt_extr", True, True)])
    return versions(months, ["tiers_client"], "month", HISTORY_STATE)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The profile history, stored as a table."""
    history = build_profile_history(read_raw(spark, root, "customer_profiles"))
    return store_table(history, folder_path(spark, root, "layers", "profile_history"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each profile feature of the month to score has moved from the training
    months: NULL rates and the population stability index."""
    raw = read_raw(spark, root, "customer_profiles").filter(F.col("tiers_client").isNotNull())
    period = F.trim("periode_trt")
    group = F.when(period.isin(C.TRAIN_PERIODS), "train").when(period == C.SCORE_PERIOD, "score")
    rows = raw.select(group.alias("split"), *[parse_number(c).alias(c) for c in C.PROFILE_NUMBERS],
                      *[blank_to_null(c).alias(c) for c in C.PROFILE_CATEGORIES]).filter(F.col("split").isNotNull())
    return population_shift(rows, "split", "train", "score", C.PROFILE_NUMBERS, C.PROFILE_CATEGORIES)


def arrears_migration(spark: SparkSession, root: str) -> DataFrame:
    """How many contracts move between numbers of unpaid instalments from each labelled
    month to the next, or are gone."""
    unpaid = F.col("unpaid")
    bucket = (F.when(unpaid.isNull(), "unknown").when(unpaid < 1, "0").when(unpaid < 2, "1").when(unpaid < 3, "2").otherwise("3+"))
    months = (read_raw(spark, root, "credit_contracts").filter(F.col("tiers_client").isNotNull())
              .select(blank_to_null("ie_affaire").alias("contract"), _month("periode_trt").alias("month"),
                      parse_number("nb_impaye").alias("unpaid"))
              .filter(F.col("contract").isNotNull() & F.col("month").isNotNull())
              .groupBy("contract", "month").agg(F.max("unpaid").alias("unpaid"))
              .select("contract", "month", bucket.alias("bucket")))
    moves = (next_month_state(months, ["contract"], "month", "bucket", "gone")
             .select(F.date_format("month", "MMyyyy").alias("periode_trt"), F.col("bucket").alias("from_bucket"), "to_bucket")
             .filter(F.col("periode_trt").isin(C.LABELLED_PERIODS))
             .groupBy("periode_trt", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("n_contracts")))
    # A few dozen rows per month.
    before = F.sum("n_contracts").over(Window.partitionBy("periode_trt", "from_bucket"))
    return moves.withColumn("pct", F.round(100 * F.col("n_contracts") / before, 2))
