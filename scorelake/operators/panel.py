"""The customer-month panel: spine, ever-subscribed labels and the bridge
from CRM keys to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelake import config as C
from scorelake.functions.parse import parse_int, parse_timestamp


def spine(raw_flags: DataFrame) -> DataFrame:
    """One row per distinct (customer, trimmed period), both present.

    ``label`` is the highest integer flag of the pair and ``cutoff`` its
    latest parsed extraction time; repeated and re-extracted rows collapse.
    """
    return (raw_flags
            .filter(F.col("tiers_client").isNotNull() & F.col("periode_trt").isNotNull())
            .select("tiers_client", F.trim("periode_trt").alias("periode_trt"),
                    parse_int("flag_transfo").alias("label"),
                    parse_timestamp("date_trt_extr").alias("cutoff"))
            .groupBy("tiers_client", "periode_trt")
            .agg(F.max("label").alias("label"), F.max("cutoff").alias("cutoff")))


def labelled_rows(raw_flags: DataFrame, score_period: str = C.SCORE_PERIOD) -> DataFrame:
    """Label rows outside the month to score (repeats kept)."""
    return (raw_flags
            .filter(F.col("tiers_client").isNotNull() & F.col("periode_trt").isNotNull())
            .select("tiers_client", F.trim("periode_trt").alias("periode_trt"),
                    parse_int("flag_transfo").alias("label"))
            .filter(F.col("periode_trt") != score_period))


def ever_converted(raw_flags: DataFrame, score_period: str = C.SCORE_PERIOD) -> DataFrame:
    """Highest label per customer over the labelled months, and the number
    of distinct labelled periods of that customer."""
    return (labelled_rows(raw_flags, score_period)
            .groupBy("tiers_client")
            .agg(F.max("label").alias("ever_label"),
                 F.count_distinct("periode_trt").alias("n_periods")))


def ever_labels(raw_flags: DataFrame, score_period: str = C.SCORE_PERIOD) -> DataFrame:
    """Customers with a non-NULL ever-subscribed label."""
    return (labelled_rows(raw_flags, score_period).filter(F.col("label").isNotNull())
            .groupBy("tiers_client").agg(F.max("label").alias("ever_label")))


def never_converted(raw_flags: DataFrame, score_period: str = C.SCORE_PERIOD) -> DataFrame:
    """Customers with a 0 label and no 1 label in the labelled months.

    Written as an anti join against the converted customers, so a NULL key
    can never empty the result (the NOT IN trap)."""
    rows = labelled_rows(raw_flags, score_period).filter(F.col("label").isNotNull())
    converted = rows.filter(F.col("label") == 1).select("tiers_client")
    zeros = rows.filter(F.col("label") == 0).select("tiers_client").distinct()
    return zeros.join(converted, on="tiers_client", how="left_anti")


def crm_bridge(raw_profiles: DataFrame) -> DataFrame:
    """Distinct (customer, CRM key) pairs, both present, exactly as given."""
    return (raw_profiles
            .filter(F.col("tiers_client").isNotNull() & F.col("id_tiers_siebel").isNotNull())
            .select("tiers_client", "id_tiers_siebel").distinct())
