"""What marketing campaigns achieve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorelake import config as C
from scorelake.operators.relational import in_span_before
from scorelake.plans.inputs import Panel

NO_CAMPAIGN = "(none)"


def reached_rows(spine: DataFrame, contacts: DataFrame, days: int = 30) -> DataFrame:
    """(tiers_client, periode_trt, rtc): the campaigns that contacted the customer within
    so many days before the row's cutoff."""
    # Repeats go before the join, so that a hot campaign is no larger than its customers' days.
    told = contacts.filter((F.col("rtc") != "") & F.col("contact_ts").isNotNull()).select("tiers_client", "rtc", "contact_ts").distinct()
    return (in_span_before(spine.select("tiers_client", "periode_trt", "cutoff"), told, "tiers_client", "cutoff", "contact_ts", days)
            .select("tiers_client", "periode_trt", "rtc").distinct())


def campaign_response(spark: SparkSession, root: str) -> DataFrame:
    """Subscription rates after each campaign, against customers whom none reached."""
    p = Panel(spark, root)
    spine = p.spine().filter(F.col("label").isNotNull() & (F.col("periode_trt") != C.SCORE_PERIOD))
    rows = spine.join(reached_rows(spine, p.contacts()), ["tiers_client", "periode_trt"], "left").select(
        F.coalesce("rtc", F.lit(NO_CAMPAIGN)).alias("rtc"), F.lit(1).alias("reached"), (F.col("label") == 1).cast("int").alias("subscribed"))
    always = spark.createDataFrame([(NO_CAMPAIGN, 0, 0)], "rtc string, reached int, subscribed int")
    rates = rows.union(always).groupBy("rtc").agg(F.sum("reached").alias("n_reached"), F.sum("subscribed").alias("n_subscribed")) \
        .withColumn("response_rate", F.try_divide("n_subscribed", "n_reached"))
    # One row per campaign.
    other = F.max(F.when(F.col("rtc") == NO_CAMPAIGN, F.col("response_rate"))).over(Window.partitionBy())
    return rates.withColumn("uplift", F.col("response_rate") - other)
