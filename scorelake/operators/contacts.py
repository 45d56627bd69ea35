"""Marketing-contact features.

Contacts are first collapsed to one row per (customer, contact time) with
partial sums, so a customer contacted thousands of times (or a hot
campaign) never reaches the join as thousands of rows.  The point-in-time
join then pairs each spine row only with that customer's distinct contact
times strictly before its cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelake.functions.dates import calendar_days, elapsed_days
from scorelake.operators.relational import point_in_time_join


def contact_days(contacts: DataFrame) -> DataFrame:
    """Cleaned contacts collapsed per (customer, parsed contact time)."""
    voice = F.upper(F.col("flag_canal")) == "VOICE"
    return (contacts.filter(F.col("contact_ts").isNotNull())
            .groupBy("tiers_client", "contact_ts")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count("rtc").alias("n_rtc"),
                 F.sum("nb_sms_recu_j").alias("sms"),
                 F.sum("nb_sms_failed_j").alias("sms_failed"),
                 F.sum("nb_appels_recu_msgvocale_j").alias("voice"),
                 F.sum("nb_appels_failed_msgvocale_j").alias("voice_failed"),
                 F.max(F.when(voice, 1).otherwise(0)).alias("any_voice")))


def campaign_first_contact(contacts: DataFrame) -> DataFrame:
    """First contact time of each (customer, campaign)."""
    return (contacts.filter(F.col("rtc").isNotNull() & F.col("contact_ts").isNotNull())
            .groupBy("tiers_client", "rtc").agg(F.min("contact_ts").alias("first_ts")))


def contacts_before_cutoff(spine: DataFrame, contacts: DataFrame) -> DataFrame:
    """Number of contact rows strictly before each spine row's cutoff
    (repeats counted).  Returns spine keys + ``n_contacts``."""
    days = contact_days(contacts).select("tiers_client", "contact_ts", "n_rows")
    j = point_in_time_join(spine.select("tiers_client", "periode_trt", "cutoff"), days,
                           "tiers_client", "cutoff", "contact_ts", how="inner")
    k = j.groupBy("tiers_client", "periode_trt").agg(F.sum("n_rows").alias("n_contacts"))
    return (spine.select("tiers_client", "periode_trt").join(k, ["tiers_client", "periode_trt"], "left")
            .withColumn("n_contacts", F.coalesce("n_contacts", F.lit(0)).cast("long")))


def contact_features(spine: DataFrame, contacts: DataFrame) -> DataFrame:
    """Marketing exposure of each spine row before its cutoff.

    With no earlier contact, counts and the voice flag are 0 while sums and
    the span are NULL.  Contacts at or after the cutoff change nothing.
    """
    keys = ["tiers_client", "periode_trt"]
    base = spine.select("tiers_client", "periode_trt", "cutoff")
    j = point_in_time_join(base, contact_days(contacts), "tiers_client", "cutoff", "contact_ts",
                           how="inner")
    per_row = j.groupBy(*keys).agg(
        F.sum("n_rtc").alias("nb_contacts_total"),
        F.count(F.lit(1)).alias("nb_jours_cibles"),
        elapsed_days(F.min("contact_ts"), F.max("contact_ts")).alias("duree_ciblage_jours"),
        F.sum("sms").alias("nb_sms_total"), F.sum("sms_failed").alias("nb_sms_failed"),
        F.sum("voice").alias("nb_voice_total"), F.sum("voice_failed").alias("nb_voice_failed"),
        F.max("any_voice").alias("flag_canal_voice"))
    camp = point_in_time_join(base, campaign_first_contact(contacts), "tiers_client", "cutoff",
                              "first_ts", how="inner")
    n_camp = camp.groupBy(*keys).agg(F.count(F.lit(1)).alias("nb_campagnes"))
    out = base.drop("cutoff").join(n_camp, keys, "left").join(per_row, keys, "left")
    return out.select(
        *keys,
        F.coalesce("nb_campagnes", F.lit(0)).cast("long").alias("nb_campagnes"),
        F.coalesce("nb_contacts_total", F.lit(0)).cast("long").alias("nb_contacts_total"),
        F.coalesce("nb_jours_cibles", F.lit(0)).cast("long").alias("nb_jours_cibles"),
        F.col("duree_ciblage_jours").cast("long"),
        "nb_sms_total", "nb_sms_failed", "nb_voice_total", "nb_voice_failed",
        F.coalesce("flag_canal_voice", F.lit(0)).cast("int").alias("flag_canal_voice"))


def contact_lifetime(contacts: DataFrame, with_days: bool = False) -> DataFrame:
    """Lifetime exposure per customer over all contacts, whatever their date:
    rows, campaigns, SMS and voice sums with NULL as 0, channel flags and
    the SMS failure rate (100 x failed / received).  ``with_days`` adds the
    distinct contact times and the calendar days from first to last."""
    ch = F.upper(F.col("flag_canal"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    agg = contacts.groupBy("tiers_client").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count_distinct("rtc").alias("n_campaigns"),
        F.sum(z("nb_sms_recu_j")).alias("nb_sms_total"),
        F.sum(z("nb_sms_failed_j")).alias("nb_sms_failed"),
        F.sum(z("nb_appels_recu_msgvocale_j")).alias("nb_voice_total"),
        F.sum(z("nb_appels_failed_msgvocale_j")).alias("nb_voice_failed"),
        F.max(F.when(ch == "SMS", 1).otherwise(0)).alias("flag_sms"),
        F.max(F.when(ch == "VOICE", 1).otherwise(0)).alias("flag_voice"),
        *[F.count_distinct("contact_ts").alias("n_contact_days"),
          calendar_days(F.min("contact_ts"), F.max("contact_ts")).alias("contact_span_days")][:2 * with_days])
    rate = F.when(F.col("nb_sms_total") != 0,
                  F.round(100 * F.col("nb_sms_failed") / F.col("nb_sms_total"), 2))
    return agg.select("tiers_client", "n_contacts", "n_campaigns", "nb_sms_total", "nb_sms_failed",
                      "nb_voice_total", "nb_voice_failed", F.col("flag_sms").cast("int"),
                      F.col("flag_voice").cast("int"), rate.alias("sms_failure_rate"),
                      *["n_contact_days", "contact_span_days"][:2 * with_days])
