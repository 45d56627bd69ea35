"""Ingest and cleaning jobs: raw copy, typed layers, audits and the panel's
label-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from scorelake import config as C
from scorelake.operators import cleaning, panel
from scorelake.operators.relational import hash_order, union_all
from scorelake.plans.inputs import Panel
from scorelake.session import folder_path
from scorelake.sources.readers import read_raw
from scorelake.sources.releases import part_name
from scorelake.sources.schemas import CENSUS_KEYS, PANEL_TABLES, RAW_COLUMNS, RAW_TABLES, raw_schema
from scorelake.sources.writers import parquet_write, store_table


def clean_spine(spark: SparkSession, root: str) -> DataFrame:
    """Typed label table."""
    return cleaning.clean_spine(read_raw(spark, root, "subscription_flags"))


def clean_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Typed profile snapshots."""
    return cleaning.clean_profiles(read_raw(spark, root, "customer_profiles"))


def clean_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Typed contract snapshots."""
    return cleaning.clean_contracts(read_raw(spark, root, "credit_contracts"))


def clean_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Typed marketing contacts."""
    return cleaning.clean_contacts(read_raw(spark, root, "marketing_contacts"))


def clean_service(spark: SparkSession, root: str) -> DataFrame:
    """Valid service-request copies."""
    return cleaning.clean_tickets(read_raw(spark, root, "service_requests"))


def clean_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Valid complaint copies."""
    return cleaning.clean_tickets(read_raw(spark, root, "complaint_tickets"))


def clean_inquiries(spark: SparkSession, root: str) -> DataFrame:
    """Valid information-request copies."""
    return cleaning.clean_tickets(read_raw(spark, root, "info_requests"))


CLEANERS = {
    "subscription_flags": cleaning.clean_spine,
    "customer_profiles": cleaning.clean_profiles,
    "credit_contracts": cleaning.clean_contracts,
    "marketing_contacts": cleaning.clean_contacts,
    "service_requests": cleaning.clean_tickets,
    "complaint_tickets": cleaning.clean_tickets,
    "info_requests": cleaning.clean_tickets,
}


def ingest_raw(spark: SparkSession, root: str, target: str, tables=RAW_TABLES) -> DataFrame:
    """Copy raw tables unchanged into ``target`` (one folder per table),
    partitioned by period where the table has one, and return the row-count
    manifest plus a 'total' row.  A rerun overwrites.  The period stays in the
    files too: as a folder's name alone, a blank one would come back as NULL.

    Counts come from the stored copy, so the manifest describes what was
    written.
    """
    counts = []
    for t in tables:
        df = read_raw(spark, root, t)
        path = f"{target}/{t}"
        if "periode_trt" in RAW_COLUMNS[t]:
            parquet_write(df.withColumn("part", part_name(F.col("periode_trt"))), path, partition_by=["part"])
        else:
            parquet_write(df, path)
        stored = spark.read.schema(raw_schema(t)).parquet(path)
        counts.append(stored.select(F.lit(t).alias("table_name"),
                                    F.count(F.lit(1)).alias("row_count")).groupBy("table_name")
                      .agg(F.sum("row_count").alias("row_count")))
    manifest = union_all(counts)
    total = manifest.groupBy().agg(F.sum("row_count").alias("row_count")) \
        .select(F.lit("total").alias("table_name"), "row_count")
    return union_all([manifest, total]).select("table_name", F.col("row_count").cast("long"))


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw layer copy of the eight extracts into the shared work folder."""
    return ingest_raw(spark, root, folder_path(spark, root, "layers", "raw"))


def clean_layers(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write one cleaned, typed table per raw panel table, and report rows
    before, after and removed per table (counted on the stored output)."""
    rows = []
    for t in PANEL_TABLES:
        raw = read_raw(spark, root, t)
        cleaned = CLEANERS[t](raw)
        path = f"{target}/{t}"
        parquet_write(cleaned, path)
        before = raw.count()
        after = spark.read.parquet(path).count()
        rows.append((t, before, after, before - after))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long, rows_removed long")


def raw_clean_audit(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned layer in the shared work folder, with its audit."""
    return clean_layers(spark, root, folder_path(spark, root, "layers", "clean"))


def table_census(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, distinct keys and NULL keys of each raw panel table
    (one aggregation per table)."""
    parts = []
    for t in PANEL_TABLES:
        key = CENSUS_KEYS[t]
        df = read_raw(spark, root, t)
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"),
                            F.count_distinct(key).alias("n_distinct_keys"),
                            F.count_if(F.col(key).isNull()).alias("n_null_keys"))
                     .select(F.lit(t).alias("table_name"), "n_rows",
                             F.lit(len(RAW_COLUMNS[t])).alias("n_columns"),
                             "n_distinct_keys", "n_null_keys"))
    return union_all(parts)


def crm_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (customer, CRM key) pairs."""
    return panel.crm_bridge(read_raw(spark, root, "customer_profiles"))


def never_converted(spark: SparkSession, root: str) -> DataFrame:
    """Customers with a 0 label and no 1 label."""
    return panel.never_converted(read_raw(spark, root, "subscription_flags"))


def ever_converted(spark: SparkSession, root: str) -> DataFrame:
    """Highest label and labelled-period count per customer."""
    return panel.ever_converted(read_raw(spark, root, "subscription_flags"))


def share_of_total(spark: SparkSession, root: str) -> DataFrame:
    """Spine rows per period as a percentage of all spine rows."""
    per = Panel(spark, root).spine().groupBy("periode_trt").agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per period (thirteen): the grand total is a window over them.
    tot = F.sum("n_rows").over(Window.partitionBy())
    return per.select("periode_trt", "n_rows", F.round(100 * F.col("n_rows") / tot, 2).alias("pct_of_total"))


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Positives, negatives, rate, imbalance and customers per period, plus
    an 'ALL' row that counts each customer once."""
    sp = Panel(spark, root).spine().filter(F.col("label").isNotNull())

    def stats(df, period_col):
        return df.groupBy(period_col).agg(
            F.count_if(F.col("label") == 1).alias("positives"),
            F.count_if(F.col("label") == 0).alias("negatives"),
            F.count_distinct("tiers_client").alias("customers"))
    per = stats(sp, "periode_trt")
    overall = stats(sp.withColumn("__all", F.lit("ALL")), "__all").withColumnRenamed("__all", "periode_trt")
    both = union_all([per, overall])
    tot = F.col("positives") + F.col("negatives")
    return both.select("periode_trt", "positives", "negatives",
                       F.when(tot > 0, F.round(100 * F.col("positives") / tot, 4)).alias("pct_positive"),
                       F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("imbalance"),
                       "customers")


def temporal_split_rows(sp: DataFrame) -> DataFrame:
    """Assign spine rows to train / validation / test / score by month;
    other months are left out."""
    split = (F.when(F.col("periode_trt").isin(C.TRAIN_PERIODS), "train")
             .when(F.col("periode_trt") == C.VALIDATION_PERIOD, "validation")
             .when(F.col("periode_trt") == C.TEST_PERIOD, "test")
             .when(F.col("periode_trt") == C.SCORE_PERIOD, "score"))
    return sp.withColumn("split", split).filter(F.col("split").isNotNull())


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Split assignment stored partitioned by split (keys kept) and read
    back from storage."""
    rows = temporal_split_rows(Panel(spark, root).spine()).select("tiers_client", "periode_trt", "label", "split")
    path = folder_path(spark, root, "layers", "splits")
    return store_table(rows, path, partition_by=["split"])


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced weights and positive-weight formulas from the training
    months' negatives-to-positives ratio r = floor(n0 / n1)."""
    sp = Panel(spark, root).spine().filter(F.col("periode_trt").isin(C.TRAIN_PERIODS) & F.col("label").isNotNull())
    c = sp.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1"))
    n0, n1 = F.col("n0"), F.col("n1")
    r = F.floor(n0 / n1).cast("double")
    n = (n0 + n1).cast("double")
    schemes = [("balanced", n / (2 * n0), n / (2 * n1)), ("r", F.lit(1.0), r),
               ("r_075", F.lit(1.0), 0.75 * r), ("r_050", F.lit(1.0), 0.5 * r),
               ("r_025", F.lit(1.0), 0.25 * r), ("sqrt10", F.lit(1.0), 10 * F.sqrt(r)),
               ("sqrt", F.lit(1.0), F.sqrt(r)), ("cbrt", F.lit(1.0), F.cbrt(r)),
               ("log", F.lit(1.0), F.log(r))]
    arr = F.array(*[F.struct(F.lit(s).alias("scheme"), wn.cast("double").alias("weight_negative"),
                             wp.cast("double").alias("weight_positive")) for s, wn, wp in schemes])
    return c.filter(F.col("n1") > 0).select(F.inline(arr))


def quality_gate(spine_rows: DataFrame, expected: dict) -> DataFrame:
    """Checks on the rows (tiers_client, periode_trt, label, cutoff) that fix the mart's
    grain: rows, positives, customer-months with conflicting rows, and distinct periods,
    against expected values.  Equal rows count once."""
    per_key = spine_rows.distinct().groupBy("tiers_client", "periode_trt").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives"))
    observed = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
                           F.count_if(F.col("n") > 1).alias("duplicate_keys"), F.count_distinct("periode_trt").alias("periods"))
    checks = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("observed"),
                                F.lit(expected.get(c)).cast("long").alias("expected"))
                       for c in ["rows", "positives", "duplicate_keys", "periods"]])
    return observed.select(F.inline(checks)).withColumn("passed", F.col("observed") == F.col("expected"))


def passes(report: DataFrame) -> bool:
    """Whether no check with an expected value failed."""
    return report.filter(~F.col("passed")).isEmpty()


def mart_quality_gate(spark: SparkSession, root: str, rows: int | None = None, positives: int | None = None) -> DataFrame:
    """Report on the label table: no customer-month may have conflicting cutoffs or labels,
    and 13 periods must be there.  No mart is stored or published when a check fails."""
    raw = read_raw(spark, root, "subscription_flags")
    spine = (raw.filter(F.col("tiers_client").isNotNull() & F.col("periode_trt").isNotNull())
             .select("tiers_client", F.trim("periode_trt").alias("periode_trt"),
                     cleaning.parse_int("flag_transfo").alias("label"), cleaning.parse_timestamp("date_trt_extr").alias("cutoff")))
    return quality_gate(spine, {"rows": rows, "positives": positives, "duplicate_keys": 0, "periods": 13})


def case_control_sample(spark: SparkSession, root: str, n_controls: int = 5000, seed: int = 42) -> DataFrame:
    """Every ever-subscriber plus a seeded hash sample of customers who never
    subscribed; depends only on seed and keys."""
    ev = panel.ever_labels(read_raw(spark, root, "subscription_flags"))
    cases = ev.filter(F.col("ever_label") == 1)
    controls = (ev.filter(F.col("ever_label") == 0)
                .orderBy(hash_order(seed, "tiers_client"), F.col("tiers_client")).limit(n_controls))
    return union_all([cases, controls]).select("tiers_client", F.col("ever_label").cast("int"))
