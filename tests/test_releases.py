"""Stored layers change together or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from scorelake.plans import cleaning
from scorelake.sources.readers import read_raw
from scorelake.sources.releases import Releases
from scorelake.sources.schemas import raw_schema


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_parts_keep_their_values(spark, tmp_path):
    odd = [None, "", " ", "012025", "a/b=c", "x%41{y}", "é:?*", "tab\there", ".hidden", "_hidden"]
    table = spark.createDataFrame(list(enumerate(odd)), "n int, period string")
    releases = Releases(spark, str(tmp_path))
    assert releases.newest() == (0, {})
    assert releases.publish({"t": releases.write(table, F.col("period"))}) == 1
    assert rows_of(releases.read(releases.newest()[1]["t"])) == rows_of(table)


def test_readers_see_all_old_or_all_new_tables(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    old, new = (spark.createDataFrame([(k,)], "n int") for k in (1, 2))
    releases.publish({t: releases.write(old) for t in "ab"})
    stored = releases.write(new)  # a stop here leaves the former release
    number, tables = releases.newest()
    assert number == 1 and [releases.read(tables[t]).first().n for t in "ab"] == [1, 1]
    assert releases.publish({"a": stored, "b": releases.write(new)}) == 2
    assert [releases.read(t).first().n for t in releases.newest()[1].values()] == [2, 2]
    assert [releases.read(t).first().n for t in tables.values()] == [1, 1]


@pytest.fixture
def extracts(spark, data_dir, tmp_path):
    """A copy of the smallest extracts that tests may change."""
    def write(**changes):
        for name in ["subscription_flags", "customer_profiles", "credit_contracts", "marketing_contacts", "service_requests",
                     "complaint_tickets", "info_requests"]:
            table = read_raw(spark, os.path.join(data_dir, "sf0.001"), name)
            changes.get(name, lambda t: t)(table).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
        return folder
    folder = str(tmp_path / "extracts")
    return write


def test_raw_copy_keeps_every_row(spark, extracts, tmp_path):
    blank = lambda t: t.withColumn("periode_trt", F.when(F.rand(1) < 0.1, "").when(F.rand(2) < 0.1, None).otherwise(F.col("periode_trt")))
    root = extracts(subscription_flags=blank)
    copied = ["subscription_flags", "marketing_contacts"]
    for _ in range(2):
        counts = {r.table_name: r.row_count for r in cleaning.ingest_raw(spark, root, str(tmp_path / "raw"), copied).collect()}
    for t in copied:
        stored = spark.read.schema(raw_schema(t)).parquet(str(tmp_path / "raw" / t)).select(*raw_schema(t).names)
        assert rows_of(stored) == rows_of(read_raw(spark, root, t)) and counts[t] == stored.count()


def gate(spark, rows):
    table = spark.createDataFrame(rows, "tiers_client string, periode_trt string, label int, cutoff string")
    report = cleaning.quality_gate(table, {"duplicate_keys": 0, "periods": 2})
    return {r.check_name: (r.observed, r.expected, r.passed) for r in report.collect()}, cleaning.passes(report)


def test_quality_gate_by_hand(spark):
    rows = [("1", "012025", 1, "a"), ("1", "012025", 1, "a"), ("2", "012025", None, None), ("2", "012025", None, None), ("1", "022025", 0, "b")]
    assert gate(spark, rows) == ({"rows": (3, None, None), "positives": (1, None, None), "duplicate_keys": (0, 0, True),
                                  "periods": (2, 2, True)}, True)
    report, passed = gate(spark, rows + [("2", "012025", 0, None), ("1", "022025", 0, "c")])
    assert report["duplicate_keys"] == (2, 0, False) and not passed
    assert gate(spark, [])[0]["rows"] == (0, None, None)
