"""Outputs keep their values and don't disturb each other."""

from pyspark.sql import functions as F

from scorelake.ml.training import training_rows
from scorelake.operators.screening import point_biserial
from scorelake.session import folder_path
from scorelake.sources.writers import csv_write


def test_export_keeps_padding_and_blanks(spark, tmp_path):
    ids = spark.createDataFrame([(" 001 ", 1), ("", 2), (None, 3)], "tiers_client string, n int")
    csv_write(ids, str(tmp_path / "ids"))
    lines = sorted(line for part in (tmp_path / "ids").glob("part-*") for line in part.read_text().splitlines())
    assert [line for line in lines if line != "tiers_client,n"] == [" 001 ,1", '"",2', ",3"]


def test_each_folder_has_its_own_outputs(spark):
    assert folder_path(spark, "/a", "layers", "raw") != folder_path(spark, "/b", "layers", "raw")


def test_perfect_correlation(spark):
    rows = [("f", float(k % 2), k % 2) for k in range(20)]
    row = point_biserial(spark.createDataFrame(rows, "feature string, value double, label int")).first()
    assert abs(row.r - 1) < 1e-9 and row.p_value < 1e-9


def test_training_layout_ignores_arrival(spark):
    rows = spark.range(500).select(F.col("id").cast("string").alias("tiers_client"), F.lit("012025").alias("periode_trt"))
    shuffled = rows.repartition(7).orderBy(F.rand(3))
    assert training_rows(rows).collect() == training_rows(shuffled).collect()
