from pyspark.sql import functions as F

from scorelake.operators.aggregates import (any_flags, conditional_measures, distinct_counts, group_summary,
                                            share_within_group)


def _df(spark):
    rows = [("a", "x", 1.0), ("a", "y", None), ("a", "x", 3.0), ("b", None, 5.0)]
    return spark.createDataFrame(rows, "k string, c string, v double")


def test_group_summary_null_handling(spark):
    got = {r["k"]: r for r in group_summary(_df(spark), ["k"], {"v": ("skip", False)}).collect()}
    assert got["a"]["n_rows"] == 3 and got["a"]["skip_avg"] == 2.0
    z = {r["k"]: r for r in group_summary(_df(spark), ["k"], {"v": ("zero", True)}).collect()}
    assert abs(z["a"]["zero_avg"] - 4.0 / 3) < 1e-12 and z["a"]["zero_min"] == 0.0


def test_distinct_any_and_conditional(spark):
    df = _df(spark)
    d = {r["k"]: r["n_c"] for r in distinct_counts(df, ["k"], {"n_c": "c"}).collect()}
    assert d == {"a": 2, "b": 0}
    f = {r["k"]: r["has_y"] for r in any_flags(df, ["k"], {"has_y": F.col("c") == "y"}).collect()}
    assert f == {"a": 1, "b": 0}
    m = {r["k"]: tuple(r)[1:] for r in conditional_measures(df, ["k"], {"x": (F.col("c") == "x", "v")}).collect()}
    assert m["a"] == (2, 4.0, 2.0) and m["b"] == (0, None, None)


def test_share_within_group(spark):
    counts = spark.createDataFrame([("g1", 1), ("g1", 3), ("g2", 5)], "g string, n long")
    got = sorted((r["g"], r["pct_within_group"]) for r in share_within_group(counts, "g", "n").collect())
    assert got == [("g1", 25.0), ("g1", 75.0), ("g2", 100.0)]
