import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.operators import ranking
from scorelake.operators.evaluation import roc_auc
from scorelake.operators.relational import group_mode


def _force_buckets(monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(ranking, "SAMPLE_PER_BUCKET", 20)


def test_global_rank_matches_sort_across_buckets(spark, monkeypatch):
    _force_buckets(monkeypatch)
    rng = random.Random(3)
    rows = [(f"c{i:04d}", float(rng.choice([0.0, 0.5, 0.75, rng.random()])), rng.choice([0, 1])) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, score double, label int")
    out = ranking.global_rank(df, [-F.col("score"), F.col("k")], {"pos": F.col("label").cast("long")}).collect()
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = 0
    got = {r["k"]: (r["rank_no"], r["cum_pos"]) for r in out}
    for i, (k, _, lab) in enumerate(expect, start=1):
        cum += lab
        assert got[k] == (i, cum)


def test_exact_quantiles_match_numpy(spark, monkeypatch):
    _force_buckets(monkeypatch)
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=300), np.zeros(200), [5.0] * 3])
    df = spark.createDataFrame([(float(v), i % 2) for i, v in enumerate(vals)], "v double, g int")
    probs = [0.1, 0.25, 0.5, 0.9, 0.99]
    got = ranking.quantile_values(df, "v", probs)
    assert np.allclose(got, np.quantile(vals, probs))
    per = {(r["g"], r["p"]): r["q"] for r in ranking.exact_quantiles(df, "v", probs, groups=["g"]).collect()}
    for g in (0, 1):
        exp = np.quantile(vals[g::2], probs)
        assert np.allclose([per[(g, p)] for p in probs], exp)


def test_roc_auc_matches_pair_count(spark, monkeypatch):
    _force_buckets(monkeypatch)
    rng = random.Random(5)
    rows = [(round(rng.random(), 1), 1 if rng.random() < 0.2 else 0) for _ in range(400)]
    df = spark.createDataFrame(rows, "score double, label int")
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    u = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = roc_auc(df).collect()[0]["auc"]
    assert abs(got - u / (len(pos) * len(neg))) < 1e-12


def test_roc_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "score double, label int")
    assert roc_auc(df).collect()[0]["auc"] is None


def test_bins_never_fail_on_equal_edges(spark):
    df = spark.createDataFrame([(0.5,)] * 10, "s double")
    edges = ranking.quantile_values(df, "s", [i / 10 for i in range(1, 10)])
    assert {r[0] for r in df.select(ranking.bin_by_edges(F.col("s"), edges)).collect()} == {1}


def test_group_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("a", "Y"), ("a", "X"), ("a", None), ("a", ""), ("b", "Z"), ("b", "Z"), ("b", "A")],
                               "k string, v string")
    got = {r["k"]: r["v"] for r in group_mode(df, ["k"], "v").collect()}
    assert got == {"a": "X", "b": "Z"}


def test_interpolated_edge_between_equal_values_is_exact(spark):
    # 0.6667 * 0.7 + 0.6667 * 0.3 is not 0.6667 in floating point; the edge
    # must be, or tied scores would land in different deciles.
    vals = [0.1] * 3 + [0.6667] * 7 + [0.9] * 3
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    edges = ranking.quantile_values(df, "s", [i / 10 for i in range(1, 10)])
    assert all(e in (0.1, 0.6667, 0.9) or 0.1 < e < 0.9 for e in edges)
    assert edges[4] == 0.6667
    bins = {r[0] for r in df.filter("s = 0.6667").select(ranking.bin_by_edges(F.col("s"), edges)).collect()}
    assert len(bins) == 1


@pytest.mark.parametrize("p", [0.0, 0.5, 0.99, 1.0])
def test_column_quantiles_equal_sorting(spark, p):
    """Every column at once gives what sorting its values gives, without shuffling its rows."""
    rng = np.random.default_rng(5)
    columns = {"spread": rng.normal(0, 1e6, 501), "close": 1 + rng.integers(0, 9, 501) * 2.0 ** -52,
               "ties": rng.integers(-2, 3, 501) * 1.0, "signs": np.where(rng.random(501) < 0.5, -0.0, 0.0)}
    gaps = {c: [None if (i + k) % 7 == 0 else float(v) for i, v in enumerate(x)] for k, (c, x) in enumerate(columns.items())}
    rows = [(*r, None, 3.5 if i == 8 else None) for i, r in enumerate(zip(*gaps.values()))]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "empty", "single"])).repartition(3)
    found = ranking.column_quantiles(df, df.columns, p)
    for c, values in gaps.items():
        x = sorted(v for v in values if v is not None)
        at = (len(x) - 1) * p
        low, high = x[math.floor(at)], x[math.ceil(at)]
        assert found[c] == low + (high - low) * (at - math.floor(at))
    assert found["empty"] is None and found["single"] == 3.5


def test_column_quantiles_order_special_numbers(spark):
    """NaN is the largest number, infinities come next to it and first."""
    df = spark.createDataFrame([(x,) for x in (math.nan, -math.inf, 1.0, math.inf, -1.0)], "x double")
    assert [ranking.column_quantiles(df, ["x"], p)["x"] for p in (0.25, 0.5)] == [-1.0, 1.0]
    assert math.isnan(ranking.column_quantiles(df, ["x"], 1.0)["x"])
