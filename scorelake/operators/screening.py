"""Statistical screening of candidate features against a 0/1 label.

Inputs are in long form, (feature, value, label), so one job tests every
feature at once.  Spark computes counts, means, variances and rank sums per
feature; p-values are then computed on the single row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType, StringType, LongType

from scorelake.functions.distributions import (chi2_p_udf, nan_to_null, normal_p_udf, shapiro_wilk,
                                               student_p_udf)
from scorelake.operators.ranking import exact_quantiles, prefix_sums



def to_long(df: DataFrame, cols: list[str], label: str = "ever_label", cast: str | None = "double") -> DataFrame:
    """(feature, value, label) rows from a wide screening table."""
    vals = [(F.col(c).cast(cast) if cast else F.col(c)) for c in cols]
    arr = F.array(*[F.struct(F.lit(c).alias("feature"), v.alias("value")) for c, v in zip(cols, vals)])
    return df.select(F.col(label).alias("label"), F.inline(arr))


def strength(r) -> F.Column:
    a = F.abs(r)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(a > 0.3, "strong") \
        .when(a > 0.1, "moderate").otherwise("weak")


def t_test(long: DataFrame) -> DataFrame:
    """Two-sided Student t with pooled variance, class 0 minus class 1."""
    v, y = F.col("value"), F.col("label")
    agg = long.filter(v.isNotNull()).groupBy("feature").agg(
        F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"),
        F.avg(F.when(y == 0, v)).alias("mean0"), F.avg(F.when(y == 1, v)).alias("mean1"),
        F.var_samp(F.when(y == 0, v)).alias("v0"), F.var_samp(F.when(y == 1, v)).alias("v1"))
    n0, n1 = F.col("n0"), F.col("n1")
    sp2 = ((n0 - 1) * F.col("v0") + (n1 - 1) * F.col("v1")) / (n0 + n1 - 2)
    ok = (n0 >= 2) & (n1 >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("mean0") - F.col("mean1")) / F.sqrt(sp2 * (1.0 / n0 + 1.0 / n1)))
    out = agg.select("feature", "n0", "n1", "mean0", "mean1", t.alias("t"),
                     (n0 + n1 - 2).cast("long").alias("df"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(),
                                            nan_to_null(student_p_udf(F.col("t"), F.col("df").cast("double")))))


def mann_whitney(long: DataFrame) -> DataFrame:
    """Two-sided Mann-Whitney U of class 0 with mid-ranks, normal
    approximation with tie and continuity corrections."""
    v, y = F.col("value"), F.col("label")
    counts = long.filter(v.isNotNull() & y.isin(0, 1)).groupBy("feature", "value").agg(
        F.count_if(y == 0).alias("c0"), F.count_if(y == 1).alias("c1"))
    counts = counts.withColumn("c", F.col("c0") + F.col("c1"))
    cum = prefix_sums(counts, [F.col("value")], {"c": F.col("c")}, groups=["feature"])
    midrank = (F.col("cum_c") - F.col("c")) + (F.col("c") + 1) / 2.0
    agg = cum.groupBy("feature").agg(
        F.sum("c0").alias("n0"), F.sum("c1").alias("n1"),
        F.sum(F.col("c0") * midrank).alias("r0"),
        F.sum(F.pow(F.col("c"), 3) - F.col("c")).alias("ties"))
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    u0 = F.col("r0") - n0 * (n0 + 1) / 2
    ok = (F.col("n0") > 0) & (F.col("n1") > 0)
    var = n0 * n1 / 12.0 * ((n + 1) - F.col("ties") / (n * (n - 1)))
    z = F.when(ok & (var > 0), (F.abs(u0 - n0 * n1 / 2) - 0.5) / F.sqrt(var))
    out = agg.select("feature", F.col("n0").cast("long"), F.col("n1").cast("long"),
                     F.when(ok, u0).alias("u0"), z.alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), F.least(
        F.lit(1.0), nan_to_null(normal_p_udf(F.greatest(F.col("z"), F.lit(0.0)))))))


def chi_square(long: DataFrame, yates_two_levels: bool = True) -> DataFrame:
    """Chi-square test of each categorical feature (NULL a level) against
    the label, from cell counts and margins; Yates correction for two
    levels.  Returns feature, n, n_levels, chi2, df, p_value."""
    y = F.col("label")
    cells = long.filter(y.isin(0, 1)).groupBy("feature", "value").agg(
        F.count_if(y == 0).alias("o0"), F.count_if(y == 1).alias("o1"))
    marg = cells.groupBy("feature").agg(F.sum("o0").alias("m0"), F.sum("o1").alias("m1"),
                                        F.count(F.lit(1)).alias("n_levels"))
    j = cells.join(marg, "feature")
    n = F.col("m0") + F.col("m1")
    rt = F.col("o0") + F.col("o1")
    corr = F.when((F.col("n_levels") == 2) & F.lit(yates_two_levels), 0.5).otherwise(0.0)

    def term(o, m):
        e = rt * F.col(m) / n
        d = F.greatest(F.abs(F.col(o) - e) - corr, F.lit(0.0))
        return F.when(e > 0, d * d / e).otherwise(0.0)
    agg = j.groupBy("feature", "n_levels", "m0", "m1").agg(F.sum(term("o0", "m0") + term("o1", "m1")).alias("chi2"))
    ok = (F.col("n_levels") >= 2) & (F.col("m0") > 0) & (F.col("m1") > 0)
    out = agg.select("feature", (F.col("m0") + F.col("m1")).cast("long").alias("n"),
                     F.col("n_levels").cast("long"), F.when(ok, F.col("chi2")).alias("chi2"),
                     F.when(ok, F.col("n_levels") - 1).otherwise(0).cast("long").alias("df"))
    return out.withColumn("p_value", F.when(F.col("chi2").isNotNull(),
                                            nan_to_null(chi2_p_udf(F.col("chi2"), F.col("df").cast("double")))))


def cramers_v(chi: DataFrame) -> DataFrame:
    """Cramér's V from a chi-square result (two label classes)."""
    v = F.when(F.col("chi2").isNotNull() & (F.col("n") > 0), F.sqrt(F.col("chi2") / F.col("n")))
    st = F.when(v.isNull(), F.lit(None).cast("string")).when(v > 0.3, "strong").when(v > 0.1, "moderate") \
        .otherwise("weak")
    return chi.select("feature", v.alias("v"), st.alias("strength"))


def _pearson_with_label(filled: DataFrame, value: str) -> DataFrame:
    x, y = F.col(value), F.col("label").cast("double")
    agg = filled.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))))
    return agg.select("feature", "n", r.alias("r"))


def _r_pvalue(r, n):
    t = r * F.sqrt(F.try_divide(n - 2, 1 - r * r))  # NULL for a perfect correlation
    return F.when(r.isNotNull() & (n > 2),
                  F.when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(
                      nan_to_null(student_p_udf(t, (n - 2).cast("double")))))


def point_biserial(long: DataFrame, fill: str = "median") -> DataFrame:
    """Pearson r of each numeric feature with the label after filling NULL
    with the feature's median (or 0), and its two-sided p-value."""
    d = long.filter(F.col("label").isin(0, 1))
    if fill == "median":
        med = exact_quantiles(d, "value", [0.5], groups=["feature"]).select("feature", F.col("q").alias("__m"))
        # One row per feature.
        d = d.join(F.broadcast(med), "feature", "left").withColumn(
            "__fill", F.coalesce("__m", F.lit(0.0)))
    else:
        d = d.withColumn("__fill", F.lit(0.0))
    filled = d.withColumn("__x", F.coalesce(F.col("value"), F.col("__fill")))
    fills = d.groupBy("feature").agg(F.first("__fill").alias("fill_value"))
    pr = _pearson_with_label(filled, "__x").join(fills, "feature", "left")
    return pr.select("feature", "n", "fill_value", "r", _r_pvalue(F.col("r"), F.col("n")).alias("p_value"),
                     strength(F.col("r")).alias("strength"))


def missing_indicator(long: DataFrame) -> DataFrame:
    """Point-biserial r of each feature's is-NULL indicator with the label."""
    d = long.filter(F.col("label").isin(0, 1)).withColumn(
        "__x", F.when(F.col("value").isNull(), 1.0).otherwise(0.0))
    pr = _pearson_with_label(d, "__x")
    nn = d.groupBy("feature").agg(F.sum("__x").cast("long").alias("n_null"))
    return pr.join(nn, "feature").select("feature", "n", "n_null", "r",
                                         _r_pvalue(F.col("r"), F.col("n")).alias("p_value"),
                                         strength(F.col("r")).alias("strength"))


def missingness_bias(long: DataFrame) -> DataFrame:
    """NULL rate per class, their gap, and the Yates-corrected chi-square of
    is-NULL against the label (chi2 0, p 1 when degenerate)."""
    y = F.col("label")
    isn = F.col("value").isNull()
    agg = long.filter(y.isin(0, 1)).groupBy("feature").agg(
        F.count_if((y == 0) & isn).alias("a"), F.count_if((y == 0) & ~isn).alias("b"),
        F.count_if((y == 1) & isn).alias("c"), F.count_if((y == 1) & ~isn).alias("d"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n0, n1 = a + b, c + d
    n = n0 + n1
    r_null, r_val = a + c, b + d

    def term(o, rt, ct):
        e = rt * ct / n
        dd = F.greatest(F.abs(o - e) - 0.5, F.lit(0.0))
        return F.when(e > 0, dd * dd / e).otherwise(0.0)
    chi = term(a, r_null, n0) + term(b, r_val, n0) + term(c, r_null, n1) + term(d, r_val, n1)
    ok = (n0 > 0) & (n1 > 0) & (r_null > 0) & (r_val > 0)
    out = agg.select("feature",
                     F.when(n0 > 0, 100 * a / n0).alias("pct_null0"),
                     F.when(n1 > 0, 100 * c / n1).alias("pct_null1"),
                     F.when(ok, chi).otherwise(0.0).alias("chi2"), ok.alias("__ok"))
    out = out.withColumn("gap", F.col("pct_null1") - F.col("pct_null0"))
    p = F.when(F.col("__ok"), nan_to_null(chi2_p_udf(F.col("chi2"), F.lit(1.0)))).otherwise(1.0)
    return out.select("feature", "pct_null0", "pct_null1", "gap", "chi2", p.alias("p_value"))


NORMALITY_SCHEMA = StructType([StructField("feature", StringType()), StructField("n_sampled", LongType()),
                               StructField("w", DoubleType()), StructField("p_value", DoubleType())])


def normality(long: DataFrame, n: int = 500, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk on at most ``n`` non-NULL values per feature, chosen by
    a seeded hash of (feature, row key); normal when p > 0.05.

    Only features' small samples reach the Python workers: rows are kept
    when their hash falls under a per-feature threshold sized for about
    4n rows, then the n lowest hashes per feature are taken.
    """
    key_cols = [c for c in long.columns if c not in ("feature", "value", "label")]
    d = long.filter(F.col("value").isNotNull())
    h = F.abs(F.xxhash64(F.lit(seed), F.col("feature"), *[F.col(c) for c in key_cols], F.col("value")))
    d = d.withColumn("__h", (h % F.lit(1_000_000_007)).cast("double") / 1_000_000_007.0)
    counts = {r["feature"]: r["cnt"] for r in d.groupBy("feature").agg(F.count(F.lit(1)).alias("cnt")).collect()}
    cond = None
    for f, cnt in counts.items():
        frac = min(1.0, 4.0 * n / max(cnt, 1))
        c = (F.col("feature") == f) & (F.col("__h") <= frac)
        cond = c if cond is None else cond | c
    if cond is None:
        return long.sparkSession.createDataFrame([], NORMALITY_SCHEMA)
    from pyspark.sql import Window
    w = Window.partitionBy("feature").orderBy("__h", "value")
    small = d.filter(cond).withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n)

    def test(pdf):
        import pandas as pd
        wv, pv = shapiro_wilk(pdf["value"].to_numpy())
        return pd.DataFrame({"feature": [pdf["feature"].iloc[0]], "n_sampled": [len(pdf)],
                             "w": [wv], "p_value": [pv]})
    out = small.select("feature", "value").groupBy("feature").applyInPandas(test, NORMALITY_SCHEMA)
    return out.select("feature", "n_sampled", nan_to_null(F.col("w")).alias("w"),
                      nan_to_null(F.col("p_value")).alias("p_value"),
                      (nan_to_null(F.col("p_value")) > 0.05).alias("is_normal"))
