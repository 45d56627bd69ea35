"""How far the distribution of features has moved between two groups of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelake.operators.ranking import bin_by_edges, exact_quantiles

# Bins that a group lacks count as if they held this share of it.
LEAST_SHARE = 0.0001


def population_shift(rows: DataFrame, group: str, base: str, now: str, numeric: list[str], categorical: list[str],
                     bins: int = 10) -> DataFrame:
    """NULL rates and the population stability index of each feature between the rows of
    two values of ``group``.

    Numbers fall into bins by the interpolated quantiles of ``base``; NULL and every
    category are bins of their own.  One row per feature: (feature, null_rate_train,
    null_rate_score, psi), NULL where a group has no rows.
    """
    long = rows.select(group, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in numeric])))
    probs = [k / bins for k in range(1, bins)]
    # Nine numbers per feature.
    found = exact_quantiles(long.filter(F.col(group) == base), "value", probs, groups=["feature"]).collect()
    below = {c: bin_by_edges(F.col(c), [r["q"] for r in found if r["feature"] == c]).cast("string") for c in numeric}
    binned = rows.select(group, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNotNull(), below.get(c, F.col(c))).alias("bin")) for c in numeric + categorical])))
    counts = binned.groupBy("feature", "bin").agg(F.count_if(F.col(group) == base).alias("t"), F.count_if(F.col(group) == now).alias("s"))
    totals = rows.agg(F.count_if(F.col(group) == base).alias("all_t"), F.count_if(F.col(group) == now).alias("all_s"))
    listed = rows.sparkSession.createDataFrame([(c,) for c in numeric + categorical], "feature string").crossJoin(totals)
    share = {x: F.greatest(F.try_divide(F.col(x), F.col(f"all_{x}")), F.lit(LEAST_SHARE)) for x in "ts"}
    held = (F.col("t") > 0) | (F.col("s") > 0)
    missing = {x: F.try_divide(F.coalesce(F.sum(F.when(F.col("bin").isNull(), F.col(x))), F.lit(0)), F.first(f"all_{x}")) for x in "ts"}
    psi = F.sum(F.when(held, (share["s"] - share["t"]) * F.log(share["s"] / share["t"])))
    return (listed.join(counts, "feature", "left").groupBy("feature")
            .agg(missing["t"].alias("null_rate_train"), missing["s"].alias("null_rate_score"),
                 F.when((F.first("all_t") > 0) & (F.first("all_s") > 0), psi).alias("psi")))
