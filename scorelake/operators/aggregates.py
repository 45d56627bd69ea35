"""Generic grouped measures: summaries, distinct counts, any-flags,
conditional measures and shares.  All are single partial aggregations (or
a window over already aggregated rows)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def group_summary(df: DataFrame, keys: list[str], measures: dict[str, tuple[str, bool]]) -> DataFrame:
    """Count plus sum, mean, min and max per measure, grouped by ``keys``
    (global when empty).  ``measures`` maps a column to (prefix, null_as_zero):
    with null_as_zero a NULL counts as 0, otherwise it is skipped."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for col, (prefix, zero) in measures.items():
        v = F.coalesce(F.col(col), F.lit(0)) if zero else F.col(col)
        aggs += [F.sum(v).alias(f"{prefix}_sum"), F.avg(v).alias(f"{prefix}_avg"),
                 F.min(v).alias(f"{prefix}_min"), F.max(v).alias(f"{prefix}_max")]
    return (df.groupBy(*keys) if keys else df.groupBy()).agg(*aggs)


def distinct_counts(df: DataFrame, keys: list[str], cols: dict[str, str], where: Column | None = None) -> DataFrame:
    """Exact distinct counts of several columns at once, optionally only
    over rows matching ``where``.  ``cols`` maps output name to column."""
    aggs = []
    for name, col in cols.items():
        v = F.col(col) if where is None else F.when(where, F.col(col))
        aggs.append(F.count_distinct(v).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def any_flags(df: DataFrame, keys: list[str], rules: dict[str, Column]) -> DataFrame:
    """1 when any row of the group matches the rule, else 0."""
    return df.groupBy(*keys).agg(*[F.max(F.when(cond, 1).otherwise(0)).cast("int").alias(name)
                                   for name, cond in rules.items()])


def conditional_measures(df: DataFrame, keys: list[str], rules: dict[str, tuple[Column, str]]) -> DataFrame:
    """Filtered count, sum and mean per rule: with no matching row the count
    is 0 and sum and mean are NULL.  ``rules`` maps a prefix to
    (condition, measured column)."""
    aggs = []
    for prefix, (cond, col) in rules.items():
        v = F.when(cond, F.col(col))
        aggs += [F.count_if(cond).alias(f"{prefix}_n"), F.sum(v).alias(f"{prefix}_sum"),
                 F.avg(v).alias(f"{prefix}_avg")]
    return df.groupBy(*keys).agg(*aggs)


def share_within_group(counts: DataFrame, group: str, measure: str, digits: int = 2) -> DataFrame:
    """Percentage of each row's measure within its group, on already
    aggregated rows."""
    tot = F.sum(measure).over(Window.partitionBy(group))
    return counts.withColumn("pct_within_group", F.round(100 * F.col(measure) / tot, digits))


def share_of_total(counts: DataFrame, measure: str, digits: int = 2) -> DataFrame:
    """Percentage of the grand total, on already aggregated (few) rows."""
    tot = F.sum(measure).over(Window.partitionBy())
    return counts.withColumn("pct_of_total", F.round(100 * F.col(measure) / tot, digits))


def attach_label(features: DataFrame, labels: DataFrame, key: str = "tiers_client") -> DataFrame:
    """Inner join of a per-customer table to its customer label."""
    return features.join(labels, on=key, how="inner")
