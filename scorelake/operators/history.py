"""Monthly states as versions, and what changes from one month to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def versions(months: DataFrame, keys: list[str], month: str, state: list[str]) -> DataFrame:
    """Merge runs of months with an equal state (NULL equals NULL) into versions.

    ``months`` has one row per key and month, a date; months without a row don't end a
    version.  Returns keys, ``valid_from``, ``valid_to`` (where the next version starts;
    NULL for the last), the state and ``n_months``.
    """
    own = Window.partitionBy(*keys).orderBy(month)
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(own)) for c in state])
    starts = months.withColumn("starts", F.when(F.lag(month).over(own).isNotNull() & same, 0).otherwise(1))
    numbered = starts.withColumn("version", F.sum("starts").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy(*keys, "version").agg(
        F.min(month).alias("valid_from"), *[F.first(c).alias(c) for c in state], F.count(F.lit(1)).alias("n_months"))
    return merged.select(*keys, "valid_from", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")).alias("valid_to"),
                         *state, "n_months")


def version_at(history: DataFrame, day: Column) -> DataFrame:
    """The versions that were valid on a day, at most one per key."""
    return history.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def next_month_state(months: DataFrame, keys: list[str], month: str, state: str, gone: str) -> DataFrame:
    """Add ``to_<state>``: the key's state in the next calendar month, ``gone`` without a
    row there.  ``months`` has one row per key and month."""
    own = Window.partitionBy(*keys).orderBy(month)
    follows = F.lead(month).over(own) == F.add_months(month, 1)
    return months.withColumn(f"to_{state}", F.when(follows, F.lead(state).over(own)).otherwise(gone))
