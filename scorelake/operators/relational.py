"""Generic relational operators: joins, per-key picks, modes, sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder.  Used where a job runs several actions
    over the same (usually already aggregated) input."""
    from scorelake.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def attach_features(spine: DataFrame, tables: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Left equi-join feature tables onto the spine.  Each feature table must
    be unique on its join keys, so the spine's row count is preserved."""
    out = spine
    for t, keys in tables:
        out = out.join(t, on=keys, how="left")
    return out


def bridge_join(left: DataFrame, bridge: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Reach data keyed by another key through a deduplicated bridge."""
    return left.join(bridge.dropDuplicates(), on=on, how=how)


def point_in_time_join(spine: DataFrame, events: DataFrame, key: str, cutoff: str, ts: str,
                       how: str = "left") -> DataFrame:
    """Every event of the same key strictly before the spine row's cutoff.

    The equality on ``key`` drives a hash or sort-merge join and the time
    condition is evaluated as a residual filter on each matching pair, so
    the fan-out per key is bounded by the spine rows of that key.
    """
    e = events.withColumnRenamed(key, "__k")
    cond = (spine[key] == e["__k"]) & (e[ts] < spine[cutoff])
    return spine.join(e, cond, how).drop("__k")


def in_span_before(rows: DataFrame, events: DataFrame, key: str, cutoff: str, ts: str, days: int) -> DataFrame:
    """Every event of the same key before the row's cutoff, by more than 0 and at most
    ``days`` times 24 hours.

    Events are matched by key and by the stretch of ``days`` that they fall into; a row
    looks into the two stretches that its span touches.  So a key's history isn't
    compared with all of its rows, however long it grows."""
    span = days * 86_400_000_000
    at = {c: F.unix_micros(F.col(c).cast("timestamp")) for c in (cutoff, ts)}
    stretch = F.floor(at[cutoff] / span)
    left = rows.withColumns({"__end": at[cutoff], "__stretch": F.explode(F.array(stretch - 1, stretch))})
    right = events.withColumns({"__at": at[ts], "__stretch": F.floor(at[ts] / span)})
    gap = F.col("__end") - F.col("__at")
    return left.join(right, [key, "__stretch"]).filter((gap > 0) & (gap <= span)).drop("__end", "__at", "__stretch")


def restrict_to_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi join: rows whose key is in the id list (no duplication)."""
    return df.join(ids.select(key), on=key, how="left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Anti join: rows whose key is not in the id list.  Unlike NOT IN, a NULL
    id in the list never empties the result."""
    return df.join(ids.select(key).filter(F.col(key).isNotNull()), on=key, how="left_anti")


def mark_outcomes(df: DataFrame, ids: DataFrame, key: str, name: str = "outcome") -> DataFrame:
    """Left join to a distinct id list, giving a 0/1 outcome column."""
    marks = ids.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(1))
    return df.join(marks, on=key, how="left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def _ascending_key(df: DataFrame, name: str, descending: bool):
    """An expression that sorts ascending like ``name`` in the wanted
    direction, or None when that cannot be expressed (descending text)."""
    dtype = df.schema[name].dataType.simpleString()
    c = F.col(name)
    if not descending:
        return c
    if dtype in ("int", "bigint", "double", "float", "smallint", "tinyint") or dtype.startswith("decimal"):
        return -c
    if dtype in ("timestamp_ntz", "timestamp"):
        return -F.unix_micros(c.cast("timestamp"))
    if dtype == "date":
        return -F.unix_date(c)
    return None


def latest_per_key(df: DataFrame, keys: list[str], order: list[tuple[str, bool, bool]]) -> DataFrame:
    """One row per key: the first row in ``order``, a list of
    (column, descending, nulls_last); ties are broken by the remaining
    columns, so the pick is deterministic.

    Computed as a minimum over a struct of sort keys and values: a partial
    aggregation, so a key holding a large share of the rows is reduced on
    each map task instead of being sorted in one task.  Falls back to a
    window when an order cannot be encoded (descending text).
    """
    sort_cols = []
    for i, (name, desc, nulls_last) in enumerate(order):
        k = _ascending_key(df, name, desc)
        if k is None:
            return _latest_per_key_window(df, keys, order)
        nul = F.col(name).isNull() if nulls_last else F.col(name).isNotNull()
        sort_cols += [nul.alias(f"__n{i}"), k.alias(f"__k{i}")]
    values = [c for c in df.columns if c not in keys]
    # Remaining columns break ties, ascending with NULLs last.
    tie = [x for i, c in enumerate(values) for x in (F.col(c).isNull().alias(f"__t{i}"), F.col(c).alias(f"__v{i}"))]
    packed = F.struct(*sort_cols, *tie)
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col("__best")[f"__v{i}"].alias(c) for i, c in enumerate(values)]).select(*df.columns)


def _latest_per_key_window(df, keys, order):
    cols = []
    for name, desc, nulls_last in order:
        c = F.col(name)
        if desc:
            cols.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
        else:
            cols.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
    cols += [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in [o[0] for o in order]]
    w = Window.partitionBy(*keys).orderBy(*cols)
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def group_mode(df: DataFrame, keys: list[str], col: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-NULL, non-blank value per key; ties go to the
    smallest value in binary order.

    Computed as a count per (key, value) followed by a max over
    (count, -value) structs, so it is two partial aggregations and never
    holds a group's values in memory.
    """
    v = F.col(col)
    counts = (df.filter(v.isNotNull() & (v != ""))
              .groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n")))
    # Highest count first, then the smallest value: negate the count and
    # take the minimum of (-count, value).
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("__n")).alias("n"), v.alias("v"))).alias("__b"))
    return best.select(*keys, F.col("__b.v").alias(alias or col))


def group_modes(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Modes of several columns at once (``cols`` maps column to output
    name): rows are unpivoted to (column, value), counted, reduced to the
    best value per column (NULL and blank rank last) and pivoted back, so all
    modes share two partial aggregations and every key with a row is kept."""
    names = list(cols)
    long = df.select(*keys, F.inline(F.array(*[F.struct(F.lit(c).alias("__col"), F.col(c).cast("string").alias("__v"))
                                               for c in names])))
    v = F.when(F.col("__v") != "", F.col("__v"))
    counts = long.groupBy(*keys, "__col", v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*keys, "__col").agg(F.min(F.struct(
        F.col("__v").isNull().alias("missing"), (-F.col("__n")).alias("n"), F.col("__v").alias("v"))).alias("__b"))
    return best.groupBy(*keys).agg(*[F.max(F.when(F.col("__col") == c, F.col("__b.v"))).alias(cols[c])
                                     for c in names])


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Stack DataFrames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def hash_order(seed, key: str) -> Column:
    """Seeded pseudo-random order key: lower-case hex MD5 of 'seed|key'."""
    return F.md5(F.concat(F.lit(str(seed)), F.lit("|"), F.col(key)))


def sample_rows(df: DataFrame, n: int, seed, key: str) -> DataFrame:
    """At most ``n`` rows chosen by a seeded hash order of the key; the
    choice depends only on seed and keys, never on row order."""
    return df.orderBy(hash_order(seed, key), F.col(key)).limit(n)


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Distinct tuples of ``cols`` (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def sort_rows(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Multi-key sort; pass columns with explicit direction and NULL order."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First k rows of a total order (Spark plans this as a top-k sort)."""
    return df.orderBy(*order).limit(k)
