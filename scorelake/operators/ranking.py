"""Global order at scale: running sums, ranks and exact quantiles.

An unpartitioned window runs in a single task.  Here the ordered rows are
cut into value-range buckets whose edges come from a bounded sample; each
bucket is totalled, the small table of bucket totals gives every bucket its
starting offset, and the running sum inside each bucket is an ordinary
partitioned window.  The edges are fixed once (as literals), so all passes
agree on the bucketing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from scorelake.operators.relational import materialized

# Target rows per bucket, upper bound on buckets, and sample rows per bucket.
ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 4096
SAMPLE_PER_BUCKET = 40
# How many bits of a number each pass of :func:`column_quantiles` settles, highest first.
BITS_PER_PASS = (13, 13, 13, 13, 12)


def _literal(v, dtype) -> Column:
    return F.lit(v).cast(dtype)


def bucket_expression(df: DataFrame, keys: list[Column], n: int | None = None,
                      seed: int = 17) -> tuple[Column, int]:
    """An expression giving each row its range bucket over ``keys``.

    ``keys`` must be ascending sort keys without NULLs.  Rows with equal keys
    always share a bucket.  Returns the expression and the bucket count.
    """
    if n is None:
        n = df.count()
    buckets = max(1, min(MAX_BUCKETS, math.ceil(n / ROWS_PER_BUCKET)))
    if buckets == 1 or n == 0:
        return F.lit(0), 1
    names = [f"k{i}" for i in range(len(keys))]
    keyed = df.select(*[k.alias(nm) for k, nm in zip(keys, names)])
    types = [f.dataType for f in keyed.schema.fields]
    frac = min(1.0, SAMPLE_PER_BUCKET * buckets / n)
    # Bounded sample: about SAMPLE_PER_BUCKET rows per bucket reach the driver.
    sample = sorted(tuple(r) for r in keyed.sample(fraction=frac, seed=seed).collect())
    if not sample:
        return F.lit(0), 1
    edges = []
    for j in range(1, buckets):
        e = sample[min(len(sample) - 1, (j * len(sample)) // buckets)]
        if not edges or e != edges[-1]:
            edges.append(e)
    edge_array = F.array(*[F.struct(*[_literal(v, t).alias(nm) for v, t, nm in zip(e, types, names)])
                           for e in edges])
    row = F.struct(*[k.cast(t).alias(nm) for k, t, nm in zip(keys, types, names)])
    return F.size(F.filter(edge_array, lambda e: e < row)), len(edges) + 1


def prefix_sums(df: DataFrame, keys: list[Column], values: dict[str, Column],
                groups: list[str] | None = None, n: int | None = None) -> DataFrame:
    """Inclusive running sums of ``values`` in ascending ``keys`` order,
    restarting for each combination of ``groups`` (keep groups few, such as
    periods or features).  Adds ``cum_<name>`` columns.

    ``keys`` should make the order total (add a unique tie-break) when a
    per-row running sum is wanted; with ties, tied rows get an arbitrary but
    consistent split.
    """
    groups = list(groups or [])
    order_keys = [F.col(g) for g in groups] + list(keys)
    if n is None:
        # The count, the sample and the bucket totals all read the input:
        # compute it once.
        df = materialized(df)
    bexpr, nb = bucket_expression(df, order_keys, n=n)
    vnames = list(values)
    d = df.withColumn("__b", bexpr)
    for nm, c in values.items():
        d = d.withColumn("__v_" + nm, c)
    w_in = (Window.partitionBy("__b", *groups).orderBy(*keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if nb == 1:
        out = d
        for nm in vnames:
            out = out.withColumn("cum_" + nm, F.sum("__v_" + nm).over(
                Window.partitionBy(*groups).orderBy(*keys)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) if groups else
                F.sum("__v_" + nm).over(w_in))
        return out.drop("__b", *["__v_" + nm for nm in vnames])
    totals = d.groupBy("__b", *groups).agg(*[F.sum("__v_" + nm).alias("__t_" + nm) for nm in vnames])
    w_off = Window.partitionBy(*groups).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__b", *groups, *[
        F.coalesce(F.sum("__t_" + nm).over(w_off), F.lit(0)).alias("__o_" + nm) for nm in vnames])
    # At most (buckets x groups) rows: bounded by MAX_BUCKETS times the few groups.
    out = d.join(F.broadcast(offsets), on=["__b", *groups], how="left")
    for nm in vnames:
        out = out.withColumn("cum_" + nm, F.sum("__v_" + nm).over(w_in) + F.col("__o_" + nm))
    return out.drop("__b", *["__v_" + nm for nm in vnames], *["__o_" + nm for nm in vnames])


def global_rank(df: DataFrame, keys: list[Column], values: dict[str, Column] | None = None,
                rank_name: str = "rank_no") -> DataFrame:
    """1-based row number over the whole DataFrame in ``keys`` order (make
    the keys unique), plus optional running sums ``cum_<name>``."""
    vals = {"__one": F.lit(1).cast("long")}
    vals.update(values or {})
    out = prefix_sums(df, keys, vals)
    return out.withColumnRenamed("cum___one", rank_name)


def exact_quantiles(df: DataFrame, value: str, probs: list[float],
                    groups: list[str] | None = None) -> DataFrame:
    """Linearly interpolated quantiles (as numpy's default) per group.

    Values are first collapsed to (value, count), so a hot value costs one
    row; positions come from running counts, never from holding a group's
    values in one task.  Returns ``groups + [p, q]``; NULL when a group has
    no value.  Keep groups few (their counts are read on the driver).
    """
    groups = list(groups or [])
    v = F.col(value)
    counts = materialized(df.filter(v.isNotNull()).groupBy(*groups, value)
                          .agg(F.count(F.lit(1)).alias("__c")))
    totals = counts.groupBy(*groups).agg(F.sum("__c").alias("__n")).collect()
    if not totals:
        return _empty_quantiles(df, groups, value, probs)
    cum = prefix_sums(counts, [v], {"c": F.col("__c")}, groups=groups, n=counts.count())
    # Per group: an array of (p, position, which end, weight) targets.
    target_expr = None
    for row in totals:
        total = row["__n"]
        items = []
        for p in probs:
            pos = (total - 1) * p
            lo, hi = math.floor(pos), math.ceil(pos)
            for end, at in ((0, lo), (1, hi)):
                items.append(F.struct(F.lit(float(p)).alias("p"), F.lit(at).cast("long").alias("pos"),
                                      F.lit(end).alias("end"), F.lit(float(pos - lo)).alias("frac")))
        arr = F.array(*items)
        if not groups:
            target_expr = arr
        else:
            cond = None
            for g in groups:
                c = F.col(g).eqNullSafe(F.lit(row[g]))
                cond = c if cond is None else cond & c
            target_expr = F.when(cond, arr) if target_expr is None else target_expr.when(cond, arr)
    start = F.col("cum_c") - F.col("__c")
    hits = cum.select(*groups, v.cast("double").alias("__v"),
                      F.explode(F.filter(target_expr, lambda t: (t["pos"] >= start)
                                         & (t["pos"] < F.col("cum_c")))).alias("__t"))
    # lo + (hi - lo) * frac: exact when both neighbours are equal.
    agg = hits.groupBy(*groups, F.col("__t.p").alias("p")).agg(
        F.max(F.when(F.col("__t.end") == 0, F.col("__v"))).alias("__lo"),
        F.max(F.when(F.col("__t.end") == 1, F.col("__v"))).alias("__hi"),
        F.max(F.col("__t.frac")).alias("__f"))
    return agg.select(*groups, "p", (F.col("__lo") + (F.col("__hi") - F.col("__lo")) * F.col("__f")).alias("q"))


def _empty_quantiles(df, groups, value, probs):
    spark = df.sparkSession
    schema = ", ".join([f"`{g}` {df.schema[g].dataType.simpleString()}" for g in groups]
                       + ["p double", "q double"])
    return spark.createDataFrame([], schema)


def quantile_values(df: DataFrame, value: str, probs: list[float]) -> list:
    """Exact interpolated quantiles of a column as a Python list (one entry
    per probability, NULL when there is no value).  Only ``len(probs)``
    numbers reach the driver."""
    rows = {r["p"]: r["q"] for r in exact_quantiles(df, value, probs).collect()}
    return [rows.get(float(p)) for p in probs]


def _ordered_bits(x: np.ndarray) -> np.ndarray:
    """Doubles as unsigned integers of the same order; NaN is the largest, as in Spark."""
    bits = np.where(np.isnan(x), np.nan, x + 0.0).view(np.uint64)  # -0.0 + 0.0 is 0.0
    return np.where(bits >> np.uint64(63) == 1, ~bits, bits | np.uint64(1 << 63))


def _number_of(bits: int) -> float:
    """The double that :func:`_ordered_bits` turned into ``bits``."""
    raw = bits ^ (1 << 63) if bits >> 63 else bits ^ ((1 << 64) - 1)
    return float(np.array([raw], np.uint64).view(np.float64)[0])


def column_quantiles(df: DataFrame, cols: list[str], p: float) -> dict[str, float | None]:
    """Linearly interpolated quantile of each column, exact like :func:`exact_quantiles`;
    None for a column without a value.

    For many columns at once: each pass counts the next bits of those values that agree
    with the sought ones so far.  So rows are read a few times, but neither multiplied by
    the columns nor shuffled or sorted."""
    rows = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(cols)]).persist()
    try:
        # (column, higher or lower neighbour): [bits found so far, position among the values that share them]
        sought, share = {}, {}
        rest = 64
        for width in BITS_PER_PASS:
            rest -= width
            groups = sorted({(k, bits) for (k, _), (bits, _) in sought.items()}) or [(k, 0) for k in range(len(cols))]
            counts = dict(zip(groups, _count_bits(rows, groups, rest, width)))
            if not sought:
                for (k, _), n in counts.items():
                    at = (int(n.sum()) - 1) * p
                    if n.any():
                        share[k] = at - math.floor(at)
                        sought |= {(k, 0): [0, math.floor(at)], (k, 1): [0, math.ceil(at)]}
            if not sought:
                break
            for (k, _), place in sought.items():
                running = np.cumsum(counts[k, place[0]])
                digit = int(np.searchsorted(running, place[1], "right"))
                place[:] = place[0] << width | digit, place[1] - int(running[digit - 1] if digit else 0)
    finally:
        rows.unpersist()
    found = {}
    for k, c in enumerate(cols):
        low, high = (_number_of(sought[k, end][0]) if k in share else None for end in (0, 1))
        found[c] = None if low is None else low + (high - low) * share[k]
    return found


def _count_bits(rows: DataFrame, groups: list[tuple[int, int]], rest: int, width: int) -> np.ndarray:
    """For each group (column, highest bits): how many of its values have which next
    ``width`` bits, above the lowest ``rest`` ones."""
    members = {}
    for g, (k, bits) in enumerate(groups):
        members.setdefault(k, []).append((g, np.uint64(bits)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(groups), 1 << width), np.int64)
        for batch in batches:
            for k, own in members.items():
                upper = _ordered_bits(batch.column(k).drop_null().to_numpy(zero_copy_only=False)) >> np.uint64(rest)
                for g, bits in own:
                    digits = upper if rest + width == 64 else upper[upper >> np.uint64(width) == bits]
                    sums[g] += np.bincount((digits & np.uint64((1 << width) - 1)).astype(np.int64), minlength=1 << width)
        group, digit = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(digit), pa.array(sums[group, digit])], ["g", "digit", "n"])

    # At most 2 ** width numbers per group reach the driver.
    found = rows.mapInArrow(count, "g long, digit long, n long").groupBy("g", "digit").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((len(groups), 1 << width), np.int64)
    out[found["g"].to_numpy(), found["digit"].to_numpy()] = found["n"].to_numpy()
    return out


def bin_by_edges(value: Column, edges: list) -> Column:
    """1 + the number of edges strictly below the value (ties share a bin;
    never fails when edges coincide)."""
    edges = [e for e in edges if e is not None]
    if not edges:
        return F.lit(1)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return (F.lit(1) + F.size(F.filter(arr, lambda e: e < value))).cast("int")
