"""Numeric helpers that never fail under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a, b, digits: int | None = 4, default=None, half_even: bool = False) -> Column:
    """a / b rounded; a zero or NULL divisor gives ``default`` (NULL by
    default).  Halves round away from zero unless ``half_even``."""
    q = F.try_divide(_col(a).cast("double"), F.when(_col(b) != 0, _col(b)).cast("double"))
    if digits is not None:
        q = F.bround(q, digits) if half_even else F.round(q, digits)
    return q if default is None else F.coalesce(q, F.lit(default))


def log_scale(c) -> Column:
    """Base-10 logarithm (NULL for non-positive values)."""
    return F.when(_col(c) > 0, F.log10(_col(c)))


def cap_value(c, upper) -> Column:
    """Cap a value from above; NULL stays NULL."""
    u = upper if isinstance(upper, Column) else F.lit(upper)
    col = _col(c)
    return F.when(u.isNotNull() & (col > u), u).otherwise(col)


def indicator_columns(c, vocabulary, prefix: str) -> list[Column]:
    """One 0/1 column per value of a fixed vocabulary."""
    out = []
    for v in vocabulary:
        name = prefix + "".join(ch if ch.isalnum() else "_" for ch in str(v)).lower()
        out.append(F.when(_col(c) == v, 1).otherwise(0).alias(name))
    return out
