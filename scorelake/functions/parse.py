"""Parsing of raw text columns.

Every raw column arrives as nullable text.  These helpers turn it into typed
values without ever failing a job: anything that does not look like the
expected format becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Raw time format of the extracts: day, upper-case English month
# abbreviation, year, then the time of day, e.g. 01FEB2025:02:07:13.
TIMESTAMP_FORMAT = "ddMMMyyyy:HH:mm:ss"

# Plain decimal text: optional sign, digits with an optional point.  A decimal
# comma, 'NaN', '#VALEUR!', '?', '-' or 'N/A' do not match and become NULL.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with blank turned into NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def parse_number(c) -> Column:
    """Trimmed plain decimal text as a double; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t).try_cast("double")


def parse_int(c) -> Column:
    """Trimmed integer text as an int; anything else (including 1.0) is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t).try_cast("int")


def parse_timestamp(c) -> Column:
    """Raw ``DDMONYYYY:HH:MM:SS`` text as a zone-less timestamp.

    Blank, malformed or impossible dates (31FEB) give NULL.  The session
    time zone is UTC, so the cast to timestamp_ntz keeps the wall clock.
    """
    t = F.trim(_col(c))
    return F.try_to_timestamp(F.when(t != "", t), F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")


def normalize_text(c, upper: bool = False) -> Column:
    """Trimmed text; blank stays blank, case and accents are kept unless
    ``upper`` asks for an upper-cased matching key."""
    t = F.trim(_col(c))
    return F.upper(t) if upper else t


def map_code(c, mapping: dict, upper: bool = True) -> Column:
    """Map codes such as O/N or M/F to values; anything else is NULL."""
    t = F.trim(_col(c))
    if upper:
        t = F.upper(t)
    expr = None
    for k, v in mapping.items():
        expr = F.when(t == k, F.lit(v)) if expr is None else expr.when(t == k, F.lit(v))
    return expr


def digits_or_default(c, default: int = 0) -> Column:
    """Cast an all-digit string; NULL and any other text give the default."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long")).otherwise(F.lit(default).cast("long"))
