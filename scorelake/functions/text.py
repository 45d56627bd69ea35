"""Keyword rules and recoding of category text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _like_escape(word: str) -> str:
    return word.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_all_in_order(c, words) -> Column:
    """True when the text contains every word, each one after the previous
    (``A..B`` rules).  Case is not changed here."""
    pattern = "%" + "%".join(_like_escape(w) for w in words) + "%"
    return _col(c).like(pattern)


def keyword_match(c, rule: str, any_order: bool = False) -> Column:
    """Case-blind keyword rule on upper-cased text (accents kept).

    ``rule`` is a single word (substring), ``A..B`` (A followed later by B),
    or several alternatives separated by ``|`` (any of them).  With
    ``any_order`` an ``A..B`` rule also matches B followed by A.
    """
    text = F.upper(_col(c))
    result = None
    for alt in rule.split("|"):
        words = [w for w in alt.split("..") if w]
        cond = contains_all_in_order(text, words)
        if any_order and len(words) > 1:
            cond = cond | contains_all_in_order(text, list(reversed(words)))
        result = cond if result is None else (result | cond)
    return F.coalesce(result, F.lit(False))


def recode(c, groups: dict, null_value=None, other=None) -> Column:
    """Map exact (case-sensitive) values to groups.

    ``groups`` maps a group name to the list of values it takes.  NULL maps to
    ``null_value`` and every other value to ``other``.
    """
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(null_value))
    for name, values in groups.items():
        expr = expr.when(col.isin(list(values)), F.lit(name))
    return expr.otherwise(F.lit(other))
