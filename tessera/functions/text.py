"""Column expressions for categorising and normalising text values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_contained(col: Column | str, labels: Sequence[str], default: str) -> Column:
    """The first label contained (case-sensitively) in the text; ``default`` otherwise,
    null text included."""
    c = _c(col)
    expr = None
    for label in labels:
        cond = c.contains(label)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def first_like(col: Column | str, rules: Sequence[tuple[str, str]], default: str | None) -> Column:
    """The label of the first SQL ``LIKE`` pattern the text matches; ``default`` otherwise."""
    c = _c(col)
    expr = None
    for pattern, label in rules:
        cond = c.like(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def map_values(col: Column | str, mapping: Mapping[str, str], fold_case: bool = False) -> Column:
    """Exact lookup of codes or synonyms; an unmapped value is null. With ``fold_case`` the
    text is upper-cased before the lookup (keys must then be upper case)."""
    c = F.upper(_c(col)) if fold_case else _c(col)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, c)


def parse_flag(col: Column | str, truthy: Sequence[str], falsy: Sequence[str]) -> Column:
    """True for any of ``truthy``, false for any of ``falsy`` (compared upper-cased),
    otherwise null."""
    up = F.upper(_c(col))
    return F.when(up.isin(list(truthy)), F.lit(True)).when(up.isin(list(falsy)), F.lit(False))


def replace_when_contains(col: Column | str, needle: str, replacement: str) -> Column:
    """The replacement when the text contains ``needle``, else the text."""
    c = _c(col)
    return F.when(c.contains(needle), F.lit(replacement)).otherwise(c)
