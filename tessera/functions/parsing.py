"""Column expressions for lenient and strict parsing of text.

ANSI mode makes plain casts raise on bad input, so every conversion here is guarded by a
pattern and done with a ``try_`` function: a value that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number text, scientific notation allowed ('1e+05', '-2.7', '.5').
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: an optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lenient_int(col: Column | str) -> Column:
    """Text read as a decimal number (scientific notation allowed), truncated toward zero
    to ``bigint``; anything else, ``'1,5'`` included, is null."""
    c = _c(col)
    # a decimal would round from its last digit on
    cut = F.regexp_replace(c, r"(\.[0-9]{18})[0-9]+", "$1")
    return F.when(c.rlike(DECIMAL_PATTERN), cut.try_cast("decimal(38,18)").try_cast("bigint"))


def strict_int(col: Column | str, type_name: str = "bigint") -> Column:
    """Integer text (optional sign and digits) to an integer type, else null
    (``'2012.0'`` and ``' 7'`` are null)."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(type_name))


def parse_date(col: Column | str, fmt: str) -> Column:
    """Text to a date with a datetime pattern; invalid dates (such as 31 February) are null."""
    return F.try_to_date(_c(col), fmt)
