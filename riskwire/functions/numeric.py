"""Lenient numeric parsing and missing-value handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskwire.functions.text import strip_ws

# Decimal number text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL so that means skip it (as pandas does)."""
    x = _c(c)
    return F.when(~F.isnan(x), x)


def decimal_or_null(c: Column | str) -> Column:
    """Text trimmed of white space and read as a decimal number; anything else
    (NULL, empty, NaN, words) gives NULL."""
    t = strip_ws(_c(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
