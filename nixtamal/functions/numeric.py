"""Numeric column functions for sales amounts and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that it counts as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strict_number(c: Column | str) -> Column:
    """Text as a double; blank text is null, and anything but a number fails."""
    text = F.trim(_col(c))
    number = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^(NaN|[+-]?Infinity)$")
    return F.when(number, text.cast("double")).when(text != "", F.raise_error(F.concat(F.lit("not a number: "), text)).cast("double"))


def truncated_amount(c: Column | str) -> Column:
    """Sales as a long: null and NaN become 0, then truncate toward zero.

    ANSI casting is kept on, so an infinite amount fails loudly instead of
    becoming a silent number.
    """
    c = _col(c)
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).cast("long")


def sum_ignoring_nan(c: Column | str) -> Column:
    """Sum that skips null and NaN; null when nothing is summed."""
    return F.sum(nan_to_null(c))


def sql_truncated_amount(expr: str) -> str:
    return f"CAST(trunc(coalesce(CASE WHEN isnan({expr}) THEN 0 ELSE {expr} END, 0)) AS BIGINT)"


def sql_nan_to_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"
