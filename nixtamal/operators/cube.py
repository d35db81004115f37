"""Monthly series cubes: monthly sums, running totals and period-over-period change.

A *cube* here is a single-grain ``GROUP BY`` (no subtotals) followed by two
window measures over each series:

* ``sales_cumulative`` – running sum over the whole life of the series (it
  never resets at year end), ordered oldest first;
* ``dif_vs_prev`` – sales minus those of the previous observed row of the
  series, null for its first row; gaps in the calendar are skipped.

Several rows of one series can share a period (for instance two producers of
one product name, or two spellings of a month).  Those ties are ordered by
``tie_keys`` ascending for the running total and descending for the change,
which is why the two measures use separate window orders and the running
total a ``ROWS`` frame.

The input is aggregated before the windows run, so each window partition
holds one row per period and tie, never raw facts; a hot product or region
cannot make a window partition large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nixtamal.functions.text import month_number


def with_month_period(df: DataFrame, month: str = "month", out: str = "month_period") -> DataFrame:
    """Add the month number (1-12) of an already stripped month text, null if invalid."""
    return df.withColumn(out, month_number(month))


def monthly_sum(df: DataFrame, keys: Sequence[str], measure: str = "sales") -> DataFrame:
    """Sum ``measure`` per key tuple; rows with a null key vanish, as in the cubes."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.sum(measure).alias(measure))


def running_total(measure: str, series: Sequence[str], order: Sequence[Column]) -> Column:
    w = (
        Window.partitionBy(*series)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(measure).over(w)


def delta_vs_previous(measure: str, series: Sequence[str], order: Sequence[Column]) -> Column:
    w = Window.partitionBy(*series).orderBy(*order)
    return F.col(measure) - F.lag(measure).over(w)


def series_cube(
    monthly: DataFrame,
    series: Sequence[str],
    tie_keys: Sequence[str] = ("month",),
    output: Sequence[str] | None = None,
    measure: str = "sales",
) -> DataFrame:
    """Add running total and previous-row change to a monthly aggregate, in report order.

    ``monthly`` holds year, month_period, the ``series`` columns, the
    ``tie_keys`` and ``measure``.  Rows come out newest period first within
    each series, series in descending order; ``output`` selects the columns.
    """
    asc = [F.col("year"), F.col("month_period"), *[F.col(k) for k in tie_keys]]
    desc = [F.col("year"), F.col("month_period"), *[F.col(k).desc() for k in tie_keys]]
    cube = monthly.select(
        "*",
        running_total(measure, series, asc).alias("sales_cumulative"),
        delta_vs_previous(measure, series, desc).alias("dif_vs_prev"),
    )
    # Rows sharing a period keep the running-total order among themselves.
    cube = cube.orderBy(
        *[F.col(s).desc() for s in series],
        F.col("year").desc(),
        F.col("month_period").desc(),
        F.col("sales_cumulative"),
    )
    if output is not None:
        cube = cube.select(*output)
    return cube
