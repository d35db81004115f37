"""Months in which a series moves to a lasting new level."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_MONTHS = 3
PENALTY = 3.0


def best_cuts(values: Sequence[float], least: int = LEAST_MONTHS, penalty: float = PENALTY) -> list[int]:
    """Places at which to cut ``values`` (all above zero) into stretches of steady level.

    The cuts minimise the squared deviations of the logarithms from the mean of
    their stretch, plus a price for each cut that grows with the month-to-month
    noise.  Each stretch has ``least`` values or more.  Equal totals go to fewer
    cuts, then to earlier ones.
    """
    n = len(values)
    if n < 2 * least:
        return []
    x = np.log(np.asarray(values, dtype=float))
    x -= x[0]
    price = penalty * float(np.mean(np.diff(x) ** 2)) / 2 * math.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = 1e-9 * (squares[n] + price)  # totals this close count as equal
    totals, cuts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    totals[0] = -price  # the first stretch needs no cut
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = totals[starts] + spread + price
        equal = np.flatnonzero(total <= total.min() + slack)
        chosen = min(equal.tolist(), key=lambda start: (len(cuts[start]) + (start > 0), [*cuts[start], start]))
        totals[end], cuts[end] = total[chosen], [*cuts[chosen], chosen] if chosen else []
    return cuts[n]


def level_shifts(months: DataFrame, series: Sequence[str]) -> DataFrame:
    """One row per shift: the series, year and month_period of the new level's first month, and both mean sales.

    ``months`` holds year, month_period and sales above zero, once per month of a
    series.  Months without a row are skipped.  A series is gathered as one row
    of its months, and many series are cut per Arrow batch.
    """
    month = F.struct("year", "month_period", F.col("sales").cast("double").alias("sales"))
    whole = months.groupBy(*series).agg(F.sort_array(F.collect_list(month)).alias("months"))

    def shifts(all_sales: pd.Series) -> pd.Series:
        found = []
        for sales in all_sales:
            cuts = best_cuts(sales)
            means = [float(np.mean(part)) for part in np.split(sales, cuts)]
            found.append([{"place": c, "mean_before": a, "mean_after": b} for c, a, b in zip(cuts, means, means[1:])])
        return pd.Series(found)

    find = F.pandas_udf(shifts, "array<struct<place:int,mean_before:double,mean_after:double>>")
    each = whole.where(F.size("months") >= 2 * LEAST_MONTHS).select(*series, "months", F.explode(find("months.sales")).alias("shift"))
    first = F.get("months", F.col("shift.place"))
    return each.select(
        *series, first["year"].alias("year"), first["month_period"].alias("month_period"), "shift.mean_before", "shift.mean_after"
    )
