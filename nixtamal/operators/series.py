"""Measures over monthly series: calendar lookups, shares, trends and smoothing.

Series hold one row per calendar month at most, so windows partitioned by a
series stay small.  Calendar lookups ("the month before", "a year earlier")
use a month index ``t = year * 12 + month_period`` with a value-based range
frame, so a missing month yields null instead of the previous observed row.

Shares of a group total are computed by joining a (small) aggregate of the
totals back, which never buffers a whole group in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(year: Column | str = "year", month_period: Column | str = "month_period") -> Column:
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month_period))
    return year * 12 + month


def period_label(index: Column) -> Column:
    """year * 100 + month of a month index."""
    return F.floor((index - 1) / 12).cast("long") * 100 + ((index - 1) % 12 + 1)


def calendar_lookup(measure: str, series: Sequence[str], index: Column, offset: int) -> Column:
    """Value of ``measure`` in the same series exactly ``offset`` index units earlier."""
    w = Window.partitionBy(*series).orderBy(index).rangeBetween(-offset, -offset)
    return F.sum(measure).over(w)


def with_group_share(
    df: DataFrame, group: Sequence[str], measure: str = "sales", total: str = "total", share: str = "share"
) -> DataFrame:
    """Add the group's total of ``measure`` and each row's share of it."""
    totals = df.groupBy(*group).agg(F.sum(measure).alias(total))
    out = df.join(totals, list(group))
    return out.withColumn(share, F.col(measure) / F.col(total))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``.

    The rank filter lets Spark cut each group to ``k`` rows inside every task
    before the shuffle, so no group is ever moved or sorted whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def linear_trend(df: DataFrame, series: Sequence[str], x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per series, from stable moments."""
    return df.groupBy(*series).agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        (F.covar_pop(x, y) / F.var_pop(x)).alias("slope"),
        F.avg(y).alias("__mean_y"),
        F.avg(x).alias("__mean_x"),
        F.max(x).alias("__max_x"),
    ).withColumn("intercept", F.col("__mean_y") - F.col("slope") * F.col("__mean_x"))


def exponential_level(df: DataFrame, series: Sequence[str], order: Sequence[str], y: str, alpha: float) -> DataFrame:
    """Final simple-exponential-smoothing level per series, as one weighted sum.

    With n observations s_1..s_n, the recursion level = alpha * s + (1 - alpha) * level
    started at s_1 unrolls to (1 - alpha)^(n-1) * s_1 + sum_{i>=2} alpha * (1 - alpha)^(n-i) * s_i,
    so the level is an aggregate once each row knows its position and n.
    """
    pos = F.row_number().over(Window.partitionBy(*series).orderBy(*order))
    n = F.count(F.lit(1)).over(Window.partitionBy(*series))
    ranked = df.withColumn("__i", pos).withColumn("__n", n)
    decay = F.pow(F.lit(1.0 - alpha), F.col("__n") - F.col("__i"))
    weight = F.when(F.col("__i") == 1, decay).otherwise(F.lit(alpha) * decay)
    return ranked.groupBy(*series).agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        F.sum(weight * F.col(y)).alias("level"),
        F.max(F.struct(*[F.col(o) for o in order])).alias("__last"),
    )
