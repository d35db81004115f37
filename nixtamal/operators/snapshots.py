"""Snapshot handling: latest row per key, key replacement and change histories.

Snapshots are the dated folders of the market feed.  These operators decide,
per key, which delivery is current.  They use aggregates (the greatest of a
struct whose first field is the snapshot date) rather than windows, so a key
delivered many times is reduced map-side and never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (nulls lowest).

    Columns outside ``key`` and ``order`` are not kept; put every column the
    result needs into ``order`` (as tie-breakers they are harmless).
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("__best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"__best.{c}").alias(c) for c in order])


def upsert_latest(
    current: DataFrame | None, incoming: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``incoming`` rows into a current-row table: a row replaces the current
    one of its key when its ``order`` tuple is not smaller.

    Because "greatest wins" is associative and commutative, merging snapshots
    one at a time gives the same table as merging them all at once.
    """
    cols = [*key, *order]
    rows = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(rows, key, order)


def keep_latest_delivery(
    df: DataFrame, key: Sequence[str], date: str, deliveries: DataFrame | None = None
) -> DataFrame:
    """Rows whose ``date`` is the latest among the rows of their key (null keys equal).

    The latest date of each key is an aggregate combined before the shuffle, and
    is joined back, so that Spark can split the rows of a hot key over tasks.
    It is taken from ``deliveries`` if given: the rows before repeats were removed.
    A hash of the key leads the join, so that sorting seldom compares whole keys.
    """
    dates = df if deliveries is None else deliveries
    latest = dates.groupBy(*[F.col(k).alias(f"__{k}") for k in key]).agg(F.max(date).alias("__latest"))
    same = (F.hash(*key) == F.hash(*[f"__{k}" for k in key])) & (F.col(date) == F.col("__latest"))
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    return df.join(latest, same, "left_semi")


def replace_keys(current: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key ``incoming`` does not deliver, plus all of ``incoming``.

    Merging snapshots this way in date order keeps, per key, the rows of the
    latest snapshot that delivered it (null keys equal).
    """
    keys = incoming.select(*[F.col(k).alias(f"__{k}") for k in key]).distinct()
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).eqNullSafe(F.col(f"__{k}"))
    kept = current.join(keys, cond, "left_anti")
    return kept.unionByName(incoming)


def version_history(
    df: DataFrame, key: str, date: str, attrs: Sequence[str]
) -> DataFrame:
    """Validity intervals from dated rows (one row per key and date).

    A version starts at a key's first row and at each row whose ``attrs``
    differ from the row before; it is valid until the next version starts.
    """
    by_key = Window.partitionBy(key).orderBy(date)
    prev = F.lag(F.struct(*[F.col(a) for a in attrs])).over(by_key)
    cur = F.struct(*[F.col(a) for a in attrs])
    starts = df.withColumn("__start", prev.isNull() | (prev != cur)).where("__start")
    nxt = F.lead(date).over(Window.partitionBy(key).orderBy(date))
    return starts.select(
        key, *attrs,
        F.col(date).alias("valid_from"),
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
