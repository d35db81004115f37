"""Star-schema joins of facts to dimensions.

Joins are left equi-joins on a surrogate key, unchecked: a dimension id that
was delivered several times pairs with every copy.  Non-key columns present
on both sides, and only those, get a suffix per side.

No broadcast hint is given.  The planner broadcasts a dimension while its
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution re-checks that against the measured size at runtime; larger
dimensions take a shuffled join, where adaptive skew handling splits the
partitions of hot fact keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join ``dim`` to ``fact`` on ``key``, suffixing columns that clash.

    Output columns: the fact's columns (clashing ones with the left suffix),
    then the dimension's non-key columns (clashing ones with the right suffix).
    """
    clash = (set(fact.columns) & set(dim.columns)) - {key}
    left = fact.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in fact.columns])
    right = dim.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in dim.columns])
    joined = left.join(right, key, how)
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*left.columns, *right_cols)


def key_membership(fact: DataFrame, dim: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the fact's ``key`` occurs in ``dim`` (null keys: false)."""
    ids = dim.select(F.col(key).alias("__k")).distinct().withColumn(flag, F.lit(True))
    out = fact.join(ids, fact[key] == ids["__k"], "left")
    return out.drop("__k").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def unmatched_keys(fact_keys: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``fact_keys`` whose non-null ``key`` no ``dim`` row defines."""
    return fact_keys.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
