"""Type-driven cleaning of the raw feeds.

Cleaning looks only at column types: numeric columns are filled with zero and
truncated to long, text columns are stripped of Unicode whitespace and then
filled with ``N/D``.  A column that holds no value at all is left as it is.
The first rows usually decide that; only columns without a value there need an
aggregate over the table.  The rest of the cleaning stays a lazy projection.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.functions.numeric import nan_to_null
from nixtamal.functions.text import MISSING_TEXT, strip_ws

# Rows looked at before a column is searched in the whole table.
FIRST_ROWS = 100


def column_kind(dtype: T.DataType) -> str:
    """'numeric' for integral and floating columns, 'string' for text, else 'other'."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "string"
    return "other"


def present(df: DataFrame, name: str) -> Column:
    """The column with NaN taken as missing, for counting values."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return nan_to_null(c)
    return c


def value_counts(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row holding, for each column, how many rows carry a value (NaN excluded)."""
    cols = list(columns) if columns is not None else df.columns
    return df.agg(*[F.count(present(df, c)).alias(c) for c in cols])


def columns_with_values(df: DataFrame, columns: Iterable[str] | None = None) -> dict[str, bool]:
    """Which columns hold at least one value.

    The first rows settle most columns.  Only columns without a value there are
    looked up in the whole table, in a single aggregate that reads nothing else.
    """
    cols = list(columns) if columns is not None else df.columns
    first = df.select(*[present(df, c).isNotNull().alias(c) for c in cols]).take(FIRST_ROWS)
    found = {c: any(row[c] for row in first) for c in cols}
    missing = [c for c in cols if not found[c]]
    if missing and len(first) == FIRST_ROWS:
        counts = value_counts(df, missing).first()
        found.update({c: counts[c] > 0 for c in missing})
    return found


def select_by_type(df: DataFrame, feed: str) -> DataFrame:
    """Report, per column, its kind, whether it holds values and whether it is cleaned.

    One row per column of ``df``: feed, position (from 1), column_name, kind,
    has_values, cleaned.  Computed from one aggregate over the table.
    """
    counts = value_counts(df)
    entries = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(column_kind(df.schema[c].dataType)).alias("kind"),
            (F.col(f"`{c}`") > 0).alias("has_values"),
        )
        for i, c in enumerate(df.columns, start=1)
    ]
    out = counts.select(F.inline(F.array(*entries)))
    return out.withColumn("cleaned", F.col("has_values") & (F.col("kind") != "other"))


def clean_columns(
    df: DataFrame,
    has_values: dict[str, bool] | None = None,
    missing_text: str = MISSING_TEXT,
) -> list[Column]:
    """Cleaning expressions for every column of ``df``, in input order.

    ``has_values`` maps columns to whether they hold any value; columns
    mapped to False pass through untouched.  When it is None every column is
    taken to hold values (no aggregate is run).
    """
    exprs = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        c = F.col(f"`{name}`")
        kind = column_kind(dtype)
        if has_values is not None and not has_values.get(name, True):
            # Left unfilled, but numerics still leave as long like the rest
            # (a column of only NaN holds no value, so it becomes null).
            if kind == "numeric":
                exprs.append(present(df, name).cast("long").alias(name))
            else:
                exprs.append(c)
        elif kind == "numeric":
            if isinstance(dtype, (T.FloatType, T.DoubleType)):
                filled = F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))
            else:
                filled = F.coalesce(c, F.lit(0))
            exprs.append(filled.cast("long").alias(name))
        elif kind == "string":
            exprs.append(F.coalesce(strip_ws(c), F.lit(missing_text)).alias(name))
        else:
            exprs.append(c)
    return exprs


def clean_table(
    df: DataFrame,
    *,
    check_all_null: bool = True,
    drop_empty: bool = False,
    lineage: str = "source",
    has_values: dict[str, bool] | None = None,
) -> DataFrame:
    """Clean a feed by column type (numbers filled and truncated, text stripped and filled).

    ``check_all_null`` looks for columns without any value, so that they
    stay null; callers that know every column is populated can skip it, and
    callers that already profiled the table pass ``has_values``.
    ``drop_empty`` first removes rows whose data columns are all missing.
    """
    if drop_empty:
        df = drop_empty_rows(df, lineage=lineage)
    if has_values is None and check_all_null:
        has_values = columns_with_values(df)
    return df.select(*clean_columns(df, has_values))


def keep_positive(df: DataFrame, column: str = "sales") -> DataFrame:
    """Keep rows whose (cleaned) measure is above zero."""
    return df.where(F.col(column) > 0)


def _empty_condition(df: DataFrame, lineage: str) -> Column:
    data_cols = [c for c in df.columns if c != lineage]
    cond = F.lit(True)
    for c in data_cols:
        cond = cond & present(df, c).isNull()
    return cond


def drop_empty_rows(df: DataFrame, lineage: str = "source") -> DataFrame:
    """Drop rows whose data columns are all missing (NaN included), ignoring lineage."""
    return df.where(~_empty_condition(df, lineage))


def empty_row_counts(df: DataFrame, table_name: str, lineage: str = "source") -> DataFrame:
    """rows_in and rows_out of :func:`drop_empty_rows`, in one aggregate."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~_empty_condition(df, lineage)).alias("rows_out"),
    )


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """Missing values per column (NaN counts for floating columns), one aggregate.

    Returns feed, column_name, row_count, null_count; one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(present(df, c).isNull()).alias(c) for c in df.columns]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(feed).alias("feed"),
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            F.col(f"`{c}`").alias("null_count"),
        )
        for c in df.columns
    ]
    return counts.select(F.inline(F.array(*entries)))
