"""Cleaning by column type.

Rows built inside the tests are invented for them.
"""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.operators import cleaning
from nixtamal.operators.cleaning import (
    clean_table,
    column_kind,
    columns_with_values,
    drop_empty_rows,
    empty_row_counts,
    keep_positive,
    null_profile,
    select_by_type,
)

SCHEMA = "year long, month string, sales double, note string, empty string, source string"


def rows():
    # Odd rows: padding, a whitespace-only value, NaN, null, an all-null column and an empty row.
    return [
        (2020, " Jan ", 10.9, "  x ", None, "mx/20200201/fact_table/p1.csv"),
        (None, "\t", float("nan"), None, None, "mx/20200201/fact_table/p1.csv"),
        (2020, None, -3.5, "　y", None, "mx/20200301/fact_table/p2.csv"),
        (None, None, None, None, None, "mx/20200301/fact_table/p2.csv"),
    ]


def test_clean_by_type(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    out = clean_table(df)
    assert out.columns == df.columns
    assert dict(out.dtypes)["sales"] == "bigint" and dict(out.dtypes)["year"] == "bigint"
    got = [tuple(r) for r in out.collect()]
    assert got[0] == (2020, "Jan", 10, "x", None, "mx/20200201/fact_table/p1.csv")
    # Whitespace-only text becomes empty, not N/D; NaN and null become 0.
    assert got[1] == (0, "", 0, "N/D", None, "mx/20200201/fact_table/p1.csv")
    assert got[2] == (2020, "N/D", -3, "y", None, "mx/20200301/fact_table/p2.csv")
    assert got[3] == (0, "N/D", 0, "N/D", None, "mx/20200301/fact_table/p2.csv")


def test_clean_is_idempotent(spark):
    df = clean_table(spark.createDataFrame(rows(), SCHEMA))
    again = clean_table(df)
    assert sorted(map(tuple, df.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_keep_positive_after_truncation(spark):
    df = spark.createDataFrame([(0.35,), (1.0,), (-1.0,), (None,)], "sales double")
    got = keep_positive(clean_table(df)).collect()
    assert [r.sales for r in got] == [1]


def test_empty_rows_ignore_lineage(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    assert drop_empty_rows(df).count() == 3
    r = empty_row_counts(df, "t").first()
    assert (r.table_name, r.rows_in, r.rows_out) == ("t", 4, 3)


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame(rows(), SCHEMA)
    prof = {r.column_name: (r.row_count, r.null_count) for r in null_profile(df, "f").collect()}
    assert prof["sales"] == (4, 2)
    assert prof["month"] == (4, 2)
    assert prof["empty"] == (4, 4)
    assert prof["source"] == (4, 0)


def test_select_by_type(spark):
    df = spark.createDataFrame(rows(), SCHEMA).withColumn("tags", F.array(F.lit("a")))
    got = {r.column_name: (r.position, r.kind, r.has_values, r.cleaned) for r in select_by_type(df, "f").collect()}
    assert got["year"] == (1, "numeric", True, True)
    assert got["empty"] == (5, "string", False, False)
    assert got["tags"][1] == "other" and got["tags"][3] is False


def test_column_kind():
    assert column_kind(T.LongType()) == "numeric"
    assert column_kind(T.DoubleType()) == "numeric"
    assert column_kind(T.StringType()) == "string"
    assert column_kind(T.DateType()) == "other"


def test_columns_are_searched_in_the_whole_table_only_without_early_values(spark, monkeypatch):
    late = F.when(F.col("id") == 999, 1.0).otherwise(float("nan"))
    df = spark.range(0, 1000, 1, 4).select("id", late.alias("late"), F.lit(None).cast("string").alias("never"))
    searched = []
    count = cleaning.value_counts
    monkeypatch.setattr(cleaning, "value_counts", lambda df, columns: searched.append(columns) or count(df, columns))
    assert columns_with_values(df) == {"id": True, "late": True, "never": False}
    assert columns_with_values(df, ["id"]) == {"id": True}
    assert columns_with_values(df.limit(5)) == {"id": True, "late": False, "never": False}
    assert columns_with_values(df.limit(0), ["id"]) == {"id": False}
    assert searched == [["late", "never"]]
