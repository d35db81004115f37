"""Type inference for header-less CSV feeds whose schema is not declared.

Every field is read as text; the usual missing-value tokens become null; then a
single aggregate counts, per column, the values that parse as a 64-bit integer
and as a number.  A column is ``long`` when every value parses as an integer,
``double`` when every value parses as a number, and ``string`` otherwise (or
when it holds no value).  The data is scanned once, whatever its width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.sources.feeds import MISSING_TOKENS

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|Infinity)$"


def read_text_csv(spark: SparkSession, pattern: str | list[str], names: Sequence[str], with_source: bool = False) -> DataFrame:
    """Header-less CSV with every column as text; missing tokens and empty fields are null."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("columnPruning", False)
        .option("mode", "FAILFAST")
        .csv(pattern)
    )
    lineage = [F.col("_metadata.file_path").alias("source")] if with_source else []
    return df.select(*[F.when(~F.col(n).isin(*MISSING_TOKENS), F.col(n)).alias(n) for n in names], *lineage)


def infer_types(df: DataFrame, feed: str) -> DataFrame:
    """One row per column: feed, position, column_name, spark_type ('long', 'double' or 'string')."""
    aggs = []
    for n in df.columns:
        c = F.col(f"`{n}`")
        aggs += [
            F.count(c).alias(f"{n}__values"),
            F.count_if(c.rlike(_INTEGER) & c.try_cast("long").isNotNull()).alias(f"{n}__int"),
            F.count_if(c.rlike(_NUMBER)).alias(f"{n}__num"),
        ]
    counts = df.agg(*aggs)

    def kind(n: str):
        values, ints, nums = (F.col(f"`{n}__{k}`") for k in ("values", "int", "num"))
        return (
            F.when(values == 0, "string").when(ints == values, "long").when(nums == values, "double")
            .otherwise("string")
        )

    entries = [
        F.struct(
            F.lit(feed).alias("feed"), F.lit(i).alias("position"), F.lit(n).alias("column_name"),
            kind(n).alias("spark_type"),
        )
        for i, n in enumerate(df.columns, start=1)
    ]
    return counts.select(F.inline(F.array(*entries)))


def infer_csv_feed_types(
    spark: SparkSession, pattern: str | list[str], names: Sequence[str], feed: str
) -> DataFrame:
    return infer_types(read_text_csv(spark, pattern, names), feed)


def load_undeclared_csv(spark: SparkSession, pattern: str | list[str], names: Sequence[str]) -> DataFrame:
    """Load header-less CSV files without a declared schema, in the types found in their content.

    All files decide the types together.  ``source`` is the path of each row's file.
    """
    text = read_text_csv(spark, pattern, names, with_source=True)
    # One row for each column comes back.
    kinds = {row.column_name: row.spark_type for row in infer_types(text.drop("source"), "").collect()}
    return text.select(*[F.col(f"`{n}`").cast(kinds[n]).alias(n) for n in names], "source")
