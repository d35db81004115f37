"""The four sales feeds: declared schemas and readers.

Each feed is a set of files; every row keeps the path of the file it came
from in ``source``.  Snapshot and batch dates live only in that path.
Nothing is de-duplicated on load: every delivery of a row stays in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Data columns of each feed, in delivered (positional) order.
MARKET_FACT = _schema(("year", L), ("month", S), ("sales", D), ("id_region", L), ("id_product", L))
PRODUCT_DIM = _schema(
    ("id_product", L), ("calorie_category", S), ("product", S), ("product_brand", S), ("producer", S)
)
REGION_DIM = _schema(("id_region", L), ("country", S), ("region", S))
ERP_SALES = _schema(
    ("year", L), ("month", S), ("country", S), ("calorie_category", S), ("flavor", S),
    ("zone", S), ("product_code", S), ("product_name", S), ("sales", D),
)

FEEDS: dict[str, T.StructType] = {
    "market_fact": MARKET_FACT,
    "product_dim": PRODUCT_DIM,
    "region_dim": REGION_DIM,
    "erp_sales": ERP_SALES,
}

# Path patterns of the delivered CSV files below a feed root.  ERP batches come
# with any extension.
FEED_PATTERNS: dict[str, str] = {
    "market_fact": "mx/*/fact_table/*.csv",
    "product_dim": "mx/*/product_dim/*.csv",
    "region_dim": "mx/*/region_dim/*.csv",
    "erp_sales": "erp/mx/*/*/*/*",
}

# Delivered path of a file, as the sender names it, at the end of its full path.
DELIVERED_PATH: dict[str, str] = {
    "market_fact": r"(mx/\d{8}/fact_table/[^/]+)$",
    "product_dim": r"(mx/\d{8}/product_dim/[^/]+)$",
    "region_dim": r"(mx/\d{8}/region_dim/[^/]+)$",
    "erp_sales": r"(erp/mx/\d{4}/\d{2}/\d{2}/[^/]+)$",
}

# Values that the usual CSV readers take as missing, besides the empty field.
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

CORRUPT_COLUMN = "_corrupt_record"

# Null token for reading CSV: it never occurs, so an unquoted empty field is
# null while a quoted empty field ("") stays the empty string.
NULL_SENTINEL = "\u0001"


def with_source(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("source", S, True)])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed stored as ``{root}/{name}.parquet`` (data columns plus source)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _csv_reader(spark: SparkSession, schema: T.StructType, mode: str):
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("sep", ",")
        .option("encoding", "UTF-8")
        # Quoted fields may hold line breaks.
        .option("multiLine", True)
        # Every field is parsed, so that a row of the wrong width is found whatever columns are asked for.
        .option("columnPruning", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("mode", mode)
    )


def typed_columns(
    df: DataFrame, schema: T.StructType, *, strict: bool = True, empty_text_as_null: bool = True
) -> tuple[list, object]:
    """Convert text columns read from CSV to the declared ``schema``.

    A numeric field that is blank or one of ``MISSING_TOKENS`` is null; other
    numeric text is cast strictly (an unparsable number fails the job), or with
    ``strict`` off becomes null and marks the row.  Whole numbers may end in a
    zero fraction (``2020.0``).  With ``empty_text_as_null`` a text field that is
    empty or a missing-value token is null, as delivered feeds mean it;
    otherwise it stays as written.
    Returns the column expressions and a boolean column marking rows with
    unparsable numbers.
    """
    cols, bad = [], F.lit(False)
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            cols.append((F.when((c != "") & ~c.isin(*MISSING_TOKENS), c) if empty_text_as_null else c).alias(f.name))
            continue
        # A double can hold NaN itself.
        missing = [t for t in MISSING_TOKENS if t.lower() != "nan" or not isinstance(f.dataType, T.DoubleType)]
        raw = F.when((F.trim(c) != "") & ~F.trim(c).isin(*missing), c)
        if isinstance(f.dataType, T.LongType):
            raw = F.regexp_replace(raw, r"^(\s*[+-]?\d+)\.0*\s*$", "$1")
        typed = raw.cast(f.dataType) if strict else raw.try_cast(f.dataType)
        bad = bad | (raw.isNotNull() & typed.isNull())
        cols.append(typed.alias(f.name))
    return cols, bad


def load_csv_feed(
    spark: SparkSession,
    pattern: str | list[str],
    schema: T.StructType,
    *,
    keep_corrupt: bool = False,
    empty_text_as_null: bool = True,
) -> DataFrame:
    """Read header-less CSV files by path pattern with a declared schema.

    Columns are named by position from ``schema``; each row is tagged with
    the full path of its file in ``source``.  Files whose names start with
    ``_`` or ``.`` (writer manifests) are skipped by the file index.  Fields
    are read as text and converted to the declared types (see
    :func:`typed_columns`).

    Rows of the wrong width or with unparsable numbers are not silently
    dropped or nulled: with ``keep_corrupt`` they are kept, their numbers
    null, and ``_corrupt_record`` holds the raw line or marks the bad number;
    otherwise the read fails on them.
    """
    text = T.StructType([T.StructField(f.name, S, True) for f in schema.fields])
    if keep_corrupt:
        text = T.StructType(list(text.fields) + [T.StructField(CORRUPT_COLUMN, S, True)])
        reader = _csv_reader(spark, text, "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    else:
        reader = _csv_reader(spark, text, "FAILFAST")
    df = reader.csv(pattern)
    cols, bad = typed_columns(df, schema, strict=not keep_corrupt, empty_text_as_null=empty_text_as_null)
    out = [*cols, F.col("_metadata.file_path").alias("source")]
    if keep_corrupt:
        marker = F.coalesce(F.col(CORRUPT_COLUMN), F.when(bad, F.lit("unparsable number")))
        out.insert(len(cols), marker.alias(CORRUPT_COLUMN))
    return df.select(*out)


def load_feed(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    """Load one of the four known feeds from its delivered CSV files under ``root``."""
    return load_csv_feed(spark, f"{root.rstrip('/')}/{FEED_PATTERNS[name]}", FEEDS[name], **kw)


def delivered_source(df: DataFrame, name: str) -> DataFrame:
    """Replace a full file URI in ``source`` by the delivered path (``mx/...`` or ``erp/mx/...``)."""
    return df.withColumn("source", F.regexp_extract(F.col("source"), DELIVERED_PATH[name], 1))


def stack(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping duplicates and widening types."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
