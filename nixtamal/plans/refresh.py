"""Publishing jobs: cleaned feeds in the raw layer, cubes in the processed layer.

A refresh reads the four feeds, cleans them, builds both cubes and writes six
CSV tables under one run date.  Rerunning a date replaces exactly that date's
folders; other dates are left as they are.  Before anything is written every
feed is checked for input, so a missing feed fails the run with nothing
published.

Every query here returns what it published, read back from the written files,
so the returned rows are the rows a consumer of the folder sees.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.functions.numeric import sql_nan_to_null
from nixtamal.functions.text import month_number, sql_clean_text
from nixtamal.operators.cleaning import clean_table, columns_with_values, keep_positive
from nixtamal.plans.erp import ERP_CUBE_SQL, build_erp_cube
from nixtamal.plans.market import MARKET_CUBE_SQL, build_market_cube
from nixtamal.sources.feeds import load_feed, read_table
from nixtamal.sources.publish import (
    PROCESSED_LAYER,
    RAW_LAYER,
    count_and_total,
    publish,
    publish_observed,
    read_csv_table,
    read_published,
    run_date_label,
    shared_root,
    table_path,
)

L, S = T.LongType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Schemas of the six published tables.
PUBLISHED = {
    (RAW_LAYER, "market_fact"): _schema(
        ("year", L), ("month", S), ("sales", L), ("id_region", L), ("id_product", L), ("source", S)
    ),
    (RAW_LAYER, "erp_sales"): _schema(
        ("year", L), ("month", S), ("country", S), ("calorie_category", S), ("flavor", S), ("zone", S),
        ("product_code", S), ("product_name", S), ("sales", L), ("source", S),
    ),
    (RAW_LAYER, "product_dim"): _schema(
        ("id_product", L), ("calorie_category", S), ("product", S), ("product_brand", S),
        ("producer", S), ("source", S),
    ),
    (RAW_LAYER, "region_dim"): _schema(("id_region", L), ("country", S), ("region", S), ("source", S)),
    (PROCESSED_LAYER, "market_cube"): _schema(
        ("year", L), ("month", S), ("region", S), ("product", S), ("sales", L),
        ("sales_cumulative", L), ("dif_vs_prev", L),
    ),
    (PROCESSED_LAYER, "erp_cube"): _schema(
        ("year", L), ("month", S), ("zone", S), ("product_name", S), ("sales", L),
        ("sales_cumulative", L), ("dif_vs_prev", L),
    ),
}

# Column summed in the refresh report; dimensions have none.
MEASURE = {
    "market_fact": "sales", "erp_sales": "sales", "product_dim": None, "region_dim": None,
    "market_cube": "sales", "erp_cube": "sales",
}

FEED_NAMES = ("market_fact", "product_dim", "region_dim", "erp_sales")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def cleaned_feeds(
    feeds: dict[str, DataFrame], profiles: dict[str, dict[str, bool]] | None = None
) -> dict[str, DataFrame]:
    """The four raw-layer tables: cleaned by type, sales feeds kept positive."""
    out = {}
    for name, df in feeds.items():
        cleaned = clean_table(df, has_values=(profiles or {}).get(name))
        if name in ("market_fact", "erp_sales"):
            cleaned = keep_positive(cleaned)
        out[name] = _conform(cleaned, PUBLISHED[(RAW_LAYER, name)])
    return out


def build_outputs(
    feeds: dict[str, DataFrame], profiles: dict[str, dict[str, bool]] | None = None
) -> dict[tuple[str, str], DataFrame]:
    """All six published tables, keyed by (layer, table)."""
    out = {(RAW_LAYER, n): df for n, df in cleaned_feeds(feeds, profiles).items()}
    out[(PROCESSED_LAYER, "market_cube")] = build_market_cube(
        feeds["market_fact"], feeds["product_dim"], feeds["region_dim"]
    )
    out[(PROCESSED_LAYER, "erp_cube")] = build_erp_cube(feeds["erp_sales"])
    return out


def run_together(tasks: dict, workers: int = 8) -> dict:
    """Run independent Spark actions from threads so their jobs share the cluster.

    ``tasks`` maps a name to a function without arguments; returns name -> result.
    The first failure is raised once every task has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def profile_feeds(feeds: dict[str, DataFrame]) -> dict[str, dict[str, bool]]:
    """Which columns of each feed hold a value; fails before anything is written when a feed has no rows."""
    profiles = run_together({name: (lambda df=df: columns_with_values(df)) for name, df in feeds.items()})
    empty = [name for name, has_values in profiles.items() if not any(has_values.values()) and feeds[name].isEmpty()]
    if empty:
        raise ValueError(f"no input rows in feed(s): {', '.join(empty)}; nothing was published")
    return profiles


REPORT_SCHEMA = "layer string, table_name string, run_date string, row_count long, sales_total long"


def publish_all(
    spark: SparkSession, feeds: dict[str, DataFrame], out_root: str, run_date: str
) -> DataFrame:
    """Clean, build and publish the six tables for ``run_date``; report what was written.

    Row counts and sales totals are observed while each table is written, so
    the report costs no second pass over the published files.  The six writes
    are independent and run as concurrent jobs.
    """
    profiles = profile_feeds(feeds)
    outputs = build_outputs(feeds, profiles)
    written = run_together({
        key: (lambda df=df, key=key: publish_observed(df, out_root, key[0], run_date, key[1], MEASURE[key[1]]))
        for key, df in outputs.items()
    })
    report = [(layer, table, run_date, *written[(layer, table)]) for layer, table in outputs]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_feeds(spark: SparkSession, root: str, feed_format: str = "parquet") -> dict[str, DataFrame]:
    """The four feeds under ``root``: Parquet tables, or the delivered CSV files.

    With ``feed_format="csv"`` every part file of every snapshot and batch
    folder is read with the declared schema (``mx/*/<table>/*.csv`` and
    ``erp/mx/*/*/*/*.csv``), each row tagged with its file.
    """
    if feed_format == "csv":
        return {n: load_feed(spark, root, n) for n in FEED_NAMES}
    if feed_format != "parquet":
        raise ValueError(f"feed_format must be 'parquet' or 'csv', not {feed_format!r}")
    return {n: read_table(spark, root, n) for n in FEED_NAMES}


def _publish_one(spark: SparkSession, df: DataFrame, layer: str, table: str,
                 out_root: str | None, run_date: str | None) -> DataFrame:
    out_root = out_root or shared_root(spark, f"{layer}-{table}")
    run_date = run_date or run_date_label()
    publish(df, out_root, layer, run_date, table)
    return read_published(spark, out_root, layer, run_date, table, PUBLISHED[(layer, table)])


# ---------------------------------------------------------------- queries


def clean_market_fact(spark: SparkSession, root: str, out_root: str | None = None,
                      run_date: str | None = None) -> DataFrame:
    """Market facts cleaned by type with positive sales, published in the raw layer."""
    df = cleaned_feeds({"market_fact": read_table(spark, root, "market_fact")})["market_fact"]
    return _publish_one(spark, df, RAW_LAYER, "market_fact", out_root, run_date)


def clean_erp_sales(spark: SparkSession, root: str, out_root: str | None = None,
                    run_date: str | None = None) -> DataFrame:
    """ERP lines cleaned by type with positive sales, published in the raw layer."""
    df = cleaned_feeds({"erp_sales": read_table(spark, root, "erp_sales")})["erp_sales"]
    return _publish_one(spark, df, RAW_LAYER, "erp_sales", out_root, run_date)


def clean_product_dim(spark: SparkSession, root: str, out_root: str | None = None,
                      run_date: str | None = None) -> DataFrame:
    """Product dimension cleaned (text stripped, missing text 'N/D'), published in the raw layer."""
    df = cleaned_feeds({"product_dim": read_table(spark, root, "product_dim")})["product_dim"]
    return _publish_one(spark, df, RAW_LAYER, "product_dim", out_root, run_date)


def clean_region_dim(spark: SparkSession, root: str, out_root: str | None = None,
                     run_date: str | None = None) -> DataFrame:
    """Region dimension cleaned (text stripped, missing text 'N/D'), published in the raw layer."""
    df = cleaned_feeds({"region_dim": read_table(spark, root, "region_dim")})["region_dim"]
    return _publish_one(spark, df, RAW_LAYER, "region_dim", out_root, run_date)


def market_cube(spark: SparkSession, root: str, out_root: str | None = None,
                run_date: str | None = None) -> DataFrame:
    """Monthly market cube per region and product, published in the processed layer.

    Returned in report order: region, product, year, month_period, all descending.
    """
    fact, product, region = (read_table(spark, root, n) for n in ("market_fact", "product_dim", "region_dim"))
    cube = build_market_cube(fact, product, region)
    out = _publish_one(spark, cube, PROCESSED_LAYER, "market_cube", out_root, run_date)
    return _report_order(out, "region", "product")


def erp_cube(spark: SparkSession, root: str, out_root: str | None = None,
             run_date: str | None = None) -> DataFrame:
    """Monthly ERP cube per zone and product line, published in the processed layer."""
    cube = build_erp_cube(read_table(spark, root, "erp_sales"))
    out = _publish_one(spark, cube, PROCESSED_LAYER, "erp_cube", out_root, run_date)
    return _report_order(out, "zone", "product_name")


def _report_order(df: DataFrame, *series: str) -> DataFrame:
    return df.orderBy(
        *[F.col(s).desc() for s in series], F.col("year").desc(),
        month_number("month").desc(), F.col("sales_cumulative"),
    )


def refresh_all(spark: SparkSession, root: str, out_root: str | None = None,
                run_date: str | None = None, feed_format: str = "parquet") -> DataFrame:
    """Full refresh of the six published tables under one run date; returns the report."""
    out_root = out_root or shared_root(spark, "refresh")
    run_date = run_date or run_date_label()
    return publish_all(spark, read_feeds(spark, root, feed_format), out_root, run_date)


MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("sha256", T.StringType()),
])


def published_files(spark: SparkSession, out_root: str, run_date: str) -> DataFrame:
    """Every data file of a run date with its row count, length and SHA-256; each file is hashed by one task."""
    parts = []
    for (layer, table), schema in PUBLISHED.items():
        folder = table_path(out_root, layer, run_date, table)

        def relative(path: str, layer=layer, table=table):
            name = F.element_at(F.split(path, "/"), -1)
            return F.concat(F.lit(f"{layer}/{run_date}/{table}/"), name).alias("path")

        rows = read_csv_table(spark, folder, schema).groupBy(relative("_metadata.file_path")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        files = spark.read.format("binaryFile").load(folder).select(
            relative("path"), F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("sha256")
        )
        parts.append(files.join(rows, "path", "left").select(
            F.lit(run_date).alias("run_date"), F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "path",
            F.coalesce("row_count", F.lit(0)).alias("row_count"), "size_bytes", "sha256",
        ))
    return reduce(DataFrame.unionByName, parts)


def publish_manifest(
    spark: SparkSession, root: str, out_root: str | None = None, run_date: str = "20210101"
) -> DataFrame:
    """Publish the six tables, then store a list of their files so that readers can verify the run.

    The manifest is written after all tables are complete, as a table of its own
    layer under the same run date; a rerun replaces it.
    """
    out_root = out_root or shared_root(spark, "manifest")
    publish_all(spark, read_feeds(spark, root), out_root, run_date)
    publish(published_files(spark, out_root, run_date), out_root, "manifest", run_date, "files")
    return read_published(spark, out_root, "manifest", run_date, "files", MANIFEST_SCHEMA)


def inventory(spark: SparkSession, out_root: str) -> DataFrame:
    """run_date, layer, table_name, row_count of every published table under ``out_root``."""
    parts = []
    for (layer, table), schema in PUBLISHED.items():
        df = read_csv_table(spark, table_path(out_root, layer, "*", table), schema)
        date = F.regexp_extract(F.col("_metadata.file_path"), rf"/{layer}/(\d{{8}})/{table}/", 1)
        parts.append(
            df.select(date.alias("run_date"))
            .groupBy("run_date").agg(F.count(F.lit(1)).alias("row_count"))
            .select("run_date", F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
        )
    return reduce(DataFrame.unionByName, parts)


def rerun_same_day(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish 20210101 and 20210102, then 20210102 again; list what the folder holds."""
    out_root = out_root or shared_root(spark, "rerun")
    feeds = read_feeds(spark, root)
    for day in ("20210101", "20210102", "20210102"):
        publish_all(spark, feeds, out_root, day)
    return inventory(spark, out_root)


# ---------------------------------------------------------------- SQL statements of the results

def _sql_clean_select(table: str) -> str:
    cols = []
    for f in PUBLISHED[(RAW_LAYER, table)].fields:
        if f.name == "sales":
            cols.append(f"CAST(trunc(coalesce({sql_nan_to_null('sales')}, 0)) AS BIGINT) AS sales")
        elif isinstance(f.dataType, T.LongType):
            cols.append(f"coalesce({f.name}, 0) AS {f.name}")
        else:
            cols.append(f"{sql_clean_text(f.name)} AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM {table}"


CLEAN_MARKET_FACT_SQL = f"SELECT * FROM ({_sql_clean_select('market_fact')}) WHERE sales > 0"
CLEAN_ERP_SALES_SQL = f"SELECT * FROM ({_sql_clean_select('erp_sales')}) WHERE sales > 0"
CLEAN_PRODUCT_DIM_SQL = _sql_clean_select("product_dim")
CLEAN_REGION_DIM_SQL = _sql_clean_select("region_dim")


def refresh_sql(run_date: str) -> str:
    parts = [
        f"SELECT 'raw' AS layer, 'market_fact' AS table_name, '{run_date}' AS run_date, count(*) AS row_count, "
        f"CAST(sum(sales) AS BIGINT) AS sales_total FROM ({CLEAN_MARKET_FACT_SQL})",
        f"SELECT 'raw', 'erp_sales', '{run_date}', count(*), CAST(sum(sales) AS BIGINT) FROM ({CLEAN_ERP_SALES_SQL})",
        f"SELECT 'raw', 'product_dim', '{run_date}', count(*), CAST(NULL AS BIGINT) FROM product_dim",
        f"SELECT 'raw', 'region_dim', '{run_date}', count(*), CAST(NULL AS BIGINT) FROM region_dim",
        f"SELECT 'processed', 'market_cube', '{run_date}', count(*), CAST(sum(sales) AS BIGINT) FROM ({MARKET_CUBE_SQL})",
        f"SELECT 'processed', 'erp_cube', '{run_date}', count(*), CAST(sum(sales) AS BIGINT) FROM ({ERP_CUBE_SQL})",
    ]
    return "\nUNION ALL\n".join(parts)


# The refresh report for a run on the current date.
REFRESH_ALL_SQL = refresh_sql(run_date_label())

RERUN_SAME_DAY_SQL = "\nUNION ALL\n".join(
    f"SELECT run_date, layer, table_name, row_count FROM ({refresh_sql(day)})" for day in ("20210101", "20210102")
)
