"""The steps of the refresh, each runnable on its own over the feeds.

These are the building blocks that :mod:`nixtamal.plans.refresh` chains
together (fills, truncation, stripping, filters, joins, windows, sorts,
stacking, publishing), exposed one by one so each can be inspected and checked
separately.  Each takes a session and the folder of the feed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.functions.numeric import sql_nan_to_null, sql_truncated_amount, strict_number
from nixtamal.functions.text import (
    month_number as month_number_of,
    snapshot_date,
    sql_clean_text,
    sql_month_number,
    sql_strip,
    strip_ws,
)
from nixtamal.operators.cleaning import clean_table as clean_by_type, keep_positive
from nixtamal.operators.cube import delta_vs_previous as delta_column, running_total as running_column
from nixtamal.operators.star import join_dimension
from nixtamal.plans.erp import MONTHLY_SALES_ERP_SQL, monthly_erp
from nixtamal.plans.market import MONTHLY_SALES_MARKET_SQL, monthly_market, read_star
from nixtamal.sources.feeds import read_table, stack
from nixtamal.sources.publish import (
    RAW_LAYER,
    publish,
    read_csv_table,
    shared_root,
    table_path,
    write_csv,
)

NUMERIC = (T.LongType, T.DoubleType)


def _erp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "erp_sales")


def _numeric_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


# ---------------------------------------------------------------- column steps


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with missing numbers (null or NaN) replaced by zero, types kept."""
    erp = _erp(spark, root)
    return erp.na.fill(0, subset=_numeric_cols(erp))


def fill_text(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with missing text replaced by 'N/D' (text otherwise unchanged)."""
    erp = _erp(spark, root)
    return erp.na.fill("N/D", subset=_string_cols(erp))


def strip_text(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with leading and trailing Unicode whitespace removed from every text column."""
    erp = _erp(spark, root)
    return erp.select(*[strip_ws(c).alias(c) if c in _string_cols(erp) else F.col(c) for c in erp.columns])


def to_numeric(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with sales read from their text as delivered; text that is no number fails."""
    return _erp(spark, root).withColumn("sales", strict_number(F.col("sales").cast("string")))


def truncate_to_long(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with missing numbers filled and every number truncated toward zero to long."""
    erp = fill_numeric(spark, root)
    return erp.select(*[F.col(c).cast("long").alias(c) if c in _numeric_cols(erp) else F.col(c) for c in erp.columns])


def month_number(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with month_period, the number of the stripped month text (null if invalid)."""
    erp = _erp(spark, root)
    return erp.withColumn("month_period", month_number_of(strip_ws("month")))


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines cleaned by type (numbers filled and truncated, text stripped and filled), all rows."""
    return clean_by_type(_erp(spark, root))


def filter_positive(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ERP lines whose truncated sales are above zero."""
    return keep_positive(clean_by_type(_erp(spark, root)))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw ERP lines with a year, month number, zone and product line: the rows a grouping keeps."""
    erp = month_number(spark, root)
    return erp.dropna(subset=["year", "month_period", "zone", "product_name"])


def project_first_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` columns of the ERP lines after month_period was added (source kept)."""
    df = month_number(spark, root)
    return df.select(*df.columns[:n])


def run_date_stamp(spark: SparkSession, root: str) -> DataFrame:
    """The eight-digit run-date label of every snapshot date found in the market feed."""
    dates = read_table(spark, root, "market_fact").select(snapshot_date("source").alias("snapshot_date")).distinct()
    return dates.select("snapshot_date", F.date_format("snapshot_date", "yyyyMMdd").alias("run_date"))


# ---------------------------------------------------------------- joins


def join_product(spark: SparkSession, root: str) -> DataFrame:
    """Market facts left-joined to every product row of their id; clashing lineage suffixed."""
    fact, product, _ = read_star(spark, root)
    return join_dimension(fact, product, "id_product", "left", ("_fact", "_product"))


def join_region(spark: SparkSession, root: str) -> DataFrame:
    """Market facts left-joined to every region row of their id; clashing lineage suffixed."""
    fact, _, region = read_star(spark, root)
    return join_dimension(fact, region, "id_region", "left", ("_fact", "_region"))


def join_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """The star join of raw facts, products and regions: only columns on both sides get suffixes."""
    fact, product, region = read_star(spark, root)
    out = join_dimension(fact, product, "id_product", "left", ("_fact", "_product"))
    return join_dimension(out, region, "id_region", "left", ("_procesado", "_region"))


# ---------------------------------------------------------------- windows, sorts, projection


def running_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ERP sales per zone and product line with their all-time running total."""
    m = monthly_erp(_erp(spark, root), "zone", "product_name")
    order = [F.col("year"), F.col("month_period"), F.col("month")]
    return m.withColumn("sales_cumulative", running_column("sales", ("zone", "product_name"), order))


def delta_vs_previous(spark: SparkSession, root: str) -> DataFrame:
    """Monthly ERP sales per zone and product line minus the previous observed row."""
    m = monthly_erp(_erp(spark, root), "zone", "product_name")
    order = [F.col("year"), F.col("month_period"), F.col("month").desc()]
    return m.withColumn("dif_vs_prev", delta_column("sales", ("zone", "product_name"), order))


def _monthly_market(spark: SparkSession, root: str) -> DataFrame:
    return monthly_market(*read_star(spark, root))


_KEY = ["year", "month_period", "region", "producer", "product", "month"]


def sort_oldest_first(spark: SparkSession, root: str) -> DataFrame:
    """The monthly market aggregate oldest first (year, month, region, producer, product)."""
    return _monthly_market(spark, root).orderBy(*_KEY)


def sort_newest_first(spark: SparkSession, root: str) -> DataFrame:
    """The monthly market aggregate newest first, every key descending (region and product before producer)."""
    order = ["year", "month_period", "region", "product", "producer", "month"]
    return _monthly_market(spark, root).orderBy(*[F.col(c).desc() for c in order])


def sort_report(spark: SparkSession, root: str) -> DataFrame:
    """The monthly market aggregate in report order: region, product, year, month descending."""
    m = _monthly_market(spark, root)
    order = [F.col(c).desc() for c in ("region", "product", "year", "month_period")] + [F.col("producer"), F.col("month")]
    return m.orderBy(*order)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The monthly market aggregate reduced to the report columns (month_period and producer hidden)."""
    return _monthly_market(spark, root).select("year", "month", "region", "product", "sales")


def union_all(spark: SparkSession, root: str) -> DataFrame:
    """Two overlapping year ranges of the ERP feed, columns in different orders, stacked by name.

    Lines without a year come with the early ones.
    """
    erp = _erp(spark, root)
    early = erp.where(F.col("year").isNull() | (F.col("year") <= 2019))
    late = erp.where(F.col("year") >= 2019).select(*reversed(erp.columns))
    return stack(early, late)


# ---------------------------------------------------------------- sinks


def csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned regions written as CSV with a header and read back."""
    path = f"{out or shared_root(spark, 'csv_sink')}/region_dim"
    df = clean_by_type(read_table(spark, root, "region_dim"))
    write_csv(df, path, mode="errorifexists")
    return read_csv_table(spark, path, df.schema)


def dated_layer_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cleaned products published under two run dates, the second twice; rows per date read back."""
    out = out or shared_root(spark, "dated_layer_sink")
    df = clean_by_type(read_table(spark, root, "product_dim"))
    for day in ("20210301", "20210302", "20210302"):
        publish(df, out, RAW_LAYER, day, "product_dim")
    back = read_csv_table(spark, table_path(out, RAW_LAYER, "*", "product_dim"), df.schema)
    day = F.regexp_extract(F.col("_metadata.file_path"), r"/raw/(\d{8})/product_dim/", 1)
    return back.groupBy(day.alias("run_date")).agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------- SQL statements of the results

_ERP_COLS = ["year", "month", "country", "calorie_category", "flavor", "zone", "product_code", "product_name",
             "sales", "source"]
_ERP_TEXT = [c for c in _ERP_COLS if c not in ("year", "sales")]


def _erp_select(exprs: dict[str, str]) -> str:
    return "SELECT " + ", ".join(f"{exprs.get(c, c)} AS {c}" for c in _ERP_COLS) + " FROM erp_sales"


FILL_NUMERIC_SQL = _erp_select({"year": "coalesce(year, 0)", "sales": f"coalesce({sql_nan_to_null('sales')}, 0)"})
FILL_TEXT_SQL = _erp_select({c: f"coalesce({c}, 'N/D')" for c in _ERP_TEXT})
STRIP_TEXT_SQL = _erp_select({c: sql_strip(c) for c in _ERP_TEXT})
TO_NUMERIC_SQL = "SELECT * FROM erp_sales"
TRUNCATE_TO_LONG_SQL = _erp_select({
    "year": "coalesce(year, 0)", "sales": f"CAST(trunc(coalesce({sql_nan_to_null('sales')}, 0)) AS BIGINT)"
})
MONTH_NUMBER_SQL = f"SELECT *, CAST({sql_month_number(sql_strip('month'))} AS INTEGER) AS month_period FROM erp_sales"
CLEAN_TABLE_SQL = _erp_select({
    **{c: sql_clean_text(c) for c in _ERP_TEXT},
    "year": "coalesce(year, 0)", "sales": sql_truncated_amount("sales"),
})
FILTER_POSITIVE_SQL = f"SELECT * FROM ({CLEAN_TABLE_SQL}) WHERE sales > 0"
DROP_NULL_KEYS_SQL = (
    f"SELECT * FROM ({MONTH_NUMBER_SQL}) WHERE month_period IS NOT NULL AND zone IS NOT NULL "
    "AND product_name IS NOT NULL AND year IS NOT NULL"
)
PROJECT_FIRST_N_SQL = "SELECT * FROM erp_sales"
RUN_DATE_STAMP_SQL = """
SELECT DISTINCT strptime(regexp_extract(source, 'mx/([0-9]{8})/', 1), '%Y%m%d')::DATE AS snapshot_date,
       regexp_extract(source, 'mx/([0-9]{8})/', 1) AS run_date
FROM market_fact
"""

JOIN_PRODUCT_SQL = """
SELECT f.year, f.month, f.sales, f.id_region, f.id_product, f.source AS source_fact,
       p.calorie_category, p.product, p.product_brand, p.producer, p.source AS source_product
FROM market_fact f LEFT JOIN product_dim p ON f.id_product = p.id_product
"""
JOIN_REGION_SQL = """
SELECT f.year, f.month, f.sales, f.id_region, f.id_product, f.source AS source_fact,
       r.country, r.region, r.source AS source_region
FROM market_fact f LEFT JOIN region_dim r ON f.id_region = r.id_region
"""
JOIN_SUFFIXES_SQL = """
SELECT f.year, f.month, f.sales, f.id_region, f.id_product, f.source AS source_fact,
       p.calorie_category, p.product, p.product_brand, p.producer, p.source AS source_product,
       r.country, r.region, r.source
FROM market_fact f LEFT JOIN product_dim p ON f.id_product = p.id_product
     LEFT JOIN region_dim r ON f.id_region = r.id_region
"""


RUNNING_TOTAL_SQL = f"""
WITH m AS ({MONTHLY_SALES_ERP_SQL})
SELECT *, CAST(sum(sales) OVER (PARTITION BY zone, product_name ORDER BY year, month_period, month
                                ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative
FROM m
"""
DELTA_VS_PREVIOUS_SQL = f"""
WITH m AS ({MONTHLY_SALES_ERP_SQL})
SELECT *, sales - lag(sales) OVER (PARTITION BY zone, product_name ORDER BY year, month_period, month DESC)
          AS dif_vs_prev
FROM m
"""


SORT_OLDEST_FIRST_SQL = (
    f"SELECT * FROM ({MONTHLY_SALES_MARKET_SQL}) ORDER BY year, month_period, region, producer, product, month"
)
SORT_NEWEST_FIRST_SQL = (
    f"SELECT * FROM ({MONTHLY_SALES_MARKET_SQL}) ORDER BY year DESC, month_period DESC, region DESC, "
    "product DESC, producer DESC, month DESC"
)
SORT_REPORT_SQL = (
    f"SELECT * FROM ({MONTHLY_SALES_MARKET_SQL}) ORDER BY region DESC, product DESC, year DESC, "
    "month_period DESC, producer, month"
)
PROJECT_COLUMNS_SQL = f"SELECT year, month, region, product, sales FROM ({MONTHLY_SALES_MARKET_SQL})"
UNION_ALL_SQL = """
SELECT * FROM erp_sales WHERE year IS NULL OR year <= 2019
UNION ALL
SELECT * FROM erp_sales WHERE year >= 2019
"""
CSV_SINK_SQL = f"""
SELECT id_region, {sql_clean_text('country')} AS country, {sql_clean_text('region')} AS region,
       {sql_clean_text('source')} AS source
FROM region_dim
"""
DATED_LAYER_SINK_SQL = """
SELECT '20210301' AS run_date, count(*) AS row_count FROM product_dim
UNION ALL SELECT '20210302', count(*) FROM product_dim
"""
