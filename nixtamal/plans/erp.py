"""The company's ERP feed: flat sales lines up to the ERP cube and its reports.

ERP lines carry their labels inline, so no join is needed.  Every report
aggregates straight from the scan: Spark's partial aggregation combines rows
inside each task, so the largest zone (about a quarter of all lines) is
reduced before the shuffle and never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.functions.numeric import sql_truncated_amount, truncated_amount
from nixtamal.functions.text import clean_text, sql_clean_text, sql_month_number, sql_strip, strip_ws
from nixtamal.operators.cleaning import clean_table, keep_positive
from nixtamal.operators.cube import monthly_sum, series_cube, with_month_period
from nixtamal.sources.feeds import read_table

ERP_CUBE_COLUMNS = ["year", "month", "zone", "product_name", "sales", "sales_cumulative", "dif_vs_prev"]


def read_erp(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "erp_sales")


def clean_positive_erp(erp: DataFrame, *, check_all_null: bool = True) -> DataFrame:
    """ERP lines cleaned by type, keeping only lines with sales above zero."""
    return keep_positive(clean_table(erp, check_all_null=check_all_null))


def positive_lines(erp: DataFrame, *labels: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned year, month, month_period, long sales, the cleaned ``labels`` and the columns to ``keep`` as they are.

    Only lines with a valid month and sales above zero are kept.
    """
    out = erp.select(
        *keep,
        F.coalesce("year", F.lit(0)).cast("long").alias("year"),
        strip_ws("month").alias("month"),
        *[clean_text(c).alias(c) for c in labels],
        truncated_amount("sales").alias("sales"),
    )
    out = with_month_period(out)
    return out.where((F.col("sales") > 0) & F.col("month_period").isNotNull())


def monthly_erp(erp: DataFrame, *labels: str, keep: Sequence[str] = ()) -> DataFrame:
    keys = [*keep, "year", "month", "month_period", *labels]
    return monthly_sum(positive_lines(erp, *labels, keep=keep), keys).select(*keys, "sales")


def build_erp_cube(erp: DataFrame) -> DataFrame:
    monthly = monthly_erp(erp, "zone", "product_name")
    return series_cube(monthly, ("zone", "product_name"), ("month",), ERP_CUBE_COLUMNS)


def build_erp_cube_by_flavor(erp: DataFrame) -> DataFrame:
    monthly = monthly_erp(erp, "zone", "product_name", "flavor")
    cols = ["year", "month", "zone", "product_name", "flavor", "sales", "sales_cumulative", "dif_vs_prev"]
    return series_cube(monthly, ("zone", "product_name", "flavor"), ("month",), cols)


# ---------------------------------------------------------------- queries


def monthly_sales_erp(spark: SparkSession, root: str) -> DataFrame:
    """Monthly company sales per zone and product line (the ERP cube's aggregate)."""
    return monthly_erp(read_erp(spark, root), "zone", "product_name")


def erp_cube_by_flavor(spark: SparkSession, root: str) -> DataFrame:
    """ERP cube whose series also split by flavor."""
    return build_erp_cube_by_flavor(read_erp(spark, root))


def erp_product_code_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per product code with its running total over all time."""
    lines = positive_lines(read_erp(spark, root), "product_code")
    monthly = lines.groupBy("product_code", "year", "month_period").agg(F.sum("sales").alias("sales"))
    w = (
        Window.partitionBy("product_code")
        .orderBy("year", "month_period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.withColumn("sales_cumulative", F.sum("sales").over(w))


def erp_flavor_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales per flavor within each zone and year, with the flavor's share."""
    lines = positive_lines(read_erp(spark, root), "zone", "flavor")
    mix = lines.groupBy("zone", "year", "flavor").agg(F.sum("sales").alias("sales"))
    total = F.sum("sales").over(Window.partitionBy("zone", "year"))
    return mix.withColumn("share", F.col("sales") / total)


def erp_zone_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per zone against the zone's previous calendar year."""
    lines = positive_lines(read_erp(spark, root), "zone", "product_name")
    yearly = lines.groupBy("zone", "year").agg(F.sum("sales").alias("sales"))
    prev = F.sum("sales").over(Window.partitionBy("zone").orderBy("year").rangeBetween(-1, -1))
    return (
        yearly.withColumn("previous_year_sales", prev)
        .withColumn("change", F.col("sales") - F.col("previous_year_sales"))
        .withColumn("pct_change", 100 * F.col("change") / F.col("previous_year_sales"))
        .select("zone", "year", "sales", "previous_year_sales", "change", "pct_change")
    )


# ---------------------------------------------------------------- SQL statements of the results

_ERP_LINES_SQL = f"""
lines AS (
  SELECT coalesce(year, 0) AS year, {sql_strip('month')} AS month,
         {sql_month_number(sql_strip('month'))} AS month_period,
         {sql_clean_text('zone')} AS zone, {sql_clean_text('product_name')} AS product_name,
         {sql_clean_text('flavor')} AS flavor, {sql_clean_text('product_code')} AS product_code,
         {sql_truncated_amount('sales')} AS sales
  FROM erp_sales
), valid AS (SELECT * FROM lines WHERE sales > 0 AND month_period IS NOT NULL)"""

MONTHLY_SALES_ERP_SQL = f"""
WITH {_ERP_LINES_SQL}
SELECT year, month, CAST(month_period AS INTEGER) AS month_period, zone, product_name,
       CAST(sum(sales) AS BIGINT) AS sales
FROM valid GROUP BY ALL
"""

ERP_CUBE_SQL = f"""
WITH monthly AS ({MONTHLY_SALES_ERP_SQL})
SELECT year, month, zone, product_name, sales,
       CAST(sum(sales) OVER (PARTITION BY zone, product_name ORDER BY year, month_period, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY zone, product_name
                                ORDER BY year, month_period, month DESC) AS dif_vs_prev
FROM monthly
"""

ERP_CUBE_BY_FLAVOR_SQL = f"""
WITH {_ERP_LINES_SQL}, monthly AS (
  SELECT year, month, month_period, zone, product_name, flavor, CAST(sum(sales) AS BIGINT) AS sales
  FROM valid GROUP BY ALL
)
SELECT year, month, zone, product_name, flavor, sales,
       CAST(sum(sales) OVER (PARTITION BY zone, product_name, flavor ORDER BY year, month_period, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY zone, product_name, flavor
                                ORDER BY year, month_period, month DESC) AS dif_vs_prev
FROM monthly
"""

ERP_PRODUCT_CODE_MONTHLY_SQL = f"""
WITH {_ERP_LINES_SQL}, monthly AS (
  SELECT product_code, year, CAST(month_period AS INTEGER) AS month_period, CAST(sum(sales) AS BIGINT) AS sales
  FROM valid GROUP BY ALL
)
SELECT *, CAST(sum(sales) OVER (PARTITION BY product_code ORDER BY year, month_period) AS BIGINT)
          AS sales_cumulative
FROM monthly
"""

ERP_FLAVOR_MIX_SQL = f"""
WITH {_ERP_LINES_SQL}, mix AS (
  SELECT zone, year, flavor, CAST(sum(sales) AS BIGINT) AS sales FROM valid GROUP BY ALL
)
SELECT *, sales / sum(sales) OVER (PARTITION BY zone, year) AS share FROM mix
"""

ERP_ZONE_YEAR_OVER_YEAR_SQL = f"""
WITH {_ERP_LINES_SQL}, yearly AS (
  SELECT zone, year, CAST(sum(sales) AS BIGINT) AS sales FROM valid GROUP BY ALL
)
SELECT y.zone, y.year, y.sales, p.sales AS previous_year_sales, y.sales - p.sales AS change,
       100 * (y.sales - p.sales) / p.sales AS pct_change
FROM yearly y LEFT JOIN yearly p ON p.zone = y.zone AND p.year = y.year - 1
"""
