"""Market feed: star schema of facts, products and regions, up to the market cube.

Plan shape at scale
-------------------
Facts are by far the largest table, and one product id can hold a tenth of
them.  Dimensions are first reduced to one row per (id, cleaned label tuple)
with a ``copies`` count; each cleaned, positive fact is joined to them and its
amount multiplied by the matching copies, which is exactly what pairing the
fact with every dimension row of its id would give.  The only aggregate then
groups by labels and month, so its partial aggregation collapses each task's
rows to a few thousand groups before the shuffle.

Dimension sides are not hinted: the planner broadcasts them while their
measured size stays under ``spark.sql.autoBroadcastJoinThreshold`` (checked
again at runtime by adaptive execution), which keeps the hot product inside
map tasks.  Beyond it the join is shuffled on the id and adaptive skew
handling splits the hot id's partition across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.functions.numeric import sql_truncated_amount, truncated_amount
from nixtamal.functions.text import (
    clean_text,
    sql_clean_text,
    sql_month_number,
    sql_strip,
    strip_ws,
)
from nixtamal.operators.cube import monthly_sum, series_cube, with_month_period
from nixtamal.sources.feeds import read_table

FACT_KEY = ["year", "month", "month_period", "id_region", "id_product"]
MARKET_CUBE_COLUMNS = ["year", "month", "region", "product", "sales", "sales_cumulative", "dif_vs_prev"]


def read_star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, root, n) for n in ("market_fact", "product_dim", "region_dim"))


def positive_facts(fact: DataFrame, *keep: str) -> DataFrame:
    """Fact rows fit for the cube, one per input row, with the columns to ``keep`` as they are.

    year and ids null become 0; month is stripped and must be a valid
    abbreviation (month_period is its number); sales becomes a long amount,
    truncated toward zero, and must be above zero.
    """
    out = fact.select(
        *keep,
        F.coalesce("year", F.lit(0)).cast("long").alias("year"),
        strip_ws("month").alias("month"),
        truncated_amount("sales").alias("sales"),
        F.coalesce("id_region", F.lit(0)).cast("long").alias("id_region"),
        F.coalesce("id_product", F.lit(0)).cast("long").alias("id_product"),
    )
    out = with_month_period(out)
    return out.where((F.col("sales") > 0) & F.col("month_period").isNotNull())


def dimension_labels(dim: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Cleaned label tuples per dimension id, with how many rows carry each tuple."""
    return (
        dim.select(key, *[clean_text(c).alias(c) for c in labels])
        .groupBy(key, *labels)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def labelled_fact_sums(
    fact: DataFrame,
    product: DataFrame,
    region: DataFrame,
    product_labels: Sequence[str] = ("product", "producer"),
    region_labels: Sequence[str] = ("region",),
) -> DataFrame:
    """Positive facts joined to every matching product and region row (inner joins).

    Each amount is multiplied by the matching dimension rows, as a
    row-by-row pairing would do.
    """
    return label_key_sums(positive_facts(fact), product, region, product_labels, region_labels)


def label_key_sums(
    key_sums: DataFrame,
    product: DataFrame,
    region: DataFrame,
    product_labels: Sequence[str] = ("product", "producer"),
    region_labels: Sequence[str] = ("region",),
) -> DataFrame:
    """Join facts to the cleaned dimension labels."""
    p = dimension_labels(product, "id_product", product_labels).withColumnRenamed("copies", "p_copies")
    r = dimension_labels(region, "id_region", region_labels).withColumnRenamed("copies", "r_copies")
    joined = key_sums.join(p, "id_product").join(r, "id_region")
    return joined.select(
        "year", "month", "month_period", *region_labels, *product_labels,
        (F.col("sales") * F.col("p_copies") * F.col("r_copies")).alias("sales"),
    )


def monthly_market(
    fact: DataFrame,
    product: DataFrame,
    region: DataFrame,
    product_labels: Sequence[str] = ("product", "producer"),
) -> DataFrame:
    """Monthly market sales per (year, month, month_period, region, *product_labels)."""
    labelled = labelled_fact_sums(fact, product, region, product_labels)
    keys = ["year", "month", "month_period", "region", *product_labels]
    return monthly_sum(labelled, keys).select(*keys, "sales")


def series_months(fact: DataFrame, product: DataFrame, region: DataFrame) -> DataFrame:
    """Monthly sales per (region, product, year, month_period), producers and spellings merged."""
    labelled = labelled_fact_sums(fact, product, region, ("product",))
    return labelled.groupBy("region", "product", "year", "month_period").agg(F.sum("sales").alias("sales"))


def build_market_cube(fact: DataFrame, product: DataFrame, region: DataFrame) -> DataFrame:
    monthly = monthly_market(fact, product, region)
    return series_cube(monthly, ("region", "product"), ("producer", "month"), MARKET_CUBE_COLUMNS)


def build_market_cube_by_brand(fact: DataFrame, product: DataFrame, region: DataFrame) -> DataFrame:
    monthly = monthly_market(fact, product, region, ("product", "product_brand", "producer"))
    cols = ["year", "month", "region", "product", "product_brand", "sales", "sales_cumulative", "dif_vs_prev"]
    return series_cube(monthly, ("region", "product", "product_brand"), ("producer", "month"), cols)


# ---------------------------------------------------------------- queries


def monthly_sales_market(spark: SparkSession, root: str) -> DataFrame:
    """Monthly market sales per region, product and producer (the cube's aggregate)."""
    return monthly_market(*read_star(spark, root))


def market_cube_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Market cube whose series also split by product brand."""
    return build_market_cube_by_brand(*read_star(spark, root))


# ---------------------------------------------------------------- SQL statements of the results

# Cleaned fact amounts with their month number, as a WITH-clause entry.
FACT_AMOUNTS_SQL = f"""
facts AS (
  SELECT coalesce(year, 0) AS year, {sql_strip('month')} AS month,
         coalesce(id_region, 0) AS id_region, coalesce(id_product, 0) AS id_product,
         {sql_month_number(sql_strip('month'))} AS month_period,
         {sql_truncated_amount('sales')} AS amount
  FROM market_fact
)"""

MONTHLY_SALES_MARKET_SQL = f"""
WITH {FACT_AMOUNTS_SQL}
SELECT f.year, f.month, CAST(f.month_period AS INTEGER) AS month_period,
       {sql_clean_text('r.region')} AS region, {sql_clean_text('p.product')} AS product,
       {sql_clean_text('p.producer')} AS producer, CAST(sum(f.amount) AS BIGINT) AS sales
FROM facts f JOIN product_dim p ON f.id_product = p.id_product
             JOIN region_dim r ON f.id_region = r.id_region
WHERE f.amount > 0 AND f.month_period IS NOT NULL
GROUP BY ALL
"""

MARKET_CUBE_SQL = f"""
WITH monthly AS ({MONTHLY_SALES_MARKET_SQL})
SELECT year, month, region, product, sales,
       CAST(sum(sales) OVER (PARTITION BY region, product
                             ORDER BY year, month_period, producer, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY region, product
                                ORDER BY year, month_period, producer DESC, month DESC) AS dif_vs_prev
FROM monthly
"""

MARKET_CUBE_BY_BRAND_SQL = f"""
WITH {FACT_AMOUNTS_SQL}, monthly AS (
  SELECT f.year, f.month, f.month_period,
         {sql_clean_text('r.region')} AS region, {sql_clean_text('p.product')} AS product,
         {sql_clean_text('p.product_brand')} AS product_brand,
         {sql_clean_text('p.producer')} AS producer, CAST(sum(f.amount) AS BIGINT) AS sales
  FROM facts f JOIN product_dim p ON f.id_product = p.id_product
               JOIN region_dim r ON f.id_region = r.id_region
  WHERE f.amount > 0 AND f.month_period IS NOT NULL
  GROUP BY ALL
)
SELECT year, month, region, product, product_brand, sales,
       CAST(sum(sales) OVER (PARTITION BY region, product, product_brand
                             ORDER BY year, month_period, producer, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY region, product, product_brand
                                ORDER BY year, month_period, producer DESC, month DESC) AS dif_vs_prev
FROM monthly
"""

# Series months: monthly market sales per (region, product, year, month_period).
SERIES_MONTHS_SQL = f"""
SELECT region, product, year, month_period, CAST(sum(sales) AS BIGINT) AS sales
FROM ({MONTHLY_SALES_MARKET_SQL}) m
GROUP BY region, product, year, month_period
"""
