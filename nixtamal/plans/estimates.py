"""Approximate and sampled answers for dashboards over very large fact tables.

Each estimate is one aggregate whose partial state is merged map-side:
HyperLogLog++ sketches for distinct counts, quantile sketches for
percentiles, per-id counters for heavy hitters, and a Bernoulli sample taken
before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.functions.numeric import sql_truncated_amount, truncated_amount
from nixtamal.functions.text import clean_text, sql_clean_text
from nixtamal.plans.market import MONTHLY_SALES_MARKET_SQL, labelled_fact_sums, read_star
from nixtamal.sources.feeds import read_table


def approx_distinct_products(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products sold per region and year (HyperLogLog++)."""
    sold = labelled_fact_sums(*read_star(spark, root), ("product",))
    return sold.groupBy("region", "year").agg(
        F.approx_count_distinct("product", rsd).cast("double").alias("approx_products")
    )


def _positive_amounts_by_region(spark: SparkSession, root: str, fact: DataFrame | None = None) -> DataFrame:
    fact = fact if fact is not None else read_table(spark, root, "market_fact")
    region = read_table(spark, root, "region_dim").select("id_region", clean_text("region").alias("region"))
    amounts = fact.select("id_region", truncated_amount("sales").alias("amount")).where(F.col("amount") > 0)
    return amounts.join(region, "id_region")


def approx_sales_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of single positive fact amounts per region.

    The quantile sketch bounds the rank error by ``n / accuracy``.
    """
    values = _positive_amounts_by_region(spark, root)
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return values.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "region", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def heavy_hitter_products(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all fact rows, with their row counts.

    Rows are counted per id in one aggregate (combined inside each task before
    the shuffle), so the reported counts are exact; the total N is a plain
    row count, which Parquet answers from file metadata.
    """
    fact = read_table(spark, root, "market_fact")
    n = fact.count()
    per_id = fact.groupBy("id_product").agg(F.count(F.lit(1)).alias("rows"))
    hitters = per_id.where(F.col("id_product").isNotNull() & (F.col("rows") >= F.lit(min_share * n)))
    return hitters.select(
        "id_product",
        F.col("rows").cast("double").alias("approx_rows"),
        (F.col("rows") / F.lit(n)).alias("approx_share"),
    )


def sampled_sales_total(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """Per-region total positive sales estimated from a Bernoulli sample of fact rows.

    A row is sampled by a hash of the seed, its file and its place in the file,
    so the same table and seed give the same sample however the scan is split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    chosen = F.shiftrightunsigned(place, 12).cast("double") < fraction * 2**52
    sample = read_table(spark, root, "market_fact").where(chosen)
    values = _positive_amounts_by_region(spark, root, sample)
    return values.groupBy("region").agg(
        F.count(F.lit(1)).alias("sampled_rows"), (F.sum("amount") / F.lit(fraction)).alias("estimated_sales")
    )


# ---------------------------------------------------------------- exact statements the estimates approximate

EXACT_DISTINCT_PRODUCTS_SQL = f"""
SELECT region, year, CAST(count(DISTINCT product) AS DOUBLE) AS approx_products
FROM ({MONTHLY_SALES_MARKET_SQL}) m GROUP BY region, year
"""

EXACT_SALES_QUANTILES_SQL = f"""
WITH v AS (
  SELECT {sql_clean_text('r.region')} AS region, {sql_truncated_amount('f.sales')} AS amount
  FROM market_fact f JOIN region_dim r ON f.id_region = r.id_region
)
SELECT region, count(*) AS n, quantile_disc(amount, 0.5) AS p50, quantile_disc(amount, 0.9) AS p90
FROM v WHERE amount > 0 GROUP BY region
"""

EXACT_HEAVY_HITTERS_SQL = """
WITH c AS (SELECT id_product, count(*) AS rows FROM market_fact GROUP BY id_product),
     n AS (SELECT count(*) AS n FROM market_fact)
SELECT id_product, CAST(rows AS DOUBLE) AS approx_rows, rows / n AS approx_share
FROM c, n WHERE id_product IS NOT NULL AND rows >= 0.01 * n
"""

EXACT_SALES_BY_REGION_SQL = f"""
SELECT {sql_clean_text('r.region')} AS region, count(*) AS rows, sum({sql_truncated_amount('f.sales')}) AS total
FROM market_fact f JOIN region_dim r ON f.id_region = r.id_region
WHERE {sql_truncated_amount('f.sales')} > 0
GROUP BY 1
"""
