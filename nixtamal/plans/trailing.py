"""Monthly summaries of bounded size that answer any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.functions.text import clean_text
from nixtamal.operators.series import month_index
from nixtamal.plans.market import positive_facts, read_star
from nixtamal.plans.snapshots import REGION_ATTRS, current_dimension
from nixtamal.sources.publish import shared_root

# Sketch sizes: about 1 % error for products (two standard errors), and 0.2 % of all ranks for amounts.
PRODUCT_BITS = 14
AMOUNT_ITEMS = 2000


def monthly_summaries(fact: DataFrame, product: DataFrame, region: DataFrame) -> DataFrame:
    """One row per region and month t: n amounts, and sketches of their products and sizes.

    Facts without a year or without a known product and region don't count.
    Repeated facts do, repeated dimension rows don't.
    """
    regions = current_dimension(region, "id_region", REGION_ATTRS).select("id_region", clean_text("region").alias("region"))
    values = positive_facts(fact).where("year <> 0").join(product.select("id_product").distinct(), "id_product").join(regions, "id_region")
    return values.groupBy("region", month_index().cast("long").alias("t")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_agg("id_product", PRODUCT_BITS).alias("products"),
        F.kll_sketch_agg_bigint("sales", AMOUNT_ITEMS).alias("amounts"),
    )


def period_summaries(summaries: DataFrame, lengths: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Amounts, distinct products, median and 90th percentile of the periods that end with each summarised month.

    Each summary is merged into the periods that hold its month; no facts are read.
    """
    periods = F.explode(F.array(*[
        F.struct(F.lit(length).alias("months"), F.lit(later).alias("later")) for length in lengths for later in range(length)
    ]))
    spread = summaries.select("*", periods.alias("period")).select(
        "region", (F.col("t") + F.col("period.later")).alias("t"), "period.months", "n", "products", "amounts",
        (F.col("period.later") == 0).alias("own"),
    )
    merged = spread.groupBy("region", "t", "months").agg(
        F.sum("n").alias("n"), F.hll_union_agg("products").alias("products"),
        F.kll_merge_agg_bigint("amounts", AMOUNT_ITEMS).alias("amounts"), F.max("own").alias("own"),
    ).where("own")
    return merged.select(
        "region",
        F.floor((F.col("t") - 1) / 12).cast("long").alias("year"),
        ((F.col("t") - 1) % 12 + 1).cast("int").alias("month_period"),
        "months", "n",
        F.hll_sketch_estimate("products").cast("double").alias("approx_products"),
        F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.9)).alias("p90"),
    )


def trailing_period_summaries(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Products and typical amounts of trailing 1, 3 and 12 months, from summaries stored at ``table_path`` (a new folder)."""
    path = table_path or shared_root(spark, "monthly_summaries")
    monthly_summaries(*read_star(spark, root)).write.parquet(path)
    return period_summaries(spark.read.parquet(path))
