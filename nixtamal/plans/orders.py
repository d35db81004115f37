"""Company orders: corrected lines with known products, customers that return, products bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.functions.numeric import nan_to_null
from nixtamal.functions.text import MISSING_TEXT, clean_text, erp_file_label
from nixtamal.operators.similar_names import closest_names, comparable
from nixtamal.sources.feeds import read_table
from nixtamal.sources.publish import shared_root

LINE_KEY = ["id_order", "line"]


def current_lines(lines: DataFrame) -> DataFrame:
    """Each order line once, as its latest file has it."""
    # NaN would otherwise count as the greatest amount.
    order = [erp_file_label("source").alias("file_date"), "source", nan_to_null("sales").alias("amount"),
             "id_customer", "order_date", "product", "sales"]
    return lines.groupBy(*LINE_KEY).agg(F.max(F.struct(*order)).alias("last")).select(
        *LINE_KEY, *[f"last.{name}" for name in ("id_customer", "order_date", "product", "sales", "source")]
    )


def match_products(lines: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Add the known product that a hand-typed name means, and how many edits away it is."""
    names = {
        "typed": lines.select(F.col("product").alias("name")),
        "known": product_dim.select(clean_text("product").alias("name")),
    }
    usable = {
        side: frame.where(F.col("name").isNotNull() & ~comparable("name").isin("", MISSING_TEXT.lower())).distinct()
        for side, frame in names.items()
    }
    matches = closest_names(usable["typed"], usable["known"]).toDF("product", "matched_product", "edits")
    return lines.join(matches, "product", "left").select(
        *LINE_KEY, "id_customer", "order_date", "product", "matched_product", "edits", "sales", "source"
    )


# ---------------------------------------------------------------- queries


def matched_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines after all corrections, each with the known product that was meant."""
    return match_products(current_lines(read_table(spark, root, "order_lines")), read_table(spark, root, "product_dim"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new customers of each month order again in later months, and for how much."""
    lines = current_lines(read_table(spark, root, "order_lines"))
    bought = lines.where("id_customer IS NOT NULL AND order_date IS NOT NULL AND sales > 0 AND NOT isnan(sales)")
    monthly = bought.groupBy("id_customer", F.trunc("order_date", "month").alias("month")).agg(F.sum("sales").alias("sales"))
    first = monthly.groupBy("id_customer").agg(F.min("month").alias("first_month"))
    cohorts = first.groupBy("first_month").agg(F.count("*").alias("customers"))
    later = F.months_between("month", "first_month").cast("int")
    active = monthly.join(first, "id_customer").groupBy("first_month", later.alias("months_later")).agg(
        F.count("*").alias("active"), F.sum("sales").alias("sales")
    )
    return active.join(cohorts, "first_month").select("first_month", "months_later", "customers", "active", "sales")


def products_bought_together(
    spark: SparkSession, root: str, least_orders: int = 5, least_share: float = 0.001
) -> DataFrame:
    """Sets of products that at least ``least_orders`` orders and ``least_share`` of all orders contain."""
    lines = matched_order_lines(spark, root).where("matched_product IS NOT NULL AND sales > 0 AND NOT isnan(sales)")
    # Stored, because the search reads the baskets several times.
    folder = shared_root(spark, "baskets")
    lines.groupBy("id_order").agg(F.collect_set("matched_product").alias("items")).select("items").write.parquet(folder)
    baskets = spark.read.parquet(folder)
    orders = float(max(baskets.count(), 1))
    enough = max(least_orders, orders * least_share)
    # The search takes a share; half an order less keeps rounding from losing a set.
    sets = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / orders).fit(baskets).freqItemsets.where(F.col("freq") >= enough)
    found = sets.select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))
    single = found.where("size(products) = 1").select(F.col("products")[0].alias("product"), F.col("orders").alias("alone"))
    parts = found.where("size(products) > 1").select("*", F.explode("products").alias("product")).join(single, "product")
    expected = F.exp(F.sum(F.log(F.col("alone") / orders)))
    return parts.groupBy("products", "orders").agg((F.first("orders") / orders / expected).alias("lift"))
