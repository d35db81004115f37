"""How much of the market cube's sales is counted more than once, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.plans.market import FACT_AMOUNTS_SQL, positive_facts, read_star
from nixtamal.plans.snapshots import LATEST_MARKET_FACT_SQL, latest_facts


def sales_double_counting(spark: SparkSession, root: str) -> DataFrame:
    """The cube's sales of each month, split into net sales and what each cause adds.

    The cube pairs a fact with every row of its product and region.  ``from_facts``
    are superseded and repeated facts, ``from_products`` and ``from_regions`` what
    repeated dimension rows add.  Facts are summed per key before they meet the
    dimensions, which hold one row per id with its number of copies.
    """
    fact, product, region = read_star(spark, root)
    keys = ["year", "month_period", "id_region", "id_product"]
    every = positive_facts(fact).select(*keys, "sales", F.lit(0).cast("long").alias("net"))
    latest = positive_facts(latest_facts(fact)).select(*keys, F.lit(0).cast("long").alias("sales"), F.col("sales").alias("net"))
    amounts = every.union(latest).groupBy(*keys).agg(F.sum("sales").alias("sales"), F.sum("net").alias("net"))
    copies = amounts.join(product.groupBy("id_product").agg(F.count("*").alias("p")), "id_product").join(
        region.groupBy("id_region").agg(F.count("*").alias("r")), "id_region"
    )
    return copies.groupBy("year", "month_period").agg(
        F.sum(F.expr("sales * p * r")).alias("cube_sales"),
        F.sum(F.expr("sales - net")).alias("from_facts"),
        F.sum(F.expr("sales * (p - 1)")).alias("from_products"),
        F.sum(F.expr("sales * p * (r - 1)")).alias("from_regions"),
        F.sum("net").alias("net_sales"),
    )


# ---------------------------------------------------------------- SQL statements of the results

_KEPT = "amount > 0 AND month_period IS NOT NULL"
_LATEST_AMOUNTS = FACT_AMOUNTS_SQL.replace("facts AS", "latest AS").replace("FROM market_fact", f"FROM ({LATEST_MARKET_FACT_SQL})")

SALES_DOUBLE_COUNTING_SQL = f"""
WITH {FACT_AMOUNTS_SQL}, {_LATEST_AMOUNTS},
p AS (SELECT id_product, count(*) AS p FROM product_dim GROUP BY ALL),
r AS (SELECT id_region, count(*) AS r FROM region_dim GROUP BY ALL),
net AS (
  SELECT year, month_period, sum(amount) AS net FROM latest JOIN p USING (id_product) JOIN r USING (id_region)
  WHERE {_KEPT} GROUP BY ALL
)
SELECT year, CAST(month_period AS INTEGER) AS month_period, CAST(sum(amount * p * r) AS BIGINT) AS cube_sales,
       CAST(sum(amount) - coalesce(any_value(net), 0) AS BIGINT) AS from_facts,
       CAST(sum(amount * (p - 1)) AS BIGINT) AS from_products, CAST(sum(amount * p * (r - 1)) AS BIGINT) AS from_regions,
       CAST(coalesce(any_value(net), 0) AS BIGINT) AS net_sales
FROM facts JOIN p USING (id_product) JOIN r USING (id_region) LEFT JOIN net USING (year, month_period)
WHERE {_KEPT} GROUP BY year, month_period
"""
