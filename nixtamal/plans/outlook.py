"""Where sales are heading: lasting shifts of level, and forecasts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.operators.level_shifts import level_shifts
from nixtamal.operators.reconcile import add_up
from nixtamal.operators.series import month_index, period_label
from nixtamal.plans.market import read_star, series_months
from nixtamal.plans.reports import SERIES, step_forecasts

METHODS = ("trend", "smoothing", "last")
LEVEL = ("level", *SERIES)


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a product's sales in a region moved to a lasting new level."""
    return level_shifts(series_months(*read_star(spark, root)).where("year <> 0"), SERIES)


def base_forecasts(months: DataFrame, least_months: int = 6) -> DataFrame:
    """Next month's forecast of every product, region and the market, each on its own.

    ``months`` has region, product, t (month index) and sales.  Series run from
    their first month to the latest of all, with zero for months without sales.
    Each uses the method with the smallest mean error on its own past months, and
    smoothing when there are too few.  Returns level, region, product, t, base
    and weight (mean monthly sales).
    """
    latest = months.agg(F.max("t")).first()[0]
    if latest is None:
        latest = 0
    levels = F.inline(F.array(*[
        F.struct(
            F.lit(level).alias("level"), (F.col("region") if level != "market" else F.lit(None)).alias("region"),
            (F.col("product") if level == "product" else F.lit(None)).alias("product"), "t", "sales",
        )
        for level in ("product", "region", "market")
    ]))
    sums = months.select(levels).groupBy(*LEVEL, "t").agg(F.sum("sales").alias("sales"))
    starts = sums.groupBy(*LEVEL).agg(F.min("t").alias("first"))
    calendar = starts.select(*LEVEL, F.explode(F.sequence("first", F.lit(latest + 1).cast("long"))).alias("t"))
    filled = sums.unionByName(calendar.withColumn("sales", F.lit(0).cast("long"))).groupBy(*LEVEL, "t").agg(F.sum("sales").alias("sales"))
    filled = filled.withColumn("sales", F.when(F.col("t") <= latest, F.col("sales")))

    steps = step_forecasts(filled, LEVEL)
    tested = (F.col("place") > least_months) & F.col("sales").isNotNull()
    found = steps.groupBy(*LEVEL).agg(
        F.avg("sales").alias("weight"),
        *[F.avg(F.when(tested, F.abs(F.col("sales") - F.col(m)))).alias(f"{m}_error") for m in METHODS],
        *[F.max(F.when(F.col("sales").isNull(), F.col(m))).alias(m) for m in METHODS],
    )
    # Rounded, so that equal errors are ties in spite of the last digits.
    errors = {m: F.round(f"{m}_error", 6) for m in METHODS}
    least = F.least(*errors.values())
    base = F.when(least.isNull(), F.col("smoothing"))
    for method in METHODS:
        base = base.when(errors[method] == least, F.col(method))
    return found.select(*LEVEL, F.lit(latest + 1).cast("long").alias("t"), base.alias("base"), "weight")


def reconciled_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Next month's sales of every product, region and the market, where the parts add up to the totals."""
    months = series_months(*read_star(spark, root)).where("year <> 0")
    months = months.select(*SERIES, month_index().cast("long").alias("t"), "sales")
    own = base_forecasts(months).checkpoint()
    market = own.where("level = 'market'").select("base", "weight").first()
    if market is None:
        return own.select(*LEVEL, period_label(F.col("t")).alias("target_period"), "base", F.col("base").alias("forecast"))
    products = own.where("level = 'product'")
    products = add_up(products, own.where("level = 'region'").select("region", "base", "weight"), tuple(market))
    # Totals are sums of the product forecasts, so they add up exactly as published.
    in_regions = products.groupBy("region").agg(F.sum("forecast").alias("forecast"))
    totals = in_regions.withColumn("level", F.lit("region")).unionByName(
        in_regions.agg(F.sum("forecast").alias("forecast")).select(F.lit(None).cast("string").alias("region"), "forecast", F.lit("market").alias("level"))
    )
    above = own.where("level <> 'product'").alias("own").join(
        totals.alias("sums"), F.expr("own.level = sums.level AND own.region <=> sums.region")
    ).select("own.*", "sums.forecast")
    return products.select(*above.columns).unionByName(above).select(
        *LEVEL, period_label(F.col("t")).alias("target_period"), "base", "forecast"
    )
