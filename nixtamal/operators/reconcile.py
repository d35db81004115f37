"""Adjust forecasts of a market, its regions and their products so that the parts add up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_up(products: DataFrame, regions: DataFrame, market: tuple[float, float]) -> DataFrame:
    """Product forecasts, none below zero, whose sums stay closest to all given forecasts.

    ``products`` has region, base and weight, ``regions`` one such row each, and
    ``market`` is the base and weight of everything.  The result minimises the sum
    of (forecast - base)^2 / weight over products, regions and the market, where
    a region's forecast is the sum of its products'.  Returns products with their
    forecast.

    In the optimum a product's forecast is base + weight * pull, with one pull for
    each region, or zero where that is negative.  Leaving out a product that
    would be negative only lowers the pulls, so products once left out stay out
    and a few passes settle which ones they are.  Only sums leave the tasks.
    """
    base, weight = market
    pulls, left = None, None
    while True:
        active = products if pulls is None else products.join(pulls, "region").where("base + weight * pull > 0")
        sums = active.groupBy("region").agg(
            F.sum("base").alias("parts"), F.sum("weight").alias("give"), F.count(F.lit(1)).alias("active")
        )
        known = regions.join(sums, "region", "left").fillna(0, ["parts", "give", "active"])
        share = F.col("give") / (F.col("give") + F.col("weight"))
        total = known.agg(
            F.sum(F.col("parts") + share * (F.col("base") - F.col("parts"))).alias("sales"),
            F.sum(share * F.col("weight")).alias("give"),
            F.sum("active").alias("active"),
        ).first()
        if total["active"] == left:
            forecast = F.greatest(F.lit(0.0), F.col("base") + F.col("weight") * F.col("pull"))
            return products.join(pulls, "region").withColumn("forecast", forecast).drop("pull")
        left = total["active"]
        excess = (total["sales"] - base) / (weight + total["give"])
        pull = (F.col("base") - F.col("parts") - F.col("weight") * excess) / (F.col("give") + F.col("weight"))
        pulls = known.select("region", pull.alias("pull")).checkpoint()
