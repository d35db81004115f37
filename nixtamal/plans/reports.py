"""Market reports built on the monthly market aggregate.

Most reports start from *series months*: monthly market sales summed per
(region, product, year, month_period), producers and month spellings merged.
That table is small (one row per series and month) and every report below is
a short chain of aggregates and windows over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.functions.text import sql_clean_text
from nixtamal.operators.series import (
    calendar_lookup,
    exponential_level,
    linear_trend,
    month_index,
    period_label,
    top_k,
    with_group_share,
)
from nixtamal.plans.erp import MONTHLY_SALES_ERP_SQL, monthly_erp, read_erp
from nixtamal.plans.market import (
    FACT_AMOUNTS_SQL,
    MONTHLY_SALES_MARKET_SQL,
    SERIES_MONTHS_SQL,
    labelled_fact_sums,
    monthly_market,
    read_star,
    series_months,
)

SERIES = ("region", "product")


def _series_months(spark: SparkSession, root: str) -> DataFrame:
    return series_months(*read_star(spark, root))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return monthly_market(*read_star(spark, root))


# ---------------------------------------------------------------- period comparisons


def market_ytd_sales(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date sales per region and product, restarting every January."""
    sm = _series_months(spark, root)
    w = (
        Window.partitionBy("region", "product", "year")
        .orderBy("month_period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sm.select("region", "product", "year", "month_period", "sales", F.sum("sales").over(w).alias("ytd_sales"))


def market_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Percentage change against the series' previous observed month (gaps skipped)."""
    sm = _series_months(spark, root)
    prev = F.lag("sales").over(Window.partitionBy(*SERIES).orderBy("year", "month_period"))
    return (
        sm.withColumn("previous_sales", prev)
        .withColumn("pct_change", 100 * (F.col("sales") - F.col("previous_sales")) / F.col("previous_sales"))
        .select("region", "product", "year", "month_period", "sales", "previous_sales", "pct_change")
    )


def market_change_vs_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    """Change against the calendar month just before; null when that month has no sales."""
    sm = _series_months(spark, root)
    prior = calendar_lookup("sales", SERIES, month_index(), 1)
    return (
        sm.withColumn("prior_month_sales", prior)
        .withColumn("change", F.col("sales") - F.col("prior_month_sales"))
        .select("region", "product", "year", "month_period", "sales", "prior_month_sales", "change")
    )


def market_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Sales against the same month one year earlier."""
    sm = _series_months(spark, root)
    last = calendar_lookup("sales", SERIES, month_index(), 12)
    return (
        sm.withColumn("last_year_sales", last)
        .withColumn("yoy_change", F.col("sales") - F.col("last_year_sales"))
        .withColumn("yoy_pct", 100 * F.col("yoy_change") / F.col("last_year_sales"))
        .select("region", "product", "year", "month_period", "sales", "last_year_sales", "yoy_change", "yoy_pct")
    )


def market_rolling_3m(spark: SparkSession, root: str) -> DataFrame:
    """Sales of this and the two previous calendar months (absent months add zero)."""
    sm = _series_months(spark, root)
    w = Window.partitionBy(*SERIES).orderBy(month_index()).rangeBetween(-2, 0)
    return sm.select(
        "region", "product", "year", "month_period", "sales",
        F.sum("sales").over(w).alias("rolling_3m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def market_quarterly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly sales per series with change from the previous calendar quarter."""
    sm = _series_months(spark, root).withColumn("quarter", ((F.col("month_period") + 2) / 3).cast("int"))
    q = sm.groupBy("region", "product", "year", "quarter").agg(F.sum("sales").alias("sales"))
    prev = calendar_lookup("sales", SERIES, F.col("year") * 4 + F.col("quarter"), 1)
    return (
        q.withColumn("previous_quarter_sales", prev)
        .withColumn("change", F.col("sales") - F.col("previous_quarter_sales"))
        .select("region", "product", "year", "quarter", "sales", "previous_quarter_sales", "change")
    )


def series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar months without sales strictly inside each series."""
    sm = _series_months(spark, root).withColumn("t", month_index())
    nxt = F.lead("t").over(Window.partitionBy(*SERIES).orderBy("t"))
    gaps = sm.withColumn("next_t", nxt).where(F.col("next_t") - F.col("t") > 1)
    return gaps.select(
        "region", "product",
        period_label(F.col("t") + 1).alias("gap_start"),
        period_label(F.col("next_t") - 1).alias("gap_end"),
        (F.col("next_t") - F.col("t") - 1).cast("int").alias("missing_months"),
    )


def series_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """First and last month with sales, active and spanned months, lifetime sales per series."""
    sm = _series_months(spark, root).withColumn("t", month_index())
    agg = sm.groupBy(*SERIES).agg(
        F.min("t").alias("t0"), F.max("t").alias("t1"),
        F.count(F.lit(1)).cast("int").alias("active_months"), F.sum("sales").alias("total_sales"),
    )
    return agg.select(
        "region", "product",
        period_label(F.col("t0")).alias("first_period"),
        period_label(F.col("t1")).alias("last_period"),
        "active_months",
        (F.col("t1") - F.col("t0") + 1).cast("int").alias("span_months"),
        "total_sales",
    )


# ---------------------------------------------------------------- layouts and rankings


def market_rollup_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Sales at product, region, month and year level, one rollup over series months."""
    sm = _series_months(spark, root)
    r = sm.rollup("year", "month_period", "region", "product").agg(
        F.sum("sales").alias("sales"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "product").when(F.col("gid") == 1, "region")
        .when(F.col("gid") == 3, "month").when(F.col("gid") == 7, "year")
    )
    return r.where(F.col("gid") != 15).select(
        level.alias("level"), "year", "month_period", "region", "product", "sales"
    )


def market_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Twelve monthly sales side by side per region, product and year, plus the year total."""
    sm = _series_months(spark, root)
    months = [F.sum(F.when(F.col("month_period") == m, F.col("sales"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return sm.groupBy("region", "product", "year").agg(*months, F.sum("sales").alias("year_total"))


def top_products_per_region(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each region and year (ties by product text)."""
    sm = _series_months(spark, root)
    yearly = sm.groupBy("region", "year", "product").agg(F.sum("sales").alias("sales"))
    top = top_k(yearly, ("region", "year"), (F.col("sales").desc(), F.col("product")), k)
    return top.select("region", "year", F.col("rank").cast("int").alias("rank"), "product", "sales")


def region_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Regions ranked by yearly sales (ties share a rank) with their share of the year."""
    sm = _series_months(spark, root)
    yearly = sm.groupBy("year", "region").agg(F.sum("sales").alias("sales"))
    w = Window.partitionBy("year")
    return yearly.select(
        "year", "region", "sales",
        F.rank().over(w.orderBy(F.col("sales").desc())).cast("int").alias("rank"),
        (F.col("sales") / F.sum("sales").over(w)).alias("share"),
    )


def producer_share_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Each producer's share of its region's yearly sales."""
    m = _monthly(spark, root)
    g = m.groupBy("region", "year", "producer").agg(F.sum("sales").alias("sales"))
    out = with_group_share(g, ("region", "year"), total="region_sales")
    return out.select("region", "year", "producer", "sales", "region_sales", "share")


def product_share_in_region(spark: SparkSession, root: str) -> DataFrame:
    """Each product's share of its region's monthly sales."""
    sm = _series_months(spark, root)
    out = with_group_share(sm, ("region", "year", "month_period"), total="region_sales")
    return out.select("region", "product", "year", "month_period", "sales", "region_sales", "share")


def producer_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per producer across regions with its share of the month's market."""
    m = _monthly(spark, root)
    g = m.groupBy("producer", "year", "month_period").agg(F.sum("sales").alias("sales"))
    out = with_group_share(g, ("year", "month_period"), total="market_sales")
    return out.select("producer", "year", "month_period", "sales", "market_sales", "share")


def calorie_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Sales split by calorie category within each region and year."""
    fact, product, region = read_star(spark, root)
    labelled = labelled_fact_sums(fact, product, region, ("calorie_category",))
    g = labelled.groupBy("region", "year", "calorie_category").agg(F.sum("sales").alias("sales"))
    out = with_group_share(g, ("region", "year"))
    return out.select("region", "year", "calorie_category", "sales", "share")


def active_products_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct products and producers with sales per region and month."""
    m = _monthly(spark, root)
    return m.groupBy("region", "year", "month_period").agg(
        F.count_distinct("product").alias("products"), F.count_distinct("producer").alias("producers")
    )


def region_product_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many regions sold each product in each year, and its yearly sales."""
    sm = _series_months(spark, root)
    return sm.groupBy("product", "year").agg(
        F.count_distinct("region").alias("regions"), F.sum("sales").alias("sales")
    )


def erp_vs_market_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Company against reported market sales per calendar month, as a ratio."""
    e = monthly_erp(read_erp(spark, root), "zone", "product_name").groupBy("year", "month_period").agg(
        F.sum("sales").alias("erp_total")
    )
    m = _monthly(spark, root).groupBy("year", "month_period").agg(F.sum("sales").alias("market_total"))
    out = e.join(m, ["year", "month_period"], "full_outer")
    return out.select(
        "year", "month_period", "erp_total", "market_total",
        (F.col("erp_total") / F.col("market_total")).alias("ratio"),
    )


# ---------------------------------------------------------------- statistics and forecasts


def sales_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Months more than three population standard deviations from their series mean."""
    sm = _series_months(spark, root)
    stats = sm.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), F.avg("sales").alias("mean_sales"), F.stddev_pop("sales").alias("sd")
    ).where((F.col("n") >= 6) & (F.col("sd") > 0))
    out = sm.join(stats, list(SERIES)).withColumn("z", (F.col("sales") - F.col("mean_sales")) / F.col("sd"))
    return out.where(F.abs(F.col("sales") - F.col("mean_sales")) > 3 * F.col("sd")).select(
        "region", "product", "year", "month_period", "sales", "mean_sales", "z"
    )


def next_month_trend_forecast(spark: SparkSession, root: str, min_months: int = 6) -> DataFrame:
    """Next-month forecast per series from a least-squares linear trend over its months."""
    sm = _series_months(spark, root).withColumn("t", month_index().cast("long"))
    fit = linear_trend(sm, SERIES, "t", "sales").where(F.col("months_used") >= min_months)
    return fit.select(
        "region", "product", "months_used", "slope", "intercept",
        (F.col("__max_x") + 1).cast("long").alias("target_t"),
        (F.col("intercept") + F.col("slope") * (F.col("__max_x") + 1)).alias("forecast"),
    )


def exponential_smoothing_forecast(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Next-month forecast per series by simple exponential smoothing over observed months."""
    sm = _series_months(spark, root)
    lv = exponential_level(sm, SERIES, ("year", "month_period"), "sales", alpha)
    return lv.select(
        "region", "product", "months_used",
        (F.col("__last.year") * 100 + F.col("__last.month_period")).cast("long").alias("last_period"),
        F.col("level").alias("forecast"),
    )


# ---------------------------------------------------------------- brands, growth and forecast quality


def market_share_by_brand_month(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of its region's monthly market sales."""
    month = ("region", "year", "month_period")
    labelled = labelled_fact_sums(*read_star(spark, root), ("product_brand",))
    brands = labelled.groupBy(*month, "product_brand").agg(F.sum("sales").alias("sales"))
    return with_group_share(brands, month, total="region_sales").select(
        "region", "product_brand", "year", "month_period", "sales", "region_sales", "share"
    )


def sales_growth_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of each region's sales by products gained, lost, growing and declining."""
    labelled = labelled_fact_sums(*read_star(spark, root), ("product",))
    yearly = labelled.groupBy("region", "product", "year").agg(F.sum("sales").alias("sales"))
    # Each year's sales also count as the previous sales of the next year, so no self-join is needed.
    none = F.lit(None).cast("long")
    sides = F.inline(F.array(
        F.struct("year", "sales", none.alias("previous")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("sales"), F.col("sales").alias("previous")),
    ))
    both = yearly.select("region", "product", sides).groupBy("region", "product", "year").agg(
        F.max("sales").alias("now"), F.max("previous").alias("before")
    )
    change = F.col("now") - F.col("before")

    def total(condition, value):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    return both.groupBy("region", "year").agg(
        F.sum("before").alias("previous_sales"),
        total(F.col("before").isNull(), F.col("now")).alias("gained"),
        total(F.col("now").isNull(), -F.col("before")).alias("lost"),
        total(change > 0, change).alias("growth"),
        total(change < 0, change).alias("decline"),
        F.sum("now").alias("sales"),
    ).where("previous_sales IS NOT NULL AND sales IS NOT NULL")


def step_forecasts(months: DataFrame, series: Sequence[str]) -> DataFrame:
    """Forecasts (trend, smoothing, last) of each month ``t`` from the series' earlier months only.

    ``place`` counts the months of a series from 1.  A month without sales (null)
    can stand at the end of a series to get its forecast.
    """
    in_order = Window.partitionBy(*series).orderBy("t")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # Smoothing weighs a month 0.7 times as much with each month after it; the first month starts the level.
    months = months.withColumn("place", F.row_number().over(in_order)).withColumn(
        "weighted", F.when(F.col("place") == 1, 1.0).otherwise(0.3) * F.pow(F.lit(0.7), -F.col("place")) * F.col("sales")
    )
    return months.select(
        *series, "t", "place", "sales",
        F.regr_slope("sales", "t").over(earlier).alias("slope"),
        F.avg("t").over(earlier).alias("mean_t"),
        F.avg("sales").over(earlier).alias("mean_sales"),
        (F.sum("weighted").over(earlier) * F.pow(F.lit(0.7), F.col("place") - 1)).alias("smoothing"),
        F.lag("sales").over(in_order).cast("double").alias("last"),
    ).withColumn("trend", F.col("mean_sales") + F.col("slope") * (F.col("t") - F.col("mean_t")))


def forecast_backtest(spark: SparkSession, root: str, least_months: int = 6) -> DataFrame:
    """Error of the trend, smoothing and last-month forecasts on each series' past months.

    A month is forecast from the months before it only, once there are ``least_months`` of them.
    """
    months = _series_months(spark, root).where("year <> 0").withColumn("t", month_index("year", "month_period"))
    known = step_forecasts(months, SERIES).where(F.col("place") > least_months)
    forecasts = F.inline(F.array(*[
        F.struct(F.lit(name).alias("method"), F.abs(F.col("sales") - F.col(name)).alias("error"))
        for name in ("trend", "smoothing", "last")
    ]))
    return known.select(*SERIES, "sales", forecasts).groupBy(*SERIES, "method").agg(
        F.count(F.lit(1)).cast("int").alias("months_tested"),
        F.avg("error").alias("mean_abs_error"),
        (F.sum("error") / F.sum("sales")).alias("error_share"),
    )


# ---------------------------------------------------------------- SQL statements of the results

_SM = f"sm AS ({SERIES_MONTHS_SQL})"

MARKET_YTD_SALES_SQL = f"""
WITH {_SM}
SELECT region, product, year, month_period, sales,
       CAST(sum(sales) OVER (PARTITION BY region, product, year ORDER BY month_period) AS BIGINT) AS ytd_sales
FROM sm
"""

MARKET_PCT_CHANGE_SQL = f"""
WITH {_SM}, p AS (
  SELECT *, lag(sales) OVER (PARTITION BY region, product ORDER BY year, month_period) AS previous_sales FROM sm
)
SELECT region, product, year, month_period, sales, previous_sales,
       100.0 * (sales - previous_sales) / previous_sales AS pct_change
FROM p
"""

MARKET_CHANGE_VS_CALENDAR_MONTH_SQL = f"""
WITH {_SM}
SELECT a.region, a.product, a.year, a.month_period, a.sales, b.sales AS prior_month_sales,
       a.sales - b.sales AS change
FROM sm a LEFT JOIN sm b ON a.region = b.region AND a.product = b.product
     AND b.year * 12 + b.month_period = a.year * 12 + a.month_period - 1
"""

MARKET_YEAR_OVER_YEAR_SQL = f"""
WITH {_SM}
SELECT a.region, a.product, a.year, a.month_period, a.sales, b.sales AS last_year_sales,
       a.sales - b.sales AS yoy_change, 100.0 * (a.sales - b.sales) / b.sales AS yoy_pct
FROM sm a LEFT JOIN sm b ON a.region = b.region AND a.product = b.product
     AND b.year = a.year - 1 AND b.month_period = a.month_period
"""

MARKET_ROLLING_3M_SQL = f"""
WITH {_SM}
SELECT a.region, a.product, a.year, a.month_period, a.sales,
       CAST(sum(b.sales) AS BIGINT) AS rolling_3m, CAST(count(*) AS INTEGER) AS months_present
FROM sm a JOIN sm b ON a.region = b.region AND a.product = b.product
     AND b.year * 12 + b.month_period BETWEEN a.year * 12 + a.month_period - 2 AND a.year * 12 + a.month_period
GROUP BY a.region, a.product, a.year, a.month_period, a.sales
"""

MARKET_QUARTERLY_SALES_SQL = f"""
WITH {_SM}, q AS (
  SELECT region, product, year, CAST((month_period + 2) // 3 AS INTEGER) AS quarter,
         CAST(sum(sales) AS BIGINT) AS sales
  FROM sm GROUP BY ALL
)
SELECT a.region, a.product, a.year, a.quarter, a.sales, b.sales AS previous_quarter_sales,
       a.sales - b.sales AS change
FROM q a LEFT JOIN q b ON a.region = b.region AND a.product = b.product
     AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1
"""

SERIES_GAPS_SQL = f"""
WITH {_SM}, t AS (
  SELECT region, product, year * 12 + month_period AS t,
         lead(year * 12 + month_period) OVER (PARTITION BY region, product ORDER BY year, month_period) AS next_t
  FROM sm
)
SELECT region, product,
       CAST(((t + 1 - 1) // 12) * 100 + ((t + 1 - 1) % 12 + 1) AS BIGINT) AS gap_start,
       CAST(((next_t - 1 - 1) // 12) * 100 + ((next_t - 1 - 1) % 12 + 1) AS BIGINT) AS gap_end,
       CAST(next_t - t - 1 AS INTEGER) AS missing_months
FROM t WHERE next_t - t > 1
"""

SERIES_LIFESPAN_SQL = f"""
WITH {_SM}, a AS (
  SELECT region, product, min(year * 12 + month_period) AS t0, max(year * 12 + month_period) AS t1,
         count(*) AS n, sum(sales) AS total
  FROM sm GROUP BY region, product
)
SELECT region, product,
       CAST(((t0 - 1) // 12) * 100 + ((t0 - 1) % 12 + 1) AS BIGINT) AS first_period,
       CAST(((t1 - 1) // 12) * 100 + ((t1 - 1) % 12 + 1) AS BIGINT) AS last_period,
       CAST(n AS INTEGER) AS active_months, CAST(t1 - t0 + 1 AS INTEGER) AS span_months,
       CAST(total AS BIGINT) AS total_sales
FROM a
"""

MARKET_ROLLUP_SUBTOTALS_SQL = f"""
WITH {_SM}
SELECT 'product' AS level, year, month_period, region, product, sales FROM sm
UNION ALL
SELECT 'region', year, month_period, region, NULL, CAST(sum(sales) AS BIGINT) FROM sm GROUP BY year, month_period, region
UNION ALL
SELECT 'month', year, month_period, NULL, NULL, CAST(sum(sales) AS BIGINT) FROM sm GROUP BY year, month_period
UNION ALL
SELECT 'year', year, NULL, NULL, NULL, CAST(sum(sales) AS BIGINT) FROM sm GROUP BY year
"""

MARKET_MONTH_PIVOT_SQL = f"""
WITH {_SM}
SELECT region, product, year,
       {", ".join(f"CAST(sum(sales) FILTER (WHERE month_period = {m}) AS BIGINT) AS m{m:02d}" for m in range(1, 13))},
       CAST(sum(sales) AS BIGINT) AS year_total
FROM sm GROUP BY region, product, year
"""

TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {_SM}, y AS (
  SELECT region, year, product, CAST(sum(sales) AS BIGINT) AS sales FROM sm GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY region, year ORDER BY sales DESC, product) AS INTEGER) AS rank
  FROM y
)
SELECT region, year, rank, product, sales FROM r WHERE rank <= 5
"""

REGION_RANK_BY_YEAR_SQL = f"""
WITH {_SM}, y AS (SELECT year, region, CAST(sum(sales) AS BIGINT) AS sales FROM sm GROUP BY ALL)
SELECT year, region, sales, CAST(rank() OVER (PARTITION BY year ORDER BY sales DESC) AS INTEGER) AS rank,
       sales / sum(sales) OVER (PARTITION BY year) AS share
FROM y
"""

_MONTHLY = f"m AS ({MONTHLY_SALES_MARKET_SQL})"

PRODUCER_SHARE_BY_REGION_SQL = f"""
WITH {_MONTHLY}, g AS (SELECT region, year, producer, CAST(sum(sales) AS BIGINT) AS sales FROM m GROUP BY ALL)
SELECT region, year, producer, sales, CAST(sum(sales) OVER (PARTITION BY region, year) AS BIGINT) AS region_sales,
       sales / sum(sales) OVER (PARTITION BY region, year) AS share
FROM g
"""

PRODUCT_SHARE_IN_REGION_SQL = f"""
WITH {_SM}
SELECT region, product, year, month_period, sales,
       CAST(sum(sales) OVER (PARTITION BY region, year, month_period) AS BIGINT) AS region_sales,
       sales / sum(sales) OVER (PARTITION BY region, year, month_period) AS share
FROM sm
"""

PRODUCER_MONTHLY_SALES_SQL = f"""
WITH {_MONTHLY}, g AS (
  SELECT producer, year, month_period, CAST(sum(sales) AS BIGINT) AS sales FROM m GROUP BY ALL
)
SELECT producer, year, month_period, sales,
       CAST(sum(sales) OVER (PARTITION BY year, month_period) AS BIGINT) AS market_sales,
       sales / sum(sales) OVER (PARTITION BY year, month_period) AS share
FROM g
"""

CALORIE_MIX_BY_REGION_SQL = f"""
WITH {FACT_AMOUNTS_SQL}, g AS (
  SELECT {sql_clean_text('r.region')} AS region, f.year, {sql_clean_text('p.calorie_category')} AS calorie_category,
         CAST(sum(f.amount) AS BIGINT) AS sales
  FROM facts f JOIN product_dim p ON f.id_product = p.id_product JOIN region_dim r ON f.id_region = r.id_region
  WHERE f.amount > 0 AND f.month_period IS NOT NULL
  GROUP BY ALL
)
SELECT region, year, calorie_category, sales, sales / sum(sales) OVER (PARTITION BY region, year) AS share FROM g
"""

ACTIVE_PRODUCTS_BY_MONTH_SQL = f"""
WITH {_MONTHLY}
SELECT region, year, month_period, count(DISTINCT product) AS products, count(DISTINCT producer) AS producers
FROM m GROUP BY region, year, month_period
"""

REGION_PRODUCT_COVERAGE_SQL = f"""
WITH {_SM}
SELECT product, year, count(DISTINCT region) AS regions, CAST(sum(sales) AS BIGINT) AS sales
FROM sm GROUP BY product, year
"""

ERP_VS_MARKET_MONTHLY_SQL = f"""
WITH e AS (SELECT year, month_period, CAST(sum(sales) AS BIGINT) AS erp_total
           FROM ({MONTHLY_SALES_ERP_SQL}) x GROUP BY ALL),
     m AS (SELECT year, month_period, CAST(sum(sales) AS BIGINT) AS market_total
           FROM ({MONTHLY_SALES_MARKET_SQL}) y GROUP BY ALL)
SELECT coalesce(e.year, m.year) AS year, coalesce(e.month_period, m.month_period) AS month_period,
       erp_total, market_total, erp_total / market_total AS ratio
FROM e FULL OUTER JOIN m ON e.year = m.year AND e.month_period = m.month_period
"""

SALES_OUTLIERS_ZSCORE_SQL = f"""
WITH {_SM}, s AS (
  SELECT region, product, count(*) AS n, avg(sales) AS mean_sales, stddev_pop(sales) AS sd FROM sm GROUP BY ALL
)
SELECT sm.region, sm.product, year, month_period, sales, mean_sales, (sales - mean_sales) / sd AS z
FROM sm JOIN s USING (region, product)
WHERE n >= 6 AND sd > 0 AND abs(sales - mean_sales) > 3 * sd
"""

NEXT_MONTH_TREND_FORECAST_SQL = f"""
WITH {_SM}, f AS (
  SELECT region, product, CAST(count(*) AS INTEGER) AS months_used,
         regr_slope(sales, year * 12 + month_period) AS slope,
         regr_intercept(sales, year * 12 + month_period) AS intercept,
         CAST(max(year * 12 + month_period) + 1 AS BIGINT) AS target_t
  FROM sm GROUP BY region, product
)
SELECT *, intercept + slope * target_t AS forecast FROM f WHERE months_used >= 6
"""

EXPONENTIAL_SMOOTHING_FORECAST_SQL = f"""
WITH {_SM}, r AS (
  SELECT *, row_number() OVER (PARTITION BY region, product ORDER BY year, month_period) AS i,
         count(*) OVER (PARTITION BY region, product) AS n
  FROM sm
)
SELECT region, product, CAST(count(*) AS INTEGER) AS months_used,
       CAST(max(year * 100 + month_period) AS BIGINT) AS last_period,
       sum(CASE WHEN i = 1 THEN pow(0.7, n - i) ELSE 0.3 * pow(0.7, n - i) END * sales) AS forecast
FROM r GROUP BY region, product
"""

MARKET_SHARE_BY_BRAND_MONTH_SQL = f"""
WITH {FACT_AMOUNTS_SQL}, g AS (
  SELECT {sql_clean_text('r.region')} AS region, {sql_clean_text('p.product_brand')} AS product_brand, f.year,
         CAST(f.month_period AS INTEGER) AS month_period, CAST(sum(f.amount) AS BIGINT) AS sales
  FROM facts f JOIN product_dim p ON f.id_product = p.id_product JOIN region_dim r ON f.id_region = r.id_region
  WHERE f.amount > 0 AND f.month_period IS NOT NULL
  GROUP BY ALL
)
SELECT *, CAST(sum(sales) OVER w AS BIGINT) AS region_sales, sales / sum(sales) OVER w AS share
FROM g WINDOW w AS (PARTITION BY region, year, month_period)
"""

SALES_GROWTH_BRIDGE_SQL = f"""
WITH {_SM}, y AS (SELECT region, product, year, CAST(sum(sales) AS BIGINT) AS sales FROM sm GROUP BY ALL),
n AS (SELECT region, product, year + 1 AS year, sales AS before FROM y),
j AS (SELECT region, product, year, sales AS now, before FROM y FULL JOIN n USING (region, product, year))
SELECT region, year, CAST(sum(before) AS BIGINT) AS previous_sales,
       CAST(coalesce(sum(now) FILTER (before IS NULL), 0) AS BIGINT) AS gained,
       CAST(-coalesce(sum(before) FILTER (now IS NULL), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(now - before) FILTER (now > before), 0) AS BIGINT) AS growth,
       CAST(coalesce(sum(now - before) FILTER (now < before), 0) AS BIGINT) AS decline,
       CAST(sum(now) AS BIGINT) AS sales
FROM j GROUP BY region, year HAVING count(now) > 0 AND count(before) > 0
"""

FORECAST_BACKTEST_SQL = f"""
WITH {_SM}, s AS (
  SELECT *, year * 12 + month_period AS t, row_number() OVER (PARTITION BY region, product ORDER BY year, month_period) AS i
  FROM sm WHERE year <> 0
), e AS (
  SELECT a.region, a.product, a.t, any_value(a.sales) AS sales,
         regr_intercept(b.sales, b.t - a.t) AS trend,
         sum(CASE WHEN b.i = 1 THEN 1 ELSE 0.3 END * pow(0.7, a.i - 1 - b.i) * b.sales) AS smoothing,
         arg_max(b.sales, b.t) AS last
  FROM s a JOIN s b ON a.region = b.region AND a.product = b.product AND b.t < a.t
  GROUP BY a.region, a.product, a.t HAVING count(*) >= 6
), f AS (
  SELECT region, product, sales, unnest(['trend', 'smoothing', 'last']) AS method,
         unnest([trend, smoothing, last::DOUBLE]) AS forecast
  FROM e
)
SELECT region, product, method, CAST(count(*) AS INTEGER) AS months_tested, avg(abs(sales - forecast)) AS mean_abs_error,
       sum(abs(sales - forecast)) / sum(sales) AS error_share
FROM f GROUP BY region, product, method
"""
