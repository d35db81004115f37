"""Snapshot-aware market jobs: current dimensions, histories, restatements, dedupe.

The market feed is re-delivered every month: dimension rows are re-sent,
facts arrive late or are restated.  These jobs resolve deliveries by the
snapshot date carried in each row's ``source`` path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.functions.numeric import sql_nan_to_null, sql_truncated_amount, sum_ignoring_nan
from nixtamal.functions.text import (
    clean_text,
    month_number,
    snapshot_date,
    sql_clean_text,
    sql_month_number,
    sql_strip,
    strip_ws,
)
from nixtamal.operators.cube import series_cube
from nixtamal.operators.series import month_index
from nixtamal.operators.snapshots import keep_latest_delivery, latest_per_key, upsert_latest, version_history
from nixtamal.plans.market import MARKET_CUBE_COLUMNS, MONTHLY_SALES_MARKET_SQL, monthly_market, positive_facts, read_star, series_months
from nixtamal.plans.refresh import PUBLISHED
from nixtamal.sources.feeds import read_table
from nixtamal.sources.publish import PROCESSED_LAYER, publish, read_published, run_date_label, shared_root
from nixtamal.sources.tables import committed_versions, next_version, read_current, write_current

FACT_KEY = ["year", "month", "id_region", "id_product"]
FACT_COLUMNS = ["year", "month", "sales", "id_region", "id_product", "source"]
PRODUCT_ATTRS = ["calorie_category", "product", "product_brand", "producer"]
REGION_ATTRS = ["country", "region"]


def _with_snapshot(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", snapshot_date("source"))


def current_dimension(dim: DataFrame, key: str, attrs: list[str], current: DataFrame | None = None) -> DataFrame:
    """Latest delivery per id (date, then source, then attributes), merged into ``current``.

    Returns the raw winning rows (key, snapshot_date, source, attrs) so that
    they can be merged with later deliveries.
    """
    return upsert_latest(current, _with_snapshot(dim), [key], ["snapshot_date", "source", *attrs])


def cleaned_current(current: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    return current.select(key, *[clean_text(a).alias(a) for a in attrs], "snapshot_date")


def merge_dimension(dim: DataFrame, key: str, attrs: list[str], path: str) -> DataFrame:
    """Merge deliveries into the current-dimension table at ``path``; returns it cleaned.

    Deliveries may come in any order and more than once.
    """
    merged = current_dimension(dim, key, attrs, read_current(dim.sparkSession, path))
    return cleaned_current(write_current(merged, path), key, attrs)


# ---------------------------------------------------------------- queries


def current_product_dim(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """One cleaned row per product id, from its latest delivery, merged into the table at ``table_path``."""
    path = table_path or shared_root(spark, "current_product_dim")
    return merge_dimension(read_table(spark, root, "product_dim"), "id_product", PRODUCT_ATTRS, path)


def current_region_dim(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """One cleaned row per region id, from its latest delivery, merged into the table at ``table_path``."""
    path = table_path or shared_root(spark, "current_region_dim")
    return merge_dimension(read_table(spark, root, "region_dim"), "id_region", REGION_ATTRS, path)


def product_history(product: DataFrame) -> DataFrame:
    """Validity intervals of each product's cleaned attributes over snapshot dates."""
    per_date = latest_per_key(_with_snapshot(product), ["id_product", "snapshot_date"], ["source", *PRODUCT_ATTRS])
    cleaned = per_date.select("id_product", "snapshot_date", *[clean_text(a).alias(a) for a in PRODUCT_ATTRS])
    return version_history(cleaned, "id_product", "snapshot_date", PRODUCT_ATTRS)


def _dated_rows(rows: DataFrame) -> DataFrame:
    """The row that counts for each product and snapshot date."""
    return latest_per_key(rows, ["id_product", "snapshot_date"], ["source", *PRODUCT_ATTRS])


def extend_history(product: DataFrame, path: str) -> DataFrame:
    """Add product deliveries to the history table at ``path``; returns the whole history.

    Each run stores the deliveries that it did not know, the versions that they
    close and the open version of every product.  Closed versions are never written
    again, except those of products with a late delivery, dated no later than one
    already added: such a product gets a new history that takes the place of the old.
    """
    spark = product.sparkSession
    runs = committed_versions(spark, path, "open")
    rows = _dated_rows(_with_snapshot(product))
    if runs:
        known = spark.read.parquet(*[f"{run}/deliveries" for run in runs])
        same = [rows[name].eqNullSafe(known[name]) for name in known.columns]
        rows = rows.join(known, same, "left_anti")
    folder = next_version(runs, path)
    rows.write.parquet(f"{folder}/deliveries")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/deliveries")
    if not runs or not rows.isEmpty():
        late = None
        if runs:
            last = known.groupBy("id_product").agg(F.max("snapshot_date").alias("last"))
            late = rows.join(last, "id_product").where("snapshot_date <= last").select("id_product").distinct()
            late.write.parquet(f"{folder}/replaced")
            late = spark.read.schema(late.schema).parquet(f"{folder}/replaced")
            whole = _dated_rows(known.unionByName(rows).join(late, "id_product", "left_semi"))
            rows = rows.join(late, "id_product", "left_anti").unionByName(whole)
        dated = rows.select("id_product", "snapshot_date", *[clean_text(a).alias(a) for a in PRODUCT_ATTRS])
        if runs:
            current = spark.read.parquet(f"{runs[-1]}/open").join(late, "id_product", "left_anti")
            dated = current.select("id_product", F.col("valid_from").alias("snapshot_date"), *PRODUCT_ATTRS).unionByName(dated)
        history = version_history(dated, "id_product", "snapshot_date", PRODUCT_ATTRS)
        history.where(~F.col("is_current")).write.parquet(f"{folder}/closed")
        history.where("is_current").write.parquet(f"{folder}/open")
        runs = [*runs, folder]
    return _closed_versions(spark, runs).unionByName(spark.read.parquet(f"{runs[-1]}/open"))


def _closed_versions(spark: SparkSession, runs: list[str]) -> DataFrame:
    """Closed versions of all runs but those that a later run replaced."""
    if len(runs) == 1:
        return spark.read.parquet(f"{runs[0]}/closed")

    def numbered(name: str, start: int) -> DataFrame:
        parts = [spark.read.parquet(f"{run}/{name}").withColumn("run", F.lit(i)) for i, run in enumerate(runs) if i >= start]
        return reduce(DataFrame.unionByName, parts)

    replaced = numbered("replaced", 1).groupBy("id_product").agg(F.max("run").alias("since"))
    closed = numbered("closed", 0).join(replaced, "id_product", "left")
    return closed.where("since IS NULL OR run >= since").drop("run", "since")


def product_dim_history(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Change history of every product as validity intervals, kept in the table at ``table_path``."""
    return extend_history(read_table(spark, root, "product_dim"), table_path or shared_root(spark, "product_dim_history"))


def latest_facts(fact: DataFrame) -> DataFrame:
    """Facts of the latest snapshot that delivered each fact key, exact copies removed."""
    dated = _with_snapshot(fact.select(*FACT_COLUMNS).distinct())
    return keep_latest_delivery(dated, FACT_KEY, "snapshot_date", _with_snapshot(fact)).select(*FACT_COLUMNS)


def merge_facts(fact: DataFrame, path: str) -> DataFrame:
    """Merge deliveries into the fact table at ``path``, where a later snapshot replaces the keys it holds."""
    current = read_current(fact.sparkSession, path)
    delivered = fact.select(*FACT_COLUMNS)
    return write_current(latest_facts(delivered if current is None else current.unionByName(delivered)), path)


def latest_market_fact(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Market facts with restatements applied, merged into the table at ``table_path``."""
    return merge_facts(read_table(spark, root, "market_fact"), table_path or shared_root(spark, "latest_market_fact"))


def sales_as_labelled_then(spark: SparkSession, root: str) -> DataFrame:
    """Monthly market sales under the product labels that were valid when the month was reported.

    A month is reported on the first day of the next one.  Each fact takes the
    last version of its product that had started by then, or the first version
    if all are younger.  The versions of a product are kept in one row, so a
    monthly sum meets one row of its product and not each version.
    """
    fact, product, region = read_star(spark, root)
    dated = positive_facts(latest_facts(fact).where("year <> 0"))
    keys = ["year", "month_period", "id_region", "id_product"]
    sums = dated.groupBy(*keys).agg(F.sum("sales").alias("sales"))

    labels = ["calorie_category", "product", "producer"]
    # The first report month at whose start a version is valid.
    since = month_index(F.year("valid_from"), F.month("valid_from")) + (F.dayofmonth("valid_from") > 1).cast("int")
    versions = product_history(product).groupBy("id_product").agg(
        F.sort_array(F.collect_list(F.struct(since.alias("since"), "valid_from", *labels))).alias("versions")
    )
    started = F.filter("versions", lambda version: version["since"] <= month_index() + 1)
    valid = F.get("versions", F.greatest(F.size(started) - 1, F.lit(0)))
    regions = cleaned_current(current_dimension(region, "id_region", REGION_ATTRS), "id_region", REGION_ATTRS)
    labelled = sums.join(versions, "id_product").join(regions.select("id_region", "region"), "id_region").withColumn("valid", valid)
    groups = ["year", "month_period", "region", *labels]
    return labelled.select(*groups[:3], *[f"valid.{name}" for name in labels], "sales").groupBy(*groups).agg(F.sum("sales").alias("sales"))


def _report_at(star: tuple[DataFrame, DataFrame, DataFrame], day: str) -> DataFrame:
    """Series months of the market report as known on ``day`` (yyyyMMdd)."""
    fact, product, region = (
        df.where(snapshot_date("source") <= F.to_date(F.lit(day), "yyyyMMdd")) for df in star
    )
    return series_months(
        latest_facts(fact),
        current_dimension(product, "id_product", PRODUCT_ATTRS),
        current_dimension(region, "id_region", REGION_ATTRS),
    )


def market_report_changes(
    spark: SparkSession, root: str, before: str = "20201201", after: str = "20210101"
) -> DataFrame:
    """Monthly figures that are new, withdrawn or restated between the reports of two snapshot dates."""
    star = read_star(spark, root)
    key = ["region", "product", "year", "month_period"]
    old, new = (
        _report_at(star, day).withColumnRenamed("sales", name)
        for day, name in ((before, "sales_before"), (after, "sales_after"))
    )
    kind = F.when(F.col("sales_before").isNull(), "new").when(F.col("sales_after").isNull(), "withdrawn").otherwise("restated")
    change = F.coalesce("sales_after", F.lit(0)) - F.coalesce("sales_before", F.lit(0))
    return old.join(new, key, "full").where(~F.col("sales_before").eqNullSafe(F.col("sales_after"))).select(
        *key, kind.alias("kind"), "sales_before", "sales_after", change.alias("change")
    )


def market_cube_latest_snapshot(spark: SparkSession, root: str, out_root: str | None = None,
                                run_date: str | None = None) -> DataFrame:
    """Market cube over restated facts and current dimensions, published in the processed layer."""
    fact = latest_facts(read_table(spark, root, "market_fact"))
    product = current_dimension(read_table(spark, root, "product_dim"), "id_product", PRODUCT_ATTRS)
    region = current_dimension(read_table(spark, root, "region_dim"), "id_region", REGION_ATTRS)
    monthly = monthly_market(fact, product, region)
    cube = series_cube(monthly, ("region", "product"), ("producer", "month"), MARKET_CUBE_COLUMNS)
    out_root = out_root or shared_root(spark, "market_cube_latest_snapshot")
    run_date = run_date or run_date_label()
    publish(cube, out_root, PROCESSED_LAYER, run_date, "market_cube_latest_snapshot")
    return read_published(spark, out_root, PROCESSED_LAYER, run_date, "market_cube_latest_snapshot",
                          PUBLISHED[(PROCESSED_LAYER, "market_cube")])


def snapshot_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each later delivery of a fact key changed its sales against the one before."""
    dated = _with_snapshot(read_table(spark, root, "market_fact"))
    per_date = dated.groupBy(*FACT_KEY, "snapshot_date").agg(
        F.coalesce(sum_ignoring_nan("sales"), F.lit(0.0)).alias("delivered_sales")
    )
    w = Window.partitionBy(*FACT_KEY).orderBy("snapshot_date")
    out = per_date.select(
        *FACT_KEY, "snapshot_date",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("delivered_sales").over(w).alias("previous_sales"),
        "delivered_sales",
    ).where(F.col("previous_date").isNotNull())
    return out.withColumn("change", F.col("delivered_sales") - F.col("previous_sales"))


def late_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered in a later snapshot than the one after their month, by lateness."""
    dated = _with_snapshot(read_table(spark, root, "market_fact"))
    mp = month_number(strip_ws("month"))
    late = (
        (F.year("snapshot_date") * 12 + F.month("snapshot_date")) - (F.col("year") * 12 + mp) - 1
    ).cast("int")
    rows = dated.where(F.col("year").isNotNull() & mp.isNotNull()).withColumn("months_late", late)
    return rows.where(F.col("months_late") != 0).groupBy("snapshot_date", "months_late").agg(
        F.count(F.lit(1)).alias("rows"), sum_ignoring_nan("sales").alias("sales_total")
    )


def first_delivery(df: DataFrame, data_cols: list[str]) -> DataFrame:
    """One row per distinct data tuple (null and NaN equal), with its smallest source."""
    return df.groupBy(*data_cols).agg(F.min("source").alias("source"))


def dedupe_market_fact(spark: SparkSession, root: str) -> DataFrame:
    """Market facts with re-deliveries removed, each tuple kept with its earliest file."""
    fact = read_table(spark, root, "market_fact")
    return first_delivery(fact, [c for c in fact.columns if c != "source"])


def dedupe_erp_sales(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with re-deliveries removed, each tuple kept with its earliest file."""
    erp = read_table(spark, root, "erp_sales")
    return first_delivery(erp, [c for c in erp.columns if c != "source"])


def market_cube_for_snapshot(spark: SparkSession, root: str, snapshot: str = "20200801") -> DataFrame:
    """Market cube of the facts in one delivered snapshot, with the dimensions as known at its date.

    A snapshot re-sends only some ids, so each id is taken from its latest
    snapshot up to that date.
    """
    fact, product, region = read_star(spark, root)

    def known(dim: DataFrame, key: str) -> DataFrame:
        dated = _with_snapshot(dim).where(F.col("snapshot_date") <= F.to_date(F.lit(snapshot), "yyyyMMdd"))
        return keep_latest_delivery(dated, [key], "snapshot_date")

    # The scan skips parts of the table whose sources can't start like this.
    delivered = fact.where(F.col("source").startswith(f"mx/{snapshot}/"))
    monthly = monthly_market(delivered, known(product, "id_product"), known(region, "id_region"))
    return series_cube(monthly, ("region", "product"), ("producer", "month"), MARKET_CUBE_COLUMNS)


# ---------------------------------------------------------------- SQL statements of the results

_SNAP = "strptime(regexp_extract(source, 'mx/([0-9]{8})/', 1), '%Y%m%d')::DATE"


def _sql_current(table: str, key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    cleaned = ", ".join(f"{sql_clean_text(a)} AS {a}" for a in attrs)
    return f"""
SELECT {key}, {cleaned}, snapshot_date FROM (
  SELECT *, {_SNAP} AS snapshot_date,
         row_number() OVER (PARTITION BY {key} ORDER BY {_SNAP} DESC, source DESC, {order}) AS rn
  FROM {table}
) WHERE rn = 1
"""


CURRENT_PRODUCT_DIM_SQL = _sql_current("product_dim", "id_product", PRODUCT_ATTRS)
CURRENT_REGION_DIM_SQL = _sql_current("region_dim", "id_region", REGION_ATTRS)

PRODUCT_DIM_HISTORY_SQL = f"""
WITH d AS (
  SELECT id_product, {", ".join(f"{sql_clean_text(a)} AS {a}" for a in PRODUCT_ATTRS)}, snapshot_date FROM (
    SELECT *, {_SNAP} AS snapshot_date,
           row_number() OVER (PARTITION BY id_product, {_SNAP}
                              ORDER BY source DESC, {", ".join(f"{a} DESC NULLS LAST" for a in PRODUCT_ATTRS)}) AS rn
    FROM product_dim
  ) WHERE rn = 1
), c AS (
  SELECT *, lag(({", ".join(PRODUCT_ATTRS)})) OVER (PARTITION BY id_product ORDER BY snapshot_date) AS prev
  FROM d
), s AS (
  SELECT * FROM c WHERE prev IS NULL OR prev <> ({", ".join(PRODUCT_ATTRS)})
)
SELECT id_product, {", ".join(PRODUCT_ATTRS)}, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY id_product ORDER BY snapshot_date) AS valid_to,
       lead(snapshot_date) OVER (PARTITION BY id_product ORDER BY snapshot_date) IS NULL AS is_current
FROM s
"""

LATEST_MARKET_FACT_SQL = f"""
WITH d AS (SELECT *, {_SNAP} AS snapshot_date FROM market_fact),
m AS (SELECT year, month, id_region, id_product, max(snapshot_date) AS latest FROM d GROUP BY ALL)
SELECT DISTINCT d.year, d.month, d.sales, d.id_region, d.id_product, d.source
FROM d JOIN m ON d.year IS NOT DISTINCT FROM m.year AND d.month IS NOT DISTINCT FROM m.month
     AND d.id_region IS NOT DISTINCT FROM m.id_region AND d.id_product IS NOT DISTINCT FROM m.id_product
     AND d.snapshot_date = m.latest
"""

SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH p AS (
  SELECT year, month, id_region, id_product, {_SNAP} AS snapshot_date,
         coalesce(sum({sql_nan_to_null('sales')}), 0) AS delivered_sales
  FROM market_fact GROUP BY ALL
), l AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(delivered_sales) OVER w AS previous_sales
  FROM p WINDOW w AS (PARTITION BY year, month, id_region, id_product ORDER BY snapshot_date)
)
SELECT year, month, id_region, id_product, snapshot_date, previous_date, previous_sales, delivered_sales,
       delivered_sales - previous_sales AS change
FROM l WHERE previous_date IS NOT NULL
"""

LATE_FACT_ROWS_SQL = f"""
WITH d AS (
  SELECT {_SNAP} AS snapshot_date, year, {sql_month_number(sql_strip('month'))} AS mp, sales FROM market_fact
)
SELECT snapshot_date,
       CAST((year(snapshot_date) * 12 + month(snapshot_date)) - (year * 12 + mp) - 1 AS INTEGER) AS months_late,
       count(*) AS rows, sum({sql_nan_to_null('sales')}) AS sales_total
FROM d WHERE year IS NOT NULL AND mp IS NOT NULL
GROUP BY ALL HAVING months_late <> 0
"""

DEDUPE_MARKET_FACT_SQL = """
SELECT year, month, sales, id_region, id_product, min(source) AS source
FROM market_fact GROUP BY year, month, sales, id_region, id_product
"""

DEDUPE_ERP_SALES_SQL = """
SELECT year, month, country, calorie_category, flavor, zone, product_code, product_name, sales,
       min(source) AS source
FROM erp_sales
GROUP BY year, month, country, calorie_category, flavor, zone, product_code, product_name, sales
"""



def _sql_known(table: str, key: str) -> str:
    return f"""(SELECT * FROM {table} WHERE {_SNAP} <= DATE '2020-08-01'
      QUALIFY {_SNAP} = max({_SNAP}) OVER (PARTITION BY {key}))"""


_SNAPSHOT_MONTHLY_SQL = (
    MONTHLY_SALES_MARKET_SQL.replace("FROM market_fact", "FROM (SELECT * FROM market_fact WHERE source LIKE 'mx/20200801/%')")
    .replace("JOIN product_dim p", f"JOIN {_sql_known('product_dim', 'id_product')} p")
    .replace("JOIN region_dim r", f"JOIN {_sql_known('region_dim', 'id_region')} r")
)
MARKET_CUBE_FOR_SNAPSHOT_SQL = f"""
WITH monthly AS ({_SNAPSHOT_MONTHLY_SQL})
SELECT year, month, region, product, sales,
       CAST(sum(sales) OVER (PARTITION BY region, product ORDER BY year, month_period, producer, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY region, product
                                ORDER BY year, month_period, producer DESC, month DESC) AS dif_vs_prev
FROM monthly
"""

MARKET_CUBE_LATEST_SNAPSHOT_SQL = f"""
WITH lf AS ({LATEST_MARKET_FACT_SQL}),
cp AS ({CURRENT_PRODUCT_DIM_SQL}),
cr AS ({CURRENT_REGION_DIM_SQL}),
monthly AS ({MONTHLY_SALES_MARKET_SQL.replace("FROM market_fact", "FROM lf")
             .replace("JOIN product_dim p", "JOIN cp p").replace("JOIN region_dim r", "JOIN cr r")})
SELECT year, month, region, product, sales,
       CAST(sum(sales) OVER (PARTITION BY region, product ORDER BY year, month_period, producer, month
                             ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sales_cumulative,
       sales - lag(sales) OVER (PARTITION BY region, product
                                ORDER BY year, month_period, producer DESC, month DESC) AS dif_vs_prev
FROM monthly
"""


def _sql_report_at(day: str) -> str:
    def known(table: str) -> str:
        return f"(SELECT * FROM {table} WHERE {_SNAP} <= DATE '{day}')"

    facts = LATEST_MARKET_FACT_SQL.replace("FROM market_fact", f"FROM {known('market_fact')}")
    monthly = (
        MONTHLY_SALES_MARKET_SQL.replace("FROM market_fact", f"FROM ({facts})")
        .replace("JOIN product_dim p", f"JOIN ({_sql_current(known('product_dim'), 'id_product', PRODUCT_ATTRS)}) p")
        .replace("JOIN region_dim r", f"JOIN ({_sql_current(known('region_dim'), 'id_region', REGION_ATTRS)}) r")
    )
    return f"SELECT region, product, year, month_period, CAST(sum(sales) AS BIGINT) AS sales FROM ({monthly}) GROUP BY ALL"


MARKET_REPORT_CHANGES_SQL = f"""
WITH b AS ({_sql_report_at('2020-12-01')}), a AS ({_sql_report_at('2021-01-01')})
SELECT region, product, year, month_period,
       CASE WHEN b.sales IS NULL THEN 'new' WHEN a.sales IS NULL THEN 'withdrawn' ELSE 'restated' END AS kind,
       b.sales AS sales_before, a.sales AS sales_after, coalesce(a.sales, 0) - coalesce(b.sales, 0) AS change
FROM b FULL JOIN a USING (region, product, year, month_period)
WHERE b.sales IS DISTINCT FROM a.sales
"""

SALES_AS_LABELLED_THEN_SQL = f"""
WITH facts AS (
  SELECT year, {sql_month_number(sql_strip("month"))} AS month_period, coalesce(id_region, 0) AS id_region,
         coalesce(id_product, 0) AS id_product, {sql_truncated_amount("sales")} AS sales
  FROM ({LATEST_MARKET_FACT_SQL}) WHERE year IS NOT NULL AND year <> 0
), reported AS (
  SELECT *, make_date(year, month_period, 1) + INTERVAL 1 MONTH AS day FROM facts WHERE month_period IS NOT NULL AND sales > 0
), versions AS (
  SELECT *, row_number() OVER (PARTITION BY id_product ORDER BY valid_from) AS number FROM ({PRODUCT_DIM_HISTORY_SQL})
)
SELECT f.year, f.month_period, r.region, v.calorie_category, v.product, v.producer, CAST(sum(f.sales) AS BIGINT) AS sales
FROM reported f JOIN ({CURRENT_REGION_DIM_SQL}) r USING (id_region)
JOIN versions v ON v.id_product = f.id_product AND (v.valid_to IS NULL OR v.valid_to > f.day)
                   AND (v.valid_from <= f.day OR v.number = 1)
GROUP BY ALL
"""
