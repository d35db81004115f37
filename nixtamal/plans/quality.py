"""Data-quality jobs over the raw feeds: profiles, quarantines and reconciliation.

Each check is one aggregate or one join over the whole feed.  Where a check
needs per-key facts (orphan keys, duplicates), facts are aggregated per key
first, so hot keys are combined map-side before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.functions.numeric import nan_to_null, sql_nan_to_null, sum_ignoring_nan
from nixtamal.functions.text import (
    clean_text,
    erp_file_label,
    month_number,
    snapshot_label,
    sql_clean_text,
    sql_month_number,
    sql_strip,
    strip_ws,
)
from nixtamal.operators.cleaning import clean_table, empty_row_counts, keep_positive, null_profile as profile
from nixtamal.operators.cleaning import select_by_type as kinds_of
from nixtamal.operators.star import join_dimension, key_membership, unmatched_keys
from nixtamal.sources.feeds import FEEDS as SCHEMAS
from nixtamal.sources.feeds import read_table, with_source
from nixtamal.sources.publish import shared_root

FEEDS = ("market_fact", "product_dim", "region_dim", "erp_sales")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _feeds(spark: SparkSession, root: str, names=FEEDS) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


# ---------------------------------------------------------------- quarantine


def _bad_month(month: Column) -> Column:
    return month.isNull() | month_number(strip_ws(month)).isNull()


def _no_sales(sales: Column) -> Column:
    return sales.isNull() | F.isnan(sales)


def _non_positive(sales: Column) -> Column:
    # Truncation toward zero is 0 or less exactly when the amount is below 1.
    return sales < 1


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition holds, null when none does."""
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


def market_fact_reasons(fact: DataFrame, product: DataFrame, region: DataFrame) -> DataFrame:
    """Every market fact with ``reason``: the first rule it breaks, or null if accepted."""
    flagged = key_membership(fact, region, "id_region", "__known_region")
    flagged = key_membership(flagged, product, "id_product", "__known_product")
    s = F.col("sales")
    rules = [
        ("null_year", F.col("year").isNull()),
        ("bad_month", _bad_month(F.col("month"))),
        ("no_sales", _no_sales(s)),
        ("non_positive_sales", _non_positive(s)),
        ("unknown_region", ~F.col("__known_region")),
        ("unknown_product", ~F.col("__known_product")),
    ]
    return flagged.select(*fact.columns, first_broken_rule(rules).alias("reason"))


def erp_sales_reasons(erp: DataFrame) -> DataFrame:
    """Every ERP line with ``reason``: the first rule it breaks, or null if accepted."""
    s = F.col("sales")

    def blank(c: str) -> Column:
        return F.col(c).isNull() | (strip_ws(c) == "")

    rules = [
        ("null_year", F.col("year").isNull()),
        ("bad_month", _bad_month(F.col("month"))),
        ("no_sales", _no_sales(s)),
        ("non_positive_sales", _non_positive(s)),
        ("no_zone", blank("zone")),
        ("no_product", blank("product_name")),
    ]
    return erp.select(*erp.columns, first_broken_rule(rules).alias("reason"))


def split_by_reason(spark: SparkSession, checked: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows as two tables; return both.

    Each table is written straight from the checked rows: one write into both
    would first sort every task's rows by outcome.  ``out_root`` must be a new
    folder; an existing table is never replaced.
    """
    tables = {
        "accepted": checked.where(F.col("reason").isNull()).drop("reason"),
        "quarantined": checked.where(F.col("reason").isNotNull()),
    }
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{out_root}/{name}")
    accepted, quarantined = (spark.read.schema(rows.schema).parquet(f"{out_root}/{name}") for name, rows in tables.items())
    return accepted, quarantined


def quarantine_market_fact(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Market facts that break a rule, each with the first rule it breaks."""
    fact, product, region = (read_table(spark, root, n) for n in ("market_fact", "product_dim", "region_dim"))
    out_root = out_root or shared_root(spark, "quarantine-market-fact")
    return split_by_reason(spark, market_fact_reasons(fact, product, region), out_root)[1]


def quarantine_erp_sales(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """ERP lines that break a rule, each with the first rule it breaks."""
    out_root = out_root or shared_root(spark, "quarantine-erp-sales")
    return split_by_reason(spark, erp_sales_reasons(read_table(spark, root, "erp_sales")), out_root)[1]


# ---------------------------------------------------------------- keys and duplicates


def orphan_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys that no dimension row defines, with their fact count and sales."""
    fact, product, region = (read_table(spark, root, n) for n in ("market_fact", "product_dim", "region_dim"))
    parts = []
    for name, key, dim in (("region", "id_region", region), ("product", "id_product", product)):
        per_key = fact.groupBy(key).agg(
            F.count(F.lit(1)).alias("fact_rows"), sum_ignoring_nan("sales").alias("sales_total")
        )
        parts.append(
            unmatched_keys(per_key, dim, key).select(
                F.lit(name).alias("dimension"), F.col(key).alias("key"), "fact_rows", "sales_total"
            )
        )
    return _union(parts)


def dim_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids delivered more than once, with how many distinct cleaned versions."""
    parts = []
    for name, table, key in (("product", "product_dim", "id_product"), ("region", "region_dim", "id_region")):
        dim = read_table(spark, root, table)
        attrs = [c for c in dim.columns if c not in (key, "source")]
        version = F.struct(*[clean_text(c).alias(c) for c in attrs])
        agg = dim.groupBy(key).agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(version).alias("versions"),
            F.count_distinct("source").alias("sources"),
        )
        parts.append(
            agg.where(F.col("copies") >= 2).select(
                F.lit(name).alias("dimension"), F.col(key).alias("id"), "copies", "versions", "sources"
            )
        )
    return _union(parts)


def duplicate_counts(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and duplicate_rows of a table over all its columns.

    Grouping treats null as equal to null and NaN as equal to NaN.  A row whose
    hash no other has is distinct; only the others are grouped by their values,
    so that tasks hold a number for most rows and not their text.
    """
    row = F.xxhash64(*df.columns).alias("__row")
    hashes = df.select(row).groupBy("__row").agg(F.count(F.lit(1)).alias("__n"))
    shared = hashes.where("__n > 1").select("__row").hint("shuffle_hash")
    # Grouped without the hash, so that Spark may split the copies of a frequent row over tasks before they are counted.
    alike = df.select(row, "*").join(shared, "__row", "left_semi").groupBy(*df.columns).agg(F.lit(0).alias("__n"))
    counts = hashes.select("__n", (F.col("__n") == 1).cast("long").alias("__distinct")).union(alike.select("__n", F.lit(1)))
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("__distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of each feed repeat another row exactly, source included."""
    return _union([duplicate_counts(df, n) for n, df in _feeds(spark, root).items()])


def invalid_month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Stripped month texts the cubes cannot read, per feed, with their row counts."""
    parts = []
    for name in ("market_fact", "erp_sales"):
        df = read_table(spark, root, name).select(strip_ws("month").alias("month_text"))
        bad = df.where(F.col("month_text").isNull() | month_number("month_text").isNull())
        parts.append(bad.groupBy("month_text").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("feed"), "month_text", "rows"))
    return _union(parts)


def month_number_map(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered month text (exact) with its stripped form, month number and rows."""
    months = _union([read_table(spark, root, n).select("month") for n in ("market_fact", "erp_sales")])
    counts = months.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "month",
        strip_ws("month").alias("clean_month"),
        month_number(strip_ws("month")).alias("month_period"),
        "rows",
    )


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: its date, rows, raw sales total and rows without sales."""
    parts = []
    for name, df in _feeds(spark, root).items():
        date = erp_file_label("source") if name == "erp_sales" else snapshot_label("source")
        if name in ("market_fact", "erp_sales"):
            total = sum_ignoring_nan("sales")
            nulls = F.count_if(nan_to_null("sales").isNull())
        else:
            total = F.lit(None).cast("double")
            nulls = F.lit(0).cast("long")
        parts.append(
            df.groupBy("source").agg(
                F.count(F.lit(1)).alias("rows"), total.alias("sales_total"), nulls.alias("null_sales")
            ).select(
                F.lit(name).alias("feed"), "source", date.alias("file_date"),
                "rows", "sales_total", "null_sales",
            )
        )
    return _union(parts)


def erp_code_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """ERP product codes carrying two or more product line names (case-insensitive)."""
    erp = read_table(spark, root, "erp_sales")
    pairs = erp.select(strip_ws("product_code").alias("product_code"), strip_ws("product_name").alias("name"))
    pairs = pairs.where(F.col("product_code").isNotNull() & F.col("name").isNotNull())
    spelled = pairs.groupBy("product_code", "name").agg(F.count(F.lit(1)).alias("n"))
    spelled = spelled.withColumn("folded", F.lower("name"))
    by_name = Window.partitionBy("product_code", "folded")
    spelled = spelled.withColumn("name_rows", F.sum("n").over(by_name)).withColumn(
        "spelling_rank", F.row_number().over(by_name.orderBy(F.col("n").desc(), F.col("name")))
    )
    best = spelled.where(F.col("spelling_rank") == 1)
    by_code = Window.partitionBy("product_code")
    best = best.withColumn("names", F.count(F.lit(1)).over(by_code)).withColumn(
        "rows", F.sum("name_rows").over(by_code)
    ).withColumn(
        "name_rank", F.row_number().over(by_code.orderBy(F.col("name_rows").desc(), F.col("name")))
    )
    return best.where((F.col("name_rank") == 1) & (F.col("names") >= 2)).select(
        "product_code", F.col("names").cast("long").alias("names"), F.col("name").alias("main_name"),
        F.col("rows").cast("long").alias("rows"),
    )


# ---------------------------------------------------------------- profiles


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of each raw feed (NaN counts for doubles)."""
    return _union([profile(df, n) for n, df in _feeds(spark, root).items()])


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out of the empty-row drop for each feed."""
    return _union([empty_row_counts(df, n) for n, df in _feeds(spark, root).items()])


def select_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of each feed are cleaned as numbers, which as text, which not at all."""
    return _union([kinds_of(df, n) for n, df in _feeds(spark, root).items()])


def market_fact_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned positive facts left-joined to every cleaned product and region row."""
    fact, product, region = (read_table(spark, root, n) for n in ("market_fact", "product_dim", "region_dim"))
    facts = keep_positive(clean_table(fact))
    out = join_dimension(facts, clean_table(product), "id_product", "left", ("_fact", "_product"))
    return join_dimension(out, clean_table(region), "id_region", "left", ("_procesado", "_region"))


# ---------------------------------------------------------------- SQL statements of the results

_BAD_MONTH = f"(month IS NULL OR {sql_month_number(sql_strip('month'))} IS NULL)"

QUARANTINE_MARKET_FACT_SQL = f"""
SELECT * FROM (
  SELECT f.*, CASE
    WHEN year IS NULL THEN 'null_year'
    WHEN {_BAD_MONTH} THEN 'bad_month'
    WHEN sales IS NULL OR isnan(sales) THEN 'no_sales'
    WHEN trunc(sales) <= 0 THEN 'non_positive_sales'
    WHEN id_region IS NULL OR id_region NOT IN (SELECT id_region FROM region_dim) THEN 'unknown_region'
    WHEN id_product IS NULL OR id_product NOT IN (SELECT id_product FROM product_dim) THEN 'unknown_product'
  END AS reason
  FROM market_fact f
) WHERE reason IS NOT NULL
"""

QUARANTINE_ERP_SALES_SQL = f"""
SELECT * FROM (
  SELECT e.*, CASE
    WHEN year IS NULL THEN 'null_year'
    WHEN {_BAD_MONTH} THEN 'bad_month'
    WHEN sales IS NULL OR isnan(sales) THEN 'no_sales'
    WHEN trunc(sales) <= 0 THEN 'non_positive_sales'
    WHEN zone IS NULL OR {sql_strip('zone')} = '' THEN 'no_zone'
    WHEN product_name IS NULL OR {sql_strip('product_name')} = '' THEN 'no_product'
  END AS reason
  FROM erp_sales e
) WHERE reason IS NOT NULL
"""

ORPHAN_FACT_KEYS_SQL = f"""
SELECT 'region' AS dimension, id_region AS key, count(*) AS fact_rows,
       sum({sql_nan_to_null('sales')}) AS sales_total
FROM market_fact WHERE id_region IS NOT NULL AND id_region NOT IN (SELECT id_region FROM region_dim)
GROUP BY id_region
UNION ALL
SELECT 'product', id_product, count(*), sum({sql_nan_to_null('sales')})
FROM market_fact WHERE id_product IS NOT NULL AND id_product NOT IN (SELECT id_product FROM product_dim)
GROUP BY id_product
"""

DIM_KEY_CONFLICTS_SQL = f"""
SELECT 'product' AS dimension, id_product AS id, count(*) AS copies,
       count(DISTINCT ({sql_clean_text('calorie_category')}, {sql_clean_text('product')},
                       {sql_clean_text('product_brand')}, {sql_clean_text('producer')})) AS versions,
       count(DISTINCT source) AS sources
FROM product_dim GROUP BY id_product HAVING count(*) >= 2
UNION ALL
SELECT 'region', id_region, count(*),
       count(DISTINCT ({sql_clean_text('country')}, {sql_clean_text('region')})), count(DISTINCT source)
FROM region_dim GROUP BY id_region HAVING count(*) >= 2
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT table_name, rows, distinct_rows, rows - distinct_rows AS duplicate_rows FROM (
  SELECT 'market_fact' AS table_name, (SELECT count(*) FROM market_fact) AS rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM market_fact)) AS distinct_rows
  UNION ALL SELECT 'product_dim', (SELECT count(*) FROM product_dim),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM product_dim))
  UNION ALL SELECT 'region_dim', (SELECT count(*) FROM region_dim),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM region_dim))
  UNION ALL SELECT 'erp_sales', (SELECT count(*) FROM erp_sales),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM erp_sales))
)
"""

INVALID_MONTH_LABELS_SQL = f"""
SELECT feed, month_text, count(*) AS rows FROM (
  SELECT 'market_fact' AS feed, {sql_strip('month')} AS month_text FROM market_fact
  UNION ALL SELECT 'erp_sales', {sql_strip('month')} FROM erp_sales
) WHERE month_text IS NULL OR {sql_month_number('month_text')} IS NULL
GROUP BY feed, month_text
"""

MONTH_NUMBER_MAP_SQL = f"""
SELECT month, {sql_strip('month')} AS clean_month,
       CAST({sql_month_number(sql_strip('month'))} AS INTEGER) AS month_period, count(*) AS rows
FROM (SELECT month FROM market_fact UNION ALL SELECT month FROM erp_sales)
GROUP BY month
"""

FILE_RECONCILIATION_SQL = f"""
SELECT 'market_fact' AS feed, source, regexp_extract(source, 'mx/([0-9]{{8}})/', 1) AS file_date,
       count(*) AS rows, sum({sql_nan_to_null('sales')}) AS sales_total,
       count(*) - count({sql_nan_to_null('sales')}) AS null_sales
FROM market_fact GROUP BY source
UNION ALL
SELECT 'product_dim', source, regexp_extract(source, 'mx/([0-9]{{8}})/', 1), count(*), NULL, 0
FROM product_dim GROUP BY source
UNION ALL
SELECT 'region_dim', source, regexp_extract(source, 'mx/([0-9]{{8}})/', 1), count(*), NULL, 0
FROM region_dim GROUP BY source
UNION ALL
SELECT 'erp_sales', source,
       regexp_extract(source, 'mx/([0-9]{{4}})/', 1) || regexp_extract(source, 'mx/[0-9]{{4}}/([0-9]{{2}})/', 1)
       || regexp_extract(source, 'mx/[0-9]{{4}}/[0-9]{{2}}/([0-9]{{2}})/', 1),
       count(*), sum({sql_nan_to_null('sales')}), count(*) - count({sql_nan_to_null('sales')})
FROM erp_sales GROUP BY source
"""

ERP_CODE_NAME_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT {sql_strip('product_code')} AS product_code, {sql_strip('product_name')} AS name FROM erp_sales
), s AS (
  SELECT product_code, name, lower(name) AS folded, count(*) AS n
  FROM p WHERE product_code IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), b AS (
  SELECT *, sum(n) OVER (PARTITION BY product_code, folded) AS name_rows,
         row_number() OVER (PARTITION BY product_code, folded ORDER BY n DESC, name) AS sr
  FROM s
), c AS (
  SELECT *, count(*) OVER (PARTITION BY product_code) AS names,
         sum(name_rows) OVER (PARTITION BY product_code) AS rows,
         row_number() OVER (PARTITION BY product_code ORDER BY name_rows DESC, name) AS nr
  FROM b WHERE sr = 1
)
SELECT product_code, names, name AS main_name, CAST(rows AS BIGINT) AS rows
FROM c WHERE nr = 1 AND names >= 2
"""

DROP_EMPTY_ROWS_SQL = """
SELECT 'market_fact' AS table_name, count(*) AS rows_in,
       count(*) FILTER (WHERE NOT (year IS NULL AND month IS NULL AND (sales IS NULL OR isnan(sales))
                                   AND id_region IS NULL AND id_product IS NULL)) AS rows_out
FROM market_fact
UNION ALL
SELECT 'product_dim', count(*), count(*) FILTER (WHERE NOT (id_product IS NULL AND calorie_category IS NULL
       AND product IS NULL AND product_brand IS NULL AND producer IS NULL)) FROM product_dim
UNION ALL
SELECT 'region_dim', count(*), count(*) FILTER (WHERE NOT (id_region IS NULL AND country IS NULL
       AND region IS NULL)) FROM region_dim
UNION ALL
SELECT 'erp_sales', count(*), count(*) FILTER (WHERE NOT (year IS NULL AND month IS NULL AND country IS NULL
       AND calorie_category IS NULL AND flavor IS NULL AND zone IS NULL AND product_code IS NULL
       AND product_name IS NULL AND (sales IS NULL OR isnan(sales)))) FROM erp_sales
"""


def _sql_present(col: str, dtype: T.DataType) -> str:
    return sql_nan_to_null(col) if isinstance(dtype, T.DoubleType) else col


def _sql_profile_rows() -> list[str]:
    rows = []
    for feed, schema in SCHEMAS.items():
        for pos, f in enumerate(with_source(schema).fields, start=1):
            rows.append((feed, pos, f.name, f.dataType))
    return rows


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{name}' AS column_name, count(*) AS row_count, "
    f"count(*) - count({_sql_present(name, dtype)}) AS null_count FROM {feed}"
    for feed, _, name, dtype in _sql_profile_rows()
)

SELECT_BY_TYPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, {pos} AS position, '{name}' AS column_name, "
    f"'{'string' if isinstance(dtype, T.StringType) else 'numeric'}' AS kind, "
    f"count({_sql_present(name, dtype)}) > 0 AS has_values, count({_sql_present(name, dtype)}) > 0 AS cleaned "
    f"FROM {feed}"
    for feed, pos, name, dtype in _sql_profile_rows()
)

MARKET_FACT_ENRICHED_SQL = f"""
WITH f AS (
  SELECT coalesce(year, 0) AS year, {sql_clean_text('month')} AS month,
         CAST(trunc(coalesce({sql_nan_to_null('sales')}, 0)) AS BIGINT) AS sales,
         coalesce(id_region, 0) AS id_region, coalesce(id_product, 0) AS id_product,
         {sql_clean_text('source')} AS source_fact
  FROM market_fact
), p AS (
  SELECT id_product, {sql_clean_text('calorie_category')} AS calorie_category, {sql_clean_text('product')} AS product,
         {sql_clean_text('product_brand')} AS product_brand, {sql_clean_text('producer')} AS producer,
         {sql_clean_text('source')} AS source_product
  FROM product_dim
), r AS (
  SELECT id_region, {sql_clean_text('country')} AS country, {sql_clean_text('region')} AS region,
         {sql_clean_text('source')} AS source
  FROM region_dim
)
SELECT f.year, f.month, f.sales, f.id_region, f.id_product, f.source_fact,
       p.calorie_category, p.product, p.product_brand, p.producer, p.source_product,
       r.country, r.region, r.source
FROM f LEFT JOIN p ON f.id_product = p.id_product LEFT JOIN r ON f.id_region = r.id_region
WHERE f.sales > 0
"""
