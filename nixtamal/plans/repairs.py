"""Repairs of delivered data: one spelling for labels and months, estimates for unreported months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.functions.numeric import sql_truncated_amount, truncated_amount
from nixtamal.functions.text import (
    MONTH_ABBREVIATIONS,
    UNICODE_WHITESPACE,
    collapse_ws,
    month_number,
    sql_clean_text,
    sql_month_number,
    sql_strip,
    strip_ws,
)
from nixtamal.operators.series import month_index
from nixtamal.plans.market import dimension_labels, read_star
from nixtamal.plans.models import fold_case
from nixtamal.sources.feeds import read_table
from nixtamal.sources.publish import shared_root

ERP_LABELS = ["country", "calorie_category", "flavor", "zone", "product_code", "product_name"]

# Month names in English and Spanish, January first.
ENGLISH_MONTHS = ["january", "february", "march", "april", "may", "june",
                  "july", "august", "september", "october", "november", "december"]
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio",
                  "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre"]

MONTH_NAMES = {
    spelling: short
    for names in (ENGLISH_MONTHS, SPANISH_MONTHS)
    for name, short in zip(names, MONTH_ABBREVIATIONS, strict=True)
    for spelling in (name, name[:3])
} | {"sept": "Sep"}


def label_spellings(df: DataFrame, labels: list[str], months: list[str]) -> DataFrame:
    """field, value, label: the spelling that each value of a text column is to take, where it differs.

    White space is trimmed and collapsed.  Values of ``labels`` that then differ only in case take the
    spelling of most rows (ties go to the smallest), values of ``months`` the month that they name.
    The rows are read once to count their values; all text work is done on the distinct values.
    """
    path = shared_root(df.sparkSession, "label-spellings")
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in [*labels, *months]]))
    counts = df.select(pairs).where("value IS NOT NULL").groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))
    counts.withColumn("text", collapse_ws("value")).write.parquet(f"{path}/values")
    values = df.sparkSession.read.parquet(f"{path}/values").withColumn("folded", fold_case(F.col("text")))

    texts = values.groupBy("field", "folded", "text").agg(F.sum("rows").alias("rows"))
    best = texts.groupBy("field", "folded").agg(F.min(F.struct(-F.col("rows"), "text")).getField("text").alias("best"))
    names = F.create_map(*[F.lit(text) for pair in MONTH_NAMES.items() for text in pair])
    month = F.coalesce(names[F.lower("text")], "text")
    label = F.when(F.col("field").isin(months), month).otherwise(F.col("best")).alias("label")
    spellings = values.join(best, ["field", "folded"]).select("field", "value", label)
    spellings.where("value <> label").write.parquet(f"{path}/changed")
    return df.sparkSession.read.parquet(f"{path}/changed")


def conformed_erp_sales(spark: SparkSession, root: str) -> DataFrame:
    """ERP lines with one spelling for each label, and months as 'Jan' to 'Dec'.

    White space is trimmed and collapsed.  Accents stay significant, and text that names no month is only trimmed.
    """
    erp = read_table(spark, root, "erp_sales")
    changed = label_spellings(erp, ERP_LABELS, ["month"])
    out = erp
    for c in [*ERP_LABELS, "month"]:
        one = changed.where(F.col("field") == c).select(F.col("value").alias(c), "label")
        out = out.join(one, c, "left").withColumn(c, F.coalesce("label", c)).drop("label")
    return out.select(erp.columns)


def unreported_month_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Estimated sales of months for which a series has facts, but none with data.

    The estimate lies on the straight line between the nearest months with
    sales; with only one such month it is that month's sales.
    """
    fact, product, region = read_star(spark, root)
    facts = fact.where("year IS NOT NULL").select(
        "year", month_number(strip_ws("month")).alias("month_period"), truncated_amount("sales").alias("amount"),
        (F.col("sales").isNull() | F.isnan("sales") | (F.col("sales") == -1)).alias("no_data"),
        F.coalesce("id_region", F.lit(0)).alias("id_region"), F.coalesce("id_product", F.lit(0)).alias("id_product"),
    ).where("month_period IS NOT NULL")
    paired = facts.join(dimension_labels(product, "id_product", ["product"]).withColumnRenamed("copies", "p_copies"), "id_product")
    paired = paired.join(dimension_labels(region, "id_region", ["region"]).withColumnRenamed("copies", "r_copies"), "id_region")
    months = paired.groupBy("region", "product", "year", "month_period").agg(
        F.bool_and("no_data").alias("unreported"),
        F.sum(F.when(F.col("amount") > 0, F.col("amount") * F.col("p_copies") * F.col("r_copies"))).alias("sales"),
    ).withColumn("t", month_index("year", "month_period"))
    known = F.when(F.col("sales").isNotNull(), F.struct("t", "sales"))
    in_order = Window.partitionBy("region", "product").orderBy("t")
    around = months.withColumns({
        "before": F.last(known, ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
        "after": F.first(known, ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)),
    }).where("unreported")
    slope = (F.col("after.sales") - F.col("before.sales")) / (F.col("after.t") - F.col("before.t"))
    line = F.col("before.sales") + slope * (F.col("t") - F.col("before.t"))
    return around.select(
        "region", "product", "year", "month_period",
        F.col("before.sales").alias("sales_before"), F.col("after.sales").alias("sales_after"),
        F.coalesce(line, F.col("before.sales"), F.col("after.sales")).cast("double").alias("estimate"),
    )


# ---------------------------------------------------------------- SQL statements of the results

_SPACES = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in UNICODE_WHITESPACE) + "]+"


def _sql_collapse(column: str) -> str:
    return sql_strip(f"regexp_replace({column}, '{_SPACES}', ' ', 'g')")


def _sql_spelling(column: str) -> str:
    return f"""{column}_rows AS (SELECT {column} AS value, count(*) AS n FROM t GROUP BY ALL),
{column}_best AS (
  SELECT value, first_value(value) OVER (PARTITION BY lower(value) ORDER BY n DESC, value) AS label FROM {column}_rows
)"""


CONFORMED_ERP_SALES_SQL = f"""
WITH t AS (
  SELECT year, {_sql_collapse('month')} AS month, {", ".join(f"{_sql_collapse(c)} AS {c}" for c in ERP_LABELS)}, sales, source
  FROM erp_sales
), {", ".join(_sql_spelling(c) for c in ERP_LABELS)}
SELECT year, CASE lower(month) {" ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MONTH_NAMES.items())} ELSE month END AS month,
       {", ".join(f"{c}_best.label AS {c}" for c in ERP_LABELS)}, sales, source
FROM t {" ".join(f"LEFT JOIN {c}_best ON t.{c} = {c}_best.value" for c in ERP_LABELS)}
"""

UNREPORTED_MONTH_ESTIMATES_SQL = f"""
WITH m AS (
  SELECT {sql_clean_text('r.region')} AS region, {sql_clean_text('p.product')} AS product, f.year,
         CAST({sql_month_number(sql_strip('f.month'))} AS INTEGER) AS month_period,
         bool_and(f.sales IS NULL OR isnan(f.sales) OR f.sales = -1) AS unreported,
         CAST(sum({sql_truncated_amount('f.sales')}) FILTER ({sql_truncated_amount('f.sales')} > 0) AS BIGINT) AS sales
  FROM market_fact f JOIN product_dim p ON coalesce(f.id_product, 0) = p.id_product
                     JOIN region_dim r ON coalesce(f.id_region, 0) = r.id_region
  WHERE f.year IS NOT NULL AND {sql_month_number(sql_strip('f.month'))} IS NOT NULL
  GROUP BY ALL
), k AS (SELECT *, year * 12 + month_period AS t FROM m),
e AS (
  SELECT u.region, u.product, u.year, u.month_period, u.t,
         max(s.t) FILTER (s.t < u.t) AS t0, arg_max(s.sales, s.t) FILTER (s.t < u.t) AS sales_before,
         min(s.t) FILTER (s.t > u.t) AS t1, arg_min(s.sales, s.t) FILTER (s.t > u.t) AS sales_after
  FROM k u LEFT JOIN k s ON u.region = s.region AND u.product = s.product AND s.sales IS NOT NULL
  WHERE u.unreported GROUP BY ALL
)
SELECT region, product, year, month_period, sales_before, sales_after,
       CAST(coalesce(sales_before + (sales_after - sales_before) * (t - t0) / (t1 - t0), sales_before, sales_after) AS DOUBLE)
         AS estimate
FROM e
"""
