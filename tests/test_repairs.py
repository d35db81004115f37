"""Repairs of delivered data."""

import contextlib
import io

from nixtamal.plans.repairs import conformed_erp_sales
from nixtamal.sources.feeds import ERP_SALES, with_source


def test_labels_are_repaired_by_distinct_value(spark, out_dir):
    # Sales lines made up for the test: labels differ in case and white space, one month is in Spanish.
    names = ["Tamal  Rojo", "tamal rojo ", "Tamal Rojo", None, "TAMAL VERDE"]
    months = [" enero", "Jan", "Sept", None, "13th  month"]
    rows = [(2020, m, "MX", None, "", "Norte", "A", n, 1.0, f"file-{i}") for i, (m, n) in enumerate(zip(months, names, strict=True))]
    spark.createDataFrame(rows * 2, with_source(ERP_SALES)).write.parquet(f"{out_dir}/erp_sales.parquet")
    conformed = conformed_erp_sales(spark, out_dir)
    got = sorted((r.source, r.month, r.product_name) for r in conformed.collect())
    assert got == sorted([
        ("file-0", "Jan", "Tamal Rojo"), ("file-1", "Jan", "Tamal Rojo"), ("file-2", "Sep", "Tamal Rojo"),
        ("file-3", None, None), ("file-4", "13th month", "TAMAL VERDE"),
    ] * 2)
    # The sales lines themselves only look their labels up.
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        conformed.explain("formatted")
    assert "regexp_replace" not in plan.getvalue()
