import math

import pytest
from pyspark.sql import functions as F

from nixtamal.functions.numeric import strict_number, truncated_amount
from nixtamal.functions.text import (
    UNICODE_WHITESPACE,
    clean_text,
    collapse_ws,
    erp_file_label,
    month_number,
    snapshot_date,
    snapshot_label,
    strip_ws,
)


def test_whitespace_set_is_python_isspace():
    assert len(UNICODE_WHITESPACE) == 29
    assert all(ch.isspace() for ch in UNICODE_WHITESPACE)
    assert "　" in UNICODE_WHITESPACE and "\xa0" in UNICODE_WHITESPACE and "\t" in UNICODE_WHITESPACE


def test_strip_and_clean(spark):
    rows = [(" a ",), ("\t　b\xa0",), ("  ",), (None,), ("in  ner",), ("​z",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(strip_ws("s").alias("a"), clean_text("s").alias("b"), collapse_ws("s").alias("c")).collect()
    assert [r.a for r in got] == ["a", "b", "", None, "in  ner", "​z"]
    assert [r.b for r in got] == ["a", "b", "", "N/D", "in  ner", "​z"]
    assert [r.c for r in got] == ["a", "b", "", None, "in ner", "​z"]


def test_month_number_any_case_and_invalid(spark):
    months = ["Jan", "JAN", "feb", "Dec", "Ene", "Sept", "January", "N/D", "", None, " Jan"]
    df = spark.createDataFrame([(m,) for m in months], "m string")
    got = [r[0] for r in df.select(month_number("m")).collect()]
    assert got == [1, 1, 2, 12, None, None, None, None, None, None, None]


def test_truncated_amount(spark):
    vals = [69.847, 0.35, -1.0, -2.7, None, float("nan"), 1.2e1, 0.0, 1e9]
    df = spark.createDataFrame([(v,) for v in vals], "s double")
    got = [r[0] for r in df.select(truncated_amount("s")).collect()]
    assert got == [69, 0, -1, -2, 0, 0, 12, 0, 1_000_000_000]
    assert not any(isinstance(g, float) and math.isnan(g) for g in got)


def test_path_dates(spark):
    df = spark.createDataFrame(
        [("mx/20200801/fact_table/part-00000-a.csv", "erp/mx/2020/09/03/ventas-001-01.csv")], "m string, e string"
    )
    r = df.select(snapshot_label("m"), snapshot_date("m").cast("string"), erp_file_label("e")).first()
    assert tuple(r) == ("20200801", "2020-08-01", "20200903")


def test_full_path_dates(spark):
    df = spark.createDataFrame([("file:/data/feed/mx/20180201/product_dim/part-1.csv",)], "m string")
    assert df.select(snapshot_label("m")).first()[0] == "20180201"
    assert df.select(F.lit(1)).count() == 1


def test_strict_number(spark):
    values = [" 12.50 ", "-3", "+.5", "1e3", "7.", "", "  ", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    assert [r[0] for r in df.select(strict_number("s")).collect()] == [12.5, -3.0, 0.5, 1000.0, 7.0, None, None, None]
    for wrong in ("12,5", "1.0d", "abc", "1 2", "."):
        with pytest.raises(Exception, match="not a number"):
            spark.createDataFrame([(wrong,)], "s string").select(strict_number("s")).collect()


def test_strip_takes_every_kind_of_edge(spark):
    edges = ["", " ", "a", "~", "\x7f", "é", "\u3000", "\x1f", "\n"]
    texts = [left + "b c" + right for left in edges for right in edges] + edges + [None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == [t if t is None else t.strip() for t in texts]
