"""Reading delivered CSV files: declared schema, lineage, manifests and type inference."""

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from nixtamal.sources.feeds import FEEDS, load_feed
from nixtamal.sources.inference import infer_csv_feed_types, load_undeclared_csv


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_load_feed_with_lineage(spark, out_dir):
    write(out_dir, "mx/20200801/fact_table/part-00000-a.csv", '2020,Jul,1.5E1,7,8\n2020," Jul ",,7,8\n')
    write(out_dir, "mx/20200901/fact_table/part-00000-b.csv", '2020,"A""b",-1.0,8589934593,9\n')
    write(out_dir, "mx/20200801/fact_table/_committed_1", '{"added": []}\n')
    write(out_dir, "mx/stray/notes.csv", "x,y\n")
    df = load_feed(spark, out_dir, "market_fact")
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    assert len(rows) == 3
    assert {r[1] for r in rows} == {"Jul", " Jul ", 'A"b'}
    assert any(r[2] is None for r in rows)
    assert any(r[3] == 8589934593 for r in rows)
    assert all(r[5].endswith(".csv") and "/mx/2020" in r[5] for r in rows)


def test_wrong_width_rows_are_reported(spark, out_dir):
    write(out_dir, "mx/20200801/fact_table/part-00000-a.csv", "2020,Jul,1.0,7,8\n2020,Jul,1.0\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        load_feed(spark, out_dir, "market_fact").collect()
    kept = load_feed(spark, out_dir, "market_fact", keep_corrupt=True)
    rows = kept.collect()
    assert sum(r._corrupt_record is not None for r in rows) == 1
    assert sum(r.year == 2020 and r.id_product == 8 for r in rows) == 1


def test_infer_types_with_missing_tokens(spark, out_dir):
    write(out_dir, "f/part-1.csv", "1,NA,1.5,x,\n2,#N/A,2,y,\n9223372036854775807,null,nan,N/A,\n")
    names = ["a", "b", "c", "d", "e"]
    got = {r.column_name: r.spark_type for r in infer_csv_feed_types(spark, f"{out_dir}/f/*.csv", names, "f").collect()}
    assert got == {"a": "long", "b": "string", "c": "double", "d": "string", "e": "string"}


def test_infer_types_overflow_is_not_long(spark, out_dir):
    write(out_dir, "g/part-1.csv", "9223372036854775808\n1\n")
    got = infer_csv_feed_types(spark, f"{out_dir}/g/*.csv", ["a"], "g").first()
    assert got.spark_type == "double"


def test_declared_feeds():
    assert FEEDS["market_fact"].fieldNames() == ["year", "month", "sales", "id_region", "id_product"]


def test_quoted_empty_fields_are_missing(spark, out_dir):
    write(out_dir, "mx/20200801/product_dim/part-00005-a.csv", '8589934597,Regular,"","",Acme\n')
    write(out_dir, "mx/20200801/fact_table/part-00000-a.csv", '2020,Jul,"",7,8\n2020,Jul, ,7,8\n')
    prod = load_feed(spark, out_dir, "product_dim").first()
    assert (prod.product, prod.product_brand, prod.producer) == (None, None, "Acme")
    kept = load_feed(spark, out_dir, "product_dim", empty_text_as_null=False).first()
    assert (kept.product, kept.product_brand) == ("", "")
    facts = load_feed(spark, out_dir, "market_fact").collect()
    assert [r.sales for r in facts] == [None, None]


def test_unparsable_number_is_reported(spark, out_dir):
    write(out_dir, "mx/20200801/fact_table/part-00000-a.csv", "2020,Jul,1.0,7,8\n2020,Jul,abc,7,8\n")
    with pytest.raises((Py4JJavaError, PySparkException)):
        load_feed(spark, out_dir, "market_fact").collect()
    rows = load_feed(spark, out_dir, "market_fact", keep_corrupt=True).collect()
    assert [r._corrupt_record for r in rows].count(None) == 1


def test_undeclared_feed_takes_the_types_of_all_files(spark, out_dir):
    # Made-up rows: only the second file shows that the second column holds decimals.
    for name, text in (("a.csv", '1,2,x\nNA,3,"two\nlines"\n'), ("b.csv", "4,2.5,\n")):
        with open(os.path.join(out_dir, name), "w", encoding="utf-8") as f:
            f.write(text)
    loaded = load_undeclared_csv(spark, f"{out_dir}/*.csv", ["n", "amount", "label"])
    assert loaded.dtypes[:3] == [("n", "bigint"), ("amount", "double"), ("label", "string")]
    rows = {r.amount: (r.n, r.label, os.path.basename(r.source)) for r in loaded.collect()}
    assert rows == {2.0: (1, "x", "a.csv"), 3.0: (None, "two\nlines", "a.csv"), 2.5: (4, None, "b.csv")}
