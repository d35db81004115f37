"""Publishing and reading back CSV tables.

Rows built inside the tests are invented for them.
"""

import hashlib
import os
from pathlib import Path

import pytest

from nixtamal.plans import refresh
from nixtamal.sources.publish import ROWS_PER_FILE, publish, read_csv_table, table_path, write_csv


def test_csv_round_trip_keeps_text(spark, out_dir):
    # Made-up text with quotes, commas, a line break, padding and an empty value.
    rows = [(1, "", " pad "), (2, None, 'a,"b"\nc'), (3, "Café ñ", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    write_csv(df, os.path.join(out_dir, "t"))
    back = read_csv_table(spark, os.path.join(out_dir, "t"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_published_files_have_header(spark, out_dir):
    df = spark.createDataFrame([(1, "x")], "id long, v string").coalesce(1)
    path = publish(df, out_dir, "raw", "20210101", "t")
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        assert f.readline().strip() == "id,v"


def test_bad_run_date_rejected(spark, out_dir):
    df = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(ValueError):
        publish(df, out_dir, "raw", "2021-01-01", "t")


def test_rerun_replaces_only_its_day(spark, sf001, out_dir):
    feeds = refresh.read_feeds(spark, sf001)
    first = {(r.layer, r.table_name): r.row_count for r in refresh.publish_all(spark, feeds, out_dir, "20210101").collect()}
    refresh.publish_all(spark, feeds, out_dir, "20210102")
    before = sorted(os.listdir(table_path(out_dir, "raw", "20210101", "market_fact")))
    refresh.publish_all(spark, feeds, out_dir, "20210102")
    inv = {(r.run_date, r.layer, r.table_name): r.row_count for r in refresh.inventory(spark, out_dir).collect()}
    assert len(inv) == 12
    for (day, layer, table), n in inv.items():
        assert n == first[(layer, table)]
    assert sorted(os.listdir(table_path(out_dir, "raw", "20210101", "market_fact"))) == before


def test_refresh_fails_before_writing_when_a_feed_is_empty(spark, sf001, out_dir):
    feeds = refresh.read_feeds(spark, sf001)
    feeds["region_dim"] = feeds["region_dim"].limit(0)
    with pytest.raises(ValueError):
        refresh.publish_all(spark, feeds, out_dir, "20210103")
    assert not os.path.exists(os.path.join(out_dir, "raw"))
    assert not os.path.exists(os.path.join(out_dir, "processed"))


def test_cube_read_back_matches_build(spark, sf001, out_dir):
    from nixtamal.plans.market import build_market_cube, read_star

    published = refresh.market_cube(spark, sf001, out_root=out_dir, run_date="20210105")
    built = build_market_cube(*read_star(spark, sf001))
    assert [tuple(r) for r in published.collect()] == [tuple(r) for r in built.collect()]


def test_refresh_from_delivered_csv_files(spark, out_dir):
    feed = os.path.join(out_dir, "feed")

    def write(rel, text):
        path = os.path.join(feed, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)

    # A tiny delivery in the feeds' folder layout, with a quoted empty sale and a manifest file.
    write("mx/20200801/fact_table/part-00000-a.csv", '2020,Jul,1.2E1,1,8589934592\n2020,Jul,"",1,8589934592\n2020,Jun,0.4,1,8589934592\n')
    write("mx/20200801/fact_table/_committed_1", "{}\n")
    write("mx/20200801/product_dim/part-00000-a.csv", '8589934592,Regular,"Café ",Café,Acme\n')
    write("mx/20200801/region_dim/part-00000-a.csv", "1,Mexico,Norte\n")
    write("erp/mx/2020/08/03/ventas-001-01.csv", "2020,Jul,MX,Regular,Mole,Golfo,TM1,Tamal,10.5\n")
    report = {(r.layer, r.table_name): (r.row_count, r.sales_total)
              for r in refresh.refresh_all(spark, feed, out_root=os.path.join(out_dir, "out"), run_date="20200901",
                                           feed_format="csv").collect()}
    assert report[("raw", "market_fact")] == (1, 12)
    assert report[("raw", "product_dim")] == (1, None)
    assert report[("processed", "market_cube")] == (1, 12)
    assert report[("processed", "erp_cube")] == (1, 10)
    cube = read_csv_table(spark, table_path(os.path.join(out_dir, "out"), "processed", "20200901", "market_cube"),
                          refresh.PUBLISHED[("processed", "market_cube")]).collect()
    assert [tuple(r) for r in cube] == [(2020, "Jul", "Norte", "Café", 12, 12, None)]


def test_run_together_returns_all_results_and_raises_failures():
    assert refresh.run_together({"a": lambda: 1, "b": lambda: 2}) == {"a": 1, "b": 2}

    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        refresh.run_together({"ok": lambda: 1, "bad": boom})


def test_manifest_lists_every_published_file(spark, odd, out_dir):
    listed = {r.path: r for r in refresh.publish_manifest(spark, odd, out_dir, "20210101").collect()}
    files = {str(p.relative_to(out_dir)): p.read_bytes() for layer in ("raw", "processed") for p in Path(out_dir, layer).rglob("[!._]*.csv")}
    assert listed.keys() == files.keys()
    for path, content in files.items():
        assert (listed[path].size_bytes, listed[path].sha256) == (len(content), hashlib.sha256(content).hexdigest())
    totals = {}
    for r in listed.values():
        totals[r.layer, r.table_name] = totals.get((r.layer, r.table_name), 0) + r.row_count
    assert totals == {(r.layer, r.table_name): r.row_count for r in refresh.inventory(spark, out_dir).collect()}


def test_large_table_is_published_in_files_of_limited_length(spark, out_dir):
    rows = 2 * ROWS_PER_FILE + 1
    path = publish(spark.range(0, rows, 1, 1), out_dir, "raw", "20210101", "t")
    lines = sorted(len(part.read_bytes().splitlines()) - 1 for part in Path(path).glob("*.csv"))
    assert lines == [1, ROWS_PER_FILE, ROWS_PER_FILE]


def test_large_published_table_is_read_by_several_tasks(spark, out_dir):
    rows = spark.range(0, 2 * ROWS_PER_FILE + 1, 1, 1)
    path = publish(rows, out_dir, "raw", "20210101", "t")
    default = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        read = read_csv_table(spark, path, rows.schema)
        assert read.rdd.getNumPartitions() >= 2
        assert read.count() == 2 * ROWS_PER_FILE + 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", default)
