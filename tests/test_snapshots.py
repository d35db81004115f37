"""Snapshot resolution: incremental merges agree with the all-at-once jobs.

All deliveries below are invented for the tests.
"""

from pathlib import Path

from nixtamal.operators.snapshots import replace_keys, upsert_latest
from nixtamal.plans.snapshots import (
    PRODUCT_ATTRS, cleaned_current, current_dimension, extend_history, latest_facts, merge_dimension, merge_facts,
    product_history,
)
from nixtamal.sources.feeds import MARKET_FACT, PRODUCT_DIM, with_source

NAN = float("nan")

SNAPSHOTS = {
    "mx/20200201/fact_table/p0.csv": [(2020, "Jan", 5.0, 1, 1), (2020, "Jan", 5.0, 1, 1), (None, "Jan", 1.0, None, 2)],
    "mx/20200301/fact_table/p0.csv": [(2020, "Jan", 6.0, 1, 1), (2020, "Feb", NAN, 1, 1), (None, "Jan", 2.0, None, 2)],
    "mx/20200401/fact_table/p0.csv": [(2020, "Feb", 7.0, 1, 1), (2020, "Feb", NAN, 1, 1), (2020, " Jan", 1.0, 1, 1)],
}


def rows_of(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


def frame(spark, items):
    return spark.createDataFrame([(*r, src) for src, rs in items for r in rs], with_source(MARKET_FACT))


def test_merging_snapshots_in_order_equals_latest_facts(spark):
    items = sorted(SNAPSHOTS.items())
    key = ["year", "month", "id_region", "id_product"]
    table = None
    for item in items:
        incoming = frame(spark, [item]).distinct()
        table = incoming if table is None else replace_keys(table, incoming, key)
    assert rows_of(table) == rows_of(latest_facts(frame(spark, items)))
    got = rows_of(latest_facts(frame(spark, items)))
    assert (None, "Jan", 2.0, None, 2, "mx/20200301/fact_table/p0.csv") in got
    assert (2020, "Jan", 6.0, 1, 1, "mx/20200301/fact_table/p0.csv") in got
    assert sum(1 for r in got if r[1] == "Feb") == 2


def test_upserts_one_at_a_time_equal_all_at_once(spark):
    deliveries = [
        ("mx/20200201/product_dim/p.csv", [(1, "Regular", "A", "A", "X"), (2, None, "B", "B", "Y")]),
        ("mx/20200301/product_dim/p.csv", [(1, "Light", "A ", "A", "X"), (2, None, "B", "B", "Y")]),
        ("mx/20200401/product_dim/p.csv", [(1, "Light", "A", "A", "X"), (1, "Light", "A", "A", "Z")]),
    ]
    def dim(items):
        return spark.createDataFrame([(*r, src) for src, rs in items for r in rs], with_source(PRODUCT_DIM))

    order = ["snapshot_date", "source", *PRODUCT_ATTRS]
    current = None
    for item in deliveries:
        current = current_dimension(dim([item]), "id_product", PRODUCT_ATTRS, current)
    at_once = current_dimension(dim(deliveries), "id_product", PRODUCT_ATTRS)
    assert rows_of(current) == rows_of(at_once)
    assert {r.id_product: r.producer for r in at_once.collect()} == {1: "Z", 2: "Y"}
    assert upsert_latest(None, at_once, ["id_product"], order).count() == 2


def test_history_starts_versions_only_on_change(spark):
    rows = [
        (1, "Regular", "A", "A", "X", "mx/20200201/product_dim/p.csv"),
        (1, "Regular", " A", "A", "X", "mx/20200301/product_dim/p.csv"),
        (1, "Light", "A", "A", "X", "mx/20200401/product_dim/p.csv"),
        (1, "light", "A", "A", "X", "mx/20200501/product_dim/p.csv"),
    ]
    hist = product_history(spark.createDataFrame(rows, with_source(PRODUCT_DIM))).orderBy("valid_from").collect()
    assert [(str(r.valid_from), str(r.valid_to), r.calorie_category, r.is_current) for r in hist] == [
        ("2020-02-01", "2020-04-01", "Regular", False),
        ("2020-04-01", "2020-05-01", "Light", False),
        ("2020-05-01", "None", "light", True),
    ]


def test_kept_tables_equal_a_rebuild_after_each_run(spark, out_dir):
    products = [
        [(1, "Regular", "A", "A", "X", "mx/20200201/product_dim/p.csv"), (2, None, "B", "B", "Y", "mx/20200201/product_dim/p.csv")],
        [(1, "Light", "A", "A", "X", "mx/20200301/product_dim/p.csv"), (3, None, "C", "C", "Y", "mx/20200301/product_dim/p.csv")],
        [(1, "Light", "A", "A", "X", "mx/20200401/product_dim/p.csv"), (2, "Zero", "B", "B", "Y", "mx/20200401/product_dim/p.csv")],
    ]
    schema = with_source(PRODUCT_DIM)
    delivered = []
    for rows in products:
        delivered += rows
        whole = spark.createDataFrame(delivered, schema)
        current = merge_dimension(spark.createDataFrame(rows, schema), "id_product", PRODUCT_ATTRS, f"{out_dir}/current")
        at_once = cleaned_current(current_dimension(whole, "id_product", PRODUCT_ATTRS), "id_product", PRODUCT_ATTRS)
        assert rows_of(current) == rows_of(at_once)
        for _ in range(2):  # a repeated run adds nothing
            assert rows_of(extend_history(whole, f"{out_dir}/history")) == rows_of(product_history(whole))
    extend_history(whole.limit(0), f"{out_dir}/late")
    assert rows_of(extend_history(whole, f"{out_dir}/late")) == rows_of(product_history(whole))
    closed = [rows_of(spark.read.parquet(str(run))) for run in sorted(Path(out_dir, "history").glob("*/closed"))]
    assert [len(rows) for rows in closed] == [0, 1, 1]

    items = sorted(SNAPSHOTS.items())
    for n, item in enumerate(items):
        merged = merge_facts(frame(spark, [item]), f"{out_dir}/facts")
        assert rows_of(merged) == rows_of(latest_facts(frame(spark, items[:n + 1])))


def test_late_products_and_files_give_the_history_of_a_rebuild(spark, out_dir):
    def delivery(day, part, *rows):
        return [(i, None, name, name, "P", f"mx/{day}/product_dim/{part}.csv") for i, name in rows]

    deliveries = [
        delivery("20200201", "a", (1, "A"), (2, "X")), delivery("20200401", "a", (1, "A"), (2, "Y")),
        delivery("20200301", "a", (1, "B")),                  # late: between two equal deliveries
        delivery("20200401", "b", (2, "Z"), (3, "N")),        # another file of the latest date
        delivery("20200501", "a", (1, "C"), (2, "Z")), delivery("20200101", "a", (3, "M")),
    ]
    seen = []
    for rows in deliveries:
        seen += rows
        history = extend_history(spark.createDataFrame(rows, with_source(PRODUCT_DIM)), f"{out_dir}/history")
        everything = spark.createDataFrame(seen, with_source(PRODUCT_DIM))
        assert rows_of(history) == rows_of(product_history(everything))
    assert rows_of(extend_history(everything, f"{out_dir}/history")) == rows_of(history)
