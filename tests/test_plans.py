"""Physical plans: work stays in the JVM, scans are pruned, dimensions broadcast, windows partitioned."""

import os
import re

from nixtamal.plans import steps, market, reports, snapshots
from nixtamal.sources.feeds import read_table


def explain(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_market_cube_plan(spark, sf001):
    df = market.build_market_cube(*market.read_star(spark, sf001))
    text = explain(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # The fact scan reads only the five data columns, never the lineage path.
    fact_scan = [line for line in text.splitlines() if "ReadSchema" in line and "sales" in line][0]
    assert "source" not in fact_scan
    # Windows are partitioned by series.
    assert "Window [" in text or "Window" in text
    assert "hashpartitioning(region" in text


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    df = snapshots.market_cube_for_snapshot(spark, sf001)
    text = explain(df)
    assert "StringStartsWith(source,mx/20200801/)" in text


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    df = reports.top_products_per_region(spark, sf001)
    df.collect()
    text = explain(df)
    assert "WindowGroupLimit" in text


def test_reports_stay_in_jvm(spark, sf001):
    for fn in (reports.market_rolling_3m, reports.series_gaps, reports.market_rollup_subtotals):
        text = explain(fn(spark, sf001))
        assert "EvalPython" not in text


def test_data_dir_is_set():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_latest_delivery_gathers_no_key(spark, sf001):
    text = explain(snapshots.latest_facts(read_table(spark, sf001, "market_fact")))
    assert "Window" not in text and "Join" in text


def test_latest_delivery_is_joined_by_a_hash_first(spark, sf001):
    plan = explain(snapshots.latest_facts(read_table(spark, sf001, "market_fact")))
    keys = [line for line in plan.splitlines() if line.startswith(("Left keys", "Right keys"))]
    assert len(keys) == 2 and all(": [hash(" in line for line in keys)
    # Two steps for the distinct facts and two for the dates, which are taken from the facts as delivered.
    assert len(re.findall(r"^\(\d+\) HashAggregate", plan, re.M)) == 4


def test_monthly_sales_come_in_the_stated_order(spark, sf001):
    rows = [(r.year, r.month_period, r.region, r.producer, r.product, r.month) for r in steps.sort_oldest_first(spark, sf001).collect()]
    # Spark compares text by its UTF-8 bytes.
    assert len(rows) > 1000 and rows == sorted(rows, key=lambda r: [v.encode() if isinstance(v, str) else v for v in r])
