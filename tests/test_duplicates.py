"""Exact duplicates.  The facts are made up for the tests."""

from nixtamal.plans.quality import duplicate_counts
from nixtamal.sources.feeds import MARKET_FACT, with_source


def test_rows_are_compared_by_value(spark):
    nan = float("nan")
    rows = [
        (2020, "Jan", 0.0, 1, 2, "a"), (2020, "Jan", -0.0, 1, 2, "a"), (2020, "Jan", nan, 1, 2, "a"), (2020, "Jan", nan, 1, 2, "a"),
        (2020, "Jan", 5.0, None, 7, "a"), (2020, "Jan", 5.0, 7, None, "a"), (2020, "Jan", 5.0, 7, None, "a"),
        (2020, None, 5.0, 7, 7, "Jan"), (2020, "Jan", 5.0, 7, 7, None), *[(None,) * 6] * 3,
    ]
    counts = duplicate_counts(spark.createDataFrame(rows, with_source(MARKET_FACT)), "market_fact")
    assert [tuple(r) for r in counts.collect()] == [("market_fact", 12, 7, 5)]
    empty = duplicate_counts(spark.createDataFrame([], with_source(MARKET_FACT)), "market_fact")
    assert [tuple(r) for r in empty.collect()] == [("market_fact", 0, 0, 0)]


def test_distinct_rows_are_not_grouped_by_their_text(spark):
    rows = spark.range(40_000).selectExpr("id", "repeat(cast(id AS string), 20) AS source")
    counts = duplicate_counts(rows, "rows")
    assert [tuple(r) for r in counts.collect()] == [("rows", 40_000, 40_000, 0)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan and "Aggregate [__row" in plan
