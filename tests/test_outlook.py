"""Level shifts, forecasts that add up and mergeable summaries against plain computations.

All series below are made up for the tests.
"""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from nixtamal.operators.level_shifts import best_cuts
from nixtamal.operators.reconcile import add_up
from nixtamal.plans import market, outlook, trailing


def plain_cuts(values):
    x = [math.log(v) for v in values]
    n = len(x)
    noise = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2
    best = None
    for count in range(n // 3):
        for cuts in combinations(range(3, n - 2), count):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) < 3:
                continue
            total = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts) + 3 * noise * math.log(n) * count
            if best is None or total < best[0] - 1e-9:
                best = (total, list(cuts))
    return best[1]


def test_cuts_equal_a_search_over_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        level, values = 100.0, []
        for _ in range(rng.randint(6, 14)):
            level *= rng.choice([1, 1, 1, 1, 3, 0.4])
            values.append(max(1, round(level * rng.uniform(0.9, 1.1))))
        assert best_cuts(values) == plain_cuts(values)
        assert best_cuts([7 * v for v in values]) == best_cuts(values)


def test_flat_and_short_series_have_no_cut():
    assert best_cuts([5] * 40) == []
    assert best_cuts([1, 1, 9, 9, 9]) == []
    assert best_cuts([10, 11, 10, 11, 50, 52, 50, 51]) == [4]


def test_level_shifts_of_given_tables(spark, sf001):
    months = defaultdict(list)
    for r in market.series_months(*market.read_star(spark, sf001)).where("year <> 0").collect():
        months[r.region, r.product].append((r.year, r.month_period, r.sales))
    expected = set()
    for series, rows in months.items():
        rows.sort()
        expected |= {(*series, *rows[c][:2]) for c in best_cuts([r[2] for r in rows])}
    found = outlook.sales_level_shifts(spark, sf001).collect()
    assert {tuple(r)[:4] for r in found} == expected and len(found) == len(expected)


def test_parts_add_up_at_the_least_cost(spark):
    rng = random.Random(5)
    products = [(f"r{i % 3}", f"p{i}", rng.uniform(-60, 100), rng.uniform(1, 50)) for i in range(12)]
    regions = [(f"r{i}", rng.uniform(0, 150), rng.uniform(50, 100)) for i in range(3)]
    whole = (90.0, 200.0)
    rows = add_up(
        spark.createDataFrame(products, "region string, product string, base double, weight double"),
        spark.createDataFrame(regions, "region string, base double, weight double"), whole,
    ).collect()
    found = {r["product"]: r["forecast"] for r in rows}
    assert min(found.values()) == 0 and len(found) == 12

    # At the least cost, raising a product costs nothing if it is above zero, and never pays.
    sums = defaultdict(float)
    for region, product, _, _ in products:
        sums[region] += found[product]
    pull = {region: (sums[region] - base) / weight for region, base, weight in regions}
    top = (sum(sums.values()) - whole[0]) / whole[1]
    for region, product, base, weight in products:
        slope = (found[product] - base) / weight + pull[region] + top
        assert slope > -1e-9 and (found[product] == 0 or slope < 1e-9)


def test_forecasts_of_given_tables(spark, sf001):
    rows = outlook.reconciled_forecasts(spark, sf001).collect()
    total = defaultdict(float)
    for r in rows:
        total[r.level, r.region if r.level == "region" else None] += r.forecast
        if r.level == "product":
            total["parts", r.region] += r.forecast
            assert r.forecast >= 0
    assert sum(r.level == "market" for r in rows) == 1
    assert total["region", None] == 0
    for r in rows:
        if r.level == "region":
            assert r.forecast == pytest.approx(total["parts", r.region])
    everything = sum(r.forecast for r in rows if r.level == "product")
    assert total["market", None] == pytest.approx(everything)


def test_base_forecast_uses_the_best_method(spark):
    line = [("r", "up", t, 10 * t) for t in range(1, 13)]
    short = [("r", "new", 12, 40)]
    months = spark.createDataFrame(line + short, "region string, product string, t long, sales long")
    base = {r["product"]: r for r in outlook.base_forecasts(months).where("level = 'product'").collect()}
    assert base["up"].base == pytest.approx(130) and base["up"].t == 13
    assert base["new"].base == pytest.approx(40)
    assert outlook.base_forecasts(months.limit(0)).count() == 0


def test_period_summaries_from_monthly_ones(spark, sf001, out_dir):
    fact, product, region = market.read_star(spark, sf001)
    found = trailing.trailing_period_summaries(spark, sf001, f"{out_dir}/summaries").collect()
    names = {r.id_region: r.region for r in trailing.current_dimension(region, "id_region", trailing.REGION_ATTRS).select(
        "id_region", trailing.clean_text("region").alias("region")).collect()}
    products = {r.id_product for r in product.select("id_product").distinct().collect()}
    months = defaultdict(list)
    for r in market.positive_facts(fact).where("year <> 0").collect():
        if r.id_region in names and r.id_product in products:
            months[names[r.id_region], r.year * 12 + r.month_period].append((r.sales, r.id_product))
    assert len(found) == 3 * len(months)
    for r in found:
        end = r.year * 12 + r.month_period
        rows = [v for t in range(end - r.months + 1, end + 1) for v in months.get((r.region, t), [])]
        sales = sorted(v[0] for v in rows)
        assert r.n == len(rows)
        assert r.approx_products == pytest.approx(len({v[1] for v in rows}), rel=0.05)
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            slack = max(1, 0.01 * r.n)
            low, high = sales.index(value) + 1, len(sales) - sales[::-1].index(value)
            assert low - slack <= share * r.n <= high + slack
