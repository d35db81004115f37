"""The market cube against a plain-Python version of its rules, on random small inputs.

The random rows are invented by the property generator.
"""

import math
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nixtamal.functions.text import UNICODE_WHITESPACE
from nixtamal.plans.market import build_market_cube
from nixtamal.sources.feeds import MARKET_FACT, PRODUCT_DIM, REGION_DIM, with_source

MONTHS = ["Jan", "JAN", " Feb", "Mar\t", "Ene", "Sept", None, "dec", "Dec"]
NAMES = ["A", " A", "a", "B", "  ", None, "C　"]
PRODUCERS = ["P", "Q", None, " P"]
SALES = [10.9, 5.0, 0.4, -1.0, None, float("nan"), 1e6, 2.5, 100.0]

fact_row = st.tuples(
    st.sampled_from([2020, 2021, None]), st.sampled_from(MONTHS), st.sampled_from(SALES),
    st.sampled_from([1, 2, 3, None]), st.sampled_from([10, 11, 12, 13, None]),
)
product_row = st.tuples(st.sampled_from([10, 11, 12, 0]), st.sampled_from(NAMES), st.sampled_from(PRODUCERS))
region_row = st.tuples(st.sampled_from([1, 2, 0]), st.sampled_from(NAMES))


def strip(s):
    return None if s is None else s.strip(UNICODE_WHITESPACE)


def label(s):
    s = strip(s)
    return "N/D" if s is None else s


def month_no(m):
    keys = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
    return keys.index(m.lower()) + 1 if m is not None and m.lower() in keys else None


def brute_cube(facts, products, regions):
    monthly = defaultdict(int)
    for year, month, sales, rid, pid in facts:
        amount = 0 if sales is None or (isinstance(sales, float) and math.isnan(sales)) else int(sales)
        m = strip(month)
        if amount <= 0 or m is None or month_no(m) is None:
            continue
        rid, pid = (0 if rid is None else rid), (0 if pid is None else pid)
        for p_id, name, producer in products:
            if p_id != pid:
                continue
            for r_id, region in regions:
                if r_id == rid:
                    key = (0 if year is None else year, m, month_no(m), label(region), label(name), label(producer))
                    monthly[key] += amount
    series = defaultdict(list)
    for (year, m, mp, region, product, producer), sales in monthly.items():
        series[(region, product)].append((year, mp, producer, m, sales))
    out = []
    for (region, product), rows in series.items():
        running, total = {}, 0
        for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
            total += r[4]
            running[r] = total
        desc = sorted(rows, key=lambda r: (r[0], r[1], tuple(-ord(c) for c in r[2]) + (1,), tuple(-ord(c) for c in r[3]) + (1,)))
        prev = {}
        for i, r in enumerate(desc):
            prev[r] = None if i == 0 else r[4] - desc[i - 1][4]
        for r in rows:
            out.append((r[0], r[3], region, product, r[4], running[r], prev[r]))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact_row, min_size=1, max_size=25), st.lists(product_row, min_size=1, max_size=6),
       st.lists(region_row, min_size=1, max_size=4))
def test_cube_matches_brute_force(spark, facts, products, regions):
    src = "mx/20210101/t/p.csv"
    fact = spark.createDataFrame([(*r, src) for r in facts], with_source(MARKET_FACT))
    product = spark.createDataFrame([(p, "Regular", n, n, pr, src) for p, n, pr in products], with_source(PRODUCT_DIM))
    region = spark.createDataFrame([(r, "MX", n, src) for r, n in regions], with_source(REGION_DIM))
    got = sorted((tuple(r) for r in build_market_cube(fact, product, region).collect()), key=str)
    assert got == brute_cube(facts, products, regions)
