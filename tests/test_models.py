"""Estimates and models checked against exact answers, brute force or held-out data.

Rows built inside the tests are invented; the rest read the test tables.
"""

import os

from nixtamal.plans import estimates
from tests.oracle import data_root, duckdb_rows


def union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def brute_clusters(rows):
    def norm(s):
        return None if s is None else " ".join(s.split()).casefold()

    ids = sorted({r[0] for r in rows})
    pairs = []
    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            for k in (2, 3):
                x, y = norm(a[k]), norm(b[k])
                if x and y and x not in ("", "n/d") and x == y and a[0] != b[0]:
                    pairs.append((a[0], b[0]))
    roots = union_find(pairs, ids)
    comps = {}
    for n, r in roots.items():
        comps.setdefault(r, []).append(n)
    return {n: (min(comps[r]), len(comps[r])) for n, r in roots.items()}


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.region, r.year): r.approx_products for r in estimates.approx_distinct_products(spark, sf001).collect()}
    _, exact = duckdb_rows(estimates.EXACT_DISTINCT_PRODUCTS_SQL, sf001)
    assert set(got) == {(r[0], r[1]) for r in exact}
    for region, year, n in exact:
        assert abs(got[(region, year)] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, sf001):
    import duckdb

    got = {r.region: r for r in estimates.approx_sales_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    for t in ("market_fact", "region_dim"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    values = {}
    sql = estimates.EXACT_SALES_QUANTILES_SQL.split("SELECT region, count(*)")[0] + "SELECT region, amount FROM v WHERE amount > 0"
    for region, amount in con.sql(sql).fetchall():
        values.setdefault(region, []).append(amount)
    assert set(got) == set(values)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region].n == n
        for q, v in ((0.5, got[region].p50), (0.9, got[region].p90)):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_hitters_thresholds(spark, sf001):
    got = {r.id_product: r.approx_rows for r in estimates.heavy_hitter_products(spark, sf001).collect()}
    _, counts = duckdb_rows("SELECT id_product, count(*) FROM market_fact WHERE id_product IS NOT NULL GROUP BY 1", sf001)
    n = duckdb_rows("SELECT count(*) FROM market_fact", sf001)[1][0][0]
    for pid, c in counts:
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert pid not in got


def test_sampled_totals_are_repeatable_and_close(spark):
    root = os.path.join(data_root(), "sf0.1")
    a = {r.region: (r.sampled_rows, r.estimated_sales) for r in estimates.sampled_sales_total(spark, root).collect()}
    b = {r.region: (r.sampled_rows, r.estimated_sales) for r in estimates.sampled_sales_total(spark, root).collect()}
    assert a == b
    _, exact = duckdb_rows(estimates.EXACT_SALES_BY_REGION_SQL, root)
    # One sample is off by about 5 %; the mean over several seeds shows that none is missed or favoured.
    totals = [estimates.sampled_sales_total(spark, root, seed=seed).agg({"estimated_sales": "sum"}).first()[0] for seed in range(8)]
    total_sampled = sum(totals) / len(totals)
    total_exact = sum(r[2] for r in exact)
    assert abs(total_sampled - total_exact) <= 0.1 * total_exact
    for region, rows, total in exact:
        if rows >= 100_000:
            assert abs(a[region][1] - total) <= 0.1 * total
