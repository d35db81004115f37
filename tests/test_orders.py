"""Orders against plain Python over the same rows."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from nixtamal.operators.similar_names import closest_names
from nixtamal.plans import orders


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_match(name, known):
    def form(text):
        return " ".join(text.split()).casefold()

    def digits(text):
        return [c for c in text if c in "0123456789"]

    if name is None or form(name) in ("", "n/d"):
        return None, None
    close = [(edits_between(form(name), form(k)), k) for k in known
             if abs(len(form(k)) - len(form(name))) <= 2 and digits(k) == digits(name)]
    edits, best = min(close, default=(9, None))
    return (best, edits) if edits <= 2 else (None, None)


def test_names_made_up_for_every_kind_of_slip(spark):
    known = ["Atole de Piña 1 kg", "Atole de Pina 1 kg", "ATOLE DE PIÑA 2 kg", "Té", "Ta", "Mole", "Masa lista", "Straße 12", "aaaaaaaaaaaa"]
    typed = ["atole  de piña 1 kg", "atole de pña 1 kg", "atole de piñaa 2kg", "atole de piña 12 kg", "tee", "t", "x", "moel", "mole ",
             "masalista", "msa lisst", "strasse 12", "aaaaaaaaaa", "aaaaaaaaaaaaaaa", "otra cosa", "ab", "abcdefghij"]
    found = closest_names(*[spark.createDataFrame([(n,) for n in names], "name string") for names in (typed, known)])
    got = {r.name: (r.matched, r.edits) for r in found.collect()}
    assert {name: got.get(name, (None, None)) for name in typed} == {name: plain_match(name, known) for name in typed}


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_matched_lines_equal_a_full_comparison(spark, odd, data):
    root = odd.replace("odd", data)
    known = {(r.product or "").strip() for r in spark.read.parquet(f"{root}/product_dim.parquet").collect()} - {"", "N/D"}
    lines = orders.matched_order_lines(spark, root).collect()
    assert len(lines) == spark.read.parquet(f"{root}/order_lines.parquet").select("id_order", "line").distinct().count()
    expected = {name: plain_match(name, known) for name in {r.product for r in lines}}
    assert all((r.matched_product, r.edits) == expected[r.product] for r in lines)
    assert sum(r.edits is not None and r.edits > 0 for r in lines) > 0


def test_latest_correction_wins(spark):
    # Order lines made up for the test.
    schema = "id_order long, line long, id_customer long, order_date date, product string, sales double, source string"
    rows = [
        (1, 1, 7, None, "a", 5.0, "erp/mx/2020/02/01/orders-1.csv"), (1, 1, 7, None, "a", 0.0, "erp/mx/2020/03/01/orders-0.csv"),
        (1, 1, 7, None, "a", math.nan, "erp/mx/2020/03/01/orders-0.csv"), (1, 2, None, None, "b", math.nan, "erp/mx/2020/02/01/orders-1.csv"),
        (1, 2, 3, None, "b", None, "erp/mx/2020/02/01/orders-1.csv"),
    ]
    found = {r.line: r for r in orders.current_lines(spark.createDataFrame(rows, schema)).collect()}
    assert found[1].sales == 0.0 and found[2].id_customer == 3 and found[2].sales is None


def test_retention_equals_a_plain_count(spark, odd):
    lines = [r for r in orders.current_lines(spark.read.parquet(f"{odd}/order_lines.parquet")).collect()
             if r.id_customer is not None and r.order_date is not None and r.sales and r.sales > 0]
    first = {}
    for r in lines:
        first[r.id_customer] = min(first.get(r.id_customer, r.order_date), r.order_date)
    active, sales = defaultdict(set), Counter()
    for r in lines:
        begin = first[r.id_customer]
        key = begin.replace(day=1), 12 * (r.order_date.year - begin.year) + r.order_date.month - begin.month
        active[key].add(r.id_customer)
        sales[key] += r.sales
    result = orders.customer_retention(spark, odd).collect()
    assert {(r.first_month, r.months_later): r.active for r in result} == {key: len(who) for key, who in active.items()}
    for r in result:
        assert r.customers == len(active[r.first_month, 0]) and r.sales == pytest.approx(sales[r.first_month, r.months_later])


def test_sets_equal_a_plain_count(spark, sf001):
    baskets = defaultdict(set)
    for r in orders.matched_order_lines(spark, sf001).collect():
        if r.matched_product and r.sales and r.sales > 0:
            baskets[r.id_order].add(r.matched_product)
    counts = Counter(s for items in baskets.values() for n in (1, 2, 3, 4) for s in combinations(sorted(items), n))
    enough = max(5, 0.001 * len(baskets))
    expected = {s: n for s, n in counts.items() if len(s) > 1 and n >= enough}
    result = orders.products_bought_together(spark, sf001).collect()
    assert {tuple(r.products): r.orders for r in result if len(r.products) <= 4} == expected and expected
    for r in result:
        alone = math.prod(counts[p,] / len(baskets) for p in r.products)
        assert r.lift == pytest.approx(r.orders / len(baskets) / alone)
