"""The monthly cubes on hand-written rows that exercise every cleaning and ordering rule.

All products, regions and sales below are invented for the tests.
"""

from pyspark.sql import functions as F

from nixtamal.plans.erp import build_erp_cube
from nixtamal.plans.market import build_market_cube, monthly_market
from nixtamal.sources.feeds import MARKET_FACT, PRODUCT_DIM, REGION_DIM, with_source

SNAP = "mx/20220301/{}/part-00000-a.csv"

PRODUCTS = [
    (8589934592, "Regular", "  Café ", "Alfa", "Acme"),
    (2, "Light", "Café", "Alfa", "Acme"),
    (3, "Regular", "Té", "Beta", "Acme"),
    (4, "Zero", "Té", "Gama", "Zenit"),
    (5, "Regular", None, None, "Acme"),
]
REGIONS = [(1, "Pais", "Este"), (2, "Pais", None)]
FACTS = [
    (2021, "Nov", 10.9, 1, 8589934592),
    (2021, "Nov", 5.9, 1, 2),
    (2021, "Dec", 1.2e1, 1, 2),
    (2022, "Jan", 0.7, 1, 2),
    (2022, "Feb", None, 1, 2),
    (2022, "Mar", -1.0, 1, 2),
    (2022, " Apr ", 20.0, 1, 2),
    (2022, "Ene", 99.0, 1, 2),
    (2022, "May", 99.0, 1, 77),
    (2022, "May", 99.0, 77, 2),
    (2022, "Jan", 1.0, 1, 3),
    (2022, "Jan", 2.0, 1, 4),
    (2022, "Feb", 4.0, 1, 3),
    (2022, "Feb", 8.0, 1, 4),
    (2022, "Jan", 3.0, 2, 5),
]

EXPECTED = [
    (2022, "Jan", "N/D", "N/D", 3, 3, None),
    (2022, "Feb", "Este", "Té", 4, 7, -4),
    (2022, "Feb", "Este", "Té", 8, 15, 7),
    (2022, "Jan", "Este", "Té", 1, 1, -1),
    (2022, "Jan", "Este", "Té", 2, 3, None),
    (2022, "Apr", "Este", "Café", 20, 47, 8),
    (2021, "Dec", "Este", "Café", 12, 27, -3),
    (2021, "Nov", "Este", "Café", 15, 15, None),
]


def star(spark, copies=1):
    def frame(rows, schema, table):
        out = None
        for k in range(copies):
            src = f"mx/2022030{k + 1}/{table}/part-00000-a.csv"
            df = spark.createDataFrame([(*r, src) for r in rows], with_source(schema))
            out = df if out is None else out.unionByName(df)
        return out

    return (
        frame(FACTS, MARKET_FACT, "fact_table"),
        frame(PRODUCTS, PRODUCT_DIM, "product_dim"),
        frame(REGIONS, REGION_DIM, "region_dim"),
    )


def test_market_cube_rules_and_order(spark):
    got = [tuple(r) for r in build_market_cube(*star(spark)).collect()]
    assert got == EXPECTED


def test_repeated_snapshots_multiply_sales(spark):
    # Two identical snapshots: facts and both dimensions repeat, so sales grow eightfold.
    once = {(r.year, r.month, r.region, r.product, r.producer): r.sales for r in monthly_market(*star(spark)).collect()}
    twice = {(r.year, r.month, r.region, r.product, r.producer): r.sales
             for r in monthly_market(*star(spark, copies=2)).collect()}
    assert twice == {k: 8 * v for k, v in once.items()}


def test_duplicate_dimension_ids_and_null_keys(spark):
    fact = spark.createDataFrame(
        [(2020, "Jan", 5.0, 1, 1, "s"), (2020, "Jan", 7.0, None, 1, "s"), (None, "Feb", 2.0, 1, 1, "s")],
        with_source(MARKET_FACT),
    )
    product = spark.createDataFrame(
        [(1, "Regular", "P", "P", "X", "a"), (1, "Regular", " P", "P", "X", "b")], with_source(PRODUCT_DIM)
    )
    region = spark.createDataFrame([(1, "MX", "R", "a"), (0, "MX", "Zero key", "a")], with_source(REGION_DIM))
    got = {(r.year, r.month, r.region): r.sales for r in monthly_market(fact, product, region).collect()}
    # Two product copies double each fact; a null region id is 0 and meets region 0; a null year is 0.
    assert got == {(2020, "Jan", "R"): 10, (2020, "Jan", "Zero key"): 14, (0, "Feb", "R"): 4}


def test_series_properties(spark):
    cube = build_market_cube(*star(spark))
    stats = cube.groupBy("region", "product").agg(
        F.sum("sales").alias("total"), F.max("sales_cumulative").alias("last"),
        F.count_if(F.col("dif_vs_prev").isNull()).alias("firsts"),
    ).collect()
    for r in stats:
        assert r.total == r.last
        assert r.firsts == 1


def test_result_does_not_depend_on_partitioning(spark):
    fact, product, region = star(spark)
    a = sorted(map(tuple, build_market_cube(fact, product, region).collect()), key=str)
    b = sorted(map(tuple, build_market_cube(fact.repartition(7), product.repartition(3), region).collect()), key=str)
    assert a == b


def test_erp_cube_month_spellings_and_padding(spark):
    from nixtamal.sources.feeds import ERP_SALES

    rows = [
        (2020, "Jan", "MX", "Regular", "Mole", "Golfo", "TM1", "Tamal", 10.5, "erp/mx/2020/02/01/v.csv"),
        (2020, "JAN", "MX", "Regular", "Mole", "Golfo", "TM1", "Tamal", 1.0, "erp/mx/2020/02/01/v.csv"),
        (2020, "Feb", "MX", "Regular", "Mole", "GOLFO", "TM1", " Tamal", 3.0, "erp/mx/2020/03/01/v.csv"),
        (2020, "Mar", "MX", "Regular", "Mole", None, "TM1", "Tamal", 4.0, "erp/mx/2020/04/01/v.csv"),
        (2020, "Apr", "MX", "Regular", "Mole", "Golfo", "TM1", "Tamal", 0.5, "erp/mx/2020/05/01/v.csv"),
    ]
    got = [tuple(r) for r in build_erp_cube(spark.createDataFrame(rows, with_source(ERP_SALES))).collect()]
    # Series sort by code point, descending ('Golfo' above 'GOLFO'); within a
    # period the running total takes 'JAN' before 'Jan', the change the reverse.
    assert got == [
        (2020, "Mar", "N/D", "Tamal", 4, 4, None),
        (2020, "JAN", "Golfo", "Tamal", 1, 1, -9),
        (2020, "Jan", "Golfo", "Tamal", 10, 11, None),
        (2020, "Feb", "GOLFO", "Tamal", 3, 3, None),
    ]


def test_sorted_steps_keep_every_row_in_order(spark, sf001):
    from nixtamal.plans import steps

    from nixtamal.plans.market import monthly_sales_market

    rows = [tuple(r) for r in steps.sort_report(spark, sf001).collect()]
    assert len(rows) == monthly_sales_market(spark, sf001).count()
    keys = [(r[3], r[4], r[0], r[2]) for r in rows]
    assert keys == sorted(keys, reverse=True)
