import os
import tempfile

import pytest

from nixtamal.plans import estimates, steps
from nixtamal.sources.feeds import load_feed


# Deliveries made up for the tests.
def deliver(path, text):
    root = tempfile.mkdtemp(prefix="nixtamal-feed-")
    os.makedirs(os.path.dirname(f"{root}/{path}"))
    with open(f"{root}/{path}", "w", encoding="utf-8") as f:
        f.write(text)
    return root


def test_missing_tokens_decimal_years_and_line_breaks(spark):
    root = deliver("mx/20200101/region_dim/part-0.csv", '7.0,México,"Valle\nde Bravo"\nNA,NA,n/a\n8,,"Sur"\n')
    rows = load_feed(spark, root, "region_dim").select("id_region", "country", "region").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(7, "México", "Valle\nde Bravo"), (None, None, None), (8, None, "Sur")], key=str
    )


def test_wrong_width_is_found_whatever_is_read(spark):
    root = deliver("mx/20200101/region_dim/part-0.csv", "7,México,Valle\n8,México\n")
    for frame in (load_feed(spark, root, "region_dim").select("id_region"), load_feed(spark, root, "region_dim").groupBy().count()):
        with pytest.raises(Exception, match="(?i)malformed"):
            frame.collect()


def test_erp_files_of_any_extension(spark):
    line = "2020.0,Ene,MX,Light,Canela,Norte,TM1,Atole,12.5\n"
    root = deliver("erp/mx/2020/01/31/ventas-1.txt", line)
    assert load_feed(spark, root, "erp_sales").select("year", "sales").collect() == [(2020, 12.5)]


def test_null_years_stay_in_the_union_and_leave_the_keys(spark, sf001):
    erp = spark.read.parquet(f"{sf001}/erp_sales.parquet")
    missing = erp.where("year IS NULL").count()
    assert missing and steps.union_all(spark, sf001).where("year IS NULL").count() == missing
    assert steps.drop_null_keys(spark, sf001).where("year IS NULL").isEmpty()


def test_newest_first_in_order(spark, sf001):
    rows = steps.sort_newest_first(spark, sf001).select("year", "month_period", "region", "product").collect()
    keys = [tuple((v is not None, v.encode() if isinstance(v, str) else v) for v in r) for r in rows]
    assert keys == sorted(keys, key=lambda k: tuple((a, b if a else 0) for a, b in k), reverse=True)


def test_samples_do_not_depend_on_splits(spark, sf001):
    def sample():
        return sorted(estimates.sampled_sales_total(spark, sf001).collect())

    whole = sample()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert sample() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
