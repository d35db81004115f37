"""Quarantines: accepted and quarantined rows are two tables.  The ERP lines are made up for the tests."""

from nixtamal.plans.quality import erp_sales_reasons, split_by_reason
from nixtamal.sources.feeds import ERP_SALES, with_source

LINE = (2020, "Jan", "MX", "Light", "Mole", "Golfo", "TM1", "Tamal", 5.0, "erp/mx/2020/02/01/a.csv")


def test_rows_are_written_as_two_tables(spark, out_dir):
    lines = [LINE, LINE, (None, *LINE[1:]), (*LINE[:8], None, LINE[9])]
    erp = spark.createDataFrame(lines, with_source(ERP_SALES))
    accepted, quarantined = split_by_reason(spark, erp_sales_reasons(erp), f"{out_dir}/split")
    assert [tuple(r) for r in accepted.collect()] == [LINE, LINE]
    assert sorted(r.reason for r in quarantined.collect()) == ["no_sales", "null_year"]
    assert spark.read.parquet(f"{out_dir}/split/accepted").columns == erp.columns
    assert spark.read.parquet(f"{out_dir}/split/quarantined").columns == [*erp.columns, "reason"]
