"""Publishing tables as CSV by layer and run date.

Layout: ``{root}/{layer}/{run_date}/{table}/part-*.csv``.  Writing a table
replaces only its own ``run_date`` folder; other dates stay untouched.  Each
table is a directory of part files of limited length, so that writing and
reading stay parallel.

Files carry a header row, nulls are empty fields, text is quoted when needed
with doubled inner quotes, and leading or trailing whitespace is kept.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A file with line breaks inside quotes is read by one task, and a checksum takes
# a file whole, so no file may grow with its table.
ROWS_PER_FILE = 250_000

RAW_LAYER = "raw"
PROCESSED_LAYER = "processed"


def run_date_label(day: _dt.date | None = None) -> str:
    """Eight-digit ``yyyyMMdd`` label of a run date (today when not given)."""
    return (day or _dt.date.today()).strftime("%Y%m%d")


def validate_run_date(run_date: str) -> str:
    _dt.datetime.strptime(run_date, "%Y%m%d")
    if len(run_date) != 8:
        raise ValueError(f"run date must be eight digits yyyyMMdd, got {run_date!r}")
    return run_date


def table_path(root: str, layer: str, run_date: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{run_date}/{table}"


def shared_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` below the session's shared checkpoint folder.

    The cluster names a shared, fault-tolerant folder in
    ``spark.checkpoint.dir``; results written there survive the loss of any
    executor.  Each call returns a new sub-folder, so runs never collide.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for outputs")
    return f"{base.rstrip('/')}/nixtamal/{purpose}/{uuid.uuid4().hex}"


def csv_writer(df: DataFrame, mode: str = "overwrite"):
    return (
        df.write.mode(mode)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    csv_writer(df, mode).csv(path)


def publish(df: DataFrame, root: str, layer: str, run_date: str, table: str) -> str:
    """Write ``df`` as CSV under ``{root}/{layer}/{run_date}/{table}``, replacing that folder only."""
    path = table_path(root, layer, validate_run_date(run_date), table)
    write_csv(df, path)
    return path


def publish_observed(
    df: DataFrame, root: str, layer: str, run_date: str, table: str, measure: str | None = None
) -> tuple[int, int | None]:
    """Publish like :func:`publish` and return (rows written, long total of ``measure``).

    The figures are collected while the files are written (``DataFrame.observe``),
    so the published table is not read a second time to count it.
    """
    obs = Observation(f"{layer}-{table}")
    total = F.sum(measure).cast("long") if measure else F.lit(None).cast("long")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), total.alias("total"))
    publish(observed, root, layer, run_date, table)
    metrics = obs.get
    return metrics["rows"], metrics["total"]


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by :func:`write_csv` with its known schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        # An unquoted empty field is null and a quoted one ("") the empty
        # string; a null token that never occurs keeps the two apart.
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_published(
    spark: SparkSession, root: str, layer: str, run_date: str, table: str, schema: T.StructType
) -> DataFrame:
    return read_csv_table(spark, table_path(root, layer, run_date, table), schema)


def count_and_total(df: DataFrame, measure: str | None) -> DataFrame:
    """Row count and long total of ``measure`` (null when there is no measure), one row."""
    total = F.sum(measure).cast("long") if measure else F.lit(None).cast("long")
    return df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("sales_total"))
