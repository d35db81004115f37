"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nixtamal.sources.publish import shared_root


def stored(frame: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` as Parquet to a fresh shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and columns such as generated row numbers stay fixed.
    """
    path = shared_root(frame.sparkSession, purpose)
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
