"""Rendezvous hashing of records over weighted shards.

Every record scores every shard with a hash of its key and the shard number and
goes to the highest score.  Adding a shard leaves all other scores as they are,
so records move only into the new shard.  Shards fill in proportion to their
weights.  The assignment reads nothing but the key: it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.llm.words import unit_interval

ROWS_PER_CHUNK = 50_000


def shard_of(key: Column, weights: Sequence[float], spread_nulls_by: Column | None = None) -> Column:
    """Shard number (from 0) of a record key under the given shard weights.

    Equal keys always share a shard.  Null keys would all meet in one shard, so
    they are hashed by ``spread_nulls_by`` instead when it is given.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    parts = [key] if spread_nulls_by is None else [key, F.when(key.isNull(), spread_nulls_by)]
    scores = [
        F.struct(
            (F.lit(-float(weight)) / F.log(unit_interval(F.xxhash64(*parts, F.lit(shard))))).alias("score"),
            F.lit(shard).alias("shard"),
        )
        for shard, weight in enumerate(weights)
    ]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def number_slots(rows: DataFrame, shard: str, order: Sequence[str], rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add ``slot``, numbering the rows of each shard from 0 without gaps.

    A shard is split into hash chunks of about ``rows_per_chunk`` rows that are
    numbered in parallel; each chunk starts where the chunks before it end.
    Rows equal in all ``order`` columns take neighbouring slots in any order.
    """
    chunks = max(1, -(-rows.count() // rows_per_chunk))
    cells = rows.withColumn("slot_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    before = Window.partitionBy(shard).orderBy("slot_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.groupBy(shard, "slot_chunk").count().select(
        shard, "slot_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("chunk_start")
    )
    inside = Window.partitionBy(shard, "slot_chunk").orderBy(*order)
    return (
        cells.withColumn("slot", F.row_number().over(inside).cast("long") - 1)
        .join(starts, [shard, "slot_chunk"])
        .withColumn("slot", F.col("slot") + F.col("chunk_start"))
        .drop("slot_chunk", "chunk_start")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Place every document in one of ``shards`` equal shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law
    (``key``: the id and the number of shards decide), shard, slot within the
    shard, and grown_shard, the place with one shard more.  A null text counts
    as empty; repeated ids share a shard.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    crc = F.crc32(text.cast("binary"))
    slim = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        crc.alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * shards, crc).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1), crc).alias("grown_shard"),
    )
    numbered = number_slots(slim, "shard", ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
