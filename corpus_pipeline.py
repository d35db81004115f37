"""From raw documents to training shards.

Each stage takes (spark, docs, folder), works on all rows the stage before it
kept, and returns a DataFrame; :func:`run` writes it as Parquet to the shared
folder and hands the files to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm import decontamination, language, mixing, near_duplicates, sharding
from nixtamal.llm.storage import stored
from nixtamal.llm.words import word_count

SHARDS = 8
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or no language likelier than not."""
    model = language.train_on(docs, F.lit(True))
    return language.identify(docs, model, COLUMNS).where("accepted").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates.group_near_duplicates(docs)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target sizes."""
    mixed = mixing.mix_sources(docs.select(COLUMNS), word_count(F.col("text")))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return mixed.where("copies > 0").select("row.*", copies.alias("copy")).select(COLUMNS)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard that each document is trained from."""
    shard = sharding.shard_of(F.col("doc_id"), [1.0] * SHARDS, F.xxhash64("text"))
    return docs.select(*COLUMNS, shard.alias("shard"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
