"""Mix sources to target weights by systematic sampling.

Each source gets a target size.  Within a source, documents stand in order of
size, every document adds its expected number of copies (target over source
size) to a running sum that starts at one random offset, and a document is
emitted once for each whole number that its step crosses.  Neighbours in the
order have like sizes, so the words taken stay close to the target.

The running sum is split over cells of like-sized documents: a cell's start is
the number of documents in the cells before it, so that one source with a third
of all rows is still numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nixtamal.llm.words import unit_interval, word_count

WEIGHTS = (5.0, 2.0, 1.0)
ROWS_PER_CHUNK = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source.

    ``sizes`` has one row per source: source, source_size.  Sources in code
    point order, null last, take the ``weights`` in turn and share ``share``
    times all sizes in proportion to them.  No target exceeds ``most`` times its
    source; what is above goes to the others by weight, until none is above.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights))
    ranked = sizes.withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * float(most))
    # Sources reach their ceiling in the order of ceiling over weight.  With the
    # sources before it full, each row gives a level that the rest would share;
    # the right level is the highest that leaves its own source under the ceiling.
    filling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    levels = ranked.withColumn(
        "level",
        (F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
        / F.sum("weight").over(onward),
    )
    fits = F.col("level") * F.col("weight") <= F.col("ceiling")
    shared = F.max(F.when(fits, F.col("level"))).over(every)
    target = F.when(shared.isNull(), F.col("ceiling")).otherwise(F.least("ceiling", shared * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 20_210_101,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Number of copies of every document in the mix.

    Returns one row per input row: ``row`` (all its columns, whatever their
    names), size, source_size, target and copies.  Null sources form a source
    of their own; repeated rows are separate documents; the same rows and seed
    give the same copies.  An empty table gives an empty result.
    """
    chunks = max(1, -(-docs.count() // rows_per_chunk))
    hashed = F.xxhash64(F.col(key), F.lit(seed))
    placed = (
        docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), hashed.alias("place"))
        .withColumn("step", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
        .withColumn("chunk", F.pmod("place", F.lit(chunks)))
    )
    cell = ["source", "step", "chunk"]
    cells = placed.groupBy(cell).agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
    sizes = cells.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    before = Window.partitionBy("source").orderBy("step", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cells.withColumn("start", F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select(*[F.col(f"c.{name}").alias(f"{name}_of_cell") for name in cell], "start", "source_size", "target")
    )
    inside = Window.partitionBy(cell).orderBy("size", "place")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = unit_interval(F.xxhash64(F.col("source"), F.lit(seed)))
    last = F.col("start") + F.col("number")
    copies = F.floor(last * rate + offset) - F.floor((last - 1) * rate + offset)
    same_cell = [F.col(name).eqNullSafe(F.col(f"{name}_of_cell")) for name in cell]
    return (
        placed.withColumn("number", F.row_number().over(inside))
        .join(starts, same_cell)
        .select("row", "size", "source_size", "target", copies.cast("long").alias("copies"))
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document: doc_id, size, source_size, target, taken."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(sized, F.col("words"))
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
    )
