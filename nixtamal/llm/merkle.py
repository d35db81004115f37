"""Merkle manifest of a dataset: prove for each record that it stands unchanged in the collection.

Records are hashed to leaves.  The leaves of each group, in key order, form a
tree of fixed fanout; the roots of all groups form another one, whose root
stands for the whole dataset.  A record's path holds what was hashed beside it
on every level, so that the root can be recomputed from the record alone.

A partition is an aligned block of leaves and hashes its own subtree.  What lies
above comes from a butterfly exchange: in each round, the partitions at the same
place of neighbouring subtrees swap roots and all of them hash the parent.  A
partition thereby collects its path upwards while the tree grows; nothing is sent
down again, and no place ever gathers more than one root from each subtree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from nixtamal.llm.storage import stored

FANOUT = 16
BLOCK_LEVELS = 3
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))

_ASCII_CAPITALS = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def record_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields in order: each one its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def path_hash(path: Column) -> Column:
    """SHA-256 of everything on a path, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the hashes on its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the number of each row in its group by ``order``, and ``size``, the rows of the group.

    Rows are sorted over all tasks, so one group or repeated key may hold any
    share of them.  A group's rows in a task start where the tasks before it end.
    """
    fixed = stored(leaves.withColumn("row_number", F.monotonically_increasing_id()), "leaves")
    keys = ["group", "order", "leaf", "row_number"]
    in_order = stored(
        fixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row_number")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)),
        "sorted-leaves",
    )
    pieces = in_order.groupBy("group", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        "group", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(whole).alias("size"),
    )
    return in_order.join(starts, ["group", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block from its leaves to its root, ``most`` levels up; ``size`` is the number of leaves in the whole group."""
    levels = [leaves]
    while len(levels) <= most and FANOUT ** (len(levels) - 1) < size:
        below = levels[-1]
        levels.append([
            sha256("".join(below[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)
        ])
    return levels


def _with_roots(blocks: DataFrame, block_levels: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, sizes = batch.column("leaves").to_pylist(), batch.column("size").to_pylist()
            nodes = [_levels(block, size, block_levels)[-1][0] for block, size in zip(leaves, sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("group", "block", "size")), pa.array(nodes, pa.string())],
                names=["group", "block", "size", "node"],
            )

    slim = blocks.select("group", "block", "size", F.col("rows.leaf").alias("leaves"))
    return slim.mapInArrow(scan, "group string, block long, size long, node string")


def _exchange(roots: DataFrame, per_block: int) -> DataFrame:
    """Root of the group and path above its block (``above``) for every block.

    In round r, subtrees of FANOUT**r blocks meet, and block i of one subtree
    swaps with block i of the others in its run.  A group's last subtree can hold
    fewer blocks; they then take turns to serve the places that it lacks.
    """
    state = roots.select(
        "group", "block", F.ceil(F.col("size") / per_block).alias("blocks"), "node", F.array().cast(PATH).alias("above")
    )
    state = stored(state, "block-roots")
    most = state.agg(F.max("blocks")).first()[0] or 0
    width = 1
    while width < most:
        tree, last = F.expr(f"block div {width}L"), F.expr(f"(blocks - 1) div {width}L")
        placed = state.withColumns({
            "tree": tree, "last": last, "run": F.expr(f"block div {width * FANOUT}L"), "low": F.col("block") % width,
        })
        served = F.when(
            F.col("tree") == F.col("last"), F.sequence("low", F.lit(width - 1).cast("long"), F.col("blocks") - F.col("last") * width)
        ).otherwise(F.array("low"))
        sent = placed.where("last > 0").select("group", "run", F.explode(served).alias("low"), F.struct("tree", "node").alias("root"))
        met = sent.groupBy("group", "run", "low").agg(F.sort_array(F.collect_list("root")).alias("met"))

        def beside(keep) -> Column:
            return F.array_join(F.transform(F.filter("met", keep), lambda root: root["node"]), "")

        level = F.struct(
            beside(lambda root: root["tree"] < F.col("tree")).alias("before"),
            beside(lambda root: root["tree"] > F.col("tree")).alias("after"),
        )
        joined = placed.join(met, ["group", "run", "low"], "left").withColumn("level", F.when(F.col("last") > 0, level))
        parent = F.sha2(F.concat("level.before", "node", "level.after"), 256)
        state = stored(joined.select(
            "group", "block", "blocks", F.coalesce(parent, "node").alias("node"),
            F.when(F.col("last") > 0, F.concat("above", F.array("level"))).otherwise(F.col("above")).alias("above"),
        ), "block-roots")
        width *= FANOUT
    return state.select("group", "block", F.col("node").alias("root"), "above")


def _trees(leaves: DataFrame, block_levels: int) -> DataFrame:
    """Blocks of leaves (group, size, rows) with the path above them and their group's root.

    ``leaves`` has group (never null), order, leaf and row.
    """
    per_block = FANOUT**block_levels
    numbered = _numbered(leaves)
    blocks = numbered.groupBy("group", "size", F.expr(f"place div {per_block}L").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "leaf", "row"))).alias("rows")
    )
    blocks = stored(blocks, "leaf-blocks")
    return blocks.join(_exchange(_with_roots(blocks, block_levels), per_block), ["group", "block"])


def _paths(blocks: DataFrame, block_levels: int) -> DataFrame:
    """One row per leaf: row, leaf, the block's ``tops`` and path."""
    row = blocks.schema["rows"].dataType.elementType["row"].dataType
    schema = T.StructType([
        T.StructField("row", row), T.StructField("leaf", T.StringType()),
        T.StructField("tops", blocks.schema["tops"].dataType), T.StructField("path", PATH),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("rows")[i].values
                leaves = rows.field("leaf")
                levels = _levels(leaves.to_pylist(), batch.column("size")[i].as_py(), block_levels)
                above = batch.column("above")[i].as_py()
                before, after = [], []
                for place in range(len(leaves)):
                    for nodes in levels[:-1]:
                        first = place - place % FANOUT
                        before.append("".join(nodes[first:place]))
                        after.append("".join(nodes[place + 1:first + FANOUT]))
                        place //= FANOUT
                    before += [level["before"] for level in above]
                    after += [level["after"] for level in above]
                steps = len(levels) - 1 + len(above)
                path = pa.ListArray.from_arrays(
                    pa.array(range(0, steps * len(leaves) + 1, steps) if steps else [0] * (len(leaves) + 1), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"]),
                )
                tops = batch.column("tops").take(pa.array([i] * len(leaves)))
                yield pa.RecordBatch.from_arrays([rows.field("row"), leaves, tops, path], names=schema.names)

    return blocks.select("size", "rows", "above", "tops").mapInArrow(scan, schema)


def merkle_manifest(
    records: DataFrame, leaf: Column, group: Column, order: Column, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Leaf, group root, dataset root and path of every record.

    ``leaf`` is the record's hash, ``group`` a string and ``order`` the key that
    sorts a group; null groups form one group that stands first, null keys come
    first in theirs, and records equal in key stand by their hash.  Returns one row per
    record: ``row`` (all columns of ``records``, whatever their names), leaf,
    subroot, root and path, an array of (before, after), the joined hashes on
    either side, from the leaf up to the dataset's root.  A partition holds
    FANOUT**block_levels leaves.  An empty table gives no rows.
    """
    # A prefix keeps null apart from the empty string and before all names.
    named = F.coalesce(F.concat(F.lit("="), group), F.lit(""))
    leaves = records.select(named.alias("group"), order.alias("order"), leaf.alias("leaf"), F.struct("*").alias("row"))
    trees = stored(_trees(leaves, block_levels), "trees")
    subroots = trees.where("block = 0").select(
        F.lit("").alias("group"), F.col("group").alias("order"), F.col("root").alias("leaf"), F.struct("group").alias("row")
    )
    upper = _paths(_trees(subroots, block_levels).withColumn("tops", F.struct("root")), block_levels).select(
        F.col("row.group").alias("group"), F.col("leaf").alias("subroot"), F.col("tops.root").alias("dataset_root"), "path"
    )
    complete = trees.join(upper, "group").select(
        "size", "rows", F.concat("above", "path").alias("above"), F.struct("subroot", "dataset_root").alias("tops")
    )
    return _paths(complete, block_levels).select("row", "leaf", "tops.subroot", F.col("tops.dataset_root").alias("root"), "path")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and a check of it on altered texts.

    Returns doc_id, leaf, subroot (of its source), root, proof_sha256 (a digest of
    the path), folded_root and verified.  For every fifth document or so, picked
    by a hash of its id, the root is recomputed from a text whose A-Z were lower-cased; where that
    changes the text, ``verified`` has to be false.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    altered = F.when(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
        F.translate("text", _ASCII_CAPITALS, _ASCII_CAPITALS.lower()),
    )
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    hashed = docs.select(
        "doc_id", "source", record_hash([*others, F.col("text")]).alias("leaf"),
        F.when(altered != F.col("text"), record_hash([*others, altered])).alias("altered_leaf"),
    )
    found = merkle_manifest(hashed, F.col("leaf"), F.col("source"), F.col("doc_id"))
    folded = found.select(
        "row.doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"),
        folded_root(F.coalesce("row.altered_leaf", "leaf"), F.col("path")).alias("folded_root"),
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
