"""Short codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned in a fixed number of rounds of assigning all parts and
moving every entry to the mean of its parts, in whole numbers throughout, so the
result does not depend on how the rows are spread over tasks.

A task keeps its vectors as chunks.  For every part position, a chunk holds the
order of its vectors along a Hilbert curve, cut into flat blocks of neighbours,
each with the smallest and largest value of every component and with their sums.
In a round, the distances from a block's box to the entries tell which entries can
be nearest to any of its parts.  A block with one such entry is counted by its
sums alone; the others are compared with the entries on their short list only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
BLOCK = 32
# Whole numbers beyond this could overflow when squared distances are added up.
LARGEST = 1 << 27

# Arrays of a chunk's part as they are stored.
STORED = {"order": "<i4", "points": "<i4", "low": "<i4", "high": "<i4", "sums": "<i8"}
_PART = T.StructType([T.StructField(name, T.BinaryType()) for name in STORED])


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row along a Hilbert curve; coordinates are whole numbers of ``bits`` bits.

    Rotates and reflects the axes from the highest bit down, turns the result into
    a Gray code, and reads its bits across the axes.
    """
    x = points.astype(np.uint64).T.copy()
    axes = len(x)
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, low = one << np.uint64(bit), (one << np.uint64(bit)) - one
        for axis in range(axes):
            flip = (x[axis] & high) > 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & low).astype(np.uint64)
            x[0] ^= np.where(flip, low, swap).astype(np.uint64)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(bit)) & one, (one << np.uint64(bit)) - one, 0).astype(np.uint64)
    x ^= turn
    place = np.zeros(x.shape[1], dtype=np.uint64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(axes):
            place = (place << one) | ((x[axis] >> np.uint64(bit)) & one)
    return place


def _curve_order(part: np.ndarray) -> np.ndarray:
    """Rows of a part in Hilbert order, from as many leading components and bits as fit in 62 bits."""
    part = part[:, :31]
    bits = min(10, 62 // part.shape[1])
    low, high = part.min(axis=0), part.max(axis=0)
    cells = (part - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
    return np.argsort(hilbert_place(cells, bits), kind="stable")


@dataclass
class Blocks:
    """One part of a chunk's vectors in Hilbert order, padded to whole blocks with copies of the last row."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, part: np.ndarray) -> Blocks:
        order = _curve_order(part)
        padded = np.append(order, np.repeat(order[-1:], -len(order) % BLOCK))
        points = part[padded].reshape(-1, BLOCK, part.shape[1])
        real = cls._real(len(order))
        return cls(order, points, points.min(axis=1), points.max(axis=1), (points * real[..., None]).sum(axis=1))

    @staticmethod
    def _real(rows: int) -> np.ndarray:
        return (np.arange(rows + -rows % BLOCK) < rows).reshape(-1, BLOCK)

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).astype(kind).tobytes() for name, kind in STORED.items()}

    @classmethod
    def unpacked(cls, stored_part: dict[str, bytes]) -> Blocks:
        order, points, low, high, sums = (
            np.frombuffer(stored_part[name], dtype=kind).astype(np.int64) for name, kind in STORED.items()
        )
        blocks = -(-len(order) // BLOCK)
        return cls(order, points.reshape(blocks, BLOCK, -1), *(a.reshape(blocks, -1) for a in (low, high, sums)))

    def short_lists(self, entries: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a point of each block, ties included."""
        below, above = self.low[:, None] - entries, entries - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        return nearest <= farthest.min(axis=1, keepdims=True)

    def assign(self, entries: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry, for the points of ``some`` blocks."""
        listed = self.short_lists(entries)[some]
        points = self.points[some]
        distance = np.full((*points.shape[:2], len(entries)), np.iinfo(np.int64).max)
        for entry in range(len(entries)):
            near = np.flatnonzero(listed[:, entry])
            distance[near, :, entry] = ((points[near] - entries[entry]) ** 2).sum(axis=2)
        best = distance.argmin(axis=2)
        return best, np.take_along_axis(distance, best[..., None], axis=2)[..., 0]

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and component sums of the points that each entry takes."""
        counts = np.zeros(len(entries), dtype=np.int64)
        sums = np.zeros_like(entries)
        listed = self.short_lists(entries)
        real = self._real(len(self.order))
        alone = listed.sum(axis=1) == 1
        only = listed[alone].argmax(axis=1)
        np.add.at(counts, only, real[alone].sum(axis=1))
        np.add.at(sums, only, self.sums[alone])
        if not alone.all():
            best, _ = self.assign(entries, np.flatnonzero(~alone))
            real = real[~alone]
            np.add.at(counts, best[real], 1)
            np.add.at(sums, best[real], self.points[~alone][real])
        return counts, sums


def _chunks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows of many vectors each: ``rows`` and the blocks of every part."""
    schema = T.StructType([
        T.StructField("rows", T.ArrayType(vectors.schema["row"].dataType)), T.StructField("parts", T.ArrayType(_PART)),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, -1)
                if np.abs(values).max() > LARGEST:
                    raise ValueError(f"vector components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
                packed = [Blocks.of(part).packed() for part in np.split(values, parts, axis=1)]
                rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("row"))
                kind = pa.list_(pa.struct([(name, pa.binary()) for name in STORED]))
                yield pa.RecordBatch.from_arrays([rows, pa.array([packed], kind)], names=schema.names)

    return vectors.select("row", "whole").mapInArrow(scan, schema)


def _moved(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks after one round; entries that no part is nearest to stay."""
    shared = chunks.sparkSession.sparkContext.broadcast(codebooks)
    width = codebooks.shape[2]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], width + 1), dtype=np.int64)
        for batch in batches:
            for parts in batch.column("parts"):
                for number, part in enumerate(parts):
                    counts, sums = Blocks.unpacked(part.as_py()).totals(shared.value[number])
                    totals[number] += np.column_stack([sums, counts])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["at", "total"])

    # One number for each component of each entry comes back, however many vectors there are.
    summed = chunks.select("parts").mapInArrow(scan, "at long, total long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    totals = np.zeros(codebooks[..., 0].size * (width + 1), dtype=object)
    for row in summed.collect():
        totals[row["at"]] = int(row["total"])
    totals = totals.reshape(*codebooks.shape[:2], width + 1)
    moved = codebooks.copy()
    for part, entry in zip(*np.nonzero(totals[..., -1]), strict=True):
        moved[part, entry] = [total // totals[part, entry, -1] for total in totals[part, entry, :-1]]
    return moved


def _coded(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    row = chunks.schema["rows"].dataType.elementType
    schema = T.StructType([
        T.StructField("row", row), T.StructField("code", T.StringType()), T.StructField("error", T.LongType()),
    ])
    shared = chunks.sparkSession.sparkContext.broadcast(codebooks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, parts in zip(batch.column("rows"), batch.column("parts"), strict=True):
                codes = np.empty((len(rows.values), len(codebooks)), dtype=np.uint8)
                errors = np.zeros(len(codes), dtype=np.int64)
                for number, part in enumerate(parts):
                    blocks = Blocks.unpacked(part.as_py())
                    best, distance = blocks.assign(shared.value[number], np.arange(len(blocks.low)))
                    codes[blocks.order, number] = best.ravel()[:len(codes)]
                    errors[blocks.order] += distance.ravel()[:len(codes)]
                text = codes.tobytes().hex()
                size = 2 * len(codebooks)
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string()), pa.array(errors)],
                    names=schema.names,
                )

    return chunks.mapInArrow(scan, schema)


def encode_vectors(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) they refer to.

    Components count as floor(4096 * x).  Codebooks start from the vectors with
    the smallest keys (null keys last, repeated keys by vector), fewer if there are
    fewer vectors.  Returns one row per vector: ``row`` (all other columns,
    whatever their names), code (two hexadecimal digits for each part) and error
    (squared distance to the entries).  Left out are null vectors, those with null,
    NaN or infinite components and those not as long as the vector with the smallest
    key.  Components beyond +-32768, or a length that ``parts`` does not divide, are
    an error.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    others = [F.col(f"`{name}`") for name in vectors.columns if name != vector]
    whole = vectors.where(F.col(vector).isNotNull() & finite).select(
        F.struct(*others).alias("row"), F.col(key).alias("key"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)).alias("whole"),
    )
    first = whole.where(F.size("whole") > 0).orderBy(F.col("key").asc_nulls_last(), "whole").limit(1).collect()
    length = len(first[0]["whole"]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    whole = whole.where(F.size("whole") == length)
    start = [r["whole"] for r in whole.orderBy(F.col("key").asc_nulls_last(), "whole").limit(entries).collect()]
    codebooks = np.array(start, dtype=np.int64).reshape(len(start), parts, length // parts).transpose(1, 0, 2).copy()
    chunks = stored(_chunks(whole, parts), "vector-chunks")
    for _ in range(rounds if start else 0):
        codebooks = _moved(chunks, codebooks)
    return _coded(chunks, codebooks), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings: vec_id, code, error, label_error and codebooks_sha256.

    label_error adds up the errors of a label's vectors (null is a label of its
    own); codebooks_sha256 identifies the codebooks by their numbers.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = encode_vectors(vectors, "vec_id", "embedding")
    coded = stored(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
