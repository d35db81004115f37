"""Remove long passages that stand anywhere else, with a family of sparse suffix arrays.

A passage is any string of ``LENGTH`` bytes.  Indexing the suffix at every byte
would need many times the size of the texts, so only suffixes at anchors are
kept.  The anchor of a passage is the place with the smallest hash of its next
``GRAM`` bytes: equal passages have their anchors at the same offset, so a
repeated passage always meets its copies in the index.

1. A new batch of texts gets a suffix array: its anchored suffixes, each with its
   text and place, in the order of their first ``GRAM`` bytes (by hash, as one
   symbol).  Merged with the arrays of the levels, suffixes that begin alike come
   together and give the places to look at.  Levels of equal size then become one,
   so there are only about log2(batches) of them, see :class:`SuffixIndex`.
2. The passages of an anchor are compared over all their bytes: first their whole
   surroundings by one hash, then, where those differ, window by window.
3. The repeated windows of each text are united and cut out.

Equal texts are indexed once, and equal surroundings are compared once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.storage import stored
from nixtamal.llm.text_blocks import small_batches
from nixtamal.llm.word_seeds import build_filter, maybe_known

LENGTH = 400
GRAM = 64
BEFORE = LENGTH - GRAM  # bytes before an anchor that a passage around it can reach
BATCHES = 4
MOST_IN_TASK = 10_000
PIECES = (343, 49, 7, 1)  # neighbouring passages compared at once; the first holds all that an anchor can have

_RNG = np.random.default_rng(29)
_BYTE = _RNG.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(count, base, dtype=np.uint64)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, BEFORE + LENGTH), _powers(_INVERSE, BEFORE + LENGTH)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place, by doubling the hashed length."""
    h, length = _BYTE[text], 1
    while length < GRAM:
        h = h[:-length] * _BASE + (h[length:] ^ (h[length:] >> np.uint64(29)))
        length *= 2
    return _mix(h)


def _sliding(values: np.ndarray, width: int, best: np.ufunc, fill: int) -> np.ndarray:
    """Minimum or maximum of each run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, fill, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    onward = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:count], onward[width - 1:width - 1 + count])


def anchors(text: bytes) -> dict[str, np.ndarray]:
    """The anchors of all passages of a text.

    Each has its place ``at``, the hash ``key`` of its first bytes, and how many
    bytes ahead of it the first and the last of its passages start (before, after).
    """
    if len(text) < LENGTH:
        return {"at": np.zeros(0, np.int64), "key": np.zeros(0, np.int64), "before": np.zeros(0, np.int64), "after": np.zeros(0, np.int64)}
    grams = _gram_hashes(np.frombuffer(text, dtype=np.uint8))
    smallest = _sliding(grams, BEFORE + 1, np.minimum, (1 << 64) - 1)
    edge = np.zeros(BEFORE, dtype=np.uint64)
    # A place is an anchor when its hash is the smallest of some passage that holds it.
    places = np.flatnonzero(_sliding(np.concatenate([edge, smallest, edge]), BEFORE + 1, np.maximum, 0) == grams)
    # Passages with the same smallest hash start one after another; find the stretch of each anchor.
    first = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    last = np.append(first[1:], len(smallest)) - 1
    stretch = np.searchsorted(first, np.maximum(places - BEFORE, 0), side="right") - 1
    while len(wrong := np.flatnonzero(smallest[first[stretch]] != grams[places])):
        stretch[wrong] += 1
    return {
        "at": places, "key": grams[places].view(np.int64),
        "before": places - np.maximum(first[stretch], places - BEFORE), "after": places - np.minimum(last[stretch], places),
    }


def _scan(docs: DataFrame) -> DataFrame:
    """text_id and anchors (arrays at, key, before, after) of each text."""
    names = ("at", "key", "before", "after")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [anchors(text.as_py().encode()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id"), *(pa.array([f[name] for f in found], pa.list_(pa.int64())) for name in names)],
                names=["text_id", *names],
            )

    return docs.mapInArrow(scan, "text_id binary, " + ", ".join(f"{name} array<long>" for name in names))


@dataclass(frozen=True)
class SuffixIndex:
    """Suffix arrays of all texts so far, on disk.

    ``levels`` holds (number of batches, suffixes) from large to small; suffixes are
    (key, text_id, at, before, after) in the order of their keys over all files, so
    that a frequent key fills several.  ``alike`` holds the keys that more than one suffix begins with.  :meth:`add` returns a
    new index and leaves this one valid, so a failed run can be repeated.
    """

    levels: tuple[tuple[int, DataFrame], ...] = ()
    alike: tuple[DataFrame, ...] = ()

    def add(self, suffixes: DataFrame) -> SuffixIndex:
        """The index with one more batch, whose texts must be new to it."""
        array = stored(self._ordered(suffixes), "suffix-array", "zstd")
        # One merge scan: of the older suffixes only the keys are read.
        heads = array.select("key", F.lit(1).alias("new"))
        for _, level in self.levels:
            heads = heads.union(level.select("key", F.lit(0)))
        met = heads.groupBy("key").agg(F.sum("new").alias("new"), F.count("*").alias("every"))
        alike = stored(met.where("new > 0 AND every > 1").select("key"), "alike-suffixes")
        levels, size, level = list(self.levels), 1, array
        while levels and levels[-1][0] == size:
            older = levels.pop()[1]
            size *= 2
            level = stored(self._ordered(older.union(level)), "suffix-level", "zstd")
        return SuffixIndex((*levels, (size, level)), (*self.alike, alike))

    @staticmethod
    def _ordered(suffixes: DataFrame) -> DataFrame:
        return suffixes.repartitionByRange("key", "text_id", "at").sortWithinPartitions("key")

    def repeated(self) -> DataFrame | None:
        """All suffixes that begin like another one; None for an index without texts."""
        if not self.levels:
            return None
        suffixes, alike = reduce(DataFrame.union, [level for _, level in self.levels]), reduce(DataFrame.union, self.alike)
        return suffixes.join(alike.distinct(), "key", "left_semi")


def _around(raw: bytes, at: int, before: int, after: int) -> bytes:
    """The bytes of all passages of an anchor."""
    return raw[at - before:at - after + LENGTH]


def _each_place(batch: pa.RecordBatch, column: str) -> Iterator[tuple]:
    """(row number, field, field, ...) of every struct in a column of lists."""
    lists = batch.column(column)
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return zip(rows.tolist(), *(field.to_pylist() for field in lists.flatten().flatten()), strict=True)


def _signs(texts: DataFrame) -> DataFrame:
    """text_id, at, key, before, after of each of the ``places``, and a hash of the bytes around it."""
    names = ("at", "key", "before", "after")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            ids, raw = batch.column("text_id").to_pylist(), [text.encode() for text in batch.column("text").to_pylist()]
            for row, at, key, before, after in _each_place(batch, "places"):
                salt = before.to_bytes(2) + after.to_bytes(2)
                digest = hashlib.blake2b(_around(raw[row], at, before, after), digest_size=8, salt=salt).digest()
                rows.append((ids[row], at, key, before, after, int.from_bytes(digest, signed=True)))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.binary(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=["text_id", *names, "around"]
            )

    return texts.mapInArrow(sign, "text_id binary, at long, key long, before long, after long, around long")


def _bytes_around(texts: DataFrame) -> DataFrame:
    """key, around, shared, before and the bytes around each of the ``samples`` of a text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 100):
            raw = [text.encode() for text in batch.column("text").to_pylist()]
            rows = [
                (key, around, shared, before, _around(raw[row], at, before, after))
                for row, key, around, shared, at, before, after in _each_place(batch, "samples")
            ]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=["key", "around", "shared", "before", "bytes"]
            )

    return texts.mapInArrow(cut, "key long, around long, shared boolean, before long, bytes binary")


def _sums(before: np.ndarray, parts: list[bytes]) -> np.ndarray:
    """Sums from which :func:`_hashes` takes the hash of any bytes around each anchor, which stands at ``BEFORE``."""
    width = BEFORE + LENGTH
    block = b"".join(bytes(BEFORE - b) + part + bytes(width - BEFORE + b - len(part)) for b, part in zip(before, parts))
    values = _BYTE[np.frombuffer(block, dtype=np.uint8)].reshape(-1, width) * _UP[:width]
    sums = np.cumsum(values, axis=1, dtype=np.uint64)
    return np.concatenate([np.zeros((len(parts), 1), dtype=np.uint64), sums], axis=1)


def _hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    # The place of the anchor counts too: a passage with two anchors must not meet itself.
    return _mix((sums[:, end] - sums[:, begin]) * _DOWN[begin] + _BYTE[begin % 256] * (begin + 1).astype(np.uint64))


def _present(before: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and last passage around each anchor, counted from the one that starts ``BEFORE`` bytes ahead of it."""
    first = BEFORE - before[:, None]
    return first, first + np.array([len(part) for part in parts])[:, None] - LENGTH


def _windows(before: np.ndarray, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each passage around the anchors, by how many bytes before the anchor it starts, and which exist."""
    starts = np.arange(BEFORE + 1)
    first, last = _present(before, parts)
    return _hashes(_sums(before, parts), starts, starts + LENGTH), (starts >= first) & (starts <= last)


def _runs(marked: np.ndarray) -> list[list[dict[str, int]]]:
    """For each row, the stretches of marked passages as bytes from ``begin`` to ``end`` around the anchor."""
    edges = np.diff(np.pad(marked, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    runs: list[list[dict[str, int]]] = [[] for _ in range(len(marked))]
    for (row, first), last in zip(np.argwhere(edges == 1), np.argwhere(edges == -1)[:, 1]):
        runs[row].append({"begin": int(first) - BEFORE, "end": int(last) - 1 - BEFORE + LENGTH})
    return runs


_RUNS = "array<struct<begin:long,end:long>>"


def _compare(around: DataFrame) -> DataFrame:
    """(key, around, runs): marked passages of distinct surroundings; all of one key come one after another."""
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def marked(frame: pd.DataFrame) -> pa.RecordBatch:
        hashes, exists = _windows(frame["before"].to_numpy(), frame["bytes"].tolist())
        _, inverse, counts = np.unique(hashes[exists], return_inverse=True, return_counts=True)
        twice = np.zeros(exists.shape, dtype=bool)
        twice[exists] = counts[inverse] > 1
        twice |= exists & frame["shared"].to_numpy()[:, None]
        return pa.RecordBatch.from_arrays(
            [pa.array(frame["key"], pa.int64()), pa.array(frame["around"], pa.int64()), pa.array(_runs(twice), kind)],
            names=["key", "around", "runs"],
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pd.DataFrame()
        for batch in small_batches(batches):
            held = pd.concat([held, batch.to_pandas()], ignore_index=True)
            last = int(np.searchsorted(held["key"].to_numpy(), held["key"].iloc[-1])) if len(held) else 0
            if last:
                yield marked(held[:last])
                held = held[last:]
        if len(held):
            yield marked(held)

    return around.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"key long, around long, runs {_RUNS}")


def _pieces(around: DataFrame, wide: int, width: int) -> DataFrame:
    """Split pieces of ``wide`` neighbouring passages, which start at ``firsts``, into pieces of ``width``.

    Returns key, around, first, and hashes of the bytes that all passages of the
    piece hold (inner) and that any of them holds (outer).  A piece that reaches
    beyond the text has its own ``around`` as outer hash, which is equal to no other.
    """
    names = ("key", "around", "first", "inner", "outer")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            frame = batch.to_pandas()
            before, parts = frame["before"].to_numpy(), frame["bytes"].tolist()
            first = np.arange(0, BEFORE + 1, width)
            last = np.minimum(first + width - 1, BEFORE)
            sums, (begin, end) = _sums(before, parts), _present(before, parts)
            inner, outer = _hashes(sums, last, first + LENGTH), _hashes(sums, first, last + LENGTH)
            asked = np.array([np.isin(first // wide * wide, firsts) for firsts in frame["firsts"]]).reshape(inner.shape)
            key, own = frame["key"].to_numpy(), frame["around"].to_numpy()
            outer = np.where((first >= begin) & (last <= end), outer.view(np.int64), own[:, None])
            row, piece = np.nonzero(asked & (last >= begin) & (first <= end))
            columns = (key[row], own[row], first[piece], inner.view(np.int64)[row, piece], outer[row, piece])
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=list(names))

    return around.mapInArrow(split, ", ".join(f"{name} long" for name in names))


def _compare_in_pieces(around: DataFrame) -> DataFrame:
    """The same for keys with too many distinct surroundings for one task: Spark counts equal pieces of them.

    Neighbouring passages are compared together.  None of them repeats unless the
    bytes common to all stand elsewhere, and all do if their bytes as a whole do.
    Only what lies between is split further, down to single passages.
    """
    around = stored(around, "crowded-surroundings", "zstd")
    end = F.octet_length("bytes") - F.col("before")
    found = [around.where("shared").select("key", "around", F.struct((-F.col("before")).alias("begin"), end.cast("long").alias("end")).alias("run"))]
    left = around.withColumn("firsts", F.array(F.lit(0).cast("long")))
    for wide, width in pairwise(PIECES):
        pieces = stored(_pieces(left, wide, width), "passage-pieces", "zstd")
        outer = pieces.groupBy("key", "inner", "outer").agg((F.count("*") > 1).alias("repeated"), F.min("around").alias("sample"))
        inner = outer.groupBy("key", "inner").agg((F.count("*") > 1).alias("differing"))
        outer = outer.join(inner, ["key", "inner"]).where("repeated OR differing")
        met = stored(pieces.join(outer, ["key", "inner", "outer"]).drop("inner", "outer"), "met-pieces", "zstd")
        begin = F.col("first") - BEFORE
        last = F.least(F.col("first") + (width - 1), F.lit(BEFORE)) - BEFORE
        run = F.struct(begin.alias("begin"), (last + LENGTH).cast("long").alias("end"))
        found.append(met.where("repeated").select("key", "around", run.alias("run")))
        # Of pieces that are equal as a whole, one stays for others to meet.
        firsts = met.where("differing AND (NOT repeated OR around = sample)").groupBy("key", "around").agg(F.collect_list("first").alias("firsts"))
        left = around.join(firsts, ["key", "around"])
    return reduce(DataFrame.union, found).groupBy("key", "around").agg(F.collect_list("run").alias("runs"))


def _cut_out(texts: DataFrame) -> DataFrame:
    """text_id, n_removed, n_spans and kept_sha256 after removing the runs around the ``places`` of each text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            columns = (batch.column(name).to_pylist() for name in ("text_id", "text", "places"))
            for text_id, text, places in zip(*columns, strict=True):
                raw, kept, end, spans = text.encode(), [], -1, 0
                runs = {(place["at"] + run["begin"], place["at"] + run["end"]) for place in places for run in place["runs"]}
                for begin, stop in sorted(runs):
                    if begin > end:
                        kept.append(raw[max(end, 0):begin])
                        spans += 1
                    end = max(end, stop)
                kept = b"".join([*kept, raw[max(end, 0):]])
                rows.append((text_id, len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["text_id", "n_removed", "n_spans", "kept_sha256"]
            )

    return texts.mapInArrow(cut, "text_id binary, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", most_in_task: int = MOST_IN_TASK) -> DataFrame:
    """Remove each byte covered by a passage of ``LENGTH`` bytes that also starts anywhere else.

    Passages never cross texts; overlapping ones and those repeated inside one
    text count, and all are judged on the input.  Returns one row per input row:
    the key, n_bytes, n_removed, n_spans (removed stretches) and kept_sha256 of
    the remaining bytes.  A null text is empty; of equal long texts nothing stays.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    sha256 = F.sha2(content, 256)
    text_id = F.unhex(F.substring(sha256, 1, 32))  # 128 bits, shared by equal texts
    size = F.octet_length(content).cast("long")
    rows = stored(docs.select(F.col(key).alias("key"), size.alias("n_bytes"), F.unhex(sha256).alias("sha256")), "text-sums")
    rows = rows.select("key", "n_bytes", F.lower(F.hex("sha256")).alias("sha256"), F.substring("sha256", 1, 16).alias("text_id"))
    copies = rows.groupBy("text_id").agg(F.count("*").alias("copies"))
    long_texts = docs.select(text_id.alias("text_id"), content.alias("text")).where(F.octet_length("text") >= LENGTH)
    scanned = stored(_scan(long_texts).dropDuplicates(["text_id"]), "suffixes", "zstd")

    index = SuffixIndex()
    for number in range(BATCHES):
        batch = scanned.where(F.pmod(F.xxhash64("text_id"), F.lit(BATCHES)) == number)
        each = F.explode(F.arrays_zip("at", "key", "before", "after")).alias("place")
        index = index.add(batch.select("text_id", each).select("place.key", "text_id", "place.at", "place.before", "place.after"))
    place = F.struct("at", "key", "before", "after")
    places = stored(index.repeated().groupBy("text_id").agg(F.collect_list(place).alias("places")), "repeated-places", "zstd")

    packed = docs.sparkSession.sparkContext.broadcast(build_filter(places.select(F.xxhash64("text_id").alias("hash"))))

    def maybe(ids: pd.Series) -> pd.Series:
        found = np.zeros(len(ids), dtype=bool)
        found[maybe_known(packed.value, ids.to_numpy(dtype=np.int64).view(np.uint64))] = True
        return pd.Series(found)

    wanted = long_texts.where(F.pandas_udf(maybe, "boolean")(F.xxhash64("text_id"))).dropDuplicates(["text_id"])
    texts = stored(wanted.join(places, "text_id"), "texts-with-repeats", "zstd")
    signs = stored(_signs(texts), "surroundings", "zstd")

    # Equal surroundings repeat all their passages.  Bytes are compared only where the surroundings of a key differ.
    kinds = stored(
        signs.groupBy("key", "around").agg(
            (F.count("*") > 1).alias("shared"), F.min(F.struct("text_id", "at", "before", "after")).alias("sample")
        ), "distinct-surroundings", "zstd",
    )
    sizes = kinds.groupBy("key").count()
    sample = F.struct("key", "around", "shared", "sample.at", "sample.before", "sample.after")
    differing = kinds.join(sizes.where("count > 1"), "key").groupBy("sample.text_id").agg(F.collect_list(sample).alias("samples"))
    around = _bytes_around(texts.select("text_id", "text").join(differing, "text_id"))
    crowds = sizes.where(F.col("count") > most_in_task).select("key")
    runs = _compare(around.join(crowds, "key", "left_anti"))
    if not crowds.isEmpty():
        runs = runs.union(_compare_in_pieces(around.join(crowds, "key", "left_semi")))
    whole = F.array(F.struct((-F.col("sample.before")).alias("begin"), (LENGTH - F.col("sample.after")).alias("end")))
    alone = kinds.where("shared").join(sizes.where("count = 1"), "key", "left_semi").select("key", "around", whole.alias("runs"))
    runs = runs.where(F.size("runs") > 0).union(alone)
    of_text = (
        signs.select("text_id", "at", "key", "around").join(runs, ["key", "around"])
        .groupBy("text_id").agg(F.collect_list(F.struct("at", "runs")).alias("places"))
    )
    cut = _cut_out(texts.select("text_id", "text").join(of_text, "text_id"))
    gone = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    return rows.join(copies, "text_id").join(cut, "text_id", "left").select(
        F.col("key").alias(key),
        "n_bytes",
        F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(gone, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, see :func:`remove_repeats`."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
