"""Hashes of word patterns at every place of a text, looked up against a known set.

A word is a run of letters and digits after lower-casing A-Z (every non-ASCII
character counts as a letter).  A seed is a tuple of word offsets: (0, 1, 2) is
a plain three-gram, (0, 1, 3) ignores the third of four words.  Each place of a
text has one 64-bit hash per seed.

Texts have far more places than any join should carry, so a filter of fixed
size, built from the hashes to look for, is sent to the tasks first: a place is
only passed on when the filter may hold its hash.  The filter can let a few
others through but never loses one; the join that follows is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nixtamal.llm.text_blocks import small_batches, text_blocks

FILTER_BITS = 1 << 24
Seed = tuple[int, ...]

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
_PRIME = np.uint64(0x100000001B3)

HITS = T.ArrayType(T.StructType([
    T.StructField("at", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("hash", T.LongType()),
]))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def hash_words(texts: Sequence[bytes], in_word: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the index of each text's first word (one more at the end).

    ``in_word`` tells for each byte, after lower-casing A-Z, whether it belongs to a word.
    """
    block = b" ".join(texts) + b" "
    raw = _LOWER[np.frombuffer(block, dtype=np.uint8)]
    inside = in_word[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), first
    lengths = ends - starts
    letters = raw[inside].astype(np.uint64) + np.uint64(1)
    begins = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _PRIME, dtype=np.uint64))
    place = np.arange(len(letters)) - np.repeat(begins, lengths)
    return _mix(np.add.reduceat(letters * powers[place], begins)), first


def seed_hashes(words: np.ndarray, seed: Seed, salt: int) -> np.ndarray:
    """Hash of the words at the seed's offsets from each place where the whole seed fits."""
    places = len(words) - seed[-1]
    if places <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(places, salt + 1, dtype=np.uint64)
    for offset in seed:
        total = _mix(total * _PRIME + words[offset:offset + places])
    return total


def _probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & np.uint64(FILTER_BITS - 1), (hashes >> np.uint64(40)) & np.uint64(FILTER_BITS - 1)


def build_filter(hashes: DataFrame) -> np.ndarray:
    """A bit array of ``FILTER_BITS`` that has every value of the column ``hash``.

    Spark sets the bits; the driver gets at most one row per 64 of them.
    """
    low = F.lit(FILTER_BITS - 1).cast("long")
    probes = F.array(F.col("hash").bitwiseAND(low), F.shiftrightunsigned("hash", 40).bitwiseAND(low))
    bits = hashes.select(F.explode(probes).alias("bit"))
    words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("mask")
    ).toPandas()
    packed = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    packed[words["word"].to_numpy(dtype=np.int64)] = words["mask"].to_numpy(dtype=np.int64)
    return packed.view(np.uint64)


def maybe_known(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indexes of the hashes that the filter may hold."""
    a, b = _probes(hashes)
    one = np.uint64(1)
    found = np.flatnonzero((packed[a >> np.uint64(6)] >> (a & np.uint64(63))) & one)
    b = b[found]
    return found[((packed[b >> np.uint64(6)] >> (b & np.uint64(63))) & one).astype(bool)]


def seed_hits(
    docs: DataFrame, text: str, keep: Sequence[str], seeds: Sequence[Seed], known: np.ndarray | None, words: bool = False
) -> DataFrame:
    """Places of each text whose seed hash may be among the ``known`` ones (all places without a filter).

    Returns the ``keep`` columns, n_words, hits (array of at, seed, hash) and,
    when ``words`` is set, word_hashes: a 32-bit hash of every word for texts
    with hits, else null.  A null text has no words.
    """
    schema = T.StructType([
        *[docs.schema[name] for name in keep],
        T.StructField("n_words", T.LongType()),
        T.StructField("hits", HITS),
        T.StructField("word_hashes", T.ArrayType(T.IntegerType())),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(t or "").encode() for t in batch.column("the_text").to_pylist()]
            for part in text_blocks(texts):
                hashes, first = hash_words(texts[part])
                piece = batch.slice(part.start, part.stop - part.start)
                yield _row_batch(piece, keep, hashes, first, seeds, shared.value, words)

    found = docs.select(*keep, F.col(text).alias("the_text")).mapInArrow(scan, schema)
    return found if words else found.drop("word_hashes")


def _row_batch(
    batch: pa.RecordBatch, keep: Sequence[str], hashes: np.ndarray, first: np.ndarray, seeds: Sequence[Seed],
    known: np.ndarray | None, words: bool,
) -> pa.RecordBatch:
    at, which, value = [], [], []
    for number, seed in enumerate(seeds):
        found = seed_hashes(hashes, seed, number)
        places = np.arange(len(found)) if known is None else maybe_known(known, found)
        text = np.searchsorted(first, places, side="right") - 1
        places = places[places + seed[-1] < first[text + 1]]  # a seed must not run into the next text
        at.append(places)
        which.append(np.full(len(places), number, dtype=np.int32))
        value.append(found[places])
    places, which, value = map(np.concatenate, (at, which, value))
    order = np.argsort(places, kind="stable")
    places = places[order]
    text = np.searchsorted(first, places, side="right") - 1
    ends = np.searchsorted(places, first)
    hits = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array((places - first[text]).astype(np.int32)), pa.array(which[order]), pa.array(value[order].view(np.int64))],
        names=["at", "seed", "hash"],
    ))
    counts = np.diff(first)
    shown = words & (np.diff(ends) > 0)
    kept = (hashes[np.repeat(shown, counts)] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    offsets = np.cumsum([0, *np.where(shown, counts, 0)])
    sequences = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32(), mask=np.append(~shown, False)), pa.array(kept)
    )
    return pa.RecordBatch.from_arrays(
        [*[batch.column(name) for name in keep], pa.array(counts.astype(np.int64)), hits, sequences],
        names=[*keep, "n_words", "hits", "word_hashes"],
    )
