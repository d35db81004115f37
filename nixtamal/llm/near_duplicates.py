"""Groups of near-duplicate texts with HyperMinHash signatures.

The hash range is cut into registers of equal width.  A register holds how far
above its lower end the next shingle hash of the text lies, stored as the number
of leading zeros and ten bits of mantissa.  Equal registers are therefore about
as frequent as common shingles, at two bytes each.

1. Texts with equal shingle sets are collapsed to one node.
2. Bands of registers put similar nodes into common buckets.  Each member is
   paired with one member of the bucket (a pivot), which joins most groups.
3. The share of equal registers, corrected for chance collisions, estimates the
   similarity; pairs far below the threshold are dropped.
4. The others are confirmed on the full shingle sets of both texts.
5. Buckets whose members are still in different groups get another pivot.
6. Members of buckets that hold several groups even then are searched in full:
   two texts can only be similar enough when they share one of their rarest
   shingles, so all pairs of different groups that do are compared.

Groups are the connected components of the confirmed links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.storage import stored
from nixtamal.llm.text_blocks import small_batches, text_blocks
from nixtamal.llm.word_seeds import NOT_SPACE, build_filter, hash_words, maybe_known, seed_hashes
from nixtamal.operators.graph import linked_components

BANDS, ROWS_PER_BAND = 32, 6
REGISTERS = BANDS * ROWS_PER_BAND
ORDERS = 8
PIVOT_TURNS = 2
MANTISSA_BITS = 10
# Two unequal registers agree by chance when both leading-zero count and mantissa do.
CHANCE = 2.0 ** -(MANTISSA_BITS + 1)

# Shingles are counted in a table of fixed size, each in two places.
COUNT_BITS = 20
PLACES_PACKED = 1 << 14
# Members of a common shingle that one task pairs with the others.
MEMBERS_A_TASK = 256
PAIRS_AT_ONCE = 200

_PER_ORDER = REGISTERS // ORDERS
_ENDS = np.arange(_PER_ORDER, dtype=np.uint64) * np.uint64((1 << 64) // _PER_ORDER)
_ORDERS = np.random.default_rng(17).integers(1 << 63, size=ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    return np.unique(seed_hashes(words, tuple(range(min(size, len(words)))), min(size, len(words))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of hashes.

    The registers come from several orders of the same hashes.  In a short text
    one shingle can follow many registers of an order and spoil their bands, but
    hardly in all orders.
    """
    following = np.empty((ORDERS, _PER_ORDER), dtype=np.uint64)
    for i, factor in enumerate(_ORDERS):
        order = shingles * factor
        order ^= order >> np.uint64(32)
        order *= factor
        order.sort()
        following[i] = order[np.searchsorted(order, _ENDS) % len(order)] - _ENDS
    mantissa, exponent = np.frexp(following.ravel().astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63)
    bits = np.clip((mantissa - 0.5) * (2 << MANTISSA_BITS), 0, (1 << MANTISSA_BITS) - 1)
    return ((zeros << MANTISSA_BITS) + bits.astype(np.int64)).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, corrected for chance collisions."""
    return np.maximum(0.0, ((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE))


def _signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """key, text_id, n_shingles, set_a and set_b (a 128-bit digest of the set) and registers of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [(t or "").encode() for t in batch.column("the_text").to_pylist()]
            counts, digests, registers = [], [], []
            for part in text_blocks(texts):
                hashes, first = hash_words(texts[part], NOT_SPACE)
                for begin, end in zip(first[:-1], first[1:], strict=True):
                    shingles = shingle_set(hashes[begin:end], size)
                    counts.append(len(shingles))
                    other = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                    digests.append((shingles.sum(dtype=np.uint64), other.sum(dtype=np.uint64)))
                    registers.append(signature(shingles).tobytes() if len(shingles) else None)
            digest = np.array(digests, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("text_id"), pa.array(counts, pa.int64()),
                 pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(registers, pa.binary())],
                names=["key", "text_id", "n_shingles", "set_a", "set_b", "registers"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), _text_id(key, text).alias("text_id"), F.col(text).alias("the_text"))
    return rows.mapInArrow(
        scan, f"key {kind}, text_id long, n_shingles long, set_a long, set_b long, registers binary"
    )


def _text_id(key: str, text: str) -> Column:
    return F.xxhash64(F.col(key), F.col(text))


def _likely(least: float):
    """Keep a pair unless its estimate lies five standard errors below the threshold."""
    margin = 5 * math.sqrt(least * (1 - least) / REGISTERS)

    def likely(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), dtype="<u2").reshape(-1, REGISTERS) for x in (a, b))
        return pd.Series(estimated_similarity(left, right) >= least - margin)

    return F.pandas_udf(likely, "boolean")


def _linked(size: int, percent: int):
    """True for texts whose full shingle sets are similar enough."""
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        sure = []
        # The sets of a few pairs at a time, as a batch can hold thousands of long texts.
        for start in range(0, len(a), PAIRS_AT_ONCE):
            some = a.iloc[start:start + PAIRS_AT_ONCE], b.iloc[start:start + PAIRS_AT_ONCE]
            sets = {t: shingle_set(hash_words([t.encode()], NOT_SPACE)[0], size) for t in {*some[0], *some[1]}}
            for one, other in zip(*some, strict=True):
                left, right = sets[one], sets[other]
                common = len(np.intersect1d(left, right, assume_unique=True))
                sure.append(100 * common >= percent * (len(left) + len(right) - common))
        return pd.Series(sure, dtype=bool)

    return F.pandas_udf(linked, "boolean")


def _some_texts(docs: DataFrame, key: str, text: str, wanted: DataFrame) -> DataFrame:
    """(text_id, text) of all rows with a wanted text_id and a few others.

    A filter of fixed size keeps most other texts out of what follows.
    """
    packed = docs.sparkSession.sparkContext.broadcast(build_filter(wanted.select(F.col("text_id").alias("hash"))))

    def maybe(ids: pd.Series) -> pd.Series:
        found = np.zeros(len(ids), dtype=bool)
        found[maybe_known(packed.value, ids.to_numpy(dtype=np.int64).view(np.uint64))] = True
        return pd.Series(found)

    ids = docs.select(_text_id(key, text).alias("text_id"), F.col(text).alias("text"))
    return ids.where(F.pandas_udf(maybe, "boolean")("text_id"))


def _pairs(buckets: DataFrame, turn: int) -> DataFrame:
    """Pair the members of each bucket with a pivot of another group.

    In the first turn, buckets with the same members have the same pivot, which
    saves pairs.  After it every bucket draws its own, so a text that is still
    apart meets as many others as it has buckets.
    """
    draw = F.xxhash64("node", "bucket", F.lit(turn)) if turn else F.xxhash64("node")
    pivots = buckets.groupBy("bucket").agg(F.min(F.struct(draw, "group", "node")).alias("first")).select(
        "bucket", F.col("first.group").alias("pivot_group"), F.col("first.node").alias("pivot")
    )
    paired = buckets.join(pivots, "bucket").where(F.col("group") != F.col("pivot_group"))
    return _in_order(paired, "node", "group", "pivot", "pivot_group")


def _in_order(pairs: DataFrame, node: str, group: str, other: str, other_group: str) -> DataFrame:
    return pairs.select(
        F.least(node, other).alias("a"), F.greatest(node, other).alias("b"),
        F.least(group, other_group).alias("group_a"), F.greatest(group, other_group).alias("group_b"),
    ).distinct()


def _count_places(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (shingles & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64), (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _sets_of(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """First row and shingle sets of each block of texts."""
    texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
    for part in text_blocks(texts):
        hashes, first = hash_words(texts[part], NOT_SPACE)
        yield part.start, [shingle_set(hashes[i:j], size) for i, j in zip(first[:-1], first[1:], strict=True)]


def _shingle_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each place of the count table are, one byte each: four steps for a doubling.

    Spark packs the table, so the driver gets one byte for each place and no rows.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.int64)
        for batch in small_batches(batches):
            for _, sets in _sets_of(batch, size):
                for places in _count_places(np.concatenate(sets)):
                    found, times = np.unique(places, return_counts=True)
                    counts[found] += times
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], names=["place", "n"])

    def pack(rows: pa.Table) -> pa.Table:
        places, counts = (rows.column(name).to_numpy() for name in ("place", "n"))
        steps = np.zeros(PLACES_PACKED, dtype=np.uint8)
        steps[places % PLACES_PACKED] = np.minimum(1 + 4 * np.log2(counts), 255)
        return pa.table({"first": [places[0] // PLACES_PACKED * PLACES_PACKED], "steps": pa.array([steps.tobytes()], pa.binary())})

    counted = texts.mapInArrow(scan, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    packed = counted.groupBy(F.expr(f"place div {PLACES_PACKED}")).applyInArrow(pack, "first long, steps binary")
    common = np.zeros(1 << COUNT_BITS, dtype=np.uint8)
    for row in packed.collect():
        common[row["first"]:row["first"] + PLACES_PACKED] = np.frombuffer(row["steps"], dtype=np.uint8)
    return common


def _rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(text_id, shingle, rest) of the rarest shingles of each text.

    Shingles are put in one order for all texts, rare ones first; ``rest`` counts
    those from this one to the last.  Similar texts share ``percent`` per cent of
    the larger set, so the first one they share has at least that many left.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts, size))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for start, sets in _sets_of(batch, size):
                rare, rests = [], []
                for shingles in sets:
                    low, high = _count_places(shingles)
                    order = np.lexsort((shingles, np.minimum(counts.value[low], counts.value[high])))
                    rest = np.arange(len(shingles), 0, -1)
                    rest = rest[100 * rest >= percent * len(shingles)]
                    rare.append(shingles[order[:len(rest)]])
                    rests.append(rest)
                rows = np.repeat(np.arange(start, start + len(sets)), [len(rest) for rest in rests])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_id").take(pa.array(rows)), pa.array(np.concatenate(rare).view(np.int64)),
                     pa.array(np.concatenate(rests).astype(np.int64))],
                    names=["text_id", "shingle", "rest"],
                )

    return texts.mapInArrow(scan, "text_id long, shingle long, rest long").distinct()


def _all_pairs(unfinished: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of ``unfinished`` nodes in different groups that can be similar enough.

    Every pair of different groups has an end outside the largest group of the
    shingle, so the members of that group are never paired with each other.
    """
    members = stored(
        _rare_shingles(texts, size, percent).join(unfinished, "text_id").select("shingle", "rest", "node", "group", "n_shingles"),
        "rare-shingles",
    )
    by_group = members.groupBy("shingle", "group").count()
    spread = by_group.groupBy("shingle").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"), F.count("*").alias("groups"),
        F.ceil(F.sum("count") / MEMBERS_A_TASK).cast("int").alias("parts"),
    ).where("groups > 1").drop("groups")
    shared = stored(members.join(spread, "shingle").withColumn("outside", F.col("group") != F.col("largest")), "shared-shingles")
    one = shared.where("outside").select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        *[F.col(name).alias(f"one_{name}") for name in ("rest", "node", "group", "n_shingles")],
    )
    other = shared.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    enough = (100 + percent) * F.least("rest", "one_rest") >= percent * (F.col("n_shingles") + F.col("one_n_shingles"))
    once = ~F.col("outside") | (F.col("one_node") < F.col("node"))
    paired = one.join(other, ["shingle", "part"]).where((F.col("group") != F.col("one_group")) & once & enough)
    return _in_order(paired, "node", "group", "one_node", "one_group")


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """(node, group) after joining the groups that new ``links`` connect.

    Only linked groups take part in the search for components, so late turns with few links are cheap.
    """
    merged = linked_components(links, "group_a", "group_b").toDF("group", "merged")
    joined = groups.join(merged, "group", "left").select("node", F.coalesce("merged", "group").alias("group"))
    return stored(joined, "groups")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Near-duplicate group of every document.

    Words are split at ASCII white space after lower-casing A-Z.  Two texts are
    linked when their sets of ``shingle_words``-word shingles share at least
    ``percent`` per cent of their union.  Returns one row per input row: the
    key, n_shingles and component_id, the smallest key of its group.  Texts
    without words are linked with nothing; repeated rows belong together.
    """
    signed = stored(_signatures(docs, key, text, shingle_words), "signatures")
    same_set = ["n_shingles", "set_a", "set_b"]
    nodes = stored(
        signed.where("n_shingles > 0").groupBy(same_set)
        .agg(F.min(F.struct("key", "text_id", "registers")).alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), *same_set, "first.*"),
        "distinct-sets",
    )
    band = F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.substring("registers", 2 * ROWS_PER_BAND * b + 1, 2 * ROWS_PER_BAND)) for b in range(BANDS)
    ]))
    members = nodes.select("node", band.alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    buckets = stored(members.join(shared, "bucket"), "shared-buckets")

    groups = nodes.select("node", F.col("node").alias("group"))
    compared = None
    for turn in range(PIVOT_TURNS + 1):
        grouped = buckets.join(groups, "node")
        if turn < PIVOT_TURNS:
            pairs = _pairs(grouped, turn)
        else:
            several = grouped.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
            open_nodes = buckets.join(several, "bucket").select("node").distinct()
            unfinished = stored(
                nodes.join(open_nodes, "node").join(groups, "node").select("node", "text_id", "n_shingles", "group"), "unfinished"
            )
            if unfinished.isEmpty():
                break
            # Filtered once and stored, so that no task needs Python workers for the filter and the shingles at a time.
            texts = stored(_some_texts(docs, key, text, unfinished), "unfinished-texts", "zstd")
            pairs = _all_pairs(unfinished, texts, shingle_words, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        side = nodes.select("node", "text_id", "registers")
        for end in ("a", "b"):
            pairs = pairs.join(side.toDF(end, f"text_{end}", f"registers_{end}"), end)
        tried = stored(
            pairs.select(
                "a", "b", "group_a", "group_b", "text_a", "text_b",
                _likely(percent / 100)("registers_a", "registers_b").alias("likely"),
            ),
            "candidate-pairs",
        )
        compared = tried.select("a", "b") if compared is None else compared.union(tried.select("a", "b"))
        likely = tried.where("likely")
        if likely.isEmpty():
            continue
        # A text can stand in many pairs.
        wanted = likely.select(F.col("text_a").alias("text_id")).union(likely.select("text_b")).distinct()
        texts = _some_texts(docs, key, text, wanted).dropDuplicates(["text_id"])
        both = likely
        for end in ("a", "b"):
            both = both.join(texts.toDF(f"text_{end}", f"words_{end}"), f"text_{end}")
        new = stored(both.where(_linked(shingle_words, percent)("words_a", "words_b")).select("group_a", "group_b"), "links")
        if not new.isEmpty():
            groups = _merge(groups, new)

    numbered = nodes.join(groups, "node")
    smallest = numbered.groupBy("group").agg(F.min("key").alias("component_id"))
    of_set = numbered.select(*same_set, "group").join(smallest, "group").drop("group")
    return signed.select("key", *same_set).join(of_set, same_set, "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles.

    Returns doc_id, n_shingles, component_id and kept, true for the document that stays of each group.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = group_near_duplicates(docs, shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
