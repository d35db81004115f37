"""Token ids of a text collection in a compact file format.

Ids are replaced by their frequency rank, so that common tokens have small
numbers, and written in one to four bytes each.  The lengths stand apart from
the data, two bits each, four to a control byte: a reader looks the lengths up
in a table for many ids at once instead of testing bytes one by one.

A store is a folder with two Parquet tables:

* ``documents``: file by file in ascending document id, one row per document with
  doc_id, part (its file's number), n_tokens, control and data;
* ``ranks``: token and rank.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from nixtamal.llm.storage import stored
from nixtamal.sources.publish import shared_root

END_ID = 1
DOCUMENTS_PER_FILE = 20_000
MOST_CACHED_WORDS = 1_000_000
BATCH = 256
ENCODED_AT_ONCE = 16_000_000

# Bytes of each of the four ids under a control byte.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + np.uint8(1)
_PLACES = np.arange(4, dtype=np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of numbers under 2**32."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    codes[:len(ranks)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[_PLACES <= extra[:, None]].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode_ranks` was given."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    spread = np.zeros((count, 4), dtype=np.uint8)
    spread[_PLACES < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return spread.view("<u4").reshape(-1)


# Texts where lower-casing A-Z first could matter: combining marks and the start of special tokens.
_CASE_MATTERS = "[\u0300-\u036f]|<\\|"
# Marks between a letter and white space: the ids of such a word are the word's and the marks'.
_MARKS_AFTER_WORD = r"([a-z])([!-/:-@\[-`{-~]+)([\t\n\f\r ]|$)"
# Words of these letters need no normalizing but lower-casing and are never split, so the model alone can encode them.
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xDF, 0x100))).replace("\u00f7", "")
_PLAIN_WORD = f"^[{_LETTERS}\u00c0-\u00d6\u00d8-\u00de]+$"


class _WordEncoder:
    """Encodes texts word by word and remembers words.

    For tokenizers that lower-case, drop white space and part letters from
    punctuation, so that a word's ids do not depend on its neighbours.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        # Byte-level models know a letter by the characters that stand for its bytes.
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelled = str.maketrans({letter: "".join(piece for piece, _ in split(letter)) for letter in _LETTERS})
        self.forget()

    def forget(self) -> None:
        # The ids of word i are those from ends[i] to ends[i + 1].
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def learn(self, words: pa.StringArray) -> None:
        plain = pc.match_substring_regex(words, _PLAIN_WORD) if self.ends_word.any() else pa.array([False] * len(words))
        # One call for all words is much faster than one each.  Here the last token of a word tells where it ends.
        letters = words.filter(plain)
        text = " ".join(pc.utf8_lower(letters).to_pylist()).translate(self.spelled)
        ids = np.array(self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        self._remember(letters, ids, np.flatnonzero(self.ends_word[ids]) + 1)

        others = words.filter(pc.invert(plain))
        found = self.tokenizer.encode(" ".join(others.to_pylist()), add_special_tokens=False)
        starts = np.fromiter(chain.from_iterable(found.offsets), dtype=np.int64, count=2 * len(found.ids))[::2]
        ends = np.cumsum(pc.utf8_length(others).to_numpy() + 1)
        self._remember(others, np.array(found.ids, dtype="<u4"), np.searchsorted(starts, ends))

    def _remember(self, words: pa.StringArray, ids: np.ndarray, ends: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends in them."""
        simple = pc.replace_substring_regex(pc.ascii_lower(texts), _MARKS_AFTER_WORD, r"\1 \2\3")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(texts, _CASE_MATTERS), texts, simple))
        words = split.flatten().dictionary_encode()
        if len(self.words) > MOST_CACHED_WORDS:
            self.forget()
        before, found = len(self.words), pc.index_in(words.dictionary, self.words)
        at, is_new = pc.fill_null(found, 0).to_numpy().copy(), pc.is_null(found)
        new = words.dictionary.filter(is_new)
        if len(new):
            self.learn(new)
            at[is_new.to_numpy(zero_copy_only=False)] = before + pc.index_in(new, self.words[before:]).to_numpy()
        known = at[words.indices.to_numpy()]
        begins, counts = self.ends[known], np.diff(self.ends)[known]
        ends = np.cumsum(counts)
        ids = self.ids[np.repeat(begins - ends + counts, counts) + np.arange(counts.sum())]
        return ids, np.append(0, ends)[np.cumsum(pc.list_value_length(split).to_numpy())]


@functools.cache
def _encoder(path: str) -> _WordEncoder:
    """One encoder for each Python worker, so that its words stay known from task to task."""
    return _WordEncoder(path)


def _tokenized(docs: DataFrame, key: str, text: str, tokenizer: str, cuts: list[int]) -> DataFrame:
    """doc_id, part, n_tokens and ids (four bytes each) of every document, with the end id."""
    bounds = np.array(cuts, dtype=np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for whole in batches:
            sizes = pc.binary_length(whole.column("text")).to_numpy(zero_copy_only=False)
            # Blocks of whole texts that start in the same ENCODED_AT_ONCE bytes.
            block = (np.cumsum(sizes) - sizes) // ENCODED_AT_ONCE
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), whole.num_rows]
            for start, stop in pairwise(edges):
                batch = whole.slice(start, stop - start)
                ids, ends = encoder.encode(batch.column("text").cast(pa.string()))
                ids = np.insert(ids, ends, END_ID)
                ends = np.append(0, ends + np.arange(1, len(ends) + 1))
                part = np.searchsorted(bounds, batch.column("doc_id").to_numpy(zero_copy_only=False), side="right")
                data = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(part.astype(np.int32)), pa.array(np.diff(ends)),
                     pa.Array.from_buffers(pa.binary(), len(batch), data)],
                    names=["doc_id", "part", "n_tokens", "ids"],
                )

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, part int, n_tokens long, ids binary")


def _ranks(tokens: DataFrame) -> DataFrame:
    """Rank of every token by its count in all documents; there are as many rows as tokens in use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            # Many documents at a time, as every count goes over all tokens.
            for start in range(0, batch.num_rows, BATCH):
                ids = b"".join(batch.column("ids").slice(start, BATCH).to_pylist())
                found = np.bincount(np.frombuffer(ids, dtype="<u4"), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["token", "count"])

    counts = tokens.select("ids").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))
    return counts.select("token", (F.row_number().over(Window.orderBy(F.desc("count"), "token")) - 1).alias("rank"))


def write_store(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write them to a new store at ``path``.

    ``tokenizer`` is a tokenizer file that every machine can read, of a kind that
    ignores white space.  A null text is empty; every document ends with id 1.
    Repeated ids keep all their rows.  Rows without an id are refused.
    """
    spark = docs.sparkSession
    if not docs.where(F.col(key).isNull()).isEmpty():
        raise ValueError("every document needs an id")
    files = max(1, -(-docs.count() // DOCUMENTS_PER_FILE))
    shares = [i / files for i in range(1, files)]
    cuts = docs.select(F.percentile_approx(F.col(key).cast("long"), shares, 100_000)).first()[0] if shares else []
    tokens = stored(_tokenized(docs, key, text, tokenizer, cuts or []), "token-ids", "zstd")
    _ranks(tokens).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks").toPandas()
    rank_of = np.zeros(int(ranks["token"].max()) + 1 if len(ranks) else 1, dtype=np.uint32)
    rank_of[ranks["token"]] = ranks["rank"]
    shared = spark.sparkContext.broadcast(rank_of)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode_ranks(shared.value[np.frombuffer(i.as_buffer(), dtype="<u4")]) for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([c for c, _ in coded], pa.binary()), pa.array([d for _, d in coded], pa.binary())],
                names=["doc_id", "part", "n_tokens", "control", "data"],
            )

    packed = tokens.mapInArrow(pack, "doc_id long, part int, n_tokens long, control binary, data binary")
    in_files = packed.repartitionById(files, F.col("part")).sortWithinPartitions("doc_id")
    in_files.write.option("compression", "zstd").parquet(f"{path}/documents")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a store: doc_id, part, n_tokens and ids (four little-endian bytes each)."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    shared = spark.sparkContext.broadcast(ranks["token"].to_numpy(dtype=np.int64).astype("<u4"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("control", "data", "n_tokens")), strict=True)
            ids = [shared.value[decode_ranks(*row)].tobytes() for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.binary())], names=["doc_id", "part", "n_tokens", "ids"])

    columns = ["doc_id", "part", "n_tokens", "control", "data"]
    return spark.read.parquet(f"{path}/documents").select(columns).mapInArrow(
        unpack, "doc_id long, part int, n_tokens long, ids binary"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents to a new token store and describe what is read back from it.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32.  The tokenizer file defaults to word_bpe_49k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = shared_root(spark, "token-store")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    write_store(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    found = stored(
        read_store(spark, path).select("doc_id", "part", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-sums"
    )
    parts = found.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    files_before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("total").over(files_before), F.lit(0)).alias("offset"))
    rows_before = Window.partitionBy("part").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    inside = found.withColumn("inside", F.coalesce(F.sum("n_tokens").over(rows_before), F.lit(0)))
    return inside.join(offsets, "part").select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )
