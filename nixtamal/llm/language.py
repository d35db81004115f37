"""Language identification with averaged hashed subword embeddings.

A text is the mean of the embeddings of its subwords (three- and four-byte
pieces of lower-cased words with their edges, hashed into a fixed number of
buckets), followed by a linear softmax.  Tasks count the subwords of a bounded
number of labelled texts, each read whole.  From these counts, both layers are
learned together by stochastic gradient descent in numpy; a part of the sample is kept out to set the temperature, so that scores are
probabilities and a prediction more likely wrong than right can be rejected.

Because the output layer is linear, each bucket's embedding is multiplied with
it once after training.  Tasks then only add up a few numbers per subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.text_blocks import text_blocks
from nixtamal.llm.words import unit_interval

UNKNOWN = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
SAMPLE_PER_LANGUAGE = 400

# Bytes of lower-cased UTF-8 text: letters stay, everything else in ASCII is an edge of a word.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[128:] = True
_LETTER[ord("a"):ord("z") + 1] = True
_CLEAN = np.where(_LETTER, np.arange(256), 32).astype(np.uint32)


def _subwords(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the three- and four-byte piece that starts at each byte; bucket 0 where there is none."""
    raw = _CLEAN[np.frombuffer(block + b"   ", dtype=np.uint8)]
    inner = raw != 32
    a, b, c, d = raw[:-3], raw[1:-2], raw[2:-1], raw[3:]
    mixed = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)
    three = np.where(inner[1:-2], _bucket(mixed), 0)
    mixed = mixed + (d + np.uint32(1)) * np.uint32(0x27D4EB2F)
    four = np.where(inner[1:-2] & inner[2:-1], _bucket(mixed), 0)
    return three, four


def _bucket(mixed: np.ndarray) -> np.ndarray:
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16)) % np.uint32(BUCKETS - 1) + np.uint32(1)


def _prepared(text: str | None) -> bytes:
    return b" " + (text or "").lower().encode("utf-8", "replace") + b"   "


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, one score per bucket and language, the bias of each language and the temperature."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        """One row of calibrated probabilities per text, from the whole text."""
        ready = [_prepared(text) for text in texts]
        means = np.zeros((len(texts), len(self.languages)))
        for part in text_blocks(ready):
            block = ready[part]
            starts = np.cumsum([0, *map(len, block[:-1])])
            total, count = 0.0, 0
            for buckets in _subwords(b"".join(block)):
                total = total + np.stack(
                    [np.add.reduceat(column[buckets], starts, dtype=np.float64) for column in self.scores], axis=1
                )
                count = count + np.add.reduceat(buckets > 0, starts, dtype=np.int64)
            means[part] = total / np.maximum(count, 1)[:, None]
        return _softmax((means + self.bias) / self.temperature)


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's subwords and how often each occurs."""
    found = 0
    raw = _prepared(text)
    # A piece at a time; three bytes more complete the subwords that start at its end.
    for start in range(0, len(raw), 1_000_000):
        block = raw[start:start + 1_000_003]
        for buckets in _subwords(block):
            found = found + np.bincount(buckets[:1_000_000], minlength=BUCKETS)
    found[0] = 0
    buckets = np.flatnonzero(found)
    return buckets, found[buckets]


def train(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 6, rate: float = 100.0, seed: int = 7) -> LanguageModel:
    """Learn embeddings and output layer from the subword counts of texts; every fifth text only calibrates."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0)
    known = {language: i for i, language in enumerate(languages)}
    y = np.array([known[label] for label in labels])
    bags = [(buckets, times / max(1, times.sum())) for buckets, times in counts]
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    bias = np.zeros(len(languages))
    order = np.arange(len(counts))
    learn = order[order % 5 != 4] if len(counts) >= 50 else order
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            buckets, share = bags[i]
            mean = share @ embedding[buckets]
            error = _softmax((mean @ output + bias)[None])[0]
            error[y[i]] -= 1
            back = output @ error
            output -= 0.02 * step * np.outer(mean, error)
            bias -= 0.0005 * step * error
            embedding[buckets] -= step * share[:, None] * back
    held = np.setdiff1d(order, learn) if len(learn) < len(order) else order
    means = np.array([bags[i][1] @ embedding[bags[i][0]] for i in held]) @ output + bias
    return LanguageModel(
        languages, (embedding @ output).T.astype(np.float32) * _not_empty(), bias, _fit_temperature(means, y[held])
    )


def _not_empty() -> np.ndarray:
    return (np.arange(BUCKETS) > 0).astype(np.float32)


def _fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """Temperature with the best likelihood on texts that were kept out of training."""
    def loss(t: float) -> float:
        return -np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean()

    return float(min(np.geomspace(0.1, 10, 41), key=loss))


def train_on(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` labelled rows of each language, picked by a hash of id and text.

    ``docs`` has doc_id, text and lang.  Only rows where ``usable`` holds, with a
    label and a letter in the text, can be picked.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    picked = labelled.where(unit_interval(F.xxhash64("doc_id", "text")) < shares[F.col("lang")]).select("doc_id", "lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[batch["text"].map(_has_letter).astype(bool)]
            found = [subword_counts(text) for text in rows["text"]]
            yield pd.DataFrame({
                "place": [crc32(text.encode()) for text in rows["text"]], "lang": rows["lang"].to_numpy(),
                "buckets": [buckets.astype("<u4").tobytes() for buckets, _ in found],
                "times": [times.astype("<i8").tobytes() for _, times in found],
            })

    rows = picked.mapInPandas(count, "place long, lang string, buckets binary, times binary").toPandas()
    rows = rows.sort_values(["place", "lang", "buckets"])
    bags = [
        (np.frombuffer(buckets, "<u4"), np.frombuffer(times, "<i8"))
        for buckets, times in zip(rows["buckets"], rows["times"], strict=True)
    ]
    return train(bags, rows["lang"].tolist())


def identify(
    docs: DataFrame, model: LanguageModel, keep: list[str], least_confidence: float = 0.5, text: str = "text"
) -> DataFrame:
    """Predict the language of each whole text from the text alone.

    Returns the ``keep`` columns with lang_pred, score (its calibrated
    probability) and accepted (the score reaches ``least_confidence``).  Texts that
    are null or have no letter get ``und`` with score 0 and are not accepted.  A model
    that learned no language rejects nothing else: all texts with letters get ``und``
    and are accepted.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        learned = shared.value
        known = np.array([_has_letter(t) for t in texts], dtype=bool)
        if not learned.languages or not len(texts):
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": known})
        chance = learned.probabilities(texts.tolist())
        best = chance.max(axis=1)
        names = np.array(learned.languages, dtype=object)[chance.argmax(axis=1)]
        return pd.DataFrame({
            "lang_pred": np.where(known, names, UNKNOWN),
            "score": np.where(known, best, 0.0),
            "accepted": known & (best >= least_confidence),
        })

    predicted = F.pandas_udf(predict, "lang_pred string, score double, accepted boolean")
    found = docs.select(*keep, predicted(text).alias("found"))
    return found.select(*keep, "found.*")


def held_out(key: Column) -> Column:
    """True for the third of all ids that training never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, accepted.

    The model learns from labelled documents that are not held out.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_on(docs, ~held_out(F.col("doc_id")))
    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(marked, model, ["doc_id", "held_out"])
