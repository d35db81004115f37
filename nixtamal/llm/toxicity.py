"""Toxicity of texts from a weighted finite-state grammar of clauses.

Each word of a clause is read as a class: insult, threat, target, negation,
speech verb or other.  Five small transducers are composed into one:

* negation marks the next few words as denied;
* reported speech marks what follows a speech verb;
* target tells whether an insult or a threat is aimed at somebody;
* insult tells the first insult of a clause from further ones;
* threat keeps threats that are aimed.

What it writes are events such as an aimed insult or a denied one.  Every event
has a weight, and the weights of a text's events add up to its score, so a word
counts by the clause in which it stands.

Insults are known from a short list and from labelled texts: words and word stems
that stand in toxic texts far more often than chance allows, in many places and
not only in copies of one text.  Event weights start from stated values and are
fitted to the same labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.words import unit_interval

# Words of each class, in English, Spanish, French and German.
INSULTS = """
    idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown
    idiota imbécil estúpido estúpida basura escoria payaso asqueroso
    imbécile débile minable ordure crétin pathétique dégoûtant
    trottel dummkopf abschaum versager erbärmlich wertlos widerlich
""".split()
THREATS = """
    kill hurt destroy beat burn die suffer regret
    matar matarte morir golpear quemar
    tuer frapper mourir brûler
    töten umbringen schlagen sterben verbrennen
""".split()
TARGETS = """
    you your yours he she they them these those
    tú usted ustedes vosotros eres
    tu toi vous elles ils
    du dich dir ihr euch
""".split()
NEGATIONS = "not never isn aren don doesn didn won nunca jamás pas jamais nicht nie kein keine".split()
SPEECH = "said says wrote called claimed quoted dijo dice escribió llamó disait écrit appelé sagte sagt schrieb nannte".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
DENIED, REPORTED, AIMED_INSULT, AIMED_THREAT, FURTHER = (
    "denied", "reported", "aimed insult", "aimed threat", "further insult"
)
CLASSES = (OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT)
# Starting weight of every event, and of a text without any.
EVENTS = {INSULT: 4.5, AIMED_INSULT: 5.5, FURTHER: 1.5, AIMED_THREAT: 4.5, DENIED: 0.5, REPORTED: 1.0}
NO_EVENT = -3.5

NEGATED_WORDS = 3
MOST_OF_AN_EVENT = 3
LABELLED_ROWS = 50_000
LEXICON_WORDS = 5_000
# Letters of a learned stem; a stem is written with a star.
STEMS = (4, 5, 6)
# Log-likelihood ratio from which a word is tied to toxic texts by more than chance.
LEAST_EVIDENCE = 30.0
CERTAIN = 0.7

_MOST_CACHED_WORDS = 500_000
_CLAUSE_END = re.compile(r"[.!?;\n]+")
_WORD = re.compile(r"[^\W\d_]+")

State = object
Rules = Mapping[tuple[State, str], tuple[State, str]]


def compose(first: Rules, second: Rules) -> Rules:
    """The transducer that reads like ``first`` and passes what that writes on to ``second``.

    Rules map (state, symbol) to (next state, written symbol).  All start in
    state 0; where there is no rule, state and symbol stay as they are.
    """
    rules, todo, seen = {}, [(0, 0)], {(0, 0)}
    while todo:
        a, b = todo.pop()
        for symbol in CLASSES:
            next_a, passed = first.get((a, symbol), (a, symbol))
            next_b, written = second.get((b, passed), (b, passed))
            rules[_joint(a, b), symbol] = _joint(next_a, next_b), written
            if (next_a, next_b) not in seen:
                seen.add((next_a, next_b))
                todo.append((next_a, next_b))
    return rules


def _joint(a: State, b: State) -> State:
    return (a, b) if a or b else 0


def _negation() -> Rules:
    rules = {}
    for left in range(NEGATED_WORDS + 1):
        after = max(0, left - 1)
        rules[left, NEGATION] = NEGATED_WORDS, OTHER
        for symbol in (OTHER, TARGET, REPORT):
            rules[left, symbol] = after, symbol
        for symbol in (INSULT, THREAT):
            rules[left, symbol] = (after, DENIED) if left else (0, symbol)
    return rules


_REPORTED_SPEECH: Rules = {(0, REPORT): (1, OTHER), (1, INSULT): (1, REPORTED), (1, THREAT): (1, REPORTED)}
# State 1: somebody was named; state 2: a threat still lacks its target.
_AIM: Rules = {
    (0, TARGET): (1, OTHER), (1, TARGET): (1, OTHER), (2, TARGET): (1, AIMED_THREAT),
    (1, INSULT): (1, AIMED_INSULT), (0, THREAT): (2, OTHER), (1, THREAT): (1, AIMED_THREAT), (2, THREAT): (2, OTHER),
}
_FIRST_INSULT: Rules = {
    (0, INSULT): (1, INSULT), (0, AIMED_INSULT): (1, AIMED_INSULT), (1, INSULT): (1, FURTHER), (1, AIMED_INSULT): (1, FURTHER),
}
_ONE_THREAT: Rules = {(0, AIMED_THREAT): (1, AIMED_THREAT), (1, AIMED_THREAT): (1, OTHER)}


def grammar() -> Rules:
    """The composed transducer from word classes to events."""
    rules = _negation()
    for following in (_REPORTED_SPEECH, _AIM, _FIRST_INSULT, _ONE_THREAT):
        rules = compose(rules, following)
    return rules


def _keys(word: str) -> list[str]:
    """The word and its stems, as they stand in a lexicon."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


class WordClasses(dict):
    """Class of every word; remembers the words it was asked for."""

    def __init__(self, insults: Iterable[str]):
        lists = ((SPEECH, REPORT), (NEGATIONS, NEGATION), (TARGETS, TARGET), (THREATS, THREAT), (insults, INSULT))
        self.listed = {word: name for words, name in lists for word in words}

    def __missing__(self, word: str) -> str:
        if len(self) > _MOST_CACHED_WORDS:
            self.clear()
        self[word] = next((self.listed[key] for key in _keys(word) if key in self.listed), OTHER)
        return self[word]


@dataclass(frozen=True)
class ToxicityModel:
    """Known insults, and the weight of each event with that of a text without events at the end."""

    insults: frozenset[str]
    weights: tuple[float, ...]

    def scores(self, events: np.ndarray) -> np.ndarray:
        """Probability of being toxic for rows of event counts."""
        return 1 / (1 + np.exp(-(events @ np.array(self.weights[:-1]) + self.weights[-1])))


class EventCounter:
    """Counts the events of texts, each at most MOST_OF_AN_EVENT times."""

    def __init__(self, insults: frozenset[str]):
        self.rules = grammar()
        self.classes = WordClasses(insults)

    def _marked(self, words: list[str]) -> bool:
        return not {INSULT, THREAT}.isdisjoint(map(self.classes.__getitem__, words))

    def count(self, text: str | None) -> list[int]:
        lowered = (text or "").lower()
        found = Counter()
        # Most texts have no insult or threat at all; the others are read clause by clause.
        if self._marked(_WORD.findall(lowered)):
            for clause in _CLAUSE_END.split(lowered):
                words = _WORD.findall(clause)
                if self._marked(words):
                    found.update(self.events(words))
        return [min(found[event], MOST_OF_AN_EVENT) for event in EVENTS]

    def events(self, clause: list[str]) -> Iterator[str]:
        """What the grammar writes for the words of one clause."""
        state = 0
        for word in clause:
            state, written = self.rules[state, self.classes[word]]
            yield written


def _event_counts(texts: Column, insults: frozenset[str]) -> Column:
    def count(batch: pd.Series) -> pd.Series:
        counter = EventCounter(insults)
        return pd.Series([counter.count(text) for text in batch])

    return F.pandas_udf(count, "array<int>")(texts)


def _labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(toxic, text) of about ``rows`` labelled rows of either label, picked by a hash of their id.

    The ids picked are few enough to be sent to all tasks, so texts are not shuffled.
    """
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    place = unit_interval(F.xxhash64("doc_id", F.lit(5)))
    enough = F.when(F.col("toxic") == 1, min(1.0, rows / max(1, counts.get(1, 0))))
    picked = usable.where(place < enough.otherwise(min(1.0, rows / max(1, counts.get(0, 0)))))
    return docs.join(F.broadcast(picked), "doc_id").select("toxic", "text")


def _evidence(counts: DataFrame, share: float) -> DataFrame:
    """Keep keys tied to toxic texts, of which there are ``share`` in all, with their log-likelihood ratio."""
    rate = F.col("toxic") / (F.col("toxic") + F.col("clean"))

    def part(number: str, rate: Column, expected: float) -> Column:
        return F.when(F.col(number) > 0, F.col(number) * F.log(rate / expected)).otherwise(0.0)

    evidence = 2 * (part("toxic", rate, share) + part("clean", 1 - rate, 1 - share))
    return counts.where(rate > max(0.5, share)).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)


def _tied_words(labelled: DataFrame) -> set[str]:
    """Words and stems that mark toxic texts, at most LEXICON_WORDS of them."""
    def texts_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for label, text in zip(batch["toxic"], batch["text"], strict=True):
                words = set(_WORD.findall((text or "").lower()))
                (toxic if label else clean).update({key for word in words for key in _keys(word)})
            keys = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"key": keys, "toxic": [toxic[k] for k in keys], "clean": [clean[k] for k in keys]})

    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    share = ((totals["toxic"] or 0) + 0.5) / (totals["all"] + 1)
    counts = labelled.mapInPandas(texts_with, "key string, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    tied = _evidence(counts, share).orderBy(F.desc("evidence"), "key").limit(LEXICON_WORDS).toPandas()
    candidates = _most_exact(tied.set_index("key")[["toxic", "clean"]].T.to_dict())

    def places_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {
                (key, before, label)
                for label, text in zip(batch["toxic"], batch["text"], strict=True)
                for before, word in pairwise(["", *_WORD.findall((text or "").lower())])
                for key in candidates.intersection(_keys(word))
            }
            yield pd.DataFrame(list(found), columns=["key", "before", "toxic"])

    # Copies of one toxic text repeat its other words too, but always after the same word.
    places = labelled.mapInPandas(places_of, "key string, before string, toxic long").distinct()
    spread = places.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    return {r.key for r in _evidence(spread, share).collect()}


def _most_exact(counts: dict[str, dict[str, int]]) -> set[str]:
    """Leave out stems when a longer stem or a word stands in nearly all of their toxic texts."""
    dropped = set()
    for key, found in counts.items():
        for stem in _keys(key.rstrip("*"))[1:]:
            shorter = counts.get(stem)
            if stem != key and shorter and found["toxic"] >= 0.9 * shorter["toxic"]:
                dropped.add(stem)
    return set(counts) - dropped


def _fit(rows: pd.DataFrame) -> tuple[float, ...]:
    """Event weights with the best posterior: labels against the starting weights, by Newton steps."""
    start = np.array([*EVENTS.values(), NO_EVENT])
    if rows.empty:
        return tuple(map(float, start))
    x = np.column_stack([np.array(rows["events"].tolist(), dtype=float), np.ones(len(rows))])
    y, times = rows["toxic"].to_numpy(dtype=float), rows["count"].to_numpy(dtype=float)
    weights = start.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (chance - y)) + (weights - start)
        bend = (x * (times * chance * (1 - chance))[:, None]).T @ x + np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return tuple(map(float, weights))


def train(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn insults and event weights from labelled texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  Only
    documents where ``usable`` holds are read, about ``rows`` of each label.
    Without labels the listed words and starting weights remain.
    """
    labelled = _labelled_sample(docs.where(usable).select("doc_id", "text"), labels, rows)
    insults = frozenset(INSULTS) | _tied_words(labelled)
    counted = labelled.select("toxic", _event_counts(F.col("text"), insults).alias("events"))
    return ToxicityModel(insults, _fit(counted.groupBy("toxic", "events").count().toPandas()))


def score_texts(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with score (0 to 1) and events, the counts of a text's events in the order of EVENTS.

    Whole texts are read, however long.  Null and empty texts have no events.
    """
    def score(batch: pd.Series) -> pd.DataFrame:
        counter = EventCounter(model.insults)
        events = [counter.count(text) for text in batch]
        return pd.DataFrame({"score": model.scores(np.array(events).reshape(-1, len(EVENTS))), "events": events})

    scored = docs.select(*keep, F.pandas_udf(score, "score double, events array<int>")(text).alias("found"))
    return scored.select(*keep, "found.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.7 on) and events.

    The third of all ids for which ``held_out`` is true is never learned from.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs, labels, ~held_out)
    scored = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model, ["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= CERTAIN).cast("int").alias("predicted"), "events")
