"""Quality rules as a short-circuit cascade of Spark expressions.

Each rule is tried on a bounded sample: its run time gives its cost, the share
of rows it rejects its selectivity.  Rules then run in the order of rejections
per cost, and a row stops at the first rule that rejects it.  The order changes
only the time taken; a row is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.words import WORD, word_array

SAMPLE_ROWS = 1_000
WINDOW = 5

Metric = Callable[[Column], Column]


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _text(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def n_words(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Code points inside words."""
    return F.length(F.array_join(word_array(text), "")).cast("long")


def n_symbols(text: Column) -> Column:
    """Characters that mark-up and tables are full of."""
    return F.regexp_count(_text(text), F.lit(r"[#*$%&|<>]")).cast("long")


def n_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.size(_worded_lines(text)).cast("long")


def _worded_lines(text: Column) -> Column:
    return F.filter(F.split(_text(text), "\n"), lambda line: line.rlike(WORD))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return _bind(_worded_lines(text), lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def n_letter_words(text: Column) -> Column:
    """Words with a letter in them."""
    return F.regexp_count(_text(text), F.lit(r"[^\x20\x09-\x0D\p{L}]*+\p{L}[^\x20\x09-\x0D]*+")).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Words in windows of five words that the text holds twice or more."""
    return _bind(F.transform(word_array(text), lambda word: F.xxhash64(word)), _repeat_words).cast("long")


def _repeat_words(hashes: Column) -> Column:
    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), window)
    found = _bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
    return F.when(F.size(hashes) > WINDOW, found).otherwise(0)


def _covered(windows: Column) -> Column:
    """Words under windows that occur more than once: sort the windows, keep those
    with an equal neighbour, and add up the part of each that the one before leaves."""
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(ordered: Column) -> Column:
        def same(j: Column, w: Column) -> Column:
            return F.coalesce(F.when(j >= 0, F.get(ordered, j)["w"]) == w, F.lit(False))

        return F.filter(ordered, lambda x, j: same(j - 1, x["w"]) | same(j + 1, x["w"]))

    starts = F.sort_array(F.transform(_bind(placed, repeated), lambda x: x["i"]))
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct((acc["total"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("total"), i.alias("last")),
        lambda acc: acc["total"],
    )


METRICS: dict[str, Metric] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_lines": n_lines,
    "n_dup_lines": n_dup_lines,
    "n_letter_words": n_letter_words,
    "n_repeat_words": n_repeat_words,
}

#: A rule takes a lookup of metrics and is true for the texts that it rejects.
Rule = Callable[[Callable[[str], Column]], Column]
RULES: dict[str, Rule] = {
    "too_short": lambda m: m("n_words") < 10,
    "repeated_windows": lambda m: m("n_repeat_words") * 100 > m("n_words") * 20,
    "repeated_lines": lambda m: m("n_dup_lines") * 100 > m("n_lines") * 35,
    "symbols": lambda m: m("n_symbols") * 100 > m("n_words") * 20,
    "few_letters": lambda m: m("n_letter_words") * 100 < m("n_words") * 60,
    "odd_word_length": lambda m: (m("word_chars") < m("n_words") * 2) | (m("word_chars") > m("n_words") * 15),
}


def _metric_of(text: Column, known: Mapping[str, Column]) -> Callable[[str], Column]:
    return lambda name: known[name] if name in known else METRICS[name](text)


def rule_order(docs: DataFrame, text: str = "text", rules: Mapping[str, Rule] = RULES) -> list[str]:
    """Rules by rejections per second on the first ``SAMPLE_ROWS`` rows, best first."""
    sample = docs.select(F.col(text).alias("text")).limit(SAMPLE_ROWS).checkpoint()
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule(_metric_of(F.col("text"), {})))).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def passes(
    order: list[str], text: Column, known: Mapping[str, Column] | None = None, rules: Mapping[str, Rule] = RULES
) -> Column:
    """True when no rule rejects the text; later rules are not evaluated once one does.

    ``known`` maps metrics to columns that hold them already.
    """
    metric = _metric_of(text, known or {})
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name](metric), F.lit(False)).otherwise(verdict)
    return verdict


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too short or too repetitive) and kept (no rule rejects it).  A
    null or empty text has no words and is not kept.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    order = rule_order(docs)
    figures = docs.select("doc_id", "text", *[METRICS[name](F.col("text")).alias(name) for name in shown])
    known = {name: F.col(name) for name in shown}
    failed = RULES["too_short"](known.__getitem__) | RULES["repeated_windows"](known.__getitem__)
    return figures.select(
        "doc_id", *shown, failed.alias("base_failed"), passes(order, F.col("text"), known).alias("kept"),
    )
