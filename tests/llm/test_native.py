import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nixtamal.llm import mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows_of(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def repeated_words(words):
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(grams)
    return len({i + k for i, gram in enumerate(grams) if often[gram] > 1 for k in range(5)})


@pytest.fixture(params=["given", "odd", "empty"])
def folder(request, sf001, odd_folder, empty_folder):
    return {"given": sf001, "odd": odd_folder, "empty": empty_folder}[request.param]


def test_quality_figures_equal_a_plain_count(spark, folder):
    texts = {r.doc_id: r.text or "" for r in rows_of(spark, folder)}
    result = quality.document_quality(spark, folder).collect()
    assert len(result) == len(texts)
    for r in result:
        words = WORD.findall(texts[r.doc_id])
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        repeats = repeated_words(words)
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[r.doc_id]))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == repeats
        assert r.base_failed == (len(words) < 10 or 100 * repeats > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_verdict_does_not_depend_on_the_order_of_rules(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names = list(quality.RULES)
    both = docs.select(
        quality.passes(names, F.col("text")).alias("a"), quality.passes(names[::-1], F.col("text")).alias("b")
    )
    assert both.where("a <> b").count() == 0
    assert 0 < both.where("a").count() < both.count()


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, folder):
    texts = {r.doc_id: (r.text or "").encode() for r in rows_of(spark, folder)}
    result = sharding.document_shards(spark, folder).collect()
    slots = defaultdict(list)
    for r in result:
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id]))
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert len(result) == len(texts)
    for held in slots.values():
        assert sorted(held) == list(range(len(held)))


def test_shards_fill_by_weight_and_chunks_number_on(spark):
    rows = spark.range(40_000).select("id", sharding.shard_of(F.col("id"), [1, 1, 2]).alias("shard"))
    counts = {r.shard: r["count"] for r in rows.groupBy("shard").count().collect()}
    assert counts[2] == pytest.approx(20_000, rel=0.03) and counts[0] == pytest.approx(10_000, rel=0.05)
    numbered = sharding.number_slots(rows, "shard", ["id"], rows_per_chunk=1_000)
    held = numbered.groupBy("shard").agg(F.countDistinct("slot").alias("n"), F.max("slot").alias("last")).collect()
    assert {r.shard: (r.n, r.last + 1) for r in held} == {s: (n, n) for s, n in counts.items()}


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        rest = sum(weights[s] for s in names if s not in full)
        left = total - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else left * weights[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_the_targets(spark, folder):
    docs = {r.doc_id: r for r in rows_of(spark, folder)}
    size = {i: len(WORD.findall(r.text or "")) for i, r in docs.items()}
    sources = defaultdict(int)
    for i, r in docs.items():
        sources[r.source] += size[i]
    targets = plain_targets(sources) if docs else {}
    result = mixing.document_mix(spark, folder).collect()
    assert sorted(r.doc_id for r in result) == sorted(docs)
    taken = defaultdict(int)
    for r in result:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], sources[source])
        assert math.isclose(r.target, targets[source], rel_tol=1e-9)
        assert r.taken <= 2 * r.size
        taken[source] += r.taken
    for source, words in taken.items():
        longest = max(size[i] for i, r in docs.items() if r.source == source)
        assert abs(words - targets[source]) <= 2 * longest
    assert sorted(result) == sorted(mixing.document_mix(spark, folder).collect())


def test_mix_is_the_same_however_it_is_chunked_into_tasks(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").alias("source"), (F.col("id") % 50).alias("size")
    )
    mixed = mixing.mix_sources(docs, F.col("size"), rows_per_chunk=500)
    sums = mixed.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("w"), F.first("target").alias("t"))
    for r in sums.collect():
        assert r.w == pytest.approx(r.t, rel=0.01)
