"""Find benchmark passages in training documents with spaced-seed hashing.

A spaced seed looks at some word positions and ignores others, so a passage is
still found when a word at an ignored position was replaced.  The seeds of the
test items and of the documents are joined on their hashes; every hit gives the
place in the document where the item would start.  There, document and item are
compared word by word over the item's whole length, which tolerates replaced
words around the hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nixtamal.llm.storage import stored
from nixtamal.llm.word_seeds import build_filter, seed_hits

# Seven of up to ten words each; in items of nine words or more, every single replaced word is ignored by one of them.
SEEDS = (
    (0, 1, 2, 3, 4, 5, 6), (0, 1, 3, 5, 6, 8, 9), (0, 2, 3, 4, 6, 7, 9), (0, 1, 2, 5, 7, 8, 9),
    (0, 1, 4, 5, 6, 7, 8), (0, 1, 2, 3, 6, 7, 8), (0, 1, 3, 4, 5, 7, 8),
)
LEAST_WORDS = 13
MISMATCH_COST = 4


def _best_run(same: Column) -> Column:
    """Equal words in the best stretch, where a different word costs four equal ones.

    A stretch that scores above zero has at least four words in five equal.
    """
    start = F.struct(*[F.lit(0).alias(name) for name in ("score", "equal", "top", "best")])

    def step(acc: Column, hit: Column) -> Column:
        score = acc["score"] + F.when(hit, 1).otherwise(-MISMATCH_COST)
        equal = acc["equal"] + F.when(hit, 1).otherwise(0)
        alive = score > 0
        better = score > acc["top"]
        return F.struct(
            F.when(alive, score).otherwise(0).alias("score"),
            F.when(alive, equal).otherwise(0).alias("equal"),
            F.when(better, score).otherwise(acc["top"]).alias("top"),
            F.when(better, equal).otherwise(acc["best"]).alias("best"),
        )

    return F.aggregate(same, start, step, lambda acc: acc["best"])


def find_leaks(
    docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", test_key: str = "item_id",
    test_text: str = "text", least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Documents that hold a test item or a long part of one.

    Returns one row per document key and item key: first_word (where the item
    starts in the document, counted in words), n_matched (equal words in the
    best stretch) and n_item_words.  A stretch counts when it has
    ``least_words`` equal words, or four fifths of a shorter item, and at most
    one word in five replaced.  Where no stretch does, all of the item that lies
    beside the document is held to the same rule, and n_matched counts its equal
    words.  Items under seven words are too short to tell;
    null and empty texts match nothing; repeated rows count once.
    """
    items = stored(
        seed_hits(tests.select(F.col(test_key).alias("item"), F.col(test_text).alias("text")), "text", ["item"], SEEDS, None, True),
        "test-items",
    )
    looked_for = items.select("item", "n_words", F.explode("hits").alias("hit")).select(
        F.col("hit.hash").alias("hash"), F.col("hit.at").alias("item_at"), "item", F.col("n_words").alias("n_item_words")
    )
    scanned = seed_hits(docs, text, [key], SEEDS, build_filter(looked_for.select("hash")), True)
    suspects = stored(
        scanned.where(F.size("hits") > 0).select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), "hits", "word_hashes"),
        "suspect-documents",
    )
    hits = suspects.select("row", F.explode("hits").alias("hit")).select("row", F.col("hit.hash").alias("hash"), F.col("hit.at").alias("at"))
    aligned = hits.join(looked_for, "hash").select(
        "row", "item", "n_item_words", (F.col("at") - F.col("item_at")).alias("first_word")
    ).distinct()
    # The part of the document that lies beside the item, and how much of the item hangs over its start.
    over = F.greatest(-F.col("first_word"), F.lit(0))
    beside = aligned.join(suspects.select("row", "key", "word_hashes"), "row").select(
        "key", "item", "n_item_words", "first_word", over.alias("over"),
        F.slice("word_hashes", F.greatest("first_word", F.lit(0)) + 1, (F.col("n_item_words") - over).cast("int")).alias("beside"),
    )
    compared = beside.join(items.select("item", F.col("word_hashes").alias("item_words")), "item")
    same = F.transform("beside", lambda word, i: F.coalesce(F.get("item_words", i + F.col("over")) == word, F.lit(False)))
    needed = F.least(F.lit(least_words), F.ceil(F.col("n_item_words") * 0.8))
    best = F.max_by(F.struct("first_word", "n_matched", "n_item_words"), F.struct("n_matched", -F.col("first_word")))
    return (
        compared.select("key", "item", "n_item_words", "first_word", F.size("beside").alias("n_beside"), same.alias("same"))
        .withColumn("best_run", _best_run(F.col("same")))
        .withColumn("equal", F.size(F.filter("same", lambda hit: hit)))
        .withColumn("n_matched", F.when(F.col("best_run") >= needed, F.col("best_run")).when(5 * F.col("equal") >= 4 * F.col("n_beside"), F.col("equal")))
        .where(F.col("n_matched") >= needed)
        .groupBy("key", "item")
        .agg(best.alias("best"))
        .select(F.col("key").alias(key), F.col("item").alias(test_key), "best.*")
    )


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, first_word, n_matched, n_item_words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
