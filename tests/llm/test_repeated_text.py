import hashlib
import random
from collections import Counter

from nixtamal.llm import repeated_text

LENGTH = repeated_text.LENGTH


def plain_repeats(texts):
    raw = {i: (text or "").encode() for i, text in texts.items()}
    seen = Counter(r[s:s + LENGTH] for r in raw.values() for s in range(len(r) - LENGTH + 1))
    result = {}
    for i, r in raw.items():
        gone = bytearray(len(r))
        for s in range(len(r) - LENGTH + 1):
            if seen[r[s:s + LENGTH]] > 1:
                gone[s:s + LENGTH] = b"\1" * LENGTH
        kept = bytes(b for b, g in zip(r, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[i] = (len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def assert_repeats(spark, folder, **limits):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = {r[0]: tuple(r[1:]) for r in repeated_text.remove_repeats(docs, **limits).collect()}
    expected = plain_repeats({r.doc_id: r.text for r in docs.collect()})
    assert found == expected
    return expected


def test_removals_equal_a_search_at_every_byte(spark, save_documents, odd_folder, empty_folder):
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choices("abcdefghij é\n", k=n))

    shared, page = prose(900), prose(3000)
    texts = [
        prose(2000) + shared + prose(500), shared, prose(10) + shared[:450] + prose(700), shared[200:600], shared[:399],
        page, page, prose(50) + page[:1500] + "X" + page[1501:], page[700:1100] + page[700:1100], "ab" * 700, "a" * 401, "a" * 400,
        prose(399), prose(400), prose(5000), shared[500:] + shared[:500], prose(300) + shared[300:720] + prose(5) + shared[100:550],
    ]
    folder = save_documents(enumerate(texts))
    expected = assert_repeats(spark, folder)
    assert expected[0][1] > 0 and expected[14][1] == 0
    assert_repeats(spark, folder, most_in_task=1)
    assert_repeats(spark, odd_folder)
    assert_repeats(spark, empty_folder)


def test_a_stretch_shared_by_many_surroundings_takes_few_rows(spark):
    rng = random.Random(3)
    before, length = repeated_text.BEFORE, 2 * repeated_text.BEFORE + repeated_text.GRAM
    shared = bytes(rng.choices(range(97, 123), k=length))
    rows = [(1, i, False, before, bytes([65 + i]) * 100 + shared[100:500] + bytes([65 + i]) * (length - 500)) for i in range(20)]
    rows += [(1, 20 + i, False, before, bytes([90 - i]) * (20 + i) + shared[20 + i:]) for i in range(5)]
    around = spark.createDataFrame(rows, "key long, around long, shared boolean, before long, bytes binary")

    def covered(runs):
        return {start for run in runs for start in range(run.begin, run.end - LENGTH + 1)}

    found = {r.around: r.runs for r in repeated_text._compare_in_pieces(around).collect()}
    expected = {r.around: covered(r.runs) for r in repeated_text._compare(around).collect()}
    assert {i: covered(runs) for i, runs in found.items()} == expected
    assert len(expected[20]) > 300 and max(map(len, found.values())) < 30


def test_removals_of_given_documents(spark, save_documents, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()[:300]
    assert_repeats(spark, save_documents([(r.doc_id, r.text) for r in rows]))


def test_adding_a_batch_equals_indexing_all_at_once(spark):
    rng = random.Random(4)
    keys = [rng.randrange(150) for _ in range(300)]
    rows = [(key, bytes([i % 7]), i, 0, 0) for i, key in enumerate(keys)]
    suffixes = spark.createDataFrame(rows, "key long, text_id binary, at long, before long, after long")

    def places(index):
        return sorted((r.key, r.at) for r in index.repeated().collect())

    index = repeated_text.SuffixIndex()
    for first in range(0, 250, 50):
        index = index.add(suffixes.where(f"at >= {first} AND at < {first + 50}"))
    assert [size for size, _ in index.levels] == [4, 1]
    older = places(index)
    grown = index.add(suffixes.where("at >= 250"))
    assert [size for size, _ in grown.levels] == [4, 2]
    assert places(grown) == places(repeated_text.SuffixIndex().add(suffixes))
    assert places(grown) == sorted((k, at) for at, k in enumerate(keys) if keys.count(k) > 1)
    assert places(index) == older
