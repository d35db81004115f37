import random
import re

import pytest

from nixtamal.llm import decontamination, licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    words = words_of(text)
    places = []
    for phrase, label in licenses.PHRASES.items():
        sought = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(sought)] == sought]
    return words, places


def assert_phrases(spark, folder):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    result = licenses.document_licenses(spark, folder).collect()
    assert sorted(r.doc_id for r in result) == sorted(texts)
    for r in result:
        words, places = plain_phrases(texts[r.doc_id])
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels
        assert (r.score > 0) == bool(r.labels) and r.score <= 1
    return {r.doc_id: r for r in result}


def test_phrases_equal_a_plain_search(spark, sf001, odd_folder, empty_folder):
    assert any(r.n_base for r in assert_phrases(spark, sf001).values())
    assert_phrases(spark, odd_folder)
    assert_phrases(spark, empty_folder)


def test_phrases_and_changed_notices(spark, save_documents):
    changed = next(iter(licenses.NOTICES)).replace("hereby ", "").replace("of charge", "of any charge")
    folder = save_documents(enumerate([
        "mit", "license mit", "MIT License", "the mit-license, MIT LICENSE mit licenses", "general public", "license",
        "gnu general public license general public license", "mit license " * 4000, f"x y {changed} z", "Licensed under CC BY-NC 4.0.",
        "Kelvin MIT License",
    ]))
    found = assert_phrases(spark, folder)
    assert found[7].n_base == 4000
    assert found[8].labels == "mit" and found[8].base_labels == "" and found[8].score < 1
    assert found[9].labels == "cc-by-nc"


def test_leaks_survive_replaced_words_and_clean_texts_stay(spark, save_documents):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    items = [prose(n) for n in (40, 25, 14, 9, 3)] + [[]]
    replaced = list(items[0])
    for i in range(4, 40, 9):
        replaced[i] = "other"
    texts = {
        0: prose(500) + items[0] + prose(300),
        1: prose(50) + replaced + prose(10),
        2: items[2],
        3: prose(2000),
        4: prose(30) + items[1][:15] + prose(30),
        5: prose(30) + items[1][:8] + prose(30),
        6: prose(5) + items[3] + items[2] + prose(5),
        7: items[1][5:],
        8: prose(10) + items[4] + prose(10),
        9: [],
    }
    tests = spark.createDataFrame([(i, " ".join(item) if i else " ".join(item).upper()) for i, item in enumerate(items)] + [(6, None)],
                                  "item_id long, text string")
    folder = save_documents([(i, " ".join(words)) for i, words in texts.items()] + [(10, None), (2, " ".join(items[2]))], benchmark=tests)
    found = {(r.doc_id, r.item_id): r for r in decontamination.document_leaks(spark, folder).collect()}
    assert set(found) == {(0, 0), (1, 0), (2, 2), (4, 1), (6, 3), (6, 2), (7, 1)}
    assert (found[0, 0].first_word, found[0, 0].n_matched, found[0, 0].n_item_words) == (500, 40, 40)
    assert found[1, 0].n_matched == 32  # the first four words end at a replaced one
    assert found[7, 1].first_word == -5


def test_leaks_with_a_word_replaced_anywhere(spark, save_documents):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(9, 25)}
    changed = [(n, {i}) for n in range(9, 21) for i in range(n)] + [(24, {4, 9, 14})]
    texts = [" ".join(["before", *("other" if i in places else word for i, word in enumerate(items[n])), "after"]) for n, places in changed]
    tests = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id long, text string")
    found = decontamination.document_leaks(spark, save_documents(enumerate(texts), benchmark=tests)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, n) for i, (n, _) in enumerate(changed)}


def test_benchmark_passages_of_the_given_documents_are_found(spark, sf001):
    docs = {r.doc_id: " ".join(words_of(r.text)) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    items = {r.item_id: " ".join(words_of(r.text)) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    inside = {(d, i) for d, text in docs.items() for i, item in items.items() if f" {item} " in f" {text} "}
    found = {(r.doc_id, r.item_id) for r in decontamination.document_leaks(spark, sf001).collect()}
    assert inside and inside <= found


def test_leaks_of_empty_tables(spark, save_documents, empty_folder):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.document_leaks(spark, save_documents([(1, "a b c")], benchmark=none)).count() == 0
    docs = spark.read.parquet(f"{empty_folder}/documents.parquet")
    assert decontamination.find_leaks(docs, none).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("licensed under cc by", ""),
    ("licensed under cc by licensed under cc by", ""),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by-nc-sa"),
    ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 license", "cc-by-nc"),
    ("Under a Creative Commons Attribution 4.0 International License", "cc-by"),
    ("""IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
     IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE""", "mit"),
    ("""Redistributions of source code must retain the above copyright notice, this list of conditions and the following
     disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
     the following disclaimer in the documentation""", "bsd"),
    ("in no event shall we be late, and all of this software is fine for any purpose", ""),
])
def test_parts_and_variants_of_licenses(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scan_licenses(docs).first().labels == labels
