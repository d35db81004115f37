import random
import re

import pytest
from pyspark.sql import functions as F

from nixtamal.llm import language, main_text


def test_languages_are_found_in_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, odd_folder, empty_folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()}
    for r in language.document_languages(spark, odd_folder).collect():
        assert (r.lang_pred == "und") == (re.search(r"[^\W\d_]", texts[r.doc_id]) is None)
        assert r.accepted or r.lang_pred == "und"
    assert language.document_languages(spark, empty_folder).count() == 0


def test_training_reads_whole_texts():
    buckets, times = language.subword_counts("abc " * 1_000_000 + "xyz")
    last, once = language.subword_counts("xyz")
    abc = language.subword_counts("abc")[1].sum()
    assert set(last) <= set(buckets) and times.sum() == 1_000_000 * abc + once.sum()


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "", None)], "doc_id long, text string, lang string")
    model = language.train_on(docs, F.lit(True))
    assert {r.doc_id: r.accepted for r in language.identify(docs, model, ["doc_id"]).collect()} == {1: True, 2: False}


def test_long_texts_do_not_change_what_others_get():
    random.seed(1)
    # Two languages made up of different syllables.
    texts = [" ".join(random.choice(("ba", "lo", "mi") if i % 2 else ("krz", "pft", "sch")) * 2 for _ in range(30)) for i in range(200)]
    model = language.train([language.subword_counts(t) for t in texts], ["soft" if i % 2 else "hard" for i in range(200)])
    alone = model.probabilities(["lolo baba mimi"])
    among = model.probabilities(["krzkrz pftpft " * 300_000, "lolo baba mimi", None, ""])
    assert alone[0] == pytest.approx(among[1])
    assert among[0].argmax() == 0 and among[1].argmax() == 1


# Pages made up for the test, with what a reader would call the article.
PAGES = [
    (None, ""),
    ("", ""),
    ("just text &amp; nothing else", "just text & nothing else"),
    ("<p>One<p>two <b>three<br>four</b>", "One\ntwo three four"),
    ("<nav><a href=/>Home</a></nav><article><header>By me</header><h1>Title</h1><p>Some text,\n here.</p>"
     "<aside>More</aside></article><footer>End</footer>", "Title\nSome text, here."),
    ('<div class="menu">Menu, with, many, commas, in, it</div><div id="main"><h2>Head</h2><div>First, part.</div>'
     '<div>Second &eacute; part.</div></div><div class="comments"><p>I think, well, no.</p></div>',
     "Head\nFirst, part.\nSecond é part."),
    ('<body><ul><li><a href="a">Link one, two, three, four</a><li><a href="b">Link five, six, seven</a></ul>'
     "<div><p>A sentence with words in it.</p></div>", "A sentence with words in it."),
    ('<article><p>Text<script>var a = "</p>";</script></p><style>p{}</style><p>cut off <a hre', "Text\ncut off"),
    ("<article><p>Kept</p><!-- never closed <p>gone</p>", "Kept"),
    ('<div class="layout has-sidebar"><article><p>Inside.</p></article></div>', "Inside."),
    ('<div class="sidebar-layout"><article><p>Inside.</p></article></div>', "Inside."),
    ('<form id="aspnetForm"><input type="hidden"><div><p>A page in one form, as some servers send it.</p></div></form>',
     "A page in one form, as some servers send it."),
    ('<div id="c"><p>First, long, sentence of the text, with commas.</p><div class="market-share">The market share grew.</div></div>',
     "First, long, sentence of the text, with commas.\nThe market share grew."),
    ("<div><div><p>A long section, with many words, and many commas, in it, so that it scores, well, high. " + "More, words. " * 20
     + "</p></div><div><p>Short end.</p></div></div>",
     ("A long section, with many words, and many commas, in it, so that it scores, well, high. " + "More, words. " * 20).strip()
     + "\nShort end."),
    ("<div>" * 5000 + "deep" + "</div>" * 10, "deep"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_pages_of_an_empty_table(spark, save_documents):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.page_texts(spark, save_documents([], pages=pages)).count() == 0


def test_every_page_has_a_row(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    result = main_text.page_texts(spark, sf001).collect()
    assert sorted(r.page_id for r in result) == sorted(pages)
    for r in result:
        assert r.n_chars == len(r.text) and r.text == main_text.main_text(pages[r.page_id])
        assert "track(" not in r.text and "©" not in r.text
