import pytest
from pyspark.sql import functions as F

from nixtamal.llm import toxicity as t


def events(clause, insults=("fool", "nitwi*")):
    counter = t.EventCounter(frozenset(insults))
    return {event: n for event, n in zip(t.EVENTS, counter.count(clause), strict=True) if n}


# Clauses made up for the tests.
@pytest.mark.parametrize(("clause", "written"), [
    ("what a fool", {t.INSULT: 1}),
    ("You are a fool", {t.AIMED_INSULT: 1}),
    ("you fool, fool and nitwits", {t.AIMED_INSULT: 1, t.FURTHER: 2}),
    ("you are not a fool", {t.DENIED: 1}),
    ("not that this matters much, fool", {t.INSULT: 1}),
    ("he said you are a fool", {t.REPORTED: 1}),
    ("he said nothing. you fool", {t.AIMED_INSULT: 1}),
    ("i will kill you", {t.AIMED_THREAT: 1}),
    ("they will burn", {t.AIMED_THREAT: 1}),
    ("kill the process", {}),
    ("you said you would not kill", {t.DENIED: 1}),
    ("foolish", {}),
    ("", {}),
    (None, {}),
])
def test_grammar_reads_clauses(clause, written):
    assert events(clause) == written


def test_composition_equals_running_one_after_the_other():
    first = {(0, t.TARGET): (1, t.INSULT), (1, t.INSULT): (0, t.OTHER)}
    second = {(0, t.INSULT): (1, t.THREAT), (1, t.OTHER): (0, t.OTHER)}
    both = t.compose(first, second)
    state, a, b = 0, 0, 0
    for symbol in (t.TARGET, t.TARGET, t.INSULT, t.OTHER, t.INSULT, t.TARGET) * 3:
        a, passed = first.get((a, symbol), (a, symbol))
        b, expected = second.get((b, passed), (b, passed))
        state, written = both[state, symbol]
        assert written == expected


def test_insults_are_learned_but_not_the_words_of_copies(spark):
    # Made-up words: 'grumfel...' insults stand in many places, 'onlycopy' in copies of one text only.
    rows = []
    for i in range(900):
        words = [f"w{chr(97 + (i * k) % 26)}{chr(97 + (i + k) % 26)}" for k in range(3, 20)]
        if i % 6 == 0:
            words.insert(i % 17, f"grumfel{chr(97 + i % 5)}")
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    rows += [(i, "some text with onlycopy in it and grumfela", 1) for i in range(1000, 1060)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = t.train(data.select("doc_id", "text"), data.select("doc_id", "toxic"), F.lit(True))
    assert any(word.startswith("grumfe") for word in model.insults)
    assert "onlycopy" not in model.insults
    tried = spark.createDataFrame([(1, "quite grumfelb indeed"), (2, "quite fine indeed"), (3, "onlycopy"), (4, None)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in t.score_texts(tried, model, ["doc_id"]).collect()}
    assert scores[1] >= 0.7 and max(scores[2], scores[3], scores[4]) < 0.3


def test_held_out_labels_are_predicted(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = t.document_toxicity(spark, sf01).join(labels, "doc_id").where("held_out")
    right = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert right[1, 1] / (right[1, 1] + right.get((1, 0), 0)) > 0.85
    assert right.get((0, 1), 0) / right[0, 0] < 0.01


def test_odd_and_empty_tables(spark, odd_folder, empty_folder):
    for folder in (odd_folder, empty_folder):
        labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.lit(None).cast("int").alias("toxic"))
        labels.write.mode("overwrite").parquet(f"{folder}/labels.parquet")
        result = t.document_toxicity(spark, folder).collect()
        assert len(result) == labels.count()
        assert all(0 <= r.score < 0.7 and r.predicted == 0 for r in result)
