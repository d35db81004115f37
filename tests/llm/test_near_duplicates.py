import random
import re
from collections import defaultdict

import pytest

from nixtamal.llm import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles_of(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts, size, percent):
    sets = {i: shingles_of(text, size) for i, text in texts.items()}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holding = defaultdict(list)
    for i, own in sets.items():
        for shingle in own:
            holding[shingle].append(i)
    for i, own in sets.items():
        common = defaultdict(int)
        for shingle in own:
            for j in holding[shingle]:
                common[j] += 1
        for j, n in common.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                low, high = sorted((find(i), find(j)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def groups_of(spark, folder):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.document_groups(spark, folder).collect()}


def texts_in(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_groups_equal_all_pairs(spark, sf001, odd_folder, empty_folder):
    for folder in (sf001, odd_folder, empty_folder):
        assert groups_of(spark, folder) == plain_groups(texts_in(spark, folder), 3, 85)


def test_many_near_copies_and_short_texts(spark, save_documents):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    base = rng.choices(vocabulary, k=300)
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    for n in range(1, 25):
        words = rng.choices(vocabulary, k=n)
        texts += [" ".join(words), " ".join(words).upper(), " ".join(words + ["more"]), " ".join(words[1:])]
    folder = save_documents(enumerate(texts))
    assert groups_of(spark, folder) == plain_groups(dict(enumerate(texts)), 3, 85)


def test_links_among_many_texts_of_one_template(spark, save_documents):
    # Texts made up for the test: all share a template and are just too different, except for one partner each.
    rng = random.Random(3)
    template = [f"w{i}" for i in range(400)]
    texts = []
    for pair in range(200):
        places = rng.sample(range(1, 99), 13)
        for side in (places[:8], places[:3] + places[8:]):
            copy = list(template)
            for i in side:
                copy[4 * i] = f"own{pair}" if i in places[:3] else f"own{len(texts)}"
            texts.append(" ".join(copy))
    folder = save_documents(enumerate(texts))
    assert groups_of(spark, folder) == {i: (398, i - i % 2) for i in range(400)}


def test_full_search_reads_texts_without_filtering_them_again(spark, save_documents, monkeypatch):
    # Texts made up for the test: one template, each too different from the others to be linked.
    rng = random.Random(5)
    texts = []
    for number in range(60):
        copy = [f"w{i}" for i in range(400)]
        for i in rng.sample(range(1, 99), 12):
            copy[4 * i] = f"own{number}"
        texts.append(" ".join(copy))
    plans, search = [], near_duplicates._all_pairs

    def recorded(unfinished, texts, *args):
        plans.append(texts._jdf.queryExecution().toString())
        return search(unfinished, texts, *args)

    monkeypatch.setattr(near_duplicates, "_all_pairs", recorded)
    assert groups_of(spark, save_documents(enumerate(texts))) == {i: (398, i) for i in range(60)}
    assert plans and "ArrowEvalPython" not in plans[0]


def test_estimates_are_close():
    rng = random.Random(2)
    for share in (0.3, 0.85):
        common = [rng.getrandbits(64) for _ in range(int(3000 * share))]
        sides = [near_duplicates.np.unique(near_duplicates.np.array(
            common + [rng.getrandbits(64) for _ in range((3000 - len(common)) // 2)], dtype="uint64")) for _ in range(2)]
        a, b = (near_duplicates.signature(side)[None] for side in sides)
        assert near_duplicates.estimated_similarity(a, b)[0] == pytest.approx(share, abs=0.12)
