import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from nixtamal.llm import vector_codes as v

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Codes by comparing every part with every entry, in Python's own whole numbers."""
    kept = sorted(
        (r.vec_id, [math.floor(4096 * x) for x in r.embedding], r.label) for r in rows
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    )
    if not kept:
        return {}
    width = len(kept[0][1]) // parts
    cut = [[tuple(whole[p * width:(p + 1) * width]) for _, whole, _ in kept] for p in range(parts)]
    books = [points[:entries] for points in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for points, book in zip(cut, books, strict=True):
            taken = [[] for _ in book]
            for point in points:
                taken[nearest(point, book)[1]].append(point)
            book[:] = [
                tuple(sum(c) // len(members) for c in zip(*members, strict=True)) if members else entry
                for members, entry in zip(taken, book, strict=True)
            ]
    found = [[nearest(point, book) for point in points] for points, book in zip(cut, books, strict=True)]
    errors = [sum(part[i][0] for part in found) for i in range(len(kept))]
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += error
    digest = sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {
        vec_id: ("".join(f"{part[i][1]:02x}" for part in found), errors[i], by_label[label], digest)
        for i, (vec_id, _, label) in enumerate(kept)
    }


def codes_of(spark, folder):
    return {r.vec_id: tuple(r)[1:] for r in v.embedding_codes(spark, folder).collect()}


def test_codes_equal_a_full_comparison(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    found = codes_of(spark, sf001)
    assert len(found) > 0 and found == plain_codes(rows)


def test_odd_vectors(spark, save_documents):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 16) / 4096], i % 3 or None) for i in range(100)]
    rows += [(i, [-0.00001] * 16, 1) for i in range(100, 140)]  # floors go down, and all are equal
    rows += [(200, None, 1), (201, [1.0, None] * 8, 1), (202, [math.nan] * 16, 1), (203, [math.inf] * 16, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert codes_of(spark, save_documents([], embeddings=table)) == plain_codes(table.collect())


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [0.5] * 8, None)], [(i, [i / 9] * 8, 1) for i in range(9)]])
def test_few_vectors(spark, save_documents, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert codes_of(spark, save_documents([], embeddings=table)) == plain_codes(table.collect())


def test_lengths_and_clashing_names(spark):
    table = spark.createDataFrame(
        [(1, [0.5] * 8, "a", 1), (2, [0.5] * 4, "b", 2), (3, [], "c", 3), (3, [0.25] * 8, "d", 4)],
        "vec_id int, x array<double>, code string, error int",
    )
    coded, books = v.encode_vectors(table, "vec_id", "x")
    assert sorted(r.row.code for r in coded.collect()) == ["a", "d"] and books.shape == (8, 2, 1)
    with pytest.raises(ValueError, match="equal parts"):
        v.encode_vectors(table, "vec_id", "x", parts=3)
    assert v.encode_vectors(table.where(F.lit(False)), "vec_id", "x")[0].count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    for axes, bits in ((2, 4), (3, 3), (8, 1)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), axis=-1).reshape(-1, axes)
        place = v.hilbert_place(grid, bits)
        assert sorted(place.tolist()) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
