import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nixtamal.llm import merkle


def hashed(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf_of(row, text):
    return hashed("".join(map(field, (row.doc_id, row.source, row.lang, row.n_chars, text))))


def climb(nodes):
    """Root of a list of nodes and the path of each of them, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, places, strict=True):
            first = at // 16 * 16
            path.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 16])))
        nodes = [hashed("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        places = [at // 16 for at in places]
    return nodes[0], paths


def plain_manifest(rows):
    names = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        members = sorted((r for r in rows if r.source == name), key=lambda r: r.doc_id)
        trees.append((members, *climb([leaf_of(r, r.text) for r in members])))
    root, tops = climb([subroot for _, subroot, _ in trees]) if trees else (None, [])
    found = {}
    for (members, subroot, paths), top in zip(trees, tops, strict=True):
        for r, path in zip(members, paths, strict=True):
            node = leaf_of(r, r.text)
            if r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0:
                node = leaf_of(r, r.text.encode().lower().decode())
            for before, after in path + top:
                node = hashed(before + node + after)
            proof = hashed("".join(before + after for before, after in path + top))
            found[r.doc_id] = (leaf_of(r, r.text), subroot, root, proof, node, node == root)
    return found


@pytest.mark.parametrize("data", ["given", "odd", "empty"])
def test_manifest_equals_a_plain_tree(spark, sf001, odd_folder, empty_folder, data):
    folder = {"given": sf001, "odd": odd_folder, "empty": empty_folder}[data]
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    result = merkle.document_manifest(spark, folder).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: tuple(r)[1:] for r in result} == plain_manifest(rows)


@pytest.mark.parametrize("size", [1, 16, 17, 257, 4_370])
def test_partitions_find_their_paths_by_exchange(spark, size):
    # Partitions of 16 leaves make up to three rounds, with incomplete last subtrees.
    rows = spark.range(size).select("id", F.lit("row").alias("path"), F.sha2(F.col("id").cast("string"), 256).alias("hash"))
    found = merkle.merkle_manifest(rows, F.col("hash"), F.lit(None).cast("string"), F.col("id"), block_levels=1).collect()
    root, paths = climb([hashed(str(i)) for i in range(size)])
    assert {r.root for r in found} == {r.subroot for r in found} == {root}
    assert {r.row.id: [tuple(level) for level in r.path] for r in found} == dict(enumerate(paths))


def test_repeated_and_null_keys_all_get_a_path(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (1, "b"), (1, None)] * 9, "key int, text string")
    leaf = merkle.record_hash([F.col("key"), F.col("text")])
    found = merkle.merkle_manifest(rows, leaf, F.col("text"), F.col("key"))
    checked = found.select("root", merkle.folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(checked) == 45 and len({r.root for r in checked}) == 1
    assert all(r.root == r.folded for r in checked)
