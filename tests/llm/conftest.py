import os
import tempfile

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

# Texts made up for the tests: empty, blank, odd white space, one long word, repeated rows.
ODD_TEXTS = [None, "", " \t\n", "a", "a b", " x y z", "word " * 3000, "same words here", "same words here",
             "x" * 5000, "\n\n|#|\n|#|\n", "1 2 3 4 5 1 2 3 4 5", "\U0001f600 café naïve"]


@pytest.fixture(scope="session")
def save_documents(spark):
    def save(rows, **tables):
        folder = tempfile.mkdtemp(prefix="nixtamal-llm-")
        full = [(i, text, *(rest or ("en", "s0"))[:2], len(text or "")) for i, text, *rest in rows]
        spark.createDataFrame(full, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
        for name, frame in tables.items():
            frame.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return save


@pytest.fixture(scope="session")
def odd_folder(save_documents):
    return save_documents([(i, text, None if i % 3 else "en", None if i % 2 else "s1") for i, text in enumerate(ODD_TEXTS)])


@pytest.fixture(scope="session")
def empty_folder(save_documents):
    return save_documents([])


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
