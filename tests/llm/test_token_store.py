import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nixtamal.llm import token_store


def test_numbers_survive_the_coding():
    rng = np.random.default_rng(4)
    for count in (0, 1, 3, 4, 5, 1000):
        numbers = rng.integers(0, 2 ** rng.integers(1, 33, size=count), dtype=np.uint64).astype(np.uint32)
        control, data = token_store.encode_ranks(numbers)
        assert len(control) == -(-count // 4)
        assert (token_store.decode_ranks(control, data, count) == numbers).all()


def assert_tokens(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    result = token_store.document_tokens(spark, folder).orderBy("start").collect()
    start = 0
    assert len(rows) == len(result)
    for row, found in zip(rows, result):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)


def test_tokens_equal_those_of_whole_texts(spark, sf001, odd_folder, empty_folder, save_documents, monkeypatch):
    assert_tokens(spark, odd_folder)
    assert_tokens(spark, empty_folder)
    # Texts made up to try what a split at spaces could change.
    texts = ["don't  stop\tnow", "é ́x", "A B c\u0085d", "ΣΣΣ İx", "KEDİ. Dİ, İ. ß. ǰ,", "<|endoftext|> a<|endoftext|>b",
             "\x1ca\x1db", "1234 ab12cd", "你好 \U0001f600", "\r\n x \r\n", "", " ", "a.\x0bb, ab'\nc.", "ÉTÉ été, ÷ × Straße ÿ Ÿ ŷ",
             "d'été l'ÎLE's n°5 x<y <|", "a' s 's 't'd'm", "e\u0301tÉ. \u0301 a.\u0301"]
    assert_tokens(spark, save_documents(enumerate(texts)))
    monkeypatch.setattr(token_store, "DOCUMENTS_PER_FILE", 130)
    monkeypatch.setattr(token_store, "MOST_CACHED_WORDS", 5_000)
    assert_tokens(spark, sf001)


def test_words_of_accented_letters_need_no_full_tokenizer():
    encoder = token_store._WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words = ["straße", "Été", "niño,", "plain", "über..."]
    expected = encoder.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    whole = []
    full = encoder.tokenizer

    class Recorded:
        def encode(self, text, **options):
            whole.append(text)
            return full.encode(text, **options)

    encoder.tokenizer = Recorded()
    ids, ends = encoder.encode(pa.array([" ".join(words)]))
    assert ids.tolist() == expected and ends.tolist() == [len(expected)]
    assert set("".join(whole)) <= set(",. ")
