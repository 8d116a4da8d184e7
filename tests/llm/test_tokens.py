"""Token counts and stored token ids compared with the tokenizers library on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabtrace.llm import token_store
from cabtrace.llm.token_counts import count_tokens

ODD = [
    None, "", " ", "\n", "  ", " a", "a ", "a  b", "a \n b", "a\n b", "a\n \nb", "a \nb", "a  b", "a   b", "don't DON'T",
    "x<|endoftext|>y <|endoftext|> z", "½ a½b ½", "<|startoftext|>", "é É ß", "日本語 текст ١٢٣", "a\x00b\x1fc", "🙂🙂 ok",
    "word " * 30_000, "unbroken" * 5_000, "Σας ΣΑΣ", "İstanbul",
]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


def texts():
    rng = random.Random(2)
    parts = ["the", "Thinor", " ", " ", " ", "\n", ".", "'s", "é", "12", "\t", "!!", "***", "\r\n"]
    return list(enumerate([*ODD, *("".join(rng.choice(parts) for _ in range(60)) for _ in range(80))]))


def test_counts_match_library(documents, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(documents(texts()), path).collect()}
    for i, text in texts():
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 1024), repr(text)[:80]
    assert count_tokens(documents([]), path).collect() == []


def test_western_words_match_library(vocabulary):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_store.Encoder(file.read())
    assert encoder.merges_letters and not encoder.whole_only
    letters = [chr(c) for c in [*range(65, 91), *range(97, 123), *range(0xC0, 0x100)] if chr(c).isalpha()]
    rng = random.Random(6)
    words = [*letters, *("".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(3000))]
    assert all(token_store.LETTERS.fullmatch(w.encode()) for w in words)
    assert all(encoder.merge(w) == ids.tolist() for w, ids in zip(words, encoder.ids(words)))


def test_store_round_trip(spark, documents, vocabulary, scratch):
    path, folder = vocabulary("word_bpe_49k.json"), scratch + "/store"
    library = Tokenizer.from_file(path)
    docs = [(i * 7 % 1009 - 50, t) for i, t in texts()]
    token_store.write_store(documents(docs).repartition(4), path, folder, 2)
    got = {r.doc_id: tuple(r)[1:] for r in token_store.read_summary(spark, folder).collect()}
    start = 0
    for i, text in sorted(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)[:80]
        start += len(ids)
    assert token_store.lookup(spark, folder, docs[9][0]) == [*library.encode(docs[9][1], add_special_tokens=False).ids, 2]
    assert token_store.lookup(spark, folder, 10**9) is None


def test_store_of_repeated_keys_and_no_rows(spark, documents, vocabulary, scratch):
    path = vocabulary("word_bpe_49k.json")
    token_store.write_store(documents([(1, "a"), (1, "b c"), (2, "d")]).coalesce(1), path, scratch + "/repeated", 2)
    rows = token_store.read_summary(spark, scratch + "/repeated").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in rows) == [(1, 2), (1, 3), (2, 2)]
    token_store.write_store(documents([]), path, scratch + "/none", 2)
    assert token_store.read_summary(spark, scratch + "/none").collect() == []


def test_index_is_minimal_and_rejects_other_keys():
    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 5000))
    seeds, slots = token_store.build_index(keys)
    assert len(slots) == len(keys)
    assert np.array_equal(token_store.find(keys, seeds, slots), np.arange(len(keys)))
    assert (token_store.find(keys + 1, seeds, slots) >= 0).sum() == 0
