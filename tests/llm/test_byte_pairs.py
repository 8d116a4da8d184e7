"""Byte-level BPE ids compared with the tokenizers library on whole texts, and the way back to the text."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabtrace.llm import byte_pairs
from tests.llm.test_tokens import texts


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_ids_and_text_match_library(documents, path):
    library = Tokenizer.from_file(path)
    rows = [*texts(), (0, "the same id again")]
    encoded = byte_pairs.encode(documents(rows).withColumn("ids", F.lit("another column")), path)
    got = sorted((r.doc_id, r.text, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in byte_pairs.decode(encoded, path).collect())
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, library.decode(ids, skip_special_tokens=False), len(ids), ids))
    assert got == sorted(want)


def test_empty_table_and_null_ids(documents, path):
    assert byte_pairs.encode(documents([]), path).collect() == []
    encoded = byte_pairs.encode(documents([(1, "a")]), path).withColumn("ids", F.lit(None).cast("binary"))
    assert [r.text for r in byte_pairs.decode(encoded, path).collect()] == [None]


def test_full_table_of_known_parts_changes_no_ids(path, monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_PARTS", 2)
    with open(path, encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    library, text = Tokenizer.from_file(path), "one two three four three two one"
    assert np.frombuffer(pairs.encode(text), "<u4").tolist() == library.encode(text).ids
    assert len(pairs.known) == 2


def test_ids_that_form_no_character(path):
    with open(path, encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    assert pairs.decode(np.array([pairs.first[0xE2]], "<u4").tobytes()) == "�"
