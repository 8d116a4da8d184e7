"""Word tables give the same values whether they keep, hold back or drop words."""

import os
import random

import numpy as np
import pytest

from cabtrace.llm import pieces, token_store
from cabtrace.llm.ragged import WordTable, gather


def requests():
    """Lists of words that share most of them, and then lists of others."""
    rng = random.Random(7)
    for first in (0, 0, 0, 0, 500, 500):
        yield [f"word{first + int(rng.expovariate(0.1))}".encode() for _ in range(200)]


def test_values_do_not_depend_on_the_limit():
    table, sizes = WordTable(lambda words: np.array([[int(w[4:]), len(w)] for w in words]).reshape(-1, 2), limit=45), []
    for words in requests():
        assert table(words).tolist() == [[int(w[4:]), len(w)] for w in words]
        sizes.append(len(table.index))
    assert len(set(sizes)) > 1


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json"])
def test_runs_of_ids_do_not_depend_on_the_limit(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as file:
        content = file.read()
    make = (lambda: pieces.PieceModel(content)) if name.endswith("model") else (lambda: token_store.Encoder(content.decode()))
    small, large = make(), make()
    small.table.limit = 45
    for words in requests():
        found = []
        for model in (small, large):
            rows = model.table(words)
            flat = model.flat if isinstance(model.flat, np.ndarray) else model.flat[0]
            found.append(gather(flat, rows[:, 0].astype(np.int64), rows[:, 1].astype(np.int64)).tolist())
        assert found[0] == found[1]
