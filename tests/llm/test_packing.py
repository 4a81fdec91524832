"""Token ids against the tokenizer on whole texts; every id in one place; little padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from partymerge.llm.packing import best_pattern, pack_documents, solve_patterns
from tests.llm.conftest import DOCUMENTS


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _check(rows, documents, tokenizer):
    encode = Tokenizer.from_file(tokenizer)
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    assert set(pieces) == {i for i, *_ in documents}
    for i, text, *_ in documents:
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    return 1 - sum(r.length for r in rows) / (2048 * len(sequences))


def test_odd_documents(spark, frame, documents, tokenizer, no_documents):
    _check(pack_documents(frame, tokenizer).collect(), documents, tokenizer)
    assert pack_documents(no_documents, tokenizer).count() == 0
    # Made-up texts with marks, digits, combining characters, other white space and the tokenizer's own marks.
    texts = ["It's 2024!! l'été ,,a.b ΑΣ Σ İx", "é H̱  a b\x1cc   d", "a<|endoftext|>b <| c", "𝒳y 漢字かな don't"]
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    _check(pack_documents(spark.createDataFrame(rows, DOCUMENTS), tokenizer).collect(), rows, tokenizer)


def test_little_padding(spark, tokenizer):
    rnd = random.Random(2)
    rows = [(i, "word " * int(rnd.lognormvariate(5.5, 1)), None, None, 0) for i in range(3000)]
    assert _check(pack_documents(spark.createDataFrame(rows, DOCUMENTS), tokenizer).collect(), rows, tokenizer) < 0.02


def test_patterns_use_every_piece_once_and_come_near_the_bound():
    rnd = np.random.default_rng(4)
    for sizes, counts in ((np.array([7]), np.array([3])), (np.arange(5, 100, 5), rnd.integers(1, 5, 19)),
                          (np.arange(1, 257), (1 + 5000 * np.exp(-np.arange(256) / 40)).astype(int))):
        plan = solve_patterns(sizes, counts, 256)
        assert (sum(p * n for p, n in plan) == counts).all()
        assert all(p @ sizes <= 256 for p, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * (sizes @ counts) / 256


def test_patterns_of_equally_frequent_lengths_fill_every_sequence():
    plan = solve_patterns(np.arange(1, 257), np.full(256, 10 ** 6), 256)
    assert (sum(p * n for p, n in plan) == 10 ** 6).all()
    assert sum(n for _, n in plan) <= 1.002 * 10 ** 6 * 257 / 2


def test_knapsack_matches_enumeration():
    sizes, values = np.array([3, 5, 7]), np.array([4.0, 7.5, 9.9])
    value, pattern = best_pattern(sizes, values, 16)
    best = max(a * 4.0 + b * 7.5 + c * 9.9 for a in range(6) for b in range(4) for c in range(3) if 3 * a + 5 * b + 7 * c <= 16)
    assert value == pytest.approx(best) == pytest.approx(pattern @ values) and pattern @ sizes <= 16
