"""Token ids against the tokenizer library, and texts restored from them."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from partymerge.llm.byte_bpe import Decoder, decode_tokens, encode_texts, merged_pair, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts() -> list[str | None]:
    """Made-up texts: several scripts, odd white space, repeated letters, bytes that no token joins."""
    rnd = random.Random(3)
    letters = "aaaeehllo  stnr'd\n\tÄéß中文字😀١²Ⅷ  \x1c\x00\U00020000\U000104b0͸#!-09"
    return [None, "", " ", "don't  we'LL", "a" * 700, "<|endoftext|>", " " * 300 + "x", "中" * 90,
            *("".join(rnd.choice(letters) for _ in range(rnd.choice([3, 30, 400]))) for _ in range(60)),
            "".join(rnd.choice("etaoin") for _ in range(3000))]


@pytest.mark.parametrize("file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
@pytest.mark.parametrize("known_words", [0, 40, 10_000])
def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, file, known_words):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = _texts()
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    encoded = encode_texts(rows.repartition(3), path, known_words=known_words)
    found = decode_tokens(encoded, path, ("doc_id", "tokens")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.tokens == library.encode_ordinary(text)
        assert bytes(row.data).decode() == text


def test_no_rows_and_no_tokens(spark, no_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert encode_texts(no_documents, path).count() == 0
    ids = spark.createDataFrame([(1, []), (2, None)], "doc_id long, tokens array<int>")
    assert {r.doc_id: r.data for r in decode_tokens(ids, path).collect()} == {1: b"", 2: None}
    with pytest.raises(KeyError):
        Decoder(path)([70_000])


def test_ranks_without_the_parts_of_a_token_are_refused():
    with pytest.raises(ValueError, match="token 3"):
        merged_pair(b"abc", {b"a": 0, b"b": 1, b"c": 2, b"abc": 3})
