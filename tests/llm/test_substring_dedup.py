"""Removed words against a direct reading of the rule on small windows and full ones."""

from __future__ import annotations

import pytest

from partymerge.llm.substring_dedup import remove_repeats, repeated_spans
from tests.llm.conftest import DOCUMENTS


def _expected(documents, window):
    words = {i: [w for w in (t or "").replace("\n", " ").replace("\t", " ").split(" ") if w] for i, t, *_ in documents}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at:at + window]), i)
    out = {}
    for i, own in words.items():
        gone = [False] * len(own)
        for at in range(len(own) - window + 1):
            if first[tuple(own[at:at + window])] < i:
                gone[at:at + window] = [True] * window
        out[i] = (len(own), sum(gone), [w for w, g in zip(own, gone) if not g])
    return out


@pytest.mark.parametrize("window", [50, 12])
def test_removed_words_match_the_rule(frame, documents, window):
    documents = [d for d in documents if len(d[1] or "") < 60_000]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text.split()) for r in
           remove_repeats(frame.where("length(text) < 60000 or text is null"), window).collect()}
    expected = _expected(documents, window)
    assert got == expected
    assert any(removed for _, removed, _ in expected.values())


@pytest.mark.parametrize("part_windows", [0, 40, 100_000])
def test_parts_of_any_size_give_the_same_repeats(frame, documents, part_windows):
    documents = [d for d in documents if len(d[1] or "") < 60_000]
    gone = {}
    for r in repeated_spans(frame.where("length(text) < 60000"), 30, part_windows).collect():
        gone.setdefault(r.doc_id, set()).update(range(r.first_word, r.first_word + r.words))
    assert {i: len(words) for i, words in gone.items()} == {
        i: removed for i, (_, removed, _) in _expected(documents, 30).items() if removed}


def test_text_between_kept_words_stays(spark):
    # Made-up passage of 60 words that the second document quotes in the middle.
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage, None, None, 0), (2, f"New\n\tstart  {passage} the  end ", None, None, 0), (3, None, "x", "y", 0)]
    got = remove_repeats(spark.createDataFrame(rows, DOCUMENTS), keep=("lang", "n_chars")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed, r.lang) for r in got if r.text) == [
        (1, passage, 0, None), (2, "New\n\tstart  the  end ", 60, None)]
    assert [(r.text, r.n_words, r.lang) for r in got if r.lang] == [("", 0, "x")]


def test_passage_that_one_document_repeats_at_many_places(spark):
    # Made-up documents: the second holds the first one's passage twenty times, each time with the same words around it.
    passage = [f"w{i}" for i in range(70)]
    rows = [(1, " ".join(["a", *passage, "b"]), None, None, 0), (2, " ".join(["c", *passage, "d"] * 20), None, None, 0)]
    got = {r.doc_id: (r.n_removed, r.text) for r in remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {1: (0, rows[0][1]), 2: (1400, "c d " * 19 + "c d")}


def test_very_long_periodic_text_and_empty_table(spark, no_documents):
    rows = [(1, "again " * 30_000, None, None, 0), (2, "again " * 70, None, None, 0)]
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {1: (30_000, 0), 2: (70, 70)}
    assert remove_repeats(no_documents).count() == 0
