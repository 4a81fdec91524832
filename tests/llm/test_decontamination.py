"""Edited benchmark items are found exactly when within their error budget."""

from __future__ import annotations

import random

from partymerge.llm import decontamination
from partymerge.llm.decontamination import Matcher, Pattern, find_benchmark_items, normal_form
from tests.llm.conftest import DOCUMENTS


def _distance(item, text):
    """Smallest edit distance of ``item`` to any stretch of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def _edit(rnd, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rnd.randrange(len(text))
        text[at:at + rnd.choice([0, 1])] = rnd.choice(["", "q", "é"])
    return "".join(text)


def test_matches_are_those_of_the_full_table():
    rnd = random.Random(11)
    letters = "abcde fgh"
    for _ in range(150):
        item = normal_form("".join(rnd.choice(letters) for _ in range(rnd.choice([30, 70]))))
        edits = rnd.randrange(0, 9)
        text = normal_form("".join(rnd.choice(letters) for _ in range(50)) + _edit(rnd, item, edits) + " tail of it")
        found = Matcher([(1, item)], 0.08).find(text)
        distance = _distance(item, text)
        assert bool(found) == (distance <= int(len(item) * 0.08))
        if found:
            assert min(f[1] for f in found) == distance
            _, own, start, end = min(found, key=lambda f: f[1])
            assert _distance(item, text[start:end]) == own


def test_distance_is_exact():
    rnd = random.Random(5)
    for _ in range(100):
        item, text = ("".join(rnd.choice("ab c") for _ in range(n)) for n in (12, 40))
        pattern = Pattern(1, item, 1.0)
        assert pattern.find(text)[0] == _distance(item, text)


def test_odd_documents_and_items(spark, frame, documents, no_documents, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_CHARACTERS", 60)
    # Made-up items: one quoted with other case and spacing, one repeated, and null, empty and unused ones.
    items = [(1, "What is the colour of the sky at noon?"), (2, None), (3, ""), (4, "An item that no document quotes at all."),
             (5, "What is the colour of the sky at noon?"), (None, "Which number follows after the number seven?")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [*documents, (900, "So: WHAT is  the colour\nof the sky at noon? Blue. " * 2, None, None, 0),
            (901, "Which number follow after the number seven?", None, None, 0)]
    got = find_benchmark_items(spark.createDataFrame(rows, DOCUMENTS), benchmark).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.distance) for r in got) == [(900, 1, 0), (900, 1, 0), (901, 0, 1)]
    assert find_benchmark_items(no_documents, benchmark).count() == 0
    assert find_benchmark_items(frame, benchmark.where("text is null")).count() == 0
