"""Rearranged texts against the rule written out for one text, and texts restored from them."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from partymerge.llm.fill_in_middle import Markers, fill_in_middle, restore_texts


def _expected(doc_id, text, percent, spm_percent, markers):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in markers) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    p, s, m = markers
    if h4 % 100 < spm_percent:
        return len(lines), "spm", len(prefix), len(middle), s + suffix + p + prefix + m + middle
    return len(lines), "psm", len(prefix), len(middle), p + prefix + s + suffix + m + middle


@pytest.mark.parametrize("percent, spm_percent, markers", [
    (100, 50, Markers()), (60, 100, Markers()), (100, 0, Markers("<|prefix|>", "<|sfx|>", "<|m|>"))])
def test_matches_the_rule_and_restores(spark, documents, percent, spm_percent, markers):
    rnd = random.Random(5)
    # Made-up texts with parts of markers at the cuts, whole markers, and characters of several bytes.
    pieces = ["\n", "\n\n", "<", "<P", "S>", "a<\n", ">x\n", "ä", "中\n", "😀", "<M\n", "M>"]
    rows = {i: t for i, t, *_ in documents}
    rows |= {1000 + i: "".join(rnd.choice(pieces) for _ in range(rnd.randrange(14))) for i in range(300)}
    rows |= {2000: "a <P> b\n", 2001: "\n", 2002: "one\ntwo<M>", None: "no\nid\n"}
    df = spark.createDataFrame([(i, t, 5) for i, t in rows.items()], "doc_id long, text string, form int").repartition(3)
    moved = fill_in_middle(df, percent=percent, spm_percent=spm_percent, markers=markers)
    got = {r.doc_id: tuple(r)[1:] for r in moved.collect()}
    assert got == {i: _expected(i, t, percent, spm_percent, markers) for i, t in rows.items()}
    assert {r.doc_id: r.restored for r in restore_texts(moved, markers).collect()} == {i: t or "" for i, t in rows.items()}


def test_no_rows(no_documents):
    assert restore_texts(fill_in_middle(no_documents)).count() == 0
