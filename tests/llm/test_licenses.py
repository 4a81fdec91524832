"""Phrase places against a direct search; template spans in edited notices."""

from __future__ import annotations

import random
import re

from partymerge.llm.licenses import PHRASES, TEMPLATES, LicenceAutomaton, scan_licences, words_of
from tests.llm.conftest import DOCUMENTS


def _places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                              if words[i:i + len(phrase.split())] == phrase.split())


def test_phrases_match_direct_search(spark, frame, documents, no_documents):
    rnd = random.Random(6)
    words = [*{w for t in [*TEMPLATES.values(), *PHRASES] for w in t.split()}, "MIT", "É", "x-y"]
    # Made-up mixtures of licence words and phrases.
    texts = [" ".join(rnd.choice([rnd.choice(words), rnd.choice(list(PHRASES)).upper()]) for _ in range(60)) for _ in range(80)]
    rows = [*documents, *((1000 + i, t, None, None, 0) for i, t in enumerate(texts))]
    got = {r.doc_id: (r.n_words, sorted((p.word, p.label) for p in r.phrases))
           for r in scan_licences(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {i: _places(t) for i, t, *_ in rows}
    assert scan_licences(frame).count() == len(documents)
    assert scan_licences(no_documents).count() == 0


def test_template_spans(spark):
    mit = TEMPLATES["mit"]
    # A made-up document that quotes a notice with two changed words.
    text = "Notes first. " + mit.replace("free of charge", "at no charge").replace("merge,", "combine,") + " Then more."
    rows = [(1, text, None, None, 0), (2, "All rights reserved.", None, None, 0), (3, "the rights to use", None, None, 0)]
    got = {r.doc_id: {s.label: s for s in r.spans} for r in scan_licences(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert 0.85 < got[1]["mit"].covered <= 1
    assert got[1]["mit"].first == 2 and got[1]["mit"].last == 1 + len(words_of(mit))
    assert got[2]["all-rights-reserved"].covered == 1
    assert max(s.covered for s in got[3].values()) < 0.2


def _labels(automaton, text):
    """Label, fit and words of each span, taking unknown words as 0 as the scan of documents does."""
    known = {w for t in [*TEMPLATES.values(), *PHRASES] for w in words_of(t)}
    numbers = {w: i + 1 for i, w in enumerate(sorted(known))}
    words, runs, at = [numbers.get(w, 0) for w in words_of(text)], [], 0
    for i, word in enumerate([*words, 0]):
        if word == 0:
            runs += automaton.scan(words[at:i], at)[1]
            at = i + 1
    return [(automaton.labels[t], fit, first, last) for t, fit, first, last in automaton.covered(runs)]


def test_notices_with_added_words_are_found_and_measured():
    """Each notice, twice in a text, with made-up words put between runs of it."""
    rnd, automaton = random.Random(3), LicenceAutomaton(TEMPLATES, PHRASES)
    for label, template in TEMPLATES.items():
        own = [w.decode() for w in words_of(template)]
        for _ in range(20):
            cuts = sorted(rnd.sample(range(3, len(own) - 2, 3), min(3, len(range(3, len(own) - 2, 3)))))
            added = [rnd.randrange(1, 3) for _ in cuts]
            text = list(own)
            for cut, n in reversed(list(zip(cuts, added))):
                text[cut:cut] = ["qqq"] * n
            found = _labels(automaton, " ".join([*own, *["zzz"] * 20, *text, "zzz"]))
            fit = len(own) / (len(own) + sum(added))
            assert found == [(label, 1.0, 0, len(own) - 1), (label, fit, len(own) + 20, len(own) + 19 + len(text))]


def test_licences_that_differ_by_few_words(spark):
    notices = {
        "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "agpl": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version.",
        "lgpl": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
                "version 2.1 of the License, or (at your option) any later version.",
        "ecl": "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License.",
        "gpl": TEMPLATES["gpl"], "cc-by": TEMPLATES["cc-by"]}
    rows = [(i, text, None, None, 0) for i, text in enumerate(notices.values())]
    got = {r.doc_id: {s.label for s in r.spans if s.covered >= 0.6} for r in scan_licences(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {i: {label} for i, label in enumerate(notices)}


def test_phrase_of_one_word(spark):
    rows = [(1, "under copyleft terms", None, None, 0), (2, "copyleft", None, None, 0), (3, "none", None, None, 0)]
    found = scan_licences(spark.createDataFrame(rows, DOCUMENTS), phrases={"copyleft": "free"}).collect()
    assert {r.doc_id: [(p.word, p.label) for p in r.phrases] for r in found} == {1: [(1, "free")], 2: [(0, "free")], 3: []}


def test_matching_statistics_match_direct_search():
    templates = {"a": "x y z x y", "b": "y z z y x x"}
    automaton = LicenceAutomaton(templates, {"z x": "p", "x": "q"})
    names = sorted({w for t in [*templates.values(), "z x"] for w in t.split()})
    texts = [t.split() for t in [*templates.values(), "z x"]]
    rnd = random.Random(1)
    for _ in range(200):
        text = [rnd.choice(names) for _ in range(12)]
        hits, _ = automaton.scan([names.index(w) + 1 for w in text], 0)
        assert sorted(hits) == sorted([(i, 0) for i in range(11) if text[i:i + 2] == ["z", "x"]]
                                      + [(i, 1) for i in range(12) if text[i] == "x"])
        state = length = 0
        for i, word in enumerate(text):
            longest = max(n for n in range(i + 2) if any(text[i + 1 - n:i + 1] == t[k:k + n] for t in texts for k in range(len(t) + 1)))
            while state and names.index(word) + 1 not in automaton.states[state].next:
                state = automaton.states[state].link
                length = automaton.states[state].length
            state, length = automaton.states[state].next[names.index(word) + 1], length + 1
            assert length == longest
