"""Licence texts and notices in documents, found with a suffix automaton.

The automaton holds every word sequence of all templates and phrases.  A text
streams through it word by word; at each word it gives the longest run of
words ending there that occurs in any template (the matching statistics).

* A phrase stands wherever it is a suffix of that run.
* Runs of ``SEED_WORDS`` or more are placed in their templates, and runs that
  follow each other in text and template are chained.  A chain fits by the
  words it covers, compared with the template's words and those that the text
  puts between; a template counts as found from a fit of ``MIN_COVERED``, so
  notices with changed names, years or lines are found as well.
* Licences differ by few words, and these may forbid what another one allows.
  So of the chains that share a place in the text only the best one counts.

Words are lower-case letters, digits and non-ASCII characters.  Only words of
the templates matter, so the automaton runs only over stretches of those.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.textbytes import ALPHANUMERIC, find_words, hash_ranges, text_slices

#: Phrases that name a licence, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening notices of common licences, and the label each gives.
TEMPLATES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
           "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
           "Software",
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
              "compliance with the License. You may obtain a copy of the License at",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
           "option) any later version.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
           "the following conditions are met",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
            "your option) any later version.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
            "your option) any later version.",
    "ecl": "Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file except "
           "in compliance with the License. You may obtain a copy of the License at",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
                   "License",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all-rights-reserved": "All rights reserved",
}

SEED_WORDS = 3
MIN_COVERED = 0.6
#: Words that a chain may skip in the text between two runs.
MAX_GAP = 12


def words_of(text: str) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


@dataclass
class State:
    """Word sequences that end at the same places; ``length`` is that of the longest."""

    length: int
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Every place of the sequence: its template and the word after it.
    places: set[tuple[int, int]] = field(default_factory=set)
    #: Lengths and numbers of the phrases that end here.
    phrases: tuple[tuple[int, int], ...] = ()


class LicenceAutomaton:
    """Generalised suffix automaton of the templates' and phrases' words."""

    def __init__(self, templates: dict[str, str], phrases: dict[str, str]):
        self.labels = list(templates)
        self.phrase_labels = list(phrases.values())
        texts = [words_of(t) for t in [*templates.values(), *phrases]]
        self.lengths = [len(t) for t in texts]
        self.shortest = min([SEED_WORDS, *self.lengths[len(templates):]])
        numbers = {w: i + 1 for i, w in enumerate(sorted({w for t in texts for w in t}))}
        buffer = np.frombuffer(b"".join(numbers) + bytes(8), dtype=np.uint8)
        ends = np.cumsum([len(w) for w in numbers])
        hashes = hash_ranges(buffer, ends - [len(w) for w in numbers], ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.arange(1, len(numbers) + 1)[order]
        self.states = [State(0)]
        for t, text in enumerate(texts):
            last = 0
            for end, word in enumerate(text, start=1):
                last = self._extend(last, numbers[word])
                self.states[last].places.add((t, end))
        by_length = sorted(range(1, len(self.states)), key=lambda s: -self.states[s].length)
        for s in by_length:
            self.states[self.states[s].link].places |= self.states[s].places
        for p, text in enumerate(texts[len(templates):]):
            at = 0
            for word in text:
                at = self.states[at].next[numbers[word]]
            self.states[at].phrases += ((len(text), p),)
        for s in reversed(by_length):
            self.states[s].phrases += self.states[self.states[s].link].phrases

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None and states[known].length == states[last].length + 1:
            return known
        if known is None:
            states.append(State(states[last].length + 1))
            new = len(states) - 1
        at = last
        while at != -1 and word not in states[at].next:
            states[at].next[word] = new
            at = states[at].link
        if at == -1:
            states[new].link = 0
            return new
        below = states[at].next[word]
        if states[below].length != states[at].length + 1:
            states.append(State(states[at].length + 1, states[below].link, dict(states[below].next)))
            copy = len(states) - 1
            states[below].link = copy
            while at != -1 and states[at].next.get(word) == below:
                states[at].next[word] = copy
                at = states[at].link
            below = copy
        if known is not None:
            return below
        states[new].link = below
        return new

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word by its hash; 0 for words that no template has."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], 0)

    def scan(self, words: list[int], first: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Phrases (start, phrase) and long runs (end, length, state) in a stretch of template words."""
        states, at, length = self.states, 0, 0
        hits, runs = [], []
        for i, word in enumerate(words, start=first + 1):
            before = at, length
            while at and word not in states[at].next:
                at = states[at].link
                length = states[at].length
            to = states[at].next.get(word)
            at, length = (to, length + 1) if to is not None else (0, 0)
            if length != before[1] + 1 and before[1] >= SEED_WORDS:
                runs.append((i - 1, before[1], before[0]))
            for size, phrase in states[at].phrases:
                if size <= length:
                    hits.append((i - size, phrase))
        if length >= SEED_WORDS:
            runs.append((first + len(words), length, at))
        return hits, runs

    def covered(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, float, int, int]]:
        """The best chains that share no word of the text: template, fit, and first and last word in the text."""
        found: list[tuple[int, float, int, int]] = []
        open_: dict[int, list[tuple[int, int, int, int]]] = {}
        for end, length, state in runs:
            start = end - length
            for t, place in sorted(self.states[state].places):
                if t >= len(self.labels):
                    continue
                chain = (length, start, end, place)  # words covered, first and after last in the text, after last in the template
                live = [c for c in open_.get(t, ()) if start - c[2] <= MAX_GAP]
                for words, first, last, at in live:
                    fresh = min(place - max(place - length, at), end - max(start, last))
                    if place > at and fresh > 0 and words + fresh > chain[0]:
                        chain = (words + fresh, first, end, place)
                open_[t] = [*live, chain]
                words, first, last, _ = chain
                found.append((t, words / (self.lengths[t] + last - first - words), first, last - 1))
        best: list[tuple[int, int, int, float]] = []  # in the order of the text
        for t, fit, first, last in sorted(found, key=lambda c: (-c[1], c[2] - c[3], c[2], c[0])):
            at = bisect(best, (first,))
            if (at == 0 or best[at - 1][1] < first) and (at == len(best) or best[at][0] > last):
                best.insert(at, (first, last, t, fit))
        return [(t, fit, first, last) for first, last, t, fit in best]


_RESULT = ("doc_id long, n_words long, phrases array<struct<word: long, label: string>>, "
           "spans array<struct<label: string, first: long, last: long, covered: double>>")


def _scan(automaton: LicenceAutomaton):
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()),
                        ("phrases", pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))),
                        ("spans", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()),
                                                      ("last", pa.int64()), ("covered", pa.float64())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                low = texts.lowered()
                words = find_words(low, ALPHANUMERIC)
                numbers = automaton.number(hash_ranges(low.data, words.start, words.end))
                text = words.text_of_each()
                known = numbers > 0
                # Stretches of template words within one text that are long enough for a phrase or a run.
                joined = np.r_[False, known[1:] & known[:-1] & (text[1:] == text[:-1]), False] if len(text) else np.zeros(1, dtype=bool)
                starts, ends = np.flatnonzero(known & ~joined[:-1]), np.flatnonzero(known & ~joined[1:]) + 1
                enough = ends - starts >= automaton.shortest
                starts, ends = starts[enough], ends[enough]
                phrases: list[list] = [[] for _ in range(texts.count)]
                runs: list[list] = [[] for _ in range(texts.count)]
                for a, b in zip(starts.tolist(), ends.tolist()):
                    i = text[a]
                    hits, long = automaton.scan(numbers[a:b].tolist(), a - int(words.first[i]))
                    phrases[i] += [{"word": w, "label": automaton.phrase_labels[p]} for w, p in hits]
                    runs[i] += long
                spans = [[{"label": automaton.labels[t], "first": a, "last": b, "covered": share}
                          for t, share, a, b in automaton.covered(own)] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(np.diff(words.first)),
                     pa.array(phrases, schema.field(2).type), pa.array(spans, schema.field(3).type)], schema=schema)
    return run


def scan_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence phrases and template spans of every document's whole text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``phrases`` (first
    word and label of each place) and ``spans`` (places where a run of
    ``SEED_WORDS`` words or more stands: the template that fits best, its first
    and last word in the text, and the fit).  A null text counts as empty.
    """
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_scan(LicenceAutomaton(templates, phrases)), _RESULT))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of licence phrases, and the labels of phrases and covered templates."""
    found = scan_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.array_sort(F.array_distinct("phrases.label"))
    own = F.array_distinct(F.filter("spans", lambda s: s["covered"] >= MIN_COVERED)["label"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrases.label", own)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"))
