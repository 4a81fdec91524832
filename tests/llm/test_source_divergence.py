"""Differences between sources against a direct reading of the definition."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

import partymerge.llm.source_divergence as module
from partymerge.llm.source_divergence import source_divergence


def _expected(rows, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        documents[lang].update(set(words))
        counts[lang, source].update(words)
        counts[lang, None].update(words)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for name in (*names, None):
            size = sum(counts[lang, name][t] for t in kept)
            share[name] = {t: 1 + 10**9 * (counts[lang, name][t] + 5) // (size + 5 * len(kept)) for t in kept}
        for name in names:
            pairs = [(-sum(abs(share[name][t] - share[o][t]) for t in kept), o) for o in names if o != name]
            terms = [(share[None][t] - share[name][t], t) for t in kept
                     if counts[lang, name][t] and share[name][t] > share[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda i: (i[0], i[1].encode()))
                out |= {(lang, name, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)
                        if part == "pair" or rank <= top}
    return out


@pytest.mark.parametrize("sources_per_block, terms_per_block", [(64, 2048), (2, 5)])
def test_matches_the_definition(spark, documents, monkeypatch, sources_per_block, terms_per_block):
    monkeypatch.setattr(module, "SOURCES_PER_BLOCK", sources_per_block)
    monkeypatch.setattr(module, "TERMS_PER_BLOCK", terms_per_block)
    rnd = random.Random(1)
    rows = [*documents, (900, "Élan ÉLAN élan a1B _c", "xx", "only", 0), (901, None, "yy", "a", 0), (902, "", "yy", "b", 0)]
    rows += [(1000 + i, " ".join(rnd.choice("ab Bc cd de ef Fg gh hi ij 中文 ß".split()) for _ in range(9)) + " shared",
              "zz", f"s{i % 7}", 0) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = [tuple(r) for r in source_divergence(df.repartition(4), 4, 10).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows, 4, 10)


def test_no_documents(no_documents):
    assert source_divergence(no_documents).count() == 0


def test_shares_of_very_large_counts(spark):
    from pyspark.sql import functions as F
    values = [(10**12, 4 * 10**14, 10**7), (0, 5, 1), (9, 9, 1)]
    df = spark.createDataFrame(values, "count long, size long, terms long")
    got = [r[0] for r in df.select(module._share(F.col("count"), F.col("size"), F.col("terms"))).collect()]
    assert got == [1 + 10**9 * (c + 5) // (s + 5 * t) for c, s, t in values]
