"""Fingerprints against a bit-by-bit version; groups against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from partymerge.llm.simhash import close_pairs, fingerprint, near_duplicate_groups


def _fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[b] > group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b] = group[a]
                    changed = True
    return group


def test_fingerprints_and_groups_match_brute_force(frame, documents):
    expected = {i: _fingerprint(t) for i, t, *_ in documents}
    groups = _groups(expected)
    got = near_duplicate_groups(frame).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == expected
    assert {r.doc_id: r.component_id for r in got} == groups
    assert len(set(groups.values())) < len(groups)


def test_index_finds_every_close_pair():
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(300)}
    for v in list(values)[:150]:
        for _ in range(4):
            values.add(v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(1, 7))))
    values = np.array(sorted(values), dtype=np.uint64)
    expected = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= 4}
    found = [(max(p), min(p)) for a, b in close_pairs(values, 4) for p in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("total", [120, 1 << 24, 1 << 36])
def test_shared_fields_lose_no_link(spark, monkeypatch, total):
    from partymerge.llm import simhash
    monkeypatch.setattr(simhash, "GROUP_SIZE", 8)
    rnd = random.Random(9)
    base = [rnd.getrandbits(63) for _ in range(60)]
    prints = {i: v for i, v in enumerate(base + [v ^ (1 << rnd.randrange(62)) ^ (1 << rnd.randrange(62)) for v in base])}
    rows = spark.createDataFrame([(v, i) for i, v in prints.items()], "fingerprint long, first_doc long")
    links = simhash.link_fingerprints(rows, total).collect()
    assert {frozenset((r.a, r.b)) for r in links} == {frozenset((i, i + 60)) for i in range(60) if prints[i] != prints[i + 60]}


def test_empty_table(no_documents):
    assert near_duplicate_groups(no_documents).count() == 0


def test_short_texts():
    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("One  two") == xxhash.xxh64_intdigest(b"one two", 42)
