"""Links and components of embeddings against all cosines in double precision."""

from __future__ import annotations

import numpy as np

from partymerge.llm import vector_dedup
from partymerge.llm.vector_dedup import linked_pairs, near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int, block int, first_id int"


def _expected(rows, threshold=0.9):
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v, *_ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: 0 for i, *_ in rows}
    group = {i: i for i, *_ in rows}
    pairs = [(i, j) for i in good for j in good if i < j and len(good[i]) == len(good[j])
             and good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j]) >= threshold]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return {i: (links[i], group[i], group[i] == i) for i in links}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 40)
    rnd = np.random.default_rng(8)
    centres = rnd.normal(size=(30, 16))
    vectors = [(centres[rnd.integers(30)] + rnd.normal(size=16) * rnd.choice([0.05, 0.3])).tolist() for _ in range(200)]
    vectors += [vectors[3]] * 20
    vectors += [None, [], [0.0] * 16, [None, 1.0], [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1]]
    rows = [(i, v, None, 0, 0) for i, v in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, VECTORS).repartition(4)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _expected(rows)
    assert len(got) == len(rows)


def test_bounds_never_miss_a_pair_at_the_threshold():
    rnd = np.random.default_rng(1)
    a = rnd.normal(size=(300, 48))
    b = a + rnd.normal(size=a.shape) * 0.48
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    found = {p for i, j in linked_pairs(a, b, 0.9) for p in zip(i.tolist(), j.tolist())}
    exact = np.einsum("ik,jk->ij", a, b) >= 0.9
    assert found == set(zip(*(x.tolist() for x in np.nonzero(exact)))) and 30 < len(found) < 300


def test_tables_without_usable_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    rows = near_duplicate_vectors(spark.createDataFrame([(5, None, None, 0, 0)], VECTORS)).collect()
    assert [tuple(r) for r in rows] == [(5, 0, 5, True)]
