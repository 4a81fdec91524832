"""Names that share their words, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from partymerge.plans import matching
from partymerge.plans.matching import party_name_token_matches


def _expected(names, part, whole):
    words = {n: set(n.split(" ")) for n in names}
    out = set()
    for a in words:
        for b in words:
            if a < b and len(words[a] & words[b]) * whole >= len(words[a] | words[b]) * part:
                out.add((a, b, len(words[a] & words[b]), len(words[a] | words[b])))
    return out


@pytest.mark.parametrize("share", [(4, 5), (1, 2), (9, 10)])
def test_all_pairs_are_found(spark, share):
    """Made-up names from few words, some in most names, so that many pairs lie at or next to the limit."""
    rnd = random.Random(4)
    words = ["bank", "of", "trade", *(f"w{i}" for i in range(12)), "ärzte", "b.v."]
    names = {" ".join(rnd.choice(words[:3]) if rnd.random() < 0.4 else rnd.choice(words) for _ in range(rnd.randrange(1, 13)))
             for _ in range(500)}
    names |= {"a b c d", "d c b a", "a a b c d", "a b c d e", "a b c d e f"}
    rows = [(n.upper().replace(" ", "  ") + " ",) for n in names] + [(None,), ("  ",)] + [(n,) for n in list(names)[:20]]
    got = [tuple(r) for r in party_name_token_matches(spark.createDataFrame(rows, "customer_name string"), share).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _expected(names, *share)


def test_no_names(spark):
    assert party_name_token_matches(spark.createDataFrame([(None,)], "customer_name string")).count() == 0


def test_only_names_and_single_words_travel_as_text(spark, monkeypatch):
    """Word sets and the words in them are numbers in every table that the joins read."""
    texts, store = set(), matching.materialize

    def noted(df, label):
        texts.update(column for column, kind in df.dtypes if "string" in kind)
        return store(df, label)
    monkeypatch.setattr(matching, "materialize", noted)
    names = spark.createDataFrame([("A b c d",), ("d c b a",), ("a  b c d e",), ("x",), (None,)], "customer_name string")
    assert sorted(map(tuple, party_name_token_matches(names).collect())) == [
        ("a b c d", "a b c d e", 4, 5), ("a b c d", "d c b a", 4, 4), ("a b c d e", "d c b a", 4, 5)]
    assert texts == {"name", "word"}
