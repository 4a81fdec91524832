"""Made-up documents for the text operators: copies, edits, odd and empty texts."""

from __future__ import annotations

import os
import random

import pytest

# Python workers of a local session import the library from where the tests do.
os.environ["PYTHONPATH"] = os.pathsep.join(
    [os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))), os.environ.get("PYTHONPATH", "")])

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    """Random word sequences in which some texts copy, edit or quote earlier ones."""
    rnd = random.Random(seed)
    words = [f"{rnd.choice('abcdefgh')}{rnd.choice(['on', 'ér', 'ing', 'u'])}{i}" for i in range(vocabulary)]
    texts: list[str] = []
    for i in range(count):
        own = [rnd.choice(words) for _ in range(rnd.choice([1, 3, 40, 90, 260]))]
        if texts and rnd.random() < 0.4:
            other = rnd.choice(texts).split()
            if rnd.random() < 0.5:
                own = list(other)
                if rnd.random() < 0.6 and own:
                    own[rnd.randrange(len(own))] = rnd.choice(words)
            else:
                at = rnd.randrange(len(own) + 1)
                own[at:at] = other[rnd.randrange(len(other)):][:120]
        texts.append(rnd.choice([" ", "\n", "  "]).join(own))
    return texts


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of documents with nulls, empty and very long texts, repeats and clashing extra columns."""
    texts = [None, "", " \t\n", "one", *made_up_texts(7, 120), "again " * 30_000, "x" * 50_000]
    rows = [(i, t, None if i % 7 == 0 else ["en", "de"][i % 2], None if i % 5 == 0 else f"s{i % 3}", len(t or ""))
            for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def frame(spark, documents):
    from pyspark.sql import functions as F
    extra = {c: F.lit(1) for c in ("fingerprint", "owner", "branch", "shard", "position", "_part", "size")}
    return spark.createDataFrame(documents, DOCUMENTS).repartition(5).withColumns(extra)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
