"""Every stage keeps clean documents and removes what it is for."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import DOCUMENTS


def _prose(rnd, count):
    return " ".join(rnd.choice(["ra", "lo", "mi", "ten"]) + rnd.choice(["der", "ging", "s", "al"]) + str(rnd.randrange(900))
                    for _ in range(count))


def test_all_stages(spark, tmp_path):
    rnd = random.Random(4)
    # Made-up documents: clean ones, an exact copy, a quoted passage, a benchmark leak and texts without letters.
    clean = [(i, _prose(rnd, 120), "en" if i % 2 else "de", None if i == 3 else "s", 1) for i in range(20)]
    item = "Which of the made-up rivers flows through the invented valley of stones?"
    passage = clean[1][1]
    rows = [*clean, (30, clean[2][1], "de", "s", 1), (31, _prose(rnd, 60) + " " + passage + " " + _prose(rnd, 60), "en", "s", 1),
            (32, _prose(rnd, 80) + " " + item, "en", "s", 1), (33, "12 ... 34", None, "s", 1), (34, None, None, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert set(range(20)) <= set(kept[name])
    assert {33, 34}.isdisjoint(kept["language"]) and {30, 31, 32} <= set(kept["language"])
    assert 30 not in kept["near duplicates"] and {31, 32} <= set(kept["near duplicates"])
    assert len(kept["repeated passages"][31].split()) == 120
    assert set(kept["benchmark passages"]) == {*range(20), 31}
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {*range(20), 31}


def test_stages_take_empty_tables(spark, no_documents, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_documents, str(tmp_path)).count() == 0
