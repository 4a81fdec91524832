"""Language and quality models on held-out documents and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from partymerge.llm import language
from partymerge.llm.language import document_languages, identify_language, train_language_model
from partymerge.llm.quality import document_quality, score_quality, train_quality_model
from tests.conftest import data_dir


def test_held_out_languages(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out and lang is not null")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right[0] > 0.95 and right[1] > 150


def test_held_out_quality(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = document_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null")
    right = found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")), F.count(F.lit(1))).first()
    assert right[0] > 0.95 and right[1] > 60


def test_odd_texts_and_missing_labels(spark, frame, documents, no_documents):
    model = train_language_model(frame)
    got = {r.doc_id: r for r in identify_language(frame, model, ("source",)).collect()}
    assert {i: (r.text, r.source) for i, r in got.items()} == {i: (t, s) for i, t, _, s, _ in documents}
    assert [got[i].lang_pred for i in range(4)] == ["und", "und", "und", got[3].lang_pred] and got[3].lang_pred in ("en", "de")
    assert all(0 <= r.lang_score <= 1 for r in got.values())
    assert train_language_model(no_documents) is None
    assert {r.lang_pred for r in identify_language(frame, None).collect()} == {"und"}
    assert identify_language(no_documents, model).count() == 0

    labelled = frame.withColumn("quality", F.when(F.col("doc_id") % 5 > 0, (F.col("doc_id") % 2).cast("int")))
    weights, offset = train_quality_model(labelled)
    scores = {r.doc_id: r.score for r in score_quality(frame, weights, offset).collect()}
    assert len(scores) == len(documents) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2]
    weights, offset = train_quality_model(labelled.where("false"))
    assert {r.score for r in score_quality(frame, weights, offset).collect()} == {0.5}


@pytest.mark.parametrize("at_once", [3, 10, 1 << 21])
def test_language_scores_add_up_every_ngram(monkeypatch, at_once):
    monkeypatch.setattr(language, "SCORED_AT_ONCE", at_once)
    rnd = np.random.default_rng(5)
    model = language.LanguageModel(["a", "b", "c"], rnd.random((language.BUCKETS, 3), dtype=np.float32), rnd.random(3))
    characters, starts = rnd.integers(32, 500, 40).astype(np.uint32), np.array([0, 1, 2, 25, 39, 40])
    expected = [model.priors + sum(model.ngrams[language.ngrams(characters[i:i + n], n)[0]].astype(float)
                                   for i in range(low, high) for n in language.ORDERS)
                for low, high in zip(starts, starts[1:])]
    assert model.scores(characters, starts) == pytest.approx(np.array(expected), rel=1e-5)
