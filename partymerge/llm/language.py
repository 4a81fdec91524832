"""Language of documents by multinomial naive Bayes over character n-grams.

Training counts hashed n-grams for each language; the model is a matrix of log
probabilities with one row per n-gram bucket, small enough to send to every
task.  Scoring looks up the rows of all n-grams of many texts at once and adds
them up per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.samples import bounded_sample, held_out
from partymerge.llm.textbytes import text_slices

BUCKETS = 1 << 15
#: Lengths of the character n-grams.
ORDERS = (1, 2, 3)
#: Labelled documents that the model learns from at most (about).
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
SLICE_BYTES = 1 << 20
#: Log probabilities that scoring holds at a time: characters times languages.
SCORED_AT_ONCE = 1 << 21


def ngrams(characters: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character; the last ones run past the end."""
    code = np.zeros(len(characters), dtype=np.uint32)
    for i in range(order):
        code[:len(code) - i] = (code[:len(code) - i] ^ characters[i:]) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
    return (code * np.uint32(0x85EBCA6B) >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32)


def _characters(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lower-case characters of a slice of texts, and where each text begins; a blank stands before each text."""
    for texts in text_slices(column, SLICE_BYTES):
        own = [" " + column[texts.first + i].as_py().lower() if column[texts.first + i].is_valid else " "
               for i in range(texts.count)]
        joined = np.frombuffer("".join(own).encode("utf-32-le"), dtype=np.uint32)
        starts = np.zeros(len(own) + 1, dtype=np.int64)
        np.cumsum([len(t) for t in own], out=starts[1:])
        yield texts.first, joined, starts


@dataclass
class LanguageModel:
    """Log probability of every n-gram bucket in every language, and of the languages."""

    languages: list[str]
    ngrams: np.ndarray
    priors: np.ndarray

    def scores(self, characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log likelihood of each text in each language; works through blocks of characters, however long a text is."""
        total = np.zeros((len(starts) - 1, len(self.languages)))
        step = max(1, SCORED_AT_ONCE // len(self.languages))
        for low in range(0, len(characters), step):
            high = min(low + step, len(characters))
            block = np.zeros((high - low, len(self.languages)), dtype=np.float32)
            for order in ORDERS:
                block += self.ngrams.take(ngrams(characters[low:high + order - 1], order)[:high - low], axis=0)
            first, last = np.searchsorted(starts, low, side="right") - 1, np.searchsorted(starts, high)
            total[first:last] += np.add.reduceat(block, np.maximum(starts[first:last] - low, 0), axis=0, dtype=np.float64)
        return total + self.priors


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        for first, characters, starts in _characters(batch.column(0)):
            codes = [ngrams(characters, order) for order in ORDERS]
            for i in range(len(starts) - 1):
                lang = batch.column(1)[first + i].as_py()
                own = counts.setdefault(lang, np.zeros(BUCKETS, dtype=np.int64))
                documents[lang] = documents.get(lang, 0) + 1
                for code in codes:
                    own += np.bincount(code[starts[i]:starts[i + 1]], minlength=BUCKETS)
    for lang, own in counts.items():
        some = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * (len(some) + 1)), pa.array(np.r_[-1, some]), pa.array(np.r_[documents[lang], own[some]])],
            ["lang", "bucket", "n"])


def train_language_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from about ``documents`` rows with a ``text`` and a ``lang``; None without any."""
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = (bounded_sample(known, documents).select("text", "lang")
            .mapInArrow(_count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .toArrow())
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return None
    counts = np.zeros((BUCKETS + 1, len(languages)))
    lang = np.searchsorted(languages, rows.column("lang").to_numpy(zero_copy_only=False))
    counts[rows.column("bucket").to_numpy(), lang] = rows.column("n").to_numpy()
    shares = (counts[:-1] + 0.5) / (counts[:-1] + 0.5).sum(axis=0)
    return LanguageModel(languages, np.log(shares).astype(np.float32), np.log(counts[-1] / counts[-1].sum()))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(model.languages)
        for batch in batches:
            for first, characters, starts in _characters(batch.column(1)):
                scores = model.scores(characters, starts)
                best = scores.argmax(axis=1)
                share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
                rows = pa.array(np.arange(first, first + len(best)))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(rows) for c in batch.columns), names.take(pa.array(best)), pa.array(share)],
                    [*batch.schema.names, "lang_pred", "lang_score"])
    return run


def identify_language(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Language of every document: ``doc_id``, ``text``, the columns in ``keep``, ``lang_pred`` and ``lang_score``.

    The score is the posterior probability of the prediction.  A text that is
    null or has no letter, and every text without a model, is ``und`` with
    score 0.  One row per input row.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    if model is None:
        return rows.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    found = rows.mapInArrow(_predict(model), f"{schema}, lang_pred string, lang_score double")
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({"lang_pred": F.when(readable, F.col("lang_pred")).otherwise(UNKNOWN),
                              "lang_score": F.when(readable, F.col("lang_score")).otherwise(0.0)})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_language(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
