"""Quality of documents by learned vectors of words and character n-grams.

Every word, word pair and character n-gram has a learned vector, found by its
hash; a document is the average of its features' vectors, and a softmax layer
turns that into the probability of good quality.  Vectors and layer are
trained together by stochastic gradient descent.

Since a score only needs the difference of the two outputs, the trained model
is one number per feature bucket, and scoring adds up numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.samples import bounded_sample, held_out
from partymerge.llm.textbytes import NOT_SPACE, Texts, find_words, hash_ranges, mix, text_slices

BITS = 16
#: Bytes of a character n-gram within a word and its end.
NGRAM = 3
DIMENSIONS = 8
#: Labelled documents that the model learns from at most (about).
TRAINING_DOCUMENTS = 6_000
EPOCHS = 6
BATCH = 32
RATE = 0.5
GOOD = 0.7


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts of a slice, and the text of each.

    Words, pairs of neighbouring words (the pair's hash does not depend on the
    words if they are equal, so repetition is one feature) and byte n-grams.
    """
    words = find_words(texts, NOT_SPACE)
    hashes, text = hash_ranges(texts.data, words.start, words.end), words.text_of_each()
    same = text[1:] == text[:-1]
    pairs = mix((hashes[1:] ^ hashes[:-1]) + np.uint64(1))[same]
    data = texts.data.astype(np.uint64)
    code = data[:-8] | data[1:-7] << np.uint64(8) | data[2:-6] << np.uint64(16)
    inside = NOT_SPACE[texts.data[:-8]] & NOT_SPACE[texts.data[1:-7]]
    own = np.repeat(np.arange(texts.count), np.diff(texts.offsets))
    grams = mix(code[inside] + np.uint64(1 << 40))
    buckets = np.concatenate([hashes, pairs, grams]) >> np.uint64(64 - BITS)
    return buckets.astype(np.int64), np.concatenate([text, text[1:][same], own[inside]])


def _sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buckets and their shares for each labelled document."""
    for batch in batches:
        for texts in text_slices(batch.column(0)):
            buckets, text = features(texts)
            pairs, count = np.unique(text << BITS | buckets, return_counts=True)
            ends = np.searchsorted(pairs, np.arange(texts.count + 1) << BITS).astype(np.int32)
            total = np.maximum(np.bincount(pairs >> BITS, count, texts.count), 1)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (
                (pairs & ((1 << BITS) - 1)).astype(np.int32), (count / total[pairs >> BITS]).astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*lists, batch.column(1).slice(texts.first, texts.count)],
                                             ["buckets", "shares", "quality"])


def train_quality_model(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS, seed: int = 0) -> tuple[np.ndarray, float]:
    """One weight per feature bucket, and the offset, learned from about ``documents`` rows.

    ``labelled`` has ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad).
    Without any label all weights are 0, so every score is one half.
    """
    known = labelled.where("quality in (0, 1)").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    rows = (bounded_sample(known, documents).select("text", "quality")
            .mapInArrow(_sparse, "buckets array<int>, shares array<float>, quality int").toArrow().combine_chunks())
    labels = rows.column("quality").to_numpy()
    if not len(labels):
        return np.zeros(1 << BITS, dtype=np.float32), 0.0
    buckets, shares = (pa.concat_arrays(rows.column(c).chunks) for c in ("buckets", "shares"))
    ends = buckets.offsets.to_numpy()
    buckets, shares = buckets.values.to_numpy(), shares.values.to_numpy()
    rnd = np.random.default_rng(seed)
    vectors = rnd.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    layer, offset = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    order = np.lexsort((shares[np.minimum(ends[:-1], max(len(shares) - 1, 0))] if len(shares) else labels, np.diff(ends)))
    steps, done = EPOCHS * -(-len(order) // BATCH), 0
    for _ in range(EPOCHS):
        shuffled = rnd.permutation(order)
        for at in range(0, len(shuffled), BATCH):
            rate = RATE * (1 - done / steps)
            done += 1
            own = shuffled[at:at + BATCH]
            lengths = ends[own + 1] - ends[own]
            where = np.arange(lengths.sum()) + np.repeat(ends[own] - np.cumsum(lengths) + lengths, lengths)
            of, bucket, share = np.repeat(np.arange(len(own)), lengths), buckets[where], shares[where]
            weighted = vectors[bucket] * share[:, None]
            average = np.stack([np.bincount(of, weighted[:, d], len(own)) for d in range(DIMENSIONS)], axis=1)
            output = average @ layer + offset
            chance = np.exp(output - output.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            error = chance - np.eye(2)[labels[own]]
            back = (error @ layer.T)[of] * (share * rate * 20)[:, None]
            layer -= (rate * average.T @ error).astype(np.float32)
            offset -= (rate * error.mean(axis=0)).astype(np.float32)
            np.subtract.at(vectors, bucket, back.astype(np.float32))
    return (vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(offset[1] - offset[0])


def _score(weights: np.ndarray, offset: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                buckets, text = features(texts)
                total = np.bincount(text, weights[buckets], texts.count)
                mean = total / np.maximum(np.bincount(text, minlength=texts.count), 1)
                score = 1 / (1 + np.exp(-np.clip(mean + offset, -50, 50)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, texts.count), pa.array(score)],
                                                 ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, weights: np.ndarray, offset: float) -> DataFrame:
    """Probability of good quality of every document's whole text: ``doc_id`` and ``score``.

    A null or empty text gets the score of the offset alone.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(weights, offset), "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = train_quality_model(docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id"))
    return score_quality(docs, *model).select("doc_id", held_out().alias("held_out"), "score",
                                              (F.col("score") >= GOOD).cast("int").alias("predicted"))
