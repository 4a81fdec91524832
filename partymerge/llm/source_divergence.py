"""How the word use of each source differs from the other sources of its language.

Terms are runs of letters.  Each source, and each language as a whole, gives
every term that the language uses in enough documents a smoothed share of
``SCALE``.  Two sources differ by the sum of the differences of their shares.

Comparing all sources over all terms is a cube of sources, sources and terms.
It is cut into cells of a block of sources, another one (or the same) and a
block of terms.  Every cell gets the two slices of the term counts that it needs
and sums the differences of its pairs over its terms; adding these sums up along
the terms gives the whole differences.  Cells have a bounded size, whatever the
number of sources and terms, so no task has to hold a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partymerge.llm.textbytes import byte_table, find_words, hash_ranges, mix, text_slices
from partymerge.sources.storage import materialize

#: A term counts if so many documents of the language hold it.
LEAST_DOCUMENTS = 30
#: Added to every count, so that no share is zero.
SMOOTHING = 5
SOURCES_PER_BLOCK = 64
TERMS_PER_BLOCK = 2048
TOP_TERMS = 50

_LETTERS = byte_table((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a slice of texts: its places and the documents that hold it."""
    for batch in batches:
        keys = [batch.column(i).dictionary_encode() for i in (0, 1)]
        lang, source = (key.indices.to_numpy().astype(np.uint64) for key in keys)
        of_row = mix(lang << np.uint64(32) | source)
        for texts in text_slices(batch.column(2)):
            texts = texts.lowered()
            words = find_words(texts, _LETTERS)
            if not len(words.start):
                continue
            text = words.text_of_each()
            term = hash_ranges(texts.data, words.start, words.end) ^ of_row[texts.first + text]
            order = np.argsort(term, kind="stable")
            term, text = term[order], text[order]
            new_term = np.r_[True, term[1:] != term[:-1]]
            new_text = new_term | np.r_[True, text[1:] != text[:-1]]
            heads = np.flatnonzero(new_term)
            first = order[heads]
            start, length = words.start[first], words.end[first] - words.start[first]
            offsets = np.r_[0, np.cumsum(length)]
            letters = texts.data[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
            names = pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            rows = pa.array(texts.first + text[heads])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), names.cast(pa.binary()).cast(pa.string()),
                 pa.array(np.diff(np.r_[heads, len(term)])), pa.array(np.add.reduceat(new_text, heads, dtype=np.int64))],
                ["lang", "source", "term", "count", "documents"])


def _share(count: Column, all_counts: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + SMOOTHING) / (all_counts + SMOOTHING * terms)), three digits at a time.

    That keeps every step within a long for up to 9 * 10**15 words.
    """
    whole = all_counts + SMOOTHING * terms
    share, rest = F.lit(1).cast("long"), count + SMOOTHING
    for scale in (1_000_000, 1_000, 1):
        share = share + F.call_function("div", rest * 1000, whole) * scale
        rest = (rest * 1000) % whole
    return share


def _cell(cell: pa.Table) -> pa.Table:
    """Partial differences of the pairs of one cell.

    Rows without a term list the sources with their share of an absent term.
    Terms that no source of the cell uses count for every pair alike; they are
    taken off in each cell and added for all terms of the language in the first.
    """
    listed = cell.filter(pc.is_null(cell["term"])).sort_by("source")
    used = cell.filter(pc.is_valid(cell["term"]))
    absent, block = listed["share"].to_numpy(), listed["block"].to_numpy()
    terms = used["term"].combine_chunks().dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    shares = np.repeat(absent[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(used["source"], listed["source"].combine_chunks()).to_numpy(), terms.indices.to_numpy()] = used["share"].to_numpy()
    left, right, term_block = (cell[name][0].as_py() for name in ("left", "right", "term_block"))
    all_terms = listed["terms"][0].as_py() if term_block == 0 else 0
    pairs, values = [], []
    for a in np.flatnonzero(block == left):
        others = np.flatnonzero(block == right)
        others = others[others > a] if left == right else others
        pairs.append(np.stack([np.full(len(others), a), others]))
        values.append(np.abs(shares[others] - shares[a]).sum(axis=1)
                      + np.abs(absent[others] - absent[a]) * (all_terms - shares.shape[1]))
    first, second = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), dtype=np.int64)
    source = listed["source"].combine_chunks()
    return pa.table({"lang": pa.array([cell["lang"][0].as_py()] * len(first), pa.string()),
                     "source": source.take(pa.array(first)), "item": source.take(pa.array(second)),
                     "value": pa.array(np.concatenate(values) if values else [], pa.int64())})


def _pair_differences(groups: DataFrame, uses: DataFrame) -> DataFrame:
    """Sum of share differences of every two sources of a language."""
    blocks = F.ceil(F.col("sources") / SOURCES_PER_BLOCK)
    term_blocks = F.greatest(F.ceil(F.col("terms") / TERMS_PER_BLOCK), F.lit(1))
    block = F.pmod(F.xxhash64("source"), blocks).alias("block")
    listed = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"), "terms",
                           block, blocks.alias("blocks"), F.explode(F.sequence(F.lit(0), term_blocks - 1)).alias("term_block"))
    used = uses.select("lang", "source", "term", "share", "terms", block, blocks.alias("blocks"),
                       F.pmod(F.xxhash64("term"), term_blocks).alias("term_block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    slices = listed.unionByName(used).select("*", other).select(
        "lang", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "term_block",
        "source", "block", "term", "share", "terms")
    return (slices.groupBy("lang", "left", "right", "term_block")
            .applyInArrow(_cell, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """What sets each source of a language apart, as ranked rows of two parts.

    Part ``pair``: every other source of the language with the sum of share
    differences, the most different first.  Part ``term``: the ``top_terms``
    terms that the source uses more than its language, with the difference.
    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank`` (ties
    in the order of ``item``).  Null languages, sources and texts count as
    empty; repeated rows count as documents of their own.
    """
    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = materialize(
        texts.mapInArrow(_term_counts, "lang string, source string, term string, count long, documents long")
        .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "terms")
    terms = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
             .where(F.col("documents") >= least_documents).drop("documents"))
    kept = materialize(counts.drop("documents").join(terms, ["lang", "term"]), "terms")

    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_size"))
    found = texts.select("lang", "source").distinct()
    groups = (found.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
              .join(found.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
              .na.fill(0, ["size", "terms", "lang_size"]))
    no_terms = F.col("terms") == 0
    groups = materialize(groups.withColumn("absent", F.when(no_terms, 0).otherwise(
        _share(F.lit(0).cast("long"), F.col("size"), F.when(~no_terms, F.col("terms"))))), "terms")
    uses = kept.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"), F.col("size"), F.col("terms")))

    pairs = _pair_differences(groups, uses)
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    more = F.col("share") - _share(F.col("lang_count"), F.col("lang_size"), F.col("terms"))
    typical = uses.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", rank)
            .unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms)))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Per language and source: distance to each other source, and the terms used more than elsewhere."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
