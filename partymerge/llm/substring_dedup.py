"""Removal of long word passages that an earlier document already holds.

A word goes if it lies in a window of ``WINDOW`` words whose exact word
sequence also starts in a document with a smaller id.  In a suffix tree over
all documents, such windows are internal nodes of depth ``WINDOW`` or more with
suffixes of several documents below them.  The tree is never built as a whole:

1. *Partition.*  A window belongs to the part named by the smallest hash among
   its phrases of ``PHRASES[0]`` words, so equal windows meet.  Neighbouring
   windows mostly share a part and travel as one run, hence about one row per
   22 words; sorting by the first words of each window would need one row a word.
2. *Equal runs become one.*  The first document of each distinct run stands for
   all copies; in every later one the whole run repeats.  However often a
   passage is copied, its subtree holds it once.
3. *Longer phrases.*  Parts with more than ``PART_WINDOWS`` windows are split
   again by longer phrases, at last by the whole window, where all that meets
   is equal.  So every part fits in memory.
4. *Subtrees.*  Each task sorts the suffixes of its parts word by word.  Those
   that share ``WINDOW`` words or more with their neighbour lie below one deep
   internal node; stretches of such suffixes are the maximal repeats.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.textbytes import (NOT_SPACE, RollingHash, Texts, find_words, hash_ranges, sliding_minimum,
                                      text_slices)
from partymerge.sources.storage import materialize, materialize_measured

WINDOW = 50
#: Words of the phrases that split windows into parts, shortest first.
PHRASES = (8, 24)
#: Windows that a task sorts at a time, on average (400 bytes each).
PART_WINDOWS = 1 << 15


def _listed(ranges: pa.Array, texts: Texts, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Text and first word (within the slice) of every run listed for the slice's texts, and the runs."""
    own = ranges.slice(texts.first, texts.count)
    runs = own.flatten()
    of = np.repeat(np.arange(texts.count), own.value_lengths().to_numpy(zero_copy_only=False))
    return of, first[of] + runs.field(0).to_numpy(), runs


def _runs(window: int, phrase: int, within: bool):
    """Runs of neighbouring windows that belong to one part; ``within`` the listed runs only, if so asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts, NOT_SPACE)
                total = len(words.start)
                if total < window:
                    continue
                rolling = RollingHash(hash_ranges(texts.data, words.start, words.end))
                at = np.arange(total - phrase + 1)
                part = sliding_minimum(rolling.of(at, at + phrase), window - phrase + 1)
                text = words.text_of_each()
                wanted = text[:total - window + 1] == text[window - 1:]
                if within:
                    _, low, listed = _listed(batch.column(2), texts, words.first)
                    marks = np.zeros(total + 1, dtype=np.int64)
                    np.add.at(marks, low, 1)
                    np.add.at(marks, low + listed.field(1).to_numpy(), -1)
                    wanted &= np.cumsum(marks)[:len(wanted)] > 0
                start = np.flatnonzero(wanted)
                if not len(start):
                    continue
                part = part[start].view(np.int64)
                new = (part[1:] != part[:-1]) | (np.diff(start) > 1) | (text[start[1:]] != text[start[:-1]])
                heads = np.flatnonzero(np.r_[True, new | (phrase == window)])
                count = np.diff(np.r_[heads, len(start)])
                at = start[heads]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text[at] + texts.first)),
                     pa.array((at - words.first[text[at]]).astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(part[heads]), pa.array(rolling.of(at, at + count + window - 1).view(np.int64))],
                    ["doc_id", "first_word", "windows", "part", "content"])
    return run


def _run_words(window: int):
    """The listed runs with the hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts, NOT_SPACE)
                hashes = hash_ranges(texts.data, words.start, words.end)
                of, low, listed = _listed(batch.column(2), texts, words.first)
                high = low + listed.field(1).to_numpy() + window - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + texts.first)), *listed.flatten(),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                    ["doc_id", "first_word", "windows", "part", "words"])
    return run


def _subtrees(window: int):
    """Maximal repeats of earlier documents among the suffixes of some parts."""
    def run(table: pa.Table) -> pa.Table:
        # A document may hold the same run at many places; it is sorted once.
        column = table.column("words").combine_chunks().dictionary_encode()
        place = column.indices.to_numpy()
        _, one = np.unique(place, return_index=True)
        doc, windows = (table.column(c).to_numpy().astype(np.int64)[one] for c in ("doc_id", "windows"))
        words = np.frombuffer(b"".join(column.dictionary.to_pylist()), dtype=np.uint64)
        of = np.repeat(np.arange(len(doc)), windows)
        within = np.arange(len(of)) - (np.cumsum(windows) - windows)[of]
        begin = np.r_[0, np.cumsum(windows + window - 1)][of] + within
        suffixes = np.lib.stride_tricks.sliding_window_view(words, window)[begin]
        order = np.argsort(suffixes.view(f"V{8 * window}").ravel())
        suffixes = suffixes[order]
        nodes = np.flatnonzero(np.r_[True, (suffixes[1:] != suffixes[:-1]).any(axis=1)])
        doc = doc[of]
        earliest = np.empty_like(doc)
        earliest[order] = np.repeat(np.minimum.reduceat(doc[order], nodes), np.diff(np.r_[nodes, len(order)]))
        repeat = np.flatnonzero(doc > earliest)
        heads = np.flatnonzero(np.diff(begin[repeat], prepend=-window) > 1)
        head = repeat[heads]
        repeats = pa.table({"place": of[head], "from": within[head],
                            "words": np.diff(np.r_[heads, len(repeat)]) + window - 1})
        rows = pa.table({"place": place.astype(np.int64), "doc_id": table.column("doc_id"), "first": table.column("first_word")})
        found = rows.join(repeats, "place", join_type="inner", use_threads=False)
        return pa.table({"doc_id": found.column("doc_id"), "words": found.column("words").cast(pa.int32()),
                         "first_word": pc.add(found.column("first"), found.column("from")).cast(pa.int32())})
    return run


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that ``runs`` lie in, each with the list of its runs."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "windows", "part")).alias("runs"))
    return texts.join(listed, "doc_id").select("doc_id", "text", "runs")


def repeated_spans(docs: DataFrame, window: int = WINDOW, part_windows: int = PART_WINDOWS) -> DataFrame:
    """Word ranges (``doc_id``, ``first_word``, ``words``) that repeat windows of documents with smaller ids.

    Ranges of one document may overlap; together they hold exactly the words
    to remove.  Documents with a null id or fewer than ``window`` words have none.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    found, source = [], texts
    for phrase in (*(p for p in PHRASES if p < window), window):
        runs = materialize(source.mapInArrow(
            _runs(window, phrase, source is not texts),
            "doc_id long, first_word int, windows int, part long, content long"), "suffixes")
        distinct = materialize(runs.groupBy("part", "content").agg(
            F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"), F.first("windows").alias("windows")), "suffixes")
        # Only parts in which different runs of several documents meet can hold further repeats.
        shared = (distinct.groupBy("part").agg(F.min("owner").alias("low"), F.max("owner").alias("high"),
                                               F.sum("windows").alias("size"))
                  .where("low < high").select("part", "size"))
        distinct = materialize(distinct.join(shared, "part", "left").where("size is not null or owner < last")
                               .select("part", "content", "owner", "size"), "suffixes")
        small = F.col("size") <= part_windows
        met, seen = materialize_measured(
            runs.join(distinct, ["part", "content"]).where("size is not null or doc_id > owner")
            .select("doc_id", "first_word", "windows", "part", "size", (F.col("doc_id") > F.col("owner")).alias("repeat")),
            "suffixes", F.sum(F.when(~F.col("repeat") & small, F.col("windows"))).alias("sorted"),
            F.count(F.when(~F.col("repeat") & ~small, 1)).alias("split"))
        found.append(met.where("repeat").select("doc_id", "first_word", (F.col("windows") + (window - 1)).alias("words")))
        if seen["sorted"]:
            parts = _with_runs(texts, met.where(~F.col("repeat") & small)).mapInArrow(
                _run_words(window), "doc_id long, first_word int, windows int, part long, words binary")
            group = F.pmod("part", F.lit(-(-seen["sorted"] // part_windows)))
            found.append(materialize(parts.groupBy(group).applyInArrow(
                _subtrees(window), "doc_id long, words int, first_word int"), "suffixes"))
        if not seen["split"]:
            break
        source = _with_runs(texts, met.where(~F.col("repeat") & ~small))
    return reduce(DataFrame.unionByName, found)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ranges; what stands between kept words stays as it is."""
    for batch in batches:
        ranges = batch.column(2)
        for texts in text_slices(batch.column(1)):
            words = find_words(texts, NOT_SPACE)
            own = ranges.slice(texts.first, texts.count)
            lengths = np.nan_to_num(own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
            listed = own.flatten()
            of = np.repeat(np.arange(texts.count), lengths)
            low = np.minimum(words.first[of] + listed.field(0).to_numpy(), words.first[of + 1])
            marks = np.zeros(len(words.start) + 1, dtype=np.int64)
            np.add.at(marks, low, 1)
            np.add.at(marks, np.minimum(low + listed.field(1).to_numpy(), words.first[of + 1]), -1)
            removed = np.cumsum(marks)[:-1] > 0
            gone = np.zeros(len(texts.data) + 1, dtype=np.int8)
            text_end = np.repeat(texts.offsets[1:], np.diff(words.first))
            after = np.minimum(np.r_[words.start[1:], len(texts.data)], text_end)
            np.add.at(gone, words.start[removed], 1)
            np.add.at(gone, after[removed], -1)
            keep = np.cumsum(gone, dtype=np.int8)[:-9] == 0
            offsets = np.r_[0, np.cumsum(keep)][texts.offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), texts.count, [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(texts.data[:-8][keep])])
            sums = np.r_[0, np.cumsum(removed)]
            rows = pa.array(np.arange(texts.first, texts.first + texts.count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), kept.cast(pa.binary()).cast(pa.string()), pa.array(np.diff(words.first)),
                 pa.array(sums[words.first[1:]] - sums[words.first[:-1]]), *(c.take(rows) for c in batch.columns[3:])],
                ["doc_id", "text", "n_words", "n_removed", *batch.schema.names[3:]])


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its repeated passages cut out of ``text``.

    Returns ``doc_id``, ``text``, ``n_words`` (before the cut), ``n_removed``
    and the columns named in ``keep``, one row per input row.  A null text
    counts as empty.  Exact repeats of a row count as one document and stay
    alike; different texts must not share an id.
    """
    spans = (repeated_spans(docs, window).groupBy("doc_id")
             .agg(F.collect_list(F.struct("first_word", "words")).alias("ranges")))
    texts = docs.select(F.col("doc_id").cast("long"), "text", *keep).join(spans, "doc_id", "left")
    kept = "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)
    return texts.select("doc_id", "text", "ranges", *keep).mapInArrow(
        _cut, f"doc_id long, text string, n_words long, n_removed long{kept}")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many repeat earlier passages, and the SHA-256 of the words that stay."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.regexp_replace(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), "^ | $", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
