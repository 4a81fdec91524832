"""Documents rearranged so that a model learns to fill in their middle.

Each text is cut at two line ends into prefix, middle and suffix, which are put
into another order with a marker before each.  Where the cuts fall and which
order a document gets follow from a hash of its id, so every run agrees.

All texts of a slice are moved at once: the parts' starts and targets give the
places where the distance between input and output changes, a running sum of
these changes gives the distance of every single byte, and one scatter writes
the output.  The same distances, found from the markers, read the text back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.textbytes import text_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"


class Markers(NamedTuple):
    """What stands before each part.  The markers need the same first byte, which may not occur again in one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(pa.binary()).cast(pa.string())


class _Layout:
    """Where the parts of texts stand in the original and in the rearranged order."""

    def __init__(self, offsets: np.ndarray, low: np.ndarray, high: np.ndarray, form: np.ndarray, markers: Markers):
        """``offsets``, ``low`` and ``high`` are places in the original: of texts, middles and suffixes."""
        start, end = offsets[:-1], offsets[1:]
        prefix, middle, suffix = low - start, high - low, end - high
        p, s, m = (np.where(form == PLAIN, 0, len(marker.encode())) for marker in markers)
        self.offsets = np.r_[0, np.cumsum(end - start + p + s + m)]
        at = self.offsets[:-1]
        self.prefix = at + p + np.where(form == SPM, s + suffix, 0)
        self.middle = at + p + prefix + np.where(form == PLAIN, 0, s + suffix + m)
        self.suffix = at + s + np.select([form == PLAIN, form == PSM], [prefix + middle, p + prefix], 0)
        self._starts = np.stack([start, low, high], axis=1).ravel()
        self._targets = np.stack([self.prefix, self.middle, self.suffix], axis=1).ravel()

    def target_of_each(self, size: int) -> np.ndarray:
        """For every byte of the original, its place in the rearranged order."""
        change = np.zeros(size + 1, dtype=np.int32)
        np.add.at(change, self._starts, np.diff(self._targets - self._starts, prepend=0).astype(np.int32))
        change[1:] += 1
        return np.cumsum(change[:-1], dtype=np.int32)


def _rearrange(markers: Markers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.stack([batch.column(i).to_numpy() for i in (1, 2)])
            forms = batch.column(3).to_numpy(zero_copy_only=False).astype(str)
            for texts in text_slices(batch.column(0)):
                rows = slice(texts.first, texts.first + texts.count)
                data, start, end = texts.data[:-8], texts.offsets[:-1], texts.offsets[1:]
                ends = np.flatnonzero(data == ord("\n")) + 1
                first, after = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="right")
                open_end = (end > start) & (texts.data[end - 1] != ord("\n"))
                lines = after - first + open_end
                form = np.where(end > start, forms[rows], PLAIN)
                low, high = np.sort(hashes[:, rows] % (lines + 1), axis=0)
                bounds = np.r_[ends, 0]

                def place(cut: np.ndarray) -> np.ndarray:
                    return np.where(cut == 0, start, np.where(cut > after - first, end, bounds[first + cut - 1]))
                low, high = place(low), place(high)
                layout = _Layout(texts.offsets, low, high, form, markers)
                out = np.zeros(layout.offsets[-1], dtype=np.uint8)
                out[layout.target_of_each(len(data))] = data
                for marker, part in zip(markers, (layout.prefix, layout.suffix, layout.middle)):
                    for i, byte in enumerate(marker.encode(), -len(marker.encode())):
                        out[part[form != PLAIN] + i] = byte
                letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)]
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(texts.first, texts.count) for column in batch.columns[4:]),
                     pa.array(lines.astype(np.int64)), pa.array(form),
                     pa.array((letters[low] - letters[start]).astype(np.int64), mask=plain),
                     pa.array((letters[high] - letters[low]).astype(np.int64), mask=plain), _strings(out, layout.offsets)],
                    [*batch.schema.names[4:], "n_lines", "form", "prefix_chars", "middle_chars", "output"])
    return run


def _restore(markers: Markers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column(1).to_numpy(zero_copy_only=False).astype(str)
            for texts in text_slices(batch.column(0)):
                form = forms[texts.first:texts.first + texts.count]
                data, size = texts.data[:-8], np.diff(texts.offsets)
                moved = np.flatnonzero(form != PLAIN)
                after = []  # per marker: where its part begins in each rearranged text
                for marker in markers:
                    code = np.frombuffer(marker.encode(), dtype=np.uint8)
                    found = np.flatnonzero(texts.data[:-8] == code[0])
                    for i in range(1, len(code)):
                        found = found[texts.data[np.minimum(found + i, len(texts.data) - 1)] == code[i]]
                    place = np.zeros(texts.count, dtype=np.int64)
                    place[moved] = found[np.searchsorted(found, texts.offsets[moved])] + len(code)
                    after.append(place)
                p, s, m = (len(marker.encode()) for marker in markers)
                prefix = np.where(form == PSM, after[1] - s, after[2] - m) - after[0]
                middle = texts.offsets[1:] - after[2]
                prefix[form == PLAIN] = middle[form == PLAIN] = 0
                offsets = np.r_[0, np.cumsum(size - np.where(form == PLAIN, 0, p + s + m))]
                low = offsets[:-1] + prefix
                layout = _Layout(offsets, low, low + middle, form, markers)
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(texts.first, texts.count) for column in batch.columns[2:]),
                     _strings(data[layout.target_of_each(offsets[-1])], offsets)], [*batch.schema.names[2:], "restored"])
    return run


def _fields(df: DataFrame, names: Sequence[str]) -> str:
    return "".join(f"`{name}` {df.schema[name].dataType.simpleString()}, " for name in names)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, markers: Markers = Markers(),
                   keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Every row's ``text`` rearranged, as ``output`` beside the columns named in ``keep``.

    ``percent`` of the documents are rearranged, ``spm_percent`` of these with
    the suffix first (form ``spm``), the others with the prefix first (``psm``).
    A text that is null, empty or holds a marker stays as it is (``plain``, null
    as empty).  ``n_lines`` counts the lines, ``prefix_chars`` and
    ``middle_chars`` the characters of these parts (null for plain ones).
    Repeated rows come out alike; a null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def part(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.coalesce(F.contains("text", F.lit(marker)), F.lit(False))
    form = (F.when(marked | (part(2) % 100 >= percent), PLAIN).when(part(3) % 100 < spm_percent, SPM).otherwise(PSM))
    return docs.select("text", part(0).alias("_1"), part(1).alias("_2"), form.alias("_form"), *keep).mapInArrow(
        _rearrange(markers), f"{_fields(docs, keep)}n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(rearranged: DataFrame, markers: Markers = Markers(), keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The original texts, as ``restored`` beside the columns named in ``keep``, from ``output`` and ``form`` alone."""
    return rearranged.select("output", "form", *keep).mapInArrow(
        _restore(markers), f"{_fields(rearranged, keep)}restored string")


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, form and parts, and the SHA-256 of the rearranged and of the restored text."""
    moved = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("output_sha256", F.sha2("output", 256))
    columns = ("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output_sha256")
    return restore_texts(moved, keep=columns).select(
        "doc_id", F.col("n_lines").alias("n"), *columns[2:], F.sha2("restored", 256).alias("restored_sha256"))
