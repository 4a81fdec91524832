"""Packing of tokenised documents into sequences of a fixed length.

Documents become token pieces of at most ``CAPACITY`` tokens.  Which lengths
share a sequence is a cutting-stock problem, solved on the histogram of piece
lengths alone, so its cost does not depend on the number of documents:

* a linear program chooses how often to use each *pattern*, a combination of
  lengths that fits one sequence;
* its dual values price the lengths, and a knapsack dynamic program finds the
  pattern worth adding (column generation), until none is;
* the counts are rounded down and the few pieces that remain are packed
  largest first.

Spark then numbers the pieces of each length and hands each number its place
in a pattern.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partymerge.llm.numbering import number_within
from partymerge.llm.textbytes import NOT_SPACE, Texts, Words, find_words, hash_ranges, text_slices
from partymerge.sources.storage import materialize

CAPACITY = 2048
#: Piece lengths are rounded up to multiples of ``CAPACITY / LENGTH_CLASSES`` for the linear program.
LENGTH_CLASSES = 256
END_OF_DOCUMENT = 1
#: The linear program ends once no pattern could save more than this share of the sequences.
GAP = 0.002
#: Patterns that the linear program tries at most, which bounds its time to a few seconds.
MOST_PATTERNS = 1000
#: Distinct parts of words whose token ids a Python worker remembers (about 40 bytes each).
PARTS_REMEMBERED = 3_000_000

#: 1 for ASCII letters, 2 for ASCII characters that a letter never shares a token with, else 0.
_KIND = np.array([1 if chr(b).isalpha() else 2 if 0x20 < b < 0x7F and b != ord("'") else 0 for b in range(128)] + [0] * 128,
                 dtype=np.uint8)


class WordTokens:
    """Token ids of many texts, tokenising each distinct part of a word once.

    The tokenizer drops white space, puts letters and other characters into
    different tokens, and ignores case.  So a text's ids are those of its parts
    in order, and parts can be cut where an ASCII letter meets another ASCII
    character (but an apostrophe, which may begin a contraction).
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.marks = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _tokenize(self, parts: list[bytes]) -> tuple[list[int], list[int]]:
        """Ids of all parts in a row, and the number of ids of each."""
        ids, count = [], []
        tokenize = self.tokenizer.model.tokenize
        plain = [p.isalpha() and p.islower() for p in parts]
        odd = iter(self._tokenize_odd([p.decode() for p, own in zip(parts, plain) if not own]))
        for part, own in zip(parts, plain):
            found = [t.id for t in tokenize(part.decode())] if own else next(odd)
            ids += found
            count.append(len(found))
        return ids, count

    def _tokenize_odd(self, parts: list[str]) -> list[list[int]]:
        """Ids of parts that are not just lower-case ASCII letters; normalised and split all at once."""
        normal = self.tokenizer.normalizer.normalize_str(" ".join(parts))
        ends = np.cumsum([len(p) + 1 for p in normal.split(" ")])
        if len(ends) != len(parts) or any("<|" in p for p in parts):
            return [e.ids for e in self.tokenizer.encode_batch(parts, add_special_tokens=False)]
        found: list[list[int]] = [[] for _ in parts]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        tokenize = self.tokenizer.model.tokenize
        for i, (piece, _) in zip(np.searchsorted(ends, [at[0] for _, at in split], side="right").tolist(), split):
            found[i] += [t.id for t in tokenize(piece)]
        return found

    def of_texts(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts)."""
        words, data = find_words(texts, NOT_SPACE), texts.data
        if not any(mark in data.tobytes() for mark in self.marks):
            # A capital before a non-ASCII byte stays, since both may form one character.
            data = np.where(np.r_[data[1:], 0] < 0x80, texts.lowered().data, data).astype(np.uint8)
            left, right = _KIND[data[:-1]], _KIND[data[1:]]
            opens = np.r_[False, (left | right) == 3]
            closes = opens.copy()
            opens[words.start], closes[words.end] = True, True
            start = np.flatnonzero(opens)
            words = Words(start, np.flatnonzero(closes), np.searchsorted(start, texts.offsets))
        ids, count = self.of(data, words.start, words.end)
        return ids, np.r_[0, np.cumsum(count)][words.first]

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all byte ranges in a row, and the number of ids of each."""
        distinct, first, inverse = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > PARTS_REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            raw = data.tobytes()
            ids, count = self._tokenize([raw[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())])
            at = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.array(ids, dtype=np.uint32)])
            where = place[~known]
            self.keys = np.insert(self.keys, where, distinct[~known])
            self.at, self.count = np.insert(self.at, where, at), np.insert(self.count, where, count)
            place = np.searchsorted(self.keys, distinct)
        at, count = self.at[place][inverse], self.count[place][inverse]
        ends = np.cumsum(count)
        index = np.arange(ends[-1] if len(ends) else 0) + np.repeat(at - ends + count, count)
        return self.ids[index], count


_TOKENS: dict[int, WordTokens] = {}


def _pieces(tokenizer_json: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json)
        tokens = _TOKENS.get(key) or _TOKENS.setdefault(key, WordTokens(tokenizer_json))
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, ends = tokens.of_texts(texts)
                doc, start, length, total, out = [], [], [], [], []
                for i in range(texts.count):
                    own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(own), capacity):
                        piece = own[at:at + capacity]
                        doc.append(texts.first + i)
                        start.append(at)
                        length.append(len(piece))
                        total.append(len(own))
                        out.append(piece.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(total, pa.int64()), pa.array(out, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def tokenize_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                       end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.

    ``tokenizer`` is the path of a ``tokenizers`` file that drops white space.
    ``ids`` holds little-endian unsigned 32-bit ids.  A document's ids end with
    ``end_id``, so a null or empty text gives one piece of one id.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(_pieces(content, capacity, end_id),
                        "doc_id long, start long, length long, doc_tokens long, ids binary"))


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Most valuable combination of sizes that fits the capacity (knapsack with repetition)."""
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            worth = best[room - sizes[:fits]] + values[:fits]
            top = int(np.argmax(worth))
            if worth[top] > best[room] + 1e-12:
                best[room], chosen[room] = worth[top], top
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(best[capacity]), pattern


def largest_first(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patterns filled with the largest sizes left, one pattern a column, their inverse, and how often to use each.

    A pattern is used, also in part, until one of its sizes runs out, and no
    later pattern holds that size.  So there are as many patterns as sizes, and
    the inverse follows row by row.
    """
    left, open_sizes, inverse = counts.astype(float), list(range(len(sizes))), np.zeros((len(sizes), len(sizes)))
    columns, use = np.zeros((len(sizes), len(sizes)), dtype=np.int64), np.zeros(len(sizes))
    for number in range(len(sizes)):
        room = capacity
        for i in reversed(open_sizes):
            columns[i, number], room = divmod(room, int(sizes[i]))
            if room < sizes[open_sizes[0]]:
                break
        held = np.flatnonzero(columns[:, number])
        times = left[held] / columns[held, number]
        use[number] = times.min()
        left = np.maximum(left - use[number] * columns[:, number], 0)
        out = int(held[times.argmin()])
        open_sizes.remove(out)
        inverse[number, out] = 1
        for before in np.flatnonzero(columns[out, :number]):
            inverse[number] -= columns[out, before] * inverse[before]
        inverse[number] /= columns[out, number]
    return columns, inverse, use


def solve_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering every piece exactly once.

    ``sizes`` ascend and are at most ``capacity``; ``counts`` are positive.
    Column generation on the linear program by the revised simplex method, from
    largest-first patterns on, then rounding down, then the rest largest first.
    """
    kinds = len(sizes)
    # Counts that differ a little leave no ties, in which the simplex method could go round in circles.
    columns, inverse, use = largest_first(sizes, counts + np.random.default_rng(0).uniform(0, 1e-3, kinds), capacity)
    least = sizes @ counts / capacity
    for _ in range(MOST_PATTERNS):
        if use.sum() <= least * (1 + GAP):
            break
        value, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        least = max(least, use.sum() / max(value, 1))  # no solution uses fewer sequences than this
        if value <= 1 + GAP:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        out = int(np.argmin(ratio))
        use = np.maximum(use - ratio[out] * step, 0)
        use[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        columns[:, out] = pattern
    whole = np.floor(np.maximum(inverse @ counts, 0) + 1e-9).astype(np.int64)
    left = counts - columns @ whole
    for i in range(kinds):  # rounding noise must not use more pieces than there are
        while left[i] < 0:
            over = int(np.argmax(np.where(whole > 0, columns[i], 0)))
            whole[over] -= 1
            left += columns[:, over]
    plan = [(columns[:, i], int(n)) for i, n in enumerate(whole) if n]
    while left.any():
        pattern, room = np.zeros(kinds, dtype=np.int64), capacity
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, times))
        left = left - pattern * times
    return plan


def _places(plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each length class, runs of piece numbers: class and first number (as one key), sequence, pieces a sequence."""
    kinds = len(plan[0][0]) if plan else 0
    used, sequence, runs = np.zeros(kinds, dtype=np.int64), 0, []
    for pattern, times in plan:
        for kind in np.flatnonzero(pattern):
            runs.append((int(kind) << 44 | int(used[kind]), used[kind], sequence, pattern[kind]))
            used[kind] += pattern[kind] * times
        sequence += times
    return tuple(np.array(x, dtype=np.int64) for x in zip(*sorted(runs))) if runs else (np.zeros(0, dtype=np.int64),) * 4


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence and its offset there.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (1 to ``capacity``)
    and keeps its other columns; ``sequence_id`` and ``offset`` are added.
    The pieces of a sequence follow each other without gaps.  Pass a stored
    table: it is read several times.
    """
    unit = max(1, capacity // LENGTH_CLASSES)
    sized = pieces.withColumn("_class", F.ceil(F.col("length") / unit).cast("long"))
    histogram = dict(sized.groupBy("_class").count().collect())
    sizes = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[s] for s in sizes.tolist()], dtype=np.int64)
    keys, first, sequence, each = _places(solve_patterns(sizes, counts, capacity // unit))

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, number: pd.Series) -> pd.Series:
        key = np.searchsorted(sizes, size.to_numpy()) << 44 | number.to_numpy()
        run = np.searchsorted(keys, key, side="right") - 1
        return pd.Series(sequence[run] + (number.to_numpy() - first[run]) // each[run])

    placed = (number_within(sized, "_class", ["doc_id", "start"], int(counts.sum()), "_number")
              .withColumn("sequence_id", sequence_of("_class", "_number")).drop("_class", "_number"))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack documents; the result names each piece's place and the checksum of its ids."""
    pieces = tokenize_documents(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(materialize(pieces, "pieces"), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
