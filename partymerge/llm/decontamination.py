"""Benchmark passages in documents, with a small number of edits allowed.

An item of n characters may differ in ``ERROR_RATE`` of them.  With an error
budget of e edits, an item cut into e + 1 pieces must keep one piece unchanged
(the pigeonhole principle).  One Aho-Corasick automaton finds all pieces in a
text; around each hit, Myers' bit-parallel algorithm computes the smallest
edit distance between the item and any stretch of the text.

Items and texts are compared in lower case with white space collapsed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ERROR_RATE = 0.05
#: Characters of items that one pass over the documents searches for.
PASS_CHARACTERS = 4_000_000


def normal_form(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces_of(length: int, errors: int) -> list[tuple[int, int]]:
    """``errors`` + 1 adjoining ranges of nearly equal size."""
    cuts = [length * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts, cuts[1:]))


class Pattern:
    """A benchmark item, ready for Myers' algorithm in either direction."""

    def __init__(self, item_id: int | None, text: str, error_rate: float):
        self.item_id, self.text = item_id, text
        self.errors = int(len(text) * error_rate)
        self.forward = self._masks(text)
        self.backward = self._masks(text[::-1])

    @staticmethod
    def _masks(text: str) -> dict[str, int]:
        masks: dict[str, int] = {}
        for i, c in enumerate(text):
            masks[c] = masks.get(c, 0) | 1 << i
        return masks

    def _search(self, masks: dict[str, int], text: str, free_start: bool) -> tuple[int, int]:
        """Smallest edit distance of the item to a stretch of ``text``, and the first place where one ends.

        Without ``free_start`` the stretch begins where the text does.
        """
        size = len(self.text)
        whole, top = (1 << size) - 1, 1 << (size - 1)
        plus, minus, distance = whole, 0, size
        best = (size, 0)
        for end, c in enumerate(text, start=1):
            equal = masks.get(c, 0)
            diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
            up = minus | ~(diagonal | plus) & whole
            down = plus & diagonal
            distance += bool(up & top) - bool(down & top)
            up, down = (up << 1 | (not free_start)) & whole, down << 1 & whole
            plus, minus = down | ~(diagonal | up) & whole, up & diagonal
            if distance < best[0]:
                best = (distance, end)
        return best

    def find(self, text: str) -> tuple[int, int, int] | None:
        """Distance, start and end of the closest stretch, if it is within the budget."""
        distance, end = self._search(self.forward, text, True)
        if distance > self.errors:
            return None
        _, length = self._search(self.backward, text[:end][::-1], False)
        return distance, end - length, end


class Matcher:
    """All items of one pass over the documents."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float = ERROR_RATE):
        self.patterns = [Pattern(i, t, error_rate) for i, t in items]
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = {}
        for p, pattern in enumerate(self.patterns):
            for low, high in pieces_of(len(pattern.text), pattern.errors):
                pieces.setdefault(pattern.text[low:high], []).append((p, high))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Pattern, distance, start and end of each match in a text in normal form."""
        starts: dict[int, list[int]] = {}
        for last, places in self.automaton.iter(text):
            for p, end in places:
                starts.setdefault(p, []).append(last + 1 - end)
        found = []
        for p, at in starts.items():
            pattern = self.patterns[p]
            slack, size = pattern.errors, len(pattern.text)
            at.sort()
            done = -1
            for i, start in enumerate(at):
                # Hits whose windows overlap are searched together, up to a window of twice the item.
                if start <= done:
                    continue
                done = max(s for s in at[i:i + size] if s <= start + 2 * slack)
                low = max(0, start - slack)
                match = pattern.find(text[low:done + size + slack])
                if match:
                    distance, first, end = match
                    if not found or found[-1][0] != p or low + first >= found[-1][3]:
                        found.append((p, distance, low + first, low + end))
        return found


def _search(matcher: Matcher):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0).to_pylist(), []
            for i, text in zip(ids, batch.column(1)):
                for p, distance, start, end in matcher.find(normal_form(text.as_py())):
                    out.append((i, matcher.patterns[p].item_id, distance, start, end))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], pa.int64()) for k in range(5)],
                                             ["doc_id", "item_id", "distance", "start", "end"])
    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """Places where documents hold a benchmark item within its error budget.

    Returns ``doc_id``, ``item_id``, ``distance`` (edits), ``start`` and
    ``end`` (characters of the text in normal form), one row for each place;
    clean documents have none.  Null and empty items and texts match nothing.
    Repeated items are searched once and reported under their smallest id.
    Items are searched in passes of ``PASS_CHARACTERS`` characters, so what is
    sent to the tasks at once has a fixed bound.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    items = benchmark.where("text is not null").groupBy("text").agg(F.min(F.col("item_id").cast("long")).alias("item_id"))
    schema = "doc_id long, item_id long, distance long, start long, end long"
    found, part, held = [], {}, 0
    for row in items.orderBy("item_id", "text").toLocalIterator():
        text = normal_form(row["text"])
        if text and text not in part:
            part[text] = row["item_id"]
            held += len(text)
        if held >= PASS_CHARACTERS:
            found.append(texts.mapInArrow(_search(Matcher([(i, t) for t, i in part.items()], error_rate)), schema))
            part, held = {}, 0
    if part or not found:
        found.append(texts.mapInArrow(_search(Matcher([(i, t) for t, i in part.items()], error_rate)), schema)
                     if part else docs.sparkSession.createDataFrame([], schema))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every place where a document holds a benchmark item."""
    return find_benchmark_items(spark.read.parquet(f"{folder}/documents.parquet"),
                                spark.read.parquet(f"{folder}/benchmark.parquet"))
