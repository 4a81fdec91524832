"""Byte-level BPE: texts to token ids by a public vocabulary of ranks, and back.

A text is split into words by ``SPLIT``; inside a word, the two neighbouring
pieces whose union has the lowest rank are merged until no union has one.
Merging in the order of ranks comes to the same, so Spark encodes a word by
folding the merges that can occur in it, sorted by rank, over its single bytes
(:func:`merged`).  A literal map gives the pair that each rank replaces.  Within
the fold every token is one character, so that a merge is a plain ``replace``.

Most text consists of few distinct words.  The most frequent ones, at most
``KNOWN_WORDS`` however large the table, are encoded once and handed to the
tasks that walk through the texts.  Every other word is encoded where it
stands.  Nothing but the counts of distinct words is shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.sources.storage import materialize

#: How the vocabulary's authors split texts; {L}, {N} and {S} stand for letters, numbers and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
KNOWN_WORDS = 200_000
#: Longer words are always encoded where they stand, which bounds the bytes of the known ones.
KNOWN_WORD_BYTES = 64
#: Distinct words that a task counts before it passes the counts on.
WORDS_COUNTED = 150_000
#: Token 0 as a character; none of the characters from here on is a surrogate.
FIRST_TOKEN = 0x10000
#: Characters of a text whose words are listed at a time (up to the next blank).
CHARACTERS_SPLIT = 1 << 18
#: Words whose merges are looked up at a time.
WORDS_STARTED = 100_000
#: Bytes of the texts whose pieces a task holds at a time; a longer text is held alone.
SLICE_BYTES = 1 << 20
#: Ids of a text that are written out and hashed at a time.
IDS_HASHED = 1 << 16
#: Tasks that encode the known words.
ENCODING_TASKS = 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequence and rank of every token in a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache
def split_patterns() -> tuple[str, str]:
    """``SPLIT`` with the characters that the tokenizer library counts as letters, numbers and white space.

    Python's own classes follow another version of Unicode.  The first pattern
    is for any text; the second, much faster, for those without characters
    beyond U+FFFF.
    """
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single_bytes = {bytes([b]): b for b in range(256)}

    def members(name: str) -> list[int]:
        found = tiktoken.Encoding(name, pat_str=name, mergeable_ranks=single_bytes, special_tokens={})
        return [ord(c) for c in bytes(found.encode_ordinary(characters)).decode()]

    def ranges(codes: list[int]) -> str:
        first = [c for before, c in zip([None, *codes], codes) if before != c - 1]
        last = [c for c, after in zip(codes, [*codes[1:], None]) if after != c + 1]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last))

    letters, numbers, spaces = (members(name) for name in (r"\p{L}", r"\p{N}", r"\s"))
    return tuple(SPLIT.replace("{L}", ranges([c for c in letters if c <= highest]))
                 .replace("{N}", ranges([c for c in numbers if c <= highest])).replace("{S}", ranges(spaces))
                 for highest in (0x10FFFF, 0xFFFF))


def splitter(patterns: tuple[str, str]) -> Callable[[str | None], Iterator[list[str]]]:
    """A function that lists the words of a text, part by part; together they are the text."""
    every, basic = (re.compile(pattern).findall for pattern in patterns)
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    # No word goes on from a visible character to a blank.
    gap = re.compile("(?<=[!-~]) ").search

    def split(text: str | None) -> Iterator[list[str]]:
        at = 0
        while text and at < len(text):
            cut = gap(text, at + CHARACTERS_SPLIT) if len(text) - at > CHARACTERS_SPLIT else None
            part = text[at:cut.start() if cut else len(text)]
            yield (every if beyond(part) else basic)(part)
            at += len(part)
    return split


def merged_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two lower-ranked tokens that ``token`` is merged from."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"no two lower-ranked tokens make up token {ranks[token]}")
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Vocabulary:
    """The ranks of one vocabulary, with a character for every token.

    ``ranks`` must number all 256 single bytes, and every other token after the two that it is merged from.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = [""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            if len(token) > 1:
                self.pairs[rank] = "".join(chr(FIRST_TOKEN + ranks[part]) for part in merged_pair(token, ranks))
        self._single_bytes = np.array([ranks[bytes((b,))] for b in range(256)], dtype=np.uint32)
        # Every beginning of a token is a node, numbered by length and bytes, so that the steps
        # (shorter beginning, next byte) are in ascending order and step k leads to node k + 1.
        nodes = sorted({token[:i] for token in ranks for i in range(len(token) + 1)}, key=lambda n: (len(n), n))
        number = {node: i for i, node in enumerate(nodes)}
        self._steps = np.array([number[node[:-1]] << 8 | node[-1] for node in nodes[1:]], dtype=np.int64)
        self._ranks = np.array([ranks.get(node, -1) if len(node) > 1 else -1 for node in nodes], dtype=np.int64)

    def start(self, words: list[str]) -> tuple[pa.Array, pa.Array]:
        """The tokens of each word before any merge, and all merged tokens that it holds, by rank."""
        encoded = [word.encode() for word in words]
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        end = np.cumsum(sizes)
        found = [np.zeros(0, dtype=np.int64)]
        first, node, length = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        while len(first):
            step = node << 8 | data[first + length]
            node = np.searchsorted(self._steps, step)
            known = self._steps.take(node, mode="clip") == step
            first, node, length = first[known], node[known] + 1, length + 1
            rank = self._ranks[node]
            found.append((word[first] << 32 | rank)[rank >= 0])
            more = first + length < end[word[first]]
            first, node = first[more], node[more]
        merges = np.sort(np.concatenate(found))
        merges = merges[np.diff(merges, prepend=-1) > 0]
        return (_token_strings(self._single_bytes[data], sizes),
                _token_strings(merges & 0xFFFFFFFF, np.bincount(merges >> 32, minlength=len(words))))


def _token_strings(ranks: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Strings of ``counts`` tokens each; the character of a token takes four bytes in UTF-8."""
    characters = (ranks + FIRST_TOKEN).astype("<u4").tobytes().decode("utf-32-le").encode()
    offsets = np.r_[0, np.cumsum(counts)] * 4
    return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(characters)])


@lru_cache(maxsize=4)
def read_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(read_ranks(path))


def _literal(values: list[str]) -> Column:
    return F.split(F.lit(",".join(values)), ",")


def merged(tokens: Column, merges: Column, vocabulary: Vocabulary) -> Column:
    """``tokens`` after applying ``merges`` one after the other."""
    pairs = _literal(vocabulary.pairs)
    return F.when(merges == "", tokens).otherwise(F.aggregate(
        F.split(merges, ""), tokens, lambda done, token: F.replace(done, F.get(pairs, F.ascii(token) - FIRST_TOKEN), token)))


def _start_words(vocabulary: Vocabulary):
    """Single bytes and possible merges of each word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, merges = vocabulary.start(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), tokens.cast(pa.string()), merges.cast(pa.string())], ["word", "tokens", "merges"])
    return run


def _count_words(patterns: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = splitter(patterns), Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                              ["word", "count"])
        for batch in batches:
            for text in batch.column(0):
                for words in split(text.as_py()):
                    counts.update(words)
                    if len(counts) > WORDS_COUNTED:
                        yield counted()
                        counts.clear()
        yield counted()
    return run


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, a few texts at a time."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(), dtype=np.int64)
    low, done = 0, 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(ends, done + SLICE_BYTES, side="right")))
        yield batch.slice(low, high - low)
        low, done = high, ends[high - 1]


def _start_texts(patterns: tuple[str, str], known: dict[str, str], vocabulary: Vocabulary):
    """Each text as pieces: the tokens of known words, then another word's single bytes and merges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(patterns)
        for batch in (part for batch in batches for part in _slices(batch)):
            before, others, offsets = [], [], [0]
            for text in batch.column(0):
                for words in split(text.as_py()):
                    found = list(map(known.get, words))
                    at = 0
                    for i in [i for i, tokens in enumerate(found) if tokens is None]:
                        before.append("".join(found[at:i]))
                        others.append(words[i])
                        at = i + 1
                    before.append("".join(found[at:]))
                    others.append("")
                offsets.append(len(others))
            started = [vocabulary.start(others[low:low + WORDS_STARTED]) for low in range(0, len(others), WORDS_STARTED)]
            tokens, merges = (pa.concat_arrays([pa.array([], pa.large_string()), *column]).cast(pa.string())
                              for column in (zip(*started) if started else ((), ())))
            pieces = pa.StructArray.from_arrays([pa.array(before, pa.string()), tokens, merges], ["before", "tokens", "merges"])
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pieces), *batch.columns[1:]],
                ["_pieces", *batch.schema.names[1:]])
    return run


def most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words with the highest ``count``, at most ``most``: all above a level of counts, or none if too many tie."""
    level = F.floor(F.log2("count") * 8)
    least = None
    for found, size in sorted(words.groupBy(level).count().collect(), reverse=True):
        most -= size
        if most < 0:
            break
        least = found
    return words.where(level >= least) if least is not None else words.limit(0)


def _token_characters(docs: DataFrame, ranks_path: str, keep: tuple[str, ...], known_words: int) -> DataFrame:
    """Every row's text as ``_tokens``, a string with one character for each token, and the columns named in ``keep``."""
    vocabulary, patterns = read_vocabulary(ranks_path), split_patterns()
    words = materialize(docs.select("text").mapInArrow(_count_words(patterns), "word string, count long")
                        .groupBy("word").agg(F.sum("count").alias("count")), "words")
    frequent = most_frequent(words.where(F.octet_length("word") <= KNOWN_WORD_BYTES), known_words)
    known = dict(frequent.select("word").repartition(ENCODING_TASKS)
                 .mapInArrow(_start_words(vocabulary), "word string, tokens string, merges string")
                 .select("word", merged(F.col("tokens"), F.col("merges"), vocabulary)).collect())

    pieces = docs.select("text", *keep).mapInArrow(
        _start_texts(patterns, known, vocabulary),
        f"_pieces array<struct<before: string, tokens: string, merges: string>>{_types(docs, keep)}")
    tokens = F.transform("_pieces", lambda piece: F.concat(
        piece["before"], merged(piece["tokens"], piece["merges"], vocabulary)))
    return pieces.select(F.array_join(tokens, "").alias("_tokens"), *keep)


def _types(docs: DataFrame, keep: tuple[str, ...]) -> str:
    return "".join(f", `{name}` {docs.schema[name].dataType.simpleString()}" for name in keep)


def encode_texts(docs: DataFrame, ranks_path: str, keep: tuple[str, ...] = ("doc_id",),
                 known_words: int = KNOWN_WORDS) -> DataFrame:
    """Token ids of every row's ``text``, as ``tokens`` (array of int) after the columns named in ``keep``.

    One row per input row, repeated rows included; a null or empty text has no
    tokens.  Strings that look like special tokens are ordinary text.
    ``ranks_path`` is a ``.tiktoken`` file that the driver can read.
    """
    return (_token_characters(docs, ranks_path, keep, known_words)
            .mapInArrow(_token_ids, f"tokens array<int>{_types(docs, keep)}").select(*keep, "tokens"))


def _ids(tokens: str) -> np.ndarray:
    """Ids of the tokens that the characters stand for."""
    return np.frombuffer(tokens.encode("utf-32-le"), dtype=np.int32) - FIRST_TOKEN


def _token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_ids(tokens.as_py()) for tokens in batch.column(0)]
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, offsets[:0]])))
        yield pa.RecordBatch.from_arrays([ids, *batch.columns[1:]], ["tokens", *batch.schema.names[1:]])


class Decoder:
    """Turns token ids back into the bytes of their text."""

    def __init__(self, ranks_path: str):
        self._pieces = {rank: token for token, rank in read_ranks(ranks_path).items()}

    def __call__(self, ids: list[int]) -> bytes:
        """The tokens' bytes one after the other; an id without a token raises a KeyError."""
        return b"".join(map(self._pieces.__getitem__, ids))


def decode_tokens(encoded: DataFrame, ranks_path: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The text of every row's ``tokens``, as ``data`` (binary) after the columns named in ``keep``; null stays null."""
    decode = Decoder(ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [decode(ids.as_py()) if ids.is_valid else None for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(data, pa.binary())], [*batch.schema.names[1:], "data"])
    kept = "".join(f"`{name}` {encoded.schema[name].dataType.simpleString()}, " for name in keep)
    return encoded.select("tokens", *keep).mapInArrow(run, f"{kept}data binary")


def _digests(decode: Decoder):
    """Number of ids, and SHA-256 of their decimal digits and of the decoded bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], ([], [])
            for tokens in batch.column(0):
                ids = _ids(tokens.as_py())
                written, decoded = hashlib.sha256(), hashlib.sha256()
                for low in range(0, len(ids), IDS_HASHED):
                    part = ids[low:low + IDS_HASHED].tolist()
                    written.update((" " * (low > 0) + " ".join(map(str, part))).encode())
                    decoded.update(decode(part))
                counts.append(len(ids))
                for found, digest in zip(digests, (written, decoded)):
                    found.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(counts, pa.int64()), *(pa.array(d, pa.string()) for d in digests)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: number of byte-level tokens, SHA-256 of their ids and of the bytes they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(F.col("doc_id").cast("long"), "text")
    return (_token_characters(docs, path, ("doc_id",), KNOWN_WORDS)
            .mapInArrow(_digests(Decoder(path)), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))
