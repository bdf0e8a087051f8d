"""Byte-level BPE encoding and decoding of a text column.

Texts are cut into pieces (words with their leading space, numbers, punctuation,
white space) and every different piece of a batch is encoded once.  All of them are
merged together: an inverted index leads from each token pair to the places where it
stands, pairs are replayed in rank order, and a merge touches only the pairs beside
it.  The texts' ids are then gathered from their pieces.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import hashing
from tickertone.sources.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Different pieces that a task remembers before it starts anew.
REMEMBERED_PIECES = 500_000
# Text whose new pieces are merged together; their index takes much more memory.
SLICE_BYTES = 1 << 19

SPACE, LETTER, NUMBER, OTHER = range(4)
# Endings that split off a word after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file.

    Without a path, the multilingual vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _character_classes() -> np.ndarray:
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for point in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            classes[point] = LETTER
        elif kind == "N":
            classes[point] = NUMBER
        elif kind == "Z":
            classes[point] = SPACE
    classes[[*range(0x09, 0x0E), 0x85]] = SPACE
    return classes


def piece_starts(points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of texts lying back to back in ``points`` begin.

    A run of letters, of numbers or of other characters is a piece, with one plain
    space before it.  White space before that is a piece; so is a last white-space
    character that isn't a plain space.  Contractions stand alone.
    """
    size = len(points)
    if not size:
        return np.zeros(0, np.int64)
    kinds = _character_classes()[points]
    heads = np.zeros(size + 1, bool)
    heads[bounds] = True
    opens = heads.copy()[:size]
    opens[1:] |= kinds[1:] != kinds[:-1]
    starts = np.flatnonzero(opens)
    ends = np.append(starts[1:], size)
    kind, ended = kinds[starts], heads[ends]
    # Each white-space run begins a piece, and so does its last character before a word.
    begins = opens.copy()
    leads = ends[(kind == SPACE) & ~ended]
    begins[leads - 1] = True
    begins[leads[points[leads - 1] == 0x20]] = False
    quote = np.flatnonzero((points[starts] == 0x27) & (ends - starts == 1) & ~ended & begins[starts])
    quote = quote[kind[np.minimum(quote + 1, len(kind) - 1)] == LETTER]
    padded = np.concatenate([points, np.zeros(2, points.dtype)])
    for ending in CONTRACTIONS:
        first, last = starts[quote] + 1, ends[quote + 1]
        fits = last - first >= len(ending)
        for place, letter in enumerate(ending):
            fits &= padded[first + place] == ord(letter)
        begins[first[fits]] = False
        rest = first[fits] + len(ending)
        begins[rest[rest < last[fits]]] = True
    return np.flatnonzero(begins)


def _merges(ranks: dict[bytes, int]) -> dict[int, int]:
    """The token that each pair of tokens merges into, by ``left << 32 | right``."""
    merges = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                merges[left << 32 | right] = rank
    return merges


def _compact(values: np.ndarray) -> array:
    """Four bytes a number, and quicker to index one by one than a numpy array."""
    return array("i", values.astype(np.int32).tobytes())


class Merger:
    """Encodes pieces by replaying the merges of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merges = _merges(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.byte_pairs = np.array([[self.merges.get(int(a) << 32 | int(b), -1) for b in self.bytes]
                                    for a in self.bytes])

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece."""
        whole = [self.ranks.get(piece) for piece in pieces]
        rest = [piece for piece, rank in zip(pieces, whole) if rank is None]
        merged = iter(self._replay(rest) if rest else [])
        return [next(merged) if rank is None else [rank] for rank in whole]

    def _replay(self, pieces: list[bytes]) -> list[list[int]]:
        """Apply every merge that occurs in ``pieces``, lowest rank first.

        ``pair[place]`` is the rank of the pair that starts at a place, or -1;
        ``places`` leads from a rank to the places where it was seen.
        """
        lengths = np.array([len(piece) for piece in pieces])
        ends = np.cumsum(lengths)
        text = np.frombuffer(b"".join(pieces), np.uint8)
        first = np.append(self.byte_pairs[text[:-1], text[1:]], -1)
        first[ends - 1] = -1
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0):]
        seen, cuts = np.unique(first[order], return_index=True)
        places = dict(zip(seen.tolist(), (part.tolist() for part in np.split(order, cuts[1:]))))
        symbols, pair = _compact(self.bytes[text]), _compact(first)
        word = _compact(np.repeat(np.arange(len(pieces)), lengths))
        edge = np.zeros(len(text) + 1, bool)
        edge[ends] = edge[0] = True
        after = _compact(np.where(edge[1:], -1, np.arange(1, len(text) + 1)))
        before = _compact(np.where(edge[:-1], -1, np.arange(-1, len(text) - 1)))
        merge, queue = self.merges.get, seen.tolist()
        while queue:
            rank = heappop(queue)
            due = places.pop(rank)
            due.sort()
            held = -1  # a word in which this merge made a pair of lower rank; that one goes first
            for place in due:
                if pair[place] != rank:
                    continue
                if word[place] == held:
                    new = [(rank, place)]
                else:
                    follower = after[place]
                    beyond = after[place] = after[follower]
                    symbols[place], symbols[follower], pair[follower] = rank, -1, -1
                    new = []
                    pair[place] = -1
                    if beyond >= 0:
                        before[beyond] = place
                        found = pair[place] = merge(rank << 32 | symbols[beyond], -1)
                        if found >= 0:
                            new.append((found, place))
                    previous = before[place]
                    if previous >= 0:
                        found = pair[previous] = merge(symbols[previous] << 32 | rank, -1)
                        if found >= 0:
                            new.append((found, previous))
                for found, start in new:
                    if found < rank:
                        held = word[place]
                    if found in places:
                        places[found].append(start)
                    else:
                        places[found] = [start]
                        heappush(queue, found)
        left = np.frombuffer(symbols, np.int32)
        kept = np.concatenate([[0], np.cumsum(left >= 0)])[np.concatenate([[0], ends])].tolist()
        ids = left[left >= 0].tolist()
        return [ids[a:b] for a, b in zip(kept[:-1], kept[1:])]


class Encoder:
    """Ids of whole string columns; remembers the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = Merger(ranks)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.offsets = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        encoded = self.merger.encode(pieces)
        lengths = np.array([len(x) for x in encoded], np.int64)
        offsets = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, np.array([i for x in encoded for i in x], np.int32)])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.offsets = np.concatenate([self.offsets, offsets])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def pieces(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For slices of rows: each piece's place among the known ones, and pieces per row."""
        data, bounds = hashing.text_buffer(column)
        for first, last in hashing.row_slices(bounds, SLICE_BYTES):
            raw = data[bounds[first]:bounds[last]]
            text = raw.tobytes().decode()
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            rows = characters[bounds[first:last + 1] - bounds[first]]
            starts = piece_starts(points, rows)
            ends = np.append(starts[1:], len(points)).astype(np.int64)
            hashes = hashing.span_hashes(points.astype(np.uint64) + np.uint64(1), starts, ends)
            different, where, back = np.unique(hashes, return_index=True, return_inverse=True)
            at, found = self._find(different)
            if not found.all():
                if len(self.known) > REMEMBERED_PIECES:
                    found[:] = False
                new = where[~found]
                self._learn(different[~found], [text[a:b].encode() for a, b in
                                                zip(starts[new].tolist(), ends[new].tolist())])
                at, _ = self._find(different)
            yield at[back], np.diff(np.searchsorted(starts, rows))

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for each text; an empty list for a null or empty text."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for at, pieces in self.pieces(column):
            lengths = self.lengths[at]
            totals = np.concatenate([[0], np.cumsum(lengths)])
            ids.append(self.ids[np.repeat(self.offsets[at] - totals[:-1], lengths) + np.arange(totals[-1])])
            counts.append(np.diff(totals[np.concatenate([[0], np.cumsum(pieces)])]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()),
                                        pa.array(np.concatenate(ids)))

    def count(self, column: pa.Array) -> pa.Array:
        """The number of ids of each text."""
        counts = [np.zeros(0, np.int64)]
        for at, pieces in self.pieces(column):
            totals = np.concatenate([[0], np.cumsum(self.lengths[at])])
            counts.append(np.diff(totals[np.concatenate([[0], np.cumsum(pieces)])]))
        return pa.array(np.concatenate(counts))


def _shared(spark: SparkSession, ranks: dict[bytes, int] | None):
    """The vocabulary, whose size the file fixes, for every executor."""
    return spark.sparkContext.broadcast(read_ranks() if ranks is None else ranks)


def encode(docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids",
           ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col``.

    The ids are those of greedy rank-order merging within each piece, without special
    tokens.  Null and empty texts get an empty list.  A column named ``ids_col`` is
    replaced; all others, repeated rows included, stay as they are.
    """
    shared = _shared(docs.sparkSession, ranks)

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for column in columns:
            yield encoder.encode(column)

    return docs.withColumn(ids_col, ids(F.col(text_col)))


def count_tokens(docs: DataFrame, text_col: str = "text", count_col: str = "n_tokens",
                 ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with the number of ids that ``encode`` gives each text; 0 for null."""
    shared = _shared(docs.sparkSession, ranks)

    @F.arrow_udf("long")
    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for column in columns:
            yield encoder.count(column)

    return docs.withColumn(count_col, counts(F.col(text_col)))


def decode(docs: DataFrame, ids_col: str = "token_ids", bytes_col: str = "decoded",
           ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``docs`` with the bytes that each list of ids stands for; empty for null."""
    shared = _shared(docs.sparkSession, ranks)

    @F.arrow_udf("binary")
    def texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens], np.int64)
        offsets, joined = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for column in columns:
            out = []
            for row in range(len(column)):
                ids = column[row].values
                ids = np.zeros(0, np.int64) if ids is None else ids.to_numpy()
                ends = np.cumsum(lengths[ids])
                total = int(ends[-1]) if len(ends) else 0
                spread = np.repeat(offsets[ids] - ends + lengths[ids], lengths[ids])
                out.append(joined[spread + np.arange(total)].tobytes())
            yield pa.array(out, pa.binary())

    return docs.withColumn(bytes_col, texts(F.col(ids_col)))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    ranks = read_ranks()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = encode(docs, ranks=ranks).select("doc_id", "token_ids")
    return decode(encoded, ranks=ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
