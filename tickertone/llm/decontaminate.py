"""Find and remove benchmark passages in training documents.

The benchmark's windows of consecutive normalised words become a hash set that every
task holds.  Each document's windows are looked up in it, and a hit counts only if the
words themselves agree.  The set is bounded: a larger benchmark is split into parts
that are scanned one after the other, each adding to what the former found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import hashing
from tickertone.session import cut_lineage
from tickertone.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text that tasks hold at once, in characters; beyond it there are more parts.
PART_CHARS = 8_000_000
FLAG_BITS = 22

FOUND = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()),
                          ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                          ("items", pa.list_(pa.string()))])


class Windows:
    """The windows of some benchmark items, by size and words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        self.items: dict[int, dict[bytes, set[str | None]]] = {}
        hashes: dict[int, list[np.ndarray]] = {}
        for item_id, text in items:
            data = np.frombuffer(text.encode(), np.uint8)
            found = hashing.words(data, np.array([0, len(data)]), hashing.PUNCTUATION)
            held = [text.encode()[a:b].lower() for a, b in zip(found.starts, found.ends)]
            if not held:
                continue
            length = min(size, len(held))
            hashes.setdefault(length, []).append(hashing.ngrams(found, length)[0])
            windows = self.items.setdefault(length, {})
            for first in range(len(held) - length + 1):
                windows.setdefault(b" ".join(held[first:first + length]), set()).add(item_id)
        self.flags = {length: np.zeros(1 << FLAG_BITS, bool) for length in hashes}
        for length, parts in hashes.items():
            self.flags[length][np.concatenate(parts) >> np.uint64(64 - FLAG_BITS)] = True


def _search(windows: Windows, column: pa.Array) -> Iterator[tuple[int, dict[int, set], set]]:
    """For each text: its number of words, first words of hits by size, and items."""
    data, bounds = hashing.text_buffer(column)
    for first, last in hashing.row_slices(bounds):
        part = data[bounds[first]:bounds[last]]
        found = hashing.words(part, bounds[first:last + 1], hashing.PUNCTUATION)
        counts = np.diff(found.bounds)
        rows: list[tuple[int, dict[int, set], set]] = [(n, {}, set()) for n in counts.tolist()]
        for length, flags in windows.flags.items():
            grams, runs = hashing.ngrams(found, length, whole_short=False)
            ends = np.cumsum(runs)
            for at in np.flatnonzero(flags[grams >> np.uint64(64 - FLAG_BITS)]).tolist():
                row = int(np.searchsorted(ends, at, "right"))
                word = at - int(ends[row] - runs[row])
                start = int(found.bounds[row]) + word
                text = part[found.starts[start]:found.ends[start + length - 1]].tobytes()
                spots = range(start, start + length)
                key = b" ".join(text[found.starts[i] - found.starts[start]:found.ends[i] - found.starts[start]]
                                for i in spots).lower()
                items = windows.items[length].get(key)
                if items:
                    rows[row][1].setdefault(length, set()).add(word)
                    rows[row][2].update(items)
        yield from rows


def _join_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Overlapping and touching word ranges as one."""
    joined: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1]["last"]:
            joined[-1]["last"] = max(last, joined[-1]["last"])
        else:
            joined.append({"first": first, "last": last})
    return joined


def _parts(benchmark: DataFrame, part_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """The benchmark's items in parts of at most ``part_chars``, or of one longer item."""
    part, held = [], 0
    for row in benchmark.toLocalIterator():
        if part and held + len(row.text) > part_chars:
            yield part
            part, held = [], 0
        part.append((row.item, row.text))
        held += len(row.text)
    yield part


def _scanner(shared, window_words: int):
    """A column function that adds one part's passages to those found earlier."""
    def scan(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = Windows(shared.value, window_words)
        for texts, earlier in columns:
            out = []
            for before, (n_words, hits, names) in zip(earlier.to_pylist(), _search(windows, texts)):
                spans = [(word, word + length) for length, words in hits.items() for word in words]
                if before:
                    spans += [(span["first"], span["last"]) for span in before["spans"]]
                    names |= set(before["items"])
                out.append({"n_words": n_words, "spans": _join_spans(spans), "items": sorted(names - {None})})
            yield pa.array(out, _FOUND_ARROW)
    return F.arrow_udf(scan, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", found_col: str = "found",
                  item_id_col: str = "item_id", item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                  part_chars: int = PART_CHARS) -> DataFrame:
    """``docs`` with a struct of what each whole text shares with the benchmark.

    Words are runs of digits, letters A-Z in either case and non-ASCII characters.  An
    item's windows are its runs of ``window_words`` words; an item of fewer words, but
    not none, is one window.  ``found_col`` holds ``n_words``, the word ranges that
    windows cover (``spans``, from ``first`` up to but without ``last``) and the ids of
    the items they come from, sorted as strings.  Null texts have no words; an item
    without an id marks words but isn't named.  Repeated rows stay.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    scanned = docs.withColumn(found_col, F.lit(None).cast(FOUND))
    for number, part in enumerate(_parts(items.where("text is not null"), part_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(part)
        if number:
            scanned = cut_lineage(scanned)
        scanned = scanned.withColumn(found_col, _scanner(shared, window_words)(text_col, found_col))
    return scanned


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the words in its spans and what stands between them."""
    out = []
    for text, cuts in zip(texts.to_pylist(), spans.to_pylist()):
        if text is not None and cuts:
            raw = text.encode()
            found = hashing.words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), hashing.PUNCTUATION)
            kept, at = [], 0
            for cut in cuts:
                kept.append(raw[at:found.starts[cut["first"]]])
                at = int(found.ends[cut["last"] - 1])
            text = b"".join([*kept, raw[at:]]).decode()
        out.append(text)
    return pa.array(out, pa.string())


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", whole_documents: bool = True) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Documents that share a window go as a whole, or else only the words that windows
    cover are cut from them.  Clean documents, null and empty texts stay as they are.
    """
    name = "found"
    while name in docs.columns:
        name += "_"
    found = find_passages(docs, benchmark, text_col, name)
    if whole_documents:
        return found.where(F.size(f"{name}.spans") == 0).drop(name)
    return found.withColumn(text_col, F.arrow_udf(cut_spans, "string")(F.col(text_col), F.col(f"{name}.spans"))).drop(name)


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """What each document of the ``documents`` table shares with the ``benchmark`` table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark")).select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
