"""Vectorised word and n-gram hashes of whole Arrow string columns.

Texts are read straight from the column's UTF-8 buffer.  A word is a maximal run of
bytes that are not separators; A-Z count as a-z.  Every hash depends on the bytes of
its words alone, so the same words hash alike in any row, batch, task or run.  Work
proceeds in slices of whole texts, so memory follows the slice, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19

# White space: space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# All of ASCII but digits and letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_rng = np.random.default_rng(20240117)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_EXACT_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """``base**i`` modulo 2**64 for every i below ``length``, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each, or of a single longer text."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = max(first + 1, min(last, len(bounds) - 1))
        yield first, last
        first = last


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each span of ``codes``; equal spans hash alike wherever they lie."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_table(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(codes) + 1)[starts])


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of spans of UTF-8 bytes, with A-Z lower-cased."""
    return span_hashes(_BYTE_CODES[data], starts, ends)


def exact_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of spans of bytes as they are."""
    return span_hashes(_EXACT_CODES[data], starts, ends)


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, and each text's range of words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Find and hash the words of texts lying back to back in ``data``."""
    bounds = bounds - bounds[0]
    inside = ~separators[data]
    opening = inside.copy()
    opening[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    opening[heads] = inside[heads]
    closing = inside.copy()
    closing[:-1] &= ~inside[1:]
    tails = bounds[1:][bounds[1:] > 0] - 1
    closing[tails] = inside[tails]
    starts, ends = np.flatnonzero(opening), np.flatnonzero(closing) + 1
    return Words(starts, ends, byte_span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def ngrams(found: Words, size: int, whole_short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of runs in each text.

    A text of fewer words, but not none, is one run of all its words, unless
    ``whole_short`` is false.  Runs are in reading order and never cross texts.
    """
    counts = np.diff(found.bounds)
    runs = np.maximum(counts - size + 1, 0)
    short = np.flatnonzero((counts > 0) & (counts < size)) if whole_short else np.empty(0, np.int64)
    runs[short] = 1
    firsts = np.repeat(found.bounds[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    total = np.zeros(len(firsts), np.uint64)
    if len(short):
        lengths = np.full(len(firsts), size)
        lengths[(np.cumsum(runs) - runs)[short]] = counts[short]
        for place in range(size):
            total += np.where(place < lengths, padded[firsts + place] * _PLACES[place], np.uint64(0))
        total += lengths.astype(np.uint64)
    else:
        for place in range(size):
            total += padded[firsts + place] * _PLACES[place]
        total += np.uint64(size)
    return mix(total), runs


def distinct_sorted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's hashes and drop repeats; returns them and the new counts."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    hashes = hashes.copy()
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[first:last].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    heads = bounds[:-1][counts > 0]
    keep[heads] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], np.diff(kept[bounds])
