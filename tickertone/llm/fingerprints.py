"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the k least hashes of a text's distinct word shingles, as unsigned
64-bit big-endian numbers in ascending order.  The least hashes of a union are among
those of its parts, so fingerprints of parts merge into that of the whole.  Two of them
estimate resemblance and containment, and one of them the number of shingles; with
fewer than k shingles all three are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import hashing

SHINGLE_WORDS = 5
KEPT_HASHES = 64


def _sketches(column: pa.Array, kept: int, size: int) -> pa.Array:
    data, bounds = hashing.text_buffer(column)
    out: list[bytes] = []
    for first, last in hashing.row_slices(bounds):
        found = hashing.words(data[bounds[first]:bounds[last]], bounds[first:last + 1])
        grams, counts = hashing.distinct_sorted(*hashing.ngrams(found, size))
        starts = np.cumsum(counts) - counts
        grams = grams.astype(">u8")
        out += [grams[a:a + n].tobytes() for a, n in zip(starts.tolist(), np.minimum(counts, kept).tolist())]
    return pa.array(out, pa.binary())


def fingerprint(text: Column | str, kept: int = KEPT_HASHES, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as binary.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a
    text of fewer than ``shingle_words`` words is one shingle.  Equal texts have equal
    fingerprints.  Null, empty and blank texts have an empty one.
    """
    def run(column: pa.Array) -> pa.Array:
        return _sketches(column, kept, shingle_words)
    return F.arrow_udf(run, "binary")(text)


def merge(a: np.ndarray, b: np.ndarray, kept: int = KEPT_HASHES) -> np.ndarray:
    """The fingerprint of the union of two shingle sets."""
    return np.union1d(a, b)[:kept]


def estimate_resemblance(a: np.ndarray, b: np.ndarray, kept: int = KEPT_HASHES) -> float:
    """Shared part of the union; 1 for two empty sets."""
    union = merge(a, b, kept)
    return float(np.isin(union, np.intersect1d(a, b, True), True).sum()) / len(union) if len(union) else 1.0


def estimate_count(a: np.ndarray, kept: int = KEPT_HASHES) -> float:
    """The number of distinct shingles."""
    return float(len(a)) if len(a) < kept else (kept - 1) * 2.0**64 / (float(a[kept - 1]) + 1)


def estimate_containment(a: np.ndarray, b: np.ndarray, kept: int = KEPT_HASHES) -> float:
    """The part of ``a`` that lies in ``b``; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    shared = estimate_resemblance(a, b, kept) * estimate_count(merge(a, b, kept), kept)
    return min(1.0, shared / estimate_count(a, kept))


def _estimate(of: Callable[..., float], *sketches: Column | str, kept: int) -> Column:
    def run(*columns: pa.Array) -> pa.Array:
        return pa.array([of(*(np.frombuffer(x or b"", ">u8").astype(np.uint64) for x in row), kept)
                         for row in zip(*(column.to_pylist() for column in columns))], pa.float64())
    if len(sketches) == 1:
        def one(a: pa.Array) -> pa.Array:
            return run(a)
        return F.arrow_udf(one, "double")(*sketches)

    def two(a: pa.Array, b: pa.Array) -> pa.Array:
        return run(a, b)
    return F.arrow_udf(two, "double")(*sketches)


def resemblance(a: Column | str, b: Column | str, kept: int = KEPT_HASHES) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns, 0 to 1; null counts as empty."""
    return _estimate(estimate_resemblance, a, b, kept=kept)


def containment(a: Column | str, b: Column | str, kept: int = KEPT_HASHES) -> Column:
    """Estimated part of the first column's shingles found in the second's, 0 to 1."""
    return _estimate(estimate_containment, a, b, kept=kept)


def shingle_count(a: Column | str, kept: int = KEPT_HASHES) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""
    return _estimate(estimate_count, a, kept=kept)


def merge_by(prints: DataFrame, keys: list[str], print_col: str = "fingerprint", kept: int = KEPT_HASHES) -> DataFrame:
    """One fingerprint per group, that of all its texts together.

    Only each task's least ``kept`` hashes of a group are shuffled.
    """
    places = F.sequence(F.lit(1), F.octet_length(print_col), F.lit(8))
    hashes = prints.where(F.octet_length(print_col) > 0).select(
        *keys, F.explode(F.transform(places, lambda at: F.substring(F.col(print_col), at, F.lit(8)))).alias("hash"))
    least = Window.partitionBy(*keys).orderBy("hash")
    return (hashes.distinct().withColumn("place", F.row_number().over(least)).where(F.col("place") <= kept)
            .groupBy(*keys).agg(F.array_sort(F.collect_list("hash")).alias("held"))
            .select(*keys, F.unhex(F.array_join(F.transform("held", F.hex), "")).alias(print_col)))
