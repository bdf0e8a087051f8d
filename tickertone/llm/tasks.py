"""Small helpers for functions that run inside tasks over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit hashes as the signed integers that Spark stores."""
    return pa.array(values.view(np.int64))


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys``, across batch borders.

    The input must be sorted by ``keys``, which must not be null.  Memory holds one
    group and one batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            column = batch.column(key).to_numpy(zero_copy_only=False)
            change[1:] |= column[1:] != column[:-1]
            change[0] |= bool(held) and held[-1].column(key)[-1].as_py() != column[0]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if held and change[first] and last > first:
                yield pa.Table.from_batches(held)
                held = []
            if last > first:
                held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)
