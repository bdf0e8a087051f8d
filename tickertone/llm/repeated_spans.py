"""Remove passages that an earlier document already holds, byte by byte.

A byte goes if some window of ``WINDOW`` bytes over it also starts in a document with a
smaller id.  Windows are never compared all with all:

A text that equals an earlier one goes whole.  Of the others:

1. Every window has an anchor, the short byte string in it with the least hash.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs, so there is
   about one anchor for every sixteen windows.  Anchors of a single document go first.
2. The stretch of text that one anchor's windows cover is compared as a whole.  It is
   known to be repeated if an earlier document has an equal stretch.
3. Only different stretches around one anchor, as at the edges of a shared passage or
   beside an edit, are compared window by window, in the order of their documents.
   An anchor in a line that many documents share has too many of them for one task's
   memory; the windows of such a crowded anchor are dealt out by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickertone.llm import hashing
from tickertone.llm.tasks import signed
from tickertone.sources.tables import read_table

WINDOW = 50
# Bytes of an anchor.  Longer ones are rarer by chance but stand closer together.
ANCHOR = 20
# Bits of an anchor's hash by which anchors of a single document are found.  Fewer take less
# room on disk; an anchor that is kept by chance is dropped once its stretches are compared.
SIEVE = np.uint64((1 << 40) - 1)
# Different stretches around one anchor are compared in a task's memory up to this many
# bytes in all.  Each byte begins a window, which takes some 150 bytes there.
CROWDED_BYTES = 512 << 10


def _stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: its hash, and the run's row, first byte and last window."""
    windows = len(data) - WINDOW + 1
    if windows < 1:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    at = np.arange(len(data) - ANCHOR + 1)
    least = hashing.exact_span_hashes(data, at, at + ANCHOR)
    reach, span = 1, WINDOW - ANCHOR + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:windows] == row[WINDOW - 1:]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | (least[1:] != least[:-1]) | (row[1:windows] != row[:windows - 1])
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return least[first], row[first], first, last


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, id) of every stretch, the anchor by its ``SIEVE`` bits."""
    for batch in batches:
        data, bounds = hashing.text_buffer(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for start, end in hashing.row_slices(bounds):
            anchors, rows, _, _ = _stretches(data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start])
            yield pa.RecordBatch.from_arrays([signed(anchors & SIEVE), pa.array(ids[start:end][rows])], ["anchor", "id"])


def _shared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches whose anchors also stand in other documents, with their bytes."""
    for batch in batches:
        ids, held = batch.column(0).to_numpy(), batch.column(2)
        data, bounds = hashing.text_buffer(batch.column(1))
        for start, end in hashing.row_slices(bounds):
            part = data[bounds[start]:bounds[end]]
            anchors, rows, first, last = _stretches(part, bounds[start:end + 1] - bounds[start])
            cuts = np.searchsorted(rows, np.arange(end - start + 1))
            shared = np.zeros(len(anchors), bool)
            for row in range(end - start):
                own = held[start + row].values.to_numpy().view(np.uint64)
                shared[cuts[row]:cuts[row + 1]] = np.isin(anchors[cuts[row]:cuts[row + 1]] & SIEVE, own)
            anchors, rows, first, last = anchors[shared], rows[shared], first[shared], last[shared] + WINDOW
            raw = part.tobytes()
            yield pa.RecordBatch.from_arrays(
                [signed(anchors), signed(hashing.exact_span_hashes(part, first, last)), pa.array(ids[start:end][rows]),
                 pa.array(first - (bounds[start:end] - bounds[start])[rows]),
                 pa.array([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                ["anchor", "stretch", "id", "first", "bytes"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges that a smaller id has too; rows come by anchor, then id.

    Rows without bytes are known to be repeated as a whole.
    """
    anchor, current = None, None
    earlier: set[bytes] = set()
    own: set[bytes] = set()
    for batch in batches:
        ids, firsts, lasts = [], [], []
        for key, doc, first, last, text in zip(*(column.to_pylist() for column in batch.columns)):
            if text is None:
                ids.append(doc)
                firsts.append(first)
                lasts.append(last)
                continue
            if key != anchor:
                anchor, current, earlier, own = key, doc, set(), set()
            elif doc != current:
                earlier |= own
                current, own = doc, set()
            windows = [text[at:at + WINDOW] for at in range(len(text) - WINDOW + 1)]
            for at in [at for at, window in enumerate(windows) if window in earlier] if earlier else []:
                if ids and ids[-1] == doc and firsts[-1] <= first + at <= lasts[-1]:
                    lasts[-1] = max(lasts[-1], first + at + WINDOW)
                else:
                    ids.append(doc)
                    firsts.append(first + at)
                    lasts.append(first + at + WINDOW)
            own.update(windows)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, firsts, lasts)], ["id", "first", "last"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, window, id, first) of every window of the stretches, the window as a hash."""
    for batch in batches:
        data, bounds = hashing.text_buffer(batch.column(3))
        anchors, ids, firsts = (batch.column(i).to_numpy() for i in range(3))
        for start, end in hashing.row_slices(bounds):
            part, cuts = data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start]
            counts = np.diff(cuts) - WINDOW + 1
            rows = np.repeat(np.arange(end - start), counts)
            within = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
            at = cuts[rows] + within
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[start:end][rows]), signed(hashing.exact_span_hashes(part, at, at + WINDOW)),
                 pa.array(ids[start:end][rows]), pa.array(firsts[start:end][rows] + within)],
                ["anchor", "window", "id", "first"])


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, text, spans): each text with the byte ranges that a smaller id holds too.

    A range has ``first`` and ``last``, without ``last``; ranges may overlap and come in
    any order.  Ids are distinct integers.  Null texts are empty, texts shorter than a
    window have no ranges, and rows without an id are compared with nothing.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = texts.where("id is not null")  # the same in all joins, so that the texts are shuffled once
    digests = named.select("id", F.unhex(F.sha2("text", 256)).alias("digest"),
                                                   F.octet_length("text").cast("long").alias("last"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("id"))
    copies = digests.join(firsts.withColumnRenamed("id", "original"), "digest").where(
        (F.col("original") < F.col("id")) & (F.col("last") >= WINDOW)).select("id", F.lit(0).cast("long").alias("first"), "last")
    known = named.join(firsts.select("id").hint("shuffle_hash"), "id", "left_semi")
    by_anchor = Window.partitionBy("anchor")
    shared = (known.mapInArrow(_anchors, "anchor long, id long")
              .withColumns({"low": F.min("id").over(by_anchor), "high": F.max("id").over(by_anchor)})
              .where("low < high").groupBy("id").agg(F.collect_set("anchor").alias("anchors")))
    different = F.when(F.col("earliest") == F.col("id"), F.col("bytes"))
    stretches = (known.join(shared.hint("shuffle_hash"), "id").select("id", "text", "anchors")
                 .mapInArrow(_shared_stretches, "anchor long, stretch long, id long, first long, bytes binary")
                 .withColumns({"low": F.min("stretch").over(by_anchor), "high": F.max("stretch").over(by_anchor)})
                 .withColumn("earliest", F.min("id").over(Window.partitionBy("anchor", "stretch")))
                 .withColumn("size", F.sum(F.octet_length(different)).over(by_anchor))
                 .where("earliest < id or low < high")
                 .select("anchor", "id", "first", (F.col("first") + F.octet_length("bytes")).alias("last"),
                         different.alias("bytes"), ((F.col("low") < F.col("high")) & (F.col("size") > CROWDED_BYTES)).alias("crowded")))
    found = (stretches.where("not crowded or bytes is null").drop("crowded")
             .sortWithinPartitions("anchor", "id", "first").mapInArrow(_repeated, "id long, first long, last long"))
    windows = stretches.where("crowded and bytes is not null").select("anchor", "id", "first", "bytes").mapInArrow(
        _windows, "anchor long, window long, id long, first long")
    owners = windows.groupBy("anchor", "window").agg(F.min("id").alias("owner"))
    crowded = windows.join(owners, ["anchor", "window"]).where("owner < id").select(
        "id", "first", (F.col("first") + WINDOW).alias("last"))
    spans = found.unionByName(crowded).unionByName(copies).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    rows = named.join(spans.hint("shuffle_hash"), "id", "left")
    others = texts.where("id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return rows.unionByName(others).withColumnRenamed("id", id_col)


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes left of each text, and how many bytes and runs of bytes went."""
    out = []
    for text, ranges in zip(texts.to_pylist(), spans.to_pylist()):
        raw, kept, removed, runs, at = (text or "").encode(), [], 0, 0, 0
        joined: list[list[int]] = []
        for first, last in sorted((x["first"], x["last"]) for x in ranges or []):
            if joined and first <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], last)
            else:
                joined.append([first, last])
        for first, last in joined:
            kept.append(raw[at:first])
            removed, runs, at = removed + last - first, runs + 1, last
        out.append({"kept": b"".join([*kept, raw[at:]]), "n_removed": removed, "n_spans": runs})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, n_bytes, kept, n_removed, n_spans): the bytes that remain of each text.

    ``kept`` is binary, since a cut may fall inside a character.
    """
    cut = F.arrow_udf(_cut, "struct<kept: binary, n_removed: long, n_spans: long>")
    return find_repeats(docs, id_col, text_col).select(
        id_col, F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        id_col, "n_bytes", "cut.kept", "cut.n_removed", "cut.n_spans")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages cost each document of the ``documents`` table."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
