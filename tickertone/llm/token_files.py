"""Token ids in binary files that give back single documents without reading the rest.

A file is a sequence of independent zstandard frames, as any zstandard tool reads it:

* the first frame is JSON: the file's place among all files and its documents' ids;
* each further frame holds one document's token ids, little-endian unsigned 32-bit;
* a skippable frame ends the file.  It is the seek table: for each frame the compressed
  size, the plain size and a checksum, then the number of frames and a magic number.

A reader finds a document's frame by adding up sizes and decompresses that frame alone.
Documents lie in ascending order of their ids, within files and from file to file.

Files are written by Spark's own committer, so they may lie in any store that Spark
reaches, and a lost task leaves no half file.  It ends every record with a separator; a
file is one record here, and the separator is the magic number that ends the seek table.
"""

from __future__ import annotations

import json
import os
import struct
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tickertone.llm.bpe import Encoder
from tickertone.llm.hashing import row_slices, text_buffer
from tickertone.operators.joins import bounded_broadcast
from tickertone.session import cut_lineage, fresh_folder
from tickertone.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
# The id that ends every document.
END_ID = 0
# Plain bytes of ids after which a new file begins; a longer document has a file of its own.
FILE_BYTES = 32 << 20
# Plain bytes of ids that a reader hands on at a time.
READ_BYTES = 4 << 20

# Texts, and different words of them, encoded at a time.
ROWS_AT_ONCE = 500
WORDS_AT_ONCE = 2000

# Numbers that the seekable zstandard format fixes: the skippable frame's magic number, the
# seek table's own, and the flag for checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEK_TABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)
WITH_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER_BYTES = 9


class PieceTokenizer:
    """Encodes words and texts with a tokenizer given as JSON; special tokens are plain text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        # The tokenizer returns far more than ids for each word, so it gets few at a time.
        return [found.ids for first in range(0, len(pieces), WORDS_AT_ONCE)
                for found in self.tokenizer.encode_batch_fast(
                    [piece.decode() for piece in pieces[first:first + WORDS_AT_ONCE]], add_special_tokens=False)]


@lru_cache(maxsize=1)
def _unassigned() -> np.ndarray:
    """Which characters this Python's Unicode tables don't know; a tokenizer's may be newer."""
    return np.array([unicodedata.category(chr(point)) == "Cn" for point in range(sys.maxunicode + 1)])


def _has_unassigned(text: bytes) -> bool:
    return bool(_unassigned()[np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)].any())


class TextTokenizer(Encoder):
    """Encodes whole columns; the tokenizer sees each different word of a task once.

    Texts with characters that can't be told to be letters or not go to it as a whole.
    """

    def __init__(self, definition: str):
        self.merger = PieceTokenizer(definition)
        self._forget()

    def encode(self, column: pa.Array) -> pa.Array:
        found = super().encode(column)
        data, bounds = text_buffer(column)
        odd = {row: text for first, last in row_slices(bounds) if _has_unassigned(data[bounds[first]:bounds[last]].tobytes())
               for row in range(first, last) if _has_unassigned(text := data[bounds[row]:bounds[row + 1]].tobytes())}
        if odd:
            whole = dict(zip(odd, self.merger.encode(list(odd.values()))))
            found = pa.array([whole.get(row, ids) for row, ids in enumerate(found.to_pylist())], pa.list_(pa.int32()))
        return found


@lru_cache(maxsize=1)
def _text_tokenizer(definition: str) -> TextTokenizer:
    """One tokenizer for all tasks that a Python process runs, with the words it remembers."""
    return TextTokenizer(definition)


class FileBuilder:
    """Collects the frames of one file."""

    def __init__(self):
        self.packer = zstandard.ZstdCompressor()
        self.ids, self.frames, self.entries, self.plain = [], [], [], 0

    def _frame(self, data: bytes) -> tuple[bytes, tuple[int, int, int]]:
        packed = self.packer.compress(data)
        return packed, (len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)

    def add(self, doc_id, tokens: bytes) -> None:
        packed, entry = self._frame(tokens)
        self.ids.append(doc_id)
        self.frames.append(packed)
        self.entries.append(entry)
        self.plain += len(tokens)

    def finish(self, number: int) -> bytes:
        """The whole file without the magic number at its end."""
        head, entry = self._frame(json.dumps({"file": number, "documents": self.ids}).encode())
        table = np.array([entry, *self.entries], ENTRY)
        return b"".join([head, *self.frames,
                         struct.pack("<II", SKIPPABLE_MAGIC, table.nbytes + FOOTER_BYTES), table.tobytes(),
                         struct.pack("<IB", len(table), WITH_CHECKSUMS)])


class TokenFile:
    """Reads single frames of one file's content."""

    def __init__(self, content: bytes):
        self.content = content
        frames, flags = struct.unpack("<IB", content[-FOOTER_BYTES:-4])
        if content[-4:] != SEEK_TABLE_MAGIC or flags != WITH_CHECKSUMS:
            raise ValueError("not a file of token ids: it has no seek table with checksums")
        self.table = np.frombuffer(content, ENTRY, frames, len(content) - FOOTER_BYTES - frames * ENTRY.itemsize)
        self.ends = np.cumsum(self.table["packed"], dtype=np.int64)
        self.tokens = self.table["plain"][1:].astype(np.int64) // 4

    def frame(self, place: int) -> bytes:
        packed, plain, checksum = self.table[place].tolist()
        end = int(self.ends[place])
        data = zstandard.ZstdDecompressor().decompress(self.content[end - packed:end], max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {place} is damaged: its checksum differs")
        return data

    def head(self) -> dict:
        return json.loads(self.frame(0))


def _build_files(tokenizer, end_id: int, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file = _text_tokenizer(tokenizer.value), FileBuilder()
        # Partitions hold ascending ranges of ids, so this numbers files in that order.
        number = TaskContext.get().partitionId() << 32
        for batch in (whole.slice(first, ROWS_AT_ONCE) for whole in batches for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            found = encoder.encode(batch.column(1))
            ids, bounds = found.values.to_numpy().astype("<u4"), found.offsets.to_numpy()
            end = struct.pack("<I", end_id)
            for doc_id, first, last in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                if file.ids and file.plain + 4 * (last - first) > file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([file.finish(number)])], ["content"])
                    file, number = FileBuilder(), number + 1
                file.add(doc_id, ids[first:last].tobytes() + end)
        if file.ids:
            yield pa.RecordBatch.from_arrays([pa.array([file.finish(number)])], ["content"])
    return run


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer_path: str | None = None, end_id: int = END_ID, file_bytes: int = FILE_BYTES) -> None:
    """Write the token ids of every whole text to new files in the folder ``path``.

    Each document's ids end with ``end_id``; a null or empty text has no others.  Documents
    are in ascending order of ``id_col``, those without an id first; rows that share an id
    are all written, side by side.  Ids are whole numbers or strings.  Without a path, the
    tokenizer is ``TOKENIZER_FILE`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    # The row number parts rows with one id, so that a great many of them don't end in one task.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    files = (rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row").select("id", "text")
             .mapInArrow(_build_files(tokenizer, end_id, file_bytes), "content binary"))
    (files.select(F.col("content").cast("string")).write.mode("errorifexists")
     .option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1")
     .option("lineSep", SEEK_TABLE_MAGIC.decode("ISO-8859-1")).text(path))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of ids in each file, from its first frame and seek table alone."""
    for batch in batches:
        files = [TokenFile(content.as_py()) for content in batch.column(0)]
        yield pa.RecordBatch.from_arrays([pa.array([file.head()["file"] for file in files], pa.int64()),
                                          pa.array([int(file.tokens.sum()) for file in files], pa.int64())], ["file", "held"])


def _places(id_type: pa.DataType):
    """The frame that holds each document, from the first frame alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = TokenFile(content.as_py()).head()["documents"]
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ids), pa.string()), pa.array(ids, id_type),
                                                  pa.array(range(1, len(ids) + 1), pa.int32())], ["path", "id", "frame"])
    return run


def _unpack(id_type: pa.DataType):
    """The wanted documents of each file, or all where none are named."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, frames in zip(batch.column(0), batch.column(1)):
                file = TokenFile(content.as_py())
                head, before = file.head(), np.cumsum(file.tokens) - file.tokens
                wanted = np.array(sorted(frames.as_py() or range(1, len(file.table))), np.int64)
                parts = np.cumsum(4 * file.tokens[wanted - 1]) // READ_BYTES
                for at in np.split(wanted, np.flatnonzero(np.diff(parts)) + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([head["file"]] * len(at), pa.int64()), pa.array([head["documents"][i - 1] for i in at], id_type),
                         pa.array(before[at - 1]), pa.array(file.tokens[at - 1]), pa.array([file.frame(i) for i in at], pa.binary())],
                        ["file", "id", "before", "n_tokens", "tokens"])
    return run


def read_token_files(spark: SparkSession, path: str, wanted: DataFrame | None = None, id_col: str = "doc_id",
                     id_type: T.DataType = T.LongType()) -> DataFrame:
    """Documents from the files in ``path``: all, or those whose ids ``wanted`` lists.

    Columns of the result: ``id_col``; ``start``, the ids of all documents before it in all
    files; ``n_tokens``; and ``tokens``, its ids as little-endian unsigned 32-bit numbers.
    Only wanted documents are decompressed, and each is held against its checksum.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    id_field, arrow_type = T.StructField("id", id_type), to_arrow_type(id_type)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = (files.select("content").mapInArrow(_sizes, "file long, held long")
              .select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("files_before")))
    if wanted is None:
        asked = files.select("content", F.lit(None).cast("array<int>").alias("frames"))
    else:
        listed = files.mapInArrow(_places(arrow_type), T.StructType([T.StructField("path", T.StringType()), id_field,
                                                                     T.StructField("frame", T.IntegerType())]))
        frames = (listed.join(wanted.select(F.col(id_col).alias("id")), "id", "left_semi")
                  .groupBy("path").agg(F.collect_list("frame").alias("frames")))
        asked = files.join(frames, "path").select("content", "frames")
    shape = T.StructType([T.StructField("file", T.LongType()), id_field, T.StructField("before", T.LongType()),
                          T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    # A row for each file; joined by broadcast while they are few, so that ids needn't be shuffled.
    starts = bounded_broadcast(cut_lineage(starts))
    return asked.mapInArrow(_unpack(arrow_type), shape).join(starts, "file").select(
        F.col("id").alias(id_col), (F.col("files_before") + F.col("before")).alias("start"), "n_tokens", "tokens")


def stored_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of the ``documents`` table to files, and describe what they give back."""
    path = fresh_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
