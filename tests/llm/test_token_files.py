import io
import os
import sys
import tempfile

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tests.llm import cases
from tickertone.llm import token_files


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


def fresh_path():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ids")


def ids_of(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]


@pytest.mark.parametrize("file_bytes", [token_files.FILE_BYTES, 2000])
def test_files_give_back_the_ids_of_every_text(spark, tokenizer, file_bytes):
    path = fresh_path()
    token_files.write_token_files(cases.documents(spark), path, file_bytes=file_bytes)
    found = sorted(token_files.read_token_files(spark, path).collect())
    start = 0
    for row, (doc_id, text) in zip(found, enumerate(cases.texts()), strict=True):
        ids = ids_of(tokenizer, text)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)

    wanted = spark.createDataFrame([(3,), (17,), (17,), (999,), (None,)], "doc_id long")
    assert sorted(token_files.read_token_files(spark, path, wanted).collect()) == [found[3], found[17]]


def test_any_zstandard_reader_decompresses_a_file(spark, tokenizer):
    path = fresh_path()
    token_files.write_token_files(cases.documents(spark, ["one two", None]).coalesce(1), path)
    parts = [open(os.path.join(path, name), "rb").read() for name in os.listdir(path) if name.startswith("part-")]
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(part), read_across_frames=True).read() for part in parts)
    assert np.array(ids_of(tokenizer, "one two"), "<u4").tobytes() in plain


def test_only_a_damaged_document_fails():
    file = token_files.FileBuilder()
    file.add(1, b"\x01\x00\x00\x00")
    file.add(2, b"\x02\x00\x00\x00")
    content = bytearray(file.finish(0) + token_files.SEEK_TABLE_MAGIC)
    whole = token_files.TokenFile(bytes(content))
    content[whole.ends[1] - 1 - 3] ^= 1  # a byte of the first document's frame
    damaged = token_files.TokenFile(bytes(content))
    assert damaged.frame(2) == b"\x02\x00\x00\x00"
    with pytest.raises((ValueError, zstandard.ZstdError)):
        damaged.frame(1)
    with pytest.raises(ValueError):
        token_files.TokenFile(bytes(content[:-4]) + b"text")


def test_missing_repeated_and_text_ids(spark):
    rows = [(None, "a"), (None, "b"), ("x", "c"), ("x", "c"), ("é", None)]
    path = fresh_path()
    token_files.write_token_files(spark.createDataFrame(rows, "name string, body string"), path, "name", "body")
    found = token_files.read_token_files(spark, path, id_col="name", id_type=T.StringType()).orderBy("start").collect()
    assert [r.name for r in found] == [None, None, "x", "x", "é"]
    assert [r.n_tokens for r in found] == [2, 2, 2, 2, 1] and [r.start for r in found] == [0, 2, 4, 6, 8]


def test_an_empty_table_gives_no_documents(spark):
    path = fresh_path()
    token_files.write_token_files(cases.documents(spark, []), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_words_of_every_character_are_cut_as_the_tokenizer_cuts_them(tokenizer):
    characters = [chr(i) for i in range(1, sys.maxunicode + 1, 61) if not 0xD800 <= i < 0xE000]
    texts = [f"a{c}1 {c}'s  {c}" for c in characters]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), encoding="utf-8") as file:
        mine = token_files.TextTokenizer(file.read())
    expected = [found.ids for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert mine.encode(pa.array(texts)).to_pylist() == expected
