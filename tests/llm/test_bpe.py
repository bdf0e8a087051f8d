"""Encoding equals that of a tokenizer library with the same ranks, and decodes exactly."""

import tiktoken
from tests.llm.cases import documents, texts
from tickertone.llm import bpe, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def library_ids(rows):
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(), special_tokens={})
    return [encoding.encode_ordinary(text or "") for text in rows]


def test_ids_and_round_trip(spark):
    rows = [*texts(), "it's we'll  they'RE 'd'd", "x \n\n y \t", "ababababab" * 50, "  lead", "tail  "]
    docs = bpe.decode(bpe.encode(documents(spark, rows)))
    got = {r.doc_id: r for r in docs.collect()}
    assert [got[i].token_ids for i in range(len(rows))] == library_ids(rows)
    assert [bytes(got[i].decoded).decode() for i in range(len(rows))] == [text or "" for text in rows]


def test_limits_equal_sums_over_all_lengths(spark):
    lengths = [len(ids) for ids in library_ids(texts())]
    table = token_counts.limit_table(token_counts.length_histogram(documents(spark))).collect()
    assert sorted(r.n_tokens for r in table) == sorted(set(lengths))
    for row in table:
        assert row.n_docs == lengths.count(row.n_tokens)
        assert row.docs_longer == sum(n > row.n_tokens for n in lengths)
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in lengths)
        assert row.tokens_cut == sum(lengths) - row.tokens_kept


def test_no_documents(spark):
    empty = documents(spark).limit(0)
    assert bpe.decode(bpe.encode(empty)).count() == 0
    assert token_counts.limit_table(token_counts.length_histogram(empty)).count() == 0
