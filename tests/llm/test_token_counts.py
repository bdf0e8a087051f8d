"""Context limits are answered whether or not a document has that length."""

from tickertone.llm import token_counts


def test_limits_between_lengths(spark):
    lengths = [0, 3, 3, 10, 5_000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "n_tokens long, n_docs long")
    limits = [1, 3, 2_048, 2_048, 9_000, None]
    got = token_counts.at_limits(histogram, spark.createDataFrame([(x,) for x in limits], "limit int")).collect()
    assert sorted(map(tuple, got)) == [
        (x, sum(n > x for n in lengths), sum(min(n, x) for n in lengths), sum(max(n - x, 0) for n in lengths),
         1 - sum(n > x for n in lengths) / len(lengths)) for x in (1, 3, 2_048, 9_000)]
    table = {r.n_tokens: r for r in token_counts.limit_table(histogram).collect()}
    assert [tuple(r)[1:] for r in got if r.limit == 3] == [tuple(table[3])[2:]]
