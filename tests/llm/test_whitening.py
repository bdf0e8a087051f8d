import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickertone.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def embeddings(spark, vectors):
    """Vectors as a table over a few partitions, with column names that the result uses too."""
    return spark.createDataFrame([(i, v, "own", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def by_hand(vectors, components):
    """The same numbers from one matrix in memory: (deviations, variances, coordinates)."""
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], object)
    n, sums = len(x), x.sum(axis=0)
    scaled = n * x - sums
    covariance = (scaled.T @ scaled / n ** 3).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    return (scaled ** 2).sum(axis=1), variances, (scaled / n).astype(float) @ directions[:, order] / np.sqrt(variances[order])


@pytest.mark.parametrize("scale", [1.0, 1e3])
def test_whitened_coordinates_equal_those_of_one_matrix_in_memory(spark, scale):
    rng = np.random.default_rng(7)
    good = (rng.normal(size=(300, 6)) * [1, 2, 3, 5, 8, 13] + 100).tolist()
    good += [good[0]] * 200
    good[5][2] *= scale
    odd = [None, [], [1.0, 2.0], [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]], [2.0 ** 41, *good[0][1:]]]
    rows = whitening.whiten(embeddings(spark, [*good, *odd]), components=4).collect()
    deviations, variances, coordinates = by_hand(good, 4)

    assert len(rows) == len(good) * 4
    assert {r.n for r in rows} == {len(good)}
    assert all(int(r.deviation) == deviations[r.vec_id] for r in rows)
    assert {r.identity_error for r in rows} == {max(r.identity_error for r in rows)} and rows[0].identity_error < 1e-9
    found = np.zeros((len(good), 4))
    for r in rows:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(np.sort(variances)[-r.component] / variances.sum(), rel=1e-9)
    signs = np.sign((found * coordinates).sum(axis=0))
    assert np.allclose(found, coordinates * signs, atol=1e-7)


def test_directions_without_variance_are_left_out(spark):
    flat = [[float(i), 2.0 * i, 5.0] for i in range(10)]
    rows = whitening.whiten(embeddings(spark, flat)).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 10
    assert rows[0].explained == pytest.approx(1.0)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_tables_without_variance_give_no_rows(spark, vectors):
    found = whitening.whiten(embeddings(spark, vectors))
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.count() == 0


def test_grid_coordinates(spark):
    row = spark.createDataFrame([([-0.01, 0.0, 1.99],)], "v array<float>").select(whitening.on_grid(F.col("v")).alias("x")).first()
    assert row.x == [999_999, 1_000_000, 1_000_127]
