"""Small tables of vectors against brute force, and the recall that the index promises."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import neighbours
from wattline.session import ship_library


def _table(spark, vectors):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")


@pytest.mark.parametrize("count", [1, 2, 16, 45])
def test_each_query_gets_as_many_neighbours_as_there_are(spark, count):
    ship_library(spark)
    vectors = np.random.default_rng(count).integers(-9, 10, (count, 12)) + 0.5
    got = {}
    for r in neighbours.nearest(_table(spark, vectors), F.col("id") % 4 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert {q: len(found) for q, found in got.items()} == {q: min(20, count - 1) for q in range(0, count, 4) if count > 1}
    if count <= 21:
        near = vectors @ vectors.T
        assert got == {q: sorted((i for i in range(count) if i != q), key=lambda i: (-near[q, i], i)) for q in got}


def test_tables_are_added_until_the_recall_is_reached(monkeypatch):
    sample = np.random.default_rng(5).normal(size=(3000, 60))
    largest = float(np.linalg.norm(sample, axis=1).max())
    assert neighbours.probes_for_recall(neighbours.Hasher.of(60, largest, 1, 2), sample, 10, 0.9) is None
    hasher = neighbours.fitted_hasher(sample, largest, 1, 2, 10, 0.9)
    assert len(hasher.signs) > 1
    assert neighbours.probes_for_recall(hasher, sample, 10, 0.9) == hasher.probes
    monkeypatch.setattr(neighbours, "MAX_TABLES", 1)
    with pytest.raises(ValueError, match="ask for less"):
        neighbours.fitted_hasher(sample, largest, 1, 2, 10, 0.9)
