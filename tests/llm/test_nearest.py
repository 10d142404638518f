"""Nearest neighbours against an exact search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortspark.llm.nearest_neighbours import distance_bounds, encoded, nearest, product_bounds, reach, rotation

SCHEMA = "vec_id long, embedding array<float>, slice int"


def test_recall_against_exact_search(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 40))
    vectors = (centres[draw.integers(0, 12, 3000)] + 0.5 * draw.normal(size=(3000, 40))).astype(np.float32)
    vectors[100:150] = vectors[99]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for row in nearest(frame, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["score"], row["vec_id"]))
    hits = 0
    for query in range(0, 3000, 50):
        scores = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        exact = sorted((scores[i], i) for i in range(3000) if i != query)[:10]
        hits += len({i for _, i in exact} & {i for _, i in found[query]})
        assert found[query] == sorted(found[query])
        assert np.allclose([s for s, _ in found[query]], [scores[i] for _, i in found[query]], rtol=1e-12)
    assert hits >= 0.99 * 600


def test_bounds_hold_the_distance():
    draw = np.random.default_rng(2)
    for dimension in (3, 8, 65):
        vectors, centre, turn = draw.normal(size=(2000, dimension)), draw.normal(size=dimension), rotation(dimension)
        exact = ((vectors - vectors[0]) ** 2).sum(axis=1)
        low, high = distance_bounds(vectors[0], *encoded(vectors, centre, turn), centre, turn)
        assert ((low <= exact) & (exact <= high)).mean() > 0.99


def test_bounds_of_several_queries_at_once():
    draw = np.random.default_rng(3)
    for dimension in (3, 65):
        vectors, centre, turn = draw.normal(size=(500, dimension)), draw.normal(size=dimension), rotation(dimension)
        codes = encoded(vectors, centre, turn)
        together = distance_bounds(vectors[:7], *codes, centre, turn)
        each = [distance_bounds(vector, *codes, centre, turn) for vector in vectors[:7]]
        assert np.allclose(together, np.stack(each, axis=1), rtol=0, atol=1e-9)
        low, high = product_bounds(vectors[:7] - centre, vectors - centre)
        exact = ((vectors - vectors[:7, None]) ** 2).sum(axis=2)
        assert ((low <= exact) & (exact <= high)).all()


def test_reach_counts_each_id_once():
    highest = np.array([[5.0, 1.0, 2.0, 9.0, 3.0], [np.inf, np.inf, 2.0, 9.0, 3.0]])
    ids = np.array([1, 1, 1, 4, 6])
    assert reach(highest, ids, 2).tolist() == [[3.0], [3.0]]
    assert reach(highest, ids, 3).tolist() == [[np.inf], [np.inf]]


def test_ties_and_repeats_far_from_the_origin(spark):
    """Rounding in the products changes neither ranks nor scores."""
    draw = np.random.default_rng(5)
    vectors = (1000 + draw.integers(0, 3, size=(400, 6)) / 8).astype(np.float32)
    ids = [i // 2 if i < 100 else i for i in range(400)]
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA)
    expected = []
    for at in range(100, 400, 40):
        best = {}
        for i, score in zip(ids, np.sqrt(((vectors.astype(float) - vectors[at].astype(float)) ** 2).sum(axis=1))):
            best[i] = min(score, best.get(i, np.inf))
        del best[ids[at]]
        expected += [(at, rank, i, score) for rank, (score, i) in enumerate(sorted((s, i) for i, s in best.items())[:10], 1)]
    found = nearest(frame, (F.col("vec_id") >= 100) & (F.col("vec_id") % 40 == 20)).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == expected


def test_repeated_ids_take_no_places(spark):
    draw = np.random.default_rng(4)
    rows = [(0, [0.0, 1.0, 0.0], 0)] + [(1, [0.0, 1.0, 0.001 * i], 0) for i in range(12)]
    rows += [(i, (draw.normal(size=3) + 3).tolist(), 0) for i in range(2, 200)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    exact = sorted((float(np.linalg.norm(np.float32(v) - np.float32(rows[0][1]))), i) for i, v, _ in rows[13:])[:9]
    assert [row["vec_id"] for row in found] == [1, *(i for _, i in exact)]


def test_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (2, [1.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [nan, 1.0], 0),
            (6, [inf, 1.0], 0), (7, [None, 1.0], 0), (8, [1.0], 0), (None, [1.0, 0.0], 0), (9, [], 0)]
    found = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") < 9).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (1, 1, 2, 0.0), (1, 2, 0, 1.0), (2, 1, 1, 0.0), (2, 2, 0, 1.0)]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []


def test_single_precision_vectors_are_shuffled_as_they_are(spark):
    draw = np.random.default_rng(6)
    frame = spark.createDataFrame([(i, draw.normal(size=5).astype(np.float32).tolist(), 0) for i in range(60)], SCHEMA)
    found = nearest(frame, F.col("vec_id") < 3)
    assert "array<double>" not in found._jdf.queryExecution().optimizedPlan().toString()
    wide = nearest(frame.withColumn("embedding", F.col("embedding").cast("array<double>")), F.col("vec_id") < 3)
    assert sorted(found.collect()) == sorted(wide.collect())
