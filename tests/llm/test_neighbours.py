"""Nearest neighbours against a full comparison, and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score double"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [*map(float, v)], 0.0) for i, v in zip(ids, vectors)], SCHEMA)


def search(df, **settings):
    found = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, **settings).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def truth(x, query, k):
    scores = (x.astype("float64") * x[query].astype("float64")).sum(axis=1)
    scores[query] = -np.inf
    return [(int(i), scores[i]) for i in np.lexsort((np.arange(len(x)), -scores))[:k]]


def test_recall_on_clusters(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    x = (centres[rng.integers(0, 40, 4000)] + 0.3 * rng.normal(size=(4000, 16))).astype("float32")
    x[::7] *= 3  # lengths differ: longer vectors have larger products
    found = search(table(spark, x).repartition(4), k=10)
    assert len(found) == 200
    right = 0
    for query, near in found.items():
        expected = truth(x, query, 10)
        right += len({i for i, _ in near} & {i for i, _ in expected})
        assert all(score == dict(truth(x, query, 4000))[i] for i, score in near)
    assert right / 2000 >= 0.9


def test_a_third_of_equal_vectors_ties_to_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_ROWS", 30)
    x = np.concatenate([np.tile([1.0, 2.0], (100, 1)), np.random.default_rng(3).uniform(-1, 1, (200, 2))]).astype("float32")
    found = search(table(spark, x), k=20, recall=1.0)
    for query in range(0, 100, 20):
        assert [i for i, _ in found[query]] == [i for i in range(21) if i != query][:20]
    for query, near in found.items():
        assert near == truth(x, query, 20)


def test_odd_vectors_take_no_part(spark):
    odd = [None, [0, 0], [float("nan"), 1], [float("inf"), 1], [1, 2, 3]]
    df = table(spark, [*odd, [1, 0], [0, 1], [2, 2]], [0, 20, 40, 60, 80, 100, 5, 7])
    df = df.union(spark.createDataFrame([(120, [1.0, None], 0.0), (None, [1.0, 1.0], 0.0), (7, [2.0, 2.0], 0.0)], SCHEMA))
    assert search(df) == {100: [(7, 2.0), (5, 0.0)]}
    assert search(df.limit(0)) == {} and search(df.where("vec_id = 100")) == {} and search(df.where("vec_id < 10")) == {}
