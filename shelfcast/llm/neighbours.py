"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

1. A few trees are fitted on a bounded sample (``SAMPLE``). Each inner node splits at the
   median of a projection on the line between two centres of its sample.
2. Every vector goes to its leaf in every tree.
3. A query searches all trees through one priority queue: it always enters the
   leaf, of whichever tree, whose nearest splitting plane on the way is the least far off.
4. In each leaf the query meets all of the leaf's vectors, and the exact inner products decide.

How many leaves a query enters (``probes``) is measured, not guessed: some queries are compared
with all vectors, and the smallest number that finds ``recall`` of their true neighbours is taken.
Where neighbours are hardly nearer than other vectors, that can be most leaves.

A leaf of any size is searched in parts, so copies of one vector may make up any share of the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.storage import saved, smallest_hashes

#: Vectors that the trees are fitted on.
SAMPLE = 20_000
#: Queries that are compared with all vectors to set the number of probes.
MEASURED = 200
#: Vectors and queries that meet in one step.
PART_ROWS = 50_000
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Trees in heap order: ``planes`` is trees x nodes x dimensions, ``cuts`` trees x nodes."""

    planes: np.ndarray
    cuts: np.ndarray
    depth: int

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``x`` in each tree (rows x trees), numbered over all trees."""
        out = []
        for tree, (planes, cuts) in enumerate(zip(self.planes, self.cuts)):
            node = np.ones(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + (np.einsum("ij,ij->i", x, planes[node]) > cuts[node])
            out.append(node + (tree << self.depth) - (1 << self.depth))
        return np.stack(out, axis=1)

    def search(self, query: np.ndarray, limit: int) -> list[int]:
        """Up to ``limit`` leaves, nearest first. All leaves of one tree hold all vectors, so no more are needed."""
        margins = self.planes @ query - self.cuts
        leaves = 1 << self.depth
        queue = [(0.0, tree, 1) for tree in range(len(self.planes))]
        found, left = [], [leaves] * len(self.planes)
        while len(found) < limit:
            far, tree, node = heapq.heappop(queue)
            while node < leaves:
                margin = margins[tree, node]
                side = int(margin > 0)
                heapq.heappush(queue, (max(far, abs(margin)), tree, 2 * node + 1 - side))
                node = 2 * node + side
            found.append(tree * leaves + node - leaves)
            left[tree] -= 1
            if not left[tree]:
                break
        return found


def fit_forest(x: np.ndarray, trees: int, depth: int, seed: int) -> Forest:
    """Fit ``trees`` trees on the rows of ``x``; nodes without two different rows send everything left."""
    rng = np.random.default_rng(seed)
    planes = np.zeros((trees, 1 << depth, x.shape[1]))
    cuts = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        rows = {1: np.arange(len(x))}
        for node in range(1, 1 << depth):
            mine = x[rows[node]]
            if len(mine) > 1:
                a, b = mine[rng.choice(len(mine), 2, replace=False)]
                for _ in range(5):
                    near_a = mine @ (a - b) > (a + b) @ (a - b) / 2
                    if near_a.all() or not near_a.any():
                        break
                    a, b = mine[near_a].mean(axis=0), mine[~near_a].mean(axis=0)
                planes[tree, node] = (a - b) / (np.linalg.norm(a - b) or 1.0)
            at = mine @ planes[tree, node]
            cuts[tree, node] = np.median(at) if len(mine) else 0.0
            right = at > cuts[tree, node]
            rows[2 * node], rows[2 * node + 1] = rows[node][~right], rows[node][right]
    return Forest(planes, cuts, depth)


def usable(embedding: Column) -> Column:
    """Whether a vector is neither null nor zero and all of its components are finite numbers."""
    finite = F.forall(embedding, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda v: v != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    size = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size).astype("float64")


def best_pairs(query_ids, queries, ids, vectors, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of each query, without its own; ties go to the smaller id.

    Products of matrices can differ in the last digits for equal vectors, so they only choose the
    candidates, whose scores are then added up in the same order for all.
    """
    found = []
    for start in range(0, len(queries), 128):
        rough = queries[start : start + 128] @ vectors.T
        for i, scores in enumerate(rough, start=start):
            scores[ids == query_ids[i]] = -np.inf
            if len(scores) > k:
                slack = 1e-9 * (1 + abs(scores.max()))
                near = np.flatnonzero(scores >= np.partition(scores, -k)[-k] - slack)
            else:
                near = np.arange(len(scores))
            near = near[ids[near] != query_ids[i]]
            exact = (vectors[near] * queries[i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(order), query_ids[i]), ids[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
    types = {"query_id": "int64", "vec_id": "int64", "score": "float64"}
    return pd.DataFrame(dict(zip(types, columns))).astype(types)


def nearest(found: DataFrame, k: int) -> DataFrame:
    """``found`` without repeated pairs, ranked per query from 1 to ``k``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest of all vectors for a few queries."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = best_pairs(ids, queries, batch.column("vec_id").to_numpy(), matrix(batch.column("embedding")), k)
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return nearest(vectors.mapInArrow(compare, FOUND), k)


def measured_probes(vectors: DataFrame, queries: DataFrame, forest: Forest, k: int, recall: float) -> int:
    """The smallest number of leaves in which ``recall`` of the true neighbours of ``MEASURED`` queries lie."""
    some = smallest_hashes(queries, ["vec_id"], MEASURED).toPandas()
    if some.empty:
        return 1
    asked = np.array(some["embedding"].tolist(), dtype="float64")
    truth = true_neighbours(vectors, some["vec_id"].to_numpy(), asked, k)
    truth = truth.join(vectors, "vec_id").select("query_id", "embedding").toPandas()
    if truth.empty:
        return 1
    cells = forest.cells(np.array(truth["embedding"].tolist(), dtype="float64"))
    every = len(forest.planes) << forest.depth
    needed = []
    order = {query: {c: i for i, c in enumerate(forest.search(x, every), start=1)} for query, x in zip(some["vec_id"], asked)}
    for query, places in zip(truth["query_id"], cells):
        needed.append(min(order[query].get(c, every) for c in places))
    return int(np.sort(needed)[int(np.ceil(recall * len(needed))) - 1])


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, trees: int = 2, depth: int = 5, seed: int = 42
) -> DataFrame:
    """The ``k`` nearest rows by inner product for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. The queries are its rows with
    ``is_query``, and a row is not its own neighbour. Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do rows without an id or of another length than most. A row repeated in
    full counts once. Each tree has 2^``depth`` leaves at every size of the table, so a query enters about as many
    leaves, and yields as many rows, however many vectors there are. Queries with fewer candidates get all; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query"))
    vectors = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    size = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:  # an empty table
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == size["size"])
    sample = smallest_hashes(vectors.select("vec_id", "embedding"), ["vec_id"], SAMPLE).orderBy("vec_id").toPandas()
    forest = fit_forest(np.array(sample["embedding"].tolist(), dtype="float64"), trees, depth, seed)
    queries = vectors.where("is_query").select("vec_id", "embedding")
    probes = measured_probes(vectors.select("vec_id", "embedding"), queries, forest, k, recall)

    def enter(find_cells):
        """Rows (cell, vec_id, vector) for each cell that ``find_cells`` names for a vector."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    cells = find_cells(matrix(batch.column("embedding")))
                    row = pa.array(np.repeat(np.arange(len(cells)), [len(c) for c in cells]))
                    arrays = [pa.array(np.concatenate(cells), pa.int32()), *[batch.column(c).take(row) for c in (0, 1)]]
                    yield pa.RecordBatch.from_arrays(arrays, names=["cell", "vec_id", "embedding"])

        return run

    schema = f"cell int, vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}"
    placed = saved(vectors.select("vec_id", "embedding").mapInArrow(enter(forest.cells), schema), "placed-vectors")
    asking = saved(
        queries.mapInArrow(enter(lambda x: [forest.search(q, probes) for q in x]), schema), "searching-queries"
    )

    def parts(df: DataFrame) -> Column:
        """Into how many parts each cell is cut; there are ``trees`` x leaves cells."""
        counts = df.groupBy("cell").count().collect()
        pairs = [F.lit(v) for r in counts for v in (r["cell"], -(-r["count"] // PART_ROWS))]
        return F.coalesce(F.create_map(*pairs)[F.col("cell")], F.lit(0)).cast("int") if pairs else F.lit(0)

    def dealt(df: DataFrame, own: Column, others: Column, names: tuple[str, str]) -> DataFrame:
        """Each row in its part, once for every part of the other side."""
        part = F.pmod(F.xxhash64("vec_id"), F.greatest(own, F.lit(1))).cast("int")
        every = F.explode(F.when(others > 0, F.sequence(F.lit(0), others - 1)))
        return df.withColumn(names[0], part).withColumn(names[1], every)

    of_vectors, of_queries = parts(placed), parts(asking)
    key = ["cell", "vector_part", "query_part"]
    left = dealt(asking, of_queries, of_vectors, ("query_part", "vector_part"))
    right = dealt(placed, of_vectors, of_queries, ("vector_part", "query_part"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            return pa.Table.from_pandas(best_pairs([], [], [], [], k), preserve_index=False)
        sides = [(t.column("vec_id").to_numpy(), matrix(t.column("embedding").combine_chunks())) for t in (asked, held)]
        return pa.Table.from_pandas(best_pairs(*sides[0], *sides[1], k), preserve_index=False)

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, FOUND)
    return nearest(found, k)
