"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample of the vectors; every vector is then filed under its leaf. A
query visits leaves best bin first: a priority queue holds the branches seen so far, and the one with
the nearest centre is opened next. How many leaves to visit is calibrated: some vectors are searched
exhaustively, and visits are widened until the tree finds the wanted share of their true neighbours.
A query whose leaves hold too few vectors for a full result visits more.

Leaves and queries meet in blocks of bounded size, so a crowded leaf is spread over many tasks. Of
equal vectors only as many are kept as a result can name.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors that the tree is fitted on, at most about.
SAMPLE = 20_000
BRANCHES = 8
# Sampled vectors in a leaf at most, unless they are all alike.
LEAF = 200
# Vectors that are searched exhaustively for calibration, about, and the share of neighbours to find.
CALIBRATED = 200
RECALL = 0.97
BLOCK_ROWS, BLOCK_QUERIES = 4_000, 1_000

FOUND = "query long, vec_id long, score double"


class Tree:
    """Nodes with centres of unit length; a node without children is a leaf."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.centres: list[np.ndarray] = [np.zeros(vectors.shape[1])]
        self.children: list[list[int]] = [[]]
        self.random = np.random.default_rng(seed)
        self._split(0, vectors)
        self.centre = np.stack(self.centres)

    def _split(self, node: int, vectors: np.ndarray) -> None:
        if len(vectors) <= LEAF:
            return
        branches = min(BRANCHES, -(-len(vectors) // LEAF))  # so that leaves stay about as large on every level
        centres = vectors[self.random.choice(len(vectors), branches, replace=False)]
        for _ in range(10):
            near = (vectors @ centres.T).argmax(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, near, vectors)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
        near = (vectors @ centres.T).argmax(1)
        used = np.unique(near)
        if len(used) < 2:
            return
        for k in used:
            self.centres.append(centres[k])
            self.children.append([])
            self.children[node].append(len(self.centres) - 1)
            self._split(len(self.centres) - 1, vectors[near == k])

    def leaf(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre on every level."""
        at = np.zeros(len(vectors), np.int64)
        open_nodes = [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            at[rows] = node
            if (below := self.children[node]) and len(rows):
                near = (vectors[rows] @ self.centre[below].T).argmax(1)
                open_nodes += [(child, rows[near == k]) for k, child in enumerate(below)]
        return at

    def best_bins(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves in the order in which a search for the vector visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (below := self.children[node]):
                yield node
            for child, near in zip(below, self.centre[below] @ vector if below else (), strict=True):
                heapq.heappush(queue, (-float(near), child))

    def visited(self, vector: np.ndarray, leaves: int, sizes: dict[int, int], least: int) -> list[int]:
        """The first leaves for a vector: so many, and more until they hold `least` vectors."""
        found, held = [], 0
        for leaf in self.best_bins(vector):
            if len(found) >= leaves and held >= least:
                break
            found.append(leaf)
            held += sizes.get(leaf, 0)
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, id, cosine) of the k nearest for each query by number, ties to the smaller id.

    Candidates are taken by matrix product; their cosines are then computed pair by pair, so equal
    vectors have equal cosines.
    """
    rough = unit(queries) @ unit(vectors).T
    edge = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
    norms, own = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), np.sqrt(np.einsum("ij,ij->i", queries, queries))
    for q, row in enumerate(rough):
        near = np.flatnonzero(row >= edge[q] - 1e-12)
        exact = np.einsum("ij,j->i", vectors[near], queries[q]) / (norms[near] * own[q])
        for i in np.lexsort((ids[near], -exact))[:k]:
            yield q, int(ids[near[i]]), float(exact[i])


def usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _sampled(rows: DataFrame, most: int, total: int, salt: str) -> pd.DataFrame:
    share = F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1_000_003)) < int(1_000_003 * most / max(total, 1)) + 1
    return rows.where(share).select("vec_id", "vector").toPandas()


def search(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The k nearest rows of each query row: query_id, rank (from 1), vec_id, score (cosine).

    `vectors` has vec_id (long) and embedding (array of numbers). A query is not its own neighbour.
    Vectors that are not `usable`, or not as long as most, take no part; a query with fewer than k
    other vectors gets them all. Rows that repeat a vec_id are separate vectors for others, but none
    of them is a neighbour of a query with that id.
    """
    rows = vectors.where(usable(F.col("embedding"))).select("vec_id", F.col("embedding").alias("vector"),
                                                            is_query.alias("is_query"))
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == sizes["n"]).withColumn("same", F.xxhash64("vector"))
    # One more than asked for, since a query leaves itself out.
    order = Window.partitionBy("same").orderBy("vec_id")
    kept = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1).drop("is_query").checkpoint()
    total = kept.count()
    context = vectors.sparkSession.sparkContext
    tree = context.broadcast(Tree(unit(matrix(_sampled(kept, SAMPLE, total, "tree")["vector"]))))

    @F.pandas_udf("long")
    def leaf(column: pd.Series) -> pd.Series:
        return pd.Series(tree.value.leaf(unit(matrix(column))) if len(column) else [], dtype="int64")

    filed = kept.select("vec_id", "vector", leaf("vector").alias("leaf")).checkpoint()
    visits = _calibrate(filed, tree, _sampled(kept.where("n = 1"), CALIBRATED, total, "recall"), k, recall)
    leaf_sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf

    @F.pandas_udf("array<long>")
    def bins(column: pd.Series) -> pd.Series:
        return pd.Series([tree.value.visited(v, visits, leaf_sizes, k + 1) for v in unit(matrix(column))]
                         if len(column) else [], dtype=object)

    # Equal queries are searched once.
    wanted = (rows.where("is_query").groupBy("same").agg(F.first("vector").alias("vector"))
              .select(F.col("same").alias("query"), "vector", F.explode(bins("vector")).alias("leaf")).checkpoint())
    return _ranked(rows.where("is_query"), _search_blocks(filed, wanted, k + 1), k)


def _calibrate(filed: DataFrame, tree, sample: pd.DataFrame, k: int, recall: float) -> int:
    """How many leaves to visit so that the sample's true neighbours are found."""
    if not len(sample):
        return 1
    queries = matrix(sample["vector"])
    shared = filed.sparkSession.sparkContext.broadcast(queries)

    def exhaustive(frames):
        for frame in frames:
            if len(frame):
                leaves = dict(zip(frame["vec_id"], frame["leaf"], strict=True))
                found = nearest(shared.value, matrix(frame["vector"]), frame["vec_id"].to_numpy(), k + 1)
                yield pd.DataFrame([(q, i, leaves[i], s) for q, i, s in found], columns=["query", "vec_id", "leaf", "score"])

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (filed.mapInPandas(exhaustive, "query long, vec_id long, leaf long, score double")
            .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).toPandas())
    needed = []
    for q, leaves in true.groupby("query")["leaf"]:
        order = {leaf: n for n, leaf in enumerate(tree.value.best_bins(unit(queries[q:q + 1])[0]), 1)}
        own = int(tree.value.leaf(unit(queries[q:q + 1]))[0])
        others = leaves.tolist()
        if own in others:
            others.remove(own)  # the vector itself
        needed += [order[x] for x in others]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _search_blocks(filed: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query in every block of the leaves that it visits: query, vec_id, score."""
    sizes = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
             .join(wanted.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "leaf"))
    sizes = F.broadcast(sizes)  # one row per leaf of a tree of bounded size

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    blocks = (filed.join(sizes, "leaf")
              .select("leaf", F.pmod(F.xxhash64("vec_id"), "row_blocks").alias("r"), every("query_blocks").alias("q"),
                      "vec_id", "vector"))
    asked = (wanted.join(sizes, "leaf")
             .select("leaf", F.pmod("query", "query_blocks").alias("q"), every("row_blocks").alias("r"), "query", "vector"))

    def compare(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"query": [], "vec_id": [], "score": []})
        found = nearest(matrix(queries["vector"]), matrix(rows["vector"]), rows["vec_id"].to_numpy(), k)
        names = queries["query"].to_numpy()
        return pd.DataFrame([(names[q], i, s) for q, i, s in found], columns=["query", "vec_id", "score"])

    key = ("leaf", "r", "q")
    return blocks.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(compare, FOUND)


def _ranked(queries: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The k best of each query row, without the row itself."""
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("same").alias("query")).distinct()
            .join(top, "query").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
