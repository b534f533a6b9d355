"""Nearest neighbours by largest inner product with vantage-point trees.

The vectors are dealt into shards of bounded size and every shard builds a
vantage-point tree: each node splits its points at the median distance from
one of them. Queries travel in blocks; each block searches every shard's tree,
and the best of all shards are merged.

Inner products become distances by one more coordinate that gives all vectors
the length of the longest. The triangle inequality then tells how near the
points of a branch can be. A branch is skipped if that is more than
``exactness`` times the distance of the worst neighbour kept so far: at 1 the
search is exact, below 1 it skips more and may miss some.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapsettle.llm.tables import read_columns, settled

NEIGHBOURS = 20
#: Every so many ids is a query.
QUERY_STEP = 20
SHARD_ROWS = 8192
#: A tree travels once for every block of so many queries, so blocks are as large as shards.
QUERY_ROWS = 8192
LEAF_ROWS = 128
EXACTNESS = 0.85
_ROUNDING = 1e-9


def _scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    # einsum adds up each pair in the same order, so equal vectors tie exactly.
    return np.einsum("qd,pd->qp", queries, points)


class VantageTree:
    """Tree over one shard: ``ids``, ``points`` (doubles) and nested nodes.

    A node is ``(vantage, inside, outside, inner, outer)``: the vantage
    point's row, the largest distance in the inner and the smallest in the
    outer branch, and the branches. A leaf is an array of rows.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, longest: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points, self.longest = ids[order], points[order], longest
        lift = np.sqrt(np.maximum(longest**2 - (self.points**2).sum(axis=1), 0))
        self.root = self._split(np.column_stack([self.points, lift]), np.arange(len(ids)))

    def _split(self, lifted: np.ndarray, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        centre = lifted[rows].mean(axis=0)
        vantage = rows[((lifted[rows] - centre) ** 2).sum(axis=1).argmax()]
        far = np.sqrt(((lifted[rows] - lifted[vantage]) ** 2).sum(axis=1))
        near = far <= np.median(far)
        if near.all():  # mostly copies of one vector: no sphere parts them
            return rows
        return (
            vantage, far[near].max(), far[~near].min(),
            self._split(lifted, rows[near]), self._split(lifted, rows[~near]),
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, exactness: float):
        """Ids and scores of each query's ``k`` best, best first; missing ones score minus infinity."""
        self._query_ids, self._queries, self._k, self._exactness = query_ids, queries, k, exactness
        self._best = np.full((len(queries), k), -np.inf)
        self._best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._span = self.longest**2 + (queries**2).sum(axis=1)
        self._visit(self.root, np.arange(len(queries)))
        return self._best_ids, self._best

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        if isinstance(node, np.ndarray):
            for start in range(0, len(node), LEAF_ROWS):
                self._compare(node[start : start + LEAF_ROWS], active)
            return
        vantage, inside, outside, inner, outer = node
        score = _scores(self._queries[active], self.points[vantage : vantage + 1])[:, 0]
        far = np.sqrt(np.maximum(self._span[active] - 2 * score, 0))
        first_in = far <= (inside + outside) / 2
        self._visit(inner, active[first_in])
        self._visit(outer, active[~first_in])
        self._visit(outer, active[first_in & self._reachable(outside - far, active)])
        self._visit(inner, active[~first_in & self._reachable(far - inside, active)])

    def _reachable(self, least: np.ndarray, active: np.ndarray) -> np.ndarray:
        """Whether a branch whose points are at least ``least`` away may hold a better neighbour."""
        worst = np.sqrt(np.maximum(self._span[active] - 2 * self._best[active, -1], 0))
        return least <= self._exactness * worst + _ROUNDING

    def _compare(self, rows: np.ndarray, active: np.ndarray) -> None:
        score = _scores(self._queries[active], self.points[rows])
        ids = np.broadcast_to(self.ids[rows], score.shape)
        score = np.where(ids == self._query_ids[active, None], -np.inf, score)
        score = np.concatenate([self._best[active], score], axis=1)
        ids = np.concatenate([self._best_ids[active], ids], axis=1)
        top = np.lexsort((ids, -score), axis=1)[:, : self._k]
        self._best[active] = np.take_along_axis(score, top, axis=1)
        self._best_ids[active] = np.take_along_axis(ids, top, axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with a finite, non-zero vector of doubles.

    An id given several times keeps the smallest of its vectors in array order.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", doubles.alias("vector"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def nearest(
    vectors: DataFrame, k: int = NEIGHBOURS, query_step: int = QUERY_STEP, exactness: float = EXACTNESS
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every ``query_step``-th id.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to the smaller ``vec_id``. A query never
    finds itself. NULL, zero and non-finite vectors take no part; vectors of
    another length never meet. A repeated ``vec_id`` counts once, with the
    smallest of its vectors. Fewer candidates give fewer rows, an empty table none.
    """
    spark = vectors.sparkSession
    usable = settled(usable_vectors(vectors).withColumn("width", F.size("vector")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    known = usable.agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("longest")).first()
    shards = max(1, -(-known["rows"] // SHARD_ROWS))
    longest = known["longest"] or 0.0
    blocks = max(1, -(-known["rows"] // (query_step * QUERY_ROWS)))

    def plant(part: pd.DataFrame) -> pd.DataFrame:
        tree = VantageTree(part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()), longest)
        return pd.DataFrame({"width": [part["width"].iloc[0]], "tree": [pickle.dumps(tree)]})

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        queries = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())
        return pd.DataFrame({"width": [part["width"].iloc[0]], "block": [part["block"].iloc[0]], "queries": [pickle.dumps(queries)]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for packed, planted in zip(batch["queries"], batch["tree"]):
                query_ids, queries = pickle.loads(packed)
                ids, scores = pickle.loads(planted).search(query_ids, queries, k, exactness)
                found = np.isfinite(scores)
                yield pd.DataFrame({
                    "query_id": np.repeat(query_ids, found.sum(axis=1)), "vec_id": ids[found], "score": scores[found],
                })

    def dealt(parts: int, name: str):
        return F.pmod(F.xxhash64("vec_id", F.lit(name)), F.lit(parts)).alias(name)

    trees = (
        usable.select("*", dealt(shards, "shard"))
        .groupBy("width", "shard")
        .applyInPandas(plant, "width int, tree binary")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    )
    queries = (
        usable.where(F.col("vec_id") % query_step == 0)
        .select("*", dealt(blocks, "block"))
        .groupBy("width", "block")
        .applyInPandas(pack, "width int, block long, queries binary")
    )
    # One pair of a tree and a query block at a time keeps a task's memory bounded.
    met = trees.join(queries.hint("merge"), ["width", "block"]).select("queries", "tree")
    found = met.repartition(min(shards * blocks, 100_000)).mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector id."""
    return nearest(read_columns(spark, root, "embeddings", "vec_id", "embedding"))
