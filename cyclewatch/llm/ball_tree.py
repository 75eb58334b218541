"""Exact top-k search by inner product: ball trees with branch and bound.

The vectors are dealt out to shards, each with a ball tree. No vector in a ball
with centre c and radius r can score more than q.c + |q| r against a query q.
Each query visits balls in the order of this bound, and leaves out those that
cannot reach its current k-th score. It starts in its own shard; the k-th score
found there goes with it to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.packs import dump, load, stored

SCALE = 64
TOP = 20
SHARD_ROWS = 8192
LEAF_ROWS = 128
NO_ID = np.iinfo(np.int64).max
NOTHING = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; by floating point where that is exact too."""
    width = min(a.shape[1], b.shape[1])  # shorter vectors count as filled up with zeros
    a, b = a[:, :width], b[:, :width]
    top = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, width)
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if top < 2**53 else a @ b.T


class BallTree:
    """Vectors in leaves of nearby ones; nodes from the root down, children of node n at 2n + 1 and 2n + 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / leaf_rows))))
        order, level = np.arange(len(ids)), [np.arange(len(ids))]
        self.centre, self.radius = [], []
        for d in range(self.depth + 1):
            for rows in level:
                points = vectors[rows].astype(float)
                centre = points.mean(axis=0)
                self.centre.append(centre)
                self.radius.append(np.sqrt(((points - centre) ** 2).sum(axis=1).max()))
            if d < self.depth:
                level = [half for rows in level for half in self._halves(vectors, rows)]
        self.centre, self.radius = np.array(self.centre), np.array(self.radius)
        self.ends = np.append(0, np.cumsum([len(x) for x in level]))
        self.order = np.concatenate(level) if level else order
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    @staticmethod
    def _halves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """Split at the median of the direction in which the points spread most."""
        points = vectors[rows]
        along = points[:, np.argmax(points.max(axis=0) - points.min(axis=0))]
        order = np.argpartition(along, len(rows) // 2)
        return [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]

    def bounds(self, queries: np.ndarray, length: np.ndarray, which: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The most that anything in a node can score, for pairs of a query and a node, with room for rounding."""
        width = min(queries.shape[1], self.centre.shape[1])
        centre = self.centre[node]
        score = (queries[which, :width] * centre[:, :width]).sum(axis=1)
        reach = length[which] * self.radius[node]
        return score + reach + 1e-9 * (np.abs(score) + reach + length[which] * np.sqrt((centre**2).sum(axis=1))) + 1e-6

    def search(self, queries: np.ndarray, kth: np.ndarray, top: int, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best, none below ``kth``; ``own`` is a query's own row, which doesn't count."""
        real = queries.astype(float)
        length = np.sqrt((real**2).sum(axis=1))
        scores, ids = np.full((len(queries), top), NOTHING), np.full((len(queries), top), NO_ID)
        kth = kth.copy()
        which, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        bound = self.bounds(real, length, which, node)
        for _ in range(self.depth):
            live = bound >= kth[which]
            which, node = np.repeat(which[live], 2), (2 * node[live][:, None] + [1, 2]).ravel()
            bound = self.bounds(real, length, which, node)
        order = np.lexsort((-bound, which))
        which, leaf, bound = which[order], node[order] - (2**self.depth - 1), bound[order]
        turn = np.arange(len(which)) - np.searchsorted(which, which)
        for t in range(int(turn.max(initial=-1)) + 1):
            now = np.flatnonzero((turn == t) & (bound >= kth[which]))
            if not len(now):
                break  # bounds only fall, and k-th scores only rise
            for x in np.unique(leaf[now]):
                q = which[now[leaf[now] == x]]
                rows = slice(self.ends[x], self.ends[x + 1])
                found = _product(queries[q], self.vectors[rows])
                if own is not None:
                    found[self.order[rows][None, :] == own[q][:, None]] = NOTHING
                every = np.concatenate([scores[q], found], axis=1)
                names = np.concatenate([ids[q], np.broadcast_to(self.ids[rows], found.shape)], axis=1)
                best = np.lexsort((names, -np.maximum(every, NOTHING + 1)), axis=1)[:, :top]
                scores[q], ids[q] = np.take_along_axis(every, best, 1), np.take_along_axis(names, best, 1)
                kth[q] = np.maximum(kth[q], scores[q][:, -1])
        return np.where(scores >= kth[:, None], scores, NOTHING), ids


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.asarray(x) for x in column.to_numpy(zero_copy_only=False)] if len(column) else []
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for k, x in enumerate(rows):
        out[k, :len(x)] = x
    return out


FOUND = "home long, place int, query_id long, vec_id long, score long"


def _found(home: int, place: np.ndarray, query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> dict:
    q, k = np.nonzero(scores != NOTHING)
    known = lambda x: pa.array(x, pa.int64(), mask=x == NO_ID)
    return {"home": pa.array(np.full(len(q), home), pa.int64()), "place": pa.array(place[q], pa.int32()),
            "query_id": known(query_ids[q]), "vec_id": known(ids[q, k]), "score": pa.array(scores[q, k], pa.int64())}


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each query row, the ``top`` other rows with the largest inner products.

    ``vectors`` has vec_id and embedding. Components are taken as floor(scale * x),
    so that scores are exact integers. Ties go to the smaller vec_id. Vectors that
    are null, or hold a null or a number that isn't finite, take no part. A query
    leaves out its own row, not others that repeat its id; a repeated query row has
    results of its own. A null vec_id comes last in ties. Where lengths differ, the
    shorter vector is filled up with zeros. Other columns are ignored.

    Returns query_id, rank (from 1), vec_id and score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                    F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector")))
    count = max(1, -(-rows.count() // shard_rows))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = [b for b in batches if b.num_rows]
        if every:
            yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "data": pa.array([dump(pa.Table.from_batches(every))], pa.binary())})

    # Rows are dealt out evenly, so a partition holds about ``shard_rows`` of them.
    shards = stored(rows.repartition(count).mapInArrow(plant, "shard long, data binary"), "shards")

    def tree(data: bytes) -> tuple[BallTree, np.ndarray, np.ndarray, pa.Table]:
        table = load(data)
        ids, matrix = pc.fill_null(table["vec_id"], NO_ID).to_numpy(), _matrix(table["vector"])
        return BallTree(ids, matrix), ids, matrix, table

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, data in zip(batch["shard"].to_pylist(), batch["data"]):
                planted, ids, matrix, table = tree(data.as_py())
                place = np.flatnonzero(table["query"].to_numpy())
                if len(place):
                    scores, names = planted.search(matrix[place], np.full(len(place), NOTHING), top, place)
                    block = pa.table({"place": place, "id": ids[place], "kth": scores[:, -1],
                                      "vector": pa.array(list(matrix[place]), pa.list_(pa.int64()))})
                    yield pa.RecordBatch.from_pydict({"home": pa.array([home], pa.int64()), "queries": pa.array([dump(block)], pa.binary()),
                                                      "found": pa.array([dump(pa.table(_found(home, place, ids[place], scores, names)))], pa.binary())})

    blocks = stored(shards.mapInArrow(at_home, "home long, queries binary, found binary"), "query-blocks")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["found"]:
                yield from load(data.as_py()).to_batches()

    def elsewhere(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, planted = None, None
        for batch in batches:
            for shard, data, home, queries in zip(*(batch[c] for c in ("shard", "data", "home", "queries"))):
                if shard != last:
                    last, planted = shard, tree(data.as_py())[0]
                block = load(queries.as_py())
                scores, names = planted.search(_matrix(block["vector"]), block["kth"].to_numpy(), top)
                yield pa.RecordBatch.from_pydict(_found(home.as_py(), block["place"].to_numpy(), block["id"].to_numpy(), scores, names))

    # Every block of queries visits every other shard: a row for each pair of blocks, not of vectors.
    visits = (blocks.select("home", "queries", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("shard"))
              .where("shard != home"))
    others = visits.join(shards, "shard").mapInArrow(elsewhere, FOUND)
    best = Window.partitionBy("home", "place").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return (blocks.select("found").mapInArrow(first, FOUND).unionByName(others)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
