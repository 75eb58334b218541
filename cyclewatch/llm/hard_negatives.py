"""Hard negatives: rows of another label that score almost as high as an anchor's best matches.

Vectors are cut into segments, and each segment's mean and deviation are stored with
them. The inner product of two segments of length m is m times the product of their
means, plus or minus m times the product of their deviations at most. Sums of these
bounds rule out most pairs before any score is computed: first with one segment per
vector, then with ever finer ones for the pairs that are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewatch.llm.ball_tree import NO_ID, NOTHING, _matrix, _product
from cyclewatch.llm.packs import dump, load, stored

SCALE = 256
POSITIVES = NEGATIVES = 5
#: The least and the greatest score of a negative, in percent of the positive's.
BAND = (80, 100)
#: Vectors in one shard, about, and vectors and anchors compared at a time.
SHARD_ROWS = 8192
TILE = 2048
ANCHORS = 1024
#: Segments of the finest summary, a power of four.
SEGMENTS = 16


class Summary:
    """Mean and deviation of each vector's segments, weighted so that products of two summaries bound inner products."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        self.mean, self.deviation = mean, deviation

    @classmethod
    def of(cls, vectors: np.ndarray, segments: int = SEGMENTS) -> Summary:
        length = max(1, -(-vectors.shape[1] // segments))
        filled = np.zeros((len(vectors), segments * length))
        filled[:, :vectors.shape[1]] = vectors
        parts = filled.reshape(len(vectors), segments, length)
        mean = parts.mean(axis=2)
        return cls(mean * np.sqrt(length), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2)))

    def coarser(self) -> Summary:
        """Four segments in one: what their means differ by becomes part of the deviation."""
        mean = self.mean.reshape(len(self.mean), -1, 4)
        joint = mean.mean(axis=2, keepdims=True)
        within = (self.deviation.reshape(mean.shape) ** 2).sum(axis=2)
        return Summary(2 * joint[:, :, 0], np.sqrt(within + ((mean - joint) ** 2).sum(axis=2)))

    def levels(self) -> list[Summary]:
        """From one segment to the finest."""
        out = [self]
        while out[0].mean.shape[1] > 1:
            out.insert(0, out[0].coarser())
        return out

    def rows(self, which: np.ndarray | slice) -> Summary:
        return Summary(self.mean[which], self.deviation[which])

    def bounds(self, other: Summary) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product of every pair, with room for rounding."""
        middle, reach = self.mean @ other.mean.T, self.deviation @ other.deviation.T
        reach += 1e-9 * (np.abs(middle) + reach) + 1e-6
        return middle - reach, middle + reach


def band_scores(anchors: np.ndarray, vectors: np.ndarray, left: list[Summary], right: list[Summary], low: np.ndarray, high: np.ndarray,
                top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and band, the ``top`` best vectors with a score from ``low`` to ``high``.

    ``low`` and ``high`` have a column per band; ``low`` is raised to the least of
    the scores found, once there are ``top`` of them. Of equal scores the first
    vectors count. Returns anchor, band, vector and score of each find.
    """
    out = [[np.zeros(0, np.int64)] * 4]
    for start in range(0, len(vectors), TILE):
        a, v = np.arange(len(anchors)), np.arange(start, min(start + TILE, len(vectors)))
        live = np.ones((len(a), len(v)), bool)
        for mine, theirs in zip(left, right):
            least, most = mine.rows(a).bounds(theirs.rows(v))
            within = np.zeros(live.shape, bool)
            for band in range(low.shape[1]):
                within |= (most >= low[a, band, None]) & (least <= high[a, band, None])
            live &= within
            some_a, some_v = live.any(axis=1), live.any(axis=0)
            live, a, v = live[some_a][:, some_v], a[some_a], v[some_v]
            if not live.size:
                break
        if not live.size:
            continue
        score = np.where(live, _product(anchors[a], vectors[v]), NOTHING)
        for band in range(low.shape[1]):
            fits = np.where((score >= low[a, band, None]) & (score <= high[a, band, None]), score, NOTHING)
            cut = np.full(len(a), NOTHING + 1)
            if len(v) >= top:
                cut = np.maximum(cut, np.partition(fits, len(v) - top, axis=1)[:, len(v) - top])
                low[a, band] = np.maximum(low[a, band], cut)
            above, same = fits > cut[:, None], fits == cut[:, None]
            x, y = np.nonzero(above | same & (np.cumsum(same, axis=1) <= top - above.sum(axis=1, keepdims=True)))
            out.append([a[x], np.full(len(x), band), v[y], fits[x, y]])
    return tuple(np.concatenate(x) for x in zip(*out))


FOUND = "home long, anchor int, band int, vec_id long, row long, score long"
WANTED = "array<struct<anchor: int, band: int, score: bigint>>"


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, scale: int = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For each anchor's best matches of its own label, the best rows of other labels that score in ``band`` percent of them.

    ``vectors`` has vec_id, embedding and a label. Components are taken as floor(scale *
    x), so that scores are exact integers. Higher scores come first, ties by the smaller
    vec_id; a null vec_id comes last. Rows with a null label or vector, or with a
    component that is null or not finite, take no part. An anchor leaves out its own row,
    not others that repeat its id; a repeated anchor has results of its own. Where lengths
    differ, the shorter vector is filled up with zeros. Other columns are ignored.

    Returns anchor_id, positive_id, rank (from 1, among those returned), negative_id,
    positive_score and negative_score. A positive without such a negative has no row.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("embedding").isNotNull() & F.col(label).isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"),
                    F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                    F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("vector")))
    size = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    count, width = max(1, -(-size["n"] // shard_rows)), size["width"]

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = [b for b in batches if b.num_rows]
        if every:
            table = pa.Table.from_batches(every)
            # In the order of ids, so that of equal scores the first ones count.
            table = table.take(pc.sort_indices(table, [("vec_id", "ascending")], null_placement="at_end"))
            vectors = _matrix(table["vector"])
            summary = Summary.of(np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))))
            table = table.append_column("mean", pa.array(list(summary.mean))).append_column("deviation", pa.array(list(summary.deviation)))
            anchors = table.filter(table["anchor"]).append_column("place", pa.array(np.flatnonzero(table["anchor"])))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int64()), "data": pa.array([dump(table)], pa.binary()),
                                              "anchors": pa.array([dump(anchors) if anchors.num_rows else None], pa.binary())})

    # Rows are dealt out evenly, so a partition holds about ``shard_rows`` of them.
    shards = stored(rows.repartition(count).mapInArrow(plant, "shard long, data binary, anchors binary"), "labelled-shards")

    def opened(data: bytes) -> tuple[pa.Table, np.ndarray, np.ndarray, Summary]:
        table = load(data)
        part = lambda c: table[c].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return table, np.array(table["label"].to_pylist(), object), _matrix(table["vector"]), Summary(part("mean"), part("deviation"))

    def search(limits: Callable[[pa.Scalar, int], tuple[np.ndarray, np.ndarray]], own_label: bool, top: int):
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last = None
            for batch in batches:
                for shard, data, home, anchors, wanted in zip(*(batch[c] for c in ("shard", "data", "home", "anchors", "wanted"))):
                    if shard != last:
                        last, (table, labels, every, summary) = shard, opened(data.as_py())
                        ids = pc.fill_null(table["vec_id"], NO_ID).to_numpy()
                    block, own, queries, mine = opened(anchors.as_py())
                    low, high = limits(wanted, block.num_rows)
                    place = block["place"].to_numpy()
                    for name in set(own):
                        v, among = np.flatnonzero((labels == name) == own_label), np.flatnonzero(own == name)
                        for a in (among[k:k + ANCHORS] for k in range(0, len(among), ANCHORS)):
                            # One more than wanted, since an anchor's own row may be among them.
                            x, k, y, score = band_scores(queries[a], every[v], mine.rows(a).levels(), summary.rows(v).levels(), low[a], high[a], top + own_label)
                            x, y = a[x], v[y]
                            other = (shard != home) | (place[x] != y) if own_label else np.ones(len(x), bool)
                            x, k, y, score = x[other], k[other], y[other], score[other]
                            yield pa.RecordBatch.from_pydict({
                                "home": pa.array(np.full(len(x), home.as_py()), pa.int64()), "anchor": pa.array(x, pa.int32()), "band": pa.array(k, pa.int32()),
                                "vec_id": pa.array(ids[y], pa.int64(), mask=ids[y] == NO_ID), "row": pa.array(shard.as_py() << 32 | y), "score": pa.array(score, pa.int64())})

        return each

    def best(found: DataFrame, top: int) -> DataFrame:
        order = Window.partitionBy("home", "anchor", "band").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    def everything(_: pa.Scalar, anchors: int) -> tuple[np.ndarray, np.ndarray]:
        return np.full((anchors, 1), NOTHING + 1), np.full((anchors, 1), np.iinfo(np.int64).max)

    def near_positives(wanted: pa.Scalar, anchors: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = np.ones((anchors, positives), np.int64), np.zeros((anchors, positives), np.int64)
        a, k, score = (wanted.values.field(c).to_numpy() for c in ("anchor", "band", "score"))
        low[a, k], high[a, k] = -(-band[0] * score // 100), band[1] * score // 100
        return low, high

    def visits(blocks: DataFrame) -> DataFrame:
        """Anchors visit all shards in blocks: a row for each block and shard, not for each pair of vectors."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        return blocks.withColumn("shard", every).join(shards.select("shard", "data"), "shard")

    blocks = shards.where("anchors is not null").select(F.col("shard").alias("home"), "anchors")
    same = visits(blocks.withColumn("wanted", F.lit(None).cast(WANTED))).mapInArrow(search(everything, True, positives), FOUND)
    matches = stored(best(same, positives), "positives")
    wanted = matches.groupBy("home").agg(F.collect_list(F.struct("anchor", (F.col("rank") - 1).alias("band"), "score")).alias("wanted"))
    others = best(visits(blocks.join(wanted, "home")).mapInArrow(search(near_positives, False, negatives), FOUND), negatives)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for home, data in zip(batch["home"].to_pylist(), batch["anchors"]):
                ids = load(data.as_py())["vec_id"].combine_chunks()
                yield pa.RecordBatch.from_pydict({"home": pa.array([home] * len(ids), pa.int64()), "anchor": pa.array(range(len(ids)), pa.int32()), "anchor_id": ids})

    positive = matches.select("home", "anchor", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (others.join(positive, ["home", "anchor", "band"]).join(blocks.mapInArrow(named, "home long, anchor int, anchor_id long"), ["home", "anchor"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
