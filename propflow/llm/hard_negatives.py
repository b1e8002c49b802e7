"""Hard negatives for training embeddings: rows of another label that score almost as high for an
anchor as its nearest rows of the same label.

Every anchor meets every row, a block of each at a time, but few pairs are scored. Vectors are cut
into segments, and each segment's mean and deviation are stored with it. The inner product of two
segments is the product of their means, give or take the product of their deviations (both times the
segment's length), so sums of these bound a score. Long segments rule out rows first, then the
shorter ones inside them, and only what can still matter is scored exactly.

Both sides of every join grow with the table, also where their files are small, so none is broadcast:
the driver would have to hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.storage import Workspace

#: Components of the segments whose summaries are stored, and how many of those make a longer one.
SEGMENT, JOINED = 4, 4
#: Vectors of one block. A task holds one block of rows and one of anchors at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 1024

_PARTS = ("ids", "labels", "vectors", "means", "deviations", "windows")
BLOCK = "block int, " + ", ".join(f"{p} binary" for p in _PARTS)
SCORED = "anchor_id bigint, slot int, other_id bigint, score bigint"


def pack_vectors(rows: DataFrame, size: int, scale: int) -> DataFrame:
    """Rows (id, label, vector, windows) as blocks of about ``size`` vectors, with the mean and
    deviation of every segment. A component x becomes the whole number floor(scale * x)."""
    blocks = max(-(-rows.count() // size), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        part = pa.Table.from_batches(batches).combine_chunks()
        lists = part["vector"].combine_chunks()
        lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
        vectors = np.zeros((len(lengths), -(-max(int(lengths.max()), 1) // SEGMENT) * SEGMENT))
        vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
        segments = vectors.reshape(len(lengths), -1, SEGMENT)
        data = [part["id"].to_numpy(), part["label"].to_numpy(), vectors, segments.mean(2), segments.std(2),
                np.array(part["windows"].to_pylist(), np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          *(pa.array([x.tobytes()], pa.binary()) for x in data)], ["block", *_PARTS])

    return rows.repartition(blocks).mapInArrow(run, BLOCK)


class Block:
    """The vectors of one block and the summaries of their segments, the longer ones first."""

    def __init__(self, row: dict, side: str):
        whole = lambda part: np.frombuffer(row[f"{side}_{part}"], np.int64)
        table = lambda part: np.frombuffer(row[f"{side}_{part}"]).reshape(len(self.ids), -1)
        self.ids, self.labels = whole("ids"), whole("labels")
        self.windows = whole("windows").reshape(len(self.ids), -1, 2)
        self.vectors, mean, deviation = table("vectors"), table("means"), table("deviations")
        inside = lambda x: np.pad(x, ((0, 0), (0, -x.shape[1] % JOINED))).reshape(len(x), -1, JOINED)
        long_mean = inside(mean).mean(2)
        long_deviation = np.sqrt(np.maximum(inside(mean ** 2 + deviation ** 2).mean(2) - long_mean ** 2, 0))
        self.levels = [(x * n ** 0.5, y * n ** 0.5) for x, y, n in
                       ((long_mean, long_deviation, SEGMENT * JOINED), (mean, deviation, SEGMENT))]
        self.largest = float(np.linalg.norm(self.vectors, axis=1).max())


def _inner(rows: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Inner products with ``one``; the shorter side counts as ending in zeros."""
    n = min(rows.shape[1], len(one))
    return rows[:, :n] @ one[:n]


def best_scored(anchors: Block, i: int, rows: Block, among: np.ndarray, windows: np.ndarray, k: int
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each window (lowest and highest score) the ``k`` best rows of ``among`` for anchor ``i``
    that score inside it, ties by id: the window's number, ids and scores."""
    low, high = windows[:, 0].astype(np.float64), windows[:, 1].astype(np.float64)
    slack = 1e-9 * anchors.largest * rows.largest  # of rounding
    for (anchor_mean, anchor_deviation), (mean, deviation) in zip(anchors.levels, rows.levels):
        middle = _inner(mean[among], anchor_mean[i])
        spread = _inner(deviation[among], anchor_deviation[i]) + slack
        least, most = middle - spread, middle + spread
        needed = np.zeros(len(among), bool)
        for w in range(len(low)):
            sure = least[(least >= low[w]) & (most <= high[w])]
            if len(sure) >= k:  # nothing below the k-th best of these can be wanted
                low[w] = np.partition(sure, -k)[-k]
            needed |= (most >= low[w]) & (least <= high[w])
        among = among[needed]
    exact = rows.vectors[among], anchors.vectors[i]
    if anchors.largest * rows.largest >= 2 ** 53:  # too large for doubles to add exactly
        exact = [x.astype(object) for x in exact]
    score, ids = _inner(*exact).astype(np.int64), rows.ids[among]
    for w in range(len(low)):
        inside = np.flatnonzero((score >= windows[w, 0]) & (score <= windows[w, 1]))
        best = inside[np.lexsort((ids[inside], -score[inside]))[:k]]
        yield w, ids[best], score[best]


def _best_of_all(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor and window its ``k`` best rows of its own label, or of all others, over all
    blocks: anchor_id, slot (the window's number), other_id, score, place (from 1)."""
    def run(pair: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] * 4]
        for row in pair.to_pylist():
            a, b = Block(row, "a"), Block(row, "b")
            for i in range(len(a.ids)):
                among = np.flatnonzero(((b.labels == a.labels[i]) == same_label) & (b.ids != a.ids[i]))
                for slot, ids, scores in best_scored(a, i, b, among, a.windows[i], k):
                    found.append([np.full(len(ids), a.ids[i]), np.full(len(ids), slot), ids, scores])
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table([pa.array(columns[0]), pa.array(columns[1], pa.int32()), *map(pa.array, columns[2:])],
                        ["anchor_id", "slot", "other_id", "score"])

    last = rows.agg(F.max("block")).first()[0] or 0
    side = lambda blocks, name: blocks.select(*[F.col(c).alias(f"{name}_{c}") for c in ("block", *_PARTS)])
    met = side(anchors, "a").withColumn("b_block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    pairs = met.join(side(rows, "b").hint("merge"), "b_block")
    scored = pairs.groupBy("b_block", "a_block").applyInArrow(run, SCORED)
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return scored.withColumn("place", place).where(F.col("place") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        band: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``rows`` holds id, label and vector; ``is_anchor`` is a condition on them. A component x counts as
    floor(scale * x), so that scores, which are inner products, are whole numbers and ties exact.
    Positives are the other rows of the anchor's label with the highest scores, negatives the rows
    of other labels with the highest scores from ``band[0]`` to ``band[1]`` percent of the positive's.
    Ties go to the smaller id; where there are fewer rows, all are returned.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or a null or non-finite component, take no part. Of rows with
    one id the smallest by label and then vector does. A shorter vector counts as ending in zeros.
    Other columns are left out; an empty table gives an empty result. A score beyond 64 bits is an error.
    """
    work = Workspace(rows.sparkSession, "hard-negatives")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    single = work.write(valid.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("r")).select("id", "r.*"), "vectors")
    window = lambda low, high: F.array(F.lit(low).cast("long"), F.lit(high).cast("long"))
    everything = window(-2 ** 63, 2 ** 63 - 1)
    blocks = work.write(pack_vectors(single.withColumn("windows", everything), BLOCK_ROWS, scale), "blocks")
    anchors = single.where("anchor")
    near = work.write(_best_of_all(pack_vectors(anchors.withColumn("windows", everything), BLOCK_ANCHORS, scale), blocks, True, positives)
                      .select("anchor_id", "place", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Each positive opens a window for its negatives; absent ones, and scores below zero, an empty one.
    open_window = F.array(F.expr(f"({band[0]} * positive_score + 99) div 100"), F.expr(f"({band[1]} * positive_score) div 100"))
    opened = (near.where(F.col("positive_score") >= 0).groupBy(F.col("anchor_id").alias("id"))
              .agg(F.map_from_entries(F.collect_list(F.struct("place", open_window))).alias("open")))
    windows = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(positives)),
                                    lambda p: F.coalesce(F.try_element_at("open", p), window(1, 0))))
    bounded = anchors.join(opened.hint("merge"), "id").withColumn("windows", windows).drop("open")
    far = _best_of_all(pack_vectors(bounded, BLOCK_ANCHORS, scale), blocks, False, negatives)
    return (far.withColumn("positive", F.col("slot") + 1)
            .join(near.withColumnRenamed("place", "positive").hint("merge"), ["anchor_id", "positive"])
            .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("other_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
