"""Near-duplicate texts: MinHash bands propose pairs, sequential Bayesian tests prune them, and
full shingle sets confirm the rest.

Texts with equal shingle sets are one node. Nodes that share a band are first compared with a
few hubs of that band, which ties most copies together with a number of pairs that grows with the
number of texts. Only nodes of a band that are still apart are then compared with each other,
block by block. A pair is given up as soon as the posterior chance that it is similar enough,
after the signature values seen so far, falls below the chosen miss probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices
from propflow.llm.repeated_passages import Words
from propflow.llm.row_numbers import numbered, without
from propflow.llm.winnowing import contained, mix, span_hashes
from propflow.operators.components import connected_components
from propflow.storage import Workspace

#: A pair at similarity 0.8 misses all 25 bands of 5 values once in 20,000 times.
BANDS, ROWS = 25, 5
MISS = 1e-4
#: Hubs that a node is checked against before the rest of its bands, best signatures first.
HUBS_CHECKED = 3
#: Signature values of nodes that hubs leave apart: they are compared with many others, and more
#: values rule out more pairs before any text is read.
FINE = 1000
#: Members of one band compared at once.
BLOCK = 512

_STREAM = np.random.Generator(np.random.PCG64(23))
_FLIP = _STREAM.integers(0, 1 << 64, FINE, np.uint64)
_SPREAD = _STREAM.integers(0, 1 << 64, FINE, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct shingles of each text, in order of the texts.

    A-Z count as a-z. A text with fewer words than a shingle has them all as its one shingle.
    """
    words = Words(column, lower=True)
    size = np.diff(words.of_text)[words.text]
    index = np.arange(len(words.codes))
    end = np.minimum(index + words_each, words.ends)
    starts = np.flatnonzero((index + words_each <= words.ends) | ((size < words_each) & (index == words.of_text[words.text])))
    hashes, text = span_hashes(words.codes, starts, end[starts]), words.text[starts]
    one = np.sort(np.unique(mix(hashes + mix(text.astype(np.uint64))), return_index=True)[1])
    return text[one], hashes[one]


def signatures(text: np.ndarray, hashes: np.ndarray, values: int = BANDS * ROWS) -> np.ndarray:
    """For each text that has shingles, 16 bits of the smallest of each of so many hashes."""
    first = np.flatnonzero(np.diff(text, prepend=-1))
    if not len(first):
        return np.zeros((0, values), np.uint16)
    return np.stack([(np.minimum.reduceat((hashes ^ f) * s, first) >> np.uint64(24)).astype(np.uint16)
                     for f, s in zip(_FLIP[:values], _SPREAD)], 1)


def least_matches(similarity: float, values: int = BANDS * ROWS, miss: float = MISS) -> dict[int, int]:
    """After each batch of signature values, the fewest matches that keep a pair.

    With a uniform prior, the posterior chance of a similarity of at least ``similarity`` after m
    matches in n values is the chance of at most m successes in n + 1 trials at that rate.
    """
    bounds = {}
    for n in (n for n in (25, 50, 75, 100, 125, 250, 500, 1000) if n <= values):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.exp(math.log(math.comb(n + 1, m)) + m * math.log(similarity) + (n + 1 - m) * math.log1p(-similarity))
        bounds[n] = m
    return bounds


def surviving(left: np.ndarray, right: np.ndarray, bounds: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature tables that no batch rules out, and their matches."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, least in bounds.items():
        matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(1)
        keep = matches >= least
        alive, matches, done = alive[keep], matches[keep], n
    return alive, matches


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.uint16)


def _sketch(docs: DataFrame, words_each: int) -> DataFrame:
    """Row number, doc_id, n_shingles, set identity and signature of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, hashes = shingle_sets(part.column("text"), words_each)
                count = np.bincount(text, minlength=len(part))
                first = np.flatnonzero(np.diff(text, prepend=-1))
                has = text[first]
                identity = np.zeros((2, len(part)), np.uint64)
                for i, salt in enumerate((np.uint64(1), np.uint64(1 << 40))):
                    if len(first):
                        identity[i, has] = np.add.reduceat(mix(hashes + salt), first)
                signed: list[bytes | None] = [None] * len(part)
                for row, values in zip(has, signatures(text, hashes)):
                    signed[row] = values.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("row", "doc_id")), pa.array(count.astype(np.int64)),
                     *(pa.array(x.view(np.int64)) for x in identity), pa.array(signed, pa.binary())],
                    ["row", "doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return docs.select("row", "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_shingles long, set_a long, set_b long, signature binary")


def _fine_signatures(texts: DataFrame, words_each: int) -> DataFrame:
    """Signatures of ``FINE`` values of (node, text); their first values are the short ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                signed = signatures(*shingle_sets(part.column("text"), words_each), FINE)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array([x.tobytes() for x in signed], pa.binary())],
                                                 ["node", "signature"])

    return texts.select("node", "text").mapInArrow(run, "node long, signature binary")


def _pruned(pairs: DataFrame, nodes: DataFrame, bounds: dict[int, int]) -> DataFrame:
    """Pairs (a, b) whose signatures may belong to similar sets, with their matches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive, matches = surviving(_matrix(batch.column("left")), _matrix(batch.column("right")), bounds)
            rows = pa.array(alive)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a").take(rows), batch.column("b").take(rows), pa.array(matches)], ["a", "b", "matches"])

    sides = (nodes.select(F.col("node").alias(n), F.col("signature").alias(s)) for n, s in (("a", "left"), ("b", "right")))
    for side in sides:
        pairs = pairs.join(side, side.columns[0])
    return pairs.select("a", "b", "left", "right").mapInArrow(run, "a long, b long, matches long")


def _still_apart(members: DataFrame, bounds: dict[int, int]) -> DataFrame:
    """Pairs of one band whose nodes are in different components and may be similar.

    ``members`` has band, bucket, node, component and signature. Members are dealt into blocks
    and each two blocks of a bucket meet in a task, so a large bucket spreads over many.
    """
    sizes = members.groupBy("band", "bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.hash("node"), F.col("blocks"))
    dealt = members.join(sizes, ["band", "bucket"]).withColumn("block", block)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("band", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        (F.col("block") > F.col("other")).alias("second"), (F.col("block") == F.col("other")).alias("same"),
        "band", "node", "component", "signature")

    def cell_pairs(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, component = (cell.column(c).to_numpy() for c in ("node", "component"))
        second, same = (cell.column(c).to_numpy(zero_copy_only=False) for c in ("second", "same"))
        signature, band = _matrix(cell.column("signature").combine_chunks()), cell.column("band")[0].as_py()
        found = []
        for i in np.flatnonzero(~second):
            others = np.flatnonzero((component != component[i]) & (node > node[i] if same[i] else second))
            alive, _ = surviving(np.broadcast_to(signature[i], (len(others), signature.shape[1])), signature[others], bounds)
            others = others[alive]
            # a pair that shares an earlier band is proposed there
            agree = (signature[others, :band * ROWS] == signature[i, :band * ROWS]).reshape(len(others), band, ROWS)
            others = others[~agree.all(2).any(1)]
            found.append((np.full(len(others), node[i]), node[others]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            waiting += [batch] if batch is not None else []
            if not waiting:
                return
            table = pa.Table.from_batches(waiting)
            cells = table.column("cell").to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(cells)) + 1, len(cells) if batch is None else [])
            start = 0
            for end in cuts.astype(int):
                a, b = cell_pairs(table.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
                start = end
            waiting = table.slice(start).to_batches()

    return met.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets share at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                (ta, ha), (tb, hb) = (shingle_sets(part.column(c), words_each) for c in ("left", "right"))
                tagged = [mix(h + mix(t.astype(np.uint64))) for t, h in ((ta, ha), (tb, hb))]
                common = np.bincount(ta[contained(*tagged)], minlength=len(part))
                union = np.bincount(ta, minlength=len(part)) + np.bincount(tb, minlength=len(part)) - common
                rows = pa.array(np.flatnonzero(100 * common >= percent * union))
                yield pa.RecordBatch.from_arrays([part.column(c).take(rows) for c in ("a", "b")], ["a", "b"])

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80, in_files: bool = False) -> tuple[DataFrame, DataFrame]:
    """Group texts that are linked by similar shingle sets, directly or through others.

    ``docs`` needs doc_id and text. Two texts are linked if their sets of ``words_each``-word
    shingles share at least ``percent`` of their union. Texts without words (null, empty) are
    linked with nothing. Null ids come last; repeated rows are linked, and one of them is kept.

    ``in_files`` saves a copy of the input if it is read straight from files.

    Returns the input rows as ``input``, numbered in ``row``, and per such number: doc_id,
    n_shingles, component_id (smallest doc_id of the group) and kept (one row of each group).
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = numbered(docs, work, in_files).select("input", "input.doc_id", "input.text", "row")
    sketches = work.write(_sketch(rows, words_each), "sketches")
    identity = ["set_a", "set_b", "n_shingles"]
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy(identity).agg(F.min("row").alias("node"))
    nodes = work.write(full.join(classes.select("node"), F.col("row") == F.col("node"), "left_semi")
                       .select(F.col("row").alias("node"), "signature"), "nodes")

    bounds = least_matches(percent / 100)
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    banded = nodes.withColumn("band", band).select("node", "band", F.xxhash64(
        F.substring("signature", F.col("band") * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("bucket"))
    hubs = banded.groupBy("band", "bucket").agg(
        F.min("node").alias("low"), F.max("node").alias("high"),
        F.min_by("node", F.xxhash64("node")).alias("any")).where("low < high")
    members = work.write(banded.join(hubs, ["band", "bucket"]), "members")
    shared = work.write(members.select("node").distinct(), "shared")
    texts = work.write(rows.select(F.col("row").alias("node"), "text").join(shared, "node", "left_semi"), "texts")

    spokes = members.select("node", F.explode(F.array_distinct(F.array("low", "high", "any"))).alias("hub")).where("node != hub")
    spokes = spokes.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    ranked = _pruned(spokes, nodes, bounds).groupBy("a").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("matches", "b")), asc=False), 1, HUBS_CHECKED).alias("best"))
    spokes = ranked.select("a", F.explode("best.b").alias("b"))
    links = work.write(_confirmed(spokes, texts, words_each, percent), "links")
    tied = connected_components(links)

    placed = work.write(members.join(tied, "node", "left").select(
        "band", "bucket", "node", F.coalesce("component", "node").alias("component")), "placed")
    split = placed.groupBy("band", "bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band", "bucket")
    placed = placed.join(split, ["band", "bucket"])
    fine = _fine_signatures(texts.join(placed.select("node").distinct(), "node", "left_semi"), words_each)
    placed = placed.join(work.write(fine, "fine"), "node")
    apart = work.write(_still_apart(placed, least_matches(percent / 100, FINE)), "apart")
    work.drop("fine")
    links = links.union(_confirmed(apart, texts, words_each, percent))
    tied = connected_components(links)

    grouped = full.join(classes, identity).join(tied, "node", "left").select(
        "row", "doc_id", F.coalesce("component", "node").alias("group"))
    grouped = work.write(grouped, "groups")
    work.drop("nodes", "members", "texts", "links", "placed", "apart")
    first = grouped.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    placed = grouped.join(first, "group").select("row", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("kept_row"))
    alone = F.col("kept_row").isNull()
    return rows, sketches.join(placed, "row", "left").select(
        "row", "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("kept_row") == F.col("row"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """One row of each group of near duplicates (five-word shingles, similarity 0.8)."""
    return without(*near_duplicate_groups(docs, in_files=in_files))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by sets of four-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, words_each=4, in_files=True)[1].select("doc_id", "n_shingles", "component_id", "kept")
