"""Periodic runs: stretches of a text that repeat the same few words over and over.

Blocks of 1, 2, 4, ... words on a regular grid ask for their next occurrence. The suffix array
holds all occurrences of a block side by side, and a wavelet tree over it finds the next one behind
the block. In a run the occurrences form a progression whose difference is the period. Blocks next
to each other with one difference make up the core of a run, whose ends are then at most half a
block away. All of this works on whole numpy arrays, a few megabytes of text at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices

#: A run repeats its period this often at least. The grid of blocks is made for four times or more.
LEAST_REPEATS = 4
#: Shorter runs are left alone: a word said four times is no fault yet.
LEAST_WORDS = 6

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers start, start + 1, ... of every range in a row, and which range each is of."""
    of = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(of)) - (np.cumsum(lengths) - lengths)[of] + starts[of], of


class WaveletTree:
    """Finds in any stretch of an array of different numbers the smallest one above a bound."""

    def __init__(self, values: np.ndarray):
        self.bits = max(int(len(values)).bit_length(), 1)
        self.zeros = np.zeros((self.bits, len(values) + 1), np.int32)
        for level in range(self.bits):
            low = (values >> (self.bits - 1 - level)) & 1 == 0
            np.cumsum(low, out=self.zeros[level, 1:])
            values = np.concatenate([values[low], values[~low]])

    def _halves(self, level: int, left: np.ndarray, right: np.ndarray):
        """How many low numbers stand before both ends, and where the high ones begin."""
        zeros = self.zeros[level]
        return zeros[left], zeros[right], zeros[-1]

    def successor(self, left: np.ndarray, right: np.ndarray, above: np.ndarray) -> np.ndarray:
        """For each stretch [left, right), its smallest number greater than ``above``; -1 if none."""
        rank, a, b, bound = np.zeros(len(left), np.int32), left, right, above + 1
        for level in range(self.bits):  # how many numbers are below the bound
            low_a, low_b, high = self._halves(level, a, b)
            up = (bound >> (self.bits - 1 - level)) & 1 == 1
            rank += np.where(up, low_b - low_a, 0)
            a, b = np.where(up, high + a - low_a, low_a), np.where(up, high + b - low_b, low_b)
        found = np.flatnonzero(rank < right - left)
        a, b, rank, value = left[found], right[found], rank[found], np.zeros(len(found), np.int64)
        for level in range(self.bits):  # the number of that rank
            low_a, low_b, high = self._halves(level, a, b)
            up = rank >= low_b - low_a
            rank = np.where(up, rank - (low_b - low_a), rank)
            value = value * 2 + up
            a, b = np.where(up, high + a - low_a, low_a), np.where(up, high + b - low_b, low_b)
        result = np.full(len(left), -1, np.int64)
        result[found] = value
        return result


def _repeated_blocks(words: np.ndarray, ends: np.ndarray, longest: int):
    """The suffix array of the texts, by prefix doubling, and for each block length up to ``longest``
    the blocks on the grid that occur again, with the stretch of the array that lists them.

    ``words`` are numbers that differ between texts; ``ends`` gives for each word the end of its text.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    key, slots = words[order], np.arange(n)
    suffixes, rank, size = order.copy(), np.empty(n, np.int64), np.empty(n, np.int64)
    levels, length = [], 1
    while len(slots):
        first = np.flatnonzero(np.diff(key, prepend=key[0] - 1))
        count = np.diff(first, append=len(key))
        rank[order], size[order] = np.repeat(slots[first], count), np.repeat(count, count)
        suffixes[slots] = order
        again = np.repeat(count, count) > 1
        order, slots = order[again], slots[again]
        start = np.sort(order[order % max(length // 2, 1) == 0])
        start = start[start + length <= ends[start]]
        levels.append((length, start, rank[start], rank[start] + size[start]))
        if length >= longest:
            break
        follows = order + length
        inside = follows < ends[order]
        key = rank[order] * (n + 1) + np.where(inside, rank[np.minimum(follows, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        order, key, length = order[by_key], key[by_key], length * 2
    return suffixes, levels


def find_runs(words: np.ndarray, text: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, by start and period.

    ``words`` holds the words of all texts in a row as numbers, equal only for equal words of one
    text; ``text`` gives the number of each word's text and ``begins`` where each text begins, with
    the end of the last one behind. Starts count from the first word of all.
    """
    if not len(words):
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    ends = begins[1:][text]
    longest = int(np.diff(begins).max())
    suffixes, levels = _repeated_blocks(words, ends, max(2 * longest // LEAST_REPEATS, 1))
    tree = WaveletTree(suffixes)
    found = []
    for length, start, left, right in levels:
        step = max(length // 2, 1)
        period = tree.successor(left, right, start) - start
        near = (period > length // 2) & (period <= length)
        start, period = start[near], period[near]
        by = np.lexsort((start, period))
        start, period = start[by], period[by]
        first = np.flatnonzero((np.diff(start, prepend=-1 - step) != step) | (np.diff(period, prepend=0) != 0))
        if not len(first):
            continue
        last = np.append(first[1:], len(start)) - 1
        begin, end, period = start[first], start[last] + length + period[first], period[first]
        hopeful = end - begin + 2 * (step - 1) >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)
        begin, end, period = begin[hopeful], end[hopeful], period[hopeful]
        # Walk from the core to both ends of the run, at most step - 1 words each way.
        back = np.minimum(step - 1, begin - begins[text[begin]])
        at, of = ranges(begin - back, back)
        breaks = np.full(len(begin), -1, np.int64)
        np.maximum.at(breaks, of, np.where(words[at] != words[at + period[of]], at, -1))
        begin = np.maximum(begin - back, breaks + 1)
        ahead = np.minimum(step - 1, ends[end - 1] - end)
        at, of = ranges(end, ahead)
        breaks = end + ahead
        np.minimum.at(breaks, of, np.where(words[at] != words[at - period[of]], at, len(words)))
        found.append((begin, breaks - begin, period))
    begin, length, period = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found) if found else ((),) * 3))
    kept = length >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS)
    begin, length, period = begin[kept], length[kept], period[kept]
    by = np.lexsort((period, begin))
    return begin[by], length[by], period[by]


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` to every row.

    Words are what stands between white space (ASCII). A run is a stretch of words that repeats its
    smallest period at least LEAST_REPEATS times, has LEAST_WORDS words or more, and ends where
    another word would break the period; ``runs`` lists them by start and period, numbering words
    from 0. ``collapsed`` holds the words joined by one space, each run cut down to its first period.

    Rows, repeated ones too, keep their columns; columns of the three new names are replaced. A null
    or empty text has no words, no runs and an empty ``collapsed``. An empty table stays empty. A
    text is handled whole, in about 300 bytes of memory for each of its words.
    """
    kept_columns = docs.drop("n_words", "runs", "collapsed")
    schema = kept_columns.select("*", F.lit(0).cast("bigint").alias("n_words"), F.lit(None).cast(RUNS).alias("runs"),
                                 F.lit("").alias("collapsed")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(slices(b, text) for b in batches):
            texts = [(t or "").encode().split() for t in part.column(text).to_pylist()]
            counts = np.array([len(t) for t in texts], np.int64)
            begins = np.concatenate([[0], np.cumsum(counts)])
            number = np.repeat(np.arange(len(texts)), counts)
            names: dict[bytes, int] = {}
            codes = np.fromiter((names.setdefault(w, len(names)) for t in texts for w in t), np.int64, begins[-1])
            start, length, period = find_runs(number * len(names) + codes, number, begins)
            dropped = np.zeros(begins[-1] + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, start + length, -1)
            kept = (np.cumsum(dropped[:-1]) == 0).tolist()
            collapsed = [b" ".join(compress(t, kept[a:a + len(t)])).decode() for t, a in zip(texts, begins)]
            of = number[start]
            offsets = np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(start - begins[of]), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(collapsed, pa.string())],
                [*part.schema.names, "n_words", "runs", "collapsed"])

    return kept_columns.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its runs, the longest of them, and the text without
    their repetitions.

    Returns doc_id, n_runs; start, length, period and exponent_milli (a thousand times length by
    period, rounded down) of the longest run, ties by start and then period, all null without runs;
    runs_sha256 of ``start,length,period`` of every run, each with a line feed behind it; and
    collapsed_sha256 of the collapsed text. Odd rows count as in ``collapse_runs``.
    """
    done = collapse_runs(docs.select("doc_id", "text")).drop("text")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = done.select("*", F.array_min(ranked).alias("best"))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        (-F.col("best.shorter")).alias("length"), F.col("best.period").alias("period"),
        F.expr("(-1000 * best.shorter) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
