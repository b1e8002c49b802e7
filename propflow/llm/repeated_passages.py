"""Remove word passages that already stand earlier in the corpus: seed and extend.

Seeds are anchors of word n-grams chosen so that any two equal passages of the given length
share one. An anchor that occurs once in the corpus ends there. Around the others the match is
extended to both sides: every passage of full length that holds the anchor is compared, and
overlapping matches join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices, text_bytes
from propflow.llm.winnowing import BYTE_CODES, anchors, contained, mix, span_hashes

LAST_ID = (1 << 63) - 1
SEED_WORDS = 6


class Words:
    """The words of the texts in one Arrow column: where they stand and what they hash to."""

    def __init__(self, column: pa.Array, lower: bool = False):
        self.data, self.texts = text_bytes(column)
        if lower:
            self.data = self.data + 32 * ((self.data >= 65) & (self.data <= 90)).astype(np.uint8)
        inside = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        first = np.zeros(len(self.data) + 1, bool)
        first[self.texts] = True
        before = np.concatenate([[False], inside[:-1]]) & ~first[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~first[1:]
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.of_text = np.searchsorted(self.start, self.texts)  # first word of each text
        self.codes = span_hashes(BYTE_CODES[self.data], self.start, self.end)
        self.text = np.repeat(np.arange(len(column)), np.diff(self.of_text))
        self.ends = self.of_text[1:][self.text]

    def without(self, drop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' remaining words joined by one space: bytes, and where each text begins."""
        keep = np.flatnonzero(~drop)
        last = np.ones(len(keep), bool)
        last[:-1] = self.text[keep[1:]] != self.text[keep[:-1]]
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[self.start[keep]] += 1
        steps[self.end[keep]] -= 1
        taken = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
        data, gaps = self.data.copy(), self.end[keep[~last]]
        taken[gaps], data[gaps] = True, 32
        return data[taken], np.concatenate([[0], np.cumsum(taken)])[self.texts]


def among(text: np.ndarray, value: np.ndarray, column: pa.Array) -> np.ndarray:
    """Whether each value stands in its text's list; null lists are empty."""
    lists = column.fill_null([])
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    tagged = lambda v, r: mix(v.astype(np.int64).view(np.uint64) ^ mix(r.astype(np.uint64)))
    return contained(tagged(value, text), tagged(lists.flatten().to_numpy(zero_copy_only=False), row))


def recurring(text: np.ndarray, anchor: np.ndarray, alone: pa.Array) -> np.ndarray:
    """Whether each start's anchor is missing in its text's list of anchors that occur once.

    Neighbouring starts mostly have one anchor, which is looked up once for all of them.
    """
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
    head = np.flatnonzero(new)
    return np.repeat(~among(text[head], anchor[head].view(np.int64), alone), np.diff(head, append=len(text)))


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Drop each word that a passage of ``length`` words covers which also starts earlier.

    ``docs`` needs doc_id and text. Earlier is a smaller doc_id, or the same document and an
    earlier start; passages are judged on the input. Words are runs of characters other than
    ASCII white space; null texts have none. A null id counts as the largest. Rows that repeat
    id and text count as one document and share its result.

    Returns per row: doc_id, n_words, n_removed and kept_text (words joined by one space).
    """
    seed, window = min(SEED_WORDS, length), length - min(SEED_WORDS, length) + 1
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("key"),
                        F.pmod(F.hash("text"), F.lit(1 << 20)).cast("long").alias("tie"))

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                at = anchors(words.codes, words.ends, seed, window)[2]
                found = span_hashes(words.codes, at, at + seed)
                rows = pa.array(words.text[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), part.column("key").take(rows)], ["seed", "key"])

    def candidates(part: pa.RecordBatch) -> tuple[Words, np.ndarray]:
        words = Words(part.column("text"))
        starts, anchor, _ = anchors(words.codes, words.ends, seed, window)
        return words, starts[recurring(words.text[starts], anchor, part.column("alone"))]

    def places(part: pa.RecordBatch, words: Words, starts: np.ndarray) -> np.ndarray:
        """Starts in their texts, behind the number that tells texts with one id apart."""
        text = words.text[starts]
        return (part.column("tie").to_numpy()[text] << 36) | (starts - words.of_text[text])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts = candidates(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(span_hashes(words.codes, starts, starts + length).view(np.int64)),
                     part.column("key").take(pa.array(words.text[starts])), pa.array(places(part, words, starts))],
                    ["passage", "key", "place"])

    def removal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, starts = candidates(part)
                text = words.text[starts]
                first = among(text, places(part, words, starts), part.column("firsts"))
                steps = np.zeros(len(words.codes) + 1, np.int32)
                np.add.at(steps, starts[~first], 1)
                np.add.at(steps, starts[~first] + length, -1)
                drop = np.cumsum(steps[:-1]) > 0
                data, offsets = words.without(drop)
                removed = np.bincount(words.text[drop], minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.of_text)), pa.array(removed.astype(np.int64)),
                     pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))],
                    ["doc_id", "n_words", "n_removed", "kept_text"])

    once = (keyed.mapInArrow(seeds, "seed long, key long").groupBy("seed")
            .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key")).where("n = 1"))
    alone = once.groupBy("key").agg(F.collect_list("seed").alias("alone"))
    seeded = keyed.join(alone, "key", "left").select("key", "tie", "doc_id", "text", "alone")
    first = (seeded.mapInArrow(passages, "passage long, key long, place long").groupBy("passage")
             .agg(F.min(F.struct("key", "place")).alias("at")))
    firsts = first.groupBy("at.key").agg(F.collect_list("at.place").alias("firsts"))
    return seeded.join(firsts, "key", "left").select("doc_id", "text", "tie", "alone", "firsts").mapInArrow(
        removal, "doc_id long, n_words long, n_removed long, kept_text string")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and a digest of
    what is left."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
