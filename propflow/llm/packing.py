"""Pack tokenised documents into training sequences under several limits at once.

Each sequence has room for tokens, for segments (pieces of documents) and for loss-bearing
tokens. Among the documents that still fit, the one whose demand has the largest dot product
with the room left goes in next; when none fits whole, the largest is cut to fill the rest.
Every task packs its own documents in bounded pools, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices
from propflow.llm.byte_bpe import default_vocabulary, read_vocabulary, task_encoder

#: A pool is packed once it holds so many documents or tokens.
POOL_DOCUMENTS, POOL_TOKENS = 1024, 2_000_000

Piece = tuple[int, int, int, int, int]  # document, start, length, sequence, offset


@dataclass(frozen=True)
class Limits:
    """Room of one sequence."""
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Places documents into sequences; the numbers of documents are the caller's."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.doc = np.zeros(0, np.int64)  # waiting rests of documents
        self.start = np.zeros(0, np.int64)
        self.left = np.zeros(0, np.int64)
        self.prompt = np.zeros(0, np.int64)  # leading tokens of the rest that bear no loss
        self.sequence = 0

    def add(self, doc: list[int], tokens: list[int], prompt: list[int]) -> None:
        self.doc = np.append(self.doc, np.array(doc, np.int64))
        self.start = np.append(self.start, np.zeros(len(doc), np.int64))
        self.left = np.append(self.left, np.array(tokens, np.int64))
        self.prompt = np.append(self.prompt, np.minimum(prompt, tokens).astype(np.int64))

    def _fill(self, tokens: int) -> Iterator[Piece]:
        """One sequence of at most ``tokens`` tokens."""
        room = np.array([tokens, self.limits.segments, self.limits.loss_tokens])
        while room[0] and room[1]:
            loss = self.left - self.prompt
            fits = (self.left > 0) & (self.left <= room[0]) & (loss <= room[2])
            if fits.any():
                share = room / self.room ** 2
                score = self.left * share[0] + share[1] + loss * share[2]
                best = int(np.argmax(np.where(fits, score, -1)))
                length = int(self.left[best])
            else:
                cut = np.minimum(np.minimum(self.left, room[0]), self.prompt + room[2])
                best = int(np.argmax(np.where(cut > 0, self.left, 0)))
                length = int(cut[best]) if len(cut) else 0
                if not length:
                    break
            yield (int(self.doc[best]), int(self.start[best]), length, self.sequence,
                   tokens - int(room[0]))
            room -= [length, 1, max(0, length - int(self.prompt[best]))]
            self.start[best] += length
            self.left[best] -= length
            self.prompt[best] = max(0, self.prompt[best] - length)
        self.sequence += 1

    def pack(self, last: bool) -> Iterator[Piece]:
        """Fill sequences while documents can fill them. At the end of the input the rest goes
        into sequences whose sizes are powers of two, so that they need no padding."""
        total = int(self.left.sum())
        while total >= self.limits.tokens or last and total:
            size = min(self.limits.tokens, 1 << (total.bit_length() - 1)) if last else self.limits.tokens
            if total >= self.limits.tokens:
                size = self.limits.tokens
            for piece in self._fill(size):
                total -= piece[2]
                yield piece
            waits = self.left > 0
            if len(waits) > 64 and waits.mean() < 0.5:
                self._keep(waits)
        self._keep(self.left > 0)

    def _keep(self, rows: np.ndarray) -> None:
        self.doc, self.start, self.left, self.prompt = (
            x[rows] for x in (self.doc, self.start, self.left, self.prompt))


def pack_documents(docs: DataFrame, vocabulary_path: str, limits: Limits = Limits(),
                   end_id: int = 1, prompt_tokens: str | None = None) -> DataFrame:
    """Cut documents into pieces and place them in sequences.

    ``docs`` needs doc_id and text; other columns are ignored. Each document is its token ids
    and then ``end_id``; a null or empty text is that one id. ``prompt_tokens`` names a column
    with the number of leading tokens that bear no loss (null: none). Repeated rows are packed
    as often as they occur; null ids are kept.

    Returns per piece: doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    prompt = F.coalesce(F.col(prompt_tokens).cast("long"), F.lit(0)) if prompt_tokens else F.lit(0)
    needed = docs.select(F.col("doc_id").cast("long"), "text", prompt.cast("long").alias("prompt"))
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(shared.value)
        packer = Packer(limits)
        first = TaskContext.get().partitionId() << 33
        waiting: dict[int, tuple[int | None, np.ndarray]] = {}
        fresh: list[tuple[int, int, int]] = []
        seen = pooled = 0

        def flush(last: bool) -> pa.RecordBatch:
            packer.add(*([x[i] for x in fresh] for i in range(3)))
            fresh.clear()
            pieces = [(waiting[d][0], start, length, waiting[d][1][start:start + length].tobytes(),
                       len(waiting[d][1]), first + sequence, offset)
                      for d, start, length, sequence, offset in packer.pack(last)]
            still = set(packer.doc.tolist())
            for d in [d for d in waiting if d not in still]:
                del waiting[d]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*pieces) if pieces else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for part in slices(batch, "text"):
                doc_ids, texts, prompts = (c.to_pylist() for c in part.columns)
                for doc_id, text, unpaid in zip(doc_ids, texts, prompts):
                    ids = np.append(coder.merge_whole(text or ""), np.uint32(end_id)).astype("<u4")
                    waiting[seen] = (doc_id, ids)
                    fresh.append((seen, len(ids), unpaid))
                    seen += 1
                    pooled += len(ids)
                    if len(fresh) >= POOL_DOCUMENTS or pooled >= POOL_TOKENS:
                        yield flush(False)
                        pooled = 0
        yield flush(True)

    return needed.mapInArrow(run, "doc_id long, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens.

    Returns one row per piece of a document with a checksum of its ids instead of the ids.
    ``vocabulary_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack_documents(docs, vocabulary_path or default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
