"""Byte-level BPE: exact token ids of texts, and texts from token ids.

A text is cut before single spaces, which never changes its tokens, so each distinct word is
encoded once per task and then looked up. Frequent words come from a compiled lexicon; any
other word is merged exactly.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices
from propflow.llm.word_lexicon import MAX_WORD_BYTES, WordLexicon, build_lexicon
from propflow.storage import cut_lineage

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words kept at hand by one task; beyond that it starts afresh.
CACHED_WORDS = 150_000
#: Words in the lexicon: bounds the file sent to executors (a few MB), not the result.
LEXICON_WORDS = 32_768
#: Text coded at once. Ids take many times its size while Python holds them as numbers.
CODED_BYTES = 500_000
#: The split pattern cannot be matched on runs of white space much longer than this.
LONG_SPACE = 50_000

_INNER_SPACE = re.compile(r"\s (?:\s|$)")
_CUT = re.compile(r"(?<!\s) | (?=\S)")
# The Unicode property White_Space, which is what the vocabulary's split pattern calls white space.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """Encoder and decoder for one vocabulary file (JSON with vocab and added tokens)."""

    def __init__(self, vocabulary: str, lexicon: np.ndarray | None = None):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in added}
        self.bytes_of = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.bytes_of[i] = token
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.specials = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(added, key=len, reverse=True)) + ")") if added else None
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens=added)
        self.lexicon = WordLexicon(lexicon) if lexicon is not None else None
        self.cache: dict[str, bytes] = {}

    def merged(self, text: str) -> list[int]:
        """Ids of a text, split by the pattern; the strings of added tokens count as text."""
        if len(text) < LONG_SPACE:
            return self.merge.encode_ordinary(text)
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text):
            # As in the pattern, a run is one piece, but for its last character if anything follows.
            end = run.end() - (run.end() < len(text))
            ids += self.merge.encode_ordinary(text[done:run.start()]) + self.merge._encode_single_piece(text[run.start():end])
            done = end
        return ids + self.merge.encode_ordinary(text[done:])

    def _learn(self, lists: list[list[str]]) -> None:
        """Put every word of the lists, as it stands behind a space, into the cache."""
        words = set().union(*lists)
        new = words.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache, new = {}, words
        new = [" " + w for w in new]
        found = self.lexicon.find([w.encode() for w in new]) if self.lexicon else [None] * len(new)
        for word, ids in zip(new, found):
            self.cache[word[1:]] = ids if ids is not None else array("I", self.merged(word)).tobytes()

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens."""
        firsts, lists = [], []
        for text in texts:
            first, *words = (_CUT.split(text) if _INNER_SPACE.search(text) else text.split(" "))
            firsts.append(array("I", self.merged(first)).tobytes())
            lists.append(words)
        self._learn(lists)
        look = self.cache.__getitem__
        return [first + b"".join(map(look, words)) for first, words in zip(firsts, lists)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the strings of added tokens in it become those tokens."""
        if not any(t in text for text in texts for t in self.added):
            return [np.frombuffer(ids, "<u4") for ids in self._encode_plain(texts)]
        parts = [self.specials.split(text) for text in texts]
        plain = iter(self._encode_plain([p for ps in parts for p in ps[::2]]))
        return [np.frombuffer(b"".join(self.added[p] if i % 2 else next(plain)
                                       for i, p in enumerate(ps)), "<u4") for ps in parts]

    def merge_whole(self, text: str) -> np.ndarray:
        """The same ids as ``encode`` without lexicon and cache: quicker where most words are new."""
        if len(text) < LONG_SPACE:
            return self.merge.encode_to_numpy(text, allowed_special="all")
        parts = self.specials.split(text) if self.specials else [text]
        return np.concatenate([np.frombuffer(self.added[p], "<u4") if i % 2 else np.array(self.merged(p), "<u4")
                               for i, p in enumerate(parts)])

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_loaded: dict[tuple, ByteBpe] = {}


def task_encoder(vocabulary: str, lexicon_file: str | None = None) -> ByteBpe:
    """The encoder of this Python worker, built once for each vocabulary and lexicon."""
    key = (hash(vocabulary), lexicon_file)
    if key not in _loaded:
        _loaded.clear()
        flat = np.load(SparkFiles.get(lexicon_file), mmap_mode="r") if lexicon_file else None
        _loaded[key] = ByteBpe(vocabulary, flat)
    return _loaded[key]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def frequent_words(docs: DataFrame, text: str = "text", n: int = LEXICON_WORDS) -> list[str]:
    """The ``n`` most frequent space-separated words of all texts, ties by word."""
    words = docs.select(F.explode(F.split(F.col(text), " ")).alias("word"))
    counts = (words.where(F.octet_length("word").between(1, MAX_WORD_BYTES - 1))
              .groupBy("word").count())
    # Written first, so that the best of every partition meet in a task and only ``n`` words are fetched.
    best = cut_lineage(counts.orderBy(F.desc("count"), "word").limit(n), "frequent-words")
    return [r.word for r in best.orderBy(F.desc("count"), "word").collect()]


def publish_lexicon(spark: SparkSession, vocabulary: str, words: list[str]) -> str:
    """Compile the words and hand the file to every executor; returns the file's name."""
    plain = ByteBpe(vocabulary)
    entries = {w.encode(): plain.merge.encode_ordinary(w) for w in (" " + w for w in words)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, build_lexicon(entries))
    spark.sparkContext.addFile(path)
    return name


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; a null text has no tokens.

    With ``decoded`` the ids are also turned back into text, in a column of that name. Rows, order
    and other columns stay as they are; existing columns of the new names are replaced.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    shared = spark.sparkContext.broadcast(vocabulary)  # one vocabulary file of a few MB
    lexicon = publish_lexicon(spark, vocabulary, frequent_words(docs, text))
    kept = docs.drop("token_ids", *["decoded"] * decoded)
    schema = kept.withColumn("token_ids", F.lit(None).cast("array<int>")).schema
    if decoded:
        schema = schema.add("decoded", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(shared.value, lexicon)
        for part in chain.from_iterable(slices(b, text, CODED_BYTES) for b in batches):
            ids = coder.encode([t or "" for t in part.column(text).to_pylist()])
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = [*part.columns, pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32))]
            if decoded:
                columns.append(pa.array([coder.decode(x.tolist()) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``, the text of the ids in ``token_ids``; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = encoded.drop("decoded").withColumn("decoded", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(shared.value)
        for part in chain.from_iterable(slices(b, "token_ids", CODED_BYTES) for b in batches):
            texts = [coder.decode(x or []) for x in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.drop("decoded").mapInArrow(run, schema)


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: digests of its token ids and of the text.

    ``vocabulary_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    Null texts count as empty and have no tokens. Returns doc_id, n_tokens, ids_sha256 (of
    the decimal ids joined by commas) and decoded_sha256.
    """
    path = vocabulary_path or default_vocabulary()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    done = encode_documents(docs, path, decoded=True)
    return done.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
