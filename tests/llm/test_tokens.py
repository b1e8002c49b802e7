"""Token ids, decoding, packing: compared with the tokenizers library and rebuilt from pieces."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from propflow.llm import byte_bpe, packing
from propflow.llm.word_lexicon import WordLexicon, build_lexicon

DOCS = "doc_id long, text string, token_ids string"
# Made-up texts: odd white space, an added token's string, letters outside the vocabulary.
TEXTS = ["", None, "the cat", "  two  spaces \n here ", "x<|endoftext|> y", "a\x1c b c",
         "日本 😀 don't 'stop'", "word " * 9000, "q" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_bpe.default_vocabulary())


def rows():
    return [(i if i != 3 else None, t, "clash") for i, t in enumerate(TEXTS)]


def test_lexicon_finds_exactly_its_words():
    words = {w.encode(): [len(w), 7] for w in ["car", "cars", "bar", "bars", "a", "é"]}
    lexicon = WordLexicon(build_lexicon(words))
    asked = [*words, b"ca", b"carsx", b"", b"x" * 50]
    got = [None if x is None else np.frombuffer(x, "<u4").tolist() for x in lexicon.find(asked)]
    assert got == [*words.values(), None, None, None, None]
    assert WordLexicon(build_lexicon({})).find([b"a"]) == [None]


def test_lexicon_shares_suffixes():
    flat = build_lexicon({(a + "ing").encode(): [1] for a in "bcdfg"})
    assert flat[1] == 5  # start, one state after any first letter, and one for each of i, n, g


def test_encoding_equals_the_library(library):
    vocabulary = byte_bpe.read_vocabulary(byte_bpe.default_vocabulary())
    plain = byte_bpe.ByteBpe(vocabulary)
    lexicon = build_lexicon({f" {w}".encode(): plain.merge.encode_ordinary(f" {w}") for w in ("a", "the", "then")})
    coder = byte_bpe.ByteBpe(vocabulary, lexicon)
    pick = random.Random(5)
    parts = ["the", "a", "then", "\n", "<|endoftext|>", " ", "  ", "é", "'s", "12", "\t", "\x1c", "😀"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000)]
    for text, ids in zip(texts, coder.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == want == coder.merge_whole(text).tolist()
        assert coder.decode(want) == library.decode(want, skip_special_tokens=False)


def test_encode_and_decode_rows(spark, library):
    docs = spark.createDataFrame(rows(), DOCS)
    path = byte_bpe.default_vocabulary()
    got = byte_bpe.decode_tokens(byte_bpe.encode_documents(docs, path), path).collect()
    assert len(got) == len(TEXTS)
    for row in got:
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    once = byte_bpe.encode_documents(docs.withColumn("decoded", F.lit(1)), path, decoded=True)
    assert sorted(map(str, once.collect())) == sorted(map(str, got))
    assert byte_bpe.encode_documents(docs.limit(0), path).count() == 0


def test_long_white_space(library):
    coder = byte_bpe.ByteBpe(byte_bpe.read_vocabulary(byte_bpe.default_vocabulary()))
    for text in ["a" + " " * 60_000 + "b", "\n" * 60_000 + "c<|endoftext|>", " \t" * 40_000, "x\u2028" + " " * 70_000 + "\n"]:
        want = library.encode(text, add_special_tokens=False).ids
        assert coder.encode([text])[0].tolist() == want == coder.merge_whole(text).tolist()
    text = "one " + " " * 2_000_000 + " two"
    ids = coder.encode([text])[0].tolist()
    assert coder.decode(ids) == text and ids == coder.merge_whole(text).tolist()


def test_round_trip_digests(spark, library, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = byte_bpe.token_round_trip(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert r.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_pieces_rebuild_documents(spark, library, limits):
    docs = spark.createDataFrame([r for r in rows() if r[0] is not None], DOCS).repartition(2)
    pieces = packing.pack_documents(docs, byte_bpe.default_vocabulary(), limits).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text, _ in rows():
        if doc_id is not None:
            parts = sorted(documents[doc_id], key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert [p.start for p in parts] == np.cumsum([0, *(p.length for p in parts)]).tolist()[:-1]
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)]).tolist()[:-1]
        assert len(parts) <= limits.segments and sum(p.length for p in parts) <= min(limits.tokens, limits.loss_tokens)


def test_prompt_tokens_bear_no_loss():
    packer = packing.Packer(packing.Limits(tokens=100, segments=4, loss_tokens=30))
    packer.add([0, 1, 2], [80, 60, 60], [70, 50, 0])
    loss = defaultdict(int)
    for doc, start, length, sequence, _ in packer.pack(True):
        loss[sequence] += max(0, start + length - max(start, [70, 50, 0][doc]))
    assert sum(loss.values()) == 80 and max(loss.values()) <= 30


def test_packing_wastes_little(spark, sf):
    total, padded = 0, 0
    for row in packing.packed_sequences(spark, sf).groupBy("sequence_id").sum("length").collect():
        total += row[1]
        padded += 0 if row[1] & (row[1] - 1) == 0 else 2048 - row[1]
    assert total and padded <= 0.01 * total


def test_no_documents_no_pieces(spark):
    docs = spark.createDataFrame([], DOCS)
    assert packing.pack_documents(docs, byte_bpe.default_vocabulary()).count() == 0


def test_checksum_is_that_of_the_ids(spark, sf, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf, "documents.parquet")).limit(20).collect()}
    for p in packing.packed_sequences(spark, sf).where(f"doc_id in ({','.join(map(str, texts))})").collect():
        ids = np.array([*library.encode(texts[p.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())


def test_lexicon_counts_the_words_of_all_texts(spark):
    docs = spark.range(30_000).select(F.concat_ws(" ", F.lit("often"), F.concat(F.lit("w"), "id")).alias("text"))
    words = byte_bpe.frequent_words(docs, n=30_001)
    assert words[0] == "often" and set(words[1:]) == {f"w{i}" for i in range(30_000)}
    assert byte_bpe.frequent_words(docs, n=3) == ["often", "w0", "w1"]
