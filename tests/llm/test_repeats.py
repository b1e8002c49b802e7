"""Repeated word passages and byte strings against a plain pass over all windows."""

import os
import random
import re

import numpy as np
import pytest

from propflow.llm import repeated_passages, run_length_index

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_documents():
    """Texts pasted together from few passages, so that repeats start and end anywhere."""
    pick = random.Random(11)
    pool = [[pick.choice(["a", "é", "the", "of", "x😀", "long"]) + str(pick.randint(0, 30)) for _ in range(60)] for _ in range(8)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(pick.randint(0, 5)):
            source = pick.choice(pool)
            a = pick.randint(0, 50)
            words += source[a:a + pick.randint(1, 45)] + [str(pick.random())] * pick.randint(0, 2)
        docs.append((i * 3, pick.choice([" ", "\n", " \t "]).join(words)))
    return docs + [(1000, None), (1001, ""), (1002, " \n"), (1003, "w " * 3000), (1004, docs[5][1])]


def plain_removal(docs, length=20):
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = WORD.findall(text or "")
        drop = set()
        for i in range(len(words) - length + 1):
            passage = tuple(words[i:i + length])
            if passage in seen:
                drop.update(range(i, i + length))
            seen.add(passage)
        out[doc_id] = (len(words), len(drop), " ".join(w for i, w in enumerate(words) if i not in drop))
    return out


@pytest.mark.parametrize("length", [20, 4])
def test_words_of_repeated_passages_go(spark, length):
    docs = made_up_documents()
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, alone string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in repeated_passages.remove_repeated_passages(frame, length).collect()}
    assert got == plain_removal(docs, length)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "other words")]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed) for r in got) == [
        ("7", 2, 0), ("7", 30, 0), ("7", 30, 0), ("None", 30, 30), ("None", 30, 30)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def plain_byte_removal(docs, length=50):
    holder, out = {}, {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text in sorted(docs)]
    for doc_id, data in texts:
        drop = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if holder.setdefault(data[i:i + length], doc_id) < doc_id:
                drop[i:i + length] = b"\1" * length
        kept = bytes(b for b, d in zip(data, drop) if not d)
        out[doc_id] = (len(data), sum(drop), len(re.findall(b"\1+", drop)), kept)
    return out


@pytest.mark.parametrize("length", [50, 20])
def test_byte_strings_of_earlier_documents_go(spark, length, monkeypatch):
    docs = made_up_documents() + [(2000, "a" * 60), (1999, "a" * 500), (2001, "\x00" * 70), (2002, "\x00" * 55)]
    frame = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, alone string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in run_length_index.remove_repeated_bytes(frame, length).collect()}
    assert got == plain_byte_removal(docs, length)


def test_common_phrase_in_new_surroundings(spark, monkeypatch):
    """The texts around one frequent phrase never fill an index together."""
    pick = random.Random(3)
    new = lambda: "".join(pick.choices("abcdefghijklmnop", k=60))
    docs = [(i, new() + " the phrase that everybody uses " + new()) for i in range(300)]
    docs += [(300 + i, docs[i][1][20:110] + new()) for i in range(30)] + made_up_documents()[-5:]
    whole = run_length_index.first_holders

    def bounded(data, ends, length):
        assert len(data) < 8000, "too much text in one index"
        return whole(data, ends, length)

    monkeypatch.setattr(run_length_index, "INDEX_BYTES", 4000)
    monkeypatch.setattr(run_length_index, "first_holders", bounded)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
               for r in run_length_index.remove_repeated_bytes(frame).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == plain_byte_removal(docs)


def test_what_is_noted_of_unrepeated_text_is_small(spark, monkeypatch):
    pick, written = random.Random(5), {}
    docs = [(i, "".join(pick.choices("abcdefghijklmnop ", k=3000))) for i in range(300)]
    write = run_length_index.cut_lineage

    def weighed(df, job):
        table = write(df, job)
        written[job] = sum(os.path.getsize(f.removeprefix("file:")) for f in table.inputFiles())
        return table

    monkeypatch.setattr(run_length_index, "cut_lineage", weighed)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    assert run_length_index.remove_repeated_bytes(frame).where("n_removed > 0").count() == 0
    assert written["lone-anchors"] < 0.2 * 300 * 3000


def test_index_finds_the_oldest_text_of_each_string():
    pick = random.Random(2)
    for length in (3, 9, 20):
        texts = [bytes(pick.choices(b"ab\0\xff", k=pick.randint(0, 60))) for _ in range(40)]
        ends = np.cumsum([len(t) for t in texts])
        text, start = run_length_index.first_holders(np.frombuffer(b"".join(texts), np.uint8), ends, length)
        got = {(texts[t][s:s + length], t) for t, s in zip(text, start)}
        oldest = {}
        for i, t in enumerate(texts):
            for s in range(len(t) - length + 1):
                oldest.setdefault(t[s:s + length], i)
        assert got == set(oldest.items())


def test_byte_strings_of_odd_rows(spark):
    text = "".join(str(i) for i in range(60))
    rows = [(None, text), (None, text), (7, text), (7, text), (7, "other")]
    got = run_length_index.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in got) == [
        ("7", 5, 0), ("7", 110, 0), ("7", 110, 0), ("None", 110, 110), ("None", 110, 110)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_length_index.remove_repeated_bytes(empty).count() == 0
