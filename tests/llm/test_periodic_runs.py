"""Periodic runs against trying every period at every word."""

import hashlib
import random

import numpy as np

from propflow.llm.periodic_runs import WaveletTree, collapse_runs, run_report


def brute_runs(words):
    runs, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                runs.setdefault((i, j + q - i), q)  # smaller periods come first
            i = max(j, i + 1) if j == i else j + 1
    return sorted((i, n, q) for (i, n), q in runs.items())


def made_up_texts():
    draw = random.Random(5)
    texts = [None, "", " ", "a", "b b b b b", "b b b b b b", "a\x0bb\x0ca\tb\ra\nb a b", "a\xa0b " * 9, "x " * 3000]
    for _ in range(500):
        letters = draw.choice(["ab", "abc", "abcdefgh"])
        words = [draw.choice(letters) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice(letters) for _ in range(draw.randint(1, 13))]
            at = draw.randint(0, len(words))
            words[at:at] = (unit * 8)[:draw.randint(0, len(unit) * 7)]
        texts.append(" ".join(words))
    a, b = ["a"], ["a", "b"]  # Fibonacci words are full of squares
    while len(b) < 900:
        a, b = b, b + a
    return texts + [" ".join(b), " ".join(b[:300] * 5)]


def test_all_runs_are_found(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "mine", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, name string, runs double")
    done = collapse_runs(docs.repartition(3))
    assert done.columns == ["doc_id", "text", "name", "n_words", "runs", "collapsed"]
    rows = {r.doc_id: r for r in done.collect()}
    reports = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(rows) == len(reports) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = brute_runs(words)
        assert [tuple(r) for r in rows[i].runs] == want, text
        dropped = {k for s, n, q in want for k in range(s + q, s + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert rows[i].collapsed == left and rows[i].n_words == len(words)
        report = reports[i]
        assert report.n_runs == len(want)
        assert report.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in want).encode()).hexdigest()
        assert report.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
        best = min(want, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        assert (report.start, report.length, report.period) == best
        assert report.exponent_milli == (best[1] * 1000 // best[2] if want else None)


def test_very_long_text(spark):
    text = "one two three " * 400_000 + "end"  # 5.6 MB in one run
    row = collapse_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 1_200_000, 3)] and row.collapsed == "one two three end"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert collapse_runs(docs).count() == run_report(docs).count() == 0


def test_next_number_in_a_stretch():
    values = np.random.default_rng(1).permutation(37)
    tree = WaveletTree(values)
    asked = [(a, b, v) for a in range(0, 37, 3) for b in range(a, 38, 4) for v in range(0, 37, 5)]
    got = tree.successor(*(np.array(x) for x in zip(*asked)))
    assert got.tolist() == [min((x for x in values[a:b] if x > v), default=-1) for a, b, v in asked]
