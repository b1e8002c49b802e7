"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from propflow.llm import hard_negatives
from propflow.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<float>, windows string"


def brute(rows, anchor_every, positives=5, negatives=3):
    single = {}
    for i, label, vector, _ in rows:
        if None in (i, label, vector) or any(x is None or not np.isfinite(x) for x in vector):
            continue
        single[i] = min(single.get(i, (label, vector)), (label, vector))
    width = max((len(v) for _, v in single.values()), default=0)
    whole = {i: np.array([*(int(np.floor(np.float64(np.float32(x)) * 256)) for x in v), *[0] * (width - len(v))], object)
             for i, (_, v) in single.items()}
    out = set()
    for a in (i for i in single if i % anchor_every == 0):
        scored = sorted((-int(whole[a] @ whole[i]) if width else 0, i) for i in single if i != a)
        near = [(-s, i) for s, i in scored if single[i][0] == single[a][0]][:positives]
        for best, p in near:
            far = [(-s, i) for s, i in scored if single[i][0] != single[a][0] and 50 * best <= -100 * s <= 95 * best]
            out |= {(a, p, k + 1, n, best, score) for k, (score, n) in enumerate(far[:negatives])}
    return out


def mined(spark, rows, anchor_every, parts=4):
    table = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = [tuple(r) for r in mine_hard_negatives(table, F.col("id") % anchor_every == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block", [7, 4096])
def test_equals_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block * 9)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 21))
    rows = []
    for i in range(400):
        label = 0 if i % 3 else int(draw.integers(4))  # one label holds most rows
        vector = centres[(label + (i % 7 == 0)) % 4] * 0.4 + draw.normal(size=21) * 0.2
        rows.append((i, label, [float(np.float32(x)) for x in vector], "x"))
    rows += [(400 + i, i % 3, rows[5][2], "the same vector") for i in range(60)]
    assert mined(spark, rows, 10) == brute(rows, 10)


# Made-up odd rows: nulls, infinities, a repeated id, short and empty vectors, zero and negative scores.
ODD = [(0, 1, [1.0, 0.5], None), (0, 1, [1.0, 0.5], None), (1, 1, [2.0], None), (2, 2, [1.5, 0.0, 9.0], None), (3, 2, None, None),
       (4, None, [1.0], None), (None, 1, [1.0], None), (5, 2, [float("nan")], None), (6, 2, [float("inf")], None), (7, 2, [1.4, None], None),
       (8, 2, [], None), (9, 1, [], None), (10, 2, [-1.0], None), (11, 1, [-3.0], None), (12, 2, [1.1, 0.1], None), (12, 1, [7.0], None),
       (20, 1, [3e5] * 3, None), (30, 2, [2e5] * 3, None)]


def test_odd_rows(spark):
    assert mined(spark, ODD, 10) == brute(ODD, 10)
    assert mined(spark, [], 10) == set()


def test_no_side_of_a_join_passes_through_the_driver(spark):
    found = mine_hard_negatives(spark.createDataFrame(ODD, SCHEMA), F.col("id") % 10 == 0)
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
