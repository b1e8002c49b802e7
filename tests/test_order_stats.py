"""Exact medians over range partitions, with a group that spans many partitions."""

from __future__ import annotations

import random
import statistics

from propflow.operators.order_stats import exact_median


def test_exact_median_with_hot_group(spark):
    # Made-up values: one group holds most rows (with many ties), others are tiny,
    # one group key is null, and values of one group are null.
    rng = random.Random(3)
    rows = [("hot", "x", float(rng.randint(0, 50))) for _ in range(3001)]
    rows += [("a", "x", 1.0), ("a", "x", 4.0), ("b", "y", 7.5), (None, "x", 2.0), (None, "x", 3.0),
             (None, "x", 10.0), ("c", None, 5.0), ("c", None, None), ("d", "x", None)]
    df = spark.createDataFrame(rows, "g STRING, h STRING, v DOUBLE")
    got = {(r.g, r.h): r.m for r in exact_median(df, ["g", "h"], "v", "m", partitions=16).collect()}
    groups = {}
    for g, h, v in rows:
        if v is not None:
            groups.setdefault((g, h), []).append(v)
    assert got == {k: statistics.median(v) for k, v in groups.items()}
