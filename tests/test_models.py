"""Model quality on the held-out (later) listings."""

from __future__ import annotations

import math
import os
import statistics
from collections import defaultdict

from propflow.plans import listings as Q
from tests.brute import read_rows, snapshot

SPLIT = 1754006400000


def test_price_model_beats_group_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    snap = [r for r in snapshot(read_rows(os.path.join(folder, "flat_listings.parquet"))).values()
            if (r["price"] or 0) > 0 and None not in (r["type"], r["category"], r["region"], r["list_time"])]
    train = [r for r in snap if r["list_time"] < SPLIT]
    fine, coarse = defaultdict(list), defaultdict(list)
    for r in train:
        fine[(r["region"], r["category"], r["type"])].append(r["price"])
        coarse[(r["category"], r["type"])].append(r["price"])
    by_id = {r["list_id"]: r for r in snap if r["list_time"] >= SPLIT}
    got = Q.price_model(spark, folder).collect()
    assert got and {r.list_id for r in got} <= set(by_id)
    assert len(got) >= 0.95 * len(by_id)
    model_err, base_err = [], []
    for r in got:
        row = by_id[r.list_id]
        assert r.price == row["price"] and r.predicted_price > 0
        group = fine.get((row["region"], row["category"], row["type"])) or \
            coarse.get((row["category"], row["type"]))
        if not group:
            continue
        model_err.append(abs(math.log(r.predicted_price / row["price"])))
        base_err.append(abs(math.log(statistics.median(group) / row["price"])))
    assert statistics.median(model_err) <= statistics.median(base_err)


def test_company_ad_classifier_auc(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = Q.company_ad_classifier(spark, folder).collect()
    pos = [r.p_company for r in got if r.label]
    neg = [r.p_company for r in got if not r.label]
    assert pos and neg and all(0.0 <= r.p_company <= 1.0 for r in got)
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.8
