"""Suggestions by price against sorting all listings of a kind for each one."""

from __future__ import annotations

import os
import random

import pytest

from propflow.operators.neighbours import similar_listings
from tests.brute import nfc, read_rows

ORDER = ["list_time", "ad_id", "price", "area", "region", "category", "type", "state", "area_name"]
SCHEMA = ("list_id string, list_time long, ad_id long, price long, area double, region int, category int, type string, "
          "state string, area_name string")


def brute(rows, k=5):
    newest = {}
    for r in rows:
        key = tuple((r[c] is not None, nfc(r[c]) if c == "area_name" else r[c]) for c in ORDER)
        if r["list_id"] is not None and (r["list_id"] not in newest or key > newest[r["list_id"]]):
            newest[r["list_id"]] = key
    kinds = {}
    for i, key in newest.items():
        v = dict(zip(ORDER, (x for _, x in key)))
        kind = (v["region"], v["area_name"], v["category"], v["type"])
        if v["state"] == "active" and (v["price"] or 0) > 0 and None not in kind:
            kinds.setdefault(kind, []).append((i, v["price"]))
    out = set()
    for group in kinds.values():
        for i, price in group:
            near = sorted((abs(p - price), j, p - price) for j, p in group if j != i)[:k]
            out |= {(i, n + 1, j, gap) for n, (_, j, gap) in enumerate(near)}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_sorting_every_kind(spark, data_root, name):
    path = os.path.join(data_root, name, "flat_listings.parquet")
    want = brute(read_rows(path))
    assert {tuple(r) for r in similar_listings(spark.read.parquet(path)).collect()} == want and want


def test_one_district_with_most_listings(spark):
    draw = random.Random(6)  # made-up listings, many of them with the same prices
    rows = [(str(i), 1, 1, draw.choice([100, 200, draw.randrange(1, 2000)]), None, 1, 1, "sale", "active", "A" if i % 9 else f"B{i % 4}")
            for i in range(900)]
    got = [tuple(r) for r in similar_listings(spark.createDataFrame(rows, SCHEMA), partitions=7, block=6).collect()]
    assert len(got) == len(set(got)) and set(got) == brute([dict(zip((c.split()[0] for c in SCHEMA.split(", ")), r)) for r in rows])
