"""Title terms, repeated titles and near-identical descriptions."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
import regex

from propflow.operators.similarity import duplicate_listings, near_duplicate_listings
from propflow.plans import listings as Q
from tests.brute import WS, collapse, nfc, read_rows, snapshot, strip_ws

FLAT_DDL = ("list_id STRING, ad_id BIGINT, list_time BIGINT, state STRING, type STRING, "
            "account_name STRING, phone STRING, region INT, category INT, company_ad BOOLEAN, "
            "subject STRING, body STRING, price BIGINT, area DOUBLE, region_name STRING, "
            "area_name STRING")
ORDER = ("list_time", "ad_id", "price", "area")


def listing(list_id, body=None, subject=None, phone=None, list_time=1, ad_id=1):
    return (list_id, ad_id, list_time, "active", "sale", "x", phone, 2001, 1100, False,
            subject, body, 10, 5.0, "r", "a")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_subject_terms(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    counts = defaultdict(lambda: defaultdict(int))
    for r in snapshot(read_rows(os.path.join(path, "flat_listings.parquet")), ORDER).values():
        if r["category"] is None or r["subject"] is None:
            continue
        for term in set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", nfc(r["subject"]).lower())):
            counts[r["category"]][term] += 1
    want = {}
    for cat, terms in counts.items():
        for i, (term, n) in enumerate(sorted(terms.items(), key=lambda kv: (-kv[1], kv[0]))[:20]):
            want[(cat, i + 1)] = (term, n)
    got = {(r.category, r.rank): (r.term, r.n) for r in Q.top_subject_terms(spark, path).collect()}
    assert got == want


def test_duplicate_listings(spark):
    # Made-up listings: two reposts of one title by one phone, spelled with other spaces
    # and a decomposed accent, plus a newer version that changes one listing's title.
    rows = [listing("11", subject="Bán nhà  phố", phone="0901 000 111"),
            listing("12", subject=" bán nhà phố", phone="0901000111"),
            listing("13", subject="Bán nhà phố", phone="0901000111", list_time=1),
            listing("13", subject="Cho thuê", phone="0901000111", list_time=2),
            listing("14", subject="Bán nhà phố", phone=None),
            listing("15", subject="   ", phone="0901000111"),
            listing(None, subject="Bán nhà phố", phone="0901000111")]
    flat = spark.createDataFrame(rows, FLAT_DDL)
    got = [tuple(r) for r in duplicate_listings(flat).collect()]
    assert got == [("0901000111", "bán nhà phố", ["11", "12"], 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_listings_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for lid, r in snapshot(read_rows(os.path.join(path, "flat_listings.parquet")), ORDER).items():
        p, t = strip_ws(r["phone"]), collapse(nfc(r["subject"]).lower()) if r["subject"] else None
        if p and t:
            groups[(p, t)].append(lid)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {(r.phone, r.title): r.list_ids for r in Q.duplicate_listings(spark, path).collect()}
    assert got == want


def test_near_duplicate_listings(spark):
    # Made-up descriptions: random word salads, some copied with a few words changed.
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    bodies = {}
    for i in range(60):
        words = [rng.choice(vocab) for _ in range(rng.randint(40, 120))]
        bodies[f"{i:03d}"] = words
        if i % 3 == 0:
            copy = list(words)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(vocab)
            bodies[f"{i:03d}b"] = copy
    bodies["short"] = bodies["000"][:20]
    bodies["short2"] = bodies["001"][:25]
    bodies["003c"] = list(bodies["003"])
    bodies["003d"] = list(bodies["003"])
    rows = [listing(k, body="  ".join(v) if k.endswith("b") else " ".join(v))
            for k, v in bodies.items()]
    shingles = {k: {" ".join(v[i:i + 3]) for i in range(len(v) - 2)}
                for k, v in bodies.items() if len(v) >= 30}
    exact = {}
    keys = sorted(shingles)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            exact[(a, b)] = len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
    got = {(r.list_id_a, r.list_id_b): r.similarity
           for r in near_duplicate_listings(spark.createDataFrame(rows, FLAT_DDL)).collect()}
    high = {p for p, s in exact.items() if s >= 0.9}
    assert high and len(high & set(got)) >= 0.9 * len(high)
    for pair, s in got.items():
        assert pair[0] < pair[1] and abs(s - exact[pair]) < 1e-12 and s >= 0.5
    assert not any("short" in p for p in got)


def test_whitespace_split_covers_unicode_spaces():
    assert [w for w in WS.split("a　b  c\td") if w] == ["a", "b", "c", "d"]
