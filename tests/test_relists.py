"""Relisted properties against comparing every pair of listings."""

from __future__ import annotations

import json
import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from propflow.operators.relists import relist_detection
from tests.brute import WS, load_json, nfc, read_rows


def _ok(r):
    try:
        return 200 <= (r["status"] or 0) < 300 and json.loads(r["payload"]) is not None
    except (TypeError, ValueError):
        return False


def _gone(r):
    return r["status"] == 404 or r["status"] is None and "not found" in (r["error"] or "").lower()


def _set(body):
    words = [w for w in WS.split(nfc(body).lower()) if w]
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def brute(responses):
    spans = {}
    for r in sorted(responses, key=lambda r: (r["fetched_at"], r["fetch_id"])):
        s = spans.setdefault(r["list_id"], {"seen": None, "gone": None, "posted": None, "phone": None, "set": set()})
        if _ok(r):
            s["seen"], s["gone"] = r["fetched_at"], None
            doc = load_json(r["payload"])
            ad = doc.get("ad") if isinstance(doc, dict) else None
            ad = ad if isinstance(ad, dict) else {}
            if isinstance(ad.get("phone"), str) and isinstance(ad.get("body"), str):
                s["phone"], s["set"] = WS.sub("", ad["phone"]), _set(ad["body"])
            if type(ad.get("list_time")) is int:
                s["posted"] = min(s["posted"] or ad["list_time"], ad["list_time"])
        elif _gone(r) and s["seen"] and not s["gone"]:
            s["gone"] = r["fetched_at"]
    millis = lambda t: t.replace(tzinfo=t.tzinfo or timezone.utc).timestamp() * 1000
    by_phone = {}
    for i, s in spans.items():
        if s["phone"] and s["set"]:
            by_phone.setdefault(s["phone"], []).append((i, s))
    found = {}
    for phone, group in by_phone.items():
        old = sorted(((s["seen"], i, s) for i, s in group if s["gone"]), key=lambda x: x[:2], reverse=True)
        for i, b in group:
            for seen, j, a in old if b["posted"] is not None else ():
                if i != j and b["posted"] > millis(seen):
                    common = len(a["set"] & b["set"])
                    every = len(a["set"] | b["set"])
                    if common * 100 >= every * 80:
                        found[i] = (j, phone, round((b["posted"] - millis(seen)) / 86_400_000, 6), round(common / every, 9))
                        break
    return found


def found(responses):
    rows = relist_detection(responses).collect()
    assert len({r.new_list_id for r in rows}) == len(rows)
    assert all(r.last_seen_at < r.gone_at for r in rows)
    return {r.new_list_id: (r.old_list_id, r.phone, round(r.gap_days, 6), round(r.similarity, 9)) for r in rows}


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1", "odd"])
def test_equals_comparing_all_pairs(spark, data_root, name):
    path = os.path.join(data_root, name, "revisit_responses.parquet")
    want = brute(read_rows(path))
    assert found(spark.read.parquet(path)) == want and (want or name == "odd")


def test_one_phone_with_most_listings(spark):
    # Made-up answers: one seller posts a few texts over and over, with small edits.
    draw = random.Random(2)
    start, rows = datetime(2025, 6, 1, tzinfo=timezone.utc), []
    bases = [[f"w{draw.randrange(40)}" for _ in range(draw.choice([1, 2, 3, 20, 40]))] for _ in range(6)]
    for i in range(300):
        body = list(draw.choice(bases))
        if draw.random() < 0.5:
            body[draw.randrange(len(body))] = f"x{draw.randrange(9)}"
        day = draw.randrange(60)
        posted = int((start + timedelta(days=day)).timestamp() * 1000)
        ad = {"phone": "0999 000 111" if i % 10 else f"0{i}", "body": " ".join(body), "list_time": posted + draw.choice([0, 0, 9 * 86_400_000])}
        for week in range(draw.randint(1, 4)):
            at = start + timedelta(days=day + 3 * week)
            rows.append((len(rows), i, at, 200, None, json.dumps({"ad": ad})))
        if draw.random() < 0.7:
            rows.append((len(rows), i, at + timedelta(days=2), 404, None, None))
    schema = "fetch_id long, list_id long, fetched_at timestamp, status int, error string, payload string"
    want = brute([dict(zip(("fetch_id", "list_id", "fetched_at", "status", "error", "payload"), r)) for r in rows])
    assert found(spark.createDataFrame(rows, schema)) == want and len(want) > 100
