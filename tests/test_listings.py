"""Listing reports checked against row-by-row Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pytest

from propflow.operators.listings import clean_listings as clean_twice
from propflow.plans import listings as Q
from tests.brute import collapse, median, nfc, read_rows, snapshot, strip_ws

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    flat = read_rows(os.path.join(folder, "flat_listings.parquet"))
    return folder, flat


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def _same(got: dict, want: dict):
    assert set(got) == set(want)
    for k in want:
        g, w = got[k], want[k]
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (k, g, w)


def test_market_summary(spark, case):
    folder, flat = case
    want = defaultdict(lambda: [0, 0, None])
    for r in flat:
        acc = want[(r["region"], r["category"])]
        acc[0] += 1
        acc[1] += r["company_ad"] is True
        if r["list_time"] is not None:
            acc[2] = max(acc[2] or r["list_time"], r["list_time"])
    got = {(r.region, r.category): list(r)[2:] for r in Q.market_summary(spark, folder).collect()}
    _same(got, {k: v for k, v in want.items()})


def test_price_stats(spark, case):
    folder, flat = case
    groups = defaultdict(list)
    for r in flat:
        if r["price"] is not None and r["price"] > 0:
            groups[(nfc(r["region_name"]), nfc(r["area_name"]), r["type"])].append(r["price"])
    want = {k: [len(v), min(v), sum(v) / len(v), median(v), max(v)] for k, v in groups.items()}
    got = {(r.region_name, r.area_name, r.type): list(r)[3:]
           for r in Q.price_stats(spark, folder).collect()}
    _same(got, want)


def test_dashboard_rollup(spark, case):
    folder, flat = case
    acc = defaultdict(list)
    for r in flat:
        rn, an = nfc(r["region_name"]), nfc(r["area_name"])
        for key in ((0, rn, an), (1, rn, None), (2, None, None)):
            acc[key].append(r["price"])
    want = {}
    for k, prices in acc.items():
        pos = [p for p in prices if p is not None and p > 0]
        want[k] = [len(prices), sum(pos) / len(pos) if pos else None]
    got = {(r.level, r.region_name, r.area_name): [r.n_listings, r.mean_price]
           for r in Q.dashboard_rollup(spark, folder).collect()}
    _same(got, want)


def test_serving_snapshot_and_as_of(spark, case):
    folder, flat = case
    want = snapshot(flat)
    got = {r.list_id: r for r in Q.serving_snapshot(spark, folder).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert (r.list_time, r.ad_id) == (want[k]["list_time"], want[k]["ad_id"])
    cut = 1752537600000
    want_as_of = snapshot([r for r in flat if r["list_time"] is not None and r["list_time"] <= cut])
    got_as_of = {r.list_id: (r.list_time, r.ad_id) for r in Q.snapshot_as_of(spark, folder).collect()}
    assert got_as_of == {k: (v["list_time"], v["ad_id"]) for k, v in want_as_of.items()}
    everything = Q.snapshot_as_of(spark, folder, as_of_ms=2 ** 62).collect()
    assert {r.list_id for r in everything} == {k for k, v in want.items() if v["list_time"] is not None}


def test_clean_listings(spark, case):
    folder, flat = case
    got = Q.clean_listings(spark, folder)
    assert got.count() == len(flat)

    def clean(r):
        lid = r["list_id"]
        return (int(lid) if lid is not None and lid.isascii() and lid.isdigit() else None,
                r["ad_id"], collapse(r["subject"]), collapse(r["body"]), collapse(r["account_name"]),
                r["price"] if r["price"] is not None and r["price"] > 0 else None,
                r["area"] if r["area"] is not None and r["area"] > 0 else None)

    want = sorted((clean(r) for r in flat), key=repr)
    have = sorted(((r.list_id, r.ad_id, r.subject, r.body, r.account_name, r.price, r.area)
                   for r in got.collect()), key=repr)
    assert have == want
    twice = clean_twice(got)
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, got.collect()))


def test_dedup_listings(spark, case):
    folder, flat = case
    got = Q.dedup_listings(spark, folder).collect()
    pairs = [(r.list_id, r.list_time) for r in got]
    assert len(pairs) == len(set(pairs)) == len({(r["list_id"], r["list_time"]) for r in flat})
    originals = {tuple(r.values()) for r in flat}
    assert all(tuple(r) in originals for r in got)


def test_derive_columns(spark, case):
    folder, flat = case
    for zone, offset in (("UTC", 0), ("Asia/Ho_Chi_Minh", 7)):
        got = Q.derive_columns(spark, folder, zone=zone).collect()
        assert len(got) == len(flat)
        for r in got:
            if r.list_time is None:
                assert r.listed_at is None and r.listed_date is None
            else:
                when = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r.list_time)
                assert r.listed_at == when
                assert r.listed_date == (when + dt.timedelta(hours=offset)).date()
            if r.price is None or r.area is None or r.area == 0:
                assert r.price_per_area is None
            else:
                assert math.isclose(r.price_per_area, r.price / r.area)


def test_normalize_text(spark, case):
    folder, flat = case
    got = Q.normalize_text(spark, folder).collect()
    cols = ["state", "type", "account_name", "phone", "subject", "body", "region_name", "area_name"]
    want = sorted(repr(tuple(nfc(r[c]) if c in cols else r[c] for c in r)) for r in flat)
    assert sorted(repr(tuple(r)) for r in got) == want


def test_daily_new_listings(spark, case):
    folder, flat = case
    first = {}
    for r in flat:
        if r["list_id"] is None or r["list_time"] is None:
            continue
        first.setdefault(r["list_id"], []).append(r)
    want = defaultdict(int)
    for lid, rs in first.items():
        t = min(x["list_time"] for x in rs)
        regions = [x["region"] for x in rs if x["list_time"] == t and x["region"] is not None]
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t, hours=7)).date()
        want[(day, min(regions) if regions else None)] += 1
    got = {(r.listed_date, r.region): r.n_new for r in Q.daily_new_listings(spark, folder).collect()}
    assert got == dict(want)


def test_seller_activity_and_top_sellers(spark, case):
    folder, flat = case
    acc = defaultdict(lambda: [set(), 0, set(), []])
    per_region = defaultdict(set)
    for r in flat:
        p = strip_ws(r["phone"])
        if p is None:
            continue
        a = acc[p]
        if r["list_id"] is not None:
            a[0].add(r["list_id"])
            if r["region"] is not None:
                per_region[(r["region"], p)].add(r["list_id"])
        a[1] += 1
        name = collapse(nfc(r["account_name"]))
        if name is not None:
            a[2].add(name)
        if r["list_time"] is not None:
            a[3].append(r["list_time"])
    want = {p: [len(a[0]), a[1], len(a[2]), min(a[3], default=None), max(a[3], default=None)]
            for p, a in acc.items()}
    got = {r.phone: list(r)[1:] for r in Q.seller_activity(spark, folder).collect()}
    _same(got, want)
    ranked = defaultdict(list)
    for (region, p), ids in per_region.items():
        ranked[region].append((-len(ids), p))
    want_top = {}
    for region, items in ranked.items():
        for i, (neg, p) in enumerate(sorted(items)[:10]):
            want_top[(region, i + 1)] = (p, -neg)
    got_top = {(r.region, r.rank): (r.phone, r.n_listings) for r in Q.top_sellers(spark, folder).collect()}
    assert got_top == want_top


def test_price_change_history(spark, case):
    folder, flat = case
    versions = defaultdict(set)
    for r in flat:
        if None not in (r["list_id"], r["list_time"], r["price"]):
            versions[r["list_id"]].add((r["list_time"], r["ad_id"], r["price"]))
    want = {}
    for lid, vs in versions.items():
        seq = sorted(vs, key=lambda v: (v[0], (v[1] is not None, v[1] or 0), v[2]))
        for prev, cur in zip(seq, seq[1:]):
            if cur[2] != prev[2]:
                change = None if prev[2] == 0 else (cur[2] - prev[2]) / prev[2]
                want[(lid, cur[0], cur[1], cur[2])] = [prev[2], change]
    got = {(r.list_id, r.list_time, r.ad_id, r.price): [r.prev_price, r.change]
           for r in Q.price_change_history(spark, folder).collect()}
    _same(got, want)


def test_weekly_median_price(spark, case):
    folder, flat = case
    seen = set()
    groups = defaultdict(list)
    for r in flat:
        if None in (r["list_id"], r["list_time"], r["category"], r["type"]) or not (r["price"] or 0) > 0:
            continue
        key = (r["list_id"], r["list_time"], r["price"], r["category"], r["type"])
        if key in seen:
            continue
        seen.add(key)
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["list_time"])).date()
        week = day - dt.timedelta(days=day.weekday())
        groups[(r["category"], r["type"], week)].append(r["price"])
    want = {k: [len(v), median(v)] for k, v in groups.items()}
    got = {(r.category, r.type, r.week_start): [r.n, r.median_price]
           for r in Q.weekly_median_price(spark, folder).collect()}
    _same(got, want)


def test_weekly_listing_volume(spark, case):
    folder, flat = case
    acc = defaultdict(set)
    day_ms = 86_400_000
    for r in flat:
        if r["list_id"] is None or r["list_time"] is None:
            continue
        d = r["list_time"] // day_ms
        for start in range(d - 6, d + 1):
            acc[(r["category"], start)].add(r["list_id"])
    epoch = dt.datetime(1970, 1, 1)
    want = {(c, epoch + dt.timedelta(days=s)): len(v) for (c, s), v in acc.items()}
    got = {}
    for r in Q.weekly_listing_volume(spark, folder).collect():
        assert r.window_end - r.window_start == dt.timedelta(days=7)
        got[(r.category, r.window_start)] = r.n_listings
    assert got == want


def test_price_per_area_stats(spark, case):
    folder, flat = case
    group = lambda r: (nfc(r["region_name"]), nfc(r["area_name"]), r["category"])
    newest = snapshot(flat)
    groups, unsure = defaultdict(list), set()
    for r in newest.values():
        if r["type"] == "sale" and (r["price"] or 0) > 0 and (r["area"] or 0) > 0:
            groups[group(r)].append(r["price"] / r["area"])
    for r in flat:  # any of a listing's tied newest versions may count, so their groups are not fixed
        best = newest.get(r["list_id"])
        if best and (r["list_time"], r["ad_id"]) == (best["list_time"], best["ad_id"]) and (
                [r[c] for c in ("type", "price", "area")], group(r)) != ([best[c] for c in ("type", "price", "area")], group(best)):
            unsure |= {group(r), group(best)}
    assert len(unsure) < len(groups) / 2
    groups = {k: v for k, v in groups.items() if k not in unsure}
    want = {k: [len(v), median(v)] for k, v in groups.items()}
    got = {(r.region_name, r.area_name, r.category): [r.n_listings, r.median_ppa]
           for r in Q.price_per_area_stats(spark, folder).collect()}
    got = {k: v for k, v in got.items() if k not in unsure}
    _same(got, want)


def test_approx_distinct_sellers(spark, case):
    folder, flat = case
    exact = defaultdict(set)
    for r in flat:
        p = strip_ws(r["phone"])
        if p is not None:
            exact[r["region"]].add(p)
    got = {r.region: r.n_sellers for r in Q.approx_distinct_sellers(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, phones in exact.items():
        n = len(phones)
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_price_quantiles(spark, case):
    folder, flat = case
    groups = defaultdict(list)
    for r in flat:
        if (r["price"] or 0) > 0:
            groups[(r["region"], r["type"])].append(r["price"])
    got = {(r.region, r.type): r for r in Q.approx_price_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, prices in groups.items():
        prices.sort()
        n = len(prices)
        r = got[k]
        assert r.n == n
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            slack = max(1, 0.01 * n)
            assert ranks and min(abs(x - target) for x in ranks) <= slack, (k, q)


def test_seller_concentration(spark, case):
    folder, flat = case
    per = defaultdict(lambda: defaultdict(int))
    for r in snapshot(flat).values():
        p = strip_ws(r["phone"])
        if r["region"] is not None and p is not None:
            per[r["region"]][p] += 1
    want = {}
    for region, sellers in per.items():
        total = sum(sellers.values())
        top = sorted(sellers.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want[region] = [total, len(sellers), sum(n for _, n in top) / total,
                        sum((n / total) ** 2 for n in sellers.values())]
    got = {r.region: list(r)[1:] for r in Q.seller_concentration(spark, folder).collect()}
    _same(got, want)


def test_monthly_price_index(spark, case):
    folder, flat = case
    seen = set()
    groups = defaultdict(list)
    for r in flat:
        if r["type"] != "sale" or not (r["price"] or 0) > 0 or not (r["area"] or 0) > 0 \
                or r["list_id"] is None or r["list_time"] is None:
            continue
        key = (r["list_id"], r["list_time"], r["price"], r["area"], r["region_name"], r["area_name"])
        if key in seen:
            continue
        seen.add(key)
        day = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["list_time"])).date()
        groups[(nfc(r["region_name"]), nfc(r["area_name"]), day.replace(day=1))].append(
            r["price"] / r["area"])
    want = {}
    months = defaultdict(list)
    for (rn, an, m), v in groups.items():
        months[(rn, an)].append(m)
    for (rn, an), ms in months.items():
        prev = None
        for m in sorted(ms):
            med = median(groups[(rn, an, m)])
            want[(rn, an, m)] = [len(groups[(rn, an, m)]), med,
                                 med / prev - 1.0 if prev else None]
            prev = med
    got = {(r.region_name, r.area_name, r.month): [r.n_versions, r.median_ppa, r.change]
           for r in Q.monthly_price_index(spark, folder).collect()}
    _same(got, want)
