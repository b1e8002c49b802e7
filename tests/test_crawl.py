"""Crawl jobs against a plain-Python replay of the response log."""

from __future__ import annotations

import os
import json
from collections import defaultdict

import pytest

from propflow.plans.crawl import run_detail_fetch
from propflow.plans import crawl
from tests.brute import load_json, read_rows


def page_elements(page):
    if page["status"] != 200 or page["payload"] is None:
        return None
    v = load_json(page["payload"])
    if not isinstance(v, dict):
        return None
    out = []
    ads = v.get("ads")
    for i, e in enumerate(ads if isinstance(ads, list) else []):
        x = e.get("list_id") if isinstance(e, dict) else None
        if isinstance(x, int) and not isinstance(x, bool):
            out.append((i, x))
        elif isinstance(x, str) and x.isascii() and x.isdigit():
            out.append((i, int(x)))
    return out


def outcome(r):
    status = r["status"]
    if status == 404 or (status is None and r["error"] is not None and "not found" in r["error"].lower()):
        return "gone"
    if status is not None and 200 <= status <= 299:
        if r["payload"] is None:
            return "error"
        try:
            v = json.loads(r["payload"])
        except ValueError:
            return "error"
        return "empty" if v is None else "ok"
    return "error"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    t = {n: read_rows(os.path.join(folder, f"{n}.parquet"))
         for n in ("page_responses", "id_registry", "raw_store", "detail_responses")}
    for r in t["detail_responses"]:
        r["outcome"] = outcome(r)
    return folder, t


def test_page_reports(spark, case):
    folder, t = case
    pages = t["page_responses"]
    want = sorted((p["fetch_id"], p["run_id"], p["page"], i, x)
                  for p in pages for i, x in (page_elements(p) or []))
    assert sorted(tuple(r) for r in crawl.page_ids(spark, folder).collect()) == want
    counts = {p["fetch_id"]: (page_elements(p) is not None, len(page_elements(p) or [])) for p in pages}
    assert {r.fetch_id: (r.ok, r.n_ids) for r in crawl.page_id_counts(spark, folder).collect()} == counts
    registry = {r["list_id"] for r in t["id_registry"]}
    seen, new = set(), {}
    for p in sorted(pages, key=lambda p: (p["fetched_at"], p["fetch_id"])):
        ids = {x for _, x in page_elements(p) or []}
        new[p["fetch_id"]] = len({x for x in ids if x not in registry and x not in seen})
        seen |= ids
    got = {r.fetch_id: r.n_new for r in crawl.page_new_ids(spark, folder).collect()}
    assert got == new
    merged = {r.list_id: r.is_new for r in crawl.discovery_run(spark, folder).collect()}
    assert merged == {**{x: False for x in registry}, **{x: True for x in seen - registry}}
    assert sum(got.values()) == sum(merged.values())
    assert [tuple(r) for r in crawl.sample_ids(spark, folder).collect()] == \
        [(i + 1, x) for i, x in enumerate(sorted(merged)[:10])]


def _final_state(t):
    registry = {r["list_id"] for r in t["id_registry"]}
    last_seen = {}
    for p in t["page_responses"]:
        for _, x in page_elements(p) or []:
            last_seen[x] = max(last_seen.get(x, p["fetched_at"]), p["fetched_at"])
    last_gone = {}
    for r in t["detail_responses"]:
        if r["outcome"] == "gone":
            last_gone[r["list_id"]] = max(last_gone.get(r["list_id"], r["fetched_at"]), r["fetched_at"])
    registered = {x for x in registry | set(last_seen)
                  if x not in last_gone or (x in last_seen and last_seen[x] > last_gone[x])}
    store = {r["id"]: (r["payload"], False) for r in t["raw_store"]}
    for r in sorted((r for r in t["detail_responses"] if r["outcome"] == "ok"),
                    key=lambda r: (r["fetched_at"], r["fetch_id"])):
        store[str(r["list_id"])] = (r["payload"], True)
    return registry, registered, store


def test_fetch_state(spark, case):
    folder, t = case
    registry, registered, store = _final_state(t)
    assert {r.fetch_id: r.outcome for r in crawl.fetch_outcomes(spark, folder).collect()} == \
        {r["fetch_id"]: r["outcome"] for r in t["detail_responses"]}
    assert {r.list_id for r in crawl.prune_gone_ids(spark, folder).collect()} == registered
    got = {r.id: (r.payload, r.from_fetch) for r in crawl.detail_fetch_run(spark, folder).collect()}
    assert got == store
    keys = {str(x) for x in registered}
    totals = crawl.crawl_totals(spark, folder).collect()[0]
    assert tuple(totals) == (len(registered), len(store), len(keys - set(store)), len(set(store) - keys))
    frontier = {x for x in registry if str(x) not in {r["id"] for r in t["raw_store"]}}
    assert {r.list_id for r in crawl.crawl_frontier(spark, folder).collect()} == frontier


def test_pending_and_status(spark, case):
    folder, t = case
    registry, registered, store = _final_state(t)
    by_id = defaultdict(list)
    for r in t["detail_responses"]:
        by_id[r["list_id"]].append(r)
    want = {}
    for x in registered:
        if str(x) in store:
            continue
        rs = sorted(by_id.get(x, []), key=lambda r: (r["fetched_at"], r["fetch_id"]))
        want[x] = (rs[-1]["outcome"] if rs else None, len(rs))
    got = {r.list_id: (r.last_outcome, r.attempts) for r in crawl.next_frontier(spark, folder).collect()}
    assert got == want
    known = set(registry) | {x for p in t["page_responses"] for _, x in page_elements(p) or []} \
        | set(by_id) | {int(r["id"]) for r in t["raw_store"] if r["id"].isascii() and r["id"].isdigit()}
    status = {}
    for x in known:
        reg, sto = x in registered, str(x) in store
        status[x] = (reg, sto, "gone" if not reg else "stored" if sto else
                     "new" if x not in registry else "pending")
    got = {r.list_id: (r.registered, r.stored, r.status) for r in crawl.listing_status(spark, folder).collect()}
    assert got == status


def test_reports_per_cycle_and_id(spark, case):
    folder, t = case
    runs = defaultdict(lambda: [0, 0, 0, set(), 0, 0, 0, 0, 0])
    for p in t["page_responses"]:
        a = runs[p["run_id"]]
        ids = page_elements(p)
        a[0] += 1
        a[1] += ids is None
        a[2] += len(ids or [])
        a[3] |= {x for _, x in ids or []}
    order = ["ok", "empty", "gone", "error"]
    for r in t["detail_responses"]:
        a = runs[r["run_id"]]
        a[4] += 1
        a[5 + order.index(r["outcome"])] += 1
    want = {k: (a[0], a[1], a[2], len(a[3]), *a[4:]) for k, a in runs.items()}
    assert {r.run_id: tuple(r)[1:] for r in crawl.crawl_run_report(spark, folder).collect()} == want
    by_id = defaultdict(list)
    for r in t["detail_responses"]:
        by_id[r["list_id"]].append(r)
    hist = {}
    for x, rs in by_id.items():
        rs = sorted(rs, key=lambda r: (r["fetched_at"], r["fetch_id"]))
        hist[x] = (len(rs), len({r["run_id"] for r in rs}), rs[0]["fetched_at"], rs[-1]["fetched_at"],
                   rs[-1]["outcome"], sum(r["outcome"] in ("error", "empty") for r in rs))
    got = {r.list_id: tuple(r)[1:] for r in crawl.retry_history(spark, folder).collect()}
    assert {k: (v[0], v[1], v[4], v[5]) for k, v in got.items()} == \
        {k: (v[0], v[1], v[4], v[5]) for k, v in hist.items()}


def test_time_on_market(spark, case):
    folder, t = case
    stored = {r["id"]: r["payload"] for r in t["raw_store"]}
    want = {}
    by_id = defaultdict(list)
    for r in t["detail_responses"]:
        by_id[r["list_id"]].append(r)
    for x, rs in by_id.items():
        gone = [r["fetched_at"] for r in rs if r["outcome"] == "gone"]
        if not gone:
            continue
        oks = sorted((r for r in rs if r["outcome"] == "ok"), key=lambda r: (r["fetched_at"], r["fetch_id"]))
        doc = load_json(oks[-1]["payload"]) if oks else load_json(stored.get(str(x)))
        ad = doc.get("ad") if isinstance(doc, dict) else None
        posted = ad.get("list_time") if isinstance(ad, dict) else None
        if isinstance(posted, int) and not isinstance(posted, bool):
            gone_ms = min(gone).timestamp() * 1000
            want[x] = (posted, (gone_ms - posted) / 86_400_000)
    got = {r.list_id: (r.posted, r.days_on_market) for r in crawl.time_on_market(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (p, d) in want.items():
        assert got[k][0] == p and abs(got[k][1] - d) < 1e-6


def replay(t):
    events = []
    for p in t["page_responses"]:
        for _, x in page_elements(p) or []:
            events.append((p["run_id"], p["fetched_at"], p["fetch_id"], "add", x))
    for r in t["detail_responses"]:
        if r["outcome"] in ("gone", "ok"):
            events.append((r["run_id"], r["fetched_at"], r["fetch_id"], r["outcome"], r["list_id"]))
    events.sort(key=lambda e: e[:3])
    reg = {r["list_id"] for r in t["id_registry"]}
    store = {r["id"] for r in t["raw_store"]}
    runs = sorted({p["run_id"] for p in t["page_responses"]} | {r["run_id"] for r in t["detail_responses"]})
    want = {}
    for k in runs:
        added, removed = set(), set()
        for e in (e for e in events if e[0] == k):
            if e[3] == "add" and e[4] not in reg:
                reg.add(e[4])
                added.add(e[4])
            elif e[3] == "ok":
                store.add(str(e[4]))
            elif e[3] == "gone" and e[4] in reg:
                reg.discard(e[4])
                removed.add(e[4])
        want[k] = (len(reg), len(store), sum(str(x) not in store for x in reg), len(added), len(removed))
    return want


def test_cycle_state_replay(spark, case):
    folder, t = case
    got = {r.run_id: tuple(r)[1:] for r in crawl.cycle_state_replay(spark, folder).collect()}
    assert got == replay(t)


def test_cycle_state_replay_edge_cases(spark):
    import datetime as dt

    from propflow.operators.replay import cycle_state_replay

    def at(day, hour):
        return dt.datetime(2025, 6, day, hour)

    def page(fid, run, when, ids, status=200):
        return {"fetch_id": fid, "run_id": run, "page": fid, "fetched_at": when, "status": status,
                "payload": json.dumps({"ads": [{"list_id": x} for x in ids]})}

    def detail(fid, run, lid, when, status, payload=None):
        return {"fetch_id": fid, "run_id": run, "list_id": lid, "fetched_at": when,
                "status": status, "error": None, "payload": payload}

    # Made-up crawl: id 5 is added, found gone and listed again in cycle 1; id 6 is gone
    # before it is ever listed; id 7 is stored and later gone; cycle 3 only fetches.
    t = {"id_registry": [{"list_id": 7}, {"list_id": 8}],
         "raw_store": [{"id": "8", "payload": "{}"}, {"id": "x9", "payload": "{}"}],
         "page_responses": [page(1, 1, at(2, 1), [5, 6]), page(2, 1, at(2, 3), [5]),
                            page(3, 2, at(9, 1), [6, 9], status=500)],
         "detail_responses": [detail(10, 1, 5, at(2, 2), 404), detail(11, 1, 6, at(2, 0), 404),
                              detail(12, 1, 7, at(2, 8), 200, '{"ad": {}}'),
                              detail(13, 2, 7, at(9, 8), 404), detail(14, 3, 6, at(16, 8), 200, "null")]}
    for r in t["detail_responses"]:
        r["outcome"] = outcome(r)
    frames = {
        "id_registry": spark.createDataFrame(t["id_registry"], "list_id BIGINT"),
        "raw_store": spark.createDataFrame(t["raw_store"], "id STRING, payload STRING"),
        "page_responses": spark.createDataFrame(
            t["page_responses"],
            "fetch_id BIGINT, run_id INT, page INT, fetched_at TIMESTAMP, status INT, payload STRING"),
        "detail_responses": spark.createDataFrame(
            t["detail_responses"], "fetch_id BIGINT, run_id INT, list_id BIGINT, fetched_at TIMESTAMP, "
                                   "status INT, error STRING, payload STRING, outcome STRING"),
    }
    got = cycle_state_replay(frames["id_registry"], frames["raw_store"], frames["page_responses"],
                             frames["detail_responses"])
    want = replay(t)
    assert {r.run_id: tuple(r)[1:] for r in got.collect()} == want
    assert want[1] == (4, 3, 2, 2, 1)


def test_resumable_fetch_matches_one_run(spark, case, scratch):
    folder, t = case
    from propflow.sources.tables import read_table

    registry, store, responses = (read_table(spark, folder, n) for n in
                                  ("id_registry", "raw_store", "detail_responses"))
    progress = os.path.join(scratch, "progress")
    for _ in range(3):
        crawl.run_detail_fetch_resume(spark, registry, store, responses, progress,
                                      ids_per_step=40, stop_after_steps=2)
    final = crawl.run_detail_fetch_resume(spark, registry, store, responses, progress, ids_per_step=40)
    log = spark.read.parquet(os.path.join(progress, "log"))
    assert log.count() == log.distinct().count() == len(t["detail_responses"])
    _, _, want = _final_state(t)
    assert {r.id: (r.payload, r.from_fetch) for r in final.collect()} == want


def test_discovery_with_missing_registry(spark, data_root, scratch):
    from propflow.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.01")
    pages = read_table(spark, folder, "page_responses")
    result = crawl.run_discovery(spark, os.path.join(scratch, "no-registry-here"), pages,
                                 os.path.join(scratch, "out"))
    rows = result.registry.collect()
    assert rows and all(r.is_new for r in rows)
    assert result.snapshot_path.startswith(os.path.join(scratch, "out", "registry", "snapshot="))


def test_second_fetch_run_appends_only_changes(spark, sf, scratch):
    tables = [spark.read.parquet(f"{sf}/{n}.parquet") for n in ("id_registry", "raw_store", "page_responses", "detail_responses")]
    first = run_detail_fetch(spark, *tables, scratch).store
    rows = first.count()
    second = run_detail_fetch(spark, *tables, scratch)
    assert second.store.count() == second.store.select("id").distinct().count() == rows
    assert spark.read.parquet(second.appended_path).groupBy("id").count().where("count > 1").isEmpty()
