"""Landing-line validation and per-file reports against a plain-Python reading."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from propflow.plans import landing as Q
from tests.brute import WS, read_rows

EXTENDED = {"ad_id": "bigint", "list_id": "bigint", "list_time": "bigint", "state": "str",
            "type": "str", "account_name": "str", "phone": "str", "region": "int",
            "category": "int", "company_ad": "bool", "subject": "str", "body": "str",
            "price": "bigint", "area": "num", "region_name": "str", "area_name": "str"}


def _is_int(x, bits):
    return isinstance(x, int) and not isinstance(x, bool) and -(2 ** (bits - 1)) <= x < 2 ** (bits - 1)


def fits(x, kind):
    return {"bigint": lambda: _is_int(x, 64), "int": lambda: _is_int(x, 32),
            "num": lambda: isinstance(x, (int, float)) and not isinstance(x, bool),
            "bool": lambda: isinstance(x, bool), "str": lambda: isinstance(x, str)}[kind]()


def blank(line):
    return WS.sub("", line) == ""


def parse_object(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def reason(line):
    v = parse_object(line)
    if v is None:
        return "malformed"
    ident = v.get("id")
    data = v.get("data")
    ad = data.get("ad") if isinstance(data, dict) else None
    if ident is not None and not (isinstance(ident, str) or _is_int(ident, 64)):
        return "type_mismatch"
    if isinstance(ad, dict):
        for name, kind in EXTENDED.items():
            if ad.get(name) is not None and not fits(ad[name], kind):
                return "type_mismatch"
    if ident is None:
        return "missing_id"
    if not isinstance(ad, dict):
        return "missing_ad"
    value = ident if isinstance(ident, int) else (
        int(ident) if ident.isascii() and ident.isdigit() else None)
    if ad.get("list_id") is None or value is None or ad["list_id"] != value:
        return "id_mismatch"
    return None


def lenient(line):
    v = parse_object(line) or {}
    data = v.get("data")
    ad = data.get("ad") if isinstance(data, dict) else None
    ad = ad if isinstance(ad, dict) else {}
    return {k: (ad.get(k) if ad.get(k) is not None and fits(ad.get(k), t) else None)
            for k, t in EXTENDED.items()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, read_rows(os.path.join(folder, "landing_lines.parquet"))


def test_quarantine_records(spark, case):
    folder, lines = case
    want = {(r["file_name"], r["line_no"]): reason(r["value"]) for r in lines if not blank(r["value"])}
    got = {(r.file_name, r.line_no): r.reason for r in Q.quarantine_records(spark, folder).collect()}
    assert got == want
    assert all(r.good == (r.reason is None) for r in Q.quarantine_records(spark, folder).collect())


def test_landing_file_stats(spark, case):
    folder, lines = case
    acc = defaultdict(lambda: [None, 0, 0, 0, 0, []])
    for r in lines:
        a = acc[r["file_name"]]
        a[0] = r["file_time"]
        a[1] += 1
        if blank(r["value"]):
            a[2] += 1
        elif reason(r["value"]) is None:
            a[3] += 1
            t = lenient(r["value"])["list_time"]
            if t is not None:
                a[5].append(t)
        else:
            a[4] += 1
    want = {f: (a[0], a[1], a[2], a[3], a[4], min(a[5], default=None), max(a[5], default=None))
            for f, a in acc.items()}
    got = {r.file_name: tuple(r)[1:] for r in Q.landing_file_stats(spark, folder).collect()}
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in want.items()}
    for r in got.values():
        assert r[1] == r[2] + r[3] + r[4]


def test_late_row_counts(spark, case):
    folder, lines = case
    files = sorted({(r["file_time"], r["file_name"]) for r in lines})
    per_file = defaultdict(list)
    for r in lines:
        if not blank(r["value"]):
            per_file[r["file_name"]].append(lenient(r["value"])["list_time"])
    want, high = {}, None
    for _, name in files:
        times = per_file.get(name, [])
        mark = None if high is None else high - 86_400_000
        want[name] = (len(times), sum(t is None for t in times),
                      sum(t is not None and mark is not None and t < mark for t in times))
        seen = [t for t in times if t is not None]
        if seen:
            high = max(seen) if high is None else max(high, max(seen))
    got = {r.file_name: (r.n_rows, r.n_no_time, r.n_late) for r in Q.late_row_counts(spark, folder).collect()}
    assert got == want
