"""Plain-Python versions of the jobs, row by row, to check the Spark plans against."""

from __future__ import annotations

import json
import unicodedata

import pyarrow.parquet as pq
import regex

WS = regex.compile(r"\p{White_Space}+")


def read_rows(path: str) -> list[dict]:
    """A Parquet table as plain Python dicts (ints stay ints, nulls are None)."""
    return pq.read_table(path).to_pylist()


def nfc(s):
    return None if s is None else unicodedata.normalize("NFC", s)


def collapse(s):
    if s is None:
        return None
    t = WS.sub(" ", s).strip(" ")
    return t or None


def strip_ws(s):
    if s is None:
        return None
    t = WS.sub("", s)
    return t or None


def snapshot(flat_rows, keys=("list_time", "ad_id")):
    """Newest row per non-null list_id, nulls lowest; ties broken by the other columns."""
    best = {}
    for r in flat_rows:
        if r["list_id"] is None:
            continue
        order = list(keys) + [c for c in r if c != "list_id" and c not in keys]
        k = tuple((0, 0) if r[c] is None else (1, r[c]) for c in order)
        if r["list_id"] not in best or k > best[r["list_id"]][0]:
            best[r["list_id"]] = (k, r)
    return {lid: r for lid, (k, r) in best.items()}


def load_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def median(values):
    v = sorted(values)
    n = len(v)
    return None if n == 0 else (v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2)
