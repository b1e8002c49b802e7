"""Stream jobs on a small landing folder built here, checked against a plain-Python
reading of the same lines, and against restarts."""

from __future__ import annotations

import json
import os
import threading
import time

import pytest
from propflow.streaming.topic import ingest_raw
from propflow.schemas import TOPIC_RECORD_SCHEMA
from tests.test_landing import blank, lenient, reason

DAY = 86_400_000
T0 = 1751328000000  # 2025-07-01T00:00Z


def env(list_id, t, region=2001, price=100, ident=None, **extra):
    ad = {"ad_id": list_id * 10, "list_id": list_id, "list_time": t, "state": "active",
          "type": "sale", "account_name": "  Lê  Văn ", "phone": "0901", "region": region,
          "category": 1100, "company_ad": False, "subject": "Bán nhà", "body": "Mô tả",
          "price": price, "area": 50.0, "region_name": "Tỉnh A", "area_name": "Huyện B"}
    ad.update(extra)
    return json.dumps({"id": str(list_id) if ident is None else ident, "data": {"ad": ad}},
                      ensure_ascii=False)


# Made-up landing files: good envelopes plus blank, cut, mistyped and repeated lines,
# and rows posted days before their file arrived.
FILES = [
    ("f1.json", T0 + 1 * DAY, [env(1, T0), env(2, T0 + 3600_000, price=0), "", "   ",
                               env(3, T0, region="HN"), '{"id": "4", "data": {"ad"']),
    ("f2.json", T0 + 3 * DAY, [env(1, T0), env(5, T0 + 2 * DAY, ident=5),
                               env(6, T0 - 5 * DAY), env(7, None), env(8, T0 + 2 * DAY, ident="9")]),
    ("f3.json", T0 + 5 * DAY, [env(2, T0 + 4 * DAY, price=300), env(5, T0 + 2 * DAY),
                               env(10, T0 + 4 * DAY, region=2002), env(11, T0 + DAY)]),
]


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, mtime, lines in files:
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (mtime / 1000, mtime / 1000))


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    write_files(folder, FILES)
    return folder


def all_lines():
    for name, mtime, lines in FILES:
        for i, line in enumerate(lines):
            yield name, i + 1, line


def _watermarked():
    high, out = None, []
    for name, _, lines in FILES:
        mark = None if high is None else high - DAY
        rows = [lenient(line) for line in lines if not blank(line)]
        for v in rows:
            t = v["list_time"]
            out.append((name, v, t is not None and (mark is None or t >= mark)))
        times = [v["list_time"] for v in rows if v["list_time"] is not None]
        if times:
            high = max(times + ([high] if high is not None else []))
    return out


def test_topic_ingest_resumes_without_repeats(spark, scratch):
    import datetime as dt

    # Made-up topic records, including a repeated key/value at another offset, a null key,
    # a tombstone and a value with invalid UTF-8.
    recs = [(b"1", b'{"id": "1"}', "t", 0, 0), (b"1", b'{"id": "1"}', "t", 0, 1),
            (None, b"x\xffy", "t", 1, 0), (b"2", None, "t", 1, 1)]
    rows = [(k, v, t, p, o, dt.datetime(2025, 1, 1)) for k, v, t, p, o in recs]
    topic = os.path.join(scratch, "topic")
    spark.createDataFrame(rows[:2], TOPIC_RECORD_SCHEMA).write.parquet(os.path.join(topic, "a"))
    def stream():
        return (spark.readStream.schema(TOPIC_RECORD_SCHEMA)
                .option("recursiveFileLookup", "true").parquet(topic))
    ingest_raw(stream(), os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    spark.createDataFrame(rows[2:], TOPIC_RECORD_SCHEMA).write.parquet(os.path.join(topic, "b"))
    ingest_raw(stream(), os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    ingest_raw(stream(), os.path.join(scratch, "raw"), os.path.join(scratch, "ck"))
    got = sorted((r.partition, r.offset, r.key_text, r.value_text)
                 for r in spark.read.parquet(os.path.join(scratch, "raw")).collect())
    assert got == [(0, 0, "1", '{"id": "1"}'), (0, 1, "1", '{"id": "1"}'),
                   (1, 0, None, "x�y"), (1, 1, "2", None)]


def _envelope(list_id, list_time):
    # made up for the test
    return json.dumps({"id": str(list_id), "data": {"ad": {"list_id": list_id, "list_time": list_time}}})


def _many_files(scratch, n=30):
    """A made-up backlog: one listing to a file, each file a minute younger than the last."""
    folder = os.path.join(scratch, "backlog")
    write_files(folder, [(f"g{i:02d}.json", T0 + i * 60_000, [env(i + 1, T0)]) for i in range(n)])
    return folder


def _batches(checkpoint):
    return len([name for name in os.listdir(os.path.join(checkpoint, "commits")) if name.isdigit()])
