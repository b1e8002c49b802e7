"""A crawl cycle against a made-up site, and the way from the site's answers to the flat table."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest

from propflow.plans.live import Site, run_crawl_cycle, run_site_to_table
from propflow.sources.site import filled
from pyspark.sql import functions as F
from tests.brute import load_json, read_rows


class MadeUpSite:
    """Ten pages of ids, one of them failing; listings by the last digit of their id. Every request
    is noted in a file of its own."""

    def __init__(self, notes):
        self.notes = notes

    def __call__(self, request):
        url = request["url"]
        with open(os.path.join(self.notes, f"{os.getpid()}-{id(request)}-{os.urandom(8).hex()}"), "w") as f:
            f.write(url)
        kind, number = url.split("/")
        number = int(number)
        if kind == "page":
            if number == 3:
                raise TimeoutError("timed out")
            return 200, None, json.dumps({"ads": [{"list_id": number * 20 + k} for k in range(25)]})
        if number % 10 == 4:
            return 404, "404 Client Error", None
        if number % 10 == 5:
            raise ConnectionError("reset by peer")
        if number % 10 == 6:
            return None, "Listing Not Found", None
        return 200, None, "null" if number % 10 == 7 else json.dumps({"ad": {"list_id": number}})

    def requested(self):
        return Counter(open(f).read() for f in glob.glob(os.path.join(self.notes, "*")))


OUTCOMES = {4: "gone", 5: "error", 6: "gone", 7: "empty"}


def test_cycle_survives_failures_and_a_stop(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    get = MadeUpSite(str(tmp_path / "notes"))
    pages = spark.range(10).select(F.concat(F.lit("page/"), "id").alias("url"))
    site = Site(get, pages, lambda ids: ids.withColumn("url", filled("ad/{id}", id=F.col("list_id"))))
    registry = spark.createDataFrame([(i,) for i in [*range(100, 130), 5000, 5004]], "list_id long")
    store = spark.createDataFrame([(str(i), "{}") for i in range(0, 60)], "id string, payload string")
    run = lambda **stop: run_crawl_cycle(spark, site, registry, store, str(tmp_path / "cycle"), per_task=7, tasks=2, **stop)

    before = {r.list_id for r in run(stop_after_steps=2).answers.collect()}
    asked = get.requested()
    assert before and len(before) < 100
    cycle = run()
    listed = {p * 20 + k for p in range(10) if p != 3 for k in range(25)}
    known = listed | set(range(100, 130)) | {5000, 5004}
    want = {i: (i not in set(range(100, 130)) | {5000, 5004}, OUTCOMES.get(i % 10, "ok")) for i in known if i >= 60}
    answers = {r.list_id: r for r in cycle.answers.collect()}
    assert {i: (r.is_new, r.outcome) for i, r in answers.items()} == want
    assert {i: load_json(r.payload) for i, r in answers.items() if r.payload} == {i: {"ad": {"list_id": i}} for i, w in want.items() if w[1] == "ok"}
    # Nothing saved before the stop was asked for again; only the step it cut short may have been.
    total = get.requested()
    assert all(total[f"ad/{i}"] == 1 for i in before) and set(total) == {f"page/{i}" for i in range(10)} | {f"ad/{i}" for i in want}
    assert sum(total.values()) - len(total) <= 14 and asked
    assert {r.list_id for r in cycle.registry.collect()} == {i for i in known if i < 60 or want[i][1] != "gone"}
    assert {r.id for r in cycle.store.collect()} == {str(i) for i in range(60)} | {str(i) for i, w in want.items() if w[1] == "ok"}
    run()
    assert get.requested() == total

    # What is gone comes back only if a page lists it again.
    later = run_crawl_cycle(spark, site, cycle.registry, cycle.store, str(tmp_path / "next"))
    assert {r.list_id: r.outcome for r in later.answers.collect()} == {i: w[1] for i, w in want.items() if w[1] != "ok" and i != 5004}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_site_to_table_again_changes_nothing(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    read = lambda table: spark.read.parquet(f"{folder}/{table}.parquet")
    run = lambda: run_site_to_table(spark, f"{folder}/id_registry.parquet", read("raw_store"), read("page_responses"),
                                    read("detail_responses"), str(tmp_path / "site"))
    first = run().collect()
    assert sorted(map(str, run().collect())) == sorted(map(str, first))
    documents = {r["id"]: r["payload"] for r in read_rows(f"{folder}/raw_store.parquet")}
    answers = sorted(read_rows(f"{folder}/detail_responses.parquet"), key=lambda r: (r["fetched_at"], r["fetch_id"]))
    for r in answers:
        if 200 <= (r["status"] or 0) < 300 and load_json(r["payload"]) is not None:
            documents[str(r["list_id"])] = r["payload"]
    assert sorted(r.envelope_id for r in first) == sorted(documents)
    for r in first:
        ad = load_json(documents[r.envelope_id]).get("ad") or {}
        assert r.subject == (ad.get("subject") if isinstance(ad.get("subject"), str) else None)
        assert r.list_time == (ad.get("list_time") if type(ad.get("list_time")) is int else None)
