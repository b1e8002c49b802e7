"""Page scans and detail lookups through an in-process transport."""

from __future__ import annotations

import json

from propflow.operators.pages import page_id_counts, page_ids
from propflow.sources.pages import page_scan


def fake_pages(url):
    # Made-up listing-page server: page 2 fails, page 3 has no "ads", others list two ids.
    offset = int(url.split("o=")[1].split("&")[0])
    page = offset // 20
    if page == 2:
        raise ConnectionError("Remote end closed connection without response")
    if page == 3:
        return 200, None, json.dumps({"total": 0})
    return 200, None, json.dumps({"ads": [{"list_id": 1000 + page}, {"list_id": str(2000 + page)}]})


def fake_details(url):
    # Made-up detail server: ids ending in 4 are gone, 7 returns a JSON null, 9 fails.
    list_id = int(url.rsplit("/", 1)[1])
    if list_id % 10 == 4:
        return 404, "404 Client Error: Not Found for url: " + url, None
    if list_id % 10 == 7:
        return 200, None, "null"
    if list_id % 10 == 8:
        raise ConnectionError("Connection reset by peer")
    if list_id % 10 == 9:
        return 500, "500 Server Error for url: " + url, None
    return 200, None, json.dumps({"ad": {"list_id": list_id}})


def test_page_scan_turns_failures_into_rows(spark):
    pages = page_scan(spark, 0, 5, fake_pages, "https://pages.test/list?region_v2={region_v2}"
                      "&cg={cg}&o={offset}&limit={limit}", region_v2=12000, cg=1000, partitions=2)
    rows = {r.page: r for r in pages.collect()}
    assert rows[2].status is None and "closed" in rows[2].error
    counts = {r.page: (r.ok, r.n_ids) for r in page_id_counts(pages).collect()}
    assert counts == {0: (True, 2), 1: (True, 2), 2: (False, 0), 3: (True, 0), 4: (True, 2)}
    ids = sorted(r.list_id for r in page_ids(pages).collect())
    assert ids == [1000, 1001, 1004, 2000, 2001, 2004]
