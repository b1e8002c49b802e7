"""Shared listing histories: pseudonyms, and masked numbers against a scan by hand."""

from __future__ import annotations

import random

import pytest

from propflow.operators.publishing import publishable_listings
from tests.brute import strip_ws

SECRET = b"made up for this test only"


def mask(text):
    """Tries every position from left to right."""
    out, i = [], 0
    while text and i < len(text):
        j = i + 3 if text.startswith("+84", i) else i + 1 if text[i] == "0" else None
        digits = 0
        while j and digits < 9:
            if j < len(text) and text[j] in " .-":
                j += 1
            if j >= len(text) or text[j] not in "0123456789" or not digits and text[j] == "0":
                j = None
            else:
                j, digits = j + 1, digits + 1
        alone = j and not (i and text[i - 1] in "0123456789") and not (j < len(text) and text[j] in "0123456789")
        out.append("[phone]" if alone else text[i])
        i = j if alone else i + 1
    return text and "".join(out)


def test_numbers_and_sellers(spark):
    draw = random.Random(1)  # made-up numbers and texts
    parts = ["0", "+84", "912345678", "9 1 2", "345.678", "-", " ", "a", "1", "0912345678", "٣"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 9))) for _ in range(3000))]
    phones = [None, "", " ", "0912 345 678", "0912345678", "0912345679"]
    rows = [(i, draw.choice(phones), "name", t, t) for i, t in enumerate(texts)]
    flat = spark.createDataFrame(rows, "list_id long, phone string, account_name string, subject string, body string")
    shared = publishable_listings(flat, SECRET)
    assert shared.columns == ["list_id", "seller_id", "subject", "body"]
    got = {r.list_id: r for r in shared.collect()}
    assert len(got) == len(rows)
    for i, _, _, subject, body in rows:
        assert (got[i].subject, got[i].body) == (mask(subject), mask(body)), subject
    ids = {(strip_ws(phone), got[i].seller_id) for i, phone, *_ in rows}
    assert len(ids) == 3 == len({a for a, _ in ids}) == len({b for _, b in ids}) and (None, None) in ids
    again = {r.list_id: r.seller_id for r in publishable_listings(flat.repartition(7), SECRET).collect()}
    other = {r.list_id: r.seller_id for r in publishable_listings(flat, SECRET[::-1]).collect()}
    assert all(again[i] == got[i].seller_id and (other[i] != again[i] or again[i] is None) for i in got)
    plan = shared._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()


def test_short_secret(spark):
    with pytest.raises(ValueError):
        publishable_listings(spark.createDataFrame([], "phone string, subject string, body string"), b"short")
