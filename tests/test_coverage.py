"""Decoded topic records and the stages that hold each listing, against plain Python."""

from __future__ import annotations

import json
import os
import re

import pytest

from propflow.plans import crawl
from tests.brute import read_rows


def _envelope(value):
    """The JSON object in ``value`` (text or UTF-8 bytes), or an empty one."""
    try:
        found = json.loads(value.decode() if isinstance(value, bytes) else value)
    except (ValueError, TypeError, AttributeError):
        return {}
    return found if isinstance(found, dict) else {}


def _number(value):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -2**63 <= value < 2**63 else None


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_stage_coverage(spark, folder):
    rows = lambda name: read_rows(f"{folder}/{name}.parquet")
    held = [{_number(r["list_id"]) for r in rows("id_registry")}, {_number(r["id"]) for r in rows("raw_store")},
            {_number(_envelope(r["value"]).get("id")) for r in rows("landing_lines")},
            {_number(_envelope(r["value"]).get("id")) for r in rows("ad_messages")},
            {_number(r["list_id"]) for r in rows("flat_listings")}]
    want = {(i, *(i in ids for ids in held)) for i in set().union(*held) - {None}}
    got = [tuple(r) for r in crawl.stage_coverage(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want
