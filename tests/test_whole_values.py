"""JSON text with anything behind its value, long seller chains, medians with many equal values."""

import json
import statistics
from propflow.operators.market import approx_distinct_sellers
from propflow.operators.order_stats import exact_median
from propflow.operators.sellers import connected_phones


def test_seller_chain_longer_than_any_round_count(spark):
    phones = [f"{i:03}" for i in range(150)]
    links = [(p, i + d) for i, p in enumerate(reversed(phones)) for d in (0, 1)]
    got = connected_phones(spark.createDataFrame(links, "phone string, account_id long")).collect()
    assert {(r.phone, r.label) for r in got} == {(p, phones[0]) for p in phones}


def test_medians_do_not_depend_on_the_plan(spark):
    rows = [(k, float(v % 7 if k else v)) for k in (0, 1, None) for v in range(400)]
    frame = spark.createDataFrame(rows, "k int, v double")
    want = {k: statistics.median(v for j, v in rows if j == k) for k in (0, 1, None)}
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert {r.k: r["median"] for r in exact_median(frame, ["k"], "v").collect()} == want
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_small_seller_counts_are_exact(spark):
    rows = [(1, str(i % 5000)) for i in range(9000)] + [(2, None), (None, "1")]
    got = approx_distinct_sellers(spark.createDataFrame(rows, "region int, phone string")).collect()
    assert {r.region: r.n_sellers for r in got} == {1: 5000, None: 1}
