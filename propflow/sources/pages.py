"""Listing-page requests as a table: one row per page offset, fetched inside tasks.

A failed page becomes a response row (status and error), never an aborted job. Region, category,
offset and page size are part of the URL, so they are arguments here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.sources.site import ask_site, filled


def page_requests(spark: SparkSession, first: int, last: int, url_template: str, region_v2: int, cg: int,
                  page_size: int = 20, run_id: int = 0, partitions: int | None = None) -> DataFrame:
    """Requests for the pages ``first`` (inclusive) to ``last`` (exclusive), zero-based; the URL
    template receives ``region_v2``, ``cg``, ``offset`` (page x page size) and ``limit``."""
    url = filled(url_template, region_v2=F.lit(region_v2), cg=F.lit(cg), offset=F.col("id") * page_size, limit=F.lit(page_size))
    whole = lambda value, name: F.lit(value).cast("int").alias(name)
    return spark.range(first, last, numPartitions=partitions).select(
        whole(run_id, "run_id"), whole(region_v2, "region_v2"), whole(cg, "cg"), F.col("id").cast("int").alias("page"),
        whole(page_size, "page_size"), url.alias("url"))


def page_scan(spark: SparkSession, first: int, last: int,
              get: Callable[[str], tuple[int | None, str | None, str | None]],
              url_template: str, region_v2: int, cg: int, page_size: int = 20,
              run_id: int = 0, partitions: int | None = None) -> DataFrame:
    """Answers of ``get(url)`` for the pages ``first`` to ``last`` (exclusive)."""
    requests = page_requests(spark, first, last, url_template, region_v2, cg, page_size, run_id, partitions)
    # Scans of other runs, regions or times may share a log, so the page number is no id.
    fetch_id = F.xxhash64("run_id", "url", "page", "fetched_at").alias("fetch_id")
    return ask_site(requests, lambda request: get(request["url"])).select(fetch_id, "*")
