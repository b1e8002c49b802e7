"""Read the Parquet tables a crawl and its stream jobs leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_TABLES = ("page_responses", "id_registry", "raw_store", "detail_responses",
                  "landing_lines", "ad_messages", "flat_listings")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
