"""Batch reports over ``landing_lines``, the lines of the files dropped into the stream's
landing folder (``file_name, line_no, file_time, value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from propflow.operators import validation as V
from propflow.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank landing line marked good, or rejected with the first failing
    reason."""
    return V.quarantine_records(_lines(spark, tables_dir))


def landing_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank lines, good and rejected lines, and the posting-
    time span of good ones."""
    return V.landing_file_stats(_lines(spark, tables_dir))


def late_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: parsed rows, rows without a posting time, and rows a one-day
    watermark would drop."""
    return V.late_row_counts(_lines(spark, tables_dir))
