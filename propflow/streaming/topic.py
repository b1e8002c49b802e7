"""Consume the listing topic into a raw table, each record exactly once.

The input is a streaming DataFrame of topic records in the shape of Spark's Kafka
source (key, value, topic, partition, offset, timestamp) -- ``topic_records`` builds
it for a real broker. Offsets are checkpointed and the Parquet file sink commits each
micro-batch once, so stopping and restarting never loses or repeats a record; records
whose key and value repeat at another offset are kept, as they are distinct records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from propflow.functions.text import is_blank
from propflow.operators.listings import NEWEST, normalize_text
from propflow.operators.market import place_dashboard
from propflow.operators.validation import validated
from propflow.streaming.batches import earlier_batches, write_batch
from propflow.streaming.jobs import clean_rows, file_sink
from propflow.streaming.keyed import NO_END, KeyedTable, keep_newest
from propflow.streaming.runner import AVAILABLE_NOW, run_chain, run_to_end, start_stream


def topic_records(spark: SparkSession, bootstrap_servers: str, topic: str,
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic from its earliest offset (needs the Kafka connector on the classpath)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD; null stays null)."""
    return records.select(
        "topic", "partition", "offset", "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"))


def ingest_raw(records: DataFrame, sink: str, checkpoint: str,
               trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    writer = (decode_records(records).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return run_to_end(start_stream(records.sparkSession, writer, trigger), trigger)


DASHBOARD = "level INT, region_name STRING, area_name STRING, n_listings BIGINT, n_company BIGINT, mean_price DOUBLE"
PLACE = ["topic", "partition", "offset", "timestamp"]


def topic_to_dashboard(spark: SparkSession, records: Callable[[], DataFrame], folder: str,
                       trigger: dict | None = AVAILABLE_NOW) -> DataFrame:
    """From the listing topic to dashboard figures, through tables below ``folder``:

    * ``raw``: every record as it came;
    * ``processed``: good records as clean rows, all text in NFC; ``rejected``: the others with a reason;
    * ``serving``: the newest version of each listing, updated as records arrive (``serving_listings``);
    * ``dashboard``: listings, business listings and mean price by place, anew after every update.

    ``records`` opens the topic as a stream, such as ``topic_records``. Every step goes on behind its
    last committed record, so stopping and restarting changes nothing. Returns the latest dashboard.
    """
    def checked() -> DataFrame:
        raw = spark.readStream.schema(records().schema).parquet(f"{folder}/raw")
        text = F.make_valid_utf8(F.col("value").cast("string"))
        # A blank line between others means nothing, but a record without text is a broken one.
        lines = raw.select(*PLACE, F.when(text.isNull() | is_blank(text), F.lit("no text")).otherwise(text).alias("line"))
        return validated(lines, "line", keep=PLACE)

    def rejected() -> DataFrame:
        return checked().where(~F.col("good")).select(*PLACE, F.col("line").alias("value"), "reason")

    def processed() -> DataFrame:
        return normalize_text(clean_rows(checked(), keep=PLACE).drop("listed_date"))

    serving = KeyedTable(spark, f"{folder}/serving", "list_id")

    def serve(trigger: dict | None) -> StreamingQuery:
        rows = spark.readStream.schema(processed().schema).parquet(f"{folder}/processed")
        order = [*NEWEST, "timestamp", "topic", "partition", "offset"]
        return keep_newest(rows, serving, "list_id", order, f"{folder}/_checkpoints/serving", trigger,
                           after=lambda batch_id: write_batch(place_dashboard(serving.read()), f"{folder}/dashboard", batch_id))

    run_chain([file_sink(records, f"{folder}/raw", f"{folder}/_checkpoints/raw"),
               file_sink(processed, f"{folder}/processed", f"{folder}/_checkpoints/processed"),
               file_sink(rejected, f"{folder}/rejected", f"{folder}/_checkpoints/rejected"), serve], trigger)
    return latest_dashboard(spark, folder)


def serving_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every listing that ``topic_to_dashboard`` has seen."""
    return KeyedTable(spark, f"{folder}/serving", "list_id").read().drop(*PLACE)


def latest_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard after the last update; empty before the first one."""
    figures = earlier_batches(spark, f"{folder}/dashboard", NO_END)
    if figures is None:
        return spark.createDataFrame([], DASHBOARD)
    last = figures.agg(F.max("batch_id")).first()[0]
    return figures.where(F.col("batch_id") == last).drop("batch_id")
