"""Starting, waiting for and stopping stream queries.

A stream failure is raised, never swallowed; an interrupt stops the query cleanly;
the caller's Spark session is never stopped here.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
#: Spark's writer of checkpoint files that renames through the FileSystem interface. Its default, on a
#: local disk, starts several processes for each file, and a micro-batch writes four.
RENAMED_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
#: How long replaced logs of the files read and written are kept. Every micro-batch lists their folders, so
#: with Spark's ten minutes each one takes longer than the one before. Spark still keeps the last 100 batches,
#: and a reader that misses a removed log goes on to the newer one.
FILE_LOGS = {f"spark.sql.streaming.{log}.log.cleanupDelay": "10s" for log in ("fileSource", "fileSink")}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    """``trigger`` as keyword arguments of ``DataStreamWriter.trigger`` (None: Spark's default)."""
    return writer.trigger(**trigger) if trigger else writer


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def start_stream(spark: SparkSession, writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer`` so that its micro-batches are committed quickly, the late ones as quickly as the
    first. Settings that the session makes itself are kept."""
    own = spark.conf.getAll
    with ExitStack() as settings:
        for name, value in {CHECKPOINT_FILES: RENAMED_FILES, **FILE_LOGS}.items():
            settings.enter_context(_setting(spark, name, own.get(name, value)))
        query = with_trigger(writer, trigger).start()
        # The sources open their own checkpoint files a little later, under the session's settings of then.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query


def ends_by_itself(trigger: dict | None) -> bool:
    return bool(trigger) and bool({"availableNow", "once"} & set(trigger))


def run_to_end(query: StreamingQuery, trigger: dict | None = AVAILABLE_NOW) -> StreamingQuery:
    """Wait for the end of a query that was started with ``trigger``.

    With ``availableNow`` (or ``once``) that is when it has processed everything available. With
    any other trigger it keeps watching for new files until it is interrupted or stopped from
    another thread. Failures are raised; Ctrl-C stops the query.
    """
    bounded = ends_by_itself(trigger)
    try:
        if query.isActive:
            if bounded:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
        query.awaitTermination(1)
    except KeyboardInterrupt:
        query.stop()
        raise
    finally:
        if query.isActive:
            query.stop()
    return query


def run_chain(starts: list[Callable[[dict | None], StreamingQuery]], trigger: dict | None = AVAILABLE_NOW) -> None:
    """Run streams each of which may read what earlier ones write; ``starts`` start them with a trigger.

    Everything that is there is first taken through the whole chain. With a trigger that does not end
    by itself all streams then keep watching together until one fails, is stopped or interrupted.
    """
    for start in starts:
        run_to_end(start(AVAILABLE_NOW))
    if ends_by_itself(trigger):
        return
    queries = []
    try:
        for start in starts:
            queries.append(start(trigger))
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def _one_round_of_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside shuffle to no more tasks than run at once.

    A micro-batch is small, and each shuffle partition costs it a task and a commit of its state.
    A stream keeps the number that it was first started with."""
    most = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism)
    return _setting(spark, SHUFFLE_PARTITIONS, str(most))


def foreach_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None, output_mode: str = "append",
                  name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.foreachBatch(fn).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    with _one_round_of_tasks(df.sparkSession):
        return start_stream(df.sparkSession, writer, trigger)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as late, over its recent progress."""
    total = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                getattr(progress, "stateOperators", []):
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                getattr(op, "numRowsDroppedByWatermark", 0)
            total += int(value or 0)
    return total
