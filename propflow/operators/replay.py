"""Replay the crawl cycle by cycle and report the registry and store after each.

Events of a cycle -- an ok page adds its ids to the registry, an ok detail response
adds its id to the store, a gone response removes its id from the registry -- apply in
(run_id, fetched_at, fetch_id) order. Instead of replaying one event at a time, each
id's events in a cycle are aggregated into one row (first and last event, earliest and
latest add and removal), which tells whether the cycle added or removed the id; those
rows become per-cycle changes (+1/-1 to registered, stored, pending), and the per-cycle
sums are added up over the cycles. Work is spread by id; per-id ordering only ever
sees one row per cycle, and one row per cycle reaches the final running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions.outcomes import GONE, OK
from propflow.operators.crawl_state import ids_on_pages, rated


def _events(page_rows: DataFrame, responses: DataFrame) -> DataFrame:
    adds = ids_on_pages(page_rows).select(
        "list_id", "run_id", "fetched_at", "fetch_id", F.lit(True).alias("is_add"))
    removes = (rated(responses).where(F.col("outcome") == GONE)
               .select("list_id", "run_id", "fetched_at", "fetch_id", F.lit(False).alias("is_add")))
    return adds.unionByName(removes).where(F.col("list_id").isNotNull())


def cycle_state_replay(registry: DataFrame, store: DataFrame, pages: DataFrame,
                       responses: DataFrame, page_rows: DataFrame | None = None) -> DataFrame:
    """Per cycle (run_id of either log): registered, stored and pending counts after the
    cycle, and ids added to or removed from the registry during it. ``page_rows`` may
    hold the pages' id elements already exploded (``ids_on_pages``)."""
    saved = registry.select("list_id").where(F.col("list_id").isNotNull()).distinct() \
        .withColumn("reg0", F.lit(True))
    store_keys = store.select(F.col("id").alias("key")).distinct().withColumn("store0", F.lit(True))

    # Registry: reduce each id's events in a cycle to one row (partial aggregation, so an
    # id listed on very many pages never gathers its events in one task). Within a cycle
    # an add takes effect when the id was not registered just before it: either the
    # cycle opens with an add on an unregistered id, or some removal precedes some add;
    # removals mirror this.
    pos = F.struct("fetched_at", "fetch_id")
    per_run = (_events(pages if page_rows is None else page_rows, responses)
               .groupBy("list_id", "run_id")
               .agg(F.min_by("is_add", pos).alias("first_add"),
                    F.max_by("is_add", pos).alias("end_reg"),
                    F.min(F.when(F.col("is_add"), pos)).alias("min_add"),
                    F.max(F.when(F.col("is_add"), pos)).alias("max_add"),
                    F.min(F.when(~F.col("is_add"), pos)).alias("min_rm"),
                    F.max(F.when(~F.col("is_add"), pos)).alias("max_rm"))
               .join(saved, "list_id", "left")
               .withColumn("reg0", F.coalesce("reg0", F.lit(False))))
    by_run = Window.partitionBy("list_id").orderBy("run_id")
    start_reg = F.coalesce(F.lag("end_reg").over(by_run), F.col("reg0"))
    per_run = (per_run.withColumn("start_reg", start_reg)
               .withColumn("added", (F.col("first_add") & ~F.col("start_reg"))
                           | F.coalesce(F.col("min_rm") < F.col("max_add"), F.lit(False)))
               .withColumn("removed", (~F.col("first_add") & F.col("start_reg"))
                           | F.coalesce(F.col("min_add") < F.col("max_rm"), F.lit(False)))
               .select("list_id", "run_id", "start_reg", "end_reg", "added", "removed"))

    # Store: the cycle of each id's first ok response.
    first_ok = (rated(responses).where(F.col("outcome") == OK)
                .groupBy("list_id").agg(F.min("run_id").alias("run_id"))
                .withColumn("stored_now", F.lit(True)))

    # One row per (id, cycle) where anything happens to the id.
    act = (per_run.join(first_ok, ["list_id", "run_id"], "full_outer")
           .join(saved.withColumnRenamed("reg0", "_r0"), "list_id", "left")
           .join(store_keys, F.col("list_id").cast("string") == F.col("key"), "left")
           .select("list_id", "run_id", "start_reg", "end_reg", "added", "removed",
                   F.coalesce("stored_now", F.lit(False)).alias("stored_now"),
                   F.coalesce("_r0", F.lit(False)).alias("reg0"),
                   F.coalesce("store0", F.lit(False)).alias("store0")))
    by_id = Window.partitionBy("list_id").orderBy("run_id")
    upto = by_id.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    act = (act
           .withColumn("reg", F.coalesce(F.last("end_reg", ignorenulls=True).over(upto), F.col("reg0")))
           .withColumn("stored", F.col("store0") | F.bool_or("stored_now").over(upto))
           .withColumn("pending", F.col("reg") & ~F.col("stored"))
           .withColumn("pending_before",
                       F.coalesce(F.lag("pending").over(by_id), F.col("reg0") & ~F.col("store0"))))
    deltas = (act.groupBy("run_id").agg(
        F.sum(F.when(F.col("end_reg").isNotNull(),
                     F.col("end_reg").cast("int") - F.col("start_reg").cast("int")).otherwise(0))
         .alias("d_reg"),
        F.count_if(F.col("stored_now") & ~F.col("store0")).alias("d_stored"),
        F.sum(F.col("pending").cast("int") - F.col("pending_before").cast("int")).alias("d_pending"),
        F.count_if(F.coalesce("added", F.lit(False))).alias("n_new"),
        F.count_if(F.coalesce("removed", F.lit(False))).alias("n_gone")))

    # The state before the first cycle enters the running sums as one extra leading row.
    before_first = F.lit(-(2 ** 31)).cast("int")
    initial = (saved.join(store_keys, F.col("list_id").cast("string") == F.col("key"), "left")
               .agg(F.count(F.lit(1)).alias("d_reg"),
                    F.count_if(F.col("store0").isNull()).alias("d_pending"))
               .unionByName(store_keys.agg(F.count(F.lit(1)).alias("d_stored")),
                            allowMissingColumns=True)
               .agg(*[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c)
                      for c in ("d_reg", "d_stored", "d_pending")])
               .select(before_first.alias("run_id"), "d_reg", "d_stored", "d_pending",
                       F.lit(0).alias("n_new"), F.lit(0).alias("n_gone")))
    runs = (pages.select("run_id").unionByName(responses.select("run_id")).distinct()
            .withColumn("present", F.lit(True)))
    table = (runs.join(deltas, "run_id", "left")
             .unionByName(initial, allowMissingColumns=True)
             .na.fill(0, ["d_reg", "d_stored", "d_pending", "n_new", "n_gone"]))
    cum = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (table.select(
        "run_id", "present",
        F.sum("d_reg").over(cum).cast("bigint").alias("n_registered"),
        F.sum("d_stored").over(cum).cast("bigint").alias("n_stored"),
        F.sum("d_pending").over(cum).cast("bigint").alias("n_pending"),
        F.col("n_new").cast("bigint").alias("n_new"),
        F.col("n_gone").cast("bigint").alias("n_gone"))
        .where(F.col("present"))
        .drop("present"))
