"""Whole crawls as one job: a cycle against a live site, and every step from site to flat table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.functions.outcomes import GONE, OK, with_outcome
from propflow.operators import crawl_state as C
from propflow.operators.documents import envelope_lines
from propflow.operators.pages import merge_registry
from propflow.plans.crawl import run_detail_fetch, run_discovery
from propflow.sources.site import ANSWER, Get, ask_site
from propflow.sources.tables import read_table
from propflow.storage import new_run_dir, saved_once
from propflow.streaming.fetch import response_log, run_fetch
from propflow.streaming.jobs import stream_to_parquet


@dataclass(frozen=True)
class Site:
    """A connection to the listing site, and what it is asked.

    ``get`` answers one request, a row as a dict (see ``propflow.sources.site``). ``pages`` holds the
    listing-page requests of one cycle. ``listings`` makes the requests for rows of ``list_id``, for
    example by adding a URL; it must keep all rows and columns.
    """

    get: Get
    pages: DataFrame
    listings: Callable[[DataFrame], DataFrame] = lambda ids: ids


@dataclass(frozen=True)
class CrawlCycle:
    answers: DataFrame     # list_id, is_new, outcome, payload of every requested listing
    store: DataFrame       # id, payload: the store with the documents of this cycle
    registry: DataFrame    # list_id: saved and discovered ids that are not gone


def run_crawl_cycle(spark: SparkSession, site: Site, registry: DataFrame, store: DataFrame, folder: str,
                    per_task: int = 100, tasks: int = 8, stop_after_steps: int | None = None,
                    most_steps: int = 200) -> CrawlCycle:
    """Request listing pages, merge their ids into the registry, request every listing that has no
    stored document, and save documents and registry below ``folder``.

    Up to ``tasks`` tasks ask at a time, ``per_task`` requests each; their answers, the documents among
    them, are saved before the next requests go out. A cycle of very many listings asks more at a time, so
    that it is saved in about ``most_steps`` steps. A failed request is an answer like any other:
    gone ids leave the registry, those that failed or came back empty are left for the next cycle.

    ``folder`` stands for one cycle. A stopped cycle that is run again with the same folder goes on
    behind its last saved step and asks for nothing that was answered. ``stop_after_steps`` stops it
    after so many steps of listing requests.
    """
    ask = lambda requests: ask_site(requests, site.get)
    log = run_fetch(spark, site.pages, ask, f"{folder}/pages", per_task, tasks)
    pages = response_log(spark, log, ANSWER)
    merged = spark.read.parquet(saved_once(spark, f"{folder}/merged", lambda: merge_registry(registry, pages)))
    frontier = merged.join(C.crawl_frontier(merged, store), "list_id", "left_semi")
    judged = lambda requests: with_outcome(ask(requests)).select("list_id", "is_new", "payload", "outcome")
    log = run_fetch(spark, site.listings(frontier), judged, f"{folder}/listings", per_task, tasks, stop_after_steps,
                    partition_by=("outcome",), most_steps=most_steps)
    saved = response_log(spark, log, merged.selectExpr("list_id", "is_new", "'' AS payload", "'' AS outcome").schema)
    answers = saved.select("list_id", "is_new", "outcome", F.when(F.col("outcome") == OK, F.col("payload")).alias("payload"))
    documents = answers.where(F.col("outcome") == OK).select(F.col("list_id").cast("string").alias("id"), "payload")
    if stop_after_steps is None:
        gone = answers.where(F.col("outcome") == GONE)
        merged = spark.read.parquet(saved_once(
            spark, f"{folder}/registry", lambda: merged.join(gone, "list_id", "left_anti").select("list_id")))
    return CrawlCycle(answers, store.select("id", "payload").unionByName(documents), merged.select("list_id"))


def export_new_lines(spark: SparkSession, store: DataFrame, landing: str, per_file: int = 10_000) -> None:
    """Write the envelope of every stored document into the folder ``landing``, as JSON Lines files,
    unless the same line is there already: a second export of one store adds nothing, and an export
    that was cut short is completed."""
    lines = envelope_lines(store).select("line", F.sha2("line", 256).alias("digest"))
    # An empty file makes the folder exist, so that its lines can be read before the first export.
    spark.createDataFrame([], "line string").write.mode("append").text(landing)
    there = spark.read.text(landing).select(F.sha2("value", 256).alias("digest"))
    new = lines.join(there, "digest", "left_anti").select("line")
    new.write.mode("append").option("maxRecordsPerFile", per_file).text(landing)


def run_site_to_table(spark: SparkSession, registry_path: str, store: DataFrame, pages: DataFrame, responses: DataFrame,
                      folder: str, files_per_step: int = 100) -> DataFrame:
    """Every step from the site's answers to the flat listing table, below ``folder``:

    merge page ids into the registry, store new documents and drop gone ids, export the stored
    documents as JSON Lines into the landing folder, and stream those into the flat Parquet table,
    which is returned. Each step reads what the one before saved.

    Run again with the same folder, the job stores, exports and appends only what changed, so the same
    answers change nothing. A listing whose document changed gets another row, as in any history.
    """
    merged = run_discovery(spark, registry_path, pages, f"{folder}/discovery").registry
    fetched = run_detail_fetch(spark, merged, store, pages, responses, f"{folder}/fetch")
    export_new_lines(spark, fetched.store, f"{folder}/landing")
    stream_to_parquet(spark, f"{folder}/landing", f"{folder}/flat", f"{folder}/flat-checkpoint", files_per_trigger=files_per_step)
    return spark.read.parquet(f"{folder}/flat")


def site_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat listing table after every step of the project ran over the site's recorded answers."""
    store, pages, responses = (read_table(spark, tables_dir, t) for t in ("raw_store", "page_responses", "detail_responses"))
    return run_site_to_table(spark, f"{tables_dir.rstrip('/')}/id_registry.parquet", store, pages, responses,
                             new_run_dir(spark, "site-to-table"))
