"""Crawl jobs and reports over the captured page and detail responses.

``page_responses`` and ``detail_responses`` are the crawler's response log: every
listing-page and detail request with its status, error text and body. The jobs
below rebuild the crawler's state from that log -- the id registry, the document
store, what is pending -- as Spark joins and aggregations keyed by listing id.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.operators import coverage, relists
from propflow.operators import crawl_state as C
from propflow.operators import pages as P
from propflow.operators.replay import cycle_state_replay as _replay
from propflow.sources.saved_files import load_registry
from propflow.sources.tables import read_table
from propflow.storage import cut_lineage, new_run_dir
from propflow.streaming.fetch import RESPONSE_COLUMNS, recorded_answers, response_log, run_fetch, with_recorded


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def _snapshot_name() -> str:
    return "snapshot=" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


# ----------------------------------------------------------------------------- discovery

@dataclass
class DiscoveryResult:
    registry: DataFrame          # the new snapshot, read back
    snapshot_path: str
    page_report: DataFrame       # ids and new ids per page request
    smallest: DataFrame          # the ten smallest ids


def run_discovery(spark: SparkSession, registry_path: str, pages: DataFrame,
                  out_root: str) -> DiscoveryResult:
    """Merge the ids of fetched listing pages into the saved registry and write the result
    as a new snapshot below ``out_root`` (never in place). A missing registry is empty;
    failed or unparsable pages add nothing and never stop the job."""
    registry = load_registry(spark, registry_path)
    snapshot = f"{out_root}/registry/{_snapshot_name()}"
    P.merge_registry(registry, pages).write.parquet(snapshot)
    merged = spark.read.parquet(snapshot)
    report = (P.page_id_counts(pages)
              .join(P.page_new_ids(pages, registry).select("fetch_id", "n_new"), "fetch_id"))
    report.write.parquet(f"{out_root}/page_report/{_snapshot_name()}")
    return DiscoveryResult(merged, snapshot, report, P.smallest_ids(merged, 10))


def discovery_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged registry: one row per distinct id, ``is_new`` for ids it gained."""
    pages, = _tables(spark, tables_dir, "page_responses")
    result = run_discovery(spark, f"{tables_dir.rstrip('/')}/id_registry.parquet", pages,
                           new_run_dir(spark, "discovery"))
    return result.registry.select("list_id", "is_new")


def page_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id element of every ok listing page with its page and position; repeats
    kept."""
    pages, = _tables(spark, tables_dir, "page_responses")
    return P.page_ids(pages).select("fetch_id", "run_id", "page", "pos", "list_id")


def page_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids returned per page request, repeats included; zero for empty and failed pages."""
    pages, = _tables(spark, tables_dir, "page_responses")
    return P.page_id_counts(pages)


def page_new_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page request, distinct ids neither in the saved registry nor on an earlier
    page."""
    pages, registry = _tables(spark, tables_dir, "page_responses", "id_registry")
    return P.page_new_ids(pages, registry)


def sample_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest ids of the merged registry, ranked."""
    pages, registry = _tables(spark, tables_dir, "page_responses", "id_registry")
    return P.smallest_ids(P.merge_registry(registry, pages), 10)


# ----------------------------------------------------------------------------- fetching

def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered ids with no stored document: the work list of a fetch run."""
    registry, store = _tables(spark, tables_dir, "id_registry", "raw_store")
    return C.crawl_frontier(registry, store)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every detail response classified as ok, empty, gone or error."""
    responses, = _tables(spark, tables_dir, "detail_responses")
    return C.fetch_outcomes(responses)


def prune_gone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry after all cycles: saved and discovered ids minus those gone, unless
    listed again later."""
    registry, pages, responses = _tables(spark, tables_dir, "id_registry", "page_responses",
                                         "detail_responses")
    return C.registry_after(registry, pages, responses)


@dataclass
class FetchRunResult:
    store: DataFrame             # the store after the run: id, payload, from_fetch
    appended_path: str           # documents this run appended
    registry_path: str           # new registry snapshot without gone ids
    pending: DataFrame           # ids left for the next run, with why
    totals: DataFrame            # registered, stored and pending counts


def _newest_appends(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest document per id that fetch runs appended below ``path``; None before the first."""
    try:
        appends = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or ""):
            return None
        raise
    return appends.groupBy("id").agg(F.max_by("payload", "snapshot").alias("payload")).withColumn(
        "from_fetch", F.lit(True))


def run_detail_fetch(spark: SparkSession, registry: DataFrame, store: DataFrame,
                     pages: DataFrame, responses: DataFrame, out_root: str) -> FetchRunResult:
    """One fetch run over a response log.

    Every response is classified; new or newer ok documents are appended to the store
    (the store is never rewritten whole); gone ids leave the registry through a new
    snapshot; empty and error ids stay pending for the next run.
    """
    appended_path = f"{out_root}/store_appends"
    new = C.new_documents(store, responses).select("id", "payload", "from_fetch")
    before = _newest_appends(spark, appended_path)
    if before is not None:  # an earlier run's documents are appended again only if they changed
        new = new.join(before.select("id", "payload"), ["id", "payload"], "left_anti")
    new.write.parquet(f"{appended_path}/{_snapshot_name()}")
    appended = _newest_appends(spark, appended_path)
    after = (store.select("id", "payload")
             .join(appended.select("id"), "id", "left_anti")
             .withColumn("from_fetch", F.lit(False))
             .unionByName(appended.select("id", "payload", "from_fetch")))
    registry_path = f"{out_root}/registry/{_snapshot_name()}"
    C.registry_after(registry, pages, responses).write.parquet(registry_path)
    registered = spark.read.parquet(registry_path)
    return FetchRunResult(after, appended_path, registry_path,
                          C.next_frontier(registered, after, responses),
                          C.crawl_totals(registered, after))


def detail_fetch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store after all responses: ``id, payload, from_fetch``."""
    registry, store, pages, responses = _tables(spark, tables_dir, "id_registry", "raw_store",
                                                "page_responses", "detail_responses")
    result = run_detail_fetch(spark, registry, store, pages, responses,
                              new_run_dir(spark, "detail-fetch"))
    return result.store


def _state(spark, tables_dir):
    """Registry and store after all cycles. Pages and the response log are parsed once,
    into narrow tables (ids, times, outcomes) that every later question reads."""
    registry, store, pages, responses = _tables(spark, tables_dir, "id_registry", "raw_store",
                                                "page_responses", "detail_responses")
    page_rows = cut_lineage(C.ids_on_pages(pages), "page-ids")
    log = cut_lineage(C.narrow_log(responses), "response-outcomes")
    registered = C.registry_after(registry, page_rows, log)
    stored = C.stored_keys(store, log)
    return registry, store, page_rows, log, registered, stored


def crawl_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: registered, stored and pending ids after all cycles, and stored ids no
    longer registered."""
    _, _, _, _, registered, stored = _state(spark, tables_dir)
    return C.crawl_totals(registered, stored)


def next_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered ids still without a document, with their last outcome and number of
    attempts."""
    _, _, _, responses, registered, stored = _state(spark, tables_dir)
    return C.next_frontier(registered, stored, responses)


def listing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id the crawl knows, labelled gone, stored, new or pending."""
    registry, store, pages, responses, registered, stored = _state(spark, tables_dir)
    return C.listing_status(registry, pages, responses, store, registered, stored)


def crawl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl cycle: page requests and failures, ids seen, detail requests per
    outcome."""
    pages, responses = _tables(spark, tables_dir, "page_responses", "detail_responses")
    return C.crawl_run_report(pages, responses)


def retry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested id: attempts, cycles, first and last fetch, last outcome and
    failures."""
    responses, = _tables(spark, tables_dir, "detail_responses")
    return C.response_summary(responses)


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For ids the site reports gone: posting time and days on the market until the
    first gone response."""
    store, responses = _tables(spark, tables_dir, "raw_store", "detail_responses")
    return C.time_on_market(store, responses)


def cycle_state_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl cycle: registered, stored and pending ids after it, and ids it added
    and removed."""
    registry, store, pages, responses = _tables(spark, tables_dir, "id_registry", "raw_store",
                                                "page_responses", "detail_responses")
    page_rows = cut_lineage(C.ids_on_pages(pages), "page-ids")
    log = cut_lineage(C.narrow_log(responses), "response-outcomes")
    return _replay(registry, store, pages, log, page_rows)


# ----------------------------------------------------------------------------- resumable fetch

def run_detail_fetch_resume(spark: SparkSession, registry: DataFrame, store: DataFrame,
                            responses: DataFrame, progress: str, ids_per_step: int = 100,
                            stop_after_steps: int | None = None, lanes: int = 8) -> DataFrame:
    """The fetch job as restartable streams, ``lanes`` side by side, over a queue of at most
    ``ids_per_step`` requests per step: the work list is the frontier plus every id the response log answers for, and each request
    brings its captured responses along. Returns the store after the committed responses
    (``id, payload, from_fetch``)."""
    work = (C.crawl_frontier(registry, store).select("list_id")
            .unionByName(responses.select("list_id")).distinct())
    log = run_fetch(spark, with_recorded(work, responses), recorded_answers, progress, ids_per_step,
                    stop_after_steps=stop_after_steps, lanes=lanes)
    return C.store_after(store, response_log(spark, log, responses.select(*RESPONSE_COLUMNS).schema))


def detail_fetch_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after a restartable fetch run that commits every 100 ids."""
    registry, store, responses = _tables(spark, tables_dir, "id_registry", "raw_store",
                                         "detail_responses")
    return run_detail_fetch_resume(spark, registry, store, responses,
                                   new_run_dir(spark, "detail-fetch-resume"))


def relist_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that disappeared and came back under a new id, with the gap in days."""
    return relists.relist_detection(read_table(spark, tables_dir, "revisit_responses"))


def stage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listing id, whether the registry, the document store, the landing files, the
    topic and the processed history hold it."""
    table = lambda name: read_table(spark, tables_dir, name)
    held = {
        "registry": table("id_registry").select("list_id"),
        "store": table("raw_store").select(coverage.id_from_text(F.col("id")).alias("list_id")),
        "landing": table("landing_lines").select(coverage.envelope_id(F.col("value")).alias("list_id")),
        "topic": table("ad_messages").select(
            coverage.envelope_id(F.try_validate_utf8(F.col("value").cast("string"))).alias("list_id")),
        "history": table("flat_listings").select(coverage.id_from_text(F.col("list_id")).alias("list_id")),
    }
    return coverage.stage_coverage(held)
