"""Registry, store and fetch bookkeeping of the crawl.

The registry is a table of listing ids; the store a table of ``(id, payload)``
documents keyed by the id's decimal text; detail responses are the fetch log.
Every operator here is a join or an aggregation keyed by listing id, so work
is spread by id and partial aggregation runs before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import json_values as J
from propflow.functions.outcomes import EMPTY, ERROR, GONE, OK, with_outcome
from propflow.operators.pages import PAGE_ID_COUNTS_SQL, PAGE_IDS_SQL, page_id_counts, page_ids

def _latest():
    return F.struct("fetched_at", "fetch_id")


def rated(responses: DataFrame) -> DataFrame:
    """Responses with their ``outcome``; a table that already has one is used as it is."""
    return responses if "outcome" in responses.columns else with_outcome(responses)


def ids_on_pages(pages: DataFrame) -> DataFrame:
    """Id elements of ok pages with their page keys and fetch time; already exploded page
    ids (a table with ``pos``) are used as they are."""
    if "pos" in pages.columns:
        return pages
    return page_ids(pages, keep=["fetch_id", "run_id", "page", "fetched_at"])


def narrow_log(responses: DataFrame) -> DataFrame:
    """The response log without bodies: ids, cycle, time and outcome. Jobs that ask many
    questions of the log classify it once into this table instead of parsing every
    payload again for each question."""
    return rated(responses).select("fetch_id", "run_id", "list_id", "fetched_at", "outcome")


def stored_keys(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys of the store after all responses (no payloads needed)."""
    fetched = (rated(responses).where(F.col("outcome") == OK)
               .select(F.col("list_id").cast("string").alias("id")))
    return store.select("id").unionByName(fetched).distinct()


# Outcome rules in SQL over a table named detail_responses (used to check the plan).
FETCH_OUTCOMES_SQL = """
SELECT fetch_id, run_id, list_id,
       CASE WHEN status = 404 THEN 'gone'
            WHEN status IS NULL AND lower(error) LIKE '%not found%' THEN 'gone'
            WHEN status BETWEEN 200 AND 299 THEN
                 CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'error'
                      WHEN json_type(payload) = 'NULL' THEN 'empty'
                      ELSE 'ok' END
            ELSE 'error' END AS outcome
FROM detail_responses
"""

CRAWL_FRONTIER_SQL = """
SELECT r.list_id FROM id_registry r
WHERE r.list_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_store s WHERE s.id = CAST(r.list_id AS VARCHAR))
"""

RETRY_HISTORY_SQL = """
WITH rated AS (""" + FETCH_OUTCOMES_SQL.replace("fetch_id, run_id, list_id,",
                                                "fetch_id, run_id, list_id, fetched_at,") + """),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM rated)
SELECT list_id,
       count(*) AS attempts,
       count(DISTINCT run_id) AS n_runs,
       min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       max(CASE WHEN rn = 1 THEN outcome END) AS last_outcome,
       CAST(count(*) FILTER (WHERE outcome IN ('error', 'empty')) AS BIGINT) AS n_errors
FROM ranked GROUP BY list_id
"""


DISCOVERY_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """)
SELECT list_id, false AS is_new FROM (SELECT DISTINCT list_id FROM id_registry WHERE list_id IS NOT NULL)
UNION ALL
SELECT DISTINCT list_id, true AS is_new FROM ids
WHERE list_id NOT IN (SELECT list_id FROM id_registry WHERE list_id IS NOT NULL)
"""

SAMPLE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY list_id) AS INTEGER) AS rank, list_id
FROM (""" + DISCOVERY_SQL + """) ORDER BY list_id LIMIT 10
"""

PAGE_NEW_IDS_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """),
timed AS (SELECT i.list_id, p.fetched_at, p.fetch_id FROM ids i JOIN page_responses p USING (fetch_id)),
firsts AS (
  SELECT list_id, arg_min(fetch_id, (fetched_at, fetch_id)) AS fetch_id FROM timed
  WHERE list_id NOT IN (SELECT list_id FROM id_registry WHERE list_id IS NOT NULL)
  GROUP BY list_id)
SELECT p.fetch_id, p.run_id, p.page, coalesce(c.n, 0) AS n_new
FROM page_responses p
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM firsts GROUP BY fetch_id) c ON c.fetch_id = p.fetch_id
"""

PRUNE_GONE_IDS_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """),
rated AS (""" + FETCH_OUTCOMES_SQL.replace("fetch_id, run_id, list_id,",
                                           "fetch_id, run_id, list_id, fetched_at,") + """),
seen AS (SELECT i.list_id, max(p.fetched_at) AS last_seen FROM ids i JOIN page_responses p USING (fetch_id)
         GROUP BY i.list_id),
gone AS (SELECT list_id, max(fetched_at) AS last_gone FROM rated WHERE outcome = 'gone' GROUP BY list_id),
cands AS (SELECT list_id FROM id_registry WHERE list_id IS NOT NULL UNION SELECT list_id FROM seen)
SELECT c.list_id FROM cands c
LEFT JOIN seen s USING (list_id) LEFT JOIN gone g USING (list_id)
WHERE g.last_gone IS NULL OR s.last_seen > g.last_gone
"""

CRAWL_RUN_REPORT_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """),
counts AS (""" + PAGE_ID_COUNTS_SQL + """),
rated AS (""" + FETCH_OUTCOMES_SQL + """),
page_side AS (SELECT run_id, count(*) AS pages, count(*) FILTER (WHERE NOT ok) AS pages_failed,
                     sum(n_ids) AS ids_seen FROM counts GROUP BY run_id),
distinct_side AS (SELECT run_id, count(DISTINCT list_id) AS distinct_ids FROM ids GROUP BY run_id),
detail_side AS (SELECT run_id, count(*) AS details,
                       count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
                       count(*) FILTER (WHERE outcome = 'empty') AS n_empty,
                       count(*) FILTER (WHERE outcome = 'gone') AS n_gone,
                       count(*) FILTER (WHERE outcome = 'error') AS n_error
                FROM rated GROUP BY run_id),
runs AS (SELECT run_id FROM page_side UNION SELECT run_id FROM detail_side)
SELECT r.run_id,
       CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(pages_failed, 0) AS BIGINT) AS pages_failed,
       CAST(coalesce(ids_seen, 0) AS BIGINT) AS ids_seen, CAST(coalesce(distinct_ids, 0) AS BIGINT) AS distinct_ids,
       CAST(coalesce(details, 0) AS BIGINT) AS details, CAST(coalesce(n_ok, 0) AS BIGINT) AS n_ok,
       CAST(coalesce(n_empty, 0) AS BIGINT) AS n_empty, CAST(coalesce(n_gone, 0) AS BIGINT) AS n_gone,
       CAST(coalesce(n_error, 0) AS BIGINT) AS n_error
FROM runs r LEFT JOIN page_side USING (run_id) LEFT JOIN distinct_side USING (run_id)
LEFT JOIN detail_side USING (run_id)
"""


DETAIL_FETCH_RUN_SQL = """
WITH rated AS (""" + FETCH_OUTCOMES_SQL.replace("fetch_id, run_id, list_id,",
                                                "fetch_id, run_id, list_id, fetched_at, payload,") + """),
latest AS (SELECT list_id, arg_max(payload, (fetched_at, fetch_id)) AS payload
           FROM rated WHERE outcome = 'ok' GROUP BY list_id),
fetched AS (SELECT CAST(list_id AS VARCHAR) AS id, payload, true AS from_fetch FROM latest)
SELECT id, payload, false AS from_fetch FROM raw_store WHERE id NOT IN (SELECT id FROM fetched)
UNION ALL SELECT id, payload, from_fetch FROM fetched
"""

CRAWL_TOTALS_SQL = """
WITH reg AS (SELECT CAST(list_id AS VARCHAR) AS k FROM (""" + PRUNE_GONE_IDS_SQL + """)),
sto AS (SELECT id AS k FROM (""" + DETAIL_FETCH_RUN_SQL + """))
SELECT (SELECT count(*) FROM reg) AS n_registered,
       (SELECT count(*) FROM sto) AS n_stored,
       (SELECT count(*) FROM reg WHERE k NOT IN (SELECT k FROM sto)) AS n_pending,
       (SELECT count(*) FROM sto WHERE k NOT IN (SELECT k FROM reg)) AS n_unregistered_stored
"""

NEXT_FRONTIER_SQL = """
WITH reg AS (""" + PRUNE_GONE_IDS_SQL + """),
sto AS (SELECT id FROM (""" + DETAIL_FETCH_RUN_SQL + """)),
rated AS (""" + FETCH_OUTCOMES_SQL.replace("fetch_id, run_id, list_id,",
                                           "fetch_id, run_id, list_id, fetched_at,") + """),
last AS (SELECT list_id, arg_max(outcome, (fetched_at, fetch_id)) AS last_outcome, count(*) AS attempts
         FROM rated GROUP BY list_id)
SELECT r.list_id, l.last_outcome, CAST(coalesce(l.attempts, 0) AS BIGINT) AS attempts
FROM reg r LEFT JOIN last l USING (list_id)
WHERE CAST(r.list_id AS VARCHAR) NOT IN (SELECT id FROM sto)
"""

TIME_ON_MARKET_SQL = """
WITH rated AS (""" + FETCH_OUTCOMES_SQL.replace("fetch_id, run_id, list_id,",
                                                "fetch_id, run_id, list_id, fetched_at, payload,") + """),
gone AS (SELECT list_id, min(fetched_at) AS gone_at FROM rated WHERE outcome = 'gone' GROUP BY list_id),
latest AS (SELECT list_id, arg_max(payload, (fetched_at, fetch_id)) AS payload
           FROM rated WHERE outcome = 'ok' GROUP BY list_id),
docs AS (SELECT g.list_id, g.gone_at, coalesce(l.payload, s.payload) AS doc
         FROM gone g LEFT JOIN latest l USING (list_id)
         LEFT JOIN raw_store s ON s.id = CAST(g.list_id AS VARCHAR)),
posted AS (SELECT list_id, gone_at,
                  CASE WHEN json_valid(doc) AND json_type(doc, '$.ad.list_time') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract(doc, '$.ad.list_time') AS BIGINT) END AS posted
           FROM docs)
SELECT list_id, posted, gone_at, (epoch_ms(gone_at) - posted) / 86400000.0 AS days_on_market
FROM posted WHERE posted IS NOT NULL
"""


LISTING_STATUS_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """),
reg AS (""" + PRUNE_GONE_IDS_SQL + """),
sto AS (SELECT id FROM (""" + DETAIL_FETCH_RUN_SQL + """)),
known AS (
  SELECT list_id FROM id_registry UNION SELECT list_id FROM ids
  UNION SELECT list_id FROM detail_responses
  UNION SELECT TRY_CAST(id AS BIGINT) FROM raw_store WHERE regexp_full_match(id, '[0-9]+')),
flags AS (
  SELECT k.list_id,
         k.list_id IN (SELECT list_id FROM reg) AS registered,
         CAST(k.list_id AS VARCHAR) IN (SELECT id FROM sto) AS stored,
         k.list_id IN (SELECT list_id FROM id_registry WHERE list_id IS NOT NULL) AS saved
  FROM known k WHERE k.list_id IS NOT NULL)
SELECT list_id, registered, stored,
       CASE WHEN NOT registered THEN 'gone' WHEN stored THEN 'stored'
            WHEN NOT saved THEN 'new' ELSE 'pending' END AS status
FROM flags
"""


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """One row per detail response with its outcome."""
    return rated(responses).select("fetch_id", "run_id", "list_id", "outcome")


def crawl_frontier(registry: DataFrame, store: DataFrame) -> DataFrame:
    """Registered ids whose decimal text is no store key: the work list of a fetch run."""
    return (registry.select("list_id").where(F.col("list_id").isNotNull())
            .join(store.select(F.col("id").alias("_key")),
                  F.col("list_id").cast("string") == F.col("_key"), "left_anti"))


def latest_ok_documents(responses: DataFrame) -> DataFrame:
    """Per list_id with an ok response, the payload of its latest one (fetched_at, fetch_id)."""
    ok = rated(responses).where(F.col("outcome") == OK)
    return (ok.groupBy("list_id")
            .agg(F.max_by("payload", _latest()).alias("payload")))


def store_after(store: DataFrame, responses: DataFrame) -> DataFrame:
    """The document store after all responses: every stored row, replaced by the latest ok
    response of its id where there is one, plus documents of newly fetched ids.
    ``from_fetch`` tells which rows came from the responses."""
    fetched = (latest_ok_documents(responses)
               .select(F.col("list_id").cast("string").alias("id"), "payload",
                       F.lit(True).alias("from_fetch")))
    kept = (store.select("id", "payload")
            .join(fetched.select("id"), "id", "left_anti")
            .withColumn("from_fetch", F.lit(False)))
    return kept.unionByName(fetched)


def new_documents(store: DataFrame, responses: DataFrame) -> DataFrame:
    """Only the rows a fetch run appends to the store (new or newer documents)."""
    return store_after(store, responses).where(F.col("from_fetch"))


def registry_after(registry: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Saved and discovered ids minus those found gone, unless an ok page listed the id
    again later than its latest gone response. One shuffle, keyed by list_id."""
    none_ts = F.lit(None).cast("timestamp")
    seen = ids_on_pages(pages).select(
        "list_id", F.col("fetched_at").alias("seen_at"), none_ts.alias("gone_at"),
        F.lit(True).alias("candidate"))
    gone = (rated(responses).where(F.col("outcome") == GONE)
            .select("list_id", none_ts.alias("seen_at"), F.col("fetched_at").alias("gone_at"),
                    F.lit(False).alias("candidate")))
    saved = registry.select("list_id", none_ts.alias("seen_at"), none_ts.alias("gone_at"),
                            F.lit(True).alias("candidate"))
    per_id = (saved.unionByName(seen).unionByName(gone)
              .where(F.col("list_id").isNotNull())
              .groupBy("list_id")
              .agg(F.max("seen_at").alias("last_seen"), F.max("gone_at").alias("last_gone"),
                   F.bool_or("candidate").alias("candidate")))
    return (per_id.where(F.col("candidate"))
            .where(F.col("last_gone").isNull() | (F.col("last_seen") > F.col("last_gone")))
            .select("list_id"))


def gone_ids(responses: DataFrame) -> DataFrame:
    return (rated(responses).where(F.col("outcome") == GONE)
            .select("list_id").distinct())


def crawl_totals(registered: DataFrame, store: DataFrame) -> DataFrame:
    """Registered, stored and pending counts in one full outer join and one aggregate."""
    reg = registered.select(F.col("list_id").cast("string").alias("key"), F.lit(True).alias("r"))
    sto = store.select(F.col("id").alias("key"), F.lit(True).alias("s"))
    both = reg.join(sto, "key", "full_outer")
    return both.agg(
        F.count_if(F.col("r").isNotNull()).cast("bigint").alias("n_registered"),
        F.count_if(F.col("s").isNotNull()).cast("bigint").alias("n_stored"),
        F.count_if(F.col("r").isNotNull() & F.col("s").isNull()).cast("bigint").alias("n_pending"),
        F.count_if(F.col("s").isNotNull() & F.col("r").isNull()).cast("bigint")
         .alias("n_unregistered_stored"))


def response_summary(responses: DataFrame) -> DataFrame:
    """Per requested id: attempts, cycles, first/last fetch, last outcome, failures."""
    return (rated(responses)
            .groupBy("list_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.countDistinct("run_id").alias("n_runs"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.max_by("outcome", _latest()).alias("last_outcome"),
                 F.count_if(F.col("outcome").isin(ERROR, EMPTY)).cast("bigint").alias("n_errors")))


def next_frontier(registered: DataFrame, store: DataFrame, responses: DataFrame) -> DataFrame:
    """Registered ids still without a stored document, with their last outcome and attempts."""
    pending = crawl_frontier(registered, store)
    last = (rated(responses).groupBy("list_id")
            .agg(F.max_by("outcome", _latest()).alias("last_outcome"),
                 F.count(F.lit(1)).alias("attempts")))
    return (pending.join(last, "list_id", "left")
            .select("list_id", "last_outcome",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def listing_status(registry: DataFrame, pages: DataFrame, responses: DataFrame,
                   store: DataFrame, registered: DataFrame, stored: DataFrame) -> DataFrame:
    """Every id the crawl knows, labelled gone, stored, new or pending."""
    known = (registry.select("list_id")
             .unionByName(ids_on_pages(pages).select("list_id"))
             .unionByName(responses.select("list_id"))
             .unionByName(store.where(F.col("id").rlike(r"^[0-9]+\z"))
                          .select(F.col("id").try_cast("bigint").alias("list_id")))
             .where(F.col("list_id").isNotNull())
             .distinct())
    reg = registered.select("list_id", F.lit(True).alias("registered"))
    saved = registry.select("list_id", F.lit(True).alias("_saved"))
    sto = stored.select(F.col("id").alias("_key"), F.lit(True).alias("stored"))
    out = (known.join(reg, "list_id", "left").join(saved, "list_id", "left")
           .join(sto, F.col("list_id").cast("string") == F.col("_key"), "left")
           .select("list_id",
                   F.coalesce("registered", F.lit(False)).alias("registered"),
                   F.coalesce("stored", F.lit(False)).alias("stored"),
                   F.col("_saved")))
    status = (F.when(~F.col("registered"), F.lit("gone"))
               .when(F.col("stored"), F.lit("stored"))
               .when(F.col("_saved").isNull(), F.lit("new"))
               .otherwise(F.lit("pending")))
    return out.select("list_id", "registered", "stored", status.alias("status"))


def crawl_run_report(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Per crawl cycle: page requests and failures, ids seen, and detail outcomes."""
    page_side = (page_id_counts(pages).groupBy("run_id")
                 .agg(F.count(F.lit(1)).alias("pages"),
                      F.count_if(~F.col("ok")).alias("pages_failed"),
                      F.sum("n_ids").alias("ids_seen")))
    distinct_side = (ids_on_pages(pages).select("run_id", "list_id").distinct()
                     .groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_ids")))
    detail_side = (rated(responses).groupBy("run_id")
                   .agg(F.count(F.lit(1)).alias("details"),
                        *[F.count_if(F.col("outcome") == o).alias(f"n_{o}")
                          for o in (OK, EMPTY, GONE, ERROR)]))
    joined = (page_side.join(distinct_side, "run_id", "full_outer")
              .join(detail_side, "run_id", "full_outer"))
    counts = ["pages", "pages_failed", "ids_seen", "distinct_ids", "details",
              "n_ok", "n_empty", "n_gone", "n_error"]
    return joined.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in counts])


def time_on_market(store: DataFrame, responses: DataFrame) -> DataFrame:
    """For ids with a gone response: posting time from the newest known document and
    days between posting and the first gone response."""
    log = rated(responses)
    gone = (log.where(F.col("outcome") == GONE).groupBy("list_id")
            .agg(F.min("fetched_at").alias("gone_at")))
    fetched = latest_ok_documents(responses).select("list_id", F.col("payload").alias("_fetched"))
    cand = gone.join(fetched, "list_id", "left")
    cand = cand.join(store.select(F.col("id").alias("_key"), F.col("payload").alias("_stored")),
                     F.col("list_id").cast("string") == F.col("_key"), "left")
    doc = J.parse(F.coalesce("_fetched", "_stored"))
    posted = J.typed(doc, "$.ad.list_time", T.LongType())
    out = cand.select("list_id", posted.alias("posted"), "gone_at")
    return (out.where(F.col("posted").isNotNull())
            .withColumn("days_on_market",
                        (F.unix_millis("gone_at") - F.col("posted")).cast("double") / 86400000.0))
