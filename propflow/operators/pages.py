"""Listing pages: which ids each page request returned.

A page is *ok* when its status is 200 and its body is a JSON object. Its ids
are the elements of its ``ads`` array, in order, whose ``list_id`` is a JSON
integer or a string of ASCII digits. Failed pages, unparsable bodies and
absent, null or empty ``ads`` give no id -- and never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions import json_values as J

PAGE_KEYS = ["fetch_id", "run_id", "page"]

# The same rules in SQL over a table named page_responses (used to check the plans).
PAGE_IDS_SQL = """
WITH ok AS (
  SELECT fetch_id, run_id, page, json_extract(payload, '$.ads') AS ads
  FROM page_responses
  WHERE status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
elems AS (
  SELECT fetch_id, run_id, page, i - 1 AS pos, json_extract(ads, '$[' || (i - 1) || ']') AS e
  FROM ok, generate_series(1, CAST(coalesce(json_array_length(ads), 0) AS BIGINT)) AS g(i)
  WHERE json_type(ads) = 'ARRAY'),
typed AS (
  SELECT fetch_id, run_id, page, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(e, '$.list_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(e, '$.list_id') AS BIGINT)
              WHEN json_type(e, '$.list_id') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(e, '$.list_id'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.list_id') AS BIGINT) END AS list_id
  FROM elems)
SELECT * FROM typed WHERE list_id IS NOT NULL
"""

PAGE_ID_COUNTS_SQL = """
WITH ids AS (""" + PAGE_IDS_SQL + """)
SELECT p.fetch_id, p.run_id, p.page,
       coalesce(p.status = 200 AND json_valid(p.payload) AND json_type(p.payload) = 'OBJECT', false) AS ok,
       coalesce(c.n, 0) AS n_ids
FROM page_responses p
LEFT JOIN (SELECT fetch_id, count(*) AS n FROM ids GROUP BY fetch_id) c ON c.fetch_id = p.fetch_id
"""


def _element_id(e: Column) -> Column:
    k = F.schema_of_variant(F.try_variant_get(e, "$.list_id", "variant"))
    text = F.try_variant_get(e, "$.list_id", "string")
    return (F.when(k == F.lit("BIGINT"), F.try_variant_get(e, "$.list_id", "bigint"))
             .when((k == F.lit("STRING")) & text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")))


def with_ads(pages: DataFrame) -> DataFrame:
    """Add ``ok`` and ``ads`` (ARRAY<VARIANT>, NULL unless the page is ok)."""
    parsed = J.computed_once(pages, _body=J.parse(F.col("payload")))
    ok = (F.col("status") == 200) & J.is_object_text(F.col("payload"), F.col("_body"))
    ads = F.when(F.col("ok"), F.try_variant_get(F.col("_body"), "$.ads", "array<variant>"))
    return parsed.withColumn("ok", F.coalesce(ok, F.lit(False))).withColumn("ads", ads).drop("_body")


def page_ids(pages: DataFrame, keep=PAGE_KEYS) -> DataFrame:
    """One row per id element of an ok page: page keys, ``pos`` (0-based, skipped elements
    counted) and ``list_id``. Repeats on a page or across pages stay."""
    return (with_ads(pages)
            .select(*keep, F.posexplode("ads").alias("pos", "_e"))
            .select(*keep, F.col("pos").cast("int").alias("pos"),
                    _element_id(F.col("_e")).alias("list_id"))
            .where(F.col("list_id").isNotNull()))


def page_id_counts(pages: DataFrame) -> DataFrame:
    """One row per page request: ``ok`` and the number of ids it yields (0 if none).
    Computed row by row from the parsed array: no shuffle."""
    parsed = with_ads(pages)
    n = F.size(F.filter(F.col("ads"), lambda e: _element_id(e).isNotNull()))
    return parsed.select("fetch_id", "run_id", "page", "ok",
                         F.when(F.col("ok"), F.greatest(n, F.lit(0))).otherwise(F.lit(0))
                         .cast("bigint").alias("n_ids"))


def page_new_ids(pages: DataFrame, registry: DataFrame) -> DataFrame:
    """Per page request, the distinct ids on it that are neither in ``registry`` nor on any
    earlier page (pages ordered by fetched_at, then fetch_id). Zero for other pages."""
    ids = page_ids(pages, keep=["fetch_id", "fetched_at"])
    first = (ids.join(registry.select("list_id"), "list_id", "left_anti")
             .groupBy("list_id")
             .agg(F.min(F.struct("fetched_at", "fetch_id")).alias("first"))
             .groupBy(F.col("first.fetch_id").alias("fetch_id"))
             .agg(F.count(F.lit(1)).alias("n_new")))
    return (pages.select("fetch_id", "run_id", "page")
            .join(first, "fetch_id", "left")
            .select("fetch_id", "run_id", "page",
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")))


def discovered_ids(pages: DataFrame) -> DataFrame:
    """Distinct ids over all ok pages."""
    return page_ids(pages, keep=[]).select("list_id").distinct()


def merge_registry(registry: DataFrame, pages: DataFrame) -> DataFrame:
    """Registry union the ids on ok pages, each once; ``is_new`` marks ids the registry lacked.
    Idempotent: merging the result with the same pages adds nothing."""
    saved = registry.select("list_id").where(F.col("list_id").isNotNull()).distinct()
    fresh = discovered_ids(pages).join(saved, "list_id", "left_anti")
    return (saved.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True))))


def smallest_ids(registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` smallest ids with their 1-based rank (a top-k report; Spark keeps only
    k rows per partition before the final merge)."""
    top = registry.select("list_id").orderBy("list_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy("list_id")).cast("int").alias("rank"),
                      "list_id")
