"""Validation and typing of raw envelope lines ``{"id": ..., "data": {"ad": {...}}}``.

Two readings of a line:

* **lenient** (what the stream jobs do): blank lines give no row; every other line gives
  one row; a field absent, null or of the wrong JSON type is null, and a line that is not
  one complete JSON object gives a row of nulls;
* **strict** (quarantine): a line is good, or rejected with the first failing reason of
  ``malformed``, ``type_mismatch``, ``missing_id``, ``missing_ad``, ``id_mismatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import json_values as J
from propflow.functions.text import is_blank
from propflow.schemas import CORE_AD_FIELDS, EXTENDED_AD_FIELDS

MALFORMED, TYPE_MISMATCH, MISSING_ID, MISSING_AD, ID_MISMATCH = (
    "malformed", "type_mismatch", "missing_id", "missing_ad", "id_mismatch")
AD = "$.data.ad"


# The validation rules in SQL over a table named landing_lines (used to check the plan).
_SQL_WHITE_SPACE = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_SQL_KINDS = {"bigint": ("('BIGINT', 'UBIGINT')", "BIGINT"), "int": ("('BIGINT', 'UBIGINT')", "INTEGER"),
              "double": ("('BIGINT', 'UBIGINT', 'DOUBLE')", "DOUBLE"), "boolean": ("('BOOLEAN')", "BOOLEAN"),
              "string": ("('VARCHAR')", "VARCHAR")}


def _sql_mistyped(path: str, kind: str) -> str:
    kinds, cast = _SQL_KINDS[kind]
    value = (f"json_extract_string(v, '{path}')" if kind == "string"
             else f"TRY_CAST(json_extract(v, '{path}') AS {cast})")
    return (f"(json_type(v, '{path}') IS NOT NULL AND json_type(v, '{path}') <> 'NULL' "
            f"AND NOT coalesce(json_type(v, '{path}') IN {kinds} AND {value} IS NOT NULL, false))")


QUARANTINE_RECORDS_SQL = (
    "WITH lines AS (SELECT file_name, line_no, value FROM landing_lines "
    f"WHERE NOT regexp_full_match(value, '{_SQL_WHITE_SPACE}*')), "
    "objs AS (SELECT file_name, line_no, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' "
    "THEN value END AS v FROM lines), "
    "ids AS (SELECT *, CASE WHEN json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(v, '$.id') AS BIGINT) WHEN json_type(v, '$.id') = 'VARCHAR' "
    "AND regexp_full_match(json_extract_string(v, '$.id'), '[0-9]+') "
    "THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id_value, "
    "CASE WHEN json_type(v, '$.data.ad.list_id') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract(v, '$.data.ad.list_id') AS BIGINT) END AS inner_id FROM objs), "
    "reasons AS (SELECT file_name, line_no, CASE WHEN v IS NULL THEN 'malformed' WHEN "
    "(json_type(v, '$.id') IS NOT NULL AND json_type(v, '$.id') <> 'NULL' AND NOT ("
    "json_type(v, '$.id') = 'VARCHAR' OR (json_type(v, '$.id') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(json_extract(v, '$.id') AS BIGINT) IS NOT NULL))) OR "
    + " OR ".join(_sql_mistyped(f"$.data.ad.{n}", t.simpleString()) for n, t in EXTENDED_AD_FIELDS)
    + " THEN 'type_mismatch' "
    "WHEN json_type(v, '$.id') IS NULL OR json_type(v, '$.id') = 'NULL' THEN 'missing_id' "
    "WHEN coalesce(json_type(v, '$.data.ad'), '') <> 'OBJECT' THEN 'missing_ad' "
    "WHEN inner_id IS NULL OR id_value IS NULL OR inner_id <> id_value THEN 'id_mismatch' "
    "END AS reason FROM ids) "
    "SELECT file_name, line_no, reason IS NULL AS good, reason FROM reasons")


_SQL_LIST_TIME = ("CASE WHEN json_type(v, '$.data.ad.list_time') IN ('BIGINT', 'UBIGINT') "
                  "THEN TRY_CAST(json_extract(v, '$.data.ad.list_time') AS BIGINT) END")

LANDING_FILE_STATS_SQL = (
    "WITH q AS (" + QUARANTINE_RECORDS_SQL + "), "
    "l AS (SELECT file_name, line_no, file_time, value, "
    f"regexp_full_match(value, '{_SQL_WHITE_SPACE}*') AS blank FROM landing_lines), "
    "t AS (SELECT l.file_name, l.file_time, l.blank, q.good, "
    "CASE WHEN q.good THEN l.value END AS v FROM l LEFT JOIN q USING (file_name, line_no)), "
    "u AS (SELECT *, " + _SQL_LIST_TIME + " AS lt FROM t) "
    "SELECT file_name, min(file_time) AS file_time, count(*) AS n_lines, "
    "count(*) FILTER (WHERE blank) AS n_blank, count(*) FILTER (WHERE good) AS n_good, "
    "count(*) FILTER (WHERE NOT good) AS n_rejected, min(lt) AS min_list_time, "
    "max(lt) AS max_list_time FROM u GROUP BY file_name")

LATE_ROW_COUNTS_SQL = (
    "WITH lines AS (SELECT file_name, file_time, CASE WHEN json_valid(value) "
    "AND json_type(value) = 'OBJECT' THEN value END AS v FROM landing_lines "
    f"WHERE NOT regexp_full_match(value, '{_SQL_WHITE_SPACE}*')), "
    "rows AS (SELECT file_name, file_time, " + _SQL_LIST_TIME + " AS lt FROM lines), "
    "files AS (SELECT file_name, min(file_time) AS ft, max(lt) AS mx FROM rows GROUP BY file_name), "
    "marks AS (SELECT file_name, max(mx) OVER (ORDER BY ft, file_name ROWS BETWEEN UNBOUNDED "
    "PRECEDING AND 1 PRECEDING) - 86400000 AS wm FROM files) "
    "SELECT f.file_name, count(r.file_name) AS n_rows, "
    "count(*) FILTER (WHERE r.file_name IS NOT NULL AND lt IS NULL) AS n_no_time, "
    "count(*) FILTER (WHERE lt < wm) AS n_late FROM (SELECT DISTINCT file_name FROM landing_lines) f "
    "LEFT JOIN rows r ON r.file_name = f.file_name LEFT JOIN marks m ON m.file_name = f.file_name "
    "GROUP BY f.file_name")


def non_blank(lines: DataFrame, value: str = "value") -> DataFrame:
    return lines.where(~is_blank(F.col(value)))


def _parsed(lines: DataFrame, value: str) -> DataFrame:
    """Non-blank lines with ``_v`` (the line if it is one JSON object), ``_id`` (its id
    value) and ``_ad`` (its ``data.ad`` object as a struct of values, NULL unless an
    object). Each line is parsed once."""
    names = [n for n, _ in EXTENDED_AD_FIELDS]
    parsed = J.computed_once(non_blank(lines, value), _json=J.parse(F.col(value)))
    objects = J.computed_once(parsed, _v=F.when(J.is_object_text(F.col(value), F.col("_json")), F.col("_json"))).drop("_json")
    return J.computed_once(objects, _id=J.node(F.col("_v"), "$.id"), _ad=J.object_fields(F.col("_v"), AD, names))


def _typed_fields(fields) -> list[Column]:
    return [J.typed_value(F.col("_ad")[name], dtype).alias(name) for name, dtype in fields]


def typed_envelope(lines: DataFrame, value: str = "value", fields=EXTENDED_AD_FIELDS,
                   keep=()) -> DataFrame:
    """Lenient reading: ``envelope_id`` (id as text) plus the typed ``ad`` fields."""
    return _parsed(lines, value).select(
        *keep, J.id_text_value(F.col("_id")).alias("envelope_id"), *_typed_fields(fields))


def core_envelope(lines: DataFrame, value: str = "value", keep=()) -> DataFrame:
    return typed_envelope(lines, value, CORE_AD_FIELDS, keep)


def validated(lines: DataFrame, value: str = "value", keep=()) -> DataFrame:
    """Strict reading of the non-blank lines: ``good``, ``reason``, the integer envelope id
    ``id_value`` and the typed extended ``ad`` fields."""
    ad = F.col("_ad")
    id_kind = J.value_kind(F.col("_id"))
    id_bad = F.coalesce(id_kind.isNotNull() & (id_kind != F.lit("VOID"))
                        & ~id_kind.isin("STRING", "BIGINT"), F.lit(False))
    any_mistyped = id_bad
    for name, dtype in EXTENDED_AD_FIELDS:
        any_mistyped = any_mistyped | J.mistyped_value(ad[name], dtype)
    id_value = J.integer_value(F.col("_id"))
    inner_id = J.typed_value(ad["list_id"], T.LongType())
    reason = (F.when(F.col("_v").isNull(), F.lit(MALFORMED))
               .when(any_mistyped, F.lit(TYPE_MISMATCH))
               .when(id_kind.isNull() | (id_kind == F.lit("VOID")), F.lit(MISSING_ID))
               .when(ad.isNull(), F.lit(MISSING_AD))
               .when(inner_id.isNull() | id_value.isNull() | (inner_id != id_value),
                     F.lit(ID_MISMATCH)))
    return (_parsed(lines, value)
            .select(*keep, F.col(value), reason.alias("reason"), id_value.alias("id_value"),
                    *_typed_fields(EXTENDED_AD_FIELDS))
            .withColumn("good", F.col("reason").isNull()))


def quarantine_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, good, reason`` for every non-blank landing line."""
    return validated(lines, keep=["file_name", "line_no"]).select(
        "file_name", "line_no", "good", "reason")


def landing_file_stats(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, blank lines, good and rejected lines, posting-time span of
    the good ones. One aggregation keyed by file."""
    checked = validated(lines, keep=["file_name", "file_time"])
    per_file_checked = (checked.groupBy("file_name")
                        .agg(F.count_if(F.col("good")).alias("n_good"),
                             F.count_if(~F.col("good")).alias("n_rejected"),
                             F.min(F.when(F.col("good"), F.col("list_time"))).alias("min_list_time"),
                             F.max(F.when(F.col("good"), F.col("list_time"))).alias("max_list_time")))
    per_file = (lines.groupBy("file_name")
                .agg(F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(is_blank(F.col("value"))).alias("n_blank")))
    out = per_file.join(per_file_checked, "file_name", "left")
    return out.select("file_name", "file_time", "n_lines", "n_blank",
                      F.coalesce("n_good", F.lit(0)).cast("bigint").alias("n_good"),
                      F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
                      "min_list_time", "max_list_time")


def file_watermarks(rows: DataFrame, delay_ms: int = 86_400_000) -> DataFrame:
    """Per file: the watermark it is read under -- the largest event time of all earlier
    files (by file_time, then file_name) minus ``delay_ms``; null for the first file.
    Works on one row per file, so the ordered window only ever sees the file list."""
    per_file = rows.groupBy("file_name").agg(F.min("file_time").alias("file_time"),
                                             F.max("list_time").alias("max_time"))
    earlier = (Window.orderBy("file_time", "file_name")
               .rowsBetween(Window.unboundedPreceding, -1))
    return per_file.select("file_name", "file_time",
                           (F.max("max_time").over(earlier) - F.lit(delay_ms)).alias("watermark"))


def late_row_counts(lines: DataFrame, delay_ms: int = 86_400_000) -> DataFrame:
    """Per landing file: parsed rows, rows without a posting time, and rows behind the
    watermark (event time below the file's watermark). A file of blank lines has no rows."""
    rows = typed_envelope(lines, keep=["file_name", "file_time"])
    marks = file_watermarks(rows, delay_ms).select("file_name", "watermark")
    per_file = (rows.join(marks, "file_name")
                .groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_if(F.col("list_time").isNull()).cast("bigint").alias("n_no_time"),
                     F.count_if(F.col("list_time") < F.col("watermark")).cast("bigint").alias("n_late")))
    return lines.select("file_name").distinct().join(per_file, "file_name", "left").na.fill(
        0, ["n_rows", "n_no_time", "n_late"])
