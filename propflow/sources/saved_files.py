"""Import routes for the crawler's single-file saves.

The crawler keeps its registry as one indented JSON array of ids and its
document store as one indented JSON object (id -> document). Registries are
split at their commas, stores at the line breaks between their documents, so many
tasks read one file. These are import paths into Parquet, not the working format.
A missing file reads as an empty table; an empty or truncated file fails the job
(it must never look like an empty save).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.functions import json_values as J
from propflow.schemas import REGISTRY_SCHEMA, STORE_SCHEMA

_FAIL_FAST = {"mode": "FAILFAST"}
_BLANKS = " \t\r\n"


def _text(spark: SparkSession, path: str, **options) -> DataFrame | None:
    try:
        return spark.read.text(path, **options)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return None
        raise


def _require(spark: SparkSession, holds: bool, path: str) -> None:
    if not holds:
        spark.range(1).select(F.raise_error(F.lit(f"not a complete JSON save: {path}"))).collect()


def _place() -> Column:
    """Orders the pieces of one file as they stand in it."""
    return F.struct("_metadata.file_block_start", F.monotonically_increasing_id())


def import_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct id of a saved JSON array of ids."""
    text = _text(spark, path, lineSep=",")
    if text is None:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    item = F.btrim("value", F.lit(_BLANKS))
    opens, closes = item.startswith("["), item.endswith("]")
    item = F.btrim(F.regexp_replace(item, r"^\[|\]$", ""), F.lit(_BLANKS))
    parts = text.select(
        item.alias("item"), opens.alias("opens"), closes.alias("closes"), F.octet_length("value").alias("size"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("file_size"),
        _place().alias("place"))
    valid = F.col("item").rlike(r"^(-?(0|[1-9][0-9]*)|null)\z") | ((F.col("item") == "") & F.col("opens") & F.col("closes"))
    # The reader leaves out a comma at the very end, so the sizes tell of it.
    whole = (F.bool_and(valid) & (F.count_if("opens") == 1) & F.min_by("opens", "place")
             & (F.count_if("closes") == 1) & F.max_by("closes", "place")
             & (F.sum("size") + F.count(F.lit(1)) != F.first("file_size")))
    files = parts.groupBy("file").agg(whole.alias("whole")).agg(F.count_if("whole")).first()[0]
    _require(spark, files == len(text.inputFiles()), path)
    ids = parts.where(~F.col("item").isin("", "null")).select(F.col("item").cast("long").alias("list_id"))
    return ids.distinct()


def _whole_stores(text: DataFrame, path: str) -> DataFrame:
    """The entries of stores in any layout, one row per file."""
    # Spark's reader ignores what follows a value, so the text stands before a mark it cannot hold.
    mark = F.xxhash64("value").cast("string")
    pair = F.from_json(F.concat(F.lit("["), "value", F.lit(',{"":"'), mark, F.lit('"}]')),
                       "array<map<string,string>>", _FAIL_FAST)
    broken = F.raise_error(F.lit(f"not a complete JSON save: {path}")).cast("map<string,string>")
    filled = text.where(F.btrim("value", F.lit(_BLANKS)) != "")
    _require(text.sparkSession, filled.count() == len(text.inputFiles()), path)
    checked = filled.select(pair.alias("pair"), mark.alias("mark"))
    return checked.select(F.explode(
        F.when((F.size("pair") == 2) & (F.col("pair")[1][""] == F.col("mark")), F.col("pair")[0])
        .otherwise(broken)).alias("id", "payload"))


def import_store_file(spark: SparkSession, path: str, indent: int = 2) -> DataFrame:
    """One row per key of a saved JSON object; each document kept as its JSON text.

    In a save indented by ``indent`` spaces, only a key of the outer object follows a comma, a line
    break and exactly that many spaces: keys further inside stand deeper, and JSON strings hold no
    line breaks. The file is cut there and read by many tasks. If any piece is not made up of whole
    entries, the save has another layout or is broken; then one task reads each file, and fails if
    it is broken."""
    text = _text(spark, path, lineSep=",\n" + " " * indent + '"')
    if text is None:
        return spark.createDataFrame([], STORE_SCHEMA)
    empty = F.col("value").rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z")
    opens = F.col("value").rlike(r"^[ \t\r\n]*\{[ \t\r]*\n") | empty
    closes = F.col("value").rlike(r"\n\}[ \t\r\n]*\z") | empty
    entries = F.concat(F.when(opens, F.lit("")).otherwise(F.lit('{"')), "value", F.when(closes, F.lit("")).otherwise(F.lit("}")))
    pieces = J.computed_once(
        text.select(entries.alias("entries"), opens.alias("opens"), closes.alias("closes"),
                    F.col("_metadata.file_path").alias("file"), _place().alias("place")),
        parsed=J.parse(F.col("entries")))
    whole = (F.bool_and(J.is_object_text(F.col("entries"), F.col("parsed")))
             & (F.count_if("opens") == 1) & F.min_by("opens", "place")
             & (F.count_if("closes") == 1) & F.max_by("closes", "place"))
    files = pieces.groupBy("file").agg(whole.alias("whole")).agg(F.count_if("whole")).first()[0]
    if files != len(text.inputFiles()):
        return _whole_stores(_text(spark, path, wholetext=True), path)
    return text.select(F.explode(F.from_json(entries, "map<string,string>", _FAIL_FAST)).alias("id", "payload"))


def load_registry(spark: SparkSession, path: str) -> DataFrame:
    """A registry snapshot in Parquet; a missing snapshot is an empty registry."""
    try:
        return spark.read.parquet(path).select("list_id")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        raise
