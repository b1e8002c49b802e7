"""Row-level operators on flattened listing tables: snapshots, cleaning, derived columns.

A flat listing table has one row per delivered listing version (see
``propflow.schemas.FLAT_COLUMNS``). Versions of one listing share ``list_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propflow.functions.text import collapse_whitespace, nfc
from propflow.schemas import FLAT_COLUMNS, TEXT_COLUMNS

NEWEST = ("list_time", "ad_id")
NEWEST_THEN_PRICE = ("list_time", "ad_id", "price", "area")


_SNAPSHOT_ORDER = ("list_time DESC NULLS LAST, ad_id DESC NULLS LAST, state DESC NULLS LAST, "
                   "type DESC NULLS LAST, account_name DESC NULLS LAST, phone DESC NULLS LAST, "
                   "region DESC NULLS LAST, category DESC NULLS LAST, company_ad DESC NULLS LAST, "
                   "subject DESC NULLS LAST, body DESC NULLS LAST, price DESC NULLS LAST, "
                   "area DESC NULLS LAST, region_name DESC NULLS LAST, area_name DESC NULLS LAST")

# Snapshots in SQL over a table named flat_listings, with the same tie-breaking.
SERVING_SNAPSHOT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY """ + _SNAPSHOT_ORDER + """) AS rn
  FROM flat_listings WHERE list_id IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_AS_OF_SQL = SERVING_SNAPSHOT_SQL.replace(
    "WHERE list_id IS NOT NULL", "WHERE list_id IS NOT NULL AND list_time <= 1752537600000")

# Current listings ordered by posting time, ad id, price and area, then the other columns.
NEWEST_THEN_PRICE_SNAPSHOT_SQL = SERVING_SNAPSHOT_SQL.replace(
    _SNAPSHOT_ORDER,
    "list_time DESC NULLS LAST, ad_id DESC NULLS LAST, price DESC NULLS LAST, area DESC NULLS LAST, "
    "state DESC NULLS LAST, type DESC NULLS LAST, account_name DESC NULLS LAST, "
    "phone DESC NULLS LAST, region DESC NULLS LAST, category DESC NULLS LAST, "
    "company_ad DESC NULLS LAST, subject DESC NULLS LAST, body DESC NULLS LAST, "
    "region_name DESC NULLS LAST, area_name DESC NULLS LAST")

# The Unicode White_Space characters, as a regex class for SQL engines whose \\s is ASCII.
WHITE_SPACE_CLASS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                     "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")


def _collapse_sql(expr: str) -> str:
    return f"nullif(trim(regexp_replace({expr}, '{WHITE_SPACE_CLASS}+', ' ', 'g')), '')"


CLEAN_LISTINGS_SQL = f"""
SELECT CASE WHEN regexp_full_match(list_id, '[0-9]+') THEN TRY_CAST(list_id AS BIGINT) END AS list_id,
       ad_id, list_time, state, type, {_collapse_sql('account_name')} AS account_name, phone, region,
       category, company_ad, {_collapse_sql('subject')} AS subject, {_collapse_sql('body')} AS body,
       CASE WHEN price > 0 THEN price END AS price, CASE WHEN area > 0 THEN area END AS area,
       region_name, area_name
FROM flat_listings
"""

NORMALIZE_TEXT_SQL = """
SELECT list_id, ad_id, list_time, nfc_normalize(state) AS state, nfc_normalize(type) AS type,
       nfc_normalize(account_name) AS account_name, nfc_normalize(phone) AS phone, region, category,
       company_ad, nfc_normalize(subject) AS subject, nfc_normalize(body) AS body, price, area,
       nfc_normalize(region_name) AS region_name, nfc_normalize(area_name) AS area_name
FROM flat_listings
"""

DERIVE_COLUMNS_SQL = """
SELECT *, make_timestamp(list_time * 1000) AS listed_at,
       CAST(make_timestamp(list_time * 1000) AS DATE) AS listed_date,
       CASE WHEN area <> 0 THEN CAST(price AS DOUBLE) / area END AS price_per_area
FROM flat_listings
"""

def latest_per_key(df: DataFrame, key: str = "list_id", order=NEWEST) -> DataFrame:
    """Per non-null ``key``, the row that is largest by ``order`` (nulls lowest).

    Rows still tied are broken by the remaining columns in table order, so the choice
    never depends on partitioning. One ``max`` over a struct: map-side partial
    aggregation keeps a single candidate per key and partition before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = list(order) + rest
    best = (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max(F.struct(*fields)).alias("_row")))
    return best.select(key, *[F.col(f"_row.{c}").alias(c) for c in fields]).select(*df.columns)


def serving_snapshot(flat: DataFrame, order=NEWEST) -> DataFrame:
    """The newest version of every listing id."""
    return latest_per_key(flat, "list_id", order)


def snapshot_as_of(flat: DataFrame, as_of_ms: int) -> DataFrame:
    """The newest version of every listing posted at or before ``as_of_ms``."""
    return latest_per_key(flat.where(F.col("list_time") <= F.lit(as_of_ms)), "list_id")


def clean_listings(flat: DataFrame) -> DataFrame:
    """Tidy free text, null out blanks and impossible numbers, make the id numeric.

    Idempotent: cleaning twice equals cleaning once.
    """
    digits_only = F.col("list_id").rlike(r"^[0-9]+\z")
    fixes: dict[str, Column] = {
        "list_id": F.when(digits_only, F.col("list_id").try_cast("bigint")),
        "subject": collapse_whitespace(F.col("subject")),
        "body": collapse_whitespace(F.col("body")),
        "account_name": collapse_whitespace(F.col("account_name")),
        "price": F.when(F.col("price") > 0, F.col("price")),
        "area": F.when(F.col("area") > 0, F.col("area")),
    }
    return flat.select(*[fixes.get(c, F.col(c)).alias(c) for c in flat.columns])


def dedup_listings(flat: DataFrame) -> DataFrame:
    """One row per (list_id, list_time); nulls are a value of their own."""
    return flat.dropDuplicates(["list_id", "list_time"])


def local_date(instant: Column, zone: str) -> Column:
    """Calendar date of ``instant`` in ``zone``, independent of the session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000_000)).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def derive_columns(flat: DataFrame, zone: str = "UTC", area_column: str = "area") -> DataFrame:
    """Add ``listed_at`` (list_time as epoch milliseconds), ``listed_date`` in ``zone`` and
    ``price_per_area`` (null when price or area is null or area is 0)."""
    listed_at = F.timestamp_millis(F.col("list_time"))
    area = F.col(area_column)
    return (flat
            .withColumn("listed_at", listed_at)
            .withColumn("listed_date", local_date(F.col("listed_at"), zone))
            .withColumn("price_per_area",
                        F.when(area != 0, F.col("price").cast("double") / area)))


def normalize_text(flat: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Text columns in Unicode NFC, nothing else changed."""
    return flat.select(*[nfc(F.col(c)).alias(c) if c in columns else F.col(c)
                         for c in flat.columns])


def flat_columns(df: DataFrame) -> DataFrame:
    return df.select(*FLAT_COLUMNS)
