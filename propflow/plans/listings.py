"""Reports over ``flat_listings``, the processed history of flattened listing versions."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from propflow.operators import listings as L
from propflow.operators import market as M
from propflow.operators import models, neighbours, publishing
from propflow.operators import similarity as S
from propflow.sources.tables import read_table

DEFAULT_AS_OF_MS = 1752537600000  # 2025-07-15T00:00Z


def _flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flat_listings")


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings, listings from businesses and latest posting time per (region,
    category); repeated rows count each time, null codes form their own groups."""
    return M.market_summary(_flat(spark, tables_dir))


def price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, mean, median and max asking price (price > 0) per NFC province, NFC
    district and offer type."""
    return M.price_stats(_flat(spark, tables_dir))


def dashboard_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing counts and mean positive price per (province, district) at level 0, per
    province at level 1 and overall at level 2."""
    return M.dashboard_rollup(_flat(spark, tables_dir))


def serving_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version (largest list_time, then ad_id) of every listing id, for a
    keyed serving store."""
    return L.serving_snapshot(_flat(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str,
                   as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """The newest version of every listing posted at or before ``as_of_ms`` (epoch
    milliseconds)."""
    return L.snapshot_as_of(_flat(spark, tables_dir), as_of_ms)


def clean_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with tidy free text, null blanks, null non-positive price and area, and
    a numeric id."""
    return L.clean_listings(_flat(spark, tables_dir))


def dedup_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (list_id, list_time), removing redelivered rows."""
    return L.dedup_listings(_flat(spark, tables_dir))


def derive_columns(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Every row plus the posting instant, its calendar date in ``zone`` and the price
    per m²."""
    return L.derive_columns(_flat(spark, tables_dir), zone)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its text columns in Unicode NFC, so both spellings of a place name
    match."""
    return L.normalize_text(_flat(spark, tables_dir))


def daily_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per first-posting day (Vietnam local time) and region of that first
    posting."""
    return M.daily_new_listings(_flat(spark, tables_dir))


def seller_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seller phone: distinct listings, rows, distinct names used and the posting
    span."""
    return M.seller_activity(_flat(spark, tables_dir))


def top_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten phones with most distinct listings in each region, ranked."""
    return M.top_sellers(_flat(spark, tables_dir))


def price_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change between consecutive versions of a listing, with the relative
    change."""
    return M.price_change_history(_flat(spark, tables_dir))


def weekly_median_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median asking price per category, offer type and ISO week (Monday, UTC)."""
    return M.weekly_median_price(_flat(spark, tables_dir))


def weekly_listing_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listings per category in seven-day windows starting at every UTC
    midnight."""
    return M.weekly_listing_volume(_flat(spark, tables_dir))


def price_per_area_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median price per m² of current sale listings per NFC province, NFC district and
    category."""
    return M.price_per_area_stats(_flat(spark, tables_dir))


def approx_distinct_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct seller phones per region (exact for small regions)."""
    return M.approx_distinct_sellers(_flat(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per (region, offer type), with
    the exact count."""
    return M.approx_price_quantiles(_flat(spark, tables_dir))


def top_subject_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty title words used by most current listings in each category."""
    return S.top_subject_terms(_flat(spark, tables_dir))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more current listings with the same seller phone and normalised
    title."""
    return S.duplicate_listings(_flat(spark, tables_dir))


def near_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of current listings whose descriptions are nearly the same text (reposts
    with small edits)."""
    return S.near_duplicate_listings(_flat(spark, tables_dir))


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted asking price of listings posted from August 2025 on, from a model
    fitted on earlier ones."""
    return models.price_model(_flat(spark, tables_dir))


def company_ad_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that a listing posted from August 2025 on comes from a business, from
    a model fitted on earlier ones."""
    return models.company_ad_classifier(_flat(spark, tables_dir))


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: current listings, sellers, top-ten seller share and Herfindahl-
    Hirschman index."""
    return M.seller_concentration(_flat(spark, tables_dir))


def monthly_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median price per m² of sale versions per province and district, with the
    month-over-month change."""
    return M.monthly_price_index(_flat(spark, tables_dir))


def similar_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every active listing, the five most similarly priced ones of its kind and district."""
    return neighbours.similar_listings(read_table(spark, tables_dir, "flat_listings"))


def publishable_listings(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The listing history for sharing: pseudonyms for sellers, phone numbers in texts masked.

    Keep the secret to give sellers the same pseudonyms in later copies; without one, each copy gets
    a secret of its own that nobody knows."""
    return publishing.publishable_listings(read_table(spark, tables_dir, "flat_listings"), secret or secrets.token_bytes(32))
