"""Market reports over listing tables: counts, prices, volumes and rollups.

Grouping keys are low-cardinality codes and names, so counts and sums are one hash
aggregation with map-side partial aggregation; exact medians come from range-partitioned
ranks (``order_stats.exact_median``) so no group's values gather in one task; the
approximate reports use HyperLogLog++ and Greenwald-Khanna sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions.text import collapse_whitespace, nfc, strip_whitespace
from propflow.operators.listings import (SERVING_SNAPSHOT_SQL, WHITE_SPACE_CLASS, local_date,
                                         serving_snapshot, utc_date_of_millis)
from propflow.operators.order_stats import exact_median, join_on_keys
from propflow.storage import cut_lineage


# The same report in SQL over a table named flat_listings (used to check the plan).
MARKET_SUMMARY_SQL = """
SELECT region, category,
       count(*) AS n_listings,
       CAST(count(*) FILTER (WHERE company_ad) AS BIGINT) AS n_company,
       max(list_time) AS last_list_time
FROM flat_listings
GROUP BY region, category
"""

WEEKLY_LISTING_VOLUME_SQL = """
WITH rows AS (
  SELECT DISTINCT category, list_id, CAST(floor(list_time / 86400000) AS BIGINT) AS day
  FROM flat_listings WHERE list_id IS NOT NULL AND list_time IS NOT NULL),
windows AS (
  SELECT category, list_id, day - k AS start_day FROM rows, range(0, 7) AS t(k))
SELECT category,
       make_timestamp(start_day * 86400000000) AS window_start,
       make_timestamp((start_day + 7) * 86400000000) AS window_end,
       count(DISTINCT list_id) AS n_listings
FROM windows GROUP BY category, start_day
"""

PRICE_CHANGE_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT list_id, list_time, ad_id, price FROM flat_listings
  WHERE list_id IS NOT NULL AND list_time IS NOT NULL AND price IS NOT NULL),
ordered AS (
  SELECT *, lag(price) OVER (PARTITION BY list_id
                             ORDER BY list_time, ad_id NULLS FIRST, price) AS prev_price
  FROM versions)
SELECT list_id, list_time, ad_id, prev_price, price,
       CASE WHEN prev_price <> 0 THEN CAST(price - prev_price AS DOUBLE) / prev_price END AS change
FROM ordered WHERE prev_price IS NOT NULL AND price <> prev_price
"""


DASHBOARD_ROLLUP_SQL = """
SELECT CAST(CASE grouping(r, a) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       r AS region_name, a AS area_name, count(*) AS n_listings,
       avg(CASE WHEN price > 0 THEN price END) AS mean_price
FROM (SELECT nfc_normalize(region_name) AS r, nfc_normalize(area_name) AS a, price
      FROM flat_listings)
GROUP BY ROLLUP (r, a)
"""

PRICE_STATS_SQL = """
SELECT nfc_normalize(region_name) AS region_name, nfc_normalize(area_name) AS area_name, type,
       count(*) AS n_listings, min(price) AS min_price, avg(price) AS mean_price,
       CAST(median(price) AS DOUBLE) AS median_price, max(price) AS max_price
FROM flat_listings WHERE price > 0
GROUP BY 1, 2, 3
"""

WEEKLY_MEDIAN_PRICE_SQL = """
SELECT category, type, CAST(date_trunc('week', make_timestamp(list_time * 1000)) AS DATE) AS week_start,
       count(*) AS n, CAST(median(price) AS DOUBLE) AS median_price
FROM (SELECT DISTINCT list_id, list_time, price, category, type FROM flat_listings
      WHERE list_id IS NOT NULL AND list_time IS NOT NULL AND category IS NOT NULL
        AND type IS NOT NULL AND price > 0)
GROUP BY 1, 2, 3
"""

SELLER_ACTIVITY_SQL = """
WITH rows AS (
  SELECT nullif(regexp_replace(phone, '""" + WHITE_SPACE_CLASS + """+', '', 'g'), '') AS phone, list_id, list_time,
         nullif(trim(regexp_replace(nfc_normalize(account_name), '""" + WHITE_SPACE_CLASS + """+', ' ', 'g')), '') AS name
  FROM flat_listings)
SELECT phone, count(DISTINCT list_id) AS n_listings, count(*) AS n_rows,
       count(DISTINCT name) AS n_names, min(list_time) AS first_list_time,
       max(list_time) AS last_list_time
FROM rows WHERE phone IS NOT NULL GROUP BY phone
"""

TOP_SELLERS_SQL = """
WITH per_seller AS (
  SELECT region, nullif(regexp_replace(phone, '""" + WHITE_SPACE_CLASS + """+', '', 'g'), '') AS phone,
         count(DISTINCT list_id) AS n_listings
  FROM flat_listings WHERE region IS NOT NULL AND list_id IS NOT NULL
  GROUP BY 1, 2 HAVING phone IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY n_listings DESC, phone) AS rank
  FROM per_seller)
SELECT region, CAST(rank AS INTEGER) AS rank, phone, n_listings FROM ranked WHERE rank <= 10
"""

DAILY_NEW_LISTINGS_SQL = """
WITH firsts AS (
  SELECT list_id, min(list_time) AS t FROM flat_listings
  WHERE list_id IS NOT NULL AND list_time IS NOT NULL GROUP BY list_id),
regions AS (
  SELECT f.list_id, f.t, min(l.region) AS region
  FROM firsts f JOIN flat_listings l ON l.list_id = f.list_id AND l.list_time = f.t
  GROUP BY f.list_id, f.t)
SELECT CAST(make_timestamp((t + 7 * 3600000) * 1000) AS DATE) AS listed_date, region,
       count(*) AS n_new
FROM regions GROUP BY 1, 2
"""


# Of rows that tie on posting time and ad id any one may stand; the report does not read descriptions to choose.
PRICE_PER_AREA_STATS_SQL = """
WITH snap AS (""" + SERVING_SNAPSHOT_SQL.replace("body DESC NULLS LAST, ", "") + """)
SELECT nfc_normalize(region_name) AS region_name, nfc_normalize(area_name) AS area_name, category,
       count(*) AS n_listings, median(price / area) AS median_ppa
FROM snap WHERE type = 'sale' AND price > 0 AND area > 0
GROUP BY 1, 2, 3
"""

SELLER_CONCENTRATION_SQL = """
WITH snap AS (""" + SERVING_SNAPSHOT_SQL + """),
per_seller AS (
  SELECT region, nullif(regexp_replace(phone, '""" + WHITE_SPACE_CLASS + """+', '', 'g'), '') AS phone,
         count(*) AS n
  FROM snap WHERE region IS NOT NULL GROUP BY 1, 2 HAVING phone IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY n DESC, phone) AS rank FROM per_seller)
SELECT region, CAST(sum(n) AS BIGINT) AS n_listings, count(*) AS n_sellers,
       sum(CASE WHEN rank <= 10 THEN n ELSE 0 END) / sum(n) AS top_share,
       sum(n * n) / (sum(n) * sum(n)) AS hhi
FROM ranked GROUP BY region
"""

MONTHLY_PRICE_INDEX_SQL = """
WITH versions AS (
  SELECT DISTINCT list_id, list_time, price, area, region_name, area_name FROM flat_listings
  WHERE type = 'sale' AND price > 0 AND area > 0 AND list_id IS NOT NULL AND list_time IS NOT NULL),
monthly AS (
  SELECT nfc_normalize(region_name) AS region_name, nfc_normalize(area_name) AS area_name,
         CAST(date_trunc('month', make_timestamp(list_time * 1000)) AS DATE) AS month,
         count(*) AS n_versions, median(price / area) AS median_ppa
  FROM versions GROUP BY 1, 2, 3)
SELECT *, CASE WHEN lag(median_ppa) OVER w > 0 THEN median_ppa / lag(median_ppa) OVER w - 1.0 END AS change
FROM monthly WINDOW w AS (PARTITION BY region_name, area_name ORDER BY month)
"""


def market_summary(df: DataFrame) -> DataFrame:
    """Per (region, category): rows, rows from businesses, latest posting time."""
    return (df.groupBy("region", "category")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.count_if(F.coalesce(F.col("company_ad"), F.lit(False))).cast("bigint")
                  .alias("n_company"),
                 F.max("list_time").alias("last_list_time")))


def price_stats(flat: DataFrame) -> DataFrame:
    """Price statistics per NFC province, NFC district and offer type (price > 0)."""
    keys = ["region_name", "area_name", "type"]
    priced = cut_lineage(flat.where(F.col("price") > 0)
                         .select(nfc(F.col("region_name")).alias("region_name"),
                                 nfc(F.col("area_name")).alias("area_name"), "type", "price"),
                         "priced")
    stats = (priced.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("n_listings"),
                  F.min("price").alias("min_price"),
                  F.avg("price").alias("mean_price"),
                  F.max("price").alias("max_price")))
    medians = exact_median(priced, keys, "price", "median_price")
    return join_on_keys(stats, medians, keys).select(
        *keys, "n_listings", "min_price", "mean_price", "median_price", "max_price")


def place_dashboard(flat: DataFrame) -> DataFrame:
    """Listings, business listings and mean price per (province, district), per province and overall."""
    named = flat.select(nfc(F.col("region_name")).alias("region_name"),
                        nfc(F.col("area_name")).alias("area_name"), "price", "company_ad")
    out = (named.rollup("region_name", "area_name")
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("n_listings"),
                F.count_if("company_ad").alias("n_company"),
                F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("mean_price")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return out.select(level.cast("int").alias("level"), "region_name", "area_name",
                      "n_listings", "n_company", "mean_price")


def dashboard_rollup(flat: DataFrame) -> DataFrame:
    """Counts and mean price per (province, district), per province and overall."""
    return place_dashboard(flat).drop("n_company")


def daily_new_listings(flat: DataFrame, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """New listings per local day and region: a listing counts on its first posting day,
    in the region of its first posting (smallest non-null region at that time)."""
    first = (flat.where(F.col("list_id").isNotNull() & F.col("list_time").isNotNull())
             .groupBy("list_id")
             .agg(F.min(F.struct("list_time", F.col("region").isNull().alias("no_region"),
                                 "region")).alias("f")))
    return (first.select(local_date(F.timestamp_millis(F.col("f.list_time")), zone)
                         .alias("listed_date"), F.col("f.region").alias("region"))
            .groupBy("listed_date", "region").agg(F.count(F.lit(1)).alias("n_new")))


def weekly_median_price(flat: DataFrame) -> DataFrame:
    """Median price per category, offer type and ISO week (Monday, UTC)."""
    keys = ["category", "type", "week_start"]
    rows = (flat.where(F.col("list_id").isNotNull() & F.col("list_time").isNotNull()
                       & F.col("category").isNotNull() & F.col("type").isNotNull()
                       & (F.col("price") > 0))
            .select("list_id", "list_time", "price", "category", "type").distinct()
            .withColumn("week_start", F.trunc(utc_date_of_millis(F.col("list_time")), "week")))
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    medians = exact_median(rows, keys, "price", "median_price")
    return join_on_keys(counts, medians, keys).select(*keys, "n", "median_price")


def weekly_listing_volume(flat: DataFrame) -> DataFrame:
    """Distinct listings per category in 7-day windows starting at every UTC midnight.

    Each row falls in seven windows; the distinct count is a second aggregation over
    (category, window, list_id), so no group's id set is ever held in one place."""
    rows = (flat.where(F.col("list_id").isNotNull() & F.col("list_time").isNotNull())
            .select("category", "list_id", F.timestamp_millis("list_time").alias("ts")))
    windowed = (rows.select("category", "list_id", F.window("ts", "7 days", "1 day").alias("w"))
                .select("category", "list_id", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"))
                .distinct())
    return (windowed.groupBy("category", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n_listings")))


def price_per_area_stats(flat: DataFrame) -> DataFrame:
    """Median price per square metre of current sale listings per NFC province, NFC district
    and category."""
    keys = ["region_name", "area_name", "category"]
    snap = serving_snapshot(flat.drop("body"))  # the longest column is not needed
    sale = cut_lineage(
        snap.where((F.col("type") == "sale") & (F.col("price") > 0) & (F.col("area") > 0))
        .select(nfc(F.col("region_name")).alias("region_name"),
                nfc(F.col("area_name")).alias("area_name"), "category",
                (F.col("price") / F.col("area")).alias("ppa")), "sale-ppa")
    counts = sale.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_listings"))
    medians = exact_median(sale, keys, "ppa", "median_ppa")
    return join_on_keys(counts, medians, keys).select(*keys, "n_listings", "median_ppa")


def seller_phone(c: Column) -> Column:
    """A seller's phone with every White_Space character removed; blank -> NULL."""
    return strip_whitespace(c)


def approx_distinct_sellers(flat: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct seller phones per region, by a theta sketch of ``2 ** log_entries``
    entries: exact up to that many phones, within about one percent beyond."""
    phones = flat.select("region", seller_phone(F.col("phone")).alias("phone")) \
        .where(F.col("phone").isNotNull())
    sketch = F.theta_sketch_agg("phone", log_entries)
    return phones.groupBy("region").agg(
        F.theta_sketch_estimate(sketch).cast("bigint").alias("n_sellers"))


def approx_price_quantiles(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th/50th/90th price percentiles per (region, type); rank error is at
    most n / accuracy."""
    priced = flat.where(F.col("price") > 0)
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    out = priced.groupBy("region", "type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("region", "type", "n", F.col("q")[0].alias("p10"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def seller_activity(flat: DataFrame) -> DataFrame:
    """Per seller phone: distinct listings, rows, distinct tidy names, posting span."""
    rows = (flat.select(seller_phone(F.col("phone")).alias("phone"), "list_id", "list_time",
                        collapse_whitespace(nfc(F.col("account_name"))).alias("name"))
            .where(F.col("phone").isNotNull()))
    return (rows.groupBy("phone")
            .agg(F.countDistinct("list_id").alias("n_listings"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("name").alias("n_names"),
                 F.min("list_time").alias("first_list_time"),
                 F.max("list_time").alias("last_list_time")))


def top_sellers(flat: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with most distinct listings per region (ties by phone)."""
    per_seller = (flat.select("region", seller_phone(F.col("phone")).alias("phone"), "list_id")
                  .where(F.col("region").isNotNull() & F.col("phone").isNotNull()
                         & F.col("list_id").isNotNull())
                  .distinct()
                  .groupBy("region", "phone").agg(F.count(F.lit(1)).alias("n_listings")))
    order = Window.partitionBy("region").orderBy(F.desc("n_listings"), F.asc("phone"))
    ranked = per_seller.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "region", F.col("rank").cast("int").alias("rank"), "phone", "n_listings")


def price_change_history(flat: DataFrame) -> DataFrame:
    """Each price change between consecutive versions of a listing.

    Versions are ordered by (list_time, ad_id, price) within each (listing, UTC day); the
    first version of a day takes the last price of the listing's previous day with
    versions. So no single task ever holds all versions of one listing, however many
    there are: the only per-listing ordering runs over one row per day."""
    versions = (flat.where(F.col("list_id").isNotNull() & F.col("list_time").isNotNull()
                           & F.col("price").isNotNull())
                .select("list_id", "list_time", "ad_id", "price").distinct()
                .withColumn("day", F.floor(F.col("list_time") / F.lit(86_400_000))))
    within = Window.partitionBy("list_id", "day").orderBy("list_time", "ad_id", "price")
    versions = versions.withColumn("prev_in_day", F.lag("price").over(within))
    last_per_day = (versions.groupBy("list_id", "day")
                    .agg(F.max_by("price", F.struct("list_time", "ad_id", "price")).alias("last")))
    days = Window.partitionBy("list_id").orderBy("day")
    carry = last_per_day.select("list_id", "day", F.lag("last").over(days).alias("prev_day_last"))
    with_prev = (versions.join(carry, ["list_id", "day"])
                 .withColumn("prev_price", F.coalesce("prev_in_day", "prev_day_last")))
    change = F.when(F.col("prev_price") != 0,
                    (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price"))
    return (with_prev.where(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("list_id", "list_time", "ad_id", "prev_price", "price", change.alias("change")))


def seller_concentration(flat: DataFrame, k: int = 10) -> DataFrame:
    """Per region, over current listings with a seller phone: listings, sellers, the share of
    listings held by the ``k`` largest sellers, and the Herfindahl-Hirschman index
    (sum of squared seller shares; 1 means one seller holds everything)."""
    snap = serving_snapshot(flat.drop("body"))  # the longest column is not needed
    per_seller = (snap.select("region", seller_phone(F.col("phone")).alias("phone"))
                  .where(F.col("region").isNotNull() & F.col("phone").isNotNull())
                  .groupBy("region", "phone").agg(F.count(F.lit(1)).alias("n")))
    totals = per_seller.groupBy("region").agg(
        F.sum("n").alias("n_listings"), F.count(F.lit(1)).alias("n_sellers"),
        (F.sum(F.pow("n", F.lit(2.0))) / F.pow(F.sum("n"), F.lit(2.0))).alias("hhi"))
    order = Window.partitionBy("region").orderBy(F.desc("n"), F.asc("phone"))
    top = (per_seller.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
           .groupBy("region").agg(F.sum("n").alias("n_top")))
    return (totals.join(top, "region")
            .select("region", F.col("n_listings").cast("bigint").alias("n_listings"),
                    "n_sellers", (F.col("n_top") / F.col("n_listings")).alias("top_share"),
                    "hhi"))


def monthly_price_index(flat: DataFrame) -> DataFrame:
    """Median asking price per m² of sale listing versions per NFC province, NFC district and
    UTC month, with the change against the district's previous month that has listings."""
    versions = (flat.where((F.col("type") == "sale") & (F.col("price") > 0) & (F.col("area") > 0)
                           & F.col("list_id").isNotNull() & F.col("list_time").isNotNull())
                .select("list_id", "list_time", "price", "area", "region_name", "area_name")
                .distinct())
    keys = ["region_name", "area_name", "month"]
    priced = (versions.select(nfc(F.col("region_name")).alias("region_name"),
                               nfc(F.col("area_name")).alias("area_name"),
                               F.trunc(utc_date_of_millis(F.col("list_time")), "month").alias("month"),
                               (F.col("price") / F.col("area")).alias("ppa")))
    priced = cut_lineage(priced, "monthly-ppa")
    counts = priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_versions"))
    monthly = join_on_keys(counts, exact_median(priced, keys, "ppa", "median_ppa"), keys)
    order = Window.partitionBy("region_name", "area_name").orderBy("month")
    prev = F.lag("median_ppa").over(order)
    return monthly.withColumn("change", F.when(prev > 0, F.col("median_ppa") / prev - 1.0))
