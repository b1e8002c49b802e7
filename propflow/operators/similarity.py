"""Text similarity between listings: repeated titles, near-identical descriptions, title terms.

Near-duplicate descriptions use MinHash with banding (locality-sensitive hashing):
each description's 3-word shingles are hashed, 128 min-hashes form its signature,
and listings that agree on all 8 hashes of any of 16 bands become candidates.
Candidates are checked with their exact Jaccard similarity, so no reported pair
is below the threshold; a pair at similarity s is a candidate with probability
1 - (1 - s^8)^16 (over 0.999 at s = 0.9, about 0.06 at s = 0.5). Only listings
that share a band bucket are ever paired -- never all listings of a group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions.text import TERM, nfc, strip_whitespace, title_key
from propflow.operators.listings import (NEWEST_THEN_PRICE, NEWEST_THEN_PRICE_SNAPSHOT_SQL,
                                         WHITE_SPACE_CLASS, serving_snapshot)
from propflow.storage import cut_lineage


TOP_SUBJECT_TERMS_SQL = """
WITH snap AS (""" + NEWEST_THEN_PRICE_SNAPSHOT_SQL + """),
terms AS (
  SELECT DISTINCT list_id, category,
         unnest(regexp_extract_all(lower(nfc_normalize(subject)), '[\\p{L}\\p{M}\\p{Nd}]+')) AS term
  FROM snap WHERE category IS NOT NULL AND subject IS NOT NULL),
counts AS (SELECT category, term, count(*) AS n FROM terms GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY n DESC, term) AS rank FROM counts)
SELECT category, CAST(rank AS INTEGER) AS rank, term, n FROM ranked WHERE rank <= 20
"""

DUPLICATE_LISTINGS_SQL = """
WITH snap AS (""" + NEWEST_THEN_PRICE_SNAPSHOT_SQL + """),
keyed AS (
  SELECT nullif(regexp_replace(phone, '""" + WHITE_SPACE_CLASS + """+', '', 'g'), '') AS phone,
         nullif(trim(regexp_replace(lower(nfc_normalize(subject)), '""" + WHITE_SPACE_CLASS + """+', ' ', 'g')), '') AS title,
         list_id
  FROM snap)
SELECT phone, title, list_sort(list(list_id)) AS list_ids, CAST(count(*) AS INTEGER) AS n
FROM keyed WHERE phone IS NOT NULL AND title IS NOT NULL
GROUP BY phone, title HAVING count(*) >= 2
"""


def subject_terms(subject):
    """Distinct terms of a title: maximal runs of letters, marks and digits of its
    NFC lower-case form."""
    return F.array_distinct(F.regexp_extract_all(F.lower(nfc(subject)), F.lit(f"({TERM})"), 1))


def top_subject_terms(flat: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` title terms used by most current listings, per category."""
    snap = serving_snapshot(flat.drop("body"), NEWEST_THEN_PRICE).where(F.col("category").isNotNull())
    counts = (snap.select("category", F.explode(subject_terms(F.col("subject"))).alias("term"))
              .groupBy("category", "term").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("category").orderBy(F.desc("n"), F.asc("term"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "term", "n"))


def duplicate_listings(flat: DataFrame) -> DataFrame:
    """Groups of two or more current listings with the same phone and normalised title."""
    snap = serving_snapshot(flat.drop("body"), NEWEST_THEN_PRICE)
    keyed = (snap.select(strip_whitespace(F.col("phone")).alias("phone"),
                         title_key(F.col("subject")).alias("title"), "list_id")
             .where(F.col("phone").isNotNull() & F.col("title").isNotNull()))
    sizes = (keyed.groupBy("phone", "title").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= 2))
    groups = keyed.join(sizes, ["phone", "title"], "left_semi")
    return (groups.groupBy("phone", "title")
            .agg(F.sort_array(F.collect_list("list_id")).alias("list_ids"))
            .select("phone", "title", "list_ids", F.size("list_ids").cast("int").alias("n")))


def _make_minhash(bands: int, rows: int, min_words: int):
    # Built inside a function so the UDF body travels to executors by value.
    import unicodedata

    import numpy as np
    import regex
    import xxhash

    whitespace = regex.compile(r"\p{White_Space}+")
    n_hashes = bands * rows
    seeds = np.array([xxhash.xxh64_intdigest(str(k)) for k in range(n_hashes)], dtype=np.uint64)
    band_seeds = seeds[:bands] ^ np.uint64(0x9E3779B97F4A7C15)

    def mix(z):
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))

    def one(body):
        if not isinstance(body, str):
            return None
        words = [w for w in whitespace.split(unicodedata.normalize("NFC", body).lower()) if w]
        if len(words) < min_words:
            return None
        hs = np.unique(np.array([xxhash.xxh64_intdigest(" ".join(words[i:i + 3]))
                                 for i in range(len(words) - 2)], dtype=np.uint64))
        with np.errstate(over="ignore"):
            sig = mix(hs[None, :] ^ seeds[:, None]).min(axis=1).reshape(bands, rows)
            keys = band_seeds.copy()
            for j in range(rows):
                keys = mix(keys ^ sig[:, j])
        return {"hs": hs.view(np.int64).tolist(), "bands": keys.view(np.int64).tolist()}

    def minhash(bodies: pd.Series) -> pd.DataFrame:
        out = [one(b) for b in bodies]
        return pd.DataFrame({"hs": [o and o["hs"] for o in out],
                             "bands": [o and o["bands"] for o in out]})

    udf = F.pandas_udf(minhash, T.StructType([
        T.StructField("hs", T.ArrayType(T.LongType())),
        T.StructField("bands", T.ArrayType(T.LongType()))]))
    # Marked non-deterministic only so the optimizer evaluates it once per row instead of
    # once per field read from its result.
    return udf.asNondeterministic()


def near_duplicate_listings(flat: DataFrame, threshold: float = 0.8, bands: int = 16,
                            rows: int = 8, min_words: int = 30) -> DataFrame:
    """Pairs of current listings (``list_id_a < list_id_b`` as text) whose description
    shingle sets have Jaccard similarity of at least ``threshold``.

    Listings with identical shingle sets are collapsed first, so banding, candidate pairs
    and scoring run over distinct descriptions only; scored pairs are then expanded back
    to the listings that carry them (identical descriptions pair at similarity 1).
    Shingles are compared as 64-bit hashes, so the similarity is exact up to hash
    collisions (odds about n^2 / 2^64 for n shingles)."""
    snap = serving_snapshot(flat, NEWEST_THEN_PRICE).select("list_id", "body")
    # Hashing descriptions is CPU work in Python workers: spread it over every core.
    snap = snap.repartition(flat.sparkSession.sparkContext.defaultParallelism * 2, "list_id")
    docs = (snap.select("list_id", _make_minhash(bands, rows, min_words)(F.col("body")).alias("m"))
            .where(F.col("m.hs").isNotNull())
            .select("list_id", F.col("m.hs").alias("hs"), F.col("m.bands").alias("bands"),
                    F.xxhash64(F.col("m.hs")).alias("set_key")))
    docs = cut_lineage(docs, "minhash")
    members = docs.select("set_key", "list_id")
    sets = (docs.groupBy("set_key")
            .agg(F.min_by(F.struct("hs", "bands"), "list_id").alias("s"))
            .select("set_key", "s.hs", "s.bands"))
    buckets = sets.select("set_key", F.posexplode("bands").alias("band", "bucket"))
    a = buckets.select(F.col("set_key").alias("key_a"), "band", "bucket")
    b = buckets.select(F.col("set_key").alias("key_b"), "band", "bucket")
    candidates = (a.join(b, ["band", "bucket"]).where(F.col("key_a") < F.col("key_b"))
                  .select("key_a", "key_b").distinct())
    sa = sets.select(F.col("set_key").alias("key_a"), F.col("hs").alias("hs_a"))
    sb = sets.select(F.col("set_key").alias("key_b"), F.col("hs").alias("hs_b"))
    similar = (candidates.join(sa, "key_a").join(sb, "key_b")
               .select("key_a", "key_b",
                       (F.size(F.array_intersect("hs_a", "hs_b")).cast("double")
                        / F.size(F.array_union("hs_a", "hs_b"))).alias("similarity"))
               .where(F.col("similarity") >= threshold))
    across = (similar
              .join(members.select(F.col("set_key").alias("key_a"), F.col("list_id").alias("x")), "key_a")
              .join(members.select(F.col("set_key").alias("key_b"), F.col("list_id").alias("y")), "key_b")
              .select("x", "y", "similarity"))
    within = (members.select("set_key", F.col("list_id").alias("x"))
              .join(members.select("set_key", F.col("list_id").alias("y")), "set_key")
              .where(F.col("x") < F.col("y"))
              .select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("list_id_a"), F.greatest("x", "y").alias("list_id_b"),
                        "similarity")
