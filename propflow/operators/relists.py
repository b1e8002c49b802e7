"""Listings that left the site and came back under a new id.

A relisted property keeps its seller's phone and nearly its description. Only different texts of one
phone are compared, and only those that share one of their rarest shingles (enough of them that no
similar pair is missed). Which of the earlier listings with such a text was the last one is then a
matter of sorting by time, so a text that was posted very often costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propflow.functions import json_values as J
from propflow.functions.outcomes import OK, is_gone, with_outcome
from propflow.functions.text import WHITESPACE_RUN, nfc, strip_whitespace
from propflow.storage import Workspace

#: Words that make a shingle, and the similarity (shared shingles of all) from which texts match.
SHINGLE_WORDS = 3
SIMILAR_PERCENT = 80


def listing_spans(responses: DataFrame) -> DataFrame:
    """Per listing: when it was last seen and then found gone, when it was posted, its phone and text.

    ``responses`` are repeated answers for listings, ordered by fetched_at and then fetch_id. Phone
    (without white space) and body come from the last document that holds both as text, reposted_at
    is the earliest posting time of all documents."""
    ad = J.object_fields(J.parse(F.col("payload")), "$.ad", ["phone", "body", "list_time"])
    seen = with_outcome(responses).where(F.col("outcome") == OK).withColumn("ad", ad).select(
        "list_id", F.struct("fetched_at", "fetch_id").alias("at"),
        J.typed_value(F.col("ad.phone"), T.StringType()).alias("phone"),
        J.typed_value(F.col("ad.body"), T.StringType()).alias("body"),
        J.typed_value(F.col("ad.list_time"), T.LongType()).alias("list_time"))
    both = F.col("phone").isNotNull() & F.col("body").isNotNull()
    spans = seen.groupBy("list_id").agg(
        F.max("at").alias("last"), F.min("list_time").alias("posted"),
        F.max_by(F.struct("phone", "body"), F.when(both, F.col("at"))).alias("text"))
    missing = responses.where(is_gone(F.col("status"), F.col("error"))).select("list_id", F.struct("fetched_at", "fetch_id").alias("gone"))
    gone = (missing.join(spans.select("list_id", "last"), "list_id").where(F.col("gone") > F.col("last"))
            .groupBy("list_id").agg(F.min("gone.fetched_at").alias("gone_at")))
    return spans.join(gone, "list_id", "left").select(
        "list_id", F.col("last.fetched_at").alias("last_seen_at"), "gone_at", F.timestamp_millis("posted").alias("reposted_at"),
        strip_whitespace(F.col("text.phone")).alias("phone"), F.col("text.body").alias("body"))


def _shingles(words: Column) -> Column:
    """The set of all runs of SHINGLE_WORDS words; a shorter text is one item."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE_WORDS), " ")))


def similar_texts(texts: DataFrame, work: Workspace) -> DataFrame:
    """Pairs of different texts of one owner whose shingle sets are similar: text, other, similarity.

    ``texts`` holds owner, text (unique) and shingles. Both directions of a pair are returned."""
    items = texts.select("owner", "text", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = items.groupBy("owner", "shingle").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") > 1)
    rare_first = Window.partitionBy("text").orderBy(F.coalesce("texts", F.lit(1)), "shingle")
    # Two similar sets of n items or more differ in so few that one of each set's first ones is shared.
    needed = F.expr(f"n - (n * {SIMILAR_PERCENT} + 99) div 100 + 1")
    keys = (items.join(shared, ["owner", "shingle"], "left").withColumn("place", F.row_number().over(rare_first))
            .where((F.col("place") <= needed) & F.col("texts").isNotNull()).select("owner", "shingle", "text", "n"))
    keys = work.write(keys, "keys")
    other = keys.select("owner", "shingle", F.col("text").alias("other"), F.col("n").alias("m"))
    near_size = (F.col("n") * 100 >= F.col("m") * SIMILAR_PERCENT) & (F.col("m") * 100 >= F.col("n") * SIMILAR_PERCENT)
    pairs = keys.join(other, ["owner", "shingle"]).where((F.col("text") < F.col("other")) & near_size).select("text", "other").distinct()
    sets = texts.select("text", "shingles")
    both = pairs.join(sets, "text").join(sets.select(F.col("text").alias("other"), F.col("shingles").alias("others")), "other")
    common = both.select("text", "other", F.size(F.array_intersect("shingles", "others")).alias("c"),
                         (F.size("shingles") + F.size("others")).alias("all"))
    found = common.where(F.col("c") * 100 >= (F.col("all") - F.col("c")) * SIMILAR_PERCENT).select(
        "text", "other", (F.col("c") / (F.col("all") - F.col("c"))).alias("similarity"))
    found = work.write(found, "pairs")
    return found.unionByName(found.select(F.col("other").alias("text"), F.col("text").alias("other"), "similarity"))


def relist_detection(responses: DataFrame) -> DataFrame:
    """One row per listing that relists another: that is gone, was last seen before this one was
    posted, and had the same phone and a similar text. Of several, the one seen last (then the largest
    id) counts. Returns both ids, the phone, the three times, the gap in days and the similarity."""
    work = Workspace(responses.sparkSession, "relists")
    spans = listing_spans(responses).where(F.col("phone").isNotNull() & F.col("body").isNotNull())
    words = F.filter(F.split(F.lower(nfc("body")), WHITESPACE_RUN), lambda w: w != "")
    worded = spans.withColumn("words", words).where(F.size("words") > 0)
    listings = work.write(worded.withColumn("joined", F.array_join("words", " ")).withColumn(
        "text", F.sha2(F.concat("phone", F.lit("\n"), "joined"), 256)).drop("body", "words"), "listings")
    texts = listings.groupBy("text").agg(F.first("phone").alias("owner"), F.first("joined").alias("joined"))
    texts = work.write(texts.select("owner", "text", _shingles(F.split("joined", " ")).alias("shingles")), "texts")
    same = texts.select("text", F.col("text").alias("other"), F.lit(1.0).alias("similarity"))
    alike = same.unionByName(similar_texts(texts, work))

    # Each gone listing carries the one seen before it, for new listings that would find themselves.
    old = listings.where(F.col("gone_at").isNotNull()).select(
        F.col("text").alias("other"), F.col("last_seen_at").alias("at"), F.struct("last_seen_at", "list_id", "gone_at").alias("found"))
    by_time = Window.partitionBy("other").orderBy("found")
    old = old.withColumn("before", F.lag("found").over(by_time))
    new = listings.where(F.col("reposted_at").isNotNull()).join(alike, "text").select(
        "other", F.col("reposted_at").alias("at"), F.struct("list_id", "phone", "reposted_at", "similarity").alias("new"))
    # New listings stand before those last seen at the same time, so that they find earlier ones only.
    events = new.unionByName(old, allowMissingColumns=True)
    so_far = (Window.partitionBy("other").orderBy("at", F.col("new").isNull(), "found")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = events.select("new", F.last(F.when(F.col("found").isNotNull(), F.struct("found", "before")), ignorenulls=True)
                         .over(so_far).alias("last")).where(F.col("new").isNotNull())
    match = F.when(F.col("last.found.list_id") == F.col("new.list_id"), F.col("last.before")).otherwise(F.col("last.found"))
    best = (last.withColumn("match", match).where(F.col("match").isNotNull())
            .groupBy(F.col("new.list_id").alias("new_list_id"))
            .agg(F.max(F.struct("match", "new")).alias("r")).select("new_list_id", "r.*"))
    gap = (F.unix_micros("new.reposted_at") - F.unix_micros("match.last_seen_at")) / 86_400_000_000
    return best.select("new_list_id", F.col("match.list_id").alias("old_list_id"), "new.phone", "match.last_seen_at", "match.gone_at",
                       "new.reposted_at", gap.alias("gap_days"), "new.similarity")
