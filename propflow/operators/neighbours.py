"""The listings nearest in price, for the suggestions on a listing's page.

Only a few listings can be suggested for any price, so each price of a kind keeps its first ids alone.
Prices are numbered in order and cut into blocks that overlap by as many prices as there are
suggestions. Every price then finds its neighbours in its own block, and a district with very many
listings is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propflow.functions.text import nfc
from propflow.storage import Workspace

#: Different prices of one block.
BLOCK_PRICES = 10_000


def current_offers(flat: DataFrame) -> DataFrame:
    """Active listings with a price: list_id, price and ``kind`` (region, district, category, type).

    Of a listing's rows the newest counts, ties broken by the largest values of what is read here."""
    order = ["list_time", "ad_id", "price", "area", "region", "category", "type", "state", "area_name"]
    rows = flat.where(F.col("list_id").isNotNull()).withColumn("area_name", nfc("area_name")).select("list_id", F.struct(*order).alias("row"))
    newest = rows.groupBy("list_id").agg(F.max("row").alias("row")).select("list_id", "row.*")
    kind = ["region", "area_name", "category", "type"]
    complete = newest.where((F.col("state") == "active") & (F.col("price") > 0)).dropna(subset=kind)
    return complete.select("list_id", "price", F.struct(*kind).alias("kind"))


def _numbered(prices: DataFrame, work: Workspace, partitions: int) -> DataFrame:
    """Add each price's place among those of its kind, from 0, without bringing a kind together."""
    ranged = work.write(prices.repartitionByRange(partitions, "kind", "price").withColumn("part", F.spark_partition_id()), "ranged")
    earlier = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("kind", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "kind", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("kind", "part").orderBy("price"))
    return ranged.withColumn("inside", inside).join(before, ["kind", "part"]).select(
        "kind", "price", "ids", (F.col("before") + F.col("inside") - 1).alias("place"))


def similar_listings(flat: DataFrame, k: int = 5, partitions: int | None = None, block: int = BLOCK_PRICES) -> DataFrame:
    """For each active listing the ``k`` others of its kind with the smallest difference in price, ties
    by list_id: list_id, rank (from 1), similar_id, price_gap (the other's price minus its own)."""
    spark = flat.sparkSession
    work = Workspace(spark, "similar-listings")
    offers = work.write(current_offers(flat), "offers")
    first = F.row_number().over(Window.partitionBy("kind", "price").orderBy("list_id"))
    prices = (offers.withColumn("n", first).where(F.col("n") <= k + 1)  # one may be the listing itself
              .groupBy("kind", "price").agg(F.collect_list("list_id").alias("ids")))
    placed = _numbered(prices, work, partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    blocks = F.array_distinct(F.array(*[F.floor((F.col("place") + step) / block) for step in (-k, 0, k)]))
    around = Window.partitionBy("kind", "block").orderBy("place").rowsBetween(-k, k)
    near = (placed.withColumn("block", F.explode(blocks)).withColumn("near", F.collect_list(F.struct("price", "ids")).over(around))
            .where(F.col("block") == F.floor(F.col("place") / block)).select("kind", "price", "near"))
    gap = lambda other: other["price"] - F.col("price")
    others = F.flatten(F.transform("near", lambda p: F.transform(p["ids"], lambda i: F.struct(
        F.abs(gap(p)).alias("apart"), i.alias("similar_id"), gap(p).alias("price_gap")))))
    ranked = F.slice(F.array_sort(F.filter(others, lambda o: o["similar_id"] != F.col("list_id"))), 1, k)
    return (offers.join(near, ["kind", "price"]).select("list_id", F.posexplode(ranked).alias("pos", "other"))
            .select("list_id", (F.col("pos") + 1).cast("int").alias("rank"), "other.similar_id", "other.price_gap"))
