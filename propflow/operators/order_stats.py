"""Exact medians that never gather one group's values in one task.

Spark's exact ``percentile`` merges each group's value -> count map in a single task,
so a group holding a large share of the rows (one province, one busy category) or
nearly unique values (price per m²) would pile up in one place. Here equal values are
counted first, so that round prices weigh no more than others, and the counts are range
partitioned by (group, value): a large group spreads over many partitions in value
order. Per partition and group only a sum travels back; a running sum over those
small sums gives each partition's first rank, and values are ranked only inside the
partitions that hold a group's middle ranks. The median is the middle value, or the
mean of the two middle values for an even count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from propflow.storage import cut_lineage


def _same_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median",
                 partitions: int | None = None) -> DataFrame:
    """``keys..., name``: the exact median of non-null ``value`` per group of ``keys``
    (null keys form groups of their own)."""
    spark = df.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism * 2,
                                int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = (df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    # Written once: the partition numbers must be the same wherever they are read.
    ranged = cut_lineage(
        values.repartitionByRange(n_parts, *[F.col(k).asc_nulls_first() for k in keys], F.col("_v").asc())
        .withColumn("_part", F.spark_partition_id()), "ranked-values")
    counts = ranged.groupBy("_part", *keys).agg(F.sum("_c").alias("_c"))
    order = Window.partitionBy(*keys).orderBy("_part")
    spans = (counts
             .withColumn("_before", F.coalesce(F.sum("_c").over(
                 order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
             .withColumn("_lo", F.floor((F.col("_n") + 1) / 2))
             .withColumn("_hi", F.floor(F.col("_n") / 2) + 1)
             .where(((F.col("_lo") > F.col("_before")) & (F.col("_lo") <= F.col("_before") + F.col("_c")))
                    | ((F.col("_hi") > F.col("_before")) & (F.col("_hi") <= F.col("_before") + F.col("_c"))))
             .drop("_c"))
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    needed = ranged.alias("r").join(
        spans.alias("s"), reduce(lambda a, b: a & b, same, F.col("r._part") == F.col("s._part")))
    local = Window.partitionBy("r._part", *[F.col(f"r.{k}") for k in keys]).orderBy(F.col("r._v"))
    ranked = needed.select(*[F.col(f"r.{k}").alias(k) for k in keys], "_v", "_c", "_lo", "_hi",
                           (F.col("_before") + F.sum("_c").over(local)).alias("_last"))
    holds = lambda rank: (F.col(rank) <= F.col("_last")) & (F.col(rank) > F.col("_last") - F.col("_c"))
    return ranked.where(holds("_lo") | holds("_hi")).groupBy(*keys).agg(
        ((F.max(F.when(holds("_lo"), F.col("_v"))) + F.max(F.when(holds("_hi"), F.col("_v")))) / 2).alias(name))


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two per-group tables on ``keys`` treating null keys as equal."""
    cond = _same_keys(left, right, keys)
    return left.join(right, cond).select(*[left[k] for k in keys],
                                         *[left[c] for c in left.columns if c not in keys],
                                         *[right[c] for c in right.columns if c not in keys])
