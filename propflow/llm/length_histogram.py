"""Token totals for every context limit from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propflow.llm.arrow_text import slices
from propflow.llm.byte_bpe import default_vocabulary, read_vocabulary, task_encoder
from propflow.storage import cut_lineage

#: Lengths summed in one window; their totals then meet in a much shorter one.
STRIPE = 4096


def token_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """The number of tokens of each row's text (null: none) as ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = task_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                lengths = [len(coder.merge_whole(t or "")) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_totals(lengths: DataFrame) -> DataFrame:
    """Answer length questions for every context limit that some document just fits.

    ``lengths`` holds ``n_tokens``, one row per document. Between two limits of the result the
    answers follow from the row below: no length lies there. An empty input gives no rows.

    Returns per distinct length, as context_limit: documents of that length, documents_within
    (the limit), documents_cut, tokens_total (of all documents), tokens_within (of those that
    fit), tokens_truncated (of all, each cut at the limit) and quantile (share that fits).
    """
    # Written, since it is read twice and each reading would encode all texts.
    counts = cut_lineage(lengths.groupBy("n_tokens").count(), "lengths").withColumn("stripe", F.floor(F.col("n_tokens") / STRIPE))
    counts = counts.withColumn("tokens", F.col("n_tokens") * F.col("count"))
    # Sums over longer documents: of whole stripes behind this one, and inside the stripe.
    behind = Window.orderBy(F.desc("stripe")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("stripe")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stripes = counts.groupBy("stripe").agg(F.sum("count").alias("n"), F.sum("tokens").alias("t")).select(
        "stripe", F.coalesce(F.sum("n").over(behind), F.lit(0)).alias("n_behind"),
        F.coalesce(F.sum("t").over(behind), F.lit(0)).alias("t_behind"),
        F.sum("n").over(everything).alias("n_all"), F.sum("t").over(everything).alias("t_all"))
    inside = Window.partitionBy("stripe").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = counts.join(stripes, "stripe").select(
        "n_tokens", "count", "n_all", "t_all",
        (F.col("n_behind") + F.coalesce(F.sum("count").over(inside), F.lit(0))).alias("cut"),
        (F.col("t_behind") + F.coalesce(F.sum("tokens").over(inside), F.lit(0))).alias("cut_tokens"))
    within = F.col("t_all") - F.col("cut_tokens")
    return longer.select(
        F.col("n_tokens").alias("context_limit"), F.col("count").alias("documents"),
        (F.col("n_all") - F.col("cut")).alias("documents_within"), F.col("cut").alias("documents_cut"),
        F.col("t_all").alias("tokens_total"), within.alias("tokens_within"),
        (within + F.col("cut") * F.col("n_tokens")).alias("tokens_truncated"),
        ((F.col("n_all") - F.col("cut")) / F.col("n_all")).alias("quantile"))


def context_length_totals(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Exact token totals of all documents for every context limit.

    ``vocabulary_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return length_totals(token_lengths(docs, vocabulary_path or default_vocabulary()))
