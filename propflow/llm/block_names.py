"""Exact duplicates by naming blocks of text.

Texts are cut into blocks of fixed size. Distinct blocks are dealt to partitions and sorted
there, and partition and rank give each an integer name; then adjacent names are paired and the
distinct pairs are named in the same way, until one name is left for each text. Two texts get the same name only if they are equal character
by character: no hash decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm.row_numbers import numbered, without
from propflow.storage import Workspace

BLOCK_CHARACTERS = 4096


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _named(values: DataFrame, work: Workspace, table: str) -> DataFrame:
    """Distinct rows with an integer ``name`` each. Sorted partitions give a repeated task the same
    names, and no text leaves the executors, as it would for a sort of the whole table."""
    ordered = values.distinct().sortWithinPartitions(*values.columns)
    return work.write(ordered.withColumn("name", F.monotonically_increasing_id()), table)


def name_texts(texts: DataFrame, work: Workspace) -> DataFrame:
    """Give each row of (row, text) a ``level`` and ``name`` that it shares with equal texts only."""
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), F.lit(0))
    pieces = texts.select("row", F.posexplode_outer(blocks).alias("at", "block"))
    pieces = work.write(pieces.select("row", F.coalesce("at", F.lit(0)).alias("at"),
                                      F.coalesce("block", F.lit("")).alias("block")), "blocks")
    names = _named(pieces.select("block"), work, "block-names")
    current = work.write(pieces.join(names, "block").select("row", "at", "name"), "names-0")
    work.drop("blocks", "block-names")
    level, done = 0, []
    while True:
        # neighbours side by side; a text's last name may have none
        even = F.col("at") % 2 == 0
        pairs = work.write(current.groupBy("row", F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            F.max("at").alias("last")), f"pairs-{level}")
        single = (F.col("at") == 0) & (F.col("last") == 0)
        ended = pairs.groupBy("row").agg(F.max("last").alias("last"), F.max("at").alias("top"))
        one = ended.where("last = 0").select("row")
        done.append(pairs.where(single).join(one, "row", "left_semi")
                    .select("row", F.lit(level).alias("level"), F.col("left").alias("name")))
        longer = pairs.join(one, "row", "left_anti").select("row", "at", "left", "right")
        if longer.isEmpty():
            break
        names = _named(longer.select("left", "right"), work, f"pair-names-{level}")
        current = longer.join(names, ["left", "right"]).select("row", "at", "name")
        level += 1
    named = done[0]
    for more in done[1:]:
        named = named.union(more)
    return named


def mark_exact_duplicates(docs: DataFrame, in_files: bool = False) -> tuple[DataFrame, DataFrame]:
    """Find rows whose text equals another row's text up to runs of ASCII white space.

    ``docs`` needs doc_id and text. Of equal texts the row with the smallest doc_id stays (null
    ids last; among repeated rows, one). Null texts count as empty. An empty table gives none.
    ``in_files`` saves a copy of the input if it is read straight from files.

    Returns the input rows as ``input``, numbered in ``row``, and per such number: doc_id,
    keep_id, group_size, kept and text_sha256.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    rows = numbered(docs, work, in_files)
    texts = rows.select("row", "input.doc_id", one_space(F.col("input.text")).alias("text"))
    prints = work.write(texts.select("row", "doc_id", F.xxhash64("text").alias("print"),
                                     F.sha2("text", 256).alias("text_sha256")), "prints")
    # A text whose fingerprint occurs once has no equal; all others are named.
    again = prints.groupBy("print").count().where("count > 1").select("print")
    candidates = work.write(prints.join(again, "print", "left_semi").select("row", "doc_id"), "candidates")
    named = name_texts(texts.select("row", "text").join(candidates.select("row"), "row", "left_semi"), work)
    named = work.write(named.join(candidates, "row"), "named")
    groups = named.groupBy("level", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"))
    decided = named.join(groups, ["level", "name"]).select(
        "row", F.col("first.doc_id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size")
    alone = F.col("group_size").isNull()
    return rows, prints.join(decided, "row", "left").select(
        "row", "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """The input without rows whose text already stands in a row with a smaller doc_id."""
    return without(*mark_exact_duplicates(docs, in_files))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with an equal text stays, and how many are equal.

    White space differences do not count. Returns doc_id, keep_id, group_size, kept and
    text_sha256, one row per document, dropped ones too.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mark_exact_duplicates(docs, in_files=True)[1].drop("row")
