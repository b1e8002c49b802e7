"""From raw documents to packed training sequences, one stage after the other.

Each stage reads what the one before wrote. All but the last return the columns of the documents
they got; ``n_chars``, where there is one, follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propflow.llm import block_names, disclosure, near_duplicates, packing, weak_rules
from propflow.llm.byte_bpe import default_vocabulary
from propflow.storage import cut_lineage


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that weakly supervised rules judge bad."""
    return weak_rules.keep_good_texts(docs, in_files=True)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts."""
    return block_names.drop_exact_duplicates(docs, in_files=True)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, in_files=True)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take personal data and the terms that give it away out of the texts."""
    clean = disclosure.sanitise(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else clean


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("sequences", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage but the last is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
