"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with the same columns; the last returns the sequences' contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm import decontamination, line_dedup, packing, quality_rules, simhash
from lathe.workspace import cut_lineage, release


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject the documents that fail the current quality policy."""
    return quality_rules.keep_passing(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that an earlier line repeats, and count characters anew."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject the documents that hold a benchmark item."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; a stage's files go once the next stage has read them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = None
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables))
        if kept is not None:
            release(kept)
        kept = docs
    return docs
