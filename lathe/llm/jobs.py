"""The corpus operators applied to whole tables: ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.llm import (
    decontamination,
    jaccard_join,
    lexical_search,
    licences,
    line_dedup,
    packing,
    phrases,
    quality_rules,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    toxicity,
)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that a document holds, with the number of words edited."""
    return decontamination.find_leaks(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def byte_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = sharding.assign_shards(spark.read.parquet(f"{tables}/documents.parquet"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's measurements, failed rules and the current policy's verdict."""
    judged = quality_rules.ledger(spark.read.parquet(f"{tables}/documents.parquet"))
    judged = judged.withColumns({"base_failed": ~quality_rules.passes("base"), "kept": quality_rules.passes()})
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def section_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.count_section_tokens(spark.read.parquet(f"{tables}/documents.parquet"))


def passages_to_remove(spark: SparkSession, tables: str) -> DataFrame:
    """The documents that repeat passages of earlier ones, and where those passages are."""
    found = repeated_passages.repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", "passages", "first_doc_ids")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, less the lines that repeat an earlier line or nearly do."""
    cleaned = line_dedup.drop_repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return licences.find_licences(docs, licences.train(docs))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and the training sequence that each is packed into.

    Near duplicates never share a sequence.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    groups = simhash.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("group_id"))
    narrow = docs.select("doc_id", "source", F.char_length("text").alias("length"), F.xxhash64("text").alias("copies"))
    # Documents without an id have no group of their own; their exact copies still conflict.
    return packing.pack_documents(
        narrow.join(groups, "doc_id", "left"), cluster=F.coalesce("group_id", "copies"), length=F.col("length")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")

    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language."""
    return phrases.mine_collocations(spark.read.parquet(f"{tables}/documents.parquet"))


def benchmark_rankings(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.rank_documents(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )


def overlapping_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.link_documents(spark.read.parquet(f"{tables}/documents.parquet"))
