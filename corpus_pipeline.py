"""Prepares the documents table for language-model training.

The stages follow each other; each works on all rows that the one before it
kept, and its result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.curriculum import curriculum_mix, in_training_order
from plantpulse.llm.fm_index import test_passages
from plantpulse.llm.language_id import identify_language
from plantpulse.llm.queries import read, tokenized
from plantpulse.llm.simhash import near_unique
from plantpulse.session import work_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told, empty ones among them."""
    found = identify_language(docs, declared=F.col("lang"), host=F.col("source"))
    return found.where("language_id.accepted").drop("language_id")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_unique(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of the benchmark out of the documents; one that has no other text goes."""
    found = test_passages(docs, read(spark, folder, "benchmark"))
    leaks = F.size("leak.spans") > 0
    cut = found.withColumn("text", F.coalesce("leak.rest", "text")).withColumn("n_chars", F.when(leaks, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.where(~leaks | (F.trim("text") != "")).drop("leak")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by their source's share, repeated ones several times, in training order."""
    return in_training_order(curriculum_mix(docs), "position")


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Writes the token files in training order and returns each document's place and checksum in them."""
    return tokenized(spark, docs, "position", remembered=400_000)  # the workers of earlier stages hold memory too


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_test_passages),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``."""
    docs, path = read(spark, folder, "documents"), work_folder(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
