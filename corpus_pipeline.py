"""Prepare a table of documents for training: five stages, each over all that the one before kept.

Every stage is a function of (spark, docs, folder of the tables). `run` writes the result of each as
Parquet in the shared scratch folder and hands it to the next, so a lost executor never sends the
work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm import bpe, decontaminate, language, line_dedup, near_dedup, queries
from deskroute.sources.tables import fresh_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language; the languages are learnt from the documents' labels."""
    return language.keep_identified(docs, queries.language_trees(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that repeat an earlier document, and bring n_chars up to date."""
    cut = line_dedup.dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return decontaminate.remove_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return bpe.encode(docs, with_decoded=True).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("tokenized", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one wrote."""
    docs, folder = queries.read(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
