"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all rows that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aurum.llm import contamination, exact, language, near, packing, queries
from aurum.llm.staging import stage
from aurum.sources.tables import table_path


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts in which no language can be told: those without a letter or barely better than a guess."""
    return language.drop_unidentified(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of texts that share 80 % of their shingles."""
    return near.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts of which at least a twentieth repeats test items."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all texts, with their place in sequences of 1024."""
    with open(queries.tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.pack(docs, f.read())


STAGES = [
    ("language", identified_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, folder))
    return docs
