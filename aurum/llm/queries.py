"""One function per operation, run over the tables of a folder.

Each takes (spark, folder) and returns one row per document or page.  A row's
fold is the CRC-32 of its id, as text, by a modulus; one fold is never learned
from, so that results on it show how well an operation does on new text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum.llm import contamination, divergence, exact, language, near, neighbours, packing, pages, privacy, quality, scoring, sharding
from aurum.plans.warehouse import shared_scratch
from aurum.sources.tables import table_path

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def fold(modulus: int, id_col: str = "doc_id") -> Column:
    """CRC-32 of the id as text, modulo ``modulus``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % modulus


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by weighted rules: doc_id, held_out, score, predicted."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    model = quality.train(docs, labels.filter(fold(4) != 2))
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), quality.statistics("text").alias("values"))
    scored = scored.select("doc_id", "held_out", model.score(F.col("values")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 40 shards of nearly equal bytes over virtual slots."""
    rows = sharding.shard_rows(_table(spark, folder, "documents"), SHARDS, shared_scratch(spark, "slot_map"))
    return rows.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats test items, and which."""
    found = contamination.find_benchmark(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hits = F.col("benchmark_hits")
    return found.select(
        "doc_id", hits["n_words"].alias("n_words"), contamination.hit_words().alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"), contamination.contaminated().alias("contaminated"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a subword lattice, beside word frequencies."""
    out = scoring.score_texts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), fold(7) != 2)
    return out.select(F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "mixed_score")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A-Z; the largest id stays."""
    out = exact.exact_copies(_table(spark, folder, "documents"))
    return out.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as tokens in sequences of 1024: one row per piece with its place."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        out = packing.pack(_table(spark, folder, "documents"), f.read(), keep_ids=False)
    return out.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and terms beside it that give it away."""
    out = privacy.find_personal(_table(spark, folder, "documents"))
    count = lambda i: F.size(F.filter("spans", lambda x: x["kind"] == i)).cast("long")
    base = F.filter("spans", lambda x: x["kind"] < len(privacy.PATTERNS))
    return out.select(
        F.col("id").alias("doc_id"), *[count(i).alias(f"n_{k}") for i, k in enumerate(privacy.PATTERNS)],
        F.sha2(privacy.span_text(base), 256).alias("base_sha256"), privacy.span_text(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85 % of their five-word shingles, as components."""
    out = near.near_copies(_table(spark, folder, "documents"), percent=85)
    same = F.col("id").eqNullSafe(F.col("component_id"))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", same.alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; ``und`` for texts without a letter."""
    docs = _table(spark, folder, "documents")
    predict = language.predictor(language.train(docs.filter(fold(3) != 1)))
    out = docs.select("doc_id", (fold(3) == 1).alias("held_out"), predict("text").alias("found"))
    return out.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, without menus, adverts and the like."""
    out = _table(spark, folder, "pages").select("page_id", "url", pages.extract("html").alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found among all."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return divergence.divergence(_table(spark, folder, "documents"))
