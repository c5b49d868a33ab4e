"""Intermediate tables in the cluster's shared folder, and filters by row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.plans.warehouse import shared_scratch


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    A later step then reads fixed rows instead of computing them again, also
    after an executor is lost, and the optimizer knows the table's size.
    """
    path = shared_scratch(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str) -> Column:
    """64-bit hash of a text column; null counts as empty."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, keys: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose (id, text hash) stands in ``keys(id, text_key)``; ids may be null."""
    keys = keys.select(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (text_key(text_col) == F.col("__key"))
    return docs.join(keys, same, "left_semi")
