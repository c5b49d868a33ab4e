"""Branch-name standardisation over distinct names.

The flat rule (first contained key) is a cheap expression and runs inline
per row.  The nested rule needs 66 edit distances per name, so it runs once
per distinct name and the small result is joined back.  Store the result before
filtering by place: the optimizer moves such a filter, and with it the rule,
below the grouping by name, where it runs for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.functions import places, text


def flat_places(names: DataFrame, *keep: str) -> DataFrame:
    """(branch_raw, norm, city, region) by the first contained place key, and the columns named in ``keep``."""
    norm = text.flat_branch_norm(F.col("branch_raw"))
    return names.select("branch_raw", norm.alias("norm"), *keep).select(
        "branch_raw", "norm", places.contains_place(F.col("norm")).alias("p"), *keep
    ).select("branch_raw", "norm", "p.city", "p.region", *keep)


def nested_matches(names: DataFrame, *keep: str) -> DataFrame:
    """(branch_raw, norm, best_key, score) by edit-distance similarity, and the columns named in ``keep``."""
    norm = text.nested_branch_norm(F.col("branch_raw"))
    # Names are few bytes but much work, so they are spread by number, not by size.
    tasks = 2 * names.sparkSession.sparkContext.defaultParallelism
    return (
        names.repartition(tasks, "branch_raw").select("branch_raw", norm.alias("norm"), *keep)
        .select("branch_raw", "norm", places.best_place(F.col("norm")).alias("b"), *keep)
        .select("branch_raw", "norm", "b.best_key", "b.score", *keep)
    )


def nested_places(names: DataFrame, *keep: str, min_similarity: float = 0.0) -> DataFrame:
    """(branch_raw, norm, best_key, score, city, region, rule), and the columns named in ``keep``."""
    m = nested_matches(names, *keep)
    s = places.standardise(F.col("norm"), F.col("score"), F.col("best_key"), min_similarity)
    return m.withColumn("s", s).select(
        "branch_raw", "norm", "best_key", "score", "s.city", "s.region", "s.rule", *keep
    )
