"""Place resolution of branch names against the fixed 66-key place list.

Both rules are single expressions over the branch key: the list is a
constant, so it is compiled into the expression rather than joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aurum import schemas as S


def _place(city: str, region: str) -> Column:
    return F.struct(F.lit(city).alias("city"), F.lit(region).alias("region"))


def contains_place(norm: Column) -> Column:
    """struct(city, region) of the first place key contained in ``norm``.

    Keys are tried in declared order; no key gives (Unknown, Unknown).  The
    keys are a literal array searched by a higher-order function, which
    keeps the generated code small.
    """
    keys = F.array(
        *[
            F.struct(F.lit(key).alias("key"), F.lit(city).alias("city"), F.lit(region).alias("region"))
            for _, key, city, region in S.PLACES
        ]
    )
    hit = F.get(F.filter(keys, lambda k: norm.contains(k["key"])), 0)
    return F.when(hit.isNull(), _place(S.UNKNOWN, S.UNKNOWN)).otherwise(
        F.struct(hit["city"].alias("city"), hit["region"].alias("region"))
    )


def best_place(norm: Column) -> Column:
    """struct(score, best_key) of the most similar place key.

    Ties go to the earliest key; a best score of 0 gives a NULL key.  The
    66 keys are a literal array walked by a higher-order function, so the
    expression stays small whatever the list length.
    """
    keys = F.array(
        *[F.struct(F.lit(-o).alias("neg_ord"), F.lit(k).alias("key")) for o, k, _, _ in S.PLACES]
    )
    la = F.length(norm)

    def score(k: Column) -> Column:
        lk = F.length(k["key"])
        d = F.levenshtein(norm, k["key"]).cast("double")
        sim = F.when(la == 0, F.lit(0.0)).otherwise(1.0 - d / F.greatest(la, lk).cast("double"))
        return F.struct(sim.alias("score"), k["neg_ord"].alias("neg_ord"), k["key"].alias("key"))

    # One-element array: the distances are computed once, however often the best is read.
    best = F.array(F.array_max(F.transform(keys, score)))
    return F.transform(
        best,
        lambda b: F.struct(b["score"].alias("score"), F.when(b["score"] > 0, b["key"]).alias("best_key")),
    )[0]


_KEY_REGION = {key: region for _, key, _, region in S.PLACES}


def key_region(key: Column) -> Column:
    """Region of a place key (NULL for NULL or unknown keys)."""
    m = F.create_map(*[x for k, r in _KEY_REGION.items() for x in (F.lit(k), F.lit(r))])
    return F.element_at(m, key)


def key_city(key: Column) -> Column:
    """City name of a place key: the key with each word capitalised."""
    m = F.create_map(
        *[x for _, k, city, _ in S.PLACES for x in (F.lit(k), F.lit(city))]
    )
    return F.element_at(m, key)


def standardise(norm: Column, score: Column, best_key: Column, min_similarity: float = 0.0) -> Column:
    """struct(city, region, rule) of a nested branch.

    A close match (score >= 0.75) wins, then region keywords, then the weak
    best match when its score exceeds ``min_similarity``, else Unknown.
    """
    close = score >= S.SIMILARITY_THRESHOLD

    def out(city, region, rule):
        return F.struct(city.alias("city"), region.alias("region"), F.lit(rule).alias("rule"))

    rule = F.when(close, out(key_city(best_key), key_region(best_key), "similar"))
    for words, city, region in S.REGION_KEYWORDS:
        hit = norm.contains(words[0])
        for w in words[1:]:
            hit = hit | norm.contains(w)
        rule = rule.when(hit, out(F.lit(city), F.lit(region), "keyword"))
    rule = rule.when(
        score > F.lit(float(min_similarity)),
        out(key_city(best_key), key_region(best_key), "weak_match"),
    )
    return rule.otherwise(out(F.lit(S.UNKNOWN), F.lit(S.UNKNOWN), "unmatched"))
