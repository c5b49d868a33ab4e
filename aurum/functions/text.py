"""Branch-name normalisation and edit-distance similarity."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from aurum.functions.parse import java_trim


def flat_branch_norm(c: Column) -> Column:
    """Flat branch key: trim, collapse white space runs, lower-case.

    Only space, tab, newline, CR, vertical tab and form feed collapse; a
    no-break space stays.  NULL counts as the empty name.
    """
    t = java_trim(F.coalesce(c, F.lit("")))
    return F.lower(F.regexp_replace(t, "[ \t\n\r\u000b\f]+", " "))


def nested_branch_norm(c: Column) -> Column:
    """Nested branch key: trim and lower-case, inner white space untouched."""
    return F.lower(java_trim(F.coalesce(c, F.lit(""))))


def capitalise_words(c: Column) -> Column:
    """Upper-case the first letter of each space-separated word."""
    return F.array_join(
        F.transform(
            F.split(c, " "),
            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)),
        ),
        " ",
    )


def similarity(a: Column, key: str) -> Column:
    """1 - levenshtein / longer length, counted in code points.

    Both empty gives 1, exactly one empty gives 0.  ``key`` is a constant.
    """
    la = F.length(a)
    lk = len(key)
    if lk == 0:
        return F.when(la == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    dist = F.levenshtein(a, F.lit(key))
    return F.when(la == 0, F.lit(0.0)).otherwise(
        1.0 - dist.cast("double") / F.greatest(la, F.lit(lk)).cast("double")
    )


def _nfc_lower_collapse(names: pd.Series) -> pd.Series:

    def fold(x):
        if x is None:
            return None
        t = unicodedata.normalize("NFC", x).lower()
        return " ".join(t.split())

    return pd.Series([fold(x) for x in names], dtype=object)


def fold_name(c: Column) -> Column:
    """Name folded for variant detection: NFC, lower-case, white space runs
    (no-break space included) collapsed to one space, trimmed.

    Spark has no Unicode normalisation function, so this is an Arrow-batched
    pandas UDF; apply it to distinct names only.
    """
    return F.pandas_udf(_nfc_lower_collapse, "string")(c)
