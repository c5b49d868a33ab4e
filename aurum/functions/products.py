"""Purity and category of a product name, by ordered keyword rules.

Each rule set is an ordered literal array of (test, value) walked by a
higher-order function: the first rule whose test holds wins.  This keeps
the expression compact however many rules there are (a CASE chain of this
size outgrows the generated-code limit).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum import schemas as S


def _purity_rules() -> list[tuple[str, str, str]]:
    """(kind, test, value): kind 'rx' is a regex, 'in' a plain substring."""
    rules = [("rx", re.escape(k) + "([^g]|$)", v) for k, v in S.KARAT_PURITY]
    rules += [("in", k, S.PACK_PURITY) for k in S.PACK_KEYS]
    rules += [("in", k, "99.99") for k in S.FINE_9999]
    rules += [("in", k, "99.9") for k in S.FINE_999]
    rules += [("in", k, v) for k, v in S.FINENESS]
    return rules


def _rule_array(rules: list[tuple[str, str, str]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.lit(test).alias("test"), F.lit(value).alias("value"))
            for kind, test, value in rules
        ]
    )


def _first_value(low: Column, rules: list[tuple[str, str, str]]) -> Column:
    hits = F.filter(
        _rule_array(rules),
        lambda r: F.when(r["kind"] == "rx", F.regexp(low, r["test"])).otherwise(F.contains(low, r["test"])),
    )
    return F.get(hits, 0)["value"]


def purity(low: Column) -> Column:
    """Purity text of a lower-cased product name; NULL gives 'Unknown'.

    First rule wins: karat keys (not followed by 'g'), pack keys, 99.99
    marks, 99.9 marks, then the fineness numbers, else 'Unknown'.
    """
    return F.coalesce(_first_value(low, _purity_rules()), F.lit(S.UNKNOWN))


def category(low: Column) -> Column:
    """Category of a lower-cased product name: gold_bar, ring, jewelry, other."""

    def any_of(words):
        out = low.contains(words[0])
        for w in words[1:]:
            out = out | low.contains(w)
        return out

    return (
        F.when(low.isNull(), F.lit(S.NULL_CATEGORY))
        .when(low.contains(S.BAR_MARK) & any_of(S.BAR_SIZES), F.lit("gold_bar"))
        .when(any_of(S.RING_WORDS), F.lit("ring"))
        .when(any_of(S.JEWELRY_WORDS), F.lit("jewelry"))
        .otherwise(F.lit("other"))
    )


def with_rules(df: DataFrame, name_col: str = "type_name", purity_col: str = "purity", category_col: str = "category") -> DataFrame:
    """Add purity and category of ``name_col``."""
    low = F.lower(F.col(name_col))
    return df.withColumn(purity_col, purity(low)).withColumn(category_col, category(low))


# Reference SQL (DuckDB dialect) of the category rule over every product
# name of the inputs, for tests.
TYPE_CATEGORY_SQL = """
WITH names AS (
  SELECT payload.TypeName AS type_name FROM price_records
  UNION SELECT g.gt.name FROM price_docs d, unnest(d.data.locations) AS l(loc), unnest(l.loc.gold_type) AS g(gt)
  UNION SELECT type_name FROM gold_type_dim
)
SELECT type_name,
  CASE WHEN type_name IS NULL THEN 'toher'
       WHEN contains(lower(type_name), 'sjc') AND (contains(lower(type_name), '1l')
            OR contains(lower(type_name), '10l') OR contains(lower(type_name), 'kg')) THEN 'gold_bar'
       WHEN contains(lower(type_name), 'nhẫn') OR contains(lower(type_name), 'chỉ') THEN 'ring'
       WHEN contains(lower(type_name), 'nữ trang') OR contains(lower(type_name), 'trang sức')
            OR contains(lower(type_name), 'pnj') OR contains(lower(type_name), 'doji') THEN 'jewelry'
       ELSE 'other' END AS category
FROM names
"""
