"""Text quality by a sparse ensemble of rules.

Shallow trees over simple statistics of the text are fitted to labelled rows.
Each path from a root becomes a rule, a conjunction of bounds.  A logistic
regression with lasso penalty weighs the rules and drops most of them, and the
rest become one Spark column expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.llm.staging import stage
from aurum.llm.words import WHITE_SPACE, Words, blocks, text_bytes

#: Name of each statistic, in the order in which ``measure`` returns them.
STATISTICS = [
    "words", "word_length", "upper", "digits", "exclamation", "bars", "symbols", "stops",
    "beyond_ascii", "lines", "repeated_next", "distinct",
]
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "exclamation": b"!", "bars": b"|",
    "symbols": b"#$%&*+/<=>@[]\\^_`{}~", "stops": b".,;:?", "beyond_ascii": bytes(range(128, 256)), "lines": b"\n",
}


def measure(texts: pa.Array) -> np.ndarray:
    """The statistics of each text, one row per statistic; all are 0 for an empty text.

    Counts of characters are shares of the text's bytes, counts of words shares
    of its words; ``words`` is the logarithm of their number plus one.
    """
    raw, at = text_bytes(texts)
    data = np.append(np.frombuffer(raw, np.uint8), np.uint8(0))
    size = np.maximum(np.diff(at), 1)
    out = np.zeros((len(STATISTICS), len(texts)))
    for name, members in _CLASSES.items():
        hit = np.isin(np.arange(256), np.frombuffer(members, np.uint8))[data]
        total = np.append(0, np.cumsum(hit, dtype=np.int64))
        out[STATISTICS.index(name)] = (total[at[1:]] - total[at[:-1]]) / size
    words = Words(texts, WHITE_SPACE)
    count, doc = np.maximum(words.count, 1), np.repeat(np.arange(len(texts)), words.count)
    same = np.zeros(len(doc), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])
    order = np.lexsort((words.hash, doc))
    new = np.ones(len(doc), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (doc[1:] != doc[:-1])
    out[STATISTICS.index("words")] = np.log1p(words.count)
    out[STATISTICS.index("word_length")] = np.bincount(doc, words.end - words.start, len(texts)) / count
    out[STATISTICS.index("repeated_next")] = np.bincount(doc, same, len(texts)) / count
    out[STATISTICS.index("distinct")] = np.bincount(doc, new, len(texts)) / count
    return out


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    rows = [measure(texts.slice(a, b - a)).T for a, b in blocks(texts)]
    flat = np.concatenate(rows).ravel() if rows else np.empty(0)
    return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, len(STATISTICS), dtype=np.int32), flat)


#: Bounds of a rule by statistic: above the first, at most the second.
Rule = tuple[tuple[int, float, float], ...]


def applies(rule: Rule, values: Column) -> Column:
    tests = []
    for k, low, high in rule:
        tests += [values[k] > low] * (low > -np.inf) + [values[k] <= high] * (high < np.inf)
    return reduce(and_, tests)


@dataclass
class RuleModel:
    intercept: float = 0.0
    rules: list[tuple[float, Rule]] = field(default_factory=list)

    def score(self, values: Column) -> Column:
        """Chance of label 1, from 0 to 1, given the column of statistics."""
        total = reduce(lambda a, r: a + F.when(applies(r[1], values), r[0]).otherwise(0.0), self.rules, F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(node, bounds: dict[int, tuple[float, float]] | None = None) -> list[Rule]:
    """A rule for each node below the root of a fitted tree."""
    bounds = bounds or {}
    out = [tuple((k, *v) for k, v in sorted(bounds.items()))] if bounds else []
    if node.subtreeDepth() == 0:
        return out
    k, cut = node.split().featureIndex(), node.split().threshold()
    low, high = bounds.get(k, (-np.inf, np.inf))
    return out + tree_rules(node.leftChild(), bounds | {k: (low, min(high, cut))}) + tree_rules(node.rightChild(), bounds | {k: (max(low, cut), high)})


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = 20_000, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Fit rules on at most ``sample`` labelled rows, drawn by a hash of their id.

    Rows without id or label teach nothing; an id with several labels counts
    by their mean.  With one label only, the model is a constant.
    """
    known = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(id_col).agg((F.avg(label_col) >= 0.5).cast("double").alias("label"))
    drawn = known.orderBy(F.xxhash64(id_col), id_col).limit(sample)
    rows = docs.select(id_col, F.col(text_col).alias("__text")).join(F.broadcast(drawn), id_col)
    rows = stage(rows.select("label", statistics("__text").alias("values")))
    shares = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    if len(shares) < 2:
        return RuleModel(4.0 if 1.0 in shares else -4.0 if shares else 0.0)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    fitted = forest.fit(rows.select("label", array_to_vector("values").alias("x")))
    rules = sorted({r for t in fitted.trees for r in tree_rules(t._java_obj.rootNode())})
    if not rules:
        return RuleModel(float(np.log(shares[1.0] / shares[0.0])))
    tests = F.array(*[applies(r, F.col("values")).cast("double") for r in rules])
    line = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    lasso = line.fit(rows.select("label", array_to_vector(tests).alias("x")))
    return RuleModel(lasso.intercept, [(float(w), r) for w, r in zip(lasso.coefficients.toArray(), rules) if w])
