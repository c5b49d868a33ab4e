"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a fixed set of pivots,
nearest first.  Vectors that lie close together see them in nearly the same
order.

1. A bounded sample of distinct vectors gives the pivots, each the one
   farthest from those chosen before, so that a dense cluster yields few.
2. Every vector is stored with the place of each pivot in its order.  Within a
   block of vectors, the inverted file of a pivot lists these places.
3. A query adds up over all files how far its own places are from those of
   each vector (the footrule distance).
4. The best tenth of each block, with ties, is ranked again by the distance
   of the vectors themselves.  So is every vector whose footrule distance is
   far below that of unrelated ones, however many copies a vector has.

Blocks of queries meet blocks of vectors, so a task holds one block of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.staging import stage

PIVOTS = 128
#: Distinct vectors from which pivots are chosen.
SAMPLE = 4096
#: Rows of a block, small enough for a pivot's file to stay in a core's cache.
VECTOR_BLOCK, QUERY_BLOCK = 1 << 13, 1 << 15
#: Part of a block that is ranked again, and the least number of vectors.
RERANKED, LEAST_RERANKED = 10, 500
#: Unrelated orders of n pivots are n * n / 3 apart on average; under n * n / 5 all vectors are ranked again.
CLOSE = 5

_NO_ID = np.iinfo(np.int64).max
_FIELDS = ["query", "query_id", "vec_id", "score"]
_FOUND = "query long, query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null nor zero, and all of its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.ChunkedArray, n: int) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks]) if vectors.num_chunks else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).reshape(n, -1)


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct rows, each the farthest from those before it."""
    chosen, apart = [0], np.full(len(vectors), np.inf)
    while True:
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
        if len(chosen) == n or not apart.max() > 0:
            return vectors[chosen]
        chosen.append(int(apart.argmax()))


def places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of each pivot in the order of each vector, from 0 for the nearest."""
    apart = (pivots**2).sum(1) - 2 * vectors.astype(np.float64) @ pivots.T
    order = np.argsort(apart, 1, kind="stable")
    out = np.empty(order.shape, np.uint8)
    np.put_along_axis(out, order, np.arange(len(pivots), dtype=np.uint8)[None], 1)
    return out


def _indexer(pivots: np.ndarray):
    def index(batches):
        for batch in batches:
            own = places(_matrix(pa.chunked_array([batch.column("vector")]), batch.num_rows), pivots) if batch.num_rows else []
            yield batch.append_column("places", pa.array([x.tobytes() for x in own], pa.binary()))

    return index


def _places(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("places").to_pylist()), np.uint8).reshape(table.num_rows, -1).astype(np.int16)


def _searcher(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        n = vectors.num_rows
        if not n or not queries.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64())], _FIELDS)
        out = [[], [], []]
        files = np.ascontiguousarray(_places(vectors).T)
        row, ids = vectors.column("row").to_numpy(), pc.fill_null(vectors.column("id"), _NO_ID).to_numpy()
        data = _matrix(vectors.column("vector"), n).astype(np.float64)
        asked = _matrix(queries.column("vector"), queries.num_rows).astype(np.float64)
        reranked = min(n, max(LEAST_RERANKED, n // RERANKED))
        apart, total = np.empty(n, np.int16), np.empty(n, np.int16)
        for q, (own, at) in enumerate(zip(queries.column("row").to_pylist(), _places(queries))):
            total[:] = 0
            for file, place in zip(files, at):
                np.abs(np.subtract(file, place, out=apart), out=apart)
                total += apart
            limit = max(np.partition(total, reranked - 1)[reranked - 1], len(files) ** 2 // CLOSE)
            near = np.flatnonzero((total <= limit) & (row != own))
            score = np.sqrt(((data[near] - asked[q]) ** 2).sum(1))
            if len(near) > k:
                best = score <= np.partition(score, k - 1)[k - 1]
                near, score = near[best], score[best]
            first = np.lexsort((ids[near], score))[:k]
            out[0].append(np.full(len(first), q))
            out[1].append(ids[near[first]])
            out[2].append(score[first])
        which, found, score = (np.concatenate(x) if x else np.empty(0, np.int64) for x in out)
        asked = queries.take(pa.array(which, pa.int64()))
        found = pa.array(found, pa.int64(), mask=found == _NO_ID)
        return pa.table([asked.column("row"), asked.column("id"), found, pa.array(score, pa.float64())], _FIELDS)

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row for which ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance;
    ties go to the smaller id, and null ids come last.  With fewer other rows,
    all are returned.  Vectors that are null or zero, or hold a null or
    non-finite component, take no part; neither do those whose length isn't
    the most common one.  Rows that repeat an id or a vector count as rows of
    their own.
    """
    spark = vectors.sparkSession
    asked = F.coalesce(is_query, F.lit(False)).alias("asked")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), asked).filter(usable(F.col("vector")))
    rows = stage(rows.withColumns({"row": F.monotonically_increasing_id(), "key": F.xxhash64("vector"), "size": F.size("vector")}))
    sizes = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.col("size") == sizes["size"])
    sample = rows.groupBy("key").agg(F.min("row").alias("row")).orderBy("key").limit(SAMPLE)
    sample = rows.join(F.broadcast(sample.select("row")), "row", "left_semi").orderBy("key", "row").select("vector").collect()
    pivots = choose_pivots(np.array([r[0] for r in sample], np.float64), PIVOTS)
    vector_type = rows.schema["vector"].dataType.simpleString()
    index = stage(
        rows.select("row", "id", "asked", "vector").mapInArrow(_indexer(pivots), f"row long, id long, asked boolean, vector {vector_type}, places binary")
    )
    n, asking = index.agg(F.count("*"), F.count_if("asked")).first()
    vector_blocks, query_blocks = -(-n // VECTOR_BLOCK), -(-asking // QUERY_BLOCK) or 1

    def cells(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("row"), F.lit(own_blocks)).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        # Both sides come from one table; Spark needs new columns to tell them apart in a cogroup.
        values = [F.col(c).alias(c) for c in ("row", "id", "vector", "places")]
        return df.select(*values, block.alias(own), others.alias(other)).groupBy("vector_block", "query_block")

    posted = cells(index, "vector_block", vector_blocks, "query_block", query_blocks)
    queries = cells(index.filter("asked"), "query_block", query_blocks, "vector_block", vector_blocks)
    found = posted.cogroup(queries).applyInArrow(_searcher(k), _FOUND)
    order = Window.partitionBy("query").orderBy("score", F.asc_nulls_last("vec_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
