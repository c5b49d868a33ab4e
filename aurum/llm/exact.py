"""Exact deduplication by an exchange of Golomb-coded fingerprints.

Texts count as equal when they are identical after lower-casing A-Z.

1. Each task reads its documents in blocks of a few thousand rows.  For every
   owner, which is a range of fingerprints, a block writes one row: its
   sorted 48-bit fingerprints as Golomb-coded gaps, and the ids behind them.
2. Owners read only the coded lists, and answer each with a bitmap of the
   fingerprints that another block holds too.
3. Rows whose bit is clear, and which have no copy in their own block, are
   unique.  Only the rest is suspect.
4. The texts of suspects are shuffled and compared byte by byte.

A block holds one entry for all its copies of a text, and each task compares
its texts before they are shuffled.  A text that fills a third of the corpus
thus costs one entry per block, and no task gets all its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.staging import keep_rows, stage, text_key
from aurum.llm.words import runs

FINGERPRINT_BITS = 48
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def golomb_encode(values: np.ndarray, bits: int) -> bytes:
    """Gaps of sorted distinct ``values``: quotients by 2^bits in unary, then all remainders."""
    gaps = np.diff(values, prepend=0).astype(np.int64)
    ends = np.cumsum((gaps >> bits) + 1) - 1
    unary = np.ones(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 0
    rest = (gaps[:, None] >> np.arange(bits)) & 1
    return np.packbits(np.concatenate([unary, rest.astype(np.uint8).ravel()])).tobytes()


def golomb_decode(coded: bytes, bits: int, n: int) -> np.ndarray:
    stream = np.unpackbits(np.frombuffer(coded, np.uint8))
    ends = np.flatnonzero(stream == 0)[:n]
    if not len(ends):
        return np.empty(0, np.int64)
    rest = stream[ends[-1] + 1 : ends[-1] + 1 + n * bits].reshape(n, bits).astype(np.int64)
    return np.cumsum((np.diff(ends, prepend=-1) - 1 << bits) + (rest << np.arange(bits)).sum(1))


_ROW = pa.struct([("id", pa.int64()), ("text_key", pa.int64())])
_ENTRY = pa.struct([("place", pa.int32()), ("sha", pa.string()), ("size", pa.int64()), ("rows", pa.list_(_ROW))])
_BLOCKS = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()), ("bits", pa.int32()), ("coded", pa.binary()), ("entries", pa.list_(_ENTRY))])
_BLOCKS_DDL = "block long, owner int, n int, bits int, coded binary, entries array<struct<place:int,sha:string,size:long,rows:array<struct<id:long,text_key:long>>>>"


def _blocks(owners: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            found: dict[tuple[int, str, int], list] = {}
            for row_id, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                data = (text or "").encode().translate(_LOWER)
                sha = hashlib.sha256(data).hexdigest()
                found.setdefault((int(sha[: FINGERPRINT_BITS // 4], 16), sha, len(data)), []).append({"id": row_id, "text_key": key})
            entries = sorted(found)
            prints = np.array([e[0] for e in entries], np.int64)
            owner = prints * owners >> FINGERPRINT_BITS
            out = []
            for o in np.unique(owner).tolist():
                a, b = np.searchsorted(owner, [o, o + 1])
                own, place = np.unique(prints[a:b], return_inverse=True)
                bits = max(0, int(np.log2((1 << FINGERPRINT_BITS) / owners / len(own))))
                low = -(-(o << FINGERPRINT_BITS) // owners)
                rows = [{"place": p, "sha": e[1], "size": e[2], "rows": found[e]} for p, e in zip(place.tolist(), entries[a:b])]
                out.append({"block": block, "owner": o, "n": len(own), "bits": bits, "coded": golomb_encode(own - low, bits), "entries": rows})
            yield pa.RecordBatch.from_pylist(out, _BLOCKS)
            block += 1

    return read


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of an owner, a bitmap of the fingerprints that stand in another list too."""
    for table in runs(batches, ["owner"]):
        rows = table.to_pylist()
        lists = [golomb_decode(r["coded"], r["bits"], r["n"]) for r in rows]
        _, place, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        parts = np.split(count[place] > 1, np.cumsum([len(x) for x in lists])[:-1])
        yield pa.RecordBatch.from_pydict(
            {"block": [r["block"] for r in rows], "owner": [r["owner"] for r in rows], "bitmap": [np.packbits(p).tobytes() for p in parts]},
            pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("bitmap", pa.binary())]),
        )


def _compared(suspects: DataFrame, rows: DataFrame) -> DataFrame:
    """Number of different normalised texts behind each (sha, size) of suspects."""
    upper = "".join(map(chr, range(65, 91)))
    own = suspects.select("sha", "size", F.col("best.id").alias("own_id"), F.col("best.text_key").alias("own_key"))
    texts = rows.join(own, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")))
    normal = F.translate(F.coalesce("text", F.lit("")), upper, upper.lower())
    return texts.select("sha", "size", normal.alias("text")).distinct().groupBy("sha", "size").agg(F.count("*").alias("texts"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owners: int | None = None) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, sha256, and the hash of the raw text.

    ``kept`` marks the row with the largest id of each group of equal texts;
    null ids come last.  Rows that repeat the kept id are marked too if they
    repeat its raw text (``repeated`` is then true).  Null texts count as
    empty.  Should different texts ever have one SHA-256, the job stops with an
    error instead of dropping one.  ``owners`` is the number of fingerprint ranges, by default the
    session's number of shuffle partitions.
    """
    owners = owners or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_key(text_col).alias("text_key"))
    sent = stage(rows.mapInArrow(_blocks(owners), _BLOCKS_DDL))
    lists = sent.select("block", "owner", "n", "bits", "coded").repartition(owners, "owner").sortWithinPartitions("owner")
    bitmaps = lists.mapInArrow(_answer, "block long, owner int, bitmap binary")
    entry = F.explode("entries").alias("e")
    told = sent.join(bitmaps, ["block", "owner"]).select("bitmap", entry)
    octet = F.conv(F.hex(F.expr("substring(bitmap, e.place div 8 + 1, 1)")), 16, 10).cast("int")
    suspect = (F.expr("size(e.rows)") > 1) | (octet.bitwiseAND(F.expr("shiftright(128, e.place % 8)")) > 0)
    best = F.array_max("e.rows")
    told = stage(told.select("e.*", suspect.alias("suspect"), best.alias("best")))
    groups = (
        told.filter("suspect")
        .groupBy("sha", "size")
        .agg(F.max("best").alias("keep"), F.sum(F.size("rows")).alias("group_size"))
    )
    differ = F.raise_error(F.lit("different texts have one SHA-256")).cast("struct<id:bigint,text_key:bigint>")
    groups = groups.join(_compared(told.filter("suspect"), rows), ["sha", "size"]).withColumn("keep", F.when(F.col("texts") == 1, F.col("keep")).otherwise(differ))
    verified = told.filter("suspect").join(groups, ["sha", "size"]).select("sha", "rows", "keep", "group_size")
    unique = told.filter("not suspect").select("sha", "rows", F.col("best").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    out = verified.unionByName(unique).select("sha", "keep", "group_size", F.explode("rows").alias("row"))
    return out.select(
        F.col("row.id").alias("id"),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        F.col("row").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("sha256"),
        F.col("row.text_key").alias("text_key"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = exact_copies(docs, id_col, text_col).filter("kept")
    keys = stage(kept.groupBy("id", "text_key").agg(F.count("*").alias("n")))
    once = keep_rows(docs, keys.filter("n = 1"), id_col, text_col)
    if keys.filter("n > 1").isEmpty():
        return once
    again = keep_rows(docs, keys.filter("n > 1"), id_col, text_col).withColumn("__text", text_key(text_col))
    return once.unionByName(again.dropDuplicates([id_col, "__text"]).drop("__text"))
