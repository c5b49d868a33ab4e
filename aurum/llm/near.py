"""Near-duplicate detection with b-bit MinHash.

Texts are sets of distinct word shingles, and two are linked when their
Jaccard similarity reaches a threshold.

1. Each text gets 96 minima.  24 bands of four minima give candidates, and the
   low two bits of each minimum are packed into a signature of 24 bytes.
2. Texts with equal sets form one class, of which only one row goes on.
3. Classes that share a band are grouped under the least class of that band.
   Within a group, similarity is estimated by counting equal bit pairs, less
   the share that agrees by chance.  Pairs near the threshold or above are
   confirmed on their full sets, but only while they are not connected yet.
4. Links are joined into components.

A pair at the threshold of 0.8 is missed with a chance of 3 in a million.
Groups of more than ``GROUP_SHINGLES`` shingles are cut into blocks, and each
pair of blocks is a task of its own, so no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.components import components
from aurum.llm.staging import keep_rows, stage, text_key
from aurum.llm.words import WHITE_SPACE, Words, blocks, mix, runs, shingles

BANDS, BAND = 24, 4
MINIMA = BANDS * BAND
GROUP_SHINGLES = 1 << 21
#: Bytes kept of each 8-byte shingle hash in a stored set.
SHINGLE_BYTES = 5
#: A table of that many nodes (8 bytes each) may be broadcast.
BROADCAST_NODES = 1 << 20
#: Five standard deviations of an estimate from 96 bit pairs.
MARGIN = 0.22

_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNED = pa.schema([("id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("bits", pa.binary()), ("shingles", pa.binary())])
_SIGNED_DDL = "id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, bits binary, shingles binary"


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                ids, at = shingles(Words(part.column(1), WHITE_SPACE), size)
                n, full = np.diff(at), np.flatnonzero(np.diff(at))
                least = np.zeros((len(n), MINIMA), np.uint64)
                sets = np.zeros((2, len(n)), np.uint64)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        least[full, k] = np.minimum.reduceat(ids * factor, at[full])
                    sets[0, full] = np.add.reduceat(ids, at[full])
                    sets[1, full] = np.add.reduceat(mix(ids), at[full])
                least = mix(least)
                keys = least.reshape(len(n), BANDS, BAND) * _FACTORS[:BAND]
                keys = mix(keys.sum(2) + _FACTORS[:BANDS]).view(np.int64)
                low = np.stack([least & np.uint64(1), least >> np.uint64(1) & np.uint64(1)], 1).astype(np.uint8)
                bits = np.packbits(low, axis=2).reshape(len(n), -1)
                stored = ids.view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes()
                cuts = (at * SHINGLE_BYTES).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), part.column(2), pa.array(n), pa.array(sets[0].view(np.int64)), pa.array(sets[1].view(np.int64)),
                        pa.array([keys[i] if n[i] else [] for i in range(len(n))], pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in bits], pa.binary()),
                        pa.array([stored[x:y] for x, y in zip(cuts[:-1], cuts[1:])], pa.binary()),
                    ],
                    schema=_SIGNED,
                )

    return sign


def estimate(bits: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures: the share of equal bit pairs, less what agrees by chance."""
    differ = bits ^ other
    half = differ.shape[-1] // 2
    apart = np.bitwise_count(differ[..., :half] | differ[..., half:]).sum(-1)
    return 1 - apart / MINIMA / 0.75


def _linker(percent: int):
    """Links that connect each group as all its pairs of enough similarity would."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["leader", "low", "high"]):
            node = table.column("node").to_numpy()
            bits = np.frombuffer(b"".join(table.column("bits").to_pylist()), np.uint8).reshape(len(node), -1)
            size = table.column("n_shingles").to_numpy()
            raw = np.frombuffer(b"".join(table.column("shingles").to_pylist()), np.uint8).reshape(-1, SHINGLE_BYTES)
            codes = np.zeros((len(raw), 8), np.uint8)
            codes[:, :SHINGLE_BYTES] = raw
            _, codes = np.unique(codes.view(np.uint64).ravel(), return_inverse=True)
            at = np.append(0, np.cumsum(size))
            mark = np.zeros(int(codes.max()) + 1, np.uint8)
            label = np.arange(len(node))
            out = []
            for i in range(len(node) - 1):
                near = i + 1 + np.flatnonzero(label[i + 1 :] != label[i])
                near = near[100 * np.minimum(size[near], size[i]) >= percent * np.maximum(size[near], size[i])]
                near = near[estimate(bits[near], bits[i]) >= percent / 100 - MARGIN]
                if not len(near):
                    continue
                own = codes[at[i] : at[i + 1]]
                mark[own] = 1
                if len(near) * 8 < len(node):
                    both = np.array([int(mark[codes[at[j] : at[j + 1]]].sum(dtype=np.int64)) for j in near])
                else:
                    both = np.add.reduceat(mark[codes], at[:-1], dtype=np.int64)[near]
                mark[own] = 0
                for j in near[100 * both >= percent * (size[near] + size[i] - both)]:
                    if label[j] != label[i]:
                        out.append((node[i], node[j]))
                        label[label == label[j]] = label[i]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    return link


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, size: int = 5) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id, component, row, text_key.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` similarity; ``component`` names the component itself, as
    ids may repeat or be null.  A text of fewer than ``size`` words is one
    shingle.  One without words, or null, is linked with nothing.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), text_key(text_col).alias("text_key"))
    signed = stage(rows.mapInArrow(_signer(size), _SIGNED_DDL).withColumn("row", F.monotonically_increasing_id()))
    classes = stage(signed.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("row").alias("node"), F.min("id").alias("least_id")))
    one = signed.select(F.col("row").alias("node"), "n_shingles", "bands").join(classes.select("node"), "node", "left_semi")
    banded = one.select("node", "n_shingles", F.explode("bands").alias("band"))
    # Written first, so that a band with very many nodes can be split when it is joined back.
    leaders = stage(banded.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    grouped = stage(banded.join(leaders, "band").select("leader", "node", "n_shingles").distinct())
    # Only groups of several blocks need their size.  Each holds over GROUP_SHINGLES shingles, so there are few.
    sizes = grouped.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks")).filter("blocks > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    sized = grouped.join(F.broadcast(sizes), "leader", "left").fillna(1, ["blocks"])
    tasks = sized.select("leader", "node", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    tasks = tasks.select("leader", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    nodes = stage(grouped.select("node").distinct())
    if nodes.count() <= BROADCAST_NODES:
        nodes = F.broadcast(nodes)
    sets = signed.select(F.col("row").alias("node"), "n_shingles", "bits", "shingles").join(nodes, "node", "left_semi")
    members = tasks.join(sets, "node").repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high")
    roots = components(members.mapInArrow(_linker(percent), "a long, b long"))
    rooted = classes.join(roots, "node", "left").withColumn("component", F.coalesce("root", "node"))
    first = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(first, "component").select("set_a", "set_b", "component", "component_id")
    out = signed.select("id", "text_key", "row", "n_shingles", "set_a", "set_b")
    return out.filter("n_shingles > 0").join(found, ["set_a", "set_b"]).drop("set_a", "set_b").unionByName(
        out.filter("n_shingles = 0").drop("set_a", "set_b").withColumns({"component": F.col("row"), "component_id": F.col("id")})
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with the row of the smallest id of each component, all columns unchanged.

    Expects no two rows with equal id and text; drop exact copies first.
    """
    order = F.struct(F.col("id").isNull(), "id", "row", "text_key")
    kept = near_copies(docs, id_col, text_col, percent).groupBy("component").agg(F.min(order).alias("k"))
    return keep_rows(docs, kept.select("k.id", "k.text_key"), id_col, text_col)
