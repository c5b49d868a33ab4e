"""A trie of conversations: which beginnings they share, and what that saves.

A node of the trie is a beginning: the first turns of at least one
conversation.  The root is the beginning without turns.

1. Each turn gets a 128-bit mark from its place, role and text.  A beginning is
   named by the exclusive or of the marks of its turns, which a window function
   carries along the conversation.  No list of turns is ever built.
2. Equal conversations collapse into one sequence with a weight.  From here on,
   only sequences are followed, so a conversation repeated by many costs little.
3. A sequence that no other one goes beyond is a leaf.
4. Sums over the beginnings of all sequences give the nodes.  To sum over a
   node's subtree, each node belongs to the sequence of its smallest member;
   the nodes of a sequence are the last part of its way from the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.staging import stage

#: Names of a node and of its parent.
_NODE, _PARENT = ["a", "b"], ["parent_a", "parent_b"]
#: Ids per text when lists of ids are hashed; ids are distinct, so a text has no more than that.
_IDS = 100_000


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined by commas, in the order they come."""
    node = digest = None
    row = lambda: pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], _HASHED)
    for batch in batches:
        for a, b, ids in zip(*(c.to_pylist() for c in batch.columns[:3])):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    yield row()
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
    if node:
        yield row()


_HASHED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _id_hashes(ends: DataFrame) -> DataFrame:
    """Hash of the ascending ids that end at each node, whose number has no bound."""
    texts = ends.groupBy(*_NODE, F.expr(f"conv_id div {_IDS}").alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    texts = texts.select(*_NODE, "ids", "part").repartition(*_NODE).sortWithinPartitions(*_NODE, "part")
    return texts.mapInArrow(_hash_lists, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns(conv_id, turn, role, text)``.

    ``conversations(conv_id)`` may name further conversations, without turns.

    conv_id: smallest conversation of the node; depth: number of its turns;
    parent_conv_id: conv_id of the parent, null for the root; n_convs:
    conversations that begin so; n_children; n_leaves: nodes without children
    in the subtree, the node included; saved_bytes: UTF-8 bytes of last turns in
    the subtree that needn't be stored again; ends_sha256: hash of the ascending
    ids, joined by commas, of the conversations that end here.

    Turns are ordered by ``turn``, null first, then by role and text.  Null
    roles and texts count as empty.  Repeated rows are turns of their own.
    Rows without a conv_id belong to no conversation and are left out.  Without
    conversations there is no node.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text("role"), text("text"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(in_order)).select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("size"), *[F.xxhash64(F.lit(i), "depth", "role", "text").alias(f"mark_{x}") for i, x in enumerate(_NODE)]
    )
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    ways = rows.withColumns({x: F.bit_xor(f"mark_{x}").over(so_far) for x in _NODE})
    ways = stage(ways.select("conv_id", "depth", "size", *_NODE, *[F.col(x).bitwiseXOR(F.col(f"mark_{x}")).alias(f"parent_{x}") for x in _NODE]))

    # Conversations collapse into sequences; one conversation stands for each.
    ids = ways.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    last = ways.groupBy("conv_id").agg(F.max_by(F.struct(*_NODE), "depth").alias("last"))
    root = {x: F.lit(0).cast("long") for x in _NODE}
    ends = ids.distinct().join(last, "conv_id", "left").select("conv_id", *[F.coalesce(f"last.{x}", root[x]).alias(x) for x in _NODE])
    ends = stage(ends)
    sequences = ends.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    inner = ways.select(*[F.col(f"parent_{x}").alias(x) for x in _NODE]).distinct().withColumn("inner", F.lit(True))
    sequences = stage(sequences.join(inner, _NODE, "left").select("conv_id", "weight", F.col("inner").isNull().cast("long").alias("leaf")))

    # Every beginning of every sequence, the root included.
    at_root = {"depth": F.lit(0), "size": F.lit(0).cast("long"), **root, **{p: F.lit(None).cast("long") for p in _PARENT}}
    steps = ways.join(sequences, "conv_id").unionByName(sequences.withColumns(at_root))
    nodes = steps.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        *[F.min(c).alias(c) for c in ("depth", "size", *_PARENT)],
    )
    downwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = stage(nodes.withColumn("below", F.sum((F.col("n_convs") - 1) * F.col("size")).over(downwards)))
    owned = nodes.groupBy("conv_id").agg(F.max("below").alias("owned"))
    whole = ways.join(sequences.select("conv_id"), "conv_id").select("conv_id", *_NODE).unionByName(sequences.select("conv_id", *[root[x].alias(x) for x in _NODE]))
    through = whole.join(owned, "conv_id").groupBy(*_NODE).agg(F.sum("owned").alias("through"))

    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(x) for p, x in zip(_PARENT, _NODE)]).agg(F.count("*").alias("n_children"))
    known = nodes.join(through, _NODE).join(owned, "conv_id").join(children, _NODE, "left").join(_id_hashes(ends), _NODE, "left")
    parents = nodes.select(*[F.col(x).alias(p) for p, x in zip(_PARENT, _NODE)], F.col("conv_id").alias("parent_conv_id"))
    return known.join(parents, _PARENT, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves",
        (F.col("below") + F.col("through") - F.col("owned")).alias("saved_bytes"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
