"""Benchmark decontamination: word windows of test items, found in training texts.

A window is 13 consecutive words of an item; a shorter item is one window.
The hashes of all windows form a table that every executor holds.  Each
document's words are hashed once, windows of the document are looked up, and
each hit is verified on its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum.llm.words import SYMBOLS, Words, blocks, window_hashes

#: Windows that one pass over the documents may hold in memory, at about 200 bytes each.
PASS_WINDOWS = 1 << 20
_FILTER = 1 << 22
_SPAN = T.StructType().add("first", "integer").add("last", "integer")
RESULT = T.StructType().add("n_words", "long").add("hits", T.ArrayType(_SPAN)).add("items", T.ArrayType(T.StringType()))
_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))])


def _windows(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1), SYMBOLS, hashed=False)
            out = []
            for d, item in enumerate(batch.column(0).to_pylist()):
                own = [words.word(i) for i in range(words.first[d], words.first[d + 1])]
                out += [(item, min(size, len(own)), b" ".join(own[i : i + size])) for i in range(max(1, len(own) - size + 1)) if own]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], t) for k, t in enumerate((pa.string(), pa.int32(), pa.binary()))], ["item", "length", "words"])

    return cut


class WindowTable:
    """Windows by length and hash, with a bit filter before the exact look-up."""

    def __init__(self, rows: list):
        self.items = {bytes(r["words"]): r["items"] for r in rows}
        self.lengths = {}
        for length in {r["length"] for r in rows}:
            texts = pa.array([bytes(r["words"]) for r in rows if r["length"] == length], pa.binary()).cast(pa.string())
            keys = np.unique(window_hashes(Words(texts, SYMBOLS).hash, length)[-1][::length])
            seen = np.zeros(_FILTER, bool)
            seen[keys & np.uint64(_FILTER - 1)] = True
            self.lengths[length] = keys, seen

    def scan(self, texts: pa.Array) -> list[dict]:
        """For each text its number of words, the hit runs of words, and the items."""
        words = Words(texts, SYMBOLS)
        out = [{"n_words": int(n), "hits": [], "items": set()} for n in words.count]
        hashes = window_hashes(words.hash, max(self.lengths, default=1))
        for length, (keys, seen) in sorted(self.lengths.items()):
            own = hashes[length - 1]
            at = np.flatnonzero(seen[own & np.uint64(_FILTER - 1)])
            at = at[keys[np.minimum(np.searchsorted(keys, own[at]), len(keys) - 1)] == own[at]]
            doc = np.searchsorted(words.first, at, "right") - 1
            for i, d in zip(at.tolist(), doc.tolist()):
                items = self.items.get(b" ".join(words.word(j) for j in range(i, i + length))) if i + length <= words.first[d + 1] else None
                if items is not None:
                    out[d]["hits"].append((i - int(words.first[d]), i - int(words.first[d]) + length - 1))
                    out[d]["items"].update(items)
        for x in out:
            x["hits"] = merge(x["hits"])
            x["items"] = sorted(x["items"])
        return out


def merge(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and adjoining runs as one."""
    out: list[dict] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def _scanner(rows: list):
    table = WindowTable(rows)

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([x for a, b in blocks(texts) for x in table.scan(texts.slice(a, b - a))], _TYPE)

    return scan


@F.arrow_udf(RESULT)
def _join_results(one: pa.Array, two: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(one.to_pylist(), two.to_pylist()):
        spans = [(s["first"], s["last"]) for s in a["hits"] + b["hits"]]
        out.append({"n_words": a["n_words"], "hits": merge(spans), "items": sorted({*a["items"], *b["items"]})})
    return pa.array(out, _TYPE)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 13, found: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a column of the number of words, the hit runs of words and the item ids.

    The windows are counted first.  Up to ``PASS_WINDOWS`` go to the executors
    at once.  A larger benchmark is dealt by hash into parts of that size;
    rows are checkpointed between parts, so memory stays bounded.  Items
    without id give hits like any other, but no entry among the item ids.
    Null texts have no words.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    windows = items.mapInArrow(_windows(size), "item string, length int, words binary").groupBy("length", "words").agg(F.collect_set("item").alias("items"))
    parts = -(-windows.count() // PASS_WINDOWS) or 1
    for k in range(parts):
        own = windows if parts == 1 else windows.filter(F.pmod(F.xxhash64("words"), F.lit(parts)) == k)
        hits = _scanner(own.collect())(text_col)
        docs = docs.withColumn(found, hits if k == 0 else _join_results(found, hits))
        docs = docs.checkpoint() if parts > 1 else docs
    return docs


def hit_words(found: str = "benchmark_hits"):
    """Number of hit words, from the column that ``find_benchmark`` adds."""
    return F.aggregate(F.col(found)["hits"], F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)


def contaminated(found: str = "benchmark_hits"):
    """True if a document has hit words and they are at least a twentieth of its words."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(found)["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated rows, all columns unchanged."""
    found = "__benchmark_hits"
    return find_benchmark(docs, benchmark, text_col, found=found).filter(~contaminated(found)).drop(found)


def cut_benchmark(text: str | None, hits: list[dict]) -> str | None:
    """``text`` without its hit runs of words; what stands between other words stays."""
    if not hits:
        return text
    words = Words(pa.array([text]), SYMBOLS, hashed=False)
    raw, out, at = text.encode(), [], 0
    for h in hits:
        out.append(raw[at : words.start[h["first"]]])
        at = int(words.end[h["last"]])
    return b"".join([*out, raw[at:]]).decode()


@F.arrow_udf(T.StringType())
def _cut(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.array([cut_benchmark(t, f["hits"]) for t, f in zip(texts.to_pylist(), found.to_pylist())], pa.string())


def cut_hits(docs: DataFrame, text_col: str = "text", found: str = "benchmark_hits") -> DataFrame:
    """``docs`` with the hit runs of words cut out of the text."""
    return docs.withColumn(text_col, _cut(text_col, found))
