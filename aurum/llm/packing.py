"""Packing of tokenised texts into fixed windows by minimum bin slack.

Each text becomes token ids and an end id, cut into full windows and one
remaining piece.  The remaining pieces differ only in length, so the plan
works on the number of pieces of each length: it takes the longest that is
left, finds by subset sums over bit sets the lengths that fill the window
closest to its capacity, and repeats that combination as long as the counts
allow.  Each combination uses up a length, so the plan is as small for a
petabyte as for a page, and the pieces look up their place by rank.

Pieces that carry their ids are as large as the corpus.  So each block of
texts first seats those that fill whole sequences among themselves, in the
same way.  Only the few that are left take part in the common plan and its join.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.staging import stage
from aurum.llm.words import blocks, running_sum, slice_hash, text_bytes

#: Distinct parts whose ids a task remembers, at about 50 bytes each.
CACHE_PARTS = 1_000_000

_NONE, _SPACE, _BREAK, _LETTER, _DIGIT, _QUOTE, _MARK = range(7)


def _kind(c: int) -> int:
    if c >= 128:
        return _NONE
    if c == 32 or 9 <= c <= 13:
        return _SPACE if c == 32 else _BREAK
    return _DIGIT if 48 <= c <= 57 else _LETTER if chr(c).isalpha() else _QUOTE if c == 39 else _MARK


_KINDS = np.array([_kind(c) for c in range(256)], np.uint8)
#: First bytes of characters that may be white space beyond ASCII.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a byte-level vocabulary never merges across, whatever stands around them.

    These are a space before a visible character, the end of an ASCII word
    before punctuation, the start of white space, and the character after a
    lone line break.
    """
    kind = np.concatenate([[_NONE, _NONE], _KINDS[data], [_NONE]]).astype(np.uint8)
    two, one, own, after = kind[:-3], kind[1:-2], kind[2:-1], kind[3:]
    wide = np.append(_WIDE_SPACE[data[1:]], True) if len(data) else np.empty(0, bool)
    seen = (after >= _LETTER) | ((after == _NONE) & ~wide)
    seen[offsets[1:][np.diff(offsets) > 0] - 1] = False  # nothing follows the end of a text
    start = (own == _SPACE) & seen
    start |= (one == _LETTER) & (own == _MARK)
    start |= (one >= _LETTER) & ((own == _SPACE) | (own == _BREAK))
    start |= (two >= _LETTER) & (one == _BREAK) & (own >= _LETTER)
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


class TextEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    A text's ids are those of its parts, and each distinct part is encoded once.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.hash, self.at, self.size, self.ids = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4")

    def direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, parts: list[str]) -> None:
        ids = self.direct(parts)
        size = np.array([len(x) for x in ids], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        place = np.searchsorted(self.hash, hashes)
        self.hash, self.at, self.size = (np.insert(old, place, new) for old, new in ((self.hash, hashes), (self.at, at), (self.size, size)))
        self.ids = np.concatenate([self.ids, *ids])

    def encode(self, texts: pa.Array) -> list[bytes]:
        raw, offsets = text_bytes(texts)
        data = np.frombuffer(raw, np.uint8)
        start = part_starts(data, offsets)
        end = np.append(start[1:], len(data))
        own, first, part = np.unique(slice_hash(running_sum(data), start, end), return_index=True, return_inverse=True)
        if len(self.hash) > CACHE_PARTS:
            self._forget()
        new = ~np.isin(own, self.hash, assume_unique=True)
        if new.any():
            self._learn(own[new], [raw[start[i] : end[i]].decode() for i in first[new]])
        known = np.searchsorted(self.hash, own)[part]
        size = self.size[known]
        before = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.at[known] - before[:-1], size) + np.arange(before[-1])].tobytes()
        cut = 4 * before[np.searchsorted(start, offsets)]
        out = [ids[a:b] for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
        if any(s in raw for s in self.special):
            for i, text in enumerate(texts.to_pylist()):
                if text and any(s in text.encode() for s in self.special):
                    out[i] = self.direct([text])[0].tobytes()
        return out


_PIECE = pa.struct([("id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
_PLACES = pa.list_(pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())]))
_CUT = pa.schema([("block", pa.int64()), ("length", pa.int32()), ("pieces", pa.list_(_PIECE)), ("places", _PLACES)])
_PLACES_DDL = "array<struct<sequence_id:long,offset:long>>"
_CUT_DDL = f"block long, length int, pieces array<struct<id:long,start:long,doc_tokens:long,ids_crc32:long,ids:binary>>, places {_PLACES_DDL}"


def _cutter(vocabulary, window: int, end: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary.value)
        last = np.array([end], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        block, sequence = task << 32, task + 1 << 40
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                by: dict[int, list] = {}
                for row, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids += last
                    n = len(ids) // 4
                    for start in range(0, n, window):
                        own = ids[4 * start : 4 * (start + window)]
                        by.setdefault(len(own) // 4, []).append({"id": row, "start": start, "doc_tokens": n, "ids_crc32": zlib.crc32(own), "ids": own if keep_ids else None})
                seated: dict[int, list] = {}
                if keep_ids:
                    whole = [(n, own) for n, own in plan({k: len(v) for k, v in by.items()}, window) if sum(k * m for k, m in own.items()) == window]
                    seated = {k: seats(rows, k, np.arange(sum(n * own.get(k, 0) for n, own in whole)), sequence) for k, rows in places(whole).items()}
                    sequence += sum(n for n, _ in whole)
                rows = [{"block": block, "length": k, "pieces": by[k][: len(v)], "places": v} for k, v in seated.items()]
                rows += [{"block": block, "length": k, "pieces": v[len(seated.get(k, ())) :], "places": None} for k, v in sorted(by.items()) if len(v) > len(seated.get(k, ()))]
                yield pa.RecordBatch.from_pylist(rows, _CUT)
                block += 1

    return cut


def fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how many of each, whose sum comes closest to ``room`` from below.

    Bit ``s`` of a set says that some of the lengths so far sum to ``s``.  The
    sets are kept and read backwards to recover the counts.
    """
    limit = (1 << room + 1) - 1
    sums = [1]
    order = sorted((x for x, n in counts.items() if n and x <= room), reverse=True)
    for length in order:
        now, left, step = sums[-1], min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            now |= now << take * length & limit
            left, step = left - take, step * 2
        sums.append(now)
        if now >> room & 1:
            break
    total = sums[-1].bit_length() - 1
    out = {}
    for before, length in zip(reversed(sums[:-1]), reversed(order[: len(sums) - 1])):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            out[length] = n
    return out


def plan(counts: dict[int, int], window: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: pieces}) for each combination, until all pieces are placed."""
    left = {k: n for k, n in counts.items() if n}
    out = []
    while left:
        longest = max(left)
        rest = left | {longest: left[longest] - 1}
        own = fill(rest, window - longest)
        own[longest] = own.get(longest, 0) + 1
        times = min(left[k] // n for k, n in own.items())
        out.append((times, own))
        left = {k: n for k, n in ((k, n - times * own.get(k, 0)) for k, n in left.items()) if n}
    return out


def places(combinations: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length the rows (first rank, pieces per sequence, first sequence, offset)."""
    out: dict[int, list] = {}
    rank: dict[int, int] = {}
    sequence = 0
    for times, own in combinations:
        offset = 0
        for length, n in sorted(own.items(), reverse=True):
            out.setdefault(length, []).append((rank.get(length, 0), n, sequence, offset))
            rank[length] = rank.get(length, 0) + times * n
            offset += length * n
        sequence += times
    return {k: np.array(v, np.int64) for k, v in out.items()}


def seats(rows: np.ndarray, length: int, ranks: np.ndarray, first: int = 0) -> list[dict[str, int]]:
    """Sequence, counted from ``first``, and offset of the pieces of one length with the given ranks."""
    rows = rows[np.searchsorted(rows[:, 0], ranks, "right") - 1]
    turn, at = np.divmod(ranks - rows[:, 0], rows[:, 1])
    return [{"sequence_id": s, "offset": o} for s, o in zip((first + rows[:, 2] + turn).tolist(), (rows[:, 3] + at * length).tolist())]


def _placer(table):
    @F.arrow_udf(_PLACES_DDL)
    def place(length: pa.Array, rank: pa.Array, n: pa.Array) -> pa.Array:
        own = zip(length.to_pylist(), rank.to_pylist(), n.to_pylist())
        return pa.array([seats(table[size], size, first + np.arange(count)) for size, first, count in own], _PLACES)

    return place


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", window: int = 1024, end: int = 0, keep_ids: bool = True) -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, ids_crc32, ids, sequence_id, offset.

    ``vocabulary`` is the text of a tokenizer file.  ``ids`` holds the piece's
    token ids as little-endian 32-bit numbers; without ``keep_ids`` it is null
    and only the plan is made.  Null texts count as empty and consist of the
    end id.  Sequences of one window hold its pieces without gaps.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    cut = stage(rows.mapInArrow(_cutter(shared, window, end, keep_ids), _CUT_DDL))
    left = cut.filter("places is null").drop("places")
    number = left.select("block", "length", F.expr("size(pieces.start)").cast("long").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    number = stage(number.withColumn("rank", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r[0]: r[1] for r in number.groupBy("length").agg(F.sum("n")).collect()}
    place = _placer(places(plan(counts, window)))
    placed = number.withColumn("places", place("length", "rank", "n")).select("block", "length", "places")
    seated = cut.filter("places is not null").unionByName(left.join(placed, ["block", "length"]))
    out = seated.select("length", F.explode(F.arrays_zip("pieces", "places")).alias("p"))
    return out.select(
        F.col("p.pieces.id").alias("id"), F.col("p.pieces.start").alias("start"), F.col("length").cast("long").alias("length"),
        F.col("p.pieces.doc_tokens").alias("doc_tokens"), F.col("p.pieces.ids_crc32").alias("ids_crc32"), F.col("p.pieces.ids").alias("ids"),
        F.col("p.places.sequence_id").alias("sequence_id"), F.col("p.places.offset").alias("offset"),
    )
