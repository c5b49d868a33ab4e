"""Language-model scores: the likelihood of a text over all its segmentations.

A unigram model over subword pieces gives every way to cut a word into pieces
a probability.  The probability of the word is their sum, found by a forward
recursion in log space over the lattice of pieces.  No piece crosses white
space, so a text's score is the sum over its words and the end, and each
distinct word of the corpus is scored once.

Pieces and their first scores come from an existing vocabulary.  One round of
expected counts over the training texts fits the scores to the corpus.

Two scores are returned beside.  One is plain word frequency.  The other mixes
both: a word seen in training also counts as a whole, less a part of its count,
and the sum of these parts is the weight of the paths over subwords.

Scores of the most frequent words, at most ``SHARED_WORDS``, go to every
executor.  The rest are joined by hash; each of them is rare, so no key is hot.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.llm.staging import stage
from aurum.llm.words import WHITE_SPACE, Words, blocks, running_sum, slice_hash

SHARED_WORDS = 1 << 19
_START = "▁".encode()
_FILTER = 1 << 22
_LATTICE_BYTES = 1 << 17
#: Longer words, in bytes, are taken one by one, and their pieces a part at a time.
LONG_WORD, _PART = 256, 1 << 14
#: Part of a word's count that goes to the subword paths.
DISCOUNT = 0.75


@dataclass
class Pieces:
    """Subword pieces in UTF-8 with log probabilities."""

    pieces: list[bytes]
    score: np.ndarray

    @staticmethod
    def load(path: str) -> Pieces:
        """Read a vocabulary; scores that are only ranks become a Zipf distribution."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        score = {bytes([i]): -1e9 for i in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)):
                score[model.id_to_piece(i).encode()] = model.get_score(i)
        pieces = sorted(score)
        rank = np.argsort(np.argsort([-score[p] for p in pieces], kind="stable"))
        weight = 1 / (rank + 10.0)
        return Pieces(pieces, np.log(weight / weight.sum()))

    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Sorted hashes, the piece of each, a bit filter, and the longest piece."""
        size = np.array([len(p) for p in self.pieces])
        end = np.cumsum(size)
        keys = slice_hash(running_sum(np.frombuffer(b"".join(self.pieces), np.uint8)), end - size, end)
        order = np.argsort(keys)
        seen = np.zeros(_FILTER, bool)
        seen[keys & np.uint64(_FILTER - 1)] = True
        return keys[order], order, seen, int(size.max())


def _matches(sums: tuple, start: np.ndarray, end: np.ndarray, table: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Which slices are pieces, and the piece of each."""
    keys, piece, seen, _ = table
    own = slice_hash(sums, start, end)
    hit = np.flatnonzero(seen[own & np.uint64(_FILTER - 1)])
    place = np.minimum(np.searchsorted(keys, own[hit]), len(keys) - 1)
    same = keys[place] == own[hit]
    return hit[same], piece[place[same]]


class Lattice:
    """All pieces within a few words, by the byte where they end and their length."""

    def __init__(self, words: list[bytes], table: tuple[np.ndarray, np.ndarray, np.ndarray, int]):
        longest = table[-1]
        data = np.frombuffer(b"".join(_START + w for w in words), np.uint8)
        size = np.array([len(w) + len(_START) for w in words])
        self.last = np.cumsum(size) - 1
        first = np.repeat(self.last + 1 - size, size)
        self.depth = np.arange(len(data)) - first
        self.left = np.repeat(self.last, size) - np.arange(len(data))
        sums = running_sum(data)
        self.piece = np.full((min(longest, int(size.max())), len(data)), -1, np.int32)
        for k in range(1, len(self.piece) + 1):
            at = np.flatnonzero(self.depth >= k - 1)
            hit, piece = _matches(sums, at + 1 - k, at + 1, table)
            self.piece[k - 1, at[hit]] = piece
        order = np.argsort(self.depth, kind="stable")
        self.by_depth = np.split(order, np.cumsum(np.bincount(self.depth))[:-1])

    @staticmethod
    def _add(terms: np.ndarray) -> np.ndarray:
        top = terms.max(0)
        return top + np.log(np.exp(terms - top).sum(0))

    def forward(self, score: np.ndarray) -> np.ndarray:
        """Log probability of each word's bytes up to and including each byte."""
        score = np.append(score, -np.inf)
        out = np.zeros(len(self.depth) + 1)
        for t, at in enumerate(self.by_depth):
            k = np.arange(1, min(t + 1, len(self.piece)) + 1)[:, None]
            before = np.where(k == t + 1, 0.0, out[at - k])
            out[at] = self._add(before + score[self.piece[k - 1, at]])
        return out[:-1]

    def expected(self, score: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations of ``count`` copies of each word."""
        padded = np.append(score, -np.inf)
        ahead, n = self.forward(score), len(self.depth)
        after = np.zeros(n)
        for at in reversed(self.by_depth):
            at = at[self.left[at] > 0]
            if len(at):
                k = np.arange(1, len(self.piece) + 1)[:, None]
                to = np.minimum(at + k, n - 1)
                inside = k <= self.left[at]
                after[at] = self._add(np.where(inside, padded[self.piece[k - 1, to]] + after[to], -np.inf))
        word = np.searchsorted(self.last, np.arange(n))
        k, at = np.nonzero(self.piece >= 0)
        before = np.where(self.depth[at] == k, 0.0, ahead[at - k - 1])
        own = self.piece[k, at]
        use = np.exp(before + score[own] + after[at] - ahead[self.last][word[at]]) * count[word[at]]
        return np.bincount(own, use, len(score))


class LongWord:
    """The same sums for one word of any length, such as an encoded file."""

    def __init__(self, word: bytes, table: tuple[np.ndarray, np.ndarray, np.ndarray, int]):
        self.data, self.table = np.frombuffer(_START + word, np.uint8), table

    def _pieces(self, a: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and number of the pieces that end in the part after byte ``a``, by end."""
        b, first = min(a + _PART, len(self.data)), max(a - self.table[-1], 0)
        sums, found = running_sum(self.data[first:b]), []
        for k in range(1, self.table[-1] + 1):
            end = np.arange(max(a + 1, k), b + 1)
            hit, piece = _matches(sums, end - k - first, end - first, self.table)
            found.append((end[hit] - k, end[hit], piece))
        start, end, piece = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], piece[order]

    @staticmethod
    def _follow(out: array, source: np.ndarray, target: np.ndarray, score: np.ndarray) -> None:
        for s, t, x in zip(source.tolist(), target.tolist(), score.tolist()):
            x, known = x + out[s], out[t]
            out[t] = (x if x > known else known) + log1p(exp(-abs(x - known)))

    def forward(self, score: np.ndarray) -> array:
        """Log probability of the first 0, 1, ... bytes."""
        out = array("d", [-np.inf]) * (len(self.data) + 1)
        out[0] = 0.0
        for a in range(0, len(self.data), _PART):
            start, end, piece = self._pieces(a)
            self._follow(out, start, end, score[piece])
        return out

    def expected(self, score: np.ndarray, count: float) -> np.ndarray:
        """How often each piece is used, over all segmentations of ``count`` copies."""
        ahead, total = np.frombuffer(self.forward(score)), np.zeros(len(score))
        after = array("d", [-np.inf]) * len(ahead)
        after[-1] = 0.0
        for a in reversed(range(0, len(self.data), _PART)):
            start, end, piece = self._pieces(a)
            self._follow(after, end[::-1], start[::-1], score[piece[::-1]])
            use = np.exp(ahead[start] + score[piece] + np.frombuffer(after)[end] - ahead[-1]) * count
            total += np.bincount(piece, use, len(score))
        return total


def word_scores(words: list[bytes], score: np.ndarray, table: tuple) -> np.ndarray:
    """Log probability of each word over all its segmentations."""
    long = np.array([len(w) > LONG_WORD for w in words])
    out = np.empty(len(words))
    if not long.all():
        lattice = Lattice([w for w, apart in zip(words, long) if not apart], table)
        out[~long] = lattice.forward(score)[lattice.last]
    for i in np.flatnonzero(long):
        out[i] = LongWord(words[i], table).forward(score)[-1]
    return out


def piece_uses(words: list[bytes], count: np.ndarray, score: np.ndarray, table: tuple) -> np.ndarray:
    """How often each piece is used, over all segmentations of ``count`` copies of each word."""
    long = np.array([len(w) > LONG_WORD for w in words])
    total = np.zeros(len(score))
    if not long.all():
        total += Lattice([w for w, apart in zip(words, long) if not apart], table).expected(score, count[~long])
    for i in np.flatnonzero(long):
        total += LongWord(words[i], table).expected(score, count[i])
    return total


def _word_blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for a, b in blocks(batch.column(0), _LATTICE_BYTES):
        part = batch.slice(a, b - a)
        yield part, part.column(0).cast(pa.binary()).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in blocks(batch.column(0), 8 << 20):
            words = Words(batch.column(0).slice(a, b - a), WHITE_SPACE)
            learn = np.repeat(batch.column(1).slice(a, b - a).to_numpy(zero_copy_only=False), words.count)
            _, first, own, n = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
            known = np.bincount(own, learn, len(first)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([words.word(i).decode() for i in first.tolist()], pa.string()), pa.array(n), pa.array(known)], ["word", "n", "known"])


def _expected(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, table = shared.value
        total = np.zeros(len(pieces.pieces))
        for batch in batches:
            for part, words in _word_blocks(batch):
                total += piece_uses(words, part.column(1).to_numpy(), pieces.score, table)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["piece", "n"])

    return run


def _score_words(shared, total: int, subwords: float):
    """Log probability of each word over its pieces, and mixed with its count among ``total`` tokens.

    ``subwords`` is the weight that all subword paths have in the mixture.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, table = shared.value
        for batch in batches:
            for part, words in _word_blocks(batch):
                score = word_scores(words, pieces.score, table)
                key = Words(part.column(0), WHITE_SPACE).hash.view(np.int64)
                whole = np.maximum(part.column(2).to_numpy() - DISCOUNT, 0)
                with np.errstate(divide="ignore"):
                    mixed = np.logaddexp(np.log(whole), np.log(subwords) + score) - np.log(total)
                columns = [pa.array(key), part.column(1), part.column(2), pa.array(score), pa.array(mixed)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "n", "known", "score", "mixed"])

    return run


def _score_texts(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, known, score, mixed = shared.value
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                part = batch.slice(a, b - a)
                words = Words(part.column(1), WHITE_SPACE)
                doc = np.repeat(np.arange(len(part)), words.count)
                own, back = np.unique(words.hash.view(np.int64), return_inverse=True)
                at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
                hit = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                values = np.zeros((4, len(own)))
                values[:, hit] = np.log10(known[at[hit]] + 1), known[at[hit]] > 0, score[at[hit]], mixed[at[hit]]
                base, seen, *scores = (np.bincount(doc, v[back], len(part)) for v in values)
                rare = ~hit[back]
                cut = np.append(0, np.cumsum(np.bincount(doc[rare], minlength=len(part)))).astype(np.int32)
                rest = pa.ListArray.from_arrays(cut, own[back[rare]])
                columns = [part.column(0), part.column(2), pa.array(words.count), pa.array(seen.astype(np.int64)), pa.array(base), *map(pa.array, scores), rest]
                yield pa.RecordBatch.from_arrays(columns, ["id", "learn", "words", "seen", "base", "score", "mixed", "rest"])

    return run


def least_shared(words: DataFrame) -> int:
    """Number of occurrences ``n`` from which on a word is sent to every executor.

    At most ``SHARED_WORDS`` words have it.  Words are counted by the first
    four digits of ``n``, so the counts stay few in any corpus.  The words
    below it are joined; with so many more frequent ones, none of them holds
    more than a tiny share of the rows.
    """
    step = F.pow(F.lit(10), F.greatest(F.length(F.col("n").cast("string")) - 4, F.lit(0))).cast("long")
    least, held = (1 << 63) - 1, 0
    for n, own in words.groupBy((F.col("n") - F.col("n") % step).alias("n")).count().orderBy(F.desc("n")).collect():
        if held + own > SHARED_WORDS:
            break
        least, held = n, held + own
    return least


def score_texts(docs: DataFrame, vocabulary: str, learn, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of all rows, learned from those where the column ``learn`` is true.

    Returns id, learn, n_tokens, n_known, train_tokens, base_score, score and
    mixed_score, all three in log10.  Tokens are the lower-cased words and one
    end.  The base score gives each token (count + 1) / (tokens + distinct
    tokens + 1) of the training rows.  For ``score``, a text goes on or ends
    after each word as often as in training, and each word has the probability
    of all its segmentations.  Null and empty texts consist of the end only.
    """
    spark = docs.sparkSession
    send = spark.sparkContext.broadcast
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = rows.select("text", "learn").mapInArrow(_count_words, "word string, n long, known long")
    words = stage(counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")))
    texts = rows.filter("learn").count()
    known, distinct = words.filter("known > 0").agg(F.coalesce(F.sum("known"), F.lit(0)), F.count("*")).first()
    total, distinct = known + texts, distinct + (texts > 0)

    pieces = Pieces.load(vocabulary)
    table = pieces.table()
    used = words.filter("known > 0").select("word", "known").mapInArrow(_expected(send((pieces, table))), "piece long, n double")
    count = np.full(len(pieces.pieces), 0.1)
    for piece, n in used.groupBy("piece").agg(F.sum("n")).collect():
        count[piece] += n
    pieces = Pieces(pieces.pieces, np.log(count / count.sum()))

    mass, subwords = total + 2, DISCOUNT * (distinct - (texts > 0)) + 1
    end, goes_on = float(np.log10((texts + 1) / mass)), float(np.log10((mass - texts - 1) / mass))
    scored = stage(words.mapInArrow(_score_words(send((pieces, table)), mass, subwords), "key long, n long, known long, score double, mixed double"))
    least = least_shared(scored)
    shared = scored.filter(F.col("n") >= least).drop("n").toArrow().sort_by("key")
    columns = tuple(c.to_numpy() for c in shared.columns)
    schema = "id long, learn boolean, words long, seen long, base double, score double, mixed double, rest array<long>"
    found = stage(rows.select("id", "text", "learn").mapInArrow(_score_texts(send(columns)), schema).withColumn("row", F.monotonically_increasing_id()))
    rest = found.select("row", F.explode("rest").alias("key")).join(scored.filter(F.col("n") < least), "key")
    rest = rest.groupBy("row").agg(
        F.sum(F.log10(F.col("known") + 1)).alias("more_base"), F.sum((F.col("known") > 0).cast("long")).alias("more_seen"),
        F.sum("score").alias("more_score"), F.sum("mixed").alias("more_mixed"),
    )
    both = found.drop("rest").join(rest, "row", "left").fillna(0, ["more_base", "more_seen", "more_score", "more_mixed"])
    tokens = F.col("words") + 1
    base = F.col("base") + F.col("more_base") + float(np.log10(texts + 1)) - tokens * float(np.log10(total + distinct + 1))
    log10 = lambda name: (F.col(name) + F.col(f"more_{name}")) / float(np.log(10))
    return both.select(
        "id", "learn", tokens.alias("n_tokens"), (F.col("seen") + F.col("more_seen") + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (log10("score") + F.col("words") * goes_on + end).alias("score"), (log10("mixed") + end).alias("mixed_score"),
    )
