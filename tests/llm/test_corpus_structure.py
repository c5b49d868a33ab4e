"""Neighbour search, source divergence and the conversation trie against brute-force versions."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aurum.llm import divergence, neighbours
from aurum.llm.conversations import prefix_trie

# --- neighbours -------------------------------------------------------------


def distances(vectors, q):
    return {i: float(np.sqrt(((np.array(v, float) - np.array(vectors[q][1], float)) ** 2).sum())) for i, (_, v) in enumerate(vectors) if i != q}


def test_neighbours_are_exact_on_small_tables(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(300)]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (301, rows[7][1]), (None, rows[7][1])]
    unusable = [(400, None), (500, [0.0] * 6), (600, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (700, [float("nan")] + [1.0] * 5), (800, [float("inf")] + [1.0] * 5), (900, [1.0])]
    df = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>").withColumns({"row": F.lit("x"), "id": F.lit(1), "asked": F.lit(2)})
    got = defaultdict(list)
    for r in neighbours.nearest(df.repartition(5), F.col("vec_id") % 100 == 0).collect():
        got[r["query_id"]].append((r["rank"], r["score"], r["vec_id"]))
    assert sorted(got) == [0, 100, 200, 300]
    for q, found in got.items():
        near = sorted((d, rows[i][0] is None, rows[i][0] or 0) for i, d in distances(rows, q).items())[:10]
        assert [(k, pytest.approx(d, abs=1e-12), None if none else i) for k, (d, none, i) in enumerate(near, 1)] == sorted(found)


def test_neighbours_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.nearest(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 2, 0.0), (0, 2, 1, 1.0)]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert neighbours.nearest(df, F.col("vec_id") == 9).count() == 0
    assert neighbours.nearest(df.limit(1), F.lit(True)).count() == 0


def test_neighbours_recall_with_a_dense_cluster(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(12_000, 32))
    data[::3] = data[0] + 0.01 * rng.normal(size=(4_000, 32))  # a third of the rows are near copies
    rows = [(i, v.tolist()) for i, v in enumerate(data.astype(np.float32))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(set)
    for r in neighbours.nearest(df, F.col("vec_id") % 200 == 0).collect():
        got[r["query_id"]].add(r["vec_id"])
    data = data.astype(np.float32).astype(float)
    hits = []
    for q in range(0, 12_000, 200):
        apart = ((data - data[q]) ** 2).sum(1)
        apart[q] = np.inf
        hits.append(len(got[q] & set(np.argsort(apart)[:10].tolist())) / 10)
    assert np.mean(hits) >= 0.95 and np.mean(hits[::3]) >= 0.95


# --- divergence -------------------------------------------------------------


def divergence_by_hand(rows, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    out = []
    for lang in {r[0] for r in rows}:
        docs = [(s, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))) for x, s, t in rows if x == lang]
        held = Counter(w for _, words in docs for w in set(words))
        kept = {w for w, n in held.items() if n >= 3}
        counts = defaultdict(Counter)
        for s, words in docs:
            counts[s].update(w for w in words if w in kept)
        share = lambda c: {w: 1 + 1_000_000_000 * (c[w] + 1) // (sum(c.values()) + len(kept)) for w in kept}
        whole = share(sum(counts.values(), Counter()))
        shares = {s: share(c) for s, c in counts.items()}
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(h, sum(apart(p[w], q[w]) for w in kept)) for h, q in shares.items() if h != s]
            terms = [(w, apart(p[w], whole[w])) for w in kept if counts[s][w] and p[w] > whole[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, w, v, k) for k, (w, v) in enumerate(items, 1) if part == "pair" or k <= top]
    return sorted(out)


def made_up_documents():
    random.seed(8)
    words = ["Gold", "ring", "é", "naïve", "bar", "x", "价格", "😀", "zz"] + [f"w{chr(97 + i)}" for i in range(26)]
    rows = [("en", f"s{random.randint(0, 6)}", " ".join(random.choices(words, k=random.randint(0, 60)))) for _ in range(150)]
    rows += [("de", "s1", "ein Wort, ein WORT"), ("de", "s2", "anderes Wort 1a"), ("de", None, "Wort_wort"), ("de", "s3", None), ("de", "s3", "42")]
    return rows + [(None, None, None), (None, "a", "once"), ("fr", "only", "mot mot"), rows[0], rows[0]]


def test_divergence(spark, monkeypatch):
    rows = made_up_documents()
    df = spark.createDataFrame(rows, "lang string, source string, text string").withColumns({"term": F.lit("x"), "n": F.lit(1), "place": F.lit(2), "total": F.lit(3)})
    want = divergence_by_hand(rows, 20)
    assert sorted(tuple(r) for r in divergence.divergence(df.repartition(4), top=20).collect()) == want
    # The same over many blocks of terms, with the table of distances in parts.
    monkeypatch.setattr(divergence, "BLOCK_POSTINGS", 40)
    monkeypatch.setattr(divergence, "TABLE_CELLS", 20)
    assert sorted(tuple(r) for r in divergence.divergence(df, top=20).collect()) == want
    assert divergence.divergence(df.limit(0)).count() == 0


# --- conversation trie --------------------------------------------------------


def trie_by_hand(turns, ids):
    convs = {c: [] for c in ids if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in convs.items()}
    nodes = defaultdict(list)
    for c, seq in convs.items():
        for d in range(len(seq) + 1):
            nodes[seq[:d]].append(c)
    children = Counter(x[:-1] for x in nodes if x)
    out = []
    for x, members in nodes.items():
        below = [y for y in nodes if y[: len(x)] == x]
        saved = sum((len(nodes[y]) - 1) * len(y[-1][1].encode()) for y in below if y)
        ends = ",".join(str(c) for c in sorted(members) if convs[c] == x)
        parent = min(nodes[x[:-1]]) if x else None
        out.append((min(members), len(x), parent, len(members), children[x], sum(not children[y] for y in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_conversation_trie(spark):
    # Made-up chat turns.
    random.seed(9)
    turns = [(c, t, random.choice(["user", "assistant"]), random.choice(["hi", "héllo", "", "bye"])) for c in range(120) for t in range(random.choice([1, 1, 2, 4, 7]))]
    turns += [(200, 0, None, None), (201, None, "user", "hi"), (201, 0, "user", "hi"), (202, 1, "user", "b"), (202, 1, "user", "a"), (203, 5, "user", "x"), (203, 5, "user", "x")]
    turns += [(None, 0, "user", "nobody"), (-3, 0, "user", "hi"), (250_000, 0, "user", "hi"), (1_000_000, 0, "user", "hi")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumns({"a": F.lit("x"), "depth": F.lit(1), "size": F.lit(2)})
    ids = [*range(0, 300), None]
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    got = prefix_trie(df.repartition(4), more)
    assert sorted((tuple(r) for r in got.collect()), key=str) == trie_by_hand(turns, ids)
    assert sorted((tuple(r) for r in prefix_trie(df).collect()), key=str) == trie_by_hand(turns, [])
    assert prefix_trie(df.limit(0)).count() == 0
