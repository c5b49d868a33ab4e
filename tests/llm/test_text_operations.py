"""Each text operation against a brute-force version, a round trip or held-out accuracy."""

import hashlib
import os
import random
import re
import tempfile
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aurum.llm import components, contamination, exact, language, near, packing, pages, privacy, quality, scoring, sharding
from aurum.llm.words import WHITE_SPACE, Words, shingles

random.seed(5)
SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "ta", "ve", "zo", "é", "ß"]


def prose(n: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 4))) for _ in range(n))


def shout(text: str) -> str:
    return re.sub("[a-z]+", lambda m: m[0].upper(), text)


BASE = prose(200)
LONG = prose(30_000)
#: Made-up documents: null, empty and blank texts, copies, near copies, a very long text, repeated and null ids.
ROWS = [
    (1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "Word"), (6, BASE), (7, shout(BASE)), (8, BASE + " end"),
    (9, BASE + " end of it"), (10, LONG), (11, LONG + " x"), (12, prose(40)), (12, prose(40)), (13, BASE), (13, BASE), (None, "no id"), (None, prose(50)),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows with columns whose names the operations use themselves."""
    df = spark.createDataFrame(ROWS, "doc_id long, text string")
    return df.withColumns({"id": F.lit("x"), "row": F.lit(0), "text_key": F.lit(1), "length": F.lit(2)}).repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shingles_match_word_tuples():
    texts = [t for _, t in ROWS]
    _, at = shingles(Words(pa.array(texts), WHITE_SPACE), 5)
    words = [lower(t).split() for t in texts]
    assert np.diff(at).tolist() == [len({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}) if w else 0 for w in words]


def test_golomb_codes_round_trip():
    for n, bits in ((0, 3), (1, 0), (500, 10), (500, 20)):
        values = np.unique(np.random.default_rng(n).integers(0, 1 << 24, n))
        assert exact.golomb_decode(exact.golomb_encode(values, bits), bits, len(values)).tolist() == values.tolist()


def test_exact_copies(docs, no_docs):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[lower(t)].append(i)
    want = Counter((i, max((x for x in groups[lower(t)] if x is not None), default=None), len(groups[lower(t)]), hashlib.sha256(lower(t).encode()).hexdigest()) for i, t in ROWS)
    got = exact.exact_copies(docs, owners=3)
    assert Counter(got.select("id", "keep_id", "group_size", "sha256").collect()) == want
    assert exact.exact_copies(no_docs).count() == 0
    kept = exact.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted(groups)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 40), (50, 60), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in components.components(links).collect()} == {**{i: 0 for i in range(1, 21)}, 50: 40, 60: 40}


def similar(one: str, two: str, percent: int) -> bool:
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (lower(t).split() for t in (one, two)))
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("group", [1 << 21, 300])
def test_near_copies(spark, docs, no_docs, monkeypatch, group):
    monkeypatch.setattr(near, "GROUP_SHINGLES", group)
    words = BASE.split()
    edited = [" ".join("new" + str(k) if j in random.sample(range(200), k % 5) else w for j, w in enumerate(words)) for k in range(40)]
    rows = ROWS + [(100 + k, t) for k, t in enumerate(edited)]
    label = list(range(len(rows)))
    for i, (_, one) in enumerate(rows):
        for j in range(i):
            if label[i] != label[j] and similar(one, rows[j][1], 80):
                label = [label[j] if x == label[i] else x for x in label]
    least = {x: min((r[0] for r, y in zip(rows, label) if x == y and r[0] is not None), default=None) for x in label}
    more = spark.createDataFrame(rows, "doc_id long, text string")
    got = near.near_copies(more)
    assert Counter((r.id, r.component_id) for r in got.collect()) == Counter((r[0], least[x]) for r, x in zip(rows, label))
    assert near.near_copies(no_docs).count() == 0
    once = exact.drop_exact_copies(docs)
    kept = near.drop_near_copies(once)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns and not any(similar(a, b, 80) for i, a in enumerate(texts) for b in texts[:i])
    assert all(any(t == k or similar(t, k, 80) for k in texts) for t in (r.text for r in once.collect()))


def test_benchmark_windows(spark, docs, no_docs, monkeypatch):
    item, short = prose(30), "short Item, here"
    tests = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "!!"), (None, "lost"), (1, item)], "item_id long, text string")
    rows = [(1, "a b " + shout(item) + " c"), (2, "x SHORT item -- here"), (3, prose(20)), (4, None), (5, " ".join(item.split()[:12])), (6, prose(90) + " short item here"), (7, "is LOST")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for windows in (1 << 20, 5):
        monkeypatch.setattr(contamination, "PASS_WINDOWS", windows)
        found = contamination.find_benchmark(texts, tests)
        got = {r.doc_id: (r.benchmark_hits.n_words, r.n, r.benchmark_hits.items, r.c) for r in found.withColumns({"n": contamination.hit_words(), "c": contamination.contaminated()}).collect()}
        assert got == {1: (33, 30, ["1"], True), 2: (4, 3, ["2"], True), 3: (20, 0, [], False), 4: (0, 0, [], False), 5: (12, 0, [], False), 6: (93, 3, ["2"], False), 7: (2, 1, [], True)}
    assert [r.text for r in contamination.cut_hits(found, "text").filter("doc_id < 3").orderBy("doc_id").collect()] == ["a b  c", "x "]
    assert contamination.drop_contaminated(docs, tests.limit(0)).count() == len(ROWS)
    assert contamination.drop_contaminated(no_docs, tests).columns == docs.columns


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_encoder_equals_the_tokenizer(vocabulary):
    encoder = packing.TextEncoder(vocabulary)
    parts = list(" \n\t  aBé²½5'sЖ.,-_\x1c\x85 中x́—\xa0") + ["<|endoftext|>", "'ll"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 12))) for _ in range(5000)]
    assert encoder.encode(pa.array(texts)) == [x.tobytes() for x in encoder.direct(texts)]


def test_parts_do_not_depend_on_the_next_text():
    texts = ["a  ", "b", "", " \n ", "é", "  ", "c d"]
    starts = lambda own: packing.part_starts(np.frombuffer("".join(own).encode(), np.uint8), np.cumsum([0, *[len(t.encode()) for t in own]])).tolist()
    at = np.cumsum([0, *[len(t.encode()) for t in texts]])
    assert starts(texts) == [int(a) + x for a, t in zip(at, texts) for x in starts([t])]


def test_packing_restores_all_texts(docs, no_docs, vocabulary):
    rows = packing.pack(docs, vocabulary, window=64).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        whole[(r.id, r.doc_tokens)].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and len(r.ids) == 4 * r.length
    encoder = packing.TextEncoder(vocabulary)
    want = Counter(encoder.direct([t or ""])[0].tobytes() + bytes(4) for _, t in ROWS)
    assert sum(len(v) for k, v in whole.items() if k[0] == 10) == -(-max(k[1] for k in whole if k[0] == 10) // 64)
    assert sum(r.length for r in rows) == sum(len(t) // 4 * n for t, n in want.items())
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)]).tolist()]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_fill_is_closest_to_the_room():
    for _ in range(200):
        counts = {random.randint(1, 40): random.randint(1, 3) for _ in range(4)}
        room = random.randint(1, 90)
        best = {0}
        for k, n in counts.items():
            best = {s + k * i for s in best for i in range(n + 1) if s + k * i <= room}
        own = packing.fill(counts, room)
        assert sum(k * n for k, n in own.items()) == max(best) and all(n <= counts[k] for k, n in own.items())


def test_language_of_new_texts(spark):
    # Two made-up languages that share half of their syllables.
    tongue = {"xa": ["ka", "lo", "mi", "zu"], "xb": ["mi", "zu", "pré", "du"]}
    make = lambda x: " ".join("".join(random.choices(tongue[x], k=3)) for _ in range(random.randint(5, 60)))
    rows = [(i, make(x), x) for i in range(100) for x in tongue] + [(900, None, "xa"), (901, "ka", None), (902, "", "xc")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    predict = language.predictor(language.train(df.filter("doc_id % 2 = 0")))
    odd = [(950, None, "und"), (951, "", "und"), (952, "12 34 ½ !", "und")]
    test = df.filter("doc_id % 2 = 1 and lang is not null").union(spark.createDataFrame(odd, df.schema))
    got = test.withColumn("p", predict("text")).collect()
    assert np.mean([r.p.lang == r.lang for r in got]) > 0.97
    assert all(r.p.lang == "und" and r.p.score == 0 for r in got if r.doc_id >= 950)
    assert language.train(df.limit(0)) is None


def test_copies_do_not_displace_a_language(spark):
    rows = [(f"{x} {i}", x) for x in ("xa", "xb", "xc") for i in range(30)] + [("copied", "xb")] * 20_000 + [("few", "xd")] * 3
    df = spark.createDataFrame(rows, "text string, lang string")
    drawn = set(language.sample(df, "text", "lang", 20))  # these texts are shorter than a window
    assert Counter(lang for lang, _ in drawn) == {"xa": 20, "xb": 20, "xc": 20, "xd": 1}
    assert language.train(df, per_language=20).labels == ["xa", "xb", "xc", "xd"]


def test_language_is_learned_from_whole_texts(spark):
    long = " ".join(f"w{i}" for i in range(100_000))
    drawn = language.sample(spark.createDataFrame([(long, "x")], "text string, lang string"), "text", "lang", 5)
    at = sorted(long.index(window) for _, window in drawn)
    assert len(at) == language.SAMPLE_WINDOWS and at[0] < len(long) / 5 and at[-1] > len(long) * 4 / 5


def test_suspects_are_compared_by_their_texts(spark):
    rows = spark.createDataFrame([(1, "Ab", 11), (2, "aB", 12), (3, "ac", 13), (3, "other", 14), (None, None, 15)], "id long, text string, text_key long")
    suspects = [("s", 2, (1, 11)), ("s", 2, (2, 12)), ("t", 2, (1, 11)), ("t", 2, (3, 13)), ("u", 0, (None, 15))]
    got = exact._compared(spark.createDataFrame(suspects, "sha string, size long, best struct<id:long,text_key:long>"), rows)
    assert {r["sha"]: r["texts"] for r in got.collect()} == {"s": 1, "t": 2, "u": 1}


def test_texts_of_no_language_are_dropped(spark, monkeypatch):
    df = spark.createDataFrame([("some words", None), ("12 !", None), ("", None), (None, None)], "text string, lang string")
    kept = lambda: [r.text for r in language.drop_unidentified(df).collect()]
    assert kept() == ["some words"]
    network = language.ByteNetwork(["xa", "xb", "xc"])
    network.weights["out"][:] = 0
    monkeypatch.setattr(language, "train", lambda *_: network)
    assert kept() == []
    network.weights["bias"][1] = 1
    assert kept() == ["some words"]


def test_network_gradient():
    network = language.ByteNetwork(["a", "b"])
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, y = np.random.default_rng(1).integers(0, 5, (6, 3)).astype(np.uint8), np.array([0, 1, 1])
    slope = network.gradient(x, y)
    loss = lambda: -np.log(network.positions(x)[:, y, np.arange(3)]).mean()
    for name, own in network.weights.items():
        at, step = (0,) * own.ndim, 1e-4
        own[at] += step
        above = loss()
        own[at] -= 2 * step
        assert (above - loss()) / 2 / step == pytest.approx(slope[name][at], rel=1e-4, abs=1e-9)
        own[at] += step


def test_quality_rules_on_new_texts(spark):
    bad = [shout, lambda t: t.replace(" ", " | "), lambda t: " ".join([t.split()[0]] * 30)]
    rows = [(i, prose(30) if i % 2 else random.choice(bad)(prose(30)), i % 2) for i in range(400)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    labels = df.select("doc_id", "quality")
    model = quality.train(df.drop("quality"), labels.filter("doc_id < 300"))
    got = df.withColumn("score", model.score(quality.statistics("text"))).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in got if 300 <= r.doc_id < 900]) > 0.95
    assert quality.train(df.limit(0), labels).rules == []


def test_shards_are_near_equal(docs, no_docs, spark):
    more = spark.createDataFrame([(i, "x" * random.randint(0, 300)) for i in range(3000)], "doc_id long, text string")
    path = tempfile.mkdtemp(prefix="map-") + "/map"
    seen = []
    # The second run grows the stored map by a shard, the third keeps it.
    for shards in (7, 8, 8):
        by = defaultdict(list)
        for r in sharding.shard_rows(more, shards, path, slots=500).collect():
            by[r.shard].append(r)
        total = [sum(r["size"] for r in own) for own in by.values()]
        assert len(by) == shards and max(total) - min(total) < 0.01 * max(total)
        assert all(sorted(r.place for r in own) == list(range(len(own))) for own in by.values())
        assert {r.version for own in by.values() for r in own} == {len(seen) + 1}
        seen.append({r.id: s for s, own in by.items() for r in own})
    moved = [i for i in seen[0] if seen[0][i] != seen[1][i]]
    assert len(moved) < 3000 / 5 and seen[1] == seen[2]
    assert sharding.latest_map(spark, path)[0] == 3
    assert sharding.shard_rows(docs, 3, path + "2").count() == len(ROWS)
    assert sharding.shard_rows(no_docs, 3, path + "3").count() == 0


def test_rebalancing_moves_few_slots():
    size = {s: 100 + s % 7 for s in range(200)}
    old = sharding.rebalance({s: s % 4 for s in size}, size, 4)
    new = sharding.rebalance(old, size, 5)
    assert sum(old[s] != new[s] for s in size) <= 45 and sum(new[s] == 4 for s in size) >= 35
    assert set(sharding.rebalance(new, size, 3).values()) == {0, 1, 2}


def test_lattice_sums_all_segmentations():
    pieces = sorted([bytes([i]) for i in range(256)] + ["▁".encode(), "▁a".encode(), b"ab", b"bc", b"abc"])
    score = np.log(np.random.default_rng(2).dirichlet(np.ones(len(pieces))))
    model = scoring.Pieces(pieces, score)
    chance = dict(zip(pieces, np.exp(score)))
    total = lambda text: sum(chance.get(text[:k], 0) * total(text[k:]) for k in range(1, len(text) + 1)) if text else 1.0
    words = [b"abcab", b"a", "é".encode()]
    lattice = scoring.Lattice(words, model.table())
    assert np.exp(lattice.forward(score)[lattice.last]) == pytest.approx([total("▁".encode() + w) for w in words])
    used = lattice.expected(score, np.array([1, 0, 0]))
    assert used @ np.array([len(p) for p in pieces]) == pytest.approx(len("▁abcab".encode()))


def test_long_words_have_the_same_sums(monkeypatch):
    pieces = sorted([bytes([i]) for i in range(256)] + ["▁a".encode(), b"ab", b"bc", b"abc", b"cabca"])
    score = np.log(np.random.default_rng(3).dirichlet(np.ones(len(pieces))))
    table, count = scoring.Pieces(pieces, score).table(), np.array([2, 1, 3])
    words = [b"ab", bytes(random.choices(b"abc", k=400)), bytes(random.choices(b"abc", k=90))]
    sums = []
    for longest, part in ((1000, 1), (80, 7), (0, 1000)):
        monkeypatch.setattr(scoring, "LONG_WORD", longest)
        monkeypatch.setattr(scoring, "_PART", part)
        sums.append([*scoring.word_scores(words, score, table), *scoring.piece_uses(words, count, score, table)])
    assert sums[1] == pytest.approx(sums[0]) and sums[2] == pytest.approx(sums[0])


@pytest.mark.parametrize("shared", [1 << 19, 20])
def test_text_scores(docs, no_docs, monkeypatch, shared):
    monkeypatch.setattr(scoring, "SHARED_WORDS", shared)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    train = [lower(t).split() + [None] for i, t in ROWS if i is not None and i % 2 == 0]
    count = Counter(w for t in train for w in t)
    n = sum(count.values())
    want = Counter((i, len(lower(t).split()) + 1, round(sum(np.log10((count[w] + 1) / (n + len(count) + 1)) for w in lower(t).split() + [None]), 4)) for i, t in ROWS)
    got = scoring.score_texts(docs, path, F.col("doc_id") % 2 == 0).collect()
    assert Counter((r.id, r.n_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 and r.mixed_score < 0 and r.train_tokens == n for r in got)
    # A text without words is an end only.
    by_text = {t: r for t, r in ((dict(ROWS).get(r.id), r) for r in got) if t}
    ends = {round(r.score, 9) for r in got if r.n_tokens == 1}
    assert len(ends) == 1 and by_text["word"].score == by_text["Word"].score < ends.pop()
    assert scoring.score_texts(no_docs, path, F.lit(True)).count() == 0


def test_shared_words_stay_within_their_bound(spark, monkeypatch):
    words = spark.createDataFrame([(n,) for n in (5, 9_999, 20_000, 30_000, 1_234_567, 50_000_000)], "n long")
    for bound, least in ((3, 30_000), (2, 1_234_000), (0, (1 << 63) - 1), (9, 5)):
        monkeypatch.setattr(scoring, "SHARED_WORDS", bound)
        assert scoring.least_shared(words) == least


#: Made-up personal data.
PRIVATE = [
    (1, "mail Ab.c_1@x-y.example.org_z@q.example, or a@b"), (2, "1.2.3.4.5.6.7.8 and 999.1.1.1 and 010.0.0.255"), (3, "4539 1488 0343 6467, 4539148803436468, 12 34"),
    (4, "é +1 (234) 555-0199. +12"), (5, None), (6, ""), (7, "9" * 5000 + " " + "a" * 5000),
]


def test_personal_data_spans(spark, docs, no_docs):
    df = spark.createDataFrame(PRIVATE, "doc_id long, text string")
    found = privacy.find_personal(df)
    got = {r.id: r.s for r in found.select("id", privacy.span_text(F.col("spans")).alias("s")).collect()}
    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) < 256),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: m.startswith("4539 ")),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: len(m) > 9),
    }
    want = {i: ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in plain.items() for m in re.finditer(p, t or "") if ok(m.group())) for i, t in PRIVATE[:6]}
    assert got == want | {7: ""} and [len(got[i].split(",")) for i in range(1, 5)] == [2, 3, 1, 1]
    clean = df.join(found, df.doc_id == found.id).filter("id = 4").select(privacy.redact(F.col("text"), F.col("spans"))).first()[0]
    assert clean == "é [phone]. +12"
    assert privacy.find_personal(docs).count() == len(ROWS) and privacy.find_personal(no_docs).count() == 0


def test_many_values_in_one_text(spark):
    # A made-up log of addresses, in three copies with different ends.
    log = "".join(f"é{i} from u{i}@mail.example and 10.0.{i % 256}.1;\n" for i in range(20_000))
    texts = {i: f"{log} {i}" for i in range(3)} | {9: "no value"}
    begun = time.time()
    found = privacy.find_personal(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert time.time() - begun < 60
    for r in found:
        by_kind = defaultdict(list)
        for s in r.spans:
            by_kind[privacy.KINDS[s.kind]].append(texts[r.id][s.start : s.end])
        want = {"email": [f"u{i}@mail.example" for i in range(20_000)], "ip": [f"10.0.{i % 256}.1" for i in range(20_000)], "term": ["from", "and"] * 20_000}
        assert by_kind == (want if r.id < 9 else {})


def test_terms_that_reveal_a_value(spark):
    rows = [(i, f"{prose(9)} call Quentin at q@mail.example about {prose(9)}") for i in range(5)]
    rows += [(10 + i, prose(20) + " call about at") for i in range(300)]
    found = privacy.find_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    terms = {texts[r.id][s.start : s.end] for r in found.collect() for s in r.spans if s.kind == len(privacy.PATTERNS)}
    assert terms == {"Quentin"}


def test_revealing_terms_are_found_in_whole_documents(spark):
    # Made-up names and addresses: one far from the value, one in a fixed signature, and one text without the value.
    sign = " -- with the very best regards from all of us here at the office of Rosalind, r@mail.example, who answers within a day or two of your call"
    rows = [(i, f"Quentin {prose(60)} q@mail.example {prose(60)} QUENTIN") for i in range(5)] + [(5, "ask Quentin")]
    rows += [(10 + i, prose(30) + sign) for i in range(5)] + [(20, "Bertram b@mail.example")] * 5
    rows += [(30 + i, prose(60) + sign.replace("Rosalind, r@mail.example", "")) for i in range(300)]
    found = privacy.find_personal(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = dict(rows)
    terms = Counter(texts[r.id][s.start : s.end] for r in found.collect() for s in r.spans if s.kind == len(privacy.PATTERNS))
    assert terms == {"Quentin": 6, "QUENTIN": 5, "Rosalind": 5}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie notice">We use cookies</div><article><h1>Head &amp; line</h1><p><b>First
  part<br>goes on<p>a < b, <a href="x">linked</a> words</p><div id="comments"><p>I disagree with all of this, and at length</p></div>
<form>Name <input></form></article><aside>More</aside><footer>&copy; 2024</footer></body></html>"""


def test_main_text_of_pages(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p>cut <b>off</b> <a hre"), (5, "<nav>menu</nav>")], "page_id long, html string")
    got = {r.page_id: r.t for r in df.withColumn("t", pages.extract("html")).collect()}
    assert got == {1: "Head & line\nFirst part goes on\na < b, linked words", 2: "", 3: "", 4: "cut off", 5: ""}


LINE = "A made-up sentence that is long enough to count as the text of an article."
MANY = f"<p>{LINE}</p>" * 9
LINKS = "<ul>" + "<li><a href=x>Some other page</a></li>" * 9 + "</ul>"


@pytest.mark.parametrize("wrapper", ["no-sidebar", "elementor-widget", "share related"])
def test_wrappers_named_like_asides_keep_their_article(wrapper):
    want = "\n".join([LINE] * 9)
    side = f'<div class="sidebar"><p>{LINE}</p></div>'
    assert pages.main_text(f'<body>{LINKS}<div class="{wrapper}"><article>{MANY}</article></div>{side}</body>') == want
    assert pages.main_text(f'<body>{LINKS}<div class="{wrapper}"><div>{MANY}</div></div>{side}</body>') == want
    comments = f'<div id="comments"><article class="comment">{MANY * 3}</article></div>'
    assert pages.main_text(f'<body><div class="{wrapper}"><article>{MANY}</article>{comments}</div></body>') == want


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_articles_keep_headings_leads_and_lists(tag):
    inner = f"<h1>Title</h1><p>Lead</p><div>{MANY}</div><section><h2>More</h2><ul><li>one<li>two</ul><div><p>{LINE}</p></div></section>"
    want = "\n".join(["Title", "Lead", *[LINE] * 9, "More", "one", "two", LINE])
    assert pages.main_text(f"<body><div>{LINKS}</div><{tag}>{inner}</{tag}><div>{LINKS}</div></body>") == want


def test_articles_in_parts_at_several_depths():
    page = f"<body>{LINKS}<article>{MANY}</article><div><div><article><p>{LINE}</p></article></div></div></body>"
    assert pages.main_text(page) == "\n".join([LINE] * 10)


@pytest.mark.parametrize("before, after", [
    ('<form action="page.aspx"><input name="q"><select><option>one</option></select>', "</form>"),
    ('<article data-title="A hidden gem" data-role="share">', "</article>"),
    ('<div style="overflow: hidden !important">', "</div>"),
    ('<article><div class="mt-4 hidden lg:block">', "</div></article>"),
])
def test_article_in_wrappers_that_look_hidden(before, after):
    page = f'<body><div>{LINKS}</div>{before}{MANY}<div hidden>{MANY}</div><p style="color:red; display: none">{LINE}</p>{after}<form>{LINE}</form></body>'
    assert pages.main_text(page) == pages.main_text(f"<body><article>{MANY}</article></body>") != ""


@pytest.mark.parametrize("part", ["<span class=a>x ", "<b>", "</i>x<div>y</div>", "<article>x", "<form>x"])
def test_time_of_unclosed_elements_is_in_proportion(part):
    def seconds(n):
        start = time.process_time()
        pages.main_text("<div>" + "<span class=a>" * n + part * n)
        return time.process_time() - start

    assert seconds(40_000) < 20 * max(0.05, seconds(5_000))
