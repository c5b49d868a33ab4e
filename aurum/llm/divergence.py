"""How the words of a source differ from those of its language and of its peers.

A group is a source within a language.  A term's share in a group is smoothed,
so that terms that the group lacks count too, and the divergence of two groups
is a chi-square distance summed over all terms of the language.

Comparing all terms of all pairs would take terms x pairs steps.  Instead, the
counts are kept by term, as the list of groups that use it, in blocks of
terms.  A task takes one block and builds one row of the result at a time: the
group's terms are looked up in the lists, and what each pair shares is
scattered into an array with a cell for every peer.  This adds up only where
both groups use a term.  All other terms have one of few shares, so they are
added as (share, number of terms) against each peer's share of an absent term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.staging import stage
from aurum.llm.words import LETTERS, Words, blocks, mix

#: A term counts if that many documents of the language hold it.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers in units of a billionth, plus one.
UNIT = 1_000_000_000
#: Entries of a block of term lists.
BLOCK_POSTINGS = 100_000
#: Cells of the table of distances that a task holds.
TABLE_CELLS = 1 << 22
TOP_TERMS = 200

_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
_COUNTS_DDL = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group, summed up within blocks of text."""
    for batch in batches:
        for a, b in blocks(batch.column(2)):
            part = batch.slice(a, b - a)
            groups = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
            numbers = {g: i for i, g in enumerate(dict.fromkeys(groups))}
            words = Words(part.column(2), LETTERS)
            if not len(words.hash):
                continue
            doc = np.repeat(np.arange(len(groups)), words.count)
            group = np.array([numbers[g] for g in groups], np.uint64)[doc]
            key = mix(words.hash + mix(group + np.uint64(1)))
            order = np.argsort(key, kind="stable")
            key, doc = key[order], doc[order]
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            new_doc = np.append(True, doc[1:] != doc[:-1])
            new_doc[first] = True
            names, at = list(numbers), order[first]
            mine = group[at].tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([names[i][0] for i in mine], pa.string()), pa.array([names[i][1] for i in mine], pa.string()),
                    pa.array([words.word(i).decode() for i in at.tolist()], pa.string()),
                    pa.array(np.diff(np.append(first, len(key)))), pa.array(np.add.reduceat(new_doc.astype(np.int64), first)),
                ],
                schema=_COUNTS,
            )


def share(count: str, total: str, terms: str) -> Column:
    """1 + floor(UNIT * (count + 1) / (total + terms)), exact for counts of any size."""
    return F.expr(f"1 + cast({UNIT} as decimal(10,0)) * cast({count} + 1 as decimal(19,0)) div cast({total} + {terms} as decimal(19,0))")


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term with share ``p`` adds to the distance from a group in which it has share ``q``."""
    return (p - q) * (p - q) // q


def _accumulator(parts: int):
    """Distances of a part of the groups from all their peers, over one block of terms."""

    def accumulate(key: tuple, postings: pa.Table, groups: pa.Table) -> pa.Table:
        absent = np.empty(groups.num_rows, np.int64)
        absent[groups.column("place").to_numpy()] = groups.column("absent").to_numpy()
        peers = np.arange(len(absent))
        rows = peers[key[2].as_py() :: parts]
        out = np.zeros((len(rows), len(peers)), np.int64)
        if postings.num_rows:
            term = np.unique(postings.column("term_id").to_numpy(), return_inverse=True)[1]
            by_term = np.argsort(term, kind="stable")
            place, p, term = postings.column("place").to_numpy()[by_term], postings.column("p").to_numpy()[by_term], term[by_term]
            start = np.searchsorted(term, np.arange(term[-1] + 2))
            by_group = np.lexsort((p, place))
            edge = np.searchsorted(place[by_group], np.append(peers, len(peers)))
            # How many terms have which share in each group.
            new = np.flatnonzero(np.append(True, (np.diff(place[by_group]) != 0) | (np.diff(p[by_group]) != 0)))
            group, value, terms = place[by_group][new], p[by_group][new], np.diff(np.append(new, len(by_group)))
            for row, g in zip(out, rows.tolist()):
                # As if no term were used by both: first by neither, then by one of the two.
                none = distance(absent[g], absent)
                row += (len(start) - 1) * none
                for v, n in zip(value[group == g], terms[group == g]):
                    row += n * (distance(v, absent) - none)
                np.add.at(row, group, terms * (distance(absent[g], value) - none[group]))
                # Where both use a term, put the true distance in place of these two.
                own = by_group[edge[g] : edge[g + 1]]
                length = start[term[own] + 1] - start[term[own]]
                at = np.arange(length.sum()) + np.repeat(start[term[own]] - np.cumsum(length) + length, length)
                peer, theirs, ours = place[at], p[at], np.repeat(p[own], length)
                np.add.at(row, peer, distance(ours, theirs) - distance(ours, absent[peer]) - distance(absent[g], theirs) + none[peer])
        names = pa.array([key[0].as_py()] * out.size, pa.string())
        places = [pa.array(x.astype(np.int32)) for x in (np.repeat(rows, len(peers)), np.tile(peers, len(rows)))]
        return pa.table([names, *places, pa.array(out.ravel())], ["lang", "place", "peer", "value"])

    return accumulate


def divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", top: int = TOP_TERMS) -> DataFrame:
    """Distance of each source from the others of its language, and the terms that set it apart.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has a row
    for each other source, by distance.  Part ``term`` has the ``top`` terms
    that the source uses more than its language does.  Ranks go from 1 by
    falling value, ties by item in UTF-8 order.

    Null languages, sources and texts count as empty texts.  A group without
    terms is compared like any other; in a language without terms, all
    distances are 0.  Repeated rows count as documents of their own.
    """
    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = texts.mapInArrow(_count_terms, _COUNTS_DDL).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    lists = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("groups"))
    index = stage(lists.filter(F.col("docs") >= LEAST_DOCUMENTS).withColumn("term_id", F.monotonically_increasing_id()))
    used = index.select("lang", "term", "term_id", "total", F.explode("groups").alias("g")).select("*", "g.source", "g.n").drop("g")
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["size"])
    groups = groups.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    # Without terms in the language, any share will do.
    groups = stage(groups.fillna(1, ["terms"]).withColumn("absent", share("0", "size", "terms")))

    used = used.join(groups, ["lang", "source"]).withColumns({"p": share("n", "size", "terms"), "q": share("total", "lang_size", "terms")})
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = ["lang", "source", "part", "item", "value", F.row_number().over(by_value).alias("rank")]
    above = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    above = above.select(*ranked).filter(F.col("rank") <= top)

    postings, widest = index.agg(F.sum(F.size("groups"))).first()[0] or 0, groups.agg(F.max("place")).first()[0] or 0
    blocks_, parts = postings // BLOCK_POSTINGS + 1, (widest + 1) ** 2 // TABLE_CELLS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cell = ["lang", "block", "part"]
    mine = used.select("lang", "term_id", F.col("place").cast("long").alias("place"), "p", F.pmod(F.xxhash64("term_id"), F.lit(blocks_)).cast("int").alias("block"), every(parts).alias("part"))
    # Both sides hold columns of one table; Spark needs new ones to tell them apart in a cogroup.
    peers = groups.select(F.col("lang").alias("lang"), F.col("place").cast("long").alias("place"), F.col("absent").alias("absent"), every(blocks_).alias("block")).select("*", every(parts).alias("part"))
    sums = mine.groupBy(*cell).cogroup(peers.groupBy(*cell)).applyInArrow(_accumulator(parts), "lang string, place int, peer int, value long")
    sums = sums.filter("place <> peer").groupBy("lang", "place", "peer").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "place", "source")
    pairs = sums.join(names, ["lang", "place"]).join(names.withColumnsRenamed({"place": "peer", "source": "item"}), ["lang", "peer"])
    return pairs.withColumn("part", F.lit("pair")).select(*ranked).unionByName(above)
