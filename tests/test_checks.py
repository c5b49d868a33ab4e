"""Values of the reports on names, branches, dimensions and the fetch log, against plain Python."""

import datetime as dt
import json
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from aurum import jobs
from aurum import schemas as S
from aurum.operators import dimensions
from aurum.operators import replies as R


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def accepted(spark, small):
    return [(load, r.asDict()) for load, job in (("flat", jobs.flat_accept), ("nested", jobs.nested_accept)) for r in job(spark, small).collect()]


def fold(x):
    return " ".join(unicodedata.normalize("NFC", x).lower().split())


def test_product_names(spark, small, accepted):
    rows = Counter(r["type_name"] for _, r in accepted)
    known = {r["type_name"] for r in spark.read.parquet(f"{small}/gold_type_dim.parquet").collect()}
    groups = defaultdict(set)
    for x in {*rows, *known} - {None}:
        groups[fold(x)].add(x)
    got = {r["folded"]: (r["variants"], r["names"], r["rows"]) for r in jobs.product_name_variants(spark, small).collect()}
    assert got == {k: (len(v), sorted(v), sum(rows[x] for x in v)) for k, v in groups.items() if len(v) > 1} != {}
    for r in jobs.product_name_matches(spark, small).collect():
        assert (r["rows_a"], r["rows_b"]) == tuple(sum(rows[x] for x in groups[r[k]]) for k in ("name_a", "name_b"))
        assert r["name_a"] < r["name_b"] and r["similarity"] == pytest.approx(1 - edits(r["name_a"], r["name_b"]) / max(len(r["name_a"]), len(r["name_b"])))


def test_branch_reports(spark, small, accepted):
    flat = {r["branch_raw"]: (r["city"], r["region"]) for r in jobs.branch_contains(spark, small).collect()}
    nested = {r["branch_raw"]: (r["city"], r["region"]) for r in jobs.branch_standardise(spark, small).collect()}
    rule = {"flat": flat, "nested": nested}
    counts = Counter((load, r["branch_name"]) for load, r in accepted)
    want = Counter({(load, b, rule[load][b][1], n): 1 for (load, b), n in counts.items() if rule[load][b][0] == "Unknown"})
    assert bag(jobs.unmatched_branch_report(spark, small)) == want != Counter()
    got = {r["branch_raw"]: tuple(r)[1:5] for r in jobs.branch_rule_disagreement(spark, small).collect()}
    both = {b: (*flat[b], *nested[b]) for b in flat.keys() & nested.keys() - {None}}
    assert {b: x for b, x in both.items() if x[:2] != x[2:]}.items() <= got.items()
    assert all(x[:2] != x[2:] and flat.get(b, x[:2]) == x[:2] and nested.get(b, x[2:]) == x[2:] for b, x in got.items())
    assert got["TPHCM"][::2] == ("Hcm", "Hồ Chí Minh")


def test_dimension_reports(spark, small, accepted):
    types = spark.read.parquet(f"{small}/gold_type_dim.parquet").collect()
    purity, category = ({r[0]: r[1] for r in job(spark, small).collect()} for job in (jobs.type_purity, jobs.type_category))
    want = Counter((r["id"], n, r["purity"], purity[n], r["category"], category[n]) for r in types for n in [r["type_name"]] if (r["purity"], r["category"]) != (purity[n], category[n]))
    assert bag(jobs.type_dim_drift(spark, small)) == want != Counter()
    needed = {(r["date_time"].year, r["date_time"].month, r["date_time"].day, r.get("hour", 12)) for _, r in accepted}
    held = {(r["year"], r["month"], r["day"], r["hour"]) for r in spark.read.parquet(f"{small}/time_dim.parquet").collect()}
    months = defaultdict(list)
    for g in needed:
        months[g[:2]].append(g in held)
    assert bag(jobs.time_dim_coverage(spark, small)) == Counter((*m, len(x), sum(x), len(x) - sum(x)) for m, x in months.items())


def test_lookup_modes(spark):
    types = spark.createDataFrame([(4, "A"), (2, "A"), (3, "a"), (9, None)], "id long, type_name string")
    places = spark.createDataFrame([(1, "X", "N"), (2, "Unknown", "N"), (3, "X", "Unknown"), (5, "X", "N")], "id long, city string, region string")
    sources = spark.createDataFrame([(1, "s", None), (2, "t", "u")], "id long, source_name string, source_url string")
    times = spark.createDataFrame([(7, 1, 2, 2024, 12), (6, 1, 3, 2024, 12)], "id long, day int, month int, year int, hour int")
    got = defaultdict(dict)
    for r in dimensions.lookup_modes(types, places, sources, times).collect():
        got[r["dimension"], r["mode"]][r["probe"]] = (r["id"], r["hits"])
    assert got == {
        ("type", "type_name"): {"A": (2, 2), "a": (3, 1), "": (9, 1)},
        ("location", "city_region"): {"X|N": (1, 2), "Unknown|N": (2, 1), "X|Unknown": (3, 1)},
        ("location", "region"): {"N": (2, 1), "Unknown": (None, 0)},
        ("location", "city"): {"X": (3, 1), "Unknown": (None, 0)},
        ("source", "source_name"): {"s": (1, 1), "t": (2, 1)}, ("source", "source_url"): {"": (1, 1), "u": (2, 1)},
        ("time", "grain"): {"1|2|2024|12": (7, 1), "1|3|2024|12": (6, 1)}, ("time", "day"): {"1": (6, 2)},
    }


def test_fetch_log_reports(spark):
    # Made-up replies.
    good, at = json.dumps([{"type": "A", "buy": "1", "sell": "2"}, {"type": "", "buy": 1}, "x", [1], {}]), dt.datetime
    rows = [
        (1, "e", "01/03/2024", 200, good, at(2024, 3, 4)), (2, "e", "01/03/2024", 500, None, at(2024, 3, 1)), (3, "e", "02/03/2024", 200, "<html>", at(2024, 3, 9)),
        (4, "e", "05/03/2024", 200, good, at(2024, 3, 8, 0, 0, 1)), (5, "f", "05/03/2024", 404, None, at(2024, 3, 5)), (6, "f", "05/03/2024", 201, "{}", at(2024, 3, 5)),
    ]
    checked = R.with_checks(spark.createDataFrame(rows, S.REPLIES))
    assert bag(R.key_sets(R.records(checked))) == Counter([("buy,sell,type", 2, 1, 2, 2), ("buy,type", 2, 1, 2, 2), ("(scalar)", 2, 1, 0, 0), ("(array)", 2, 1, 0, 0), ("", 3, 2, 0, 0)])
    assert bag(R.fetch_health(checked)) == Counter([("e", 4, 2, 1, 1, 3, 2, 1, 1, 2), ("f", 2, 1, 1, 0, 1, 1, 1, 0, 0)])


def test_nested_stream_loads_each_point_once(spark, small):
    assert bag(jobs.resumable_nested_load(spark, small)) == bag(jobs.nested_star_load(spark, small))


def test_place_rules_run_once_per_branch_text(spark, tmp_path):
    flat = [("01/02/2024", "SJC", "1,000", "1,100", {"BranchName": b}) for b in ("TPHCM", "Hà Nội", "zzz", "zzz", None)]
    spark.createDataFrame(flat, S.FLAT).write.parquet(f"{tmp_path}/price_records.parquet")
    point = {"gia_mua": "1.000", "gia_ban": "1.100", "updated_at": None}
    docs = [("20240201", {"locations": [{"name": "####", "gold_type": [{"name": "x", "data": [point, point]}]}]})]
    spark.createDataFrame(docs, S.NESTED).write.parquet(f"{tmp_path}/price_docs.parquet")
    differ, unmatched = jobs.branch_rule_disagreement(spark, str(tmp_path)), jobs.unmatched_branch_report(spark, str(tmp_path))
    assert "TPHCM" in {r["branch_raw"] for r in differ.collect()}
    assert bag(unmatched) == {("flat", "zzz", "Unknown", 2): 1, ("flat", None, "Unknown", 1): 1, ("nested", "####", "Unknown", 2): 1}
    for df in (differ, unmatched):  # the rules have run; nothing is left of them to do per row
        assert "levenshtein" not in df._jdf.queryExecution().optimizedPlan().toString()
