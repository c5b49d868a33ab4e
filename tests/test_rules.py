"""Product and place rules on the documented examples and on odd names."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from aurum.functions import products
from aurum.operators import branches


def _rules(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "type_name string")
    return {r["type_name"]: (r["purity"], r["category"]) for r in products.with_rules(df).collect()}


@pytest.mark.parametrize(
    "name,purity",
    [
        ("Vàng 18K", "75.0"),
        ("vàng 10kg", "99.99"),
        ("Nữ trang 585", "58.3"),
        ("Vàng miếng SJC 1L - 10L", "99.99"),
        ("Nhẫn 9999", "99.99"),
        ("Vàng 99,9", "99.9"),
        ("Vàng 24kg", "99.99"),
        ("Vàng 416", "41.66"),
        ("Bạc", "Unknown"),
        (None, "Unknown"),
        ("", "Unknown"),
    ],
)
def test_purity(spark, name, purity):
    assert _rules(spark, [name])[name][0] == purity


@pytest.mark.parametrize(
    "name,category",
    [
        ("Vàng miếng SJC 1L - 10L", "gold_bar"),
        ("SJC 5 chỉ", "ring"),
        ("Nhẫn tròn trơn", "ring"),
        ("Nữ trang 99%", "jewelry"),
        ("PNJ 24K", "jewelry"),
        ("NHẪN", "ring"),
        ("Vàng khác", "other"),
        ("", "other"),
        (None, "toher"),
        # decomposed spelling of "nhẫn" (made up for the test) does not match
        (unicodedata.normalize("NFD", "Nhẫn"), "other"),
    ],
)
def test_category(spark, name, category):
    assert _rules(spark, [name])[name][1] == category


def test_branch_contains_examples(spark):
    df = spark.createDataFrame([("Hà Nội",), ("TPHCM",), ("Miền Tây",), (None,), ("  Đà\tNẵng  ",)], "branch_raw string")
    got = {r["branch_raw"]: (r["city"], r["region"]) for r in branches.flat_places(df).collect()}
    assert got["Hà Nội"] == ("Hà Nội", "Miền Bắc")
    assert got["TPHCM"] == ("Hcm", "Miền Nam")
    assert got["Miền Tây"] == ("Unknown", "Unknown")
    assert got[None] == ("Unknown", "Unknown")
    assert got["  Đà\tNẵng  "] == ("Đà Nẵng", "Miền Trung")


def test_branch_similarity_examples(spark):
    names = ["Hà Nội", "TPHCM", "Biên Hòa", "xyz", ""]
    df = spark.createDataFrame([(n,) for n in names], "branch_raw string")
    got = {r["branch_raw"]: (r["best_key"], r["score"]) for r in branches.nested_matches(df).collect()}
    assert got["Hà Nội"] == ("hà nội", 1.0)
    assert got["TPHCM"][0] == "hcm" and abs(got["TPHCM"][1] - 0.6) < 1e-9
    assert got["Biên Hòa"][0] == "khánh hòa" and abs(got["Biên Hòa"][1] - 0.5556) < 1e-4
    assert got["xyz"][0] == "phú yên" and abs(got["xyz"][1] - 0.1429) < 1e-4
    assert got[""] == (None, 0.0)


def test_branch_standardise_examples(spark):
    names = ["TP. Hồ Chí Minh", "Tây Nguyên", "Ha Noi", "xyz", "", "TPHCM"]
    df = spark.createDataFrame([(n,) for n in names], "branch_raw string")
    got = {r["branch_raw"]: (r["city"], r["region"]) for r in branches.nested_places(df).collect()}
    assert got["TP. Hồ Chí Minh"] == ("Hồ Chí Minh", "Miền Nam")
    assert got["Tây Nguyên"] == ("Unknown", "Tây Nguyên")
    assert got["Ha Noi"] == ("Hà Nội", "Miền Bắc")
    assert got["xyz"] == ("Phú Yên", "Miền Trung")
    assert got[""] == ("Unknown", "Unknown")
    assert got["TPHCM"] == ("Hồ Chí Minh", "Miền Nam")


def test_similarity_matches_brute_force(spark, small):
    """Best key of every nested branch name against a plain-Python Levenshtein."""
    from aurum import schemas as S
    from aurum.jobs import branch_similarity

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    def best(norm):
        top, key = -1.0, None
        for _, k, _, _ in S.PLACES:
            if not norm and not k:
                s = 1.0
            elif not norm or not k:
                s = 0.0
            else:
                s = 1 - lev(norm, k) / max(len(norm), len(k))
            if s > top:
                top, key = s, k
        return (key if top > 0 else None), top

    rows = branch_similarity(spark, small).collect()
    assert rows
    for r in rows:
        k, s = best(r["norm"])
        assert r["best_key"] == k and abs(r["score"] - s) < 1e-12, r
