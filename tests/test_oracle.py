"""Queries against reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from aurum import jobs
from aurum.functions import products
from aurum.operators import flat, nested, reports

TABLES = ["price_records", "price_docs", "gold_type_dim", "location_dim"]

CASES = {
    "flat_price_parse": (jobs.flat_price_parse, flat.FLAT_PRICE_PARSE_SQL),
    "flat_date_parse": (jobs.flat_date_parse, flat.FLAT_DATE_PARSE_SQL),
    "flat_accept": (jobs.flat_accept, flat.FLAT_ACCEPT_SQL),
    "nested_flatten": (jobs.nested_flatten, nested.NESTED_FLATTEN_SQL),
    "nested_date_parse": (jobs.nested_date_parse, nested.NESTED_DATE_PARSE_SQL),
    "type_category": (jobs.type_category, products.TYPE_CATEGORY_SQL),
    "location_dim_anomalies": (jobs.location_dim_anomalies, reports.LOCATION_DIM_ANOMALIES_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, sf, name):
    d = os.path.join(data_root, sf)
    query, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    df = query(spark, d)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
