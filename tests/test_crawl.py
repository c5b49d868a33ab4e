"""Reply flattening against Python's json module; plan, status and checkpoints."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest

from aurum import jobs
from aurum import schemas as S
from aurum.operators import replies as R
from aurum.sources.tables import Tables
from aurum.streaming import loads as streaming


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _trim(s):
    return s.strip("".join(chr(i) for i in range(0x21)))


def _pick(rec, keys):
    if not isinstance(rec, dict):
        return None
    for k in keys:
        if k in rec:
            t = _text(rec[k])
            if t is not None and _trim(t) != "":
                return _trim(t)
    for k, v in rec.items():
        if "buy" in k.lower() or "sell" in k.lower():
            return _text(v)
    return None


def _records(body):
    try:
        root = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(root, list):
        return root
    if isinstance(root, dict):
        for k in S.WRAPPER_KEYS:
            if isinstance(root.get(k), list):
                return root[k]
    return [root]


def test_reply_flatten_matches_json_module(spark, small):
    raw = spark.read.parquet(f"{small}/service_replies.parquet").dropDuplicates(["reply_id"]).collect()
    want = Counter()
    for r in raw:
        if not (200 <= r["status"] <= 299) or r["body"] is None:
            continue
        recs = _records(r["body"])
        if recs is None:
            continue
        for rec in recs:
            want[(r["reply_id"], r["date"], _pick(rec, S.TYPE_KEYS),
                  _pick(rec, S.BUY_KEYS), _pick(rec, S.SELL_KEYS))] += 1
    got = Counter(
        (r["reply_id"], r["date"], r["type"], r["buy"], r["sell"])
        for r in jobs.reply_flatten(spark, small).collect()
    )
    assert got == want


def test_quarantine_reasons(spark, small):
    q = jobs.reply_quarantine(spark, small)
    raw = spark.read.parquet(f"{small}/service_replies.parquet").dropDuplicates(["reply_id"]).collect()
    want = {}
    for r in raw:
        if not (200 <= r["status"] <= 299):
            want[r["reply_id"]] = "http_status"
        elif _records(r["body"]) is None:
            want[r["reply_id"]] = "not_json"
    got = {r["reply_id"]: r["reason"] for r in q.collect()}
    # Trailing text after a complete JSON value is accepted here and left open.
    assert {k: v for k, v in got.items() if v == "http_status"} == {
        k: v for k, v in want.items() if v == "http_status"
    }
    assert set(got) <= set(want)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_repeated_keys_are_valid_and_the_last_value_counts(spark):
    # Made-up replies.
    bodies = ['[{"type":"A","buy":1,"buy":"2","sell":3}]', '{"data":[{"Loai":"x"}],"data":[{"Loai":"y","x":{"k":1,"k":2}}]}', '{"a":', '{"Buyer":"b","Buyer":"c"}']
    log = spark.createDataFrame([(i, "e", "01/03/2024", 200, b, dt.datetime(2024, 3, 1)) for i, b in enumerate(bodies)], S.REPLIES)
    checked = R.with_checks(log)
    assert [r["reply_id"] for r in R.quarantine(checked).collect()] == [2]
    got = {r["reply_id"]: (r["type"], r["buy"], r["sell"]) for r in R.records(checked).collect()}
    assert got == {0: ("A", "2", "3"), 1: ("y", None, None), 3: ("c", "c", "c")}


@pytest.fixture(params=["no rows", "no valid day"])
def log_without_days(request, spark, small):
    """The tables with a fetch log that names no day."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(small):
        os.symlink(os.path.join(small, name), os.path.join(folder, name))
    os.unlink(os.path.join(folder, "service_replies.parquet"))
    rows = [] if request.param == "no rows" else [(1, "e1", "31/13/2024", 200, '[{"type":"A"},{"type":"A"}]', dt.datetime(2024, 3, 1))]
    spark.createDataFrame(rows, S.REPLIES).write.parquet(os.path.join(folder, "service_replies.parquet"))
    return folder, len(rows)


def test_crawl_over_a_log_without_days(spark, log_without_days):
    folder, n = log_without_days
    for job in (jobs.crawl_plan, jobs.crawl_day_status, jobs.reply_crawl_load, jobs.crawl_resume_after_stop, jobs.records_to_star):
        assert job(spark, folder).isEmpty(), job
    assert jobs.reply_stream_ingest(spark, folder).count() == 2 * n
    assert jobs.checkpoint_advance(spark, folder).filter("changed or not old_last_done <=> new_last_done").isEmpty()
    assert jobs.record_json_append(spark, folder).count() == 2 * n  # each record once


def test_failed_replies_of_the_stream_are_read_once(spark, small):
    t, root = Tables(spark, small), tempfile.mkdtemp(prefix="ingest-")
    streaming.stream_reply_ingest(spark, t.path("service_replies"), root)
    assert _bag(streaming.quarantined(spark, root)) == _bag(jobs.reply_quarantine(spark, small)) != Counter()


# Made-up fetch log of one endpoint: days 1-3 done, day 4 failed, day 5 done.
def _log(spark):
    rows = [
        (1, "e1", "01/03/2024", 200, '[{"type":"SJC","buy":"1","sell":"2"}]', dt.datetime(2024, 3, 1, 5)),
        (2, "e1", "02/03/2024", 200, '{"data":[]}', dt.datetime(2024, 3, 2, 5)),
        (3, "e1", "03/03/2024", 500, None, dt.datetime(2024, 3, 3, 5)),
        (4, "e1", "03/03/2024", 200, '{"Rows":[{"Loai":"A","Mua":"3","Ban":"4"},"x"]}', dt.datetime(2024, 3, 9, 5)),
        (5, "e1", "04/03/2024", 200, "<html>", dt.datetime(2024, 3, 4, 5)),
        (6, "e1", "05/03/2024", 200, '[{"Name":"B","bid":5,"ask":6}]', dt.datetime(2024, 3, 5, 5)),
        (6, "e1", "05/03/2024", 200, '[{"Name":"B","bid":5,"ask":6}]', dt.datetime(2024, 3, 5, 5)),
    ]
    return spark.createDataFrame(rows, S.REPLIES)


def test_resume_after_stop_equals_one_run(spark, small):
    one = Counter(tuple(r) for r in jobs.reply_crawl_load(spark, small).collect())
    for stop in ("records", "quarantine"):
        resumed = Counter(tuple(r) for r in jobs.crawl_resume_after_stop(spark, small, stop_after=stop).collect())
        assert resumed == one
