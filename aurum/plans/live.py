"""The daily run against the quote service: fetch, store, load, and only then move on.

Every step is committed before the next one starts, and each can be told from
what is stored.  A run after a stop therefore takes up what is left: it never
stores a day's records twice, and it loads the records that the stopped run had
stored but not loaded.  Checkpoints move last.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aurum.operators import flat
from aurum.operators import replies as R
from aurum.plans import crawl, loads
from aurum.plans.warehouse import Warehouse
from aurum.sources.service import Transport


def fetch_days(store: crawl.CrawlStore, planned: DataFrame, transport: Transport, run_id: str) -> DataFrame:
    """Ask for each planned (endpoint, day) and store the answers as they came.

    Returns the stored replies of this run, in the columns of the fetch log.
    """
    answers = transport(planned).select(
        F.xxhash64("endpoint", "day", F.lit(run_id)).alias("reply_id"), "endpoint", F.date_format("day", "dd/MM/yyyy").alias("date"),
        "status", "body", F.current_timestamp().alias("fetched_at"),
    )
    path = store.path(f"replies/run_id={run_id}")
    answers.write.parquet(path)
    return store.spark.read.parquet(path)


def daily_run(store: crawl.CrawlStore, wh: Warehouse, transport: Transport, end: dt.date | str = "TODAY", days: int = crawl.DEFAULT_DAYS,
              run_id: str | None = None) -> DataFrame:
    """Fetch the open days of every endpoint, load their records and report per endpoint.

    A day is done if its reply is good, even without records.  planned = done +
    failed (answered, but not done) + unanswered.  records and facts count the
    records of done days and those that pass the checks of the flat load; a
    repeated run counts them again, but stores nothing twice.
    """
    run_id = run_id or uuid.uuid4().hex
    end = crawl.resolve_end(end)
    checkpoints = store.checkpoints()
    last = wh.stage("last_done", crawl.read_checkpoints(checkpoints, checkpoints))
    planned = wh.stage("planned", crawl.plan(last, end, days))
    checked = R.with_checks(fetch_days(store, planned, transport, run_id))
    status = wh.stage("status", crawl.day_status(planned, crawl.reply_days(checked)))

    chosen = status.filter("status = 'done'").select(F.col("chosen_reply_id").alias("reply_id"), "day")
    recs = wh.stage("records", R.records(checked.join(chosen.select("reply_id"), "reply_id", "left_semi")).join(chosen, "reply_id"))
    store.append_records(recs.join(store.stored_days(), ["endpoint", "day"], "left_anti"), run_id)
    R.quarantine(checked).withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(store.path("quarantine"))
    for run in store.unloaded_runs():
        loads.flat_load(wh, flat.records_as_quotes(store.records(run)), loads.LoadOptions(load_id=run, resume=True))
        store.note_loaded(run)
    store.save_checkpoints(crawl.advance(last, status, end))

    moved = crawl.advance(last, status, end).select("endpoint", "old_last_done", "new_last_done")
    per_day = status.groupBy("endpoint").agg(
        F.count("*").alias("planned"), F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status").isin("failed", "not_json")).alias("failed"), F.count_if(F.col("status") == "never_fetched").alias("unanswered"),
    )
    valid = flat.validate(flat.records_as_quotes(recs, "endpoint"), "endpoint")
    per_record = valid.groupBy("endpoint").agg(F.count("*").alias("records"), F.count_if(F.col("reason").isNull()).alias("facts"))
    counts = ["planned", "done", "failed", "unanswered", "records", "facts"]
    report = moved.join(per_day, "endpoint", "left").join(per_record, "endpoint", "left").fillna(0, counts)
    return report.select("endpoint", *counts, "old_last_done", "new_last_done")
