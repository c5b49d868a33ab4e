"""Streaming forms of the star loads and of the crawl ingest.

Quote files are read with Structured Streaming's file source: its
checkpoint records which files were processed, so a restart resumes after
the last committed batch and a run with no new file adds nothing.  Each
micro-batch runs the whole batch load (dimensions first, then facts).

``foreachBatch`` may replay a batch after a failure.  Every batch loads
under the id ``<query>-<batch_id>``, where the query's id is kept in its
checkpoint, so streams of different folders never share one.  A batch notes its
start and its end under its id, and looks up only these notes.  A replayed
batch that had finished does nothing; one that stopped halfway runs again,
replaces what it had written and appends only the facts that are missing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aurum import schemas as S
from aurum.functions import parse
from aurum.operators import replies as R
from aurum.plans import loads
from aurum.plans.warehouse import Warehouse

def batch_loader(wh: Warehouse, query_id: Callable[[], str], load: Callable, opts: loads.LoadOptions):
    """Function for ``foreachBatch`` that loads each batch once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{query_id()}-{batch_id}"
        if not wh.has_load("loads", "finished", load_id):
            load(wh, batch, replace(opts, load_id=load_id, resume=True))
            wh.note_load("finished", load_id)

    return run


def stream_files(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a Parquet table, be it one file or a folder of part files.

    Spark streams a lone file only if a pattern names it, hence the brackets
    around the last character.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_load(spark: SparkSession, wh: Warehouse, source_path: str, schema: T.StructType, load: Callable, checkpoint: str,
                opts: loads.LoadOptions | None = None, max_files_per_trigger: int | None = None) -> list[int]:
    """Load every file of ``source_path`` not yet processed, then stop.

    Returns the ids of the batches this run committed.
    """
    query_id: Future[str] = Future()
    q = (
        stream_files(spark, source_path, schema, max_files_per_trigger)
        .writeStream.foreachBatch(batch_loader(wh, query_id.result, load, opts or loads.LoadOptions()))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query_id.set_result(q.id)
    q.awaitTermination()
    return [p["batchId"] for p in q.recentProgress if p.get("numInputRows", 0) > 0]


def stream_flat_load(spark, wh, source_path, checkpoint, opts=None, max_files_per_trigger=None):
    """Streaming flat load: every quote file once, restart-safe."""
    return stream_load(spark, wh, source_path, S.FLAT, loads.flat_load, checkpoint, opts, max_files_per_trigger)


def stream_nested_load(spark, wh, source_path, checkpoint, opts=None, max_files_per_trigger=None):
    """Streaming nested load: every document file once, restart-safe."""
    return stream_load(spark, wh, source_path, S.NESTED, loads.nested_load, checkpoint, opts, max_files_per_trigger)


# ---------------------------------------------------------------------------
# Crawl ingest: fetch-log rows arrive late and out of order.
# ---------------------------------------------------------------------------

CHOICE = T.StructType(
    [
        T.StructField("endpoint", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("any_good", T.BooleanType()),
        T.StructField("fetched", T.LongType()),
        T.StructField(
            "chosen",
            T.StructType(
                [
                    T.StructField("fetched_at", T.TimestampType()),
                    T.StructField("reply_id", T.LongType()),
                ]
            ),
        ),
        T.StructField("batch_id", T.LongType()),
    ]
)


def stream_reply_ingest(spark: SparkSession, source_path: str, root: str) -> None:
    """Keep, per (endpoint, requested day), the best reply seen so far.

    A streaming aggregation holds one state row per (endpoint, day): the
    good reply fetched last (ties to the larger id), so a late, better reply
    replaces an earlier choice.  Each batch appends its updated rows, tagged
    with the batch id, to ``<root>/choices``; readers keep the latest batch
    per day.  The state holds no reply bodies.  Failed replies go to
    ``<root>/quarantine`` through the file sink, which commits each batch
    exactly once.  A reply that is delivered twice stands there twice, so no
    state has to remember ids; ``quarantined`` reads each once.
    """
    checked = R.with_checks(stream_files(spark, source_path, S.REPLIES))
    chosen = F.when(F.col("good"), F.struct("fetched_at", "reply_id"))
    agg = checked.groupBy("endpoint", "date").agg(
        F.bool_or("good").alias("any_good"),
        F.count("*").alias("fetched"),
        F.max(chosen).alias("chosen"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{root}/choices")

    q1 = (
        agg.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", f"{root}/_state/choices")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        R.quarantine(checked)
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/_state/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Failed replies of the ingest, each id once."""
    return spark.read.parquet(f"{root}/quarantine").dropDuplicates(["reply_id"])


def current_choices(spark: SparkSession, root: str) -> DataFrame:
    """Latest state row per (endpoint, requested day)."""
    c = spark.read.schema(CHOICE).parquet(f"{root}/choices")
    latest = c.groupBy("endpoint", "date").agg(F.max_by(F.struct(*[x for x in CHOICE.fieldNames()]), "batch_id").alias("s"))
    return latest.select("s.*")


def ingested_records(spark: SparkSession, root: str, replies: DataFrame) -> DataFrame:
    """Records of the chosen reply of every done (endpoint, day); bodies come from ``replies``."""
    chosen = current_choices(spark, root).filter("any_good").select(F.col("chosen.reply_id").alias("reply_id"))
    return R.records(R.with_checks(R.distinct_replies(replies.join(chosen, "reply_id", "left_semi")))).select(*R.RECORD_COLUMNS)


def ingested_days(spark: SparkSession, root: str) -> DataFrame:
    """Per-day summary of the ingest state in the shape of the batch crawl's
    ``reply_days`` (the chosen reply's record count is not kept)."""
    c = current_choices(spark, root)
    return c.select(
        "endpoint",
        parse.flat_date(F.col("date")).alias("day"),
        F.col("fetched").alias("attempts"),
        "any_good",
        F.lit(False).alias("any_bad_body"),
        F.struct(F.col("chosen.reply_id").alias("reply_id"), F.lit(0).alias("n")).alias("chosen"),
    )
