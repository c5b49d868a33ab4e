"""Storage layout of the star: versioned dimensions and a partitioned fact folder.

Layout under ``root``::

    dims/<name>/v<N>-<id>/  one folder per dimension version (Parquet)
    _versions/              log of published versions (dim, version, path)
    facts/year=/month=/     fact rows, appended per load
    dims/facts/v<N>-<id>/   fact rows after a rewrite, which replace those before
    months/<table>/<id>/    months of a table that is rewritten month by month
    quarantine/<load>/load_id=   rejected rows with their reason
    reports/load_report/load_id= load reports
    loads/started, loads/finished  one entry per load that can be repeated
    staging/<id>/<name>/    intermediate tables that cut long lineages
    marks/<name>/           finished incremental loads and their last day

A new dimension version is written to a fresh folder and only then logged,
so readers never see a half-written version and a version is never
overwritten by a plan that reads it.  A load that stopped before the log
entry leaves a folder that nothing reads.  Facts are appended by whole-job
commits: a failed load adds nothing.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

from aurum import schemas as S
from aurum.sources.tables import few_rows

_VERSION_LOG = T.StructType(
    [
        T.StructField("dim", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def shared_scratch(spark: SparkSession, name: str = "aurum") -> str:
    """A fresh folder under ``spark.checkpoint.dir``, which names a shared file system.

    Only a session that runs in one process may lack that setting; it uses its
    SQL warehouse folder.  On a cluster, executors would each write to a disk
    of their own, so the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master", "")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def side_by_side(spark: SparkSession, *steps: Callable) -> list:
    """Run steps that don't need each other at the same time; their results in order.

    Cores that the last tasks of one step leave idle work on the others.  If
    steps fail, the others still end before the first failure is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [r.result() for r in running]


class Warehouse:
    """A star schema stored under ``root``.

    ``seed`` maps dimension names ('source', 'type', 'location', 'time') to
    the paths of their initial tables; they serve as version 0 until the
    first load publishes a new version.
    """

    def __init__(self, spark: SparkSession, root: str, seed: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = dict(seed or {})
        self._log_lock = threading.Lock()
        self._current = self._read_versions()

    # -- paths -------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _try_read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return None

    # -- dimensions --------------------------------------------------------
    def _read_versions(self) -> dict[str, tuple[int, str]]:
        log = self._try_read(self.path("_versions"), _VERSION_LOG)
        if log is None:
            return {}
        latest = log.groupBy("dim").agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version"))
        return {r["dim"]: (int(r["version"]), r["path"]) for r in latest.collect()}

    def version(self, name: str) -> int:
        return self._current.get(name, (0, None))[0]

    def dim(self, name: str) -> DataFrame:
        """Current version of dimension ``name``."""
        schema = S.DIM_SCHEMAS[name]
        if name in self._current:
            return self.spark.read.schema(schema).parquet(self._current[name][1])
        if name in self.seed:
            return self.spark.read.schema(schema).parquet(self.seed[name])
        return self.spark.createDataFrame([], schema)

    def publish_dim(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and make it current."""
        version, path = self._next_version(name)
        df.select(*S.DIM_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(path)
        self._log_versions({name: (version, path)})
        return self.dim(name)

    def _next_version(self, name: str) -> tuple[int, str]:
        version = self.version(name) + 1
        return version, self.path("dims", name, f"v{version}-{uuid.uuid4().hex[:12]}")

    def _log_versions(self, written: dict[str, tuple[int, str]]) -> None:
        """Make all ``written`` versions current at once, by one file of the log."""
        entry = few_rows(self.spark, [(n, v, p) for n, (v, p) in written.items()], _VERSION_LOG)
        # Two appends to one folder at the same time would remove each other's unfinished files.
        with self._log_lock:
            entry.coalesce(1).write.mode("append").parquet(self.path("_versions"))
            self._current = self._current | written

    def replace_with_facts(self, name: str, dim: DataFrame, facts: DataFrame) -> None:
        """Replace a dimension and all facts together; readers see both or neither."""
        new = {name: self._next_version(name), "facts": self._next_version("facts")}
        dim.select(*S.DIM_SCHEMAS[name].fieldNames()).write.parquet(new[name][1])
        self._write_facts(facts, new["facts"][1])
        self._log_versions(new)

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.dim(n) for n in S.DIM_SCHEMAS}

    # -- facts -------------------------------------------------------------
    def append_facts(self, facts: DataFrame) -> None:
        """Append facts with few files per month: rows of a month meet before the
        write, and a large month is split again."""
        self._write_facts(facts, self._facts_path())

    def _write_facts(self, facts: DataFrame, path: str) -> None:
        rows = facts.select(*S.FACT.fieldNames()).hint("rebalance", F.col("year"), F.col("month"))
        rows.write.mode("append").partitionBy("year", "month").parquet(path)

    def _facts_path(self) -> str:
        return self._current["facts"][1] if "facts" in self._current else self.path("facts")

    def facts(self) -> DataFrame:
        df = self._try_read(self._facts_path(), S.FACT)
        return df if df is not None else self.spark.createDataFrame([], S.FACT)

    # -- tables kept by month ----------------------------------------------
    def months(self, table: str, schema: T.StructType, months: list[tuple[int, int]] | None = None) -> DataFrame:
        """Current rows of a table that is kept by month; with ``months`` (year, month), only of those."""
        names = [n for n in self._current if n.startswith(f"{table}/")] if months is None else [f"{table}/{y}-{m}" for y, m in months]
        paths = [self._current[n][1] for n in names if n in self._current]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace_months(self, table: str, rows: DataFrame, months: list[tuple[int, int]]) -> None:
        """Put ``rows`` in place of these months of a table; readers see all of them change at once."""
        path = self.path("months", table, uuid.uuid4().hex)
        parts = rows.withColumns({"of_year": F.col("year"), "of_month": F.col("month")}).hint("rebalance", F.col("of_year"), F.col("of_month"))
        parts.write.partitionBy("of_year", "of_month").parquet(path)
        self._log_versions({f"{table}/{y}-{m}": (self.version(f"{table}/{y}-{m}") + 1, f"{path}/of_year={y}/of_month={m}") for y, m in months})

    # -- other tables ------------------------------------------------------
    def write_table(self, kind: str, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(kind, name))

    def write_load(self, kind: str, name: str, load_id: str, df: DataFrame) -> None:
        """Write a load's own part of a table; a rerun of the load replaces it."""
        df.write.mode("overwrite").parquet(self.path(kind, name, f"load_id={load_id}"))

    def read_load(self, kind: str, name: str, load_id: str) -> DataFrame:
        return self.spark.read.parquet(self.path(kind, name, f"load_id={load_id}"))

    def has_load(self, kind: str, name: str, load_id: str) -> bool:
        """Whether ``write_load`` has stored this load's part.  Looks up one folder, however many loads there are."""
        try:
            self.read_load(kind, name, load_id)
        except AnalysisException:
            return False
        return True

    def note_load(self, name: str, load_id: str) -> None:
        """Note that a load has reached the point ``name``; ``has_load("loads", ...)`` tells."""
        self.write_load("loads", name, load_id, self.spark.range(1).coalesce(1))

    def read_table(self, kind: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(kind, name))

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back.

        This cuts the lineage and gives the optimizer the real size of the
        table, so a small result is broadcast and a large one is not.  The
        schema is known, so no job has to look it up in the files.
        """
        path = self.path("staging", uuid.uuid4().hex, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def star(self, load_ids: list[str] | None = None, facts: DataFrame | None = None) -> DataFrame:
        """Facts with their dimension attributes instead of ids."""
        f = self.facts() if facts is None else facts
        if load_ids is not None:
            f = f.filter(F.col("load_id").isin(list(load_ids)))
        return star_rows(f, self.dims())


def star_rows(facts: DataFrame, dims: dict[str, DataFrame], columns: list[str] = S.STAR_COLUMNS) -> DataFrame:
    """Join facts to their four dimensions by id (inner: every key must exist)."""
    src = dims["source"].select(F.col("id").alias("source_id"), "source_name")
    typ = dims["type"].select(F.col("id").alias("type_id"), "type_name", "purity", "category")
    loc = dims["location"].select(F.col("id").alias("location_id"), "city", "region")
    tim = dims["time"].select(F.col("id").alias("time_id"), "date_time", "hour")
    return (
        facts.join(src, "source_id")
        .join(typ, "type_id")
        .join(loc, "location_id")
        .join(tim, "time_id")
        .select(*columns)
    )
