"""Readers of the loader's inputs, always with an explicit schema.

Each reader takes a path and a format.  Parquet and JSON Lines split into
many tasks; a file holding one JSON array (``fmt="json_array"``) cannot be
split and is read by one task, part by part, so stage such files to Parquet
first when they are large.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from aurum import schemas as S


def read(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` in ``fmt`` with ``schema``; no inference pass."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.json(path)
    if fmt == "json_array":
        return _json_arrays(spark, path, schema)
    if fmt == "csv":
        return (
            reader.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .csv(path)
        )
    raise ValueError(f"unknown input format {fmt!r}")


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A small table of ``rows``, which is part of the plan: no executor has to start Python to read it."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return spark.createDataFrame(pa.table({name: list(values) for name, values in zip(schema.fieldNames(), columns)}), schema)


def _json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Objects of files that each hold one JSON array over many lines.

    Spark's own reader holds all rows of such a file in memory at once.  Here
    one task goes through a file line by line and passes on parts of the array.
    """
    whole = {"mapreduce.input.fileinputformat.split.minsize": str(1 << 62)}
    lines = spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text", conf=whole
    )
    parts = spark.createDataFrame(lines.mapPartitions(lambda found: ((x,) for x in array_parts(line for _, line in found))), "part string")
    # One fault spoils the whole array, so it must not pass as a single bad row.
    return parts.select(F.inline(F.from_json("part", ArrayType(schema), {"mode": "FAILFAST"})))


_STRING = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"')


def array_parts(lines: Iterable[str], size: int = 1 << 18) -> Iterator[str]:
    """The lines of one JSON array as several arrays of about ``size`` characters, or of one element if that is longer.

    A string never goes over a line's end in JSON, so the open brackets at the
    end of a line tell whether an element ends there.
    """
    held, length, counted, depth = [], 0, 0, 0
    opened = elements = comma = False

    def part(closed: bool) -> str:
        """The held lines as an array; one comma must stand between it and the part before."""
        nonlocal opened, elements, comma
        text = "\n".join(held).strip()
        if not opened and not text.startswith("[") or closed and not text.endswith("]"):
            raise ValueError("MALFORMED file: it must hold one whole JSON array")
        text = text[not opened : len(text) - closed].strip()
        if text.startswith(","):
            if comma or not elements:
                raise ValueError("MALFORMED JSON array: a comma without an element before it")
            comma, text = True, text[1:].strip()
        if text:
            if elements and not comma:
                raise ValueError("MALFORMED JSON array: no comma between elements")
            elements, comma = True, text.endswith(",")
        if closed and comma:
            raise ValueError("MALFORMED JSON array: a comma at its end")
        opened = True
        return f"[{text.removesuffix(',')}]"

    for line in lines:
        held.append(line)
        length += len(line)
        if length >= size:
            bare = _STRING.sub("", "\n".join(held[counted:]))
            depth += sum(map(bare.count, "[{")) - sum(map(bare.count, "]}"))
            counted = len(held)
            if depth == 1:
                yield part(closed=False)
                held, length, counted = [], 0, 0
    yield part(closed=True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def flat_quotes(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read(spark, path, S.FLAT, fmt)


def nested_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read(spark, path, S.NESTED, fmt)


def service_replies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read(spark, path, S.REPLIES, fmt)


def crawl_checkpoints(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read(spark, path, S.CHECKPOINTS, fmt)


def dimension(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    return read(spark, path, S.DIM_SCHEMAS[name], fmt)


# Table names of the four dimensions in a tables folder.
DIM_TABLES = {"source": "source_dim", "type": "gold_type_dim", "location": "location_dim", "time": "time_dim"}


class Tables:
    """The loader's input tables in one folder, ``<dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def flat(self) -> DataFrame:
        return flat_quotes(self.spark, self.path("price_records"))

    def nested(self) -> DataFrame:
        return nested_documents(self.spark, self.path("price_docs"))

    def replies(self) -> DataFrame:
        return service_replies(self.spark, self.path("service_replies"))

    def checkpoints(self) -> DataFrame:
        return crawl_checkpoints(self.spark, self.path("crawl_checkpoints"))

    def targets(self) -> DataFrame:
        """Endpoints of the live crawl with their saved progress."""
        return crawl_checkpoints(self.spark, self.path("crawl_targets"))

    def answers(self) -> DataFrame:
        """Recorded answers of the service to the live crawl."""
        return read(self.spark, self.path("service_answers"), S.ANSWERS)

    def dim(self, name: str) -> DataFrame:
        return dimension(self.spark, self.path(DIM_TABLES[name]), name)

    def dim_paths(self) -> dict[str, str]:
        return {n: self.path(DIM_TABLES[n]) for n in S.DIM_SCHEMAS}
