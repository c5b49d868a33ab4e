"""Dimension maintenance: get-or-create and type-1 upsert, set-based.

Every function takes the current dimension and the keys a load needs and
returns the complete next version of the dimension.  Existing ids never
change; new members get dense ids above the current maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import products
from aurum.sources.tables import few_rows

# New members are numbered in this many hash buckets in parallel; only the
# per-bucket counts (one row per bucket) meet in a single task.
ID_BUCKETS = 64


def max_id(dim: DataFrame) -> int:
    """Largest id of a dimension (0 when empty); a single scalar."""
    v = dim.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def assign_ids(keys: DataFrame, order: list[str], start: int, buckets: int = ID_BUCKETS) -> DataFrame:
    """Number distinct ``keys`` start+1, start+2, ... deterministically.

    Rows are hashed into buckets; each bucket is numbered by a window over
    its own rows (ordered by the key columns), and bucket offsets come from
    a running sum of the per-bucket counts.  No step puts all rows in one
    task, and the result is the same on every recomputation.
    """
    b = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)).cast("int")
    keyed = keys.withColumn("_bucket", b)
    offsets = (
        keyed.groupBy("_bucket")
        .count()
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("count").over(
                    Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .drop("count")
    )
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        keyed.join(F.broadcast(offsets), "_bucket")
        .withColumn("id", (F.lit(start) + F.col("_offset") + F.row_number().over(w)).cast("long"))
        .drop("_bucket", "_offset")
    )


def _null_safe(a: DataFrame, b: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return cond


def upsert_types(dim: DataFrame, names: DataFrame, start: int | None = None) -> DataFrame:
    """Product dimension after a load needing ``names`` (column type_name).

    Matching is byte-exact and NULL-safe.  For each needed name, the member
    with the lowest id gets the purity and category of the name's rules;
    names no member carries are added.
    """
    start = max_id(dim) if start is None else start
    needed = names.select("type_name").distinct()
    rules = products.with_rules(needed, "type_name", "_purity", "_category")
    owners = dim.groupBy("type_name").agg(F.min("id").alias("_owner"))
    refresh = rules.join(owners, _null_safe(rules, owners, ["type_name"]), "inner").select(
        "_owner", "_purity", "_category"
    )
    kept = dim.join(refresh, dim["id"] == refresh["_owner"], "left").select(
        "id",
        "type_name",
        F.when(F.col("_owner").isNotNull(), F.col("_purity")).otherwise(F.col("purity")).alias("purity"),
        F.when(F.col("_owner").isNotNull(), F.col("_category")).otherwise(F.col("category")).alias("category"),
    )
    new = rules.join(dim, _null_safe(rules, dim, ["type_name"]), "left_anti")
    added = assign_ids(new, ["type_name"], start).select(
        "id", "type_name", F.col("_purity").alias("purity"), F.col("_category").alias("category")
    )
    return kept.unionByName(added)


def insert_locations(dim: DataFrame, pairs: DataFrame, start: int | None = None) -> DataFrame:
    """Location dimension plus one member per needed (city, region) not held."""
    start = max_id(dim) if start is None else start
    needed = pairs.select("city", "region").distinct()
    new = needed.join(dim, ["city", "region"], "left_anti")
    return dim.unionByName(assign_ids(new, ["city", "region"], start).select("id", "city", "region"))


def insert_times(dim: DataFrame, grains: DataFrame, start: int | None = None) -> DataFrame:
    """Time dimension plus one member per needed (day, month, year, hour)."""
    start = max_id(dim) if start is None else start
    keys = ["day", "month", "year", "hour"]
    needed = grains.select(*keys).distinct()
    new = needed.join(dim, keys, "left_anti")
    added = assign_ids(new, ["year", "month", "day", "hour"], start).select(
        "id", *keys, F.make_date("year", "month", "day").alias("date_time")
    )
    return dim.unionByName(added)


def time_grains(rows: DataFrame) -> DataFrame:
    """(day, month, year, hour) of rows carrying date_time and hour."""
    return rows.select(
        F.dayofmonth("date_time").alias("day"),
        F.month("date_time").alias("month"),
        F.year("date_time").alias("year"),
        F.col("hour").cast("int").alias("hour"),
    )


def upsert_source(
    dim: DataFrame,
    loaded: bool,
    name: str,
    url: str | None,
    description: str | None,
    update: bool,
    start: int | None = None,
) -> DataFrame:
    """Source dimension after a load of source ``name``.

    Nothing changes unless the load accepted rows (``loaded``).  With
    ``update`` the lowest-id member of that name gets the given URL and
    description (type-1 upsert); otherwise an existing member is left
    alone.  A missing member is added either way.
    """
    if not loaded:
        return dim
    owner = dim.filter(F.col("source_name") == name).agg(F.min("id")).first()[0]
    if owner is None:
        start = max_id(dim) if start is None else start
        row = few_rows(dim.sparkSession, [(start + 1, name, url, description)], S.SOURCE_DIM)
        return dim.unionByName(row)
    if not update:
        return dim
    hit = F.col("id") == F.lit(owner)
    return dim.select(
        "id",
        "source_name",
        F.when(hit, F.lit(url).cast("string")).otherwise(F.col("source_url")).alias("source_url"),
        F.when(hit, F.lit(description).cast("string")).otherwise(F.col("description")).alias("description"),
    )


# ---------------------------------------------------------------------------
# Lookups: natural key -> id of the lowest member holding it.
# ---------------------------------------------------------------------------


def type_ids(dim: DataFrame) -> DataFrame:
    return dim.groupBy("type_name").agg(F.min("id").alias("type_id"))


def location_ids(dim: DataFrame) -> DataFrame:
    return dim.groupBy("city", "region").agg(F.min("id").alias("location_id"))


def time_ids(dim: DataFrame) -> DataFrame:
    return dim.groupBy("day", "month", "year", "hour").agg(F.min("id").alias("time_id"))


def source_ids(dim: DataFrame) -> DataFrame:
    return dim.groupBy("source_name").agg(F.min("id").alias("source_id"))


def lookup_modes(types: DataFrame, locations: DataFrame, sources: DataFrame, times: DataFrame) -> DataFrame:
    """Resolve every distinct probe of each lookup mode to one member id.

    (dimension, mode, probe, id, hits): id is the lowest matching id, hits
    the number of matching members.  Probes are taken from the dimensions
    themselves; a mode's probe is its key rendered as text joined by '|'.
    """

    def mode(dim: DataFrame, dname: str, mname: str, keys: list[str], member_filter: Column | None = None) -> DataFrame:
        probes = dim.select(*keys).distinct()
        members = dim if member_filter is None else dim.filter(member_filter)
        cond = None
        for k in keys:
            e = probes[k].eqNullSafe(members[k])
            cond = e if cond is None else cond & e
        agg = members.groupBy(*keys).agg(F.min("id").alias("id"), F.count("*").alias("hits"))
        cond = None
        for k in keys:
            e = probes[k].eqNullSafe(agg[k])
            cond = e if cond is None else cond & e
        j = probes.join(agg, cond, "left")
        return j.select(
            F.lit(dname).alias("dimension"),
            F.lit(mname).alias("mode"),
            F.concat_ws("|", *[F.coalesce(probes[k].cast("string"), F.lit("")) for k in keys]).alias("probe"),
            F.col("id").cast("long").alias("id"),
            F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"),
        )

    parts = [
        mode(types, "type", "type_name", ["type_name"]),
        mode(locations, "location", "city_region", ["city", "region"]),
        mode(locations, "location", "region", ["region"], F.col("city") == S.UNKNOWN),
        mode(locations, "location", "city", ["city"], F.col("region") == S.UNKNOWN),
        mode(sources, "source", "source_name", ["source_name"]),
        mode(sources, "source", "source_url", ["source_url"]),
        mode(times, "time", "grain", ["day", "month", "year", "hour"]),
        mode(times, "time", "day", ["day"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
