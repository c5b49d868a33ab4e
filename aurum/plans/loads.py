"""Star loads: flat quotes, nested documents, and both in one job.

A load validates its input, quarantines rejected rows with a reason,
publishes the next version of each dimension from accepted rows only, and
appends one fact per accepted row with its four foreign keys.  The driver
only orchestrates; no row passes through it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import products, text
from aurum.operators import branches, dimensions, flat, nested
from aurum.plans.warehouse import Warehouse, side_by_side
from aurum.sources import tables

FLAT_LOAD = "flat"
NESTED_LOAD = "nested"


@dataclass
class LoadOptions:
    """Parameters of a load; defaults are the established constants."""

    unit: str = S.UNIT
    recorded_by: str = S.RECORDED_BY
    recorded_at: dt.datetime | None = None
    flat_source: tuple = S.FLAT_SOURCE
    nested_source: tuple = S.NESTED_SOURCE
    min_similarity: float = 0.0
    # Skip facts whose (source, type, location, time, buy, sell) is already
    # in the fact table; off by default, so a rerun appends again.
    dedupe: bool = False
    # Only rows with after < date_time <= until are loaded (None: no bound).
    after: dt.date | None = None
    until: dt.date | None = None
    load_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    # The load may have run before under this id and stopped: facts that it
    # has already appended are not appended again.
    resume: bool = False

    def recorded_at_column(self) -> Column:
        at = F.lit(self.recorded_at) if self.recorded_at is not None else F.current_timestamp()
        return at.cast("timestamp").alias("recorded_at")


@dataclass
class LoadResult:
    load_id: str
    source_name: str
    report: DataFrame


@dataclass
class Prepared:
    """A load up to its facts: quarantine and dimensions are written, facts are not."""

    load: str
    source_name: str
    accepted: DataFrame
    facts: DataFrame
    opts: LoadOptions


@dataclass
class Keys:
    """What the accepted rows of a load need from the dimensions, each value once."""

    types: DataFrame  # type_name
    branches: DataFrame  # branch_raw
    times: DataFrame  # date_time, hour


@dataclass
class Checked:
    """Accepted rows of a load whose quarantine is written, their keys, and the place of each branch name."""

    accepted: DataFrame
    keys: Keys
    places: DataFrame


def stage_keys(wh: Warehouse, accepted: DataFrame) -> Keys:
    """Distinct product names, branch names and times of ``accepted``, found in one pass and staged."""
    sets = {"types": ["type_name"], "branches": ["branch_name"], "times": ["date_time", "hour"]}
    columns = [c for cols in sets.values() for c in cols]
    # A null name is a value too, so the set is told by the grouping, not by what is null.
    of = F.when(F.grouping("type_name") == 0, "types").when(F.grouping("branch_name") == 0, "branches").otherwise("times")
    found = accepted.groupingSets([[F.col(c) for c in cols] for cols in sets.values()], *columns).agg(of.alias("of"))
    staged = wh.stage("keys", found)
    types, names, times = (staged.filter(F.col("of") == k).select(*cols) for k, cols in sets.items())
    return Keys(types, names.withColumnRenamed("branch_name", "branch_raw"), times)


def _maintain_dims(wh: Warehouse, keys: Keys, places: DataFrame, source: tuple, update_source: bool) -> None:
    """Publish the next version of all four dimensions from the keys of accepted rows and their places."""

    def sources() -> DataFrame:
        name, url, desc = source
        loaded = not keys.times.isEmpty()
        return dimensions.upsert_source(wh.dim("source"), loaded, name, url, desc, update_source)

    side_by_side(
        wh.spark,
        lambda: wh.publish_dim("type", dimensions.upsert_types(wh.dim("type"), keys.types)),
        lambda: wh.publish_dim("location", dimensions.insert_locations(wh.dim("location"), places.select("city", "region"))),
        lambda: wh.publish_dim("time", dimensions.insert_times(wh.dim("time"), dimensions.time_grains(keys.times))),
        lambda: wh.publish_dim("source", sources()),
    )


def assemble_facts(wh: Warehouse, accepted: DataFrame, keys: Keys, places: DataFrame, source_name: str, opts: LoadOptions, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted rows with the four foreign keys, the audit columns and those named in ``keep``.

    Each lookup maps a natural key to the lowest member id.  Branch names and
    times are resolved once per distinct value and staged, so that a row needs
    one join for each, which is planned on the lookup's real size.
    """
    dims = wh.dims()
    types = dimensions.type_ids(dims["type"]).withColumnRenamed("type_name", "_type")
    place_ids = places.join(dimensions.location_ids(dims["location"]), ["city", "region"], "left")
    place_ids = place_ids.select(F.col("branch_raw").alias("_branch"), "location_id")
    grains = keys.times.withColumns({"day": F.dayofmonth("date_time"), "month": F.month("date_time"), "year": F.year("date_time")})
    time_ids = grains.join(dimensions.time_ids(dims["time"]), ["day", "month", "year", "hour"], "left")
    time_ids = time_ids.select("date_time", "hour", "time_id")
    place_ids, time_ids, source = side_by_side(
        wh.spark,
        lambda: wh.stage("place_ids", place_ids),
        lambda: wh.stage("time_ids", time_ids),
        # One row for the whole load, so no join is needed.
        lambda: dimensions.source_ids(dims["source"]).filter(F.col("source_name") == source_name).first(),
    )
    rows = accepted.join(types, F.col("type_name").eqNullSafe(F.col("_type")), "left")
    rows = rows.join(place_ids, F.col("branch_name").eqNullSafe(F.col("_branch")), "left")
    return rows.join(time_ids, ["date_time", "hour"], "left").select(
        "buy_price",
        "sell_price",
        F.lit(opts.unit).alias("unit"),
        F.lit(0).alias("is_deleted"),
        opts.recorded_at_column(),
        F.lit(opts.recorded_by).alias("recorded_by"),
        F.lit(source and source["source_id"]).cast("long").alias("source_id"),
        "type_id",
        "location_id",
        "time_id",
        F.lit(opts.load_id).alias("load_id"),
        F.year("date_time").alias("year"),
        F.month("date_time").alias("month"),
        *keep,
    )


GUARD_KEYS = ["source_id", "type_id", "location_id", "time_id", "buy_price", "sell_price"]


def without_written(facts: DataFrame, written: DataFrame) -> DataFrame:
    """Facts whose guard key is not yet in the written fact table.

    Only the months of the new facts are read.  There is one value per month,
    so their list stays short however many facts there are.
    """
    month = F.col("year") * 100 + F.col("month")
    months = [r[0] for r in facts.select(month).distinct().collect()]
    keys = ["year", "month", *GUARD_KEYS]
    # A join sorts by its first key foremost, and hardly any two keys share this number.
    number = F.xxhash64("source_id", "type_id", "location_id", "time_id")
    seen = written.filter(month.isin(months)).select(*keys, number.alias("_seen"))
    cond = F.col("_new") == F.col("_seen")
    for k in keys:
        cond = cond & facts[k].eqNullSafe(seen[k])
    return facts.withColumn("_new", number).join(seen, cond, "left_anti").drop("_new")


def without_own(facts: DataFrame, written: DataFrame, opts: LoadOptions) -> DataFrame:
    """Facts that an earlier attempt of the same load hasn't written yet, repeats counted.

    If more rows have come in since that attempt, theirs remain.
    """
    fields = [c for c in S.FACT.fieldNames() if c != "recorded_at"]
    own = written.filter(F.col("load_id") == opts.load_id)
    return facts.select(*fields).exceptAll(own.select(*fields)).select("*", opts.recorded_at_column())


def commit(wh: Warehouse, loads: list[Prepared]) -> list[LoadResult]:
    """Append the facts of all ``loads`` in one write, then store their reports.

    The write commits as a whole, so a failure leaves no facts of any of them.
    A load that may be repeated is noted before the write.  Only if it was
    noted before can it have facts already, and only then are facts searched.
    """
    pending = []
    for p in loads:
        facts = p.facts
        if p.opts.resume:
            if wh.has_load("loads", "started", p.opts.load_id):
                facts = wh.stage("missing_facts", without_own(facts, wh.facts(), p.opts))
            else:
                wh.note_load("started", p.opts.load_id)
        if p.opts.dedupe:
            facts = without_written(facts, wh.facts())
        pending.append(facts)
    wh.append_facts(reduce(DataFrame.unionByName, pending))
    return side_by_side(wh.spark, *[partial(store_report, wh, p) for p in loads])


def store_report(wh: Warehouse, p: Prepared) -> LoadResult:
    """Write the report of a load whose facts are committed."""
    wh.write_load("reports", "load_report", p.opts.load_id, _report(wh, p))
    return LoadResult(p.opts.load_id, p.source_name, wh.read_load("reports", "load_report", p.opts.load_id))


def _report(wh: Warehouse, p: Prepared) -> DataFrame:
    """Rows per outcome of one load, from its written quarantine and its
    staged accepted rows; the input is not scanned again.

    A nested price that overflows counts as 'bad_price'.  zero_price counts
    accepted nested rows with a zero buy or sell price (0 for flat rows).
    """
    q = wh.read_load("quarantine", p.load, p.opts.load_id)
    reason = F.when(F.col("reason") == "overflow", F.lit("bad_price")).otherwise(F.col("reason"))
    rejected = q.groupBy(reason.alias("outcome")).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("zero_price"))
    zero_price = (F.col("buy_price") == 0) | (F.col("sell_price") == 0) if p.load == NESTED_LOAD else F.lit(False)
    acc = p.accepted.agg(F.count("*").alias("n"), F.count_if(zero_price).alias("zero_price")).select(
        F.lit("accepted").alias("outcome"), "n", "zero_price"
    )
    return (
        acc.unionByName(rejected)
        .filter(F.col("n") > 0)
        .select(F.lit(p.source_name).alias("source_name"), "outcome", "n", "zero_price")
    )


def flat_load(wh: Warehouse, raw: DataFrame, opts: LoadOptions | None = None) -> LoadResult:
    """Load flat quote rows into the star stored in ``wh``."""
    return commit(wh, [prepare_flat(wh, raw, opts)])[0]


def prepare_flat(wh: Warehouse, raw: DataFrame, opts: LoadOptions | None = None, keep: Sequence[str] = ()) -> Prepared:
    """Quarantine flat quote rows that fail, and add what the rest needs to the dimensions.

    ``keep`` names further columns of accepted rows that the facts carry.
    """
    opts = opts or LoadOptions()
    return _with_facts(wh, FLAT_LOAD, opts.flat_source[0], _add_flat(wh, raw, opts, keep), opts, keep)


def _add_flat(wh: Warehouse, raw: DataFrame, opts: LoadOptions, keep: Sequence[str] = ()) -> Checked:
    """Check flat quote rows and publish the dimensions with what these need."""
    # Few loads need the record ids, which hardly compress.
    texts = ["date", "type", "buy", "sell", *({"record_id"} - set(keep))]
    c = _check(wh, FLAT_LOAD, flat.validate(raw), texts, flat.accepted, flat.rejected, branches.flat_places, opts)
    _maintain_dims(wh, c.keys, c.places, opts.flat_source, update_source=True)
    return c


def _with_facts(wh: Warehouse, load: str, source_name: str, c: Checked, opts: LoadOptions, keep: Sequence[str] = ()) -> Prepared:
    """Checked rows with their facts; the dimensions hold all that these need."""
    return Prepared(load, source_name, c.accepted, assemble_facts(wh, c.accepted, c.keys, c.places, source_name, opts, keep), opts)


def _check(wh: Warehouse, load: str, validated: DataFrame, texts: list[str], accepted: Callable, rejected: Callable, places: Callable, opts: LoadOptions) -> Checked:
    """Stage validated rows, write the quarantine and find the keys; the dimensions are neither read nor changed."""
    if opts.after or opts.until:
        # Rows of other days (or of no valid day) are neither loaded nor
        # rejected by a ranged run.
        validated = validated.filter(F.col("date_time").isNotNull() & _in_range_cond(opts))
    checked = _stage_checked(wh, f"{load}_checked", validated, texts)
    acc = accepted(checked)

    def keyed() -> tuple[Keys, DataFrame]:
        keys = stage_keys(wh, acc)
        # The search for a place runs once per distinct name.
        return keys, wh.stage(f"{load}_places", places(keys.branches))

    (keys, placed), _ = side_by_side(wh.spark, keyed, lambda: wh.write_load("quarantine", load, opts.load_id, rejected(checked)))
    return Checked(acc, keys, placed)


def _stage_checked(wh: Warehouse, name: str, validated: DataFrame, texts: list[str]) -> DataFrame:
    """``validated`` rows, staged with their input columns ``texts`` only where they are rejected.

    Quarantine, dimensions and facts read the rows several times, so the texts
    are parsed once here.  A filter on the reason must come after this: before
    it, the optimizer would parse each text again for the filter.
    """
    kept = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in texts}
    return wh.stage(name, validated.withColumns(kept))


def _in_range_cond(opts: LoadOptions):
    cond = F.lit(True)
    if opts.after is not None:
        cond = cond & (F.col("date_time") > F.lit(opts.after))
    if opts.until is not None:
        cond = cond & (F.col("date_time") <= F.lit(opts.until))
    return cond


def nested_load(wh: Warehouse, docs: DataFrame, opts: LoadOptions | None = None) -> LoadResult:
    """Load nested quote documents into the star stored in ``wh``."""
    return commit(wh, [prepare_nested(wh, docs, opts)])[0]


def prepare_nested(wh: Warehouse, docs: DataFrame, opts: LoadOptions | None = None) -> Prepared:
    """Quarantine quotes of nested documents that fail, and add what the rest needs to the dimensions."""
    opts = opts or LoadOptions()
    c = _check_nested(wh, docs, opts)
    _maintain_dims(wh, c.keys, c.places, opts.nested_source, update_source=False)
    return _with_facts(wh, NESTED_LOAD, opts.nested_source[0], c, opts)


def _check_nested(wh: Warehouse, docs: DataFrame, opts: LoadOptions) -> Checked:
    texts = ["date_raw", "buy_raw", "sell_raw", "updated_at"]
    places = partial(branches.nested_places, min_similarity=opts.min_similarity)
    return _check(wh, NESTED_LOAD, nested.validate(nested.dated_points(docs)), texts, nested.accepted, nested.rejected, places, opts)


def prepare_full(wh: Warehouse, raw_flat: DataFrame, docs: DataFrame, opts: LoadOptions | None = None) -> list[Prepared]:
    """Both loads up to their facts; the nested one sees the dimensions that the flat one published.

    The nested rows are checked while the flat load goes on, which needs no
    dimension.  Ids never change, so the facts of both are assembled at the end.
    """
    opts = opts or LoadOptions()
    of_flat, of_nested = (replace(opts, load_id=f"{opts.load_id}-{load}") for load in (FLAT_LOAD, NESTED_LOAD))
    quotes, points = side_by_side(wh.spark, lambda: _add_flat(wh, raw_flat, of_flat), lambda: _check_nested(wh, docs, of_nested))
    _maintain_dims(wh, points.keys, points.places, opts.nested_source, update_source=False)
    return side_by_side(
        wh.spark,
        lambda: _with_facts(wh, FLAT_LOAD, opts.flat_source[0], quotes, of_flat),
        lambda: _with_facts(wh, NESTED_LOAD, opts.nested_source[0], points, of_nested),
    )


def full_load(wh: Warehouse, raw_flat: DataFrame, docs: DataFrame, opts: LoadOptions | None = None) -> list[LoadResult]:
    """Flat load, then nested load, into one star; the facts of both are committed together."""
    return commit(wh, prepare_full(wh, raw_flat, docs, opts))


def json_file_load(wh: Warehouse, flat_path: str, nested_path: str, opts: LoadOptions | None = None) -> list[LoadResult]:
    """Full load from files that each hold one JSON array, as the feeds deliver them.

    Such a file can't be split, so each is parsed once and staged.  A file
    that isn't valid JSON stops the load.
    """
    raw = wh.stage("flat_files", tables.flat_quotes(wh.spark, flat_path, "json_array"))
    docs = wh.stage("nested_files", tables.nested_documents(wh.spark, nested_path, "json_array"))
    return full_load(wh, raw, docs, opts)


def merge_products(wh: Warehouse) -> DataFrame:
    """Merge product members whose names differ only in case, Unicode form or white space.

    Of each group, the name that most facts carry stays (ties: the lowest by
    code point), with the lowest id of that name.  Facts of the others move
    to it.  Returns type_name, purity, category, merged members and facts.
    """
    dim = wh.dim("type")
    names = dim.select("type_name").distinct()
    folded = wh.stage("folded_names", names.withColumn("folded", text.fold_name(F.col("type_name"))))
    used = wh.facts().groupBy(F.col("type_id").alias("id")).agg(F.count("*").alias("facts"))
    members = dim.join(used, "id", "left").join(folded, dim["type_name"].eqNullSafe(folded["type_name"])).drop(folded["type_name"])
    by_name = members.groupBy("folded", "type_name").agg(
        F.min("id").alias("id"), F.count("*").alias("merged"), F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias("facts")
    )
    best = F.struct((-F.col("facts")).alias("order"), "type_name", "id")
    groups = by_name.groupBy("folded").agg(F.min(best).alias("best"), F.sum("merged").alias("merged"), F.sum("facts").alias("facts"))
    groups = wh.stage("merged_products", products.with_rules(groups.select("folded", "best.type_name", "best.id", "merged", "facts")))
    kept = groups.select(F.col("folded").alias("_folded"), F.col("id").alias("kept_id"))
    moved = members.join(kept, F.col("folded").eqNullSafe(F.col("_folded"))).select(F.col("id").alias("type_id"), "kept_id")
    facts = wh.facts().join(wh.stage("moved_products", moved), "type_id").withColumn("type_id", F.col("kept_id"))
    wh.replace_with_facts("type", groups, facts)
    return groups.select("type_name", "purity", "category", "merged", "facts")


_MARKS = "load_id string, mark date"


def _marks(wh: Warehouse) -> DataFrame:
    """Finished incremental loads, each with the day up to which it went."""
    try:
        return wh.read_table("marks", FLAT_LOAD).select("load_id", "mark")
    except AnalysisException:
        return wh.spark.createDataFrame([], _MARKS)


def load_mark(wh: Warehouse) -> dt.date | None:
    """Last day that an incremental load has covered (None before the first one)."""
    return _marks(wh).agg(F.max("mark")).first()[0]


#: Start an incremental load after the last day that one has loaded.
SAVED_MARK = object()


def incremental_flat_load(wh: Warehouse, raw: DataFrame, end: dt.date, last_loaded=SAVED_MARK,
                          opts: LoadOptions | None = None) -> LoadResult:
    """Load flat quotes of the days after ``last_loaded`` up to ``end``, then move the mark to ``end``.

    ``last_loaded`` None means no lower bound.  The mark is stored after the
    facts are committed, and never moves back.  Every finished run counts, so
    late rows or another feed can be loaded over days that are loaded already.
    A run that stopped is taken up again by the next one over the same days,
    which appends only what is missing: a run is named for its days and the
    number of finished runs over them.
    """
    last = load_mark(wh) if last_loaded is SAVED_MARK else last_loaded
    days = f"days-{last}-{end}-"
    run = f"{days}{_marks(wh).filter(F.col('load_id').startswith(days)).count()}"
    result = flat_load(wh, raw, replace(opts or LoadOptions(), after=last, until=end, load_id=run, resume=True))
    wh.write_table("marks", FLAT_LOAD, wh.spark.createDataFrame([(run, end)], _MARKS).coalesce(1))
    return result
