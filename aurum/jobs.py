"""Runnable jobs of the warehouse, one function per job.

Each function takes a SparkSession and the folder holding the input tables
(``<dir>/<name>.parquet``) and returns a DataFrame with the job's result.
Jobs that write (quarantine, dimension versions, facts) write into a fresh
warehouse folder under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import parse, products, text
from aurum.operators import branches, dimensions, flat, market, names, nested, replies, reports
from aurum.plans import corrections, crawl, figures, live, loads
from aurum.sinks import records as record_files
from aurum.sources import service
from aurum.streaming import loads as streaming
from aurum.plans.warehouse import Warehouse, shared_scratch
from aurum.sources.tables import Tables


def new_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """An empty warehouse seeded with the given dimension tables."""
    return Warehouse(spark, shared_scratch(spark), seed=Tables(spark, tables_dir).dim_paths())


# ---------------------------------------------------------------------------
# Flat quotes
# ---------------------------------------------------------------------------


def flat_scan_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six working columns of every flat row, prices comma-stripped."""
    return flat.scan_clean(Tables(spark, tables_dir).flat())


def _distinct_texts(df: DataFrame, cols: list[str]) -> DataFrame:
    out = None
    for c in cols:
        part = df.select(F.col(c).alias("raw")).filter(F.col("raw").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def flat_price_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of each distinct flat price text."""
    texts = _distinct_texts(Tables(spark, tables_dir).flat(), ["buy", "sell"])
    return texts.select("raw", parse.flat_price(F.col("raw")).alias("value"))


def flat_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed day of each distinct flat date text."""
    texts = _distinct_texts(Tables(spark, tables_dir).flat(), ["date"])
    return texts.select("raw", parse.flat_date(F.col("raw")).alias("value"))


def flat_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows that pass validation, prices in VND."""
    acc = flat.accepted(flat.validate(Tables(spark, tables_dir).flat()))
    return acc.drop("record_id")


def flat_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of flat rows, written to the warehouse and read back."""
    wh = new_warehouse(spark, tables_dir)
    wh.write_table("quarantine", loads.FLAT_LOAD, flat.rejected(flat.validate(Tables(spark, tables_dir).flat())))
    return wh.read_table("quarantine", loads.FLAT_LOAD)


# ---------------------------------------------------------------------------
# Nested documents
# ---------------------------------------------------------------------------


def nested_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per price point of every nested document."""
    return nested.flatten(Tables(spark, tables_dir).nested())


def nested_price_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VND value and overflow flag of each distinct nested price text."""
    texts = _distinct_texts(nested.flatten(Tables(spark, tables_dir).nested()), ["buy_raw", "sell_raw"])
    return texts.select(
        "raw",
        parse.nested_vnd(F.col("raw")).alias("vnd"),
        parse.nested_overflow(F.col("raw")).alias("overflow"),
    )


def nested_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed day of each distinct nested document date text."""
    texts = _distinct_texts(Tables(spark, tables_dir).nested(), ["date"])
    return texts.select("raw", parse.nested_date(F.col("raw")).alias("value"))


def nested_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour of each distinct update time text (NULL included)."""
    pts = nested.flatten(Tables(spark, tables_dir).nested())
    texts = pts.select(F.col("updated_at").alias("raw")).distinct()
    return texts.select("raw", parse.nested_hour(F.col("raw")).alias("hour"))


def nested_accept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened points that pass validation with VND prices, day and hour."""
    acc = nested.accepted(nested.validate(nested.flatten(Tables(spark, tables_dir).nested())))
    return acc.drop("hour_defaulted")


def nested_reject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of flattened points, written to the warehouse and read back."""
    wh = new_warehouse(spark, tables_dir)
    v = nested.validate(nested.flatten(Tables(spark, tables_dir).nested()))
    wh.write_table("quarantine", loads.NESTED_LOAD, nested.rejected(v))
    return wh.read_table("quarantine", loads.NESTED_LOAD)


# ---------------------------------------------------------------------------
# Products and branches
# ---------------------------------------------------------------------------


def _nested_product_names(t: Tables) -> DataFrame:
    loc = t.nested().select(F.explode("data.locations").alias("loc"))
    return loc.select(F.explode("loc.gold_type").alias("g")).select(F.col("g.name").alias("type_name"))


def product_names(t: Tables) -> DataFrame:
    """Distinct product names of both feeds and the product dimension."""
    names = (
        t.flat().select(F.col("payload.TypeName").alias("type_name"))
        .unionByName(_nested_product_names(t))
        .unionByName(t.dim("type").select("type_name"))
    )
    return names.distinct()


def type_purity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purity text of each distinct product name."""
    names = product_names(Tables(spark, tables_dir))
    return products.with_rules(names).select("type_name", "purity")


def type_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of each distinct product name."""
    names = product_names(Tables(spark, tables_dir))
    return products.with_rules(names).select("type_name", "category")


def branch_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, region) of each distinct flat branch by the first contained key."""
    names = Tables(spark, tables_dir).flat().select(F.col("payload.BranchName").alias("branch_raw")).distinct()
    return branches.flat_places(names)


def _nested_branch_names(t: Tables) -> DataFrame:
    docs = t.nested()
    loc = docs.select(F.explode("data.locations").alias("loc"))
    return loc.select(F.col("loc.name").alias("branch_raw")).distinct()


def branch_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most similar place key of each distinct nested branch name."""
    return branches.nested_matches(_nested_branch_names(Tables(spark, tables_dir)))


def branch_standardise(spark: SparkSession, tables_dir: str, min_similarity: float = 0.0) -> DataFrame:
    """(city, region, rule) of each distinct nested branch name."""
    p = branches.nested_places(_nested_branch_names(Tables(spark, tables_dir)), min_similarity=min_similarity)
    return p.select("branch_raw", "city", "region", "rule")


# ---------------------------------------------------------------------------
# Star loads
# ---------------------------------------------------------------------------


def _star(wh: Warehouse, results: list[loads.LoadResult]) -> DataFrame:
    return wh.star([r.load_id for r in results])


def flat_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat load into a fresh star; the loaded facts with their attributes."""
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    return _star(wh, [loads.flat_load(wh, t.flat())])


def nested_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested load into a fresh star; the loaded facts with their attributes."""
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    return _star(wh, [loads.nested_load(wh, t.nested())])


def run_full_load(spark: SparkSession, tables_dir: str, opts: loads.LoadOptions | None = None) -> tuple[Warehouse, list[loads.LoadResult]]:
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    return wh, loads.full_load(wh, t.flat(), t.nested(), opts)


def full_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat then nested load into one star; all loaded facts."""
    wh, results = run_full_load(spark, tables_dir)
    return _star(wh, results)


def fact_rerun_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load run twice with the duplicate guard; facts after the rerun."""
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    loads.full_load(wh, t.flat(), t.nested(), loads.LoadOptions(dedupe=True))
    loads.full_load(wh, t.flat(), t.nested(), loads.LoadOptions(dedupe=True))
    return wh.star()


def fact_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan facts and unused members per dimension after the full load."""
    wh, _ = run_full_load(spark, tables_dir)
    return key_integrity(wh.facts(), wh.dims())


def key_integrity(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in ["source", "type", "location", "time"]:
        key = f"{name}_id"
        used = facts.groupBy(key).agg(F.count("*").alias("n"))
        members = dims[name].select(F.col("id").alias(key)).distinct()
        j = used.join(members.withColumn("_m", F.lit(True)), key, "full")
        parts.append(
            j.agg(
                F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("n"))), F.lit(0)).alias("orphan_facts"),
                F.count_if(F.col("n").isNull()).alias("unused_members"),
                F.count_if(F.col("_m").isNotNull()).alias("members"),
            ).select(F.lit(name).alias("dimension"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "dimension",
        F.col("orphan_facts").cast("long"),
        F.col("unused_members").cast("long"),
        F.col("members").cast("long"),
    )


def fact_partition_write(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Facts of the full load read back from the year/month partitioned
    fact folder; with ``year`` and ``month`` only that partition is read."""
    wh, results = run_full_load(spark, tables_dir)
    facts = wh.facts()
    if year is not None:
        facts = facts.filter(F.col("year") == year)
    if month is not None:
        facts = facts.filter(F.col("month") == month)
    dims = wh.dims()
    star = facts.join(dims["source"].select(F.col("id").alias("source_id"), "source_name"), "source_id")
    star = star.join(dims["type"].select(F.col("id").alias("type_id"), "type_name"), "type_id")
    star = star.join(dims["location"].select(F.col("id").alias("location_id"), "city", "region"), "location_id")
    star = star.join(dims["time"].select(F.col("id").alias("time_id"), "date_time", "hour"), "time_id")
    return star.select(
        "year", "month", "source_name", "type_name", "city", "region", "date_time", "hour", "buy_price", "sell_price"
    )


def _dims_after_full_load(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    loads.prepare_full(wh, t.flat(), t.nested())
    return wh.dims()


def dim_type_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension after both loads."""
    return _dims_after_full_load(spark, tables_dir)["type"]


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension after both loads."""
    return _dims_after_full_load(spark, tables_dir)["location"]


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension after both loads."""
    return _dims_after_full_load(spark, tables_dir)["time"]


def dim_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source dimension after both loads."""
    return _dims_after_full_load(spark, tables_dir)["source"]


def dim_lookup_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup mode of the given dimensions resolved to one id."""
    t = Tables(spark, tables_dir)
    return dimensions.lookup_modes(t.dim("type"), t.dim("location"), t.dim("source"), t.dim("time"))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per load and outcome, with nested zero-price counts."""
    _, results = run_full_load(spark, tables_dir)
    return reduce(DataFrame.unionByName, [r.report for r in results])


# ---------------------------------------------------------------------------
# Reports over the loaded star
# ---------------------------------------------------------------------------


def loaded_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of a full load (flat, then nested) with their attributes."""
    wh, results = run_full_load(spark, tables_dir)
    return _star(wh, results)


def daily_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price statistics per source, product and place."""
    return reports.daily_price_summary(loaded_star(spark, tables_dir))


def price_change_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the mean sell price per source, product and place."""
    return reports.price_change_daily(reports.daily_price_summary(loaded_star(spark, tables_dir)))


def latest_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quoted prices per source, product and place."""
    return reports.latest_quote(loaded_star(spark, tables_dir))


def location_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of loaded facts per place within each source."""
    return reports.location_share(loaded_star(spark, tables_dir))


def source_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sell price gap between the nested and the flat source."""
    return reports.source_price_gap(loaded_star(spark, tables_dir))


def monthly_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate monthly median and 90th percentile of sell price per product."""
    return reports.monthly_price_quantiles(loaded_star(spark, tables_dir))


def product_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing quote days per source and product."""
    return reports.product_day_gaps(loaded_star(spark, tables_dir))


def product_spread_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five products by mean spread per month."""
    return reports.product_spread_ranking(loaded_star(spark, tables_dir))


def monthly_region_category_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean prices per region and product category."""
    return reports.monthly_region_category_prices(loaded_star(spark, tables_dir))


def implausible_prices(spark: SparkSession, tables_dir: str, factor: float = 10) -> DataFrame:
    """Loaded facts priced far off the day's level, written to a table of their own."""
    wh, results = run_full_load(spark, tables_dir)
    return wh.stage("implausible_prices", reports.implausible_prices(_star(wh, results), factor))


def daily_price_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless daily mean prices per source and product, over plausible facts."""
    wh, results = run_full_load(spark, tables_dir)
    star = _star(wh, results)
    odd = wh.stage("implausible_prices", reports.implausible_prices(star))
    return reports.daily_price_series(reports.plausible_prices(star, odd))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily price series, written once for jobs that read it several times."""
    path = f"{shared_scratch(spark)}/daily_price_series"
    daily_price_series(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def price_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sell price one day ahead, for the last 30 days and the day after the data."""
    return market.price_forecast(_series(spark, tables_dir))


def holding_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return of each product when held for 30, 90 or 365 days."""
    return market.holding_returns(daily_price_series(spark, tables_dir))


def nested_vs_last_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested quotes beside the latest flat price known at their time, over plausible facts."""
    wh, results = run_full_load(spark, tables_dir)
    star = _star(wh, results)
    odd = wh.stage("implausible_prices", reports.implausible_prices(star))
    return market.nested_vs_last_flat(reports.plausible_prices(star, odd))


def monthly_figures_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly figures of both sources, each brought up to date by two loads of one half of its rows."""
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    for source, accepted in ((S.FLAT_SOURCE[0], _flat_accepted(t)), (S.NESTED_SOURCE[0], _nested_accepted(t))):
        first_half = F.day("date_time") <= 15
        for k, half in enumerate((first_half, ~first_half)):
            figures.add_quotes(wh, accepted.filter(half), source, f"{source}-{k}")
    return figures.monthly_figures(wh)


def product_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product members that differ only in spelling merged after a full load."""
    wh, _ = run_full_load(spark, tables_dir)
    return loads.merge_products(wh)


# ---------------------------------------------------------------------------
# Reports over the inputs
# ---------------------------------------------------------------------------


def _flat_accepted(t: Tables) -> DataFrame:
    return flat.accepted(flat.validate(t.flat()))


def _nested_accepted(t: Tables) -> DataFrame:
    return nested.accepted(nested.validate(nested.flatten(t.nested())))


def daily_branch_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted flat rows and distinct quoting branches per day."""
    return reports.daily_branch_count(_flat_accepted(Tables(spark, tables_dir)))


def flat_quote_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-crawled flat quotes collapsed to one per day, branch and product."""
    return reports.flat_quote_dedupe(_flat_accepted(Tables(spark, tables_dir)))


def zero_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested points kept with a zero price, per branch and product."""
    return reports.zero_price_points(_nested_accepted(Tables(spark, tables_dir)))


def hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested points per quote hour, with the noon defaults counted apart."""
    return reports.hour_profile(_nested_accepted(Tables(spark, tables_dir)))


def location_dim_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or contradictory members of the location dimension."""
    return reports.location_dim_anomalies(Tables(spark, tables_dir).dim("location"))


def type_dim_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product members whose stored purity or category disagree with the rules."""
    dim = Tables(spark, tables_dir).dim("type")
    r = products.with_rules(dim, "type_name", "expected_purity", "expected_category")
    differs = ~F.col("purity").eqNullSafe(F.col("expected_purity")) | ~F.col("category").eqNullSafe(
        F.col("expected_category")
    )
    return r.filter(differs).select("id", "type_name", "purity", "expected_purity", "category", "expected_category")


def _needed_grains(t: Tables) -> DataFrame:
    f = dimensions.time_grains(_flat_accepted(t))
    n = dimensions.time_grains(_nested_accepted(t))
    return f.unionByName(n).distinct()


def time_dim_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Needed time grains per month: already in the time dimension, or missing."""
    t = Tables(spark, tables_dir)
    keys = ["day", "month", "year", "hour"]
    held = t.dim("time").select(*keys).distinct().withColumn("_held", F.lit(True))
    g = _needed_grains(t).join(held, keys, "left")
    return g.groupBy("year", "month").agg(
        F.count("*").alias("needed"),
        F.count_if(F.col("_held").isNotNull()).alias("present"),
    ).select("year", "month", "needed", "present", (F.col("needed") - F.col("present")).alias("missing"))


def _folded_names(t: Tables) -> DataFrame:
    """(type_name, folded, rows) of each product name, with the accepted rows that carry it."""
    rows = (
        _flat_accepted(t).select("type_name").unionByName(_nested_accepted(t).select("type_name"))
    ).groupBy("type_name").agg(F.count("*").alias("rows"))
    known = t.dim("type").select("type_name", F.lit(0).cast("long").alias("rows"))
    names = rows.unionByName(known).filter("type_name is not null").groupBy("type_name").agg(F.sum("rows").alias("rows"))
    return names.withColumn("folded", text.fold_name(F.col("type_name")))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product names equal up to case, Unicode form and white space."""
    g = _folded_names(Tables(spark, tables_dir)).groupBy("folded").agg(
        F.count("*").alias("variants"), F.array_sort(F.collect_list("type_name")).alias("names"), F.sum("rows").alias("rows")
    )
    return g.filter(F.col("variants") >= 2)


def product_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product names that are probably one name, typed differently."""
    path = f"{shared_scratch(spark)}/folded_names"
    _folded_names(Tables(spark, tables_dir)).groupBy(F.col("folded").alias("name")).agg(F.sum("rows").alias("rows")).write.parquet(path)
    return names.similar_names(spark.read.parquet(path))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("branch_name").alias("branch_raw")).agg(F.count("*").alias("rows"))


def unmatched_branch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch texts of accepted rows that resolve to no city, per load."""
    t, wh = Tables(spark, tables_dir), new_warehouse(spark, tables_dir)
    found = {"flat": branches.flat_places(_counted(_flat_accepted(t)), "rows"), "nested": branches.nested_places(_counted(_nested_accepted(t)), "rows")}
    # Stored first, so that the filter can't move the rules to every row.
    out = [wh.stage(f"{load}_places", p).filter(F.col("city") == S.UNKNOWN).select(F.lit(load).alias("load"), "branch_raw", "region", "rows") for load, p in found.items()]
    return out[0].unionByName(out[1])


def branch_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch texts the flat and the nested rule place differently."""
    t = Tables(spark, tables_dir)
    texts = t.flat().select(F.col("payload.BranchName").alias("branch_raw")).unionByName(_nested_branch_names(t)).filter("branch_raw is not null").distinct()
    flat_rule = branches.flat_places(texts).withColumnsRenamed({"city": "flat_city", "region": "flat_region"})
    both = branches.nested_places(flat_rule, "flat_city", "flat_region").withColumnsRenamed({"city": "nested_city", "region": "nested_region"})
    differs = (F.col("flat_city") != F.col("nested_city")) | (F.col("flat_region") != F.col("nested_region"))
    # Stored first, so that the filter can't move both rules to every row.
    placed = new_warehouse(spark, tables_dir).stage("branch_places", both)
    return placed.filter(differs).select("branch_raw", "flat_city", "flat_region", "nested_city", "nested_region", "score")


# ---------------------------------------------------------------------------
# Crawl over the fetch log
# ---------------------------------------------------------------------------


def _checked(t: Tables) -> DataFrame:
    return replies.with_checks(replies.distinct_replies(t.replies()))


def log_end(replies_df: DataFrame):
    """Latest requested day of the fetch log: the end day of a run over it."""
    return replies_df.agg(F.max(parse.flat_date(F.col("date")))).first()[0]


def reply_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed replies (bad status or non-JSON body), written and read back."""
    t = Tables(spark, tables_dir)
    root = shared_scratch(spark)
    replies.quarantine(_checked(t)).write.parquet(f"{root}/reply_quarantine")
    return spark.read.parquet(f"{root}/reply_quarantine")


def reply_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price records of every good reply."""
    return replies.records(_checked(Tables(spark, tables_dir))).select(*replies.RECORD_COLUMNS)


def reply_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Picked type, buy and sell of each distinct record text."""
    recs = replies.records(_checked(Tables(spark, tables_dir)))
    return recs.select(F.col("payload").alias("record"), "type", "buy", "sell").dropDuplicates(["record"])


def reply_key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per set of field names of the quote service."""
    return replies.key_sets(replies.records(_checked(Tables(spark, tables_dir))))


def endpoint_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes, retries, late fetches and unfetched days per endpoint."""
    return replies.fetch_health(_checked(Tables(spark, tables_dir)))


def checkpoint_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last successful day per endpoint from the saved crawl progress."""
    t = Tables(spark, tables_dir)
    return crawl.read_checkpoints(t.checkpoints(), t.replies())


def crawl_plan(spark: SparkSession, tables_dir: str, end=None, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """Days each endpoint must fetch up to ``end`` (default: the log's last day)."""
    t = Tables(spark, tables_dir)
    end = crawl.resolve_end(end if end is not None else log_end(t.replies()))
    return crawl.plan(crawl.read_checkpoints(t.checkpoints(), t.replies()), end, days)


def _status(t: Tables, end, days: int):
    end = crawl.resolve_end(end if end is not None else log_end(t.replies()))
    last = crawl.read_checkpoints(t.checkpoints(), t.replies())
    status = crawl.day_status(crawl.plan(last, end, days), crawl.reply_days(_checked(t)))
    return last, status, end


def crawl_day_status(spark: SparkSession, tables_dir: str, end=None, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """Status of each planned day: done, not_json, failed or never_fetched."""
    _, status, _ = _status(Tables(spark, tables_dir), end, days)
    return status.drop("chosen_reply_id")


def crawl_refetch_plan(spark: SparkSession, tables_dir: str, end=dt.date(2026, 1, 20), days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """Days behind the checkpoints without a good reply, as ranges to fetch again."""
    t = Tables(spark, tables_dir)
    last = crawl.read_checkpoints(t.checkpoints(), t.replies())
    return crawl.refetch_plan(last, crawl.reply_days(_checked(t)), crawl.resolve_end(end), days)


def checkpoint_advance(spark: SparkSession, tables_dir: str, end=None, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """New checkpoint per endpoint after a run over the fetch log."""
    last, status, end = _status(Tables(spark, tables_dir), end, days)
    return crawl.advance(last, status, end)


def new_crawl_store(spark: SparkSession, t: Tables) -> crawl.CrawlStore:
    return crawl.CrawlStore(spark, shared_scratch(spark), initial_checkpoints=t.checkpoints())


def reply_crawl_load(spark: SparkSession, tables_dir: str, end=None, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """One crawl run into a fresh record folder; the records it appended."""
    t = Tables(spark, tables_dir)
    end = end if end is not None else log_end(t.replies())
    store = new_crawl_store(spark, t)
    return crawl.crawl_run(store, t.replies(), crawl.CrawlOptions(end=end, days=days))


def crawl_record_files(spark: SparkSession, tables_dir: str, end=dt.date(2026, 1, 20), days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """One crawl up to ``end`` into JSON files and one into CSV files; both record folders read back."""
    t = Tables(spark, tables_dir)
    out = []
    for fmt in ("json", "csv"):
        store = crawl.CrawlStore(spark, shared_scratch(spark), t.checkpoints(), record_format=fmt)
        crawl.crawl_run(store, t.replies(), crawl.CrawlOptions(end=end, days=days))
        out.append(store.records().select(F.lit(fmt).alias("format"), *record_files.RECORD_FIELDS))
    return out[0].unionByName(out[1])


def crawl_resume_after_stop(spark: SparkSession, tables_dir: str, end=None, days: int = crawl.DEFAULT_DAYS,
                            stop_after: str = "records") -> DataFrame:
    """A run stopped after committing ``stop_after``, then a full rerun; the
    record folder afterwards."""
    t = Tables(spark, tables_dir)
    end = end if end is not None else log_end(t.replies())
    store = new_crawl_store(spark, t)
    crawl.crawl_run(store, t.replies(), crawl.CrawlOptions(end=end, days=days, stop_after=stop_after))
    crawl.crawl_run(store, t.replies(), crawl.CrawlOptions(end=end, days=days))
    return store.records().select(*replies.RECORD_COLUMNS)


# ---------------------------------------------------------------------------
# The daily run, over recorded answers of the service
# ---------------------------------------------------------------------------

#: Last day of the recorded answers.
ANSWERS_END = dt.date(2026, 1, 20)


def _live_store(spark: SparkSession, t: Tables) -> crawl.CrawlStore:
    return crawl.CrawlStore(spark, shared_scratch(spark), initial_checkpoints=t.targets())


def crawl_http_fetch(spark: SparkSession, tables_dir: str, end=ANSWERS_END, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """Raw reply of each open day of each endpoint; days without an answer have no status."""
    t = Tables(spark, tables_dir)
    store = _live_store(spark, t)
    planned = crawl.plan(crawl.read_checkpoints(t.targets(), t.targets()), crawl.resolve_end(end), days)
    replies_df = live.fetch_days(store, planned, service.recorded_transport(t.answers()), "first")
    return planned.join(replies_df.withColumn("day", parse.flat_date(F.col("date"))), ["endpoint", "day"], "left").select("endpoint", "day", "status", "body")


def live_crawl_run(spark: SparkSession, tables_dir: str, end=ANSWERS_END, days: int = crawl.DEFAULT_DAYS) -> DataFrame:
    """One daily run into a fresh star: what each endpoint gave, and its new checkpoint."""
    t = Tables(spark, tables_dir)
    return live.daily_run(_live_store(spark, t), new_warehouse(spark, tables_dir), service.recorded_transport(t.answers()), end, days)


# ---------------------------------------------------------------------------
# Record folders and the crawl-to-warehouse chain
# ---------------------------------------------------------------------------


def record_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl records written as CSV with a header and read back."""
    recs = reply_flatten(spark, tables_dir).select(*record_files.RECORD_FIELDS)
    path = f"{shared_scratch(spark)}/records_csv"
    record_files.append_csv(recs, path)
    return record_files.read_csv(spark, path)


def record_json_append(spark: SparkSession, tables_dir: str, cut=None) -> DataFrame:
    """Records of days up to ``cut`` appended, then those of later days, to one
    JSON record folder; the folder read back.  The default cut is the middle
    day of the requested-day span."""
    root = shared_scratch(spark)
    # Two runs and the middle day read the records, so they are taken from the replies once.
    reply_flatten(spark, tables_dir).write.parquet(f"{root}/records")
    recs = spark.read.parquet(f"{root}/records")
    day = parse.flat_date(F.col("date"))
    if cut is None:
        lo, hi = recs.agg(F.min(day), F.max(day)).first()
        cut = lo + (hi - lo) / 2 if lo is not None else None
    first = F.coalesce(day <= F.lit(cut).cast("date"), F.lit(False))
    record_files.append_json(recs.filter(first), f"{root}/records_json")
    record_files.append_json(recs.filter(~first), f"{root}/records_json")
    return record_files.read_json(spark, f"{root}/records_json")


def records_to_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl run, then its appended records loaded through the flat star load."""
    t = Tables(spark, tables_dir)
    store = new_crawl_store(spark, t)
    appended = crawl.crawl_run(store, t.replies(), crawl.CrawlOptions(end=log_end(t.replies())))
    wh = new_warehouse(spark, tables_dir)
    return _star(wh, [loads.flat_load(wh, flat.records_as_quotes(appended))])


def incremental_flat_load(spark: SparkSession, tables_dir: str, last_loaded=None, end=None, split=None) -> DataFrame:
    """Flat quotes after the day ``last_loaded`` (None: no lower bound) up to ``end``.

    They are loaded in two runs, up to ``split`` and after it, and each run
    moves the load mark.  ``split`` and ``end`` are by default the middle and
    the last accepted day.  Returns the facts of both runs.
    """
    t = Tables(spark, tables_dir)
    days = flat.validate(t.flat()).filter(F.col("reason").isNull())
    lo, hi = days.agg(F.min("date_time"), F.max("date_time")).first()
    lo, end = last_loaded or lo, end or hi
    wh = new_warehouse(spark, tables_dir)
    if lo is None:
        return _star(wh, [])
    split = split or lo + (end - lo) / 2
    r1 = loads.incremental_flat_load(wh, t.flat(), split, last_loaded)
    r2 = loads.incremental_flat_load(wh, t.flat(), end)
    return _star(wh, [r1, r2])


def quote_corrections(spark: SparkSession, tables_dir: str, split: int | None = None) -> DataFrame:
    """All flat quotes with their replaced versions marked as deleted.

    Quotes get their record ids in the order in which the service publishes
    them.  Those up to the id ``split`` (default: the middle one) are loaded
    first, then the later ones, which correct some of the earlier.
    """
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    record = F.col("payload.Id")
    if split is None:
        lo, hi = t.flat().agg(F.min(record), F.max(record)).first()
        split = (lo + hi) // 2 if lo is not None else 0
    early = F.coalesce(record <= split, F.lit(True))
    for part in (early, ~early):
        corrections.load_quotes(wh, t.flat().filter(part))
    return corrections.quotes(wh)


# ---------------------------------------------------------------------------
# Streaming loads
# ---------------------------------------------------------------------------


def _stream_twice(spark: SparkSession, tables_dir: str, table: str, run) -> DataFrame:
    t = Tables(spark, tables_dir)
    wh = new_warehouse(spark, tables_dir)
    for _ in range(2):  # a restart with no new file commits nothing
        run(spark, wh, t.path(table), f"{wh.root}/_stream/{table}")
    return wh.star()


def resumable_flat_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat quote files loaded by a stream, then the stream restarted."""
    return _stream_twice(spark, tables_dir, "price_records", streaming.stream_flat_load)


def flat_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat quote rows loaded into the star as a stream."""
    return _stream_twice(spark, tables_dir, "price_records", streaming.stream_flat_load)


def resumable_nested_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested document files loaded by a stream, then the stream restarted."""
    return _stream_twice(spark, tables_dir, "price_docs", streaming.stream_nested_load)


def reply_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch log ingested as a stream; records of each done day's chosen reply.

    The final checkpoints (every requested day planned) are written to
    ``<root>/checkpoints``.
    """
    t = Tables(spark, tables_dir)
    root = shared_scratch(spark)
    for _ in range(2):  # a restart with no new file changes nothing
        streaming.stream_reply_ingest(spark, t.path("service_replies"), root)
    days = streaming.ingested_days(spark, root)
    last = crawl.read_checkpoints(t.checkpoints(), t.replies())
    end = log_end(t.replies())
    first = days.agg(F.min("day")).first()[0]
    span = (end - first).days + 1 if first is not None and end is not None else 1
    status = crawl.day_status(crawl.plan(last, end, span), days)
    store = crawl.CrawlStore(spark, root)
    store.save_checkpoints(crawl.advance(last, status, end))
    return streaming.ingested_records(spark, root, t.replies())
