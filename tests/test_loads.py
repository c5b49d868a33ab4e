"""Star loads: row accounting, key integrity, reruns, streams and file round trips."""

import datetime as dt
import json
import os
import tempfile
import threading
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aurum import jobs
from aurum import schemas as S
from aurum.operators import dimensions, flat, nested
from aurum.plans import corrections, loads
from aurum.plans.warehouse import Warehouse
from aurum.sinks import records as record_files
from aurum.sources import tables
from aurum.sources.tables import Tables
from aurum.streaming import loads as streaming


def _bag(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_accept_and_reject_partition_the_input(spark, small):
    n = spark.read.parquet(f"{small}/price_records.parquet").count()
    assert jobs.flat_accept(spark, small).count() + jobs.flat_reject(spark, small).count() == n
    pts = jobs.nested_flatten(spark, small).count()
    assert jobs.nested_accept(spark, small).count() + jobs.nested_reject(spark, small).count() == pts


def test_full_load_keys_and_report(spark, small):
    wh, results = jobs.run_full_load(spark, small)
    integ = {r["dimension"]: r for r in jobs.key_integrity(wh.facts(), wh.dims()).collect()}
    assert all(integ[d]["orphan_facts"] == 0 for d in ("source", "type", "location", "time"))
    facts = wh.facts().count()
    assert facts == jobs.flat_accept(spark, small).count() + jobs.nested_accept(spark, small).count()
    assert wh.star().count() == facts
    # Existing members keep their ids; new ids are above all old ones and unique.
    t = Tables(spark, small)
    for name in ("type", "location", "time", "source"):
        old = {r["id"] for r in t.dim(name).collect()}
        new = [r["id"] for r in wh.dim(name).collect()]
        assert len(new) == len(set(new)) and old <= set(new)
        assert all(i > max(old) for i in set(new) - old)
    # One member per natural key among members the job created.
    tim = wh.dim("time")
    assert tim.groupBy("day", "month", "year", "hour").count().filter("count > 1").count() == 0
    report = {(r["source_name"], r["outcome"]): r["n"] for r in jobs.load_report(spark, small).collect()}
    assert sum(v for (s, _), v in report.items() if s == "SJC") == spark.read.parquet(
        f"{small}/price_records.parquet").count()


def test_rerun_with_guard_appends_nothing(spark, small):
    once = jobs.full_star_load(spark, small)
    twice = jobs.fact_rerun_dedupe(spark, small)
    assert _bag(once) == _bag(twice)


def test_fact_partition_read_alone(spark, small):
    allf = jobs.fact_partition_write(spark, small)
    y, m = allf.select("year", "month").first()
    one = jobs.fact_partition_write(spark, small, year=y, month=m)
    assert _bag(one) == _bag(allf.filter((F.col("year") == y) & (F.col("month") == m)))


def test_incremental_runs_compose(spark, small):
    full = jobs.flat_star_load(spark, small)
    inc = jobs.incremental_flat_load(spark, small)
    assert _bag(full) == _bag(inc)


def test_stream_of_file_drops_with_restart(spark, small):
    """Three file drops, a restart between them and a replayed batch id."""
    drops = tempfile.mkdtemp(prefix="drops-")
    table = pq.read_table(f"{small}/price_records.parquet")
    third = table.num_rows // 3
    parts = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=Tables(spark, small).dim_paths())
    ckpt = os.path.join(wh.root, "_stream")
    pq.write_table(parts[0], os.path.join(drops, "part-0.parquet"))
    streaming.stream_flat_load(spark, wh, drops, ckpt)
    pq.write_table(parts[1], os.path.join(drops, "part-1.parquet"))
    pq.write_table(parts[2], os.path.join(drops, "part-2.parquet"))
    streaming.stream_flat_load(spark, wh, drops, ckpt, max_files_per_trigger=1)
    streaming.stream_flat_load(spark, wh, drops, ckpt)
    # A replayed batch finds its commit and writes nothing.
    before = wh.facts().count()
    query = wh.facts().filter("load_id like '%-1'").first().load_id.removesuffix("-1")
    loader = streaming.batch_loader(wh, lambda: query, loads.flat_load, loads.LoadOptions())
    loader(spark.read.schema(S.FLAT).parquet(os.path.join(drops, "part-1.parquet")), 1)
    assert wh.facts().count() == before
    batch = jobs.flat_star_load(spark, small)
    assert _bag(wh.star()) == _bag(batch)
    one = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=Tables(spark, small).dim_paths())
    loads.flat_load(one, Tables(spark, small).flat())
    for name, keys in (("type", ["type_name", "purity", "category"]), ("location", ["city", "region"]),
                       ("time", ["day", "month", "year", "hour"]), ("source", ["source_name", "source_url"])):
        assert _bag(wh.dim(name), keys) == _bag(one.dim(name), keys), name


def test_two_streams_into_one_warehouse(spark, small):
    """Streams of two folders, each with its own checkpoint, lose nothing."""
    table = pq.read_table(f"{small}/price_records.parquet")
    half = table.num_rows // 2
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=Tables(spark, small).dim_paths())
    for k, part in enumerate((table.slice(0, half), table.slice(half))):
        folder = tempfile.mkdtemp(prefix="drops-")
        pq.write_table(part, os.path.join(folder, "part-0.parquet"))
        streaming.stream_flat_load(spark, wh, folder, os.path.join(wh.root, f"_stream{k}"))
    assert _bag(wh.star()) == _bag(jobs.flat_star_load(spark, small))


@pytest.mark.parametrize("step", ["publish_dim", "append_facts", "write_load", "write_table"])
def test_load_stopped_at_any_write_and_repeated(spark, small, monkeypatch, step):
    """A load that stops right after a write gives, run again, what one clean run gives."""
    t = Tables(spark, small)
    end = dt.date(2100, 1, 1)

    def tables(wh):
        return [_bag(wh.star()), _bag(wh.read_table("quarantine", "flat")), _bag(wh.read_table("reports", "load_report")), *[_bag(d) for d in wh.dims().values()]]

    clean = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    loads.incremental_flat_load(clean, t.flat(), end)
    root = tempfile.mkdtemp(prefix="wh-")
    real = getattr(Warehouse, step)

    def stop(self, *args):
        real(self, *args)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(Warehouse, step, stop)
        with pytest.raises(InterruptedError):
            loads.incremental_flat_load(Warehouse(spark, root, seed=t.dim_paths()), t.flat(), end)
    again = Warehouse(spark, root, seed=t.dim_paths())
    if step != "write_table":  # the last write; its load mark moves on
        loads.incremental_flat_load(again, t.flat(), end)
    assert tables(again) == tables(clean)


def test_incremental_loads_of_other_rows_over_loaded_days(spark, small):
    """Two feeds over the same days, and late rows after a stop, all become facts."""
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    end = dt.date(2100, 1, 1)
    part = lambda *k: t.flat().filter((F.crc32(F.coalesce("payload.TypeName", F.lit("")).cast("binary")) % 4).isin(*k))
    loads.incremental_flat_load(wh, part(0), end, last_loaded=None)
    loads.incremental_flat_load(wh, part(1), end, last_loaded=None)
    assert _bag(wh.star()) == _bag(jobs.flat_star_load(spark, small), S.STAR_COLUMNS) - _bag(_loaded_alone(spark, t, part(2, 3)))
    append = Warehouse.append_facts
    with pytest.MonkeyPatch.context() as m:
        m.setattr(Warehouse, "append_facts", lambda self, facts: (append(self, facts), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            loads.incremental_flat_load(wh, part(2), end, last_loaded=None)
    loads.incremental_flat_load(wh, part(2, 3), end, last_loaded=None)
    assert _bag(wh.star()) == _bag(jobs.flat_star_load(spark, small))
    assert loads.load_mark(wh) == end
    loads.incremental_flat_load(wh, part(0), dt.date(2023, 1, 1), last_loaded=None)  # the mark never moves back
    assert loads.load_mark(wh) == end


def _loaded_alone(spark, t, rows):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    loads.flat_load(wh, rows)
    return wh.star()


def test_streaming_batches_never_search_the_facts(spark, small, monkeypatch):
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    monkeypatch.setattr(Warehouse, "facts", None)
    loader = streaming.batch_loader(wh, lambda: "q", loads.flat_load, loads.LoadOptions())
    loader(t.flat(), 0)
    loader(t.flat(), 0)  # a replayed batch
    monkeypatch.undo()
    assert wh.facts().count() == jobs.flat_accept(spark, small).count()


def _quotes_by_hand(rows):
    """Made-up quotes as (record_id, branch, type, day, price) with the mark that each must get."""
    groups = {}
    for r in rows:
        groups.setdefault((r[3], r[1], r[2]), []).append(r)
    last = {k: max(v, key=lambda r: (r[0] is not None, r[0] or 0, r[4])) for k, v in groups.items()}
    out = Counter()
    for k, v in groups.items():
        out.update((*r, 1) for r in v)
        out[(*last[k], 1)] -= 1
        out[(*last[k], 0)] += 1
    return +out


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (0,)])
def test_corrections_mark_earlier_versions(spark, small, order):
    rows = [
        (5, "Hà Nội", "SJC", "01/03/2024", 80.0), (9, "Hà Nội", "SJC", "01/03/2024", 81.0), (7, "Hà Nội", "SJC", "01/03/2024", 99.0),
        (5, "hà nội", "SJC", "01/03/2024", 80.0), (None, None, "SJC", "02/04/2024", 80.0), (None, None, "SJC", "02/04/2024", 82.0),
        (3, None, None, "02/04/2024", 70.0), (3, None, None, "02/04/2024", 70.0), (3, None, None, "02/04/2024", 70.0), (1, "Huế", "N", "05/04/2024", 1.0),
    ]
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    made = [(d, "x", f"{p}", f"{p}", {"Id": i, "BranchName": b, "TypeName": n}) for i, b, n, d, p in rows]
    for k in order:
        corrections.load_quotes(Warehouse(spark, wh.root, t.dim_paths()), spark.createDataFrame(made[k :: len(order)], S.FLAT), loads.LoadOptions(load_id=f"part{k}"))
    # A repeated load changes nothing; a load without valid rows neither.
    corrections.load_quotes(Warehouse(spark, wh.root, t.dim_paths()), spark.createDataFrame(made[0 :: len(order)], S.FLAT), loads.LoadOptions(load_id="part0"))
    corrections.load_quotes(Warehouse(spark, wh.root, t.dim_paths()), spark.createDataFrame([("x", "x", "1", "1", None)], S.FLAT))
    got = corrections.quotes(Warehouse(spark, wh.root, t.dim_paths()))
    day = F.date_format("date_time", "dd/MM/yyyy")
    assert _bag(got.select("record_id", "branch_name", "type_name", day, F.col("buy_price") / 1000, "is_deleted")) == _quotes_by_hand(rows)


def test_corrections_over_the_tables(spark, small):
    got = jobs.quote_corrections(spark, small)
    columns = [c for c in S.STAR_COLUMNS if c != "is_deleted"]
    assert _bag(got, columns) == _bag(jobs.flat_star_load(spark, small), columns)
    keys = ["date_time", "branch_name", "type_name", "record_id", "buy_price", "sell_price"]
    assert _bag(got.filter("is_deleted = 0"), keys) == _bag(jobs.flat_quote_dedupe(spark, small), keys)


def test_failed_full_load_leaves_no_facts(spark, small):
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    with pytest.raises(AnalysisException):
        loads.full_load(wh, t.flat(), t.nested().drop("data"))
    assert wh.facts().isEmpty()


def test_guard_reads_only_the_months_of_new_facts(spark, small, capsys):
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    loads.flat_load(wh, t.flat())
    new = wh.stage("new", wh.facts().filter("year = 2024 and month = 5"))
    left = loads.without_written(new, wh.facts())
    left.explain("formatted")
    assert "((year#" in capsys.readouterr().out.split("PartitionFilters: ")[-1].split("\n")[0]
    assert left.isEmpty()


def test_csv_round_trip_keeps_odd_texts(spark):
    # Made-up records: commas, quotes, line breaks, blanks, nulls and long text.
    rows = [
        ("01/01/2024", "SJC, 1L", '82,500', 'say "hi"', '{"a":"x,y"}'),
        ("02/01/2024", "line\nbreak", "  padded  ", None, "đồng \r\n ✓"),
        ("03/01/2024", "", None, "", "z" * 5000),
    ]
    df = spark.createDataFrame(rows, record_files.RECORD_TEXT)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "records")
    record_files.append_csv(df, path)
    record_files.append_csv(df, path)
    back = record_files.read_csv(spark, path)
    want = Counter(tuple("" if v is None else v for v in r) for r in rows)
    assert _bag(back) == Counter({k: 2 * v for k, v in want.items()})
    with open(sorted(p for p in (os.path.join(path, f) for f in os.listdir(path)) if p.endswith(".csv"))[0]) as fh:
        assert fh.readline().rstrip("\n") == "date,type,buy,sell,payload"


def test_json_append_gives_both_runs(spark, small):
    recs = jobs.reply_flatten(spark, small).select(*record_files.RECORD_FIELDS)
    back = jobs.record_json_append(spark, small)
    assert _bag(back) == _bag(recs)


def test_records_to_star(spark, small):
    got = jobs.records_to_star(spark, small)
    assert got.count() > 0
    assert got.filter(F.col("source_name") != "SJC").count() == 0


def _json_arrays(df, folder):
    """The rows of ``df`` as two files of one array each, over many lines."""
    rows = [json.loads(r) for r in df.toJSON().collect()]
    os.makedirs(folder)
    for k in range(2):
        with open(os.path.join(folder, f"{k}.json"), "w", encoding="utf-8") as f:
            json.dump(rows[k::2], f, ensure_ascii=k == 0, indent=1)


def test_load_from_json_array_files(spark, small):
    t, root = Tables(spark, small), tempfile.mkdtemp(prefix="json-")
    _json_arrays(t.flat(), f"{root}/flat")
    _json_arrays(t.nested(), f"{root}/nested")
    wh = Warehouse(spark, f"{root}/wh", seed=t.dim_paths())
    loads.json_file_load(wh, f"{root}/flat", f"{root}/nested")
    assert _bag(wh.star()) == _bag(jobs.full_star_load(spark, small))
    with open(f"{root}/flat/1.json", "a") as f:
        f.write("]")
    with open(f"{root}/flat/0.json", "w") as f:
        f.write('[{"date": "01/01/2024",')  # cut off
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        loads.json_file_load(wh, f"{root}/flat", f"{root}/nested")


def test_json_array_is_read_in_small_parts():
    # Made-up values with brackets, quotes and commas inside strings.
    rows = [{"a": f'x{{[",\\{k}', "b": [[k], {"c": "]"}]} for k in range(50)] + ["]", "[", ",", 7]
    dense = "[" + "\n,".join(map(json.dumps, rows)) + "\n]\n"
    for text in (json.dumps(rows, indent=2), json.dumps(rows), dense, "[\n" + ",\n".join(map(json.dumps, rows)) + "]", "[\n\n]"):
        parts = list(tables.array_parts(text.split("\n"), size=100))
        assert [x for p in parts for x in json.loads(p)] == json.loads(text)
        assert text.count("\n") < 9 or max(map(len, parts)) < 300
    for wrong in ("", "{}", "[1\n2]", "[1,\n,2]", "[,\n1]", "[1,\n]", "[1,\n2", "[1\n,"):
        with pytest.raises(ValueError, match="MALFORMED|delimiter|Expecting"):
            [json.loads(p) for p in tables.array_parts(wrong.split("\n"), size=1)]


def test_loads_parse_each_row_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(price):
        seen.add(1)
        return price

    rows = [("01/02/2024", "SJC", "1,000", "1,100" if k % 2 else "n/a", {"TypeName": "x", "BranchName": "Hue"}) for k in range(40)]
    raw = spark.createDataFrame(rows, S.FLAT).withColumn("buy", F.udf(counted, "string")("buy"))
    wh = Warehouse(spark, str(tmp_path))
    result = loads.flat_load(wh, raw)
    assert {r.outcome: r.n for r in result.report.collect()} == {"accepted": 20, "bad_price": 20}
    assert seen.value == len(rows)


def test_keys_of_a_load_are_found_in_one_pass(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(name):
        seen.add(1)
        return name

    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    rows = [(days[k % 2], 12, None if k % 3 else "ring", None if k % 5 else "Hue") for k in range(60)]
    accepted = spark.createDataFrame(rows, "date_time date, hour int, type_name string, branch_name string")
    accepted = accepted.withColumn("type_name", F.udf(counted, "string")("type_name"))
    keys = loads.stage_keys(Warehouse(spark, str(tmp_path)), accepted)
    assert _bag(keys.types) == Counter([(None,), ("ring",)])
    assert _bag(keys.branches) == Counter([(None,), ("Hue",)])
    assert _bag(keys.times) == Counter((d, 12) for d in days)
    assert seen.value == len(rows)


def test_guard_stores_no_copy_of_the_facts(spark, tmp_path):
    def quote(buy):
        return ("01/02/2024", "SJC", buy, "1,100", {"TypeName": None, "BranchName": None})

    wh = Warehouse(spark, str(tmp_path))
    # A quote that stands twice in one load stays twice; -0 and 0 are one price.
    for prices in (["1,000", "1,000", "0"], ["1,000", "-0", "2,000"]):
        loads.flat_load(wh, spark.createDataFrame([quote(b) for b in prices], S.FLAT), loads.LoadOptions(dedupe=True))
    assert sorted(r.buy_price for r in wh.facts().collect()) == [0, 1e6, 1e6, 2e6]
    staged = [spark.read.parquet(str(p)) for p in tmp_path.glob("staging/*/*")]
    assert staged and not any("load_id" in df.columns for df in staged)


def test_merged_products_keep_all_facts(spark, small):
    wh, _ = jobs.run_full_load(spark, small)
    before, members = wh.star().collect(), [r.type_name for r in wh.dim("type").collect()]
    fold = lambda x: None if x is None else " ".join(unicodedata.normalize("NFC", x).lower().split())
    facts, groups = Counter(r.type_name for r in before), {}
    for name in members:
        groups.setdefault(fold(name), []).append(name)
    kept = {k: min(v, key=lambda n: (-facts[n], n or "")) for k, v in groups.items()}
    got = {r.type_name: (r.merged, r.facts) for r in loads.merge_products(wh).collect()}
    assert got == {kept[k]: (len(v), sum(facts[n] for n in set(v))) for k, v in groups.items()}
    assert len(got) < len(members)
    rest = [c for c in S.STAR_COLUMNS if c not in ("type_name", "purity", "category")]
    want = Counter((kept[fold(r.type_name)], *(r[c] for c in rest)) for r in before)
    reopened = Warehouse(spark, wh.root)
    assert _bag(reopened.star(), ["type_name", *rest]) == want
    loads.flat_load(reopened, Tables(spark, small).flat())  # later loads append to the rewritten facts
    assert reopened.star().count() == len(before) + jobs.flat_accept(spark, small).count()


def test_both_feeds_are_checked_at_the_same_time(spark, small, monkeypatch):
    met = threading.Barrier(2, timeout=60)
    for feed in (flat, nested):
        monkeypatch.setattr(feed, "validate", lambda rows, validate=feed.validate: (met.wait(), validate(rows))[1])
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    loads.prepare_full(wh, t.flat(), t.nested())
    # Another reader finds the versions that the log names, two of each dimension.
    assert {n: Warehouse(spark, wh.root).version(n) for n in S.DIM_SCHEMAS} == dict.fromkeys(S.DIM_SCHEMAS, 2)


def test_record_ids_are_stored_only_for_loads_that_keep_them(spark, small):
    t = Tables(spark, small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), seed=t.dim_paths())
    assert loads.prepare_flat(wh, t.flat()).accepted.filter("record_id is not null").isEmpty()
    kept = loads.prepare_flat(wh, t.flat(), keep=["record_id"]).facts
    assert _bag(kept, ["record_id"]) == _bag(flat.accepted(flat.validate(t.flat())), ["record_id"])


def test_staged_tables_are_read_back_without_a_job(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    spark.sparkContext.setJobGroup("staging", "")
    try:
        staged = wh.stage("numbers", spark.range(3))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("staging")) == 1  # the write
    assert staged.dtypes == [("id", "bigint")] and _bag(staged) == Counter([(0,), (1,), (2,)])


def test_a_new_source_is_added_without_python_on_executors(spark, small):
    dim = Tables(spark, small).dim("source")
    added = dimensions.upsert_source(dim, True, "a new source", None, "its text", update=False)
    assert "ExistingRDD" not in added._jdf.queryExecution().executedPlan().toString()
    assert _bag(added) - _bag(dim) == Counter([(dimensions.max_id(dim) + 1, "a new source", None, "its text")])


def test_flat_dimensions_do_not_wait_for_nested_rows(spark, small, monkeypatch):
    published, publish, validate = threading.Event(), Warehouse.publish_dim, nested.validate
    waited = []
    monkeypatch.setattr(Warehouse, "publish_dim", lambda *args: (publish(*args), published.set())[0])
    monkeypatch.setattr(nested, "validate", lambda rows: (waited.append(published.wait(timeout=60)), validate(rows))[1])
    jobs.run_full_load(spark, small)
    assert waited == [True]


def test_the_day_of_a_document_is_parsed_once_for_all_its_points(spark, small):
    docs = Tables(spark, small).nested()
    checked = nested.validate(nested.dated_points(docs))
    assert _bag(checked) == _bag(nested.validate(nested.flatten(docs)))
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Generate explode") < plan.index("last_day(")  # steps further down run earlier
