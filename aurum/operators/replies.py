"""Raw replies of the quote service: validate, unwrap and read price records.

A reply body is parsed once with ``try_parse_json`` into a VARIANT, which
tells whether the body is one complete JSON value and what shape it has.
Key lookups need the record's fields in document order (the fallback takes
the first buy/sell-named field), and a VARIANT object keeps its keys
sorted, so records are also parsed with ``from_json`` into an ordered
``map<string, variant>``.  Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum import schemas as S
from aurum.functions import parse

RECORD_COLUMNS = ["reply_id", "endpoint", "date", "type", "buy", "sell", "payload"]


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per reply_id: a reply delivered twice repeats the whole row."""
    return replies.dropDuplicates(["reply_id"])


def ok_status(status: Column) -> Column:
    return status.between(200, 299)


def with_checks(replies: DataFrame) -> DataFrame:
    """Add the parsed body (``v``), ``ok_status``, ``good`` and ``reason``.

    reason: 'http_status' for a status outside 200-299, else 'not_json' for
    a body that is null, empty or not one complete JSON value; NULL when the
    reply is good.
    """
    # A repeated key is valid JSON; its last value counts.
    replies.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json(F.col("body"))
    r = replies.withColumn("v", v).withColumn("ok_status", ok_status(F.col("status")))
    r = r.withColumn("good", F.col("ok_status") & F.col("v").isNotNull())
    reason = F.when(~F.col("ok_status"), F.lit("http_status")).when(~F.col("good"), F.lit("not_json"))
    return r.withColumn("reason", reason)


def quarantine(checked: DataFrame) -> DataFrame:
    """Failed replies with their reason and the first 200 characters of the body."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "reply_id",
        "endpoint",
        "date",
        "status",
        "reason",
        F.substring("body", 1, 200).alias("body_head"),
    )


def _kind(v: Column) -> Column:
    """'object', 'array', 'null' or 'scalar' of a VARIANT value (NULL stays NULL)."""
    s = F.schema_of_variant(v)
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "VOID", F.lit("null"))
        .when(s.isNotNull(), F.lit("scalar"))
    )


def last_values(fields: Column) -> Column:
    """A parsed JSON object in which each key stands once, with its last value."""
    keys = F.map_keys(fields)
    last = F.filter(F.map_entries(fields), lambda e, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), e["key"]))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(last)).otherwise(fields)


def _elements(body: Column, v: Column) -> Column:
    """array<struct<v variant, text string>> of a good reply's records.

    An array root gives its elements; an object root gives the elements of
    the first wrapper key (in lookup order) whose value is an array; any
    other root is itself the only record.  ``text`` is the element's JSON
    text in document order (a string element's text is unquoted).
    """
    kind = _kind(v)
    root_vars = F.try_variant_get(v, "$", "array<variant>")
    root_texts = F.from_json(body, "array<string>")
    wrapper_map = last_values(F.from_json(body, "map<string,string>"))
    wvars = None
    wtexts = None
    for k in S.WRAPPER_KEYS:
        got = F.try_variant_get(v, f"$.{k}", "array<variant>")
        txt = F.from_json(F.element_at(wrapper_map, F.lit(k)), "array<string>")
        wvars = F.when(got.isNotNull(), got) if wvars is None else wvars.when(got.isNotNull(), got)
        wtexts = F.when(got.isNotNull(), txt) if wtexts is None else wtexts.when(got.isNotNull(), txt)
    single_v = F.array(v)
    single_t = F.array(body)
    vars_ = (
        F.when(kind == "array", root_vars)
        .when(kind == "object", F.coalesce(wvars, single_v))
        .otherwise(single_v)
    )
    texts = (
        F.when(kind == "array", root_texts)
        .when(kind == "object", F.coalesce(wtexts, single_t))
        .otherwise(single_t)
    )
    return F.arrays_zip(vars_.alias("v"), texts.alias("text"))


def _pick(keys: list[str]) -> Column:
    """First non-blank (trimmed) value of ``keys``, else the first buy- or
    sell-named field in document order, untrimmed.

    ``fields`` tells what kind each value has, ``texts`` its JSON text: strings
    as is, numbers and booleans as written.  Objects and arrays count as
    blank, and JSON null or a missing field gives NULL.
    """

    def text(key: Column) -> Column:
        k = _kind(F.element_at("fields", key))
        return F.when(k.isin("object", "array"), F.lit("")).when(k == "scalar", F.element_at("texts", key))

    tries = []
    for k in keys:
        t = parse.java_trim(text(F.lit(k)))
        tries.append(F.when(t != "", t))
    named = F.filter(
        F.map_keys("fields"),
        lambda k: F.lower(k).contains("buy") | F.lower(k).contains("sell"),
    )
    return F.coalesce(*tries, text(F.get(named, 0)))


def records(checked: DataFrame) -> DataFrame:
    """Every record of every good reply, with its picked fields and key set.

    Columns: reply_id, endpoint, date, fetched_at, pos, type, buy, sell,
    payload, key_set.
    """
    good = checked.filter("good")
    ex = good.select(
        "reply_id",
        "endpoint",
        "date",
        "fetched_at",
        F.posexplode(_elements(F.col("body"), F.col("v"))).alias("pos", "e"),
    )
    r = F.col("e.v")
    kind = _kind(r)
    fields = F.when(kind == "object", F.from_json(F.col("e.text"), "map<string,variant>"))
    texts = F.when(kind == "object", F.from_json(F.col("e.text"), "map<string,string>"))
    rec = ex.select(
        "reply_id",
        "endpoint",
        "date",
        "fetched_at",
        "pos",
        kind.alias("kind"),
        r.alias("r"),
        F.col("e.text").alias("text"),
        fields.alias("fields"),
        texts.alias("texts"),
    )
    rec = rec.withColumns({c: last_values(F.col(c)) for c in ("fields", "texts")})
    payload = (
        F.when(F.col("kind").isin("object", "array"), F.to_json("r"))
        .when(F.col("kind") == "null", F.lit("null"))
        .otherwise(F.col("text"))
    )
    key_set = (
        F.when(F.col("kind") == "object", F.array_join(F.array_sort(F.array_distinct(F.map_keys("fields"))), ","))
        .when(F.col("kind") == "array", F.lit("(array)"))
        .otherwise(F.lit("(scalar)"))
    )
    return rec.select(
        "reply_id",
        "endpoint",
        "date",
        "fetched_at",
        "pos",
        _pick(S.TYPE_KEYS).alias("type"),
        _pick(S.BUY_KEYS).alias("buy"),
        _pick(S.SELL_KEYS).alias("sell"),
        payload.alias("payload"),
        key_set.alias("key_set"),
    )


def record_count(checked: DataFrame) -> Column:
    """Number of records a good reply holds (0 for an empty wrapped list)."""
    sizes = [F.size(F.try_variant_get("v", p, "array<variant>")) for p in ["$", *[f"$.{k}" for k in S.WRAPPER_KEYS]]]
    return F.coalesce(*[F.when(n >= 0, n) for n in sizes], F.lit(1))


def key_sets(recs: DataFrame) -> DataFrame:
    """Records, endpoints, typed and priced records per set of field names."""

    def filled(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return recs.groupBy("key_set").agg(
        F.count("*").alias("records"),
        F.count_distinct("endpoint").alias("endpoints"),
        F.count_if(filled("type")).alias("typed"),
        F.count_if(filled("buy") & filled("sell")).alias("priced"),
    )


def fetch_health(checked: DataFrame, late_hours: int = 48) -> DataFrame:
    """Fetches, failures, retries, late fetches and unfetched days per endpoint.

    Aggregates per (endpoint, day) first, then per endpoint; both steps
    combine map-side.
    """
    day = parse.flat_date(F.col("date"))
    hours = (F.unix_seconds("fetched_at") - F.unix_date(F.date_add(day, 1)).cast("long") * 86400) / 3600
    late = F.col("good") & (hours > late_hours)
    per_day = checked.groupBy("endpoint", "date").agg(
        F.first(day).alias("day"),
        F.count("*").alias("fetches"),
        F.count_if("good").alias("ok"),
        F.count_if(~F.col("ok_status")).alias("http_errors"),
        F.count_if(F.col("ok_status") & ~F.col("good")).alias("bad_bodies"),
        F.count_if(late).alias("late"),
    )
    per_end = per_day.groupBy("endpoint").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("ok").alias("ok"),
        F.sum("http_errors").alias("http_errors"),
        F.sum("bad_bodies").alias("bad_bodies"),
        F.count("*").alias("days_fetched"),
        F.count_if(F.col("ok") > 0).alias("days_done"),
        F.count_if(F.col("fetches") > 1).alias("retried_days"),
        F.sum("late").alias("late"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("days_seen"),
    )
    missing = F.coalesce(F.datediff("last_day", "first_day") + 1 - F.col("days_seen"), F.lit(0))
    return per_end.select(
        "endpoint",
        *[F.col(c).cast("long").alias(c) for c in
          ["fetches", "ok", "http_errors", "bad_bodies", "days_fetched", "days_done", "retried_days", "late"]],
        missing.cast("long").alias("missing_days"),
    )
