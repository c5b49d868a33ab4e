"""Removal of personal data, and of the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  A name or place can reveal them just as well.  So the corpus tells how
much a term says about a value in the same document: the pointwise mutual
information of both, as a share of the value's own information content.  Terms
above a threshold are removed wherever they stand, also without the value.

All steps are column expressions, joins and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aurum.llm.staging import stage

# Patterns may start only where an attempt further left has failed, so that long runs are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
_TERM = r"\p{L}{3,}+"
#: Matches are placed in runs of this many.
RUN = 256
_SPANS = "array<struct<start:int,end:int,value:string>>"


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _runs(items: Column) -> Column:
    """The items in arrays of ``RUN``: growing one long array item by item would take the square of its length."""
    return _let(items, lambda held: F.transform(F.sequence(F.lit(1), F.greatest(F.size(held), F.lit(1)), F.lit(RUN)), lambda i: F.slice(held, i, RUN)))


def _parts(text: Column, pattern: str) -> Column:
    """Each match with the text before it; the last part has no match."""
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), F.split(text, pattern, -1).alias("gap"))


def find_all(text: Column, pattern: str, keep=lambda value: F.lit(True)) -> Column:
    """Matches that pass ``keep``, leftmost first and without overlap, as start, end and value in code points."""
    def step(s: Column, x: Column) -> Column:
        start = s["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.when(x["value"].isNull(), s).otherwise(F.struct(end.alias("at"), F.when(keep(x["value"]), F.array_append(s["out"], span)).otherwise(s["out"]).alias("out")))

    def run(s: Column, parts: Column) -> Column:
        zero = F.struct(s["at"].alias("at"), F.array().cast(_SPANS).alias("out"))
        return F.aggregate(parts, zero, step, lambda r: F.struct(r["at"].alias("at"), F.array_append(s["out"], r["out"]).alias("out")))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("out"))
    return F.flatten(F.aggregate(_runs(_parts(text, pattern)), zero, run)["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Doubling every second digit from the right, the digits sum to a multiple of ten."""
    def add(total: Column, x: Column) -> Column:
        twice = x["digit"].cast("int") * (1 + x["place"] % 2)
        return total + twice - F.when(twice > 9, 9).otherwise(0)

    digits = F.split(F.reverse(_digits(value)), "")
    return F.aggregate(F.transform(digits, lambda d, i: F.struct(d.alias("digit"), i.alias("place"))), F.lit(0), add) % 10 == 0


def personal_data(text: Column) -> dict[str, Column]:
    """Spans of each kind; matches that fail their kind's check are dropped."""
    none = F.array().cast(_SPANS)
    n_digits = lambda x: F.length(_digits(x["value"]))
    found = {kind: find_all(text, pattern) for kind, pattern in PATTERNS.items()}
    return {
        "email": F.when(F.contains(text, F.lit("@")), found["email"]).otherwise(none),
        "ip": F.filter(found["ip"], lambda x: x["value"].rlike(_OCTETS)),
        "card": F.filter(found["card"], lambda x: passes_luhn(x["value"])),
        "phone": F.when(F.contains(text, F.lit("+")), F.filter(found["phone"], lambda x: n_digits(x).between(8, 15))).otherwise(none),
    }


def _marked(kind: str) -> Column:
    number = F.lit(KINDS.index(kind)).alias("kind")
    return F.transform(kind, lambda x: F.struct(number, x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))


def _without_emails(text: Column) -> Column:
    """The text with spaces in place of e-mail addresses, so that all else keeps its position.

    Values of the other kinds hold no letter, so no term lies in them.
    """
    blank = lambda x: F.concat(x["gap"], F.repeat(F.lit(" "), F.coalesce(F.length(x["value"]), F.lit(0))))
    return F.when(F.contains(text, F.lit("@")), F.array_join(F.transform(_parts(text, PATTERNS["email"]), blank), "")).otherwise(text)


def _terms(text: str) -> Column:
    """One row for each distinct term of a text, in lower case."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)))
    return F.explode(F.array_distinct(F.transform(found, F.lower))).alias("term")


_HALVES = ["half_0", "half_1"]


def _same_rows() -> list[Column]:
    """Equal for terms (or values) that stand in the same rows: a hash of the set of rows, in two halves."""
    return [F.bit_xor(F.xxhash64("row", F.lit(i))).alias(f"half_{i}") for i in (0, 1)]


def revealing_terms(rows: DataFrame, threshold: float, texts: int) -> DataFrame:
    """Terms that disclose at least ``threshold`` of the information of some value.

    ``rows`` holds row, key (a hash of the whole text), spans and the text
    outside them.  Value and term must share ``texts`` different texts, so
    copies of one text prove nothing.  Values found in the same rows are
    compared as one, and so are terms.  So a list of many addresses that is
    repeated with all its words gives one pair, not one for each word and address.
    """
    total = float(rows.count())
    values = rows.select("row", "key", F.explode(F.array_distinct(F.transform("spans", lambda x: F.lower(x["value"])))).alias("value"))
    shared = values.groupBy("value", "key").agg(F.count("*").alias("n"), *_same_rows()).groupBy("value")
    shared = shared.agg(F.sum("n").alias("n_value"), F.count("*").alias("texts"), *[F.bit_xor(h).alias(h) for h in _HALVES])
    shared = shared.filter((F.col("texts") >= texts) & (F.col("n_value") < total)).select("value", "n_value", F.struct(*_HALVES).alias("values"))
    held = stage(values.join(shared, "value").select("row", "key", "n_value", "values").distinct())
    terms = rows.select("row", _terms("text")).groupBy("term").agg(F.count("*").alias("n_term"), *_same_rows())
    terms = stage(terms.filter(F.col("n_term") >= texts).select("term", "n_term", F.struct(*_HALVES).alias("terms")))
    beside = rows.select("row", "text").join(held.select("row").distinct(), "row", "left_semi").select("row", _terms("text"))
    beside = beside.join(terms, "term").select("row", "n_term", "terms").repartition("row").distinct()
    content = F.log2(F.lit(total) / F.col("n_value"))
    share = lambda both: 1 + F.log2(F.least(F.lit(1.0), both / F.col("n_term"))) / content
    pairs = beside.join(held, "row").filter(share(F.col("n_value")) >= threshold)
    pairs = pairs.groupBy("values", "terms", "n_value", "n_term", "key").agg(F.count("*").alias("n"))
    pairs = pairs.groupBy("values", "terms", "n_value", "n_term").agg(F.sum("n").alias("both"), F.count("*").alias("texts"))
    told = pairs.filter((F.col("texts") >= texts) & (share(F.col("both")) >= threshold)).select("terms").distinct()
    return terms.join(told, "terms", "left_semi").select("term")


def find_personal(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9, texts: int = 3) -> DataFrame:
    """id and ``spans`` of each row: kind, start and end, by kind and start; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = rows.select("id", "text", *[c.alias(k) for k, c in personal_data(text).items()])
    spans = spans.select("id", "text", F.concat(*[_marked(k) for k in PATTERNS]).alias("spans"))
    rows = stage(spans.select("id", "spans", F.xxhash64(text).alias("key"), _without_emails(text).alias("text")).withColumn("row", F.monotonically_increasing_id()))
    told = stage(revealing_terms(rows, threshold, texts))
    told = stage(rows.select("row", _terms("text")).join(told, "term").groupBy("row").agg(F.collect_set("term").alias("terms")))
    bare = F.transform("spans", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    found = find_all(F.col("text"), _TERM, lambda value: F.array_contains("terms", F.lower(value)))
    found = F.transform(found, lambda x: F.struct(F.lit(len(PATTERNS)).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return rows.join(told, "row", "left").select("id", F.when(F.col("terms").isNull(), bare).otherwise(F.concat(bare, found)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    label = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def step(s: Column, x: Column) -> Column:
        return F.when(x["start"] < s["at"], s).otherwise(
            F.struct(x["end"].alias("at"), F.concat(s["out"], text.substr(s["at"] + 1, x["start"] - s["at"]), label[x["kind"]]).alias("out"))
        )

    done = F.aggregate(ordered, zero, step)
    return F.concat(done["out"], text.substr(done["at"] + 1, F.length(text)))


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    label = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", label[x["kind"]], x["start"], x["end"])), ",")
