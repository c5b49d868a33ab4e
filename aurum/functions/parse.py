"""Lenient parsing of quote prices, days and update hours.

All functions map Columns to Columns with built-in expressions only, so they
stay inside whole-stage code generation.  Input text is never cast with a
raising cast: ANSI mode is on, and dirty text must become NULL, not an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 stripped at both ends, as Java's String.trim does.
_CONTROL = "".join(map(chr, range(0x21)))
# Optional sign, digits with at most one decimal point, optional exponent; the
# cast to a number ignores the characters up to U+0020 at both ends.
_DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
# Fixed width and within range, so the numbers are taken by position without further checks.
_DAY, _MONTH, _YEAR = "(0[1-9]|[12][0-9]|3[01])", "(0[1-9]|1[0-2])", "(?!0000)[0-9]{4}"
_DMY = rf"^{_DAY}/{_MONTH}/{_YEAR}\z"
_YMD = rf"^{_YEAR}{_MONTH}{_DAY}\z"
_DMY_HMS = rf"^{_DAY}/{_MONTH}/[0-9]{{4}} (([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|24:00:00)\z"
# Digits, between which '.', ',' and ' ' may stand.
_GROUPED = r"^[., ]*[0-9][0-9., ]*\z"


def java_trim(c: Column) -> Column:
    """Strip every character up to U+0020 from both ends."""
    return F.btrim(c, F.lit(_CONTROL))


def flat_price(text: Column) -> Column:
    """Comma-grouped price text to a double, NULL when not a number.

    Commas are removed, dots stay decimal points: '82,500' -> 82500.0,
    '82.500' -> 82.5, 'n/a' -> NULL.
    """
    t = F.replace(text, F.lit(","), F.lit(""))
    # Most prices are whole numbers.  One that is written as it was read needs no pattern.
    whole = t.try_cast("bigint")
    return F.when(whole.cast("string") == t, whole.cast("double")).when(t.rlike(_DECIMAL), t.try_cast("double"))


def _clamped_date(year: Column, month: Column, day: Column) -> Column:
    """Date of (year, month, day), given as digits, with a day past the month end clamped."""
    dash = F.lit("-")
    exact = F.concat(year, dash, month, dash, day).try_cast("date")
    return F.coalesce(exact, F.last_day(F.concat(year, dash, month, F.lit("-01")).try_cast("date")))


def flat_date(text: Column) -> Column:
    """Quote day 'dd/MM/yyyy' to a date; out-of-month days clamp to month end.

    The whole text must match (no trimming); anything else gives NULL.
    """
    day = _clamped_date(F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(text.rlike(_DMY), day)


def nested_date(text: Column) -> Column:
    """Document day 'yyyyMMdd' to a date, clamping out-of-month days."""
    day = _clamped_date(F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2))
    return F.when(text.rlike(_YMD), day)


def update_hour(text: Column) -> Column:
    """Hour of 'dd/MM/yyyy HH:mm:ss', NULL when missing or malformed.

    The date part only has to be a plausible day (day 31 of a short month is
    clamped, not rejected).  '24:00:00' rolls over to hour 0.
    """
    return F.when(text.rlike(_DMY_HMS), F.substring(text, 12, 2).try_cast("int") % 24)


def nested_hour(text: Column) -> Column:
    """Hour of an update time, the noon default when it cannot be read."""
    return F.coalesce(update_hour(text), F.lit(12)).cast("int")


def nested_digits(text: Column) -> Column:
    """Price text with '.', ',' and ' ' removed."""
    for c in "., ":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def nested_overflow(text: Column) -> Column:
    """True when the digits of a nested price do not fit a long after x 1000."""
    d = nested_digits(text)
    digits = d.rlike(r"^[0-9]+\z")
    scaled = F.try_multiply(d.try_cast("bigint"), F.lit(1000).cast("bigint"))
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
        digits & scaled.isNull()
    )


def nested_vnd(text: Column) -> Column:
    """Nested price text to VND: digits x 1000, 0 for non-numeric text.

    NULL for NULL text and when the value overflows a signed 64-bit long.
    """
    digits = nested_digits(text)
    number = digits.try_cast("bigint")
    scaled = F.try_multiply(number, F.lit(1000).cast("bigint"))
    # A number that is written as it was read needs no pattern.
    plain = (number >= 0) & (number.cast("string") == digits)
    return F.when(text.isNull(), F.lit(None).cast("double")).when(
        plain | text.rlike(_GROUPED), scaled.cast("double")
    ).otherwise(F.lit(0.0))
