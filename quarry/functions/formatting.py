"""Text rendering: ISO-8601 timestamps, greeting lines and price report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of an instant as TIMESTAMP_NTZ.

    Built from the epoch microseconds by plain arithmetic, so neither the session time zone
    nor daylight-saving rules can shift it.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(utc_wall_clock(ts))


def iso_timestamp(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` in UTC, plus ``.ffffff`` only when the microseconds are not 0."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(base, F.coalesce(fraction, F.lit("")))


def greeting_message(name: Column, craft: Column, greeting: Column) -> Column:
    """``<name> is currently in space flying on the <craft>! <greeting>``; NULL if a part is."""
    return F.concat(name, F.lit(" is currently in space flying on the "), craft, F.lit("! "), greeting)


def plain_double_text(x: Column) -> Column:
    """A double as its shortest decimal text without exponent; whole numbers end in ``.0``.

    Spark prints very large and very small doubles with an exponent (``1.0E7``); there the decimal
    point moves within the same digits.
    """
    text = x.cast("string")
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, first, after, power = (F.regexp_extract(text, form, i) for i in range(1, 5))
    fraction = F.when(after == "0", "").otherwise(after)
    digits, shift = F.concat(first, fraction), power.try_cast("int")
    large = F.when(F.length(fraction) <= shift, F.concat(F.rpad(digits, shift + 1, F.lit("0")), F.lit(".0"))).otherwise(
        F.concat(F.left(digits, shift + 1), F.lit("."), F.substring(digits, shift + 2, F.length(digits)))
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    return F.when(shift.isNull(), text).otherwise(F.concat(sign, F.when(shift < 0, small).otherwise(large)))


def prices_json(prices: Column, keys=("BTC", "ETH")) -> Column:
    """A price map as compact JSON with ``keys`` in that order; NULL prints as ``null``."""
    parts = []
    for i, key in enumerate(keys):
        value = F.coalesce(plain_double_text(prices[key]), F.lit("null"))
        parts += [F.lit(("{" if i == 0 else ",") + f'"{key}":'), value]
    return F.concat(*parts, F.lit("}"))
