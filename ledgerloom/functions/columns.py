"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Time arithmetic works on epoch microseconds
so that results do not depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_micros(ts, unit_micros: int) -> Column:
    us = F.unix_micros(col(ts))
    return us - F.pmod(us, F.lit(unit_micros))


def utc_day(ts) -> Column:
    """Calendar day of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        (floor_micros(ts, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts) -> Column:
    """``ts`` truncated to its whole UTC minute."""
    return F.timestamp_micros(floor_micros(ts, MICROS_PER_MINUTE))


def utc_month_start(ts) -> Column:
    return F.trunc(utc_day(ts), "month")


def rfc3339(ts) -> Column:
    """RFC 3339 text in UTC with ``Z``; fractional seconds without trailing zeros."""
    us = F.unix_micros(col(ts))
    day_us = floor_micros(ts, MICROS_PER_DAY)
    tod = us - day_us
    frac = F.pmod(us, F.lit(MICROS_PER_SECOND))
    frac_txt = F.regexp_replace(F.format_string("%06d", frac), "0+$", "")
    clock = F.format_string(
        "%02d:%02d:%02d",
        (tod / F.lit(3_600 * MICROS_PER_SECOND)).cast("int"),
        F.pmod((tod / F.lit(60 * MICROS_PER_SECOND)).cast("long"), F.lit(60)),
        F.pmod((tod / F.lit(MICROS_PER_SECOND)).cast("long"), F.lit(60)))
    text = F.concat(
        utc_day(ts).cast("string"), F.lit("T"), clock,
        F.when(frac > 0, F.concat(F.lit("."), frac_txt)).otherwise(F.lit("")),
        F.lit("Z"))
    return F.when(col(ts).isNotNull(), text)


def is_digits(c) -> Column:
    """True when the whole text is one or more ASCII digits."""
    return col(c).rlike(r"\A[0-9]+\z")


def sanitize_path(path) -> Column:
    """Replace every non-empty all-digit path segment with ``{id}``.

    Empty segments and slashes stay, so ``/a/1/2/`` becomes
    ``/a/{id}/{id}/`` while ``/v1/12x`` and ``/a/-1`` are unchanged.
    """
    parts = F.split(col(path), "/", -1)
    return F.array_join(
        F.transform(parts, lambda s: F.when(s.rlike(r"\A[0-9]+\z"), F.lit("{id}")).otherwise(s)),
        "/")


def counted_request(method, path) -> Column:
    """Requests the API's counter sees: not CORS preflights, not the scrape itself."""
    return (col(method) != F.lit("OPTIONS")) & (col(path) != F.lit("/metrics"))


def effective_status(status) -> Column:
    """A handler that wrote no status answered 200."""
    return F.when(col(status) == 0, F.lit(200)).otherwise(col(status))


def nearest_rank(n, p: int) -> Column:
    """1-based nearest rank of percentile ``p`` among ``n`` sorted values."""
    r = (col(n) * F.lit(p) + F.lit(99)).cast("long") / F.lit(100)
    r = F.floor(r).cast("long")
    return F.greatest(F.lit(1).cast("long"), F.least(col(n).cast("long"), r))


def div_round_half_away(value, divisor: int) -> Column:
    """Integer ``value / divisor`` rounded half away from zero, exactly."""
    v = col(value).cast("long")
    mag = (F.abs(v) + F.lit(divisor // 2)) / F.lit(divisor)
    mag = F.floor(mag).cast("long")
    return F.when(v < 0, -mag).otherwise(mag)


def empty_as_null(c) -> Column:
    return F.nullif(col(c), F.lit(""))


def request_limit(limit, default: int = 100, cap: int = 500,
                  reset_above: int | None = 200) -> int:
    """Normalise a page-size parameter as the API does.

    A missing, unparsable or non-positive limit takes the default, anything
    above ``cap`` becomes ``cap``; lookups that keep at most ``reset_above``
    rows then reset a larger value to the default rather than clamping it.
    """
    n = int(str(limit)) if re.fullmatch(r"[+-]?[0-9]+", str(limit)) else 0
    if n <= 0:
        n = default
    if n > cap:
        n = cap
    if reset_above is not None and n > reset_above:
        n = default
    return n
