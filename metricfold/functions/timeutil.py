"""Time arithmetic as Spark column expressions.

Everything here is independent of ``spark.sql.session.timeZone``: instants are
handled as epoch integers and zones are always named explicitly, so a job gives
the same answer on any cluster. Nanosecond times stay in ``bigint`` and are
never passed through a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# `YYYY-MM-DD HH:MM:SS` with an optional fraction of up to nine digits.
DATETIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, d: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    return F.floor(_col(c).cast("decimal(20,0)") / F.lit(d)).cast("bigint")


def window_end(ts, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    step = int(seconds * MICROS_PER_SECOND)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def window_start(ts, seconds: int) -> Column:
    step = int(seconds * MICROS_PER_SECOND)
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts) -> Column:
    return window_start(ts, 3600)


def ns_to_timestamp(ns) -> Column:
    """Nanoseconds since the epoch to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, 1000))


def timestamp_to_ns(ts) -> Column:
    return F.unix_micros(_col(ts)) * F.lit(1000)


def micros_to_ntz(us) -> Column:
    """Wall-clock time that is ``us`` microseconds after 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(EPOCH_NTZ))


def ntz_to_micros(ntz) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), _col(ntz))


def datetime_text_to_ns(text, tz: str = "UTC") -> Column:
    """Epoch nanoseconds of ``YYYY-MM-DD HH:MM:SS[.f]`` read as wall-clock time in ``tz``.

    NULL when the text does not fit the pattern, names an impossible date or lies
    outside the years that 64-bit nanoseconds reach (1677 to 2262).
    Every fraction digit is kept, down to nanoseconds.
    """
    t = _col(text)

    def part(i):
        return F.regexp_extract(t, DATETIME_TEXT, i)

    fits = t.rlike(DATETIME_TEXT)
    whole = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(10,6)"),
        F.lit(tz),
    )
    frac_ns = F.rpad(part(7), 9, "0").cast("bigint")
    return F.when(fits, F.try_add(F.try_multiply(F.unix_micros(whole), F.lit(1000)), F.coalesce(frac_ns, F.lit(0))))


#: Digits only, in units of one second and of its thousandth, millionth and billionth part.
EPOCH_FORMATS = {"unix": 1_000_000_000, "unix_ms": 1_000_000, "unix_us": 1000, "unix_ns": 1}
_MONTH, _CLOCK, _OFFSET = r"(?<mon>[A-Z][a-z]{2})", r"(?<clock>\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)", r"(?<zone>Z|[+-]\d{2}:?\d{2})"
#: Named layouts; a layout without seconds or zone has second 00 and the zone given.
TIME_LAYOUTS = {
    "ansic": rf"[A-Z][a-z]{{2}} {_MONTH} +(?<day>\d{{1,2}}) {_CLOCK} (?<year>\d{{4}})",
    "rubydate": rf"[A-Z][a-z]{{2}} {_MONTH} (?<day>\d{{2}}) {_CLOCK} {_OFFSET} (?<year>\d{{4}})",
    "rfc822z": rf"(?<day>\d{{2}}) {_MONTH} (?<year>\d{{2}}) (?<clock>\d{{2}}:\d{{2}}) {_OFFSET}",
    "rfc1123z": rf"[A-Z][a-z]{{2}}, (?<day>\d{{2}}) {_MONTH} (?<year>\d{{4}}) {_CLOCK} {_OFFSET}",
    "rfc3339": rf"(?<year>\d{{4}})-(?<mon>\d{{2}})-(?<day>\d{{2}})T{_CLOCK}{_OFFSET}",
    "rfc3339nano": rf"(?<year>\d{{4}})-(?<mon>\d{{2}})-(?<day>\d{{2}})T{_CLOCK}{_OFFSET}",
}
_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def time_text_to_ns(text, layout: str = "datetime", tz: str = "UTC") -> Column:
    """Epoch nanoseconds of a time written in a named form, or NULL where it does not fit.

    ``layout`` is ``datetime`` (see :func:`datetime_text_to_ns`), one of
    :data:`EPOCH_FORMATS` or one of :data:`TIME_LAYOUTS`. ``tz`` is the zone of
    times that name none.
    """
    t = _col(text)
    if layout == "datetime":
        return datetime_text_to_ns(t, tz)
    if layout in EPOCH_FORMATS:
        return F.when(t.rlike(r"^-?\d+$"), F.try_multiply(t.try_cast("bigint"), F.lit(EPOCH_FORMATS[layout])))
    if layout not in TIME_LAYOUTS:
        raise ValueError(f"unknown time layout {layout!r}")
    pattern = TIME_LAYOUTS[layout]
    groups = [g.split(">")[0] for g in pattern.split("(?<")[1:]]

    def part(name: str) -> Column:
        return F.regexp_extract(t, f"^{pattern}$", groups.index(name) + 1)

    month = part("mon")
    if "[A-Z][a-z]{2})" in pattern:
        month = F.lpad(F.array_position(F.array(*map(F.lit, _MONTHS)), month).cast("string"), 2, "0")
    year = F.when(F.length(part("year")) == 2, F.concat(F.when(part("year") >= "69", F.lit("19")).otherwise(F.lit("20")), part("year"))).otherwise(part("year"))
    clock = F.when(F.length(part("clock")) == 5, F.concat(part("clock"), F.lit(":00"))).otherwise(part("clock"))
    wall = F.concat(year, F.lit("-"), month, F.lit("-"), F.lpad(part("day"), 2, "0"), F.lit(" "), clock)
    if "zone" not in groups:
        return F.when(t.rlike(f"^{pattern}$"), datetime_text_to_ns(wall, tz))
    digits = F.regexp_replace(part("zone"), ":", "")
    minutes = F.when(digits == "Z", 0).otherwise(F.substring(digits, 2, 2).try_cast("int") * 60 + F.substring(digits, 4, 2).try_cast("int"))
    ahead = F.when(digits.startswith("-"), -minutes).otherwise(minutes).cast("bigint") * F.lit(60_000_000_000)
    return F.when(t.rlike(f"^{pattern}$"), F.try_subtract(datetime_text_to_ns(wall, "UTC"), ahead))


def ns_to_local_parts(ns, tz: str) -> tuple[Column, Column]:
    """Wall-clock time (to the microsecond) in ``tz`` and its UTC offset in seconds."""
    us = floor_div(ns, 1000)
    utc_ntz = micros_to_ntz(us)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz) if tz != "UTC" else utc_ntz
    offset_s = floor_div(ntz_to_micros(local) - us, MICROS_PER_SECOND)
    return local, offset_s


def rfc3339(ns, tz: str = "UTC", precision: str = "ms") -> Column:
    """RFC 3339 text of a nanosecond instant in ``tz``, with exactly 3, 6 or 9 fraction digits.

    Lower precisions truncate. UTC ends in ``Z``; other zones in ``+HH:MM``.
    """
    digits = {"ms": 3, "us": 6, "ns": 9}[precision]
    n = _col(ns)
    local, offset_s = ns_to_local_parts(n, tz)
    frac = F.lpad(F.pmod(n, F.lit(1_000_000_000)).cast("string"), 9, "0").substr(1, digits)
    if tz == "UTC":
        suffix = F.lit("Z")
    else:
        sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
        a = F.abs(offset_s)
        suffix = F.concat(
            sign,
            F.lpad(floor_div(a, 3600).cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad(F.pmod(floor_div(a, 60), F.lit(60)).cast("string"), 2, "0"),
        )
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("."), frac, suffix)
