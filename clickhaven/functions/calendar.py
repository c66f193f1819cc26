"""Calendar parts of instants, independent of the session time zone.

Parts are computed from epoch milliseconds with integer arithmetic, so the
result never depends on ``spark.sql.session.timeZone``. Another zone is
applied with ``from_utc_timestamp``, which follows daylight saving: in a
repeated autumn hour two instants get the same wall-clock parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def floor_div(value: Column, divisor: int) -> Column:
    """Exact long division rounding towards negative infinity."""
    d = F.lit(divisor).cast("long")
    return F.call_function("div", value - F.pmod(value, d), d)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP (an instant)."""
    return F.unix_millis(ts)


# Valid event times on the wire: 0 <= ms < 95617584000000, i.e. years 1970 to 4999.
MIN_MS = 0
MAX_MS_EXCLUSIVE = 95_617_584_000_000


def in_range_ms(ms: Column) -> Column:
    """``ms`` when it is a valid event time, else NULL.

    Guards every conversion of wire milliseconds: the optimizer may evaluate
    a conversion before the filter that drops invalid deliveries.
    """
    return F.when((ms >= F.lit(MIN_MS)) & (ms < F.lit(MAX_MS_EXCLUSIVE)), ms)


def local_ms(ms: Column, zone: str = "UTC") -> Column:
    """Epoch ms shifted so that UTC arithmetic yields wall-clock parts in ``zone``."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return ms
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(ms), zone))


def parts_from_ms(
    ms: Column, zone: str = "UTC", minutes: bool = True, guard: bool = True
) -> dict[str, Column]:
    """year, month, day, hour (and minutes) of epoch ``ms`` as wall-clock time in ``zone``.

    Seconds and milliseconds are dropped, never rounded. With ``guard``
    (for milliseconds read from the wire) values outside 1970-4999 give NULL
    parts instead of failing the query.
    """
    local = local_ms(in_range_ms(ms) if guard else ms, zone)
    date = F.date_from_unix_date(floor_div(local, MS_PER_DAY).try_cast("int"))
    of_day = F.pmod(local, F.lit(MS_PER_DAY).cast("long"))
    parts = {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.call_function("div", of_day, F.lit(MS_PER_HOUR).cast("long")).cast("int"),
    }
    if minutes:
        parts["minutes"] = F.pmod(
            F.call_function("div", of_day, F.lit(MS_PER_MINUTE).cast("long")), F.lit(60)
        ).cast("int")
    return parts


def parts_from_ts(ts: Column, zone: str = "UTC", minutes: bool = True) -> dict[str, Column]:
    """Calendar parts of a TIMESTAMP column in ``zone``."""
    return parts_from_ms(epoch_ms(ts), zone, minutes, guard=False)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(floor_div(epoch_ms(ts), MS_PER_DAY).try_cast("int"))


def wall_clock_minute(year: Column, month: Column, day: Column, hour: Column, minute: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a wall-clock reading given as parts.

    The date is the first of the month plus ``day - 1`` days, so a stored
    day past the month's end never fails the query; a month outside 1-12
    gives NULL.
    """
    first = F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))
    date = F.date_add(first, day - 1)
    return (
        F.unix_date(date).cast("long") * 1440
        + hour.cast("long") * 60
        + minute.cast("long")
    )


def tuple_before(cols: list[Column], bound: list[int]) -> Column:
    """Lexicographic ``cols < bound`` for calendar tuples such as (year, month, day, hour)."""
    cond = F.lit(False)
    for i in reversed(range(len(cols))):
        eq_prefix = F.lit(True)
        for j in range(i):
            eq_prefix = eq_prefix & (cols[j] == F.lit(bound[j]))
        cond = cond | (eq_prefix & (cols[i] < F.lit(bound[i])))
    return cond
