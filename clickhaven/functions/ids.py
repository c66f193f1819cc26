"""Time-based identifiers: version-1 UUID event ids and transaction ids.

A version-1 UUID carries a 60-bit clock of 100-nanosecond ticks since
1582-10-15 00:00 UTC. Event ids are made from the event time and an MD5 of
the payload, so a replay of the same delivery gets the same id; the ingest
instant of a stored row is read back from its id's clock fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickhaven.functions.calendar import floor_div

# 100 ns ticks between 1582-10-15 00:00 UTC (the UUID epoch) and 1970-01-01 00:00 UTC.
UUID_EPOCH_OFFSET_TICKS = 122_192_928_000_000_000
TICKS_PER_MS = 10_000


def uuid_ticks(ms: Column) -> Column:
    """UUID clock value (100 ns ticks since 1582-10-15) of epoch ``ms``."""
    return ms.cast("long") * F.lit(TICKS_PER_MS) + F.lit(UUID_EPOCH_OFFSET_TICKS)


def event_id(ms: Column, payload: Column) -> Column:
    """Repeatable version-1 UUID from the event time and the payload's MD5.

    With h the 15 hex digits of the clock and x the MD5 hex of the payload's
    UTF-8 bytes: h[8..15]-h[4..7]-1h[1..3]-8x[1..3]-x[4..15].
    """
    h = F.lpad(F.lower(F.hex(uuid_ticks(ms))), 15, "0")
    x = F.md5(payload)
    return F.concat_ws(
        "-",
        F.substring(h, 8, 8),
        F.substring(h, 4, 4),
        F.concat(F.lit("1"), F.substring(h, 1, 3)),
        F.concat(F.lit("8"), F.substring(x, 1, 3)),
        F.substring(x, 4, 12),
    )


def transaction_id(ms: Column, message_id: Column) -> Column:
    """Producer clock value: ticks of ``ms`` plus the counter's last four digits."""
    return uuid_ticks(ms) + F.pmod(message_id.cast("long"), F.lit(10_000).cast("long"))


def ticks_from_uuid(uuid: Column) -> Column:
    """The 60-bit clock of a version-1 UUID string a-b-c-d-e.

    ((c & 0x0FFF) << 48) | (b << 32) | a is, in hex, the last three digits
    of c followed by b and a: one 15-digit hex number.
    """
    clock_hex = F.concat(F.substring(uuid, 16, 3), F.substring(uuid, 10, 4), F.substring(uuid, 1, 8))
    return F.conv(clock_hex, 16, 10).cast("long")


def ingested_ms(uuid: Column) -> Column:
    """Ingest instant, in epoch ms, read from a stored row's event id."""
    return floor_div(ticks_from_uuid(uuid) - F.lit(UUID_EPOCH_OFFSET_TICKS), TICKS_PER_MS)
