"""Exchange-local time without depending on the session time zone.

The exchange runs at a fixed UTC+05:30 offset.  Local wall-clock fields are derived
from epoch seconds plus the offset, so results do not change with
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_OFFSET_SECONDS = 5 * 3600 + 30 * 60
SESSION_OPEN = "09:15:00"
SESSION_CLOSE = "15:30:00"


def _seconds(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return h * 3600 + m * 60 + s


def local_epoch_micros(ts: str | Column, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(t) + F.lit(offset_seconds * 1_000_000)


def local_date(ts: str | Column, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    """Local calendar date of a UTC instant."""
    return F.date_from_unix_date(
        F.floor(local_epoch_micros(ts, offset_seconds) / F.lit(86_400_000_000)).cast("int"))


def local_second_of_day(ts: str | Column, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    micros = local_epoch_micros(ts, offset_seconds)
    return F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))


def in_session(ts: str | Column, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE,
               offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    """True when the local time is at or after ``open_`` and before ``close``."""
    sod = local_second_of_day(ts, offset_seconds)
    return (sod >= F.lit(_seconds(open_))) & (sod < F.lit(_seconds(close)))


def local_iso_text(ts: str | Column, offset_seconds: int = EXCHANGE_OFFSET_SECONDS) -> Column:
    """ISO 8601 local time with microseconds and the offset, e.g.
    ``2026-01-05T09:53:45.010255+05:30``; built arithmetically so the session time
    zone plays no part."""
    micros = local_epoch_micros(ts, offset_seconds)
    day_micros = F.lit(86_400_000_000)
    date = F.date_from_unix_date(F.floor(micros / day_micros).cast("int"))
    tod = F.pmod(micros, day_micros)
    hh = F.floor(tod / F.lit(3_600_000_000))
    mm = F.floor(F.pmod(tod, F.lit(3_600_000_000)) / F.lit(60_000_000))
    ss = F.floor(F.pmod(tod, F.lit(60_000_000)) / F.lit(1_000_000))
    us = F.pmod(tod, F.lit(1_000_000))
    sign = "+" if offset_seconds >= 0 else "-"
    off = abs(offset_seconds)
    suffix = f"{sign}{off // 3600:02d}:{(off % 3600) // 60:02d}"

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(date.cast("string"), F.lit("T"), two(hh), F.lit(":"), two(mm), F.lit(":"),
                    two(ss), F.lit("."), F.lpad(us.cast("string"), 6, "0"), F.lit(suffix))
