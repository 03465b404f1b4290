"""Calendar parts of wall-clock timestamps (``TIMESTAMP_NTZ``).

Hit times are site-local wall-clock times. ``date_trunc`` and ``date_format``
go through the session time zone, so under a zone with daylight saving a time
in the spring-forward gap would move by an hour. These helpers build the
parts from the wall-clock fields alone, whatever the session's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_start(ts: str | Column) -> Column:
    """The timestamp truncated to its minute."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.lit(0))


def minute_stamp(ts: str | Column) -> Column:
    """``yyyyMMddHHmm`` text of the timestamp."""
    parts = [(F.year(ts), 4), (F.month(ts), 2), (F.dayofmonth(ts), 2), (F.hour(ts), 2),
             (F.minute(ts), 2)]
    return F.concat(*[F.lpad(p.cast("string"), n, "0") for p, n in parts])


def week_start(ts: str | Column) -> Column:
    """The Monday of the timestamp's week, as a date."""
    return F.date_sub(F.to_date(ts), F.weekday(ts))
