"""Event-time parsing, labels and window arithmetic.

Every expression here assumes the session time zone is UTC (see
``blotter.session.use_utc``); parsing itself reads the trailing ``Z`` as UTC
whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout of an incident date, e.g. 2023-01-13T10:00:00.000Z.
EVENT_TIME_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"
# Same layout with the zone letter parsed as an offset, so Z means UTC.
_PARSE_LAYOUT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

MONTH_LABEL = "yyyy-MM"
# Window bounds as the alert topic writes them, e.g. 2023-01-12T00:00:00Z.
WINDOW_TEXT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

DAY_MICROS = 86_400_000_000


def parse_event_time(c: Column | str) -> Column:
    """Timestamp of an exact ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text, else null.

    The shape test rejects other layouts and short fractions that the parser
    alone would accept; the parser rejects impossible days such as 30 February.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_EVENT_TIME_SHAPE), F.try_to_timestamp(col, F.lit(_PARSE_LAYOUT)))


def month_label(ts: Column | str) -> Column:
    return F.date_format(ts, MONTH_LABEL)


def window_text(ts: Column | str) -> Column:
    return F.date_format(ts, WINDOW_TEXT)


def tumbling_window(ts: Column | str, days: int) -> Column:
    """Half-open ``days``-long window aligned to 1970-01-01T00:00Z."""
    return F.window(ts, f"{int(days)} days")


def window_end_of(ts: Column | str, days: int) -> Column:
    """End of the tumbling window holding ``ts``, by arithmetic on microseconds."""
    width = int(days) * DAY_MICROS
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    start = micros - F.pmod(micros, F.lit(width))
    return F.timestamp_micros(start + F.lit(width))


def month_end_of(ts: Column | str) -> Column:
    """Start of the calendar month after ``ts`` (the month's exclusive end)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.add_months(F.trunc(col, "month"), 1).cast("timestamp")


def gap_to_month_end(ts: Column | str) -> Column:
    """Interval text from ``ts`` to the end of its month, for session windows
    that close exactly when the calendar month does."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(month_end_of(col)) - F.unix_micros(col)
    return F.concat(micros.cast("string"), F.lit(" microseconds"))
