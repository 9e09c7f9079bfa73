"""Date and timestamp parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date, optionally followed by a time of day with an optional fraction
# and an optional Z or +-hh:mm offset.
ISO_8601 = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
# A date, or a date and time separated by a space (the dashboard export format).
DATE_OR_DATETIME = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# ISO timestamp text written by the logs: yyyy-MM-ddTHH:mm:ss with an optional fraction.
ISO_LOCAL_TS = r"^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` as a date; anything else, a line break at the end included, gives NULL."""
    s = _c(c).cast("string")
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), s.try_cast("date"))


def published_date(c: Column | str) -> Column:
    """The calendar date written at the start of an ISO-8601 string; the offset is
    not applied, and anything not wholly ISO-8601 (or not a real date) gives NULL."""
    s = _c(c)
    return F.when(s.rlike(ISO_8601), F.substring(s, 1, 10).try_cast("date"))


def date_or_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as TIMESTAMP_NTZ; a
    non-existent calendar date or any other text gives NULL."""
    s = _c(c)
    day = F.substring(s, 1, 10).try_cast("date")
    full = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(s)
    return F.when(s.rlike(DATE_OR_DATETIME) & day.isNotNull(), full.try_cast("timestamp_ntz"))


def iso_local_timestamp(c: Column | str) -> Column:
    """ISO text ``yyyy-MM-ddTHH:mm:ss[.f]`` as TIMESTAMP_NTZ; other text gives NULL."""
    s = _c(c)
    day = F.substring(s, 1, 10).try_cast("date")
    return F.when(s.rlike(ISO_LOCAL_TS) & day.isNotNull(), s.try_cast("timestamp_ntz"))


def truncate_to_hour(c: Column | str) -> Column:
    """A TIMESTAMP_NTZ truncated to its clock hour, independent of the session time zone
    (``date_trunc`` would route a zone-less value through the session zone)."""
    t = _c(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
