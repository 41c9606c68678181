"""Parsing of the export time formats, in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlab.functions.text import strip

# Time formats found in course exports: the platform's long form
# ('November 3, 2026 at 9:05 AM UTC') and ISO text with or without seconds.
EXPORT_TIME_FORMATS = (
    "MMMM d, yyyy 'at' h:mm a z",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
)

# Years that exports use as placeholders for "never" and "forever".
SENTINEL_YEARS = (1900, 2200)


def parse_export_time(col: Column | str) -> Column:
    """Timestamp from any export format; unparsable text and sentinels give null.

    The session time zone must be UTC for values without a zone to be read as UTC.
    """
    c = F.col(col) if isinstance(col, str) else col
    s = strip(c)
    ts = F.coalesce(*[F.try_to_timestamp(s, F.lit(f)) for f in EXPORT_TIME_FORMATS])
    # As the element of an array the time is parsed once, not for the test and again for the value.
    return F.transform(F.array(ts), lambda t: F.when(~F.year(t).isin(*SENTINEL_YEARS), t))[0]


def utc_day(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)
