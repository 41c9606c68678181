"""Sortable keys that pack several ordering columns into one decimal.

``min`` over a struct, or ``min_by`` with a struct value, keeps a variable-width
aggregation buffer, and Spark then sorts every input row (sort-based
aggregation).  Packing the order into one ``decimal(38,0)`` keeps the buffer
fixed-width, so ``min``/``min_by`` run as hash aggregations with map-side
combining.

Layout: the time is microseconds since 1970 shifted to be positive for year 1
(18 digits for years 1 to 9999), a missing time sorting after every real one;
a row id is a bigint shifted to be non-negative (20 digits), a missing id last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(38,0)"
_TIME_OFFSET = 63_000_000_000_000_000   # microseconds; puts year 1 above zero
_TIME_MISSING = 10 ** 18 - 1            # after every time up to year 9999
_ID_OFFSET = 2 ** 63
_ID_MISSING = 10 ** 20 - 1

# A tighter layout leaves room for a flag: times end below 4 * 10^17, ids below 2 * 10^19.
_LATEST = 4 * 10 ** 17
_FLAGGED_IDS = 4 * 10 ** 19


def _d(value: int) -> Column:
    return F.lit(str(value)).cast(DECIMAL)


def _time(ts: Column) -> Column:
    return F.coalesce(F.unix_micros(ts).cast(DECIMAL) + _d(_TIME_OFFSET), _d(_TIME_MISSING))


def time_then_id(ts: Column, row_id: Column) -> Column:
    """Sorts like (ts, row_id), missing values of either last."""
    rid = F.coalesce(row_id.cast(DECIMAL) + _d(_ID_OFFSET), _d(_ID_MISSING))
    return (_time(ts) * _d(10 ** 20) + rid).cast(DECIMAL)


def first_key(ts: Column, row_id: Column, flag: Column) -> Column:
    """Sorts like (ts, row_id, flag), missing values last and a missing flag as false; ``first_values``
    reads all three back.  The smallest key thus carries the whole first row."""
    at = F.coalesce(F.unix_micros(ts).cast(DECIMAL) * _d(_FLAGGED_IDS), _d((_LATEST - _TIME_OFFSET) * _FLAGGED_IDS))
    rid = F.coalesce(row_id.cast(DECIMAL) * _d(2), _d(2 * _ID_OFFSET))
    start = _TIME_OFFSET * _FLAGGED_IDS + 2 * _ID_OFFSET
    return (at + rid + F.when(flag, _d(start + 1)).otherwise(_d(start))).cast(DECIMAL)


def first_values(key: str) -> tuple[Column, Column, Column]:
    """The time, row id and flag of the column ``key``, made by ``first_key``."""
    at = F.expr(f"{key} div {_FLAGGED_IDS}BD")
    rest = F.col(key) % _d(_FLAGGED_IDS)
    flag = rest % _d(2)
    rid = ((rest - flag) / _d(2)).cast(DECIMAL) - _d(_ID_OFFSET)
    return (F.when(at < _LATEST, F.timestamp_micros(at - _TIME_OFFSET)),
            F.when(rid < _d(_ID_OFFSET), rid.cast("bigint")), flag == 1)


def time_then_flag(ts: Column, flag: Column) -> Column:
    """Sorts like (ts, flag) with false before true; a missing time last."""
    return (_time(ts) * _d(10) + F.coalesce(flag.cast("int"), F.lit(1)).cast(DECIMAL)).cast(DECIMAL)
