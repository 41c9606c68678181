"""Packed sort keys order rows exactly like the column tuples they stand for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortlab.functions.ordering import first_key, first_values, time_then_flag, time_then_id

TIMES = [dt.datetime(2, 1, 1), dt.datetime(1900, 1, 1), dt.datetime(2026, 11, 3, 9, 5),
         dt.datetime(2026, 11, 3, 9, 5, 0, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999), None]
IDS = [-(2 ** 63), -1, 0, 7, 2 ** 63 - 1, None]


def test_time_then_id(spark):
    rows = [(t, i) for t in TIMES for i in IDS]
    df = spark.createDataFrame(rows, "ts timestamp, rid long").withColumn("k", time_then_id(F.col("ts"), F.col("rid")))
    got = [(r.ts, r.rid) for r in df.orderBy("k").collect()]
    last = dt.datetime.max
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or last, r[1] is None, r[1] if r[1] is not None else 0))
    assert got == want
    assert df.select("k").distinct().count() == len(rows)


def test_time_then_flag(spark):
    rows = [(t, f) for t in TIMES for f in (False, True)]
    df = spark.createDataFrame(rows, "ts timestamp, ok boolean").withColumn("k", time_then_flag(F.col("ts"), F.col("ok")))
    got = [(r.ts, r.ok) for r in df.orderBy("k").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, r[0] or dt.datetime.max, r[1]))
    assert got == want


def test_the_first_key_carries_its_row(spark):
    rows = [(t, i, f) for t in sorted(TIMES[:-1]) + [None] for i in IDS for f in (False, True)]
    df = spark.createDataFrame(rows, "ts timestamp, rid long, ok boolean").withColumn(
        "k", first_key(F.col("ts"), F.col("rid"), F.col("ok")))
    assert [tuple(r) for r in df.orderBy("k").select(*first_values("k")).collect()] == rows
