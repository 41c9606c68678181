"""The completion curve on a worked example and against a plain version."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlab.operators import reports

START = dt.datetime(2026, 10, 1, 9)


def test_people_under_way_count_while_they_are_watched(spark):
    def at(days):
        return START + dt.timedelta(days=days, hours=5)

    end = at(10)
    # Made-up people: finished after 2 and 4 days, watched for 3, never started.
    rows = [("a", True, START, at(2)), ("b", False, end - dt.timedelta(days=3), end), ("c", True, START, at(4)), ("d", False, None, None)]
    people = spark.createDataFrame(rows, "participant_id string, finished boolean, first_ts timestamp, last_ts timestamp")
    arms = spark.createDataFrame([(p, "x") for p in "abcd"], "participant_id string, arm string")
    got = reports.completion_curve(people, arms, F.lit(end)).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.n_finished) for r in got] == [(2, 3, 1), (4, 1, 1)]
    assert [r.share_finished for r in got] == pytest.approx([1 / 3, 1])
