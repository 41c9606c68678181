"""Results kept up to date export by export, against results built anew from all rows."""

from __future__ import annotations

import pytest

from cohortlab.operators import membership, results
from cohortlab.sources.attempt_log import brief_attempts, ingest_attempts, normalise_attempts
from cohortlab.tables import table

COLUMNS = ["participant_id", "skill", "session", "answered", "correct", "first_ts"]


def rows_of(df):
    return {tuple(r) for r in df.select(*COLUMNS).collect()}


def rebuilt(raw, questions):
    typed = normalise_attempts(raw.dropDuplicates(["entry_id"]))
    firsts = results.first_attempts(results.resolve_questions(typed, questions))
    return rows_of(results.result_grid(membership.participants(typed), questions, firsts))


def test_brief_attempts_are_the_ingested_ones_without_texts(spark):
    # Made-up answers; the export repeats entry 1, and two rows have no entry id.
    rows = [(i, "control", f" P{i} ", "2026-09-07 10:00", "A_Q1", 1, True, 7, "autumn", "{}", "{}") for i in (1, 1, 2, None, None)]
    raw = spark.createDataFrame(rows, "entry_id long, arm string, student_id string, date_created string, activity_title string, "
                                      "attempt_number int, correct boolean, page_id long, section_slug string, feedback string, "
                                      "student_response string")
    brief, typed = brief_attempts(raw), ingest_attempts(raw)[0]
    assert not {"feedback", "response"} & set(brief.columns)
    assert brief.count() == 4
    assert sorted(map(str, brief.collect())) == sorted(map(str, typed.select(*brief.columns).collect()))


def test_export_times_are_parsed_once(spark):
    from cohortlab.functions.times import EXPORT_TIME_FORMATS, parse_export_time
    # Made-up times, one for each format, with white space around them, and a placeholder.
    texts = ["\tNovember 3, 2026 at 9:05 AM UTC\n", " 2026-11-03 09:05:00", "2026-11-03 09:05\r", "1900-01-01 00:00:00", "x", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, at string")
    parsed = rows.select("n", parse_export_time("at").cast("string").alias("ts"))
    assert [r.ts for r in parsed.orderBy("n").collect()] == ["2026-11-03 09:05:00"] * 3 + [None] * 3
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("gettimestamp(") == len(EXPORT_TIME_FORMATS)
