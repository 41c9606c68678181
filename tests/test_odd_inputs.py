"""Inputs that are rare in practice: tiny strata, encoded names, odd titles, repeated stream runs.

All rows are made up for the tests."""

from __future__ import annotations

import shutil

import pytest

from cohortlab.functions.text import unescape
from cohortlab.operators import design, reports, roster
from cohortlab.plans import streams
from cohortlab.sources import matrices


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_blocks_of_small_strata(spark, n):
    people = spark.createDataFrame([(f"p{i}", i, None) for i in range(n)], "participant_id string, pos int, s boolean")
    got = {(r.participant_id, r.manipulation): r.flag for r in design.assign_blocks(people, "s", ["m0", "m1", "m2"]).collect()}
    for i in range(3):
        cuts = [round(j * n / 2 ** (i + 1)) for j in range(2 ** (i + 1) + 1)]
        for p in range(n):
            block = next(b for b in range(len(cuts) - 1) if cuts[b] <= p < cuts[b + 1])
            assert got[f"p{p}", f"m{i}"] == (block % 2 == 0)


def test_entities_are_decoded(spark):
    texts = ["a&amp;b", "&lt;x&gt;", "&#65;&#x20AC;&quot;", "a & b; c", "&amp;lt;", "plain", "&none;", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.t for r in rows.select("i", unescape("t").alias("t")).orderBy("i").collect()]
    assert got == ["a&b", "<x>", 'A€"', "a & b; c", "&lt;", "plain", "&none;", None]


def test_long_numbers_in_titles_do_not_stop_the_session_count(spark):
    titles = ["Links_Q1", "Links_Q2", "Links_Q99999999999999999999999", "Poll_Q20261103120000", "Links_Q4"]
    attempts = spark.createDataFrame([(t,) for t in titles], "activity string")
    skills = spark.createDataFrame([("Links",)], "skill string")
    assert reports.infer_session_count(attempts, skills).first().n_sessions == 2


def test_short_answered_matrix(spark):
    files = spark.createDataFrame([("p", [[True, False]], [[True]])],
                                  "participant_id string, results array<array<boolean>>, has_answered array<array<boolean>>")
    skills = spark.createDataFrame([(0, "a"), (1, "b")], "skill_pos int, skill string")
    assert {(r.skill, r.answered) for r in matrices.cells(files, skills).collect()} == {("a", True), ("b", None)}


def test_vocabulary_is_sorted(spark):
    texts = spark.createDataFrame([("pear\n; note\nApple",), ("fig\n apple ",)], "text string")
    assert [r.word for r in roster.merge_vocabulary(texts).collect()] == ["apple", "fig", "pear"]


def test_streams_resume_from_their_state(spark, data_dir, tmp_path):
    base = str(tmp_path / "data")
    shutil.copytree(f"{data_dir}/sf0.001", base)
    first = {tuple(r) for r in streams.daily_answer_stream(spark, base).collect()}
    assert {tuple(r) for r in streams.daily_answer_stream(spark, base).collect()} == first
    before = streams.delivery_outbox_stream(spark, base).count()
    assert streams.delivery_outbox_stream(spark, base).count() == before
