"""Course jobs on a made-up answer log whose exports repeat rows, against plain loops, and what they shuffle."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from cohortlab.operators import reports

LOG = ("entry_id long, arm string, student_id string, date_created string, activity_title string, attempt_number int, "
       "correct boolean, page_id long, section_slug string, feedback string, student_response string")
SKILLS = ["A", "B"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """The rows, each once, and a folder whose log holds every third of them twice."""
    rng = random.Random(11)
    rows = []
    for i in range(900):
        at = dt.datetime(2026, 9, 7, 8) + dt.timedelta(minutes=rng.randrange(20_000))
        text = at.strftime("%Y-%m-%d %H:%M") if i % 2 else f"{at:%B} {at.day}, {at.year} at {at.hour % 12 or 12}:{at:%M %p} UTC"
        rows.append((i, rng.choice(["control", "treatment"]), f" P{rng.randrange(40)} ", text,
                     f"{rng.choice(SKILLS)}_Q{rng.randint(1, 3)}", rng.choice([1, 1, 2]), rng.random() < 0.8, 7, "autumn", "{}", "{}"))
    folder = str(tmp_path_factory.mktemp("course"))
    spark.createDataFrame(rows + rows[::3], LOG).repartition(3).write.parquet(f"{folder}/attempt_log.parquet")
    spark.createDataFrame([(f"k{i}", "awareness", s, i, "both", 1) for i, s in enumerate(SKILLS)],
                          "id string, module string, skill string, skill_pos int, competency string, competency_pos int") \
        .write.parquet(f"{folder}/curriculum.parquet")
    def when(text):
        form = "%B %d, %Y at %I:%M %p UTC" if text.endswith("UTC") else "%Y-%m-%d %H:%M"
        return dt.datetime.strptime(text, form)
    return [(r[0], r[1], r[2].strip().lower(), when(r[3]), *r[4:7]) for r in rows], folder


def firsts(rows) -> dict:
    """(person, title) -> time, id and correctness of the first try."""
    out = {}
    for i, _, person, at, title, attempt, correct in rows:
        if attempt == 1:
            out[person, title] = min(out.get((person, title), (at, i, correct)), (at, i, correct))
    return out


def test_competency_histogram_reads_the_scores_once(spark, tmp_path):
    # Made-up scores: nobody reached 1 or 3.
    spark.createDataFrame([("p1", "c", 0, 3), ("p2", "c", 2, 3), ("p3", "c", 2, 3)],
                          "participant_id string, competency string, n_known long, n_skills long").write.parquet(f"{tmp_path}/scores")
    found = reports.competency_histogram(spark.read.parquet(f"{tmp_path}/scores"))
    assert plan(found).count("FileScan") == 1
    assert sorted(map(tuple, found.collect())) == [("c", 0, 1, True), ("c", 1, 0, True), ("c", 2, 2, True), ("c", 3, 0, False)]
