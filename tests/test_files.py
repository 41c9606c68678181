"""Readers of raw export files, on small files written by the test.

All names, IDs, answers and addresses below are made up for the test.
"""

from __future__ import annotations

import json

import pytest

from cohortlab.sources import files

HEADER = "Student ID\tDate Created\tActivity Title\tAttempt Number\tCorrect?\tPage ID\tSection Slug\tFeedback\tStudent Response\tExtra"


def line(*cells):
    return "\t".join(cells)


def test_answer_exports(spark, tmp_path):
    row_a = line("1042", "November 3, 2026 at 9:05 AM UTC", "Safe_Links_Q1", "1", "true", "7", "autumn",
                 '"{""text"":""4""}"', '""', "x")
    row_b = line("1043", "2026-11-03 09:06", "Safe_Links_Q1", "1", "false", "7", "autumn", "", "", "x")
    # The control export repeats row_a twice (two identical answers); the
    # treatment export overlaps with an earlier copy of itself.
    (tmp_path / "control.tsv").write_text("\n".join([HEADER, row_a, row_a, row_b]) + "\n")
    (tmp_path / "treatment.tsv").write_text("\n".join([HEADER, row_b]) + "\n")
    (tmp_path / "treatment_again.tsv").write_text("\n".join([HEADER, row_b]) + "\n")
    got = files.read_answer_exports(spark, {"control": str(tmp_path / "control.tsv"),
                                            "treatment": str(tmp_path / "treatment*.tsv")}).collect()
    assert len(got) == 5
    by_arm = {}
    for r in got:
        by_arm.setdefault(r.arm, []).append(r)
    assert len({r.entry_id for r in by_arm["control"]}) == 3
    assert len({r.entry_id for r in by_arm["treatment"]}) == 1
    a = [r for r in by_arm["control"] if r.student_id == "1042"][0]
    assert (a.attempt_number, a.correct, a.page_id, a.feedback) == (1, True, 7, '{"text":"4"}')


def long_export(n, session):
    """Contexts with 0 to 4 answers each, some without a problem, after an answer without a context."""
    parts = ["<?xml version='1.0'?>\n<tutor_related_message_sequence>",
             "<tutor_message><action_evaluation>CORRECT</action_evaluation></tutor_message>"]
    for i in range(n):
        problem = "" if i % 7 == 3 else f"<problem><name>Activity skill_{i}_q{session}, part 1</name></problem>"
        parts.append(f"<context_message id='{i}'><meta><user_id> u{session} </user_id><time>2026-10-01 09:{i % 60:02}:00</time>"
                     f"</meta><dataset>{problem}</dataset></context_message>\n<tool_message>é</tool_message>")
        parts += [f"<tutor_message><action_evaluation>{('CORRECT', 'INCORRECT', 'HINT')[(i + k) % 3]}</action_evaluation>"
                  "</tutor_message>" for k in range(i % 5)]
    return "\n".join(parts) + "</tutor_related_message_sequence>\n"


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of 3 kB, a few of them for each task."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name, value in zip(names, ("3000", "0")):
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_id_lists(spark, tmp_path):
    (tmp_path / "ids.txt").write_text(" R1\nR2\t\n\nR1\n")
    (tmp_path / "ids.csv").write_text("user_id,name\nR3 ,a\n,b\nR4,c\n")
    (tmp_path / "ids.json").write_text(json.dumps({"IDs": ["R5", " R6"]}))
    lines = [r.participant_id for r in files.read_id_list(spark, str(tmp_path / "ids.txt")).collect()]
    csv = [r.participant_id for r in files.read_id_list(spark, str(tmp_path / "ids.csv"), "csv").collect()]
    js = [r.participant_id for r in files.read_id_list(spark, str(tmp_path / "ids.json"), "json").collect()]
    assert sorted(lines) == ["R1", "R1", "R2"] and sorted(csv) == ["R3", "R4"] and sorted(js) == ["R5", "R6"]


def test_roster_file(spark, tmp_path):
    (tmp_path / "roster.csv").write_text(
        "Kod,Pnr,Efternamn,Fornamn,Orgnr,Enhet,Epost,Konsult,Avdelning,Region\n"
        "00001,198001011234,Doe,Jan,1,Unit A,jan.doe@example.org,Nej,Head,North\n")
    r = files.read_roster(spark, str(tmp_path / "roster.csv")).first()
    assert (r.code, r.email, r.contractor, r.region) == ("00001", "jan.doe@example.org", "Nej", "North")
