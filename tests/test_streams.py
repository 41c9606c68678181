"""Streaming jobs on made-up exports that arrive in several drops.

The tutor exports, accounts and templates below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from cohortlab import workspace
from cohortlab.plans import streams, tutor
from cohortlab.streaming import outbox

SKILLS = [("safe_links", 0, "email", 0), ("strong_password", 1, "email", 0), ("screen_lock", 2, "devices", 1)]


def export(account: str, problems: list[str], start: str = "2026-10-01 09:00:00") -> str:
    """One tutor export: a context and one correct answer per problem; a tool message is noise."""
    t0 = dt.datetime.fromisoformat(start)
    parts = ['<?xml version="1.0" encoding="UTF-8"?><tutor_related_message_sequence>']
    for i, p in enumerate(problems):
        t = (t0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S")
        parts.append(
            f"<context_message><meta><user_id>{account}</user_id><time>{t}</time></meta>"
            f"<dataset><level><level><problem><name>Activity {p}_q1, part 1</name></problem>"
            f"</level></level></dataset></context_message>"
            "<tool_message><semantic_event/></tool_message>"
            "<tutor_message><action_evaluation>CORRECT</action_evaluation></tutor_message>")
    parts.append("</tutor_related_message_sequence>")
    return "".join(parts)


def reference_tables(spark, folder, skills=SKILLS):
    spark.createDataFrame([(s, "awareness", p, c, cp) for s, p, c, cp in skills],
                          "skill string, module string, skill_pos int, competency string, competency_pos int") \
        .write.parquet(f"{folder}/curriculum.parquet")
    templates = [(1, None, "intro", "Hello."), (2, None, "outro", "Bye.")]
    templates += [(10 + k, "email", str(k), f"email {k}") for k in range(25)]
    templates += [(50 + k, "devices", str(k), f"devices {k}") for k in range(2)]
    templates += [(60, "email", "intro", "About email."), (61, "devices", "intro", "About devices.")]
    spark.createDataFrame(templates, "template_id long, competency string, slot string, text string") \
        .write.parquet(f"{folder}/feedback_templates.parquet")


def drop_exports(spark, folder, rows):
    """New export files land in the folder that the stream watches."""
    spark.createDataFrame(rows, "log_id long, file_name string, xml string").coalesce(1) \
        .write.mode("append").parquet(f"{folder}/tutor_logs")


def test_people_get_feedback_once_their_platform_user_exists(spark, tmp_path):
    """The registered job, run again after a login was added, without and with new exports."""
    data = str(tmp_path / "data")
    os.makedirs(data)
    skills = [(f"s{i}", i, "email", 0) for i in range(24)]
    reference_tables(spark, data, skills)
    problems = [s[0] for s in skills]

    def add(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{data}/{name}.parquet")

    users, exports = "platform_user_id long, login_id string", "log_id long, file_name string, xml string"
    add("delivery_ledger", [("b9@x.org", 4, dt.date(2026, 9, 30))], "participant_id string, run_id long, run_date date")
    add("platform_users", [(1, "b1@x.org"), (9, "b9@x.org")], users)
    add("tutor_logs", [(i, f"e{i}", export(f"b{i}@x.org", problems)) for i in (1, 2, 3, 9)], exports)

    def run():
        return sorted((r.account_id, r.platform_user_id) for r in streams.delivery_outbox_stream(spark, data).collect())

    def pending():
        return sorted((r.account_id, r.platform_user_id) for r in tutor.pending_deliveries(spark, data).where("mapped").collect())

    assert run() == [("b1@x.org", 1)]
    add("platform_users", [(2, "b2@x.org")], users)
    assert run() == [("b1@x.org", 1), ("b2@x.org", 2)]
    add("platform_users", [(3, "b3@x.org"), (4, "b4@x.org")], users)
    add("tutor_logs", [(4, "e4", export("b4@x.org", problems))], exports)
    everyone = [(f"b{i}@x.org", i) for i in range(1, 5)]
    assert run() == run() == everyone == pending()
    state = workspace.lasting_folder(spark, "delivery_outbox_stream", data)
    kept = outbox.outbox(spark, state).collect()
    assert {r.account_id: r.run_id for r in kept} == {"b1@x.org": 5, "b2@x.org": 6, "b3@x.org": 7, "b4@x.org": 7}
    assert all(r.text.startswith("Hello.") for r in kept)


def test_a_run_that_stopped_before_the_ledger_is_completed(spark, tmp_path):
    state = str(tmp_path)
    ledger = spark.createDataFrame([], "participant_id string, run_id long, run_date date")
    users = spark.createDataFrame([(1, "c1@x.org"), (2, "c2@x.org")], "platform_user_id long, login_id string")
    spark.createDataFrame([("c1@x.org", "a"), ("c2@x.org", "b")], outbox.FEEDBACK_SCHEMA).write.parquet(f"{state}/feedback/batch=0")
    spark.createDataFrame([("c1@x.org", 1, dt.date(2026, 10, 1), "a", 3)], outbox.OUTBOX_SCHEMA) \
        .write.partitionBy("run_id").parquet(f"{state}/outbox")
    outbox.deliver(spark, ledger, users, state)
    rows = spark.read.parquet(f"{state}/ledger").select("participant_id", "run_id").collect()
    assert sorted(map(tuple, rows)) == [("c1@x.org", 3), ("c2@x.org", 4)]
    assert outbox.outbox(spark, state).count() == 2


def test_a_persons_rows_are_reduced_without_sorting_tables(monkeypatch):
    from cohortlab.streaming import daily_answers
    # Made-up answers of one person; sorting a table for each person took most of the stream's time.
    rows = pd.DataFrame({
        "arm": ["control", "control", "treatment", None], "cell": ["S|1", "S|1", "S|2", None],
        "ts": ["2026-09-08 10:00:00.000000", "2026-09-07 10:00:00.000000", None, None],
        "row_id": [1, 2, 3, 4], "correct": [True, False, True, False]})
    monkeypatch.delattr(pd.DataFrame, "sort_values")
    assert daily_answers._batch_firsts(rows) == {
        "S|1": (False, "2026-09-07 10:00:00.000000", 2, False), "S|2": (True, "", 3, True)}
