"""Tutor-log jobs against plain-Python versions: the XML is parsed with
ElementTree, and batches and first tries are computed with dicts."""

from __future__ import annotations

import datetime as dt
import json
import random
import xml.etree.ElementTree as ET
from collections import defaultdict

import duckdb
import pytest

from cohortlab import workspace
from cohortlab.plans import tutor


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def parse_documents(folder):
    """(log_id, seq, account_id, ts, problem, correct) per tutor answer, by the
    rules of the export: tutor messages inherit the preceding context."""
    docs = duckdb.connect().sql(f"SELECT log_id, xml FROM read_parquet('{folder}/tutor_logs.parquet')").fetchall()
    out = []
    for log_id, text in docs:
        try:
            root = ET.fromstring(text.encode("utf-8"))
        except ET.ParseError:
            continue
        context, seq = None, 0
        for child in root:
            if child.tag == "context_message":
                name = child.findtext("dataset/level/level/problem/name")
                user = child.findtext("meta/user_id")
                when = child.findtext("meta/time")
                if name is None:
                    context = None
                else:
                    problem = name.split(" ")[1][:-1].lower()
                    ts = dt.datetime.strptime(when.strip(), "%Y-%m-%d %H:%M:%S") if when else None
                    context = (user.strip() if user is not None else None, ts, problem)
            elif child.tag == "tutor_message":
                seq += 1
                if context is None:
                    continue
                ev = child.findtext("action_evaluation")
                correct = {"CORRECT": True, "INCORRECT": False}.get(ev)
                out.append((log_id, seq, context[0], context[1], context[2], correct))
    return out


def _naive(ts):
    return None if ts is None else ts.replace(tzinfo=None)


def test_ingest_matches_element_tree(spark, folder):
    got = tutor.tutor_log_ingest(spark, folder)
    rows = {(r.log_id, r.seq, r.account_id, _naive(r.ts), r.problem, r.correct) for r in got.collect()}
    assert rows == set(parse_documents(folder))


def test_batch_intervals(spark, folder):
    msgs = parse_documents(folder)
    times = defaultdict(set)
    batches = defaultdict(lambda: [0, 0])
    for _, _, account, ts, problem, correct in msgs:
        times[account].add(ts)
        if correct is not None:
            b = batches[(account, ts, problem)]
            b[0] += 1
            b[1] += int(correct)
    want = set()
    for (account, ts, problem), (n, k) in batches.items():
        later = [t for t in times[account] if t is not None and ts is not None and t > ts]
        want.add((account, ts, problem, n, k, min(later) if later else None))
    got = tutor.batch_intervals(spark, folder)
    rows = {(r.account_id, _naive(r.ts), r.problem, r.n_answers, r.n_correct, _naive(r.next_ts)) for r in got.collect()}
    assert rows == want


def test_first_try_grid(spark, folder, data_dir):
    msgs = parse_documents(folder)
    skills = [r[0] for r in duckdb.connect().sql(
        f"SELECT skill FROM read_parquet('{folder}/curriculum.parquet') WHERE module = 'awareness'").fetchall()]
    cell_of = {f"{s.lower()}_q{n}": (s, n) for s in skills for n in (1, 2, 3)}
    accounts = {m[2] for m in msgs}
    answers = defaultdict(list)
    for _, _, account, ts, problem, correct in msgs:
        if correct is not None and problem in cell_of:
            answers[(account, *cell_of[problem])].append((ts, correct))
    want = set()
    for a in accounts:
        for s in skills:
            for n in (1, 2, 3):
                got_answers = answers.get((a, s, n))
                if not got_answers:
                    want.add((a, s, n, False, False, None))
                    continue
                first = min(t for t, _ in got_answers)
                ok = all(c for t, c in got_answers if t == first)
                want.add((a, s, n, True, ok, first))
    got = tutor.tutor_first_try_results(spark, folder)
    rows = {(r.account_id, r.skill, r.session, r.answered, r.correct, _naive(r.first_ts)) for r in got.collect()}
    assert rows == want


def test_link_identities_against_sorting(spark, folder):
    scores = [tuple(r) for r in tutor.link_scores(spark, folder)
              .select("account_id", "participant_id", "n_matched", "n_total", "score").collect()]
    by_account = defaultdict(list)
    for a, p, m, t, s in scores:
        by_account[a].append((p, m, t, s))
    best = {}
    for a, cands in by_account.items():
        ranked = sorted(cands, key=lambda c: (-c[3], -c[1], c[0]))
        p, m, t, s = ranked[0]
        runner = ranked[1][3] if len(ranked) > 1 else 0.0
        best[a] = (p, m, t, s, runner)
    owner = {}
    for a, (p, m, t, s, _) in best.items():
        key = (-s, -m, a)
        if p not in owner or key < owner[p][0]:
            owner[p] = (key, a)
    want = set()
    for a, (p, m, t, s, runner) in best.items():
        if owner[p][1] == a:
            accepted = s >= 0.5
            reliable = accepted and s - runner >= 0.5 and m > 5
            want.add((a, p, m, t, round(s, 9), round(runner, 9), accepted, reliable))
        else:
            want.add((a, None, m, t, round(s, 9), round(runner, 9), False, False))
    got = {(r.account_id, r.participant_id, r.n_matched, r.n_total, round(r.score, 9), round(r.runner_up, 9),
            r.accepted, r.reliable) for r in tutor.link_identities(spark, folder).collect()}
    assert got == want


def test_completion_report_against_loops(spark, folder):
    msgs = parse_documents(folder)
    skills = [r[0] for r in duckdb.connect().sql(
        f"SELECT skill FROM read_parquet('{folder}/curriculum.parquet') WHERE module = 'awareness'").fetchall()]
    questions = {f"{s.lower()}_q1" for s in skills}
    firsts = defaultdict(dict)
    for _, _, account, ts, problem, correct in msgs:
        if correct is not None and problem in questions:
            prev = firsts[account].get(problem)
            firsts[account][problem] = ts if prev is None or (ts is not None and ts < prev) else prev
    want = set()
    for account in {m[2] for m in msgs}:
        times = [t for t in firsts[account].values() if t is not None]
        n = len(firsts[account])
        start = min(times).date() if n and times else None
        end = max(times).date() if n == len(skills) and times else None
        status = "finished" if n == len(skills) else "started" if n else "not started"
        want.add((account, 30, start, end, status))
    got = {tuple(r) for r in tutor.completion_report(spark, folder).collect()}
    assert got == want


def test_documents_are_dealt_by_their_number(spark):
    from cohortlab.functions.partitions import deal
    # Made-up rows in as many partitions as there are cores; each partition would grow with the table.
    assert deal(spark.range(0, 1000, 1, 4), ("id",), rows=50).rdd.getNumPartitions() == 20


def test_residuals_are_found_once_and_counted(spark, folder):
    found = tutor.link_residuals(spark, folder)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    accounts = tutor.messages(spark, folder).select("account_id").distinct().count()
    reports = spark.read.json(f"{workspace.root(spark)}/link_residuals/*/_reports/link_residuals").select("metrics").collect()
    unlinked = found.where("side = 'account'").count()
    assert {"accounts": accounts, "linked_accounts": accounts - unlinked, "unlinked_accounts": unlinked,
            "unclaimed_pseudonyms": found.count() - unlinked} in [json.loads(r.metrics) for r in reports]


def test_answers_go_to_the_matching_unshuffled(spark, folder, monkeypatch):
    seen = []
    monkeypatch.setattr(tutor.L, "link_scores", lambda batches, questions, attempts, **_: seen.append(attempts))
    tutor.link_scores(spark, folder)
    assert "Aggregate" not in seen[0]._jdf.queryExecution().optimizedPlan().toString()
