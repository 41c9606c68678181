"""Exports read back equal their inputs; ranks, enrichment and lookups against plain Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import defaultdict

import pytest

from cohortlab.operators import design
from cohortlab.operators import roster as roster_operators
from cohortlab.plans import roster, study
from cohortlab.sources import manifests
from cohortlab.tables import table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_design_documents_round_trip(spark, folder):
    rows, _ = manifests.factors(table(spark, folder, "design_manifests"))
    docs = manifests.to_manifests(rows, chunk_size=7)
    assert docs.where("size(from_json(body, 'IDs array<string>').IDs) > 7").count() == 0
    back, rejects = manifests.factors(docs)
    assert rejects.count() == 0
    key = lambda r: (r.participant_id, r.factor)
    original = {key(r): tuple(r) for r in rows.collect()}
    again = {key(r): tuple(r) for r in back.collect() if key(r) in original}
    assert again == original


def test_rank_participants(spark, folder):
    cells = study.cells(spark, folder).collect()
    listed = {r.participant_id for r in study.ids(spark, folder).collect()}
    last_wrong = defaultdict(int)
    for c in cells:
        if c.participant_id in listed:
            key = (c.participant_id, c.skill)
            last_wrong.setdefault(key, 0)
            if not c.correct:
                last_wrong[key] = max(last_wrong[key], c.session)
    scores = defaultdict(lambda: [0] * 5)
    for (p, _), lw in last_wrong.items():
        for s in range(1, 5):
            scores[p][s] += lw < s
    dense = lambda values: {v: i for i, v in enumerate(sorted(set(values)))}
    overall = dense([(v[4], v[3], v[2]) for v in scores.values()])
    per = {s: dense([v[s] for v in scores.values()]) for s in (2, 3, 4)}
    want = {(p, s, per[s][v[s]], overall[(v[4], v[3], v[2])]) for p, v in scores.items() for s in (2, 3, 4)}
    got = {tuple(r) for r in study.rank_participants(spark, folder).collect()}
    assert got == want


def test_lookup_contacts(spark, folder):
    key = roster.PSEUDONYM_KEY.encode()
    best = {}
    for r in roster.cleaned(spark, folder).select("code", "email").collect():
        if r.code is None:
            continue
        p = "p" + hmac.new(key, r.code.encode("utf-8"), hashlib.sha256).hexdigest()[:12]
        if p not in best or r.code < best[p][0]:
            best[p] = (r.code, r.email)
    listed = {r.participant_id for r in table(spark, folder, "delivery_ledger").select("participant_id").collect()}
    want = {(pid, best[pid.split("@")[0]][1] if pid.split("@")[0] in best else None, pid.split("@")[0] in best)
            for pid in listed}
    got = {tuple(r) for r in roster.lookup_contacts(spark, folder).collect()}
    assert got == want


def test_flags_listed_by_two_documents_in_another_order_appear_once(spark):
    # Made-up design documents.
    bodies = [{"IDs": ids, "Manipulations": names, "Manipulation flags": {n: [n == "a"] * len(ids) for n in names}}
              for ids, names in ((["p1", "p2"], ["a", "b"]), (["p2", "p3"], ["b", "a"]))]
    docs = spark.createDataFrame([(i, "manipulations", json.dumps(b)) for i, b in enumerate(bodies)],
                                 "manifest_id long, kind string, body string")
    rows, rejects = manifests.factors(docs)
    got = sorted((r.participant_id, r.factor, r.factor_pos, r.flag) for r in rows.collect())
    assert got == [("p1", "a", 0, True), ("p1", "b", 1, False), ("p2", "a", 0, True), ("p2", "b", 0, False),
                   ("p3", "a", 1, True), ("p3", "b", 0, False)]
    assert rejects.count() == 0
    assert {r.participant_id: r.version for r in design.label_versions(rows).collect()} == {"p1": "a", "p2": "a", "p3": "a"}


def test_pseudonymous_addresses_are_listed_by_version(spark):
    # Made-up people and addresses.
    emails = spark.createDataFrame([(f" a{i}@work.example",) for i in range(7)] + [("A1@work.example ",), ("",), (None,), ("x@y",)],
                                   "email string")
    people = spark.createDataFrame([(f"c{i}", f"A{i}@work.example", f"p{9 - i}") for i in range(7)] +
                                   [("c0a", "a0@work.example", "later")], "code string, email string, pseudonym string")
    versions = spark.createDataFrame([(f"c{i}", "blue" if i % 2 else "default") for i in range(6)], "code string, version string")
    got = {(r.version, r.found, r.chunk): (r.n, r.addresses) for r in
           roster_operators.lookup_pseudonyms(emails, people, versions, "learn.example", size=3).collect()}
    assert got == {
        ("blue", True, 1): (2, "p4@learn.example, p6@learn.example"), ("blue", True, 2): (1, "p8@learn.example"),
        ("default", True, 1): (2, "p3@learn.example, p5@learn.example"),
        ("default", True, 2): (2, "p7@learn.example, p9@learn.example"),
        (None, False, 1): (1, "x@y")}
