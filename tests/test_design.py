"""Factorial assignment and design balance against plain Python."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from cohortlab.operators import design
from cohortlab.plans import study


def blocks(n, i):
    """Treated flags of positions 0..n-1 for manipulation i (cuts rounded half to even)."""
    k = 2 ** (i + 1)
    cuts = [int(np.rint(j * n / k)) for j in range(k + 1)]
    out = []
    for p in range(n):
        b = max(j for j in range(k) if cuts[j] <= p)
        out.append(b % 2 == 0)
    return out


def test_worked_example(spark):
    people = spark.createDataFrame([(f"p{i}", i, "s") for i in range(10)], "participant_id string, pos long, s string")
    got = design.assign_blocks(people, "s", ["m0", "m1"], "pos").collect()
    treated = {m: sorted(int(r.participant_id[1:]) for r in got if r.manipulation == m and r.flag) for m in ("m0", "m1")}
    assert treated == {"m0": [0, 1, 2, 3, 4], "m1": [0, 1, 5, 6, 7]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_assignment_on_folder(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    ids = sorted((r.pos, r.participant_id) for r in study.read_participant_ids(spark, folder).collect())
    prior = defaultdict(list)
    for r in study.flags(spark, folder).where("factor = 'prior_course'").collect():
        prior[r.participant_id].append(r.flag)
    strata = defaultdict(list)
    for pos, pid in ids:
        for flag in prior.get(pid, [None]):
            strata[flag].append(pid)
    want = set()
    for flag, members in strata.items():
        for i, m in enumerate(study.MANIPULATIONS):
            for pid, treated in zip(members, blocks(len(members), i)):
                want.add((pid, m, None if flag is None else str(flag).lower(), treated))
    got = {tuple(r) for r in study.assign_blocks(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_design_balance_on_folder(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    rows = study.factor_rows(spark, folder).collect()
    flags = defaultdict(dict)
    for r in rows:
        if r.kind != "covariate":
            flags[r.participant_id][r.factor] = r.flag
    manips = study.MANIPULATIONS
    people = [(pid, f) for pid, f in flags.items() if all(f.get(m) is not None for m in manips)]

    def version(f):
        names = [m for m in manips if f[m]]
        return ", ".join(names) if names else "none"

    def count(members):
        return (len(members), sum(bool(f.get("mobile_user")) for _, f in members),
                sum(bool(f.get("evening_learner")) for _, f in members))

    stratum = lambda f: "prior_course" if f.get("prior_course") else "none"
    want = {("all", None, None, *count(people))}
    strata = sorted({stratum(f) for _, f in people})
    versions = ["none"] + [", ".join(c) for k in range(1, 4) for c in
                           [tuple(m for m, on in zip(manips, bits) if on) for bits in product([0, 1], repeat=3)
                            if sum(bits) == k]]
    for s in strata:
        members = [(p, f) for p, f in people if stratum(f) == s]
        want.add(("stratum", s, None, *count(members)))
        for v in versions:
            want.add(("cell", s, v, *count([(p, f) for p, f in members if version(f) == v])))
    got = {tuple(r) for r in study.design_balance(spark, folder).collect()}
    assert got == want


def test_exact_medians(spark):
    from statistics import median
    groups = {"one": [4.0], "two": [1.0, 2.0], "ties": [3.0] * 7 + [9.0] * 7, "odd": [5.0, -1.0, 2.0],
              "many": [float((i * 7919) % 10_007) ** 2 for i in range(10_000)], "nulls": [None, 8.0, None], "none": [None]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, value double")
    got = {r.name: r["median"] for r in design.exact_medians(rows, "name", "value").collect()}
    known = {k: [v for v in values if v is not None] for k, values in groups.items()}
    assert got == {k: median(values) for k, values in known.items() if values}
