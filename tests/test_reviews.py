"""Reviews of the log, reminders, headcounts and the experiment report against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from statistics import median

import numpy as np
import pytest
from cohortlab.operators import roster as RO
from cohortlab.plans import roster, study, tutor
from cohortlab.tables import table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_reminder_list(spark, folder):
    users = defaultdict(list)
    for r in table(spark, folder, "platform_users").collect():
        if r.login_id is not None:
            users[r.login_id].append(r.platform_user_id)
    status = {r.account_id: r.status for r in tutor.completion_report(spark, folder).collect() if r.account_id is not None}
    tries = defaultdict(list)
    for r in tutor.tutor_first_try_results(spark, folder).collect():
        if r.session == 1 and r.answered:
            tries[r.account_id].append(r.first_ts)
    want = set()
    for person in status.keys() | users.keys():
        if status.get(person) != "finished":
            times = [x for x in tries[person] if x is not None]
            want.add((person, max(users[person], default=None), status.get(person, "not started"),
                      24 - len(tries[person]), max(times).date() if times else None))
    got = tutor.reminder_list(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_organisation_headcount(spark, folder):
    units = {r.unit_id: r for r in table(spark, folder, "org_units").collect()}
    unit_of = {(r.division, r.org_unit): r.unit_id for r in roster.matches(spark, folder).collect()}
    direct, total, lost = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in roster.cleaned(spark, folder).collect():
        unit = units.get(unit_of.get((r.division, r.org_unit)))
        if unit is None:
            lost[r.division].add(r.code)
            continue
        direct[unit.unit_id].add(r.code)
        while unit is not None:
            total[unit.unit_id].add(r.code)
            above = [u for u in units.values() if (u.branch, u.level, u.name) == (unit.branch, unit.level - 1, unit.parent)]
            unit = min(above, key=lambda u: u.pos, default=None)
    want = {(u.unit_id, u.branch, u.level, u.name, len(direct[i]), len(total[i])) for i, u in units.items()}
    want |= {(None, d, None, "???", len(codes), len(codes)) for d, codes in lost.items()}
    assert {tuple(r) for r in roster.organisation_headcount(spark, folder).collect()} == want


def test_roster_without_a_required_column(spark):
    with pytest.raises(ValueError, match="code, .*region"):
        RO.stripped_roster(spark.createDataFrame([("x@y",)], "email string"))


def test_report_files(spark, folder):
    rows = tutor.report_files_export(spark, folder).collect()
    ids = defaultdict(list)
    for r in rows:
        ids[r.file].append(r.id)
    accounts = {r.account_id for r in tutor.messages(spark, folder).select("account_id").distinct().collect()} - {None}
    assert sorted(ids["all_links"] + ids["unlinked"]) == sorted(accounts)
    assert set(ids["links"]) <= set(ids["all_links"])
    want = {(r.account_id, r.status) for r in tutor.completion_report(spark, folder).collect()}
    assert {(r.id, r.detail) for r in rows if r.file == "completion"} == want
    assert len(ids["accounts"]) == roster.provisioning_rows(spark, folder).count()


def test_effects_and_strata(spark, folder):
    effects = study.effect_intervals(spark, folder).collect()
    factors = study.factor_names(spark, folder).count()
    assert len(effects) == 1 + 3 * factors
    assert all(r.d_lo2 < r.d_lo1 < r.d_mid < r.d_hi1 < r.d_hi2 for r in effects)
    flag = {r.participant_id: r.flag for r in study.flags(spark, folder).where("factor = 'prior_course'").collect()}
    report = {tuple(r)[:-1]: r.value for r in study.study_report_by_stratum(spark, folder).collect()}
    for stratum, value in (("prior_course", True), ("none", False)):
        posts = [r.post for r in study.outcomes(spark, folder).collect() if flag.get(r.participant_id) is value]
        key = (stratum, "group_medians", "all", "none", "post")
        assert report.get((*key, "n")) == (len(posts) or None)
        assert report.get((*key, "median")) == (median(posts) if posts else None)
    assert not any(factor == "prior_course" for _, _, factor, *_ in report)
