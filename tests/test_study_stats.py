"""Study tests: worked examples on made-up rows, and every test on the small
scale folder against plain-Python statistics."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import bayes as B
from cohortlab.operators import resampling
from cohortlab.operators import stats as ST
from cohortlab.plans import study

TREATMENT = [3, 4, 4, 5, 5]
CONTROL = [1, 2, 2, 3, 4]


def grouped(spark, treatment=TREATMENT, control=CONTROL):
    rows = [(f"t{i}", "f", "treatment", v) for i, v in enumerate(treatment)]
    rows += [(f"c{i}", "f", "control", v) for i, v in enumerate(control)]
    return spark.createDataFrame(rows, "participant_id string, factor string, grp string, post int")


def factor_names(spark):
    return spark.createDataFrame([("f",)], "factor string")


def test_mann_whitney_example(spark):
    r = ST.mann_whitney(grouped(spark), factor_names(spark)).first()
    assert (r.n_treatment, r.n_control) == (5, 5)
    assert r.u == pytest.approx(22.5)
    assert r.z == pytest.approx(2.027969, abs=1e-6)
    assert r.p == pytest.approx(0.042563, abs=1e-6)


def test_mann_whitney_exact_small_untied(spark):
    t, c = [5, 7, 9], [1, 2, 6, 8]
    r = ST.mann_whitney(grouped(spark, t, c), factor_names(spark)).first()
    u = sum((a > b) + 0.5 * (a == b) for a in t for b in c)
    # Brute force over every split of the pooled values into groups of 3 and 4.
    pooled = t + c
    us = [sum(pooled[i] > pooled[j] for i in idx for j in set(range(7)) - set(idx)) for idx in combinations(range(7), 3)]
    extreme = max(u, 12 - u)
    want = min(1.0, 2 * sum(x >= extreme for x in us) / len(us))
    assert r.u == u and r.p == pytest.approx(want)


def test_mood_example(spark):
    r = ST.mood_median_test(grouped(spark), factor_names(spark)).first()
    assert r.median == pytest.approx(3.5)
    assert r.chi2 == pytest.approx(1.6)
    assert r.p == pytest.approx(0.205903, abs=1e-6)


def test_sign_test_example():
    assert ST.binomial_two_sided_half(8, 10) == pytest.approx(0.109375)
    for n in (1, 7, 30):
        for k in range(n + 1):
            probs = [math.comb(n, i) / 2 ** n for i in range(n + 1)]
            want = min(1.0, sum(p for p in probs if p <= probs[k] * (1 + 1e-7)))
            assert ST.binomial_two_sided_half(k, n) == pytest.approx(want)


def test_difference_laws():
    half = B.difference_probabilities(B.rate_masses(10, 20), B.rate_masses(10, 20), 20)
    assert half["p_better"] == pytest.approx(0.5)
    a = B.difference_probabilities(B.rate_masses(3, 20), B.rate_masses(12, 25), 20)
    b = B.difference_probabilities(B.rate_masses(12, 25), B.rate_masses(3, 20), 20)
    assert a["p_better"] + a["p_worse"] == pytest.approx(1.0)
    assert a["p_better"] == pytest.approx(b["p_worse"])
    assert a["p_much_better"] == pytest.approx(b["p_much_worse"])


def test_grid_agrees_with_closed_form_beta():
    for ka, na, kb, nb in [(3, 10, 5, 10), (0, 4, 4, 4), (40, 100, 55, 100)]:
        d = B.difference_probabilities(B.rate_masses(ka, na, 2000), B.rate_masses(kb, nb, 2000), 0)
        assert d["p_better"] == pytest.approx(B.beta_greater(ka, na, kb, nb), abs=2e-3)


# ---------------------------------------------------------------- the small scale folder

@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def groups_py(spark, folder):
    g = [r for r in study.groups(spark, folder).collect() for _ in range(r.n_people)]
    out = {}
    for r in g:
        out.setdefault(r.factor, {"treatment": [], "control": []})[r.grp].append(r.post)
    return out


def _median(v):
    return float(np.median(v)) if v else None


def test_median_split_and_medians(spark, folder, groups_py):
    split = {(r.factor, r.grp): r for r in study.median_split(spark, folder).collect()}
    meds = {(r.factor, r.grp): r for r in study.group_medians(spark, folder).collect()}
    for f, gs in groups_py.items():
        m = _median(gs["treatment"] + gs["control"])
        for g, vals in gs.items():
            r = split[(f, g)]
            assert (r.n, r.below, r.on, r.above) == (len(vals), sum(v < m for v in vals),
                                                     sum(v == m for v in vals), sum(v > m for v in vals))
            assert meds[(f, g)].median == pytest.approx(_median(vals))


def test_mann_whitney_on_folder(spark, folder, groups_py):
    got = {r.factor: r for r in study.mann_whitney_test(spark, folder).collect()}
    for f, gs in groups_py.items():
        t, c = gs["treatment"], gs["control"]
        u = sum((a > b) + 0.5 * (a == b) for a in t for b in c)
        assert got[f].u == pytest.approx(u)


def test_sign_test_on_folder(spark, folder):
    o = study.outcomes(spark, folder).collect()
    k = sum(r.post > r.pre for r in o)
    got = {r.ties: r for r in study.sign_test(spark, folder).collect()}
    assert (got["fail"].k, got["fail"].n) == (k, len(o))
    assert (got["drop"].k, got["drop"].n) == (k, sum(r.post != r.pre for r in o))
    assert got["fail"].p == pytest.approx(ST.binomial_two_sided_half(k, len(o)))


def test_rate_posterior_masses(spark, folder):
    post = study.rate_posterior(spark, folder)
    sums = post.groupBy("factor", "grp").agg(F.sum("mass").alias("s"), F.count("*").alias("n")).collect()
    assert sums
    for r in sums:
        assert r.s == pytest.approx(1.0) and r.n == 201


def test_study_report_is_whole_and_keyed(spark, folder):
    rep = study.study_report(spark, folder)
    keys = ["test", "factor", "phase", "grp", "metric"]
    rows = rep.collect()
    assert len(rows) == len({tuple(r[k] for k in keys) for r in rows})
    tests = {r.test for r in rows}
    assert tests == {"group_medians", "mood_median_test", "mann_whitney_test", "sign_test",
                     "factor_median_test", "pre_post_median_test", "boundary_test"}
    metrics = {r.metric for r in rows if r.test == "boundary_test"}
    assert {"q_lo2", "q_lo1", "q_mid", "q_hi1", "q_hi2", "p_better"} <= metrics


def test_draws_from_counts_follow_draws_of_people():
    rng = np.random.default_rng(3)
    people = np.array([2] * 30 + [1] * 50 + [0] * 20)  # moved, stayed poor, neither
    direct = np.array([[(p == 2).sum(), (p > 0).sum()] for p in (rng.choice(people, 40, replace=False) for _ in range(20000))])
    counts = np.array([resampling.subsample(rng, 30, 50, 20, 40) for _ in range(20000)])
    assert counts.mean(0) == pytest.approx(direct.mean(0), abs=0.1)
    assert np.cov(counts.T) == pytest.approx(np.cov(direct.T), abs=0.25)
    weights = rng.poisson(1, (20000, 100))
    direct = np.stack([weights[:, :30].sum(1), weights[:, :80].sum(1)], 1)
    counts = np.array([resampling.reweigh(rng, 30, 50) for _ in range(20000)])
    assert counts.mean(0) == pytest.approx(direct.mean(0), abs=0.3)
    assert np.cov(counts.T) == pytest.approx(np.cov(direct.T), rel=0.06)


def test_resampling_is_deterministic_and_whole(spark, folder):
    curve = study.sample_size_curve(spark, folder)
    first, second = curve.collect(), study.sample_size_curve(spark, folder).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)
    factors = {r.factor for r in study.factor_names(spark, folder).collect()}
    least = {f: min(sum(r.n_people for r in study.groups(spark, folder).where(F.col("factor") == f).collect() if r.grp == g)
                    for g in ("treatment", "control")) for f in factors}
    assert {(r.factor, r.size) for r in first} == {(f, s) for f in factors for s in study.SAMPLE_SIZES if s // 2 <= least[f]}
    assert all(r.replicates == study.REPLICATES and 0.0 <= r.median_p_better <= 1.0 for r in first)
    hist = study.decision_stability(spark, folder).collect()
    bins = math.isqrt(study.BOOTSTRAP_REPLICATES)
    per_factor = {}
    for r in hist:
        per_factor.setdefault(r.factor, []).append(r)
    assert set(per_factor) == factors
    for rows in per_factor.values():
        assert sorted(r.bin for r in rows) == list(range(bins))
        assert sum(r["count"] for r in rows) == study.BOOTSTRAP_REPLICATES
        assert len({r.share_above_half for r in rows}) == 1 and 0.0 <= rows[0].share_above_half <= 1.0
