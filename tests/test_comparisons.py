"""Arm comparisons and the boundary test against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cohortlab.operators import bayes as B
from cohortlab.plans import study

from test_posteriors import difference


def test_rate_comparison_example(spark):
    groups = spark.createDataFrame([("a", 12, 20), ("b", 8, 20)], "arm string, k long, n long")
    got = {(r.arm_a, r.arm_b): r.p_a_higher for r in B.compare_rates(groups, "arm").collect()}
    assert got[("a", "b")] == pytest.approx(0.891640, abs=1e-6)
    assert got[("a", "b")] + got[("b", "a")] == pytest.approx(1.0)


def t_density(x, mean, scale, df):
    z = (x - mean) / scale
    return np.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
                  - (df + 1) / 2 * np.log1p(z * z / df)) / scale


def transitions(outcomes, groups, poor, good, n_skills=30):
    lo, hi = poor * n_skills, good * n_skills
    out = {("all", "all"): [0, 0]}
    for r in outcomes:
        if r.pre < lo:
            out[("all", "all")][1] += 1
            out[("all", "all")][0] += r.post > hi
    for r in groups:
        c = out.setdefault((r.factor, r.grp), [0, 0])
        if r.pre < lo:
            c[1] += 1
            c[0] += r.post > hi
    return out


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_boundary_test_and_sweep(spark, folder):
    outcomes = study.outcomes(spark, folder).collect()
    groups = [r for r in study.groups(spark, folder).collect() for _ in range(r.n_people)]
    factors = {r.factor for r in study.factor_names(spark, folder).collect()}
    sweep = {(r.poor, r.good, r.factor): r for r in study.boundary_sweep(spark, folder).collect()}
    single = {r.factor: r for r in study.boundary_test(spark, folder).collect()}
    for poor, good in study.SWEEP:
        t = transitions(outcomes, groups, poor, good)
        k_all, n_all = t[("all", "all")]
        r = sweep[(poor, good, "all")]
        assert (r.k_t, r.n_t, r.k_c, r.n_c, r.p_better) == (k_all, n_all, 0, 0, None)
        for f in factors:
            kt, nt = t.get((f, "treatment"), (0, 0))
            kc, nc = t.get((f, "control"), (0, 0))
            want = difference(kt, nt, kc, nc)
            r = sweep[(poor, good, f)]
            assert (r.k_t, r.n_t, r.k_c, r.n_c) == (kt, nt, kc, nc)
            assert r.p_better == pytest.approx(want["p_better"], abs=1e-9)
            assert r.p_worse == pytest.approx(want["p_worse"], abs=1e-9)
            if (poor, good) == (study.POOR, study.GOOD):
                s = single[f]
                assert (s.k_t, s.n_t, s.k_c, s.n_c) == (kt, nt, kc, nc)
                for name, v in want.items():
                    assert s[name] == pytest.approx(v, abs=1e-9)


def beta_log_density(x, k, n):
    return k * np.log(x) + (n - k) * np.log1p(-x) + math.lgamma(n + 2) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def test_rates_of_small_and_very_large_groups():
    from fractions import Fraction
    from math import comb, erf, sqrt

    def exact(ka, na, kb, nb):
        """P(a > b): b's distribution at x is the chance of more than kb successes in nb + 1 draws."""
        total = sum(Fraction(comb(nb + 1, j) * comb(na, ka) * (na + 1), comb(na + nb + 1, ka + j) * (na + nb + 2))
                    for j in range(kb + 1, nb + 2))
        return float(total)

    for case in [(12, 20, 8, 20), (0, 0, 0, 0), (0, 5, 5, 5), (3, 3, 0, 0), (1, 2, 300, 700)]:
        assert B.beta_greater(*case) == pytest.approx(exact(*case), abs=1e-6)
    n, ka, kb = 10**9, 500_010_000, 500_000_000
    z = (ka - kb) / n / sqrt(2 * 0.25 / n)
    assert B.beta_greater(ka, n, kb, n) == pytest.approx((1 + erf(z / sqrt(2))) / 2, abs=1e-5)
