"""Rate posteriors, their summaries and the median tests against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from cohortlab.plans import study

PERCENTILES = [0.13, 2.28, 15.87, 25.0, 50.0, 75.0, 84.13, 97.72, 99.87]


def masses(k, n, g=200):
    x = np.arange(g + 1) / g
    with np.errstate(divide="ignore"):
        lw = (k * np.log(x) if k else np.zeros(g + 1)) + ((n - k) * np.log(1 - x) if n - k else np.zeros(g + 1))
    w = np.exp(lw - lw.max())
    return w / w.sum()


def difference(kt, nt, kc, nc, steps=20):
    mt, mc = masses(kt, nt), masses(kc, nc)
    joint = np.outer(mt, mc)
    i = np.arange(201)
    j = i[:, None] - i[None, :]
    tie = joint[j == 0].sum()
    return {"p_better": joint[j > 0].sum() + tie / 2, "p_worse": joint[j < 0].sum() + tie / 2,
            "p_much_better": joint[j > steps].sum(), "p_much_worse": joint[j < -steps].sum(),
            "p_equal": joint[np.abs(j) <= steps].sum()}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_posterior_summary(spark, folder):
    split = {(r.factor, r.grp): (r.above, r.n) for r in study.median_split(spark, folder).collect()}
    got = {(r.factor, r.grp, r.percentile): r for r in study.posterior_summary(spark, folder).collect()}
    assert len(got) == len(split) * len(PERCENTILES)
    for (f, g), (k, n) in split.items():
        m = masses(k, n)
        cdf = np.cumsum(m)
        for p in PERCENTILES:
            r = got[(f, g, p)]
            assert r.value == pytest.approx(np.nonzero(cdf > p / 100)[0][0] / 200)
            assert r.peak == pytest.approx(int(np.argmax(m)) / 200)


def test_factor_median_test(spark, folder):
    groups = [r for r in study.groups(spark, folder).collect() for _ in range(r.n_people)]
    got = {(r.factor, r.phase): r for r in study.factor_median_test(spark, folder).collect()}
    for phase, value in (("before", "pre"), ("after", "rank")):
        by_factor = {}
        for r in groups:
            by_factor.setdefault(r.factor, []).append((r.grp, r[value]))
        for f, rows in by_factor.items():
            med = np.median([v for _, v in rows])
            kn = {g: (sum(v > med for gg, v in rows if gg == g), sum(gg == g for gg, _ in rows))
                  for g in ("treatment", "control")}
            r = got[(f, phase)]
            assert (r.k_t, r.n_t, r.k_c, r.n_c) == (*kn["treatment"], *kn["control"])
            want = difference(*kn["treatment"], *kn["control"])
            for name, v in want.items():
                assert r[name] == pytest.approx(v, abs=1e-9)


def test_pre_post_median_test(spark, folder):
    o = study.outcomes(spark, folder).collect()
    pre, post = [r.pre for r in o], [r.post for r in o]
    med = np.median(pre + post)
    k_pre, k_post, n = sum(v > med for v in pre), sum(v > med for v in post), len(o)
    got = {r.phase: r for r in study.pre_post_median_test(spark, folder).collect()}
    for phase, (kt, kc) in (("after", (k_post, k_pre)), ("before", (k_pre, k_post))):
        r = got[phase]
        assert (r.n, r.k_t, r.k_c) == (n, kt, kc)
        for name, v in difference(kt, n, kc, n).items():
            assert r[name] == pytest.approx(v, abs=1e-9)


def test_rate_and_difference_posteriors(spark, folder):
    split = {(r.factor, r.grp): (r.above, r.n) for r in study.median_split(spark, folder).collect()}
    for r in study.rate_posterior(spark, folder).collect():
        m = masses(*split[(r.factor, r.grp)])[r.i]
        assert r.x == pytest.approx(r.i / 200) and r.mass == pytest.approx(m, abs=1e-12)
        if m > 0:
            assert r.log_density == pytest.approx(np.log(m * 200), rel=1e-9, abs=1e-9)
        else:
            assert r.log_density is None
    for r in study.difference_posterior(spark, folder).collect():
        kt, nt = split[(r.factor, "treatment")]
        kc, nc = split[(r.factor, "control")]
        for name, v in difference(kt, nt, kc, nc).items():
            assert r[name] == pytest.approx(v, abs=1e-9)


def test_mood_on_folder(spark, folder):
    import math
    groups = [r for r in study.groups(spark, folder).collect() for _ in range(r.n_people)]
    got = {r.factor: r for r in study.mood_median_test(spark, folder).collect()}
    by_factor = {}
    for r in groups:
        by_factor.setdefault(r.factor, {"treatment": [], "control": []})[r.grp].append(r.post)
    for f, g in by_factor.items():
        t, c = g["treatment"], g["control"]
        m = float(np.median(t + c))
        table = [[sum(v >= m for v in t), sum(v < m for v in t)], [sum(v >= m for v in c), sum(v < m for v in c)]]
        r = got[f]
        assert (r.n_treatment, r.n_control) == (len(t), len(c)) and r.median == pytest.approx(m)
        rows, cols, n = [sum(x) for x in table], [table[0][j] + table[1][j] for j in range(2)], len(t) + len(c)
        if min(rows) == 0 or min(cols) == 0:
            assert r.chi2 is None and r.p is None
            continue
        chi2 = sum(max(abs(table[i][j] - rows[i] * cols[j] / n) - 0.5, 0) ** 2 / (rows[i] * cols[j] / n)
                   for i in range(2) for j in range(2))
        assert r.chi2 == pytest.approx(chi2) and r.p == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
