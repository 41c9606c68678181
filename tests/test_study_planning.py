"""Study sizes for means, interactions, the best version and drop-out against random draws and plain versions."""

from __future__ import annotations

import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import dropout, versions
from cohortlab.operators import mean_resampling as means
from cohortlab.plans import study


def test_resamples_with_a_rare_second_value():
    rng = np.random.default_rng(1)
    draws = means.unequal_resamples(rng, np.array([10**9, 3, 1]), 10, 20_000)
    assert (draws.sum(axis=1) == 10).all() and ((draws > 0).sum(axis=1) > 1).all()
    # Hardly any draw holds two of the four rare people.
    assert draws[:, 1].mean() == pytest.approx(0.75, abs=0.02) and draws[:, 2].mean() == pytest.approx(0.25, abs=0.02)


@pytest.mark.parametrize("counts, size", [([3, 2, 1], 3), ([1, 1], 2), ([5, 0, 1], 6)])
def test_resamples_follow_the_law_of_draws_with_several_values(counts, size):
    counts = np.array(counts)
    plain = np.random.default_rng(2).multinomial(size, counts / counts.sum(), 400_000)
    plain = plain[(plain > 0).sum(axis=1) > 1]
    got = means.unequal_resamples(np.random.default_rng(3), counts, size, 200_000)
    code = (size + 1) ** np.arange(len(counts))
    want, seen = np.bincount(plain @ code) / len(plain), np.bincount(got @ code) / len(got)
    assert len(want) == len(seen) and abs(want - seen).max() < 0.006


@pytest.mark.parametrize("t, c", [((3.0, 1.0, 3), (2.5, 2.0, 3)), ((3.0, 1.0, 40), (2.9, 0.1, 5)), ((0.5, 1.0, 10**6), (0.498, 1.0, 10**6))])
def test_mean_above_matches_random_draws(t, c):
    rng = np.random.default_rng(4)
    mu_t, mu_c = (m + s * rng.standard_t(n - 2, 2_000_000) / np.sqrt(n - 2) for m, s, n in (t, c))
    got = means.mean_above(np.array([t[0]]), np.array([t[1]]), t[2], np.array([c[0]]), np.array([c[1]]), c[2])
    assert got[0] == pytest.approx((mu_t > mu_c).mean(), abs=0.005)


def test_study_size(spark):
    # Made-up scores; "few" has two people in a group, "same" only equal values, "empty" nobody.
    scores = {("f", "treatment"): [3, 4, 4, 5, 6, 7, 7, 9], ("f", "control"): [2, 3, 4, 4, 5, 8],
              ("few", "treatment"): [1, 2], ("few", "control"): [1, 2, 3],
              ("same", "treatment"): [5, 5, 5, 5], ("same", "control"): [1, 2, 3]}
    rows = [(f, g, v) for (f, g), own in scores.items() for v in own] + [("f", "control", None)]
    factors = spark.createDataFrame([("f",), ("few",), ("same",), ("empty",)], "factor string")
    grouped = spark.createDataFrame(rows, "factor string, grp string, post int")
    result = means.study_size(grouped, factors, "post", [20, 200], 5000, 1)
    got = {(r.factor, r.plan): r for r in result.collect()}
    assert len(got) == 12
    assert (got["f", "observed"].n_t, got["f", "observed"].n_c, got["f", "20"].n_t) == (8, 6, 10)
    assert (got["empty", "observed"].n_t, got["few", "observed"].n_t) == (0, 2)
    for (factor, _), r in got.items():
        assert (r.median_p is None) == (r.share_better is None) == (factor != "f")
    rng = np.random.default_rng(5)
    for plan, sizes in (("20", (10, 10)), ("200", (100, 100)), ("observed", (8, 6))):
        t, c = (rng.choice(scores["f", g], (20_000, n)) for g, n in zip(("treatment", "control"), sizes))
        mixed = (t.std(axis=1) > 0) & (c.std(axis=1) > 0)
        t, c = t[mixed], c[mixed]
        p = means.mean_above(t.mean(axis=1), t.std(axis=1), sizes[0], c.mean(axis=1), c.std(axis=1), sizes[1])
        assert got["f", plan].median_p == pytest.approx(np.median(p), abs=0.03)
        assert got["f", plan].share_better == pytest.approx((t.mean(axis=1) > c.mean(axis=1)).mean(), abs=0.03)
    bars = means.histogram(result).groupBy("factor", "plan").agg(F.sum("count").alias("n")).collect()
    assert sorted((r.factor, r.plan, r.n) for r in bars) == [("f", p, 5000) for p in ("20", "200", "observed")]


@pytest.mark.parametrize("groups", [[(15, 20), (10, 20), (10, 20), (10, 20)], [(0, 0), (3, 3), (0, 5), (1, 2)],
                                    [(501_000, 10**6), (500_000, 10**6), (500_200, 10**6), (500_000, 10**6)],
                                    [(2, 3), (400_000, 10**6), (7, 90), (10**8, 10**8)]])
def test_rate_interaction_matches_random_draws(groups):
    rng = np.random.default_rng(6)
    both, a, b, neither = (rng.beta(k + 1, n - k + 1, 4_000_000) for k, n in groups)
    d = both - a - b + neither
    got, (lo, mid, hi) = versions.rate_interaction(groups), np.quantile(d, (0.0228, 0.5, 0.9772))
    assert got["p_positive"] == pytest.approx((d > 0).mean(), abs=0.001)
    assert (got["lo2"], got["mid"], got["hi2"]) == pytest.approx((lo, mid, hi), abs=0.005 * (hi - lo))


def test_best_of_three():
    best, loss = versions.best_of([12, 10, 8], [20, 20, 20])
    assert best == pytest.approx([0.6893, 0.2450, 0.0656], abs=1e-4)
    assert loss == pytest.approx([0.0281, 0.1190, 0.2099], abs=1e-4)


@pytest.mark.parametrize("k, n", [([0, 3, 500_000], [0, 3, 10**6]), ([10**6, 10**6 + 900], [2 * 10**6] * 2), ([4], [9])])
def test_best_of_matches_random_draws(k, n):
    rng = np.random.default_rng(7)
    rates = np.array([rng.beta(a + 1, b - a + 1, 2_000_000) for a, b in zip(k, n)])
    best, loss = versions.best_of(k, n)
    assert best == pytest.approx(np.bincount(rates.argmax(axis=0), minlength=len(k)) / rates.shape[1], abs=0.0015)
    assert loss == pytest.approx((rates.max(axis=0) - rates).mean(axis=1), abs=0.001)


@pytest.fixture(scope="module")
def people(spark, data_dir):
    """Rank and flags of every participant of the study, and each manipulation's first position."""
    folder = f"{data_dir}/sf0.001"
    flags, kinds, place = defaultdict(dict), {}, {}
    for r in study.design_load(spark, folder).where("kind != 'covariate'").collect():
        kinds[r.factor] = r.kind
        place[r.factor] = min(r.factor_pos, place.get(r.factor, r.factor_pos))
        if r.flag is not None:
            flags[r.participant_id][r.factor] = r.flag
    ranks = {r.participant_id: r["rank"] for r in study.study_outcomes(spark, folder).collect()}
    return folder, ranks, flags, kinds, place


def test_interactions_of_a_study(spark, people):
    folder, ranks, flags, kinds, _ = people
    want = {}
    for a in (f for f, kind in kinds.items() if kind == "manipulation"):
        for b in kinds:
            if a == b or (kinds[b] == "manipulation" and b < a):
                continue
            own = {p: (flags[p][a], flags[p][b]) for p in ranks if a in flags[p] and b in flags[p]}
            middle = statistics.median(ranks[p] for p in own)
            cells = []
            for cell in ((True, True), (True, False), (False, True), (False, False)):
                members = [p for p in own if own[p] == cell]
                cells += [len(members), sum(ranks[p] > middle for p in members)]
            want[a, b] = tuple(cells)
    assert {tuple(r[:2]): tuple(r[2:10]) for r in study.factor_interactions(spark, folder).collect()} == want and want


def test_versions_of_a_study(spark, people):
    folder, ranks, flags, kinds, place = people
    names = sorted((f for f, kind in kinds.items() if kind == "manipulation"), key=place.get)
    own = {p: ", ".join(f for f in names if flags[p][f]) or "none" for p in ranks if all(f in flags[p] for f in names)}
    middle = statistics.median(ranks[p] for p in own)
    want = {v: (sum(o == v for o in own.values()), sum(o == v and ranks[p] > middle for p, o in own.items()))
            for v in set(own.values())}
    rows = study.best_version(spark, folder).collect()
    assert {r.version: (r.n, r.k) for r in rows} == want and want
    assert sum(r.p_best for r in rows) == pytest.approx(1)


def test_nobody_to_compare(spark):
    outcomes = spark.createDataFrame([], "participant_id string, rank long")
    factors = spark.createDataFrame([("p", "x", "manipulation", 0, True), ("p", "y", "known", 0, None)],
                                    "participant_id string, factor string, kind string, factor_pos int, flag boolean")
    assert versions.best_version(outcomes, factors).collect() == []
    row, = versions.factor_interactions(outcomes, factors).collect()
    assert (row.a, row.b, row.n_both, row.n_neither) == ("x", "y", 0, 0) and row.p_positive == pytest.approx(0.5)


def test_dropout_without_people(spark):
    grid = spark.createDataFrame([], "participant_id string, session int, answered boolean, correct boolean")
    flags = spark.createDataFrame([], "participant_id string, flag boolean")
    rows = dropout.dropout_bias(grid, flags, 24, 3, 0.7).collect()
    assert [(r.grp, r.n_started, r.share_low) for r in rows] == [("treatment", 0, None), ("control", 0, None), ("difference", None, None)]
