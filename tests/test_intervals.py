"""Limits of rate differences and of the normal model against random draws and known values."""

import numpy as np
import pytest

from cohortlab.operators import intervals


@pytest.mark.parametrize("counts", [(12, 20, 8, 20), (0, 3, 2, 2), (5, 10, 400_000, 1_000_000), (0, 0, 7, 9),
                                    (510_000_000, 10**9, 499_000_000, 10**9), (0, 10**8, 3, 5), (40, 40, 0, 1)])
def test_rate_difference_matches_random_draws(counts):
    k_t, n_t, k_c, n_c = counts
    rng = np.random.default_rng(1)
    d = rng.beta(k_t + 1, n_t - k_t + 1, 2_000_000) - rng.beta(k_c + 1, n_c - k_c + 1, 2_000_000)
    want = dict(zip(intervals.LIMITS, np.quantile(d, list(intervals.LIMITS.values()))))
    got, width = intervals.rate_difference(*counts), want["hi1"] - want["lo1"]
    for name, value in want.items():
        assert abs(got[name] - value) < 0.02 * width, name
    turned = intervals.rate_difference(k_c, n_c, k_t, n_t)
    assert turned["lo1"] == pytest.approx(-got["hi1"], abs=0.01 * width)
    assert turned["peak"] == pytest.approx(-got["peak"], abs=0.02 * width)


@pytest.mark.parametrize("counts", [(12, 20, 8, 20), (0, 3, 2, 2), (0, 0, 7, 9), (0, 0, 0, 0), (40, 40, 0, 1),
                                    (5, 10, 400_000, 1_000_000), (501_000, 10**6, 500_000, 10**6), (60_010_000, 10**8, 5 * 10**7, 10**8)])
def test_rate_probabilities_match_random_draws(counts):
    k_t, n_t, k_c, n_c = counts
    rng = np.random.default_rng(3)
    d = rng.beta(k_t + 1, n_t - k_t + 1, 4_000_000) - rng.beta(k_c + 1, n_c - k_c + 1, 4_000_000)
    want = {"p_better": d > 0, "p_worse": d < 0, "p_much_better": d > 0.1, "p_much_worse": d < -0.1, "p_equal": abs(d) <= 0.1}
    got = intervals.rate_probabilities(*counts)
    assert got == pytest.approx({name: hit.mean() for name, hit in want.items()}, abs=0.001)
    assert got["p_better"] + got["p_worse"] == pytest.approx(1)
    turned = intervals.rate_probabilities(k_c, n_c, k_t, n_t)
    assert turned["p_much_better"] == pytest.approx(got["p_much_worse"], abs=1e-4)


def test_peak_of_the_difference():
    # Large groups: the most likely difference is that of the observed rates.
    assert intervals.rate_difference(6000, 10000, 5000, 10000)["peak"] == pytest.approx(0.1, abs=0.02 * 0.014)
    # Equal groups: zero by symmetry.
    assert intervals.rate_difference(3, 9, 3, 9)["peak"] == pytest.approx(0, abs=0.005)


def test_normal_model(spark):
    # Made-up values: the first five integers, the same shifted, a pair, equal values and a missing one.
    rows = [("a", float(v)) for v in range(1, 6)] + [("b", v + 100.0) for v in range(1, 6)]
    rows += [("two", 1.0), ("two", 2.0), ("same", 0.1), ("same", 0.1), ("same", 0.1), ("a", None)]
    got = {(r.grp, r.parameter): r for r in intervals.normal_model(
        spark.createDataFrame(rows, "grp string, v double"), "grp", "v").collect()}
    mu, sigma = got["a", "mu"], got["a", "sigma"]
    assert (mu.n, mu.best_fit) == (5, 3.0)
    assert (mu.mid, mu.lo1, mu.hi1) == pytest.approx((3, 2.0230, 3.9770), abs=2e-4)
    assert (sigma.best_fit, sigma.mid, sigma.lo1, sigma.hi1) == pytest.approx((1.4142, 2.0559, 1.3887, 3.4626), abs=2e-4)
    assert got["b", "mu"].hi2 == pytest.approx(mu.hi2 + 100) and got["b", "sigma"].hi2 == pytest.approx(sigma.hi2)
    for grp in ("two", "same"):
        assert got[grp, "mu"].mid is None and got[grp, "sigma"].hi1 is None and got[grp, "mu"].best_fit is not None


@pytest.mark.parametrize("n", [3, 4, 50, 10**9])
def test_normal_limits_match_random_draws(n):
    rng = np.random.default_rng(2)
    sigma = np.sqrt(n / rng.chisquare(n - 2, 2_000_000))
    mu = rng.normal(0, sigma / np.sqrt(n))
    got = intervals.normal_limits(n, 0.0, 1.0)
    for name, draws in (("mu", mu), ("sigma", sigma)):
        want = np.quantile(draws, list(intervals.LIMITS.values()))
        assert list(got[name].values()) == pytest.approx(want, abs=0.02 * (want[2] - want[1]), rel=0.02 if n < 5 else None)
