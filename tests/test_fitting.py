"""The segment fit against a NumPy version that integrates the line numerically."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cohortlab.operators import fitting


def numeric_log_likelihood(x, y, angle, sigma, steps=20001):
    r = np.linspace(0.0, 1.0, steps)
    d2 = (r * math.cos(angle) - x) ** 2 + (r * math.sin(angle) - y) ** 2
    dens = np.exp(-d2 / (2 * sigma ** 2)) / (2 * math.pi * sigma ** 2)
    return math.log(np.trapezoid(dens, r))


def test_closed_form_matches_numeric_integral(spark):
    # Made-up points: near the segment, beyond its end, behind the origin, far off.
    pts = [(0.3, 0.4), (0.9, 0.9), (-0.2, -0.1), (0.0, 0.0), (1.5, 0.2), (0.05, 0.7), (0.6, -0.3)]
    angles = [0.0, 0.3, math.pi / 4, 1.2, math.pi / 2]
    sigma = 0.1
    rows = [(x, y, a) for x, y in pts for a in angles]
    df = spark.createDataFrame(rows, "x double, y double, a double")
    got = df.select("x", "y", "a", fitting.point_log_likelihood(F.col("x"), F.col("y"), F.col("a"), sigma).alias("ll"))
    for r in got.collect():
        want = numeric_log_likelihood(r.x, r.y, r.a, sigma)
        assert abs(r.ll - want) < 1e-4 * max(1.0, abs(want)), (r, want)


def test_fit_recovers_angle_and_matches_numpy_grid(spark):
    rng = np.random.default_rng(7)
    truth = {"g1": 0.5, "g2": 1.1, "steep": math.atan(30)}
    sigma = 0.1
    rows = []
    for g, alpha in truth.items():
        r = rng.uniform(0, 1, 150)
        xs = r * math.cos(alpha) + rng.normal(0, sigma, 150)
        ys = r * math.sin(alpha) + rng.normal(0, sigma, 150)
        rows += [(g, float(a), float(b)) for a, b in zip(xs, ys)]
    rows += [("g1", None, 0.5), ("g2", 0.2, None)]  # incomplete points are left out
    df = spark.createDataFrame(rows, "grp string, x double, y double")
    got = fitting.fit_segments(df, ["grp"], sigma=sigma, n_angles=91, n_slopes=101)
    res = {(r.grp, r.parameter, r.prior): r for r in got.collect()}
    assert len(res) == 9
    for g, alpha in truth.items():
        pts = [(x, y) for gg, x, y in rows if gg == g and x is not None and y is not None]
        grid = np.linspace(0, math.pi / 2, 91)
        ll = np.array([sum(numeric_log_likelihood(x, y, a, sigma, 2001) for x, y in pts) for a in grid])
        fit = res[(g, "alpha", "flat")]
        assert fit.n_points == 150
        assert fit.ml == grid[int(np.argmax(ll))]
        assert abs(fit.ml - alpha) < 0.1
        mass = np.exp(ll - ll.max())
        mass /= mass.sum()
        assert abs(fit.median - grid[int(np.nonzero(np.cumsum(mass) > 0.5)[0][0])]) < 1e-9
        slope = res[(g, "a", "flat_angle")]
        assert abs(math.atan(slope.map) - alpha) < 0.1


def test_interpolated_integral_is_as_exact_as_the_quadrature():
    t = np.concatenate([np.linspace(-1.5, 2.5, 4001), [-30.0, 30.0]])
    for sigma in (0.03, 0.1, 0.4):
        assert np.allclose(fitting.Along(sigma)(t), fitting.log_along(t, sigma), rtol=0, atol=1e-8)


def test_task_returns_one_row_for_each_group():
    """Points aren't multiplied by the grid: a batch leaves one row per group."""
    batch = pa.RecordBatch.from_pydict({"g": ["a", "b", None, "a"], "_x": [0.1, 0.2, 0.3, 0.4], "_y": [0.1, 0.2, 0.3, 0.4]})
    got = [r for b in fitting._sums(0.1, np.array([0.5, 1.0]))([batch]) for r in b.to_pylist()]
    assert sorted((str(r["g"]), r["_n"], len(r["_sums"])) for r in got) == [("None", 1, 2), ("a", 2, 2), ("b", 1, 2)]
