"""Limits of differences between rates, and of the mean and spread of a normal model.

The data is reduced to a few counts or moments per group by Spark; the posterior
of each such row is then integrated with NumPy on a grid as wide as the
posterior itself, so limits stay exact to a small part of their distance however
large the groups are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.bayes import PROBABILITIES

LIMITS = {"mid": 0.5, "lo1": 0.1587, "hi1": 0.8413, "lo2": 0.0228, "hi2": 0.9772}
MARGIN = 0.1
# The names that change places when treatment and control do.
SWAPPED = {"p_better": "p_worse", "p_worse": "p_better", "p_much_better": "p_much_worse", "p_much_worse": "p_much_better"}


def cumulative(x: np.ndarray, density: np.ndarray) -> np.ndarray:
    """Cumulative share of the density at each x."""
    area = np.append(0.0, np.cumsum(np.diff(x) * (density[1:] + density[:-1]) / 2))
    return area / area[-1]


def rate_density(k: int, n: int, points: int = 4001) -> tuple[np.ndarray, np.ndarray, float]:
    """Grid over the rate's posterior Beta(k + 1, n - k + 1), its density there and its standard deviation."""
    a, b = k + 1, n - k + 1
    mean, sd = a / (a + b), math.sqrt(a * b / (a + b + 1)) / (a + b)
    x = np.linspace(max(0.0, mean - 10 * sd), min(1.0, mean + 16 * sd if k < n - k else mean + 10 * sd), points)
    if k > n - k:
        x = np.linspace(max(0.0, mean - 16 * sd), x[-1], points)
    with np.errstate(divide="ignore"):
        log = (k * np.log(x) if k else np.zeros(points)) + ((n - k) * np.log1p(-x) if n > k else np.zeros(points))
    return x, np.exp(log - log.max()), sd


def rate_difference(k_t: int, n_t: int, k_c: int, n_c: int) -> dict:
    """Most likely value and limits of D = treatment rate - control rate, for flat priors.

    D's distribution is an average of the wider posterior, shifted by each value of the narrower one.
    """
    x_t, f_t, sd_t = rate_density(k_t, n_t)
    x_c, f_c, sd_c = rate_density(k_c, n_c)
    if sd_t < sd_c:
        turned = rate_difference(k_c, n_c, k_t, n_t)
        return {"peak": -turned["peak"], "mid": -turned["mid"], "lo1": -turned["hi1"], "hi1": -turned["lo1"],
                "lo2": -turned["hi2"], "hi2": -turned["lo2"]}
    share, step = cumulative(x_t, f_t), f_c.copy()
    step[[0, -1]] /= 2
    step /= step.sum()
    low, high = x_t[0] - x_c[-1], x_t[-1] - x_c[0]
    values = {}
    for name, p in LIMITS.items():
        a, b = low, high
        for _ in range(40):
            middle = (a + b) / 2
            below = step @ np.interp(x_c + middle, x_t, share, left=0.0, right=1.0) < p
            a, b = (middle, b) if below else (a, middle)
        values[name] = (a + b) / 2
    a, b = low, high
    for _ in range(2):
        d = np.linspace(a, b, 261)
        density = np.array([step @ np.interp(x_c + v, x_t, f_t, left=0.0, right=0.0) for v in d])
        top = int(np.argmax(density))
        a, b = d[max(0, top - 3)], d[min(len(d) - 1, top + 3)]
    return values | {"peak": float(d[top])}


def difference_intervals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per row of k_t, n_t, k_c, n_c: d_peak (null if a group is empty), d_mid, d_lo1, d_hi1, d_lo2, d_hi2."""
    names = ["peak", *LIMITS]

    @F.pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    def limits(k_t: pd.Series, n_t: pd.Series, k_c: pd.Series, n_c: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rate_difference(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(k_t, n_t, k_c, n_c)],
                            columns=names)

    both = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    return counts.withColumn("_d", limits("k_t", "n_t", "k_c", "n_c")).select(
        *keys, F.when(both, F.col("_d.peak")).alias("d_peak"), *[F.col(f"_d.{n}").alias(f"d_{n}") for n in LIMITS])


def rate_probabilities(k_t: int, n_t: int, k_c: int, n_c: int, margin: float = MARGIN) -> dict:
    """Probabilities that D = treatment rate - control rate is above or below zero, beyond the margin on
    either side, or within it, for flat priors.

    The grids are as wide as the posteriors, so the sums stay right for groups of any size.
    """
    x_t, f_t, sd_t = rate_density(k_t, n_t)
    x_c, f_c, sd_c = rate_density(k_c, n_c)
    if sd_t < sd_c:
        turned = rate_probabilities(k_c, n_c, k_t, n_t, margin)
        return {name: turned[SWAPPED.get(name, name)] for name in PROBABILITIES}
    share, step = cumulative(x_t, f_t), f_c.copy()
    step[[0, -1]] /= 2
    step /= step.sum()
    below, worse, upto = (float(step @ np.interp(x_c + d, x_t, share, left=0.0, right=1.0)) for d in (0.0, -margin, margin))
    return {"p_better": 1 - below, "p_worse": below, "p_much_better": 1 - upto, "p_much_worse": worse, "p_equal": upto - worse}


def difference_probabilities(counts: DataFrame, keys: list[str], margin: float = MARGIN) -> DataFrame:
    """Per row of k_t, n_t, k_c, n_c: these, and the probabilities of ``rate_probabilities``."""
    @F.pandas_udf(T.StructType([T.StructField(n, T.DoubleType()) for n in PROBABILITIES]))
    def probabilities(k_t: pd.Series, n_t: pd.Series, k_c: pd.Series, n_c: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([rate_probabilities(int(a), int(b), int(c), int(d), margin) for a, b, c, d in zip(k_t, n_t, k_c, n_c)],
                            columns=list(PROBABILITIES))

    groups = ["n_t", "k_t", "n_c", "k_c"]
    return counts.withColumn("_p", probabilities("k_t", "n_t", "k_c", "n_c")).select(
        *keys, *[F.col(g).cast("bigint").alias(g) for g in groups], "_p.*")


def normal_limits(n: int, mean: float, sd: float) -> dict:
    """Limits of mu and sigma of a normal model with a flat prior on both, from n values with the
    given mean and standard deviation (divisor n).

    With f = n - 2, (mu - mean) sqrt(f) / sd follows Student's t with f degrees of freedom, and
    n sd^2 / sigma^2 a chi-square with f degrees.
    """
    f = n - 2
    # t = sqrt(f) tan(angle) has a density proportional to cos(angle)^(f - 1)
    angle = np.linspace(0, min(math.pi / 2, 40 / math.sqrt(f)), 20_001)
    half = cumulative(angle, np.cos(angle) ** (f - 1))
    mu = {name: mean + math.copysign(sd * math.tan(np.interp(abs(2 * p - 1), half, angle)), p - 0.5)
          for name, p in LIMITS.items()}
    width = 1 / math.sqrt(2 * f)
    log = np.linspace(-math.log(f / n) / 2 - 12 * width, -math.log(f / n) / 2 + 40 * width, 40_001)
    density = -f * log - n / 2 * np.exp(-2 * log)
    share = cumulative(log, np.exp(density - density.max()))
    sigma = {name: sd * math.exp(np.interp(p, share, log)) for name, p in LIMITS.items()}
    return {"mu": mu, "sigma": sigma}


def normal_model(values: DataFrame, label: str, value: str) -> DataFrame:
    """Per group, two rows (parameter 'mu' and 'sigma'): number of values, the most probable pair and
    each parameter's limits; limits are null with fewer than 3 values or if all are equal."""
    fits = T.StructType([T.StructField(n, T.DoubleType()) for n in LIMITS])

    @F.pandas_udf(T.StructType([T.StructField("mu", fits), T.StructField("sigma", fits)]))
    def limits(n: pd.Series, mean: pd.Series, sd: pd.Series) -> pd.DataFrame:
        none = dict.fromkeys(LIMITS)
        return pd.DataFrame([normal_limits(int(a), b, c) if a > 2 and c > 0 else {"mu": none, "sigma": none}
                             for a, b, c in zip(n, mean, sd)], columns=["mu", "sigma"])

    g = values.where(F.col(value).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value)).alias("sd"))
    rows = g.withColumn("_l", limits("n", "mean", "sd")).select(label, "n", F.inline(F.array(*[
        F.struct(F.lit(p).alias("parameter"), F.col(best).alias("best_fit"), F.col(f"_l.{p}").alias("_f"))
        for p, best in (("mu", "mean"), ("sigma", "sd"))])))
    return rows.select(label, "parameter", "n", "best_fit", *[F.col(f"_f.{n}").alias(n) for n in LIMITS])
