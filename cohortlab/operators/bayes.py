"""Bayesian comparison of success rates and means.

A group's success rate with k successes in n has the flat-prior posterior
Beta(k + 1, n - k + 1), evaluated on the grid x_i = i / G.  Spark first
reduces the participants to one (k, n) row per group; the grid arithmetic
(normalising, percentiles, the distribution of a difference) then runs with
NumPy in Arrow-batched pandas UDFs over those few rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID = 200
PERCENTILES = (0.13, 2.28, 15.87, 25.0, 50.0, 75.0, 84.13, 97.72, 99.87)
PROBABILITIES = ("p_better", "p_worse", "p_much_better", "p_much_worse", "p_equal")


def rate_masses(k: int, n: int, g: int = GRID) -> np.ndarray:
    """G + 1 posterior masses of the rate on x_i = i / G, proportional to x^k (1 - x)^(n - k).

    0^0 = 1, so x = 0 carries mass only when k = 0 and x = 1 only when k = n.
    Log weights are shifted by their maximum (log-sum-exp), so large n does not
    underflow; n = 0 gives the uniform posterior.
    """
    x = np.arange(g + 1) / g
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.zeros(g + 1) if k == 0 else k * np.log(x)
        b = np.zeros(g + 1) if n - k == 0 else (n - k) * np.log1p(-x)
    lw = a + b
    w = np.exp(lw - lw[np.isfinite(lw)].max())
    return w / w.sum()


def summarise(masses: np.ndarray, g: int = GRID, percentiles=PERCENTILES) -> tuple[float, list[float]]:
    """Peak (smallest x with the largest mass) and, per percentile p, the first
    grid x whose cumulative mass exceeds p / 100."""
    cum = np.cumsum(masses)
    peak = int(np.argmax(masses)) / g
    values = []
    for p in percentiles:
        hit = np.nonzero(cum > p / 100.0)[0]
        values.append(hit[0] / g if len(hit) else None)
    return peak, values


def difference_masses(m_t: np.ndarray, m_c: np.ndarray) -> np.ndarray:
    """Mass of D = treatment - control on steps j = -G..G (index j + G)."""
    return np.convolve(m_t, m_c[::-1])


def difference_probabilities(m_t: np.ndarray, m_c: np.ndarray, margin_steps: int) -> dict:
    """p_better = P(j > 0) + P(j = 0) / 2, p_worse likewise for j < 0,
    p_much_better = P(j > margin), p_much_worse = P(j < -margin), p_equal = P(|j| <= margin)."""
    d = difference_masses(m_t, m_c)
    g = (len(d) - 1) // 2
    j = np.arange(-g, g + 1)
    tie = d[j == 0].sum()
    return {
        "p_better": float(d[j > 0].sum() + tie / 2),
        "p_worse": float(d[j < 0].sum() + tie / 2),
        "p_much_better": float(d[j > margin_steps].sum()),
        "p_much_worse": float(d[j < -margin_steps].sum()),
        "p_equal": float(d[np.abs(j) <= margin_steps].sum()),
    }


def _masses_udf(g: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def masses(k: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([rate_masses(int(a), int(b), g) for a, b in zip(k, n)])
    return masses


def _summary_udf(g: int, percentiles=PERCENTILES):
    schema = T.StructType([
        T.StructField("peak", T.DoubleType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ])

    @F.pandas_udf(schema)
    def summary(k: pd.Series, n: pd.Series) -> pd.DataFrame:
        rows = [summarise(rate_masses(int(a), int(b), g), g, percentiles) for a, b in zip(k, n)]
        return pd.DataFrame({"peak": [r[0] for r in rows], "values": [r[1] for r in rows]})
    return summary


def _difference_udf(g: int, steps: int):
    schema = T.StructType([T.StructField(p, T.DoubleType()) for p in PROBABILITIES])

    @F.pandas_udf(schema)
    def diff(k_t: pd.Series, n_t: pd.Series, k_c: pd.Series, n_c: pd.Series) -> pd.DataFrame:
        rows = [difference_probabilities(rate_masses(int(a), int(b), g), rate_masses(int(c), int(d), g), steps)
                for a, b, c, d in zip(k_t, n_t, k_c, n_c)]
        return pd.DataFrame(rows, columns=list(PROBABILITIES))
    return diff


def posterior_table(groups: DataFrame, keys: list[str], g: int = GRID) -> DataFrame:
    """Rows (keys..., i, x, mass, log_density) of each group's rate posterior.

    ``groups`` has one row per group with columns ``k`` and ``n``; log_density
    is ln(mass * G), null where the mass is 0.
    """
    with_m = groups.withColumn("_m", _masses_udf(g)(F.col("k"), F.col("n")))
    return with_m.select(*keys, F.posexplode("_m").alias("i", "mass")).select(
        *keys,
        F.col("i").cast("bigint").alias("i"),
        (F.col("i") / float(g)).alias("x"),
        F.col("mass"),
        F.when(F.col("mass") > 0, F.ln(F.col("mass") * float(g))).alias("log_density"),
    )


def posterior_summary(groups: DataFrame, keys: list[str], g: int = GRID, percentiles=PERCENTILES) -> DataFrame:
    """Rows (keys..., percentile, value, peak) of each group's rate posterior."""
    s = groups.select(*keys, _summary_udf(g, tuple(percentiles))(F.col("k"), F.col("n")).alias("s"))
    q = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"), F.col("s.values").alias("value"))
    return s.select(*keys, F.col("s.peak").alias("peak"), F.inline(q)).select(*keys, "percentile", "value", "peak")


def compare_groups(counts: DataFrame, keys: list[str], margin: float, g: int = GRID) -> DataFrame:
    """Treatment-minus-control probabilities, one row per contrast.

    ``counts`` has columns keys..., k_t, n_t, k_c, n_c; the data has already
    been reduced to these counts, so the grid work runs on a few rows.
    """
    steps = int(round(margin * g))
    probs = _difference_udf(g, steps)(F.col("k_t"), F.col("n_t"), F.col("k_c"), F.col("n_c"))
    return counts.withColumn("_p", probs).select(
        *counts.columns, *[F.col(f"_p.{p}").alias(p) for p in PROBABILITIES]
    )


# ---------------------------------------------------------------- integrals on reduced rows

def _areas(density: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Integral of a sampled density up to each x, by the trapezoid rule."""
    return np.append(0, np.cumsum((density[1:] + density[:-1]) / 2 * np.diff(x)))


def beta_greater(k_a: int, n_a: int, k_b: int, n_b: int, points: int = 50_001) -> float:
    """P(p_a > p_b) for independent Beta(k + 1, n - k + 1) posteriors.

    Integrates f_a F_b over the log odds, where both densities are smooth.  Each posterior brings
    its own points, so a narrow and a wide one are both resolved; the work doesn't grow with n.
    """
    def log_density(t, k, n):
        return (k + 1) * t - (n + 2) * np.logaddexp(0, t)

    def own_points(k, n):
        mode = math.log((k + 1) / (n - k + 1))
        sd = math.sqrt(1 / (k + 1) + 1 / (n - k + 1))
        return np.linspace(mode - 40 * sd, mode + 40 * sd, points)

    t = np.union1d(own_points(k_a, n_a), own_points(k_b, n_b))
    la, lb = log_density(t, k_a, n_a), log_density(t, k_b, n_b)
    f_a, f_b = np.exp(la - la.max()), np.exp(lb - lb.max())
    below = _areas(f_b, t)
    return float(_areas(f_a * below / below[-1], t)[-1] / _areas(f_a, t)[-1])


@F.pandas_udf(T.DoubleType())
def _beta_greater(ka: pd.Series, na: pd.Series, kb: pd.Series, nb: pd.Series) -> pd.Series:
    return pd.Series([beta_greater(int(a), int(b), int(c), int(d)) for a, b, c, d in zip(ka, na, kb, nb)],
                     dtype="float64")


def compare_rates(groups: DataFrame, label: str = "grp") -> DataFrame:
    """For every ordered pair of distinct groups, P(rate a > rate b).

    ``groups`` has one row per group: label, k, n.  Pairs are formed from the
    reduced rows (one per group), never from participants.
    """
    a = groups.select(F.col(label).alias(f"{label}_a"), F.col("k").alias("k_a"), F.col("n").alias("n_a"))
    b = groups.select(F.col(label).alias(f"{label}_b"), F.col("k").alias("k_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, F.col(f"{label}_a") != F.col(f"{label}_b"))
    return pairs.withColumn("p_a_higher", _beta_greater("k_a", "n_a", "k_b", "n_b"))


def student_t_cdf(t: np.ndarray, df: float, points: int = 20_001) -> np.ndarray:
    """Student's t distribution, integrated over the angle atan(t / sqrt(df)), in which the density is
    proportional to cos(angle)^(df - 1) and the whole line has a finite range."""
    edge = min(math.pi / 2, 40 / math.sqrt(df))
    angle = np.linspace(0, edge, points)
    density = np.cos(angle) ** (df - 1)
    mass = np.append(0, np.cumsum((density[1:] + density[:-1]) / 2))
    t = np.asarray(t, dtype=float)
    half = np.interp(np.arctan(np.abs(t) / math.sqrt(df)), angle, mass / mass[-1]) / 2
    return 0.5 + np.sign(t) * half


def t_greater(mean_a: float, scale_a: float, df_a: float, mean_b: float, scale_b: float, df_b: float,
              points: int = 4001, width: float = 60.0) -> float:
    """P(mu_a > mu_b) for independent location-scale Student-t posteriors.

    Integrates f_a(x) F_b(x) over +-width scales of a with Simpson's rule,
    with the t CDF of b integrated numerically.
    """
    if scale_a == 0 and scale_b == 0:
        return 1.0 if mean_a > mean_b else (0.5 if mean_a == mean_b else 0.0)
    if scale_a == 0:
        return float(student_t_cdf(np.array([(mean_a - mean_b) / scale_b]), df_b)[0])
    x = np.linspace(mean_a - width * scale_a, mean_a + width * scale_a, points)
    z = (x - mean_a) / scale_a
    dens = np.exp(math.lgamma((df_a + 1) / 2) - math.lgamma(df_a / 2) - 0.5 * math.log(df_a * math.pi)
                  - (df_a + 1) / 2 * np.log1p(z * z / df_a)) / scale_a
    if scale_b == 0:
        cdf_b = (x > mean_b).astype(float) + 0.5 * (x == mean_b)
    else:
        cdf_b = student_t_cdf((x - mean_b) / scale_b, df_b)
    h = x[1] - x[0]
    wts = np.ones(points)
    wts[1:-1:2], wts[2:-1:2] = 4, 2
    num = (wts * dens * cdf_b).sum() * h / 3
    den = (wts * dens).sum() * h / 3
    return float(min(1.0, max(0.0, num / den)))


@F.pandas_udf(T.DoubleType())
def _t_greater(n_a: pd.Series, m_a: pd.Series, s_a: pd.Series, n_b: pd.Series, m_b: pd.Series, s_b: pd.Series) -> pd.Series:
    out = []
    for na, ma, sa, nb, mb, sb in zip(n_a, m_a, s_a, n_b, m_b, s_b):
        if pd.isna(ma) or pd.isna(mb) or na < 3 or nb < 3:
            out.append(None)
            continue
        out.append(t_greater(ma, sa / math.sqrt(na - 1), na - 1, mb, sb / math.sqrt(nb - 1), nb - 1))
    return pd.Series(out, dtype="float64")


def compare_means(values: DataFrame, label: str, value: str) -> DataFrame:
    """Normal-model comparison of group means, for every ordered pair of groups.

    Each group is reduced to n, mean and population sd in one partial
    aggregation.  The marginal posterior of mu is Student-t with n - 1 degrees
    of freedom around the mean, with scale sd / sqrt(n - 1); p_a_higher is
    P(mu_a > mu_b), null when a group has fewer than 3 members.
    """
    g = values.groupBy(label).agg(
        F.count(F.col(value)).cast("bigint").alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("sd"),
    )
    a = g.select(F.col(label).alias(f"{label}_a"), *[F.col(c).alias(f"{c}_a") for c in ("n", "mean", "sd")])
    b = g.select(F.col(label).alias(f"{label}_b"), *[F.col(c).alias(f"{c}_b") for c in ("n", "mean", "sd")])
    pairs = a.join(b, F.col(f"{label}_a") != F.col(f"{label}_b"))
    return pairs.withColumn("p_a_higher", _t_greater("n_a", "mean_a", "sd_a", "n_b", "mean_b", "sd_b"))
