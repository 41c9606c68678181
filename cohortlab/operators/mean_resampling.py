"""How reliably a study of a given size shows a difference between two means.

Resampling needs only how many people of a group have each value, so Spark reduces
the participants to those counts once.  Every plan (a factor and a number of people
to draw) is then one small row of its own, whose resamples are drawn with NumPy.  The
cost does not depend on the number of participants.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import stats as ST
from cohortlab.operators.bayes import student_t_cdf

BINS = 50
_AT_ONCE = 4_000_000
_LEVELS = "array<struct<value:double,n:bigint>>"


def unequal_resamples(rng: np.random.Generator, counts: np.ndarray, size: int, rows: int) -> np.ndarray:
    """``rows`` draws of ``size`` people with replacement, as numbers of people per value, out of
    all draws that hold more than one value.

    Draws are made to contain someone beside the most common value: how many people of that value
    come first follows a geometric law cut off at ``size``.  So a rare second value costs no retries.
    """
    top, total = int(np.argmax(counts)), int(counts.sum())
    others = counts.astype(float)
    others[top] = 0
    stay = math.log1p(-others.sum() / total)
    others /= others.sum()
    first = np.floor(np.log1p(rng.random(rows) * math.expm1(size * stay)) / stay)
    first = np.clip(first, 0, size - 1).astype(np.int64)
    draws = rng.multinomial(1, others, rows) + rng.multinomial(size - 1 - first, counts / total)
    draws[:, top] += first
    same = np.flatnonzero((draws > 0).sum(axis=1) == 1)
    if len(same):
        draws[same] = unequal_resamples(rng, counts, size, len(same))
    return draws


def resampled_moments(rng: np.random.Generator, values: np.ndarray, counts: np.ndarray, size: int,
                      rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and standard deviations (divisor ``size``) of the resamples."""
    step = max(1, _AT_ONCE // len(values))
    means, sds = [], []
    for start in range(0, rows, step):
        draws = unequal_resamples(rng, counts, size, min(step, rows - start))
        mean = draws @ values / size
        means.append(mean)
        sds.append(np.sqrt((draws * (values - mean[:, None]) ** 2).sum(axis=1) / size))
    return np.concatenate(means), np.concatenate(sds)


def mean_above(mean_t: np.ndarray, sd_t: np.ndarray, n_t: int, mean_c: np.ndarray, sd_c: np.ndarray, n_c: int,
               points: int = 200) -> np.ndarray:
    """P(mu_t > mu_c) for normal models with flat priors on mu and sigma.

    (mu - mean) sqrt(n - 2) / sd follows Student's t with n - 2 degrees of freedom.  The control's
    distribution is represented by ``points`` quantiles of equal weight.
    """
    f_t, f_c = n_t - 2, n_c - 2
    edge = min(math.pi / 2 - 1e-6, 40 / math.sqrt(f_c))
    t = np.tan(np.linspace(-edge, edge, 4001)) * math.sqrt(f_c)
    quantiles = np.interp((np.arange(points) + 0.5) / points, student_t_cdf(t, f_c), t)
    mu_c = mean_c[:, None] + (sd_c / math.sqrt(f_c))[:, None] * quantiles
    return student_t_cdf((mean_t[:, None] - mu_c) / (sd_t / math.sqrt(f_t))[:, None], f_t).mean(axis=1)


def study_size(grouped: DataFrame, factors: DataFrame, value: str, sizes: list[int], replicates: int,
               seed: int) -> DataFrame:
    """Per factor and plan: n_t, n_c, median_p, share_better and the histogram of P, where P is the
    probability that treatment's mean is the higher one.

    A plan named by a number draws half as many people from each group; 'observed' draws as many as
    the groups have.  ``value`` should have a limited number of levels, as scores do.  People without
    a value are left out.  With fewer than 3 people in a group, or only equal values, nothing can be
    said: median_p, share_better and the histogram are null.  The same table gives the same rows on
    every run.
    """
    known = grouped.where(F.col(value).isNotNull())
    levels = known.groupBy("factor", "grp", F.col(value).cast("double").alias("value")).agg(ST.people(known).alias("n"))
    per_factor = levels.groupBy("factor").agg(*[
        F.array_sort(F.collect_list(F.when(F.col("grp") == grp, F.struct("value", "n")))).alias(s)
        for grp, s in (("treatment", "t"), ("control", "c"))])
    plans = F.array(*[F.struct(F.lit(str(n)).alias("plan"), F.lit(n // 2).cast("bigint").alias("half")) for n in sizes],
                    F.struct(F.lit("observed").alias("plan"), F.lit(None).cast("bigint").alias("half")))
    none = F.array().cast(_LEVELS)

    def number(levels: F.Column) -> F.Column:
        return F.aggregate(levels, F.lit(0).cast("bigint"), lambda total, level: total + level["n"])

    rows = factors.select("factor", F.inline(plans)).join(per_factor, "factor", "left") \
        .withColumns({s: F.coalesce(s, none) for s in "tc"}) \
        .withColumns({f"n_{s}": F.coalesce("half", number(F.col(s))) for s in "tc"})

    @F.pandas_udf("struct<median_p:double,share_better:double,histogram:array<bigint>>")
    def resampled(key: pd.Series, n_t: pd.Series, v_t: pd.Series, c_t: pd.Series,
                  n_c: pd.Series, v_c: pd.Series, c_c: pd.Series) -> pd.DataFrame:
        out = []
        for k, size_t, values_t, counts_t, size_c, values_c, counts_c in zip(key, n_t, v_t, c_t, n_c, v_c, c_c):
            if min(len(values_t), len(values_c)) < 2 or min(counts_t.sum(), counts_c.sum()) < 3:
                out.append((None, None, None))
                continue
            rng = np.random.default_rng(k)
            mean_t, sd_t = resampled_moments(rng, values_t, counts_t, size_t, replicates)
            mean_c, sd_c = resampled_moments(rng, values_c, counts_c, size_c, replicates)
            p = mean_above(mean_t, sd_t, size_t, mean_c, sd_c, size_c)
            # Both distributions are symmetric, so P exceeds one half exactly if the mean is higher.
            out.append((float(np.median(p)), float((mean_t > mean_c).mean()), np.histogram(p, BINS, (0, 1))[0]))
        return pd.DataFrame(out, columns=["median_p", "share_better", "histogram"])

    drawn = resampled(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "factor", "plan"), 1),
                      "n_t", "t.value", "t.n", "n_c", "c.value", "c.n")
    return rows.withColumn("_r", drawn).select("factor", "plan", "n_t", "n_c", "_r.*")


def histogram(sizes: DataFrame) -> DataFrame:
    """The histograms of ``study_size`` as rows: factor, plan, lo, hi, count."""
    return sizes.select("factor", "plan", F.posexplode("histogram").alias("bin", "count")).select(
        "factor", "plan", (F.col("bin") / BINS).alias("lo"), ((F.col("bin") + 1) / BINS).alias("hi"), "count")
