"""Subsampling and bootstrap of study outcomes.

The boundary test depends only on how many people of each group started poor and
how many of those moved to good.  Replicates are therefore drawn from these
counts, which has the same distribution as drawing people and costs the same for
any number of them.  Each draw has a seed of its own, made from its keys, so it is
the same on every run and after a task is retried on another executor.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import bayes as B
from cohortlab.operators import stats as ST

_COUNTS = "k_t long, n_t long, k_c long, n_c long"


def _group_counts(grouped: DataFrame, n_skills: int, poor: float, good: float) -> DataFrame:
    """Per factor and group (suffix t or c): people who moved, who stayed poor, and all others."""
    starts_poor = F.col("pre") < F.lit(float(poor)) * F.lit(n_skills)
    moves = starts_poor & (F.col("post") > F.lit(float(good)) * F.lit(n_skills))
    kinds = {"moved": moves, "stayed": starts_poor & ~moves, "other": ~starts_poor}
    return grouped.groupBy("factor").agg(*[
        ST.people(grouped, (F.col("grp") == grp) & condition).alias(f"{kind}_{s}")
        for grp, s in (("treatment", "t"), ("control", "c")) for kind, condition in kinds.items()])


def subsample(rng: np.random.Generator, moved: int, stayed: int, other: int, size: int) -> tuple[int, int]:
    """(moved, poor) among ``size`` people drawn from a group without replacement."""
    k, rest, _ = rng.multivariate_hypergeometric([moved, stayed, other], size, method="marginals")
    return int(k), int(k + rest)


def reweigh(rng: np.random.Generator, moved: int, stayed: int) -> tuple[int, int]:
    """(moved, poor) after every person of a group counts a Poisson(1) number of times."""
    k = int(rng.poisson(moved))
    return k, k + int(rng.poisson(stayed))


def _p_positive(counts: DataFrame, keys: list[str], margin: float) -> DataFrame:
    """p_better per row, computed once per distinct (k_t, n_t, k_c, n_c)."""
    tuples = counts.select("k_t", "n_t", "k_c", "n_c").distinct()
    probs = B.compare_groups(tuples, [], margin).select("k_t", "n_t", "k_c", "n_c", "p_better")
    return counts.join(probs, ["k_t", "n_t", "k_c", "n_c"]).select(*keys, "p_better")


def sample_size_curve(grouped: DataFrame, n_skills: int, poor: float, good: float, sizes: list[int],
                      replicates: int, seed: int, margin: float = 0.1) -> DataFrame:
    """Median P(D > 0) of the boundary test across subsamples of each size, per factor.

    A subsample of size n takes n // 2 people from each group.  A factor has no
    row for a size that one of its groups is too small for.
    """
    @F.pandas_udf(_COUNTS)
    def draw(key: pd.Series, half: pd.Series, m_t: pd.Series, s_t: pd.Series, o_t: pd.Series,
             m_c: pd.Series, s_c: pd.Series, o_c: pd.Series) -> pd.DataFrame:
        out = []
        for k, h, *counts in zip(key, half, m_t, s_t, o_t, m_c, s_c, o_c):
            rng = np.random.default_rng(k)
            out.append(subsample(rng, *counts[:3], h) + subsample(rng, *counts[3:], h))
        return pd.DataFrame(out, columns=["k_t", "n_t", "k_c", "n_c"])

    half = F.floor(F.col("size") / 2)
    draws = _group_counts(grouped, n_skills, poor, good) \
        .withColumn("size", F.explode(F.array(*[F.lit(s) for s in sizes]))) \
        .where((F.col("moved_t") + F.col("stayed_t") + F.col("other_t") >= half)
               & (F.col("moved_c") + F.col("stayed_c") + F.col("other_c") >= half)) \
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))) \
        .withColumn("_d", draw(_seed(seed, "factor", "size", "replicate"), half, "moved_t", "stayed_t", "other_t",
                               "moved_c", "stayed_c", "other_c")).select("factor", "size", "replicate", "_d.*")
    per = _p_positive(draws, ["factor", "replicate", "size"], margin)
    return per.groupBy("factor", "size").agg(
        F.count(F.lit(1)).cast("bigint").alias("replicates"),
        F.median("p_better").alias("median_p_better"),
    ).select("factor", F.col("size").cast("int"), "replicates", "median_p_better")


def _seed(seed: int, *keys: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)


def decision_stability(grouped: DataFrame, n_skills: int, poor: float, good: float, replicates: int,
                       seed: int, margin: float = 0.1) -> DataFrame:
    """Bootstrap histogram of the boundary test's P(D > 0), per factor.

    Each replicate counts every participant a Poisson(1) number of times (the
    Poisson bootstrap); the sum over m people is one Poisson(m) number.  The
    histogram has floor(sqrt(replicates)) equal bins on [0, 1];
    share_above_half is the share of replicates above 0.5.
    """
    @F.pandas_udf(_COUNTS)
    def draw(key: pd.Series, m_t: pd.Series, s_t: pd.Series, m_c: pd.Series, s_c: pd.Series) -> pd.DataFrame:
        out = []
        for k, a, b, c, d in zip(key, m_t, s_t, m_c, s_c):
            rng = np.random.default_rng(k)
            out.append(reweigh(rng, a, b) + reweigh(rng, c, d))
        return pd.DataFrame(out, columns=["k_t", "n_t", "k_c", "n_c"])

    bins = max(1, int(math.isqrt(replicates)))
    draws = _group_counts(grouped, n_skills, poor, good) \
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))) \
        .withColumn("_d", draw(_seed(seed, "factor", "replicate"), "moved_t", "stayed_t", "moved_c", "stayed_c")) \
        .select("factor", "replicate", "_d.*")
    per = _p_positive(draws, ["factor", "replicate"], margin)
    binned = per.withColumn("bin", F.least(F.floor(F.col("p_better") * bins), F.lit(bins - 1)).cast("int"))
    hist = binned.groupBy("factor", "bin").agg(F.count(F.lit(1)).alias("count"))
    share = per.groupBy("factor").agg(
        (F.count_if(F.col("p_better") > 0.5) / F.count(F.lit(1))).alias("share_above_half"))
    axis = share.select("factor", "share_above_half", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return axis.join(hist, ["factor", "bin"], "left").select(
        "factor", F.col("bin").cast("int"),
        (F.col("bin") / float(bins)).alias("lo"), ((F.col("bin") + 1) / float(bins)).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "share_above_half",
    )
