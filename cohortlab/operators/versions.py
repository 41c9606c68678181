"""Which manipulations work together, and which combination of them is the best.

Participants are reduced to successes and numbers of people per group.  Each group's
success rate has a flat prior, so its posterior is Beta(k + 1, n - k + 1).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import stats as ST
from cohortlab.operators.intervals import cumulative, rate_density

CELLS = {"both": (True, True), "a": (True, False), "b": (False, True), "neither": (False, False)}
_SIGNS = (1, -1, -1, 1)
_LIMITS = {"mid": 0.5, "lo2": 0.0228, "hi2": 0.9772}


def rate_interaction(groups: list[tuple[int, int]]) -> dict:
    """Probability that (both - only a's) - (only b's - neither's) rate is positive, and its limits.

    ``groups`` has (successes, people) in that order.  The four posteriors are put on one grid, as
    fine as their joint spread asks, and folded together.
    """
    rates = [rate_density(k, n) for k, n in groups]
    step = math.sqrt(sum(sd * sd for _, _, sd in rates)) / 400
    masses, first, off = [], 0, 0.0
    for (k, n), (x, density, _), sign in zip(groups, rates, _SIGNS):
        low, high = math.floor(x[0] / step), math.ceil(x[-1] / step)
        edges = (np.arange(low, high + 2) - 0.5) * step
        mass = np.diff(np.interp(edges, x, cumulative(x, density), left=0.0, right=1.0))
        # The grid may move the mean of a narrow posterior by a part of a step; this puts it right.
        off += sign * ((k + 1) / (n + 2) - float(mass @ np.arange(low, high + 1)) * step)
        masses.append(mass[::sign])
        first += low if sign > 0 else -high
    length = sum(len(m) - 1 for m in masses) + 1
    spectrum = np.prod([np.fft.rfft(m, length) for m in masses], axis=0)
    share = np.cumsum(np.maximum(np.fft.irfft(spectrum, length), 0))
    share /= share[-1]
    upto = (first + np.arange(length) + 0.5) * step + off
    values = {name: float(np.interp(p, share, upto)) for name, p in _LIMITS.items()}
    return {"p_positive": 1 - float(np.interp(0.0, upto, share, left=0.0, right=1.0))} | values


def factor_interactions(outcomes: DataFrame, factors: DataFrame, value: str = "rank") -> DataFrame:
    """Whether manipulation a works better (or worse) together with factor b.

    ``factors`` has participant_id, factor, kind ('manipulation' or another) and flag.  One row per
    manipulation and other factor; of two manipulations, a is the first by name.  Among people with
    both flags, a success is a ``value`` above these people's median.  Pairs without people have
    counts of 0.
    """
    names = factors.groupBy("factor").agg(F.bool_or(F.col("kind") == "manipulation").alias("m"))
    listed = names.agg(F.collect_list(F.struct("factor", "m")).alias("fs"))
    pair = F.col("x.m") & (F.col("x.factor") != F.col("y.factor")) & (~F.col("y.m") | (F.col("x.factor") < F.col("y.factor")))

    def pairs(rows: DataFrame, of: str) -> DataFrame:
        """Every pair of the few factors in the array ``of``."""
        return rows.withColumn("x", F.explode(of)).withColumn("y", F.explode(of)).where(pair)

    axis = pairs(listed, "fs").select(F.col("x.factor").alias("a"), F.col("y.factor").alias("b"))
    own = factors.where(F.col("flag").isNotNull()).groupBy("participant_id").agg(
        F.collect_list(F.struct("factor", (F.col("kind") == "manipulation").alias("m"), "flag")).alias("fs"))
    people = pairs(outcomes.select("participant_id", F.col(value).alias("v")).join(own, "participant_id"), "fs")
    counts = ST.tally(people.select(F.col("x.factor").alias("a"), F.col("y.factor").alias("b"),
                                    F.col("x.flag").alias("in_a"), F.col("y.flag").alias("in_b"), "v"),
                      ["a", "b", "in_a", "in_b", "v"])
    medians = counts.groupBy("a", "b").agg(ST.median(counts, "v").alias("median"))
    cells = {name: (F.col("in_a") == a) & (F.col("in_b") == b) for name, (a, b) in CELLS.items()}
    sums = counts.join(medians, ["a", "b"]).groupBy("a", "b").agg(*[
        ST.people(counts, cell & condition).alias(f"{kind}_{name}") for name, cell in cells.items()
        for kind, condition in (("n", F.lit(True)), ("k", F.col("v") > F.col("median")))])
    columns = [f"{kind}_{name}" for name in CELLS for kind in "nk"]

    @F.pandas_udf("struct<p_positive:double,mid:double,lo2:double,hi2:double>")
    def posterior(n_both: pd.Series, k_both: pd.Series, n_a: pd.Series, k_a: pd.Series,
                  n_b: pd.Series, k_b: pd.Series, n_neither: pd.Series, k_neither: pd.Series) -> pd.DataFrame:
        rows = zip(zip(k_both, n_both), zip(k_a, n_a), zip(k_b, n_b), zip(k_neither, n_neither))
        return pd.DataFrame([rate_interaction(list(groups)) for groups in rows], columns=["p_positive", *_LIMITS])

    full = axis.join(sums, ["a", "b"], "left").select("a", "b", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])
    return full.withColumn("_p", posterior(*columns)).select("a", "b", *columns, "_p.*")


def best_of(successes: list[int], people: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each group, the probability that its rate is the highest, and how far it is expected to
    fall short of the highest."""
    rates = [rate_density(k, n, 1001)[:2] for k, n in zip(successes, people)]
    shares = [cumulative(x, density) for x, density in rates]
    grid = np.unique(np.concatenate([x for x, _ in rates]))
    middle = (grid[1:] + grid[:-1]) / 2

    def log_share(i: int) -> np.ndarray:
        return np.log(np.maximum(np.interp(middle, rates[i][0], shares[i], left=0.0, right=1.0), 1e-300))

    all_below = sum(log_share(i) for i in range(len(rates)))
    best = np.array([np.diff(np.interp(grid, x, share, left=0.0, right=1.0)) @ np.exp(all_below - log_share(i))
                     for i, ((x, _), share) in enumerate(zip(rates, shares))])
    highest = grid[-1] - np.diff(grid) @ np.exp(all_below)
    means = (np.asarray(successes) + 1) / (np.asarray(people) + 2)
    return best / best.sum(), np.maximum(highest - means, 0)


def best_version(outcomes: DataFrame, factors: DataFrame, value: str = "rank") -> DataFrame:
    """Per combination of manipulations that anyone has: n people, k successes, the probability
    p_best that its success rate is the highest, and the expected loss of choosing it.

    ``factors`` has participant_id, factor, factor_pos and flag of the manipulations alone.  Only
    people with a flag for each of them count.  A success is a ``value`` above the median of them all.
    A version is named by its manipulations in the order of the design, or 'none'.
    """
    order = factors.groupBy("factor").agg(F.min("factor_pos").alias("pos"))
    own = factors.where(F.col("flag").isNotNull()).select("participant_id", "factor", "flag").join(order, "factor") \
        .groupBy("participant_id").agg(
            F.count_distinct("factor").alias("known"),
            F.array_sort(F.collect_set(F.when(F.col("flag"), F.struct("pos", "factor")))).alias("on"))
    name = F.when(F.size("on") > 0, F.array_join(F.col("on.factor"), ", ")).otherwise("none")
    people = outcomes.join(own.where(F.col("known") == order.agg(F.count(F.lit(1))).scalar()), "participant_id")
    counts = ST.tally(people.select(name.alias("version"), F.col(value).alias("v")), ["version", "v"])
    middle = counts.agg(ST.median(counts, "v")).scalar()
    versions = counts.groupBy("version").agg(ST.people(counts).alias("n"), ST.people(counts, F.col("v") > middle).alias("k"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("version")
        best, loss = best_of(list(rows["k"]), list(rows["n"]))
        return rows.assign(p_best=best, loss=loss)

    # One row for each version, so all of them fit one task.
    return versions.groupBy().applyInPandas(compared, "version string, n bigint, k bigint, p_best double, loss double")
