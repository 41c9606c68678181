"""Frequentist tests of study outcomes between factor groups.

Each test first reduces the participant rows to counts per (factor, value) or
per (factor, group) with Spark's partial aggregation; only the final
tail probability, on one reduced row per test, runs in Python (Spark has no
``erfc`` or binomial tail).

Every test takes one row per participant or rows with a column ``n_people``
that says how many participants with equal values a row stands for (``tally``).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUPS = ("treatment", "control")


def factor_groups(outcomes: DataFrame, flags: DataFrame) -> DataFrame:
    """Outcomes per (factor, grp): treatment where the flag is true, control where false.

    People without a flag for a factor are not in that factor's groups.
    """
    f = flags.where(F.col("flag").isNotNull()).select(
        "participant_id", "factor",
        F.when(F.col("flag"), "treatment").otherwise("control").alias("grp"),
    )
    return outcomes.join(f, "participant_id")


def tally(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal ``keys`` as one, with their number in ``n_people``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_people"))


def people(rows: DataFrame, condition: F.Column | None = None) -> F.Column:
    """Aggregate: number of participants (for which ``condition`` holds)."""
    n = F.col("n_people") if "n_people" in rows.columns else F.lit(1)
    return F.coalesce(F.sum(n if condition is None else F.when(condition, n)), F.lit(0)).cast("bigint")


def median(rows: DataFrame, value: str) -> F.Column:
    """Aggregate: exact median of ``value`` over the participants."""
    n = F.col("n_people") if "n_people" in rows.columns else F.lit(1)
    return F.percentile(value, F.lit(0.5), n)


def _axis(factor_names: DataFrame) -> DataFrame:
    return factor_names.select("factor").distinct().select(
        "factor", F.explode(F.array(*[F.lit(g) for g in GROUPS])).alias("grp")
    )


def group_medians(grouped: DataFrame, outcomes: DataFrame, factor_names: DataFrame, value: str = "post") -> DataFrame:
    """Exact median of ``value`` per factor and group, plus overall medians of pre and post.

    ``median`` keeps one count per distinct value and group, which is bounded
    by the score range, and merges partial counts across tasks.
    """
    per = grouped.groupBy("factor", "grp").agg(
        people(grouped).alias("n"), median(grouped, value).alias("median")
    )
    rows = _axis(factor_names).join(per, ["factor", "grp"], "left").select(
        "factor", "grp", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("median").cast("double")
    )
    overall = outcomes.agg(
        people(outcomes).alias("n"), median(outcomes, "pre").alias("m_pre"), median(outcomes, "post").alias("m_post")
    ).select(F.inline(F.array(
        F.struct(F.lit("all").alias("factor"), F.lit("pre").alias("grp"), F.col("n").cast("bigint").alias("n"),
                 F.col("m_pre").cast("double").alias("median")),
        F.struct(F.lit("all").alias("factor"), F.lit("post").alias("grp"), F.col("n").cast("bigint").alias("n"),
                 F.col("m_post").cast("double").alias("median")),
    )))
    return rows.unionByName(overall)


def pooled_medians(grouped: DataFrame, value: str) -> DataFrame:
    return grouped.groupBy("factor").agg(median(grouped, value).cast("double").alias("median"))


def median_split(grouped: DataFrame, factor_names: DataFrame, value: str = "post") -> DataFrame:
    """Per factor and group: n and the numbers below, on and above the pooled median."""
    m = pooled_medians(grouped, value)
    per = grouped.join(m, "factor").groupBy("factor", "grp").agg(
        F.first("median").alias("median"),
        people(grouped).alias("n"),
        people(grouped, F.col(value) < F.col("median")).alias("below"),
        people(grouped, F.col(value) == F.col("median")).alias("on"),
        people(grouped, F.col(value) > F.col("median")).alias("above"),
    )
    axis = _axis(factor_names).join(m, "factor", "left")
    return axis.join(per.drop("median"), ["factor", "grp"], "left").select(
        "factor", "grp", "median",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n", "below", "on", "above")],
    )


@F.pandas_udf(T.DoubleType())
def _erfc(x: pd.Series) -> pd.Series:
    return x.map(lambda v: math.erfc(v) if pd.notna(v) else None).astype("float64")


def mood_median_test(grouped: DataFrame, factor_names: DataFrame, value: str = "post") -> DataFrame:
    """Mood's median test: 2 x 2 table of group by (value >= pooled median).

    Ties with the median count as above.  Pearson's chi-square with Yates'
    correction (|O - E| reduced by 0.5, not below 0), p = erfc(sqrt(chi2 / 2)).
    Both are null when a group or a table row is empty.
    """
    m = pooled_medians(grouped, value)
    cnt = grouped.join(m, "factor").groupBy("factor").agg(
        F.first("median").alias("median"),
        people(grouped, (F.col("grp") == "treatment") & (F.col(value) >= F.col("median"))).alias("a_t"),
        people(grouped, (F.col("grp") == "treatment") & (F.col(value) < F.col("median"))).alias("b_t"),
        people(grouped, (F.col("grp") == "control") & (F.col(value) >= F.col("median"))).alias("a_c"),
        people(grouped, (F.col("grp") == "control") & (F.col(value) < F.col("median"))).alias("b_c"),
    )
    n_t = F.col("a_t") + F.col("b_t")
    n_c = F.col("a_c") + F.col("b_c")
    above = F.col("a_t") + F.col("a_c")
    below = F.col("b_t") + F.col("b_c")
    total = n_t + n_c

    def term(o, row, col):
        e = row * col / total
        return F.pow(F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)), 2) / e

    chi2 = term(F.col("a_t"), above, n_t) + term(F.col("b_t"), below, n_t) \
        + term(F.col("a_c"), above, n_c) + term(F.col("b_c"), below, n_c)
    defined = (n_t > 0) & (n_c > 0) & (above > 0) & (below > 0)
    out = cnt.select(
        "factor", n_t.cast("bigint").alias("n_treatment"), n_c.cast("bigint").alias("n_control"),
        "median", F.when(defined, chi2).cast("double").alias("chi2"),
    ).withColumn("p", _erfc(F.sqrt(F.col("chi2") / 2)))
    return factor_names.select("factor").distinct().join(out, "factor", "left").select(
        "factor",
        F.coalesce("n_treatment", F.lit(0)).cast("bigint").alias("n_treatment"),
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
        "median", "chi2", "p",
    )


def mann_whitney_counts(m: int, n: int) -> list[int]:
    """Number of arrangements of two untied samples of sizes m and n giving each U.

    U counts pairs where the first sample's value is the larger.  The largest
    value of all comes from the first sample (adding n) or the second (adding 0).
    """
    prev = [[1] for _ in range(m + 1)]  # second sample empty: U = 0 only
    for nn in range(1, n + 1):
        cur = [[1]]
        for j in range(1, m + 1):
            arr = [0] * (j * nn + 1)
            for u, c in enumerate(prev[j]):
                arr[u] += c
            for u, c in enumerate(cur[j - 1]):
                arr[u + nn] += c
            cur.append(arr)
        prev = cur
    return prev[m]


def exact_mann_whitney_p(u: float, n1: int, n2: int) -> float:
    """Exact two-sided p for untied samples: 2 * P(U >= max(u, n1 n2 - u)), capped at 1."""
    m, n = min(n1, n2), max(n1, n2)
    dist = mann_whitney_counts(m, n)
    hi = int(math.ceil(max(u, n1 * n2 - u) - 1e-9))
    return float(min(1.0, 2 * sum(dist[hi:]) / sum(dist)))


@F.pandas_udf(T.DoubleType())
def _mwu_p(u: pd.Series, n1: pd.Series, n2: pd.Series, z: pd.Series, exact: pd.Series) -> pd.Series:
    out = []
    for uu, a, b, zz, ex in zip(u, n1, n2, z, exact):
        if pd.isna(uu) or pd.isna(zz):
            out.append(None)
        elif ex:
            out.append(exact_mann_whitney_p(float(uu), int(a), int(b)))
        else:
            out.append(min(1.0, math.erfc(abs(float(zz)) / math.sqrt(2))))
    return pd.Series(out, dtype="float64")


def mann_whitney(grouped: DataFrame, factor_names: DataFrame, value: str = "post",
                 exact_limit: int = 8) -> DataFrame:
    """Two-sided Mann-Whitney U of treatment against control, per factor.

    Midranks come from counts per distinct value (bounded by the value range)
    and a running sum within each factor.  p uses the normal approximation
    with tie-corrected variance and continuity correction 0.5; with no ties
    and a group of at most ``exact_limit`` members it is the exact value.
    """
    per_value = grouped.groupBy("factor", F.col(value).alias("v")).agg(
        people(grouped, F.col("grp") == "treatment").alias("c_t"),
        people(grouped, F.col("grp") == "control").alias("c_c"),
    ).withColumn("t", F.col("c_t") + F.col("c_c"))
    w = Window.partitionBy("factor").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_value.withColumn("below", F.coalesce(F.sum("t").over(w), F.lit(0))) \
        .withColumn("midrank", F.col("below") + (F.col("t") + 1) / 2.0)
    agg = ranked.groupBy("factor").agg(
        F.sum("c_t").alias("n1"), F.sum("c_c").alias("n2"),
        F.sum(F.col("c_t") * F.col("midrank")).alias("r_t"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"),
        F.max("t").alias("max_t"),
    )
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    nn = n1 + n2
    u = F.col("r_t") - n1 * (n1 + 1) / 2
    mu = n1 * n2 / 2
    var = n1 * n2 / 12 * ((nn + 1) - F.col("ties") / (nn * (nn - 1)))
    d = u - mu
    z = F.signum(d) * F.greatest(F.abs(d) - 0.5, F.lit(0.0)) / F.sqrt(var)
    defined = (F.col("n1") > 0) & (F.col("n2") > 0)
    res = agg.select(
        "factor", F.col("n1").cast("bigint").alias("n_treatment"), F.col("n2").cast("bigint").alias("n_control"),
        F.when(defined, u).cast("double").alias("u"),
        F.when(defined & (var > 0), z).cast("double").alias("z"),
        (defined & (F.col("max_t") == 1) & (F.least(F.col("n1"), F.col("n2")) <= exact_limit)).alias("exact"),
    ).withColumn("p", F.when(F.col("u").isNotNull(),
                             _mwu_p("u", "n_treatment", "n_control", F.coalesce("z", F.lit(0.0)), "exact")))
    return factor_names.select("factor").distinct().join(res, "factor", "left").select(
        "factor",
        F.coalesce("n_treatment", F.lit(0)).cast("bigint").alias("n_treatment"),
        F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
        "u", "z", "p",
    )


def binomial_two_sided_half(k: int, n: int) -> float:
    """Exact two-sided binomial test at 1/2: the probability of outcomes no more
    likely than k, capped at 1.

    The tail P(X <= lo), lo = min(k, n - k), is summed from lo downwards with
    the ratio of neighbouring terms, in units of the largest term, and stops
    once a term can no longer change the double-precision sum; a few times
    sqrt(n) terms suffice even for millions of participants.
    """
    if n == 0:
        return 1.0
    lo = min(k, n - k)
    if 2 * lo == n:
        return 1.0
    log_top = math.lgamma(n + 1) - math.lgamma(lo + 1) - math.lgamma(n - lo + 1) - n * math.log(2)
    total, term, i = 1.0, 1.0, lo
    while i > 0:
        term *= i / (n - i + 1)
        i -= 1
        if term < total * 1e-17:
            break
        total += term
    return min(1.0, 2 * math.exp(log_top) * total)


@F.pandas_udf(T.DoubleType())
def _sign_p(k: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([binomial_two_sided_half(int(a), int(b)) for a, b in zip(k, n)], dtype="float64")


def sign_test(outcomes: DataFrame) -> DataFrame:
    """Exact sign test of post > pre; ties count as failures ('fail') or are dropped ('drop')."""
    c = outcomes.agg(
        people(outcomes, F.col("post") > F.col("pre")).alias("k"),
        people(outcomes).alias("n_all"),
        people(outcomes, F.col("post") != F.col("pre")).alias("n_untied"),
    )
    rows = c.select(F.inline(F.array(
        F.struct(F.lit("fail").alias("ties"), F.col("k").cast("bigint").alias("k"), F.col("n_all").cast("bigint").alias("n")),
        F.struct(F.lit("drop").alias("ties"), F.col("k").cast("bigint").alias("k"), F.col("n_untied").cast("bigint").alias("n")),
    )))
    return rows.withColumn("p", _sign_p("k", "n"))


def boundary_transitions(grouped: DataFrame, outcomes: DataFrame, factor_names: DataFrame,
                         n_skills: int, poor: float, good: float) -> DataFrame:
    """Per factor group (and 'all'): numbers poor and good before and after, and moves
    from poor to good.  Limits are strict and computed in doubles."""
    lo = F.lit(float(poor)) * F.lit(n_skills)
    hi = F.lit(float(good)) * F.lit(n_skills)

    def counts(df):
        return [
            people(df).alias("n"),
            people(df, F.col("pre") < lo).alias("poor_before"),
            people(df, F.col("pre") > hi).alias("good_before"),
            people(df, F.col("post") < lo).alias("poor_after"),
            people(df, F.col("post") > hi).alias("good_after"),
            people(df, (F.col("pre") < lo) & (F.col("post") > hi)).alias("moved"),
        ]

    per = grouped.groupBy("factor", "grp").agg(*counts(grouped))
    cols = ["n", "poor_before", "good_before", "poor_after", "good_after", "moved"]
    per = _axis(factor_names).join(per, ["factor", "grp"], "left").select(
        "factor", "grp", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    overall = outcomes.agg(*counts(outcomes)).select(F.lit("all").alias("factor"), F.lit("all").alias("grp"), *cols)
    return overall.unionByName(per).withColumn(
        "share", F.try_divide(F.col("moved").cast("double"), F.nullif(F.col("poor_before"), F.lit(0)).cast("double"))
    )
