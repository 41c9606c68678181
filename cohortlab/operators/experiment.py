"""All tests of a two-armed experiment in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import bayes as B
from cohortlab.operators import stats as ST

SETTINGS = ((0.5, 0.8), (0.6, 0.6), (0.7, 0.7), (0.8, 0.8))
MARGIN = 0.1
COLUMNS = ["test", "poor", "good", "n_t", "k_t", "n_c", "k_c", "p", *B.PROBABILITIES]


def report(people: DataFrame, n_skills: int, settings=SETTINGS) -> DataFrame:
    """One row per test and boundary setting: numbers of each arm, p or posterior probabilities.

    ``people`` has one row per participant: pre, post, rank and flag (true for the
    treatment arm).  They are reduced to counts once and each test reads those.
    Every test has its row, also when nobody takes part.
    """
    c = ST.tally(people.withColumn("grp", F.when(F.col("flag"), "treatment").otherwise("control"))
                 .withColumn("factor", F.lit("arm")), ["factor", "grp", "pre", "post", "rank"])
    treated, control = F.col("grp") == "treatment", F.col("grp") == "control"
    both = c.select("n_people", F.explode(F.array("pre", "post")).alias("v"))
    before, after = (F.col(v) > c.agg(ST.median(c, v)).scalar() for v in ("pre", "rank"))
    pooled = both.agg(ST.median(both, "v")).scalar()

    def row(test, conditions, poor=None, good=None):
        return F.struct(F.lit(test).alias("test"), F.lit(poor).cast("double").alias("poor"),
                        F.lit(good).cast("double").alias("good"),
                        *[ST.people(c, x).alias(n) for n, x in zip(("n_t", "k_t", "n_c", "k_c"), conditions)])

    rows = [row("median_before", (treated, treated & before, control, control & before)),
            row("median_after", (treated, treated & after, control, control & after)),
            row("pre_post", (F.lit(True), F.col("post") > pooled, F.lit(True), F.col("pre") > pooled))]
    for poor, good in settings:
        low = F.col("pre") < F.lit(float(poor)) * F.lit(n_skills)
        moved = low & (F.col("post") > F.lit(float(good)) * F.lit(n_skills))
        rows.append(row("boundary", (treated & low, treated & moved, control & low, control & moved), poor, good))
    counts = c.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
    posterior = B.compare_groups(counts, ["test", "poor", "good"], MARGIN)

    names = people.sparkSession.createDataFrame([("arm",)], "factor string")
    sign = ST.sign_test(c).where("ties = 'fail'").select(
        F.lit("sign").alias("test"), F.col("n").alias("n_t"), F.col("k").alias("k_t"), "p")
    out = posterior.unionByName(sign, allowMissingColumns=True)
    for test, result in (("mood", ST.mood_median_test(c, names)), ("mann_whitney", ST.mann_whitney(c, names))):
        out = out.unionByName(result.select(F.lit(test).alias("test"), F.col("n_treatment").alias("n_t"),
                                            F.col("n_control").alias("n_c"), "p"), allowMissingColumns=True)
    return out.select(*COLUMNS)
