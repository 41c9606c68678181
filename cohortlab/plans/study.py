"""Jobs of the numeracy study: saved result matrices plus design manifests.

The study has 30 skills asked in 4 sessions.  Result files are settled (one
per participant), unpacked to cells, aligned with the design's participant
list and reduced to pre/post outcomes, which are written once and reused by
every test.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.operators import bayes as B
from cohortlab.operators import design as D
from cohortlab.operators import intervals as IV
from cohortlab.operators import mean_resampling as MR
from cohortlab.operators import resampling as RSM
from cohortlab.operators import results as RS
from cohortlab.operators import scoring as SC
from cohortlab.operators import stats as ST
from cohortlab.operators import versions as V
from cohortlab.plans.staging import staged
from cohortlab.sources import manifests as MF
from cohortlab.sources import matrices as MX
from cohortlab.tables import table

MODULE = "numeracy_study"
N_SESSIONS = 4
POOR, GOOD, MARGIN = 0.5, 0.8, 0.1
SWEEP = ((0.5, 0.8), (0.6, 0.6), (0.7, 0.7), (0.8, 0.8))
MANIPULATIONS = ["video_hints", "worked_examples", "peer_review"]
STRATUM = "prior_course"
COUNTED_BBVS = ["mobile_user", "evening_learner"]
VALUES = ["pre", "post", "rank"]
TEST_COLUMNS = ["n_t", "k_t", "n_c", "k_c", *B.PROBABILITIES]


# ---------------------------------------------------------------- staging

def skills(spark: SparkSession, base: str) -> DataFrame:
    return RS.module_skills(table(spark, base, "curriculum"), MODULE)


def n_skills(spark: SparkSession, base: str) -> int:
    return skills(spark, base).count()


def settled_files(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return MX.settle_files(table(spark, base, "result_matrices"))


def cells(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "study_cells", lambda: MX.cells(settled_files(spark, base)[0], skills(spark, base)))


def ids(spark: SparkSession, base: str) -> DataFrame:
    return MF.participant_ids(table(spark, base, "design_manifests"))


def factor_rows(spark: SparkSession, base: str) -> DataFrame:
    return staged(spark, base, "factors", lambda: MF.factors(table(spark, base, "design_manifests"))[0])


def flags(spark: SparkSession, base: str) -> DataFrame:
    return MF.boolean_factors(factor_rows(spark, base))


def factor_names(spark: SparkSession, base: str) -> DataFrame:
    return flags(spark, base).select("factor").distinct()


def outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Pre, post and rank per listed participant (written once, reused by all tests)."""
    def build():
        c = cells(spark, base).join(ids(spark, base).select("participant_id"), "participant_id", "left_semi")
        grid = c.select("participant_id", "skill", "session", F.coalesce("correct", F.lit(False)).alias("correct"))
        scores = RS.correct_onwards(RS.last_wrong(grid), N_SESSIONS)
        return SC.pre_post_outcomes(scores, N_SESSIONS)
    return staged(spark, base, "study_outcomes", build)


def everyone(spark: SparkSession, base: str) -> DataFrame:
    """Number of participants per pre, post and rank."""
    return staged(spark, base, "study_tally", lambda: ST.tally(outcomes(spark, base), VALUES))


def groups(spark: SparkSession, base: str) -> DataFrame:
    """Number of participants per factor, group, pre, post and rank: the participants meet their
    factors once, and every test reads this small table."""
    return staged(spark, base, "study_groups", lambda: ST.tally(
        ST.factor_groups(outcomes(spark, base), flags(spark, base)), ["factor", "grp", *VALUES]))


# ---------------------------------------------------------------- loading and design

def study_results_load(spark: SparkSession, base: str) -> DataFrame:
    """Result cells of settled files; participants whose copies differ are reported."""
    _, conflicts = settled_files(spark, base)
    folder = workspace.run_folder(spark, "study_results_load")
    conflicts.write.mode("overwrite").parquet(f"{folder}/conflicting_ids")
    return cells(spark, base)


def study_cohort_progress(spark: SparkSession, base: str) -> DataFrame:
    c = cells(spark, base)
    total = n_skills(spark, base) * N_SESSIONS
    agg = c.groupBy("participant_id").agg(
        F.count_if("correct").cast("bigint").alias("n_correct"),
        F.count_if("answered").cast("bigint").alias("_n_ans"),
        F.count(F.col("answered")).alias("_known"),
    )
    known = F.col("_known") > 0
    return agg.select(
        "participant_id", "n_correct",
        F.when(known, F.col("_n_ans")).alias("n_answered"),
        F.when(known, F.col("_n_ans") == total).alias("finished"),
    )


def read_participant_ids(spark: SparkSession, base: str) -> DataFrame:
    return ids(spark, base)


def design_load(spark: SparkSession, base: str) -> DataFrame:
    """Long-form factors and covariates, written as two tables; misaligned manifests are reported."""
    rows, rejects = MF.factors(table(spark, base, "design_manifests"))
    folder = workspace.run_folder(spark, "design_load")
    out = workspace.materialize(rows, f"{folder}/design_rows")
    out.where(F.col("kind") != "covariate").select("participant_id", "factor", "kind", "factor_pos", "flag") \
        .write.mode("overwrite").parquet(f"{folder}/factors")
    out.where(F.col("kind") == "covariate").select("participant_id", F.col("factor").alias("name"), "factor_pos", "value") \
        .write.mode("overwrite").parquet(f"{folder}/covariates")
    rejects.write.mode("overwrite").parquet(f"{folder}/misaligned_manifests")
    return out.select(*MF.FACTOR_COLUMNS)


def design_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the factors in long form (Parquet) and as manifest documents (JSON per kind)."""
    rows = factor_rows(spark, base)
    folder = workspace.run_folder(spark, "design_export")
    out = workspace.materialize(rows, f"{folder}/long_form")
    MF.to_manifests(out).write.mode("overwrite").partitionBy("kind").json(f"{folder}/manifests")
    return out.select("participant_id", "factor", "kind", "flag", "value")


def align_attributes(spark: SparkSession, base: str) -> DataFrame:
    left = table(spark, base, "result_matrices").select("participant_id")
    right = MF.parse(table(spark, base, "design_manifests").where(F.col("kind") == "ids")).select(
        F.explode("doc.IDs").alias("participant_id"))
    return D.align_ids(left, right)


def assign_blocks(spark: SparkSession, base: str) -> DataFrame:
    strata = flags(spark, base).where(F.col("factor") == STRATUM).select("participant_id", F.col("flag").alias("_stratum"))
    people = ids(spark, base).join(strata, "participant_id", "left")
    return D.assign_blocks(people, "_stratum", MANIPULATIONS, "pos")


def label_versions(spark: SparkSession, base: str) -> DataFrame:
    return D.label_versions(factor_rows(spark, base).where(F.col("kind") == "manipulation"))


def covariate_summary(spark: SparkSession, base: str) -> DataFrame:
    return D.covariate_summary(factor_rows(spark, base))


def design_balance(spark: SparkSession, base: str) -> DataFrame:
    return D.design_balance(factor_rows(spark, base), MANIPULATIONS, STRATUM, COUNTED_BBVS)


# ---------------------------------------------------------------- outcomes and ranks

def study_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Outcomes of listed participants; ids found on one side only are reported."""
    folder = workspace.run_folder(spark, "study_outcomes")
    left = table(spark, base, "result_matrices").select("participant_id").distinct()
    one_sided = D.align_ids(left, ids(spark, base).select("participant_id")).where(
        F.col("status").isin("missing_left", "missing_right"))
    one_sided.write.mode("overwrite").parquet(f"{folder}/one_sided_ids")
    return outcomes(spark, base)


def ordinal_rank(spark: SparkSession, base: str) -> DataFrame:
    return SC.ordinal_rank(outcomes(spark, base), ["pre", "post"])


def rank_participants(spark: SparkSession, base: str) -> DataFrame:
    c = cells(spark, base).join(ids(spark, base).select("participant_id"), "participant_id", "left_semi")
    grid = c.select("participant_id", "skill", "session", F.coalesce("correct", F.lit(False)).alias("correct"))
    scores = RS.correct_onwards(RS.last_wrong(grid), N_SESSIONS)
    return SC.session_ranks(scores, N_SESSIONS)


# ---------------------------------------------------------------- tests

def group_medians(spark: SparkSession, base: str) -> DataFrame:
    return ST.group_medians(groups(spark, base), everyone(spark, base), factor_names(spark, base))


def mood_median_test(spark: SparkSession, base: str) -> DataFrame:
    return ST.mood_median_test(groups(spark, base), factor_names(spark, base))


def mann_whitney_test(spark: SparkSession, base: str) -> DataFrame:
    return ST.mann_whitney(groups(spark, base), factor_names(spark, base))


def sign_test(spark: SparkSession, base: str) -> DataFrame:
    return ST.sign_test(everyone(spark, base))


def boundary_transitions(spark: SparkSession, base: str) -> DataFrame:
    return ST.boundary_transitions(groups(spark, base), everyone(spark, base), factor_names(spark, base),
                                   n_skills(spark, base), POOR, GOOD)


def median_split(spark: SparkSession, base: str) -> DataFrame:
    return ST.median_split(groups(spark, base), factor_names(spark, base))


def _split_counts(spark, base):
    return ST.median_split(groups(spark, base), factor_names(spark, base)).select(
        "factor", "grp", F.col("above").alias("k"), "n")


def rate_posterior(spark: SparkSession, base: str) -> DataFrame:
    return B.posterior_table(_split_counts(spark, base), ["factor", "grp"])


def posterior_summary(spark: SparkSession, base: str) -> DataFrame:
    return B.posterior_summary(_split_counts(spark, base), ["factor", "grp"])


def _contrasts(per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Treatment and control (k, n) side by side, one row per key."""
    return per_group.groupBy(*keys).agg(
        *[F.coalesce(F.max(F.when(F.col("grp") == g, F.col(c))), F.lit(0)).cast("bigint").alias(f"{c}_{s}")
          for g, s in (("treatment", "t"), ("control", "c")) for c in ("k", "n")]
    )


def difference_posterior(spark: SparkSession, base: str) -> DataFrame:
    c = B.compare_groups(_contrasts(_split_counts(spark, base), ["factor"]), ["factor"], MARGIN)
    return c.select("factor", *B.PROBABILITIES)


def _boundary_test(transitions: DataFrame, keys: list[str]) -> DataFrame:
    per_factor = transitions.where(F.col("factor") != "all").select(
        *keys, "factor", "grp", F.col("moved").alias("k"), F.col("poor_before").alias("n"))
    c = B.compare_groups(_contrasts(per_factor, keys + ["factor"]), keys + ["factor"], MARGIN)
    overall = transitions.where(F.col("factor") == "all").select(
        *keys, "factor",
        F.col("poor_before").cast("bigint").alias("n_t"), F.col("moved").cast("bigint").alias("k_t"),
        F.lit(0).cast("bigint").alias("n_c"), F.lit(0).cast("bigint").alias("k_c"),
        *[F.lit(None).cast("double").alias(p) for p in B.PROBABILITIES],
    )
    return overall.unionByName(c.select(*keys, "factor", *TEST_COLUMNS))


def boundary_test(spark: SparkSession, base: str) -> DataFrame:
    return _boundary_test(boundary_transitions(spark, base), [])


def boundary_sweep(spark: SparkSession, base: str) -> DataFrame:
    """The boundary test for several (poor, good) settings.

    Each setting is applied to the small table of counts per (factor, group,
    pre, post), so the sweep costs no further pass over the participants.
    """
    g = groups(spark, base)
    k = n_skills(spark, base)
    reduced = g.unionByName(everyone(spark, base).withColumns({"factor": F.lit("all"), "grp": F.lit("all")}))
    settings = F.explode(F.array(*[F.struct(F.lit(p).alias("poor"), F.lit(q).alias("good")) for p, q in SWEEP]))
    swept = reduced.select("*", settings.alias("s")).select("*", "s.poor", "s.good")
    lo = F.col("poor") * F.lit(k)
    hi = F.col("good") * F.lit(k)
    counts = swept.groupBy("poor", "good", "factor", "grp").agg(
        ST.people(swept, F.col("pre") < lo).alias("poor_before"),
        ST.people(swept, (F.col("pre") < lo) & (F.col("post") > hi)).alias("moved"),
    )
    axis = factor_names(spark, base).select("factor", F.explode(F.array(F.lit("treatment"), F.lit("control"))).alias("grp")) \
        .select("*", settings.alias("s")).select("s.poor", "s.good", "factor", "grp")
    full = axis.join(counts, ["poor", "good", "factor", "grp"], "left").select(
        "poor", "good", "factor", "grp",
        F.coalesce("poor_before", F.lit(0)).alias("poor_before"), F.coalesce("moved", F.lit(0)).alias("moved"),
    ).unionByName(counts.where(F.col("factor") == "all"))
    out = _boundary_test(full, ["poor", "good"])
    return out.select("poor", "good", "factor", "n_t", "k_t", "n_c", "k_c", "p_better", "p_worse")


def _median_counts(grouped: DataFrame, value: str) -> DataFrame:
    m = ST.pooled_medians(grouped, value)
    return grouped.join(m, "factor").groupBy("factor", "grp").agg(
        ST.people(grouped, F.col(value) > F.col("median")).alias("k"),
        ST.people(grouped).alias("n"),
    )


def factor_medians(g: DataFrame) -> DataFrame:
    """Who lies above both groups' pooled median, before and after, per factor."""
    phases = [("before", "pre"), ("after", "rank")]
    per = None
    for phase, value in phases:
        part = _median_counts(g, value).withColumn("phase", F.lit(phase))
        per = part if per is None else per.unionByName(part)
    c = B.compare_groups(_contrasts(per, ["factor", "phase"]), ["factor", "phase"], MARGIN)
    return c.select("factor", "phase", *TEST_COLUMNS)


def factor_median_test(spark: SparkSession, base: str) -> DataFrame:
    return factor_medians(groups(spark, base))


def pre_post_medians(o: DataFrame) -> DataFrame:
    """How many lie above the pooled median of everyone's pre and post, after against before."""
    both = o.select("n_people", F.explode(F.array("pre", "post")).alias("v"))
    m = both.agg(ST.median(both, "v")).scalar()
    c = o.agg(
        ST.people(o).alias("n"),
        ST.people(o, F.col("post") > m).alias("k_post"),
        ST.people(o, F.col("pre") > m).alias("k_pre"),
    )
    rows = c.select(F.inline(F.array(
        F.struct(F.lit("after").alias("phase"), F.col("n").alias("n_t"), F.col("k_post").alias("k_t"),
                 F.col("n").alias("n_c"), F.col("k_pre").alias("k_c")),
        F.struct(F.lit("before").alias("phase"), F.col("n").alias("n_t"), F.col("k_pre").alias("k_t"),
                 F.col("n").alias("n_c"), F.col("k_post").alias("k_c")),
    )))
    out = B.compare_groups(rows, ["phase"], MARGIN)
    return out.select("phase", F.col("n_t").alias("n"), "k_t", "k_c", *B.PROBABILITIES)


def pre_post_median_test(spark: SparkSession, base: str) -> DataFrame:
    return pre_post_medians(everyone(spark, base))


def _effect_counts(spark: SparkSession, base: str) -> DataFrame:
    """Members and successes of treatment and control in every median and boundary test."""
    parts = [
        pre_post_median_test(spark, base).where(F.col("phase") == "after").select(
            F.lit("pre_post_median_test").alias("test"), F.lit("all").alias("factor"), "phase",
            F.col("n").alias("n_t"), "k_t", F.col("n").alias("n_c"), "k_c"),
        factor_median_test(spark, base).select(
            F.lit("factor_median_test").alias("test"), "factor", "phase", "n_t", "k_t", "n_c", "k_c"),
        boundary_test(spark, base).where(F.col("factor") != "all").select(
            F.lit("boundary_test").alias("test"), "factor", F.lit("none").alias("phase"), "n_t", "k_t", "n_c", "k_c"),
    ]
    return reduce(DataFrame.unionByName, parts)


def effect_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Size of every effect: peak, median and limits of treatment rate minus control rate for the
    median and boundary tests."""
    return IV.difference_intervals(_effect_counts(spark, base), ["test", "factor", "phase"])


def effect_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Whether every effect is there: the probabilities that treatment's rate is higher, lower, much
    higher, much lower or about the same as control's, right for groups of any size."""
    return IV.difference_probabilities(_effect_counts(spark, base), ["test", "factor", "phase"])


def factor_interactions(spark: SparkSession, base: str) -> DataFrame:
    """Whether a manipulation works better or worse together with another factor."""
    return V.factor_interactions(outcomes(spark, base), flags(spark, base))


def best_version(spark: SparkSession, base: str) -> DataFrame:
    """How likely each combination of manipulations is the best one, and what choosing it may cost."""
    return V.best_version(outcomes(spark, base), flags(spark, base).where(F.col("kind") == "manipulation"))


# ---------------------------------------------------------------- the full report

INTERVALS = {2.28: "q_lo2", 15.87: "q_lo1", 50.0: "q_mid", 84.13: "q_hi1", 97.72: "q_hi2"}


def _long(df: DataFrame, test: str, ids: dict, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` to (metric, value) rows, tagged with test, factor, phase, grp."""
    base = df.select(
        *[(F.col(v) if isinstance(v, str) and v in df.columns else F.lit(v)).cast("string").alias(k)
          for k, v in ids.items()],
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot(list(ids), metrics, "metric", "value").select(
        F.lit(test).alias("test"), "factor", "phase", "grp", "metric", "value")


def _intervals(groups_kn: DataFrame, test: str) -> DataFrame:
    """Posterior percentiles of each group's rate as q_lo2 .. q_hi2 metrics."""
    s = B.posterior_summary(groups_kn, ["factor", "phase", "grp"], percentiles=tuple(INTERVALS))
    names = F.create_map(*[x for p, n in INTERVALS.items() for x in (F.lit(p), F.lit(n))])
    return s.select(F.lit(test).alias("test"), "factor", "phase", "grp",
                    names[F.col("percentile")].alias("metric"), F.col("value").cast("double"))


def _group_rows(contrasts: DataFrame, keys: dict) -> DataFrame:
    """(factor, phase, grp, k, n) rows from treatment/control columns."""
    cols = [(F.col(v) if v in contrasts.columns else F.lit(v)).alias(k) for k, v in keys.items()]
    return contrasts.select(*cols, F.inline(F.array(
        F.struct(F.lit("treatment").alias("grp"), F.col("k_t").alias("k"), F.col("n_t").alias("n")),
        F.struct(F.lit("control").alias("grp"), F.col("k_c").alias("k"), F.col("n_c").alias("n")),
    ))).where(F.col("n").isNotNull())


def study_report(spark: SparkSession, base: str) -> DataFrame:
    """All study tests in long form (test, factor, phase, grp, metric, value), written as a table.

    Every test reads the same small table of participant counts.
    """
    g, o, names = groups(spark, base), everyone(spark, base), factor_names(spark, base)
    parts = [
        _long(ST.group_medians(g, o, names), "group_medians",
              {"factor": "factor", "phase": "none", "grp": "grp"}, ["n", "median"]),
        _long(ST.mood_median_test(g, names), "mood_median_test",
              {"factor": "factor", "phase": "none", "grp": "none"}, ["n_treatment", "n_control", "median", "chi2", "p"]),
        _long(ST.mann_whitney(g, names), "mann_whitney_test",
              {"factor": "factor", "phase": "none", "grp": "none"}, ["n_treatment", "n_control", "u", "z", "p"]),
        _long(ST.sign_test(o), "sign_test",
              {"factor": "all", "phase": "none", "grp": "ties"}, ["k", "n", "p"]),
    ]
    fm = factor_medians(g)
    parts.append(_long(fm, "factor_median_test", {"factor": "factor", "phase": "phase", "grp": "none"},
                       list(B.PROBABILITIES)))
    fm_groups = _group_rows(fm, {"factor": "factor", "phase": "phase"})
    parts.append(_long(fm_groups, "factor_median_test", {"factor": "factor", "phase": "phase", "grp": "grp"}, ["k", "n"]))
    parts.append(_intervals(fm_groups, "factor_median_test"))
    pp = pre_post_medians(o).withColumn("n_t", F.col("n")).withColumn("n_c", F.col("n"))
    parts.append(_long(pp, "pre_post_median_test", {"factor": "all", "phase": "phase", "grp": "none"},
                       list(B.PROBABILITIES)))
    pp_groups = _group_rows(pp, {"factor": "all", "phase": "phase"})
    parts.append(_long(pp_groups, "pre_post_median_test", {"factor": "factor", "phase": "phase", "grp": "grp"}, ["k", "n"]))
    parts.append(_intervals(pp_groups, "pre_post_median_test"))
    bt = _boundary_test(ST.boundary_transitions(g, o, names, n_skills(spark, base), POOR, GOOD), [])
    parts.append(_long(bt.where(F.col("factor") != "all"), "boundary_test",
                       {"factor": "factor", "phase": "none", "grp": "none"}, list(B.PROBABILITIES)))
    bt_groups = _group_rows(bt, {"factor": "factor", "phase": "none"}).where(
        (F.col("factor") != "all") | (F.col("grp") == "treatment"))
    bt_groups = bt_groups.withColumn("grp", F.when(F.col("factor") == "all", "all").otherwise(F.col("grp")))
    parts.append(_long(bt_groups, "boundary_test", {"factor": "factor", "phase": "phase", "grp": "grp"}, ["k", "n"]))
    parts.append(_intervals(bt_groups, "boundary_test"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    folder = workspace.run_folder(spark, "study_report")
    return workspace.materialize(report, f"{folder}/report")


def study_report_by_stratum(spark: SparkSession, base: str) -> DataFrame:
    """All study tests within each level of the known background variable, written as a table.

    Medians and groups are those of the stratum's own people.  Participants are
    reduced to counts per stratum once.
    """
    def build():
        known = flags(spark, base).where((F.col("factor") == STRATUM) & F.col("flag").isNotNull()).select(
            "participant_id", F.when(F.col("flag"), STRATUM).otherwise("none").alias("stratum"))
        o = outcomes(spark, base).join(known, "participant_id")
        split = ST.factor_groups(o, flags(spark, base).where(F.col("factor") != STRATUM))
        return ST.tally(split, ["stratum", "factor", "grp", *VALUES]).unionByName(
            ST.tally(o.withColumns({"factor": F.lit(None).cast("string"), "grp": F.lit("all")}),
                     ["stratum", "factor", "grp", *VALUES]))
    counts = staged(spark, base, "study_strata", build)
    names = factor_names(spark, base).where(F.col("factor") != STRATUM)
    k = n_skills(spark, base)
    parts = []
    for stratum in (STRATUM, "none"):
        own = counts.where(F.col("stratum") == stratum).drop("stratum")
        o, g = own.where("grp = 'all'").drop("factor", "grp"), own.where("grp != 'all'")
        report = reduce(DataFrame.unionByName, _all_tests(g, o, names, k)).withColumn("stratum", F.lit(stratum))
        # A stratum without people has no report.
        parts.append(report.where(o.agg(ST.people(o)).scalar() > 0))
    folder = workspace.run_folder(spark, "study_report_by_stratum")
    return workspace.materialize(reduce(DataFrame.unionByName, parts).select(
        "stratum", "test", "factor", "phase", "grp", "metric", "value"), f"{folder}/report")


def _all_tests(g: DataFrame, o: DataFrame, names: DataFrame, k: int) -> list[DataFrame]:
    """Every numeric column of every test as rows, and the limits of each group's rate."""
    medians, pre_post = factor_medians(g), pre_post_medians(o)
    boundary = _boundary_test(ST.boundary_transitions(g, o, names, k, POOR, GOOD), [])
    by_factor = {"factor": "factor", "phase": "none", "grp": "none"}
    parts = [
        _long(ST.group_medians(g, o, names), "group_medians", by_factor | {"grp": "grp"}, ["n", "median"]),
        _long(ST.mood_median_test(g, names), "mood_median_test", by_factor,
              ["n_treatment", "n_control", "median", "chi2", "p"]),
        _long(ST.mann_whitney(g, names), "mann_whitney_test", by_factor, ["n_treatment", "n_control", "u", "z", "p"]),
        _long(ST.sign_test(o), "sign_test", {"factor": "all", "phase": "none", "grp": "ties"}, ["k", "n", "p"]),
        _long(medians, "factor_median_test", by_factor | {"phase": "phase"}, TEST_COLUMNS),
        _long(pre_post, "pre_post_median_test", {"factor": "all", "phase": "phase", "grp": "none"},
              ["n", "k_t", "k_c", *B.PROBABILITIES]),
        _long(boundary, "boundary_test", by_factor, TEST_COLUMNS),
        _intervals(_group_rows(medians, {"factor": "factor", "phase": "phase"}), "factor_median_test"),
        _intervals(_group_rows(pre_post.withColumns({"n_t": F.col("n"), "n_c": F.col("n")}),
                               {"factor": "all", "phase": "phase"}), "pre_post_median_test"),
        _intervals(_group_rows(boundary, {"factor": "factor", "phase": "none"}).where(
            (F.col("factor") != "all") | (F.col("grp") == "treatment")), "boundary_test"),
    ]
    return parts


# ---------------------------------------------------------------- resampling

SAMPLE_SIZES = [20, 40, 80, 160]
REPLICATES = 25
BOOTSTRAP_REPLICATES = 100
STUDY_SIZES = [20, 50, 100, 200, 500, 1000]
MEAN_REPLICATES = 5000
SEED = 20260907


def sample_size_curve(spark: SparkSession, base: str) -> DataFrame:
    """How the boundary test's P(D > 0) settles as the study grows, per factor."""
    return RSM.sample_size_curve(groups(spark, base), n_skills(spark, base), POOR, GOOD,
                                 SAMPLE_SIZES, REPLICATES, SEED, MARGIN)


def decision_stability(spark: SparkSession, base: str) -> DataFrame:
    """How stable the boundary test's P(D > 0) is under bootstrap resampling, per factor."""
    return RSM.decision_stability(groups(spark, base), n_skills(spark, base), POOR, GOOD,
                                  BOOTSTRAP_REPLICATES, SEED, MARGIN)


def study_size_for_means(spark: SparkSession, base: str) -> DataFrame:
    """How many people a study needs before a difference in mean score shows reliably, and how stable
    the finished study's own verdict is.  The histograms of P are written as a table."""
    folder = workspace.run_folder(spark, "study_size_for_means")
    sizes = workspace.materialize(
        MR.study_size(groups(spark, base), factor_names(spark, base), "post", STUDY_SIZES, MEAN_REPLICATES, SEED),
        f"{folder}/sizes")
    MR.histogram(sizes).write.mode("overwrite").parquet(f"{folder}/histograms")
    return sizes.drop("histogram")
