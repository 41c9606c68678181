"""Descriptive reports over the first-try grid and participant progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def completion_funnel(progress: DataFrame) -> DataFrame:
    """One row: enrolled, started (finishers included) and finished."""
    return progress.agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolled"),
        F.count_if("started").cast("bigint").alias("started"),
        F.count_if("finished").cast("bigint").alias("finished"),
    )


def competency_histogram(scores: DataFrame, threshold: float = 4 / 6) -> DataFrame:
    """People at each competency score 0..k, zero-filled, with a low-score flag.

    ``low`` is true when score / k <= threshold.  The score axis comes from each
    competency's size, so scores nobody reached still get a row.  The people's
    scores are read once; what follows has a row per competency and score.
    """
    counts = scores.groupBy("competency", "n_skills", F.col("n_known").cast("int").alias("score")).agg(
        F.count(F.lit(1)).alias("n_people")
    )
    reached = counts.groupBy("competency", "n_skills").agg(
        F.map_from_entries(F.collect_list(F.struct("score", "n_people"))).alias("people"))
    axis = reached.select("*", F.explode(F.sequence(F.lit(0), F.col("n_skills").cast("int"))).alias("score"))
    return axis.select(
        "competency",
        F.col("score").cast("int"),
        F.coalesce(F.try_element_at("people", "score"), F.lit(0)).cast("bigint").alias("n_people"),
        (F.col("score") / F.col("n_skills") <= F.lit(float(threshold))).alias("low"),
    )


def skill_mastery_counts(mastery: DataFrame, skills: DataFrame) -> DataFrame:
    """People who mastered each skill, with the skill's competency."""
    counts = mastery.groupBy("skill").agg(
        F.count_if("mastered").cast("bigint").alias("n_mastered"),
        F.count(F.lit(1)).cast("bigint").alias("n_people"),
    )
    return skills.select("skill", "competency").join(counts, "skill", "left").select(
        "competency", "skill",
        F.coalesce("n_mastered", F.lit(0)).cast("bigint").alias("n_mastered"),
        F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people"),
    )


def performance_cohorts(grid: DataFrame, membership: DataFrame, sessions: list[int], n_skills: int) -> DataFrame:
    """Per arm and session: members and four overlapping groups.

    none answered, all answered, all answered and all wrong, all right; plus
    arm members that are absent from the grid.
    """
    per = grid.where(F.col("session").isin(*sessions)).groupBy("participant_id", "session").agg(
        F.count_if("answered").alias("n_ans"),
        F.count_if("correct").alias("n_cor"),
    )
    joined = membership.join(per, "participant_id")
    counts = joined.groupBy("arm", "session").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("n_ans") == 0).alias("none_answered"),
        F.count_if(F.col("n_ans") == n_skills).alias("all_answered"),
        F.count_if((F.col("n_ans") == n_skills) & (F.col("n_cor") == 0)).alias("all_wrong"),
        F.count_if(F.col("n_cor") == n_skills).alias("all_right"),
    )
    in_grid = grid.select("participant_id").distinct()
    missing = membership.join(in_grid, "participant_id", "left_anti").groupBy("arm").agg(
        F.count(F.lit(1)).alias("missing")
    )
    axis = membership.select("arm").distinct().select(
        "arm", F.explode(F.array(*[F.lit(s) for s in sessions])).alias("session")
    )
    cols = ["members", "none_answered", "all_answered", "all_wrong", "all_right"]
    return axis.join(counts, ["arm", "session"], "left").join(missing, "arm", "left").select(
        "arm", F.col("session").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
        F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing"),
    )


def cumulative_answers(grid: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Running number of first tries at each distinct time, for the whole cohort
    or per group of ``by`` (such as each participant or each arm).

    A running sum over one global order would run in a single task.  Counts are
    first reduced to distinct times, summed per day, and the day totals are
    turned into offsets (one row per day and group); each day's running sum
    then runs in its own window partition and adds the offset of the days before.
    """
    by = list(by or [])
    at = grid.where(F.col("answered") & F.col("first_ts").isNotNull()).groupBy(
        *by, F.col("first_ts").alias("ts")
    ).agg(F.count(F.lit(1)).alias("n_at")).withColumn("day", F.to_date("ts"))
    days = at.groupBy(*by, "day").agg(F.sum("n_at").alias("day_total"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*by, "day", F.sum("day_total").over(before.partitionBy(*by) if by else before).alias("before"))
    within = at.withColumn(
        "running",
        F.sum("n_at").over(Window.partitionBy(*by, "day").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)),
    )
    return within.join(offsets, [*by, "day"]).select(
        *by, "ts",
        F.col("n_at").cast("bigint"),
        (F.coalesce(F.col("before"), F.lit(0)) + F.col("running")).cast("bigint").alias("cumulative"),
    )


def infer_session_count(attempts: DataFrame, skills: DataFrame) -> DataFrame:
    """Longest unbroken run of sessions 1, 2, ... over the titles of any skill.

    Sessions 1, 2 and 4 give 2; a skill without session 1 gives 0.
    """
    parsed = attempts.select(
        F.regexp_extract("activity", r"^(.+)_Q([1-9][0-9]*)$", 1).alias("skill"),
        F.regexp_extract("activity", r"^(.+)_Q([1-9][0-9]*)$", 2).alias("n"),
    ).where(F.col("n") != "")
    # Titles of other pages may end in numbers of any length.
    known = parsed.join(skills.select("skill"), "skill", "left_semi").select(
        "skill", F.col("n").try_cast("bigint").alias("n")).dropna().distinct()
    ranked = known.withColumn("rn", F.row_number().over(Window.partitionBy("skill").orderBy("n")))
    runs = ranked.groupBy("skill").agg(F.count_if(F.col("n") == F.col("rn")).alias("run"))
    return runs.agg(F.coalesce(F.max("run"), F.lit(0)).cast("int").alias("n_sessions"))


def poor_to_good(outcomes: DataFrame, progress: DataFrame, membership: DataFrame,
                 n_skills: int, poor: float, good: float) -> DataFrame:
    """Per arm: members, finishers, finishers initially poor, and those moved to good.

    Limits are strict and computed in doubles: poor means pre < poor * skills,
    good means post > good * skills.
    """
    poor_limit = F.lit(float(poor)) * F.lit(n_skills)
    good_limit = F.lit(float(good)) * F.lit(n_skills)
    people = membership.join(progress.select("participant_id", "finished"), "participant_id", "left") \
        .join(outcomes.select("participant_id", "pre", "post"), "participant_id", "left")
    fin = F.coalesce(F.col("finished"), F.lit(False))
    is_poor = fin & (F.col("pre") < poor_limit)
    agg = people.groupBy("arm").agg(
        F.count(F.lit(1)).cast("bigint").alias("participants"),
        F.count_if(fin).cast("bigint").alias("finishers"),
        F.count_if(is_poor).cast("bigint").alias("initially_poor"),
        F.count_if(is_poor & (F.col("post") > good_limit)).cast("bigint").alias("moved_to_good"),
    )
    return agg.withColumn("share", F.try_divide(F.col("moved_to_good"), F.nullif(F.col("initially_poor"), F.lit(0))).cast("double"))


def skill_difficulty(grid: DataFrame, membership: DataFrame) -> DataFrame:
    """Item analysis per arm, skill and session.

    n_members counts the arm's people, n_answered those with a first try,
    n_correct those right first time, and share_correct = n_correct /
    n_answered (null when nobody answered).  A low share marks a hard
    question; few answers mark one that people do not reach.  The grid holds
    a fixed number of cells per person, so the grouping is a plain partial
    aggregation with no hot key.
    """
    g = grid.join(membership.select("arm", "participant_id"), "participant_id")
    counts = g.groupBy("arm", "skill", "session").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_members"),
        F.count_if("answered").cast("bigint").alias("n_answered"),
        F.count_if(F.col("answered") & F.col("correct")).cast("bigint").alias("n_correct"),
    )
    return counts.withColumn(
        "share_correct", F.try_divide(F.col("n_correct").cast("double"), F.nullif(F.col("n_answered"), F.lit(0))))


def learning_and_forgetting(grid: DataFrame, membership: DataFrame, skills: DataFrame, n_sessions: int) -> DataFrame:
    """Per arm, skill and session s: how first tries change from session s to s + 1.

    Only people who answered both count.  learned_share is the part of those wrong at first who
    turned right, forgotten_share the part of those right at first who turned wrong.
    """
    kinds = {"learned": (False, True), "forgotten": (True, False), "stayed_right": (True, True), "stayed_wrong": (False, False)}
    wide = grid.where("answered").groupBy("participant_id", "skill").agg(
        *[F.bool_or(F.when(F.col("session") == s, F.col("correct"))).alias(f"s{s}") for s in range(1, n_sessions + 1)])
    steps = wide.select("participant_id", "skill", F.inline(F.array(*[
        F.struct(F.lit(s).alias("session"), F.col(f"s{s}").alias("first"), F.col(f"s{s + 1}").alias("second"))
        for s in range(1, n_sessions)]))).dropna(subset=["first", "second"])
    key = ["arm", "skill", "session"]
    counts = steps.join(membership, "participant_id").groupBy(*key).agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if((F.col("first") == a) & (F.col("second") == b)).alias(k) for k, (a, b) in kinds.items()])
    names = skills.agg(F.collect_set("skill")).scalar()
    axis = membership.select("arm").distinct().select("arm", F.explode(names).alias("skill")) \
        .select("arm", "skill", F.explode(F.sequence(F.lit(1), F.lit(n_sessions - 1))).alias("session"))
    full = axis.join(counts, key, "left").select(
        "arm", "skill", F.col("session").cast("int"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", *kinds)])

    def share(part: str, rest: str) -> F.Column:
        return F.try_divide(F.col(part).cast("double"), F.nullif(F.col(part) + F.col(rest), F.lit(0)).cast("double"))

    return full.withColumns({"learned_share": share("learned", "stayed_wrong"), "forgotten_share": share("forgotten", "stayed_right")})


def completion_curve(progress: DataFrame, arms: DataFrame, until: Column) -> DataFrame:
    """Per arm, the share of people who have finished by each day after their first answer.

    People still under way count as long as they have been watched, up to the time ``until``; after
    that they say nothing about later days (the product-limit estimate).  One row for each day on
    which somebody finished: at_risk people whose time is at least that long, n_finished and
    share_finished.  Days are whole ones of 24 hours.
    """
    end = F.when(F.col("finished"), F.col("last_ts")).otherwise(until)
    days = F.floor((F.unix_seconds(end) - F.unix_seconds("first_ts")) / 86_400).cast("int")
    people = progress.where(F.col("first_ts").isNotNull()).select("participant_id", days.alias("day"), "finished")
    counts = people.join(arms, "participant_id").groupBy("arm", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("finished").cast("bigint").alias("n_finished"))
    # From here on there is one row for each arm and day.
    later = Window.partitionBy("arm").orderBy(F.desc("day"))
    finishing = counts.withColumn("at_risk", F.sum("n").over(later)).where("n_finished > 0")
    left = F.product(1 - F.col("n_finished") / F.col("at_risk")).over(Window.partitionBy("arm").orderBy("day"))
    return finishing.select("arm", "day", "at_risk", "n_finished", (1 - left).alias("share_finished"))
