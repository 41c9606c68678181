"""First-try results: from attempt rows to the participant x skill x session grid.

Only the first try of each question counts.  A session asks one question per
skill, titled ``{skill}_Q{session}``.  The grid holds every participant, skill
and session; cells nobody answered are unanswered and incorrect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.ordering import first_key, first_values

GRID_COLUMNS = ["participant_id", "skill", "session", "answered", "correct", "first_ts"]


def module_skills(curriculum: DataFrame, module: str) -> DataFrame:
    """Skills of one module: skill, skill_pos, competency, competency_pos."""
    return curriculum.where(F.col("module") == module).select(
        "skill", "skill_pos", "competency", "competency_pos"
    )


def question_titles(skills: DataFrame, n_sessions: int, lower: bool = False) -> DataFrame:
    """One row per (skill, session) with the title that asks it.

    The curriculum is a fixed reference table (tens of skills), so this table
    has skills x sessions rows and is broadcast wherever it is joined.
    """
    q = skills.select(
        "skill", "skill_pos", F.explode(F.sequence(F.lit(1), F.lit(n_sessions))).alias("session")
    )
    title = F.concat(F.col("skill"), F.lit("_Q"), F.col("session").cast("string"))
    if lower:
        title = F.lower(title)
    return q.withColumn("title", title)


def resolve_questions(log: DataFrame, questions: DataFrame, title_col: str = "activity") -> DataFrame:
    """Attach (skill, session) to rows whose title names a question; drop the rest.

    The title must equal ``{skill}_Q{session}`` exactly; case matters.
    """
    q = questions.select(F.col("title").alias("_title"), "skill", "session")
    return log.join(q, log[title_col] == q["_title"], "inner").drop("_title")


def first_attempt_keys(resolved: DataFrame, key: str = "participant_id") -> DataFrame:
    """Per (participant, skill, session): the ordering key of the first try,
    ``first`` = struct(no_ts, ts, row_id, correct).

    The first try is the earliest row with ``attempt = 1`` by (ts, row_id), rows
    without a time last; a null ``correct`` counts as false.  The order is
    packed into one decimal together with ``correct``, so its minimum is all that
    is shuffled.  It runs as a hash aggregation with map-side combining: a
    participant with a huge share of the rows is reduced before the shuffle.
    Copies of a row change nothing.
    """
    packed = first_key(F.col("ts"), F.col("row_id"), F.col("correct"))
    firsts = resolved.where(F.col("attempt") == 1).groupBy(key, "skill", "session").agg(F.min(packed).alias("_k"))
    ts, row_id, correct = first_values("_k")
    return firsts.select(key, "skill", "session", F.struct(
        ts.isNull().alias("no_ts"), ts.alias("ts"), row_id.alias("row_id"), correct.alias("correct"),
    ).alias("first"))


def first_attempts(resolved: DataFrame, key: str = "participant_id") -> DataFrame:
    """Per (participant, skill, session): answered, correctness and time of the first try."""
    return first_attempt_keys(resolved, key).select(
        key, "skill", "session",
        F.lit(True).alias("answered"),
        F.col("first.correct").alias("correct"),
        F.col("first.ts").alias("first_ts"),
    )


def result_grid(people: DataFrame, questions: DataFrame, firsts: DataFrame,
                key: str = "participant_id") -> DataFrame:
    """Every person x question, with the first try where there is one.

    The question list is a small fixed table; it is folded into one array by a
    scalar subquery and exploded per person, so no join pairs the two sides.
    """
    qs = questions.agg(F.collect_list(F.struct("skill", "session")).alias("qs"))
    cells = people.select(key, F.explode(qs.scalar()).alias("q")).select(
        key, F.col("q.skill").alias("skill"), F.col("q.session").alias("session")
    )
    grid = cells.join(firsts, [key, "skill", "session"], "left")
    return grid.select(
        key, "skill", "session",
        F.coalesce(F.col("answered"), F.lit(False)).alias("answered"),
        F.coalesce(F.col("correct"), F.lit(False)).alias("correct"),
        F.col("first_ts"),
    )


def participant_progress(grid: DataFrame, n_cells: int, key: str = "participant_id") -> DataFrame:
    """Per participant: answered cells, started, finished, status, first/last first-try time."""
    agg = grid.groupBy(key).agg(
        F.count_if("answered").alias("n_answered"),
        F.min(F.when(F.col("answered"), F.col("first_ts"))).alias("first_ts"),
        F.max(F.when(F.col("answered"), F.col("first_ts"))).alias("last_ts"),
    )
    started = F.col("n_answered") > 0
    finished = F.col("n_answered") == n_cells
    return agg.select(
        key,
        F.col("n_answered").cast("bigint"),
        started.alias("started"),
        finished.alias("finished"),
        F.when(finished, "finished").when(started, "started").otherwise("not started").alias("status"),
        "first_ts", "last_ts",
    )


def skill_mastery(grid: DataFrame, key: str = "participant_id") -> DataFrame:
    """Per participant and skill: right at the first try in every session."""
    return grid.groupBy(key, "skill").agg(F.bool_and("correct").alias("mastered"))


def competency_scores(mastery: DataFrame, skills: DataFrame, key: str = "participant_id") -> DataFrame:
    """Mastered skills per participant and competency (every competency, zeros included)."""
    sk = skills.select("skill", "competency")
    sizes = skills.groupBy("competency").agg(F.count(F.lit(1)).alias("n_skills"))
    known = mastery.join(sk, "skill").groupBy(key, "competency").agg(
        F.count_if("mastered").alias("n_known")
    )
    return known.join(sizes, "competency").select(
        key, "competency", F.col("n_known").cast("bigint"), F.col("n_skills").cast("bigint")
    )


def last_wrong(grid: DataFrame, key: str = "participant_id") -> DataFrame:
    """Per participant and skill: the last session whose first try was not right, or 0."""
    return grid.groupBy(key, "skill").agg(
        F.coalesce(F.max(F.when(~F.col("correct"), F.col("session"))), F.lit(0)).cast("int").alias("last_wrong")
    )


def correct_onwards(lw: DataFrame, n_sessions: int, key: str = "participant_id") -> DataFrame:
    """Per participant and session s: skills right in s and in every later session.

    That is the number of skills whose last wrong session is before s.  One
    aggregation per participant yields all sessions at once.
    """
    sessions = list(range(1, n_sessions + 1))
    agg = lw.groupBy(key).agg(
        *[F.count_if(F.col("last_wrong") < s).cast("int").alias(f"s{s}") for s in sessions]
    )
    return agg.select(
        key,
        F.inline(F.array(*[F.struct(F.lit(s).alias("session"), F.col(f"s{s}").alias("score")) for s in sessions])),
    )


def session_profile(grid: DataFrame, key: str = "participant_id") -> DataFrame:
    """Answered and correct first tries per participant and session."""
    return grid.groupBy(key, "session").agg(
        F.count_if("answered").cast("bigint").alias("n_answered"),
        F.count_if("correct").cast("bigint").alias("n_correct"),
    )
