"""Saved per-participant result matrices: ``results[session][skill]`` booleans.

Each file holds one participant's first tries by session, then skill in
curriculum order, and optionally the ``has_answered`` matrix of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FILE_COLUMNS = ["participant_id", "finished", "n_sessions", "n_skills", "results", "has_answered"]


def settle_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One file per participant.

    A participant saved several times keeps the file when all copies are
    identical; when copies differ the participant is left out and listed in
    the second result.  The smallest and largest copy are found in one
    partial aggregation, so a participant with many copies costs no more
    than one with two.
    """
    content = F.struct(*[F.col(c) for c in FILE_COLUMNS if c != "participant_id"])
    per = files.groupBy("participant_id").agg(
        F.min(content).alias("lo"), F.max(content).alias("hi"), F.count(F.lit(1)).alias("copies")
    )
    same = F.col("lo").eqNullSafe(F.col("hi"))
    kept = per.where(same).select("participant_id", "lo.*")
    conflicts = per.where(~same).select("participant_id", "copies")
    return kept, conflicts


def cells(files: DataFrame, skills: DataFrame) -> DataFrame:
    """One row per (participant, session, skill) cell; positions beyond the
    curriculum are left out.  ``answered`` is null when the file has no
    answered matrix."""
    by_session = files.select(
        "participant_id", "has_answered", F.posexplode("results").alias("i", "row")
    )
    by_cell = by_session.select(
        "participant_id",
        (F.col("i") + 1).cast("int").alias("session"),
        F.posexplode("row").alias("j", "correct"),
        F.get("has_answered", F.col("i")).alias("answered_row"),
    ).select(
        "participant_id", "session", "j", "correct",
        F.get("answered_row", F.col("j")).alias("answered"),
    )
    sk = skills.select(F.col("skill_pos").alias("j"), "skill")
    return by_cell.join(sk, "j").select("participant_id", "session", "skill", "correct", "answered")


def grid_to_matrices(grid: DataFrame, skills: DataFrame, n_sessions: int, key: str = "participant_id") -> DataFrame:
    """Per participant: answered and correct matrices (sessions 1..n, skills in
    curriculum order) and whether every cell is answered.

    Each participant's cells (sessions x skills, a fixed small number) are
    gathered once; no group grows with the data.
    """
    sk = skills.select("skill", "skill_pos")
    n_sk = skills.count()
    per = grid.join(sk, "skill").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("session", "skill_pos", "answered", "correct"))).alias("cells")
    )
    sessions = F.sequence(F.lit(1), F.lit(n_sessions))

    def matrix(field):
        return F.transform(sessions, lambda s: F.transform(
            F.filter("cells", lambda c: c["session"] == s), lambda c: c[field]))

    return per.select(
        key,
        F.forall("cells", lambda c: c["answered"]).alias("finished"),
        F.lit(n_sessions).cast("int").alias("n_sessions"),
        F.lit(n_sk).cast("int").alias("n_skills"),
        matrix("answered").alias("answered"),
        matrix("correct").alias("correct"),
    )
