"""Who belongs where: arms, participant lists, flags and finishers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arm_membership(attempts: DataFrame) -> DataFrame:
    """Distinct (arm, participant_id); a person may belong to both arms."""
    return attempts.select("arm", "participant_id").distinct()


def participants(attempts: DataFrame) -> DataFrame:
    """Distinct participant ids of a log."""
    return attempts.select("participant_id").distinct()


def filter_scope(attempts: DataFrame, start=None, end=None, section: str | None = None) -> DataFrame:
    """Rows inside a section and the open window ``start < ts < end``.

    Both ends are strict; rows without a time are out whenever a bound is given.
    """
    cond = F.lit(True)
    if section is not None:
        cond = cond & (F.col("section") == section)
    if start is not None:
        cond = cond & (F.col("ts") > F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (F.col("ts") < F.lit(end).cast("timestamp"))
    return attempts.where(cond)


def flag_membership(people: DataFrame, membership: DataFrame, arm: str) -> DataFrame:
    """Flag per person: true when the person appears in ``arm``, even if also elsewhere."""
    inside = membership.where(F.col("arm") == arm).select("participant_id").distinct() \
        .withColumn("_in", F.lit(True))
    return people.select("participant_id").join(inside, "participant_id", "left").select(
        "participant_id", F.coalesce(F.col("_in"), F.lit(False)).alias("flag")
    )


def finishers_only(df: DataFrame, progress: DataFrame, key: str = "participant_id") -> DataFrame:
    """Rows of people who answered every question (semi-join)."""
    done = progress.where(F.col("finished")).select(key)
    return df.join(done, key, "left_semi")


def arm_finishers(membership: DataFrame, progress: DataFrame) -> DataFrame:
    """Each arm's members who finished, with the arm's number of finishers."""
    members = finishers_only(membership, progress)
    sizes = members.groupBy("arm").agg(F.count(F.lit(1)).alias("n_finishers"))
    return members.join(sizes, "arm").select("arm", "participant_id", F.col("n_finishers").cast("bigint"))
