"""Scores, outcomes and rankings built on the correct-onwards scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_of(df: DataFrame, order_cols: list[str], out: str, by: list[str] | None = None) -> DataFrame:
    """Zero-based ascending dense rank of the tuple ``order_cols``, optionally within ``by``.

    Ranking the raw rows would put every row into one window partition.  The
    rank only depends on the distinct tuples, so those are ranked (their count
    is bounded by the value domain, e.g. (skills + 1) ^ sessions for scores) and
    joined back on the tuple.
    """
    by = by or []
    keys = by + order_cols
    distinct = df.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    w = Window.orderBy(*[f"_r_{c}" for c in order_cols])
    if by:
        w = w.partitionBy(*[f"_r_{c}" for c in by])
    ranked = distinct.withColumn(out, (F.dense_rank().over(w) - 1).cast("bigint"))
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = df.join(ranked, cond, "inner")
    return joined.select(*df.columns, out)


def pre_post_outcomes(scores: DataFrame, n_sessions: int, key: str = "participant_id") -> DataFrame:
    """Per participant: pre = score at session 1, post = score at the last session,
    rank = dense rank of (last session, ..., session 2), session 1 excluded.

    With one session every rank is 0.
    """
    sessions = list(range(1, n_sessions + 1))
    wide = scores.groupBy(key).agg(
        *[F.max(F.when(F.col("session") == s, F.col("score"))).alias(f"s{s}") for s in sessions]
    )
    order = [f"s{s}" for s in reversed(sessions) if s >= 2]
    if not order:
        ranked = wide.withColumn("rank", F.lit(0).cast("bigint"))
    else:
        ranked = dense_rank_of(wide, order, "rank")
    return ranked.select(
        key,
        F.col("s1").cast("int").alias("pre"),
        F.col(f"s{n_sessions}").cast("int").alias("post"),
        "rank",
    )


def session_ranks(scores: DataFrame, n_sessions: int, key: str = "participant_id") -> DataFrame:
    """Per participant and session 2..n: dense rank of that session's score, and the
    overall rank of (score n, ..., score 2)."""
    sessions = list(range(1, n_sessions + 1))
    wide = scores.groupBy(key).agg(
        *[F.max(F.when(F.col("session") == s, F.col("score"))).alias(f"s{s}") for s in sessions]
    )
    order = [f"s{s}" for s in reversed(sessions) if s >= 2]
    overall = dense_rank_of(wide, order, "overall") if order else wide.withColumn("overall", F.lit(0).cast("bigint"))
    later = scores.where(F.col("session") >= 2)
    per_session = dense_rank_of(later, ["score"], "session_rank", by=["session"])
    return per_session.join(overall.select(key, "overall"), key).select(
        key, F.col("session").cast("int"), "session_rank", "overall"
    )


def ordinal_rank(df: DataFrame, cols: list[str], key: str = "participant_id") -> DataFrame:
    """Zero-based dense rank of several columns on one shared scale.

    The distinct values of all ``cols`` together are ranked once and each
    column is looked up in that ranking.
    """
    values = df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("v")).distinct()
    ranks = values.withColumn("r", (F.dense_rank().over(Window.orderBy("v")) - 1).cast("bigint"))
    out = df.select(key, *cols)
    for c in cols:
        r = ranks.select(F.col("v").alias(f"_{c}_v"), F.col("r").alias(f"{c}_rank"))
        out = out.join(r, F.col(c).eqNullSafe(F.col(f"_{c}_v")), "left").drop(f"_{c}_v")
    return out.select(key, *[f"{c}_rank" for c in cols])
