"""Whether people who leave an experiment could explain its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = ["n_started", "n_finished", "n_left", "n_good"]
MEANS = ["first_finished", "first_left"]
COLUMNS = ["grp", "n_started", "n_finished", "n_left", *MEANS, "n_good", "share_low", "share_high"]


def dropout_bias(grid: DataFrame, flags: DataFrame, n_skills: int, n_sessions: int, good: float) -> DataFrame:
    """Who starts, finishes and leaves in each group, and the bounds of the share that becomes good.

    ``grid`` has every participant's first tries; people without an answer are left out.  ``flags``
    says who is in the treatment group.  n_left counts leavers who answered the whole first session;
    first_finished and first_left compare how many questions finishers and they had right in it.
    share_low assumes that no leaver would have become good, share_high that all would.  The row
    'difference' holds treatment minus control, with the widest bounds that drop-out allows.
    Shares and means of nobody are null.
    """
    def cells(kind: str, session: int) -> Column:
        return F.count_if(F.col(kind) & (F.col("session") == session))

    people = grid.groupBy("participant_id").agg(
        F.count_if("answered").alias("answered"), cells("answered", 1).alias("first_answered"),
        cells("correct", 1).alias("first"), cells("correct", n_sessions).alias("last")
    ).where("answered > 0").join(flags, "participant_id")
    finished = F.col("answered") == n_skills * n_sessions
    left = ~finished & (F.col("first_answered") == n_skills)

    def both(name: str, of: Column) -> list[Column]:
        return [of.alias(f"{name}_t"), of.alias(f"{name}_c")]

    def group(s: str) -> list[Column]:
        own = F.col("flag") if s == "t" else ~F.col("flag")
        return [F.count_if(own).alias(f"n_started_{s}"), F.count_if(own & finished).alias(f"n_finished_{s}"),
                F.count_if(own & left).alias(f"n_left_{s}"),
                F.count_if(own & finished & (F.col("last") > good * n_skills)).alias(f"n_good_{s}"),
                F.avg(F.when(own & finished, F.col("first"))).alias(f"first_finished_{s}"),
                F.avg(F.when(own & left, F.col("first"))).alias(f"first_left_{s}")]

    def low(s: str) -> Column:
        return F.try_divide(F.col(f"n_good_{s}"), F.col(f"n_started_{s}"))

    def high(s: str) -> Column:
        return F.try_divide(F.col(f"n_good_{s}") + F.col(f"n_started_{s}") - F.col(f"n_finished_{s}"), F.col(f"n_started_{s}"))

    def row(grp: str, s: str) -> Column:
        return F.struct(F.lit(grp).alias("grp"), *[F.col(f"{c}_{s}").alias(c) for c in COUNTS + MEANS],
                        low(s).alias("share_low"), high(s).alias("share_high"))

    difference = F.struct(
        F.lit("difference").alias("grp"), *[F.lit(None).cast("bigint").alias(c) for c in COUNTS],
        *[(F.col(f"{c}_t") - F.col(f"{c}_c")).alias(c) for c in MEANS],
        (low("t") - high("c")).alias("share_low"), (high("t") - low("c")).alias("share_high"))
    return people.agg(*group("t"), *group("c")).select(
        F.inline(F.array(row("treatment", "t"), row("control", "c"), difference))).select(*COLUMNS)
