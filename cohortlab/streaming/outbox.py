"""Feedback delivery outbox, fed by tutor logs as they arrive.

New logs are first reduced to one row per account and question, so a shared
account with many logs leaves few rows.  The stream's keyed state holds, per
account, the first answer batch of each feedback question (time and whether
all its answers were right) and whether the account has finished.  When an
account's last question arrives, its cells are emitted once, and the sink
stores the feedback composed from them in ``feedback``.

Each call then makes one delivery run, whether or not new logs came.  It takes
everyone with stored feedback who is neither in the delivery ledger nor in an
earlier run and who has a platform user by now.  People without one wait, and
get their feedback in the first run after their user appears.

The outbox is partitioned by run id: ``outbox/run_id=K`` is run K's list, the
whole folder is the cumulative list, and ``ledger/run_id=K`` holds the new
ledger rows.  A run that stops halfway leaves nobody out and nobody in twice:
the next one continues with those who aren't in the outbox, and enters in the
ledger whoever is missing there.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlab.functions.ordering import time_then_flag
from cohortlab.operators import delivery as DL
from cohortlab.operators import results as RS
from cohortlab.sources.tutor_logs import messages
from cohortlab.streaming.snapshots import read_all, reduced_stream

STATE_SCHEMA = "cells string, done boolean"
FIRSTS_SCHEMA = "account_id string, cell string, ts string, correct boolean"
FINISHED_SCHEMA = "account_id string, skill string, session int, correct boolean"
FEEDBACK_SCHEMA = "account_id string, text string"
OUTBOX_SCHEMA = "account_id string, platform_user_id bigint, run_date date, text string, run_id bigint"
LEDGER_SCHEMA = "participant_id string, run_date date, run_id bigint"


def first_batches(answers: DataFrame) -> DataFrame:
    """Per account and cell, the earliest time as text and whether all answers at that time are right."""
    order = time_then_flag(F.col("ts"), F.col("correct"))
    firsts = answers.groupBy("account_id", "cell").agg(*[F.min_by(c, order).alias(c) for c in ("ts", "correct")])
    return firsts.withColumn("ts", F.coalesce(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit("~")))


def merge_cells(cells: dict, pdf: pd.DataFrame) -> None:
    """Fold answers into cell -> [earliest time text, all answers at that time right]."""
    for cell, group in pdf.groupby("cell", sort=False):
        first = group["ts"].min()
        right = bool(group.loc[group["ts"] == first, "correct"].all())
        old = cells.get(cell)
        if old is None or first < old[0]:
            cells[cell] = [first, right]
        elif first == old[0]:
            cells[cell] = [first, old[1] and right]


def finishing_accounts(n_cells: int):
    """State function: emit an account's cells once, when all ``n_cells`` are answered."""
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        cells_text, done = state.get if state.exists else ("{}", False)
        if done:
            for _ in batches:
                pass
            return
        cells = json.loads(cells_text)
        for pdf in batches:
            merge_cells(cells, pdf[pdf["cell"].notna() & pdf["correct"].notna()])
        if len(cells) == n_cells:
            state.update(("{}", True))
            yield pd.DataFrame({
                "account_id": [key[0]] * n_cells,
                "skill": [c.rsplit("|", 1)[0] for c in cells],
                "session": [int(c.rsplit("|", 1)[1]) for c in cells],
                "correct": [v[1] for v in cells.values()],
            })
        else:
            state.update((json.dumps(cells), False))
    return update


def run(spark: SparkSession, source: DataFrame, questions: DataFrame, skills: DataFrame,
        templates: DataFrame, ledger: DataFrame, users: DataFrame, state: str) -> DataFrame:
    """Process all available tutor logs, make one delivery run, and return every outbox row.

    ``questions`` are the feedback questions (title_lower, skill, session).
    """
    n_cells = questions.count()
    q = questions.select(F.col("title_lower").alias("problem"), "skill", "session")
    answers = messages(source).where(F.col("correct").isNotNull()).join(q, "problem").select(
        "account_id", F.concat_ws("|", "skill", "session").alias("cell"), "ts", "correct")
    finished = reduced_stream(answers, first_batches, FIRSTS_SCHEMA, state).groupBy("account_id").applyInPandasWithState(
        finishing_accounts(n_cells), FINISHED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def compose(batch: DataFrame, epoch: int) -> None:
        scores = RS.competency_scores(RS.skill_mastery(batch, key="account_id"), skills, key="account_id")
        # A replayed batch rewrites its own folder and nothing else.
        DL.compose_feedback(scores, skills, templates).write.mode("overwrite").parquet(f"{state}/feedback/batch={epoch}")

    finished.writeStream.outputMode("append").foreachBatch(compose).option("checkpointLocation", f"{state}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    deliver(spark, ledger, users, state)
    return outbox(spark, state)


def deliver(spark: SparkSession, ledger: DataFrame, users: DataFrame, state: str) -> None:
    """One delivery run: append everyone who can get feedback and hasn't to the outbox and the ledger.

    Run ids continue after the largest one so far.  A run without recipients leaves no list.
    """
    feedback = read_all(spark, f"{state}/feedback", FEEDBACK_SCHEMA)
    before = outbox(spark, state)
    sent = ledger.select("participant_id").unionByName(before.select(F.col("account_id").alias("participant_id")))
    last = ledger.select("run_id").unionByName(before.select("run_id")).agg(F.max("run_id")).first()[0] or 0
    pending = DL.pending_deliveries(feedback, sent, users).where("mapped")
    pending.join(feedback, "account_id").select(
        "account_id", "platform_user_id", F.current_date().alias("run_date"), "text",
        F.lit(last + 1).cast("bigint").alias("run_id")
    ).write.mode("append").partitionBy("run_id").parquet(f"{state}/outbox")
    entered = read_all(spark, f"{state}/ledger", LEDGER_SCHEMA).select("participant_id")
    outbox(spark, state).withColumnRenamed("account_id", "participant_id").join(entered, "participant_id", "left_anti") \
        .select("participant_id", "run_date", "run_id").write.mode("append").partitionBy("run_id").parquet(f"{state}/ledger")


def outbox(spark: SparkSession, state: str) -> DataFrame:
    """The cumulative outbox (every run), with run ids."""
    return read_all(spark, f"{state}/outbox", OUTBOX_SCHEMA)
