"""Daily first-try counts per arm, maintained while the answer log arrives.

Late rows are welcome: a row that arrives late but carries an earlier time
replaces a cell's first try, and the counts of both days change.  Repeated
export rows change nothing.

Two streams follow each other.  The first reduces every micro-batch of the log to
the first try of each person, arm and question, with partial aggregation before
the shuffle, so a shared account with a large part of the log leaves few rows.
The second merges these rows into the state; merging one twice changes nothing.

The state lives in Structured Streaming's state store, keyed by participant:
the first-try key of each of the person's cells (at most one per question)
and the arms the person has appeared in.  Each micro-batch updates the state
of the people it touches and emits the change of their contribution to the
(arm, day) counts as signed deltas, in update mode.  The sink adds the deltas
to the daily table, which has one row per arm and day.  A micro-batch
therefore costs the size of the batch and of the daily table, never the size
of all earlier input.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortlab.functions.ordering import time_then_id
from cohortlab.functions.text import strip
from cohortlab.functions.times import parse_export_time
from cohortlab.streaming.snapshots import read_all, read_version, reduced_stream

STATE_SCHEMA = "arms string, cells string"
FIRSTS_SCHEMA = "participant_id string, arm string, cell string, ts string, row_id bigint, correct boolean"
DELTA_SCHEMA = "arm string, day date, d_first_tries bigint, d_correct bigint"
DAILY_SCHEMA = "arm string, day date, n_first_tries bigint, n_correct bigint"


def _contributions(arms: set, cells: dict) -> Counter:
    """(arm, day) -> [first tries, correct] of one person; day is None without a time."""
    out = Counter()
    for arm in arms:
        for no_ts, ts, _, correct in cells.values():
            day = None if no_ts else ts[:10]
            out[(arm, day, "n")] += 1
            out[(arm, day, "c")] += int(correct)
    return out


def _batch_firsts(pdf: pd.DataFrame) -> dict:
    """Cell -> first-try key (no_ts, ts text, row_id, correct) among the rows of one batch.

    Only first attempts at a question carry a ``cell``; ``ts`` is fixed-width
    text, so text order is time order.  Most people have few rows, for which plain
    values are much faster than sorting a table.
    """
    firsts = {}
    for cell, ts, row_id, correct in zip(*(pdf[c].tolist() for c in ("cell", "ts", "row_id", "correct"))):
        if isinstance(cell, str):
            timed = isinstance(ts, str)
            first = (not timed, ts if timed else "", int(row_id), bool(correct))
            if cell not in firsts or first < firsts[cell]:
                firsts[cell] = first
    return firsts


def update_person(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge one person's new rows into their state and emit the change of their counts."""
    if state.exists:
        arms_text, cells_text = state.get
        arms = set(json.loads(arms_text))
        cells = {k: tuple(v) for k, v in json.loads(cells_text).items()}
    else:
        arms, cells = set(), {}
    before = _contributions(arms, cells)
    for pdf in batches:
        arms.update(a for a in pdf["arm"].tolist() if isinstance(a, str))
        for cell, first in _batch_firsts(pdf).items():
            if cell not in cells or first < cells[cell]:
                cells[cell] = first
    state.update((json.dumps(sorted(arms)), json.dumps(cells)))
    after = _contributions(arms, cells)
    change = Counter(after)
    change.subtract(before)
    pairs = {(arm, day) for arm, day, _ in change if change[(arm, day, "n")] or change[(arm, day, "c")]}
    if pairs:
        yield pd.DataFrame({
            "arm": [a for a, _ in pairs],
            "day": [None if d is None else date.fromisoformat(d) for _, d in pairs],
            "d_first_tries": [change[(a, d, "n")] for a, d in pairs],
            "d_correct": [change[(a, d, "c")] for a, d in pairs],
        })


def _same_key(left: DataFrame, right: DataFrame) -> F.Column:
    return (left["arm"] == right["arm"]) & left["day"].eqNullSafe(right["day"])


def typed_answers(source: DataFrame, questions: DataFrame) -> DataFrame:
    """Answers with their time and, for first attempts at a question, its cell."""
    q = questions.select(F.col("title").alias("activity"), F.concat_ws("|", "skill", "session").alias("cell"))
    return source.select(
        F.lower(strip("student_id")).alias("participant_id"), "arm",
        F.col("entry_id").cast("bigint").alias("row_id"),
        parse_export_time("date_created").alias("ts"),
        F.col("activity_title").alias("activity"),
        F.col("attempt_number").cast("int").alias("attempt"),
        F.coalesce(F.col("correct").cast("boolean"), F.lit(False)).alias("correct"),
    ).join(q, "activity", "left").withColumn("cell", F.when(F.col("attempt") == 1, F.col("cell")))


def first_tries(answers: DataFrame) -> DataFrame:
    """The first try of each person, arm and cell; rows without a cell tell who appears in an arm."""
    order = time_then_id(F.col("ts"), F.col("row_id"))
    firsts = answers.groupBy("participant_id", "arm", "cell").agg(
        *[F.min_by(c, order).alias(c) for c in ("ts", "row_id", "correct")])
    return firsts.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def run(spark: SparkSession, source: DataFrame, questions: DataFrame, state: str) -> DataFrame:
    """Process everything available from ``source`` (a streaming answer log) and
    return the final daily table.

    Folders under ``state``: ``reduced`` (first tries of each micro-batch),
    ``checkpoint`` (stream progress and the keyed state), ``daily/epoch=N`` (the
    daily table after batch N) and ``updates/epoch=N`` (the rows of the daily table
    that batch N changed, with zero counts for a day that lost its last first try).
    """
    firsts = reduced_stream(typed_answers(source, questions), first_tries, FIRSTS_SCHEMA, state)
    deltas = firsts.groupBy("participant_id").applyInPandasWithState(
        update_person, DELTA_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)

    def fold(batch: DataFrame, epoch: int) -> None:
        s = batch.sparkSession
        before = read_version(s, f"{state}/daily/epoch={epoch - 1}", DAILY_SCHEMA)
        add = batch.groupBy("arm", "day").agg(
            F.sum("d_first_tries").alias("a"), F.sum("d_correct").alias("b"))
        merged = before.join(add, _same_key(before, add), "full").select(
            F.coalesce(before["arm"], add["arm"]).alias("arm"),
            F.coalesce(before["day"], add["day"]).alias("day"),
            (F.coalesce(before["n_first_tries"], F.lit(0)) + F.coalesce(add["a"], F.lit(0))).cast("bigint")
            .alias("n_first_tries"),
            (F.coalesce(before["n_correct"], F.lit(0)) + F.coalesce(add["b"], F.lit(0))).cast("bigint")
            .alias("n_correct"),
            add["a"].isNotNull().alias("_touched"),
        )
        merged.write.mode("overwrite").parquet(f"{state}/merged/epoch={epoch}")
        merged = s.read.parquet(f"{state}/merged/epoch={epoch}")
        merged.where("_touched").drop("_touched").write.mode("overwrite").parquet(f"{state}/updates/epoch={epoch}")
        merged.where(F.col("n_first_tries") > 0).drop("_touched") \
            .write.mode("overwrite").parquet(f"{state}/daily/epoch={epoch}")

    deltas.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", f"{state}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return latest(spark, state)


def daily_counts(cells: DataFrame, members: DataFrame) -> DataFrame:
    """The daily table computed at once from first-try keys and arm membership."""
    answered = cells.select(
        "participant_id", F.to_date("first.ts").alias("day"), F.col("first.correct").alias("correct"))
    return answered.join(members, "participant_id").groupBy("arm", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_first_tries"),
        F.count_if("correct").cast("bigint").alias("n_correct"),
    )


def latest(spark: SparkSession, state: str) -> DataFrame:
    """The daily table after the last processed batch."""
    epochs = read_all(spark, f"{state}/daily", DAILY_SCHEMA + ", epoch bigint")
    last = epochs.agg(F.max("epoch")).scalar()
    return epochs.where(F.col("epoch") == last).select("arm", "day", "n_first_tries", "n_correct")
