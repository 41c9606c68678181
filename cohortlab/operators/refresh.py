"""First-try results that are kept up to date as exports of the answer log arrive.

Each export is read once.  Everything kept is append-only and split by export:

* ``entries``: ids of rows that no earlier export held;
* ``people``: participants that no earlier export held;
* ``firsts``: first tries that the export added or replaced by earlier ones;
* ``exports``: one row for each export taken in, with what it changed.

The record in ``exports`` is written last and only recorded exports count, so one that
stopped halfway is simply taken in again.  Exports are taken in one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.operators import membership, results
from cohortlab.sources.attempt_log import normalise_attempts
from cohortlab.streaming.snapshots import read_all

CELL = ["participant_id", "skill", "session"]
_FIRST = "first struct<no_ts:boolean,ts:timestamp,row_id:bigint,correct:boolean>"
_TABLES = {
    "entries": "row_id bigint",
    "people": "participant_id string",
    "firsts": f"participant_id string, skill string, session int, {_FIRST}, before {_FIRST.split(' ', 1)[1]}",
}
_RECORD = "n_rows bigint, n_new bigint, n_new_people bigint, n_added bigint, n_changed bigint"


def exports(spark: SparkSession, state: str) -> DataFrame:
    """The exports taken in so far, and what each one changed."""
    return read_all(spark, f"{state}/exports", f"{_RECORD}, export bigint")


def _recorded(spark: SparkSession, state: str) -> list[int]:
    """The numbers of the exports taken in: one each, so that Spark reads only their folders."""
    return [r["export"] for r in exports(spark, state).select("export").collect()]


def _kept(spark: SparkSession, state: str, name: str, recorded: list[int]) -> DataFrame:
    return read_all(spark, f"{state}/{name}", f"{_TABLES[name]}, export bigint").where(F.col("export").isin(recorded)).drop("export")


def _unseen(rows: DataFrame, earlier: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ``rows`` that aren't among the earlier ones.  Those are first narrowed to the new keys,
    which Spark can broadcast when the export is small."""
    own = rows.select(*keys).distinct()
    return own.join(earlier.join(own, keys, "left_semi"), keys, "left_anti")


def _earliest(firsts: DataFrame) -> DataFrame:
    """The one first try of every cell."""
    order = F.struct("first.no_ts", "first.ts", "first.row_id")
    return firsts.groupBy(*CELL).agg(F.min_by("first", order).alias("first"))


def take_in(raw: DataFrame, export: int, questions: DataFrame, state: str) -> None:
    """Bring the results in ``state`` up to date with one more export of the answer log.

    An export that was taken in before changes nothing.  So do rows that an earlier export held.
    """
    spark = raw.sparkSession
    recorded = _recorded(spark, state)
    if export in recorded:
        return

    def write(df: DataFrame, name: str) -> DataFrame:
        return workspace.materialize(df, f"{state}/{name}/export={export}")

    narrow = normalise_attempts(raw).select("row_id", "participant_id", "ts", "activity", "attempt", "correct")
    arrived = write(narrow, "arrived")
    entries = write(_unseen(arrived, _kept(spark, state, "entries", recorded), ["row_id"]), "entries")
    people = write(_unseen(membership.participants(arrived), _kept(spark, state, "people", recorded), ["participant_id"]), "people")
    found = results.first_attempt_keys(results.resolve_questions(arrived, questions))
    known = _earliest(_kept(spark, state, "firsts", recorded).join(found.select(*CELL), CELL, "left_semi"))
    both = found.join(known.withColumnRenamed("first", "before"), CELL, "left")
    earlier = F.struct("first.no_ts", "first.ts", "first.row_id") < F.struct("before.no_ts", "before.ts", "before.row_id")
    firsts = write(both.where(F.col("before").isNull() | earlier), "firsts")

    def differs(field: str) -> Column:
        return ~F.col(f"first.{field}").eqNullSafe(F.col(f"before.{field}"))

    changed = F.col("before").isNotNull() & (differs("ts") | differs("correct"))
    counts = firsts.agg(F.count_if(F.col("before").isNull()).alias("n_added"), F.count_if(changed).alias("n_changed"))
    size = F.count(F.lit(1))
    record = counts.select(
        arrived.agg(size).scalar().alias("n_rows"), entries.agg(size).scalar().alias("n_new"),
        people.agg(size).scalar().alias("n_new_people"), "n_added", "n_changed")
    record.write.mode("overwrite").parquet(f"{state}/exports/export={export}")


def follow(source: DataFrame, questions: DataFrame, state: str) -> None:
    """Take in every file of a file stream that hasn't been read yet; each micro-batch is one export.

    The stream's checkpoint in ``state`` records the files.
    """
    source.writeStream.foreachBatch(lambda batch, epoch: take_in(batch, epoch, questions, state)) \
        .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def current_results(spark: SparkSession, questions: DataFrame, state: str) -> DataFrame:
    """The participant x skill x session grid over all exports so far."""
    recorded = _recorded(spark, state)
    firsts = _earliest(_kept(spark, state, "firsts", recorded)).select(
        *CELL, F.lit(True).alias("answered"), F.col("first.correct").alias("correct"), F.col("first.ts").alias("first_ts"))
    return results.result_grid(_kept(spark, state, "people", recorded), questions, firsts)


def changes(spark: SparkSession, state: str) -> DataFrame:
    """What each export changed, with the numbers of people and answered cells at that point."""
    done = exports(spark, state)
    earlier = done.select(F.col("export").alias("upto"), "n_new_people", F.col("n_added").alias("added"))
    # One row for each export on both sides.
    totals = done.select("export").join(earlier, F.col("upto") <= F.col("export")).groupBy("export").agg(
        F.sum("n_new_people").alias("n_people"), F.sum("added").alias("n_answered"))
    return done.join(totals, "export").select("export", "n_rows", "n_new", "n_people", "n_answered", "n_added", "n_changed")
