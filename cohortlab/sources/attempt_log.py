"""The course platform's answer log.

Each arm of a course run exports its own file; the files are appended, so a
person enrolled in both arms appears under both labels.  Overlapping exports
repeat rows with the same ``entry_id`` and identical values.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.functions.partitions import spread
from cohortlab.functions.text import strip
from cohortlab.functions.times import parse_export_time

ATTEMPT_COLUMNS = [
    "row_id", "arm", "participant_id", "ts", "activity", "attempt", "correct",
    "page_id", "section", "feedback", "response",
]


def normalise_attempts(raw: DataFrame) -> DataFrame:
    """Typed attempts from raw export rows; one row per export row.

    ``participant_id`` is the stripped, lower-cased student id; ``ts`` is parsed
    from either export time format in UTC (null when unparsable or a sentinel).
    Titles keep their case: ``Safe_Links_Q1`` and ``safe_links_q1`` differ.
    """
    return raw.select(
        F.col("entry_id").cast("bigint").alias("row_id"),
        F.col("arm"),
        F.lower(strip("student_id")).alias("participant_id"),
        parse_export_time("date_created").alias("ts"),
        F.col("activity_title").alias("activity"),
        F.col("attempt_number").cast("int").alias("attempt"),
        F.col("correct").cast("boolean"),
        F.col("page_id").cast("bigint"),
        strip("section_slug").alias("section"),
        F.col("feedback"),
        F.col("student_response").alias("response"),
    )


def brief_rows(raw: DataFrame) -> DataFrame:
    """Typed attempts without their long JSON texts, one row per export row, copies included.

    Nothing is shuffled, and the texts, most of the log, aren't even read.
    """
    texts = dict.fromkeys(["feedback", "student_response"], F.lit(None).cast("string"))
    return normalise_attempts(raw.withColumns(texts)).drop("feedback", "response")


def without_copies(attempts: DataFrame) -> DataFrame:
    """One row per ``row_id``.  Rows with the same one are copies, equal in every column; rows without one all stay.

    All columns are shuffled, so select and filter first.
    """
    own = F.when(F.col("row_id").isNull(), F.monotonically_increasing_id())
    return attempts.withColumn("_own", own).distinct().drop("_own")


def brief_attempts(raw: DataFrame) -> DataFrame:
    """Typed attempts without their long JSON texts, one row per ``entry_id``."""
    return without_copies(brief_rows(raw))


def _placed(raw: DataFrame) -> DataFrame:
    """``raw`` with each row's file and number there; rows that don't come straight from Parquet
    files are written first."""
    place = ["*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return raw.select(*place)
    except AnalysisException:
        folder = workspace.run_folder(raw.sparkSession, "raw_attempts")
        return workspace.materialize(raw, folder).select(*place)


def ingest_attempts(raw: DataFrame) -> tuple[DataFrame, Observation, Observation]:
    """Drop repeated export rows and type the log.

    Repeated rows share ``entry_id`` and values, so one row per ``entry_id``
    is kept.  The surplus copies are few; they are found by file and row number
    from the ``entry_id`` column alone, and written.  All columns, with their
    long JSON texts, are then read once, and aren't shuffled as long as the
    list of surplus copies is small enough for Spark to broadcast.
    Two observations count rows in and out, and rows whose time is null.
    """
    seen = Observation("attempt_log_in")
    kept = Observation("attempt_log_out")
    placed = _placed(raw)
    ids = placed.select("entry_id").observe(seen, F.count(F.lit(1)).alias("rows_in"))
    repeated = ids.groupBy("entry_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("entry_id")
    folder = workspace.run_folder(raw.sparkSession, "repeated_entries")
    copies = workspace.materialize(placed.select("entry_id", "_file", "_row").join(
        workspace.materialize(repeated, f"{folder}/ids"), "entry_id"), f"{folder}/copies")
    first = copies.groupBy("entry_id").agg(F.min(F.struct("_file", "_row")).alias("first"))
    surplus = copies.join(first, "entry_id").where(F.struct("_file", "_row") != F.col("first")).select("_file", "_row")
    typed = normalise_attempts(spread(placed.join(surplus, ["_file", "_row"], "left_anti"))).observe(
        kept,
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("ts").isNull()).alias("unparsed_time"),
    )
    return typed, seen, kept
