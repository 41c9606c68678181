"""Streaming jobs over a dataset folder: the folder's log tables are read as
file streams and processed with ``trigger(availableNow=True)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.plans import course, tutor
from cohortlab.streaming import daily_answers, outbox
from cohortlab.tables import table, table_path


def _stream(spark: SparkSession, base: str, name: str, max_files: int = 64) -> DataFrame:
    """The table as a file stream.  A glob keeps the stream's base at the folder,
    so a table stored as a single file or as a folder of files both work.

    Each micro-batch takes at most ``max_files`` new files, which bounds the
    work of one batch (and of one key within it) however much has piled up.
    """
    schema = table(spark, base, name).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files) \
        .parquet(table_path(base, name) + "*")


def daily_answer_stream(spark: SparkSession, base: str) -> DataFrame:
    """First tries per UTC day and arm, maintained as the answer log arrives."""
    state = workspace.lasting_folder(spark, "daily_answer_stream", base)
    return daily_answers.run(spark, _stream(spark, base, "attempt_log"), course.questions(spark, base), state)


def delivery_outbox_stream(spark: SparkSession, base: str) -> DataFrame:
    """Recipients of feedback, emitted once across runs as tutor logs arrive."""
    state = workspace.lasting_folder(spark, "delivery_outbox_stream", base)
    rows = outbox.run(
        spark, _stream(spark, base, "tutor_logs"),
        tutor.tutor_questions(spark, base, tutor.FEEDBACK_SESSIONS), course.skills(spark, base),
        table(spark, base, "feedback_templates"), table(spark, base, "delivery_ledger"),
        table(spark, base, "platform_users"), state,
    )
    return rows.select("account_id", F.col("platform_user_id").cast("bigint"))
