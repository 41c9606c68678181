"""Readers for the raw export files, producing the tables the jobs read.

* answer-log exports: one tab-separated file (or folder) per arm, with the
  platform's header names;
* tutor exports: one XML document per file;
* participant lists: text lines, a CSV column, or the ``IDs`` array of JSON
  documents;
* staff rosters: CSV with ten positional columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import strip

# Header names of the platform's answer-log export and the table columns they become.
ANSWER_EXPORT_COLUMNS = {
    "Student ID": "student_id",
    "Date Created": "date_created",
    "Activity Title": "activity_title",
    "Attempt Number": "attempt_number",
    "Correct?": "correct",
    "Page ID": "page_id",
    "Section Slug": "section_slug",
    "Feedback": "feedback",
    "Student Response": "student_response",
}

ROSTER_COLUMNS = ["code", "national_id", "last_name", "first_name", "org_no", "org_unit", "email",
                  "contractor", "division", "region"]


def read_answer_exports(spark: SparkSession, arms: dict[str, str]) -> DataFrame:
    """The answer-log table from one export per arm (arm -> path).

    Columns are selected by header name, so exports with extra columns read
    the same.  Exports carry no row id: ``entry_id`` is a hash of the arm and
    the row's content plus a counter over identical rows, so a row repeated by
    overlapping exports gets the same id (and is dropped on ingest) while two
    identical answers in one export stay two rows.
    """
    parts = []
    for arm, path in arms.items():
        raw = spark.read.option("sep", "\t").option("header", True).option("escape", '"').csv(path)
        parts.append(raw.select(
            F.lit(arm).alias("arm"),
            *[F.col(f"`{name}`").alias(col) for name, col in ANSWER_EXPORT_COLUMNS.items()],
            F.input_file_name().alias("_file"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # Identical rows of one file are counted (a partial aggregation, so even a
    # row repeated very often costs no single task) and then numbered 1..n.
    cols = list(ANSWER_EXPORT_COLUMNS.values())
    counted = rows.groupBy("_file", "arm", *cols).agg(F.count(F.lit(1)).alias("_n"))
    numbered = counted.select("arm", *cols, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    return numbered.select(
        F.xxhash64("arm", *cols, "_copy").alias("entry_id"), "arm", "student_id", "date_created", "activity_title",
        F.col("attempt_number").try_cast("int").alias("attempt_number"),
        F.lower(strip("correct")).try_cast("boolean").alias("correct"),
        F.col("page_id").try_cast("bigint").alias("page_id"),
        "section_slug", "feedback", "student_response",
    )


def read_tutor_exports(spark: SparkSession, path: str) -> DataFrame:
    """The tutor-log table (log_id, file_name, xml): one row per XML file under ``path``."""
    docs = spark.read.text(path, wholetext=True)
    name = F.input_file_name()
    return docs.select(F.xxhash64(name).alias("log_id"), F.regexp_extract(name, r"([^/]+)$", 1).alias("file_name"),
                       F.col("value").alias("xml"))


def read_id_list(spark: SparkSession, path: str, form: str = "lines", column: str = "user_id") -> DataFrame:
    """Participant IDs (participant_id) from text lines, a CSV column or JSON ``IDs`` arrays.

    IDs are stripped; blank lines and missing values give no row.  Repeats are
    kept, so the caller decides how to treat them.
    """
    if form == "lines":
        ids = spark.read.text(path).select(strip("value").alias("participant_id"))
    elif form == "csv":
        ids = spark.read.option("header", True).csv(path).select(strip(F.col(f"`{column}`")).alias("participant_id"))
    elif form == "json":
        docs = spark.read.option("multiLine", True).schema("IDs array<string>").json(path)
        ids = docs.select(F.explode("IDs").alias("_raw")).select(strip("_raw").alias("participant_id"))
    else:
        raise ValueError(f"unknown list form {form!r}")
    return ids.where(F.col("participant_id").isNotNull() & (F.col("participant_id") != ""))


def read_roster(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The staff-roster table from a CSV export: ten string columns taken by position."""
    schema = ", ".join(f"{c} string" for c in ROSTER_COLUMNS)
    return spark.read.schema(schema).option("header", header).csv(path)
