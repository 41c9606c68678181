"""Staged tables shared by the jobs of one dataset folder.

Ingest and the first-try grid feed most course jobs.  Each is computed once
per session and state of the dataset folder, written to the workspace and read
back, so the jobs that follow start from files instead of re-running the whole
lineage.  When files in the folder are added or changed, the next job builds
the table anew.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import workspace

_lock = threading.Lock()
_staged: dict[tuple, DataFrame] = {}


def _state(spark: SparkSession, base: str) -> tuple:
    """Number of files in the folder and a hash over their paths, sizes and times.  Only the
    listing is read, not the files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def staged(spark: SparkSession, base: str, name: str, build, partition_by=None, after=None) -> DataFrame:
    """``build()`` written once per (application, folder and its state, name) and read back.

    ``after(folder)``, when given, runs once the table is written (for example
    to record counts observed while writing it).
    """
    key = (spark.sparkContext.applicationId, base.rstrip("/"), _state(spark, base), name)
    with _lock:
        hit = _staged.get(key)
    if hit is not None:
        return hit
    df = build()
    folder = workspace.run_folder(spark, name)
    out = workspace.materialize(df, folder, partition_by)
    if after is not None:
        after(folder)
    with _lock:
        _staged[key] = out
    return out
