"""Where jobs write the tables they stage, export or report.

A job never writes next to its inputs.  It writes into a folder that belongs to
one run: ``<root>/<job>/<run id>``.  The root is the session setting
``cohortlab.workspace`` when present, otherwise the shared folder that the
cluster names in ``spark.checkpoint.dir``.  Both must be visible to every
executor (HDFS, object storage, or a shared mount), so written tables survive
the loss of an executor and can be read back to cut long lineages.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("cohortlab")

WORKSPACE_CONF = "cohortlab.workspace"


def root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        raise RuntimeError(
            "no shared folder for job output: set spark.checkpoint.dir or "
            f"{WORKSPACE_CONF} on the session"
        )
    return checkpoint.rstrip("/") + "/cohortlab"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never reused, never removed."""
    return f"{root(spark)}/{job}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, job: str, base: str) -> str:
    """The folder in which ``job`` keeps its state for one dataset, the same for every run."""
    return f"{root(spark)}/{job}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def write_report(spark: SparkSession, folder: str, name: str, metrics: dict) -> str:
    """Write a small metrics record (counts, ids) as one JSON line and log it."""
    path = f"{folder}/_reports/{name}"
    payload = json.dumps(metrics, sort_keys=True, default=str)
    spark.createDataFrame([(name, payload)], "report string, metrics string") \
        .coalesce(1).write.mode("overwrite").json(path)
    log.info("%s: %s", name, payload)
    return path


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header and return the rows read back.

    Values come back exactly as written: outer spaces, quotes, commas and line breaks included.
    """
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    df.write.mode("overwrite").options(**exact).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**exact, multiLine=True).csv(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Reading back cuts the lineage: later stages restart from the written files
    instead of recomputing the whole plan when an executor is lost.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    reader = spark.read.schema(df.schema) if partition_by else spark.read
    out = reader.option("basePath", path).parquet(path) if partition_by else reader.parquet(path)
    return out.select(*df.columns)
