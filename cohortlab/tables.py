"""Access to a dataset folder that holds one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table.  Exports carry UTC times, so the session reads and writes
    times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"
