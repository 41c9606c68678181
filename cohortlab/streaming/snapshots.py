"""Tables that ``foreachBatch`` writes for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_version(spark: SparkSession, path: str, schema) -> DataFrame:
    """The snapshot written at ``path``, or an empty table when none exists yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_all(spark: SparkSession, path: str, schema) -> DataFrame:
    """All partitions of a partitioned snapshot table (empty when none exist)."""
    return read_version(spark, path, schema)


def reduced_stream(source: DataFrame, reduce: Callable[[DataFrame], DataFrame], schema: str, state: str) -> DataFrame:
    """Reduce every new micro-batch of ``source``, append the rows to ``state``/reduced, and
    return that table as a stream.

    Spark allows no aggregation ahead of a keyed state, so it has its own stream.  It combines rows
    before their shuffle, and a key with a large part of the input leaves few of them.  A batch that
    is replayed after a crash is appended again: the reader must not mind seeing a row twice.
    """
    spark, path = source.sparkSession, f"{state}/reduced"
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def append(batch: DataFrame, epoch: int) -> None:
        reduce(batch).write.mode("append").parquet(path)

    source.writeStream.foreachBatch(append).option("checkpointLocation", f"{state}/reduced_checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.readStream.schema(schema).parquet(path)
