"""Partition helpers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def spread(df: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """``df`` hash-partitioned over the session's parallelism when it arrives in
    fewer partitions, else unchanged.

    A few large files (one row group each) read as one or two partitions, and a
    CPU-heavy step such as XML parsing would then run in one task.  Inputs that
    already have enough partitions, as on a cluster reading many files, are
    not shuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *columns) if columns else df.repartition(target)


def deal(df: DataFrame, columns: tuple[str, ...] = (), rows: int = 500) -> DataFrame:
    """``df`` dealt over partitions of about ``rows`` rows, and at least one for every core.

    A Parquet file is read by as many tasks as it has row groups, however many partitions Spark
    plans for it, so large documents would otherwise be parsed in a few long tasks.
    """
    target = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows))
    return df.repartition(target, *columns)
