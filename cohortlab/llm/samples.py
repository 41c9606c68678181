"""Labelled documents to learn from: all of them, or a bounded sample for fitting on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def held_out(key: str = "doc_id") -> Column:
    """One row in three, chosen by its key, is kept from all learning; a row without a key too
    is never learnt from, but does not count as held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def _learnable(labels: DataFrame, key: str) -> DataFrame:
    usable = labels.select(F.col(key).alias("__key"), F.col("label").alias("__label")).dropna()
    return usable.filter(F.crc32(F.col("__key").cast("string")) % 3 != 1)


def learnable(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents that may be learnt from, as (key, text, label).  ``labels`` holds (key, label).

    The labels grow with the documents, so they are never broadcast.  The texts are shuffled; use the result once.
    """
    found = docs.select(F.col(key).alias("__key"), F.col(text).alias("text")).filter(
        F.col("text").isNotNull() & (F.crc32(F.col("__key").cast("string")) % 3 != 1))
    return found.join(_learnable(labels, key).hint("merge"), "__key").select(
        F.col("__key").alias("key"), "text", F.col("__label").alias("label"))


def draw(docs: DataFrame, labels: DataFrame, rows: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``rows`` documents with their labels, as (text, label).

    ``labels`` holds (key, label); each label gets an equal part of the rows, those with the
    smallest key hashes.  Held-out rows and rows without key, label or text are left out.
    The chosen keys are at most ``rows``, so they are broadcast to the documents.
    """
    usable = _learnable(labels, key)
    kinds = usable.select("__label").distinct().count()
    order = Window.partitionBy("__label").orderBy(F.xxhash64("__key"), "__key")
    chosen = (usable.withColumn("__rank", F.row_number().over(order))
              .filter(F.col("__rank") <= max(1, rows // max(1, kinds))).limit(rows))
    found = docs.select(F.col(key).alias("__key"), F.col(text).alias("text")).filter(F.col("text").isNotNull())
    return (found.join(F.broadcast(chosen), "__key").orderBy(F.xxhash64("__key"), "__key", "text").limit(rows)
            .select("text", F.col("__label").alias("label")))
