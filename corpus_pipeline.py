"""Turn a table of raw documents into sharded training data.

Every stage takes the documents that the one before it kept, as written to the shared
folder, and returns documents; the last one adds where each of them belongs:

1. ``toxicity`` drops documents that the toxicity model rejects;
2. ``near_duplicates`` keeps one document of each group of near copies;
3. ``decontamination`` drops documents that hold passages of benchmark items;
4. ``mixing`` repeats or leaves out documents, so that sources get their target weights;
5. ``sharding`` assigns each document to a shard.

``python corpus_pipeline.py DATASET`` runs it and prints where the result lies.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab import workspace
from cohortlab.llm import contamination, jaccard, language, mixing, sharding, toxicity
from cohortlab.tables import table

SHARDS = 256


def _key() -> Column:
    """The document's id; one without gets a number above all ids, made from its text."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return F.coalesce(F.col("doc_id").cast("long"), made)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below the threshold.  The model learns from the labelled
    documents among ``docs``; without any, all stay."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), language.fit(docs))
    return toxicity.score(docs, model, into="__toxicity").filter(F.col("__toxicity") < toxicity.THRESHOLD).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of near copies, and one row of each repeated row.
    Documents without words have no copies."""
    keyed = docs.withColumn("__key", _key())
    groups = jaccard.similar(keyed.select("__key", "text"), key="__key")
    least = groups.filter(F.col("__key") == F.col("component")).select("__key").distinct()
    repeat = Window.partitionBy("__key", "__text").orderBy("__text")
    return (keyed.join(least, "__key", "left_semi").withColumn("__text", F.xxhash64("text"))
            .withColumn("__repeat", F.row_number().over(repeat)).filter("__repeat = 1").select(*_columns(docs)))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any run of ten words of a benchmark item."""
    keyed = docs.withColumn("__key", _key())
    index = contamination.build_index(keyed.select("__key", "text"), key="__key")
    found = contamination.search(index, table(spark, sf_dir, "benchmark"), reach=None)
    hit = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias("__key")).distinct()
    hit = workspace.materialize(hit, workspace.run_folder(spark, "contaminated"))
    return keyed.join(hit, "__key", "left_anti").select(*_columns(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask."""
    return mixing.mix(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their slot and shard."""
    return sharding.place(docs, SHARDS)


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the table ``documents``; each result is written and read back."""
    folder = workspace.run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    print(run(session, sys.argv[1]).inputFiles()[0].rpartition("/")[0])
