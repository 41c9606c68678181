"""The corpus operators applied to the tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (
    contamination, infill, jaccard, language, licenses, mixing, nearest, passages, quality, samples, secrets,
    sharding, toxicity, whitening,
)
from cohortlab.tables import table

SHARDS = 256


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, and its slot in the lookup table."""
    docs = table(spark, sf_dir, "documents")
    return sharding.place(docs, SHARDS).select("doc_id", "slot", "shard")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, and on which shards."""
    mixed = mixing.plan(table(spark, sf_dir, "documents"))
    size = F.col("mix.size")
    return mixed.select("doc_id", size.alias("size"), "mix.source_size", "mix.target",
                        (size * F.col("mix.copies")).alias("taken"), "mix.shards")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the three base kinds, and all spans."""
    found = secrets.scan(table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))
    counts = [_count("secrets", kind).alias(f"n_{kind}") for kind in secrets.BASE]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document."""
    found = licenses.detect(table(spark, sf_dir, "documents").select("doc_id", "text"))
    phrases = F.col("licenses.phrases")
    words, labels = phrases["word"], phrases["label"]

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "licenses.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(F.concat(labels, F.col("licenses.found")["label"])).alias("labels"), "licenses.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, as its text shows it."""
    docs = table(spark, sf_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs))
    return found.select("doc_id", samples.held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score")


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.Model | None:
    """The toxicity model of a dataset's labelled documents."""
    docs = table(spark, sf_dir, "documents")
    return toxicity.fit(docs, table(spark, sf_dir, "labels"), language.fit(docs))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it counts as toxic."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, sf_dir), into="score")
    return scored.select("doc_id", samples.held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard.similar(table(spark, sf_dir, "documents")).withColumnRenamed("component", "component_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors, by binary code, of every vector whose id is a multiple of twenty."""
    return nearest.nearest_neighbours(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in every document, and how many of its words they cover."""
    index = contamination.build_index(table(spark, sf_dir, "documents"))
    found = contamination.search(index, table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"), "items", "near_items")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that stand in an earlier place, and what was removed."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select(
        "doc_id", "text", "repeats.n_sentences", F.size("repeats.removed").alias("n_removed"), "repeats.removed",
        "repeats.removed_text")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened coordinates of every usable vector, one a row, with the facts of the fit."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).filter(F.col("whitened.values").isNotNull())
    shares = F.array(*map(F.lit, model.explained)) if model else F.array().cast("array<double>")
    return found.select("vec_id", F.col("whitened.deviation").try_cast("long").alias("deviation"),
                        F.posexplode("whitened.values").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def infill_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text: its form, its parts' lengths, and digests of the
    text to train on and of the original rebuilt from it."""
    docs = infill.index_boundaries(table(spark, sf_dir, "documents").select("doc_id", "text"))
    made = infill.rearrange(docs)
    output, form = F.col("infill.output"), F.col("infill.form")
    return made.select(
        "doc_id", F.col("boundaries.units").alias("n"), form.alias("form"), "infill.prefix_chars",
        "infill.middle_chars", F.sha2(output, 256).alias("output_sha256"),
        F.sha2(infill.restore(output, form), 256).alias("restored_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document, the quality rules that it fails, and whether it is kept."""
    judged = quality.assess(table(spark, sf_dir, "documents").select("doc_id", "text"))
    failed = F.col("quality.failed")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[f"quality.measures.{m}" for m in measures],
                         (~quality.keep(failed, 1)).alias("base_failed"), quality.keep(failed).alias("kept"),
                         failed.alias("failed"), quality.names(failed).alias("failed_rules"))


def quality_rule_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each version of the quality policy keeps, and would keep without each of its rules."""
    return quality.ablate(quality.assess(table(spark, sf_dir, "documents").select("text")))
