"""Study design manifests: JSON documents of IDs and position-aligned arrays.

A manifest lists participant ``IDs`` and, per factor name, an array whose n-th
entry belongs to the n-th ID.  Kinds: ``ids``; ``manipulations``
(``Manipulations`` + ``Manipulation flags``); ``bbvs`` (``BBVs`` {known,
discovered} + ``BBV flags``); ``cbvs`` (``CBVs`` + ``CBV values``).
Large cohorts come in several documents of up to a few hundred IDs each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.text import strip

MANIFEST_SCHEMA = T.StructType([
    T.StructField("IDs", T.ArrayType(T.StringType())),
    T.StructField("Manipulations", T.ArrayType(T.StringType())),
    T.StructField("Manipulation flags", T.MapType(T.StringType(), T.ArrayType(T.BooleanType()))),
    T.StructField("BBVs", T.StructType([
        T.StructField("known", T.ArrayType(T.StringType())),
        T.StructField("discovered", T.ArrayType(T.StringType())),
    ])),
    T.StructField("BBV flags", T.MapType(T.StringType(), T.ArrayType(T.BooleanType()))),
    T.StructField("CBVs", T.ArrayType(T.StringType())),
    T.StructField("CBV values", T.MapType(T.StringType(), T.ArrayType(T.DoubleType()))),
])

FACTOR_COLUMNS = ["participant_id", "factor", "kind", "factor_pos", "flag", "value"]


def parse(manifests: DataFrame) -> DataFrame:
    return manifests.withColumn("doc", F.from_json("body", MANIFEST_SCHEMA))


def participant_ids(manifests: DataFrame) -> DataFrame:
    """Distinct stripped IDs of the ``ids`` documents, with the 0-based position of
    their first occurrence (documents in ``manifest_id`` order, entries in order).

    Offsets come from a running sum over the documents' sizes, joined back, so
    the IDs themselves never pass through a window.
    """
    docs = parse(manifests.where(F.col("kind") == "ids")).select(
        "manifest_id", F.col("doc.IDs").alias("ids")
    )
    offsets = docs.select("manifest_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n")).select(
        "manifest_id",
        F.coalesce(
            F.sum("n").over(Window.orderBy("manifest_id").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    flat = docs.join(offsets, "manifest_id").select("offset", F.posexplode("ids").alias("i", "raw"))
    return flat.groupBy(strip("raw").alias("participant_id")).agg(
        F.min(F.col("offset") + F.col("i")).cast("bigint").alias("pos")
    ).where(F.col("participant_id").isNotNull())


def factors(manifests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long-form factors and the list of misaligned documents.

    Returns ``(rows, rejects)``: rows are (participant_id, factor, kind,
    factor_pos, flag, value) with kind ``manipulation``, ``known``,
    ``discovered`` or ``covariate``; a document with any array whose length
    differs from its IDs gives no rows and is listed in ``rejects``
    (manifest_id, kind, factor).  What several documents say alike appears once,
    also where they list their factors in another order: the first place counts.
    """
    doc = parse(manifests.where(F.col("kind").isin("manipulations", "bbvs", "cbvs")))
    manip = doc.where(F.col("kind") == "manipulations").select(
        "manifest_id", F.col("doc.IDs").alias("ids"),
        F.transform(F.col("doc.Manipulations"), lambda n: F.struct(
            n.alias("factor"), F.lit("manipulation").alias("kind"),
            F.col("doc")["Manipulation flags"][n].alias("flags"),
            F.lit(None).cast("array<double>").alias("values"),
        )).alias("fs"),
    )
    bbv_names = F.concat(
        F.transform(F.coalesce(F.col("doc.BBVs.known"), F.array().cast("array<string>")),
                    lambda n: F.struct(n.alias("factor"), F.lit("known").alias("kind"))),
        F.transform(F.coalesce(F.col("doc.BBVs.discovered"), F.array().cast("array<string>")),
                    lambda n: F.struct(n.alias("factor"), F.lit("discovered").alias("kind"))),
    )
    bbv = doc.where(F.col("kind") == "bbvs").select(
        "manifest_id", F.col("doc.IDs").alias("ids"),
        F.transform(bbv_names, lambda s: F.struct(
            s["factor"].alias("factor"), s["kind"].alias("kind"),
            F.col("doc")["BBV flags"][s["factor"]].alias("flags"),
            F.lit(None).cast("array<double>").alias("values"),
        )).alias("fs"),
    )
    cbv = doc.where(F.col("kind") == "cbvs").select(
        "manifest_id", F.col("doc.IDs").alias("ids"),
        F.transform(F.col("doc.CBVs"), lambda n: F.struct(
            n.alias("factor"), F.lit("covariate").alias("kind"),
            F.lit(None).cast("array<boolean>").alias("flags"),
            F.col("doc")["CBV values"][n].alias("values"),
        )).alias("fs"),
    )
    docs = manip.unionByName(bbv).unionByName(cbv)
    n_ids = F.coalesce(F.size("ids"), F.lit(0))
    def misfit(f):
        length = F.coalesce(F.when(f["flags"].isNotNull(), F.size(f["flags"])),
                            F.when(f["values"].isNotNull(), F.size(f["values"])), F.lit(-1))
        return length != n_ids
    docs = docs.withColumn("bad", F.filter("fs", misfit))
    rejects = docs.where(F.size("bad") > 0).select(
        "manifest_id", F.inline(F.transform("bad", lambda f: F.struct(f["kind"].alias("kind"), f["factor"].alias("factor"))))
    )
    good = docs.where(F.size("bad") == 0)
    per_factor = good.select("ids", F.posexplode("fs").alias("factor_pos", "f"))
    rows = per_factor.select(
        F.col("f.factor").alias("factor"), F.col("f.kind").alias("kind"),
        F.col("factor_pos").cast("int").alias("factor_pos"),
        F.posexplode("ids").alias("i", "participant_id"),
        F.col("f.flags").alias("flags"), F.col("f.values").alias("values"),
    ).select(
        "participant_id", "factor", "kind", "factor_pos",
        F.col("flags")[F.col("i")].alias("flag"),
        F.col("values")[F.col("i")].alias("value"),
    )
    once = rows.groupBy("participant_id", "factor", "kind", "flag", "value").agg(F.min("factor_pos").alias("factor_pos"))
    return once.select(*FACTOR_COLUMNS), rejects


def boolean_factors(rows: DataFrame) -> DataFrame:
    """Manipulations and binary background variables (known and discovered)."""
    return rows.where(F.col("kind").isin("manipulation", "known", "discovered"))


def to_manifests(rows: DataFrame, chunk_size: int = 500) -> DataFrame:
    """Long-form factors back to manifest documents (manifest_id, kind, written_at, body).

    One set of documents per kind, each holding at most ``chunk_size`` IDs with
    aligned arrays.  IDs are spread over hash buckets of about ``chunk_size``
    people and numbered within each bucket, so no step orders the whole cohort.
    """
    kind_doc = F.when(F.col("kind") == "manipulation", "manipulations") \
        .when(F.col("kind").isin("known", "discovered"), "bbvs").otherwise("cbvs")
    rows = rows.withColumn("doc_kind", kind_doc)
    people = rows.select("doc_kind", "participant_id").distinct()
    sizes = people.groupBy("doc_kind").agg(F.count(F.lit(1)).alias("n"))
    people = people.join(sizes, "doc_kind").withColumn(
        "bucket", F.pmod(F.xxhash64("participant_id"), F.greatest(F.lit(1), F.ceil(F.col("n") / chunk_size)))
    )
    w = Window.partitionBy("doc_kind", "bucket").orderBy("participant_id")
    people = people.withColumn("chunk", F.floor((F.row_number().over(w) - 1) / chunk_size))
    cells = rows.join(people.select("doc_kind", "participant_id", "bucket", "chunk"), ["doc_kind", "participant_id"])
    names = rows.groupBy("doc_kind", "kind", "factor").agg(F.min("factor_pos").alias("factor_pos"))
    per_person = cells.groupBy("doc_kind", "bucket", "chunk", "participant_id").agg(
        F.map_from_entries(F.collect_list(F.struct("factor", F.struct("flag", "value")))).alias("vals")
    )
    per_chunk = per_person.groupBy("doc_kind", "bucket", "chunk").agg(
        F.array_sort(
            F.collect_list(F.struct("participant_id", "vals")),
            lambda a, b: F.when(a["participant_id"] < b["participant_id"], -1)
            .when(a["participant_id"] > b["participant_id"], 1).otherwise(0),
        ).alias("people")
    )
    factor_lists = names.groupBy("doc_kind").agg(
        F.array_sort(F.collect_list(F.struct("factor_pos", "kind", "factor"))).alias("names")
    )
    chunks = per_chunk.join(factor_lists, "doc_kind")
    ids = F.transform("people", lambda p: p["participant_id"])
    fnames = lambda kinds: F.transform(F.filter("names", lambda n: n["kind"].isin(*kinds)), lambda n: n["factor"])

    def aligned(kinds, field):
        return F.map_from_arrays(
            fnames(kinds),
            F.transform(fnames(kinds), lambda f: F.transform("people", lambda p: p["vals"][f][field])),
        )

    body = F.when(F.col("doc_kind") == "manipulations", F.to_json(F.struct(
        ids.alias("IDs"), fnames(["manipulation"]).alias("Manipulations"),
        aligned(["manipulation"], "flag").alias("Manipulation flags"),
    ))).when(F.col("doc_kind") == "bbvs", F.to_json(F.struct(
        ids.alias("IDs"),
        F.struct(fnames(["known"]).alias("known"), fnames(["discovered"]).alias("discovered")).alias("BBVs"),
        aligned(["known", "discovered"], "flag").alias("BBV flags"),
    ))).otherwise(F.to_json(F.struct(
        ids.alias("IDs"), fnames(["covariate"]).alias("CBVs"),
        aligned(["covariate"], "value").alias("CBV values"),
    )))
    return chunks.select(
        F.xxhash64("doc_kind", "bucket", "chunk").alias("manifest_id"),
        F.col("doc_kind").alias("kind"),
        F.current_timestamp().alias("written_at"),
        body.alias("body"),
    )
