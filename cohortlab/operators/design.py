"""Study design: factorial assignment, version labels, balance and alignment."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def positions_within(df: DataFrame, by: list[str], order: str, bucket_width: int = 100_000) -> DataFrame:
    """0-based position of each row within its ``by`` group, in ``order`` (a number).

    A window over a whole group would hold the group in one task, and strata
    or versions are few and large.  Rows are cut into ranges of ``order``
    (``bucket_width`` wide); each range is numbered in its own window, and
    range offsets come from a running sum over one row per range.
    """
    b = df.withColumn("_bucket", F.floor(F.col(order) / bucket_width))
    sizes = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    wo = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    if by:
        wo = wo.partitionBy(*by)
    offsets = sizes.select(*by, "_bucket", F.coalesce(F.sum("_size").over(wo), F.lit(0)).alias("_offset"))
    wi = Window.partitionBy(*by, "_bucket").orderBy(order)
    numbered = b.withColumn("_rn", F.row_number().over(wi))
    keys = by + ["_bucket"]
    offsets = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], "_offset")
    joined = numbered.join(offsets, [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys])
    return joined.withColumn("position", (F.col("_offset") + F.col("_rn") - 1).cast("bigint")).select(
        *df.columns, "position"
    )


def assign_blocks(people: DataFrame, stratum: str, manipulations: list[str], order: str = "pos") -> DataFrame:
    """Deterministic stratified factorial assignment.

    Within a stratum of n people in ``order``, manipulation i cuts positions at
    rint(j * n / 2^(i+1)), j = 0..2^(i+1) (half to even); a person in block b,
    cut_b <= p < cut_(b+1), is treated when b is even.  A null stratum is a
    stratum of its own.
    """
    placed = positions_within(people, [stratum], order)
    sizes = placed.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    placed = placed.join(sizes, F.col(stratum).eqNullSafe(F.col("_s"))).drop("_s")
    m = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(name).alias("manipulation"))
                            for i, name in enumerate(manipulations)]))
    rows = placed.select("*", m.alias("_m"))
    k = F.pow(F.lit(2.0), F.col("_m.i") + 1)
    # In a small stratum several cuts fall on one position; the last of them opens the person's block.
    block = F.array_max(F.filter(F.sequence(F.lit(0), k.cast("int")), lambda j: F.rint(
        j * F.col("_n").cast("double") / k) <= F.col("position")))
    return rows.select(
        "participant_id", F.col("_m.manipulation").alias("manipulation"),
        F.col(stratum).cast("string").alias("stratum"),
        (F.pmod(block.cast("bigint"), F.lit(2)) == 0).alias("flag"),
    )


def label_versions(flags: DataFrame, empty: str = "none") -> DataFrame:
    """Per person: names of true flags in declared order joined by ', ', or ``empty``."""
    per = flags.groupBy("participant_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("flag"), F.struct("factor_pos", "factor")))).alias("on")
    )
    label = F.array_join(F.transform("on", lambda s: s["factor"]), ", ")
    return per.select("participant_id", F.when(F.size("on") > 0, label).otherwise(empty).alias("version"))


def version_names(names: list[str], empty: str = "none") -> list[str]:
    """All labels of a full factorial over ``names``, in declared order."""
    out = [empty]
    for r in range(1, len(names) + 1):
        out += [", ".join(c) for c in combinations(names, r)]
    return out


def exact_medians(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of the non-null values of each key, as columns (key, median).

    Two estimated percentiles enclose the middle: they are off by at most one rank in 10,000 and
    stand ten such steps away.  Values between them are counted and put in order, those below are
    only counted, so no task or buffer holds all values of a key.
    """
    known = rows.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_v")).where("_v IS NOT NULL")
    band = known.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.499, 0.501], 10_000).alias("_band"))
    counts = known.join(band, "_key").where(F.col("_v") <= F.col("_band")[1]).groupBy(
        "_key", "_n", F.when(F.col("_v") >= F.col("_band")[0], F.col("_v")).alias("_v")
    ).agg(F.count(F.lit(1)).alias("_c"))
    upto = F.sum("_c").over(Window.partitionBy("_key").orderBy(F.asc_nulls_first("_v")))
    middle = [F.min(F.when(F.col("_upto") >= rank, F.col("_v"))) for rank in (
        F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)]
    return counts.withColumn("_upto", upto).groupBy(F.col("_key").alias(key)).agg(
        ((middle[0] + middle[1]) / 2).alias("median"))


def covariate_summary(rows: DataFrame) -> DataFrame:
    """Count and share per binary background variable; median, mean, min and max per covariate."""
    bbv = rows.where(F.col("kind").isin("known", "discovered")).groupBy(F.col("factor").alias("name"), "kind").agg(
        F.count(F.col("flag")).cast("bigint").alias("n"),
        F.count_if("flag").cast("bigint").alias("n_true"),
    ).select("name", "kind", "n", "n_true", F.try_divide(F.col("n_true").cast("double"), F.nullif(F.col("n"), F.lit(0)).cast("double")).alias("share"),
             *[F.lit(None).cast("double").alias(c) for c in ("median", "mean", "min", "max")])
    covariates = rows.where(F.col("kind") == "covariate").withColumnRenamed("factor", "name")
    cbv = covariates.groupBy("name", "kind").agg(
        F.count(F.col("value")).cast("bigint").alias("n"),
        F.avg("value").cast("double").alias("mean"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    ).join(exact_medians(covariates, "name", "value"), "name", "left").select(
        "name", "kind", "n", F.lit(None).cast("bigint").alias("n_true"), F.lit(None).cast("double").alias("share"),
        "median", "mean", "min", "max")
    return bbv.unionByName(cbv)


def design_balance(rows: DataFrame, manipulations: list[str], stratum_factor: str,
                   counted: list[str]) -> DataFrame:
    """Sizes overall, per stratum and per stratum x version (zero-filled), with
    counts of other background flags inside each group.

    People are reduced to one row each (their flags pivoted to columns), then
    counted per cell; stratum and overall rows are sums of the cells.
    """
    wanted = manipulations + [stratum_factor] + counted
    wide = rows.where(F.col("factor").isin(*wanted)).groupBy("participant_id").agg(
        *[F.max(F.when(F.col("factor") == f, F.col("flag").cast("int"))).alias(f) for f in wanted]
    ).where(F.greatest(*[F.col(m).isNull().cast("int") for m in manipulations]) == 0)
    on = F.filter(F.array(*[F.when(F.col(m) == 1, F.lit(m)) for m in manipulations]), lambda x: x.isNotNull())
    people = wide.select(
        F.when(F.col(stratum_factor) == 1, F.lit(stratum_factor)).otherwise("none").alias("stratum"),
        F.when(F.size(on) > 0, F.array_join(on, ", ")).otherwise("none").alias("version"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counted],
    )
    cells = people.groupBy("stratum", "version").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(f"n_{c}") for c in counted]
    )
    spark = rows.sparkSession
    axis = spark.createDataFrame(
        [(s, v) for s in (stratum_factor, "none") for v in version_names(manipulations)], "stratum string, version string"
    )
    cols = ["n"] + [f"n_{c}" for c in counted]
    full = axis.join(cells, ["stratum", "version"], "left").select(
        "stratum", "version", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    rolled = full.rollup("stratum").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols], F.grouping_id().alias("_g"))
    higher = rolled.select(
        F.when(F.col("_g") == 1, "all").otherwise("stratum").alias("level"),
        F.when(F.col("_g") == 0, F.col("stratum")).alias("stratum"),
        F.lit(None).cast("string").alias("version"), *cols,
    )
    return higher.unionByName(full.select(F.lit("cell").alias("level"), "stratum", "version", *cols))


def align_ids(left: DataFrame, right: DataFrame) -> DataFrame:
    """Validated one-to-one alignment of two ID lists.

    Per distinct ID on either side: occurrences on each side and a status of
    'ok', 'duplicate', 'missing_left' or 'missing_right'.
    """
    l = left.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_left"))
    r = right.groupBy("participant_id").agg(F.count(F.lit(1)).alias("n_right"))
    both = l.join(r, "participant_id", "full_outer").select(
        "participant_id",
        F.coalesce("n_left", F.lit(0)).cast("bigint").alias("n_left"),
        F.coalesce("n_right", F.lit(0)).cast("bigint").alias("n_right"),
    )
    status = F.when((F.col("n_left") == 1) & (F.col("n_right") == 1), "ok") \
        .when((F.col("n_left") > 1) | (F.col("n_right") > 1), "duplicate") \
        .when(F.col("n_left") == 0, "missing_left").otherwise("missing_right")
    return both.withColumn("status", status)
