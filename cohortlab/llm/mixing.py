"""Mix sources to target weights, whole documents at a time.

The documents of a source stand in the order of a keyed hash, which is cut into
``BLOCKS`` blocks.  A source that is to give more words than it has starts over,
so every block is drawn once, twice, or not at all.  How many blocks of each
source go to each output shard is decided by a splitting tree: the block counts of
all sources are halved again and again by multivariate hypergeometric draws, which
keeps every total exact.  Each shard then takes its blocks from the source's
permuted block order, disjoint from those of other shards, and is shuffled by itself.

Only one row per source reaches the driver; documents meet it through a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab import workspace

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
REPEATS = 2.0
SHARDS = 64
BLOCKS = 4096
_SHIFT = 63 - 12
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float = REPEATS) -> list[float]:
    """Words each source should give: ``total`` by weight, at most ``repeats`` times its
    own size; what a source cannot give is shared among the others by weight."""
    out = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(total)
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if scale * weights[i] >= repeats * sizes[i]}
        for i in full or open_:
            out[i] = repeats * sizes[i] if full else scale * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def split_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows).

    Column sums are ``blocks``; shards get equally many blocks, give or take one."""
    out = np.zeros((shards, len(blocks)), np.int64)
    rng = np.random.default_rng(seed)
    nodes = [(0, shards, np.asarray(blocks, np.int64))]
    while nodes:
        start, stop, quota = nodes.pop()
        if stop - start == 1:
            out[start] = quota
            continue
        middle = (start + stop) // 2
        take = int(quota.sum()) * (middle - start) // (stop - start)
        left = rng.multivariate_hypergeometric(quota, take, method="marginals") if take else np.zeros_like(quota)
        nodes += [(start, middle, left), (middle, stop, quota - left)]
    return out


def _permutation(n: int, rng: np.random.Generator) -> tuple[int, int]:
    """Step and start of the order ``(step * i + start) mod n``, which visits 0..n-1 once."""
    step = int(rng.integers(1, max(2, n)))
    while math.gcd(step, max(1, n)) != 1:
        step = step % n + 1
    return step, int(rng.integers(0, max(1, n)))


def plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, repeats: float = REPEATS,
         shards: int = SHARDS, seed: int = 17, key: str = "doc_id", text: str = "text",
         source: str = "source", into: str = "mix") -> DataFrame:
    """``docs`` with the struct column ``into``: size, source_size, target, copies, shards.

    ``size`` counts words between ASCII white space; null and empty texts have none.  The
    sources, in order of their code points with null last, take ``weights`` in turn.
    ``copies`` says how often the mix takes the document and ``shards`` where each copy
    goes.  A source's taken words differ from its target by less than one document.  Rows
    with the same key and text are taken alike.  An existing column ``into`` is replaced;
    other columns are untouched.  An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "mix")
    place = F.shiftright(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 1).bitwiseAND(F.lit(2 ** 63 - 1))
    rows = (docs.withColumn("__size", F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn("__place", place))
    sizes = workspace.materialize(
        rows.select(F.col(source).cast("string").alias("__source"), "__size", "__place"), f"{folder}/sizes")
    by_source = _quotas(sizes, weights, share, repeats, shards, seed)
    block = F.shiftright("__place", _SHIFT)

    def shard(copy: Column) -> Column:
        at = F.pmod(F.col("__step") * (copy * BLOCKS + block) + F.col("__start"), F.greatest("__blocks", F.lit(1)))
        return F.size(F.filter("__ends", lambda end: end <= at))

    extra = (F.col("__place") <= F.col("__cut")) != F.col("__place").eqNullSafe(F.col("__flip"))
    copies = (F.col("__whole") + extra.cast("int")).cast("int")
    # The one document that evens out its source may lie beyond the last drawn block; pmod keeps it in range.
    drawn = F.struct(
        F.col("__size").alias("size"), F.col("__source_size").alias("source_size"), F.col("__target").alias("target"),
        copies.alias("copies"),
        F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda i: shard(i)))
        .otherwise(F.array().cast("array<int>")).alias("shards"))
    kept = [f"`{c}`" for c in docs.columns if c != into]
    return (rows.join(by_source, F.col(source).cast("string").eqNullSafe(F.col("__name")), "left")
            .select(*kept, drawn.alias(into)))


def _quotas(sizes: DataFrame, weights, share, repeats, shards, seed) -> DataFrame:
    """One row per source: how many whole rounds, where the last round ends, and the shards' shares."""
    spark = sizes.sparkSession
    block = F.shiftright("__place", _SHIFT)
    blocks = sizes.groupBy("__source", block.alias("block")).agg(F.sum("__size").alias("words"))
    order = Window.partitionBy("__source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    found = {r[0]: int(r[1]) for r in blocks.groupBy("__source").agg(F.sum("words")).collect()}
    names = sorted((n for n in found if n is not None)) + [None] * (None in found)
    size = [found[n] for n in names]
    target = targets(size, [weights[i % len(weights)] for i in range(len(names))], share * sum(size), repeats)
    whole = [int(t // s) if s else 0 for s, t in zip(size, target)]
    rest = [t - w * s for s, t, w in zip(size, target, whole)]
    wanted = spark.createDataFrame(list(zip(names, rest)), "__name string, rest double")

    # The last round ends inside one block of each source: look at the documents of that block alone.
    at = (blocks.join(wanted, F.col("__source").eqNullSafe(F.col("__name")))
          .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words"))))
    inside = Window.partitionBy("__source", "block").orderBy("__place", "__size").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sizes.withColumn("block", block)
            .join(at.select(F.col("__name"), F.col("block").alias("__block"), "before", "rest"),
                  F.col("__source").eqNullSafe(F.col("__name")) & (F.col("block") == F.col("__block")))
            .withColumn("start", F.col("before") + F.coalesce(F.sum("__size").over(inside), F.lit(0)))
            .groupBy("__name", "__block")
            .agg(F.max(F.when(F.col("start") + F.col("__size") / 2 <= F.col("rest"), F.col("__place"))).alias("cut")))
    cuts = {r[0]: (r[1] << _SHIFT) - 1 if r[2] is None else r[2] for r in edge.collect()}
    cut = [cuts.get(n, -1) for n in names]

    # One document of each source, taken or left out, evens out most of what remains.
    cut_table = spark.createDataFrame(list(zip(names, rest, cut)), "__name string, rest double, cut long")
    against = sizes.join(cut_table, F.col("__source").eqNullSafe(F.col("__name")))
    in_last = F.col("__place") <= F.col("cut")
    missing = {r[0]: r[1] for r in against.groupBy("__name").agg(
        F.first("rest") - F.sum(F.when(in_last, F.col("__size")).otherwise(0))).collect()}
    gap = [float(missing.get(n) or 0) for n in names]
    gap_table = spark.createDataFrame(list(zip(names, cut, gap)), "__name string, cut long, gap double")
    miss = F.abs(F.col("__size") - F.abs("gap"))
    flips = {r[0]: r[1] for r in sizes.join(gap_table, F.col("__source").eqNullSafe(F.col("__name")))
             .filter((in_last == (F.col("gap") < 0)) & (miss < F.abs("gap")))
             .groupBy("__name").agg(F.min(F.struct(miss, F.col("__place")))["__place"]).collect()}

    drawn = [w * BLOCKS + ((c >> _SHIFT) + 1 if c >= 0 else 0) for w, c in zip(whole, cut)]
    ends = split_quotas(drawn, shards, seed).cumsum(axis=0) if names else np.zeros((shards, 0), np.int64)
    rng = np.random.default_rng(seed + 1)
    out = [(n, size[i], float(target[i]), whole[i], cut[i], flips.get(n), drawn[i], *_permutation(drawn[i], rng),
            [int(e) for e in ends[:-1, i]]) for i, n in enumerate(names)]
    return spark.createDataFrame(
        out, "__name string, __source_size long, __target double, __whole int, __cut long, __flip long, "
             "__blocks long, __step long, __start long, __ends array<long>")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as its source's target asks, with the
    columns of ``docs``, gathered by shard and shuffled inside each shard.

    A shard is cut along its random order into partitions of its own, as many in all as
    ``spark.sql.shuffle.partitions`` asks, so their size doesn't depend on the number of shards."""
    seed, shards = options.get("seed", 17), options.get("shards", SHARDS)
    copies = plan(docs, into="__mix", **options).withColumn("__shard", F.explode("__mix.shards"))
    key, text = options.get("key", "doc_id"), options.get("text", "text")
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed + 2), F.col(key), F.col(text)), 1)
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // shards)
    part = F.shiftright(F.shiftright("__order", 31) * parts, 32)
    kept = [f"`{c}`" for c in docs.columns]
    return (copies.withColumn("__order", order)
            .repartitionById(shards * parts, (F.col("__shard") * parts + part).cast("int"))
            .sortWithinPartitions("__order").select(*kept))
