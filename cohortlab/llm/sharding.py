"""Place documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table; the shards take turns claiming their next free slot.  All shards end up
with equally many slots (give or take one), and adding or removing a shard moves
few slots.  A document's slot is the hash of its key, so placement is one lookup
in a table whose size is fixed by ``slots``, never by the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537
MAX_SLOTS = 1_000_003


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def lookup_table(shards: int, slots: int = SLOTS) -> list[int]:
    """The shard that owns each slot.  ``slots`` must be prime, so that every step
    width visits all slots, and at least the number of shards."""
    if not _is_prime(slots) or slots > MAX_SLOTS:
        raise ValueError(f"slots must be a prime number up to {MAX_SLOTS}, not {slots}")
    if not 0 < shards <= slots:
        raise ValueError(f"shards must lie between 1 and {slots}, not {shards}")
    slot, step = [], []
    for shard in range(shards):
        digest = hashlib.sha256(f"shard-{shard}".encode()).digest()
        slot.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(min(shards, left) if left < shards else shards):
            at = slot[shard]
            while owner[at] >= 0:
                at = (at + step[shard]) % slots
            owner[at] = shard
            slot[shard] = (at + step[shard]) % slots
            left -= 1
            if not left:
                break
    return owner


def _table(spark: SparkSession, shards: int, slots: int) -> DataFrame:
    return spark.createDataFrame(list(enumerate(lookup_table(shards, slots))), "__slot int, __shard int")


def place(docs: DataFrame, shards: int, key: str = "doc_id", content: str = "text",
          slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace columns of those names.

    Rows with the same key share a shard.  Rows without a key are placed by the hash of
    their content, so they spread over all shards; rows with neither share one shard.  An
    empty table stays empty.
    """
    hashed = F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(key)), F.xxhash64(content))
    rows = docs.withColumn("__slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    kept = [f"`{c}`" for c in docs.columns if c not in ("slot", "shard")]
    return (rows.join(F.broadcast(_table(docs.sparkSession, shards, slots)), "__slot")
            .select(*kept, F.col("__slot").alias("slot"), F.col("__shard").alias("shard")))


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed documents as one folder per shard, each of ``files_per_shard`` files."""
    part = F.pmod(F.col("slot"), F.lit(files_per_shard))
    shards = placed.select("shard").distinct().count()
    (placed.withColumn("__part", part).repartition(max(1, shards * files_per_shard), "shard", "__part")
     .drop("__part").write.partitionBy("shard").parquet(path))
