"""Exact search for the nearest binary codes by multi-index hashing.

A code of 64 bits is cut into four segments.  If two codes differ in fewer than 4(r + 1) bits, one
of their segments differs in at most r bits.  So the search looks up all segment values within r
bits of the query's, for r = 0, 1, 2, ..., and verifies what it finds.  It ends as soon as the kth
best distance is less than 4(r + 1), because nothing nearer, or as near, can be left.

Equal codes are searched once, however many rows hold them.  Codes and queries are cut into blocks
of bounded size; every pair of blocks is one task, which returns the best few of its own.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlab import workspace

BITS, SEGMENTS = 64, 4
_WIDTH = BITS // SEGMENTS
NEIGHBOURS = 10
CODES, QUERIES = 1 << 17, 1 << 12


def binary_code(vector: Column) -> Column:
    """The signs of the first 64 coordinates as the bits of a long; absent and null ones count as
    negative.  Null for a null vector."""
    bit = F.transform(F.slice(vector, 1, BITS), lambda x, i: F.when(
        x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(bit, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


@cache
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(_WIDTH), radius)], np.uint64)


def _segment(codes: np.ndarray, number: int) -> np.ndarray:
    return codes >> np.uint64(number * _WIDTH) & np.uint64((1 << _WIDTH) - 1)


class CodeIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.starts = [], []
        for number in range(SEGMENTS):
            values = _segment(codes, number).astype(np.int64)
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.append(0, np.cumsum(np.bincount(values, minlength=1 << _WIDTH))))

    def _at(self, query: np.uint64, radius: int) -> np.ndarray:
        """Codes with a segment exactly ``radius`` bits from the query's."""
        found = []
        for number in range(SEGMENTS):
            values = (_segment(query, number) ^ _masks(radius)).astype(np.int64)
            start, stop = self.starts[number][values], self.starts[number][values + 1]
            lengths = (stop - start)[stop > start]
            at = np.arange(lengths.sum()) + np.repeat(start[stop > start] - np.cumsum(lengths) + lengths, lengths)
            found.append(self.order[number][at])
        return np.concatenate(found)

    def nearest(self, query: np.uint64, holders: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codes that together have at least ``k`` holders, with all codes as near as the
        last of them, and their distances."""
        rows = np.zeros(0, np.int64)
        for radius in range(_WIDTH + 1):
            rows = np.unique(np.concatenate([rows, self._at(query, radius)]))
            distance = np.bitwise_count(self.codes[rows] ^ query).astype(np.int64)
            order = np.argsort(distance, kind="stable")
            held = np.cumsum(holders[rows[order]])
            last = np.searchsorted(held, k)
            if last < len(held) and distance[order[last]] < SEGMENTS * (radius + 1):
                keep = distance <= distance[order[last]]
                return rows[keep], distance[keep]
        return rows, distance


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query, rank, neighbour, distance): the ``k`` rows whose codes are nearest to each query row.

    Equal distances are ranked by key.  A row is never its own neighbour.  Rows without key or
    vector take no part; with fewer than ``k`` other rows, all of them are returned.  Rows that
    repeat a key are one row per code.
    """
    spark = vectors.sparkSession
    folder = workspace.run_folder(spark, "nearest")
    rows = (vectors.select(F.col(key).cast("long").alias("id"), binary_code(F.col(vector)).alias("code"),
                           F.coalesce(queries, F.lit(False)).alias("asks")).dropna().distinct())
    rows = workspace.materialize(rows, f"{folder}/codes")

    # Only the first k + 1 holders of a code can be among the nearest k of anyone.
    first = Window.partitionBy("code").orderBy("id")
    held = (rows.select("code", "id").distinct().withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
            .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    held = workspace.materialize(held, f"{folder}/held")
    asked = rows.filter("asks").select("code").distinct()
    parts = held.count() // CODES + 1
    asked_parts = asked.count() // QUERIES + 1
    part = F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int")
    codes = held.withColumn("part", part).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(asked_parts - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("code", F.lit(1)), F.lit(asked_parts)).cast("int")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(codes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = CodeIndex(codes["code"].to_numpy(np.int64).view(np.uint64))
        ids = codes["ids"].to_numpy()
        holders = np.array([len(i) for i in ids], np.int64)
        out = []
        for query in asked["code"].to_numpy(np.int64) if len(codes) else []:
            found, distance = index.nearest(np.int64(query).view(np.uint64), holders, k + 1)
            near = sorted((int(d), int(i)) for r, d in zip(found, distance) for i in ids[r])[:k + 1]
            out.append((query, [i for _, i in near], [d for d, _ in near]))
        return pd.DataFrame(out, columns=["code", "ids", "distances"])

    best = codes.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInPandas(
        search, "code long, ids array<long>, distances array<int>")
    pairs = F.flatten(F.collect_list(F.arrays_zip(F.col("distances").alias("distance"), F.col("ids").alias("id"))))
    best = best.groupBy("code").agg(F.slice(F.array_sort(pairs), 1, k + 1).alias("near"))
    asking = rows.filter("asks").select(F.col("id").alias("query"), "code").distinct()
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query")), 1, k)
    return (asking.join(best, "code").select("query", F.posexplode(others).alias("place", "found"))
            .select("query", (F.col("place") + 1).alias("rank"), F.col("found.id").alias("neighbour"), "found.distance"))
