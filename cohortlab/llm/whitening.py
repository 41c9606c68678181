"""Whiten embeddings with a covariance that is exact to the last integer.

Vectors are rounded down to steps of 1/64.  Every task slices its rows into bits: each
dimension, less its smallest value there, becomes one plane for each binary digit, with the
rows side by side in 64-bit words.  The AND of two planes, counted and weighed by both digits,
gives their part of the cross-product, so all sums are whole numbers and don't depend on the
order of rows or tasks.  They are centred as whole numbers too, and only then become doubles
for the eigenvectors.

A task sends one number for each pair of dimensions, whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace

STEPS = 64
COMPONENTS = 32
#: Entries further out than this many steps count as this far, so that 64 bits hold a batch's sums.
FURTHEST = 1 << 40

_SUMS = "width int, a int, b int, total decimal(38,0)"


class Model(NamedTuple):
    """What whitening needs: number of rows, sums by dimension (in steps), one row of weights for
    each component, the share of the variance that each explains, and how far the covariance of
    the whitened rows is from the identity."""

    rows: int
    sums: list[int]
    weights: np.ndarray
    explained: list[float]
    identity_error: float


def _steps(entries: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(entries.astype(np.float64) * STEPS), -FURTHEST, FURTHEST).astype(np.int64)


def _planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The binary digits of every column of whole numbers from 0 up, with the rows packed into
    words; the column of each plane; its digit's place."""
    rows = len(values)
    digits = [int(top).bit_length() for top in values.max(axis=0)]
    column = np.repeat(np.arange(len(digits)), digits)
    place = np.concatenate([np.arange(d) for d in digits])
    packed = np.zeros((len(column), -(-rows // 64) * 8), np.uint8)
    for digit in range(max(digits)):
        own = place == digit
        bits = ((values[:, column[own]] >> digit) & 1).astype(np.uint8)
        packed[own, :-(-rows // 8)] = np.packbits(bits, axis=0).T
    return packed.view(np.uint64), column, place


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums over the rows of all products of two columns, as Python integers.  Column 0 of
    the result stands for the number 1, so it holds the number of rows and the plain sums."""
    rows, width = values.shape
    least = np.append(0, values.min(axis=0))
    shifted = np.ones((rows, width + 1), np.int64)
    shifted[:, 1:] = values - least[1:]
    planes, column, place = _planes(shifted)
    weight = np.int64(1) << place
    # A column that never leaves its least value has no planes, and its sums stay zero.
    own, first = np.unique(column, return_index=True)
    found = np.zeros((width + 1, width + 1), object)
    for i, plane in enumerate(planes):
        counts = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
        found[column[i], own] += np.add.reduceat(counts * weight, first).astype(object) * int(weight[i])
    least, sums = least.astype(object), found[0].copy()
    return found + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        vectors = batch.column(0)
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths):
            own = vectors.filter(pa.array(widths == width)).flatten().to_numpy(zero_copy_only=False)
            found = cross_products(_steps(own.reshape(-1, width)))
            totals[width] = totals[width] + found if width in totals else found
    for width, found in totals.items():
        a, b = np.triu_indices(width + 1)
        yield pa.record_batch([pa.array(np.full(len(a), width), pa.int32()), pa.array(a, pa.int32()),
                               pa.array(b, pa.int32()),
                               pa.array([Decimal(int(t)) for t in found[a, b]], pa.decimal128(38, 0))],
                              names=["width", "a", "b", "total"])


def _usable(vector: str) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda v: F.abs(v) < float("inf"))


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Model | None:
    """The whitening of all usable vectors: those that are not null or empty and hold finite
    numbers only.  Where lengths differ, it's for the most frequent one (the shortest of several).

    The driver gets one number for each pair of dimensions.  Components that only rounding tells
    from no variance at all are left out.  None without any usable vector.
    """
    spark = vectors.sparkSession
    sums = (vectors.filter(_usable(vector)).select(F.col(vector).alias("vector")).mapInArrow(_scatter, _SUMS)
            .groupBy("width", "a", "b").agg(F.sum("total").alias("total")))
    sums = workspace.materialize(sums, f"{workspace.run_folder(spark, 'whitening')}/sums")
    widest = sums.filter("a = 0 and b = 0").orderBy(F.desc("total"), "width").first()
    if widest is None:
        return None
    width, rows = widest["width"], int(widest["total"])
    found = np.zeros((width + 1, width + 1), object)
    for row in sums.filter(F.col("width") == width).toLocalIterator():
        found[row["a"], row["b"]] = found[row["b"], row["a"]] = int(row["total"])
    centred = rows * found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    covariance = (centred / rows ** 2).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions.T[::-1]
    kept = int((values[:components] > width * np.finfo(float).eps * max(values[0], 0)).sum())
    weights = directions[:kept] / np.sqrt(values[:kept, None])
    weights *= np.sign(weights[np.arange(kept), np.abs(weights).argmax(axis=1)])[:, None]
    off = np.abs(weights @ covariance @ weights.T - np.eye(kept))
    return Model(rows, [int(s) for s in found[0, 1:]], weights, [float(v) for v in values[:kept] / values.sum()] if kept else [],
                 float(off.max()) if kept else 0.0)


def whiten(vectors: DataFrame, model: Model | None, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with the struct column ``into``: ``values``, the row's whitened coordinates by
    falling variance, and ``deviation``, the exact sum over dimensions of
    (rows x entry - sum of the dimension) squared, with entries in steps.

    Both are null for vectors that ``fit`` leaves out.  An existing column ``into`` is replaced; all
    other columns and all rows stay.
    """
    kind = "struct<values:array<double>,deviation:decimal(38,0)>"
    kept = [f"`{c}`" for c in vectors.columns if c != into]
    if model is None:
        return vectors.select(*kept, F.struct(F.lit(None).cast("array<double>").alias("values"),
                                              F.lit(None).cast("decimal(38,0)").alias("deviation")).alias(into))
    rows, width, weights = model.rows, len(model.sums), model.weights
    sums = np.array(model.sums, object)

    @F.pandas_udf(kind)
    def project(own: pd.Series) -> pd.DataFrame:
        there = own.notna().to_numpy()
        values, deviations = np.full(len(own), None, object), np.full(len(own), None, object)
        if there.any():
            steps = _steps(np.stack(own[there].to_numpy()))
            largest = rows * int(np.abs(steps).max()) + max(map(abs, model.sums))
            exact = np.int64 if width * largest ** 2 < 1 << 63 else object
            away = steps.astype(exact) * rows - sums.astype(exact)
            deviations[there] = [Decimal(int(d)) for d in (away * away).sum(axis=1)]
            values[there] = pd.Series([*((away / rows).astype(np.float64) @ weights.T)]).to_numpy()
        return pd.DataFrame({"values": values, "deviation": deviations})

    fitting = F.when(_usable(vector) & (F.size(vector) == width), F.col(vector))
    return vectors.select(*kept, project(fitting).alias(into))
