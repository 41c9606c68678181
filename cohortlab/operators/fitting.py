"""Bayesian fit of a unit segment from the origin to scattered (x, y) points.

Model: each point is a true point r * (cos alpha, sin alpha), with r uniform
on [0, 1], plus independent Gaussian scatter of width sigma in x and y.  The
likelihood of one point at angle alpha is the line integral

    L = (1 / (2 pi sigma^2)) * integral_0^1 exp(-((r - t)^2 + d^2) / (2 sigma^2)) dr,

with t = x cos alpha + y sin alpha (along the segment) and
d = -x sin alpha + y cos alpha (across it).  The slope form a = tan(alpha)
describes the same segment, so its likelihood is the angle likelihood at
atan(a); only the prior differs.

Every task evaluates its points at every grid value in NumPy, in log space so that
points far from the segment do not underflow, and passes on one sum per group and
grid value; Spark adds these up.  Normalising,
cumulative sums and the estimates then run on one small row set per group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Log priors on the slope a (up to a constant): flat, and 1 / (1 + a^2), which
# is what a flat prior on the angle becomes after the change of variable a = tan(alpha).
SLOPE_PRIORS = {
    "flat": lambda a: F.lit(0.0),
    "flat_angle": lambda a: -F.log1p(a * a),
}


def _grid(n_angles: int, n_slopes: int) -> F.Column:
    """Array of (parameter, i, value, angle, log_width) over both grids.

    Slopes are the tangents of evenly spaced angles inside the quarter circle, so none is too
    steep to be found; log_width is the log of the slope range that each of them stands for.
    """
    angles = F.transform(F.sequence(F.lit(0), F.lit(n_angles - 1)), lambda i: F.struct(
        F.lit("alpha").alias("parameter"), i.alias("i"),
        (i * F.lit(math.pi / 2 / (n_angles - 1))).alias("value"),
        (i * F.lit(math.pi / 2 / (n_angles - 1))).alias("angle"), F.lit(0.0).alias("log_width")))

    def slope(i: F.Column) -> F.Column:
        angle = (i + F.lit(0.5)) * F.lit(math.pi / 2 / n_slopes)
        return F.struct(F.lit("a").alias("parameter"), i.alias("i"), F.tan(angle).alias("value"),
                        angle.alias("angle"), (F.lit(-2.0) * F.log(F.cos(angle))).alias("log_width"))

    slopes = F.transform(F.sequence(F.lit(0), F.lit(n_slopes - 1)), slope)
    return F.concat(angles, slopes)


def log_along(t: np.ndarray, sigma: float) -> np.ndarray:
    """ln of the integral of exp(-(r - t)^2 / (2 sigma^2)) over r from 0 to 1, by Gauss-Legendre
    quadrature.  The value at the nearest point of the segment is taken out first, so points far
    from the segment do not underflow."""
    nodes, weights = np.polynomial.legendre.leggauss(int(4 / sigma) + 12)
    nearest = (np.clip(t, 0, 1) - t) ** 2
    total = np.zeros_like(t)
    for r, w in zip((nodes + 1) / 2, weights / 2):
        total += w * np.exp((nearest - (r - t) ** 2) / (2 * sigma * sigma))
    return np.log(total) - nearest / (2 * sigma * sigma)


class Along:
    """``log_along`` by cubic interpolation between closely spaced values and slopes (errors near
    1e-12), which takes a fraction of the quadrature's time.  Beyond its range it integrates."""

    def __init__(self, sigma: float):
        self.sigma, self.step, self.low = sigma, sigma / 200, -1.0
        at = self.low + self.step * np.arange(int(3 / self.step) + 2)
        self.value = log_along(at, sigma)
        scale = 2 * sigma * sigma
        self.slope = (np.exp(-at ** 2 / scale - self.value) - np.exp(-(1 - at) ** 2 / scale - self.value)) * self.step

    def __call__(self, t: np.ndarray) -> np.ndarray:
        place = (t - self.low) / self.step
        inside = (place >= 0) & (place < len(self.value) - 1)
        i = np.where(inside, place, 0).astype(np.int64)
        u = place - i
        rise = self.value[i + 1] - self.value[i]
        left, right = self.slope[i] - rise, self.slope[i + 1] - rise
        out = self.value[i] + u * (rise + (1 - u) * ((1 - u) * left - u * right))
        if not inside.all():
            out[~inside] = log_along(t[~inside], self.sigma)
        return out


def log_likelihood(x: np.ndarray, y: np.ndarray, angle: np.ndarray, sigma: float, along=None) -> np.ndarray:
    """ln L of points at angles; the arrays are broadcast against each other."""
    t = x * np.cos(angle) + y * np.sin(angle)
    d = y * np.cos(angle) - x * np.sin(angle)
    found = along(t) if along else log_along(t, sigma)
    return found - d * d / (2 * sigma * sigma) - math.log(2 * math.pi * sigma * sigma)


def point_log_likelihood(x: F.Column, y: F.Column, angle: F.Column, sigma: float) -> F.Column:
    """ln L of one point at one angle."""
    @F.pandas_udf("double")
    def found(x: pd.Series, y: pd.Series, angle: pd.Series) -> pd.Series:
        return pd.Series(log_likelihood(x.to_numpy(), y.to_numpy(), angle.to_numpy(), sigma))
    return found(x, y, angle)


def _sums(sigma: float, angles: np.ndarray):
    """A function from points to one row per group and batch: their number and, for every angle,
    the sum of their log likelihoods."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        along = Along(sigma)
        for batch in batches:
            keys = batch.select(batch.schema.names[:-2])
            group = pa.Table.from_batches([keys]).append_column("_row", pa.array(np.arange(len(batch)))) \
                .group_by(keys.schema.names).aggregate([("_row", "list")])
            x, y = (batch.column(c).to_numpy() for c in ("_x", "_y"))
            rows = group["_row_list"].to_pylist()
            totals = [sum(log_likelihood(x[part, None], y[part, None], angles, sigma, along).sum(0)
                          for part in np.array_split(own, len(own) // 1000 + 1)) for own in rows]
            yield from group.drop_columns("_row_list").select(keys.schema.names) \
                .append_column("_n", pa.array([len(own) for own in rows], pa.int64())) \
                .append_column("_sums", pa.array(totals, pa.list_(pa.float64()))).to_batches()
    return summed


def fit_segments(points: DataFrame, by: list[str], x: str = "x", y: str = "y", sigma: float = 0.1,
                 n_angles: int = 181, n_slopes: int = 201) -> DataFrame:
    """Per group of ``by``, best fits of the angle (flat prior) and slope (both priors).

    Rows: by..., parameter ('alpha' or 'a'), prior, n_points, ml (maximum
    likelihood), map (maximum posterior) and median (first grid value whose
    cumulative posterior mass exceeds one half).  Points with a null
    coordinate are left out.  Ties go to the smaller grid value.  Slopes have no
    upper limit, so the flat slope prior gives steep lines most of its weight;
    with few points its median is steeper than the line they suggest.
    """
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    angles = np.concatenate([np.arange(n_angles) * (math.pi / 2 / (n_angles - 1)),
                             (np.arange(n_slopes) + 0.5) * (math.pi / 2 / n_slopes)])
    schema = T.StructType([*pts.schema.fields[:-2], T.StructField("_n", T.LongType()),
                           T.StructField("_sums", T.ArrayType(T.DoubleType()))])
    sums = pts.mapInArrow(_sums(sigma, angles), schema).select(*by, "_n", F.posexplode("_sums").alias("_at", "_ll"))
    summed = sums.groupBy(*by, "_at").agg(F.sum("_ll").alias("loglik"), F.sum("_n").alias("n_points")).select(
        *by, "loglik", "n_points", F.inline(F.slice(_grid(n_angles, n_slopes), F.col("_at") + 1, 1)))
    priors = F.explode(F.when(F.col("parameter") == "alpha", F.array(
        F.struct(F.lit("flat").alias("prior"), F.lit(0.0).alias("log_prior")))).otherwise(F.array(
            *[F.struct(F.lit(name).alias("prior"), log_prior(F.col("value")).alias("log_prior"))
              for name, log_prior in SLOPE_PRIORS.items()])))
    post = summed.select("*", priors.alias("_p")).select(
        *by, "parameter", "i", "value", "log_width", "loglik", "n_points", "_p.prior", (F.col("loglik") + F.col("_p.log_prior")).alias("lp"))
    keys = [*by, "parameter", "prior"]
    w = Window.partitionBy(*keys)
    weight = F.col("lp") + F.col("log_width")
    post = post.withColumn("_w", F.exp(weight - F.max(weight).over(w)))
    post = post.withColumn("mass", F.col("_w") / F.sum("_w").over(w))
    post = post.withColumn("cdf", F.sum("mass").over(w.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)))
    best = lambda score: F.min_by(F.col("value"), F.struct(-F.col(score), F.col("i")))
    return post.groupBy(*keys).agg(
        F.max("n_points").alias("n_points"),
        best("loglik").alias("ml"),
        best("lp").alias("map"),
        F.min(F.when(F.col("cdf") > 0.5, F.col("value"))).alias("median"),
    )
