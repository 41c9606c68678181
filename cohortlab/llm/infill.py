"""Fill-in-the-middle training texts: cut each document in three and move the middle to the end.

Cuts fall between words, so a cut is the rank of a boundary, and its place in the text has to be
looked up.  ``index_boundaries`` learns that lookup once for each text: straight lines, none more
than ``BOUND`` characters off, predict a boundary's offset from its rank, and one byte for each
boundary says what the line misses.  Stored with the documents, the index serves every epoch's
cuts (``rearrange`` with another seed) without reading words again.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: With rounding, what a line misses by fits one byte.
BOUND = 126
SEED = 42
#: Of 100 texts, how many are rearranged, and of 100 of those, how many with the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

_INDEX = "struct<units:bigint,ranks:array<int>,offsets:array<int>,slopes:array<double>,missed:binary>"


def boundaries(text: str) -> np.ndarray:
    """Where units begin and end, in characters, from 0 to the length.  A unit is a word with the
    white space before it, or the white space at the end."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.concatenate([[0], ends, [len(codes)]]) if len(codes) else np.zeros(1, np.int64)


def fit_lines(offsets: np.ndarray, bound: int = BOUND) -> tuple[np.ndarray, np.ndarray]:
    """First rank and slope of each line.  A line starts at its first boundary and goes on as long
    as one slope passes every boundary at most ``bound`` away."""
    ranks, slopes = [], []
    start, n = 0, len(offsets)
    reach = 256
    while start < n:
        while True:
            rise = offsets[start + 1:start + 1 + reach] - offsets[start]
            run = np.arange(1, len(rise) + 1)
            steepest = np.minimum.accumulate((rise + bound) / run)
            flattest = np.maximum.accumulate((rise - bound) / run)
            fits = int(np.searchsorted(flattest > steepest, True))
            if fits < reach or start + 1 + reach >= n:
                break
            reach *= 2
        ranks.append(start)
        slopes.append((steepest[fits - 1] + flattest[fits - 1]) / 2 if fits else 0.0)
        start += 1 + fits
    return np.array(ranks), np.array(slopes)


def _index(text: str | None) -> tuple:
    offsets = boundaries(text or "")
    ranks, slopes = fit_lines(offsets)
    line = np.repeat(np.arange(len(ranks)), np.diff(np.append(ranks, len(offsets))))
    predicted = np.floor(offsets[ranks][line] + slopes[line] * (np.arange(len(offsets)) - ranks[line]) + 0.5)
    missed = (offsets - predicted + 128).astype(np.uint8).tobytes()
    return len(offsets) - 1, ranks, offsets[ranks], slopes, missed


def index_boundaries(docs: DataFrame, text: str = "text", into: str = "boundaries") -> DataFrame:
    """``docs`` with the index of each text's boundaries in the struct column ``into``: the number
    of units, the lines (first rank, offset there, slope) and a byte for each boundary.

    A null text has the index of an empty one: no units.  An existing column ``into`` is replaced.
    """
    @F.pandas_udf(_INDEX)
    def indexed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_index(t) for t in texts], columns=["units", "ranks", "offsets", "slopes", "missed"])

    return docs.select(*[f"`{c}`" for c in docs.columns if c != into], indexed(text).alias(into))


def offset_of(index: Column, rank: Column) -> Column:
    """The exact offset of the boundary with this rank: the line's prediction, set right."""
    line = F.size(F.filter(index["ranks"], lambda first: first <= rank))
    predicted = F.floor(F.element_at(index["offsets"], line)
                        + F.element_at(index["slopes"], line) * (rank - F.element_at(index["ranks"], line)) + 0.5)
    missed = F.conv(F.hex(F.substring(index["missed"], rank.cast("int") + 1, F.lit(1))), 16, 10).cast("int") - 128
    return (predicted + missed).cast("int")


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "|".join(map(re.escape, marks)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def rearrange(docs: DataFrame, key: str = "doc_id", text: str = "text", boundaries: str = "boundaries",
              into: str = "infill", seed: int = SEED, rearranged: int = REARRANGED,
              suffix_first: int = SUFFIX_FIRST, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``docs`` (as ``index_boundaries`` returns them) with the struct column ``into``:

    - ``form``: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``;
    - ``output``: the text to train on;
    - ``prefix_chars`` and ``middle_chars``: lengths of these parts, null in plain texts.

    Cuts and form follow from the seed and the key alone, so reruns agree, rows with the same key
    are treated alike, and rows without a key as if it were empty.  Null and empty texts give an
    empty plain output, and texts that hold a mark themselves stay plain.  A mark must not hold
    its own first character twice.  An existing column ``into`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c != into]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = F.transform(F.array(*[F.lit(1 + 8 * i) for i in range(4)]),
                        lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("long"))
    own = F.coalesce(F.col(text), F.lit(""))
    draw, index = F.col("__draws"), F.col(boundaries)
    ranks = [draw[i] % (index["units"] + 1) for i in range(2)]
    held = F.lit(False)
    for mark in marks:
        held = held | F.contains(own, F.lit(mark))
    form = (F.when((own == "") | held | (draw[2] >= rearranged), "plain")
            .when(draw[3] < suffix_first, "spm").otherwise("psm"))
    draws = F.transform(draws, lambda d, i: F.when(i < 2, d).otherwise(d % 100))
    cut = docs.withColumn("__draws", draws).withColumn("__form", form)
    moved = F.col("__form") != "plain"
    cut = (cut.withColumn("__from", F.when(moved, offset_of(index, F.least(*ranks))))
           .withColumn("__to", F.when(moved, offset_of(index, F.greatest(*ranks)))))
    start, stop = F.col("__from"), F.col("__to")
    prefix, middle = F.substring(own, F.lit(1), start), F.substring(own, start + 1, stop - start)
    suffix = F.substring(own, stop + 1, F.length(own) - stop)
    before, after, between = map(F.lit, marks)
    output = (F.when(F.col("__form") == "psm", F.concat(before, prefix, after, suffix, between, middle))
              .when(F.col("__form") == "spm", F.concat(after, suffix, before, prefix, between, middle)).otherwise(own))
    return cut.select(*kept, F.struct(
        F.col("__form").alias("form"), output.alias("output"), start.cast("long").alias("prefix_chars"),
        (stop - start).cast("long").alias("middle_chars")).alias(into))
