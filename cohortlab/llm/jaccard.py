"""Join documents whose sets of word shingles are nearly the same, without missing a link.

Two sets with a Jaccard similarity of 0.8 share at least 0.8 of either one's shingles.  So:

1. Each distinct set is taken once, however many documents have it.  Its shingles are dealt out
   by hash; where they meet, those that no other set holds are dropped.  A set that keeps less
   than 0.8 of its shingles can have no partner and leaves.
2. Shingles are ordered from rare to common.  Sets with a link share one of the first few, the
   prefix.  Every prefix shingle names one of its holders as a pivot, and sets meet under their
   common pivots; crowded pivots are cut into blocks that meet two by two.
3. Where they meet, sets of the same size and prefix form a group.  Pairs of groups are filtered
   by size and common prefix, and only then are their members compared in full.  Members that
   are already connected are not compared again, so a crowd of near copies gives few links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.llm.components import components
from cohortlab.llm.words import SPACED, hashed, portions, runs, split

WORDS = 5
PERCENT = 80
BUCKET = 2_000_000
BLOCK = 500
_TOKEN = np.uint64(16)


def _sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingles of each text."""
    words = [split(t, SPACED) for t in texts]
    all_words = hashed([w for part in words for w in part])
    ends = np.cumsum([len(part) for part in words])
    return [np.unique(runs(all_words[end - len(part):end], WORDS)) for part, end in zip(words, ends)]


def _name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def shingle_sets(docs: DataFrame, text: str = "text", into: str = "shingles") -> DataFrame:
    """``docs`` with the struct column ``into``: the number of distinct shingles, and a name that
    documents with the same set share (null for texts without words)."""
    @F.pandas_udf("struct<size:long,name:long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s for part in portions(batch) for s in _sets(list(batch.iloc[part]))]
            yield pd.DataFrame({"size": np.array([len(s) for s in sets], np.int64),
                                "name": pd.array([_name(s) if len(s) else None for s in sets], "Int64")})

    kept = [f"`{c}`" for c in docs.columns if c != into]
    return docs.select(*kept, described(F.col(text)).alias(into))


def _deal(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """The shingles of all sets by hash bucket, packed: for each portion of documents and bucket,
    the sets' names, how many shingles each has here, and six bytes for each shingle."""
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"]):
                sets = {_name(s): s for s in _sets(list(batch["text"].iloc[part])) if len(s)}
                if not sets:
                    continue
                lengths = np.array([len(s) for s in sets.values()])
                tokens = np.concatenate(list(sets.values()))
                owner = np.repeat(np.array(list(sets), np.int64), lengths)
                bucket = ((tokens & np.uint64(0xFFFF)) * np.uint64(buckets) >> _TOKEN).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                short = (tokens[order] >> _TOKEN).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
                yield _packed("bucket", bucket[order], owner[order], np.ascontiguousarray(short))

    return docs.select(F.col(text).alias("text")).mapInPandas(packed, f"bucket int, {_PACKED}")


_PACKED = "names binary, counts binary, tokens binary"


def _packed(key: str, keys: np.ndarray, owner: np.ndarray, tokens: np.ndarray) -> pd.DataFrame:
    """One row for each key, whose tokens stand together and in order of their owners."""
    place = np.arange(len(keys))
    fresh = (np.diff(keys, prepend=-1) != 0) | (np.diff(owner, prepend=0) != 0)
    fresh[:1] = True
    # Counts take two bytes, so a very long run is told in several pieces.
    fresh |= (place - np.maximum.accumulate(np.where(fresh, place, 0))) % 65535 == 0
    at = np.flatnonzero(fresh)
    names, counts = owner[at], np.diff(np.append(at, len(keys))).astype(np.uint16)
    starts = np.flatnonzero(np.diff(keys[at], prepend=-1))
    stops = np.append(starts[1:], len(at))
    ends = np.append(at, len(keys))
    return pd.DataFrame([(int(keys[at[i]]), names[i:j].tobytes(), counts[i:j].tobytes(), tokens[ends[i]:ends[j]].tobytes())
                         for i, j in zip(starts, stops)], columns=[key, "names", "counts", "tokens"])


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, bytes]:
    """The owner of every token, and the tokens' bytes."""
    names = np.frombuffer(b"".join(rows["names"]), np.int64)
    return np.repeat(names, np.frombuffer(b"".join(rows["counts"]), np.uint16)), b"".join(rows["tokens"])


def _shared(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Within one bucket, the shingles that several sets hold, dealt out again by the name of the set.
    A shingle's number has its frequency in front, so that numbers sort from rare to common."""
    owner, raw = _unpacked(rows)
    tokens = np.zeros((len(owner), 8), np.uint8)
    tokens[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    tokens = tokens.view("<i8").ravel()
    order = np.lexsort((owner, tokens))
    owner, tokens = owner[order], tokens[order]
    first = (np.diff(tokens, prepend=-1) != 0) | (np.diff(owner, prepend=0) != 0)
    first[:1] = True
    owner, tokens = owner[first], tokens[first]  # a set may come from several portions
    starts = np.flatnonzero(np.diff(tokens, prepend=-1))
    holders = np.diff(np.append(starts, len(tokens)))
    holders = np.repeat(holders, holders)
    owner, tokens = owner[holders > 1], (np.minimum(holders, 32767) << 48 | tokens)[holders > 1]
    order = np.lexsort((owner, owner % parts))
    return _packed("part", (owner % parts)[order], owner[order], tokens[order])


def _survivors(rows: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
    """The sets of one part that share enough of their shingles, each from rare to common."""
    owner, raw = _unpacked(rows)
    tokens = np.frombuffer(raw, np.int64)
    order = np.lexsort((tokens, owner))
    owner, tokens = owner[order], tokens[order]
    names, starts, counts = np.unique(owner, return_index=True, return_counts=True)
    sets = sets.set_index("name").reindex(names)
    keep = np.flatnonzero(100 * counts >= PERCENT * sets["size"].to_numpy(np.float64))
    return pd.DataFrame({"id": sets["id"].to_numpy()[keep].astype(np.int64), "size": sets["size"].to_numpy()[keep].astype(np.int32),
                         "tokens": pd.Series([tokens[starts[i]:starts[i] + counts[i]] for i in keep], dtype=object)})


class _Forest:
    """Which rows are connected so far."""

    def __init__(self, rows: int):
        self.label = np.arange(rows)

    def join(self, a: int, b: int) -> bool:
        one, other = self.label[a], self.label[b]
        if one == other:
            return False
        self.label[self.label == other] = one
        return True


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar sets of one or two blocks."""
    ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy(np.int64)
    sets, prefixes = list(rows["tokens"]), rows["prefix"].to_numpy(np.int64)
    groups: dict[tuple, list[int]] = {}
    for i, (s, p) in enumerate(zip(sets, prefixes)):
        groups.setdefault((sizes[i], s[:p].tobytes()), []).append(i)
    members = list(groups.values())
    heads = np.array([m[0] for m in members])
    head_sizes = sizes[heads]
    by_prefix = _Postings([sets[h][:prefixes[h]] for h in heads])
    by_token = _Postings(sets)
    forest, links = _Forest(len(rows)), []
    for g, own in enumerate(members):
        near = by_prefix.common(g) > 0
        near &= (100 * np.minimum(head_sizes, head_sizes[g]) >= PERCENT * np.maximum(head_sizes, head_sizes[g]))
        near[:g] = False
        others = np.array([i for k in np.flatnonzero(near) for i in members[k]])
        for a in own:
            open_ = others[forest.label[others] != forest.label[a]]
            if not len(open_):
                continue
            common = by_token.common(a)[open_]
            for b in open_[100 * common >= PERCENT * (sizes[a] + sizes[open_] - common)]:
                if forest.join(a, b):
                    links.append((ids[a], ids[b]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


class _Postings:
    """Which rows hold each number."""

    def __init__(self, rows: list[np.ndarray]):
        self.bounds = np.cumsum([0] + [len(r) for r in rows])
        _, self.number = np.unique(np.concatenate(rows), return_inverse=True)
        order = np.argsort(self.number, kind="stable")
        self.rows = np.repeat(np.arange(len(rows)), np.diff(self.bounds))[order]
        self.starts = np.append(np.flatnonzero(np.diff(self.number[order], prepend=-1)), len(order))

    def common(self, row: int) -> np.ndarray:
        """How many numbers each row has in common with ``row``."""
        own = self.number[self.bounds[row]:self.bounds[row + 1]]
        lengths = self.starts[own + 1] - self.starts[own]
        at = np.arange(lengths.sum()) + np.repeat(self.starts[own] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(self.rows[at], minlength=len(self.bounds) - 1)


def similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component) for every row of ``docs``.

    ``component`` is the least key that can be reached over links between documents with a
    Jaccard similarity of at least 0.8.  Documents with the same set are linked.  Null, empty
    and blank texts have no shingles and no links; a text of fewer than five words is one
    shingle.  Rows with the same key are each returned.  A row without a key takes the component
    of the documents with its set, or null.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "jaccard")
    rows = shingle_sets(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))).select(
        "id", "shingles.size", "shingles.name")
    rows = workspace.materialize(rows, f"{folder}/documents")
    classes = (rows.filter("name is not null").groupBy("name", "size").agg(F.min("id").alias("id"))
               .filter("id is not null"))
    total = classes.agg(F.sum("size")).first()[0] or 0

    parts = int(min(1 << 16, total // BUCKET + 1))
    shared = _deal(docs, text, parts).groupBy("bucket").applyInPandas(lambda rows: _shared(rows, parts), f"part int, {_PACKED}")
    own_part = F.pmod("name", F.lit(parts)).cast("int")
    near = shared.groupBy("part").cogroup(classes.withColumn("part", own_part).groupBy("part")).applyInPandas(
        _survivors, "id long, size int, tokens array<long>")
    least = F.ceil(F.col("size") * PERCENT / 100)
    near = near.withColumn("prefix", (F.size("tokens") - least + 1).cast("int"))
    near = workspace.materialize(near, f"{folder}/near")

    firsts = near.select("id", F.explode(F.slice("tokens", F.lit(1), F.col("prefix"))).alias("token"))
    pivots = firsts.groupBy("token").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).filter("pivot < last")
    met = workspace.materialize(firsts.join(pivots, "token").select("id", "pivot").distinct(), f"{folder}/pivots")
    blocks = met.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = (met.join(blocks, "pivot").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    links = pairs.join(near, "id").groupBy("pivot", "i", "j").applyInPandas(_compare, "a long, b long")
    found = components(links, "jaccard-components")

    classes = (classes.join(found, F.col("id") == F.col("node"), "left")
               .select(F.col("name").alias("n"), F.col("size").alias("s"), F.coalesce("component", "id").alias("component")))
    return (rows.join(classes, (F.col("name") == F.col("n")) & (F.col("size") == F.col("s")), "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component")))
