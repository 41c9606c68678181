"""Score documents for toxicity with a small convolutional network over words.

A word's embedding is the sum of two hashed ones, for the word and for its first letters, so
that inflected forms of a word share what is learnt about it.  Filters of several widths slide
over the whole text, and the largest response of each filter feeds a logistic output.  One
coordinate of each embedding starts at the log-odds of standing in a toxic document, which gives
max pooling a signal from the start.

All labelled documents that aren't held out are learnt from.  Three in four train the network:
they are dealt into shards, each task trains a copy of the network on a shard, and after every
round Spark averages what the copies have changed.  The others calibrate a decision threshold for
every language, as recognised from the text, and scores are shifted so that the threshold of each
language lies at 0.7.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.llm import language, samples
from cohortlab.llm.words import ALNUM, hashed, portions, split

THRESHOLD = 0.7
SHARD = 16_000_000    # characters that one task trains on
ROUNDS = 3
BUCKETS = 1 << 15
WIDTH = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
STEM = 4


def word_ids(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems (two columns) of all texts in a row, each text followed by gaps (0),
    and where texts start."""
    gap = max(WIDTHS) - 1
    parts = [split(t, ALNUM) for t in texts]
    words = [w for p in parts for w in p]
    stems = [b"^" + w[:STEM].encode() for w in b" ".join(words).decode("utf-8", "replace").split(" ")] if words else []
    ids = np.stack([hashed(words), hashed(stems)], 1) % np.uint64(BUCKETS - 1) + np.uint64(1)
    lengths = np.array([len(p) for p in parts], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + gap + 1)])[:-1]
    out = np.zeros((int((lengths + gap + 1).sum()), 2), np.int64)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(parts)) * (gap + 1), lengths)] = ids
    return out, starts


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Network:
    """Embeddings, filters of each width, and the output weights."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.words = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
        self.words[0] = 0
        self.filters = {w: rng.normal(0, 0.1, (w, WIDTH, FILTERS)).astype(np.float32) for w in WIDTHS}
        for kernel in self.filters.values():
            kernel[:, 0, ::3] = kernel[:, 1, 1::3] = 1 / len(kernel)
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(-1)

    def responses(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Every filter's response at every word; positions in a gap after a text give none."""
        columns = []
        gaps = ids[:, 0] == 0
        gaps[starts] = False
        n = len(ids)
        vectors = self.words[ids[:, 0]] + self.words[ids[:, 1]]
        for kernel in self.filters.values():
            z = vectors @ kernel[0]
            for j in range(1, len(kernel)):
                z[:n - j] += vectors[j:] @ kernel[j]
            columns.append(z)
        z = np.concatenate(columns, 1)
        z[gaps] = -np.inf
        return z

    def logits(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0)
        pooled = np.maximum.reduceat(self.responses(ids, starts), starts, axis=0)
        return np.maximum(pooled, 0) @ self.out + self.bias

    def train(self, ids: np.ndarray, starts: np.ndarray, toxic: np.ndarray, share: float, epochs: int = 2,
              batch: int = 64, rate: float = 0.01, seed: int = 6) -> None:
        """Logistic loss by Adam steps.  ``share`` of all documents are toxic; both classes weigh the same."""
        rng = np.random.default_rng(seed)
        ends = np.append(starts[1:], len(ids))
        weight = np.where(toxic, 0.5 / share, 0.5 / (1 - share))
        values = [self.words, *self.filters.values(), self.out]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(starts))
            for rows in np.array_split(order, max(1, len(order) // batch)):
                own = np.concatenate([ids[starts[r]:ends[r]] for r in rows])
                at = np.concatenate([[0], np.cumsum(ends[rows] - starts[rows])])[:-1]
                step += 1
                for v, g, (m, s) in zip(values, self._slopes(own, at, toxic[rows], weight[rows]), moments):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
                self.words[0] = 0

    def start_from_odds(self, bad: np.ndarray, good: np.ndarray, n_bad: int, n_good: int) -> None:
        """``bad`` and ``good``: in how many toxic and other documents each word (row 0) and stem (row 1) stands."""
        for part in (0, 1):
            odds = np.log((bad[part] + 0.5) / (n_bad + 1)) - np.log((good[part] + 0.5) / (n_good + 1))
            # A word seen in few documents says little.
            self.words[1:, part] = (odds * (1 - np.exp(-(bad[part] + good[part]) / 10)))[1:]

    def values(self) -> np.ndarray:
        """All parameters, in rows of ``WIDTH``."""
        flat = np.concatenate([self.words.ravel(), *(k.ravel() for k in self.filters.values()), self.out, [self.bias]])
        return np.pad(flat, (0, -len(flat) % WIDTH)).astype(np.float32).reshape(-1, WIDTH)

    def put(self, values: np.ndarray) -> None:
        """Take over parameters in the form of ``values``."""
        flat, at = values.astype(np.float32).ravel(), 0
        for own in (self.words, *self.filters.values(), self.out):
            own[...] = flat[at:at + own.size].reshape(own.shape)
            at += own.size
        self.bias = flat[at]

    def _slopes(self, ids, starts, toxic, weight) -> list[np.ndarray]:
        z = self.responses(ids, starts)
        pooled = np.maximum.reduceat(z, starts, axis=0)
        error = (_sigmoid(np.maximum(pooled, 0) @ self.out + self.bias) - toxic) * weight / len(starts)
        self.bias -= np.float32(0.05 * error.sum())
        owner = np.searchsorted(starts, np.arange(len(ids)), "right") - 1
        position, column = np.nonzero(z == pooled[owner])
        _, first = np.unique(owner[position] * z.shape[1] + column, return_index=True)
        position, column = position[first], column[first]
        row = owner[position]
        flow = np.where(pooled[row, column] > 0, error[row] * self.out[column], 0).astype(np.float32)
        words = np.zeros_like(self.words)
        slopes = [words]
        for k, kernel in enumerate(self.filters.values()):
            own = (column // FILTERS == k) & (flow != 0)
            g = np.zeros_like(kernel)
            for j in range(len(kernel)):
                word, stem = ids[np.minimum(position[own] + j, len(ids) - 1)].T
                np.add.at(g[j].T, column[own] % FILTERS, flow[own, None] * (self.words[word] + self.words[stem]))
                back = flow[own, None] * kernel[j].T[column[own] % FILTERS]
                np.add.at(words, word, back)
                np.add.at(words, stem, back)
            slopes.append(g)
        return [*slopes, (error @ np.maximum(pooled, 0)).astype(np.float32)]


def calibrate(logits: np.ndarray, toxic: np.ndarray, langs: list[str], counts: np.ndarray) -> dict[str, float]:
    """The threshold of each language, as a logit, with the fewest errors on its own documents;
    all documents together count as much as ten of its own, which steadies rare languages.
    Each row stands for ``counts`` documents."""
    known = np.asarray(langs)
    points, place = np.unique(logits, return_inverse=True)
    cuts = np.concatenate([[points[0] - 0.5], (points[1:] + points[:-1]) / 2, [points[-1] + 0.5]])
    out = {}
    for lang in ["", *sorted(set(langs))]:
        weight = np.where(known == lang, 1.0, 10 / counts.sum()) * counts
        missed = np.append(0, np.cumsum(np.bincount(place, weight * toxic)))
        wrong = np.append(0, np.cumsum(np.bincount(place, weight * ~toxic)))
        cost = missed + wrong[-1] - wrong
        best = np.flatnonzero(cost <= cost.min() + 1e-9)
        out[lang] = float(cuts[best[len(best) // 2]])
    return out


class Model:
    """The network with the thresholds and the language model that chooses among them."""

    def __init__(self, network: Network, languages: language.Model | None):
        self.network = network
        self.languages = languages
        self.thresholds = {"": 0.0}

    def judge(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """The network's output and the language of each text."""
        langs = [lang for lang, _ in self.languages.predict(texts)] if self.languages else [""] * len(texts)
        return self.network.logits(*word_ids(texts)), langs

    def scores(self, texts: list[str]) -> np.ndarray:
        logits, langs = self.judge(texts)
        cut = np.array([self.thresholds.get(lang, self.thresholds[""]) for lang in langs])
        return _sigmoid(logits - cut + np.log(THRESHOLD / (1 - THRESHOLD)))


def _packed(rows: pa.Table) -> pa.Table:
    """One shard's documents as one row: word ids, where texts start, and which are toxic."""
    texts = rows["text"].to_pandas()
    ids, starts, before = [], [], 0
    for part in portions(texts, 1_000_000):
        own, at = word_ids(list(texts.iloc[part]))
        ids.append(own.astype(np.uint16))
        starts.append(at + before)
        before += len(own)
    values = [np.concatenate(ids), np.concatenate(starts), rows["toxic"].to_numpy()]
    return pa.table({c: pa.array([v.tobytes()], pa.binary()) for c, v in zip(("ids", "starts", "toxic"), values)})


def _each(work: Callable[[np.ndarray, np.ndarray, np.ndarray], pd.DataFrame]):
    """``work`` on the word ids, starts and labels of every packed shard."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield work(np.frombuffer(row.ids, np.uint16).reshape(-1, 2).astype(np.int64),
                           np.frombuffer(row.starts, np.int64), np.frombuffer(row.toxic, bool))
    return run


def _holders(ids: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    """In how many toxic and other documents of a shard each word and stem stands."""
    owner = np.searchsorted(starts, np.arange(len(ids)), "right") - 1
    counts = []
    for part in (0, 1):
        word, row = np.divmod(np.unique(ids[:, part] * len(starts) + owner), len(starts))
        counts.append([np.bincount(word[toxic[row] == kind], minlength=BUCKETS) for kind in (True, False)])
    bad, good = np.concatenate(counts, 1)
    found = np.flatnonzero(bad + good)
    return pd.DataFrame({"place": found, "bad": bad[found], "good": good[found]})


def _train(shards: DataFrame, n_bad: int, n_good: int) -> Network:
    """A network trained on all shards.  Only sums and averages over them reach the driver."""
    network = Network()
    counts = np.zeros((2, 2 * BUCKETS))
    held = shards.mapInPandas(_each(_holders), "place long, bad long, good long").groupBy("place").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    counts[:, held["place"]] = held[["bad", "good"]].to_numpy().T
    network.start_from_odds(*counts.reshape(2, 2, BUCKETS), n_bad, n_good)
    columns = [f"v{i}" for i in range(WIDTH)]
    for turn in range(ROUNDS):
        def changed(ids, starts, toxic, turn=turn):
            own = copy.deepcopy(network)
            own.train(ids, starts, toxic, n_bad / (n_bad + n_good), seed=turn)
            values = own.values()
            rows = np.flatnonzero((values != network.values()).any(1))
            return pd.DataFrame(values[rows], columns=columns).assign(place=rows)

        # A word's embedding is averaged over the shards that hold the word.
        found = shards.mapInPandas(_each(changed), ", ".join(f"{c} float" for c in columns) + ", place long")
        means = found.groupBy("place").agg(*[F.avg(c).alias(c) for c in columns]).toPandas()
        values = network.values()
        values[means["place"]] = means[columns].to_numpy()
        network.put(values)
    return network


def fit(docs: DataFrame, labels: DataFrame, languages: language.Model | None = None, shard: int = SHARD,
        key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> Model | None:
    """Learn from all labelled rows that are not held out, in shards of about ``shard`` characters.
    None unless both kinds occur."""
    labels = labels.select(key, F.col(toxic).cast("int").alias("label"))
    place = F.xxhash64("key", "text")
    rows = samples.learnable(docs, labels, key, text).select(
        "text", (F.col("label") == 1).alias("toxic"), (F.pmod(place, F.lit(4)) == 3).alias("apart"),
        F.shiftrightunsigned(place, 2).alias("place"))
    folder = workspace.run_folder(docs.sparkSession, "toxicity")
    rows = workspace.materialize(rows, f"{folder}/labelled")
    sizes = rows.groupBy("apart", "toxic").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("size")).collect()
    if len({r.toxic for r in sizes}) < 2:
        return None
    # Too few documents to set some apart: all train and all calibrate.
    split = len(sizes) == 4
    used = [r for r in sizes if not (split and r.apart)]
    n_bad, n_good = (sum(r.n for r in used if r.toxic == kind) for kind in (True, False))
    n_shards = max(1, math.ceil(sum(r.size for r in used) / shard))
    shards = (rows.filter(~F.col("apart")) if split else rows).select(
        F.pmod("place", F.lit(n_shards)).alias("shard"), "text", "toxic")
    shards = workspace.materialize(shards.groupBy("shard").applyInArrow(
        _packed, "ids binary, starts binary, toxic binary"), f"{folder}/shards")
    model = Model(_train(shards, n_bad, n_good), languages)

    @F.pandas_udf("struct<logit:double,lang:string>")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.judge(list(batch.iloc[part])) for part in portions(batch, 1_000_000)]
            yield pd.DataFrame({"logit": np.concatenate([f[0] for f in found] or [np.zeros(0)]),
                                "lang": [lang for f in found for lang in f[1]]})

    # The driver gets the number of documents for each language and hundredth of a logit.
    checked = (rows.filter("apart") if split else rows).select("toxic", judged("text").alias("j"))
    groups = checked.groupBy("toxic", "j.lang", F.round("j.logit", 2).alias("logit")).count().toPandas()
    model.thresholds = calibrate(groups["logit"].to_numpy(), groups["toxic"].to_numpy(bool), list(groups["lang"]),
                                 groups["count"].to_numpy(float))
    return model


def score(docs: DataFrame, model: Model | None, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the double column ``into``, from 0 to 1; toxic from 0.7 on.

    Null and empty texts get the score of a text without words.  When there was nothing to
    learn from, every score is 0.  An existing column ``into`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.fillna("")
            yield pd.Series(np.concatenate(
                [model.scores(list(texts.iloc[part])) for part in portions(texts, 1_000_000)] or [np.zeros(0)]))

    kept = [f"`{c}`" for c in docs.columns if c != into]
    return docs.select(*kept, (F.lit(0.0) if model is None else scored(F.col(text))).alias(into))
