"""Identify the language of documents in two steps.

The language family comes first, from one linear support vector machine per family; then
machines for every pair of languages of that family vote.  Closely related languages thus
compete only with each other.  The input is the letter trigrams of the whole text.

Both steps are fitted in NumPy on a bounded sample of labelled rows; prediction runs in
Arrow batches on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import samples
from cohortlab.llm.words import portions

SAMPLE = 2000
UNKNOWN = "und"
FEATURES = 1 << 13

# ISO 639-1 codes by language family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "semitic": "am ar he mt",
    "iranian": "fa ku ps tg",
    "indic": "bn gu hi mr ne pa sd si ur",
    "dravidian": "kn ml ta te",
    "malayic": "id ms jv su tl",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Letters in lower case and non-ASCII bytes stay; all else is a gap.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def features(texts: list[str]) -> np.ndarray:
    """One unit vector per text: square roots of hashed letter-trigram counts."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer(b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b"  ", np.uint8).astype(np.uint32)
        grams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        slots = (grams * np.uint32(2654435761)) >> np.uint32(19)
        out[i] = np.sqrt(np.bincount(slots[grams != 0x202020], minlength=FEATURES))
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(norms > 0, norms, 1)


def fit_machine(x: np.ndarray, positive: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, by
    accelerated gradient descent.  Both classes weigh the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    weight = cost * np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = last = np.zeros(x.shape[1] + 1, np.float32)
    step = 1 / (1 + 4 * cost)
    for k in range(steps):
        ahead = w + (k / (k + 3)) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1]))
        pull = 2 * weight * y * slack
        last, w = w, ahead - step * np.append(ahead[:-1] - pull @ x, -pull.sum())
    return w.astype(np.float32)


class Model:
    """Machines for families and for pairs of languages within each family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        known = np.asarray(langs)
        family = np.asarray([_FAMILY.get(c, c) for c in langs])
        self.families = sorted(set(family))
        self.members = {f: sorted(set(known[family == f])) for f in self.families}
        machines = [fit_machine(x, family == f) for f in self.families] if len(self.families) > 1 else []
        self.pairs = []
        for f in self.families:
            for a, b in combinations(self.members[f], 2):
                rows = (known == a) | (known == b)
                self.pairs.append((f, a, b))
                machines.append(fit_machine(x[rows], known[rows] == a))
        self.weights = np.stack(machines, 1) if machines else np.zeros((x.shape[1] + 1, 0), np.float32)

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and confidence, from 0 to 1, for each text."""
        margins = features(texts) @ self.weights[:-1] + self.weights[-1]
        sure = 1 / (1 + np.exp(-3 * margins))
        out = []
        n = len(self.families) if len(self.families) > 1 else 0
        for row in sure:
            best = int(np.argmax(row[:n])) if n else 0
            family, score = self.families[best], float(row[best] / row[:n].sum()) if n else 1.0
            votes = dict.fromkeys(self.members[family], 0.0)
            for (f, a, b), p in zip(self.pairs, row[n:]):
                if f == family:
                    votes[a] += float(p)
                    votes[b] += 1 - float(p)
            lang = max(votes, key=votes.get)
            others = len(votes) - 1
            out.append((lang, score * (votes[lang] / others if others else 1.0)))
        return out


def fit(docs: DataFrame, sample: int = SAMPLE, key: str = "doc_id", text: str = "text", lang: str = "lang") -> Model | None:
    """Learn from up to ``sample`` rows that have a language and are not held out; None without any."""
    labels = docs.select(key, F.col(lang).alias("label"))
    rows = samples.draw(docs, labels, sample, key, text)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features([t])[0].astype(np.float16).tobytes() for t in texts])

    found = rows.select(packed("text").alias("x"), "label").collect()
    if not found:
        return None
    x = np.stack([np.frombuffer(r.x, np.float16).astype(np.float32) for r in found])
    return Model(x, [r.label for r in found])


def identify(docs: DataFrame, model: Model | None, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct column ``into``: lang and score.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts when
    there was nothing to learn from.  An existing column ``into`` is replaced.
    """
    @F.pandas_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for part in portions(batch, 1_000_000):
                out += model.predict(list(batch.iloc[part]))
            yield pd.DataFrame(out, columns=["lang", "score"])

    body = F.coalesce(F.col(text), F.lit(""))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    kept = [f"`{c}`" for c in docs.columns if c != into]
    if model is None:
        return docs.select(*kept, unknown.alias(into))
    return docs.select(*kept, F.when(F.rlike(body, F.lit(r"\p{L}")), predicted(body)).otherwise(unknown).alias(into))
