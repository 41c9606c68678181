"""Remove passages that documents repeat, by hashes of consecutive sentences.

Every run of ``SENTENCES`` sentences is a span, however short they are.  Spans with the same hash
are the same passage.  The first one, by key and position, stays; sentences that any later one
covers are removed.  Sentences end at a stop, a
question or exclamation mark before white space, or at a line break; the marks of scripts that put
no space after them end one by themselves.

Long sentences count as several, so that texts without punctuation are covered too.  They are cut
where the words themselves say so, which gives a passage the same pieces wherever it stands.  In
scripts without spaces between words, each character counts as a word.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.llm.words import SPACED, hashed, portions, runs

SENTENCES = 3
PIECE = 12
AROUND = 4

_END = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
_STOPS = "[。｡！？؟۔।॥։።፧།༎။។៕]"
_ANY_END = re.compile(rf"{_END.pattern}|(?<={_STOPS})(?!{_STOPS})\s*")
# Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_OTHER = re.compile(f"[{_STOPS[1:-1]}{_UNSPACED}]")
_SPACED_WORD = re.compile(r"\s*\S+\s*")
_WORD = re.compile(rf"\s*(?:[{_UNSPACED}]|[^\s{_UNSPACED}]+)\s*")


def sentences(text: str | None) -> list[str]:
    """The text in pieces that join to the whole: sentences, the longer ones in pieces of at most
    twelve words."""
    if not text:
        return []
    out, start = [], 0
    other = _other(text)
    for end in [*(m.end() for m in (_ANY_END if other else _END).finditer(text)), len(text)]:
        if end > start:
            out += _pieces(text[start:end], other)
            start = end
    return out


def _other(text: str) -> bool:
    """Whether a text has stops or characters of scripts that do without spaces."""
    return not text.isascii() and _OTHER.search(text) is not None


def _pieces(sentence: str, other: bool) -> list[str]:
    """Cut before each word whose hash is the least among its neighbours, and after every twelfth
    word from there."""
    folded = [w.strip() for w in _WORD.findall(sentence.lower())] if other else sentence.lower().split()
    n = len(folded)
    if n <= PIECE:
        return [sentence]
    marks = [*map(zlib.crc32, " ".join(folded).encode("utf-8", "replace").split(b" "))]
    cuts = [0]
    for i in range(1, n):
        if i - cuts[-1] == PIECE or (marks[i - 1] >= marks[i] <= marks[min(i + 1, n - 1)] and AROUND <= i < n - AROUND
                                     and marks[i] == min(marks[i - AROUND:i + AROUND + 1])):
            cuts.append(i)
    words = (_WORD if other else _SPACED_WORD).findall(sentence)
    return ["".join(words[a:b]) for a, b in zip(cuts, [*cuts[1:], len(words)])]


def _spans(text: str, length: int) -> np.ndarray:
    """The hash of every run of ``length`` sentences, by its first sentence."""
    pieces = [b" ".join(s.encode("utf-8", "replace").translate(SPACED).split()) for s in sentences(text)]
    if len(pieces) < length:
        return np.zeros(0, np.uint64)
    return runs(hashed(pieces), length)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "repeats",
                   length: int = SENTENCES) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and the struct column ``into``: the number
    of sentences, the numbers of the removed ones, and the removed text.

    Null and short texts stay as they are.  Rows with the same key count as one document, so
    exact repeats of a row all keep what the first keeps.  The hash of its text stands in for a
    missing key.  An existing column ``into`` is replaced.
    """
    spark = docs.sparkSession
    folder = workspace.run_folder(spark, "passages")
    row = F.xxhash64(text)
    own_id = F.coalesce(F.col(key).cast("long"), row)

    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in portions(batch["text"]):
                own = batch.iloc[part]
                found = [_spans(t, length) for t in own["text"]]
                counts = [len(h) for h in found]
                yield pd.DataFrame({
                    "span": np.concatenate(found).astype(np.int64),
                    "id": np.repeat(own["id"].to_numpy(), counts), "row": np.repeat(own["row"].to_numpy(), counts),
                    "start": np.concatenate([np.arange(n) for n in counts]).astype(np.int32)})

    whole = docs.select(own_id.alias("id"), row.alias("row"),
                        F.col(text).alias("text")).filter(F.col("text").isNotNull())
    dealt = whole.mapInPandas(spans, "span long, id long, row long, start int")
    dealt = workspace.materialize(dealt, f"{folder}/spans")
    # The order of (id, start) in one number, so that the first place is found by hashing alone.
    place = (F.col("id").cast("decimal(38,0)") * F.lit(1 << 31).cast("decimal(38,0)") + F.col("start")).cast("decimal(38,0)")
    spots = dealt.withColumn("place", place)
    first = (spots.groupBy("span").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .filter(F.col("first") < F.col("last")))
    later = spots.join(first, "span").filter(F.col("place") > F.col("first"))
    covered = later.groupBy(F.col("id").alias("__id"), F.col("row").alias("__row")).agg(
        F.collect_set("start").alias("__cut"))
    covered = workspace.materialize(covered, f"{folder}/covered")

    @F.pandas_udf("struct<text:string,n_sentences:int,removed:array<int>,removed_text:string>")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        out = []
        for body, own in zip(texts, cuts):
            pieces = sentences(body)
            gone = sorted({i for start in own for i in range(start, start + length)}) if own is not None else []
            away = set(gone)
            out.append((body if not gone else "".join(p for i, p in enumerate(pieces) if i not in away), len(pieces),
                        gone, "".join(pieces[i] for i in gone)))
        return pd.DataFrame(out, columns=["text", "n_sentences", "removed", "removed_text"])

    kept = [f"`{c}`" if c != text else F.coalesce("__new.text", F.col(text)).alias(text) for c in docs.columns if c != into]
    rows = (docs.withColumn("__own", own_id).withColumn("__hash", row)
            .join(covered, (F.col("__own") == F.col("__id")) & (F.col("__hash") == F.col("__row")), "left"))
    return rows.withColumn("__new", cut(F.col(text), F.col("__cut"))).select(*kept, F.struct(
        "__new.n_sentences", "__new.removed", "__new.removed_text").alias(into))
