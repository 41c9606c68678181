"""Find passages of test items in training documents through a positional inverted index.

The index is a table in the shared folder with one row per segment, a bounded run of documents.
A segment lists, for every word, the places where it stands; documents are set apart by a gap, so
no match can run from one into the next.  Test items are cut into windows of consecutive words.  A
window starts from the word that is rarest in the segment, and its list of places is narrowed by
the lists of the others, each shifted by the distance between the words.

Items are read in blocks of bounded size, so neither the driver nor a task holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab import workspace
from cohortlab.llm.words import ALNUM, hashed, portions, split

WINDOW = 10
REACH = 20
BLOCK_WORDS = 2_000_000

_INDEX = ("segment string, doc_ids array<long>, lengths array<int>, "
          "words binary, ends binary, places binary")


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """The positional index of ``docs``, written to ``folder`` or a fresh one, and read back.

    Words are runs of ASCII letters, digits and non-ASCII characters in lower case.  A null text
    has none.  Rows with the same key stay separate documents.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = 0
        for batch in batches:
            for part in portions(batch["text"], 6_000_000):
                own = batch.iloc[part]
                words = [split(t, ALNUM) for t in own["text"]]
                lengths = np.array([len(w) for w in words], np.int64)
                hashes = hashed([w for own_words in words for w in own_words])
                places = np.arange(len(hashes)) + np.repeat(np.arange(len(words)), lengths)
                order = np.argsort(hashes, kind="stable")
                hashes, places = hashes[order], places[order]
                last = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], True)) if len(hashes) else np.zeros(0, int)
                made += 1
                yield pd.DataFrame({
                    "segment": [f"{TaskContext.get().partitionId()}-{made}"],
                    "doc_ids": [[None if pd.isna(i) else int(i) for i in own["id"]]],
                    "lengths": [lengths.astype(np.int32)], "words": [hashes[last].tobytes()],
                    "ends": [(last + 1).astype(np.int32).tobytes()],
                    "places": [np.diff(places.astype(np.int32), prepend=np.int32(0)).tobytes()]})

    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(segments, _INDEX)
    return workspace.materialize(rows, folder or workspace.run_folder(docs.sparkSession, "positional-index"))


class _Segment:
    """One row of the index, unpacked."""

    def __init__(self, row):
        self.doc_ids, self.lengths = row.doc_ids, np.asarray(row.lengths, np.int64)
        self.starts = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.words = np.frombuffer(row.words, np.uint64)
        self.ends = np.frombuffer(row.ends, np.int32)
        self.places = np.cumsum(np.frombuffer(row.places, np.int32), dtype=np.int32)

    def lists(self, words: np.ndarray) -> list[np.ndarray | None]:
        """The places of each word; None for a word that the segment lacks."""
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        return [self.places[self.ends[i - 1] if i else 0:self.ends[i]] if k else None for i, k in zip(at, known)]


def _among(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return sorted_values[at] == values


def _phrase(lists: list[np.ndarray]) -> np.ndarray:
    """Where words stand one after the other, found from the rarest."""
    rare, *others = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    starts = lists[rare] - rare
    for i in others:
        if not len(starts):
            break
        starts = starts[_among(starts + i, lists[i])]
    return starts


def _nearby(lists: list[np.ndarray], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of stretches of at most ``reach`` words that hold every word, in any order."""
    lists = sorted(lists, key=len)
    around = lists[0]
    for other in lists[1:]:
        if not len(around):
            return around, around
        at = np.searchsorted(other, around - reach + 1)
        around = around[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] < around + reach)]
    # A shortest stretch starts at one of the words; look on from each such start.
    starts = np.unique(np.concatenate([
        other[_within(other, around, reach)] for other in lists])) if len(around) else around
    stop = starts
    for other in lists:
        at = np.searchsorted(other, starts)
        inside = at < len(other)
        starts, stop, at = starts[inside], stop[inside], at[inside]
        stop = np.maximum(stop, other[at])
    return starts[stop - starts < reach], stop[stop - starts < reach]


def _within(places: np.ndarray, around: np.ndarray, reach: int) -> np.ndarray:
    at = np.searchsorted(around, places - reach + 1)
    return (at < len(around)) & (around[np.minimum(at, len(around) - 1)] < places + reach)


def _search(segment: _Segment, items: list[tuple[int, np.ndarray]], window: int, reach: int | None) -> pd.DataFrame:
    """For every document of a segment: spans of hit words, items found, items nearly found."""
    n = len(segment.lengths)
    edge = np.zeros(int((segment.lengths + 1).sum()) + 1, np.int32)
    found: list[set] = [set() for _ in range(n)]
    near: list[set] = [set() for _ in range(n)]
    for item, words in items:
        lists = segment.lists(words)
        width = min(window, len(words))
        for at in range(len(words) - width + 1):
            own = lists[at:at + width]
            if any(places is None for places in own):
                continue
            starts = _phrase(own)
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + width, -1)
            for d in np.unique(np.searchsorted(segment.starts, starts, "right") - 1):
                found[d].add(item)
            if reach:
                first, last = _nearby(list(dict(zip(words[at:at + width].tolist(), own)).values()), reach)
                docs = np.searchsorted(segment.starts, first, "right") - 1
                # A stretch must not run over the gap between two documents.
                for d in np.unique(docs[last < segment.starts[docs] + segment.lengths[docs]]):
                    near[d].add(item)
    hit = np.cumsum(edge)[:-1] > 0
    turns = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0, append=0))
    owner = np.searchsorted(segment.starts, turns[::2], "right") - 1
    spans: list[list] = [[] for _ in range(n)]
    for d, a, b in zip(owner, turns[::2], turns[1::2]):
        spans[d].append({"start": int(a - segment.starts[d]), "end": int(b - segment.starts[d])})
    return pd.DataFrame({"place": np.arange(n), "doc_id": pd.array(segment.doc_ids, "Int64"), "n_words": segment.lengths,
                         "spans": spans, "items": [sorted(f) for f in found],
                         "near_items": [sorted(f - g) for f, g in zip(near, found)]})


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their hashed words, in blocks of about ``BLOCK_WORDS`` words."""
    block, size = [], 0
    for row in items.select(F.col(key).cast("string"), F.col(text)).toLocalIterator():
        words = hashed(split(row[1], ALNUM))
        if len(words):
            block.append((row[0] or "", words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def search(index: DataFrame, items: DataFrame, window: int = WINDOW, reach: int | None = REACH,
           key: str = "item_id", text: str = "text") -> DataFrame:
    """One row for each indexed document: doc_id, n_words, spans, items, near_items.

    ``items`` are those with a window of ``window`` consecutive words in the document; an item of
    fewer words is one window.  ``spans`` are the document's words inside such windows, merged.
    ``near_items`` have no such window, but all words of one stand within ``reach`` words, in any
    order; None leaves them out.  Items are named by their key as text (empty when null); items
    with the same key count as one, and items without words match nothing.
    """
    out = None
    kind = ("segment string, place long, doc_id long, n_words long, spans array<struct<start:int,end:int>>, "
            "items array<string>, near_items array<string>")
    for block in _blocks(items, key, text):
        def matched(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    yield _search(_Segment(row), block, window, reach).assign(segment=row.segment)[
                        ["segment", "place", "doc_id", "n_words", "spans", "items", "near_items"]]

        part = index.mapInPandas(matched, kind)
        out = part if out is None else out.union(part)
    rows = out.groupBy("segment", "place", "doc_id", "n_words").agg(*[
        F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")])
    found = F.array_sort(F.array_distinct("items"))
    return rows.select("doc_id", "n_words", _merged("spans").alias("spans"), found.alias("items"),
                       F.array_sort(F.array_except("near_items", "items")).alias("near_items"))


def _merged(spans: str):
    """Spans without overlaps, in order."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start:int,end:int>>"), add)
