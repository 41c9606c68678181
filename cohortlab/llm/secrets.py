"""Find credentials in documents through a trigram index.

Every rule's regular expression yields a Boolean query over the trigrams that each of its
matches must hold.  A batch of documents is indexed by the trigrams that the rules ask for;
each query intersects and unites the postings, and only the documents that remain are searched
with the expression.  A rule whose matches need hold no particular trigram is tried on all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.words import portions


class Rule(NamedTuple):
    kind: str
    pattern: str
    flags: int = re.ASCII
    group: int = 0
    least: int = 0


# Kinds in the order in which spans with the same start are listed.  ``least`` is the
# smallest length of the group; shorter matches are dropped after the search.
RULES = [
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         re.ASCII | re.IGNORECASE, 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
    Rule("session_key", r"ASIA[A-Z0-9]{12,}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("bearer", r"bearer\x20+[a-z0-9._~+/-]{16,}=*", re.ASCII | re.IGNORECASE),
    Rule("url_login", r"://[^\s/:@]+:[^\s/:@]{3,}@"),
]
BASE = ("assign", "access", "hex")


_BREAK = "\0"


def trigram_query(pattern: str, most: int = 64) -> list[list[str]] | None:
    """Alternatives, each a list of trigrams that a match holds all of; None if matches need
    hold none.  Letters count in lower case, so the query serves either case."""

    def one(item) -> list[str]:
        """What an element can match: texts in which a break stands for anything else."""
        kind, value = item
        if kind is op.LITERAL:
            return [chr(value).lower() if value < 128 else _BREAK]
        if kind is op.IN and all(k is op.LITERAL and v < 128 for k, v in value):
            return sorted({chr(v).lower() for _, v in value})
        if kind is op.SUBPATTERN:
            return every(value[3])
        if kind is op.BRANCH:
            return [text for branch in value[1] for text in every(branch)]
        if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, largest, body = value
            if (least, largest) == (0, 1):
                return ["", *every(body)]
            if least:
                return [text + _BREAK for text in every(body)]
        return [_BREAK]

    def every(items) -> list[str]:
        texts = [""]
        for item in items:
            more = one(item)
            if len(texts) * len(more) > most:
                more = [_BREAK]
            texts = [t + m for t in texts for m in more]
        return texts

    found = {frozenset(t[i:i + 3] for i in range(len(t) - 2) if _BREAK not in t[i:i + 3])
             for t in every(parser.parse(pattern))}
    if frozenset() in found:
        return None
    return sorted(sorted(grams) for grams in found if not any(other < grams for other in found))


def _numbers(wanted: list[str]) -> np.ndarray:
    """The place of each wanted trigram in ``wanted``, by its three bytes; -1 for all others."""
    out = np.full(1 << 24, -1, np.int16)
    for i, gram in enumerate(wanted):
        a, b, c = gram.encode()
        out[a << 16 | b << 8 | c] = i
    return out


class Index:
    """Postings of the wanted trigrams over a batch of texts."""

    def __init__(self, texts: list[str], wanted: list[str], numbers: np.ndarray):
        encoded = [t.encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b"\0\0".join(encoded) + b"\0\0", np.uint8).astype(np.int32)
        ends = np.cumsum([len(e) + 2 for e in encoded])
        grams = numbers[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(grams >= 0)
        rows = np.searchsorted(ends, at, "right")
        pairs = np.unique(grams[at].astype(np.int64) * len(texts) + rows)
        gram, row = np.divmod(pairs, len(texts))
        bounds = np.searchsorted(gram, np.arange(len(wanted) + 1))
        self.postings = {g: row[bounds[i]:bounds[i + 1]] for i, g in enumerate(wanted)}
        self.rows = len(texts)

    def candidates(self, query: list[list[str]] | None) -> np.ndarray:
        """Rows that satisfy a query; all rows when there is none."""
        if query is None:
            return np.arange(self.rows)
        out = []
        for grams in query:
            rows, *others = sorted((self.postings[g] for g in grams), key=len)
            for other in others:
                rows = np.intersect1d(rows, other, assume_unique=True)
            out.append(rows)
        return np.unique(np.concatenate(out))


class Scanner:
    """Rules with their queries, ready to search batches of texts."""

    def __init__(self, found: list[Rule]):
        self.rules = [(r, trigram_query(r.pattern), re.compile(r.pattern, r.flags)) for r in found]
        self.wanted = sorted({g for _, query, _ in self.rules for grams in query or () for g in grams})
        self.numbers = _numbers(self.wanted)

    def search(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        index = Index(texts, self.wanted, self.numbers)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for place, (rule, query, expression) in enumerate(self.rules):
            for row in index.candidates(query):
                for m in expression.finditer(texts[row]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[row].append((m.start(), place, m.end()))
        return [[(self.rules[k][0].kind, start, end) for start, k, end in sorted(s)] for s in spans]


def scan(docs: DataFrame, text: str = "text", into: str = "secrets", rules: list[Rule] | None = None) -> DataFrame:
    """``docs`` with the column ``into``: an array of (kind, start, end), ordered by start and
    then by the order of the rules.  Positions count characters; the end is exclusive.

    Matches of one kind do not overlap; those of different kinds may.  Null and empty texts
    have none.  An existing column ``into`` is replaced; all others stay as they are.
    """
    found = rules or RULES

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(found)
        for batch in batches:
            out = []
            for part in portions(batch):
                hits = scanner.search([t or "" for t in batch.iloc[part]])
                out += [[{"kind": k, "start": s, "end": e} for k, s, e in row] for row in hits]
            yield pd.Series(out, dtype=object)

    kept = [f"`{c}`" for c in docs.columns if c != into]
    return docs.select(*kept, spans(F.col(text)).alias(into))
