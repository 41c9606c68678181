"""Find licences in documents with ordered signature rules, in built-in functions only.

A document is looked at closely only if it holds one of a few word stems.  Its words
are then set apart by single spaces, and each rule whose keyword occurs is matched.
Where detections overlap, one that lies inside another of equal or better priority is
dropped, so a notice that names a version hides the bare name within it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.license_rules import STEMS, Rule, rules

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULE = "array<struct<label:string,keyword:string,pattern:string,priority:int,confidence:double,base:boolean,place:int>>"
_HITS = "array<struct<start:int,end:int,label:string,priority:int,confidence:double,base:boolean,place:int,word:bigint>>"
_CHARACTER = 1 << 32


def _rule_table(found: list[Rule]) -> Column:
    """The rules as one constant, each bounded by whole words."""
    rows = [r._asdict() | {"pattern": f"(?<= )(?:{r.pattern})(?= )", "place": i} for i, r in enumerate(found)]
    return F.from_json(F.lit(json.dumps(rows)), _RULE)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _blocks(n: Column) -> Column:
    """Length of the blocks in which ``n`` entries are gone through, so that steps grow with n^1.5."""
    return F.ceil(F.sqrt(n)).cast("int")


def _before(sizes: Column) -> Column:
    """For each entry, the sum of all entries before it."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda sum_, size: sum_ + size)

    width = _blocks(F.size(sizes))

    def sums(starts: Column) -> Column:
        def upto(_: Column, i: Column) -> Column:
            block = F.floor(i / width).cast("int")
            return starts[block] + total(F.slice(sizes, block * width + 1, i % width))
        return F.transform(sizes, upto)

    by_block = F.transform(F.sequence(F.lit(0), width - 1), lambda b: total(F.slice(sizes, b * width + 1, width)))
    return _bound(by_block, lambda blocks: _bound(
        F.transform(blocks, lambda _, b: total(F.slice(blocks, F.lit(1), b))), sums))


def _extent(text: Column) -> Column:
    """Characters and spaces of a text in one number, so that both are added up at once."""
    n = F.length(text).cast("long")
    return n * _CHARACTER + n - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(words: Column, rule: Column) -> Column:
    """All places of one rule, as character positions in ``words`` and as word numbers."""
    def placed(gaps: Column, found: Column, before: Column) -> Column:
        def at(match: Column, i: Column) -> Column:
            def hit(extent: Column) -> Column:
                start = F.shiftright(extent, 32).cast("int")
                return F.struct(start.alias("start"), (start + F.length(match)).alias("end"), rule["label"].alias("label"),
                                rule["priority"].alias("priority"), rule["confidence"].alias("confidence"),
                                rule["base"].alias("base"), rule["place"].alias("place"),
                                (extent % _CHARACTER - 1).alias("word"))
            return _bound(before[i] + gaps[i], hit)
        return F.transform(found, at)

    def located(found: Column) -> Column:
        gaps = F.transform(F.split(words, rule["pattern"], -1), _extent)
        return _bound(gaps, lambda g: _bound(F.transform(found, lambda m, i: g[i] + _extent(m)), lambda sizes: _bound(
            _before(sizes), lambda before: placed(g, found, before))))

    return _bound(F.regexp_extract_all(words, rule["pattern"], F.lit(0)),
                  lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(_HITS)))


def _outdone(hit: Column, other: Column) -> Column:
    """Whether ``other`` covers ``hit`` and comes before it in rank."""
    covers = (other["start"] <= hit["start"]) & (other["end"] >= hit["end"])
    longer = (other["end"] - other["start"]) > (hit["end"] - hit["start"])
    first = (other["priority"] < hit["priority"]) | (
        (other["priority"] == hit["priority"]) & (longer | (other["place"] < hit["place"])))
    return covers & first


def _remaining(hits: Column) -> Column:
    """The hits that no other outdoes.  Only blocks of hits that reach over a hit are searched."""
    width = _blocks(F.size(hits))

    def block(part: Column) -> Column:
        return F.struct(part[0]["start"].alias("start"), F.array_max(part["end"]).alias("end"), part.alias("hits"))

    def searched(blocks: Column) -> Column:
        return F.filter(hits, lambda h: ~F.exists(blocks, lambda b: (b["start"] <= h["start"]) & (b["end"] >= h["end"])
                                                  & F.exists(b["hits"], lambda o: _outdone(h, o))))

    return F.when(F.size(hits) > 1, _bound(F.array_sort(hits), lambda ordered: _bound(
        F.transform(F.sequence(F.lit(1), F.size(hits), width), lambda i: _bound(F.slice(ordered, i, width), block)),
        searched))).otherwise(hits)


def detect(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with the struct column ``into``:

    - ``n_words``: words of the text (runs of letters, digits and non-ASCII characters);
    - ``found``: the detections that remain, each with label, word number and rule facts;
    - ``phrases``: places of the phrases that are always reported, as word numbers and labels;
    - ``score``: confidence of the surest detection, 0 without any.

    Null and empty texts have no words and no detections.  An existing column ``into`` is
    replaced; all other columns stay as they are.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lower = F.lower(body)
    worth = F.lit(False)
    for stem in STEMS:
        # A stem of several words may have any punctuation between them, so its longest word decides.
        worth = worth | F.contains(lower, F.lit(max(stem.split(), key=len)))
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.translate(body, _UPPER, _LOWER), _GAPS, " "), F.lit(" "))
    none = F.array().cast(_HITS)
    table = _rule_table(rules())
    kept = [f"`{c}`" for c in docs.columns if c != into]

    # Two spaces in a row would part words that belong together.
    words = F.when(worth, F.regexp_replace(spaced, " +", " "))
    rows = docs.withColumn("__words", words)
    tried = F.filter(table, lambda r: F.contains(F.col("__words"), r["keyword"]))
    hits = F.when(F.col("__words").isNotNull(),
                  F.flatten(F.transform(tried, lambda r: _matches(F.col("__words"), r)))).otherwise(none)
    rows = rows.withColumn("__hits", hits)
    rows = rows.withColumn("__left", _remaining(F.col("__hits")))
    found = F.transform("__left", lambda h: F.struct(
        h["label"].alias("label"), h["word"],
        h["priority"].alias("priority"), h["confidence"].alias("confidence")))
    phrases = F.transform(F.filter("__hits", lambda h: h["base"]), lambda h: F.struct(
        h["word"], h["label"].alias("label")))
    score = F.coalesce(F.array_max(F.transform("__left", lambda h: h["confidence"])), F.lit(0.0))
    return rows.select(*kept, F.struct(
        F.regexp_count(body, F.lit(_WORD)).cast("long").alias("n_words"), found.alias("found"),
        phrases.alias("phrases"), score.alias("score")).alias(into))
