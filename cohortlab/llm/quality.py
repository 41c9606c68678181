"""Quality rules for documents, kept as a ledger of failed rules, in built-in functions only.

``assess`` measures every text once and evaluates every rule once.  What it stores, the measures
and one bit for each failed rule, is all that later decisions need: ``keep`` applies any version
of the policy to the bits, and ``ablate`` counts what a policy would keep without each of its
rules, from one row for each combination of bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
_BLANK = r"[\x20\x09-\x0D]"
#: The start of a word up to its first letter.
_WITH_LETTER = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]*+\p{L}"

#: When a text fails each rule, by its measures.  A rule's bit is its place, so new rules go last.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 10,
    "repeated_words": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "repeated_lines": lambda m: (m["n_dup_lines"] > 2) & (100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    "symbols": lambda m: 100 * m["n_symbols"] > 10 * m["n_words"],
    "few_letters": lambda m: 100 * m["n_letter_words"] < 50 * m["n_words"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "unbroken_text": lambda m: m["longest_word"] > 1000,
}

#: The rules of each version of the policy.
POLICIES: dict[int, tuple[str, ...]] = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "repeated_lines", "symbols", "few_letters", "short_words", "unbroken_text"),
}
LATEST = max(POLICIES)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for the row, also where ``body`` uses it for every
    element of an array."""
    return F.transform(F.array(value), body)[0]


def _repeated(words: Column) -> Column:
    """Words in windows that stand in the text twice or more.  Windows compare by a 64-bit hash."""
    def windows(hashes: Column) -> Column:
        own = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(own, F.lit(1), F.greatest(F.size(hashes) - WINDOW + 1, F.lit(0)))

    def twice(ordered: Column) -> Column:
        # Equal windows are neighbours here.
        return F.filter(ordered, lambda w, k: F.coalesce(w["hash"] == F.get(ordered, k - 1)["hash"], F.lit(False))
                        | F.coalesce(w["hash"] == F.get(ordered, k + 1)["hash"], F.lit(False)))

    def covered(places: Column) -> Column:
        none = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(places, none, lambda a, p: F.struct(
            (a["words"] + p + WINDOW - F.greatest(p, a["end"])).alias("words"), (p + WINDOW).alias("end")),
            lambda a: a["words"])

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        places = F.array_sort(F.transform(_bound(ordered, twice), lambda w: w["place"]))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), covered(places)).otherwise(0)

    return _bound(_bound(F.transform(words, lambda w: F.xxhash64(w)), windows), count)


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.filter(F.split(text, f"{_BLANK}+", -1), lambda word: word != "")

    def of_words(own: Column) -> list[Column]:
        return [F.size(own).alias("n_words"), _repeated(own).alias("n_repeat_words"),
                F.coalesce(F.array_max(F.transform(own, F.length)), F.lit(0)).alias("longest_word")]

    def of_lines(own: Column) -> list[Column]:
        return [F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines")]

    by_word, by_line = _bound(words, lambda w: F.struct(*of_words(w))), _bound(lines, lambda x: F.struct(*of_lines(x)))
    plain = F.struct((F.length(text) - F.regexp_count(text, F.lit(_BLANK))).alias("word_chars"),
                     F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                     F.regexp_count(text, F.lit(_WITH_LETTER)).alias("n_letter_words"))
    parts = {"n_words": 0, "word_chars": 2, "n_symbols": 2, "n_letter_words": 2, "longest_word": 0, "n_repeat_words": 0,
             "n_lines": 1, "n_dup_lines": 1}
    return _bound(F.struct(by_word.alias("_0"), by_line.alias("_1"), plain.alias("_2")), lambda p: F.struct(
        *[p[f"_{part}"][name].cast("long").alias(name) for name, part in parts.items()]))


def assess(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with the struct column ``into``: ``measures`` of the text, and ``failed`` with one bit
    for each rule that it fails.

    A null text counts as an empty one: it has no words and fails ``few_words``.  An existing
    column ``into`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c != into]

    def judged(measures: Column) -> Column:
        failed = F.lit(0).cast("long")
        for bit, rule in enumerate(RULES.values()):
            failed = failed.bitwiseOR(F.when(rule(measures), F.lit(1 << bit)).otherwise(0).cast("long"))
        return F.struct(measures.alias("measures"), failed.alias("failed"))

    return docs.select(*kept, _bound(_measures(F.coalesce(F.col(text), F.lit(""))), judged).alias(into))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << [*RULES].index(rule) for rule in rules)


def keep(failed: Column, policy: int = LATEST) -> Column:
    """Whether a version of the policy keeps a document with these failed rules."""
    return failed.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def names(failed: Column) -> Column:
    """The failed rules by name."""
    rules = F.array(*[F.struct(F.lit(1 << bit).alias("bit"), F.lit(name).alias("name")) for bit, name in enumerate(RULES)])
    return F.transform(F.filter(rules, lambda r: failed.bitwiseAND(r["bit"]) != 0), lambda r: r["name"])


def ablate(ledger: DataFrame, failed: str = "quality.failed") -> DataFrame:
    """For every version of the policy and each of its rules: documents that the policy keeps, those
    that fail the rule, and those that it would keep as well without the rule.

    An empty ledger gives no rows.
    """
    cases = F.array(*[F.struct(F.lit(policy).alias("policy"), F.lit(rule).alias("rule"),
                               F.lit(mask((rule,))).cast("long").alias("own"), F.lit(mask(rules)).cast("long").alias("all"))
                      for policy, rules in POLICIES.items() for rule in rules])
    combinations = ledger.groupBy(F.col(failed).alias("failed")).agg(F.count("*").alias("documents"))
    each = combinations.withColumn("case", F.explode(cases))
    within = F.col("failed").bitwiseAND(F.col("case.all"))

    def documents(where: Column) -> Column:
        return F.sum(F.when(where, F.col("documents")).otherwise(0))

    return each.groupBy("case.policy", "case.rule").agg(
        documents(within == 0).alias("kept"),
        documents(F.col("failed").bitwiseAND(F.col("case.own")) != 0).alias("failing"),
        documents(within == F.col("case.own")).alias("kept_without"))
