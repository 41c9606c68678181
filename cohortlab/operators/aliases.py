"""Readable aliases: a capitalised adjective-noun pair per person.

In Swedish the adjective takes the form that agrees with the noun's
grammatical gender (``en`` or ``ett``), so an alias is drawn from the pairs of
one gender: an ``en`` noun with an adjective's ``en`` form, an ``ett`` noun
with its ``ett`` form.

Nothing is drawn at random and no pair list is built.  Each gender has
n_adjectives * n_nouns slots, one per (adjective form, noun) pair; the
genders' slot ranges are laid end to end.  People and words are each numbered
in the order of a keyed hash, so slot ``i`` goes to the ``i``-th person: the
same key and inputs give the same aliases, distinct slots give distinct
aliases, and the work is two equi-joins against the numbered word tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import strip
from cohortlab.operators.design import positions_within

GENDERS = ("en", "ett")

# Hash values are cut into 1024 ranges of 2^54 for numbering (see positions_within).
_HASH_RANGE = 2 ** 54


def _word(col: str) -> F.Column:
    """Lower-cased, stripped word; null when empty or holding white space inside."""
    w = F.lower(strip(col))
    return F.when((w != "") & ~w.rlike(r"\s"), w)


def _numbered(df: DataFrame, by: list[str], key: str, cols: list[str], name: str) -> DataFrame:
    ordered = df.withColumn("_o", F.xxhash64(F.lit(key), *[F.col(c) for c in cols]))
    return positions_within(ordered, by, "_o", _HASH_RANGE).withColumnRenamed("position", name).drop("_o")


def vocabulary(adjectives: DataFrame, nouns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct adjective forms per gender, and distinct nouns with one gender each.

    ``adjectives`` has columns ``en`` and ``ett`` (the two forms of one
    adjective); ``nouns`` has ``word`` and ``gender``.  A noun listed under
    both genders keeps ``en``, so no alias string can arise twice.
    """
    forms = adjectives.select(
        F.inline(F.array(*[F.struct(F.lit(g).alias("gender"), _word(g).alias("form")) for g in GENDERS]))
    ).where(F.col("form").isNotNull()).distinct()
    words = nouns.select(_word("word").alias("word"), F.lower(strip("gender")).alias("gender")) \
        .where(F.col("word").isNotNull() & F.col("gender").isin(*GENDERS)) \
        .groupBy("word").agg(F.min("gender").alias("gender"))
    return forms, words


def assign_aliases(people: DataFrame, id_col: str, adjectives: DataFrame, nouns: DataFrame,
                   key: str) -> DataFrame:
    """One unique alias per distinct non-null ``id_col`` value: (id_col, alias, gender).

    Raises ``ValueError`` when the vocabulary has fewer pairs than people.
    """
    forms, words = vocabulary(adjectives, nouns)
    forms = _numbered(forms, ["gender"], key, ["gender", "form"], "a_pos")
    words = _numbered(words, ["gender"], key, ["gender", "word"], "n_pos")
    ids = people.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()).distinct()
    ids = _numbered(ids, [], key, ["_id"], "slot")

    a_counts = {r["gender"]: r["n"] for r in forms.groupBy("gender").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_counts = {r["gender"]: r["n"] for r in words.groupBy("gender").agg(F.count(F.lit(1)).alias("n")).collect()}
    capacity = {g: a_counts.get(g, 0) * n_counts.get(g, 0) for g in GENDERS}
    wanted = ids.count()
    if wanted > sum(capacity.values()):
        raise ValueError(f"vocabulary allows {sum(capacity.values())} aliases for {wanted} people")

    # Slot ranges: all 'en' pairs first, then all 'ett' pairs.
    first_ett = capacity["en"]
    is_en = F.col("slot") < first_ett
    local = F.when(is_en, F.col("slot")).otherwise(F.col("slot") - first_ett)
    n_adj = F.when(is_en, F.lit(a_counts.get("en", 0))).otherwise(F.lit(a_counts.get("ett", 0)))
    n_noun = F.when(is_en, F.lit(n_counts.get("en", 0))).otherwise(F.lit(n_counts.get("ett", 0)))
    # Slot (q, r) = (local // n_adj, local % n_adj) takes adjective r and noun
    # (q + r) % n_noun: a bijection, and neighbouring slots differ in both words.
    q = F.floor(local / n_adj)
    r = F.pmod(local, n_adj)
    placed = ids.select(
        "_id",
        F.when(is_en, F.lit("en")).otherwise(F.lit("ett")).alias("gender"),
        r.cast("bigint").alias("a_pos"),
        F.pmod(q + r, n_noun).cast("bigint").alias("n_pos"),
    )
    named = placed.join(forms, ["gender", "a_pos"]).join(words, ["gender", "n_pos"])
    alias = F.concat(F.upper(F.substring("form", 1, 1)), F.substring("form", 2, 1 << 20), F.lit(" "), F.col("word"))
    return named.select(F.col("_id").alias(id_col), alias.alias("alias"), "gender")
