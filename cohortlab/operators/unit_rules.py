"""Match unit names that people write in their own way, by a table of rules.

A rule says which words to leave out on both sides, or which words at the start of a name stand for
which others, and whether the rest has to agree in full or may be abbreviated.  Users add aliases and
regional habits as rows of the table; ``standard_rules`` is the one to start from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.names import normalise_tokens, tokens_abbreviate

#: rank: lower ones are tried first; branch: null for all; left_out: words that don't count;
#: lead, meant: words at the start of a name, and those they stand for; more: whether further words
#: have to follow, or none may; initials: the name gives the unit's initials; exact: no abbreviations.
RULES = ("rank int, rule string, branch string, left_out array<string>, lead array<string>, meant array<string>, "
         "more boolean, initials boolean, exact boolean")
UNIT_WORDS = ["unit", "department", "team"]


def standard_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([
        (1, "plain", None, [], [], [], True, False, False),
        (2, "alias", None, [], [], [], True, True, True),
        (3, "no_unit_word", None, UNIT_WORDS, [], [], True, False, False),
        (4, "region", "Agency", [], ["region"], ["regional", "support"], True, False, True),
    ], RULES)


def _initials(tokens: Column) -> Column:
    return F.array(F.array_join(F.transform(tokens, lambda t: F.substring(t, 1, 1)), ""))


def _without(tokens: Column, words: Column) -> Column:
    return F.filter(tokens, lambda t: ~F.array_contains(words, t))


def _by_rule(rows: DataFrame, rules: DataFrame, branch: str) -> DataFrame:
    """Every row with each rule for its branch.  The rules are a short list that users write by hand."""
    every = rules.agg(F.collect_list(F.struct("*"))).scalar()
    own = F.col("_r.branch")
    return rows.withColumn("_r", F.explode(every)).where(own.isNull() | (own == F.col(branch)))


def match_by_rules(wanted: DataFrame, units: DataFrame, rules: DataFrame) -> DataFrame:
    """``wanted`` (division, tokens and any other columns) with the unit_id and the rule that found it.

    The first rule that fits any unit of the branch decides, and of its units the first in the
    catalogue.  Both columns are null where nothing fits; names without tokens fit nothing.

    Units are found by their number of words and every way to abbreviate the first one, so a name
    meets only units that begin as it does.
    """
    rule = F.col("_r")
    opens = F.slice("tokens", F.lit(1), F.size(rule["lead"])) == rule["lead"]
    rest = F.slice("tokens", F.size(rule["lead"]) + 1, F.size("tokens"))
    led = F.when(opens & ((F.size(rest) > 0) == rule["more"]), F.concat(rule["meant"], rest))
    names = _by_rule(wanted.select("division", "tokens").distinct(), rules, "division").select(
        "division", "tokens", "_r.rank", "_r.exact",
        F.when(F.size(rule["lead"]) > 0, led).otherwise(_without(F.col("tokens"), rule["left_out"])).alias("_n"))
    catalogue = _by_rule(units.select("branch", "pos", "unit_id", normalise_tokens("name").alias("_t")), rules, "branch").select(
        F.col("branch").alias("division"), "pos", "unit_id", "_r.rank", "_r.rule",
        F.when(rule["initials"], _initials(F.col("_t"))).otherwise(_without(F.col("_t"), rule["left_out"])).alias("_u"))
    first = F.col("_u")[0]
    starts = F.transform(F.sequence(F.lit(1), F.length(first)), lambda n: F.substring(first, F.lit(1), n))
    indexed = catalogue.where(F.size("_u") > 0).withColumn("_words", F.size("_u")).withColumn("_start", F.explode(starts))
    names = names.where(F.size("_n") > 0).withColumn("_words", F.size("_n")).withColumn("_start", F.col("_n")[0])
    agree = F.when(F.col("exact"), F.col("_n") == F.col("_u")).otherwise(tokens_abbreviate(F.col("_n"), F.col("_u")))
    found = names.join(indexed, ["division", "rank", "_words", "_start"]).where(agree).groupBy("division", "tokens").agg(
        F.min(F.struct("rank", "pos", "unit_id", "rule")).alias("_best"))
    return wanted.join(found, ["division", "tokens"], "left").select(
        *wanted.columns, F.col("_best.unit_id").alias("unit_id"), F.col("_best.rule").alias("rule"))
