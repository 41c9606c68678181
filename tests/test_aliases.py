"""Alias assignment on small made-up word lists, odd rows included."""

from __future__ import annotations

import pytest

from cohortlab.operators.aliases import assign_aliases


def word_tables(spark):
    adjectives = spark.createDataFrame(
        [("röd", "rött"), ("grön", "grönt"), ("blå", "blått"), (" Gul ", "gult"), ("röd", "rött"),
         ("två ord", "två ord"), (None, "stort"), ("", "")], "en string, ett string")
    nouns = spark.createDataFrame(
        [("blomma", "en"), ("äpple", "ett"), ("apelsin", "en"), ("hus", "ett"), ("bil", "en"),
         ("bil", "ett"), ("sol", "EN "), ("ko", "neutrum"), (None, "en")], "word string, gender string")
    return adjectives, nouns


def people(spark, n):
    rows = [(f"id{i}",) for i in range(n)] + [(None,), ("id0",)]
    return spark.createDataFrame(rows, "code string")


def test_unique_agreeing_and_stable(spark):
    adjectives, nouns = word_tables(spark)
    # en forms: röd, grön, blå, gul (4) x en nouns: blomma, apelsin, bil, sol (4) = 16
    # ett forms: rött, grönt, blått, gult, stort (5) x ett nouns: äpple, hus (2) = 10
    got = assign_aliases(people(spark, 26), "code", adjectives, nouns, "k1").collect()
    assert len(got) == 26
    assert len({r.alias for r in got}) == 26
    en_forms = {"röd", "grön", "blå", "gul"}
    for r in got:
        adj, noun = r.alias.split(" ")
        assert adj[0].isupper() and noun == noun.lower()
        assert (adj.lower() in en_forms) == (r.gender == "en")
        assert noun in ({"blomma", "apelsin", "bil", "sol"} if r.gender == "en" else {"äpple", "hus"})
    again = assign_aliases(people(spark, 26), "code", adjectives, nouns, "k1").collect()
    assert {(r.code, r.alias) for r in got} == {(r.code, r.alias) for r in again}


def test_key_changes_assignment(spark):
    adjectives, nouns = word_tables(spark)
    a = {(r.code, r.alias) for r in assign_aliases(people(spark, 10), "code", adjectives, nouns, "k1").collect()}
    b = {(r.code, r.alias) for r in assign_aliases(people(spark, 10), "code", adjectives, nouns, "k2").collect()}
    assert a != b


def test_too_small_vocabulary_fails(spark):
    adjectives, nouns = word_tables(spark)
    with pytest.raises(ValueError):
        assign_aliases(people(spark, 27), "code", adjectives, nouns, "k1").collect()
