"""Organisation-name normalisation, matching and tree placement against plain Python."""

from __future__ import annotations

import re

import duckdb
import pytest
from pyspark.sql import Row

from cohortlab.plans import roster
from cohortlab.tables import table

RULES = [("dept", "department"), (" of ", " "), (" and ", " "), (".", "")]


def tokens(name):
    s = name.lower()
    for old, new in RULES:
        s = s.replace(old, new)
    return [t for t in re.split(r"\s+", s) if t]


def abbreviates(short, long):
    return short == long or (len(short) == len(long) and all(b.startswith(a) for a, b in zip(short, long)))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def units(folder):
    cols = ["unit_id", "branch", "level", "name", "parent", "pos"]
    rows = duckdb.connect().sql(f"SELECT {', '.join(cols)} FROM read_parquet('{folder}/org_units.parquet')").fetchall()
    return [dict(zip(cols, r)) for r in rows]


def test_normalise_names(spark, folder):
    raw = duckdb.connect().sql(
        f"SELECT org_unit FROM read_parquet('{folder}/staff_roster.parquet') WHERE org_unit IS NOT NULL").fetchall()
    names = {re.sub(r"^\s+|\s+$", "", r[0]) for r in raw} | {u["name"] for u in units(folder)}
    got = {r.name: list(r.tokens) for r in roster.normalise_names(spark, folder).collect()}
    assert got == {n: tokens(n) for n in names}


def match(division, org_unit, catalogue):
    if division is None or org_unit is None:
        return None
    cands = [u for u in catalogue if u["branch"] == division and abbreviates(tokens(org_unit), tokens(u["name"]))]
    return min(cands, key=lambda u: u["pos"]) if cands else None


def test_match_abbreviations(spark, folder):
    catalogue = units(folder)
    raw = table(spark, folder, "staff_roster").select("division", "org_unit").collect()
    people = {Row(division=(r[0] or "").strip() or None, org_unit=(r[1] or "").strip() or None) for r in raw}
    want = set()
    for p in people:
        m = match(p.division, p.org_unit, catalogue)
        want.add((p.division, p.org_unit, m and m["name"], m and m["level"]))
    got = {tuple(r) for r in roster.match_abbreviations(spark, folder).collect()}
    assert got == want


def test_resolve_hierarchy(spark, folder):
    catalogue = units(folder)

    def parent_row(u):
        ups = [v for v in catalogue if v["branch"] == u["branch"] and v["name"] == u["parent"]
               and v["level"] == u["level"] - 1]
        return min(ups, key=lambda v: v["pos"]) if ups else None

    def path(u):
        levels = [None, None, None]
        levels[u["level"] - 1] = u["name"]
        if u["level"] >= 2:
            levels[u["level"] - 2] = u["parent"]
        if u["level"] == 3:
            p = parent_row(u)
            levels[0] = p and p["parent"]
        return tuple(levels)

    want = []
    for p in roster.cleaned(spark, folder).select("code", "division", "org_unit").collect():
        m = match(p.division, p.org_unit, catalogue)
        want.append((p.code, *(path(m) if m else ("???", "???", "???"))))
    got = [tuple(r) for r in roster.resolve_hierarchy(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
