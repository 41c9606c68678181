"""Pseudonyms, hash flags and provisioning rows against Python's hmac and hashlib."""

from __future__ import annotations

import base64
import hashlib
import hmac

import pytest

from cohortlab.plans import roster


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def codes(spark, folder):
    return {r.code for r in roster.cleaned(spark, folder).select("code").collect() if r.code is not None}


def pseudonym(code):
    return "p" + hmac.new(roster.PSEUDONYM_KEY.encode(), code.encode("utf-8"), hashlib.sha256).hexdigest()[:12]


def test_pseudonyms_are_rfc2104_hmac(spark, folder):
    got = {(r.code, r.pseudonym) for r in roster.pseudonymise_roster(spark, folder).collect()}
    assert got == {(c, pseudonym(c)) for c in codes(spark, folder)}


def test_hash_flags(spark, folder):
    def flag(text):
        return ord(base64.b64encode(hashlib.sha1(text.encode("utf-8")).digest()).decode()[0]) % 2 == 0
    got = {(r.code, r.manipulation, r.flag) for r in roster.assign_hash(spark, folder).collect()}
    want = {(c, m, flag(c + m)) for c in codes(spark, folder) for m in roster.ROSTER_MANIPULATIONS}
    assert got == want


def test_provisioning_rows(spark, folder):
    got = {tuple(r) for r in roster.provisioning_rows(spark, folder).collect()}
    want = {(p, p, "saml", "Course", "Participant", f"{p}@{roster.LEARN_DOMAIN}", "active")
            for p in map(pseudonym, codes(spark, folder))}
    assert got == want
