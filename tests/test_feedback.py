"""Feedback texts and recipient chunks on made-up rows."""

from __future__ import annotations

import base64
import hashlib

import pytest
from cohortlab.plans import roster


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_chunks_match_plain_python(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    codes = sorted({r.code for r in roster.cleaned(spark, folder).select("code").collect() if r.code is not None})

    def treated(code):
        digest = hashlib.sha1((code + "reminder_mail").encode("utf-8")).digest()
        return ord(base64.b64encode(digest).decode()[0]) % 2 == 0

    versions = {"reminder_mail": [c for c in codes if treated(c)], "default": [c for c in codes if not treated(c)]}
    c = max(len(v) for v in versions.values()) // 500 + 1
    want = set()
    for version, members in versions.items():
        n = len(members)
        start = 0
        for chunk in range(c):
            size = n // c + (1 if chunk < n % c else 0)
            part = members[start:start + size]
            start += size
            if part:
                want.add((version, chunk + 1, len(part), ", ".join(part)))
    got = {(r.version, r.chunk, r.n, r.members) for r in roster.chunk_recipients(spark, folder).collect()}
    assert got == want


def test_chunks_with_a_shared_code_prefix(spark):
    from cohortlab.operators import roster as RO
    # Made-up codes that share a long constant prefix, so short prefixes cannot split them.
    codes = [f"EMP-2026-{i:05d}" for i in range(0, 2300, 3)] + [f"EMP-2026-{i:05d}x" for i in range(40)]
    rows = [("a" if i % 3 else "b", c) for i, c in enumerate(codes)]
    members = spark.createDataFrame(rows, "version string, code string")
    got = {(r.version, r.chunk, r.n, r.members) for r in RO.chunk_recipients(members, size=100).collect()}
    versions = {v: sorted(c for vv, c in rows if vv == v) for v in ("a", "b")}
    c = max(len(v) for v in versions.values()) // 100 + 1
    want = set()
    for v, ms in versions.items():
        start = 0
        for k in range(c):
            part = ms[start:start + len(ms) // c + (1 if k < len(ms) % c else 0)]
            start += len(part)
            if part:
                want.add((v, k + 1, len(part), ", ".join(part)))
    assert got == want
