"""The corpus queries' columns on a small folder, against plain versions of what they state.

All texts are made up for the test, credentials included.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from cohortlab.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SIZE = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def made_up():
    rng = random.Random(4)

    def words(n):
        return " ".join(f"w{rng.randrange(300)}" for _ in range(n))

    items = [(i, words(n)) for i, n in enumerate([25, 10, 9, 1, 40, 12])] + [(6, None), (7, ""), (8, "aa aa " * 8), (9, words(10))]
    items.append((10, items[9][1]))
    docs = [None, "", " ", "...", words(200), f"{words(30)} {items[0][1]} {words(5)}", items[1][1].upper(),
            f"{words(4)}, {items[2][1].replace(' ', ' - ')}! {words(3)}", "aa " * 40, f"{items[9][1]} {items[9][1]}",
            " ".join(items[4][1].split()[5:30]), " ".join(items[4][1].split()[:9]),
            "The MIT  License and the mit-license. Apache License, GNU General Public License", "license mit license",
            'password = "Tr0ub4dor&3" api_key: abcdefgh12345678 TOKEN="short" secret=é', "AKIA" + "Z9" * 9 + " AKIA12 " + "0af" * 20,
            "é token: 12345678 " + "deadbeef" * 4 + " passwd='a.b-c/d+e=' apikey:::12345678", f"{words(3000)} {items[5][1]} mit license"]
    rows = [(i, t, (None, "b", "a", "é")[i % 4]) for i, t in enumerate(docs)]
    return rows + [rows[5], rows[14]], items


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    docs, items = made_up()
    base = str(tmp_path_factory.mktemp("queries"))
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base, docs, items


def columns(df, n):
    return Counter(tuple(r)[:n] for r in df.collect())


def test_contaminated_documents(spark, corpus):
    base, docs, items = corpus
    windows = defaultdict(set)
    for item, text in items:
        own = WORD.findall(lower(text))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(item)

    def row(key, text):
        own, hit, found = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                for item in windows.get(tuple(own[i:i + size]), ()):
                    found.add(item)
                    hit |= set(range(i, i + size))
        return key, len(own), len(hit), len(found), sha(",".join(sorted(map(str, found)))), bool(hit)

    assert columns(queries.contaminated_documents(spark, base), 6) == Counter(row(k, t) for k, t, _ in docs)


def test_secret_spans(spark, corpus):
    base, docs, _ = corpus
    kinds = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"(AKIA[A-Z0-9]+)", 1, 16), "hex": (r"([0-9a-f]+)", 1, 32)}

    def row(key, text):
        found = [(m.start(), place, f"{kind}:{m.start()}:{m.end()}") for place, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        counts = Counter(place for _, place, _ in found)
        return key, counts[0], counts[1], counts[2], sha(",".join(name for *_, name in sorted(found)))

    got = queries.secret_spans(spark, base)
    assert columns(got, 5) == Counter(row(k, t) for k, t, _ in docs)
    assert all(r.spans.count(",") + 1 >= r.n_assign + r.n_access + r.n_hex for r in got.collect() if r.spans)


def test_document_licenses(spark, corpus):
    base, docs, _ = corpus

    def row(key, text):
        own = WORD.findall(lower(text))
        found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own))
                 if own[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        return (key, len(own), len(found), min(places, default=None), max(places, default=None),
                ",".join(sorted({label for _, label in found})))

    got = queries.document_licenses(spark, base)
    assert columns(got, 6) == Counter(row(k, t) for k, t, _ in docs)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.collect())


def test_source_mix(spark, corpus):
    base, docs, _ = corpus
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(SIZE.findall(text or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    rows = queries.source_mix(spark, base).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter((k, len(SIZE.findall(t or ""))) for k, t, _ in docs)
    source = {k: s for k, _, s in docs}
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
