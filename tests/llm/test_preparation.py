"""Whitening, fill-in-the-middle texts and quality rules, against plain versions of the same rules."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import infill, quality, queries, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
# Made-up texts: null, empty, blank, marked, repetitive, unspaced and long ones.
TEXTS = [None, "", " ", "\n\n \t", "one", "  lead and trail  ", "has <S> inside", "é ü   漢字 😀 x", "a\x0bb\x0cc\rd",
         "< P> near <P miss", "the same line here\n" * 40, "the same line here\n\nother\nthe same line here",
         "a b c d e a b c d e f", "### $$$ && " * 12, "12 34 5678 " * 30, "x" * 3000 + " y",
         " ".join(f"word{i * i}" for i in range(30_000)), "ab " * 5000 + "longerword " * 5000 + "c " * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with further columns named as the operators name theirs, a repeated row and a row without key."""
    rows = [(i, t, "f", "q", "b", "i") for i, t in enumerate(TEXTS)]
    rows += [rows[8], (None, "no key at all", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, failed string, quality string, boundaries string, infill string")


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{base}/documents.parquet")
    rows = np.random.default_rng(5).normal(size=(300, 40)) @ np.random.default_rng(6).normal(size=(40, 40))
    vectors = [(i, [float(v) for v in r]) for i, r in enumerate(rows)]
    vectors += [vectors[3], (None, vectors[4][1]), (900, None), (901, []), (902, [float("nan")] + [0.0] * 39),
                (903, [float("inf")] + [0.0] * 39), (904, [None] + [0.0] * 39), (905, [1.0, 2.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{base}/embeddings.parquet")
    return base


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(key, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = sha(f"42:{'' if key is None else key}")
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in infill.MARKS) or h[2] % 100 >= 50:
        return key, len(units), "plain", None, None, sha(text), sha(text)
    if h[3] % 100 < 80:
        return key, len(units), "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return key, len(units), "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


def test_infill_documents_equal_a_plain_cut(spark, folder, docs):
    got = [tuple(r) for r in queries.infill_documents(spark, folder).collect()]
    assert Counter(got) == Counter(rearranged(r.doc_id, r.text) for r in docs.collect())


def test_every_text_can_be_rebuilt_whatever_the_marks(docs):
    marks = ("<|pre|>", "[suf]", "(mid)")
    made = infill.rearrange(infill.index_boundaries(docs), rearranged=100, suffix_first=50, seed=7, marks=marks)
    rows = made.select("text", "infill.*", infill.restore(F.col("infill.output"), F.col("infill.form"), marks).alias("back")).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert all(r.back == (r.text or "") for r in rows)
    assert all(r.output != r.text for r in rows if r.form == "spm")
    assert set(docs.columns) == set(made.columns)


def test_lines_predict_every_boundary_within_their_bound():
    for text in TEXTS:
        offsets = infill.boundaries(text or "")
        assert offsets.tolist() == [0, *(m.end() for m in UNIT.finditer(text or ""))]
        units, ranks, starts, slopes, missed = infill._index(text)
        assert units == len(offsets) - 1 and len(missed) == len(offsets)
        line = np.searchsorted(ranks, np.arange(len(offsets)), "right") - 1
        off = offsets - (starts[line] + slopes[line] * (np.arange(len(offsets)) - ranks[line]))
        assert np.abs(off).max() <= infill.BOUND + 1e-6
    assert len(infill._index(TEXTS[16])[1]) < 100


def measured(key, text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
    return (key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(again), failed)


def test_document_quality_equals_plain_measures(spark, folder, docs):
    rows = queries.document_quality(spark, folder).collect()
    assert Counter(tuple(r)[:7] for r in rows) == Counter(measured(r.doc_id, r.text) for r in docs.collect())
    assert not any(r.kept for r in rows if r.base_failed)
    by_id = {r.doc_id: r for r in rows}
    assert by_id[13].failed_rules == ["repeated_words", "symbols", "few_letters"]
    assert by_id[16].kept and by_id[16].failed_rules == []
    assert "unbroken_text" in by_id[15].failed_rules


def test_ablation_counts_what_each_rule_alone_rejects(spark, folder):
    failed = [r.failed for r in queries.document_quality(spark, folder).collect()]
    got = {(r.policy, r.rule): (r.kept, r.failing, r.kept_without)
           for r in queries.quality_rule_ablation(spark, folder).collect()}
    assert len(got) == sum(map(len, quality.POLICIES.values()))
    for (policy, rule), counts in got.items():
        whole, own = quality.mask(quality.POLICIES[policy]), quality.mask((rule,))
        assert counts == (sum(not f & whole for f in failed), sum(bool(f & own) for f in failed),
                          sum(f & whole == own for f in failed))


def test_whitened_embeddings_have_the_identity_as_covariance(spark, folder):
    rows = queries.whitened_embeddings(spark, folder).toPandas()
    vectors = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()
               if r.embedding and len(r.embedding) == 40 and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.floor(np.array([r.embedding for r in vectors]) * 64).astype(np.int64) + 1_000_000
    n = len(x)
    assert set(rows.n) == {n} == {302} and len(rows) == 32 * n
    deviations = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert Counter(rows[rows.component == 5].deviation) == Counter(deviations)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    known = {r.vec_id: i for i, r in enumerate(vectors)}
    own = rows.dropna(subset=["vec_id"]).pivot_table(index="vec_id", columns="component", values="whitened")
    away = (x - x.mean(axis=0))[[known[i] for i in own.index]]
    for component in range(1, 33):
        expected = away @ directions[:, -component] / np.sqrt(values[-component])
        got = own[component].to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-6)
        share = rows[rows.component == component].explained.unique()
        assert share == pytest.approx([values[-component] / values.sum()])
    assert rows.identity_error.max() < 1e-9


def test_cross_products_are_exact_for_any_integers():
    rng = np.random.default_rng(1)
    for spread in (0, 1, 50, 1 << 20, whitening.FURTHEST):
        x = rng.integers(-spread, spread + 1, size=(130, 5))
        x[:, 2] = 7
        whole = np.hstack([np.ones((130, 1), np.int64), x]).astype(object)
        assert (whitening.cross_products(x) == whole.T @ whole).all()


def test_whitening_leaves_out_directions_without_variance(spark):
    rows = [(i, [float(i % 7), float(i % 7), 3.0], "old") for i in range(50)] + [(99, None, "old")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")
    model = whitening.fit(vectors)
    assert model.weights.shape == (1, 3) and model.explained == pytest.approx([1.0])
    got = whitening.whiten(vectors, model).select("vec_id", "whitened.*").collect()
    assert len(got) == 51 and {r.vec_id for r in got if r.values is None} == {99}
    same = whitening.fit(vectors.filter("vec_id = 3"))
    assert same.weights.shape == (0, 3)


def test_empty_tables_give_empty_results(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (queries.infill_documents, queries.document_quality, queries.quality_rule_ablation,
                  queries.whitened_embeddings):
        assert query(spark, str(tmp_path)).collect() == []
