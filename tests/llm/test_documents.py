"""Document operators on small made-up rows, against plain versions of the same rules."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import contamination, jaccard, licenses, mixing, passages, secrets, sharding

SCHEMA = "doc_id long, text string, source string, size string, shard string, mix string, label string"


def table(spark, texts, sources=("a",)):
    """Documents whose further columns have names that the operators use themselves."""
    rows = [(i, t, sources[n % len(sources)], "s", "h", "m", "l") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def copies():
    """Made-up texts with copies, near copies, short, blank, empty, null and long ones."""
    rng = random.Random(3)
    base = [words(rng, 60) for _ in range(6)]
    texts = list(base) + [base[0], base[0].upper()]
    for _ in range(40):
        edited = base[1].split()
        for _ in range(rng.randrange(4)):
            edited[rng.randrange(60)] = f"e{rng.randrange(9)}"
        texts.append(" ".join(edited))
    texts += ["one two", "ONE  two", "one", "", "  \n", None, None, "é" * 50, words(rng, 30_000), "x\x1cy z"]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)] + [(1, base[0]), (None, base[2]), (None, None)]


def shingles(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def test_similar_documents_form_the_components_of_all_links(spark, copies):
    sets = [(i, shingles(t)) for i, t in copies if i is not None]
    least = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[i] > least[j]:
                    least[i], changed = least[j], True
    got = jaccard.similar(table(spark, copies)).collect()
    assert len(got) == len(copies)
    for row in got:
        if row.doc_id is not None:
            assert row.component == least[row.doc_id]
    assert sorted(r.n_shingles for r in got) == sorted(len(shingles(t)) for _, t in copies)


def test_blocks_of_a_crowded_pivot_find_the_same_components(spark, copies, monkeypatch):
    want = {(r.doc_id, r.component) for r in jaccard.similar(table(spark, copies)).collect()}
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    monkeypatch.setattr(jaccard, "BUCKET", 5000)
    assert {(r.doc_id, r.component) for r in jaccard.similar(table(spark, copies)).collect()} == want


def test_contamination_finds_phrases_and_scattered_words(spark):
    rng = random.Random(5)
    item = [f"q{i}" for i in range(14)]
    scattered = item[:10][::-1]
    texts = [(1, words(rng, 30) + " " + " ".join(item).upper() + "! " + words(rng, 30)), (2, " ".join(item[:9])),
             (3, "a " + "-".join(item[2:12])), (4, " ".join(scattered) + " end"), (5, None), (6, ""),
             (7, " ".join(item[:5])), (8, " ".join(item[5:10])), (9, "solo, solo"), (9, "solo")]
    items = spark.createDataFrame([(1, " ".join(item)), (2, "solo"), (3, ""), (None, None), (4, "q0 q1 q2 q3")],
                                  "item_id long, text string")
    index = contamination.build_index(table(spark, texts))
    got = {(r.doc_id, r.n_words): r for r in contamination.search(index, items).collect()}
    assert len(got) == len(texts)
    assert [tuple(s) for s in got[1, 74].spans] == [(30, 44)] and got[1, 74].items == ["1", "4"]
    assert got[2, 9].items == ["4"] and got[2, 9].near_items == []
    assert [tuple(s) for s in got[3, 11].spans] == [(1, 11)]
    assert got[4, 11].items == [] and got[4, 11].near_items == ["1", "4"]
    assert got[5, 0].spans == [] and got[7, 5].items == ["4"] and got[8, 5].near_items == []
    assert [tuple(s) for s in got[9, 2].spans] == [(0, 2)]
    empty = contamination.search(contamination.build_index(table(spark, [])), items)
    assert empty.count() == 0


def test_items_in_many_blocks_give_the_same_result(spark, monkeypatch):
    rng = random.Random(6)
    docs = table(spark, [(i, words(rng, 200, 12)) for i in range(5)])
    items = spark.createDataFrame([(i, words(rng, 4, 12)) for i in range(40)], "item_id long, text string")
    index = contamination.build_index(docs)
    want = sorted(contamination.search(index, items).collect())
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 20)
    assert sorted(contamination.search(index, items).collect()) == want


def test_repeated_passages_stay_only_in_their_first_place(spark):
    rng = random.Random(7)
    passage = " ".join(words(rng, 11).capitalize() + "." for _ in range(5))
    own = [words(rng, 20).capitalize() + ". " for _ in range(4)]
    unstopped = words(rng, 90)
    texts = [(5, own[0] + passage + " " + own[1]), (2, own[2] + passage), (7, passage + "\n" + passage), (8, None), (9, ""),
             (10, "Short. Short. Short. Short."), (11, unstopped), (12, unstopped), (None, own[3])]
    got = {r.doc_id: r for r in passages.remove_repeats(table(spark, texts)).collect()}
    assert got[2].text == texts[1][1] and got[5].text == own[0] + own[1]
    assert got[7].text == "" and got[8].text is None and got[9].text == "" and got[10].text == "Short. "
    assert got[11].text == unstopped and got[12].text == "" and got[None].text == own[3]
    assert got[5].repeats.removed_text.strip() == passage


def test_every_run_of_three_sentences_counts_however_short(spark):
    rng = random.Random(21)
    pool = [words(rng, rng.randrange(2, 13), 50).capitalize() + "." for _ in range(30)]
    shared = [pool[rng.randrange(30):][:rng.randrange(3, 7)] for _ in range(8)]
    texts = []
    for i in range(120):
        own = [[words(rng, rng.randrange(1, 13)).capitalize() + "."] for _ in range(6)] + rng.sample(shared, 2)
        rng.shuffle(own)
        texts.append((i, " ".join(s for part in own for s in part)))
    seen, expected = set(), {}
    for i, text in texts:
        pieces, gone = passages.sentences(text), set()
        folded = [p.strip().lower() for p in pieces]
        for start in range(len(pieces) - 2):
            run = tuple(folded[start:start + 3])
            if run in seen:
                gone |= {start, start + 1, start + 2}
            seen.add(run)
        expected[i] = sorted(gone)
    got = {r.doc_id: r.repeats.removed for r in passages.remove_repeats(table(spark, texts)).collect()}
    assert got == expected and sum(map(len, expected.values())) > 400


def test_unpunctuated_passages_are_found_at_any_offset(spark):
    # Made-up texts: one passage after 0 to 12 other words, and one in a script without spaces.
    rng = random.Random(12)
    passage = words(rng, 150, 5000)
    texts = [(i, " ".join([words(rng, 40 + i, 5000), passage, words(rng, 40, 5000)])) for i in range(13)]
    dense = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (150, 31, 44, 37, 52)]
    texts += [(20, dense[1] + dense[0] + dense[2]), (21, dense[3] + dense[0] + dense[4])]
    got = {r.doc_id: r for r in passages.remove_repeats(table(spark, texts)).collect()}
    assert got[0].text == texts[0][1] and got[20].text == texts[13][1]
    for i in range(1, 13):
        gone = got[i].repeats.removed_text
        assert gone.strip() in passage and len(gone.split()) >= 100
    assert got[21].repeats.removed_text in dense[0] and len(got[21].repeats.removed_text) >= 100


def test_sentences_end_at_the_stops_of_other_scripts():
    assert passages.sentences("你好。再见！！好") == ["你好。", "再见！！", "好"]
    assert passages.sentences("एक दो। तीन") == ["एक दो। ", "तीन"]


def test_mix_meets_targets_and_repeats_itself(spark):
    rng = random.Random(8)
    texts = [(i, words(rng, rng.randrange(1, 60))) for i in range(600)] + [(900, None), (901, ""), (None, "a b")]
    docs = table(spark, texts, ("b", None, "a", "a", "a", "é"))
    plan = mixing.plan(docs)
    rows = plan.collect()
    assert len(rows) == len(texts) and set(docs.columns) <= set(plan.columns)
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in rows:
        taken[r.source] += r.mix.size * r.mix.copies
        size[r.source] += r.mix.size
        target[r.source] = r.mix.target
        assert 0 <= r.mix.copies <= 2 and len(r.mix.shards) == r.mix.copies and r.mix.size == len((r.text or "").split())
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.plan(docs).collect()))
    assert mixing.mix(docs).count() == sum(r.mix.copies for r in rows)
    assert mixing.plan(docs.limit(0)).count() == 0


def test_shards_of_a_mix_are_cut_into_partitions(spark):
    docs = table(spark, [(i, f"text {i}") for i in range(4000)], ("a", "b"))
    plan = mixing.plan(docs, shards=2).select("doc_id", F.explode("mix.shards").alias("shard")).collect()
    got = mixing.mix(docs, shards=2).select("doc_id", F.spark_partition_id().alias("part")).collect()
    # The session asks for eight partitions, so each shard has four.
    assert sorted((r.doc_id, r.part // 4) for r in got) == sorted(map(tuple, plan))
    sizes = collections.Counter(r.part for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.3 * min(sizes.values())


def test_targets_share_what_small_sources_cannot_give():
    assert mixing.targets([100, 10, 100], [1, 1, 1], 210, 2) == [95, 20, 95]
    assert mixing.targets([0, 10], [3, 1], 15, 2) == [0, 15]


def test_quotas_are_split_exactly():
    quotas = mixing.split_quotas([100, 0, 37, 8], 6, 1)
    assert quotas.sum(axis=0).tolist() == [100, 0, 37, 8] and quotas.min() >= 0
    assert max(quotas.sum(axis=1)) - min(quotas.sum(axis=1)) <= 1


def test_shards_own_equal_parts_and_move_little():
    few, more = sharding.lookup_table(10, 10_007), sharding.lookup_table(11, 10_007)
    sizes = collections.Counter(few).values()
    assert max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(few, more)) < 0.2 * len(few)
    with pytest.raises(ValueError):
        sharding.lookup_table(3, 100)


def test_placement_follows_the_key(spark, copies, tmp_path):
    docs = table(spark, copies)
    placed = sharding.place(docs, 8)
    rows = placed.collect()
    table_ = sharding.lookup_table(8)
    assert len(rows) == len(copies) and all(table_[r.slot] == r.shard for r in rows)
    assert len({r.shard for r in rows if r.doc_id == 1}) == 1
    sharding.write_shards(placed, str(tmp_path / "shards"), 2)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(copies)


# The credentials below are made up for these tests.
SECRETS = [(1, "Token = 'abcd1234efgh' and PASSWORD:short"), (2, "key AKIA" + "Z9" * 8), (3, "0" * 31 + "g" + "ab" * 20),
           (4, None), (5, ""), (6, "é password=\"pässword123\" api-key=12345678 apikey: A.B-C_D/E+F="),
           (7, "ghp_" + "a1" * 20 + " https://user:hunter22@example.org/"), (8, "token = secret: abcdefgh12 token=tokentoken")]


def test_secrets_equal_a_full_search(spark):
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan(table(spark, SECRETS)).collect()}
    for i, text in SECRETS:
        want = [(m.start(), k, rule.kind, m.end()) for k, rule in enumerate(secrets.RULES)
                for m in re.finditer(rule.pattern, text or "", rule.flags) if m.end(rule.group) - m.start(rule.group) >= rule.least]
        assert got[i] == [(kind, start, end) for start, _, kind, end in sorted(want)]
    assert {k for k, *_ in got[7]} >= {"code_host_token", "url_login"} and not got[4] and not got[5]


def test_logins_in_urls_may_be_of_any_length(spark):
    # Made-up credentials: a long token as password, and a long user name.
    logins = [f"git:{'a1B2' * 30}", f"{'user.' * 20}:pass1234"]
    rows = secrets.scan(table(spark, [(i, f"see https://{x}@example.org/") for i, x in enumerate(logins)])).collect()
    for r in rows:
        assert [r.text[s.start:s.end] for s in r.secrets if s.kind == "url_login"] == [f"://{logins[r.doc_id]}@"]


def test_trigram_queries_follow_from_expressions():
    assert secrets.trigram_query("abc[de]") == [["abc", "bcd"], ["abc", "bce"]]
    assert secrets.trigram_query("x(foo|barn)?y") is None
    assert secrets.trigram_query("(foo|bar)+[0-9]*") == [["bar"], ["foo"]]
    assert secrets.trigram_query("[0-9a-f]+") is None


def test_licences_keep_phrases_and_hide_contained_names(spark):
    texts = [(1, "Licensed under the Apache License, Version 2.0 (the 'License')."), (2, "MIT-License; mit license"),
             (3, None), (4, ""), (5, "nothing here"), (6, "GNU General Public License, version 3. " * 300),
             (7, "SPDX-License-Identifier: BSD-3-Clause"), (8, "permit licenses of mit licensees")]
    got = {r.doc_id: r.licenses for r in licenses.detect(table(spark, texts)).collect()}
    labels = {i: {f.label for f in r.found} for i, r in got.items()}
    assert labels[1] == {"apache-2.0"} and [tuple(p) for p in got[1].phrases] == [(3, "apache")]
    assert [tuple(p) for p in got[2].phrases] == [(0, "mit"), (2, "mit")] and got[2].n_words == 4
    assert got[3].n_words == 0 and got[3].score == 0 and not got[5].found and not got[8].phrases
    assert labels[6] == {"gpl-3.0"} and len(got[6].phrases) == 300 and labels[7] == {"bsd-3-clause"}


def test_a_text_full_of_licences(spark):
    text = "Licensed under the Apache License, Version 2.0 or the MIT License. " * 20_000
    got = licenses.detect(table(spark, [(1, text)])).first().licenses
    assert got.n_words == 12 * 20_000
    assert sorted((f.word, f.label) for f in got.found) == [
        place for i in range(20_000) for place in ((12 * i, "apache-2.0"), (12 * i + 10, "mit-notice"))]
    assert sorted(p.word for p in got.phrases) == [12 * i + d for i in range(20_000) for d in (3, 10)]


def test_licence_rules_match_only_with_their_keyword():
    from cohortlab.llm.license_rules import STEMS, rules
    found = rules()
    assert len(found) > 200
    for rule in found:
        re.compile(rule.pattern)
    assert all(any(stem.split()[0] in r.pattern or stem.split()[0] in r.keyword for stem in STEMS) for r in found)


def spellings(items):
    """Texts that an expression accepts, with every alternative and option in it."""
    out = [""]
    for kind, value in items:
        kind = str(kind)
        if kind == "LITERAL":
            more = [chr(value)]
        elif kind == "IN":
            more = [chr(v) if str(k) == "LITERAL" else "7" for k, v in value]
        elif kind == "SUBPATTERN":
            more = spellings(value[3])
        elif kind == "BRANCH":
            more = [t for branch in value[1] for t in spellings(branch)]
        else:
            assert kind == "MAX_REPEAT"
            more = [t * n for n in {value[0], max(1, value[0])} for t in spellings(value[2])]
        out = [a + b for a in out for b in more]
    return out


def test_every_spelling_of_a_licence_holds_its_keyword():
    from cohortlab.llm.license_rules import LICENCES, SENTENCES, STEMS
    stems = [max(s.split(), key=len) for s in STEMS]
    for label, keyword, pattern in [r[:3] for r in LICENCES] + SENTENCES:
        for text in spellings(re._parser.parse(pattern)):
            assert re.fullmatch(pattern, text) and keyword in text and any(s in text for s in stems), (label, text)


def test_creative_commons_names_in_all_spellings(spark):
    names = {"Creative Commons Attribution-Share Alike 3.0 Unported License": "cc-by-sa-3.0",
             "Creative Commons Attribution-ShareAlike 4.0 License": "cc-by-sa-4.0",
             "Creative Commons Attribution-Non-Commercial 4.0 International": "cc-by-nc-4.0",
             "Creative Commons Attribution-NonCommercial-NoDerivs 4.0": "cc-by-nc-nd-4.0",
             "Creative Commons Attribution-No Derivatives 4.0 International Public License": "cc-by-nd-4.0",
             "Creative Commons Attribution-NonCommercial-Share Alike 2.5 Generic License": "cc",
             "Internet Systems Consortium License": "isc", "Berkeley Software Distribution License": "bsd"}
    rows = licenses.detect(table(spark, list(enumerate(names)))).collect()
    assert {r.text: [f.label for f in r.licenses.found] for r in rows} == {n: [label] for n, label in names.items()}


def test_empty_tables_stay_empty(spark):
    none = table(spark, [])
    assert jaccard.similar(none).count() == 0 and passages.remove_repeats(none).count() == 0
    assert sharding.place(none, 3).count() == 0 and secrets.scan(none).count() == 0 and licenses.detect(none).count() == 0
    assert mixing.mix(none).select(F.count("*")).first()[0] == 0
