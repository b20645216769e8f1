"""Each operator on small tables that are made up here, against brute force or known outcomes.

The tables hold nulls, empty texts, repeated rows and columns whose names clash
with those that the operators add.
"""

import contextlib
import hashlib
import io
import json
import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from workledger.llm import (
    chat_format, components, contamination, language_id, license_scan, mixing, quality, simhash_dedup, token_counts, url_rules,
    vector_dedup)
from workledger.llm.components import connected_components
from workledger.llm.meeting import local_roots
from workledger.llm.storage import hashed_sample, stored

DOCUMENTS = "doc_id long, text string, lang string, source string, fp long, overlap string, quality string, rows int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents, odd ones among them."""
    texts = [prose(i) for i in range(40)]
    texts += [texts[0], texts[0].upper(), None, "", "   ", "one", "one two", "é ß 文字", "\t\n", prose(99, 20_000)]
    made = [(i, t, "en", f"s{i % 4}" if i % 7 else None, 1, "x", "y", 2) for i, t in enumerate(texts)]
    return made + [made[3], made[3], (None, texts[5], None, "s1", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def lowered(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def expected_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(docs, rows, no_docs):
    found = simhash_dedup.near_copies(docs).collect()
    prints = [(r[0], expected_print(r[1])) for r in rows]
    assert sorted((r.doc_id, int(r.fingerprint, 16)) for r in found if r.doc_id is not None) == sorted(
        p for p in prints if p[0] is not None)
    values = np.array([p for _, p in prints], dtype=np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 2)
    root = local_roots(len(values), a, b)
    smallest = {}
    for (doc_id, _), r in zip(prints, root):
        if doc_id is not None:
            smallest[r] = min(doc_id, smallest.get(r, doc_id))
    assert {(r.doc_id, r.component_id) for r in found} == {(p[0], smallest[r]) for p, r in zip(prints, root)}
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest.values()))
    assert simhash_dedup.near_copies(no_docs).collect() == []


def test_one_document_of_each_group_stays(spark):
    made = [(3, prose(1)), (1, prose(1)), (2, prose(2)), (2, prose(2)), (None, prose(1)), (None, prose(3)),
            (None, prose(3)), (None, prose(4)), (5, None), (None, "")]
    docs = spark.createDataFrame([(i, text, "k") for i, text in made], "doc_id long, text string, key string")
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id or 9, r.text) for r in kept.collect())) == [
        (1, prose(1)), (2, prose(2)), (5, None), *sorted([(9, prose(3)), (9, prose(4))])]


def test_links_between_fingerprints_two_bits_apart(spark):
    draw = random.Random(1)
    values = [draw.getrandbits(64) for _ in range(300)]
    values += [v ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for v in values[:150]]
    values += [v ^ 0b111 for v in values[150:200]]
    values = sorted(set(values))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash_dedup.near_links(spark.createDataFrame([(v,) for v in signed], "fp long"), 2)
    got = {r.node: r.root for r in connected_components(links).collect()}
    array = np.array(values, dtype=np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(array[:, None] ^ array[None]) <= 2, 1))
    root = local_roots(len(array), a, b)
    groups = lambda pairs: {frozenset(x for x, r in pairs if r == top) for top in {r for _, r in pairs}}
    linked = sorted(set(a.tolist()) | set(b.tolist()))
    assert groups(list(got.items())) == groups([(signed[i], root[i]) for i in linked])


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 100), (None, 3), (7, 6), (200, 201)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(1, 61)} | {200: 200, 201: 200}


def test_overlap_equals_brute_force(spark, docs, rows, no_docs, monkeypatch):
    items = [(1, prose(0, 30)), (2, " ".join(prose(1).split()[20:45]) + " and more"), (10, "one two"), (11, None),
             (12, "?!"), (2, prose(3, 12)), (None, prose(5, 15)), (13, prose(0, 30))]
    table = spark.createDataFrame(items, "item_id long, text string")
    words = lambda text: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))
    expected = []
    for row in rows:
        own, hit, names = words(row[1]), set(), set()
        for item_id, text in items:
            item = words(text)
            for at in range(max(len(item) - 10, 0) + 1 if item else 0):
                window = item[at:at + 10]
                for place in range(len(own) - len(window) + 1):
                    if own[place:place + len(window)] == window:
                        hit.update(range(place, place + len(window)))
                        names |= {str(item_id)} - {"None"}
        expected.append((row[0], len(own), len(hit), sorted(names)))
    key = lambda r: (r[0] is None, r)
    for size in (contamination.PASS_CHARS, 100):  # in one pass, and in several
        monkeypatch.setattr(contamination, "PASS_CHARS", size)
        found = contamination.with_overlap(docs, table).select("doc_id", "overlap.*").collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in found), key=key) == sorted(expected, key=key)
    clean = contamination.without_overlap(docs, table)
    assert clean.columns == docs.columns and clean.count() == sum(e[2] == 0 for e in expected)
    assert contamination.without_overlap(docs, table.limit(0)).count() == len(rows)
    assert contamination.with_overlap(no_docs, table).collect() == []


def test_longest_match_reaches_beyond_the_window():
    tests = contamination.TestSuffixes([(1, "a b c d e f g h"), (2, "c d e x")], 3)
    found, = contamination.search_shard([b"z a b c d e f z c d e x".split()], tests, [{}])
    assert found["longest_match"] == 6 and found["item_ids"] == ["1", "2"]
    assert found["spans"] == [{"begin": 1, "end": 7}, {"begin": 8, "end": 12}]


def test_longest_match_begins_inside_another():
    tests = contamination.TestSuffixes([(1, "a b c d e"), (2, "c d e f g h")], 3)
    found, = contamination.search_shard([b"a b c d e f g h".split()], tests, [{}])
    assert found["longest_match"] == 6 and found["n_hit"] == 8


def test_mix_meets_targets(spark, no_docs):
    draw = random.Random(2)
    made = [(i, " ".join(["w"] * draw.randrange(1, 60)), None, ["a", "b", "c", None][min(i % 9, 3)]) for i in range(3000)]
    made += [(5000, None, None, "a"), (5001, " \n", None, "tiny"), (5002, "w w", None, "tiny"), (1, made[1][1], None, "b")]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string")
    plan = mixing.mix_plan(docs).collect()
    assert plan and sorted(map(str, plan)) == sorted(map(str, mixing.mix_plan(docs.repartition(7)).collect()))
    sizes, taken, target = {}, {}, {}
    for r in plan:
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size * r.rows
        taken[r.source] = taken.get(r.source, 0) + r.taken * r.rows
        target[r.source] = r.target
    assert sizes == {r.source: r.source_size for r in plan}
    # a, b, c, tiny and null weigh 5, 2, 1, 5, 2; whoever is full leaves the rest to the others.
    weight, want, total = dict(zip(["a", "b", "c", "tiny", None], [5, 2, 1, 5, 2])), {}, sum(sizes.values())
    while True:
        level = (total - sum(want.values())) / sum(w for s, w in weight.items() if s not in want)
        full = {s: 3 * sizes[s] for s, w in weight.items() if s not in want and w * level > 3 * sizes[s]}
        if not full:
            break
        want |= full
    want = {s: w * level for s, w in weight.items() if s not in want} | want
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 60 for s in want)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == sum(taken.values())
    assert mixing.mix_plan(no_docs).collect() == [] and mixing.mixed(no_docs).collect() == []


def test_one_long_document_does_not_throw_its_source_off(spark):
    made = [(i, "w " * (3000 if i < 2 else i % 40 + 1), None, "ab"[i % 2]) for i in range(160)]
    for r in mixing.mix_plan(spark.createDataFrame(made, "doc_id long, text string, lang string, source string")).groupBy(
            "source", "target").agg({"taken": "sum"}).collect():
        assert abs(r["sum(taken)"] / r.target - 1) < 0.02


def test_numerals_alone_have_no_language(spark):
    model = language_id.train_field([("one two three", "en"), ("eins zwei drei", "de")] * 5)
    labels = language_id._label(["½ ① Ⅷ", "1 2", "", None, "½ one"], model)
    assert [x["lang"] for x in labels] == ["und"] * 4 + ["en"]


def test_mix_of_odd_documents(docs):
    assert mixing.mixed(docs).columns == docs.columns
    assert sum(r.rows for r in mixing.mix_plan(docs).collect()) == docs.count()


def test_url_verdicts(spark):
    urls = {
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "a.net/x": ("", "", None, "allow"),
        "http://net": ("net", "", None, "allow"), "HTTP://A.NET/x?y://z": ("a.net", "/x", "net/", "block"),
        "x://example.net/en/a#b": ("example.net", "/en/a", "example.net/en/", "allow"),
        "x://w.example.com/de/": ("w.example.com", "/de/", "example.com/de/", "block"),
        "x://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.net?/en/": ("example.net", "", None, "allow"),
        "x://É.org/fr/\nz": ("É.org", "/fr/\nz", "org/fr/", "allow"), "x://" + "a." * 5000 + "net/": (
            "a." * 5000 + "net", "/", "net/", "block")}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(urls)
    assert {tuple(r) for r in found} == {(i, *judged) for i, judged in enumerate(urls.values())}
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_licenses(spark, no_docs):
    notice = license_scan.TEMPLATES[1][1]
    changed = notice.replace("free of charge", "at no charge").replace("\"Software\"", "Program")
    texts = ["before " + notice + " after", "x. " + changed, "Released under the MIT License.\n" * 2, "the license", None, "",
             "Licensed under the Apache Software License Version 2.0 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.licenses(docs).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "MIT"), (2, "MIT"), (2, "MIT"), (6, "Apache-2.0")]
    by_doc = {r.doc_id: r for r in found}
    assert by_doc[0].coverage == 1 and texts[0][by_doc[0].begin:by_doc[0].end] == notice
    assert 0.8 <= by_doc[1].coverage < 1 and by_doc[6].coverage == 1
    assert license_scan.licenses(no_docs).collect() == []


def test_short_license_notices(spark):
    texts = [f"{prose(i, i)} All rights reserved. {prose(i + 50, 9 - i)}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate([*texts, "all rights", "reserved rights all"])), "doc_id long, text string")
    found = license_scan.licenses(docs).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in found) == [
        (i, "LicenseRef-All-rights-reserved", 1) for i in range(10)]
    assert all(texts[r.doc_id][r.begin:r.end] == "All rights reserved" for r in found)
    found = license_scan.licenses(docs, templates=[("one", "Reserved"), ("two", "all rights")]).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(
        [(i, name) for i in range(10) for name in ("one", "two")] + [(10, "two"), (11, "one")])


def test_related_licenses_are_told_apart(spark):
    fsf = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public " \
          "License as published by the Free Software Foundation; {} of the License"
    bsd = license_scan.BSD_OPENING + ":\n1. " + license_scan.BSD_SOURCE[2:] + "\n2. " + license_scan.BSD_BINARY
    gnu = "This work is licensed under the GNU General Public License"
    grant, provided = license_scan.MIT_GRANT, "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"
    expected = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0", "Licensed under CC BY-NC 9.0.": "LicenseRef-CC",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        f"{gnu}, version 2.": "GPL-2.0", f"{gnu}, version 3.": "GPL-3.0", f"{gnu}, version 3 or later.": "GPL-3.0-or-later",
        f"{gnu}.": "LicenseRef-GPL", gnu.replace("General", "Affero General") + ", version 3.": "AGPL-3.0",
        fsf.format("General", "version 2"): "GPL-2.0",
        fsf.format("General", "either version 2") + ", or (at your option) any later version.": "GPL-2.0-or-later",
        fsf.format("Lesser General", "either version 2.1") + ", or any later version.": "LGPL-2.1-or-later",
        "Released under the BSD License.": "LicenseRef-BSD", "Released under the Apache License.": "LicenseRef-Apache",
        "Licensed under the Apache License, Version 1.1.": "Apache-1.1", "Licensed under the MIT License.": "MIT",
        license_scan.BSD_OPENING: "LicenseRef-BSD", bsd: "BSD-2-Clause", bsd + "\n3. " + license_scan.BSD_NAMES: "BSD-3-Clause",
        bsd + "3. " + license_scan.BSD_ADVERTISING + "4. " + license_scan.BSD_NAMES: "BSD-4-Clause",
        f"{grant}, subject to the following conditions: {provided}": "MIT", f"{grant}.\n\n{provided}": "MIT-0",
    }
    docs = spark.createDataFrame([(f"{prose(1)} {text} {prose(2)}", text) for text in expected], "text string, doc_id string")
    found = [(r.doc_id, r.license) for r in license_scan.licenses(docs).collect()]
    assert sorted(found) == sorted(expected.items())


def test_votes_measure_each_text_once(docs):
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        quality.vote_counts(docs).explain()
    assert plan.getvalue().count("ArrowEvalPython") == 1


def test_passes_over_few_links_write_few_files(spark, monkeypatch):
    parts = []
    monkeypatch.setattr(components, "stored", lambda df, job: parts.append(df.rdd.getNumPartitions()) or stored(df, job))
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        connected_components(spark.createDataFrame([(i, i + 1) for i in range(100)], "a long, b long"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert parts[0] > cores and max(parts[1:]) <= cores


def test_quality_separates_junk(spark, docs, no_docs):
    # Junk of several kinds, made up for the test.
    junk = [" ".join([WORDS[i % 19]] * 80) for i in range(15)] + [prose(i).upper().replace(" ", "!! ") for i in range(15)]
    junk += [prose(i).replace(" ", "%%% ") for i in range(15)]
    draw = random.Random(5)
    sound = [" ".join(draw.choice(WORDS) + draw.choice(WORDS) for _ in range(90)) + "." for _ in range(300)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(sound + junk + [None, " "])], "doc_id long, text string")
    scored = {r.doc_id: r.quality for r in quality.with_quality(made, quality.fit_quality(made)).collect()}
    assert all(scored[i] >= 0.5 for i in range(300)) and all(scored[i] < 0.5 for i in range(300, len(scored)))
    assert quality.sound_documents(docs).columns == docs.columns
    assert quality.sound_documents(no_docs).collect() == []


def test_a_bad_labeller_loses_its_weight():
    # Made-up votes: the first labeller calls every third text poor at random, the others find the poor ones together.
    draw, seen, truth = random.Random(1), {}, {}
    for i in range(5000):
        poor = i % 8 == 0
        others = "".join("p" if poor and draw.random() < 0.6 else "-" if draw.random() < 0.6 else "s" for _ in range(6))
        pattern = ("p" if draw.random() < 0.33 else "s") + others
        seen[pattern] = seen.get(pattern, 0) + 1
        truth[pattern] = truth.get(pattern, 0) + poor
    patterns, counts = list(seen), list(seen.values())
    model = quality.estimate_labellers(patterns, counts)
    weight = np.log(model.detections / model.false_alarms)
    assert weight[0] < 1 < 2 < weight[1:].min()

    def right(judge):
        kept = judge.sound_odds(patterns) >= 0.5
        return sum(n - truth[p] if k else truth[p] for p, n, k in zip(patterns, counts, kept)) / 5000

    assert right(model) > 0.98 and right(model) > right(quality.BELIEF) + 0.01


def test_models_learn_from_documents_without_ids(spark):
    made = [(None, prose(i), "en") for i in range(400)] + [(None, prose(0), "en")] * 600 + [(i, " ", "en") for i in range(900)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    sample = [r.text for r in hashed_sample(docs.where("doc_id is null"), 50).collect()]
    assert len(set(sample)) == len(sample) == 50
    assert quality.fit_quality(docs, train_docs=20) is not None
    assert language_id.learn_languages(docs.where("doc_id is null"), train_docs=20) is not None
    assert quality.sound_documents(docs).count() == 1000


def test_quality_against_stored_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = quality.run_quality(spark, root).join(labels.withColumnRenamed("quality", "truth"), "doc_id").collect()
    assert np.mean([r.kept == bool(r.truth) for r in found]) >= 0.97


def test_languages_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    found = [r for r in language_id.run_languages(spark, root).collect() if r.held_out]
    assert len(found) > 100 and np.mean([truth[r.doc_id] == r.lang_pred for r in found]) >= 0.97


def test_languages_of_odd_texts(spark, docs, no_docs):
    # Two invented languages.
    left, right = ["ba", "bada", "daba", "abab"], ["zik", "kizi", "izzi", "kik"]
    model = language_id.train_field([(" ".join(random.Random(i).choices(w, k=50)), name) for i in range(20)
                                     for w, name in ((left, "left"), (right, "right"))])
    switched = "ba daba bada abab " * 5 + "zik kizi izzi " * 4
    texts = ["BA Bada", "zik\n" * 3, switched, None, "", "123 !? “”", "daba " * 30_000, "zik" * 5000]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.language for r in language_id.with_language(made, model).orderBy("doc_id").collect()]
    assert [f.lang for f in found] == ["left", "right", "left", "und", "und", "und", "left", "right"]
    assert [f.n_words for f in found[:6]] == [2, 3, 32, 0, 0, 0]
    assert 20 / 32 - 0.1 < found[2].score < 20 / 32 + 0.1  # a share of the words, by forward-backward
    assert language_id.in_known_language(docs).columns == docs.columns
    assert language_id.in_known_language(no_docs).collect() == []
    assert {r.language.lang for r in language_id.with_language(made, None).collect()} == {"und"}


def test_languages_without_blanks_between_words():
    # Random characters and letters, made up for the test.
    draw = random.Random(7)
    chinese = lambda: "，".join("".join(chr(0x4E00 + draw.randrange(300)) for _ in range(40)) for _ in range(5)) + "。"
    model = language_id.train_field([(chinese(), "zh") for _ in range(30)] + [(prose(i), "greek") for i in range(30)])
    mixed, quoted = language_id._label([chinese() + prose(50, 12), "alpha“beta”—gamma"], model)
    assert mixed["lang"] == "zh" and mixed["n_words"] == 112
    assert quoted["lang"] == "greek" and quoted["n_words"] == 3
    assert "".join(language_id.words_of("a" * 70 + "文字化")) == "a" * 70 + "文字化"


def test_forward_backward_equals_enumeration():
    said, moves = np.random.default_rng(0).random((4, 2)), np.array([[3.0, 1.0], [0.5, 2.0]])
    forward, backward = language_id.forward_backward(said, moves, np.array([0, 3]), np.array([3, 1]))
    chances = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.prod([said[i, y] for i, y in enumerate(path)]) * moves[path[0], path[1]] * moves[path[1], path[2]]
        for i, y in enumerate(path):
            chances[i, y] += weight
    chances[3] = said[3]
    assert np.allclose(language_id.shares(forward * backward), chances / chances.sum(axis=1, keepdims=True))


def test_token_counts_equal_the_library(docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        config = file.read()
    library, counter = Tokenizer.from_str(config), token_counts.TokenCounter(config)
    special = json.loads(config)["added_tokens"][0]["content"]
    draw, letters = random.Random(3), "ab'sé ü  \n\t.,!19²½ªstvre llªd  文\x1c\x85\u2028ZQ"
    for i in range(4000):
        text = "".join(draw.choices(letters, k=draw.randrange(25))) + special * (i % 50 == 0)
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)
    found = token_counts.with_token_counts(docs, config).collect()
    assert all(r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False)) for r in found)
    assert token_counts.with_token_counts(no_docs, config).collect() == []


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(60, 16))
    near = np.repeat(base[:5], 30, axis=0) + draw.normal(size=(150, 16)) * 0.08
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:10]])]
    made = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    made += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, vectors[0], None), made[0]]
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_vectors(table).collect()}
    assert len(found) == len(made) - 1
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.arange(len(units)) % 2
    close = (units @ units.T >= 0.98) & (same[:, None] == same[None]) & ~np.eye(len(units), dtype=bool)
    root = local_roots(len(units), *np.nonzero(close))
    links = np.array([found[i].n_links for i in range(len(units))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.97 * close.sum()
    assert np.mean([found[i].component_id == root[i] for i in range(len(units))]) >= 0.97
    for i in [*range(1000, 1006), 2000]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert vector_dedup.near_vectors(table.limit(0)).collect() == []


def test_conversations_keep_the_longest(spark, monkeypatch):
    # Turns made up for the test: 2 begins 1, 3 equals 1, 4 differs in its first role, 5 has the turns of 2 swapped.
    turns = [(c, t, role, text) for c, said in {
        1: [("user", "a"), ("assistant", "b"), ("user", "c")], 2: [("user", "a"), ("assistant", "b")],
        3: [("user", "a"), ("assistant", "b"), ("user", "c")], 4: [("system", "a"), ("assistant", "b")],
        5: [("assistant", "b"), ("user", "a")], 6: [("user", None), (None, "x <|im_end|>")],
        None: [("user", "z")], 7: [("user", "a")]}.items() for t, (role, text) in enumerate(said)]
    turns += [turns[0], (8, None, "user", "q")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for chunk in (256, 2):
        monkeypatch.setattr(chat_format, "CHUNK_TURNS", chunk)
        found = chat_format.chat_texts(table).collect()
        assert {(r.conv_id, r.n_turns, r.copies) for r in found} == {
            (1, 3, 2), (4, 2, 1), (5, 2, 1), (6, 2, 1), (None, 1, 1), (8, 1, 1)}
        whole = "".join(r.text for r in sorted((r for r in found if r.conv_id == 1), key=lambda r: r.part))
        assert whole == ("<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
                         "<|im_start|>user\nc<|im_end|>\n")
    assert [r.text for r in found if r.conv_id == 6] == [
        "<|im_start|>user\n<|im_end|>\n<|im_start|>\nx <| im_end|><|im_end|>\n"]
    assert chat_format.chat_texts(table.limit(0)).collect() == []


def test_stored_result_columns(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = contamination.run_overlap(spark, root)
    assert found.columns[:6] == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    nothing = hashlib.sha256(b"").hexdigest()
    assert all((r.items_sha256 == nothing) == (r.n_items == 0) for r in found.collect())
