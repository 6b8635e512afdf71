"""Corpus operators on small rows made up for the tests, against brute force or known answers."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pitchline.llm import (compression_classifier, decontamination, license_scan, line_dedup, mixing, personal_data,
                           quality_rules, simhash, substring_dedup, url_filter)
from pitchline.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, host string"


def prose(seed, words=120):
    """Invented words; every seed gives another text."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "re", "mon", "li", "sto", "ve", "na"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def frame(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_repeated_strings_match_brute_force(spark):
    shared = prose(0, 80)
    texts = [prose(1) + shared + prose(2), prose(3) + " " + shared, prose(4), prose(4), None, "", "short", "a" * 450,
             "é" * 150 + prose(5), prose(6) + prose(7, 60) + "." + prose(7, 60)]
    texts.append(texts[0][:400] + "X" + texts[0][400:900])
    rows = {r.doc_id: r for r in substring_dedup.cut_repeats(frame(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for i, text in enumerate(raw):
        for at in range(len(text) - 199):
            seen.setdefault(text[at:at + 200], []).append((i, at))
    covered = [np.zeros(len(t), bool) for t in raw]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            covered[i][at:at + 200] = True
    for i, text in enumerate(raw):
        left = bytes(np.frombuffer(text, np.uint8)[~covered[i]])
        runs = int((np.diff(np.concatenate([[0], covered[i].astype(int)])) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(text), covered[i].sum(), runs), i
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_simhash_groups_match_brute_force(spark):
    texts = [prose(i % 7, 300) + (" extra" if i % 3 else "") for i in range(30)] + [None, "", "one two", "ONE two"]
    got = {r.doc_id: r for r in simhash.group_near_duplicates(frame(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(frame(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == frame(spark, [""]).columns


def test_links_within_radius_are_never_lost():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    near = base ^ np.uint64(0b10010001)
    prints = np.concatenate([base, near])
    away = np.bitwise_count(prints ^ simhash.PIVOTS[0]).astype(np.int64)
    order = np.argsort(away, kind="stable")
    links = simhash.link_runs(np.zeros(40, np.int64), away[order], prints[order].view(np.int64), 3)
    assert {frozenset(x) for x in links} == {frozenset((int(a), int(b))) for a, b in zip(base.view(np.int64), near.view(np.int64))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_boilerplate_goes_and_copies_stay(spark):
    sites = [f"s{i}" for i in range(8)]
    texts = [f"{prose(i, 40)}\nShare this page \n\n{prose(50 + i, 30)}" for i in range(8)] + [prose(99) + "\n" + prose(98)] * 8
    rows = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame(spark, texts + [None, ""], sites * 2 + ["a", None])).collect()}
    for i in range(8):
        assert rows[i].text == texts[i].replace("Share this page \n", "") and rows[i].n_removed == 1
        assert rows[8 + i].text == texts[8 + i] and rows[8 + i].n_removed == 0
    assert rows[16].text is None and rows[17].text == ""


def test_short_pages_of_shared_lines_are_cleaned(spark):
    menu = "Home | About | Contact | Imprint | Share this page with a friend"
    texts = [f"{menu}\n{prose(i, 2)}" for i in range(6)] + [menu]
    rows = {r.doc_id: r for r in line_dedup.remove_boilerplate(frame(spark, texts, [f"s{i}" for i in range(7)])).collect()}
    assert [rows[i].text for i in range(7)] == [prose(i, 2) for i in range(6)] + [""]
    assert all(r.n_removed == 1 for r in rows.values())


def test_spread_near_the_threshold_is_exact(spark):
    lines = spark.range(200).selectExpr("id % 3 as line", "if(id % 3 = 0, id % 5, id % 4) as site").selectExpr("line", "cast(site as string) site")
    expected = {r.line for r in lines.groupBy("line").agg(F.countDistinct("site").alias("n")).where("n >= 5").collect()}
    assert {r.line for r in line_dedup.boilerplate_lines(lines, 5).collect()} == expected


def test_benchmark_items_are_found_whole_and_edited(spark):
    item, other = prose(10, 60), prose(11, 20)
    edited = item.split()
    edited[0] = "changed"
    texts = [f"{prose(12)} {item.upper()}, {prose(13)}", prose(14) + " " + " ".join(edited), prose(15), None, "",
             " ".join(item.split()[:30]), "two words"]
    items = spark.createDataFrame([(1, item), (2, other), (3, "Two words!"), (4, ""), (5, None)], "item_id long, text string")
    docs = frame(spark, texts)
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (6, 3)}
    assert found[0, 1].similarity == 1 and 0.8 <= found[1, 1].similarity < 1 and found[0, 1].first_word == 120
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [2, 3, 4, 5]


def test_edited_and_cut_items_match_brute_force(spark):
    def parts(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    def alike(a, b):
        return (parts(a) & parts(b)).total() / (parts(a) | parts(b)).total()

    items = [prose(200 + i, 30 + i).split() for i in range(40)]
    texts, expected = [], set()
    for i, item in enumerate(items):
        for changed in range(8):
            edited = item[:len(item) - changed] + ["changed"] * changed
            texts.append(" ".join([prose(300 + i), *edited, prose(400 + i)]))
            if alike(edited, item) >= 0.8:
                expected.add((len(texts) - 1, i))
        for cut in (item[1:], item[:-1]):
            texts.append(" ".join([*cut, prose(500 + i)] if cut[0] != item[0] else [prose(500 + i), *cut]))
            expected.add((len(texts) - 1, i))
    known = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts), known).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/1", "http://b.com/x#y", "http://x.net/es/casino",
            "http://x.org/free_bets/1", "http://x.org/casinos", "http://b.com", "no url", None, "http://b.com/x#y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter.rule_table(spark, [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
                                          ("block", "net/es/")], ["casino", "free-bets"])
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert rows[0] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert rows[1][2:] == ("example.com/en/", "block") and rows[2] == rows[9] == ("b.com", "/x", "com/", "allow")
    assert rows[3][2:] == ("net/es/", "block") and rows[4][2:] == (None, "block") and rows[5][2:] == (None, "allow")
    assert rows[6] == ("b.com", "", None, "allow") and rows[7] == rows[8] == ("", "", None, "allow")


def test_unwanted_words_anywhere_in_a_url(spark):
    urls = ["http://spam-farm.example.org/1", "http://adult-videos.example.org/", "http://x.org/go?to=casino", "x.org/casino",
            "http://x.org/a#poker", "http://example.org/en/?q=casino", "http://x.org/adulthood?q=spammer"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = url_filter.rule_table(spark, [("allow", "example.org/en/")], url_filter.UNWANTED)
    verdicts = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert [verdicts[i] for i in range(len(urls))] == ["block"] * 5 + ["allow"] * 2


def test_filter_patterns(spark):
    fits = {"||ads.org^": ["http://ads.org/", "https://x.ads.org", "http://ADS.org:80/a"],
            "|http://ads.": ["http://ads.org/", "http://ADS.org:80/a", "http://ads.organ/"], "/ads/*.gif|": ["http://a.org/ads/x/y.gif"], "@@/ads/": ["http://a.org/ads/x/y.gif"]}
    urls = sorted({url for found in fits.values() for url in found} | {"http://bads.org/", "http://ads.organ/", "http://a.org/?u=http://ads.org"})
    for rule, wanted in fits.items():
        expression = url_filter.compile_pattern(rule)[1].replace(r"\z", r"\Z")
        assert [url for url in urls if re.search(expression, url)] == sorted(wanted), rule
    assert url_filter.compile_pattern("@@||a.b*c.d^e")[::2] == ("allow", ["a", "d"])
    with pytest.raises(ValueError):
        url_filter.rule_table(spark, [], [], ["banner"])


def test_url_rules_match_testing_each_rule_on_each_url(spark):
    rng = random.Random(5)
    names = ["ads", "shop", "news", "img", "a1", "x", "free", "win"]

    def some(marks, n):
        return "".join(rng.choice(names) + rng.choice(marks) for _ in range(n))

    patterns = sorted({rng.choice([""] * 30 + ["@@"]) + rng.choice(["||", "|http://", "/", "."]) + some("./*^-", rng.randint(1, 3)) for _ in range(3000)})
    patterns = [p for p in patterns if url_filter.compile_pattern(p)[2]]
    urls = ["http://" + some(".", 2) + "org/" + some("/-.?_", rng.randint(1, 4)) for _ in range(400)] + [None, "", "ads"]
    rules = [(*url_filter.compile_pattern(p)[:2], p) for p in patterns]
    rules = [(verdict, p, re.compile(expression.replace(r"\z", r"\Z"))) for verdict, expression, p in rules]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: (r.verdict, r.word_rule) for r in
             url_filter.judge_urls(pages, url_filter.rule_table(spark, [], [], patterns)).collect()}
    assert found == {i: min([(v, p) for v, p, e in rules if e.search(url or "")], default=("allow", None)) for i, url in enumerate(urls)}
    assert len(patterns) > 1000 and len({verdict for verdict, _ in found.values()}) == 2


def test_checked_personal_data(spark):
    # Addresses and numbers made up for the test.
    texts = ["é mail a.b@c.example.com or x@y, 1.2.3.4 and 1.2.3.400", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "call +1 (212) 555-0100 or +12", None, "", "9" * 5000 + " " + "a" * 5000]
    rows = {r.doc_id: r.found for r in personal_data.find_personal_data(frame(spark, texts), ["doc_id"]).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in f if s.order < 4] for i, f in rows.items()}
    assert spans == {0: [("email", 7, 24), ("ip", 33, 40)], 1: [("card", 0, 19)], 2: [("phone", 5, 22)], 3: [], 4: [], 5: []}


def test_national_numbers_are_selected(spark):
    # Addresses and numbers made up for the test.
    texts, wanted = [], []
    for i in range(240):
        number = [f"212-555-{1000 + i}", f"(415) 555-{1000 + i}", f"900-{10 + i % 80}-{1000 + i}"][i % 3]
        start = f"{prose(i, 5)} "
        texts.append(f"{start}{number} {prose(i + 1, 5)} 2021-03-{10 + i % 20} or a{i}@b.example.com, 4111 1111 1111 {1000 + i}")
        wanted.append((len(start), len(start) + len(number)))
    rows = personal_data.find_personal_data(frame(spark, texts), ["doc_id"]).collect()
    found = {r.doc_id: [(s.start, s.end) for s in r.found if s.kind == "number"] for r in rows}
    assert all(span in found[i] for i, span in enumerate(wanted))
    assert not any(texts[i][start:end].startswith("2021") for i, spans in found.items() for start, end in spans)


def test_every_labelled_candidate_counts(spark):
    # Addresses made up for the test.
    texts = [" ".join(f"a{i}b{k}@c.example.com" for k in range(60)) for i in range(200)]
    found = frame(spark, texts).select(F.explode(personal_data.candidates()).alias("c"))
    rows = personal_data._labelled(found).collect()
    assert sum(r.weight for r in rows) == 12_000 and len(rows) < 200 and {r.held_back for r in rows} == {True, False}


def test_mix_meets_targets(spark):
    texts = [prose(i, 20 + i % 50) for i in range(600)] + [None, ""]
    sources = [("big", "mid", "tiny")[0 if i % 10 < 7 else 1 if i % 10 < 9 else 2] for i in range(600)] + [None, "mid"]
    rows = mixing.mix(frame(spark, texts, sources)).collect()
    total = sum(r.size for r in rows)
    assert all(0 <= r.copies <= 3 for r in rows)
    by = {}
    for r in rows:
        taken, _ = by.get(r.source, (0, 0))
        by[r.source] = taken + r.copies * r.size, r.target
    assert sum(t for _, t in by.values()) == pytest.approx(total)
    assert all(abs(taken - target) <= 70 for taken, target in by.values())
    again = mixing.mix(frame(spark, texts, sources)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}


def test_licences():
    automaton = license_scan._automaton(license_scan.SENTENCES)

    def found(text):
        return [hit[0] for hit in license_scan.match_rules(license_scan.sentence_ids(text, automaton), license_scan.RULES)]

    mit = " ".join(license_scan.SENTENCES[k][0] for k in ("mit-grant", "mit-condition", "as-is"))
    assert found("Intro. " + mit.replace(" ", "\n# ", 5)) == ["MIT"]
    assert found("Released under the MIT License.\nAll rights reserved.") == ["MIT", "all-rights-reserved"]
    assert found("Licensed under the Apache License, Version 2.01") == found("") == []
    assert found(mit.replace("The above", "All rights reserved. The above")) == ["MIT", "all-rights-reserved"]
    gnu = ("you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    assert found(gnu.format("Lesser", "2.1") + gnu.format("Affero", "3")) == ["LGPL-2.1-or-later", "AGPL-3.0-or-later"]
    bsd = [license_scan.SENTENCES[k][0] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")]
    assert found(". ".join(bsd[:3] + bsd)) == ["BSD-2-Clause", "BSD-3-Clause"]
    assert found("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.") == ["MPL-2.0"]
    assert found("made available under the terms of the Eclipse Public License v2.0") == ["EPL-2.0"]
    assert found("This is free and unencumbered software released into the public domain.") == ["Unlicense"]
    tags = {"BSD-3-Clause": "BSD-3-Clause", "ISC": "ISC", "GPL-2.0": "GPL-2.0-only", "GPL-2.0+": "GPL-2.0-or-later",
            "GPL-3.0-only": "GPL-3.0-only", "CC0-1.0": "CC0-1.0", "MIT": "MIT", "MIT-0": "MIT-0"}
    assert [found(f"// SPDX-License-Identifier: {tag}\nint x;") for tag in tags] == [[name] for name in tags.values()]


def test_quality_measures():
    words = "a b c d a b c x".encode().split()
    assert quality_rules.repeated_words(words) == 6 and quality_rules.repeated_words([]) == 0
    assert quality_rules.block_entropy(np.arange(64)) == pytest.approx(6) and quality_rules.block_entropy(np.zeros(99, int)) == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_junk_is_rejected_and_prose_kept(spark):
    texts = [prose(i, 150) for i in range(60)] + ["##$$ " * 80, prose(3, 5) * 40, None, "", "ABC!! XQZ!! " * 60]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    kept = {r.doc_id for r in quality_rules.drop_rejected(frame(spark, texts), path).collect()}
    assert kept == set(range(60))


def test_classifier_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = compression_classifier.fit(docs, labels.where(~held).select("doc_id", (F.col("quality") == 1).alias("good")))
    rows = docs.join(labels.where(held), "doc_id").select("quality", model.score(F.col("text")).alias("score")).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in rows]) > 0.9
