"""Corpus operators and the pipeline on rows made up to be awkward: empty tables, clashing names, odd blanks."""

import os

import pytest
from pyspark.sql import functions as F
from test_corpus_operators import prose

import corpus_pipeline
from pitchline.llm import compression_classifier, decontamination, license_scan, line_dedup, mixing, quality_rules, simhash

#: Names that the operators use for helper columns of their own.
CLASHES = ["key", "common", "row", "_key", "text_key", "text_now", "part", "whole", "cut", "rest", "filled", "c_id", "c_key", "rows",
           "fp", "node", "band", "dotted.name"]
PLAIN = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), *[f"{i}-{c}" for c in CLASHES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, PLAIN + "".join(f", `{c}` string" for c in CLASHES))


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
@pytest.mark.parametrize("texts", [[], [None, "", prose(1, 90), prose(1, 90), prose(2, 90), prose(900, 30) + " " + prose(3, 60)]])
def test_names_of_columns_do_not_matter(spark, items, texts):
    docs = documents(spark, texts)
    results = {
        "quality": quality_rules.drop_rejected(docs, VOCABULARY), "lines": line_dedup.remove_boilerplate(docs),
        "copies": simhash.drop_near_duplicates(docs), "leaks": decontamination.drop_contaminated(docs, items),
        "mix": mixing.mix(docs)}
    kept = {name: {r.doc_id: r for r in df.collect()} for name, df in results.items()}
    for name, df in results.items():
        assert df.columns[:len(docs.columns)] == docs.columns, name
        for i, r in kept[name].items():
            assert [r[c] for c in CLASHES] == [f"{i}-{c}" for c in CLASHES], name
    if texts:
        assert {name: sorted(rows) for name, rows in kept.items()} == {
            "quality": [2, 3, 4, 5], "lines": [0, 1, 2, 3, 4, 5], "copies": [0, 2, 4, 5], "leaks": [0, 1, 2, 3, 4], "mix": [0, 1, 2, 3, 4, 5]}


def test_lines_that_differ_by_a_carriage_return_are_the_same(spark):
    texts = [f"{prose(i, 30)}\nShare this page{end}\n{prose(50 + i, 30)}" for i, end in enumerate(["", "\r", "\t", " \r"] * 2)]
    found = line_dedup.remove_boilerplate(documents(spark, texts, [f"s{i}" for i in range(8)])).collect()
    assert all(r.n_removed == 1 and "Share" not in r.text for r in found)


def test_nothing_is_learned_without_both_kinds_of_labels(spark):
    docs = documents(spark, [prose(i) for i in range(8)])
    for good in ([], [(i, True) for i in range(8)]):
        model = compression_classifier.fit(docs, spark.createDataFrame(good, "doc_id long, good boolean"))
        assert {r[0] for r in docs.select(model.score(F.col("text"))).collect()} == {0.5}


def test_every_sampled_text_reaches_its_dictionary(spark):
    docs = spark.createDataFrame([(i, f"{i:04d} " * 2000) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).alias("good"))
    model = compression_classifier.fit(docs, labels)
    drawn = {r[0] for r in docs.where(F.xxhash64("doc_id") % 2 == 0).select("doc_id").collect()}
    held = {int(word) for word in (model.good + b" " + model.bad).split() if len(word) == 4}
    assert held == drawn


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_a_rare_language_is_judged_by_all_texts(spark):
    rows = [(i, prose(i, 150), "en") for i in range(60)] + [(60, "##$$ " * 80 + prose(5, 90), "xx"), (61, prose(70, 150), "xx")]
    judged = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), VOCABULARY)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not kept[60] and all(kept[i] for i in [*range(60), 61])


def test_sentences_far_apart_are_no_licence():
    automaton = license_scan._automaton(license_scan.SENTENCES)
    parts = [license_scan.SENTENCES[k][0] for k in ("mit-grant", "mit-condition", "as-is")]

    def found(gap):
        ids = license_scan.sentence_ids((" " + prose(1, gap) + " ").join(parts), automaton)
        return [hit[0] for hit in license_scan.match_rules(ids, license_scan.RULES)]

    assert found(20) == ["MIT"] and "MIT" not in found(5000)


def test_longer_documents_are_taken_more_often(spark):
    texts = [prose(i, 40 if i % 2 else 160) for i in range(800)]
    rows = mixing.mix(documents(spark, texts, ["a", "b"][:1] + ["b"] * 3)).where("source = 'b'").collect()
    whole = min(r.copies for r in rows)
    share = {size: [r.copies > whole for r in rows if r.size == size] for size in (40, 160)}
    assert sum(share[160]) / len(share[160]) > 1.3 * sum(share[40]) / len(share[40]) > 0
    assert abs(sum(r.copies * r.size for r in rows) - rows[0].target) <= 160


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
@pytest.mark.parametrize("empty", [False, True])
def test_the_whole_pipeline(spark, items, tmp_path, empty):
    good = [prose(i, 120) for i in range(40)]
    menu = "\nHome | About | Contact | Imprint"
    texts = [] if empty else [t + menu for t in good] + [good[0], "##$$ " * 80, f"{prose(60, 90)} {prose(900, 30)}", None, ""]
    documents(spark, texts, [f"s{i}" for i in range(8)]).select(*[c.split()[0] for c in PLAIN.split(", ")]).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    rows = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert {r.doc_id for r in rows} <= set(range(40)) and all(r.text == good[r.doc_id] for r in rows)
    assert bool(rows) != empty
