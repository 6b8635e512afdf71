"""Web archives, token alignment and whitening on small rows made up for the tests, against brute force."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchline.llm import alignment, archives, whitening

PAGE = "<html>é shared by several pages " + "x" * 100 + "</html>"


# ------------------------------------------------------------------------------------------------ archives

def pages(spark, rows):
    return spark.createDataFrame(rows, "id long, url string, html string").select(
        "id", "url", F.col("html").cast("binary").alias("payload"))


def test_archives_round_trip(spark, tmp_path):
    rows = [(7, "http://a/1", PAGE), (3, "http://a/ü x\r\ny", PAGE), (9, None, PAGE), (4, "http://b", "short"), (5, "", "short"),
            (6, "http://c", None), (8, "http://d", ""), (10, "http://e", "line\r\n\r\nline" * 50), (11, "u", "y" * 99),
            (12, "u", "y" * 99), (13, "u", "z" * 100), (14, "u", "z" * 100), (14, "u", "z" * 100), (None, "u", PAGE)]
    folder = str(tmp_path / "archives")
    index = archives.write_archives(pages(spark, rows).repartition(3), folder)
    got = [(r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
           for r in archives.read_records(index, folder).collect()]
    want = []
    for i, _, html in rows:
        raw = (html or "").encode()
        first = min((j for j, _, other in rows if other == html and j is not None), default=None)
        revisit = len(raw) >= 100 and i != first
        want.append((None if i is None else str(i), "revisit" if revisit else "response", str(first) if revisit else None,
                     len(raw), hashlib.sha256(raw).hexdigest(), None if revisit else raw))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    chosen = archives.read_records(index.where("id in ('10', '4')"), folder, payload=False).collect()
    assert sorted(r.id for r in chosen) == ["10", "4"]


def test_archives_of_no_pages(spark, tmp_path):
    index = archives.write_archives(pages(spark, []), str(tmp_path))
    assert archives.read_records(index, str(tmp_path)).collect() == []


def test_near_records_are_read_together():
    near = [("a", 0, 10), ("a", 10, 10), ("a", 500, 10)]
    far = [("a", 500 + 2 * archives.GAP_BYTES, 10)]
    huge = [("b", 0, archives.READ_BYTES + 5)]
    assert list(archives.runs(near + far + huge + [("b", archives.READ_BYTES + 5, 1)])) == \
        [near, far, huge, [("b", archives.READ_BYTES + 5, 1)]]


# ------------------------------------------------------------------------------------------------ alignment

@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_alignment(texts, vocabularies):
    """Tokens, groups and links of each text by walking over it byte by byte."""
    first, second = (kind(open(path, "rb").read()) for kind, path in zip((alignment.ByteLevel, alignment.Pieces), vocabularies))
    found = []
    for text in texts:
        cuts = []
        for tokeniser in (first, second):
            ids, at, ends = tokeniser.encode([text])[0] if text else [], 0, {}
            spelt = b"".join(tokeniser.pieces[i].as_py() for i in ids)
            for i in ids:
                at += len(tokeniser.pieces[i].as_py())
                ends[at] = i
            cuts.append(ends if text and spelt == (" " + text).encode() else None)
        found.append(cuts if None not in cuts else [{}, {}])
    counts = Counter((a[end], b[end]) for a, b in found for end in a.keys() & b.keys())
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    rows = []
    for a, b in found:
        shared = sorted(a.keys() & b.keys())
        groups = ["|".join(",".join(str(side[e]) for e in sorted(side) if low < e <= high) for side in (a, b))
                  for low, high in zip([0, *shared], shared)]
        links = [(a[e], b[e]) for e in shared]
        rows.append((len(a), len(b), len(links), sum(counts[x] == best[x[1]] for x in links),
                     sum(counts[x] for x in links), ";".join(groups)))
    return rows


@pytest.mark.parametrize("piece", [alignment.PIECE, 60])
def test_alignment_matches_a_walk_over_the_bytes(spark, vocabularies, monkeypatch, piece):
    monkeypatch.setattr(alignment, "PIECE", piece)
    texts = ["The cat sat on the mat.", None, "", " ", "  two  spaces\tand\nlines\r\n", "naïve café 日本語 🙂", "the the the cat cat",
             "<|endoftext|> and </s> <s>", "a" * 3000, "ﬁ ligature ½", "word " * 5000, "The cat sat on the mat.", "▁ marked", "x\u0000y"]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found = alignment.rate_links(alignment.align(docs, *vocabularies))
    assert found.columns == ["doc_id", "text", "n_a", "n_b", "groups", "n_links", "n_best", "count_sum"]
    got = {r.doc_id: (r.n_a, r.n_b, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()}
    for i, want in enumerate(brute_alignment(texts, vocabularies)):
        assert got[i] == want, texts[i]
    assert got[0][0] > 0 and got[10][0] > 5000


def test_byte_level_ids_are_those_of_the_vocabulary_file(vocabularies):
    from tokenizers import Tokenizer

    original, rng = Tokenizer.from_file(vocabularies[0]), random.Random(2)
    original.encode_special_tokens = True
    tokeniser = alignment.ByteLevel(open(vocabularies[0], "rb").read())
    for _ in range(300):
        text = "".join(rng.choice(["<|endoftext|>", "'s", " ", "  ", "\n", "12", "é", "日", *"etaoinshrdlu"]) for _ in range(200))
        assert tokeniser.encode([text])[0] == original.encode(" " + text, add_special_tokens=False).ids


def test_alignment_of_no_documents(spark, vocabularies):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.rate_links(alignment.align(none, *vocabularies)).collect() == []


# ------------------------------------------------------------------------------------------------ whitening

def test_whitening_is_exact(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 3).astype(np.float32).astype(float).tolist()
    vectors += vectors[:4]
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)],
                                 "vec_id long, embedding array<double>, whitened string").repartition(4)
    model = whitening.fit(rows)
    found = {r.vec_id: r for r in whitening.whiten(rows, model, components=4).collect()}
    assert sorted(found) == list(range(len(vectors))) and model.n == len(vectors)
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors]
    sums, n = [sum(column) for column in zip(*x)], len(x)
    centred = [[Fraction(n * c - s, n) for c, s in zip(v, sums)] for v in x]
    covariance = np.array([[float(sum(v[i] * v[j] for v in centred) / n) for j in range(6)] for i in range(6)])
    values, axes = np.linalg.eigh(covariance)
    for i, row in enumerate(centred):
        assert int(found[i].deviation) == sum((n * c - s) ** 2 for c, s in zip(x[i], sums))
        want = np.array(row, float) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(found[i].whitened), np.abs(want), atol=1e-9)
    assert math.isclose(model.trace, covariance.trace(), rel_tol=1e-12)
    assert whitening.identity_error(whitening.whiten(rows, model, components=4), 4) < 1e-9


def test_only_wanted_columns_pass_through_the_tasks(spark):
    rows = spark.createDataFrame([(i, [i + 0.5, i * i / 8.0], "x") for i in range(20)], "vec_id long, embedding array<float>, note string")
    rows = rows.union(spark.createDataFrame([(20, [1.0, None], "x"), (21, [1.0, float("inf")], "x")], rows.schema))
    model = whitening.fit(rows)
    found = whitening.whiten(rows, model, keep=["vec_id"])
    assert found.columns == ["vec_id", "whitened", "deviation"] and model.n == 20
    assert sorted(found.collect()) == sorted(whitening.whiten(rows, model).drop("embedding", "note").collect())


def test_huge_entries_stay_exact(spark):
    x = np.array([[2 ** 30, 5, -2 ** 29], [1, 2, 3]])
    parts = list(whitening.squares(x))
    assert [int(v) for v in parts[0]] == [sum(v * v for v in x[0].tolist()),
                                          sum((a + b) ** 2 for a, b in zip(x[0].tolist(), x[1].tolist()))]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = whitening.fit(rows)
    found = whitening.whiten(rows, model).collect()
    assert len(found) == sum(v is not None for v in vectors) and all(r.whitened == [] for r in found)
    assert whitening.identity_error(whitening.whiten(rows, model), 0) is None
