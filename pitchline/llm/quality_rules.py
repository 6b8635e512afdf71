"""Quality rules from tokeniser fertility.

A public vocabulary splits prose of a language into pieces of a typical length. Shouting, symbol noise, tables and
looping text fall outside: they need more or fewer pieces per character, fall back to single bytes, or draw on few
distinct pieces. The accepted band of each measure is fitted per language on the whole corpus.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.common import broadcast_if_small, stored

#: How the vocabulary's own tokeniser cuts text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MEASURES = ("word_chars long, n_words long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
            "chars_per_token double, fallback_share double, entropy double")
_SYMBOLS, _BLANKS = b"#*$%&|<>", b" \t\n\x0b\x0c\r"
#: Entropy is the mean over blocks of at least this many tokens, so that long and short texts compare.
_BLOCK = 64


class Vocabulary:
    """A byte-level vocabulary from the content of a .tiktoken rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pieces = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.encoding = tiktoken.Encoding("fertility", pat_str=SPLIT_PATTERN, mergeable_ranks=pieces, special_tokens={})
        self.fallback = np.zeros(max(pieces.values()) + 1, dtype=bool)
        self.fallback[[i for piece, i in pieces.items() if len(piece) == 1 and piece[0] >= 128]] = True

    def tokens(self, words: list[bytes]) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(b" ".join(words).decode("utf-8", "replace")), dtype=np.int64)


def block_entropy(ids: np.ndarray) -> float:
    """Mean entropy in bits of the token distribution within successive blocks that cover the whole text."""
    if not len(ids):
        return 0.0
    blocks = max(1, len(ids) // _BLOCK)
    block = np.arange(len(ids)) * blocks // len(ids)
    sizes = np.bincount(block)
    keys, counts = np.unique(block * (int(ids.max()) + 1) + ids, return_counts=True)
    share = counts / sizes[keys // (int(ids.max()) + 1)]
    return float(-(share * np.log2(share)).sum() / blocks)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a 3-word window found at least twice."""
    if len(set(zip(words, words[1:], words[2:]))) == max(0, len(words) - 2):
        return 0
    seen: dict = {}
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        first = seen.setdefault(window, i)
        if first != i:
            for start in (first, i):
                covered[start:start + 3] = 1
    return int(covered.sum())


def text_measures(text: str | None, vocabulary: Vocabulary) -> tuple:
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_BLANKS)]
    ids = vocabulary.tokens(words)
    word_chars = len(text or "") - (len(raw) - len(raw.translate(None, _BLANKS)))
    return (word_chars, len(words), len(raw) - len(raw.translate(None, _SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(ids), word_chars / max(1, len(ids)),
            float(vocabulary.fallback[ids].mean()) if len(ids) else 0.0, block_entropy(ids))


def measure(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Struct of ``MEASURES`` of a text. ``vocabulary``: path of a .tiktoken rank file, read here and sent along."""
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in MEASURES.split(", ")]

    @F.pandas_udf(MEASURES)
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = Vocabulary(ranks.value)
        for texts in batches:
            yield pd.DataFrame([text_measures(text, pieces) for text in texts], columns=names)

    return measured(text)


def fit_bands(measured: DataFrame, group: str, min_docs: int) -> DataFrame:
    """Median and robust deviation of each measure per group, the centre and unit of its accepted band.

    Groups under ``min_docs`` judged texts get no band of their own; the last row, of the null group, is the band of all
    texts. The deviation comes from the quartiles, which a minority of
    junk hardly moves, and has a floor for measures that are nearly constant.
    """
    floors = {"chars_per_token": 0.04, "fallback_share": 0.004, "entropy": 0.06}
    fitted = (measured.where(F.col("n_tokens") >= _BLOCK).rollup(group)
              .agg(F.count(F.lit(1)).alias("n"),
                   *[F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in floors])
              .where((F.col("n") >= min_docs) | F.col(group).isNull()))
    def spread(m: str):
        return F.greatest((F.col(m)[2] - F.col(m)[0]) / 1.349, F.lit(floors[m]))

    return fitted.select(F.col(group).alias("band"), *[
        column for m, name in (("chars_per_token", "chars"), ("fallback_share", "fallback"), ("entropy", "bits"))
        for column in (F.col(m)[1].alias(name), spread(m).alias(f"{name}_spread"))])


def judge(docs: DataFrame, vocabulary: str, width: float = 5.0, min_docs: int = 30,
          keep: list[str] | None = None) -> DataFrame:
    """Add ``MEASURES``, ``base_failed`` and ``kept`` to documents (text, lang).

    ``base_failed``: under 50 words, or more than half the words in repeated 3-word windows. ``kept``: not
    ``base_failed``, and every measure within ``width`` deviations of the median of the document's language, or of all
    texts if the language has under ``min_docs``. Texts under 64 tokens pass the bands. Null and empty texts have no words and fail. A null
    language is a group of its own. Repeated rows are judged alike; columns of the input with the added names are
    replaced. ``keep`` lists the input columns to return, all by default.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]
    added = [*names, "base_failed", "kept"]
    held = [c for c in (keep or docs.columns) if c not in added]
    language = F.coalesce(F.col("lang"), F.lit("")).alias("_lang")
    measured = stored(docs.select(*[F.col(f"`{c}`") for c in held], language,
                                  measure(docs.sparkSession, F.col("text"), vocabulary).alias("_m"))
                      .select(*[F.col(f"`{c}`") for c in held], "_lang", *[F.col(f"_m.{n}") for n in names]),
                      "quality-rules")
    bands = stored(fit_bands(measured, "_lang", min_docs), "quality-bands")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Measures of a short text scatter more, as a mean over n tokens does.
    scatter = F.greatest(F.lit(1.0), F.sqrt(F.lit(4.0 * _BLOCK) / F.greatest(F.col("n_tokens"), F.lit(1))))
    off = F.greatest(F.abs(F.col("chars_per_token") - F.col("chars")) / F.col("chars_spread"),
                     (F.col("fallback_share") - F.col("fallback")) / F.col("fallback_spread"),
                     (F.col("bits") - F.col("entropy")) / F.col("bits_spread"))
    outside = (F.col("n_tokens") >= _BLOCK) & (off > width * scatter)
    known = {row["band"] for row in bands.select("band").collect()}  # one row per language
    band = F.when(F.col("_lang").isin([b for b in known if b is not None]), F.col("_lang"))
    return (measured.join(bands, band.eqNullSafe(F.col("band")), "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~F.coalesce(outside, F.lit(False)))
            .select(*[F.col(f"`{c}`") for c in held], *added))


def drop_rejected(docs: DataFrame, vocabulary: str, width: float = 5.0, min_docs: int = 30) -> DataFrame:
    """Documents that ``judge`` keeps, with their input columns.

    The verdict depends on text and language alone, so it is applied by their hash and no text is stored.
    """
    key = F.xxhash64("text", "lang").alias("key")
    judged = judge(docs.select("text", "lang", key), vocabulary, width, min_docs, keep=["key"])
    rejected = stored(judged.where(~F.col("kept")).select("key").distinct(), "rejected-texts")
    return (docs.select(F.struct("*").alias("row"), key).join(broadcast_if_small(rejected), "key", "left_anti")
            .select("row.*"))
