"""Corpus jobs over the documents, pages, benchmark and labels tables below one folder; each takes (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm import (alignment, archives, compression_classifier, decontamination, license_scan, line_dedup, mixing,
                           personal_data, quality_rules, simhash, substring_dedup, url_filter, whitening)
from pitchline.llm.common import small_batches, stored, table
from pitchline.session import scratch_path

#: Places whose pages are wanted or not, whatever their words.
PLACES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
          ("block", "net/fr/")]
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The two vocabularies whose tokens are aligned.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Rows whose id hashes to this remainder of 4 are never learned from.
HELD_OUT = 2


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A vocabulary file in ``folder``, by default the multilingual one in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents read like prose of their language to a tokeniser, with the measures behind each verdict."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(docs, vocabulary_path(), keep=["doc_id", "lang"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "n_tokens", "chars_per_token", "fallback_share", "entropy")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the URL rules allow or block, and the place that decides."""
    rules = url_filter.rule_table(spark, PLACES, url_filter.UNWANTED, url_filter.PATTERNS)
    judged = url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "word_rule")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place in words and the similarity."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def repeated_text_cuts(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document goes when every 200-byte string that occurs twice is removed."""
    return substring_dedup.cut_repeats(table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    grouped = simhash.group_near_duplicates(table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    cleaned = line_dedup.remove_boilerplate(table(spark, root, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_removed")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts of the checked kinds, a digest of their places, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text"), ["doc_id"])
    checked = F.filter("found", lambda s: s["order"] < len(personal_data.CHECKED))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.CHECKED), F.sha2(listed(checked), 256).alias("base_sha256"), listed("found").alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix in which the sources have their target shares."""
    mixed = mixing.mix(table(spark, root, "documents").select("doc_id", "text", "source"), keep=["doc_id", "source"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "copies")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality, learned from part of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == HELD_OUT
    labels = table(spark, root, "labels").where(~held_out).select("doc_id", (F.col("quality") == 1).alias("good"))
    score = compression_classifier.fit(docs, labels).score(F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def license_findings(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document, with their places."""
    return table(spark, root, "documents").select("doc_id", license_scan.licenses(F.col("text")).alias("licenses"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the web archives of all pages say about each page once they are read back."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    folder = scratch_path(spark, "archives")
    records = archives.read_records(archives.write_archives(pages, folder), folder, payload=False)
    return records.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"), "url")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The leading components of each embedding at unit variance, a row each, and how exact the whitening is.

    ``deviation`` is null where the exact sum has more digits than a long, which takes millions of vectors.
    """
    vectors = table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    whitened = whitening.whiten(vectors, model, keep=["vec_id"])
    found = stored(whitened.withColumn("deviation", F.expr("try_cast(deviation AS bigint)")), "whitened")
    explained = [float(v / model.trace) for v in model.variances[:8]]
    error = whitening.identity_error(found, len(explained))
    rows = found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened",
        F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, vocabulary_path(name=BYTE_LEVEL), vocabulary_path(name=PIECES), keep=["doc_id"])
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    with small_batches(spark):
        # The groups would take several times the room of the texts, so only their digest is stored.
        links = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
        found = stored(alignment.rate_links(links), "rated-alignment")
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum",
                        "groups_sha256")
