"""Alignment of two tokenisers: which tokens of one end where tokens of the other do.

Works on Arrow columns throughout. The token lists of a batch of texts are flattened with the index of their text,
running sums of token lengths give the byte at which each token ends, and a hash join on (text, end) finds the places
where both tokenisers cut. Spark spreads the texts and merges the counts of linked token pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.quality_rules import SPLIT_PATTERN

#: Texts are worked on together up to this many bytes or tokens, which bounds memory; a longer one is worked on alone.
PIECE = 1 << 18


class ByteLevel:
    """A byte-level BPE from the content of its JSON file, with the bytes of every token.

    Its merges are numbered in the order in which they apply, so the ids serve as the ranks of a faster encoder.
    """

    def __init__(self, content: bytes):
        import tiktoken

        # Such vocabularies write printable Latin-1 bytes as themselves and number the others from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        file = json.loads(content)
        special = {token["content"] for token in file["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("alignment", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A sentence-piece model with byte fallback from the content of its file, with the bytes of every piece."""

    def __init__(self, content: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.pieces = pa.array([
            bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode() for i in range(self.model.get_piece_size())],
            pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


def sizes(column: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy(zero_copy_only=False)


def ends(tokens: pa.ListArray, pieces: pa.Array, name: str) -> pa.Table:
    """One row per token: its text, the byte of the text at which it ends, and its place among all tokens."""
    text = pc.list_parent_indices(tokens)
    running = pc.cumulative_sum(pc.cast(pc.binary_length(pieces), pa.int64()))
    last = np.concatenate([[0], running.to_numpy()])[tokens.offsets.to_numpy()[:-1]]  # where each text begins
    return pa.table({"text": text, "end": pc.subtract(running, pa.array(last).take(text)),
                     name: np.arange(len(text), dtype=np.int32)})


def align_texts(texts: pa.Array, first, second) -> list[pa.Array]:
    """Tokens of each text by both (counts), its groups as text, and its links, each as one number (see ``link``).

    A null or empty text, and one that the tokens of either do not spell, has no tokens, an empty text and no links.
    """
    usable = pc.fill_null(pc.greater(pc.binary_length(texts), 0), False)
    whole = pc.binary_join_element_wise(pa.scalar(" "), texts.filter(usable), "").cast(pa.binary())
    plain = texts.filter(usable).to_pylist()
    spelt, tokens = pa.array(np.ones(len(plain), bool)), []
    for tokeniser in (first, second):
        found = pa.array(tokeniser.encode(plain), pa.list_(pa.int32()))
        joined = pc.binary_join(pa.ListArray.from_arrays(found.offsets, tokeniser.pieces.take(found.values)), b"")
        spelt = pc.and_(spelt, pc.equal(joined, whole))
        tokens.append(found)
    rows = np.flatnonzero(usable.to_numpy(zero_copy_only=False))[spelt.to_numpy(zero_copy_only=False)]
    a, b = (pc.filter(found, spelt) for found in tokens)
    cuts = ends(a, first.pieces.take(a.values), "a").join(ends(b, second.pieces.take(b.values), "b"), ["text", "end"],
                                                          join_type="inner", use_threads=False).sort_by("a")
    n_cuts, sides, linked = np.bincount(cuts["text"].to_numpy(), minlength=len(rows)), [], []
    for name, found in (("a", a), ("b", b)):
        # Every text ends with a cut, so the tokens between two cuts belong to one text.
        places = cuts[name].to_numpy()
        sides.append(pc.binary_join(lists(np.diff(places, prepend=-1), found.values.cast(pa.string())), ","))
        linked.append(found.values.to_numpy()[places].astype(np.int64))

    def spread(counts: np.ndarray) -> np.ndarray:
        every = np.zeros(len(texts), np.int64)
        every[rows] = counts
        return every

    groups = pc.binary_join(lists(spread(n_cuts), pc.binary_join_element_wise(*sides, "|")), ";")
    return [pa.array(spread(sizes(a))), pa.array(spread(sizes(b))), groups,
            lists(spread(n_cuts), pa.array(link(*linked)))]


def link(a, b):
    """The ids of two tokens that end together as one number."""
    return (a << 32) + b


def _pieces(batch: pa.RecordBatch, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the weights of each piece add up to at most ``PIECE``, or it is a single row."""
    held, start = np.cumsum(weights), 0
    while start < len(weights):
        end = max(start + 1, int(np.searchsorted(held, held[start] - weights[start] + PIECE, side="right")))
        yield batch.slice(start, end - start)
        start = end


def align(docs: DataFrame, byte_level: str, pieces: str, keep: list[str] | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document (text).

    ``byte_level`` and ``pieces`` are the paths of a byte-level BPE (JSON) and a sentence-piece model; the driver reads
    them. Both tokenise a space and the text. Adds ``n_a`` and ``n_b`` (tokens), ``groups`` (the tokens between places
    where both cut, as ``a1,a2|b1;a3|b2,b3``) and ``links`` (the pairs of tokens that end together, see ``link``).

    Null and empty texts, and texts that either vocabulary cannot spell, have no tokens, groups or links. Long texts are
    aligned whole. Repeated rows are aligned alike; an empty table stays empty. ``keep`` lists the input columns to
    return, all by default; those with added names are replaced.
    """
    added = ["n_a", "n_b", "groups", "links"]
    names = [c for c in (keep or docs.columns) if c not in [*added, "_text"]]
    files = []
    for path in (byte_level, pieces):
        with open(path, "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteLevel(files[0].value), Pieces(files[1].value)
        for batch in batches:
            length = pc.fill_null(pc.binary_length(batch.column("_text")), 0).to_numpy(zero_copy_only=False)
            for part in _pieces(batch, length.astype(np.int64)):
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in names], *align_texts(part.column("_text"), first, second)],
                    names=[*names, *added])

    return docs.select(*[F.col(f"`{c}`") for c in names], F.col("text").alias("_text")).mapInArrow(
        tokenise, _schema(docs, names, "n_a long, n_b long, groups string, links array<long>"))


def _schema(rows: DataFrame, names: list[str], added: str) -> str:
    return ", ".join([f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in names] + [added])


def rate_links(aligned: DataFrame) -> DataFrame:
    """Weigh the ``links`` of each row by how often the corpus links the same two tokens.

    Replaces ``links`` by ``n_links``, ``n_best`` (links that no other partner of their second token beats in the
    corpus) and ``count_sum`` (the counts of all links together). Reads ``aligned`` twice, so it should be stored.
    """
    names = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pieces(batch, sizes(batch.column("links")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = pa.table({"link": batch.column("links").flatten()}).group_by("link").aggregate([([], "count_all")])
            yield from found.rename_columns(["link", "n"]).to_batches()

    # Of two tokens that end together one ends with the other, so there are fewer pairs than bytes in both vocabularies.
    merged = (aligned.select("links").mapInArrow(count, "link long, n long")
              .groupBy("link").agg(F.sum("n").alias("n")).toArrow())
    second = pc.bit_wise_and(merged["link"], pa.scalar((1 << 32) - 1))
    merged = merged.append_column("b", second)
    best = merged.group_by("b").aggregate([("n", "max")])
    counts = aligned.sparkSession.sparkContext.broadcast(merged.join(best, "b").select(["link", "n", "n_max"]).combine_chunks())

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.value
        for batch in pieces(batches):
            links = batch.column("links")
            found = pa.table({"row": pc.list_parent_indices(links), "link": links.flatten()}).join(
                known, "link", use_threads=False)
            row, n = found["row"].to_numpy(), found["n"].to_numpy()
            total = np.zeros(batch.num_rows, np.int64)
            np.add.at(total, row, n)
            best = np.bincount(row[n == found["n_max"].to_numpy()], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], *[pa.array(x.astype(np.int64)) for x in (sizes(links), best, total)]],
                names=[*names, "n_links", "n_best", "count_sum"])

    return aligned.select(*[F.col(f"`{c}`") for c in names], "links").mapInArrow(
        rate, _schema(aligned, names, "n_links long, n_best long, count_sum long"))
