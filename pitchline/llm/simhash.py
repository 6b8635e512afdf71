"""Near-duplicate documents by SimHash, with pivot distance tables.

Every fingerprint has known Hamming distances to a set of reference fingerprints (pivots). By the triangle inequality
two fingerprints within the radius differ by no more than the radius in each of these distances. One pivot deals the
fingerprints into overlapping cells, the others discard pairs, and the survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import broadcast_if_small, stored, with_text_key
from pitchline.llm.components import components

#: Reference fingerprints: hashes of the numbers 0 to 15.
PIVOTS = np.array([xxhash.xxh64_intdigest(str(i), 7) for i in range(16)], dtype=np.uint64)
_CHUNK = 1 << 16


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    starts = range(max(1, len(words) - shingle + 1))
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(starts), _CHUNK):
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42)
                              for i in starts[first:first + _CHUNK]), dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint as a signed long."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint_of(t, shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(prints.view(np.int64))

    return hashed(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _cells(prints: DataFrame, radius: int) -> DataFrame:
    """Rows (key, away, fp): fingerprints within ``radius`` of each other share at least one key.

    The 64 bits are cut into radius + 2 blocks, so that two blocks at least are equal in such a pair. Within equal
    blocks, the distance to the first pivot deals into cells; a fingerprint also enters the next cell if a partner
    may lie there.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in range(blocks)]
    away = F.bit_count(F.col("fp").bitwiseXOR(F.lit(_signed(int(PIVOTS[0])))))
    width = radius + 1
    cells = F.array_distinct(F.array(F.floor(F.col("away") / width), F.floor((F.col("away") + radius) / width)))
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(_signed(a | b))).alias("bits"))
                     for i, (a, b) in enumerate(combinations(masks, 2))])
    return (prints.select("fp", away.alias("away")).withColumn("cell", F.explode(cells))
            .withColumn("k", F.explode(keys))
            .select(F.xxhash64("k.pair", "k.bits", "cell").alias("key"), "away", "fp"))


def link_runs(key: np.ndarray, away: np.ndarray, fp: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints within ``radius`` inside each run of equal keys, without spare ones.

    Rows are sorted by key and distance to the first pivot: a row is done with its run once a later one is too far.
    """
    bits = fp.view(np.uint64)
    table = np.stack([np.bitwise_count(bits ^ p) for p in PIVOTS[1:]], axis=1).astype(np.int8)
    root = np.arange(len(fp))
    links, at, step = [], np.arange(len(fp)), 1
    while True:
        at = at[at + step < len(fp)]
        at = at[(key[at] == key[at + step]) & (away[at + step] - away[at] <= radius)]
        if not len(at):
            return links
        a = at[np.abs(table[at] - table[at + step]).max(axis=1) <= radius]
        a = a[(np.bitwise_count(bits[a] ^ bits[a + step]) <= radius) & (root[a] != root[a + step])]
        for i in a.tolist():
            x, y = i, i + step
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                links.append((int(fp[i]), int(fp[i + step])))
        if len(a):
            while (root[root] != root).any():
                root = root[root]
        step += 1


def _link_partition(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = tuple(batch[c].to_numpy() for c in ("key", "away", "fp"))
            if held is not None:
                rows = tuple(np.concatenate(x) for x in zip(held, rows))
            # The last run may go on in the next batch.
            end = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            held = tuple(x[end:] for x in rows)
            yield pd.DataFrame(link_runs(*(x[:end] for x in rows), radius), columns=["a", "b"], dtype="int64")
        if held is not None:
            yield pd.DataFrame(link_runs(*held, radius), columns=["a", "b"], dtype="int64")

    return link


def near_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(node, root) for each distinct fingerprint (fp: long) that has others within ``radius`` bits."""
    dealt = _cells(prints, radius).repartition("key").sortWithinPartitions("key", "away")
    return components(stored(dealt.mapInPandas(_link_partition(radius), "a long, b long"), "simhash-links"))


def group_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (long) and ``component_id`` to documents (doc_id, text).

    Documents link at ``radius`` or fewer differing bits; ``component_id`` is the smallest doc_id reachable (null if no
    document reached has an id). Null and empty texts have fingerprint 0 and link like any other. Copies and repeated
    rows share a fingerprint and a group. ``keep`` lists the input columns to return, all by default; columns named
    like the added ones are replaced.
    """
    held = [c for c in (keep or docs.columns) if c not in ("fingerprint", "component_id")]
    hashed = stored(docs.select(*[F.col(f"`{c}`") for c in dict.fromkeys([*held, "doc_id"])],
                                fingerprint(F.col("text"), shingle).alias("fingerprint")), "simhash")
    prints = stored(hashed.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least")), "simhash-prints")
    grouped = stored(prints.join(near_groups(prints, radius), F.col("fp") == F.col("node"), "left")
                     .select("fp", "least", F.coalesce("root", "fp").alias("group")), "simhash-groups")
    named = grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component_id")), "group")
    return (hashed.join(stored(named.select("fp", "component_id"), "simhash-names"), F.col("fingerprint") == F.col("fp"))
            .select(*[F.col(f"`{c}`") for c in held], "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Documents without near duplicates: of each group the one with the smallest id stays, with its input columns.

    Repeated rows of that document count as one, and one of them stays. Documents without an id form groups among
    themselves only if no document of their group has an id; then one of each text stays.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("key"))
    grouped = group_near_duplicates(keyed, shingle, radius, keep=["doc_id", "key"])
    # Few columns decide, so texts are neither stored nor shuffled unless the deciding table is large.
    chosen = stored(grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
                    .groupBy(F.col("doc_id").alias("c_id"), F.col("key").alias("c_key"))
                    .agg(F.count(F.lit(1)).alias("rows")), "chosen-documents")
    rows = with_text_key(docs)
    on = F.col("row")["doc_id"].eqNullSafe(F.col("c_id")) & F.col("key").eqNullSafe(F.col("c_key"))
    kept = rows.join(broadcast_if_small(chosen.where("rows = 1")), on).select("row.*")
    repeated = chosen.where("rows > 1")
    if repeated.isEmpty():
        return kept
    again = rows.join(broadcast_if_small(repeated), on)
    return kept.unionByName(again.dropDuplicates(["key"]).select("row.*"))
