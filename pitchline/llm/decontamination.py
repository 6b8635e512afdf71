"""Finds benchmark items in documents, whole or lightly edited.

A document is compared with an item through windows of the item's own length, cut off where the document ends. Windows
lie where a shingle of the document meets the same shingle of an item. Windows and items get a SimHash of their words.
Blocks of the fingerprints find every pair within the radius, and the similarity of the shingles decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import broadcast_if_small, stored, with_text_key

#: Keeps rounding from raising a least count of shingles by one.
_ROUNDING = 1e-9
#: Fingerprints have 128 bits, in two longs. At a similarity of 0.8 up to a ninth of the words differ, and with them about
#: 19 bits; more than 31 bits differ in about 2 of 1,000 such pairs, and in hardly any that are more alike.
RADIUS = 31
#: Two fingerprints within the radius have a block of 16 bits, one of eight, in which at most 3 bits differ.
BLOCK_BITS, BLOCK_RADIUS = 16, RADIUS // 8
#: Most words whose bits can be counted in 16 bits.
_COUNTABLE = 0xFFFF


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text; words are runs of letters and digits. Null gives no word."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.when(text.rlike(r"[\p{L}\p{N}]"), F.transform(words, lambda w: F.xxhash64(w))).otherwise(
        F.array().cast("array<long>"))


def shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order, repeats included."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays of shingles, each shingle weighted by how often it occurs."""
    def times(x: Column, values: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(times(x, a), times(x, b)))
    return shared / (F.size(a) + F.size(b) - shared)


def with_fingerprint(windows: DataFrame) -> DataFrame:
    """Add ``print0`` and ``print1``, the halves of the SimHash of ``words``, to windows for items of ``n`` words.

    The first, second and further occurrence of a word have hashes of their own, so a word weighs no more for being
    repeated. A bit is set if it is set in over half of the hashes. The counts of four bits share a long, 16 bits each.
    Windows for items of more words than that can count all get zeros, so that each is compared with each such item.
    """
    windows = windows.withColumn("sorted", F.array_sort("words"))
    windows = windows.withColumn("sorted", F.transform("sorted", lambda word, i: F.xxhash64(
        word, i - F.array_position("sorted", word))))
    for half in range(2):
        windows = windows.withColumn("hashes", F.transform("sorted", lambda word: F.xxhash64(word, F.lit(half))))
        windows = windows.withColumns({f"count{i}": F.aggregate("hashes", F.lit(0).cast("long"), lambda total, h: total + (
            F.shiftrightunsigned(h, i).bitwiseAND(F.lit(0x0001000100010001)))) for i in range(16)})
        bits = [F.when(2 * F.shiftrightunsigned(f"count{i}", 16 * lane).bitwiseAND(F.lit(0xFFFF)) > F.size("words"),
                       F.shiftleft(F.lit(1).cast("long"), 16 * lane + i)).otherwise(0) for i in range(16) for lane in range(4)]
        windows = (windows.withColumn(f"print{half}", F.when(F.col("n") > _COUNTABLE, 0).otherwise(reduce(Column.bitwiseOR, bits)))
                   .drop("hashes", *[f"count{i}" for i in range(16)]))
    return windows.drop("sorted")


def _blocks() -> Column:
    """The eight blocks of a fingerprint, each as one int with its place above its bits."""
    return F.array(*[(F.shiftrightunsigned(f"print{half}", BLOCK_BITS * i).bitwiseAND(F.lit(0xFFFF))
                      + ((4 * half + i) << BLOCK_BITS)).cast("int") for half in range(2) for i in range(4)])


def near_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """(content, n, item): all windows and items of the same ``n`` whose fingerprints differ in at most RADIUS bits.

    Each item is listed under every value its blocks can take with up to BLOCK_RADIUS bits changed, 5,576 rows an item,
    so each window needs only its own eight blocks.
    """
    changes = F.lit([sum(1 << bit for bit in bits) for k in range(BLOCK_RADIUS + 1)
                     for bits in combinations(range(BLOCK_BITS), k)])
    listed = (items.select("item", "n", F.col("print0").alias("item0"), F.col("print1").alias("item1"),
                           F.explode(_blocks()).alias("own"))
              .select("item", "n", "item0", "item1", F.explode(F.transform(changes, lambda c: F.col("own").bitwiseXOR(c))).alias("block")))
    distance = (F.bit_count(F.col("print0").bitwiseXOR(F.col("item0"))) + F.bit_count(F.col("print1").bitwiseXOR(F.col("item1"))))
    return (windows.select("content", "n", "print0", "print1", F.explode(_blocks()).alias("block"))
            .join(stored(listed, "item-blocks"), ["n", "block"]).where(distance <= RADIUS)
            .select("content", "n", "item").distinct())


def find_items(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """(text_key, item_id, first_word, n_words, similarity): the best window of each text for each item found in it.

    ``docs``: text; ``items``: item_id, text. ``text_key`` is the xxhash64 of the document's text, equal for copies.
    Items with fewer than ``shingle`` words are compared as one shingle. Items without words are found nowhere. Null
    texts hold nothing. Repeated items are reported once each per id; null ids are kept as null. ``least`` is above 0.
    """
    known = (items.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
             .withColumn("item", F.xxhash64("words")).withColumn("n", F.size("words"))
             .withColumn("width", F.least("n", F.lit(shingle))))
    known = stored(known, "benchmark-items")
    widths = sorted(row[0] for row in known.select("width").distinct().collect())
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"), word_hashes(F.col("text")).alias("all"))
    windows = None
    for width in widths:
        own = known.where(F.col("width") == width)
        index = broadcast_if_small(stored(own.select("n", F.posexplode(shingles(F.col("words"), width)).alias("offset", "hash"))
                                          .distinct(), "benchmark-shingles"))
        start = F.col("place") - F.col("offset")
        hits = (texts.select("text_key", "all", F.posexplode(shingles(F.col("all"), width)).alias("place", "hash"))
                .join(index, "hash").withColumn("first_word", F.greatest(start, F.lit(0)))
                .withColumn("n_words", F.least(start + F.col("n"), F.size("all")) - F.col("first_word"))
                # The similarity is at most the ratio of the numbers of shingles.
                .where(F.col("n_words") - width + 1 >= least * (F.col("n") - width + 1) - _ROUNDING)
                .select("text_key", "first_word", "n_words", "n", F.lit(width).alias("width"),
                        F.slice("all", F.col("first_word") + 1, F.col("n_words")).alias("words")))
        windows = hits if windows is None else windows.unionByName(hits)
    if windows is None:
        return docs.sparkSession.createDataFrame([], "text_key long, item_id long, first_word int, n_words int, similarity double")
    windows = stored(windows.groupBy("text_key", "first_word", "n_words", "n", "width").agg(F.first("words").alias("words")),
                     "windows")

    def parts(words: str) -> Column:
        return F.coalesce(*[F.when(F.col("width") == width, shingles(F.col(words), width)) for width in widths])

    # Equal windows are compared once, however many documents share them; so are equal items.
    content = F.xxhash64("words")
    left = stored(with_fingerprint(windows.groupBy(content.alias("content"), "n", "width").agg(F.first("words").alias("words"))),
                  "window-prints")
    right = stored(with_fingerprint(known.dropDuplicates(["item"])), "item-prints")
    pairs = (near_fingerprints(left, right).join(left.select("content", "n", "width", F.col("words").alias("a")), ["content", "n"])
             .join(right.select("item", F.col("words").alias("b")), "item"))
    alike = pairs.select("content", "n", "item", similarity(parts("a"), parts("b")).alias("similarity"))
    passed = stored(alike.where(F.col("similarity") >= least).join(known.select("item", "item_id"), "item").drop("item"),
                    "benchmark-pairs")
    return (windows.withColumn("content", content).drop("words").join(passed, ["content", "n"])
            .groupBy("text_key", "item_id")
            .agg(F.max_by(F.struct("first_word", "n_words", "similarity"),
                          F.struct("similarity", -F.col("first_word"), "n_words")).alias("best"))
            .select("text_key", "item_id", "best.*"))


def contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) of every document that holds an item; see ``find_items``."""
    found = stored(find_items(docs, items, shingle, least), "contamination")
    return (docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"))
            .join(broadcast_if_small(found), "text_key").drop("text_key"))


def drop_contaminated(docs: DataFrame, items: DataFrame, shingle: int = 5, least: float = 0.8) -> DataFrame:
    """Documents that hold no item, with their input columns, whatever their names. Null texts stay."""
    found = stored(find_items(docs, items, shingle, least).select("text_key").distinct(), "contaminated-texts")
    return (with_text_key(docs).join(broadcast_if_small(found.withColumnRenamed("text_key", "key")), "key", "left_anti")
            .select("row.*"))
