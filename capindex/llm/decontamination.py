"""Benchmark passages in training documents, found by spaced seeds.

A mask selects some of the words in a window and ignores the others, so a window
still matches when an ignored word was replaced. The hashes of the selected words
are joined between benchmark items and documents. Each match lines the document up
with the item. They are then compared word by word as far as both reach, and the best
stretch counts as contaminated when enough of its words agree, replaced words included.

Words are runs of letters and digits in lower case. Benchmark windows are small rows of
fixed size. They are broadcast in blocks of at most ``BLOCK_WINDOWS``, each searched in
all documents, so a large benchmark needs more passes and never more memory. Whole items
only join the documents that had a match.

Results: one row per document and item with the best stretch. A stretch is found if
in some window all words of a mask agree. Items of up to ``least_words`` words are found
where they are quoted in full; those of fewer than ``SHORT_SPAN`` words are ordinary
phrases and give no rows. Nor do null and empty texts. Rows that repeat a doc_id or
item_id count as one document or item.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Places of the words that each mask compares. The last one is for items too short for
# the others.
MASKS = [(0, 1, 3, 4, 6, 9), (0, 2, 3, 5, 8, 9), (0, 1, 2, 3, 4)]
SPACED, SHORT = [0, 1], 2
SPAN, SHORT_SPAN = 10, 5
BLOCK_WINDOWS = 200_000


def words_of(text: Column) -> Column:
    """The words of a text, each as a 64-bit hash."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def seed(words: str, place: Column, mask: int) -> Column:
    """Hash of the words that a mask selects in the window at ``place``."""
    return F.xxhash64(F.lit(mask), *(F.get(words, place + at) for at in MASKS[mask]))


def item_windows(items: DataFrame) -> DataFrame:
    """Per mask and full window of an item: item_key, item_place, seed and ``before``, the
    seeds of the window one word earlier (null at the start)."""
    size, place = F.size("item_words"), F.col("item_place")
    places = F.when(size >= SPAN, F.sequence(F.lit(0), size - SPAN)).when(size >= SHORT_SPAN, F.array(F.lit(0)))
    spaced = F.array(*(seed("item_words", place, mask) for mask in SPACED))
    seeds = F.when(size >= SPAN, spaced).otherwise(F.array(seed("item_words", place, SHORT)))
    before = F.when(place > 0, F.array(*(seed("item_words", place - 1, mask) for mask in SPACED)))
    placed = items.select("item_key", "item_words", F.explode(places).alias("item_place"))
    return placed.select("item_key", "item_place", F.explode(seeds).alias("seed"), before.alias("before"))


def document_windows(docs: DataFrame) -> DataFrame:
    """One row per mask and word of a document, with its ``place`` and ``seed``. Near the
    end masks lack words; such seeds match no item."""
    places = F.when(F.size("words") >= SHORT_SPAN, F.sequence(F.lit(0), F.size("words") - SHORT_SPAN))
    every_mask = F.array(*(seed("words", F.col("place"), mask) for mask in range(len(MASKS))))
    return docs.select("*", F.explode(places).alias("place")).select("*", F.explode(every_mask).alias("seed"))


def stretches(equal: str, least_words: str, least_share: float) -> Column:
    """The stretches that count, given the places of equal words in order: start,
    compared and matched words. The longest ones begin and end with a run of equal
    words, so only such are tried."""
    at = lambda i: F.get(equal, i)
    numbers = F.when(F.size(equal) >= F.col(least_words), F.sequence(F.lit(0), F.size(equal) - 1))
    begins = F.filter(numbers, lambda i: (i == 0) | (at(i - 1) < at(i) - 1))
    ends = F.filter(numbers, lambda i: (i == F.size(equal) - 1) | (at(i + 1) > at(i) + 1))
    compared = lambda i, j: at(j) - at(i) + 1
    counts = lambda i, j: (j - i + 1 >= F.col(least_words)) & (j - i + 1 >= least_share * compared(i, j))
    stretch = lambda i, j: F.struct(at(i).alias("start"), compared(i, j).alias("compared"), (j - i + 1).alias("matched"))
    return F.flatten(F.transform(begins, lambda i: F.transform(F.filter(ends, lambda j: counts(i, j)), lambda j: stretch(i, j))))


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 12, least_share: float = 0.7
) -> DataFrame:
    """Per document and benchmark item that overlap: doc_id, item_id, word_start
    (where the stretch begins in the document), compared and matched words.

    A stretch counts with at least ``least_words`` equal words (all words of a shorter
    item) that make up ``least_share`` of those compared.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("item_words"))
    items = items.withColumn("item_key", F.xxhash64("item_id", "item_words")).dropDuplicates(["item_key"])
    windows = item_windows(items)
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    texts = document_windows(docs.select(F.col("doc_id").cast("long"), words_of(F.col("text")).alias("words")))

    def search(block: int) -> DataFrame:
        # A block holds about BLOCK_WINDOWS windows, so it is safe to broadcast.
        if blocks == 1:
            return texts.join(F.broadcast(windows), "seed")
        part = F.pmod("seed", F.lit(blocks)) == block
        return texts.filter(part).join(F.broadcast(windows.filter(part)), "seed")

    hits = reduce(DataFrame.unionByName, map(search, range(blocks)))
    # Windows that match one after the other line up alike, so the first one will do.
    same = [F.get("before", F.lit(mask)).eqNullSafe(seed("words", F.col("place") - 1, mask)) for mask in SPACED]
    follows = (F.col("place") > 0) & reduce(Column.__or__, same)
    shifted = hits.filter(~follows).select("doc_id", "words", "item_key", (F.col("place") - F.col("item_place")).alias("shift"))
    # Spark broadcasts the items only if they are small.
    matched = shifted.join(items, "item_key")
    reach = F.sequence(F.greatest(F.lit(0), -F.col("shift")), F.least(F.size("item_words"), F.size("words") - F.col("shift")) - 1)
    equal = F.filter(reach, lambda i: F.get("words", i + F.col("shift")) == F.get("item_words", i))
    least = F.least(F.lit(least_words), F.size("item_words"))
    # As generated rows the comparisons stay behind the join. In the join's own
    # condition they would keep the join out of compiled code.
    lined_up = matched.select("doc_id", "item_id", "shift", least.alias("least"), F.explode(F.array(equal)).alias("equal"))
    found = lined_up.select("doc_id", "item_id", "shift", F.inline(stretches("equal", "least", least_share))).select(
        "doc_id", "item_id", (F.col("start") + F.col("shift")).alias("word_start"), "compared", "matched"
    )
    best = F.max(F.struct("matched", (-F.col("compared")).alias("fewest"), (-F.col("word_start")).alias("first")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id",
        "item_id",
        (-F.col("best.first")).alias("word_start"),
        (-F.col("best.fewest")).alias("compared"),
        F.col("best.matched").alias("matched"),
    )
