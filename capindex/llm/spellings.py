"""Spelling variants: words that differ by one character, found with variable grams.

A dictionary holds the grams (runs of characters) that are frequent among all words.
A word is cut into grams from its start, and again from its end: a gram grows while it
is frequent, up to ``LONGEST_GRAM`` characters. So frequent beginnings give long grams
and rare ones short grams, all of them selective.

Where a gram is cut depends on its own characters alone. An edit thus leaves all grams
before its place unchanged among those cut from the start, and all grams behind it among
those cut from the end. For each place in a word this tells which grams an edit there can
affect, and two words that differ by an edit there share all the others. Their lists are
merged by one join: the unaffected grams of a place, taken together, are its key. Places
between the same grams share a key, so a word has fewer keys than characters. Words
that share one are compared exactly.

Results: repeated documents count each time. Null and empty texts have no words. Of
near words that are equally frequent the first in code-point order is the form.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.llm.texts import map_slices, stored

RUN = re.compile(r"[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2
LONGEST_GRAM = 3
# Share of all places in words from which on a gram counts as frequent. It bounds the
# dictionary: at most LONGEST_GRAM / FREQUENT_SHARE grams.
FREQUENT_SHARE = 0.01
# A form is so many times as frequent as its variant.
FORM_RATIO = 10
HELD_WORDS = 300_000
# One in so many words of a document loses a character.
MISSPELT = 31


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of ``LEAST_LENGTH`` characters or more and how often they occur (word, n).

    Runs of letters are counted with ASCII letters in lower case. A fixed hash of
    document and run picks the runs that lose one character, as typing errors do."""

    def count(slices):
        counts = Counter()
        for part in slices:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                # Lower-casing bytes changes ASCII letters alone.
                lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                named = crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(RUN.findall(lowered)).items():
                    if len(run) >= LEAST_LENGTH:
                        place = crc32(run.encode(), named)
                        if place % MISSPELT == 0:
                            run = run[: place % len(run)] + run[place % len(run) + 1 :]
                            if len(run) < LEAST_LENGTH:
                                continue
                        counts[run] += n
            if len(counts) > HELD_WORDS:
                yield counted(counts)
                counts = Counter()
        yield counted(counts)

    def counted(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    rows = docs.filter("text is not null").select(F.col("doc_id").cast("long"), "text")
    counts = map_slices(rows, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= LEAST_COUNT)


def frequent_grams(words: DataFrame) -> frozenset[str]:
    """Grams shorter than ``LONGEST_GRAM`` that start at more than ``FREQUENT_SHARE`` of
    all places in words."""

    def count(batches):
        for batch in batches:
            found = Counter()
            for word in batch["word"].to_pylist():
                for n in range(1, LONGEST_GRAM):
                    found.update(word[i : i + n] for i in range(len(word) - n + 1))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["gram", "n"])

    grams = words.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    places = words.agg(F.sum(F.length("word"))).first()[0] or 0
    return frozenset(r["gram"] for r in grams.filter(F.col("n") > places * FREQUENT_SHARE).collect())


def cuts(word: str, frequent: frozenset[str]) -> list[int]:
    """Where the grams of a word end, from its start. A gram that the word's end cuts
    short isn't complete: it might go on in a longer word."""
    out, start, n = [0], 0, len(word)
    while True:
        end = start + 1
        while end <= n and end - start < LONGEST_GRAM and word[start:end] in frequent:
            end += 1
        if end > n:
            return out
        out.append(end)
        start = end


def gram_keys(word: str, forward: frozenset[str], backward: frozenset[str]) -> list[tuple[bool, str]]:
    """Keys of a word: the characters of the grams that no edit at some place affects.

    An edit leaves ``kept`` characters of the longer word around it (of both, if it
    replaces one). The keys are marked by whether the word is the shorter of the two."""
    starts, ends, n = cuts(word, forward), cuts(word[::-1], backward), len(word)
    out = []
    for shorter, kept in ((False, n - 1), (True, n)):
        places = set()
        s, e = 0, len(ends) - 1
        for before in range(kept + 1):
            while s + 1 < len(starts) and starts[s + 1] <= before:
                s += 1
            while ends[e] > kept - before:
                e -= 1
            places.add((starts[s], ends[e]))
        out += [(shorter, f"{kept}:{word[:a]}:{word[n - b :]}") for a, b in places]
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that one inserted, deleted or replaced character tells apart, in
    both directions: word, other and other_n."""
    forward = frequent_grams(words)
    backward = frozenset(g[::-1] for g in forward)

    def keys(batches):
        for batch in batches:
            rows = zip(batch["word"].to_pylist(), batch["n"].to_pylist())
            while some := list(islice(rows, 2000)):
                found = [(key, shorter, word, n) for word, n in some for shorter, key in gram_keys(word, forward, backward)]
                key, shorter, word, n = zip(*found)
                hashed = np.array([hash_of(k) for k in key], "i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashed), pa.array(shorter), pa.array(word, pa.string()), pa.array(n, pa.int64())],
                    ["key", "shorter", "word", "n"],
                )

    keyed = stored(words.select("word", "n").mapInArrow(keys, "key long, shorter boolean, word string, n long"), "word_keys")
    left = keyed.filter("not shorter").drop("shorter")
    right = keyed.select("key", "shorter", F.col("word").alias("other"), F.col("n").alias("other_n"))
    # Words of one length meet once; a longer word meets its shorter ones.
    meeting = (F.length("word") == F.length("other") + F.col("shorter").cast("int")) & (F.col("shorter") | (F.col("word") < F.col("other")))
    pairs = left.join(right, "key").filter(meeting & (F.levenshtein("word", "other", 1) == 1))
    pairs = pairs.select("word", "n", "other", "other_n").distinct()
    turned = pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return pairs.select("word", "other", "other_n").union(turned)


def hash_of(key: str) -> int:
    """A 64-bit hash of two different checksums; words that meet by chance are compared."""
    data = key.encode()
    return (crc32(data) << 31) ^ crc32(data[::-1])


def with_roots(forms: DataFrame) -> DataFrame:
    """Add the last word that following the forms leads to. Each step doubles the way
    that links reach. Counts grow along the way, so it ends."""
    reach = stored(forms.filter("form is not null").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = reach.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = stored(reach.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond"), "spelling_roots")
        reach = longer.drop("beyond")
        if longer.filter("beyond is not null").isEmpty():
            break
    return forms.join(reach, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Per word of ``docs`` (doc_id, text): word, n, n_near (how many words are near),
    form (the near word it probably stands for, or null), form_n and root."""
    words = stored(word_counts(docs), "spelling_words")
    likeliest = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), likeliest.alias("best"))
    joined = words.join(near, "word", "left").withColumn("near_n", -F.col("best.less"))
    is_form = F.col("near_n") >= FORM_RATIO * F.col("n")
    forms = joined.select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n"),
    )
    return with_roots(stored(forms, "spelling_forms"))
