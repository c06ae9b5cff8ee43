"""Token-id shards with a minimal perfect hash index.

Documents are sorted by key and their token ids written one after another into
shards. A shard is one row of a Parquet table: its span of keys, raw little-endian ids,
the documents' offsets, and an index that maps each key to its offset in constant
time. The index is a minimal perfect hash: every key of a shard has a slot of its
own and no slot is empty. A slot stores a fingerprint of its key, so that nearly
all keys the shard doesn't hold are refused.

Parquet holds the shards because every store that Spark writes to can then take
them, a lost task's shards are written again, and readers can leave out columns.

Results: a null text is empty and holds the end id alone. Rows that repeat a key
lie side by side, ordered by a hash of the text, and a lookup gives the first of
them. Rows with a null key come first and are read in sequence only. An empty table
gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capindex.llm.texts import map_slices
from capindex.llm.token_counts import balanced

SHARD_BYTES = 4 << 20
REMEMBERED_WORDS = 600_000
KEYS_PER_BUCKET = 4
SHARD_SCHEMA = (
    "shard long, first_key long, last_key long, n_ids long, id_bytes int, keys array<long>, offsets binary, "
    "ids binary, displacements binary, slot_rows binary, fingerprints binary"
)


def plain_copy(tokenizer):
    """A faster tokenizer for words that ``tokenizer`` neither changes nor cuts: its
    model alone, for words between spaces."""
    from tokenizers import Tokenizer, pre_tokenizers

    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return plain


class WordEncoder:
    """Encodes texts with a byte-level tokenizer that drops white space and marks the
    ends of words, word by word.

    Each different run between white space is encoded once and remembered, up to
    ``REMEMBERED_WORDS`` of them. Arrow finds the different words of a slice, so
    that Python handles each of them once, however often it occurs.
    """

    def __init__(self, tokenizer_file: str):
        # One task has one core. Threads of the tokenizer would each hold memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = plain_copy(self.tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        # Case may be dropped beforehand if the tokenizer does so itself, unless a
        # text may hold a special token or an accent that joins the letter before it.
        same = lambda a, b: self.tokenizer.encode(a).ids == self.tokenizer.encode(b).ids
        self.drops_case = same("AZ", "az")
        special = {re.escape(token.content[0]) for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.keeps_case = "[" + "".join(sorted(special)) + "\u0300-\u036f]"
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.counts = np.zeros(0, self.dtype), np.zeros(0, "i8")

    def learn(self, words: list[str]) -> None:
        """Remember the ids of words that are not known yet."""
        plain, other = [], []
        for word in words:
            # Letters with at most one mark behind them, as the tokenizer leaves them.
            letters = word.isalpha() or word[:-1].isalpha() and word[-1] in ".,;:!?"
            unchanged = word.isascii() or is_normalized("NFC", word)
            (plain if letters and unchanged and word == word.lower() else other).append(word)
        for batch in filter(None, balanced(plain)):
            text = " ".join([word if word.isalpha() else f"{word[:-1]} {word[-1]}" for word in batch])
            (encoded,) = self.plain.encode_batch_fast([text], add_special_tokens=False)
            ids = np.array(encoded.ids, self.dtype)
            # A word ends where its letters do, or the mark behind them.
            last = np.cumsum([2 - word.isalpha() for word in batch]) - 1
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            self.remember(batch, ids, np.diff(ends[last], prepend=0))
        for batch in filter(None, balanced(other)):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            self.remember(batch, np.array([i for ids in encoded for i in ids], self.dtype), np.array([len(ids) for ids in encoded]))

    def remember(self, words: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, each closed by ``end_id``,
        and each text's number of ids."""
        if self.drops_case:
            texts = pc.if_else(pc.match_substring_regex(texts, self.keeps_case), texts, pc.ascii_lower(texts))
        cut = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = pc.dictionary_encode(cut.flatten())
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.places) + len(different) > REMEMBERED_WORDS:
            self.forget()
        self.learn([w for w in different if w not in self.places])
        places = np.fromiter(map(self.places.__getitem__, different), "i8", len(different))[words.indices.to_numpy()]
        starts, counts = (np.cumsum(self.counts) - self.counts)[places], self.counts[places]
        before = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)]
        ends = before[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


@cache
def encoder_of(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know its words."""
    return WordEncoder(tokenizer_file)


def mixed(keys: np.ndarray, seed) -> np.ndarray:
    """A 64-bit hash of each key under a seed."""
    x = keys.astype("u8") + (np.atleast_1d(np.asarray(seed, "u8")) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mixed(keys, 1 << 40) % np.uint64(buckets)).astype("i8")


def fingerprint_of(keys: np.ndarray) -> np.ndarray:
    return mixed(keys, 1 << 41).astype("<u2")


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacements by bucket, and each key's slot, for distinct keys.

    Keys fall into small buckets. The largest buckets first look for a seed that
    sends their keys to free slots. A bucket of one key takes any free slot, noted
    as a negative number.
    """
    n = len(keys)
    displacements = np.zeros(-(-n // KEYS_PER_BUCKET) if n else 0, "<i4")
    slots = np.full(n, -1, "i8")
    if not n:
        return displacements, slots
    buckets = bucket_of(keys, len(displacements))
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets, minlength=len(displacements))
    starts = np.cumsum(sizes) - sizes
    taken = np.zeros(n, bool)
    for bucket in np.argsort(-sizes, kind="stable"):
        rows = order[starts[bucket] : starts[bucket] + sizes[bucket]]
        if len(rows) <= 1:
            break
        first = 0
        while slots[rows[0]] < 0:
            seeds = np.arange(first, first + 64)
            tried = np.sort(mixed(keys[rows][None, :], seeds[:, None]) % np.uint64(n), axis=1).astype("i8")
            fits = ~taken[tried].any(axis=1) & (np.diff(tried, axis=1) > 0).all(axis=1)
            if fits.any():
                seed = first + int(fits.argmax())
                slots[rows] = (mixed(keys[rows], seed) % np.uint64(n)).astype("i8")
                taken[slots[rows]] = True
                displacements[bucket] = seed
            first += 64
    single = order[starts[sizes == 1]]
    slots[single] = np.flatnonzero(~taken)
    displacements[buckets[single]] = -1 - slots[single]
    return displacements, slots


def lookup(shard: dict, keys: np.ndarray) -> np.ndarray:
    """The row of each key in a shard, or -1 where the shard doesn't hold it."""
    displacements = np.frombuffer(shard["displacements"], "<i4")
    slot_rows = np.frombuffer(shard["slot_rows"], "<u4")
    if not len(slot_rows):
        return np.full(len(keys), -1, "i8")
    shift = displacements[bucket_of(keys, len(displacements))]
    hashed = (mixed(keys, np.maximum(shift, 0)) % np.uint64(len(slot_rows))).astype("i8")
    slots = np.where(shift < 0, -1 - shift.astype("i8"), hashed)
    known = np.frombuffer(shard["fingerprints"], "<u2")[slots] == fingerprint_of(keys)
    return np.where(known, slot_rows[slots].astype("i8"), -1)


def document_ids(shard: dict, row: int) -> np.ndarray:
    """The ids of the document at a row of a shard, its end id included."""
    start, end = np.frombuffer(shard["offsets"], "<u8")[row : row + 2]
    width = shard["id_bytes"]
    return np.frombuffer(shard["ids"], f"<u{width}", int(end - start), int(start) * width)


def shard_row(shard: int, keys: list[pa.Array], ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    keys = pa.concat_arrays(keys)
    known = keys.is_valid().to_numpy(zero_copy_only=False)
    distinct, rows = np.unique(keys.drop_null().to_numpy(), return_index=True)
    rows = np.flatnonzero(known)[rows]
    displacements, slots = build_index(distinct)
    slot_rows, fingerprints = np.zeros(len(rows), "<u4"), np.zeros(len(rows), "<u2")
    slot_rows[slots], fingerprints[slots] = rows, fingerprint_of(distinct)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype("<u8")
    limits = pc.min_max(keys)
    return pa.RecordBatch.from_pydict(
        {
            "shard": pa.array([shard], pa.int64()),
            "first_key": pa.array([limits["min"].as_py()], pa.int64()),
            "last_key": pa.array([limits["max"].as_py()], pa.int64()),
            "n_ids": pa.array([int(offsets[-1])], pa.int64()),
            "id_bytes": pa.array([ids[0].itemsize], pa.int32()),
            "keys": pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
            "offsets": pa.array([offsets.tobytes()], pa.binary()),
            "ids": pa.array([np.concatenate(ids).tobytes()], pa.binary()),
            "displacements": pa.array([displacements.tobytes()], pa.binary()),
            "slot_rows": pa.array([slot_rows.tobytes()], pa.binary()),
            "fingerprints": pa.array([fingerprints.tobytes()], pa.binary()),
        }
    )


def write_token_files(df: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the documents of ``df`` (doc_id, text) as shards, in ascending
    doc_id order over the whole table, each document closed by ``end_id``."""

    def encode(slices):
        encoder = encoder_of(tokenizer_file)
        shard = TaskContext.get().partitionId() << 32
        parts, size = [], 0
        for part in slices:
            ids, counts = encoder.encode(part["text"], end_id)
            parts.append((part["doc_id"], ids, counts))
            size += ids.nbytes
            if size >= SHARD_BYTES:
                yield shard_row(shard, *map(list, zip(*parts)))
                shard, parts, size = shard + 1, [], 0
        if parts:
            yield shard_row(shard, *map(list, zip(*parts)))

    rows = df.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Rows that share an id, or have none, are spread by their texts' hash.
    order = ["doc_id", F.xxhash64("text")]
    shards = map_slices(rows.repartitionByRange(*order).sortWithinPartitions(*order), encode, SHARD_SCHEMA)
    # A shard is a long row: Parquet's writer looks at its size after each one.
    writer = shards.write.option("compression", "zstd").option("parquet.page.size.row.check.min", "1")
    writer.option("parquet.block.size", str(4 * SHARD_BYTES)).parquet(path)


def each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def find_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The ids of the documents with these keys: doc_id and ids (array of int).

    Only shards whose span of keys holds one of them are read; the hash index then
    gives each document's place at once. Unknown keys give no row. Of rows that share
    a key each shard gives its first."""
    wanted = np.array(sorted(set(keys)), "i8")

    def look_up(batches):
        for shard in each_shard(batches):
            rows = lookup(shard, wanted)
            # A fingerprint may also fit a key that the shard doesn't hold.
            hits = [(int(k), document_ids(shard, r)) for k, r in zip(wanted, rows) if r >= 0 and shard["keys"][r] == k]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in hits], pa.int64()), pa.array([i.astype("i4") for _, i in hits], pa.list_(pa.int32()))],
                ["doc_id", "ids"],
            )

    holds_one = F.lit(False)
    for key in wanted.tolist():
        holds_one |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).filter(holds_one)
    return shards.mapInArrow(look_up, "doc_id long, ids array<int>")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, read through the index: doc_id, start (ids of all documents
    before it), n_tokens, and the CRC-32 of its ids as 32-bit integers."""

    def read(batches):
        for shard in each_shard(batches):
            keys = shard["keys"]
            first = lookup(shard, np.array([k or 0 for k in keys], "i8"))
            # The rows that repeat a key follow its first one.
            repeats = [0] * len(keys)
            for i in range(1, len(keys)):
                repeats[i] = repeats[i - 1] + 1 if keys[i] == keys[i - 1] else 0
            rows = [i if k is None else int(f) + r for i, (k, f, r) in enumerate(zip(keys, first, repeats))]
            offsets = np.frombuffer(shard["offsets"], "<u8").astype("i8")
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(keys, pa.int64()),
                    "shard": pa.array([shard["shard"]] * len(keys), pa.int64()),
                    "start": pa.array(offsets[rows], pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets)[rows], pa.int64()),
                    "ids_crc32": pa.array(
                        [zlib.crc32(document_ids(shard, row).astype("<u4").tobytes()) for row in rows], pa.int64()
                    ),
                }
            )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard of several MB: a short list, whatever the corpus.
    bases = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    documents = shards.drop("n_ids").mapInArrow(
        read, "doc_id long, shard long, start long, n_tokens long, ids_crc32 long"
    )
    return documents.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
