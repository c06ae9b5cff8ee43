"""Token counts of whole texts, without keeping the tokens.

The byte-level tokenizers handled here never join a word with the white space
or word before the single space in front of it. So a text is cut at single
spaces and line breaks between visible characters. Each different piece is
encoded once by the tokenizer library, in batches of similar size in bytes, and
its length is remembered. Made-up and rare pieces make the memory grow, so it is
emptied when full.

Results: a null text counts as empty, an empty text has no tokens, and repeated
rows are each counted. Texts with runs of white space are cut only where it is
safe, into chunks of bounded size, and then encoded as they are.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capindex.llm.texts import map_slices

REMEMBERED_PIECES = 400_000
BATCH_BYTES = 256 << 10
CHUNK_CHARS = 64 << 10
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# Added to a text's sum by a piece that white space touches.
UNSAFE = -(1 << 50)


def balanced(pieces: list[str], limit: int = BATCH_BYTES) -> list[list[str]]:
    """The pieces in lists of about ``limit`` characters each."""
    out, size = [[]], 0
    for piece in pieces:
        if size > limit:
            out.append([])
            size = 0
        out[-1].append(piece)
        size += len(piece) + 16
    return out


def safe_chunks(text: str, chars: int = CHUNK_CHARS) -> list[str]:
    """The text in chunks of at least ``chars`` characters, cut only in front of
    a single space between visible characters."""
    chunks, start = [], 0
    while len(text) - start > chars and (cut := SAFE_SPACE.search(text, start + chars)):
        chunks.append(text[start : cut.start()])
        start = cut.start()
    return [*chunks, text[start:]]


class TokenCounter:
    """Counts tokens as the tokenizer of one file gives them."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.first: dict[str, int] = {}  # pieces at the start of a line
        self.later: dict[str, int] = {}  # pieces after a space
        self.line_break = self.lengths(["\n"])[0]

    def lengths(self, texts: list[str]) -> list[int]:
        return [
            len(encoding)
            for batch in balanced(texts)
            for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]

    def learn(self, known: dict[str, int], pieces: set[str], lead: str) -> None:
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        new = [p for p in pieces if p not in known]
        safe = [p for p in new if p and not p[0].isspace() and not p[-1].isspace()]
        known.update(dict.fromkeys(new, UNSAFE))
        known.update(zip(safe, self.lengths([lead + p for p in safe])))

    def count(self, texts: list[str]) -> list[int]:
        lines = [[line.split(" ") for line in text.split("\n")] for text in texts]
        self.learn(self.first, {line[0] for text in lines for line in text}, "")
        self.learn(self.later, {piece for text in lines for line in text for piece in line[1:]}, " ")
        first, later = self.first.__getitem__, self.later.__getitem__
        counts = []
        for text, cut in zip(texts, lines):
            n = (len(cut) - 1) * self.line_break
            for line in cut:
                n += first(line[0]) + sum(map(later, line[1:]))
            counts.append(n if n >= 0 else sum(self.lengths(safe_chunks(text))) if text else 0)
        return counts


def token_counts(df: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per row of ``df`` (doc_id, text): doc_id, n_bytes, n_tokens and whether
    the tokens exceed ``limit``. Other columns are ignored."""

    def count(slices):
        counter = TokenCounter(tokenizer_file)
        for part in slices:
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["n_bytes"], pa.array(counter.count(part["text"].to_pylist()), pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce("text", F.lit(""))
    rows = df.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = map_slices(rows, count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
