"""Ranked lexical search with the NRA algorithm (no random access).

Documents are indexed by the terms of the queries alone: one row per document with its
length and the counts of the terms it holds. Tasks turn their documents into lists, one
per term, sorted by falling impact, which is what a term adds to a document's score.

A query reads its lists from the top, step by step. The impacts read so far are a lower
bound of a document's score. The next unread impact of each list limits what the terms
not yet seen in it may add, which gives the upper bound. Reading goes on until no other
document can reach the best ones and all their scores, ties included, are exact. Lists
are never searched for a given document. Every task keeps the best of its documents for
each query, and the best of all tasks are ranked.

Queries are searched in blocks of bounded size, so that any number of them fits.

Results: texts that are null or have no term match nothing and don't count as documents.
Rows that repeat an item id are one query with the terms of all its texts; items without
terms give no row. Repeated documents are each ranked. Equal scores are ordered by
doc_id, null ids last.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capindex.llm.texts import map_slices, stored

# Text of the queries of one block.
BLOCK_BYTES = 4 << 20
# Postings whose lists are sorted at once.
SHARD_POSTINGS = 3 << 20
FIRST_DEPTH = 64
NO_ID = np.iinfo("i8").max
# ASCII letters in lower case, digits and all bytes beyond ASCII; others separate terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def weights_of(documents: int, holding: np.ndarray) -> np.ndarray:
    """Each term's weight, from how many of the documents hold it."""
    return np.array([int(1000 * log((2 * documents + 2) / (2 * int(df) + 1)) // 1) for df in holding], "i8")


def impacts_of(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, length: int) -> np.ndarray:
    """What terms add to the scores of documents with ``lengths`` terms that hold them
    ``counts`` times; ``length`` is the sum over all documents."""
    scaled = 50 + 50 * lengths * documents // length
    return weights * (1_000_000_000 * counts // (1000 * counts + 20 * scaled))


def nra(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among the ``k`` best, ties included, with their scores.

    ``lists`` holds, per term, documents (numbers below ``documents``) and impacts, by
    falling impact. Scores below ``floor`` are of no use. Sums are exact: they stay far
    below the 2 ** 53 that a float can hold."""
    depth, lists = FIRST_DEPTH, [x for x in lists if len(x[0])]
    lower, read = np.zeros(documents), [0] * len(lists)
    following = np.array([float(impacts[0]) for _, impacts in lists])
    seen = [np.zeros(documents, bool) for _ in lists]
    while lists:
        for t, (docs, impacts) in enumerate(lists):
            new = docs[read[t] : depth]
            lower[new] += impacts[read[t] : depth]
            seen[t][new] = True
            read[t] = min(depth, len(docs))
            following[t] = impacts[depth] if depth < len(docs) else 0.0
        unseen = following.sum()
        reached = np.partition(lower, documents - k)[documents - k] if documents > k else 0.0
        least = max(reached, floor, 1.0)
        rivals = np.flatnonzero(lower + unseen >= least)
        # What the terms not yet seen in a rival may add to it.
        open_terms = sum(np.where(seen[t][rivals], 0.0, following[t]) for t in range(len(lists)))
        able = lower[rivals] + open_terms >= least
        if not open_terms[able].any():
            return rivals[able], lower[rivals[able]].astype("i8")
        depth *= 4
    return np.zeros(0, "i8"), np.zeros(0, "i8")


class BestDocuments:
    """The best documents of a task for each query."""

    def __init__(self, queries: list[np.ndarray], k: int):
        self.queries, self.k = queries, k
        self.best = [(np.zeros(0, "i8"), np.zeros(0, "i8")) for _ in queries]

    def add(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search one shard: postings of (row, term, impact) and the rows' doc ids."""
        order = np.lexsort((-impacts, terms))
        rows, terms, impacts = rows[order], terms[order], impacts[order]
        used = impacts > 0
        rows, terms, impacts = rows[used], terms[used], impacts[used]
        for q, query in enumerate(self.queries):
            starts, ends = np.searchsorted(terms, query), np.searchsorted(terms, query, "right")
            known_ids, known_scores = self.best[q]
            floor = int(known_scores[-1]) if len(known_scores) == self.k else 0
            found, scores = nra([(rows[a:b], impacts[a:b]) for a, b in zip(starts, ends)], len(ids), self.k, floor)
            all_ids, all_scores = np.concatenate([known_ids, ids[found]]), np.concatenate([known_scores, scores])
            first = np.lexsort((all_ids, -all_scores))[: self.k]
            self.best[q] = all_ids[first], all_scores[first]


def search_block(index: DataFrame, items: list, places: dict[bytes, int], k: int) -> DataFrame:
    """The best documents per task and item: item, doc_id and score."""
    totals = index.agg(F.count_if(F.col("length") > 0).alias("documents"), F.sum("length").alias("length")).first()
    holding = np.zeros(len(places), "i8")
    # At most one row per term of the block.
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    documents, length = totals["documents"], totals["length"]
    weights = weights_of(documents, holding)
    queries = [np.array(sorted({places[t] for text in item["texts"] for t in terms_of(text)}), "i8") for item in items]

    def search(batches):
        best, parts, size = BestDocuments(queries, k), [], 0

        def flush():
            ids, lengths, held, terms, counts = (np.concatenate(x) for x in zip(*parts))
            rows = np.repeat(np.arange(len(ids)), held)
            best.add(ids, rows, terms, impacts_of(weights[terms], counts, lengths[rows], documents, length))

        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            held = np.diff(batch["terms"].offsets.to_numpy())
            terms, counts = (batch[name].flatten().to_numpy().astype("i8") for name in ("terms", "counts"))
            parts.append((ids, batch["length"].to_numpy(), held, terms, counts))
            size += len(terms)
            if size > SHARD_POSTINGS:
                flush()
                parts, size = [], 0
        if parts:
            flush()
        for q, (ids, scores) in enumerate(best.best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([q] * len(ids), pa.int32()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["item", "doc_id", "score"]
            )

    return index.mapInArrow(search, "item int, doc_id long, score long")


def index_documents(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: doc_id, length in terms, and the known terms with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def count(slices):
        known = shared.value
        for part in slices:
            words = [terms_of(text) for text in part["text"].to_pylist()]
            found = [[known[w] for w in text if w in known] for text in words]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            pairs, counts = np.unique(rows * len(known) + np.array([t for f in found for t in f], "i8"), return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(found) + 1) * len(known)).astype("i4"))
            terms = pa.array((pairs % max(1, len(known))).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    pa.array([len(text) for text in words], pa.int64()),
                    pa.ListArray.from_arrays(offsets, terms),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype("i4"))),
                ],
                ["doc_id", "length", "terms", "counts"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_slices(rows, count, "doc_id long, length long, terms array<int>, counts array<int>")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each of ``items`` (item_id,
    text): item_id, rank, doc_id and score."""
    items = items.filter("text is not null").groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    size = items.agg(F.sum(F.octet_length(F.array_join("texts", " ")))).first()[0] or 0
    blocks = ceil(size / BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        terms = sorted({t for item in chosen for text in item["texts"] for t in terms_of(text)})
        if not terms:
            continue
        places = {term: i for i, term in enumerate(terms)}
        best = search_block(stored(index_documents(docs, places), "search_index"), chosen, places, k)
        ids = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(chosen)], "item int, item_id long")
        found = found.union(best.join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
