"""Language identification by nearest centroid.

A text becomes a vector of its letter n-grams (one to three letters, words
padded by a blank), hashed into a fixed number of dimensions, weighted by TF-IDF
and normalised. Each language is described by several centroids, since one
language holds texts of different kinds. The nearest centroid by cosine gives the
language, and a text further away than its centroid's own training texts is
marked as rejected: it may be in none of the known languages.

Results: texts that are null or hold no letter are ``und`` with score 0. Ties go
to the first language in order. With no labelled row at all every text is
``und``. Whole texts count, however long.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capindex.llm.texts import map_slices, stratified_sample

DIMENSIONS = 4096
UNKNOWN = "und"


@cache
def letter_table() -> np.ndarray:
    """Per code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of a text's hashed n-grams, or None if it has no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letter_table()[points]
    if not is_letter.any():
        return None
    points = np.concatenate([[0], np.where(is_letter, points, 0), [0]]).astype("u4")
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    pairs = points[:-1] * np.uint32(0x9E3779B1) + points[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + points[2:]
    counts = np.zeros(DIMENSIONS)
    for grams in (points[points != 0], pairs, triples):
        hashed = (grams * np.uint32(0xC2B2AE35)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=DIMENSIONS)
    return counts


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Normalised TF-IDF vectors of rows of counts."""
    vectors = np.log1p(counts) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` centroids by cosine, and each one's lowest accepted cosine:
    that of its furthest member, less a margin."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):
        nearest = (vectors @ centroids.T).max(axis=1)
        if nearest.min() > 0.999:
            break
        centroids = np.vstack([centroids, vectors[nearest.argmin()]])
    for _ in range(rounds):
        member = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[member == c].sum(axis=0) for c in np.unique(member)])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ centroids.T
    member = cosines.argmax(axis=1)
    floor = [cosines[member == c, c].min(initial=1.0) * 0.9 for c in range(len(centroids))]
    return centroids, np.array(floor)


class LanguageModel:
    """Centroids of every language, with their idf weights."""

    def __init__(self, counts: np.ndarray, languages: list[str], centroids: int):
        self.idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1
        vectors, names = weighted(counts, self.idf), np.array(languages)
        self.languages, parts, floors = [], [], []
        for name in sorted(set(languages)):
            found, floor = cluster(vectors[names == name], centroids)
            self.languages += [name] * len(found)
            parts.append(found)
            floors.append(floor)
        self.centroids, self.floors = np.vstack(parts), np.concatenate(floors)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine and whether it is too far from its centroid."""
        counts = ngram_counts(text)
        if counts is None:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ weighted(counts, self.idf)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.floors[best])


def fit_languages(
    labelled: DataFrame, sample_rows: int = 2000, centroids: int = 4
) -> LanguageModel | None:
    """Fit on about ``sample_rows`` rows of ``labelled`` (doc_id, text, lang),
    spread evenly over the languages and chosen by a hash of the id. The n-grams
    are counted in the tasks; only the sample's counts reach the driver."""
    rows = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    chosen = stratified_sample(rows, "lang", sample_rows)

    def count(slices):
        for part in slices:
            counts = [ngram_counts(t) for t in part["text"].to_pylist()]
            kept = [(c.astype("<f4").tobytes(), lang) for c, lang in zip(counts, part["lang"].to_pylist()) if c is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in kept], pa.binary()), pa.array([x for _, x in kept], pa.string())],
                ["counts", "lang"],
            )

    sample = sorted((r["lang"], bytes(r["counts"])) for r in map_slices(chosen, count, "counts binary, lang string").collect())
    if not sample:
        return None
    counts = np.stack([np.frombuffer(c, "<f4") for _, c in sample]).astype("f8")
    return LanguageModel(counts, [lang for lang, _ in sample], centroids)


def predict_languages(df: DataFrame, model: LanguageModel | None, held_out: Column) -> DataFrame:
    """Per row of ``df``: doc_id, held_out, lang_pred, score (the cosine) and
    rejected. Only the text takes part in the prediction."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(slices):
        known = shared.value
        for part in slices:
            found = [known.predict(t or "") if known else (UNKNOWN, 0.0, True) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["held_out"],
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                    pa.array([f[2] for f in found], pa.bool_()),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "rejected"],
            )

    rows = df.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    return map_slices(rows, predict, "doc_id long, held_out boolean, lang_pred string, score double, rejected boolean")
