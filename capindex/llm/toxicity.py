"""Toxic spans by a linear-chain conditional random field, and document scores.

Labels mark documents, not words, so the words are labelled first: a word, or
words with the same beginning, that follow many different words in toxic documents
and hardly any in clean ones are toxic. Counting different preceding words keeps
copies of one document from labelling its every word. A two-state field then
learns from these labelled tokens how words, their beginnings and endings, and the
neighbouring state speak for toxicity.

The forward-backward algorithm gives each word's probability of being toxic.
Their sum over a document is turned into its score by a logistic curve fitted to
the labelled documents. Chains are cut every ``CHAIN`` words, so long texts are
scored whole in bounded memory.

Fitting uses a bounded sample of labelled documents, scoring only the text.

Results: null and empty texts get the score of a text without toxic words.
Repeated rows are each scored. Without labels of both kinds every score is 0.
"""

from __future__ import annotations

import itertools
import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capindex.llm.texts import byte_slices, map_slices, stratified_sample

WORD = re.compile(r"\w+")
CHAIN = 64
WEIGHTS = 1 << 18
BLOCK = 1024  # chains scored at once
# Words below this probability add nothing to a document's sum: the small
# probabilities of a long clean text would otherwise add up.
LEAST_PROBABILITY = 0.2
THRESHOLD = 0.3  # least score of a toxic document


def features(word: str) -> list[str]:
    return [word, "^" + word[:4], "$" + word[-3:]]


def feature_places(word: str) -> list[int]:
    return [crc32(f.encode("utf-8", "surrogatepass")) % WEIGHTS for f in features(word)]


def forward_backward(evidence: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of chains: the probability that each word is toxic, and that of
    each pair of neighbouring states, summed over the chains.

    ``evidence`` is the log-odds of the toxic state by chain and place; ``moves``
    the log-weights of going from one state to another."""
    n, length = evidence.shape
    emit = np.stack([np.ones_like(evidence), np.exp(np.clip(evidence, -30, 30))], axis=2)
    step = np.exp(moves)
    ahead, behind = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] * step[0]
    for t in range(length):
        if t:
            ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        behind[:, t] = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
        behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
    both = ahead * behind
    pairs = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(2, 3), keepdims=True), 1e-300)
    return both[..., 1] / both.sum(axis=2), pairs.sum(axis=(0, 1))


def train_field(chains: list[list[str]], toxic: set[str], rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and moves by maximum likelihood, by gradient steps
    with a penalty on large weights."""
    places = np.zeros((len(chains), CHAIN, 3), "i8")
    labels = np.zeros((len(chains), CHAIN))
    there = np.zeros((len(chains), CHAIN), bool)
    known: dict[str, tuple[list[int], bool]] = {}
    for i, chain in enumerate(chains):
        for t, word in enumerate(chain):
            if word not in known:
                known[word] = feature_places(word), not toxic.isdisjoint(features(word))
            places[i, t], labels[i, t] = known[word]
            there[i, t] = True
    used, places = np.unique(places, return_inverse=True)
    places = places.reshape(len(chains), CHAIN, 3)
    weights, moves = np.full(len(used), -1.0), np.zeros((2, 2))
    states = labels.astype("i8")
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (states[:, :-1], states[:, 1:]), 1.0)
    slope, square = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, rounds + 1):
        evidence = np.where(there, weights[places].sum(axis=2), -30.0)
        chance, pairs = forward_backward(evidence, moves)
        error = np.where(there, chance - labels, 0.0)
        gradients = [
            np.bincount(places.ravel(), np.repeat(error.ravel(), 3), len(used)) + 0.01 * weights,
            pairs - seen_moves + 0.01 * moves,
        ]
        for k, (value, gradient) in enumerate(zip((weights, moves), gradients)):
            slope[k] = 0.9 * slope[k] + 0.1 * gradient
            square[k] = 0.99 * square[k] + 0.01 * gradient**2
            value -= 0.3 * (slope[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    # A feature the sample lacks speaks for an ordinary word, as all did at first.
    table = np.full(WEIGHTS, -1.0)
    table[used] = weights
    return table, moves


class ToxicityModel:
    """Field weights and the curve from summed probabilities to scores."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        self.curve = (0.0, 1.0)

    def probabilities(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, each word's probability of being toxic."""
        # Words are numbered as they come up, so that of each text only numbers stay.
        numbers: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        words = [np.array([numbers[w] for w in WORD.findall(text.lower())], "i4") for text in texts]
        places = np.fromiter(itertools.chain.from_iterable(map(feature_places, numbers)), "i4", 3 * len(numbers))
        known = self.weights[places].reshape(-1, 3).sum(axis=1)
        # Every text starts a new chain.
        chains = [-(-len(w) // CHAIN) for w in words]
        starts = np.cumsum([0, *chains]) * CHAIN
        chance = np.full((sum(chains), CHAIN), -30.0)
        flat = chance.reshape(-1)
        for start, found in zip(starts, words):
            flat[start : start + len(found)] = known[found]
        for at in range(0, len(chance), BLOCK):
            chance[at : at + BLOCK] = forward_backward(chance[at : at + BLOCK], self.moves)[0]
        return [flat[s : s + len(w)] for s, w in zip(starts, words)]

    def score(self, total: np.ndarray) -> np.ndarray:
        base, slope = self.curve
        return 1 / (1 + np.exp(-(base + slope * np.log(total + 0.05))))


def summed(chance: np.ndarray) -> float:
    return float(chance[chance >= LEAST_PROBABILITY].sum())


def toxic_features(sample: DataFrame, least_contexts: int = 8, least_ratio: float = 15.0) -> set[str]:
    """Words and beginnings that follow many different words in toxic documents,
    relative to clean ones."""

    def contexts(slices):
        for part in slices:
            for label in (0, 1):
                texts = [t for t, x in zip(part["text"].to_pylist(), part["toxic"].to_pylist()) if x == label]
                found = set()
                for text in texts:
                    words = WORD.findall(text.lower())
                    for before, word in zip(["", *words], words):
                        found.update((feature, before) for feature in features(word)[:2])
                names, before = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.string()), pa.array(before, pa.string()), pa.array([label] * len(names), pa.int32())],
                    ["feature", "before", "toxic"],
                )

    different = map_slices(sample, contexts, "feature string, before string, toxic int").distinct()
    totals = {r["toxic"]: r["count"] for r in different.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return set()
    count = lambda label: F.count_if(F.col("toxic") == label)
    rate = (count(1) / totals[1]) / ((count(0) + 0.5) / totals[0])
    marked = different.groupBy("feature").agg(count(1).alias("n"), rate.alias("rate"))
    kept = marked.filter((F.col("n") >= least_contexts) & (F.col("rate") >= least_ratio))
    return {r["feature"] for r in kept.select("feature").collect()}


def by_hash(chains: list[list[str]]) -> list[list[str]]:
    """Chains in an order that doesn't depend on their place in the document."""
    return sorted(chains, key=lambda chain: crc32(" ".join(chain).encode("utf-8", "surrogatepass")))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 2500, chains_per_label: int = 1
) -> ToxicityModel | None:
    """Fit on about ``sample_rows`` labelled documents, half of them toxic where
    there are enough. ``labels`` holds doc_id and toxic (0 or 1); a document with
    both labels counts as toxic.

    Which words are toxic is learned from the whole texts. The field trains on
    ``chains_per_label`` chains with toxic words and as many of all chains of each
    document, drawn by a hash from its whole text."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = stratified_sample(known, "toxic", sample_rows)
    # The sample's size is bounded, so it is small enough to broadcast.
    sample = docs.filter("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    toxic = toxic_features(sample)
    if not toxic:
        return None

    def cut(slices):
        for part in slices:
            rows = []
            for text in part["text"].to_pylist():
                words = WORD.findall(text.lower())
                chains = [words[i : i + CHAIN] for i in range(0, len(words), CHAIN)]
                marked = [c for c in chains if any(not toxic.isdisjoint(features(w)) for w in c)]
                rows += [*by_hash(marked)[:chains_per_label], *by_hash(chains)[:chains_per_label]]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["words"])

    chains = sorted(r["words"] for r in map_slices(sample, cut, "words array<string>").collect())
    model = ToxicityModel(*train_field(chains, toxic))

    def total(slices):
        for part in slices:
            sums = [summed(c) for c in model.probabilities(part["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.float64()), part["toxic"]], ["total", "toxic"])

    rows = map_slices(sample, total, "total double, toxic int").collect()
    x, y = np.log(np.array([r["total"] for r in rows]) + 0.05), np.array([r["toxic"] for r in rows], float)
    model.curve = fit_curve(x, y)
    return model


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ beta))
        curvature = design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        beta += np.linalg.solve(curvature, design.T @ (y - p) - 0.1 * beta)
    return float(beta[0]), float(beta[1])


def without_toxic(df: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` whose text scores below ``threshold``. Python gets only
    the texts and returns only their scores."""
    if not model:
        return df
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in byte_slices(pa.record_batch([texts], ["text"]) for texts in batches):
            chances = shared.value.probabilities([t or "" for t in part["text"].to_pylist()])
            yield pa.array(shared.value.score(np.array([summed(c) for c in chances])))

    return df.filter(score("text") < threshold)


def score_toxicity(
    df: DataFrame, model: ToxicityModel | None, held_out: Column, threshold: float = THRESHOLD
) -> DataFrame:
    """Per row of ``df``: doc_id, held_out, score, predicted, and the toxic words'
    places in the text as (start, end) in characters, end exclusive."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(slices):
        known = shared.value
        for part in slices:
            texts = [t or "" for t in part["text"].to_pylist()]
            chances = known.probabilities(texts) if known else [np.zeros(0)] * len(texts)
            scores = known.score(np.array([summed(c) for c in chances])) if known else np.zeros(len(texts))
            places = [
                [{"start": m.start(), "end": m.end()} for m, p in zip(WORD.finditer(text), chance) if p >= 0.5]
                if (chance >= 0.5).any()
                else []
                for text, chance in zip(texts, chances)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["held_out"],
                    pa.array(scores, pa.float64()),
                    pa.array((scores >= threshold).astype("i4"), pa.int32()),
                    pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                ["doc_id", "held_out", "score", "predicted", "toxic_spans"],
            )

    rows = df.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text")
    return map_slices(
        rows,
        score,
        "doc_id long, held_out boolean, score double, predicted int, toxic_spans array<struct<start:int,end:int>>",
    )
