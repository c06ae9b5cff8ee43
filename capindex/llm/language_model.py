"""Language-model scores of whole texts, by causal self-attention over subwords.

Words are counted over all training documents. Those above a bounded frequency are
subwords of their own; all others are spelled in pairs of bytes, the last of which is
marked. Subwords that occur in the same kind of documents share a class. The model
predicts the class of the next subword by one head of causal self-attention, and the
counts of the whole corpus tell each subword's share of its class. The product is the
probability of the subword. That of a word is the product over its subwords, averaged
with its frequency in the corpus, so that rare words are known by more than their
spelling. The probabilities of all words that may follow add up to one at most.

Long texts are scored in windows that overlap. Each subword is scored once, in the
window that holds most of what precedes it, and at least ``OVERLAP`` subwords. Windows
of many documents run through the model together, behind a causal mask.

Counts, classes and attention weights come from every training document. Tasks sum up
which subwords occur together, and each fits the weights to its own documents. Their mean
is where the next, larger part of the documents goes on from.

Results: every document closes with an end token, so null and empty texts have that one.
Repeated rows are each scored. Without training documents the scores are those of
uniform classes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capindex.llm.texts import byte_slices, map_slices, stored

# A word is a subword of its own if it has more than one in so many tokens of the corpus,
# so there are at most so many of them.
LEXICON = 1 << 21
PAIRS = 1 << 16
SPELLED = 2 * PAIRS  # pairs of bytes within a word, then those that end one
COUNTED_ROWS = 1 << 19  # counts of words that a task adds up before it hands them on
CLASSES = 64
WIDTH = 16
WINDOW = 64
OVERLAP = 16
BATCH_WINDOWS = 64
LARGEST = 60.0  # exponents are held to this, so that their sums stay finite
DIRECTIONS = 16
MARKERS = 256  # the most frequent subwords, which tell the kind of a document
# Training documents are dealt into so many parts. Each range of parts starts from the mean
# weights of the one before, with smaller steps.
PARTS = 16
RANGES = {(0, 1): 0.03, (1, 4): 0.015, (4, PARTS): 0.0075}
TASK_TOKENS = 1 << 20  # fitted to by one task at least, if there are as many
FEW_TOKENS = 1 << 19  # smaller corpora are gone through several times
END = ""  # the end token; no word is empty


def words_of(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """The different tokens of texts, the place of each token among them, and how many
    tokens each text has, its end token included."""
    lowered = pc.ascii_lower(pc.fill_null(texts, ""))
    # Each text goes on with a space, so that its last piece is empty: the end token.
    cut = pc.ascii_split_whitespace(pc.binary_join_element_wise(lowered, "", " "))
    coded = pc.dictionary_encode(cut.flatten())
    places, sizes = coded.indices.to_numpy(), np.diff(cut.offsets.to_numpy())
    ends = np.zeros(len(places), bool)
    ends[np.cumsum(sizes) - 1] = True
    empty = pc.equal(coded.dictionary, END).to_numpy(zero_copy_only=False)
    kept = ends | ~empty[places]
    return coded.dictionary, places[kept], np.add.reduceat(kept.astype("i8"), np.cumsum(sizes) - sizes)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each token occurs in ``docs``: word and n."""

    def count(slices):
        found, rows = [], 0
        for part in slices:
            words, places, _ = words_of(part["text"])
            found.append(pa.table({"word": words, "n": np.bincount(places, minlength=len(words))}))
            rows += len(words)
            # Most words come again in the next slices, so their counts are added up first.
            if rows > COUNTED_ROWS:
                yield from merged(found)
                found, rows = [], 0
        if found:
            yield from merged(found)

    def merged(found):
        total = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
        return total.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    counts = map_slices(docs.select("text"), count, "word string, n long")
    return counts.filter("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def spell(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Words as pairs of bytes, one word after another, and each word's number of pairs.
    An odd last byte is paired with zero."""
    words = pa.concat_arrays([words])
    offsets = np.frombuffer(words.buffers()[1], "<i4")[words.offset : words.offset + len(words) + 1].astype("i8")
    data = np.append(np.frombuffer(words.buffers()[2] or b"", "u1"), 0).astype("i8")
    sizes = np.diff(offsets)
    pairs = (sizes + 1) // 2
    ends = np.cumsum(pairs)
    first = np.repeat(offsets[:-1] - 2 * (ends - pairs), pairs) + 2 * np.arange(ends[-1] if len(ends) else 0)
    whole = first + 1 < np.repeat(offsets[1:], pairs)
    units = data[first] * 256 + np.where(whole, data[np.minimum(first + 1, len(data) - 1)], 0)
    units[ends[pairs > 0] - 1] += PAIRS
    return units, pairs


def held(values: np.ndarray) -> np.ndarray:
    """Exponents held to ``LARGEST``, in place."""
    if max(values.max(), -values.min()) > LARGEST:
        np.clip(values, -LARGEST, LARGEST, out=values)
    return values


def logits_of(
    model: dict[str, np.ndarray], classes: np.ndarray, first: int = 0, chosen: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, dict]:
    """Logits of the next class, a row for each place of windows of classes from place
    ``first`` on or for the ``chosen`` ones of these, and what the gradient needs.

    Query and key weights are multiplied once, as are value and output weights, so that
    no place needs a query, key and value of its own."""
    length = classes.shape[1]
    x = model["embed"].take(classes, axis=0)
    x += model["place"][:length]
    x_one = np.concatenate([x, np.ones_like(x[..., :1])], axis=2)
    across = np.ascontiguousarray(x_one.transpose(0, 2, 1))
    compare = model["query"] @ model["key"].T * x.dtype.type(1 / sqrt(WIDTH))
    asked = (x.reshape(-1, WIDTH) @ compare).reshape(x.shape)[:, first:]
    weights = held(asked @ across[:, :WIDTH])
    np.exp(weights, out=weights)
    weights *= np.tri(length - first, length, first, dtype=x.dtype)
    mixed = weights @ x_one
    total = mixed[..., WIDTH:]
    mixed = mixed[..., :WIDTH] / total
    state = np.concatenate([x[:, first:], mixed, x_one[:, first:, WIDTH:]], axis=2)
    state = state.reshape(-1, state.shape[2])[chosen]
    out = np.concatenate([model["out"][:WIDTH], model["value"] @ model["out"][WIDTH:], model["bias"][None]])
    kept = {"x": x, "across": across, "compare": compare, "asked": asked, "weights": weights, "total": total}
    return held(state @ out), kept | {"mixed": mixed, "state": state, "out": out}


def attention(model: dict[str, np.ndarray], classes: np.ndarray, first: int = 0) -> tuple[np.ndarray, dict]:
    """Log-probabilities of the next class at each place of windows of classes from place
    ``first`` on, and what ``logits_of`` keeps."""
    logits, kept = logits_of(model, classes, first)
    logits -= np.log(np.exp(logits) @ np.ones((CLASSES, 1), logits.dtype))
    return logits.reshape(len(classes), -1, CLASSES), kept


def gradients(model: dict[str, np.ndarray], classes: np.ndarray, following: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean negative log-likelihood of the classes that follow; places
    with a negative class don't count."""
    counted = np.flatnonzero(following >= 0)
    error, kept = logits_of(model, classes, chosen=counted)
    x, weights, asked, out = kept["x"], kept["weights"], kept["asked"], kept["out"]
    flat = lambda a: a.reshape(-1, a.shape[-1])
    share = x.dtype.type(1 / max(1, len(counted)))
    np.exp(error, out=error)
    error *= share / (error @ np.ones((CLASSES, 1), x.dtype))
    error[np.arange(len(counted)), following.ravel()[counted]] -= share
    d_out = kept["state"].T @ error
    d_mixer = d_out[WIDTH:-1]
    grads = {"out": np.concatenate([d_out[:WIDTH], model["value"].T @ d_mixer]), "bias": d_out[-1]}
    grads["value"] = d_mixer @ model["out"][WIDTH:].T
    d_state = np.zeros((classes.size, 2 * WIDTH), x.dtype)
    d_state[counted] = error @ out[:-1].T
    d_state = d_state.reshape(*classes.shape, -1)
    d_x, d_mixed = d_state[..., :WIDTH], d_state[..., WIDTH:] / kept["total"]
    level = (d_mixed * kept["mixed"]) @ np.full((WIDTH, 1), -1, x.dtype)
    d_scores = np.concatenate([d_mixed, level], axis=2) @ kept["across"]
    d_scores *= weights
    d_asked = flat(d_scores @ x)
    d_x = d_x + d_scores.transpose(0, 2, 1) @ asked
    d_x += weights.transpose(0, 2, 1) @ d_mixed
    d_x += (d_asked @ kept["compare"].T).reshape(x.shape)
    d_compare = flat(x).T @ d_asked * x.dtype.type(1 / sqrt(WIDTH))
    grads["query"], grads["key"] = d_compare @ model["key"], d_compare.T @ model["query"]
    grads["place"] = np.zeros_like(model["place"])
    grads["place"][: classes.shape[1]] = d_x.sum(axis=0)
    entries = classes[..., None] * WIDTH + np.arange(WIDTH)
    grads["embed"] = np.bincount(entries.ravel(), d_x.ravel(), model["embed"].size).reshape(-1, WIDTH).astype(x.dtype)
    return grads


def windows_of(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over documents of ``sizes`` subwords laid end to end: the place where each
    begins, and from where on it scores. Each place is scored in exactly one window."""
    step = WINDOW - OVERLAP
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.cumsum(sizes) - sizes, counts) + within * step, np.where(within > 0, OVERLAP, 0)


def laid_out(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window: the classes before each place, the classes to predict (-1 where none is
    scored), and the places. A document begins after the class ``CLASSES``."""
    starts, first = windows_of(sizes)
    ends = np.repeat(np.cumsum(sizes), np.maximum(1, -(-(sizes - OVERLAP) // (WINDOW - OVERLAP))))
    classes = classes.astype("i4")
    before = np.concatenate([classes[:1], classes[:-1]])
    before[0] = CLASSES
    before[np.cumsum(sizes)[:-1]] = CLASSES
    within = np.arange(WINDOW)
    scored = (within < (ends - starts)[:, None]) & (within >= first[:, None])
    # The last windows may reach beyond the last place.
    cut = lambda values: np.lib.stride_tricks.sliding_window_view(np.pad(values, (0, WINDOW), "edge"), WINDOW)[starts]
    return cut(before), np.where(scored, cut(classes), np.int32(-1)), cut(np.arange(len(classes), dtype="i4"))


class Adam:
    """Weights of the model, and how they have moved so far."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.rate, self.steps = rate, 0
        # All weights lie in one array, of which each is a view.
        self.flat = np.concatenate([value.ravel() for value in weights.values()])
        parts = np.split(self.flat, np.cumsum([value.size for value in weights.values()])[:-1])
        self.weights = {name: part.reshape(value.shape) for (name, value), part in zip(weights.items(), parts)}
        self.slope, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)

    def step(self, before: np.ndarray, following: np.ndarray) -> None:
        self.steps += 1
        rate = self.rate / sqrt(1 + self.steps / 100)
        found = gradients(self.weights, before, following)
        gradient = np.concatenate([found[name].ravel() for name in self.weights])
        self.slope = 0.9 * self.slope + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        slope, square = self.slope / (1 - 0.9**self.steps), self.square / (1 - 0.99**self.steps)
        self.flat -= rate * slope / (np.sqrt(square) + 1e-8)


def first_weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    shapes = {"embed": (CLASSES + 1, WIDTH), "place": (WINDOW, WIDTH), "out": (2 * WIDTH, CLASSES), "bias": (CLASSES,)}
    shapes |= dict.fromkeys(("query", "key", "value"), (WIDTH, WIDTH))
    return {name: (rng.normal(size=shape) * (0.0 if name == "bias" else 0.3)).astype("f4") for name, shape in shapes.items()}


def fit_attention(
    classes: np.ndarray, sizes: np.ndarray, steps: int | None = None, fit: Adam | None = None, passes: int = 1, batch: int = 32
) -> dict[str, np.ndarray]:
    """Weights after Adam steps over all windows in random order, ``passes`` times, or
    after the first ``steps``. With ``fit``, they go on from there."""
    fit = fit or Adam(first_weights(), 0.03)
    before, following, _ = laid_out(classes, sizes)
    rng = np.random.default_rng(fit.steps)
    order = np.concatenate([rng.permutation(len(before)) for _ in range(passes)])
    for start in range(0, len(order), batch)[:steps]:
        chosen = order[start : start + batch]
        fit.step(before[chosen], following[chosen])
    return fit.weights


def packed(units: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """The subwords of each text as 32-bit integers in one run of bytes, which Spark stores
    and hands on whole, not number by number."""
    offsets = np.concatenate([[0], np.cumsum(4 * sizes)]).astype("i4")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(units.astype("<i4"))])


def unpacked(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Subwords end to end, and each text's number of them."""
    offsets = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset : texts.offset + len(texts) + 1]
    units = np.frombuffer(texts.buffers()[2], "<i4", (offsets[-1] - offsets[0]) // 4, offsets[0])
    return units.astype("i8"), np.diff(offsets).astype("i8") // 4


def summed(texts: DataFrame, work: Callable[[Iterator[tuple[np.ndarray, np.ndarray]]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of the tables, ``DIRECTIONS`` wide, that ``work`` makes of
    its task's ``texts``. These come in slices: subwords end to end and each text's
    number of them."""
    names = [f"v{i}" for i in range(DIRECTIONS)]

    def table(batches):
        total = work(unpacked(part["units"]) for part in byte_slices(batches, "units"))
        used = np.flatnonzero(total.any(axis=1))
        # The first row tells how many there are.
        places, values = np.append(-1, used), np.concatenate([np.full((1, DIRECTIONS), 0.0), total[used]])
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.full(len(places), len(total))), *map(pa.array, values.T.copy())], ["place", "rows", *names])

    tables = texts.select("units").mapInArrow(table, "place long, rows long, " + ", ".join(f"{n} double" for n in names))
    found = tables.groupBy("place").agg(F.max("rows").alias("rows"), *[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros(((pc.max(found["rows"]).as_py() or 0) + 1, DIRECTIONS))
    total[found["place"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    return total[:-1]


def classes_of(texts: DataFrame, counts: np.ndarray) -> np.ndarray:
    """A class for each subword, from the documents it occurs in.

    The main directions in which documents differ by their most frequent subwords give
    each document a direction, and so each subword the mean of its documents. The nearest
    of ``CLASSES`` centres is its class."""
    frequent = np.argsort(-counts, kind="stable")
    marker = np.full(len(counts), MARKERS)
    marker[frequent[:MARKERS]] = np.arange(MARKERS)

    def marked(units, sizes):
        docs = np.repeat(np.arange(len(sizes)), sizes)
        found = np.log1p(np.bincount(docs * (MARKERS + 1) + marker[units], minlength=len(sizes) * (MARKERS + 1)))
        found = found.reshape(len(sizes), -1)[:, :MARKERS].astype("f4")
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12), docs

    def together(slices):
        total = np.zeros((MARKERS, MARKERS))
        for units, sizes in slices:
            found, _ = marked(units, sizes)
            total += found.T @ found
        return total.reshape(-1, DIRECTIONS)

    values, directions = np.linalg.eigh(summed(texts, together).reshape(MARKERS, MARKERS))
    directions = (directions / np.sqrt(np.maximum(values, 1e-6 * values[-1])))[:, -DIRECTIONS:]

    def towards(slices):
        total = np.zeros((DIRECTIONS, len(counts)))
        for units, sizes in slices:
            found, docs = marked(units, sizes)
            for row, direction in zip(total, (found @ directions).T):
                row += np.bincount(units, direction[docs], len(counts))
        return total.T

    vectors = summed(texts, towards)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    frequent = frequent[: min(4000, np.count_nonzero(counts))]
    centres = vectors[np.random.default_rng(0).permutation(frequent)[:CLASSES]]
    for _ in range(8):
        member = (vectors[frequent] @ centres.T).argmax(axis=1)
        weight = np.sqrt(counts[frequent])[:, None]
        sums = np.stack([(vectors[frequent] * weight)[member == c].sum(axis=0) for c in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return np.where(counts > 0, (vectors @ centres.T).argmax(axis=1), member[0])


def attention_weights(texts: DataFrame, classes: np.ndarray, tokens: int) -> dict[str, np.ndarray]:
    """Weights of the model, fitted to all ``texts`` (part, units) of so many ``tokens``."""
    weights = first_weights()
    passes = max(1, FEW_TOKENS // tokens)
    for (first, end), rate in RANGES.items():

        def fitted(slices, weights=weights, rate=rate):
            fit, windows = Adam(weights, rate), 0
            for units, sizes in slices:
                fit_attention(classes[units], sizes, fit=fit, passes=passes)
                windows += len(windows_of(sizes)[0])
            # The last row holds the number of windows, by which tasks count in the mean.
            flat = np.concatenate([*(w.ravel() for w in fit.weights.values()), np.ones(DIRECTIONS)])
            return windows * flat.reshape(-1, DIRECTIONS)

        tasks = max(1, tokens * (end - first) // PARTS // TASK_TOKENS)
        chosen = texts.filter((F.col("part") >= first) & (F.col("part") < end)).coalesce(tasks)
        total = summed(chosen, fitted)
        if total.any():
            ends = np.cumsum([w.size for w in weights.values()])
            means = np.split(total.ravel() / total[-1, 0], ends)
            weights = {name: mean.reshape(w.shape).astype("f4") for (name, w), mean in zip(weights.items(), means)}
    return weights


class LanguageModel:
    """The words that are subwords of their own with their counts, the class and the
    share of each subword, and the attention weights."""

    def __init__(self, lexicon: dict[str, int], tokens: int, different: int):
        self.places = {word: i for i, word in enumerate(lexicon)}
        self.words = pa.array(list(lexicon), pa.string())
        # The last entry stands for every other word.
        self.counts = np.array([*lexicon.values(), 0], "i8")
        self.tokens, self.different = tokens, different
        self.classes = np.zeros(SPELLED + len(lexicon), "i8")

    def subwords(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray, np.ndarray, np.ndarray, np.ndarray]:
        """The subwords of texts and each token's number of them, then the texts' tokens
        as ``words_of`` gives them and each different token's place in the lexicon."""
        words, tokens, sizes = words_of(texts)
        unknown = len(self.places)
        known = pc.fill_null(pc.index_in(words, value_set=self.words), unknown).to_numpy().astype("i8")
        rare = np.flatnonzero(known == unknown)
        spelled, pairs = spell(words.take(pa.array(rare)))
        starts, counts = SPELLED + known, np.ones(len(words), "i8")
        # Subwords of all different tokens: the spelled ones, then one for each other.
        units = np.concatenate([spelled, starts])
        starts = len(spelled) + np.arange(len(words))
        starts[rare], counts[rare] = np.cumsum(pairs) - pairs, pairs
        n = counts[tokens]
        ends = np.cumsum(n)
        flat = units[np.repeat(starts[tokens] - (ends - n), n) + np.arange(ends[-1])]
        return flat, n, words, tokens, sizes, known

    def log_chances(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log-probability of each subword. Texts lie end to end; ``sizes`` are
        their numbers of subwords."""
        classes = self.classes[units]
        before, following, places = laid_out(classes, sizes)
        found = self.shares[units].astype("f8")
        # Windows that score alike run together, without the places that none of them needs.
        scored = following >= 0
        first, end = scored.argmax(axis=1), WINDOW - scored[:, ::-1].argmax(axis=1)
        order = np.lexsort((end, first))
        for i in range(0, len(order), BATCH_WINDOWS):
            part = order[i : i + BATCH_WINDOWS]
            start, stop = first[part].min(), end[part].max()
            log_chance, _ = attention(self.weights, before[part, :stop], start)
            window, place = np.nonzero(scored[part, start:stop])
            rows, columns = part[window], start + place
            found[places[rows, columns]] += log_chance[window, place, following[rows, columns]]
        return found


def fit_language_model(docs: DataFrame, counts: DataFrame) -> LanguageModel:
    """Fit to all training documents ``docs`` (doc_id, text), whose ``word_counts`` are
    ``counts``."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("different")).first()
    is_subword = (F.col("n") > totals["tokens"] / LEXICON) | (F.col("word") == END)
    lexicon = {END: 0} | {r["word"]: r["n"] for r in counts.filter(is_subword).orderBy("word").collect()}
    model = LanguageModel(lexicon, totals["tokens"], totals["different"])

    def count_pairs(batches):
        total = np.zeros(SPELLED, "i8")
        for batch in batches:
            units, pairs = spell(batch["word"])
            total += np.bincount(units, np.repeat(batch["n"].to_numpy(), pairs), SPELLED).astype("i8")
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["unit", "n"])

    # At most SPELLED rows.
    spelled = counts.filter(~is_subword).mapInArrow(count_pairs, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n"))
    unit_counts = np.concatenate([np.zeros(SPELLED), model.counts[:-1]])
    for row in spelled.collect():
        unit_counts[row["unit"]] = row["n"]

    def cut(slices):
        for part in slices:
            units, counts, _, _, sizes, _ = model.subwords(part["text"])
            texts = packed(units, np.add.reduceat(counts, np.cumsum(sizes) - sizes))
            yield pa.RecordBatch.from_arrays([part["part"], texts], ["part", "units"])

    if model.tokens:
        part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PARTS)).alias("part")
        texts = stored(map_slices(docs.select(part, "text"), cut, "part long, units binary"), "lm_units")
        model.classes = classes_of(texts, unit_counts)
        model.weights = attention_weights(texts, model.classes, model.tokens)
    else:
        weights = first_weights()
        model.weights = weights | {"out": np.zeros_like(weights["out"])}
    smoothed = unit_counts + 0.01
    model.shares = np.log(smoothed / np.bincount(model.classes, smoothed, CLASSES)[model.classes]).astype("f4")
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known (tokens
    that occur in training), train_tokens, base_score (log10 probability by the counts
    alone, one added to each) and score (that of the model). Rows that are ``held_out``
    take no part in training."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    training = rows.filter(~F.col("held_out"))
    counts = stored(word_counts(training), "lm_counts")
    model = fit_language_model(training, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    total = float(model.tokens + model.different + 1)

    def score(slices):
        model = shared.value
        for part in slices:
            units, counts, words, tokens, sizes, known = model.subwords(part["text"])
            starts, firsts = np.cumsum(sizes) - sizes, np.cumsum(counts) - counts
            per_text = lambda values: np.add.reduceat(values, starts)
            chance = np.exp(np.add.reduceat(model.log_chances(units, per_text(counts)), firsts))
            in_lexicon = (known < len(model.places))[tokens]
            base = (model.counts[known] + 1.0)[tokens] / total
            # Other words are looked up among all counts later.
            rare = [words.take(pa.array(tokens[~in_lexicon])), pa.array(chance[~in_lexicon])]
            offsets = np.concatenate([[0], np.cumsum(per_text((~in_lexicon).astype("i8")))]).astype("i4")
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"],
                    part["held_out"],
                    pa.array(sizes),
                    pa.array(per_text((model.counts[known] > 0).astype("i8")[tokens])),
                    pa.array(per_text(np.where(in_lexicon, np.log10(base), 0.0))),
                    pa.array(per_text(np.where(in_lexicon, np.log10(0.5 * chance + 0.5 * base), 0.0))),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(rare, ["word", "chance"])),
                ],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<word:string,chance:double>>"
    )
    scored = stored(map_slices(rows, score, schema).withColumn("row", F.monotonically_increasing_id()), "lm_scores")
    rare = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    base = (F.coalesce("n", F.lit(0)) + 1) / F.lit(total)
    found = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(base)).alias("rare_base"),
        F.sum(F.log10(0.5 * F.col("chance") + 0.5 * base)).alias("rare_score"),
    )
    with_rare = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        with_rare("n_known", "rare_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        with_rare("base_score", "rare_base"),
        with_rare("score", "rare_score"),
    )
