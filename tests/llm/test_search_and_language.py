"""Lexical search, spelling variants and language-model scores against brute force, on
small rows made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log, log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from capindex.llm import language_model, lexical_search
from capindex.llm.lexical_search import nra, ranked_search
from capindex.llm.spellings import spelling_variants

ODD = [None, "", " ", "\n\t", "é" * 3000, "..., !"]


def made_up_texts(seed: int, n: int, syllables: str = "ka lo mi tu re son da vel") -> list[str]:
    rng, parts = random.Random(seed), syllables.split()
    word = lambda: "".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3])))
    return [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(n)]


def test_search_matches_brute_force(spark):
    texts = [*made_up_texts(1, 300), *ODD]
    texts += [texts[0], texts[0].upper()]  # repeated texts tie
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    items = [(1, "ka lo lo KA miré", 5), (2, " ".join(texts[3:6]), 5), (3, None, 5), (4, "?!", 5), (5, "tu", 5), (5, "son", 5), (None, "re", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(5)
    found = ranked_search(docs, spark.createDataFrame(items, "item_id long, text string, rank int"), k=20).collect()

    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [Counter(terms(t)) for t in texts]
    n_docs, length = sum(map(bool, held)), sum(sum(h.values()) for h in held)
    df = Counter(t for h in held for t in h)
    want = {}
    for item in {i for i, *_ in items}:
        query = {t for i, text, _ in items if i == item for t in terms(text)}
        scores = []
        for (doc_id, *_), h in zip(rows, held):
            m = 50 + 50 * sum(h.values()) * n_docs // length
            w = lambda t: floor(1000 * log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(w(t) * (10**9 * h[t] // (1000 * h[t] + 20 * m)) for t in query if h[t])
            if score:
                scores.append((-score, doc_id is None, doc_id))
        want |= {(item, r): (doc_id, -s) for r, (s, _, doc_id) in enumerate(sorted(scores)[:20], 1)}
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found} == want


def test_search_stops_reading_before_the_lists_end():
    rng = np.random.default_rng(3)

    class Watched(np.ndarray):
        deepest = 0

        def __getitem__(self, key):
            if isinstance(key, slice):
                Watched.deepest = max(Watched.deepest, min(key.stop, len(self)))
            return super().__getitem__(key)

    n, lists = 50_000, []
    for _ in range(3):
        docs, impacts = rng.permutation(n), np.sort(rng.pareto(1.0, n) * 100).astype("i8")[::-1]
        docs[:20] = rng.permutation(20)
        lists.append((docs[np.sort(np.unique(docs, return_index=True)[1])], impacts))
    lists = [(docs.view(Watched), impacts[: len(docs)]) for docs, impacts in lists]
    totals = np.zeros(n)
    for docs, impacts in lists:
        totals[np.asarray(docs)] += impacts
    found, scores = nra(lists, n, 5)
    assert set(np.argsort(-totals)[:5]) <= set(found) and (totals[found] == scores).all()
    assert Watched.deepest < n / 2


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "ka")], "item_id long, text string")
    some = spark.createDataFrame([(1, "ka")], "doc_id long, text string")
    assert ranked_search(docs, items).isEmpty() and ranked_search(some, items.limit(0)).isEmpty()
    assert spelling_variants(docs).isEmpty()
    assert language_model.score_texts(docs, F.lit(False)).isEmpty()


def edits(word: str, alphabet: str) -> set[str]:
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return (
        {a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in alphabet} | {a + c + b for a, b in cut for c in alphabet}
    ) - {word}


def test_spelling_variants_match_brute_force(spark):
    texts = [*made_up_texts(2, 900, "ka lo mi tu re Sé"), *ODD, "aaaaaaaaa aaaaaaaaa aaaaaaaa aaaaaaaa"]
    texts += ["kalomitu " * 40, "kalomitx kalomitx kalomixx kalomixx " * 2]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    got = {r.word: r[1:] for r in spelling_variants(spark.createDataFrame(rows, "doc_id long, text string, form string")).select(
        "word", "n", "n_near", "form", "form_n", "root").collect()}
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            place = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run if place % 31 else run[: place % len(run)] + run[place % len(run) + 1 :]] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    letters, forms, want = "".join(set("".join(words))), {}, {}
    for word, n in words.items():
        near = [w for w in edits(word, letters) if w in words]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 10 * n else None
        want[word] = n, len(near), forms[word], words.get(forms[word])
    for word, known in want.items():
        root = word
        while forms[root]:
            root = forms[root]
        want[word] = *known, root
    assert any(forms.values()) and got == want


def test_base_scores_and_held_out_likelihood(spark):
    # Two made-up languages: context tells which words may follow.
    texts = made_up_texts(4, 500) + made_up_texts(5, 500, "bor eni gus pha ix")
    rows = [(i, t, 1) for i, t in enumerate([*texts, *ODD, "never seen WORDS", "long " * 5000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(4)
    held_out = F.col("doc_id") % 5 == 2
    got = {r.doc_id: r for r in language_model.score_texts(docs, held_out).collect()}
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for i, t, _ in rows if i % 5 != 2 for w in tokens(t))
    total = sum(counts.values())
    for i, text, _ in rows:
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens(text))
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)))
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total and got[i].score < 0
    unseen = [r for i, r in got.items() if i % 5 == 2 and i < len(texts)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_every_training_document_shapes_the_classes(spark):
    # Two made-up languages, each with rare names that three documents hold.
    texts = made_up_texts(6, 3000) + made_up_texts(7, 3000, "bor eni gus pha ix")
    rows = [(i, f"{t} {'first' if i < 3000 else 'second'}{i % 1000}") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = language_model.fit_language_model(docs, language_model.word_counts(docs))
    places = [[p for word, p in model.places.items() if word.startswith(name)] for name in ("first", "second")]
    assert [len(p) for p in places] == [1000, 1000]
    first, second = (set(model.classes[language_model.SPELLED + np.array(p)]) for p in places)
    assert not first & second


def test_subwords_stored_as_bytes_come_back():
    units, sizes = np.array([5, 70000, 131072, 1, 0, 9]), np.array([3, 1, 2])
    texts = language_model.packed(units, sizes)
    for first, place in [(0, 0), (1, 3), (2, 4)]:
        found, lengths = language_model.unpacked(texts.slice(first))
        assert found.tolist() == units[place:].tolist() and lengths.tolist() == sizes[first:].tolist()


def test_words_of_many_slices_are_counted_together(spark):
    docs = spark.range(4, numPartitions=1).select(F.repeat(F.lit("one Two two "), 400_000).alias("text"))
    got = {r.word: r.n for r in language_model.word_counts(docs).collect()}
    assert got == {"one": 1_600_000, "two": 3_200_000, language_model.END: 4}


def test_each_place_is_scored_once_with_what_precedes_it():
    sizes = np.array([1, 2, 16, 17, 63, 64, 65, 200, 112])
    classes = np.arange(sizes.sum()) % language_model.CLASSES
    before, following, places = language_model.laid_out(classes, sizes)
    scored = np.sort(places[following >= 0])
    assert (scored == np.arange(sizes.sum())).all() and (following[following >= 0] == classes[places[following >= 0]]).all()
    assert (before[:, 0] == language_model.CLASSES).sum() == len(sizes)
    # Later subwords don't change earlier chances, and gradients agree with differences.
    model = language_model.fit_attention(classes, sizes, steps=3)
    model = {name: value.astype("f8") for name, value in model.items()}
    changed = before[:4].copy()
    changed[:, 30:] = 1
    chances = [language_model.attention(model, b)[0] for b in (before[:4], changed)]
    assert np.allclose(chances[0][:, :30], chances[1][:, :30])
    loss = lambda m: -sum(language_model.attention(m, before[:4])[0][w, p, c] for w, p, c in known) / len(known)
    known = [(w, p, following[w, p]) for w, p in zip(*np.nonzero(following[:4] >= 0))]
    found = language_model.gradients(model, before[:4], following[:4])
    for name, value in model.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), value.shape)
        up, down = ({**model, name: value + d * (np.arange(value.size).reshape(value.shape) == np.ravel_multi_index(place, value.shape))} for d in (1e-5, -1e-5))
        assert found[name][place] == pytest.approx((loss(up) - loss(down)) / 2e-5, rel=1e-3)


def test_scoring_leaves_out_places_that_no_window_needs(monkeypatch):
    sizes = np.array([3] * 64 + [208] * 64)
    units = np.random.default_rng(0).integers(0, language_model.CLASSES, sizes.sum())
    model = language_model.LanguageModel({"": 1}, 1, 1)
    model.classes, model.shares = np.arange(language_model.CLASSES), np.zeros(language_model.CLASSES)
    model.weights = language_model.first_weights()
    before, following, places = language_model.laid_out(units, sizes)
    whole, _ = language_model.attention(model.weights, before)
    want = np.zeros(len(units))
    window, place = np.nonzero(following >= 0)
    want[places[window, place]] = whole[window, place, following[window, place]]
    attention, computed = language_model.attention, []

    def counted(*args):
        found = attention(*args)
        computed.append(found[0].shape[0] * found[0].shape[1])
        return found

    monkeypatch.setattr(language_model, "attention", counted)
    assert np.allclose(model.log_chances(units, sizes), want, atol=1e-4)
    # Here every window shares its block with windows that score the same places.
    assert sum(computed) == len(units)


def test_terms_are_ascii_letters_digits_and_all_beyond_ascii():
    assert lexical_search.terms_of("Ab_9-\u00c9\u00a0x\x7fy") == [b"ab", b"9", "\u00c9\u00a0x".encode(), b"y"]
