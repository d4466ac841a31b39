"""Language of every word and document, by a linear-chain conditional random field.

A word's score for a language comes from its affixes, its letter triples and the
word itself as a lexicon entry, with learned weights. Learned transitions
say how likely the language changes from one word to the next. Both are trained
together on labelled texts strung into one another, so that changes of language
occur. Forward-backward then gives each word's probability of each language in its
context, so code-switched texts come out word by word. A document's language is
the one with most of its words.

Texts are read whole. A text that is null or has no letter is ``und`` with score 0.
Without any labelled text every document is ``und``. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters, and signs such as superscript digits that may stand among them.
WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
WEIGHT_ROWS = 1 << 15
#: Words are taken through forward-backward in columns of this many, side by side.
COLUMN = 256
RUNS = "array<struct<first_word: int, words: int, lang: string>>"
FOUND = f"struct<lang_pred: string, score: double, runs: {RUNS}>"


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: feature row by language; ``change``: transition scores; ``start``: scores of a first word."""

    languages: list[str]
    weights: np.ndarray
    change: np.ndarray
    start: np.ndarray


def has_letter(word: str) -> bool:
    return word.isalpha() or any(map(str.isalpha, word))


def words_of(text: str, start: int = 0, end: int | None = None) -> list[str]:
    """The words of a lower-case ``text``, or of a part of it."""
    return list(filter(has_letter, WORD.findall(text, start, len(text) if end is None else end)))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weight rows of the words' letter triples, where each word's triples begin, and five more rows for each word.

    The five are its first and last four and five bytes, a mark for its ends included, and the word itself.
    """
    data = np.frombuffer(f"<{'><'.join(words)}>".encode(), np.uint8).astype(np.uint64)
    begin = np.flatnonzero(data == ord("<"))
    end = np.append(begin[1:], len(data))

    def rows(kind: int, parts: list[np.ndarray]) -> np.ndarray:
        code = np.uint64(kind << 40) + sum(part << np.uint64(8 * place) for place, part in enumerate(parts))
        return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(49)).astype(np.int64) % WEIGHT_ROWS

    inside = np.ones(len(data), bool)
    inside[end - 1] = inside[end - 2] = False
    triples = rows(0, [data[:-2], data[1:-1], data[2:]])[inside[:-2]]
    head = [np.where(begin + at < end, data[np.minimum(begin + at, end - 1)], 0) for at in range(5)]
    tail = [np.where(end - 1 - at >= begin, data[np.maximum(end - 1 - at, begin)], 0) for at in range(5)]
    itself = np.fromiter((crc32(word.encode()) for word in words), np.uint64, len(words))
    others = [rows(1, head[:4]), rows(2, tail[:4]), rows(3, head), rows(4, tail), rows(5, [itself])]
    return triples, begin - 2 * np.arange(len(begin)), np.stack(others, axis=1)


class WordScores(dict):
    """Row numbers of words in ``table``, their scores by language; at most ``keep`` scores are remembered."""

    def __init__(self, model: LanguageModel, keep: int = 1_200_000):
        super().__init__()
        self.model, self.keep = model, keep // max(len(model.languages), 1)
        self.table = np.empty((0, len(model.languages)))

    def of(self, words: list[str]) -> np.ndarray:
        new = [word for word in dict.fromkeys(words) if word not in self]
        if new:
            if len(self) + len(new) > self.keep:
                self.clear()
                self.table, new = self.table[:0], list(dict.fromkeys(words))
            triples, begin, others = word_features(new)
            weights = self.model.weights
            scores = np.add.reduceat(weights[triples], begin, axis=0) + weights[others].sum(axis=1)
            self.update(zip(new, range(len(self.table), len(self.table) + len(new)), strict=True))
            self.table = np.concatenate((self.table, scores))
        return self.table[np.fromiter(map(self.__getitem__, words), np.int64, len(words))]


def word_probabilities(scores: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray,
                       enter: np.ndarray | None = None, leave: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over all words at once; ``first`` marks words that begin a document.

    The words stand in columns. One pass gives the effect of every whole column, these effects give
    the state at each column's ends, and two more passes fill in the words between.

    A long document may come in stretches of whole columns: ``enter`` is the state that the stretch before
    ends with, ``leave`` the one that the stretch after begins with. Both are also returned for this one.
    """
    n, k = scores.shape
    columns = -(-n // COLUMN)
    emit = np.ones((columns * COLUMN, k))
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit = emit.reshape(columns, COLUMN, k)
    begins = np.zeros(columns * COLUMN, bool)
    begins[:n], begins[n:] = first, True
    begins = begins.reshape(columns, COLUMN)
    moves, begin = np.exp(change - change.max()), np.exp(start - start.max())

    def even(x: np.ndarray, axes: int = 1) -> np.ndarray:
        return x / x.sum(axis=tuple(range(-axes, 0)), keepdims=True)

    def onward(state: np.ndarray, t: int) -> np.ndarray:
        moved, anew = state @ moves, begins[:, t]
        moved[anew] = state[anew].sum(axis=-1, keepdims=True) * begin
        return moved * emit[:, t].reshape(columns, *[1] * (state.ndim - 2), k)

    whole = np.broadcast_to(np.eye(k), (columns, k, k))
    for t in range(COLUMN):
        whole = even(onward(whole, t), 2)
    into, out = np.ones((columns, k)), np.ones((columns, k))
    into[0] = 1 if enter is None else enter
    out[-1] = 1 if leave is None else leave
    for c in range(1, columns):
        into[c] = even(into[c - 1] @ whole[c - 1])
        out[-1 - c] = even(whole[-c] @ out[-c])
    chances, state = np.empty((columns, COLUMN, k)), into
    for t in range(COLUMN):
        state = chances[:, t] = even(onward(state, t))
    last, state = state[-1].copy(), out
    for t in range(COLUMN - 1, -1, -1):
        chances[:, t] *= state
        ahead, anew = state * emit[:, t], begins[:, t]
        state = ahead @ moves.T
        state[anew] = (ahead[anew] @ begin)[:, None]
        state = even(state)
    return even(chances.reshape(-1, k)[:n]), last, state[0]


def pair_expectations(scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities and summed transition probabilities of equally long sequences (sequence, word, language)."""
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(change)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0]
    for t in range(1, emit.shape[1]):
        forward[:, t] = (forward[:, t - 1] @ moves) * emit[:, t]
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    for t in range(emit.shape[1] - 2, -1, -1):
        backward[:, t] = (backward[:, t + 1] * emit[:, t + 1]) @ moves.T
        backward[:, t] /= backward[:, t].sum(axis=1, keepdims=True)
    words = forward * backward
    pairs = forward[:, :-1, :, None] * moves * (emit * backward)[:, 1:, None, :]
    return words / words.sum(axis=2, keepdims=True), (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def fit_chain(texts: list[tuple[str, str]], steps: int = 30, sequence_words: int = 32) -> LanguageModel:
    """Maximise the likelihood of the labels of (text, language) pairs by adaptive gradient steps.

    Texts are cut into stretches of at most half a sequence, shuffled and strung together, each word
    with its own label, so most sequences change their language. Every word is used, also of texts that
    have only one; the first words fill up the last sequence. Languages without any word are left out.
    """
    half = sequence_words // 2
    stretches = [(words[at:at + half], language) for text, language in texts
                 for words in [words_of(text.lower())] for at in range(0, len(words), half)]
    languages = sorted({language for _, language in stretches})
    k = len(languages)
    weights, change = np.zeros((WEIGHT_ROWS, k)), np.zeros((k, k))
    if not stretches:
        return LanguageModel(languages, weights, change, np.zeros(k))
    order = np.random.default_rng(0).permutation(len(stretches))
    words = [word for at in order for word in stretches[at][0]]
    filled = -(-len(words) // sequence_words) * sequence_words
    labels = [languages.index(stretches[at][1]) for at in order for _ in stretches[at][0]]
    truth = np.resize(labels, filled).reshape(-1, sequence_words)
    known = {word: at for at, word in enumerate(dict.fromkeys(words))}
    at_word = np.resize(np.fromiter(map(known.__getitem__, words), np.int64, len(words)), filled)
    triples, begin, others = word_features(list(known))
    flat = np.concatenate((triples, others.ravel()))
    owner = np.concatenate((np.repeat(np.arange(len(known)), np.diff(begin, append=len(triples))),
                            np.repeat(np.arange(len(known)), others.shape[1])))
    wanted = np.eye(k)[truth]
    wanted_pairs = np.bincount((truth[:, :-1] * k + truth[:, 1:]).ravel(), minlength=k * k).reshape(k, k)
    seen_weights, seen_change = np.full_like(weights, 1e-6), np.full_like(change, 1e-6)
    for _ in range(steps):
        scores = (np.add.reduceat(weights[triples], begin, axis=0) + weights[others].sum(axis=1))[at_word]
        found, found_pairs = pair_expectations(scores.reshape(*truth.shape, k), change)
        miss = (wanted - found).reshape(-1, k)
        by_word = np.stack([np.bincount(at_word, miss[:, j], len(known)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], WEIGHT_ROWS) for j in range(k)], axis=1) - 0.01 * weights
        seen_weights += slope ** 2
        weights += 0.1 * slope / np.sqrt(seen_weights)
        slope = wanted_pairs - found_pairs
        seen_change += slope ** 2
        change += 0.1 * slope / np.sqrt(seen_change)
    return LanguageModel(languages, weights.astype(np.float32), change, np.zeros(k))


def fit_language_model(labelled: DataFrame, texts_per_language: int = 120, longest_text: int = 20_000) -> LanguageModel:
    """Train on a bounded sample of ``labelled`` (doc_id, text, lang).

    Per language the ``texts_per_language`` rows that come first by a hash of doc_id, among those with
    letters and at most ``longest_text`` characters. Only these reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                            & F.char_length("text").between(1, longest_text) & F.col("text").rlike(r"\p{L}"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = usable.select("doc_id", "lang", first.alias("place")).where(F.col("place") <= texts_per_language)
    ids = [row["doc_id"] for row in chosen.select("doc_id").distinct().collect()]
    sample = usable.where(F.col("doc_id").isin(ids)).select("text", "lang").collect() if ids else []
    return fit_chain(sorted((row["text"], row["lang"]) for row in sample))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None,
                       words_at_once: int = 100_000) -> DataFrame:
    """For every row doc_id, lang_pred, score (share of the words in that language) and runs.

    ``runs`` lists stretches of words in one language: first word, number of words, language. With
    ``keep`` these columns of ``docs`` come along as struct ``doc``.
    """
    names = np.array(model.languages, object)
    # So many words at once that their states stay small with any number of languages.
    at_once = max(min(words_at_once, 2_000_000 // max(len(names), 1)) // COLUMN, 1) * COLUMN

    def stretches(best: np.ndarray) -> list[dict]:
        turns = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
        return [{"first_word": a, "words": b, "lang": c} for a, b, c in zip(
            turns.tolist(), np.diff(np.r_[turns, len(best)]).tolist(), names[best[turns]], strict=True)]

    def found(words: list[list[str]], scores: WordScores) -> list[dict]:
        """Results of several texts, taken through the model together."""
        ends = np.cumsum([len(text) for text in words])
        first = np.zeros(ends[-1], bool)
        first[np.append(0, ends[:-1])] = True
        chances, _, _ = word_probabilities(scores.of([word for text in words for word in text]), first, model.change, model.start)
        shares, best = np.add.reduceat(chances, np.append(0, ends[:-1]), axis=0), chances.argmax(axis=1)
        return [{"lang_pred": names[share.argmax()], "score": min(share.max() / len(text), 1.0), "runs": stretches(best[end - len(text):end])}
                for text, share, end in zip(words, shares, ends, strict=True)]

    def found_in_parts(text: str, cuts: list[int], scores: WordScores) -> dict:
        """The result of one long text, which is cut before every so many words."""
        def states(part: int, enter=None, leave=None):
            own = scores.of(words_of(text, *cuts[part:part + 2]))
            first = np.arange(len(own)) == (0 if part == 0 else -1)
            return word_probabilities(own, first, model.change, model.start, enter, leave)

        enters = [None]
        for part in range(len(cuts) - 1):
            enters.append(states(part, enters[-1])[1])
        share, best, leave = np.zeros(len(names)), [], None
        for part in range(len(cuts) - 1, -1, -1):
            chances, _, leave = states(part, enters[part], leave)
            share += chances.sum(axis=0)
            best.append(chances.argmax(axis=1).astype(np.int32))
        best = np.concatenate(best[::-1])
        return {"lang_pred": names[share.argmax()], "score": min(share.max() / len(best), 1.0), "runs": stretches(best)}

    def cut(text: str) -> list[int]:
        starts = (match.start() for match in WORD.finditer(text) if has_letter(match[0]))
        return list(islice(starts, 0, None, at_once))

    @F.pandas_udf(FOUND)
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(model)
        for texts in batches:
            rows = [{"lang_pred": UNDETERMINED, "score": 0.0, "runs": []} for _ in texts]
            held, places, count = [], [], 0
            for place, text in enumerate(texts if len(names) else []):
                text = (text or "").lower()
                if len(text) > 2 * at_once and len(cuts := cut(text)) > 1:
                    rows[place] = found_in_parts(text, cuts, scores)
                elif words := words_of(text):
                    held.append(words)
                    places.append(place)
                    count += len(words)
                if count >= at_once:
                    for at, row in zip(places, found(held, scores), strict=True):
                        rows[at] = row
                    held, places, count = [], [], 0
            if held:
                for at, row in zip(places, found(held, scores), strict=True):
                    rows[at] = row
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "runs"])

    kept = [F.struct(*keep).alias("doc")] if keep else []
    return docs.select("doc_id", *kept, languages("text").alias("found")).select(
        "doc_id", *["doc"] * bool(keep), "found.*")
