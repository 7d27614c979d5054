"""Language identification with a linear-chain conditional random field.

Every word of a text gets a probability for each language, from features of
the word (itself, its beginnings and endings, its letter triples) and from
learned transitions between neighbouring words, by the forward-backward
algorithm. Switches of language within a text are thus found word by word; a
document's language is the one with the most words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents

UNKNOWN = "und"
#: Labelled documents per language, about, on which the model is fitted.
SAMPLE_DOCUMENTS = 250
#: Rows of the weight table; features are hashed to them.
WEIGHTS = 1 << 18
AFFIXES = 4
#: Bytes of text whose words are labelled together.
BATCH_BYTES = 2_000_000

#: Letters, with capitals lowered, or 0 for what stands between words. Bytes of other scripts count as letters.
LETTERS = np.array([c if c >= 0x80 or chr(c).islower() else c + 32 if chr(c).isupper() and c < 0x80 else 0 for c in range(256)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Features of the words of several texts, one after another."""
    counts: np.ndarray  # words of each text
    whole: np.ndarray  # rows of the weight table: one line per word
    triples: np.ndarray  # rows for all letter triples
    first: np.ndarray  # where each word's triples start


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _row(value: np.ndarray, kind: int) -> np.ndarray:
    """Hash values to rows of the weight table; row 0 stays free."""
    mixed = (value + np.uint64(kind)) * MIX
    mixed ^= mixed >> np.uint64(29)
    return ((mixed * MIX) >> np.uint64(40)).astype(np.int64) % (WEIGHTS - 1) + 1


def features(texts: Sequence[bytes]) -> Words:
    """The features of all words of UTF-8 texts."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    letters = LETTERS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = letters > 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    stops = np.flatnonzero(~inside & np.concatenate([[False], inside[:-1]]))
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return Words(counts, np.zeros((0, 2 * AFFIXES + 1), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    lengths = stops - starts
    first = np.cumsum(lengths) - lengths
    packed = letters[inside]
    place = np.arange(len(packed)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), 0x100000001B3, np.uint64))
    columns = [_row(np.add.reduceat(packed * powers[place], first), 1)]
    begin, end = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for n in range(AFFIXES):
        there = lengths > n
        begin = begin * np.uint64(257) + np.where(there, packed[np.minimum(first + n, len(packed) - 1)], 0).astype(np.uint64)
        end = end * np.uint64(257) + np.where(there, packed[np.maximum(first + lengths - 1 - n, 0)], 0).astype(np.uint64)
        columns += [_row(begin, 2 + n), _row(end, 10 + n)]
    ahead = np.concatenate([packed, np.zeros(2, np.uint64)])
    triple = packed + (ahead[1:-1] << np.uint64(8)) + (ahead[2:] << np.uint64(16))
    rows = np.where(place + 2 < np.repeat(lengths, lengths), _row(triple, 20), 0)
    return Words(counts, np.stack(columns, axis=1), rows, first)


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of each word's weights per language."""
    if not len(words.whole):
        return np.zeros((0, weights.shape[1]))
    scores = np.add.reduceat(weights[words.triples], words.first, axis=0)
    for column in words.whole.T:
        scores = scores + weights[column]
    return scores


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probabilities, and the expected number of each transition.

    All texts advance together, one word at a time, the longest first.
    """
    n = scores.shape[1]
    local = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    step = np.exp(transitions)
    order = np.argsort(-counts, kind="stable")
    lengths, at = counts[order], (np.cumsum(counts) - counts)[order]
    longest = int(lengths.max(initial=0))
    running = np.searchsorted(-lengths, -np.arange(longest + 1), side="left")  # texts with more words than t
    forward, pairs = np.empty_like(local), np.zeros((n, n))
    now = np.full((len(counts), n), 1.0)
    for t in range(longest):
        m = running[t]
        now = (now[:m] @ step if t else now[:m]) * local[at[:m] + t]
        now /= now.sum(axis=1, keepdims=True)
        forward[at[:m] + t] = now
    after = np.ones((len(counts), n))
    both = forward
    for t in range(longest - 1, 0, -1):
        m = running[t]
        coming = local[at[:m] + t] * after[:m]
        before = forward[at[:m] + t - 1]
        back = coming @ step.T
        total = (before * back).sum(axis=1, keepdims=True)
        pairs += step * (before.T @ (coming / total))
        after[:m] = back / total
        both[at[:m] + t - 1] = before * after[:m]
    return both, pairs


def fit(texts: Sequence[bytes], labels: Sequence[str], words_per_chain: int = 50, chains: int = 64, rounds: int = 3,
        seed: int = 0) -> Model:
    """A model from texts with one language each.

    The texts are cut into pieces of 5 to 60 words, which are shuffled and
    joined, so that the chains switch languages. Weights follow the gradient
    of the likelihood, in steps scaled by their earlier gradients.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    pieces = []
    for text, label in zip(texts, labels):
        split, at = text.split(), 0
        while at < len(split):
            size = int(rng.integers(5, 61))
            pieces.append((b" ".join(split[at:at + size]), languages.index(label)))
            at += size
    weights = np.zeros((WEIGHTS, len(languages)))
    transitions = np.zeros((len(languages), len(languages)))
    past, past_transitions = np.full_like(weights, 1e-6), np.full_like(transitions, 1e-6)
    for _ in range(rounds):
        rng.shuffle(pieces)
        for start in range(0, len(pieces), 2 * chains):
            batch = pieces[start:start + 2 * chains]
            words = features([p for p, _ in batch])
            truth = np.repeat([label for _, label in batch], words.counts)
            if not len(truth):
                continue
            counts = np.diff(np.append(np.arange(0, len(truth), words_per_chain), len(truth)))
            likely, pairs = forward_backward(word_scores(words, weights), counts, transitions)
            error = -likely
            error[np.arange(len(truth)), truth] += 1
            within = np.ones(len(truth), bool)
            within[np.cumsum(counts)[:-1]] = within[0] = False
            np.subtract(0, pairs, out=pairs)
            np.add.at(pairs, (truth[:-1][within[1:]], truth[1:][within[1:]]), 1)
            rows = np.concatenate([*words.whole.T, words.triples])
            of_word = np.concatenate([np.tile(np.arange(len(truth)), words.whole.shape[1]),
                                      np.repeat(np.arange(len(truth)), np.diff(np.append(words.first, len(words.triples))))])
            touched, place = np.unique(rows, return_inverse=True)
            gradient = np.stack([np.bincount(place, error[of_word, k], len(touched)) for k in range(len(languages))], axis=1)
            gradient[touched == 0] = 0
            past[touched] += gradient**2
            weights[touched] += 0.1 * gradient / np.sqrt(past[touched])
            past_transitions += pairs**2
            transitions += 0.1 * pairs / np.sqrt(past_transitions)
    return Model(languages, weights.astype(np.float32), transitions)


def predict(texts: Sequence[bytes], model: Model) -> list[tuple[str, float]]:
    """The language of each text and its share of the words; ``und`` and 0 for a text without a letter."""
    words = features(texts)
    if not model.languages or not len(words.whole):
        return [(UNKNOWN, 0.0)] * len(texts)
    likely, _ = forward_backward(word_scores(words, model.weights), words.counts, model.transitions)
    sums = np.cumsum(np.concatenate([np.zeros((1, likely.shape[1])), likely]), axis=0)
    ends = np.cumsum(words.counts)
    shares = (sums[ends] - sums[ends - words.counts]) / np.maximum(words.counts, 1)[:, None]
    best = shares.argmax(axis=1)
    return [(model.languages[b], min(1.0, float(s[b]))) if n and _has_letter(text) else (UNKNOWN, 0.0)
            for text, n, b, s in zip(texts, words.counts, best, shares)]


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode())


def fit_on(labelled: DataFrame, per_language: int = SAMPLE_DOCUMENTS) -> Model:
    """A model fitted on about ``per_language`` of the documents of each language.

    Reads ``doc_id, text, lang``. Rows without a text or language are left
    out. The sample depends on the ids alone, so a rerun gives the same model.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((WEIGHTS, 0), np.float32), np.zeros((0, 0)))
    size = F.create_map(*(F.lit(x) for pair in counts.items() for x in pair))[F.col("lang")]
    rows = (usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), size) < per_language)
            .select("doc_id", "text", "lang").collect())
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return fit([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from the whole ``text`` alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64))
            parts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1))
            for start, end in zip(parts, [*parts[1:], batch.num_rows]):
                part = batch.slice(start, end - start)
                found = predict([t or b"" for t in part.column(1).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([f for f, _ in found], pa.string()),
                                                  pa.array([s for _, s in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: ``doc_id, held_out, lang_pred, score``.

    A third of the documents, chosen by a checksum of their ids, is held out
    from fitting, to measure the accuracy.
    """
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, fit_on(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
