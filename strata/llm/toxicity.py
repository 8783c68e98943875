"""Toxicity scores by a bidirectional gated recurrent network.

A word enters the network as a few numbers: how much more often toxic than
clean training texts hold the word, and the same for its beginnings and its
inner letter groups, which also tells something about words never seen.  The
network reads windows of words in both directions, pools them by attention,
and a text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.chunks import filled, give_back_memory, mixed, string_hashes, string_parts, text_slices, words_of
from strata.llm.language_id import adam
from strata.llm.samples import labelled_texts

WINDOW, STRIDE = 48, 24
HIDDEN, INPUTS = 6, 4
TABLE_BITS = 20
BEGINNINGS, GROUP = (4, 6, 8), 5
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 3000, 32_768
# Marks belong to the letters of many scripts, such as the vowel signs of Devanagari.
_BETWEEN_WORDS = r"[^\p{L}\p{M}\p{N}]+"


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def letter_groups(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of each word's beginnings (-1 where the word is too short),
    and of the group of GROUP bytes starting at each byte (-1 past its end)."""
    data, starts, ends = string_parts(words)
    sizes = ends - starts
    wide = np.append(data, np.zeros(max(BEGINNINGS), np.uint8)).astype(np.uint64)
    begun, beginnings = np.zeros(len(words), np.uint64), []
    for k in range(max(BEGINNINGS)):
        begun = begun * np.uint64(0x100000001B3) + wide[starts + k] + np.uint64(1)
        if k + 1 in BEGINNINGS:
            beginnings.append(np.where(sizes > k, slots(mixed(begun + np.uint64(k))), -1))
    inner = np.zeros(len(data), np.uint64)
    for k in range(GROUP):
        inner = inner * np.uint64(0x100000001B3) + wide[k : k + len(data)]
    held = np.arange(len(data)) + GROUP <= np.repeat(ends, sizes)
    return np.stack(beginnings), np.where(held, slots(mixed(inner)), -1)


@dataclass
class WordOdds:
    """Log odds of toxicity by hashed word, beginning and letter group."""

    word: np.ndarray
    beginning: np.ndarray
    group: np.ndarray

    @classmethod
    def learn(cls, texts: list[pa.Array], toxic: np.ndarray) -> WordOdds:
        """Count in how many toxic and clean texts each feature occurs."""
        counts = np.zeros((3, 2, 1 << TABLE_BITS), np.float32)
        for words, label in zip(texts, toxic.astype(int)):
            beginnings, groups = letter_groups(words)
            for table, found in zip(counts, (slots(string_hashes(words)), beginnings.ravel(), groups)):
                table[label, np.unique(found[found >= 0])] += 1
        share = max(toxic.mean(), 1e-3)
        prior = 4 * np.array([1 - share, share])[:, None]
        odds = np.log((counts[:, 1] + prior[1]) / (counts[:, 0] + prior[0])) - np.log(prior[1] / prior[0])
        return cls(*odds.astype(np.float32))

    def inputs(self, words: pa.Array) -> np.ndarray:
        """The network's inputs for each word."""
        out = np.zeros((len(words) + 1, INPUTS), np.float32)  # the last row stands for "no word"
        if not len(words):
            return out
        beginnings, groups = letter_groups(words)
        _, starts, ends = string_parts(words)
        out[:-1, 0] = self.word[slots(string_hashes(words))]
        out[:-1, 1] = np.where(beginnings >= 0, self.beginning[beginnings], 0).max(axis=0)
        inner = np.append(np.where(groups >= 0, self.group[groups], 0), np.float32(0))
        out[:-1, 2] = np.maximum.reduceat(inner, starts) * (ends > starts)
        out[:-1, 3] = ends > starts
        return out


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Lower-cased words of letters and digits of any script, as in :func:`words_of`."""
    cleaned = pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(filled(texts)), _BETWEEN_WORDS, " "), " ")
    return words_of(cleaned)


def window_rows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every overlapping window, and each text's number of windows."""
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1
    turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(offsets[:-1], counts) + turn * STRIDE, counts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Gated recurrent layers in both directions, attention pooling, one score.

    Arrays run (time, window, unit).  The parameters of a direction are input
    weights, recurrent weights and bias of the update, reset and new-state parts.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.parameters = []
        for _ in range(2):
            self.parameters += [rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)), np.zeros(3 * HIDDEN)]
        self.parameters += [rng.normal(0, 0.3, 2 * HIDDEN), rng.normal(0, 0.3, 2 * HIDDEN), np.zeros(1)]

    def _run(self, x: np.ndarray, direction: int, trace: list | None) -> np.ndarray:
        into, again, bias = self.parameters[3 * direction : 3 * direction + 3]
        state = np.zeros((x.shape[1], HIDDEN), x.dtype)
        out = np.empty((*x.shape[:2], HIDDEN), x.dtype)
        for t in range(len(x)) if direction == 0 else reversed(range(len(x))):
            given, kept = x[t] @ into + bias, state @ again
            gates = sigmoid(given[:, : 2 * HIDDEN] + kept[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN :] + reset * kept[:, 2 * HIDDEN :])
            if trace is not None:
                trace.append((t, state, update, reset, new, kept[:, 2 * HIDDEN :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def score(self, x: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The log odds of each window; inputs whose last unit is 0 are no words."""
        traces = [[], []] if trace is not None else [None, None]
        states = np.concatenate([self._run(x, d, traces[d]) for d in range(2)], axis=2)
        attend, weigh, bias = self.parameters[6:]
        heed = states @ attend + np.where(x[:, :, INPUTS - 1] > 0, 0, -30).astype(x.dtype)
        heed = np.exp(heed - heed.max(axis=0))
        heed /= heed.sum(axis=0)
        pooled = (states * heed[:, :, None]).sum(axis=0)
        if trace is not None:
            trace += [traces, states, heed, pooled]
        return pooled @ weigh + bias[0]

    def gradients(self, x: np.ndarray, error: np.ndarray, trace: list) -> list[np.ndarray]:
        """Gradients of all parameters for errors of the windows' log odds."""
        traces, states, heed, pooled = trace
        attend, weigh, _ = self.parameters[6:]
        to_pooled = error[:, None] * weigh
        to_heed = heed * ((states - pooled) * to_pooled).sum(axis=2)
        to_states = heed[:, :, None] * to_pooled + to_heed[:, :, None] * attend
        found = []
        for direction in range(2):
            into, again, _ = self.parameters[3 * direction : 3 * direction + 3]
            d_into, d_again, d_bias = np.zeros_like(into), np.zeros_like(again), np.zeros(3 * HIDDEN)
            carried = np.zeros((x.shape[1], HIDDEN))
            for t, state, update, reset, new, kept in reversed(traces[direction]):
                carried = carried + to_states[t][:, direction * HIDDEN : (direction + 1) * HIDDEN]
                d_new = carried * (1 - update) * (1 - new**2)
                d_update = carried * (state - new) * update * (1 - update)
                d_reset = d_new * kept * reset * (1 - reset)
                given = np.concatenate([d_update, d_reset, d_new], axis=1)
                back = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                d_into += x[t].T @ given
                d_again += state.T @ back
                d_bias += given.sum(axis=0)
                carried = carried * update + back @ again.T
            found += [d_into, d_again, d_bias]
        return [*found, (to_heed[:, :, None] * states).sum(axis=(0, 1)), pooled.T @ error, error.sum(keepdims=True)]


@dataclass
class ToxicityModel:
    odds: WordOdds
    network: GatedNetwork

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of toxicity of each whole text."""
        codes, offsets, vocabulary = plain_words(texts)
        inputs = self.odds.inputs(vocabulary)
        first, counts = window_rows(offsets)
        best = np.concatenate(
            [np.zeros(0, np.float32)]
            + [self.network.score(window_inputs(inputs, codes, first[i : i + 4096], offsets, counts, i)) for i in range(0, len(first), 4096)]
        )
        return sigmoid(np.maximum.reduceat(best, np.cumsum(counts) - counts).astype(np.float64))


def window_inputs(inputs, codes, first, offsets, counts, low: int = 0) -> np.ndarray:
    """Inputs of windows, (time, window, unit); places past a text's end hold no word."""
    ends = np.repeat(offsets[1:], counts)[low : low + len(first)]
    at = first[None] + np.arange(WINDOW)[:, None]
    return inputs[np.where(at < ends, codes[np.minimum(at, len(codes) - 1)], len(inputs) - 1)]


def train(texts: list[str], toxic: list[int], steps: int = 250, batch: int = 48, seed: int = 0) -> ToxicityModel:
    """Fit the word odds and the network to labelled texts.

    Each half of the texts is read with odds learned from the other half, so
    that the network sees them as it will see new texts.  A text's most toxic
    window stands for it, and both labels are drawn equally often.
    """
    rng = np.random.default_rng(seed)
    label = np.array(toxic)
    codes, offsets, vocabulary = plain_words(pa.array(texts, pa.string()))
    held = [vocabulary.take(pa.array(np.unique(codes[a:b]))) for a, b in zip(offsets[:-1], offsets[1:])]
    half = np.zeros(len(texts), int)
    for value in (0, 1):
        rows = np.flatnonzero(label == value)
        half[rng.permutation(rows)[::2]] = 1
    odds = [WordOdds.learn([h for h, own in zip(held, half) if own != k], label[half != k]) for k in range(2)]
    inputs = [o.inputs(vocabulary).astype(np.float64) for o in odds]
    first, counts = window_rows(offsets)
    begin = np.cumsum(counts) - counts
    network = GatedNetwork(seed)
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters]
    by_label = [np.flatnonzero(label == value) for value in (0, 1)]
    by_label = [rows for rows in by_label if len(rows)]
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(rows, batch // len(by_label)) for rows in by_label])
        x = []
        for k in drawn:
            rows = slice(begin[k], begin[k] + counts[k])
            x.append(window_inputs(inputs[half[k]], codes, first[rows], offsets[k : k + 2], np.array([counts[k]])))
        sizes = np.array([part.shape[1] for part in x])
        every = np.concatenate(x, axis=1)
        score = np.concatenate([network.score(every[:, i : i + 4096]) for i in range(0, every.shape[1], 4096)])
        top = [low + int(score[low : low + size].argmax()) for low, size in zip(np.cumsum(sizes) - sizes, sizes)]
        chosen, trace = every[:, top], []
        error = (sigmoid(network.score(chosen, trace)) - label[drawn]) / len(drawn)
        adam(network.parameters, network.gradients(chosen, error, trace), moments, step, 0.02)
    network.parameters = [p.astype(np.float32) for p in network.parameters]
    return ToxicityModel(WordOdds.learn(held, label), network)


def learn(documents: DataFrame, labels: DataFrame, use: Column) -> ToxicityModel | None:
    """Train on the rows of ``labels`` (``doc_id``, ``toxic``) that ``use`` selects.

    For each label at most SAMPLE_DOCUMENTS documents are taken, leaving out
    texts over SAMPLE_BYTES bytes.  Without texts of both kinds there is no model.
    """
    short = F.when(F.octet_length("text") <= SAMPLE_BYTES, F.col("text"))
    marked = labels.select("doc_id", F.col("toxic").alias("label"))
    sample = [labelled_texts(documents, marked, use & (F.col("label") == k), SAMPLE_DOCUMENTS, short) for k in (0, 1)]
    if not all(sample):
        return None
    found = [*sample[0], *sample[1]]
    model = train([r.text for r in found], [r.label for r in found])
    del sample, found
    give_back_memory()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, column: str = "toxicity") -> DataFrame:
    """Add ``column``, the toxicity from 0 to 1, to every row for its whole text.

    A null text is scored as an empty one.  All columns and rows are kept; a
    column that already has this name is replaced.  Without a model every score
    is 0.
    """
    if model is None:
        return documents.withColumn(column, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=2 << 20):
            found = pa.array(shared.value.scores(part.column("text")))
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, column])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields]).add(column, "double"))
