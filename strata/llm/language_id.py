"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a fixed-length window of UTF-8 bytes;
the strongest response of each filter anywhere in the window feeds a softmax
over the languages.  A text is cut into such windows from start to end, and
its languages' probabilities are the average over its windows.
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

from strata.llm.chunks import filled, string_parts, text_slices
from strata.llm.samples import labelled_texts

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
SAMPLE_DOCUMENTS, LANGUAGE_DOCUMENTS, SAMPLE_CHARACTERS = 4000, 1000, 2000
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """``tables[w][j]`` holds what byte ``j`` of a filter of width ``w`` adds to
    the responses, for each byte value."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each window."""
        by_place = np.ascontiguousarray(windows.T).astype(np.int32)
        pairs = by_place[:-1] * 256 + by_place[1:]
        found = []
        for width, table in zip(WIDTHS, self.tables):
            first = (table[0][:, None] + table[1][None]).reshape(65536, -1)
            second = None if width < 4 else (table[2][:, None] + table[3][None]).reshape(65536, -1)
            best = np.full((len(windows), FILTERS), -np.inf, np.float32)
            for at in range(windows.shape[1] - width + 1):
                now = first.take(pairs[at], axis=0)
                if width == 3:
                    now += table[2].take(by_place[at + 2], axis=0)
                elif width == 4:
                    now += second.take(pairs[at + 2], axis=0)
                np.maximum(best, now, out=best)
            found.append(best)
        return np.maximum(np.concatenate(found, axis=1), 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.responses(windows) @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the lower-cased texts, the last of each text padded with
    zeros, and the number of windows of each text."""
    data, starts, ends = string_parts(pc.utf8_lower(filled(texts)))
    counts = -(-(ends - starts) // WINDOW)
    owner = np.repeat(np.arange(len(counts)), counts)
    begin = starts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return padded[np.where(at < ends[owner][:, None], at, len(data))], counts


def train(texts: list[str], languages: list[str], steps: int = 500, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled texts by Adam on the cross-entropy, rare
    languages drawn as often as common ones."""
    rng = np.random.default_rng(seed)
    known = sorted(set(languages))
    windows, counts = windows_of(pa.array(texts, pa.string()))
    target = np.repeat(np.searchsorted(known, languages), counts)
    by_language = [np.flatnonzero(target == k) for k in range(len(known))]
    tables = [rng.normal(0, 0.3, (width, 256, FILTERS)) for width in WIDTHS]
    parameters = [*tables, rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(known))), np.zeros(len(known))]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    by_language = [found for found in by_language if len(found)]
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(found, -(-batch // len(by_language))) for found in by_language])
        x, y, rows = windows[drawn].astype(np.int64), target[drawn], np.arange(len(drawn))
        peaks, places = [], []
        for width, table in zip(WIDTHS, parameters):
            length = WINDOW - width + 1
            response = sum(table[j][x[:, j : j + length]] for j in range(width))
            place = response.argmax(axis=1)
            places.append(place)
            peaks.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(peaks, axis=1), 0)
        error = softmax(hidden @ parameters[-2] + parameters[-1])
        error[rows, y] -= 1
        error /= len(drawn)
        back = (error @ parameters[-2].T) * (hidden > 0)
        gradients = []
        for k, width in enumerate(WIDTHS):
            gradient = np.zeros_like(parameters[k])
            part = back[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                np.add.at(gradient[j], (x[rows[:, None], places[k] + j], np.arange(FILTERS)[None]), part)
            gradients.append(gradient)
        gradients += [hidden.T @ error, error.sum(axis=0)]
        adam(parameters, gradients, moments, step, 0.02)
    return ByteNetwork(
        known, [p.astype(np.float32) for p in parameters[:-2]], parameters[-2].astype(np.float32), parameters[-1].astype(np.float32)
    )


def adam(parameters: list, gradients: list, moments: list, step: int, rate: float) -> None:
    """One Adam update in place."""
    for value, gradient, (mean, square) in zip(parameters, gradients, moments):
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def learn(documents: DataFrame, use: Column) -> ByteNetwork | None:
    """Train on the rows that ``use`` selects and whose ``lang`` is not null.

    At most SAMPLE_DOCUMENTS rows are taken, shared evenly by the languages, and
    at most LANGUAGE_DOCUMENTS of each, with up to SAMPLE_CHARACTERS characters
    from a hashed position.  Without any text there is no network.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    part = F.substring("text", start, SAMPLE_CHARACTERS)
    marked = documents.select("doc_id", F.col("lang").alias("label"))
    rows = labelled_texts(documents, marked, use, SAMPLE_DOCUMENTS, F.when(part.rlike(r"\p{L}"), part), LANGUAGE_DOCUMENTS)
    return train([r.text for r in rows], [r.label for r in rows]) if rows else None


def identify_languages(
    documents: DataFrame, network: ByteNetwork | None, label: str = "lang_pred", score: str = "score"
) -> DataFrame:
    """Add the columns ``label`` and ``score`` to every row, judging its whole text.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if there is no network.  All columns and rows are kept; columns
    that already have these names are replaced.
    """
    if network is None:
        return documents.withColumn(label, F.lit(UNKNOWN)).withColumn(score, F.lit(0.0))
    shared = documents.sparkSession.sparkContext.broadcast(network)
    kept = documents.drop(label, score)
    names = pa.array([*network.languages, UNKNOWN])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 20):
            texts = filled(part.column("text"))
            windows, counts = windows_of(texts)
            parts = [shared.value.probabilities(windows[i : i + 4096]) for i in range(0, len(windows), 4096)]
            totals = np.zeros((len(texts) + 1, len(network_names)))
            if parts:
                totals[1:] = by_text(np.concatenate(parts), counts)
            mean = totals[1:] / np.maximum(counts, 1)[:, None]
            spoken = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            best = np.where(spoken, mean.argmax(axis=1), len(network_names))
            share = np.where(spoken, np.minimum(mean.max(axis=1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, names.take(pa.array(best)), pa.array(share)], [*part.schema.names, label, score]
            )

    network_names = network.languages
    schema = T.StructType([*kept.schema.fields]).add(label, "string").add(score, "double")
    return kept.mapInArrow(identify, schema)


def by_text(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows."""
    total = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
