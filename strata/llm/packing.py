"""Packing of tokenized documents into training sequences of several lengths.

Each document is routed to the smallest context size that holds what full
windows leave over of it, and every context size gets sequences of its own
length.  They are packed from the longest size down: a document of that size
opens a sequence, and documents of shorter sizes fill its gap, the last one cut
to fit, so that no sequence needs padding.  What a task has left at its end
goes into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from strata.llm.bpe import encoder, read_definition
from strata.llm.chunks import runs, sums_by_run, text_slices

WINDOW = 2048
TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 8 * WINDOW
SLICE_BYTES = 2 << 20
END_OF_DOCUMENT = 1
PIECE_COLUMNS = (
    "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "sequence_tokens int, step_group bigint, ids binary"
)


class TierPacker:
    """Packs the documents of one task, slice after slice.

    A piece is ``(row, start, at, length)``: tokens ``start ..`` of a document,
    lying at ``at`` in the slice's stream of ids.
    """

    def __init__(self, task: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS):
        if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(set(tiers)):
            raise ValueError("tiers must be ascending powers of two")
        self.window, self.tiers = tiers[-1], tiers
        self.next_id = self.next_step = task << 40
        self.steps: dict[int, tuple[int, int]] = {}
        self.step_tokens = step_tokens
        self.out: list[tuple] = []
        self.take_open()

    def take_open(self) -> list[tuple]:
        """Hand over the pieces that wait for a sequence."""
        waiting = [piece for tier in getattr(self, "open", ()) for piece in tier]
        self.open: list[deque] = [deque() for _ in self.tiers]
        self.tokens = [0] * len(self.tiers)
        return waiting

    def route(self, piece: tuple) -> None:
        """Put a piece into the smallest tier that holds it."""
        tier = bisect_left(self.tiers, piece[3])
        self.open[tier].append(piece)
        self.tokens[tier] += piece[3]

    def close(self, pieces: list[tuple], size: int) -> None:
        """Give a sequence its number and its place in a step.

        A step holds sequences of one context size, and full steps of all
        sizes hold equally many tokens."""
        context = max(size, self.tiers[0])
        step, held = self.steps.get(context, (0, self.step_tokens))
        if held + size > self.step_tokens:
            step, held, self.next_step = self.next_step, 0, self.next_step + 1
        self.steps[context] = step, held + size
        offset = 0
        for row, start, at, length in pieces:
            self.out.append((row, start, at, length, self.next_id, offset, size, step))
            offset += length
        self.next_id += 1

    def fill(self, size: int, opening: int | None = None) -> None:
        """Make one sequence of ``size`` tokens: a piece of the tier ``opening``
        first, then pieces of the largest tier that surely fits, the last one cut."""
        pieces, gap = [], size
        while gap:
            fitting = [k for k, tier in enumerate(self.tiers) if tier <= gap and self.open[k]]
            if opening is not None and gap == size:
                k = opening
            else:
                k = fitting[-1] if fitting else next(k for k, waiting in enumerate(self.open) if waiting)
            row, start, at, length = self.open[k].popleft()
            self.tokens[k] -= length
            if length > gap:
                self.route((row, start + gap, at + gap, length - gap))
                length = gap
            pieces.append((row, start, at, length))
            gap -= length
        self.close(pieces, size)

    def add(self, lengths: np.ndarray, at: np.ndarray, first_row: int) -> None:
        """Pack documents of these lengths whose ids start at ``at``."""
        for row, (length, begin) in enumerate(zip(lengths.tolist(), at.tolist()), first_row):
            for start in range(0, length - self.window + 1, self.window):
                self.close([(row, start, begin + start, self.window)], self.window)
            start = length - length % self.window
            if start < length:
                self.route((row, start, begin + start, length - start))
        for k in reversed(range(len(self.tiers))):
            while self.open[k] and sum(self.tokens[: k + 1]) >= self.tiers[k]:
                self.fill(self.tiers[k], k)
            if self.open[k]:  # Shorter pieces are kept for the gap of this one.
                break

    def finish(self) -> None:
        """Split what is left into sequences whose lengths are powers of two."""
        left = sum(self.tokens)
        for power in reversed(range(left.bit_length())):
            if left >> power & 1:
                self.fill(1 << power)

    def take(self) -> np.ndarray:
        out, self.out = np.array(self.out, np.int64).reshape(-1, 8), []
        return out


def pack_documents(documents: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack all documents into sequences of at most ``tiers[-1]`` tokens.

    Every document becomes its ids followed by an end mark; a null text counts
    as empty and gives the end mark alone.  Returns one row per piece:
    ``doc_id``, ``start`` (the document's ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_tokens``, ``step_group`` (sequences of one size that together
    fill one training step) and ``ids`` as little-endian unsigned 32-bit numbers.
    Each task packs its own partition, so nothing is shuffled and a lost task
    is simply packed again.  Rows with equal or null ``doc_id`` are packed
    each for itself.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        packer = TierPacker(TaskContext.get().partitionId(), tiers)
        names = pa.array([], doc_type)
        totals, stream = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        for part in text_slices(batches, limit=SLICE_BYTES):
            # What the last slice left open stays at the front of the stream.
            names, totals, stream = carried(packer, names, totals, stream)
            ids, lengths = document_ids(known, part.column("text"))
            at = len(stream) + np.concatenate([[0], np.cumsum(lengths)[:-1]])
            packer.add(lengths, at, len(names))
            names = pa.concat_arrays([names, part.column("doc_id")])
            totals, stream = np.concatenate([totals, lengths]), np.concatenate([stream, ids])
            yield from pieces(packer.take(), names, totals, stream)
        packer.finish()
        yield from pieces(packer.take(), names, totals, stream)

    doc_type = pa.int64() if dict(documents.dtypes)["doc_id"] == "bigint" else pa.string()
    chosen = documents.select(documents["doc_id"].cast("bigint" if doc_type == pa.int64() else "string"), "text")
    return chosen.mapInArrow(pack, f"doc_id {chosen.dtypes[0][1]}, {PIECE_COLUMNS}")


def document_ids(known, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All documents' ids in one stream, each document's followed by the end
    mark, and their lengths."""
    codes, offsets, ids, id_offsets = known.encode(texts)
    sizes = np.diff(id_offsets)[codes]
    lengths = sums_by_run(sizes, offsets)
    marks = np.cumsum(lengths + 1) - 1
    stream = np.empty(lengths.sum() + len(lengths), np.uint32)
    body = np.ones(len(stream), bool)
    body[marks] = False
    stream[marks] = END_OF_DOCUMENT
    stream[body] = ids.astype(np.uint32)[runs(id_offsets[codes], sizes)]
    return stream, lengths + 1


def carried(packer: TierPacker, names: pa.Array, totals: np.ndarray, stream: np.ndarray):
    """Shrink the slice's arrays to the documents and ids of open pieces."""
    kept = packer.take_open()
    at = 0
    for row, (_, start, _, length) in enumerate(kept):
        packer.route((row, start, at, length))
        at += length
    rows = np.array([piece[0] for piece in kept], np.int64)
    parts = [stream[piece[2] : piece[2] + piece[3]] for piece in kept]
    return names.take(pa.array(rows)), totals[rows], np.concatenate([np.zeros(0, np.uint32), *parts])


def pieces(
    rows: np.ndarray, names: pa.Array, totals: np.ndarray, stream: np.ndarray, step: int = 4000
) -> Iterator[pa.RecordBatch]:
    """The packed pieces as record batches."""
    for low in range(0, len(rows), step):
        row, start, at, length, sequence, offset, size, group = rows[low : low + step].T
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        ids = pa.Array.from_buffers(
            pa.binary(), len(row), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(stream[runs(at, length)])]
        )
        columns = [start, length, totals[row], sequence, offset]
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(row)), *map(pa.array, columns), pa.array(size.astype(np.int32)), pa.array(group), ids],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_group", "ids"],
        )
