"""Arrow batches cut into bounded slices, and texts cut into distinct chunks.

Text operators do their per-word work once for each distinct chunk of a slice
and refer to it from the documents by number.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SLICE_BYTES = 32 << 20

# A space before white space or the end of a text: such texts can't be cut at every space.
_LOOSE_SPACE = r" [\s\v\p{Z}\x{85}]| $"
_CHUNK_START = regex.compile(r"(?V1)(?= \P{White_Space})")


def give_back_memory() -> None:
    """Return freed memory to the system, for whatever runs next in this process.

    Arrow and the C library keep freed memory for their own reuse; the C
    library is asked only where it offers that (glibc).
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], *columns: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds at most ``limit`` bytes in the text
    ``columns`` (``text`` by default), or a single longer row.

    Workers outlive their tasks, so what a batch's slices no longer use is
    given back after each batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = sum(
            pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            for column in columns or ["text"]
        )
        ends = np.cumsum(sizes)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
        del batch
        give_back_memory()


def filled(texts: pa.Array) -> pa.Array:
    """The texts as strings, nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return pc.fill_null(texts.cast(pa.string()), "")


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts at every space: ``(codes, offsets, vocabulary)``.

    The words of document ``i`` are ``vocabulary[codes[offsets[i]:offsets[i+1]]]``;
    an empty text has one empty word, and so has each extra space.
    """
    lists = pc.split_pattern(filled(texts), " ")
    coded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return coded.indices.to_numpy(), offsets - offsets[0], coded.dictionary


def chunks_of(texts: pa.Array, whole: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts into chunks that tokenizers splitting at white space encode
    independently: ``(codes, offsets, vocabulary)`` as in :func:`words_of`.

    A chunk starts with the single space before it, so joining a text's chunks
    gives the text.  A text that holds one of the strings ``whole`` stays whole.
    """
    texts = filled(texts)
    loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
    kept = pa.array(np.zeros(len(texts), bool))
    for mark in whole:
        kept = pc.or_(kept, pc.match_substring(texts, mark))
    loose = pc.or_(loose, kept)
    codes, offsets, words = words_of(pc.if_else(loose, "", texts))
    firsts = words.take(pa.array(codes[offsets[:-1]]))
    codes = codes.astype(np.int64)
    codes[offsets[:-1]] = len(words) + np.arange(len(texts))
    parts = [pc.binary_join_element_wise("", words, " "), firsts]
    sizes = np.diff(offsets)
    loose = loose.to_numpy(zero_copy_only=False)
    if loose.any():
        cut = [
            [text] if keep else _CHUNK_START.split(text)
            for text, keep in zip(texts.filter(pa.array(loose)).to_pylist(), kept.filter(pa.array(loose)).to_pylist())
        ]
        extra = pa.array([piece for pieces in cut for piece in pieces], pa.string()).dictionary_encode()
        own = np.repeat(loose, sizes)
        sizes[loose] = [len(pieces) for pieces in cut]
        spliced = np.empty(sizes.sum(), np.int64)
        at = np.repeat(loose, sizes)
        spliced[~at] = codes[~own]
        spliced[at] = extra.indices.to_numpy().astype(np.int64) + len(words) + len(texts)
        codes = spliced
        parts.append(extra.dictionary)
    return codes, np.concatenate([[0], np.cumsum(sizes)]), pa.concat_arrays(parts)


def sums_by_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i+1]]``, 0 for empty runs."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + sizes[i]`` of all runs, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all output bits depend on all input bits."""
    values = values.astype(np.uint64, copy=True)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values ^= values >> np.uint64(33)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(33))


_CODES = mixed(np.arange(1, 257))
_STEP = 0x9E3779B97F4A7C15


def string_parts(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all strings in one array, and where each starts and ends."""
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends[:-1] - ends[0], ends[1:] - ends[0]


def _powers(count: int) -> np.ndarray:
    steps = np.full(max(count, 1), _STEP, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string's bytes."""
    data, starts, ends = string_parts(strings)
    sizes = ends - starts
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    weighed = _CODES[data] * _powers(int(sizes.max(initial=1)))[place]
    return mixed(sums_by_run(weighed, np.append(starts, len(data))) + sizes.astype(np.uint64))
