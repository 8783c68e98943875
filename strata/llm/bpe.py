"""Byte-pair encoding and decoding by speculation and verification.

The merges of a byte-pair tokenizer run one after another, which is slow for
many distinct words.  Here the longest known token is taken greedily at each
position, for all words at once; then every pair of neighbouring tokens is
tested for whether merging could have crossed their border.  A word whose
pairs all pass has its exact encoding; only the others go through the merges.

Handles tokenizer files of the ``tokenizers`` library with a byte-level BPE
model, with or without an end-of-word mark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.chunks import chunks_of, give_back_memory, runs, string_parts, sums_by_run, text_slices

NEVER = np.int32(2**31 - 1)
# How the byte-level pre-tokenizer splits when its file gives no pattern.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# How word-end vocabularies split: digits stand alone, white space goes.
END_MARK_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Chunks whose words both patterns find from character kinds alone: no apostrophes,
# no letters beyond Latin-1.
_PLAIN = r"^[\t\n\r -&(-~À-ÖØ-öø-ÿ]*$"
SPACE, LETTER, DIGIT, OTHER = range(4)


def _byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """The exact encoder of a tokenizer file, working on arrays of words."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model = parsed["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("dropout") or model.get("ignore_merges"):
            raise ValueError("only byte-level BPE tokenizers without dropout are handled")
        self.suffix = model.get("end_of_word_suffix") or ""
        self.added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.normalizer = Tokenizer.from_str(definition).normalizer if parsed.get("normalizer") else None
        self.lower = "Lowercase" in json.dumps(parsed.get("normalizer"))
        pattern = self._split_pattern(parsed["pre_tokenizer"])
        self.spaces_kept = pattern == WORD_PATTERN
        self.plain = _PLAIN if pattern in (WORD_PATTERN, END_MARK_PATTERN) else "^$"
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.kind = np.full(256, OTHER, np.int8)
        self.kind[[9, 10, 13, 32]] = SPACE
        self.kind[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LETTER
        self.kind[48:58] = DIGIT
        self._load(model)

    @staticmethod
    def _split_pattern(splitter: dict) -> str:
        steps = splitter.get("pretokenizers", [splitter])
        found = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split" and s["invert"]), None)
        if found is None and not any(s["type"] == "ByteLevel" and s["use_regex"] and not s["add_prefix_space"] for s in steps):
            raise ValueError("the tokenizer's way of splitting words is not handled")
        return found or WORD_PATTERN

    def _load(self, model: dict) -> None:
        letters, vocab = _byte_letters(), model["vocab"]
        size = max(vocab.values()) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank = np.full(size, -1, np.int32)
        self.rank[made[::-1]] = np.arange(len(merges), dtype=np.int32)[::-1]
        first = self.rank[made] == np.arange(len(merges))
        self.left, self.right = np.arange(size), np.arange(size)
        self.left[made[first]], self.right[made[first]] = left[first], right[first]
        order = np.argsort(left * size + right, kind="stable")
        self.size, self.pairs = size, (left * size + right)[order]
        self.pair_rank, self.pair_token = order.astype(np.int32), made[order]
        self.places = self._hashed()

        # A token's symbols: its bytes, the last one plus 256 if it ends a word.
        self.symbol_token = np.full(512, -1, np.int64)
        self.bytes = [b""] * size
        symbols: dict[int, tuple[int, ...]] = {}
        for token, number in vocab.items():
            ends = bool(self.suffix) and token.endswith(self.suffix)
            known = [letters[c] for c in (token[: -len(self.suffix)] if ends else token)]
            self.bytes[number] = bytes(known) + b" " * ends
            if known:
                known[-1] += 256 * ends
                symbols[number] = tuple(known)
                if len(known) == 1:
                    self.symbol_token[known[0]] = number
        for token, number in self.added.items():
            if number >= len(self.bytes):
                self.bytes += [b""] * (number + 1 - len(self.bytes))
            self.bytes[number] = token.encode()

        # Tokens that merging their own symbols gives; no other one is ever output.
        sound = self.rank < 0
        sound[made[first]] = self._apart(left[first], right[first], self.rank[made[first]])
        while True:
            kept = sound & sound[self.left] & sound[self.right]
            if (kept == sound).all():
                break
            sound = kept
        self._grow({n: s for n, s in symbols.items() if sound[n]})

    def _grow(self, symbols: dict[int, tuple[int, ...]]) -> None:
        """A trie of the tokens; nodes with children come first, so that only
        they need a row of the transition table."""
        children: dict[int, dict[int, int]] = {0: {}}
        token_at, count = {0: -1}, 1
        for number, path in symbols.items():
            node = 0
            for symbol in path:
                below = children.setdefault(node, {})
                if symbol not in below:
                    below[symbol] = count
                    token_at[count] = -1
                    count += 1
                node = below[symbol]
            token_at[node] = number
        order = sorted(range(count), key=lambda n: n not in children)
        place = np.empty(count, np.int32)
        place[order] = np.arange(count)
        self.inner = len(children)
        # Every symbol starts a token, but few go on; only those get a column of the table.
        self.start = np.zeros(512, np.int32)
        first = children.pop(0)
        self.start[list(first)] = place[list(first.values())]
        onward = sorted({symbol for below in children.values() for symbol in below})
        self.column = np.zeros(512, np.int64)
        self.column[onward] = np.arange(1, len(onward) + 1)
        self.next = np.zeros((self.inner + 1, len(onward) + 1), np.int32)
        for node, below in children.items():
            self.next[place[node], self.column[list(below)]] = place[list(below.values())]
        self.token = np.full(count, -1, np.int32)
        self.token[place] = [token_at[n] for n in range(count)]

    def _hashed(self) -> list[tuple[np.uint64, np.ndarray]]:
        """Hash tables to the pairs' places; what collides in one goes to the next."""
        tables, left = [], np.arange(len(self.pairs))
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(tables))
            table = np.zeros(1 << 19, np.int32)
            slot = (self.pairs[left].astype(np.uint64) * factor) >> np.uint64(45)
            table[slot] = left
            tables.append((factor, table))
            left = left[table[slot] != left]
        return tables

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of merging each pair (NEVER if none) and its place in the table."""
        key = a * self.size + b
        at = np.zeros(len(key), np.int32)
        for factor, table in self.places:
            found = table[(key.astype(np.uint64) * factor) >> np.uint64(45)]
            at = np.where(self.pairs[found] == key, found, at)
        return np.where(self.pairs[at] == key, self.pair_rank[at], NEVER), at

    def _apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge crosses the border between neighbours ``a`` and ``b``.

        Walks back in time: the later made of the two is undone step by step,
        and at each point the pair at the border must not merge before the
        step just undone.  Equal merges run from the left.
        """
        apart = np.ones(len(a), bool)
        limit = np.full(len(a), NEVER, np.int64) if limit is None else limit.astype(np.int64)
        row = np.arange(len(a))
        while len(row):
            rank, _ = self._ranks(a, b)
            crossed = rank < limit
            apart[row[crossed]] = False
            made_a, made_b = self.rank[a], self.rank[b]
            going = ~crossed & ((made_a >= 0) | (made_b >= 0))
            row, a, b, made_a, made_b = (x[going] for x in (row, a, b, made_a, made_b))
            undo_a = made_a > made_b
            limit = np.where(undo_a, made_a, made_b.astype(np.int64) + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _greedy(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """At each position where a longest-match token starts, that token; else -1."""
        out = np.full(len(symbols), -1, np.int32)
        live = starts < ends
        begin, end = starts[live], ends[live]
        at, node = begin.copy(), np.zeros(len(begin), np.int32)
        best, best_end = np.full(len(begin), -1, np.int32), begin.copy()
        while len(begin):
            inside = (at < end) & (node < self.inner)
            symbol = symbols[np.minimum(at, len(symbols) - 1)]
            onward = self.next[np.where(inside, node, 0), self.column[symbol]]
            node = np.where(inside, np.where(node == 0, self.start[symbol], onward), 0)
            at += 1
            found = np.where(node > 0, self.token[node], -1)
            hit = found >= 0
            best, best_end = np.where(hit, found, best), np.where(hit, at, best_end)
            stop = np.flatnonzero(node == 0)
            if len(stop):
                out[begin[stop]] = best[stop]
                begin[stop] = at[stop] = best_end[stop]
                best[stop] = -1
                live = begin < end
                if not live.all():
                    begin, end, at, node, best, best_end = (x[live] for x in (begin, end, at, node, best, best_end))
        return out

    def _merge(self, tokens: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each word in order of rank, first pair first."""
        done_tokens, done_words = [], []
        tokens = tokens.copy()
        rank, made = np.full(len(tokens), NEVER), np.zeros(len(tokens), np.int64)

        def look(at: np.ndarray) -> None:
            at = at[at < len(tokens) - 1]
            at = at[word[at] == word[at + 1]]
            rank[at], place = self._ranks(tokens[at], tokens[at + 1])
            made[at] = self.pair_token[place]

        look(np.arange(len(tokens)))
        while len(tokens):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(tokens)))
            over = np.repeat(least == NEVER, sizes)
            done_tokens.append(tokens[over])
            done_words.append(word[over])
            match = np.flatnonzero((rank == np.repeat(least, sizes)) & ~over)
            match = match[np.diff(word[match], prepend=-1) != 0]
            tokens[match] = made[match]
            keep = ~over
            keep[match + 1] = False
            at = np.cumsum(keep)[match] - 1
            tokens, word, rank, made = tokens[keep], word[keep], rank[keep], made[keep]
            rank[at] = NEVER
            look(at)
            look(at[at > 0] - 1)
        tokens, word = np.concatenate([*done_tokens, tokens]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return tokens[order], word[order]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of split words, and the offsets of each word's ids."""
        data, starts, ends = string_parts(words)
        if self.suffix:
            data = data.astype(np.uint16)
            data[ends[ends > starts] - 1] += 256
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(words) + 1, np.int64)
        placed = self._greedy(data, starts, ends)
        at = np.flatnonzero(placed >= 0)
        tokens = placed[at].astype(np.int64)
        word = np.repeat(np.arange(len(words)), ends - starts)[at]
        inner = np.flatnonzero(word[:-1] == word[1:])
        wrong = np.zeros(len(words), bool)
        wrong[word[inner[~self._apart(tokens[inner], tokens[inner + 1])]]] = True
        counts = np.bincount(word, minlength=len(words))
        if wrong.any():
            failed = np.flatnonzero(wrong)
            sizes = (ends - starts)[failed]
            again, owner = self._merge(
                self.symbol_token[data[runs(starts[failed], sizes)]], np.repeat(failed, sizes)
            )
            counts[failed] = np.bincount(owner, minlength=len(words))[failed]
            exact, renewed = np.empty(counts.sum(), np.int64), np.repeat(wrong, counts)
            exact[renewed], exact[~renewed] = again, tokens[~wrong[word]]
            tokens = exact
        return tokens, np.concatenate([[0], np.cumsum(counts)])

    def _split(self, chunk: str) -> list[str | int]:
        """The words of a chunk, added tokens as their ids."""
        pieces = [chunk]
        if self.added and any(t in chunk for t in self.added):
            pieces = regex.split("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")", chunk)
        words: list[str | int] = []
        for piece in pieces:
            if piece in self.added:
                words.append(self.added[piece])
            elif piece:
                words += self.pattern.findall(self.normalizer.normalize_str(piece) if self.normalizer else piece)
        return words

    def _plain_words(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The words of plain chunks, found from the borders between kinds of
        characters, and the number of words of each chunk."""
        if self.lower:
            chunks = pc.utf8_lower(chunks)
        data, starts, ends = string_parts(chunks)
        if not len(data):
            return pa.array([], pa.string()), np.zeros(len(chunks), np.int64)
        kind = self.kind[data]
        first = np.zeros(len(data) + 1, bool)
        first[starts] = first[ends] = True
        border = first[:-1].copy()
        border[1:] |= kind[1:] != kind[:-1]
        if self.spaces_kept:
            # White space before a word splits off its last character, and a space joins the word.
            last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:-1])
            border[last] = True
            border[last[data[last] == 32] + 1] = False
        else:
            border[kind == DIGIT] = True
        at = np.flatnonzero(border)
        words = pa.Array.from_buffers(
            pa.string(), len(at), [None, pa.py_buffer(np.append(at, len(data)).astype(np.int32)), pa.py_buffer(data)]
        )
        owner = np.repeat(np.arange(len(chunks)), ends - starts)[at]
        if not self.spaces_kept:
            shown = kind[at] != SPACE
            words, owner = words.filter(pa.array(shown)), owner[shown]
        return words, np.bincount(owner, minlength=len(chunks))

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of chunks of text, and the offsets of each chunk's ids."""
        plain = pa_numpy(pc.match_substring_regex(chunks, self.plain))
        for mark in self.added:
            plain &= ~pa_numpy(pc.match_substring(chunks, mark))
        simple, counts = self._plain_words(chunks.filter(pa.array(plain)))
        split = [self._split(c) for c in chunks.filter(pa.array(~plain)).to_pylist()]
        n_words = np.empty(len(chunks), np.int64)
        n_words[plain], n_words[~plain] = counts, [len(s) for s in split]
        rest = [w for s in split for w in s]
        special = np.array([w if isinstance(w, int) else -1 for w in rest], np.int64)
        words = pa.concat_arrays([simple, pa.array(["" if isinstance(w, int) else w for w in rest], pa.string())])
        coded = words.dictionary_encode()
        ids, offsets = self.encode_words(coded.dictionary)
        word = pa_numpy(coded.indices).astype(np.int64)
        marks = np.flatnonzero(special >= 0)
        if len(marks):  # added tokens get entries of their own
            word[len(simple) + marks] = len(offsets) - 1 + np.arange(len(marks))
            ids = np.append(ids, special[marks])
            offsets = np.append(offsets, offsets[-1] + 1 + np.arange(len(marks)))
        # Words stand by kind; put them in the order of their chunks.
        owner_plain = np.repeat(plain, n_words)
        place = np.empty(len(owner_plain), np.int64)
        place[owner_plain], place[~owner_plain] = word[: len(simple)], word[len(simple) :]
        sizes = np.diff(offsets)[place]
        ids = ids[runs(offsets[place], sizes)]
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        return ids, word_ends[np.concatenate([[0], np.cumsum(n_words)])]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode texts: ``(codes, offsets, ids, id_offsets)``.

        Text ``i`` consists of the chunks ``codes[offsets[i]:offsets[i+1]]``, and
        chunk ``c`` of the ids ``ids[id_offsets[c]:id_offsets[c+1]]``.
        """
        codes, offsets, chunks = chunks_of(texts, list(self.added))
        return codes, offsets, *self.encode_chunks(chunks)


@lru_cache(maxsize=2)
def encoder(definition: str) -> BytePairEncoder:
    """The encoder of a tokenizer file's content, built once per process."""
    built = BytePairEncoder(definition)
    give_back_memory()
    return built


def read_definition(path: str) -> str:
    """The content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pa_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _joined(parts: pa.Array, offsets: np.ndarray, mark: str) -> pa.Array:
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), parts)
    return pc.binary_join(lists, pa.scalar(mark, parts.type))


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each whole text and decode the ids again.

    Returns one row per document: ``doc_id``, ``n_tokens``, ``ids`` (decimal
    ids joined by commas) and ``decoded`` (the text the ids stand for), in the
    partitions of the input, without a shuffle.  A null text counts as empty
    and has no tokens.  Rows with equal or null ``doc_id`` are each encoded;
    other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(shared.value)
        for part in text_slices(batches, limit=8 << 20):
            ids, decoded, counts = encoded_strings(known, part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), ids, decoded], ["doc_id", "n_tokens", "ids", "decoded"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens bigint, ids string, decoded string"
    )


def encoded_strings(known: BytePairEncoder, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Per text: its ids joined by commas, the text decoded from them, and their number."""
    codes, offsets, ids, id_offsets = known.encode(texts)
    sizes = np.diff(id_offsets)
    spelled = _joined(pa.array(ids).cast(pa.string()), id_offsets, ",")
    pieces = pa.array(known.bytes, pa.binary()).take(pa.array(ids))
    decoded = _joined(pieces, id_offsets, "")
    filled = sizes[codes] > 0  # chunks can have no ids, which must not leave a comma
    kept = np.concatenate([[0], np.cumsum(filled)])[offsets]
    codes = pa.array(codes[filled])
    back = _joined(decoded.take(codes), kept, "")
    try:
        back = back.cast(pa.string())
    except pa.ArrowInvalid:
        back = pa.array([b.decode("utf-8", "replace") for b in back.to_pylist()], pa.string())
    return _joined(spelled.take(codes), kept, ","), back, sums_by_run(sizes[pa_numpy(codes)], kept)


def digests(encoded: DataFrame) -> DataFrame:
    """Replace the ids and decoded text of :func:`encode_and_decode` by their
    SHA-256 digests in hexadecimal."""
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
