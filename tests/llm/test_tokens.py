import json
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm import bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: spacing, marks, scripts and long runs that split words in unusual ways.
ODD_TEXTS = [
    "", " ", "  ", "a  b", "a \n b", "foo\n \nbar", "x\n <|endoftext|> y", "<|startoftext|>a<|endoftext|>b",
    " lead", "trail ", "trail\n ", "tab\t x", "a\x1cb \x1c c", "don't I'm we'll 's", "123 4567 8a9", "日本語 テキスト",
    "é a ́b", "İstanbul Σας", "aaaa aaaaaaa aaaaaaaaaaaaaaaaa", "😀 👩‍👩‍👧", "ﬁ ſ K Å", "a" * 3000, "a　 b 　 ", "x\x00y",
]
DOCUMENTS = "doc_id bigint, text string, source string"


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def rows(texts):
    return [(i, text, "s") for i, text in enumerate([None, *texts, texts[-1]])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("ab the'sTé1 \n\t.,!-ü ́ "), max_size=40), min_size=1, max_size=4))
def test_encoder_agrees_with_the_library(name, texts):
    known, expected = bpe.encoder(bpe.read_definition(os.path.join(FOLDER, name))), library(name)
    codes, offsets, ids, ends = known.encode(pa.array(texts))
    for i, text in enumerate(texts):
        got = [int(x) for c in codes[offsets[i] : offsets[i + 1]] for x in ids[ends[c] : ends[c + 1]]]
        assert got == expected(text)


def test_encoding_and_decoding_whole_documents(spark):
    path, expected = os.path.join(FOLDER, "byte_bpe_50k.json"), library("byte_bpe_50k.json")
    data = rows(ODD_TEXTS)
    out = bpe.encode_and_decode(spark.createDataFrame(data, DOCUMENTS), path).collect()
    assert [(r.doc_id, r.n_tokens, r.ids, r.decoded) for r in out] == [
        (i, len(expected(t)), ",".join(map(str, expected(t))), t or "") for i, t, _ in data
    ]
    assert bpe.digests(bpe.encode_and_decode(spark.createDataFrame([], DOCUMENTS), path)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_go_through_the_cache(spark, scratch, name):
    path, cache = os.path.join(FOLDER, name), f"{scratch}/cache"
    if name.endswith(".model"):
        import sentencepiece

        expected = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        expected = library(name)
    data = rows(ODD_TEXTS)
    counted = token_counts.count_tokens(spark.createDataFrame(data[:10], DOCUMENTS), path, cache).collect()
    assert len(counted) == 10
    stored = spark.read.parquet(cache).count()
    assert stored == len({t or "" for _, t, _ in data[:10]})
    out = token_counts.count_tokens(spark.createDataFrame(data, DOCUMENTS), path, cache).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in out) == [
        (i, len((t or "").encode()), len(expected(t or ""))) for i, t, _ in data
    ]
    # Only contents the cache lacked were added, each once.
    assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in data})


def test_a_stored_count_is_used(spark, scratch):
    # A made-up count shows that the text is looked up and not encoded again.
    path, cache = os.path.join(FOLDER, "byte_bpe_50k.json"), f"{scratch}/cache"
    one = spark.createDataFrame([(1, "some text", "s")], DOCUMENTS)
    token_counts.count_tokens(one, path, cache).collect()
    changed = spark.read.parquet(cache).selectExpr("tokenizer", "content", "99L as n_tokens").collect()
    spark.createDataFrame(changed, token_counts.CACHE_SCHEMA).write.parquet(f"{scratch}/other")
    assert token_counts.count_tokens(one, path, f"{scratch}/other").first().n_tokens == 99


@pytest.mark.parametrize("parts", [1, 5])
def test_packing_places_every_token_once_without_padding(spark, parts):
    expected = library("word_bpe_49k.json")
    rng = np.random.default_rng(1)
    texts = ODD_TEXTS + [" ".join(["word"] * int(n)) for n in rng.integers(0, 6000, 60)]
    data = rows(texts)
    documents = spark.createDataFrame(data, DOCUMENTS).repartition(parts)
    out = packing.pack_documents(documents, os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    pieces = {}
    sequences = {}
    for r in out:
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.sequence_tokens))
    for i, text, _ in data:
        ids = expected(text) + [1]
        found = sorted(pieces[i])
        assert [x for p in found for x in p[2]] == ids
        assert [p[0] for p in found] == [sum(p[1] for p in found[:k]) for k in range(len(found))]
        assert {p[3] for p in found} == {len(ids)}
    for held in sequences.values():
        held.sort()
        total = sum(length for _, length, _ in held)
        assert [o for o, _, _ in held] == [sum(x[1] for x in held[:k]) for k in range(len(held))]
        assert total == held[0][2] <= 2048 and total & (total - 1) == 0
    steps = {}
    for r in {(r.sequence_id, r.step_group, r.sequence_tokens) for r in out}:
        steps[r[1]] = steps.get(r[1], 0) + r[2]
    assert max(steps.values()) <= packing.STEP_TOKENS
    assert packing.pack_documents(documents.limit(0), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0


def test_tokenizers_of_other_kinds_are_refused():
    definition = json.loads(bpe.read_definition(os.path.join(FOLDER, "byte_bpe_50k.json")))
    definition["model"]["type"] = "WordPiece"
    with pytest.raises(ValueError):
        bpe.BytePairEncoder(json.dumps(definition))
