"""The ready-to-run queries: which rows they learn from, their thresholds and rules."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from strata.llm import packing, quality, queries, toxicity

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
# Made up for the test: words that mark each class.
GOOD, BAD = "careful study shows clear results", "click buy cheap now winner"
ENGLISH, GERMAN = "the house and the garden were quiet", "das Haus und der Garten waren still"


def held(doc_id, parts, remainder):
    return zlib.crc32(str(doc_id).encode()) % parts == remainder


def write(spark, folder, documents, labels=()):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_labels_of_held_out_documents_are_not_learned(spark, scratch, query):
    documents = [(i, f"{(GOOD, BAD)[i % 2]} {i % 7}", "en", "s") for i in range(120)] + [(120, None, None, None)]
    scores = []
    for flipped in (False, True):
        labels = []
        for i in range(120):
            bad = i % 2 ^ (flipped and held(i, 3, 1))
            labels.append((i, 1 - bad, bad))
        rows = query(spark, write(spark, f"{scratch}/{flipped}", documents, labels)).collect()
        assert {r.doc_id: r.held_out for r in rows} == {i: held(i, 3, 1) for i in range(121)}
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == pytest.approx(scores[1])
    assert scores[0][0] != pytest.approx(scores[0][1])


def test_languages_of_held_out_documents_are_not_learned(spark, scratch):
    found = []
    for flipped in (False, True):
        documents = [(200, "12 34", "en", "s"), (201, None, "en", "s")]
        for i in range(120):
            lang = ("en", "de")[i % 2 ^ (flipped and held(i, 4, 2))]
            documents.append((i, f"{(ENGLISH, GERMAN)[i % 2]} {i % 7}", lang, "s"))
        rows = queries.document_languages(spark, write(spark, f"{scratch}/{flipped}", documents)).collect()
        assert {r.doc_id: r.held_out for r in rows} == {d[0]: held(d[0], 4, 2) for d in documents}
        found.append({r.doc_id: r.lang_pred for r in rows})
    assert found[0] == found[1]
    assert found[0][200] == found[0][201] == "und"
    assert {found[0][0], found[0][1]} == {"en", "de"}


@pytest.mark.parametrize(
    "query, module, scorer, column, threshold",
    [
        (queries.quality_scores, quality, "score_quality", "quality_score", 0.5),
        (queries.toxicity_scores, toxicity, "score_toxicity", "toxicity", 0.7),
    ],
)
def test_scores_from_the_threshold_on_are_predicted(spark, scratch, monkeypatch, query, module, scorer, column, threshold):
    monkeypatch.setattr(module, "learn", lambda *_: None)
    monkeypatch.setattr(module, scorer, lambda docs, _: docs.withColumn(column, F.col("text").cast("double")))
    near = [threshold - 1e-9, threshold, threshold + 1e-9]
    write(spark, f"{scratch}/t", [(i, repr(score), "en", "s") for i, score in enumerate(near)])
    assert {r.doc_id: r.predicted for r in query(spark, f"{scratch}/t").collect()} == {0: 0, 1: 1, 2: 1}


def test_texts_over_the_context_size_and_counts_kept_between_runs(spark, scratch, monkeypatch):
    monkeypatch.setattr(queries, "shared_root", lambda _: scratch)
    write(spark, f"{scratch}/t", [(1, " a" * 1024, "en", "s"), (2, " a" * 1025, "en", "s"), (3, None, None, None)])
    for _ in range(2):
        rows = queries.token_count_report(spark, f"{scratch}/t").collect()
        assert sorted(map(tuple, rows)) == [(1, 2048, 1024, False), (2, 2050, 1025, True), (3, 0, 0, False)]
        # The second run finds all counts and adds none.
        assert spark.read.parquet(f"{scratch}/strata/token-counts").count() == 3


def test_address_rules_equal_a_loop_over_all_of_them(spark, scratch):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    hosts = ["example.org", "www.EXAMPLE.org", "notexample.org", "org", "a.com", "com", "a.net", "com.net"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/de/", "/en/2", "/fr/a", "/de/#b", "/De/", "?/de/"]
    urls = [f"https://{host}{path}" for host in hosts for path in paths] + [None, "", "no address/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    out = {r.page_id: r for r in queries.page_verdicts(spark, scratch).collect()}
    assert len(out) == len(urls)
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1].split("#")[0].split("?")[0] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
        assert (out[i].host, out[i].path, out[i].rule) == (host, path, best and best[0] + best[1])
        assert out[i].verdict == best[2] if best else out[i].verdict in ("allow", "block")


def test_near_duplicates_share_four_fifths_of_their_word_pairs(spark, scratch):
    words = [f"w{i}" for i in range(46)]
    # 45 pairs each; changing the last words leaves 40 of 50 pairs, or 39 of 51, in common.
    texts = [words, words[:41] + list("abcde"), words[:40] + list("uvwxyz")]
    write(spark, f"{scratch}/t", [(i, " ".join(text), "en", "s") for i, text in enumerate(texts)])
    rows = {r.doc_id: r for r in queries.near_duplicate_groups(spark, f"{scratch}/t").collect()}
    assert {i: r.n_shingles for i, r in rows.items()} == {0: 45, 1: 45, 2: 45}
    assert rows[0].component_id == rows[1].component_id == 0
    pairs = [set(zip(text, text[1:])) for text in texts]
    linked = [100 * len(pairs[2] & p) >= 80 * len(pairs[2] | p) for p in pairs[:2]]
    assert rows[2].kept is not any(linked)


def test_every_context_size_has_its_own_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sizes = [200] * 400 + [400] * 100 + [900] * 60 + [1500] * 30 + [5000]
    documents = spark.createDataFrame([(i, " a" * n) for i, n in enumerate(sizes)], "doc_id bigint, text string")
    rows = packing.pack_documents(documents.coalesce(1), path).collect()
    opened, steps = {}, {}
    for r in rows:
        if r.offset == 0 and r.sequence_tokens in packing.TIERS:
            opened.setdefault(r.sequence_tokens, []).append(r.length)
            steps.setdefault(r.step_group, []).append(r.sequence_tokens)
    assert set(opened) == set(packing.TIERS)
    # A long window starts with a document that no shorter sequence holds.
    assert min(opened[2048]) > 1024
    assert all(len(set(held)) == 1 for held in steps.values())
    full = [sum(held) for held in steps.values()]
    assert max(full) == packing.STEP_TOKENS and sum(tokens < max(full) for tokens in full) <= len(packing.TIERS)
