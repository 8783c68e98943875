"""Groups, neighbours and verdicts against brute force, on rows made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import cover_tree, language_id, minhash, neighbours, quality, toxicity, url_filter

VECTORS = "vec_id bigint, embedding array<float>, label int"
DOCUMENTS = "doc_id bigint, text string, kept string"


def components(n, linked):
    label = list(range(n))
    while True:
        new = [min([label[i], *(label[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if new == label:
            return label
        label = new


def test_near_duplicate_documents_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 900, 120)]
    texts = [None, "", " \t\n", "one", "ONE", "one two"]
    for changes in [0, 0, 1, 2, 4, 6, 8, 10, 12, 15, 20, 40] * 3:
        words = list(base)
        for at in rng.integers(0, len(words), changes):
            words[at] = f"x{rng.integers(0, 10_000)}"
        texts.append(" ".join(words))
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set()) for w in split]
    expected = components(
        len(texts), lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    )
    rows = spark.createDataFrame([*((i, t, "s") for i, t in enumerate(texts)), (None, "one", "s")], DOCUMENTS)
    out = {r.doc_id: r for r in minhash.near_duplicates(rows, words=2).collect()}
    assert [out[i].component_id for i in range(len(texts))] == expected
    assert [out[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert out[None].kept and out[None].component_id is None
    assert minhash.near_duplicates(rows.limit(0)).count() == 0


def vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 16))
    points[100:140] = points[0] + rng.normal(0, 0.15, (40, 16))
    points[140:180] = points[1]
    rows = [(i, [float(x) for x in p.astype(np.float32)], 0) for i, p in enumerate(points)]
    odd = [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [None] * 16, 0)]
    return points.astype(np.float32).astype(float), spark.createDataFrame(rows + odd, VECTORS)


def test_near_duplicate_vectors_match_brute_force(spark):
    points, table = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    expected = components(len(points), lambda i, j: near[i, j])
    out = {r.vec_id: r for r in cover_tree.near_duplicate_vectors(table).collect()}
    assert [out[i].component_id for i in range(400)] == expected
    assert [out[i].n_links for i in range(400)] == near.sum(axis=1).tolist()
    assert all(out[i].kept and out[i].n_links == 0 for i in range(1000, 1004))
    assert cover_tree.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [0.0, 1.0], 0), (4, [1.0, 0.0, 0.0], 0), (5, [1.0, 0.1, 0.0], 0), (6, [1.0], 0)]
    found = cover_tree.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 0, 6),
    ]


def test_vectors_with_repeated_or_no_ids(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.1], 0), (3, [0.1, 1.0], 0), (None, [1.0, 0.0], 0), (4, [-1.0, 0.0], 0)]
    found = cover_tree.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(((r.vec_id or 0), r.n_links, r.component_id, r.kept) for r in found) == [
        (0, 0, None, True), (1, 2, 1, True), (1, 2, 1, True), (2, 1, 1, False), (3, 1, 1, False), (4, 0, 4, True),
    ]


def test_vectors_are_sent_to_few_blocks_of_bounded_size():
    for total, length in [(50_000, 64), (5_000_000, 64), (5_000_000, 1024)]:
        rows = cover_tree.block_rows(total, length)
        assert rows == 2048 or rows * length <= cover_tree.BLOCK_VALUES
    assert cover_tree.block_rows(50_000, 64) > 8000 and cover_tree.block_rows(10_000, 64) == 2048


@pytest.mark.parametrize("within", [True, False])
def test_links_of_blocks_match_all_pairs_in_bounded_steps(monkeypatch, within):
    rng = np.random.default_rng(17)
    points = rng.normal(size=(600, 8)) + np.repeat(3 * rng.normal(size=(6, 8)), 100, axis=0)
    points[50:350:2] = points[0]
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    if not within:
        near[:300, :300] = near[300:, 300:] = False
    expected = cover_tree.spanning(*np.nonzero(near), np.arange(600))
    monkeypatch.setattr(cover_tree, "MOST_PAIRS", 1000)
    rows = np.arange(600)
    degree, a, b = cover_tree.block_links(unit, rows if within else rows[:300], None if within else rows[300:], 0.9)
    assert degree.tolist() == near.sum(axis=1).tolist()
    assert cover_tree.spanning(a, b, rows).tolist() == expected.tolist()
    assert len(a) < 3000 < near.sum() / 2


@pytest.mark.parametrize("leaves", [None, 20])
def test_neighbours_reach_the_wanted_recall(spark, monkeypatch, leaves):
    points, table = vectors(spark)
    trees, fit = [], neighbours.CentreTree.fit
    monkeypatch.setattr(neighbours.CentreTree, "fit", lambda *a: trees.append(fit(*a)) or trees[-1])
    out = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, leaves=leaves).collect()
    assert leaves is None or any(trees[0].children[k] for k in trees[0].children[0])  # two levels
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for i in range(0, 400, 20):
        score = (points * points[i]).sum(axis=1)
        score[i] = -np.inf
        hits += len(set(np.lexsort([np.arange(400), -score])[:10].tolist()) & set(found[i]))
    assert set(found) == set(range(0, 400, 20)) and hits >= 0.9 * 200
    assert leaves is None or hits < 200  # a visit to every leaf would find all
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_equal_vectors_tie_to_the_smallest_ids():
    one, other = np.ones(8), np.array([1.0] * 7 + [0.5])
    vectors = np.stack([one if i % 2 == 0 else other for i in range(400)])
    query, row, score = neighbours.best_matches(np.array([999]), one[None], np.arange(400), vectors, 20)
    assert row.tolist() == list(range(0, 40, 2)) and set(score.tolist()) == {8.0} and set(query.tolist()) == {0}


def test_longest_address_rule_wins(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    urls = ["http://A.Example.ORG/es/1?q=/x", "https://example.org/en#t", "http://notexample.org", "nothing", None]
    out = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).collect()}
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(5)] == [
        ("a.example.org", "/es/1", "example.org/es/"),
        ("example.org", "/en", "org/"),
        ("notexample.org", "", None),
        ("", "", None),
        ("", "", None),
    ]
    assert [out[0].verdict, out[1].verdict] == ["block", "allow"]
    assert {r.verdict for r in out.values()} <= {"allow", "block"}


def test_models_tell_made_up_classes_apart(spark):
    rng = np.random.default_rng(7)
    words = {"aa": ["the", "thing", "with", "and"], "bb": ["der", "nicht", "über", "und"]}
    texts = [(" ".join(rng.choice(words[k], 60)), k) for k in ("aa", "bb") * 40]
    network = language_id.train([t for t, _ in texts], [k for _, k in texts], steps=150)
    rows = spark.createDataFrame([(0, "with the thing", "x"), (1, "12 !", "x"), (2, None, "x"), (3, "über und nicht der " * 200, "x")], DOCUMENTS)
    found = {r.doc_id: r for r in language_id.identify_languages(rows, network).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["aa", "und", "und", "bb"]
    clean = [" ".join(rng.choice(words["aa"], 80)) for _ in range(60)]
    marked = [t + " dreadful " + t for t in clean]
    model = toxicity.train(clean + marked, [0] * 60 + [1] * 60, steps=120)
    late = spark.createDataFrame([(0, clean[0] * 20, "x"), (1, clean[0] * 20 + " dreadful", "x"), (2, None, "x")], DOCUMENTS)
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(late, model).collect()}
    assert scores[0] < 0.5 < scores[1] and 0 <= scores[2] <= 1
    weights = quality.train(clean + [t.replace(" ", " | ") for t in clean], [1] * 60 + [0] * 60)
    out = {r.doc_id: r.quality_score for r in quality.score_quality(spark.createDataFrame([(0, clean[1], "x"), (1, clean[1].replace(" ", " | "), "x"), (2, None, "x")], DOCUMENTS), weights).collect()}
    assert out[0] > 0.5 > out[1] and 0 <= out[2] <= 1


def test_toxic_texts_are_found_in_any_script():
    # Made up for the test: harmless words, of which the last of each script stands for a toxic one.
    rng = np.random.default_rng(11)
    scripts = [["погода", "город", "река", "ужасный"], ["καιρός", "πόλη", "ποτάμι", "φρικτός"], ["天气很好", "城市", "河流", "可怕的人"], ["मौसम", "शहर", "नदी", "भयानक"]]
    clean = [" ".join(rng.choice(words[:3], 60)) for words in scripts * 20]
    marked = [f"{text} {words[3]} {text}" for text, words in zip(clean, scripts * 20)]
    model = toxicity.train(clean + marked, [0] * 80 + [1] * 80, steps=120)
    scores = model.scores(pa.array(clean[:4] + marked[:4]))
    assert scores[:4].max() < 0.5 < scores[4:].min()
    assert toxicity.plain_words(pa.array(["Straße, हिन्दी!"]))[2].to_pylist() == ["straße", "हिन्दी"]


def test_a_toxic_passage_late_in_a_training_text_is_learned():
    # Made up for the test: one word stands for a toxic passage, after more than a thousand harmless ones.
    rng = np.random.default_rng(13)
    clean = [" ".join(rng.choice(["the", "thing", "with", "and"], 1200)) for _ in range(40)]
    model = toxicity.train(clean + [t + " dreadful" for t in clean], [0] * 40 + [1] * 40, steps=60)
    scores = model.scores(pa.array([clean[0], clean[0] + " dreadful"]))
    assert scores[0] < 0.5 < scores[1]


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 20)
    rows = [(i, "the thing with", "aa") for i in range(300)] + [(300, "nicht über und", "bb")]
    network = language_id.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), F.lit(True))
    assert network.languages == ["aa", "bb"]


def test_texts_without_language_labels_stay(spark):
    rows = [(1, "the thing", None), (2, "погода", None), (3, "12 !", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_rare_address_suffixes_have_their_own_odds(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SAMPLE_ADDRESSES", 20)
    urls = [f"https://a.org/{i}" for i in range(300)] + ["https://b.net/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "net", "/")]
    model = url_filter.learn(url_filter.ruled(url_filter.located(pages), rules))
    odds = {r.suffix: r.suffix_odds for r in model.suffixes.collect()}
    assert odds.keys() == {"org", "net"} and odds["org"] < odds["net"]
