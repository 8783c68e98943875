"""The filter audit against a plain loop over all orders, on made-up texts."""

import itertools
import re

from strata.llm import filter_audit

DOCUMENTS, LABELS = "doc_id bigint, text string, source string, mask int", "doc_id bigint, quality int, toxic int"
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", "few words", LONG, LONG, LONG.upper(), LONG + " #", "same " * 80, "same " * 80, "SAME & " * 80,
    "a\tb\u000bc d " * 30, "é" * 10 + " " + LONG, "Few Words", "x" * 100_000, "words " * 40_000, LONG,
]


def expected(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text) is not None,
            "E": doc_id is not None and doc_id > first[text],
        }
        own = [label for label in labels if label[0] == doc_id and doc_id is not None]
        good, toxic = any(q == 1 for _, q, _ in own), any(t == 1 for *_, t in own)
        parts.setdefault(source or "", []).append(({k for k, v in failed.items() if v}, good, toxic))
    out = {}
    for part, documents in parts.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = documents
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                removed_by[letter] += len(removed)
                failing = [d for d in documents if letter in d[0]]
                alone = sum(d[0] == {letter} for d in documents)
                lost = [sum(d[k] for d in removed) for k in (1, 2)]
                out[part, "".join(order), step] = (len(left), len(removed), len(failing) - len(removed), alone, *lost)
        for key in [k for k in out if k[0] == part]:
            out[key] += (removed_by[key[1][key[2] - 1]],)
    return out


def test_audit_equals_a_loop_over_all_orders(spark):
    rows = [(i, text, ["web", "books", None][i % 3], 9) for i, text in enumerate(TEXTS)]
    rows += [(3, LONG, "web", 9), (7, "other", "", 9), (None, LONG, "web", 9), (None, None, None, 9)]
    labels = [(3, 1, 0), (4, 1, 1), (5, 0, 1), (5, 1, None), (8, None, 1), (99, 1, 1), (None, 1, 1)]
    masks = filter_audit.failed_filters(spark.createDataFrame(rows, DOCUMENTS))
    found = filter_audit.audit_filters(masks, spark.createDataFrame(labels, LABELS), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 3 * 600


def test_audit_of_an_empty_table(spark):
    masks = filter_audit.failed_filters(spark.createDataFrame([], DOCUMENTS))
    assert filter_audit.audit_filters(masks, spark.createDataFrame([], LABELS), "ABCDE").count() == 0


def test_steps_grow_with_the_filters_alone(spark):
    steps = filter_audit.filter_steps(spark, "XYZ").collect()
    assert len(steps) == (3 + 6 + 6) * 8
    assert {r.prefix for r in steps if len(r.prefix) == 3} == {"".join(p) for p in itertools.permutations("XYZ")}
