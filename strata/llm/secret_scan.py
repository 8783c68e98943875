"""Secrets in texts, found through an inverted index of trigrams.

Every rule is a regular expression.  Its mandatory trigrams are derived from
the expression itself, as alternatives of trigram sets of which a match holds
at least one whole set.  An index lists the documents of each such trigram;
intersecting its lists gives a rule's candidates, and only those are matched
against the expression.  A rule without mandatory trigrams is matched against
every text.  All work on texts is done by Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_
from re import _parser as expressions

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import stored

#: Sets of possible strings stay below this size while trigrams are derived.
MOST_STRINGS = 64
#: A set of trigrams is tested as the bits of one number.
MOST_TRIGRAMS = 60


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Matches are taken from left to right without overlap, and too short ones
    are dropped afterwards.  The pattern must mean the same in Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNMENT = SecretRule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=8,
)
ACCESS_KEY = SecretRule("access", "AKIA[A-Z0-9]+", least=16)
HEX_KEY = SecretRule("hex", "[0-9a-f]{32,}")
#: Formats that their issuers publish: key files, code hosts, chat services, signed web tokens.
PUBLISHED_FORMATS = [
    SecretRule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("host_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]
RULES = [ASSIGNMENT, ACCESS_KEY, HEX_KEY, *PUBLISHED_FORMATS]


def _strings(kind, value) -> set[str] | None:
    """All strings that a part of an expression matches, or None if there are many."""
    found: set[str] | None = None
    if kind is expressions.LITERAL:
        found = {chr(value)}
    elif kind is expressions.AT:
        found = {""}
    elif kind is expressions.IN:
        found = set()
        for inner, held in value:
            low, high = (held, held) if inner is expressions.LITERAL else held if inner is expressions.RANGE else (0, MOST_STRINGS)
            if high - low >= MOST_STRINGS:
                return None
            found |= {chr(c) for c in range(low, high + 1)}
    elif kind is expressions.SUBPATTERN:
        found = _sequence(value[-1])
    elif kind is expressions.BRANCH:
        parts = [_sequence(part) for part in value[1]]
        found = None if None in parts else set().union(*parts)
    elif kind is expressions.MAX_REPEAT and value[1] <= 4:
        one = _sequence(value[2])
        if one is not None and len(one) ** value[1] <= MOST_STRINGS:
            found = {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return found if found is not None and len(found) <= MOST_STRINGS else None


def _sequence(parts: Iterable) -> set[str] | None:
    found = {""}
    for kind, value in parts:
        here = _strings(kind, value)
        if here is None or len(found) * len(here) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in here}
    return found


def _both(one: set[frozenset], other: set[frozenset]) -> set[frozenset]:
    """Alternatives of needing both, without those that another one implies."""
    joined = {a | b for a in one for b in other}
    return {a for a in joined if not any(b < a for b in joined)}


def _trigrams(strings: set[str]) -> set[frozenset]:
    return {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in (text.lower() for text in strings)}


def _needed(parts: Iterable) -> set[frozenset]:
    needed, run = {frozenset()}, {""}
    for kind, value in parts:
        here = _strings(kind, value)
        if here is not None and len(run) * len(here) <= MOST_STRINGS:
            run = {a + b for a in run for b in here}
            continue
        needed, run = _both(needed, _trigrams(run)), here or {""}
        if here is None:
            inner = {frozenset()}
            if kind is expressions.SUBPATTERN:
                inner = _needed(value[-1])
            elif kind is expressions.MAX_REPEAT and value[0]:
                inner = _needed(value[2])
            elif kind is expressions.BRANCH:
                inner = set().union(*(_needed(part) for part in value[1]))
            needed = _both(needed, inner)
    return _both(needed, _trigrams(run))


def mandatory_trigrams(pattern: str) -> list[list[str]]:
    """Alternative sets of lower-case trigrams: every match of ``pattern`` holds
    all of at least one set.  Without such trigrams the list is empty."""
    found = _needed(expressions.parse(pattern))
    return [] if frozenset() in found else sorted(sorted(grams)[:MOST_TRIGRAMS] for grams in found)


def trigram_index(documents: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index of the given lower-case trigrams: ``(gram, doc_id)``
    for each trigram that a document's text holds in either case."""
    texts = documents.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in grams)))
    return texts.select(F.explode_outer(held).alias("gram"), "doc_id").where("gram is not null")


def candidates(index: DataFrame, needs: dict[str, list[list[str]]]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rule that may match it: those of which all
    trigrams of one alternative list the document."""
    rows = [
        (kind, turn, gram, 1 << bit, (1 << len(grams)) - 1)
        for kind, sets in needs.items()
        for turn, grams in enumerate(sets)
        for bit, gram in enumerate(grams)
    ]
    terms = index.sparkSession.createDataFrame(rows, "kind string, turn int, gram string, bit bigint, full bigint")
    met = index.join(F.broadcast(terms), "gram").groupBy("doc_id", "kind", "turn", "full").agg(F.bit_or("bit").alias("bits"))
    return met.where("bits = full").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """The matches of a rule in a text as (start, rank, end, kind).

    Spark gives matches and the gaps between them but no positions, so those
    are summed from the lengths.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(x["value"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, add, lambda state: state["spans"])).otherwise(none)


def find_secrets(documents: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: the spans (start, rank, end, kind) that the
    rules find in its whole text, by start and then in the order of the rules.

    Positions count code points from 0 and ends are exclusive.  A null text has
    no secrets.  All columns and rows are kept, rows that repeat a ``doc_id`` or
    have none included; a column named ``secrets`` is replaced.
    """
    documents = documents.drop("secrets")
    needs = {rule.kind: sets for rule in rules if (sets := mandatory_trigrams(rule.pattern))}
    text = F.col("text")

    def spans(rule: SecretRule) -> Column:
        return _spans(text, rule, rules.index(rule))

    always = [spans(rule) for rule in rules if rule.kind not in needs]
    sorted_spans = lambda found: F.array_sort(F.coalesce(F.flatten(F.array(*found)), F.array())) if found else F.array()
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    if not needs:
        return documents.withColumn("secrets", sorted_spans([none, *always]))

    grams = sorted({gram for sets in needs.values() for one in sets for gram in one})
    index = stored(trigram_index(documents, grams), "trigram-index")
    listed = {row.gram: row["count"] for row in index.groupBy("gram").count().collect()}  # a row for each trigram of the rules
    possible = stored(candidates(index, needs), "secret-candidates")
    # A candidate holds the rarest trigram of one alternative, so no other text has to travel to the candidates.
    # An alternative with a trigram that no text holds has none.
    met_sets = [one for sets in needs.values() for one in sets if all(gram in listed for gram in one)]
    rarest = sorted({min(one, key=listed.get) for one in met_sets})

    def holds_any(low: Column) -> Column:
        return reduce(or_, (F.contains(low, F.lit(gram)) for gram in rarest), F.lit(False))

    # A filter evaluates each mention of an expression anew; as an element, the lower-case text is made once.
    marked = documents.withColumn("secrets", F.coalesce(F.exists(F.array(F.lower(text)), holds_any), F.lit(False)))
    plain = marked.where("not secrets").withColumn("secrets", sorted_spans([none, *always]))
    possible = possible.select(F.col("doc_id").alias("candidate"), F.col("kinds").alias("candidate_kinds"))
    met = marked.where("secrets").join(possible, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    verified = [
        F.when(F.array_contains("candidate_kinds", rule.kind), spans(rule)).otherwise(none) for rule in rules if rule.kind in needs
    ]
    return plain.union(met.withColumn("secrets", sorted_spans([*always, *verified])).select(plain.columns))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    named = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(named, ",")
