"""Allow and block verdicts for page addresses.

Hand-written rules by host and path prefix decide where they fit.  The other
addresses are judged by gradient-boosted trees over lexical features, trained
on the addresses that the rules decide.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.samples import low_hash

SAMPLE_ADDRESSES = 5000
SMOOTHING = 10.0
FEATURES = ["length", "depth", "digit_share", "hyphens", "dots", "entropy", "parameters", "suffix_odds"]


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def located(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of each ``url``; both are
    empty if the address is null or has no ``://``."""
    url, mark = F.coalesce("url", F.lit("")), F.instr("url", "://")
    rest = F.when(mark > 0, F.substr(url, mark + 3)).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"(?s)^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumn("host", F.translate(host, upper, lower)).withColumn("path", path)


def ruled(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` (host and path of the longest rule that fits, else null) and
    its ``rule_verdict``.  A rule fits its host and that host's subdomains."""

    def fits(rule: Rule) -> Column:
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))
        return on_host & F.startswith("path", F.lit(rule.path))

    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in reversed(ordered):
        name = F.when(fits(rule), rule.host + rule.path).otherwise(name)
        verdict = F.when(fits(rule), rule.verdict).otherwise(verdict)
    return pages.withColumn("rule", name).withColumn("rule_verdict", verdict)


def suffix_of(host: str) -> Column:
    return F.substring_index(host, ".", -1)


def lexical(pages: DataFrame) -> DataFrame:
    """Add the lexical features of each address that need no training."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    shares = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda d: d == c)) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - p * F.log2(p))
    return pages.withColumns(
        {
            "length": length.cast("double"),
            "depth": F.regexp_count("path", F.lit("/[^/]")).cast("double"),
            "digit_share": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
            "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
            "dots": F.regexp_count("host", F.lit("[.]")).cast("double"),
            "entropy": F.coalesce(entropy, F.lit(0.0)),
            "parameters": F.when(query != "", F.regexp_count(query, F.lit("&")) + 1).otherwise(0).cast("double"),
            "suffix": suffix_of("host"),
        }
    )


class AddressModel(NamedTuple):
    trees: PipelineModel | None
    suffixes: DataFrame
    share: float


def _odds(blocked: Column, seen: Column, share: float) -> Column:
    """Log odds of being blocked, drawn towards the common share where few were seen."""
    held = blocked + SMOOTHING * share
    return F.log(held / (seen + SMOOTHING - held))


def _with_suffix_odds(pages: DataFrame, model: AddressModel) -> DataFrame:
    """Attach the suffix statistics.  A rule decides only addresses with the suffix
    of its own host, so there are at most as many rows as rules."""
    joined = pages.join(F.broadcast(model.suffixes), "suffix", "left")
    return joined.withColumn("suffix_odds", F.coalesce("suffix_odds", _odds(F.lit(0.0), F.lit(0.0), model.share)))


def learn(judged: DataFrame, trees: int = 15, depth: int = 4) -> AddressModel:
    """Train on addresses with a ``rule_verdict``: the trees on at most
    SAMPLE_ADDRESSES of them, in the order of a hash of the address, and the
    suffix statistics on all.

    Where the rules decided all of them alike, there is nothing to learn, and
    the model repeats that verdict.
    """
    spark = judged.sparkSession
    rows = judged.where("rule_verdict is not null").select("url", "host", "path", "rule_verdict")
    few = rows.where(low_hash("url", SAMPLE_ADDRESSES, F.lit(max(rows.count(), 1))))
    chosen = few.orderBy(F.xxhash64("url"), "url").limit(SAMPLE_ADDRESSES).collect()
    label = F.when(F.col("rule_verdict") == "block", 1.0).otherwise(0.0)
    sample = lexical(spark.createDataFrame(chosen, rows.schema)).withColumn("label", label).coalesce(1)
    blocked = sum(r.rule_verdict == "block" for r in chosen)
    share = min(max(blocked / max(len(chosen), 1), 0.01), 0.99)
    by_suffix = rows.groupBy(suffix_of("host").alias("suffix"))
    odds = by_suffix.agg(_odds(F.sum(label), F.count("*"), share).alias("suffix_odds"))
    model = AddressModel(None, spark.createDataFrame(odds.collect(), odds.schema), share)
    if blocked in (0, len(chosen)):
        return model
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1),
    ]
    return model._replace(trees=Pipeline(stages=stages).fit(_with_suffix_odds(sample, model)))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every address of a table with ``page_id`` and ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow``
    or ``block``) and ``block_score``, the trees' probability of blocking.
    Null and malformed addresses have an empty host and path and are judged by
    the trees like any other; repeated rows are judged alike.
    """
    judged = ruled(located(pages.select("page_id", "url")), rules)
    model = learn(judged)
    known = _with_suffix_odds(lexical(judged), model)
    if model.trees is None:
        known = known.withColumn("block_score", F.lit(model.share))
    else:
        known = model.trees.transform(known).withColumn("block_score", vector_to_array("probability")[1])
    own = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return known.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", own).alias("verdict"), "block_score")
