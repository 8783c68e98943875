"""Parsing JSON page bodies into records, with a quarantine for bad input.

A page body is a JSON array of record objects.  Each body is parsed into
Spark's VARIANT type (``try_parse_json``), which keeps every field and its JSON
kind, so the declared schema can be applied, drift can be measured and bad
items can be set aside, all inside the JVM and with no schema inference pass.
One merged schema per page tells whether all its elements are good; such a
clean page is read straight into the declared struct with ``from_json``, and
only the other pages are checked element by element.

* A **bad file** is a body that is not a valid JSON array.
* A **bad record** is an element that is not an object, or whose declared
  field holds a non-null value of the wrong JSON kind (text where a number is
  due, or a number, boolean, object or array where text is due).

Everything else is a good record.  Extra fields are allowed.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import NUMERIC_FIELDS, RECORD_FIELDS, RECORD_SCHEMA

log = logging.getLogger(__name__)

_NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_EL = "_element"
_KEYS = "_keys"


def _path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def _kind(field: str, el: Column) -> Column:
    return F.schema_of_variant(F.try_variant_get(el, _path(field), "variant"))


def _field_ok(field: str, el: Column) -> Column:
    kind = _kind(field, el)
    if field in NUMERIC_FIELDS:
        ok = kind.rlike(_NUMBER_KIND) | (kind == "VOID")
    else:
        ok = kind.isin("STRING", "VOID")
    return kind.isNull() | ok


def _object_keys(el: Column) -> Column:
    return F.map_keys(F.try_variant_get(el, "$", "map<string,variant>"))


def is_bad_record(el: Column) -> Column:
    """True for an element that is not an object or holds a declared field of
    the wrong JSON kind."""
    fields_ok = [_field_ok(f, el) for f in RECORD_FIELDS]
    all_ok = fields_ok[0]
    for c in fields_ok[1:]:
        all_ok = all_ok & c
    return _object_keys(el).isNull() | ~all_ok


def _whole(body: Column) -> Column:
    """The body inside an array that ends with a mark.

    The parser stops after the first value of a text, so a body followed by
    more text would pass; here it leaves the mark out of its place.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))


def _value(whole: Column) -> Column:
    """The body's value from :func:`_whole`; null unless it is the whole body."""
    at_end = F.try_variant_get(whole, "$[1]", "string") == "end"
    alone = F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(at_end & alone, F.try_variant_get(whole, "$[0]", "variant"))


def _accept_repeated_names(pages: DataFrame) -> None:
    """Have the session's VARIANT parser keep the last of an object's fields of
    one name, as ``from_json`` does; by default it refuses the whole text.

    The setting counts when a query runs, so it stays on for the session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _elements(value: Column, body: Column) -> Column:
    """The elements of a page's array, from its parsed ``value`` or, where that
    is null, from ``body``; null when the body is no JSON array.

    A VARIANT has a greatest size.  The elements of a page beyond it are parsed
    one by one, inside an array that ends with a mark as in :func:`_whole`.
    """
    alone = F.from_json(F.concat(F.lit("["), body, F.lit(',["end"]]')), "array<array<variant>>")
    large = F.when(F.size(alone) == 2, F.element_at(alone, 1))
    return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), large)


def _items(body: Column) -> Column:
    return _elements(_value(_whole(body)), body)


_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")
_RECORDS = T.ArrayType(RECORD_SCHEMA)


def clean_file(schema: Column, items: Column) -> Column:
    """True for a page whose elements are all objects whose declared fields
    all hold null or a value of the right JSON kind.

    Decided from ``schema``, the ``schema_of_variant`` of the whole array,
    which merges the elements' field types (a field of mixed kinds shows as
    VARIANT): it must be flat, and every declared field's merged type allowed.
    A page too large for one VARIANT has no such schema and isn't called clean.
    """
    ok = schema.rlike(r"^ARRAY<(VOID|OBJECT<[^<>`]*>)>$")
    for f in RECORD_FIELDS:
        kind = F.regexp_extract(schema, r"(?:<|, )" + f + r": ([A-Z]+)", 1)
        allowed = ("", "VOID") + (_NUMBER_TYPES if f in NUMERIC_FIELDS else ("STRING",))
        ok = ok & kind.isin(*allowed)
    return F.coalesce(items.isNotNull() & ok & ~F.exists(items, lambda el: F.is_variant_null(el)), F.lit(False))


def _parsed(pages: DataFrame, keep_cols: list[Column]) -> DataFrame:
    """Each page parsed once: ``_v`` (VARIANT), ``_items`` (its elements, null
    when the body is not a JSON array) and ``_schema`` (their merged schema),
    each computed in its own projection so later steps share them."""
    _accept_repeated_names(pages)
    whole = pages.select(*keep_cols, "body", _whole(F.col("body")).alias("_w"))
    parsed = whole.select(*[c for c in whole.columns if c != "_w"], _value(F.col("_w")).alias("_v"))
    return parsed.select(
        *[c for c in parsed.columns if c != "_v"],
        _elements(F.col("_v"), F.col("body")).alias("_items"),
        F.schema_of_variant("_v").alias("_schema"),
    )


def read_records(pages: DataFrame, keep: list = (), observation: Observation | None = None) -> DataFrame:
    """Good records of page files with the declared fields, then ``keep``,
    then ``element_index``.

    A clean page (see :func:`clean_file`) is read straight into the declared
    struct by ``from_json``; any other page has each element checked on its
    VARIANT value, and bad elements are left out.  Both give the same values
    for a good record.  With ``observation``, the query that consumes the
    records also counts the pages that are not clean (``flagged``): when it is
    zero there is nothing to quarantine.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    staged = _parsed(pages, keep_cols).withColumn("_clean", clean_file(F.col("_schema"), F.col("_items")))
    if observation is not None:
        staged = staged.observe(observation, F.count_if(~F.col("_clean")).alias("flagged"))
    kept = [c for c in staged.columns if c not in ("body", "_items", "_schema", "_clean")]
    fast = F.from_json("body", _RECORDS)
    slow = F.transform(
        "_items", lambda el: F.when(~is_bad_record(el), F.struct(*_record_fields(el)))
    )
    records = F.when(F.col("_clean"), fast).otherwise(slow)
    # The outer form keeps the optimizer from adding (and pushing down) a
    # non-empty-array filter that would evaluate the whole expression twice.
    rows = staged.select(*kept, F.posexplode_outer(records).alias("element_index", "_r"))
    return rows.where(F.col("_r").isNotNull()).select(
        *[F.col(f"_r.{f}").alias(f) for f in RECORD_FIELDS], *kept, "element_index"
    )


def all_pages_clean(checked: Observation) -> bool:
    """Whether the observed pass of :func:`read_records` saw only clean pages.  A missing
    metric counts as not clean, so the quarantine pass then runs in full."""
    try:
        return checked.get.get("flagged") == 0
    except Exception:
        log.info("page check metric unavailable; reading the quarantine in full")
        return False


def _record_fields(el: Column) -> list[Column]:
    return [
        F.try_variant_get(el, _path(f), "double" if f in NUMERIC_FIELDS else "string").alias(f)
        for f in RECORD_FIELDS
    ]


def page_elements(pages: DataFrame, outer: bool = False) -> DataFrame:
    """One row per element of every readable page.

    Keeps the page columns other than ``body`` and adds ``element_index``
    (0-based), ``_element`` (VARIANT), ``_keys`` (the object's field names, null
    when the element is not an object) and ``bad`` (the element is a bad
    record).  With ``outer=True`` unreadable and empty pages keep one row with
    a null ``element_index``, and ``readable`` tells them apart.
    """
    _accept_repeated_names(pages)
    keep = [c for c in pages.columns if c != "body"]
    parsed = pages.select(*keep, _items(F.col("body")).alias("_items"))
    rows = parsed.select(
        *keep,
        F.col("_items").isNotNull().alias("readable"),
        F.posexplode_outer("_items").alias("element_index", _EL),
    )
    if not outer:
        rows = rows.where(F.col("element_index").isNotNull())
    rows = rows.withColumn(_KEYS, _object_keys(F.col(_EL)))
    bad = F.col("element_index").isNotNull() & is_bad_record(F.col(_EL))
    return rows.withColumn("bad", bad)


def record_columns(extra_fields: list[str] = ()) -> list[Column]:
    """The declared fields (and any extra ones, as text) of good records."""
    cols = [
        F.try_variant_get(F.col(_EL), _path(f), "double" if f in NUMERIC_FIELDS else "string").alias(f)
        for f in RECORD_FIELDS
    ]
    cols += [F.try_variant_get(F.col(_EL), _path(f), "string").alias(f) for f in extra_fields]
    return cols


def good_records(elements: DataFrame, extra_fields: list[str] = (), keep: list = ()) -> DataFrame:
    """Good records with the declared schema, then ``extra_fields``, then ``keep``."""
    good = elements.where(F.col("element_index").isNotNull() & ~F.col("bad"))
    return good.select(*record_columns(extra_fields), *keep)


def extra_field_names(elements: DataFrame) -> list[str]:
    """Field names of good records outside the declared ones, sorted.

    Runs one aggregation and brings only the distinct names to the driver.
    """
    declared = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    rows = (
        elements.where(F.col("element_index").isNotNull() & ~F.col("bad"))
        .select(F.explode(F.array_except(F.col(_KEYS), declared)).alias("field"))
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def quarantined(pages: DataFrame, keep: list = ()) -> DataFrame:
    """Bad files and bad records: ``(path, element_index, raw)`` then ``keep``.

    ``raw`` is the whole body for a bad file (``element_index`` null) and the
    element's own JSON text (compact, fields in source order) for a bad
    record.  Each file is handled on its own, with no join: the bad elements
    are found on the parsed array, and only a file holding one is parsed a
    second time to quote their text.
    """
    keep_cols = [F.col(k) if isinstance(k, str) else k for k in keep]
    staged = _parsed(pages, [F.col("path"), *keep_cols])
    kept = [c for c in staged.columns if c not in ("path", "body", "_items", "_schema")]
    bad_index = F.when(
        clean_file(F.col("_schema"), F.col("_items")), F.array().cast("array<int>")
    ).otherwise(
        F.filter(
            F.transform("_items", lambda el, i: F.when(is_bad_record(el), i)), lambda i: i.isNotNull()
        )
    )
    unreadable = F.col("_items").isNull()
    found = staged.select("path", "body", *kept, unreadable.alias("_unreadable"), bad_index.alias("_bad"))
    texts = found.withColumn(
        "_texts", F.when(~F.col("_unreadable") & (F.size("_bad") > 0), F.from_json("body", "array<string>"))
    )

    def item(i: Column, raw: Column) -> Column:
        return F.struct(i.cast("int").alias("element_index"), raw.alias("raw"), F.lit(True).alias("_hit"))

    entries = F.when(
        F.col("_unreadable"), F.array(item(F.lit(None), F.col("body")))
    ).otherwise(F.transform("_bad", lambda i: item(i, F.element_at(F.col("_texts"), i + 1))))
    # Filtering after the outer explode, on its own output, keeps the
    # optimizer from pushing a filter down that would repeat the parse.
    rows = texts.select("path", *kept, F.inline_outer(entries)).where(F.col("_hit"))
    return rows.select("path", "element_index", "raw", *kept)


@dataclass
class PageRead:
    """Good records and the quarantine of one read of page files."""

    records: DataFrame
    quarantine: DataFrame


def read_json_quarantine(pages: DataFrame, keep: list[str] = ("path", "folder", "page")) -> PageRead:
    """Read page files with the declared record schema, setting bad input aside."""
    return PageRead(
        records=read_records(pages, keep=list(keep)).drop("element_index"),
        quarantine=quarantined(pages),
    )


def read_json_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Records of one snapshot folder, keeping every field seen.

    Columns: the 16 declared fields, then other fields seen in the folder as
    text in name order, then ``processing_date`` (the folder) and ``page``.
    Raises ``FileNotFoundError`` when the folder has no files.
    """
    chosen = pages.where(F.col("folder") == F.lit(folder))
    if chosen.limit(1).count() == 0:
        raise FileNotFoundError(f"no page files in folder {folder!r}")
    elements = page_elements(chosen)
    extras = extra_field_names(elements)
    return good_records(
        elements, extras, keep=[F.col("folder").alias("processing_date"), "page"]
    )


def schema_drift_report(pages: DataFrame) -> DataFrame:
    """Per snapshot folder: files, unreadable files, records, mistyped records,
    extra fields and declared fields missing from every good record."""
    from strata.sources.page_files import snapshot_pages

    el = page_elements(snapshot_pages(pages), outer=True)
    good = F.col("element_index").isNotNull() & ~F.col("bad")
    declared = F.array(*[F.lit(f) for f in RECORD_FIELDS])
    present = {
        f: F.coalesce(F.max(F.when(good, F.array_contains(F.col(_KEYS), f))), F.lit(False))
        for f in RECORD_FIELDS
    }
    agg = el.groupBy("folder").agg(
        F.count_if(F.col("element_index").isNull() | (F.col("element_index") == 0)).alias("files"),
        F.count_if(~F.col("readable")).alias("unreadable_files"),
        F.count_if(F.col("element_index").isNotNull()).alias("records"),
        F.count_if(F.col("bad")).alias("mistyped_records"),
        F.array_sort(
            F.array_distinct(
                F.flatten(F.collect_set(F.when(good, F.array_except(F.col(_KEYS), declared))))
            )
        ).alias("extra_fields"),
        *[present[f].alias(f"_has_{f}") for f in RECORD_FIELDS],
    )
    missing = F.array_sort(
        F.array_compact(
            F.array(*[F.when(~F.col(f"_has_{f}"), F.lit(f)) for f in RECORD_FIELDS])
        )
    )
    return agg.select(
        "folder",
        F.col("files").cast("long"),
        F.col("unreadable_files").cast("long"),
        F.col("records").cast("long"),
        F.col("mistyped_records").cast("long"),
        "extra_fields",
        missing.alias("missing_fields"),
    )
