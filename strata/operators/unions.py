"""Stacking tables by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """``UNION ALL`` of ``frames`` matched by column name.

    Columns come in first-seen order; a column an input lacks is null in its
    rows; duplicates stay.  A column whose type differs between inputs is cast
    to text in every input, so no value is lost to a numeric coercion.
    """
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, set] = {}
    order: list[str] = []
    for df in frames:
        for f in df.schema.fields:
            if f.name not in types:
                types[f.name] = set()
                order.append(f.name)
            types[f.name].add(f.dataType)
    text = {name for name, ts in types.items() if len(ts) > 1}
    merged = {name: next(iter(ts)) for name, ts in types.items() if name not in text}
    merged.update({name: T.StringType() for name in text})

    def aligned(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *[
                (F.col(n).cast(merged[n]) if n in present else F.lit(None).cast(merged[n])).alias(n)
                for n in order
            ]
        )

    return reduce(lambda a, b: a.unionByName(b), [aligned(df) for df in frames])
