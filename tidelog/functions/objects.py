"""Typed fields of JSON objects, for logs other than the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions.clicks import STRICT_JSON, nothing_follows


def with_object_fields(df: DataFrame, value: str, types: dict[str, str]) -> DataFrame:
    """``df`` with the named fields of the object in its column ``value``.

    A field is null if it is missing, null or of another type, or if the value is no well-formed object.
    """
    schema = ", ".join(f"`{f}` {'VARIANT' if t == 'string' else t}" for f, t in types.items())
    read = F.when(nothing_follows(F.col(value)), F.from_json(value, schema, STRICT_JSON))
    # A one-element generator, so that filters and columns further up don't parse again.
    parsed = df.withColumn("_object", F.explode(F.array(read)))
    o = F.col("_object")
    text = lambda f: F.when(F.schema_of_variant(o[f]) == "STRING", F.variant_get(o[f], "$", "string"))
    return parsed.select(*df.columns, *((text(f) if t == "string" else o[f]).alias(f) for f, t in types.items()))
