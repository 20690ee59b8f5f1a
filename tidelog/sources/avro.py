"""Avro files with declared, versioned record schemas.

Rows are written under the schema of their version and read back under a
newer reader schema, which fills fields added since with their defaults.
Spark's Avro file source is used by its class name, which works wherever
the ``spark-avro`` module is on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_TIMESTAMP = {"type": "long", "logicalType": "timestamp-micros"}

# Customer record, version 1: id, name and email are required.
CUSTOMER_V1 = {
    "type": "record",
    "name": "Customer",
    "namespace": "tidelog.customers",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "name", "type": "string"},
        {"name": "email", "type": "string"},
        {"name": "schema_version", "type": "int"},
        {"name": "written_at", "type": _TIMESTAMP},
    ],
}

# Version 2 adds a required phone with a default, so old records still read.
CUSTOMER_V2 = {
    **CUSTOMER_V1,
    "fields": CUSTOMER_V1["fields"] + [{"name": "phone", "type": "string", "default": ""}],
}

CUSTOMER_SCHEMAS = {1: CUSTOMER_V1, 2: CUSTOMER_V2}


def required_fields(schema: dict) -> list[str]:
    """Fields whose Avro type does not admit null."""
    out = []
    for f in schema["fields"]:
        t = f["type"]
        if not (isinstance(t, list) and "null" in t):
            out.append(f["name"])
    return out


def rejected_rows(df: DataFrame, schema: dict, id_col: str = "id") -> DataFrame:
    """Rows that cannot be written under ``schema``: one row per (row, failing field)."""
    checks = [F.when(F.col(f).isNull(), F.lit(f)) for f in required_fields(schema) if f in df.columns]
    failing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return df.select(id_col, F.explode(failing).alias("field"))


def write_avro(df: DataFrame, schema: dict, path: str) -> DataFrame:
    """Write the rows that meet ``schema`` and return those that do not (with the field)."""
    required = [f for f in required_fields(schema) if f in df.columns]
    ok = F.lit(True)
    for f in required:
        ok = ok & F.col(f).isNotNull()
    names = [f["name"] for f in schema["fields"]]
    df.where(ok).select(*names).write.format(AVRO_FORMAT).option("avroSchema", json.dumps(schema)).save(path)
    return rejected_rows(df, schema)


def read_avro(spark: SparkSession, path: str, schema: dict | None = None) -> DataFrame:
    """Read Avro files, optionally through a (newer) reader schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        reader = reader.option("avroSchema", json.dumps(schema))
    return reader.load(path)
