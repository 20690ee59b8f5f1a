"""Shared table access and the DuckDB statement of the click parsing rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.sources.topics import read_topic, table_path


def click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clickstream topic dump."""
    return read_topic(spark, table_path(tables_dir, "click_log"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def _int_field(name: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{name}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(j, '$.{name}') AS {sql_type}) END"
    )


def _str_field(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"


def _ok_int(name: str, sql_type: str) -> str:
    t = f"json_type(j, '$.{name}')"
    return f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.{name}') AS {sql_type}) IS NOT NULL))"


def _ok_str(name: str) -> str:
    t = f"json_type(j, '$.{name}')"
    return f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))"


# DuckDB statement of the parsing rule: distinct records of click_log with the
# seven payload fields typed strictly and is_valid; env_ts is the envelope time.
CLICKS_CTE_SQL = f"""
rec AS (SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" AS env_ts FROM click_log),
doc AS (
  SELECT *, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j FROM rec
),
clicks AS (
  SELECT topic, "partition", "offset", key, value, env_ts,
    {_int_field('timestamp', 'BIGINT')} AS "timestamp",
    {_str_field('ip')} AS ip,
    {_str_field('user')} AS "user",
    {_str_field('action')} AS action,
    {_str_field('domain')} AS domain,
    {_str_field('campaign')} AS campaign,
    {_int_field('cost', 'INTEGER')} AS cost,
    COALESCE(j IS NOT NULL AND {_ok_int('timestamp', 'BIGINT')} AND {_ok_str('ip')} AND {_ok_str('user')}
      AND {_ok_str('action')} AND {_ok_str('domain')} AND {_ok_str('campaign')}
      AND {_ok_int('cost', 'INTEGER')}, FALSE) AS is_valid
  FROM doc
)
"""

# The fraud rule in DuckDB: four dot-separated parts, first two joined equal a prefix.
DUCKDB_FRAUD_FLAG = (
    "COALESCE(length(ip) - length(replace(ip, '.', '')) = 3 "
    "AND split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) IN ('3.3', '4.4'), FALSE)"
)
