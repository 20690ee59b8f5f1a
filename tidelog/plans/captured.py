"""Tables rebuilt from captured row changes: the history of every row, and orders with what they refer to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.objects import with_object_fields
from tidelog.operators.changes import ROW_KEY, current_rows
from tidelog.operators.ordering import previous_value
from tidelog.plans.common import table
from tidelog.session import new_work_dir
from tidelog.sources import tables

VERSION_COLUMNS = [*ROW_KEY, "position", "row_json", "valid_from", "valid_to"]


def row_versions(changes: DataFrame) -> DataFrame:
    """Every version of every row, from its change to the row's next one.

    ``changes`` may hold versions of an earlier run, restated by :func:`as_changes`.  Changes arrive in log order, so the
    end of a version that had one stays, and a change that comes again changes nothing.
    """
    events = changes.where(F.col("op").isin("r", "c", "u", "d")).groupBy("position").agg(
        *(F.first(c).alias(c) for c in [*ROW_KEY, "op", "after", "captured_at"]), F.max("ended_at").alias("ended_at")
    )
    # In falling order of position the previous change is the next one.
    order = [F.col("db_name"), F.col("table_name"), F.col("row_id"), F.col("position").desc()]
    ended = previous_value(events, ROW_KEY, order, "captured_at", "next_at")
    return ended.where("op <> 'd'").select(
        *ROW_KEY, "position", F.col("after").alias("row_json"), F.col("captured_at").alias("valid_from"), F.coalesce("ended_at", "next_at").alias("valid_to")
    )


def as_changes(versions: DataFrame) -> DataFrame:
    """Stored versions in the shape of changes."""
    return versions.select(*ROW_KEY, "position", F.lit("u").alias("op"), F.col("row_json").alias("after"), F.col("valid_from").alias("captured_at"), F.col("valid_to").alias("ended_at"))


def captured_row_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Add the captured changes to the stored history at ``target`` (a new one by default) and return it.

    Changes end the versions that they replace.  A rerun over the same changes leaves the history as it is.
    """
    changes = table(spark, tables_dir, "change_events").withColumn("ended_at", F.lit(None).cast("timestamp"))
    return tables.merge(spark, target or new_work_dir(spark, "row-history"), changes, row_versions, current_as_input=as_changes).select(*VERSION_COLUMNS)


CAPTURED_ROW_HISTORY_SQL = """
SELECT * EXCLUDE (op) FROM (
  SELECT db_name, table_name, row_id, position, after AS row_json, captured_at AS valid_from,
    lead(captured_at) OVER (PARTITION BY db_name, table_name, row_id ORDER BY position) AS valid_to, op
  FROM (SELECT DISTINCT * FROM change_events) WHERE op IN ('r', 'c', 'u', 'd')
) WHERE op <> 'd'
"""


def captured_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current order with its customer and product, of the same database; orders without them stay."""
    rows = current_rows(table(spark, tables_dir, "change_events").where(F.col("op").isin("r", "c", "u", "d")))

    def present(name: str, key: str, types: dict[str, str]) -> DataFrame:
        one = rows.where(F.col("table_name") == name).select("db_name", F.col("row_id").alias(key), "row_json")
        return with_object_fields(one, "row_json", types).drop("row_json")

    orders = present("orders", "order_id", {"order_date": "int", "quantity": "int", "purchaser": "bigint", "product_id": "bigint"})
    customers = present("customers", "purchaser", {"first_name": "string", "last_name": "string", "email": "string"})
    products = present("products", "product_id", {"name": "string"}).withColumnRenamed("name", "product_name")
    joined = orders.join(customers, ["db_name", "purchaser"], "left").join(products, ["db_name", "product_id"], "left")
    day = F.date_from_unix_date("order_date").alias("order_date")
    return joined.select("db_name", "order_id", day, "quantity", "purchaser", "first_name", "last_name", "email", "product_id", "product_name")


CAPTURED_ORDER_DETAILS_SQL = """
WITH present AS (
  SELECT * FROM (
    SELECT db_name, table_name, row_id, op, CASE WHEN json_type(TRY_CAST(after AS JSON)) = 'OBJECT' THEN TRY_CAST(after AS JSON) END AS j
    FROM (SELECT DISTINCT * FROM change_events) WHERE op IN ('r', 'c', 'u', 'd')
    QUALIFY row_number() OVER (PARTITION BY db_name, table_name, row_id ORDER BY position DESC) = 1
  ) WHERE op <> 'd'
),
orders AS (
  SELECT db_name, row_id AS order_id, DATE '1970-01-01' + TRY_CAST(j->>'$.order_date' AS INTEGER) AS order_date, TRY_CAST(j->>'$.quantity' AS INTEGER) AS quantity,
    TRY_CAST(j->>'$.purchaser' AS BIGINT) AS purchaser, TRY_CAST(j->>'$.product_id' AS BIGINT) AS product_id
  FROM present WHERE table_name = 'orders'
)
SELECT o.db_name, order_id, order_date, quantity, purchaser, c.j->>'$.first_name' AS first_name, c.j->>'$.last_name' AS last_name, c.j->>'$.email' AS email,
  product_id, p.j->>'$.name' AS product_name
FROM orders o
LEFT JOIN (SELECT * FROM present WHERE table_name = 'customers') c ON c.db_name = o.db_name AND c.row_id = purchaser
LEFT JOIN (SELECT * FROM present WHERE table_name = 'products') p ON p.db_name = o.db_name AND p.row_id = product_id
"""
