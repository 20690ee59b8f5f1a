"""tidelog: clickstream and keyed-log analytics on Spark DataFrames.

The package is organised by role:

- ``functions``: column expressions (payload parsing, the fraud IP rule,
  metric names, binary counts, text formats).
- ``sources``: readers and writers for topic dumps, text files and Avro.
- ``operators``: DataFrame-to-DataFrame building blocks (ordering, compaction,
  screening, distributions, change capture).
- ``streaming``: Structured Streaming jobs and idempotent sinks.
- ``plans``: the named queries, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
