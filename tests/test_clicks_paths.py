"""Both physical paths of the parsed-records operator give the same rows.

A scan with few tasks de-duplicates raw records before parsing; a scan with
many tasks parses first and de-duplicates the narrow parsed columns.  Local
test files are single row groups, so the second path is forced here by
spreading the input over more partitions than there are cores.
"""

from __future__ import annotations

import os

from tests.conftest import as_multiset
from tidelog.operators import clicks as ops
from tidelog.plans.common import click_log


def test_parse_before_and_after_dedup_agree(spark, data_root):
    for folder in ("sf0.001", "odd"):
        log = click_log(spark, os.path.join(data_root, folder))
        spread = log.repartition(4 * spark.sparkContext.defaultParallelism)
        assert spread.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        assert log.rdd.getNumPartitions() < spark.sparkContext.defaultParallelism
        a = ops.clicks(log, envelope=["key", "timestamp"], rename={"timestamp": "arrived"}, validity=True)
        b = ops.clicks(spread, envelope=["key", "timestamp"], rename={"timestamp": "arrived"}, validity=True)
        assert as_multiset(a.collect()) == as_multiset(b.collect())
        assert a.count() == log.select("topic", "partition", "offset").distinct().count()
