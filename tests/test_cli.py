"""The command-line runner lists the queries and runs one."""

from __future__ import annotations

import os

from tidelog.__main__ import available, main


def test_lists_every_query(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "domain_cost_stats" in listed and "consumer_lag_report" in listed
    assert set(listed) == set(available())


def test_runs_a_query_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "counts")
    main(["record_count", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).first().records > 0
