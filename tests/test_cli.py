"""The command-line job runner."""

from __future__ import annotations

import pytest

from cellar.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, small_dir, scratch):
    main(["trailing_counts", "--data-dir", small_dir, "--run-date", "2024-03-21", "--out", f"{scratch}/out"])
    got = spark.read.parquet(f"{scratch}/out")
    assert got.columns == ["buyer_pin", "sku_id", "c1", "c3", "c7", "c14"]
    assert got.count() > 0
