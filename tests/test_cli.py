"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from strata.__main__ import main, resolve
from strata.plans import medallion
from support import data_dir


def test_resolve_names_a_job():
    assert resolve("plans.medallion.gold_kpi_by_size") is medallion.gold_kpi_by_size
    with pytest.raises(SystemExit):
        resolve("gold_kpi_by_size")
    with pytest.raises(SystemExit):
        resolve("plans.medallion.no_such_job")


def test_main_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "out")
    main(["plans.medallion.franchise_size_counts", data_dir("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    expected = medallion.franchise_size_counts(spark, data_dir("sf0.001"))
    assert written.columns == expected.columns
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
