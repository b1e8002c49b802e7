"""Tables written to cut lineage: whole, separate, and gone only when dropped."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException, PySparkException

from propflow.storage import SHUFFLE_CLEANUP, Workspace, cut_lineage


def test_workspace_drops_only_the_named_table(spark):
    work = Workspace(spark, "test")
    first, second = (work.write(spark.range(n).repartition(3), str(n)) for n in (10, 20))
    path = first.inputFiles()[0].rsplit("/", 1)[0]
    work.drop("10")
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)
    assert second.count() == 20
    with pytest.raises(KeyError):
        work.drop("never written")


def test_cutting_lineage_leaves_session_settings_alone(spark):
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    dealt = spark.range(100).repartition(5)
    assert dealt.count() == cut_lineage(dealt, "test").count() == dealt.count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == before
    with pytest.raises(PySparkException):
        cut_lineage(spark.range(3).selectExpr("raise_error('made up for the test')"), "test")
    assert spark.conf.get(SHUFFLE_CLEANUP, "false") == before
