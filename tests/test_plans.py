"""Physical plan properties that matter at scale."""

from clickvane.plans import archive, tracking
from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_parses_once_and_aggregates_partially(spark):
    df = archive.total_counts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    physical = _plan(df)
    assert "partial_count" in physical
    assert "PythonUDF" not in physical and "EvalPython" not in physical
    assert "file_path" not in physical and "line_no" not in physical


def test_view_counts_shuffle_only_projected_columns(spark):
    df = tracking.all_view_counts(spark, data_dir("sf0.001"))
    physical = _plan(df)
    assert "EvalPython" not in physical
    assert physical.count("Exchange") <= 2
