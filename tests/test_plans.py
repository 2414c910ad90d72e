"""Physical plans of the batch jobs: no Cartesian products and no Python evaluation."""

import inspect

import pytest

from starfold.operators import imports as im
from starfold.plans import jobs
from starfold.sources.tables import load_tables
from tests.conftest import data_dir

# jobs that write tables or run streams are exercised by their own tests
SKIP_PREFIXES = ("apply_", "stream_", "ingest_", "export_", "audit_", "cascade_", "merge_",
                 "rating_change_rejects", "touched_store_stats", "assign_rating_ids",
                 "refreshed_", "store_standing_by_day", "advance_", "predict_", "restore_",
                 "user_data_export", "_")
BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith(SKIP_PREFIXES)
    and [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
    == ["spark", "root"]
)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    check_plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_import_plan(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    lines = spark.createDataFrame(
        [], "seq bigint, ts timestamp_ntz, user_email string, store_email string, rating string, "
            "comment string")
    check_plan(im.with_imported(t, im.judge_lines(t, lines)))


def check_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PythonUDF" not in plan
