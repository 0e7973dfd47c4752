"""Every batch job plans without Python evaluation: all work stays in the JVM."""

import contextlib
import inspect
import io

import pytest

from seatflow.plans import jobs

BATCH_JOBS = [
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "etl_batch_run"
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, sf_dir).explain()
    plan = out.getvalue()
    assert "Physical Plan" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan
