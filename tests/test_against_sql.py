"""Each job with a reference SQL statement returns the same rows as that statement.

The statements run in DuckDB over the same Parquet tables; they are run on the
smallest scale and on the odd tables (NULLs, repeated rows, repeated keys).
"""

import importlib
import inspect

import pytest

from tests.compare import assert_same_rows, duck_connection
from tests.conftest import data_root

MODULES = ["reports", "silver", "dimensions", "traffic", "incremental", "network", "deliveries", "registry", "revisions", "schedules", "analytics"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(f"aerolake.plans.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            sql = getattr(mod, fn_name.upper() + "_SQL", None)
            if params[:2] == ["spark", "root"] and sql:
                out.append(pytest.param(fn, sql, id=f"{name}.{fn_name}"))
    return out


PAIRS = _pairs()


def test_every_plan_module_has_checked_jobs():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    expected = duck_connection(root).sql(sql).df()
    assert_same_rows(job(spark, root), expected)
