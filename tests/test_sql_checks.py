"""Every job that has a DuckDB statement returns the same rows as that statement."""

import importlib
import pkgutil

import pytest

import tallykit.plans as plans
from tallykit.plans import check_sql, check_sql_names

from compare import assert_same_rows


def _job(name):
    for info in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"tallykit.plans.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", check_sql_names())
def test_job_matches_sql(spark, data_dir, name):
    assert_same_rows(_job(name)(spark, data_dir), data_dir, check_sql(name))


@pytest.mark.parametrize("name", check_sql_names())
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(_job(name)(spark, odd_dir), odd_dir, check_sql(name))
