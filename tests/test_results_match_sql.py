"""Test that each job with an exact result matches its reference SQL and avoids cross joins and row-at-a-time UDFs."""

import importlib
import pkgutil

import pytest

from flightlens import plans
from tests.comparing import assert_no_cross_joins_or_row_udfs, assert_same_rows, run_sql


def _get_job_sql_pairs():
    """Yield each job with its reference SQL, e.g. ``delays.top_routes`` with ``delays_sql.TOP_ROUTES_SQL``."""
    modules = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for module in sorted(name for name in modules if f"{name}_sql" in modules):
        job_module, sql_module = (
            importlib.import_module(f"{plans.__name__}.{module}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, job in vars(job_module).items():
            if getattr(job, "__module__", None) == job_module.__name__ and hasattr(
                sql_module, f"{name.upper()}_SQL"
            ):
                yield pytest.param(
                    job, getattr(sql_module, f"{name.upper()}_SQL"), id=name
                )


@pytest.mark.parametrize(("job", "sql"), list(_get_job_sql_pairs()))
def test_job_matches_reference_sql(spark, data_dir, job, sql):
    result = job(spark, data_dir)
    assert_same_rows(result, run_sql(sql, data_dir))
    assert_no_cross_joins_or_row_udfs(result)
