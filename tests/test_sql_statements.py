"""Every job that has a SQL statement returns the same rows as DuckDB running
that statement over the same tables."""

import os

import pytest

from shelfwise.plans import (dashboard, exports, imports, maintenance, planning, refresh, sql_statement,
                             sql_statement_names, stock_control, storefront)
from tests.compare import assert_same_rows, duck

MODULES = [dashboard, storefront, maintenance, imports, refresh, exports, planning, stock_control]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    result = job(name)(spark, root)
    rows = result.collect()
    expected = duck(root).execute(sql_statement(name)).fetchall()
    assert_same_rows(rows, expected, result.columns, rel=1e-7, abs_=1e-7)
