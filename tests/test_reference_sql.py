"""Every job with reference SQL returns exactly the SQL's rows (and order, where sorted)."""

from __future__ import annotations

import re

import pytest

from staffgrid import jobs
from staffgrid.plans.reference_sql import available, reference_sql
from tests.compare import diff, duck, rows_of
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, name, folder):
    tables = str(data_root() / folder)
    sql = reference_sql(name)
    df = getattr(jobs, name)(spark, tables)
    con = duck(tables)
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    sql_rows = rows_of(res.fetchall())
    assert df.columns == sql_cols
    ordered = re.search(r"\bORDER BY\b[^)]*$", sql.strip(), re.S) is not None
    problem = diff(rows_of(df.collect()), sql_rows, ordered)
    assert problem == "", problem
