"""Every job with reference SQL returns the same rows as that SQL on an embedded database."""

from __future__ import annotations

import pytest
from compare import data_dir, diff, duckdb_over

from tablesync.plans import jobs, reference_sql, reference_sql_names

# Jobs registered under a name that is taken by a Python builtin or module.
JOB_NAMES = {"trim_spaces": "trim_spaces_job", "upsert": "upsert_billing",
             "load_by_position": "load_by_position_job"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, scale, name):
    root = data_dir(scale)
    job = getattr(jobs, JOB_NAMES.get(name, name))
    got = job(spark, root).collect()
    want = duckdb_over(root).execute(reference_sql(name)).fetchall()
    problem = diff(got, want)
    assert problem is None, problem
