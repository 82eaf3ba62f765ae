"""Every job with reference SQL returns the same rows as its DuckDB query."""

import pytest

from compare import compare, duckdb_rows
from throttlescope.plans import jobs
from throttlescope.plans.oracle import ORACLE_SQL


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, f"{name}_job")(spark, data_dir)
    cols, expected = duckdb_rows(data_dir, ORACLE_SQL[name])
    assert cols == df.columns
    problems = compare([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
