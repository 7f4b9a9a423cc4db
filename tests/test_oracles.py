"""Every job with reference SQL returns what the SQL returns (DuckDB over the same tables)."""

import pytest

from compare import compare
from sparsvm import jobs
from sparsvm.oracles import ORACLE_SQL


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), ORACLE_SQL[name], sf001)
    assert not problems, problems
