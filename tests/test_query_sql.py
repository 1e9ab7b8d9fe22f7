"""Each query with plain SQL of its result returns the same rows as that SQL run in
DuckDB, on the shared tables and on the small table set with odd rows."""

import pytest

from finspark.plans.sql import query_sql
from support import compare_frames, duckdb_result, query_function, sf_dir

SQL = query_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_query_sql(spark, name, scale):
    data = sf_dir(scale)
    got = query_function(name)(spark, data).toPandas()
    want = duckdb_result(SQL[name], data)
    problems = compare_frames(got, want)
    assert not problems, problems
