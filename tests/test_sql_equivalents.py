"""Check queries against their SQL equivalents in DuckDB, and smoke-test the rest on edge-case and empty tables."""

import functools

import pytest

from fareline.registry import get_all_queries
from fareline.sql_equivalents import load_sql, list_sql_names
from tests import comparison

# These queries write and read back another query's result, so they reuse its SQL.
EQUIVALENT_QUERIES = {
    "sink_parquet_snappy": "project_trip_record",
    "debug_record_dump": "project_trip_record",
    "sink_table_create": "dated_records",
}
QUERIES_WITH_SQL = [
    name
    for name in get_all_queries()
    if EQUIVALENT_QUERIES.get(name, name) in list_sql_names()
]
QUERIES_WITHOUT_SQL = [
    name for name in get_all_queries() if name not in QUERIES_WITH_SQL
]

connect = functools.cache(comparison.connect)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_equivalent(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    result_df = get_all_queries()[name](spark, data_dir)
    comparison.assert_matches_sql(
        result_df, connect(data_dir), load_sql(EQUIVALENT_QUERIES.get(name, name))
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_handles_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, name):
    edge_case_df, empty_df = (
        get_all_queries()[name](spark, data_dir)
        for data_dir in (awkward_dir, empty_dir)
    )
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect()
    assert not empty_df.collect()


def test_load_sql_raises_for_unknown_name():
    with pytest.raises(KeyError):
        load_sql("no_such_statement")
