"""Check that each query with a reference SQL statement returns the same result as that SQL."""

from tests.support import assert_tables_equal, parametrize_queries
from trainyard.catalog import QUERIES
from trainyard.statements import read_statements

STATEMENTS = read_statements()


@parametrize_queries(
    *(query_fn for name, query_fn in QUERIES.items() if name in STATEMENTS)
)
def test_query_matches_reference_sql(name, result, tables):
    assert_tables_equal(result, tables.sql(STATEMENTS[name]))
