"""Check that the final physical plans contain no operators that scale poorly."""

import re

from tests.support import parametrize_queries
from trainyard.catalog import QUERIES


@parametrize_queries(*QUERIES.values())
def test_no_cross_join_row_wise_udf_or_single_partition_window(name, result):
    plan = result.schema.metadata[b"plan"].decode()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), name
    assert not re.search(
        r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan
    ), name
