"""Helpers for reading test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from trainyard.execution import create_local_df


class Tables:
    """A directory of Parquet tables, read with PyArrow and DuckDB instead of Spark."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self._database.read_parquet(str(path)).create_view(path.stem)

    def rows(self, name: str) -> list[dict]:
        """Return all rows of a table as dicts."""
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> pa.Table:
        """Run a DuckDB SQL statement against the tables and return an Arrow table."""
        return pa.table(self._database.sql(statement))


def get_sample_dir(scale: str) -> Path:
    """Return the sample data directory for a scale factor, such as 'sf0.01'."""
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def query(query_fn: Callable, scale: str | None = None) -> pytest.MarkDecorator:
    """Mark a test to receive a query's ``result``, run on ``tables`` or samples at ``scale``."""
    return pytest.mark.query(query_fn, scale)


def parametrize_queries(
    *query_fns: Callable, scale: str | None = None
) -> pytest.MarkDecorator:
    """Run a test once per query, passing the query's name as ``name``."""
    cases = [pytest.param(f.__name__, marks=query(f, scale)) for f in query_fns]
    return pytest.mark.parametrize("name", cases)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        _assert_values_equal(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_values_equal(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(expected.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths of {name}"
        _assert_values_equal(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(expected.type):
        assert actual.to_pylist() == expected.to_pylist(), name
    else:
        assert actual.type == expected.type, f"type of {name}"
        if pa.types.is_floating(expected.type):
            np.testing.assert_allclose(
                actual, expected, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual.equals(expected), f"{name}: {actual.diff(expected)[:500]}"


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Load ``values`` into a column named ``value`` and evaluate the expression on each row."""
    df = create_local_df(spark, ((value,) for value in values), f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def group_rows(rows: Iterable[dict], key: str) -> dict[object, list[dict]]:
    """Group rows by the ``key`` column."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def index_rows(rows: list[dict], *keys: str) -> dict:
    """Index rows by one or more key columns, asserting that the key is unique."""
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(map(row.get, keys)): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def are_finite(*values) -> bool:
    """Return whether all values are non-null and finite."""
    return all(value is not None and math.isfinite(value) for value in values)


def is_plausible_count(successes: int, trials: int, prob: float) -> bool:
    """Return whether a binomial count is within five standard deviations of its expected value."""
    return abs(successes - trials * prob) <= 5 * math.sqrt(trials * prob * (1 - prob))


def auc(rows: list[dict], label_col: str, score_col: str) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs ranked correctly (ties count half)."""
    negatives = np.sort([row[score_col] for row in rows if row[label_col] == 0])
    positives = [row[score_col] for row in rows if row[label_col] == 1]
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).sum() for side in ("left", "right")
    )
    return rank_sum / 2 / len(positives) / len(negatives)


def read_output_lines(folder: str | Path) -> list[str]:
    """Read the lines of all part files under a directory, recursively."""
    parts = sorted(Path(folder).rglob("part-*"))
    return [line for part in parts for line in part.read_text("utf-8").split("\n")[:-1]]


def distance_matrix(vectors: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances, with the diagonal set to infinity."""
    distances = np.array(
        [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
    )
    return distances + np.diag(np.full(len(vectors), np.inf))


def trustworthiness(vectors: np.ndarray, layout: np.ndarray, k: int = 10) -> float:
    """Score how well a layout preserves each vector's ``k`` nearest neighbours (1 is perfect)."""
    n = len(vectors)
    ranks = distance_matrix(vectors).argsort().argsort() + 1
    neighbour_ranks = np.take_along_axis(
        ranks, distance_matrix(layout).argsort()[:, :k], axis=1
    )
    return 1 - 2 * np.maximum(neighbour_ranks - k, 0).sum() / (
        n * k * (2 * n - 3 * k - 1)
    )


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the output columns of each shuffle in the physical plan, excluding cached subplans."""
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffle_columns = []
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffle_columns.append(node.output().toString())
    return shuffle_columns
