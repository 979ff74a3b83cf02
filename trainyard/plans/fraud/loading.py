"""Load payments and locations into the tables used for training and alerting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trainyard.execution import run_concurrently, create_local_df
from trainyard.functions.geo import extract_point
from trainyard.operators.profiles import describe_numbers
from trainyard.operators.selection import union_with_source
from trainyard.sources.datasets import PAYMENT_FEATURES, PAYMENTS, VENUES
from trainyard.sources.tables import TableStore
from trainyard.storage import new_scratch_folder

FRAUD_TABLE = "fraud"
LOCATIONS_TABLE = "locations"

_NUMERIC_COLUMNS = {
    FRAUD_TABLE: (*PAYMENT_FEATURES, "is_fraud"),
    LOCATIONS_TABLE: ("latitude", "longitude"),
}


def load_fraud_tables(
    spark: SparkSession, payments: str, places: str, tables: str, mode: str = "replace"
) -> DataFrame:
    """Load the 'fraud' and 'locations' tables, validate row counts and profile numeric columns.

    ``mode`` is 'replace' or 'append'.
    """
    store = TableStore(spark, tables)
    inputs = {
        FRAUD_TABLE: PAYMENTS.read(spark, payments),
        LOCATIONS_TABLE: VENUES.read(spark, places).select(
            "city", *extract_point("coordinates"), col("country_label").alias("country")
        ),
    }
    load_tasks = (
        partial(_load_and_profile, store, df, name, mode) for name, df in inputs.items()
    )
    return union_with_source(
        dict(zip(inputs, run_concurrently(spark, *load_tasks))), "table_name"
    )


def _load_and_profile(
    store: TableStore, rows: DataFrame, name: str, mode: str
) -> DataFrame:
    def count_table_rows() -> int:
        return store.query(f"SELECT count(*) FROM {{{name}}}", name).first()[0]

    expected = rows.count() + (
        count_table_rows() if mode == "append" and store.has(name) else 0
    )
    store.save(rows, name, mode)
    if (actual := count_table_rows()) != expected:
        raise RuntimeError(
            f"table {name} has {actual} rows after loading, not {expected}"
        )

    columns = _NUMERIC_COLUMNS[name]
    row_counts = create_local_df(
        store.spark, ((c, actual) for c in columns), "field string, n_rows long"
    )
    profile = row_counts.join(
        describe_numbers(store.load(name), columns), "field", "left"
    )
    return profile.fillna({"n_values": 0}).selectExpr(
        "field AS column_name", "n_rows", "n_values", "min_value", "max_value"
    )


def fraud_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fraud tables and return their row counts and value ranges."""
    tables = new_scratch_folder(spark, "fraud-tables")
    return load_fraud_tables(
        spark, PAYMENTS.path(data_dir), VENUES.path(data_dir), tables
    )
