"""Named tables that jobs load once and then query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trainyard.storage import list_partition_numbers, publish


@dataclass(frozen=True)
class TableStore:
    """Versioned Parquet tables under one ``root`` directory, with no metastore required.

    Replacing a table adds a ``version=N`` directory rather than deleting files, so concurrent
    readers are unaffected and a failed write leaves the previous version current.
    """

    spark: SparkSession
    root: str

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._version(name) > 0

    def save(self, df: DataFrame, name: str, mode: str = "replace") -> None:
        """Write ``df`` to the table in 'replace' or 'append' mode."""
        if mode not in ("replace", "append"):
            raise ValueError(f"the mode must be 'replace' or 'append', got {mode!r}")
        version = self._version(name)
        if mode == "append" and version:
            df.write.parquet(self._path(name, version), mode="append")
        else:
            publish(self.spark, self._path(name, version + 1), df.write.parquet)

    def load(self, name: str) -> DataFrame:
        """Read the latest version of the table."""
        version = self._version(name)
        if not version:
            raise FileNotFoundError(f"there is no table {name} in {self.root}")
        return self.spark.read.parquet(self._path(name, version))

    def query(self, sql: str, *table_names: str) -> DataFrame:
        """Run SQL that references the named tables as placeholders: ``SELECT * FROM {fraud}``."""
        return self.spark.sql(sql, **{name: self.load(name) for name in table_names})

    def _version(self, name: str) -> int:
        return max(
            list_partition_numbers(self.spark, f"{self.root}/{name}", "version"),
            default=0,
        )

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/version={version}"
