"""Fixity checks between two replicas of WARC archives, using Merkle trees over byte ranges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from trainyard.execution import lookup_table
from trainyard.llm.warc import read_archives, record_id
from trainyard.operators.selection import union_with_source

_NODE_KEY_COLUMNS = ["archive", "node"]


@dataclass(frozen=True)
class MerkleForest:
    """One Merkle tree per replica and archive, stored level by level from leaves to roots.

    A leaf's node id is its record's byte offset. A parent's id is its child's id shifted right by
    that level's entry in ``shifts``. Trees therefore stay aligned even when a replica is missing
    records, and a node's fan-out is bounded by the size of its range.
    """

    levels: list[DataFrame]
    shifts: list[int]

    @classmethod
    def build(
        cls, records: DataFrame, range_bits: int = 16, fan_bits: int = 5
    ) -> MerkleForest:
        """Build trees from ``replica``, ``archive``, ``offset`` and ``record`` in a single scan.

        The lowest ranges span 2 ** ``range_bits`` bytes, and higher nodes 2 ** ``fan_bits`` ranges.
        Rows with a null replica or archive, or a null or negative offset, are dropped. A null
        record is treated as empty, duplicate rows count once, and distinct records at the same
        offset all contribute to the digest. Records are hashed in full regardless of length. Empty
        input produces an empty report.
        """
        record = coalesce(col("record").cast("binary"), lit(b""))
        return cls._of_digests(
            records.withColumns(_leaf_columns(record)), range_bits, fan_bits
        )

    @classmethod
    def of_folders(
        cls,
        spark: SparkSession,
        folders: Mapping[str, str],
        range_bits: int = 16,
        fan_bits: int = 5,
    ) -> MerkleForest:
        """Build trees from each replica's WARC folder, hashing on read to avoid shuffling records."""
        replicas = {
            name: read_archives(spark, folder, _leaf_columns)
            for name, folder in folders.items()
        }
        return cls._of_digests(
            union_with_source(replicas, "replica"), range_bits, fan_bits
        )

    @classmethod
    def _of_digests(
        cls, digests: DataFrame, range_bits: int, fan_bits: int
    ) -> MerkleForest:
        if min(range_bits, fan_bits) < 1:
            raise ValueError("ranges and nodes must hold at least two places")
        valid_digests = digests.dropna(subset=["replica", "archive"]).filter(
            col("offset") >= 0
        )
        keyed_digests = valid_digests.withColumn("node", col("offset").cast("long"))
        leaves = keyed_digests.groupBy("replica", *_NODE_KEY_COLUMNS).agg(
            array_join(sort_array(collect_set("digest")), "+").alias("digest"),
            F.min("record_id").alias("record_id"),
            lit(1).cast("long").alias("n_records"),
        )
        levels = [lookup_table(leaves)]
        shifts = [range_bits]
        max_offset = levels[0].agg(F.max("node")).first()[0] or 0
        while max_offset >> sum(shifts):
            shifts.append(fan_bits)
        children_json = to_json(sort_array(collect_list(struct("node", "digest"))))
        for shift in shifts:
            parent = shiftright("node", shift).alias("parent")
            by_parent = levels[-1].groupBy("replica", "archive", parent)
            parent_nodes = by_parent.agg(
                sha2(children_json, 256).alias("digest"),
                F.sum("n_records").alias("n_records"),
            )
            levels.append(
                lookup_table(parent_nodes.withColumnRenamed("parent", "node"))
            )
        return cls(levels, shifts)

    def audit(self, primary: str, mirror: str) -> DataFrame:
        """Compare two replicas, returning one row per mismatched record and per intact archive.

        Every row has ``archive``, ``primary_root``, ``mirror_root``, ``n_records`` and ``intact``.
        Record rows also have ``offset``, ``record_id`` and ``finding``: 'altered', 'missing' from
        the mirror or 'unexpected' in it. Only the children of mismatched nodes are compared.
        """

        def pivot_digests(nodes: DataFrame, extra_column: str) -> DataFrame:
            digests = (
                F.max(when(col("replica") == replica, col("digest"))).alias(name)
                for name, replica in (("ours", primary), ("theirs", mirror))
            )
            replica_nodes = nodes.filter(col("replica").isin(primary, mirror))
            return replica_nodes.groupBy(_NODE_KEY_COLUMNS).agg(
                *digests, F.max(extra_column).alias(extra_column)
            )

        digests_match = col("ours").eqNullSafe(col("theirs"))
        roots = pivot_digests(self.levels[-1], "n_records")
        mismatched = roots.filter(~digests_match)
        for depth in reversed(range(len(self.shifts))):
            parents = lookup_table(mismatched.selectExpr("archive", "node AS parent"))
            level = self.levels[depth].withColumn(
                "parent", shiftright("node", self.shifts[depth])
            )
            children = level.join(parents, ["archive", "parent"], "semi")
            mismatched = pivot_digests(
                children, "n_records" if depth else "record_id"
            ).filter(~digests_match)
        findings = mismatched.selectExpr(
            "archive",
            "node AS offset",
            "record_id",
            "CASE WHEN theirs IS NULL THEN 'missing' WHEN ours IS NULL THEN 'unexpected'"
            " ELSE 'altered' END AS finding",
        )
        archives = roots.withColumn("intact", digests_match).selectExpr(
            "archive",
            "ours AS primary_root",
            "theirs AS mirror_root",
            "n_records",
            "intact",
        )
        return archives.join(findings, "archive", "left")


def _leaf_columns(record: Column) -> dict[str, Column]:
    return {"digest": sha2(record, 256), "record_id": record_id(record)}
