"""Connected components of a similarity graph, without enumerating all pairs within a group."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from trainyard.execution import lookup_table
from trainyard.llm.grouping import Records, DuplicateFinder, with_group_minima
from trainyard.operators.joins import tiled_join

_POSTING_FIELDS = {"key": "i8", "id": "i8", "weight": "i4", "capacity": "i4"}
_MEMBERS_PER_SHARD = 1024
_PROBES_PER_TILE = 128


class SketchFilter(NamedTuple):
    """A prefilter: a compact ``sketch`` per ``id``, and a pair predicate with no false negatives."""

    sketches: DataFrame
    may_link: Callable[[Column, Column], Column]


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, map each non-root ``id`` to its component's ``root``.

    The root is the smallest id in the component. Each iteration attaches both endpoints of every
    edge to their smallest neighbour, which halves path lengths, until the graph is a star forest.
    """
    directed_edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS root"
    )
    edges = lookup_table(directed_edges)
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("root").alias("near"))
        next_edges = (
            edges.join(parents, "id")
            .join(parents.toDF("root", "far"), "root", "left")
            .selectExpr("id", "near", "coalesce(far, root) AS far")
            .selectExpr(
                "explode(array(id, greatest(near, far))) AS id",
                "least(near, far) AS root",
            )
        )
        edges = lookup_table(next_edges.filter("id != root").distinct())
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("n")
    )
    return degrees.filter("is_leaf = 1 AND n > 1").count() == 0


def with_component_id(df: DataFrame, roots: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``component_id``: the root of ``id_col``, or the id itself if it has no root."""
    joined = df.join(roots.toDF(id_col, "component_id"), id_col, "left")
    return joined.withColumn("component_id", coalesce("component_id", id_col))


def build_shared_postings(
    df: DataFrame,
    postings_fn: Callable[[Iterable[pa.RecordBatch]], Iterator[Records]],
    expected_count: int,
) -> DataFrame:
    """Materialise the postings from ``postings_fn`` whose posting list has more than one entry."""
    schema = "key long, id long, weight int, capacity int"
    return lookup_table(
        DuplicateFinder(_POSTING_FIELDS, expected_count).find(
            df, postings_fn, pa.table, schema
        )
    )


def connect_lists(
    postings: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    screen: SketchFilter | None = None,
) -> DataFrame:
    """Return the components (``id``, ``root``) formed by the candidate pairs that pass ``verify``.

    Two ids are candidates if they share a posting ``key`` and neither's ``weight`` exceeds the
    other's ``capacity``. Each id is first verified only against its list's pivot, the member with
    the most spare capacity, which connects a group of near-duplicates in linear time. Candidates
    that are still in different components and pass the ``screen`` prefilter are verified next. The
    result is the same as verifying every candidate pair.
    """
    pivot = expr("struct(weight - capacity AS tightness, id, weight, capacity)")
    with_minima = with_group_minima(
        postings, "key", pivot=pivot, lightest=col("weight"), tightest=-col("capacity")
    )
    eligible = with_minima.filter(
        "id != pivot.id AND capacity >= lightest AND weight <= -tightest"
    )
    members = lookup_table(
        eligible.selectExpr(
            *_POSTING_FIELDS,
            "shard AS lot",
            "pivot.id AS pivot_id",
            "weight <= pivot.capacity AND pivot.weight <= capacity AS fits_pivot",
        )
    )
    pivot_pairs = _distinct_pairs(members.filter("fits_pivot"), "id", "pivot_id")
    roots = connected_components(verify(pivot_pairs))
    cross_component_pairs = _pairs_across_components(
        with_component_id(members, roots), screen
    )
    if cross_component_pairs.isEmpty():
        return roots
    return connected_components(
        verify(cross_component_pairs).unionByName(roots.toDF("a", "b"))
    )


def _distinct_pairs(df: DataFrame, id_col: str, other: str) -> DataFrame:
    pairs = df.select(
        least(id_col, other).alias("a"), greatest(id_col, other).alias("b")
    )
    return lookup_table(pairs.distinct())


def _pairs_across_components(
    members: DataFrame, screen: SketchFilter | None
) -> DataFrame:
    """Return candidate pairs that span components, without producing rows for rejected pairs.

    Each posting list is split into buckets of bounded size. Its ``main`` component is that of a
    random member, and so most likely its largest. Only members outside it probe the buckets.
    """
    multi_component_keys = (
        members.groupBy("key")
        .agg(
            ceil(count("*") / _MEMBERS_PER_SHARD).alias("shards"),
            (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
            min_by("component_id", xxhash64("key", "id")).alias("main"),
            collect_set("lot").alias("lots"),
        )
        .filter("is_mixed")
        .select("key", "shards", "main", explode("lots").alias("lot"))
    )
    postings = members.join(multi_component_keys, ["key", "lot"])
    fields = ["id", "weight", "capacity", "component_id"]
    if screen:
        postings = postings.join(screen.sketches, "id")
        fields = [*fields, "sketch"]
    postings = lookup_table(
        postings.select("key", "shards", "main", struct(*fields).alias("one"))
    )
    probe = col("one")

    def is_candidate(other: Column) -> Column:
        other_component = other["component_id"]
        should_compare = (other_component == col("main")) | (
            other_component < probe["component_id"]
        )
        is_eligible = (
            should_compare
            & (probe["weight"] <= other["capacity"])
            & (other["weight"] <= probe["capacity"])
        )
        return (
            is_eligible & screen.may_link(probe["sketch"], other["sketch"])
            if screen
            else is_eligible
        )

    buckets = postings.groupBy(
        "key", pmod(xxhash64("one.id"), "shards").alias("shard")
    ).agg(collect_list("one").alias("cell"))
    probes = postings.filter("one.component_id != main").withColumn(
        "shard", expr("explode(sequence(0, shards - 1))")
    )
    joined = tiled_join(probes, buckets, ["key", "shard"], _PROBES_PER_TILE)
    pairs = joined.select(
        "one.id", explode(F.filter("cell", is_candidate)["id"]).alias("other_id")
    )
    return _distinct_pairs(pairs, "id", "other_id")
