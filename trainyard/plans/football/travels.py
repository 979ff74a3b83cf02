"""Build a density map of visiting teams' travel routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trainyard.functions.geo import web_mercator
from trainyard.operators.joins import lookup_join_by_role
from trainyard.operators.routes import (
    MapGrid,
    equalize_histogram,
    compute_route_density,
    build_route_vertices,
)
from trainyard.plans.football.stadiums import ROLES, match_teams_to_venues
from trainyard.sources.datasets import MATCHES, VENUES


def build_match_routes(matches: DataFrame, venues: DataFrame) -> DataFrame:
    """Return Web Mercator ``start`` and ``end`` points for matches where both teams have one."""
    point = web_mercator("latitude", "longitude").alias("point")
    team_points = match_teams_to_venues(matches, venues).select("team", point)
    joined_df = lookup_join_by_role(matches, team_points, "team", ROLES)
    return joined_df.selectExpr(
        "match_id", "home_point AS start", "visitor_point AS end"
    ).dropna()


def draw_route_map(
    spark: SparkSession,
    matches: str,
    venues: str,
    width: int = MapGrid.width,
    height: int = MapGrid.height,
    west: float = MapGrid.west,
    east: float = MapGrid.east,
    south: float = MapGrid.south,
    north: float = MapGrid.north,
) -> DataFrame:
    """Count routes per grid cell in a bounding box and shade them by histogram equalization."""
    routes = build_match_routes(
        MATCHES.read(spark, matches), VENUES.read(spark, venues)
    )
    grid = MapGrid(width, height, west, east, south, north)
    return equalize_histogram(compute_route_density(routes, grid), "n_routes")


def match_route_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route count and shading for each non-empty cell of a grid over Europe."""
    return draw_route_map(spark, MATCHES.path(data_dir), VENUES.path(data_dir))


def match_route_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route of each geolocated match as projected polyline vertices."""
    routes = build_match_routes(
        MATCHES.table(spark, data_dir), VENUES.table(spark, data_dir)
    )
    return build_route_vertices(routes, "match_id")
