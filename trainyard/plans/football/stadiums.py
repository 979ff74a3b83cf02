"""Fuzzy-match teams to stadiums, since the venue list spells team names differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit, min_by, nvl2

from trainyard.execution import lookup_table, materialize
from trainyard.functions.geo import extract_point
from trainyard.operators.fuzzy import fuzzy_best_match, fuzzy_join
from trainyard.operators.joins import lookup_join_by_role
from trainyard.operators.selection import distinct_entities
from trainyard.sources.datasets import MATCHES, VENUES
from trainyard.sources.files import read_delimited, with_line_numbers
from trainyard.sources.sinks import write_delimited, write_report, write_table
from trainyard.storage import new_scratch_folder

ROLES = ("home", "visitor")
UNKNOWN = "Unknown"

_CANDIDATE_SCHEMA = (
    "team string, country_code string, venue_id long, country string, club string,"
    " stadium string, similarity double, latitude double, longitude double"
)


def match_teams_to_venues(
    matches: DataFrame, venues: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Return the best venue for each ``team`` with a name match above the similarity threshold."""
    teams = matches.select(explode(array(*ROLES)).alias("team"))
    best_matches = fuzzy_best_match(
        teams, venues, "team", "club_label", "venue_id", threshold
    )
    stadium = col("venue_label").alias("stadium")
    return lookup_table(
        best_matches.select(
            "team", "venue_id", stadium, "similarity", *extract_point("coordinates")
        )
    )


def coverage(matches: DataFrame, team_venues: DataFrame) -> DataFrame:
    """Return one row counting the matches and teams that ``match_teams_to_venues`` resolved."""
    fixtures = lookup_join_by_role(
        matches.groupBy(*ROLES).count(), team_venues, "team", ROLES
    )
    # Unpivot to one row per team. Only the home row carries the count, to avoid double counting.
    stack_expr = "stack(2, home, home_venue_id, count, visitor, visitor_venue_id, 0L)"
    return fixtures.selectExpr("*", f"{stack_expr} AS (team, venue_id, n)").selectExpr(
        "coalesce(sum(n), 0) AS n_matches",
        "count(DISTINCT team) AS n_teams",
        "count(DISTINCT nvl2(venue_id, team, NULL)) AS n_teams_matched",
        *(
            f"coalesce(sum(nvl2({role}_venue_id, 0, n)), 0) AS {role}_unmatched"
            for role in ROLES
        ),
        "coalesce(sum(nvl2(home_venue_id, nvl2(visitor_venue_id, n, 0), 0)), 0) AS both_matched",
    )


def locate_matches(
    spark: SparkSession, matches: str, venues: str, output: str, threshold: float = 0.6
) -> DataFrame:
    """Enrich each match with both teams' stadiums and coordinates, and write a coverage report."""
    matches_df = MATCHES.read(spark, matches).select("match_id", *ROLES)
    team_venues = match_teams_to_venues(
        matches_df, VENUES.read(spark, venues), threshold
    )
    write_report(coverage(matches_df, team_venues), output, "coverage")
    stadium_cols = {
        f"{role}_stadium": nvl2(f"{role}_venue_id", f"{role}_stadium", lit(UNKNOWN))
        for role in ROLES
    }
    return (
        lookup_join_by_role(matches_df, team_venues, "team", ROLES)
        .withColumns(stadium_cols)
        .drop(*ROLES)
    )


def list_stadium_candidates(
    spark: SparkSession, matches: str, venues: str, output: str, threshold: float = 0.5
) -> DataFrame:
    """Write each team's fuzzy club matches, blocked by country, to CSV for manual review."""
    role_cols = [("home", "hcountry"), ("visitor", "vcountry")]
    teams = distinct_entities(
        MATCHES.read(spark, matches), role_cols, ["team", "country_code"]
    )
    teams = materialize(teams.filter("team IS NOT NULL"))
    clubs = VENUES.read(spark, venues)
    countries = (
        clubs.filter("country_label IS NOT NULL")
        .groupBy("country_code")
        .agg(min_by("country_label", "venue_id").alias("country"))
    )
    fuzzy_matches = fuzzy_join(
        teams, clubs, "team", "club_label", threshold, block=["country_code"]
    )
    candidates = materialize(
        teams.join(fuzzy_matches, ["team", "country_code"], "left")
        .join(countries, "country_code", "left")
        .select(
            "team",
            "country_code",
            "venue_id",
            coalesce("country", "country_code").alias("country"),
            nvl2("venue_id", "club_label", lit(UNKNOWN)).alias("club"),
            nvl2("venue_id", "venue_label", lit(UNKNOWN)).alias("stadium"),
            "similarity",
            *extract_point("coordinates"),
        )
    )
    sorted_df = candidates.sortWithinPartitions(
        "country_code", "team", desc("similarity")
    )
    write_delimited(sorted_df, output, header=True)
    return candidates


def accept_stadium_candidates(
    spark: SparkSession, candidates: str, output: str
) -> DataFrame:
    """Convert a reviewed candidate file to a venue table, using team names as the club labels.

    ``output`` must end in ``.parquet`` for other jobs to accept it as their ``venues`` input.
    """
    reviewed_df = read_delimited(
        spark, candidates, _CANDIDATE_SCHEMA, header=True, multi_line=True
    )
    point_expr = "format_string('Point(%.9f %.9f)', longitude, latitude)"
    venues = (
        with_line_numbers(reviewed_df, "line_no")
        .filter(~col("stadium").eqNullSafe(UNKNOWN))
        .selectExpr(
            "line_no AS venue_id",
            "team AS club_label",
            "stadium AS venue_label",
            "string(NULL) AS city",
            f"nvl2(longitude + latitude, {point_expr}, NULL) AS coordinates",
            "country AS country_label",
            "country_code",
        )
    )
    return write_table(venues, output)


def match_stadiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with the venue, stadium, name similarity and coordinates of both teams."""
    output = new_scratch_folder(spark, "match-stadiums")
    return locate_matches(spark, MATCHES.path(data_dir), VENUES.path(data_dir), output)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many matches and teams the venue list covers."""
    matches = MATCHES.table(spark, data_dir)
    return coverage(
        matches, match_teams_to_venues(matches, VENUES.table(spark, data_dir))
    )


def team_stadium_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team with all candidate club matches from the same country."""
    output = new_scratch_folder(spark, "stadium-candidates")
    return list_stadium_candidates(
        spark, MATCHES.path(data_dir), VENUES.path(data_dir), output
    )
