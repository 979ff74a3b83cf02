"""Test fuzzy matching and the route map against all-pairs comparison and per-route rasterization."""

import bisect
import math
from collections import Counter
from difflib import SequenceMatcher

import pytest

from tests.brute_force import position
from tests.support import index_rows, query
from trainyard.plans.football import stadiums, travels

ROLES = ("home", "visitor")


def similarity(team, club):
    return (
        SequenceMatcher(None, team, club, autojunk=False).ratio()
        if team and club
        else 0.0
    )


@pytest.fixture(scope="module")
def matches(tables):
    return tables.rows("football_matches")


@pytest.fixture(scope="module")
def venues(tables):
    return sorted(tables.rows("venues"), key=lambda venue: venue["venue_id"])


@pytest.fixture(scope="module")
def grounds(matches, venues):
    """Map each matched team to its (venue ID, stadium, similarity, latitude, longitude)."""
    venue_by_team = {}
    for team in {match[role] for match in matches for role in ROLES}:
        best_score = 0.6
        for venue in venues:
            if (score := similarity(team, venue["club_label"])) > best_score:
                venue_by_team[team] = (
                    venue["venue_id"],
                    venue["venue_label"],
                    score,
                    *position(venue),
                )
                best_score = score
    return venue_by_team


@pytest.fixture(scope="module")
def routes(matches, grounds):
    points = {}
    for team, (*_, latitude, longitude) in grounds.items():
        if latitude is not None and abs(latitude) < 90 and abs(longitude) <= 180:
            sin_latitude = math.sin(math.radians(latitude))
            y = 3189068.5 * math.log((1 + sin_latitude) / (1 - sin_latitude))
            points[team] = (6378137 * math.radians(longitude), y)
    endpoints = {
        match["match_id"]: [points.get(match[role]) for role in ROLES]
        for match in matches
    }
    return {match_id: pair for match_id, pair in endpoints.items() if all(pair)}


@query(stadiums.match_stadiums)
def test_teams_are_matched_to_most_similar_venue(rows, matches, grounds):
    unmatched = (None, "Unknown", None, None, None)
    assert {
        key: tuple(row.values())[1:]
        for key, row in index_rows(rows, "match_id").items()
    } == {
        m["match_id"]: grounds.get(m["home"], unmatched)
        + grounds.get(m["visitor"], unmatched)
        for m in matches
    }


@query(stadiums.match_coverage)
def test_match_coverage(rows, matches, grounds):
    assert rows == [
        {
            "n_matches": len(matches),
            "n_teams": len(
                {match[role] for match in matches for role in ROLES} - {None}
            ),
            "n_teams_matched": len(grounds),
            "home_unmatched": sum(match["home"] not in grounds for match in matches),
            "visitor_unmatched": sum(
                match["visitor"] not in grounds for match in matches
            ),
            "both_matched": sum(
                m["home"] in grounds and m["visitor"] in grounds for m in matches
            ),
        }
    ]


@query(stadiums.team_stadium_candidates)
def test_candidates_include_all_similar_clubs_in_same_country(rows, matches, venues):
    expected = Counter()
    for team, country_code in {
        (match[role], match[f"{role[0]}country"]) for match in matches for role in ROLES
    }:
        country_venues = [
            venue
            for venue in venues
            if country_code is not None and venue["country_code"] == country_code
        ]
        country = next(
            (
                v["country_label"]
                for v in country_venues
                if v["country_label"] is not None
            ),
            country_code,
        )
        candidates = [
            (
                v["venue_id"],
                country,
                v["club_label"],
                v["venue_label"],
                score,
                *position(v),
            )
            for v in country_venues
            if (score := similarity(team, v["club_label"])) > 0.5
        ]
        if team is not None:
            fallback = [(None, country, "Unknown", "Unknown", None, None, None)]
            expected.update(
                (team, country_code, *candidate) for candidate in candidates or fallback
            )
    assert Counter(tuple(row.values()) for row in rows) == expected


@query(travels.match_route_vertices)
def test_each_geolocated_match_has_three_vertices(rows, routes):
    assert set(index_rows(rows, "match_id", "seq")) == {
        (key, seq) for key in routes for seq in range(3)
    }
    for row in rows:
        endpoints = [
            pytest.approx(point, rel=1e-12) for point in routes[row["match_id"]]
        ]
        assert (row["x"], row["y"]) == [*endpoints, (None, None)][row["seq"]]


@query(travels.match_route_map)
def test_routes_are_counted_per_pixel_and_histogram_equalized(rows, routes):
    def to_pixel(x, y):
        return math.floor(850 * (x + 1900000) / 7800000), math.floor(
            600 * (y - 3700000) / 5300000
        )

    counts = Counter()
    for (a, b), n_routes in Counter(
        (to_pixel(*a), to_pixel(*b)) for a, b in routes.values()
    ).items():
        dx, dy = b[0] - a[0], b[1] - a[1]
        steps = max(abs(dx), abs(dy))
        for k in range(steps + 1):
            px = a[0] + (2 * k * dx + steps) // max(2 * steps, 1)
            py = a[1] + (2 * k * dy + steps) // max(2 * steps, 1)
            if 0 <= px < 850 and 0 <= py < 600:
                counts[px, py] += n_routes
    assert {
        key: row["n_routes"] for key, row in index_rows(rows, "px", "py").items()
    } == counts
    sorted_counts = sorted(counts.values())
    assert all(
        r["intensity"] == bisect.bisect(sorted_counts, r["n_routes"]) / len(rows)
        for r in rows
    )
