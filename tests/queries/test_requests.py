"""Tests for the streaming request queries, checked against strictly parsed JSON payloads."""

import json
import math
import re
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force import position
from tests.support import are_finite, group_rows, index_rows, is_plausible_count, query
from trainyard.statements import read_statements
from trainyard.streaming import fraud, pictures, recommendations


def parse_payload(payload):
    """Parse a payload as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(payload or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_request_bodies(tables, *routes):
    requests = (
        request for request in tables.rows("api_requests") if request["route"] in routes
    )
    return {
        request["request_id"]: parse_payload(request["payload"]) for request in requests
    }


def is_payment(body):
    return body is not None and all(
        type(body.get(k)) in (int, float) for k in fraud.PAYLOAD_KEYS
    )


def compute_alert_scores(tables):
    payments = {
        key: b
        for key, b in parse_request_bodies(tables, "/predict_map").items()
        if is_payment(b)
    }
    return {
        k: 1 / (1 + math.exp(5 + 2 * b["V14"]))
        for k, b in payments.items()
        if b["V14"] <= -2.5
    }


@query(fraud.fraud_score_stream)
def test_well_formed_payments_are_scored(rows, tables):
    requests = parse_request_bodies(tables, "/predict", "/predict_map")
    assert index_rows(rows, "request_id").keys() == requests.keys()
    scores = {True: [], False: []}
    for row in rows:
        if is_payment(body := requests[row["request_id"]]):
            assert (row["status"], row["amount"]) == (
                "ok",
                body["Amount"],
            ) and 0 <= row["score"] <= 1
            scores[body["V14"] < -4].append(row["score"])
        else:
            assert (row["status"], row["amount"], row["score"]) == (
                "bad_request",
                None,
                None,
            )
    assert len(rows) < 400 or fmean(scores[True]) > fmean(scores[False])


@query(fraud.fraud_alert_stream)
def test_each_fraudulent_payment_emits_one_alert_at_random_venue(rows, tables):
    scores = {key: row["score"] for key, row in index_rows(rows, "request_id").items()}
    assert scores == pytest.approx(compute_alert_scores(tables))
    venues = index_rows(tables.rows("venues"), "venue_id")
    for row in rows:
        venue = venues[row["venue_id"]]
        assert (row["title"], row["latitude"], row["longitude"]) == (
            venue["city"],
            *position(venue),
        )
    first_half = set(sorted(venues)[: len(venues) // 2])
    assert is_plausible_count(
        sum(row["venue_id"] in first_half for row in rows), len(rows), 0.5
    )


@query(fraud.fraud_alert_totals_stream)
def test_alerts_are_counted_per_venue(rows, tables):
    venues = sorted(index_rows(tables.rows("venues"), "venue_id").items())
    expected = {}
    for request_id in compute_alert_scores(tables):
        venue_id, venue = venues[request_id % len(venues)]
        expected.setdefault(
            venue_id, {"venue_id": venue_id, "title": venue["city"], "n_alerts": 0}
        )
        expected[venue_id]["n_alerts"] += 1
    assert index_rows(rows, "venue_id") == expected


@query(recommendations.recommend_stream)
def test_valid_entries_are_scored_when_user_and_movie_are_known(rows, tables):
    user_by_request = {
        request["request_id"]: request["user_id"]
        for request in tables.rows("api_requests")
    }
    expected = {}
    for request_id, body in parse_request_bodies(tables, "/recommend").items():
        for key, value in (
            (body or {}).items() if user_by_request[request_id] is not None else ()
        ):
            if isinstance(value, str) and re.fullmatch(r"[-+]?\d*\.?\d+", value):
                value = float(value)
            if (
                re.fullmatch(r"\d{1,18}(\.0+)?", key)
                and type(value) in (int, float)
                and value
            ):
                entry_key = request_id, int(key.split(".")[0])
                expected[entry_key] = max(value, expected.get(entry_key, value))
    assert {
        k: r["rating"] for k, r in index_rows(rows, "request_id", "movie_id").items()
    } == expected

    ratings = tables.sql("SELECT * FROM ratings WHERE rating > 0 AND rating <= 5")
    users = set(ratings["user_id"].to_pylist())
    movies = set(ratings["movie_id"].to_pylist())
    predictions = {}
    for row in rows:
        assert row["user_id"] == user_by_request[row["request_id"]]
        assert row["known"] == (row["user_id"] in users and row["movie_id"] in movies)
        assert (
            are_finite(row["prediction"]) if row["known"] else row["prediction"] is None
        )
        assert (
            predictions.setdefault((row["user_id"], row["movie_id"]), row["prediction"])
            == row["prediction"]
        )


@query(pictures.image_classify_stream)
def test_images_are_labelled_by_nearest_class_centroids(rows, tables):
    images = tables.sql(read_statements()["image_sample_features"]).to_pylist()
    features = {
        f"http://img.invalid/{image['file_path']}": image["features"]
        for image in images
    }
    centroids = {
        label: np.mean([image["features"] for image in class_images], axis=0)
        for label, class_images in sorted(group_rows(images, "label").items())
    }
    expected = {}
    for request_id, body in parse_request_bodies(tables, "/classify_image").items():
        url = (body or {}).get("url")
        if not isinstance(url, str):
            expected[request_id] = ("bad_request", None)
        elif url not in features:
            expected[request_id] = ("not_found", None)
        else:
            distances = {
                label: math.dist(centroid, features[url])
                for label, centroid in centroids.items()
            }
            expected[request_id] = ("ok", sorted(distances, key=distances.get)[:5])
    assert {
        k: (r["status"], r["labels"]) for k, r in index_rows(rows, "request_id").items()
    } == expected
