"""Tests that streaming jobs resume after a stop or failure without data loss or duplicates.

All requests and chat turns are synthetic.
"""

import json
from pathlib import Path

import pytest

from tests.support import collect_sorted_tuples, read_output_lines
from trainyard.execution import create_local_df
from trainyard.models.classifiers import Boosting, with_score
from trainyard.models.recommender import RatingModel
from trainyard.models.softmax import SoftmaxLayer
from trainyard.plans.fraud.model import fit_fraud_model
from trainyard.plans.images.backbone import Backbone
from trainyard.sources.datasets import IMAGES
from trainyard.streaming import fraud
from trainyard.streaming.chats import track_sessions
from trainyard.streaming.pictures import classify_pictures
from trainyard.streaming.recommendations import recommend
from trainyard.streaming.runner import (
    deduplicate_requests,
    read_output,
    read_request_stream,
    run_stream,
)
from trainyard.streaming.uploads import classify_uploads


class JsonFileSource:
    """Streaming input directory; each ``deliver`` call writes a new JSON Lines file to it."""

    def __init__(self, folder):
        folder.mkdir()
        self._folder, self.path = folder, str(folder)

    def deliver(self, *records):
        file_name = f"{len(list(self._folder.iterdir()))}.json"
        (self._folder / file_name).write_text("\n".join(map(json.dumps, records)))


@pytest.fixture
def inbox(tmp_path):
    return JsonFileSource(tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def places(tmp_path):
    lines = [
        "club,venue,city,point,country,code",
        "a,a,Even,Point(1 2),,",
        "b,b,Odd,,,",
    ]
    (tmp_path / "places.csv").write_text("\n".join(lines))
    return str(tmp_path / "places.csv")


def make_payment_request(request_id, v14):
    payload = json.dumps(dict.fromkeys(fraud.PAYLOAD_KEYS, 0) | {"V14": v14})
    return {"request_id": request_id, "route": "/predict_map", "payload": payload}


def test_partially_written_batch_is_completed_on_restart(spark, inbox, output):
    def run_query(second_output_expr):
        stream = deduplicate_requests(
            read_request_stream(spark, inbox.path, "/predict_map")
        )
        output_exprs = {
            "first": "request_id",
            "second": f"{second_output_expr} AS request_id",
        }
        run_stream(
            stream,
            output,
            lambda b: {k: b.selectExpr(v).write for k, v in output_exprs.items()},
        )

    inbox.deliver(make_payment_request(1, 0))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run_query("request_id div 0")
    inbox.deliver(make_payment_request(1, 0), make_payment_request(2, 0))
    run_query("request_id")
    for name in ("first", "second"):
        assert collect_sorted_tuples(
            read_output(spark, output, name, "request_id long")
        ) == [(1, 0), (2, 1)]


def test_micro_batches_use_adaptive_query_execution(spark, inbox, output):
    def record_aqe_setting(batch):
        aqe_settings.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return {}

    aqe_settings = []
    inbox.deliver(make_payment_request(1, 0))
    run_stream(
        deduplicate_requests(read_request_stream(spark, inbox.path, "/predict_map")),
        output,
        record_aqe_setting,
    )
    assert aqe_settings == ["true"]


def test_streaming_scores_match_batch_scores(spark, inbox, output, tmp_path):
    vectors = [[v14 * (key == "V14") for key in fraud.PAYLOAD_KEYS] for v14 in (0, -9)]
    examples = create_local_df(
        spark, enumerate(vectors), "label int, features array<double>"
    )
    examples = examples.selectExpr("label AS payment_id", "*")
    model = fit_fraud_model(examples, Boosting(trees=2, min_leaf_rows=1))
    model.save(str(tmp_path / "model"))
    inbox.deliver(make_payment_request(0, 0), make_payment_request(1, -9))
    streamed = fraud.score_payments(spark, inbox.path, str(tmp_path / "model"), output)
    scores = collect_sorted_tuples(with_score(examples, model)["label", "score"])
    assert (
        collect_sorted_tuples(streamed["request_id", "score"]) == scores
        and scores[0][1] < 0.5 < scores[1][1]
    )


def test_alerts_are_deduplicated_and_bad_requests_quarantined(
    spark, inbox, places, output
):
    inbox.deliver(
        make_payment_request(1, -2.5),
        make_payment_request(2, 0),
        make_payment_request(3, "text"),
    )
    before = collect_sorted_tuples(
        fraud.raise_alerts(spark, inbox.path, places, output)
    )
    inbox.deliver(
        make_payment_request(1, -2.5),
        make_payment_request(3, "text"),
        make_payment_request(4, -9),
    )
    after = collect_sorted_tuples(fraud.raise_alerts(spark, inbox.path, places, output))
    assert after[:1] == before and [alert[0] for alert in after] == [1, 4]
    quarantined = read_output(
        spark, output, "quarantine", "request_id long, payload string"
    )
    assert collect_sorted_tuples(quarantined) == [
        (3, make_payment_request(3, "text")["payload"], 0)
    ]


@pytest.mark.parametrize("days", [None, 7])
def test_alert_counts_accumulate_across_restarts(spark, inbox, places, output, days):
    inbox.deliver(make_payment_request(1, -9), make_payment_request(2, -9))
    fraud.count_alerts(spark, inbox.path, places, output, remember_days=days)
    inbox.deliver(
        make_payment_request(1, -9),
        make_payment_request(3, -9),
        make_payment_request(4, 0),
    )
    assert collect_sorted_tuples(
        fraud.count_alerts(spark, inbox.path, places, output, remember_days=days)
    ) == [(1, "Even", 1), (2, "Odd", 2)]


def test_sessions_handle_late_arriving_turns_and_earlier_exit(spark, inbox, output):
    # The chat turns are synthetic test data.
    def make_turn(conv_id, turn_no, text):
        return {"conv_id": conv_id, "turn": turn_no, "role": "user", "text": text}

    inbox.deliver(
        make_turn(1, 2, "later"), make_turn(1, 3, "bye"), make_turn(2, 0, "hello")
    )
    track_sessions(spark, inbox.path, output)
    inbox.deliver(
        make_turn(1, 0, "first"), make_turn(1, 1, "QUIT"), make_turn(1, 3, "bye")
    )
    assert collect_sorted_tuples(track_sessions(spark, inbox.path, output)) == [
        (1, True, 1, 1, [("user", "first")]),
        (2, False, None, 1, [("user", "hello")]),
    ]


def test_sessions_drop_turns_after_exit(spark, inbox, output):
    # The chat turns are synthetic test data.
    def make_turn(turn_no, text):
        return {"conv_id": 1, "turn": turn_no, "role": "user", "text": text}

    inbox.deliver(make_turn(0, "hello"), make_turn(1, "bye"), make_turn(2, "surplus"))
    track_sessions(spark, inbox.path, output)
    inbox.deliver(make_turn(3, "more surplus"))
    assert collect_sorted_tuples(track_sessions(spark, inbox.path, output)) == [
        (1, True, 1, 1, [("user", "hello")])
    ]
    assert collect_sorted_tuples(read_output(spark, output, "log", "text string")) == [
        ("bye", 0),
        ("hello", 0),
    ]
    state = spark.read.format("statestore").load(
        f"{output}/progress", stateVarName="logged"
    )
    assert state.count() == 2


def test_writes_per_turn_do_not_grow_with_session_length(spark, inbox, output):
    def make_turns(turn_numbers):
        return (
            {"conv_id": 1, "turn": n, "role": "user", "text": f"turn {n}"}
            for n in turn_numbers
        )

    for turn_numbers in (range(1, 2000), range(2)):
        inbox.deliver(*make_turns(turn_numbers))
        (session,) = track_sessions(spark, inbox.path, output).collect()
    assert [text for _, text in session.history] == [
        turn["text"] for turn in make_turns(range(2000))
    ]
    first_batch_bytes, second_batch_bytes = (
        sum(
            changelog.stat().st_size
            for changelog in Path(output).rglob(f"{version}.changelog")
        )
        for version in (1, 2)
    )
    assert 0 < second_batch_bytes < first_batch_bytes / 100
    assert read_output(spark, output, "log", "turn long").filter(
        "batch = 1"
    ).collect() == [(0, 1)]


def test_each_valid_request_gets_one_prediction_map(spark, inbox, output, tmp_path):
    schema = "{0}_id long, {0}_index int, {0}_bias double, {0}_factors array<float>"
    factor_dfs = (
        create_local_df(spark, [(7, 0, 1.25, [1])], schema.format(entity))
        for entity in ("user", "movie")
    )
    RatingModel(*factor_dfs).save(str(tmp_path / "model"))
    for request_id, payload in enumerate(['{"7": 1, "8": 2}', "{}", "[]"]):
        inbox.deliver(
            {
                "request_id": request_id,
                "route": "/recommend",
                "user_id": 7,
                "payload": payload,
            }
        )
    recommend(spark, inbox.path, str(tmp_path / "model"), output)
    assert list(map(json.loads, sorted(read_output_lines(f"{output}/responses")))) == [
        {"request_id": 0, "predictions": {"7": 3.5, "8": None}},
        {"request_id": 1, "predictions": {}},
    ]
    assert collect_sorted_tuples(
        read_output(spark, output, "quarantine", "payload string")
    ) == [("[]", 0)]


def test_posted_ratings_determine_predictions_for_known_unknown_and_null_users(
    spark, inbox, output, tmp_path
):
    schema = "{0}_id long, {0}_index int, {0}_bias double, {0}_factors array<float>"
    factor_dfs = (
        create_local_df(spark, [(7, 0, 3, [1])], schema.format(entity))
        for entity in ("user", "movie")
    )
    RatingModel(*factor_dfs).save(str(tmp_path / "model"))
    for request_id, (user_id, rating) in enumerate([(7, 5), (8, 5), (None, 5), (7, 1)]):
        payload = json.dumps({"7": rating})
        inbox.deliver(
            {
                "request_id": request_id,
                "route": "/recommend",
                "user_id": user_id,
                "payload": payload,
            }
        )
    responses = recommend(
        spark, inbox.path, str(tmp_path / "model"), output, from_posts=True
    )
    # With L2 penalties of 3 and 1.5, the prediction moves halfway towards a single posted rating.
    assert collect_sorted_tuples(
        responses.selectExpr("request_id", "user_id", "round(prediction, 4)")
    ) == [(0, 7, 4), (1, 8, 4), (2, None, 4), (3, 7, 2)]


@pytest.fixture(scope="module")
def colour_model(spark, tmp_path_factory):
    """Return a frozen backbone that outputs an image's colour, and a red/blue classifier's path."""
    model_path = str(tmp_path_factory.mktemp("layer") / "model")
    examples = [("red", [2, -2, -2]), ("blue", [-2, -2, 2])]
    SoftmaxLayer.fit(
        create_local_df(spark, examples, "label string, features array<double>"), 5
    ).save(spark, model_path)
    return Backbone(lambda: lambda tensors: tensors, resize=1, crop=1), model_path


def picture(file_path, size, *pixel):
    fields = {
        "height": size,
        "width": size,
        "channels": len(pixel),
        "pixels": pixel * size**2,
    }
    return {"file_path": file_path, **fields}


def test_uploads_are_classified_by_content_exactly_once_across_restarts(
    spark, inbox, output, colour_model
):
    inbox.deliver(picture("blue/a", 1, 255, 0, 0), picture("two channels", 4, 0, 0))
    before = collect_sorted_tuples(
        classify_uploads(spark, inbox.path, *colour_model, output)
    )
    inbox.deliver(
        picture("late", 9, 0, 0, 255, 7),
        picture("late copy", 1, 255, 0, 0),
        {"file_path": "null"},
    )
    after = collect_sorted_tuples(
        classify_uploads(spark, inbox.path, *colour_model, output)
    )
    assert [row[:3] for row in after] == [
        ("blue/a", "ok", ["red", "blue"]),
        ("late", "ok", ["blue", "red"]),
        ("late copy", "ok", ["red", "blue"]),
        ("null", "bad_request", None),
        ("two channels", "bad_request", None),
    ]
    assert before == after[::4] and after[2][3] == after[0][3]
    quarantined = read_output(spark, output, "quarantine", "file_path string")
    assert collect_sorted_tuples(quarantined) == [("null", 1), ("two channels", 0)]


def test_requested_images_are_classified_with_backbone(
    spark, inbox, output, colour_model, tmp_path
):
    (backbone, model_path), images_path = colour_model, str(tmp_path / "images.parquet")
    create_local_df(
        spark, [picture("a", 4, 0, 0, 255).values()], IMAGES.schema
    ).write.parquet(images_path)
    for request_id, name in enumerate("ab"):
        payload = json.dumps({"url": f"http://img.invalid/{name}"})
        inbox.deliver(
            {"request_id": request_id, "route": "/classify_image", "payload": payload}
        )
    responses = classify_pictures(
        spark, inbox.path, images_path, model_path, output, backbone=backbone
    )
    assert collect_sorted_tuples(responses) == [
        (0, "ok", ["blue", "red"]),
        (1, "not_found", None),
    ]
