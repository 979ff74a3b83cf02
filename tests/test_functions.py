"""Tests for column expressions on hand-picked values. The malformed payloads are synthetic."""

import math
from datetime import date
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, reverse, sin

from tests.brute_force import split_text
from tests.support import evaluate
from trainyard.execution import create_local_df
from trainyard.functions import (
    arrays,
    characters,
    chunks,
    dates,
    geo,
    labels,
    payloads,
    similarity,
)
from trainyard.functions.draws import KeyedRandom
from trainyard.functions.picture_augment import ImageAugmenter
from trainyard.functions.pictures import to_model_tensor
from trainyard.functions.text import char_ngrams, word_bigrams


def test_keyed_random_depends_only_on_seed_purpose_and_key(spark):
    generators = [
        KeyedRandom(1, "a", "id"),
        KeyedRandom(2, "a", "id"),
        KeyedRandom(1, "b", "id"),
        KeyedRandom(1, "a", "id").fork(0),
    ]
    columns = [rng.uniform().alias(f"u{i}") for i, rng in enumerate(generators)]
    first, second = (
        spark.range(0, 4000, 1, num_partitions).select(*columns).collect()
        for num_partitions in (1, 7)
    )
    assert first == second
    assert 0 < np.min(first) and np.max(first) < 1
    np.testing.assert_allclose(12 * np.cov(np.transpose(first)), np.eye(4), atol=0.08)


@given(st.text("abc é", max_size=30), st.text("abc é", max_size=30))
def test_matching_char_count_agrees_with_difflib(left, right):
    blocks = SequenceMatcher(None, left, right, autojunk=False).get_matching_blocks()
    assert similarity._count_matching_chars(left, right) == sum(
        block.size for block in blocks
    )


def test_matching_ratio_of_club_names(spark):
    pairs = [
        ["Real Madrid FC", "Real Madrid "],
        ["Atletico de Madrid FC", "Atlético Madrid "],
    ]
    ratio = similarity.matching_ratio(col("value")[0], col("value")[1])
    assert evaluate(spark, ratio, pairs, "array<string>") == pytest.approx(
        [0.923077, 0.810811]
    )


TEXT_FRAGMENTS = st.sampled_from(["\n", " ", "a", "d" * 60, "b" * 249, "c" * 499])


@given(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join))
@settings(deadline=None)
def test_chunking_is_lossless_and_matches_reference(text):
    actual = list(chunks._split_recursively(text, 500, 0, chunks.SEPARATORS))
    assert "".join(actual) == text and all(len(chunk) <= 500 for chunk in actual)
    assert list(filter(None, actual)) == list(filter(None, split_text(text)))


@given(st.lists(TEXT_FRAGMENTS, max_size=25).map("".join))
@settings(deadline=None)
def test_overlapping_chunks_match_reference(text):
    actual = chunks._split_recursively(text, 500, 100, chunks.SEPARATORS)
    assert list(filter(None, actual)) == list(
        filter(None, split_text(text, overlap=100))
    )


def test_chunk_overlap_applies_to_text_without_separators(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 1200)))
    (actual,) = evaluate(spark, chunks.chunk_text("value", overlap=100), [text])
    assert actual == [text[:500], text[400:900], text[800:]]


def test_ngrams_do_not_split_code_points(spark):
    assert evaluate(spark, char_ngrams("value", 2, 3), ["a🙂\n", "a"]) == [
        ["a🙂", "🙂\n", "a🙂\n"],
        [],
    ]
    words = [[], ["a"], ["a", "b", "c"]]
    assert evaluate(spark, word_bigrams("value"), words, "array<string>") == [
        [],
        [],
        ["a b", "b c"],
    ]


def test_char_ids_can_reserve_special_ids(spark):
    ids = characters.char_ids(characters.char_window("value", 3), length=4, first_id=2)
    assert evaluate(spark, ids, ["Aé}z", ""]) == [[70, 0, 2, 0], [0, 0, 0, 0]]


def test_k_max_pooling_preserves_order(spark):
    pooled = arrays.k_max_pool("value", 3)["value"]
    assert evaluate(spark, pooled, [[1, 2, 4, 10, 5, 3]], "array<double>") == [
        [4, 10, 5]
    ]


def test_vector_arithmetic(spark):
    results = array(
        arrays.product("value", "value", "value"),
        arrays.elementwise(lambda a, b: a * sin(b), "value", reverse("value")),
        arrays.apply_activation("value", "relu6"),
        arrays.softmax("value"),
    )
    expected = [[-8, 1e9], [-2 * math.sin(1000), 1000 * math.sin(-2)], [0, 6], [0, 1]]
    np.testing.assert_allclose(
        evaluate(spark, results, [[-2, 1000]], "array<double>")[0], expected
    )


def test_unmapped_codes_are_nulled_or_kept(spark):
    mapped = array(
        *(
            labels.map_codes("value", {"ESP": "Spain"}, keep_unmapped)
            for keep_unmapped in (False, True)
        )
    )
    assert evaluate(spark, mapped, ["ESP", "XYZ", None]) == [
        ["Spain"] * 2,
        [None, "XYZ"],
        [None] * 2,
    ]


def test_epoch_conversions_ignore_session_time_zone(spark):
    date_strings = ["1970-01-02", "1969-12-31", "2005-02-29"]
    assert evaluate(spark, dates.date_to_epoch("value"), date_strings) == [
        86_400,
        -86_400,
        None,
    ]
    actual = evaluate(spark, dates.epoch_to_date("value"), [86_399, -1, 2**62], "long")
    assert actual == [date(1970, 1, 1), date(1969, 12, 31), None]


def test_web_mercator_projects_only_valid_coordinates(spark):
    points = [
        "Point(180 0)",
        "Point(0 -89.99999)",
        "Point(0 90)",
        "Point(181 0)",
        "Point(1)",
    ]
    points.append(
        "Point(0 -89.99999999999)"
    )  # Indistinguishable from a pole in double precision.
    antimeridian, near_pole, *invalid = evaluate(
        spark, geo.web_mercator(*geo.extract_point("value")), points
    )
    assert (
        antimeridian == pytest.approx((20_037_508.34, 0)) and -1e9 < near_pole.y < -1e8
    )
    assert invalid == [None] * 4


def test_payload_must_be_a_single_valid_json_object(spark):
    valid = [' {"a": 1}\n', "{}", '{"a": {"b": [1, null]}}']
    invalid = [
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1},',
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        "[]",
        "1",
        "",
        None,
    ]
    is_object = payloads.parse_json_object("value").isNotNull()
    assert evaluate(spark, is_object, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


@pytest.fixture(scope="module")
def ramps(spark):
    """Return 40 copies of a 4x6 grayscale image in which each pixel's value is its index."""
    schema = "id long, height int, width int, channels int, pixels array<smallint>"
    return create_local_df(
        spark, [(n, 4, 6, 1, list(range(24))) for n in range(40)], schema
    )


def test_training_images_are_randomly_cropped_and_flipped(ramps):
    tensor = to_model_tensor(
        resize=4, crop=4, normalize=False, seed=KeyedRandom(1, "crop", "id").bits()
    )
    top_rows = {tuple(row[0][:4]) for row in ramps.select(tensor).collect()}
    assert top_rows == {
        tuple(range(left, left + 4))[::step] for left in range(3) for step in (1, -1)
    }


def test_augmenter_only_flips_when_other_transforms_are_disabled(ramps):
    flip_augmenter = ImageAugmenter(0.5, 0, 0, 0, 0, 0, 0, 0, 0, 0)
    actual = {
        tuple(row[0])
        for row in ramps.select(flip_augmenter.pixels(col("id"))).collect()
    }
    image = np.arange(24).reshape(4, 6)
    assert actual == {tuple(image.ravel()), tuple(image[:, ::-1].ravel())}
