"""Tests comparing the four deduplication operators with brute-force reference results."""

import random
from collections import Counter
from itertools import combinations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    compute_component_labels,
    lower_ascii,
    generate_words,
    words_of,
)
from trainyard.llm import components, embeddings, jaccard
from trainyard.llm.components import connected_components
from trainyard.llm.embeddings import E8_NEIGHBOURS, LatticeDeduplicator, nearest_e8
from trainyard.llm.grouping import RecordExchange, pack_int_column, unpack_int_column
from trainyard.llm.jaccard import JaccardJoin
from trainyard.llm.lines import apply_keep_bitmaps, build_keep_bitmaps
from trainyard.llm.substrings import DIFFERENCE_COVERS, remove_repeated_substrings


@pytest.mark.parametrize("kind", ["i1", "i4", "i8"])
def test_packed_columns_round_trip_when_deltas_overflow(kind):
    values = np.array([3, 3, np.iinfo(kind).min, np.iinfo(kind).max, -1, 0], kind)
    assert unpack_int_column(pack_int_column(values), kind).tolist() == values.tolist()


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20])
def test_removes_repeated_substrings_at_every_alignment(spark, window):
    passage = generate_words("passage", 22)
    texts = [
        " ".join(
            generate_words(i, i) + passage[: 19 + i % 4] + generate_words(99 + i, i % 3)
        )
        for i in range(45)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 30_000) * 2)]
    seen, expected = set(), {}
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        expected[doc_id] = words, removed

    rows = remove_repeated_substrings(documents(spark, texts, [1]), window).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words, removed = expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {i for span in row.removed_spans for i in range(*span)} == removed
        assert row.kept_text == " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_lines_duplicated_across_documents(spark, keep_first):
    line_pool = [
        "Menu",
        " menu\t",
        "MENU\r",
        "Écho",
        "écho",
        "",
        " ",
        *generate_words(1, 600),
    ]
    rng = random.Random(2)
    texts = [
        "\n".join(line_pool[:7] + rng.choices(line_pool, k=rng.randint(1, 200)))
        for _ in range(12)
    ]
    texts += [*EDGE_CASE_TEXTS, "only here\n" * 5000]
    keyed_lines = [
        [
            (line, lower_ascii(line.strip(" \t\n\v\f\r")))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    doc_counts = Counter(
        key for lines in keyed_lines for key in {key for _, key in lines} if key
    )
    seen, expected = set(), []
    for lines in keyed_lines:
        kept_lines = []
        for line, key in lines:
            if doc_counts[key] < 3 or keep_first and key not in seen:
                kept_lines.append(line)
            seen.add(key)
        expected.append(
            ("\n".join(kept_lines), len(lines), len(lines) - len(kept_lines), "extra")
        )

    docs = documents(spark, texts, [0, 0])
    rows = apply_keep_bitmaps(docs, build_keep_bitmaps(docs, 3, keep_first)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (row.text, row.n_lines, row.n_dropped, row.keep_bitmap) == expected[
            row.doc_id
        ]


@pytest.mark.parametrize("boundary, slots", [(None, 1 << 20), (60, 1 << 20), (20, 1)])
def test_jaccard_components_match_brute_force(spark, monkeypatch, boundary, slots):
    monkeypatch.setattr(components, "_MEMBERS_PER_SHARD", 4)
    rng, texts = random.Random(3), [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for seed, length in enumerate([5, 9, 12, 23, 40, 58, 64, 70, 130, 260]):
        for variant in range(14):
            words = generate_words(seed, length)[rng.randint(0, length // 5) :]
            for _ in range(rng.randint(0, length // 30)):
                words[rng.randrange(len(words))] = f"edit{variant % 5}"
            texts.append(
                " ".join(words + generate_words("tail", rng.randint(0, length // 5)))
            )
    texts += [
        " ".join(generate_words("long", count)) for count in (20_000, 19_000, 15_000)
    ]
    rng.shuffle(texts)
    shingle_sets = [
        {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))}
        for words in (words_of(lower_ascii(text)) for text in texts)
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    expected = list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            compute_component_labels(len(shingle_sets), edges),
        )
    )

    rows = (
        JaccardJoin(4, 85, boundary, slots)
        .components(documents(spark, texts, [0]))
        .collect()
    )
    assert sorted(map(tuple, rows)) == [expected[0], *expected]


def test_shared_passage_missed_by_sketch_yields_no_candidates(spark, monkeypatch):
    captured_postings = []

    def fake_connect_lists(postings, verify, screen):
        captured_postings.extend(postings.collect())
        return postings.selectExpr("id", "id AS root")

    monkeypatch.setattr(jaccard, "connect_lists", fake_connect_lists)
    texts = [
        " ".join(generate_words(i, 400) + generate_words("passage", 80))
        for i in range(50)
    ]
    JaccardJoin(4, 85, boundary=0, sketch_slots=1).components(documents(spark, texts))
    assert captured_postings == []


def test_variants_below_threshold_yield_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_fn = components._pairs_across_components

    def record_pair_count(*args):
        pair_counts.append((pairs_df := original_fn(*args)).count())
        return pairs_df

    monkeypatch.setattr(components, "_pairs_across_components", record_pair_count)
    rng = random.Random(6)
    base_words = generate_words("base", 200)
    edit_positions = [rng.sample(range(5, 195, 5), 4) for _ in range(300)]
    texts = [
        " ".join(
            f"edit{n}" if i in positions else word for i, word in enumerate(base_words)
        )
        for n, positions in enumerate(edit_positions)
    ]
    JaccardJoin(5, 80).components(documents(spark, texts))
    assert pair_counts[0] < 0.1 * 300 * 299 / 2


def test_path_graph_forms_single_component(spark):
    nodes = random.Random(4).sample(range(40), 40)
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (i, 0) for i in range(1, 40)
    ]


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(5).normal(0, 3, (500, 8))
    assert len(E8_NEIGHBOURS) == 240
    assert ((points - nearest_e8(points)) @ E8_NEIGHBOURS.T).max() <= 1


def test_embedding_dedup_matches_brute_force_with_high_recall(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_TILE_ROWS", 16)
    rng = np.random.default_rng(6)
    cluster = rng.normal(size=64) + 0.21 * rng.normal(size=(60, 64))
    cluster = np.vstack([cluster, cluster[:5], 3 * cluster[:2]])
    planes = np.linalg.qr(rng.normal(size=(200, 64, 2))).Q
    threshold_pairs = [planes[..., 0], planes @ [0.951, np.sqrt(1 - 0.951**2)]]
    matrix = np.vstack([cluster, *threshold_pairs])
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
    ] * 2
    vectors = list(enumerate([*matrix.tolist(), *invalid_vectors, [1.0, 2.0]]))
    df = spark.createDataFrame(
        [*vectors, vectors[0]], "vec_id long, embedding array<double>"
    )
    rows = sorted(
        LatticeDeduplicator().components(df.selectExpr("*", "1 AS id")).collect()
    )[1:]

    unit_vectors = cluster / np.linalg.norm(cluster, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    assert [row.n_links for row in rows[: len(adjacency)]] == (
        adjacency.sum(axis=1) - 1
    ).tolist()
    expected_components = compute_component_labels(
        len(adjacency), np.argwhere(adjacency)
    )
    assert [row.component_id for row in rows[: len(adjacency)]] == expected_components
    assert (
        0.9 <= np.mean([row.n_links for row in rows[len(adjacency) : len(matrix)]]) <= 1
    )
    assert [(row.n_links, row.kept) for row in rows[len(matrix) :]] == [(0, True)] * 13


def test_embedding_and_substring_dedup_handle_empty_input(spark):
    vectors_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert LatticeDeduplicator().components(vectors_df).collect() == []
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


@pytest.mark.parametrize("buckets", [1, 500, 10**4, 10**7])
def test_packed_row_count_is_bounded_for_any_bucket_count(buckets):
    packed = RecordExchange({"id": "i8"}, buckets, itemgetter("id")).pack(
        {"id": np.arange(100_000)}
    )
    assert len(packed) <= 512 and max(packed["bucket"].to_pylist()) < buckets


def test_multi_stage_shuffle_colocates_equal_keys(spark):
    exchange = RecordExchange({"id": "i8"}, 23, itemgetter("id"), fan_out=3)
    packed = pa.concat_tables(
        exchange.pack({"id": np.arange(n, 900)}) for n in range(0, 900, 100)
    )
    counts_df = exchange.gather(
        spark.createDataFrame(packed),
        lambda records: pa.table(list(np.unique_counts(records["id"])), ["id", "n"]),
        "id long, n long",
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (n, n // 100 + 1) for n in range(900)
    ]


def test_all_dedup_operators_handle_empty_input(spark):
    docs = documents(spark, [])
    vectors_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert remove_repeated_substrings(docs).isEmpty()
    assert apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).isEmpty()
    assert JaccardJoin(4, 85).components(docs).isEmpty()
    assert LatticeDeduplicator().components(vectors_df).isEmpty()
