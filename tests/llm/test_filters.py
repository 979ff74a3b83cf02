"""Tests for decontamination, language identification, license detection and URL filtering."""

import random
import re
import string

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from trainyard.llm.decontamination import find_contamination, join_within_hamming_radius
from trainyard.llm.language import LanguageIdentifier
from trainyard.llm.licenses import NOTICE_TEMPLATES, TemplateAutomaton, scan_licenses
from trainyard.llm.recurrent import ByteGru, to_segments
from trainyard.llm.urls import UrlRule, UrlFilter


def weighted_similarity(one, other):
    a, b = (
        {" ".join(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (one, other)
    )
    return sum(map(len, a & b)) / sum(map(len, a | b))


def test_contamination_matches_brute_force_over_all_windows(spark):
    items = [generate_words(f"item{n}", n) for n in (5, 14, 33, 70)]
    passages = [
        *items,
        items[3][:30] + ["edited"] + items[3][31:],
        items[2][:-2],
        items[2][:15],
    ]
    texts = [
        " ".join(
            [
                *generate_words(padding, padding),
                ", ".join(passage).upper(),
                *generate_words("end", padding),
            ]
        )
        for passage in passages
        for padding in (0, 13, 69)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words("long", 3000) + items[1] * 2)]
    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", (text or "").lower())
        for item_id, item in [*enumerate(items), (8, ["one"])]:
            starts = range(len(words) - len(item) + 1)
            scores = [
                weighted_similarity(words[i : i + len(item)], item) for i in starts
            ]
            if max(scores, default=0) >= 0.8:
                expected[doc_id, item_id] = scores.index(max(scores)), max(scores)

    item_rows = [
        *enumerate(map(" ".join, items)),
        (7, None),
        (8, "one"),
        (None, texts[1]),
    ] * 2
    benchmark_df = spark.createDataFrame(item_rows, "item_id long, text string")
    rows = find_contamination(documents(spark, texts, [1]), benchmark_df).collect()
    assert {row[:2]: (row.first_word, row.similarity) for row in rows} == expected
    assert len(rows) == len(expected) > 15


def test_detects_all_near_duplicates_just_above_threshold(spark):
    # The benchmark items and their deliberately edited copies are synthetic test data.
    items = [generate_words(f"item{n}", 52) for n in range(400)]
    copies = [item[:25] + ["edit"] + item[26:] for item in items]
    scores = enumerate(map(weighted_similarity, items, copies))
    expected = {(n, n): score for n, score in scores if score >= 0.8}
    item_rows = list(enumerate(map(" ".join, items)))
    benchmark_df = spark.createDataFrame(item_rows, "item_id long, text string")
    rows = find_contamination(
        documents(spark, list(map(" ".join, copies))), benchmark_df
    ).collect()
    assert len(rows) == len(expected) > 300
    assert {row[:2]: row.similarity for row in rows} == expected


@pytest.mark.parametrize("radius", [0, 5, 21])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(20)]
    # Bit flips spread evenly across blocks are the worst case, so test them alongside random flips.
    round_robin_bits = [8 * block + bit for bit in range(8) for block in range(8)]
    flips = [
        order[:n]
        for n in range(26)
        for order in (round_robin_bits, round_robin_bits[::-1])
    ]
    flips += [rng.sample(range(64), n % 26) for n in range(260)]
    windows = {
        item ^ sum(1 << bit for bit in bits) for item in items[:3] for bits in flips
    }

    def to_df(fingerprints):
        rows = [(9, fingerprint - (1 << 63)) for fingerprint in fingerprints]
        return spark.createDataFrame(rows, "n_words int, fingerprint long")

    actual = join_within_hamming_radius(to_df(windows), to_df(items), radius).collect()
    expected = [(a, b) for a in windows for b in items if (a ^ b).bit_count() <= radius]
    assert sorted((a + (1 << 63), b + (1 << 63)) for _, a, b in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "texts, items", [([], [(0, "a b c d e")]), (["a b c d e"], [])]
)
def test_empty_input_yields_no_contamination(spark, texts, items):
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    assert find_contamination(documents(spark, texts), benchmark_df).collect() == []


def test_items_shorter_than_shingle_require_exact_word_match(spark):
    item_rows = [
        (0, "Red fox"),
        (1, "owl"),
        (2, "a b c d"),
        (3, "?!"),
        (4, "a b c d e f"),
    ]
    benchmark_df = spark.createDataFrame(item_rows, "item_id long, text string")
    texts = [
        "the red, FOX met a red fox and an owl",
        "owl",
        "fox red owls a b c",
        "x a b c d e f",
    ]
    assert sorted(
        map(tuple, find_contamination(documents(spark, texts), benchmark_df).collect())
    ) == [
        (0, 0, 1, 2, 1),
        (0, 1, 9, 1, 1),
        (1, 1, 0, 1, 1),
        (3, 2, 1, 4, 1),
        (3, 4, 1, 6, 1),
    ]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weights.astype(float) for weights in ByteGru.initial(2, 4, rng))
    )
    segments, labels = to_segments([b"hello there", b"guten tag"])

    def compute_loss(model):
        probs = model.probabilities(segments)[:, labels, np.arange(2)]
        return -np.log(probs[probs > 0]).mean()

    for name, gradient in network.gradients(segments, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_identifies_language_of_held_out_texts(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijkléñab"}
    rows = [
        (i, " ".join(generate_words(i, 30, alphabets[lang])), lang)
        for i, lang in enumerate([*alphabets] * 40)
    ]
    rows += [(200, None, "dd"), (201, "unlabelled", None)]
    train_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    identifier = LanguageIdentifier.fit(train_df, steps=40)

    texts = [
        " ".join(generate_words("unseen", 20, alphabet))
        for alphabet in alphabets.values()
    ]
    mostly_bb_text = " ".join(
        generate_words(1, 500, alphabets["aa"])
        + generate_words(2, 20_000, alphabets["bb"])
    )
    docs = documents(spark, [*texts, mostly_bb_text, None, "", "12 + 3"], [6])
    predictions = sorted(
        identifier.predict(docs).select("doc_id", "lang_pred", "score").collect()
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb"] + [
        "und"
    ] * 4
    assert (
        all(0.6 < row.score <= 1 for row in predictions[:4])
        and predictions[4].score == 0
    )
    # Synthetic out-of-distribution texts: unseen scripts and gibberish.
    ood_texts = [
        "привет мир как дела",
        "مرحبا بالعالم",
        "日本語の文章です",
        "qzxq " * 9,
    ]
    ood_texts.append(" ".join(generate_words(3, 40, string.ascii_letters)))
    scored_rows = (
        identifier.predict(documents(spark, texts + ood_texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [round(row.familiarity) for row in scored_rows] == [1] * 3 + [0] * 5
    assert identifier.predict(docs.limit(0)).collect() == []
    untrained = LanguageIdentifier.fit(train_df.limit(0))
    assert {row.lang_pred for row in untrained.predict(docs).collect()} == {"und"}


@pytest.mark.parametrize(
    "text, spans",
    [
        ("given to you freely", [(0, 4)]),
        ("x hereby given to all of you freely and forever x", [(1, 10)]),
        ("given to all four of you freely", []),
        ("given to freely", []),
        ("given unto you freely", []),
        ("given to you freely forever given to me freely", [(0, 5), (5, 9)]),
    ],
)
def test_template_match_requires_mandatory_words(text, spans):
    template = TemplateAutomaton("[hereby] given to <whom:3> freely [[and] forever]")
    assert template.spans(text.encode().split()) == spans


@pytest.mark.parametrize("label, markup", NOTICE_TEMPLATES)
def test_notice_templates_match_equivalent_regex(label, markup):
    def token_to_regex(match):
        replacements = {"[": "(?:", "]": ")?", " ": ""}
        return (
            rf"(?:\w+ ){{1,{match[1]}}}"
            if match[1]
            else replacements.get(match[0], f"{match[0]} ")
        )

    pattern = re.compile(r"\b" + re.sub(r"<\w+:(\d+)>|\w+|.", token_to_regex, markup))
    rng = random.Random(label)
    template = TemplateAutomaton(markup)
    outcomes = set()
    for _ in range(200):
        text = re.sub(
            r"\[([^]]*)]", lambda optional: rng.choice(["", optional[1]]), markup
        )
        words = re.sub(
            r"<\w+:(\d+)>",
            lambda wildcard: "x " * rng.randint(0, int(wildcard[1]) + 1),
            text,
        ).split()
        edit_index = rng.randrange(len(words))
        words[edit_index : edit_index + rng.randint(0, 1)] = rng.choice([[], ["other"]])
        outcomes.add(
            accepted := bool(template.spans([word.encode() for word in words]))
        )
        assert accepted == bool(pattern.search(" ".join([*words, ""])))
    assert outcomes == {True, False}


@pytest.mark.parametrize("markup", ["[only optional]", "open [end", "close] end"])
def test_malformed_templates_raise_value_error(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_detects_licenses_at_any_position(spark):
    texts = [
        "x " * 50_000 + "Released under the MIT License. CC BY-NC",
        "GNU General Public License as published by the Free Software Foundation; either version 3",
        "thunder the mit license, under the mit licenseé",
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(scan_licenses(documents(spark, texts, [3])).collect())
    assert [match.start for match in rows[0].matches] == [50_001, 50_005]
    assert (rows[0].n_words, rows[0].labels, rows[0].score) == (
        50_008,
        ["cc-by-nc", "mit"],
        0.5,
    )
    assert (rows[1].labels, rows[1].score) == (["gpl-3"], 1)
    assert [(row.labels, row.score) for row in rows[2:]] == [([], 0)] * 9
    assert scan_licenses(documents(spark, [])).collect() == []


def test_url_rules_take_precedence_over_classifier(spark):
    examples = [
        (f"http://{name}-casino.test/win", True) for name in generate_words(1, 30)
    ]
    examples += [
        (f"http://{name}-library.test/read", False) for name in generate_words(2, 60)
    ]
    examples += [(None, True), ("http://unlabelled.test", None)]
    train_df = spark.createDataFrame(examples, "url string, blocked boolean")
    rules = [
        UrlRule("allow", "org", "/"),
        UrlRule("allow", "a.org", "/es/"),
        UrlRule("block", "a.org", "/es/"),
    ]
    cases = {
        "http://new-casino.test/win": ("new-casino.test", "/win", None, "block"),
        "http://new-library.test/read#x": ("new-library.test", "/read", None, "allow"),
        "http://new-casino.org/win": ("new-casino.org", "/win", "org/", "allow"),
        "https://É.A.ORG/es/X?u=a://b/c": ("É.a.org", "/es/X", "a.org/es/", "block"),
        "https://aa.org/es/"
        + "x" * 9000: ("aa.org", "/es/" + "x" * 9000, "org/", "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = documents(spark, list(cases), [6]).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )
    url_filter = UrlFilter.fit(train_df, buckets=4096, iterations=10)
    rows = url_filter.judge(pages_df, rules).orderBy("page_id").collect()
    assert [row[1:5] for row in rows] == [*cases.values(), cases[None]]
    assert url_filter.judge(pages_df.limit(0)).collect() == []
    untrained = UrlFilter.fit(train_df.limit(0), buckets=64)
    assert {row.verdict for row in untrained.judge(pages_df).collect()} == {"allow"}
