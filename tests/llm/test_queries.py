"""Test the corpus queries with production settings against reference implementations on full tables."""

import os
import re
import struct
import subprocess
import sys
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations
from pathlib import Path
from statistics import fmean

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import trainyard
from tests.llm.corpora import (
    compute_component_labels,
    lower_ascii,
    generate_words,
    words_of,
)
from tests.support import (
    assert_tables_equal,
    parametrize_queries,
    are_finite,
    index_rows,
    query,
    get_sample_dir,
    collect_sorted_tuples,
)
from trainyard.llm import queries
from trainyard.llm.bpe import SPLIT_PATTERN, read_ranks
from trainyard.statements import read_statements


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in tables.rows("documents"))
    )


def listed(rows):
    return sorted(tuple(row.values()) for row in rows)


def digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@parametrize_queries(queries.hard_negatives, queries.ranked_documents)
def test_query_matches_reference_sql(name, result, tables):
    assert result.num_rows
    assert_tables_equal(result, tables.sql(read_statements()[name]))


@query(queries.benchmark_leaks)
def test_quoted_benchmark_items_are_reported_as_leaks(rows, texts, tables):
    def normalize_text(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    items = {
        row["item_id"]: normalize_text(row["text"]) for row in tables.rows("benchmark")
    }
    quoted_pairs = {
        (doc_id, item_id)
        for doc_id, text in zip(texts, map(normalize_text, texts.values()))
        for item_id, item in items.items()
        if item_id is not None and item.strip() and item in text
    }
    actual = index_rows(rows, "doc_id", "item_id")
    assert quoted_pairs and quoted_pairs == {
        pair for pair, row in actual.items() if row["similarity"] == 1
    }


def test_url_parsing_and_rule_matching_agree_with_reference(spark):
    def reference_classify(url):
        host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = lower_ascii(host), slash + path
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )

    hosts = [
        "org",
        "xorg",
        "Example.ORG",
        "a.example.org",
        "aexample.org",
        "b.com",
        "com.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/ES/",
        "/en/12",
        "/en/2",
        "/fr/x?/de/",
        "/de/#1",
        "?/de/",
    ]
    urls = [
        None,
        "",
        "org/es/",
        *(f"https://{host}{path}" for host in hosts for path in paths),
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    examples = [(f"http://{name}.net/", False) for name in generate_words(0, 5)]
    classified_df = queries.classify_urls(
        pages, spark.createDataFrame(examples, "url string, blocked boolean")
    )
    assert collect_sorted_tuples(classified_df.drop("score")) == [
        (n, *reference_classify(url)) for n, url in enumerate(urls)
    ]


@query(queries.substring_dedup)
def test_substring_dedup(rows, texts):
    seen, expected = set(), []
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        removed = set()
        for start in range(len(words) - 19):
            ngram = tuple(words[start : start + 20])
            removed.update(range(start, start + 20) if ngram in seen else ())
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        expected.append((doc_id, len(words), len(removed), digest(deduplicated_text)))
    assert listed(rows) == expected


@query(queries.language_id, "sf0.01")
def test_language_id_is_accurate_on_holdout_without_label_leakage(
    rows, spark, tmp_path
):
    docs = queries.read_table(spark, str(get_sample_dir("sf0.01")), "documents")
    labels = dict(docs["doc_id", "lang"].collect())
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert (
        fmean(r["lang_pred"] == labels[r["doc_id"]] for r in rows if r["held_out"])
        > 0.95
    )

    mislabel_expr = "if(crc32(string(doc_id)) % 5 = 0, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", mislabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rerun_rows = collect_sorted_tuples(queries.language_id(spark, str(tmp_path)))
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in listed(rows)]


@query(queries.jaccard_components)
def test_jaccard_components(rows, texts):
    ids = list(texts)
    shingle_sets = [
        {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))}
        for words in (words_of(lower_ascii(text)) for text in texts.values())
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a & b and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = [ids[root] for root in compute_component_labels(len(ids), edges)]
    assert listed(rows) == list(zip(ids, map(len, shingle_sets), roots))


@query(queries.line_dedup)
def test_line_dedup(rows, texts):
    def normalize_line(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in texts.items()}
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in set(map(normalize_line, lines))
        if key
    )
    retained_lines = {
        i: [line for line in lines if doc_freq[normalize_line(line)] < 10]
        for i, lines in lines_by_doc.items()
    }
    assert listed(rows) == [
        (
            i,
            len(lines),
            len(lines) - len(retained_lines[i]),
            digest("\n".join(retained_lines[i])),
        )
        for i, lines in lines_by_doc.items()
    ]


@query(queries.embedding_dedup)
def test_embedding_dedup(rows, tables):
    ids, vectors = zip(
        *sorted((row["vec_id"], row["embedding"]) for row in tables.rows("embeddings"))
    )
    unit_vectors = {
        n: v / np.linalg.norm(v)
        for n, v in enumerate(vectors)
        if v and are_finite(*v) and any(v)
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if len(a) == len(b) and a @ b >= 0.95]
    degrees = Counter(vertex for edge in edges for vertex in edge)
    roots = compute_component_labels(len(ids), edges)
    assert listed(rows) == [
        (ids[n], degrees[n], ids[root], n == root) for n, root in enumerate(roots)
    ]


@query(queries.license_scan)
def test_license_scan(rows, texts):
    phrases = {
        "mit": "under the mit license",
        "apache-2": "apache license version 2",
        "cc-by-nc": "cc by nc",
    }
    assert len(rows) == len(texts)
    for doc_id, *actual, labels, score in listed(rows):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(texts[doc_id])
        )
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        position_range = (min(matches, default=None), max(matches, default=None))
        matched_labels = set(matches.values())
        assert actual == [
            len(words),
            len(matches),
            *position_range,
            ",".join(sorted(matched_labels)),
        ]
        assert matched_labels <= set(labels.split(",")) and 0 <= score <= 1


@query(queries.token_round_trip)
def test_token_round_trip(rows, texts):
    ranks = read_ranks(queries.get_vocabulary_path(queries.RANK_FILE))
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert listed(rows) == [
        (
            doc_id,
            len(ids := reference_encoding.encode_ordinary(text)),
            digest(pack_token_ids(ids)),
            digest(text),
        )
        for doc_id, text in texts.items()
    ]


@query(queries.token_file_round_trip)
def test_token_file_round_trip(rows, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_vocabulary_path(queries.WORD_TOKENIZER_FILE)
    )
    start, expected = 0, []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert listed(rows) == expected


def test_queries_run_when_workers_cannot_import_package(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(trainyard.__file__).parents[1])!r})
from trainyard.llm import queries
from trainyard.session import build_session
settings = {{"spark.checkpoint.dir": "shared", "spark.sql.shuffle.partitions": "2"}}
spark = build_session("elsewhere", "local[2]", settings)
for run in (queries.token_round_trip, queries.token_file_round_trip, queries.embedding_dedup):
    assert run(spark, {str(get_sample_dir("sf0.001"))!r}).collect()
"""
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=600,
    )
