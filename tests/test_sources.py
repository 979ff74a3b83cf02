"""Tests for raw file readers, output sinks and table storage."""

import csv
import json
import struct
import zlib
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_tuples
from trainyard import storage
from trainyard.execution import create_local_df
from trainyard.sources import datasets, files, sinks
from trainyard.sources.tables import TableStore


def png(rows, colour_type):
    """Encode rows of 8-bit samples as PNG bytes. Colour type 0 is grayscale and 2 is RGB."""

    def encode_chunk(body):
        return (
            struct.pack(">I", len(body) - 4)
            + body
            + struct.pack(">I", zlib.crc32(body))
        )

    header = struct.pack(
        ">IIBBBBB",
        len(rows[0]) // (colour_type + 1),
        len(rows),
        8,
        colour_type,
        0,
        0,
        0,
    )
    data = zlib.compress(b"".join(bytes([0, *row]) for row in rows))
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR" + header)
        + encode_chunk(b"IDAT" + data)
        + encode_chunk(b"IEND")
    )


@pytest.mark.parametrize(
    ("dataset", "header", "has_ids", "encoding"),
    [
        (datasets.FLIGHTS, False, False, "utf-8"),
        (datasets.PAYMENTS, True, False, "utf-8"),
        (datasets.REVIEWS, False, False, "utf-8"),
        (datasets.ABSTRACTS, False, False, "utf-8"),
        (datasets.RATINGS, True, False, "utf-8"),
        (datasets.MATCHES, True, False, "utf-8"),
        (datasets.VENUES, True, False, "utf-8"),
        (datasets.STOCK_PRICES, True, True, "utf-8"),
        (datasets.MOVIE_TITLES, False, True, "latin-1"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_csv_read_matches_source_table(
    spark, tables, tmp_path, dataset, header, has_ids, encoding
):
    columns = dataset.table(spark, tables.folder).columns[0 if has_ids else 1 :]
    csv_literals = {"nan": "NaN", "inf": "Inf", "None": ""}

    def to_csv_fields(values):
        return [csv_literals.get(repr(value), str(value)) for value in values]

    records = [
        to_csv_fields(map(row.get, columns)) for row in tables.rows(dataset.name)
    ]
    with open(tmp_path / "raw.csv", "w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([columns] * header + records)
    actual = [
        to_csv_fields(row)
        for row in dataset.read(spark, str(tmp_path / "raw.csv")).collect()
    ]
    assert actual == [
        r if has_ids else [str(row_id), *r] for row_id, r in enumerate(records, start=1)
    ]


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    (tmp_path / "a.txt").write_text("\n".join(map(str, range(1, 10))))
    (tmp_path / "b.txt").write_text("\n".join(map(str, range(10, 500))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    numbered = files.with_line_numbers(session.read.text(str(tmp_path)), "line")
    assert collect_sorted_tuples(numbered.filter("value LIKE '%7'")) == [
        (n, str(n)) for n in range(7, 500, 10)
    ]


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("\n".join(map(str, range(1, 500))))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    numbered = files.with_line_numbers(session.read.text(str(tmp_path)), "line")
    for size in ("170", "5000"):
        session.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert collect_sorted_tuples(numbered.select("*")) == [
            (n, str(n)) for n in range(1, 500)
        ]


def test_reads_review_dump(spark, tmp_path):
    reviews = [
        {"overall": 5, "reviewText": "a", "other": 1},
        {"summary": "s", "review_text": "b"},
    ]
    (tmp_path / "reviews.json").write_text("\n".join(map(json.dumps, reviews)))
    actual = datasets.REVIEW_DUMP.read(spark, str(tmp_path))
    assert collect_sorted_tuples(actual) == [(1, 5, None, "a"), (2, None, "s", "b")]


def test_reads_wiki_dump(spark, tmp_path):
    pages = [
        f"<page>\n<id>{n}</id><revision><id>9</id></revision>\n</page>" for n in (3, 4)
    ]
    (tmp_path / "dump.xml").write_text(
        f"<wiki><siteinfo/>\n{pages[0]}\n {pages[1]}\n</wiki>"
    )
    assert collect_sorted_tuples(datasets.WIKI_DUMP.read(spark, str(tmp_path))) == [
        (3, pages[0]),
        (4, pages[1]),
    ]


def test_reads_text_file_directories(spark, tmp_path):
    (tmp_path / "mv_0017.txt").write_text("17:\nx\n")
    (tmp_path / "mv_0002.txt").write_text("2:")
    assert collect_sorted_tuples(datasets.RATING_FILES.read(spark, str(tmp_path))) == [
        (2, "2:"),
        (17, "17:\nx\n"),
    ]
    assert collect_sorted_tuples(datasets.DOCUMENTS.read(spark, str(tmp_path))) == [
        (1, "2:"),
        (2, "17:\nx\n"),
    ]
    assert collect_sorted_tuples(datasets.QUESTIONS.read(spark, str(tmp_path))) == [
        (1, "2:"),
        (2, "17:"),
        (3, "x"),
    ]


def test_reads_rating_triples_by_field_position(spark, tmp_path):
    (tmp_path / "good.txt").write_text("4.5|9000000000|7|extra\n")
    (tmp_path / "short.log").write_text("1|2\n")
    read = files.read_rating_triples
    assert collect_sorted_tuples(
        read(spark, str(tmp_path), "|", (1, 2, 0), "*.txt")
    ) == [(9_000_000_000, 7, 4.5)]
    with pytest.raises(PySparkException, match="three fields"):
        read(spark, str(tmp_path), "|", (1, 2, 0)).collect()


def test_image_directories_are_listed_and_decoded(spark, tmp_path):
    root = tmp_path / "my pictures"
    (root / "a+b c").mkdir(parents=True)
    (root / "a+b c" / "cat.1.png").write_bytes(
        png([[1, 2, 3, 253, 254, 255]], colour_type=2)
    )
    (root / "dog.2.png").write_bytes(png([[0], [255]], colour_type=0))
    (root / "text.png").write_text("not a picture")
    assert collect_sorted_tuples(datasets.IMAGES.read(spark, str(root))) == [
        ("a+b c/cat.1.png", 1, 2, 3, [1, 2, 3, 253, 254, 255]),
        ("dog.2.png", 2, 1, 1, [0, 255]),
        ("text.png", None, None, None, None),
    ]
    for label_source, labels in {
        "folder": ["a+b c", None, None],
        "name": ["cat", "dog", "text"],
    }.items():
        labelled_files = files.scan_labelled_files(
            spark, str(root), label_from=label_source
        )
        assert [
            label for _, label, _ in collect_sorted_tuples(labelled_files)
        ] == labels


def test_csv_sink_round_trips_and_refuses_to_overwrite(spark, tmp_path):
    schema = "n int, text string"
    path = str(tmp_path / "out")
    rows = list(enumerate([" padded ", 'a "b", c\\', "two\nlines", None]))
    sinks.write_delimited(create_local_df(spark, rows, schema), path)
    assert (
        collect_sorted_tuples(
            files.read_delimited(spark, path, schema, multi_line=True)
        )
        == rows
    )
    with pytest.raises(PySparkException, match="already exists"):
        sinks.write_delimited(spark.range(1), path)


def test_label_list_round_trip(spark, tmp_path):
    labels = ["tabby, tabby cat", "", "é", "two\r\nlines", "100%0A"]
    sinks.write_label_list(spark, labels, str(tmp_path / "labels"))
    assert collect_sorted_tuples(
        files.read_label_list(spark, str(tmp_path / "labels"))
    ) == list(enumerate(labels))


def test_table_store_appends_replaces_and_preserves_data_on_failed_write(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    counts = []
    for mode in ("append", "append", "replace"):
        store.save(spark.range(3), "numbers", mode)
        counts.append(
            store.query("SELECT count(*) FROM {numbers}", "numbers").first()[0]
        )
    assert counts == [3, 6, 3]
    with pytest.raises(PySparkException):
        store.save(spark.range(1).selectExpr("1 div id AS id"), "numbers")
    assert store.load("numbers").count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared"
    storage.get_shared_folder(cluster_session)
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
