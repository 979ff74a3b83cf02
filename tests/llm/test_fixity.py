"""Tests for reading WARC files and locating corruption in a replica. All corruption is synthetic."""

import gzip
import random

from pyspark.sql.functions import col

from trainyard.llm.fixity import MerkleForest
from trainyard.llm.warc import pack_pages, read_archives, record_id, write_archives

RECORD_SCHEMA = "replica string, archive string, offset long, record binary"


def test_packed_records_round_trip_through_warc_file(spark, tmp_path):
    rows = [
        (1, "http://a.test/\r\n", "é" * 90_000),
        (2, None, None),
        (3, "u", ""),
        (3, "u", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    packed = sorted(pack_pages(pages, "2024-01-01T00:00:00Z").drop("page_id").collect())
    (tmp_path / packed[0].archive).write_bytes(b"".join(row.record for row in packed))
    (tmp_path / "torn.warc").write_bytes(b"\xff\xfe" + packed[1].record)

    records = read_archives(spark, str(tmp_path)).withColumn(
        "id", record_id(col("record"))
    )
    actual = sorted(records.collect())
    corrupt_file_rows = [
        ("torn.warc", 0, b"\xff\xfe"),
        ("torn.warc", 2, packed[1].record),
    ]
    assert [row[:3] for row in actual] == [*packed, *corrupt_file_rows]
    assert [row.id for row in actual[-3:]] == ["urn:page:3", None, "urn:page:2"]


def test_reads_gzip_and_uncompressed_files_identically_for_both_warc_versions(
    spark, tmp_path
):
    records = [
        b"WARC/1.%d\r\nContent-Length: 1\r\n\r\n%d\r\n\r\n" % (n % 2, n)
        for n in range(5)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_with_offsets = [
        (n * len(record), record) for n, record in enumerate(records)
    ]
    expected = [
        (name, *row) for name in ("a.warc", "b.warc") for row in records_with_offsets
    ]
    assert sorted(map(tuple, read_archives(spark, str(tmp_path)).collect())) == expected


def test_audit_locates_bit_flip_in_uncompressed_mirror_of_gzip_files(spark, tmp_path):
    pages = spark.range(60).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('é', id * 99) AS html"
    )
    records = pack_pages(pages, "2024-01-01T00:00:00Z", records_per_archive=40)
    output_dirs = {name: str(tmp_path / name) for name in ("zipped", "plain")}
    for name, output_dir in output_dirs.items():
        write_archives(records, output_dir, compress=name == "zipped")
    gzip_path, plain_path = (
        min(tmp_path.glob(f"{name}/*/part-*")) for name in output_dirs
    )
    first_archive = sorted(records.filter("archive = 'pages-000000.warc'").collect())
    data = bytearray(plain_path.read_bytes())
    assert (
        data
        == gzip.decompress(gzip_path.read_bytes())
        == b"".join(row.record for row in first_archive)
    )

    data[first_archive[7].offset - 5] ^= 1
    (tmp_path / "mirror").mkdir()
    (tmp_path / "mirror/pages-000000.warc").write_bytes(data)
    (tmp_path / "mirror/pages-000001.warc").write_bytes(
        max(tmp_path.glob("plain/*/part-*")).read_bytes()
    )
    forest = MerkleForest.of_folders(
        spark, {"p": output_dirs["zipped"], "m": str(tmp_path / "mirror")}
    )
    assert sorted(
        map(tuple, forest.audit("p", "m")["archive", "offset", "finding"].collect())
    ) == [
        ("pages-000000.warc", first_archive[6].offset, "altered"),
        ("pages-000001.warc", None, None),
    ]


def test_pack_pages_ignores_extra_columns_and_handles_empty_input(spark):
    pages = spark.createDataFrame(
        [(1, "u", "x"), (None, "u", "y")], "page_id long, url string, html string"
    )
    conflicting_df = pages.selectExpr("*", "1 AS archive", "2 AS offset", "3 AS record")
    assert (
        pack_pages(conflicting_df, "").collect()
        == pack_pages(pages.limit(1), "").collect()
        != []
    )
    assert pack_pages(pages.limit(0), "").collect() == []


def test_audit_reports_exactly_the_corrupted_records(spark):
    primary = {(name, 9000 * i): b"record %d" % i for name in "ab" for i in range(100)}
    primary |= {("b", 5): None, ("lost", 0): b"x"}
    mirror = primary | {("a", 18_000): b"\xff", ("a", 7): b"stray"}
    del mirror["a", 891_000], mirror["lost", 0]
    rows = [("p", *key, record) for key, record in primary.items()] * 2
    rows += [("m", *key, record) for key, record in mirror.items()]
    rows += [("m", None, 0, b"x"), ("m", "b", None, b"x"), (None, "b", 1, b"x")]
    records = spark.createDataFrame(rows, RECORD_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS digest"
    )

    report = MerkleForest.build(records).audit("p", "m").collect()
    assert sorted(
        (row.archive, row.offset, row.finding, row.intact) for row in report
    ) == [
        ("a", 7, "unexpected", False),
        ("a", 18_000, "altered", False),
        ("a", 891_000, "missing", False),
        ("b", None, None, True),
        ("lost", 0, "missing", False),
    ]


def test_audit_matches_brute_force_on_random_corruption(spark):
    rng = random.Random(0)
    keys = sorted(
        {(rng.choice("abc"), rng.getrandbits(rng.randint(1, 30))) for _ in range(900)}
    )
    primary, mirror = (
        {
            key: rng.choices([b"x", b"y"], [40, 1])[0]
            for key in keys
            if rng.random() < 0.98
        }
        for _ in "pm"
    )
    finding_types = {
        (True, True): "altered",
        (True, False): "missing",
        (False, True): "unexpected",
    }
    expected = [
        (*key, finding_types[key in primary, key in mirror])
        for key in keys
        if primary.get(key) != mirror.get(key)
    ]
    rows = [
        (name, *key, data)
        for name, replica in zip("pm", (primary, mirror))
        for key, data in replica.items()
    ]
    report = MerkleForest.build(spark.createDataFrame(rows, RECORD_SCHEMA)).audit(
        "p", "m"
    )
    assert (
        sorted(map(tuple, report["archive", "offset", "finding"].collect())) == expected
    )


def test_empty_input_returns_empty_report(spark):
    assert (
        MerkleForest.build(spark.createDataFrame([], RECORD_SCHEMA))
        .audit("p", "m")
        .collect()
        == []
    )
