"""Edge-case rows for the sample tables: boundary values, malformed data, duplicates and hot keys.

All data here is synthetic, including the chat turns and the corrupted texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from math import inf, nan, sin
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Starting ID for edge-case rows that do not set their own. Exceeds the 32-bit range.
_FIRST_EDGE_CASE_ID = 7_000_000_000

_PCA_COMPONENTS = {f"v{index}": 0.1 * index for index in range(1, 29)}


def write_edge_case_tables(samples: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, prepending each table's edge-case rows."""
    for path in samples.glob("*.parquet"):
        table = pq.read_table(path)
        make_rows = _EDGE_CASE_GENERATORS.get(path.stem, lambda _: ())
        rows = [
            {table.column_names[0]: _FIRST_EDGE_CASE_ID + 3 * index} | row
            for index, row in enumerate(make_rows(table.remove_column(0).to_pylist()))
        ]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(pa.concat_tables([edge_cases, table]), output_dir / path.name)


def _flight_edge_cases(samples: list[dict]) -> Iterator[dict]:
    base_row = samples[0]
    yield {}
    yield base_row | {
        "flight_id": -5,
        "origin": "abc",
        "dest": "ONLY DEST",
        "unique_carrier": "Z ",
    }
    yield base_row | {"distance_miles": 32_768, "origin": "ABC", "arr_delay": 0}
    yield base_row | {"flight_num": -32_768, "arr_delay": 40_000, "dest": None}


def _payment_edge_cases(_: list[dict]) -> Iterator[dict]:
    base_row = {"time_s": 1.0, **_PCA_COMPONENTS, "amount": 0.0, "is_fraud": 0}
    yield {}
    yield base_row | {"is_fraud": 2}
    yield base_row | {"v1": 900.0, "v2": -900.0}
    for label in (0, 1):
        for v14 in (nan, inf, None, -2.5, -2.5, -40.0, 400.0):
            yield base_row | {"v14": v14, "is_fraud": label}


def _request_edge_cases(_: list[dict]) -> Iterator[dict]:
    fields = {
        "Time": 3,
        **{name.upper(): v for name, v in _PCA_COMPONENTS.items()},
        "Amount": 9.5,
    }
    fraud_json = json.dumps(fields | {"V14": -2.5})
    payments = [
        f" \n{fraud_json}\n",
        json.dumps(
            dict(reversed(fields.items())) | {"V14": -8e0, "extra": {"nested": [1]}}
        ),
        fraud_json + " and more",
        fraud_json + "]",
        f"{fraud_json}, {fraud_json}",
        f"[{fraud_json}]",
        fraud_json.replace("V14", "v14"),
        fraud_json.replace('"', "'"),
        *(
            fraud_json.replace("-2.5", value)
            for value in ("NaN", '"-3"', "true", "null", "-03", "[1]")
        ),
        *(
            fraud_json.replace("}", f', "extra": {invalid}}}')
            for invalid in ("NaN", '"\\x"', '"\t"', "[1,]")
        ),
        "null",
        "",
        None,
    ]
    ratings = [
        '{"7": 3, "7.0": "4.5", "007": 1, "8.5": 2, "9": 0, "10": "0.0", "11": true, "12": "1e1"}',
        '{"1": 2e0, "2": -1, "1234567890123456789": 3, "3": [4], "4": " 4", "5.": 1, "999999": 5}',
        "{}",
        '{"1": 2} x',
        '{"1": 2, "3": "\\x"}',
        '{"1": 2, "3": "\t"}',
    ]
    urls = [
        '{"url": 5}',
        '{"url": null}',
        '{"url": "http://img.invalid/loose.png"}',
        '{"url": ""}',
    ]
    payloads_by_route = {
        "/predict_map": payments,
        "/recommend": ratings,
        "/classify_image": urls,
    }
    base_row = {
        "received_at": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "user_id": 7,
        "latency_ms": 5.0,
    }
    for route, payloads in payloads_by_route.items():
        for payload in payloads:
            yield base_row | {"route": route, "payload": payload}
    yield base_row | {"route": "/recommend", "payload": '{"1": 2}', "user_id": None}
    yield base_row | {"route": "/health", "latency_ms": nan}
    yield from [
        base_row | {"request_id": -7, "route": "/predict_map", "payload": fraud_json}
    ] * 30
    for i in range(100):
        yield base_row | {"route": "/health", "latency_ms": i**2 / 7}


def _review_edge_cases(_: list[dict]) -> Iterator[dict]:
    texts = [
        "x" * 100,
        "x" * 101,
        "&amp;lt; &notit; &amp &#x1F642; &#150; &#0; &Eacute; a < b > c <!-- <b>\n --> <3 "
        * 4,
        "İ\N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT}🙂 " * 300,
        "\N{EM SPACE}<P\nclass='a'>Wide&nbsp;\N{IDEOGRAPHIC SPACE}gaps</P> <unclosed "
        * 9,
        ",, \t",
        "",
        None,
    ]
    for stars in (1.0, 2.5, 3.0, 4.0, nan, inf, None):
        for text in texts:
            yield {"overall": stars, "review_text": text}
    yield from [
        {"overall": 5.0, "summary": "Same", "review_text": "the same words " * 9}
    ] * 60


def _wiki_page_edge_cases(_: list[dict]) -> Iterator[dict]:
    bodies = [
        "<text xml:space='preserve' />",
        "<text a='b'></text>",
        "<text a='b'>see #ReDirect</text>",
        "<text a='b'>[[Image:a.png|THUMB|20px|A cap]] {{a|{{b}}}} [[de:Weg]]"
        " R2D2</text><text >x</text>",
        "<text a='b'>&amp;lt;ref a&amp;gt;gone&amp;lt;/ref&amp;gt;"
        " [[Category:Kept|no]] a &amp; b\n; c</text>",
    ]
    descriptions = [
        "Word",
        "?!",
        'Don\'t—won’t: "№ 5"; (café),\r\nÜBER 🙂x\vy',
        "walking walked walker walking " * 30,
        None,
    ]
    for topic in (1, 99):
        for body, description in zip(bodies, descriptions):
            yield {
                "topic": topic,
                "description": description,
                "page_xml": f"<page>{body}</page>",
            }


def _movie_edge_cases(_: list[dict]) -> Iterator[dict]:
    dates = (
        "1999-11-30",
        "1999-12-01",
        "2005-11-30",
        "2005-12-01",
        "2005-12-31",
        "2006-01-01",
    )
    rating_files = [
        "",
        "\n5:\n1,2,2005-01-01",
        "1234567890123456789:\n1,2,2005-01-01",
        " 77: \r\n\r\n\t1,2.5,2004-02-29\n1,2,2005-02-29\n1,-2,2005-01-01"
        "\n78:\n1,2,2005-1-1\n1,2,0000-01-01",
        "79:\n"
        + "\n".join(f"{n % 41},{n % 5 + 1},{dates[n % 6]}" for n in range(4200)),
        None,
    ]
    return ({"title": ' "Café", ', "rating_file": text} for text in rating_files)


def _rating_edge_cases(_: list[dict]) -> Iterator[dict]:
    for user_id, count in ((-1, 1), (-2, 2), (-90, 90), (2**40, 600)):
        for i in range(count):
            yield {
                "user_id": user_id,
                "movie_id": i % 70,
                "rating": i % 11 / 2,
                "rated_at": 9,
            }
    for rating, rated_at in (
        (nan, 1),
        (inf, 2),
        (None, 3),
        (3.0, None),
        (2.0, -1),
        (3.0, 10**12),
    ):
        yield {"user_id": 7, "movie_id": -4, "rating": rating, "rated_at": rated_at}


def _stock_price_edge_cases(_: list[dict]) -> Iterator[dict]:
    for ticker, days in {
        "ONE": 1,
        "FOUR": 4,
        "FIVE": 5,
        "SIX": 6,
        "FLAT": 30,
        "GAPS": 40,
    }.items():
        for day in range(days):
            price = 0.1 if ticker == "FLAT" else 10 + sin(day)
            quotes = {"open_price": price, "high_price": nan, "close_price": price}
            if ticker == "GAPS" and day % 7 == 0:
                quotes = {"low_price": inf}
            key = {"ticker": ticker, "trade_date": date(2015, 1, 1) + timedelta(day)}
            yield from [key | quotes] * 2


def _sensor_sample_edge_cases(_: list[dict]) -> Iterator[dict]:
    for length in (1, 2, 3, 43, 44, 45, 2500):
        for t in range(length):
            yield {
                "series_id": -length,
                "t": 2 * t,
                "x": sin(t / 9),
                "y": 0.5,
                "z": t / 100,
            }
    yield {"series_id": -3, "t": 1, "x": nan, "y": 0.0, "z": 0.0}
    yield from [{"series_id": -1, "t": 0, "x": 0.0, "y": 0.5, "z": 0.0}] * 500


def _football_match_edge_cases(_: list[dict]) -> Iterator[dict]:
    names = [
        "",
        None,
        "Q",
        "qqqww",
        "Zyx Polar",
        "Zyx Outer 🙂",
        "Zyx Nameless",
        "z" * 240,
    ]
    for home, visitor in zip(names, names[1:] + names[:1]):
        yield {"home": home, "visitor": visitor, "hcountry": "ZYX", "vcountry": None}
    yield {"home": "Q", "visitor": "Q", "hcountry": "NOC", "vcountry": "ZYX"}
    yield from [{"home": "Q", "visitor": "Zyx Outer 🙂"}] * 100


def _venue_edge_cases(_: list[dict]) -> Iterator[dict]:
    base_row = {
        "venue_label": "Ground",
        "coordinates": "Point(+7 50.5)",
        "country_code": "ZYX",
    }
    for club in ("", "Q", "Q", "qqqxx", "zzzzzzzzzzzy" * 20):
        yield base_row | {"club_label": club}
    yield base_row | {
        "club_label": "Zyx Polar",
        "coordinates": "Point(0 90)",
        "country_label": "Zyxia",
    }
    yield base_row | {"club_label": "Zyx Outer 🙂", "coordinates": "Point(-170 -60)"}
    yield base_row | {"club_label": "Zyx Nameless", "venue_label": None}


def _image_edge_cases(_: list[dict]) -> Iterator[dict]:
    base_row = {
        "height": 4,
        "width": 5,
        "channels": 1,
        "pixels": [13 * n for n in range(20)],
    }
    for path in (
        "loose.png",
        "lone/a/b.png",
        "/rooted.png",
        "Zed/1.png",
        "Zed/2.png",
        "Zed/3.png",
    ):
        yield base_row | {
            "file_path": path,
            "pixels": [(len(path) * n) % 256 for n in range(20)],
        }
    for i, invalid_tail in enumerate(([256], [-1], [None], [], [1, 2])):
        yield base_row | {
            "file_path": f"Zed/bad{i}.png",
            "pixels": [0] * 19 + invalid_tail,
        }
    yield base_row | {
        "file_path": "Zed/huge.png",
        "height": 2**31 - 1,
        "width": 2**31 - 1,
    }
    yield {"file_path": "Zed/unreadable.png"}
    yield {"file_path": "é" * 200 + "/long.png"}


def _embedding_edge_cases(samples: list[dict]) -> Iterator[dict]:
    base = samples[0]["embedding"]
    vectors = [
        [0.0] * 64,
        base[:63],
        [],
        None,
        *(base[:63] + [v] for v in (nan, inf, None, 1e6)),
    ]
    yield from ({"embedding": vector, "label": 1} for vector in vectors)
    yield from [{"embedding": base}] * 150
    yield from [{"embedding": samples[1]["embedding"], "label": 2}] * 4


def _document_edge_cases(_: list[dict]) -> Iterator[dict]:
    texts = [
        "🙂" * 1201,
        "a" * 499 + "\n\n\n" + "b" * 498 + " " + "c" * 499 + "\n" + "d " * 600,
        "\N{NO-BREAK SPACE}one\N{NO-BREAK SPACE}token\x1f",
        " \n\n \v",
        "1 2 3",
        "",
        None,
        *["Copied passage of the thing."] * 15,
    ]
    return ({"text": text} for text in texts)


def _conversation_edge_cases(_: list[dict]) -> Iterator[dict]:
    # These chat turns are synthetic test data.
    turns = [
        (-1, 0, "user", "GoodBYE"),
        (-2, 0, "assistant", "exit"),
        (-2, 0, "assistant", "é"),
        (-2, 1, "User", "quit"),
        (-2, 1, "user", "a"),
        (-2, 1, "user", "quite"),
        (-2, 2, "assistant", None),
        (-3, None, "assistant", "lost"),
        *(
            (-4, turn // 2, "user", "bye" if turn == 90 else f"line {turn}")
            for turn in range(100)
        ),
    ]
    return (dict(zip(("conv_id", "turn", "role", "text"), turn)) for turn in turns * 2)


def _page_edge_cases(_: list[dict]) -> Iterator[dict]:
    pages = [
        "<title></title>",
        "<TITLE>x</TITLE>",
        "<title> A\n&amp;amp; &#66;</title><title>x</title>",
    ]
    return ({"html": html} for html in [*pages, "<title>open", None])


_EDGE_CASE_GENERATORS = {
    "api_requests": _request_edge_cases,
    "benchmark": lambda _: [
        {"text": "copied passage"},
        {"text": "1 + 1"},
        {"text": "qq"},
    ],
    "card_payments": _payment_edge_cases,
    "conversations": _conversation_edge_cases,
    "documents": _document_edge_cases,
    "embeddings": _embedding_edge_cases,
    "flights": _flight_edge_cases,
    "football_matches": _football_match_edge_cases,
    "images": _image_edge_cases,
    "movies": _movie_edge_cases,
    "pages": _page_edge_cases,
    "ratings": _rating_edge_cases,
    "reviews": _review_edge_cases,
    "sensor_samples": _sensor_sample_edge_cases,
    "stock_prices": _stock_price_edge_cases,
    "venues": _venue_edge_cases,
    "wiki_pages": _wiki_page_edge_cases,
}
