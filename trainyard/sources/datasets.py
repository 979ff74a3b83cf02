"""Input dataset definitions, each with its schema and raw file format.

Paths ending in ``.parquet`` are read as Parquet tables and all other paths as raw files, so every
job accepts either. Raw records without an id use their line number as a surrogate key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from trainyard.sources import files

RawReader = Callable[[SparkSession, str, str], DataFrame]


@dataclass(frozen=True)
class Dataset:
    """A table name, its schema, and a reader that loads raw files with that schema."""

    name: str
    schema: str
    read_raw: RawReader = files.read_json_lines

    def path(self, data_dir: str) -> str:
        """Return the path of this dataset's Parquet table under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` as a Parquet table or as raw files, depending on its extension."""
        if is_parquet_table(path):
            return spark.read.schema(self.schema).parquet(path)
        return self.read_raw(spark, path, self.schema)

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this dataset's Parquet table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))


def is_parquet_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def _csv_reader(**options) -> RawReader:
    return lambda spark, path, schema: files.read_delimited(
        spark, path, schema, **options
    )


def _line_numbered_reader(reader: RawReader) -> RawReader:
    """Wrap a reader to fill the first schema column, absent from the files, with line numbers."""

    def read_with_line_numbers(
        spark: SparkSession, path: str, schema: str
    ) -> DataFrame:
        id_field, data_schema = schema.split(",", 1)
        return files.with_line_numbers(
            reader(spark, path, data_schema), id_field.split()[0]
        )

    return read_with_line_numbers


def _read_review_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON reviews, falling back to the ``reviewText`` field used by public review dumps."""
    reviews = files.read_json_lines(spark, path, f"{schema}, reviewText string")
    review_text = coalesce("review_text", "reviewText").alias("review_text")
    return reviews.select("overall", "summary", review_text)


def _read_rating_files(spark: SparkSession, path: str, _: str) -> DataFrame:
    """Read one row per file, keyed by the number in the file name or else a hash of the name."""
    file_number_expr = "try_cast(regexp_extract(file_name, '[0-9]+', 0) AS long)"
    return files.read_whole_files(spark, path).selectExpr(
        f"coalesce({file_number_expr}, xxhash64(file_name)) AS movie_id",
        "text AS rating_file",
    )


PAYMENT_COMPONENTS = tuple(f"v{i}" for i in range(1, 29))
PAYMENT_FEATURES = ("time_s", *PAYMENT_COMPONENTS, "amount")

PAYMENTS = Dataset(
    "card_payments",
    f"payment_id long, {', '.join(f'{name} double' for name in PAYMENT_FEATURES)}, is_fraud int",
    _line_numbered_reader(_csv_reader(header=True)),
)
FLIGHTS = Dataset(
    "flights",
    "flight_id long, flight_year int, flight_month int, day_of_month int, day_of_week int,"
    " crs_dep_time int, crs_arr_time int, unique_carrier string, flight_num int,"
    " actual_elapsed_time int, origin string, dest string, distance_miles int, diverted int,"
    " arr_delay int",
    _line_numbered_reader(_csv_reader()),
)
REQUESTS = Dataset(
    "api_requests",
    "request_id long, received_at timestamp_ntz, route string, user_id long, payload string,"
    " latency_ms double",
)

_REVIEW_SCHEMA = "review_id long, overall double, summary string, review_text string"
REVIEWS = Dataset(
    "reviews", _REVIEW_SCHEMA, _line_numbered_reader(_csv_reader(multi_line=True))
)
REVIEW_DUMP = Dataset(
    "reviews", _REVIEW_SCHEMA, _line_numbered_reader(_read_review_json)
)
WEB_PAGES = Dataset("pages", "page_id long, url string, html string")

ABSTRACTS = Dataset(
    "wiki_pages",
    "page_id long, topic int, title string, description string",
    _line_numbered_reader(_csv_reader(multi_line=True)),
)
WIKI_DUMP = Dataset(
    "wiki_pages",
    "page_id long, page_xml string",
    lambda spark, path, _: files.read_wiki_dump(spark, path),
)
WORD_LIST = Dataset(
    "words",
    "word string",
    lambda spark, path, schema: spark.read.schema(schema).text(path),
)

MOVIE_TITLES = Dataset(
    "movies",
    "movie_id long, release_year int, title string",
    _csv_reader(encoding="ISO-8859-1"),
)
RATING_FILES = Dataset(
    "movies", "movie_id long, rating_file string", _read_rating_files
)
RATINGS = Dataset(
    "ratings",
    "rating_id long, user_id long, movie_id long, rating double, rated_at long",
    _line_numbered_reader(_csv_reader(header=True)),
)

STOCK_PRICES = Dataset(
    "stock_prices",
    "ticker string, trade_date date, open_price double, high_price double, low_price double,"
    " close_price double, adj_close double, volume long",
    _csv_reader(header=True),
)
SENSOR_SAMPLES = Dataset(
    "sensor_samples",
    "series_id long, t int, x double, y double, z double",
    _csv_reader(header=True),
)

MATCHES = Dataset(
    "football_matches",
    "match_id long, match_date date, home string, visitor string, hcountry string, vcountry string",
    _line_numbered_reader(_csv_reader(header=True)),
)
VENUES = Dataset(
    "venues",
    "venue_id long, club_label string, venue_label string, city string, coordinates string,"
    " country_label string, country_code string",
    _line_numbered_reader(_csv_reader(header=True)),
)

IMAGES = Dataset(
    "images",
    "file_path string, height int, width int, channels int, pixels array<smallint>",
    lambda spark, path, _: files.read_images(spark, path),
)
EMBEDDINGS = Dataset("embeddings", "vec_id long, embedding array<float>, label int")

DOCUMENTS = Dataset(
    "documents",
    "doc_id long, text string",
    _line_numbered_reader(
        lambda spark, path, _: files.read_whole_files(spark, path).select("text")
    ),
)
QUESTIONS = Dataset(
    "benchmark",
    "item_id long, text string",
    _line_numbered_reader(
        lambda spark, path, schema: spark.read.schema(schema).text(path)
    ),
)
CONVERSATIONS = Dataset(
    "conversations", "conv_id long, turn long, role string, text string"
)
