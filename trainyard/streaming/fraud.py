"""Score streaming payments for fraud and raise map alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
)

from trainyard.functions.core import prevent_inlining
from trainyard.functions.draws import DEFAULT_SEED, KeyedRandom
from trainyard.functions.geo import extract_point
from trainyard.functions.payloads import extract_number_fields
from trainyard.operators.joins import RowPool
from trainyard.plans.fraud.model import (
    fit_fraud_model,
    build_labelled_examples,
    load_scorer,
)
from trainyard.sources.datasets import PAYMENT_COMPONENTS, PAYMENTS, REQUESTS, VENUES
from trainyard.storage import list_partition_numbers, new_scratch_folder
from trainyard.streaming.runner import (
    deduplicate_requests,
    read_output,
    read_request_stream,
    run_stream,
)

# Payload keys of a payment request, in the model's feature order.
PAYLOAD_KEYS = ("Time", *(name.upper() for name in PAYMENT_COMPONENTS), "Amount")

SCORE_ROUTE = "/predict"
ALERT_ROUTE = "/predict_map"

_ALERT_SCHEMA = "request_id long, score double, venue_id long, title string, latitude double, longitude double"


def score_payments(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    poll_seconds: int = 0,
    remember_days: float | None = None,
) -> DataFrame:
    """Write a fraud score for each payment request and quarantine malformed requests."""
    scorer = load_scorer(model)

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        responses_df = scorer(batch_df.filter("features IS NOT NULL")).selectExpr(
            "request_id", "element_at(features, -1) AS amount", "score AS fraud"
        )
        return {
            "responses": responses_df.write.format("json"),
            "quarantine": _malformed_payments_writer(batch_df),
        }

    payments_df = _parse_payment_requests(spark, requests, SCORE_ROUTE, ALERT_ROUTE)
    payments_df = deduplicate_requests(payments_df, remember_days)
    run_stream(payments_df, output, build_writers, poll_seconds=poll_seconds)

    response_schema = "request_id long, amount double, fraud double"
    scored_df = read_output(spark, output, "responses", response_schema, "json")
    quarantined_df = read_output(spark, output, "quarantine", "request_id long")
    valid_df = scored_df.selectExpr(
        "request_id", "'ok' AS status", "amount", "fraud AS score"
    )
    invalid_df = quarantined_df.selectExpr("request_id", "'bad_request' AS status")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def raise_alerts(
    spark: SparkSession,
    requests: str,
    places: str,
    output: str,
    model: str | None = None,
    threshold: float = 0.5,
    poll_seconds: int = 0,
    remember_days: float | None = None,
) -> DataFrame:
    """Append an alert for each payment that scores at or above ``threshold``.

    Payments have no location, so each alert gets a pseudorandom venue keyed on its request id.
    """
    scorer = load_scorer(model)
    venue_pool = _build_venue_pool(spark, places)
    sampling_key = KeyedRandom(DEFAULT_SEED, "alert place", "request_id").bits()

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        fraud_df = batch_df.filter("features IS NOT NULL")
        alerts_df = venue_pool.attach(
            fraud_df.select("request_id", "score"), sampling_key
        )
        return {
            "alerts": alerts_df.write.format("parquet"),
            "quarantine": _malformed_payments_writer(batch_df),
        }

    # Score malformed requests as zero vectors. A separate branch would parse every request twice.
    filled_features = coalesce("features", array_repeat(lit(0.0), len(PAYLOAD_KEYS)))
    payments_df = _parse_payment_requests(spark, requests, ALERT_ROUTE).withColumns(
        {"is_good": isnotnull("features"), "features": filled_features}
    )
    # Duplicates get the same score, so only requests that produce output need deduplication state.
    flagged_df = (
        scorer(payments_df)
        .filter(~col("is_good") | (col("score") >= threshold))
        .withColumns(
            {name: expr(f"if(is_good, {name}, NULL)") for name in ("features", "score")}
        )
        .drop("is_good")
    )
    run_stream(
        deduplicate_requests(flagged_df, remember_days),
        output,
        build_writers,
        poll_seconds=poll_seconds,
    )
    return read_output(spark, output, "alerts", _ALERT_SCHEMA).drop("batch")


def count_alerts(
    spark: SparkSession,
    requests: str,
    places: str,
    output: str,
    model: str | None = None,
    threshold: float = 0.5,
    poll_seconds: int = 0,
    remember_days: float | None = None,
) -> DataFrame:
    """Maintain a running count of alerts per venue since the stream started.

    Venues are assigned round-robin by request id. Each batch writes a full snapshot of the totals.
    """
    payments_df = _parse_payment_requests(spark, requests, ALERT_ROUTE).filter(
        "features IS NOT NULL"
    )
    fraud_df = load_scorer(model)(payments_df).filter(col("score") >= threshold)
    totals_df = (
        _build_venue_pool(spark, places)
        .attach(
            deduplicate_requests(fraud_df.select("request_id"), remember_days),
            col("request_id"),
        )
        .filter("venue_id IS NOT NULL")
        .groupBy("venue_id", "title")
        .agg(count("*").alias("n_alerts"))
    )

    def build_writers(batch_df: DataFrame) -> dict[str, DataFrameWriter]:
        return {"totals": batch_df.write.format("parquet")}

    run_stream(totals_df, output, build_writers, "complete", poll_seconds)
    latest_batch_id = max(
        list_partition_numbers(spark, f"{output}/totals", "batch"), default=0
    )
    snapshots_df = read_output(spark, output, "totals", totals_df.schema.toDDL())
    return snapshots_df.filter(col("batch") == latest_batch_id).drop("batch")


def _parse_payment_requests(
    spark: SparkSession, requests: str, *routes: str
) -> DataFrame:
    """Parse requests into ``features``, keeping the raw ``payload`` only when parsing fails."""
    return (
        read_request_stream(spark, requests, *routes)
        .withColumn(
            "features", prevent_inlining(extract_number_fields("payload", PAYLOAD_KEYS))
        )
        .selectExpr(
            "request_id", "features", "if(features IS NULL, payload, NULL) AS payload"
        )
    )


def _malformed_payments_writer(payments_df: DataFrame) -> DataFrameWriter:
    return (
        payments_df.filter("features IS NULL").drop("features").write.format("parquet")
    )


def _build_venue_pool(spark: SparkSession, places: str) -> RowPool:
    columns = "venue_id", col("city").alias("title"), *extract_point("coordinates")
    return RowPool(VENUES.read(spark, places).select(*columns), ["venue_id"])


def fraud_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled payments; return each request's status and score."""
    output = new_scratch_folder(spark, "fraud-scores")
    fit_fraud_model(build_labelled_examples(PAYMENTS.table(spark, data_dir))).save(
        f"{output}/model"
    )
    return score_payments(spark, REQUESTS.path(data_dir), f"{output}/model", output)


def fraud_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorecard over the request log and return the alerts with their venues."""
    output = new_scratch_folder(spark, "fraud-alerts")
    return raise_alerts(spark, REQUESTS.path(data_dir), VENUES.path(data_dir), output)


def fraud_alert_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scorecard over the request log and return the final alert count per venue."""
    output = new_scratch_folder(spark, "fraud-alert-totals")
    return count_alerts(spark, REQUESTS.path(data_dir), VENUES.path(data_dir), output)
