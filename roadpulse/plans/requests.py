"""Validation, feature encoding and training-serving skew checks for scoring requests submitted by the form."""

from __future__ import annotations

from datetime import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import SATURDAY, day_of_week, hour_of_day, time_slot
from roadpulse.functions.forms import (
    flag_to_int,
    junction_number,
    map_labels,
    request_hour,
)
from roadpulse.functions.routing import latitude, longitude
from roadpulse.models.ensemble import TreeModel
from roadpulse.models.store import load_model, model_from_catalog
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.profile import aggregate_to_rows
from roadpulse.operators.transforms import MedianImputer, one_hot_long
from roadpulse.plans.features import SERVING_FEATURES, with_cyclic_hour
from roadpulse.sources.outputs import write_output
from roadpulse.sources.scratch import scratch_path
from roadpulse.sources.tables import read_table

# Form fields: time slot labels with their codes, and the seven count columns with their valid range and default.
FORM_SLOTS = {"Morning": 1, "Afternoon": 2, "Evening": 3, "Night": 4}
COUNT_COLUMNS = (
    "lag_vehicles_3h",
    "lag_vehicles_6h",
    "vehicles_timeslot",
    "vehicles",
    "lag_vehicles_1h",
    "moving_avg_2h",
    "moving_avg_6h",
)
MIN_COUNT, MAX_COUNT, DEFAULT_COUNT = 0, 500, 50

SERVING_MODEL = "serving"
# Stored requests without a timestamp default to noon so that reruns are deterministic.
DEFAULT_REQUEST_TIME = time(12)


def read_model_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_models"), read_table(
        spark, data_dir, "model_nodes"
    )


def stored_model(
    spark: SparkSession,
    data_dir: str,
    model_name: str = SERVING_MODEL,
    model_dir: str | None = None,
) -> TreeModel:
    """Load the model from ``model_dir`` if given, otherwise load ``model_name`` from the catalog."""
    if model_dir:
        return load_model(spark, model_dir)
    return model_from_catalog(*read_model_catalog(spark, data_dir), model_name)


def positions(locations: DataFrame) -> DataFrame:
    """Return ``junction_code``, ``lat`` and ``lon`` for each location. Missing coordinates are null."""
    coords = F.col("coords")
    return locations.select(
        "junction_code", latitude(coords).alias("lat"), longitude(coords).alias("lon")
    )


def join_junction_locations(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join locations on the exact ``junction_code`` and flag matched requests with ``is_known``."""
    joined = lookup_join(
        requests, locations.withColumn("is_known", F.lit(True)), ["junction_code"]
    )
    return joined.fillna(False, "is_known")


def with_defaults(requests: DataFrame) -> DataFrame:
    return requests.fillna(
        dict.fromkeys(COUNT_COLUMNS, DEFAULT_COUNT) | {"is_weekend": False}
    )


def validate(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Fill defaults and add ``lat``, ``lon``, ``is_valid`` and ``reason`` (the first failed validation rule)."""
    in_range = reduce(
        Column.__and__,
        (F.col(name).between(MIN_COUNT, MAX_COUNT) for name in COUNT_COLUMNS),
    )
    reason = (
        F.when(~F.col("is_known"), "unknown_junction")
        .when(map_labels(F.col("time_slot"), FORM_SLOTS).isNull(), "unknown_slot")
        .when(~in_range, "out_of_range")
    )
    joined = join_junction_locations(with_defaults(requests), positions(locations))
    return (
        joined.withColumn("reason", reason)
        .withColumn("is_valid", F.isnull("reason"))
        .drop("is_known")
    )


def encode_form_features(
    requests: DataFrame, clock: time | None = DEFAULT_REQUEST_TIME
) -> DataFrame:
    """Encode the serving features using the form's time slot codes, keeping ``vehicles_timeslot`` as entered."""
    return with_defaults(requests).withColumns(
        {
            "junction": junction_number(F.col("junction_code")),
            "hour": request_hour(F.col("request_ts"), clock),
            "is_weekend": flag_to_int(F.col("is_weekend")),
            "time_slot": map_labels(F.col("time_slot"), FORM_SLOTS),
        }
    )


def encode_model_features(
    requests: DataFrame, clock: time | None = DEFAULT_REQUEST_TIME
) -> DataFrame:
    """Encode requests with the feature encoding used in training.

    The form has four time slots while training uses seven, so the slot is derived from the hour and the
    ``vehicles_timeslot`` interaction feature is recomputed.
    """
    encoded = encode_form_features(requests, clock).withColumn(
        "time_slot", time_slot(F.col("hour"))
    )
    interaction = F.col("vehicles").cast("bigint") * F.col("time_slot")
    return with_cyclic_hour(encoded.withColumn("vehicles_timeslot", interaction))


def check_training_serving_skew(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per skew check with the number of requests checked and the number that failed."""
    request_ts = F.col("request_ts")
    training_slot = F.when(request_ts.isNotNull(), time_slot(hour_of_day(request_ts)))
    # Each condition evaluates to null when a required input is null.
    mismatch_conditions = {
        "slot_code": map_labels(F.col("time_slot"), FORM_SLOTS) != training_slot,
        "weekend_flag": F.col("is_weekend") != (day_of_week(request_ts) >= SATURDAY),
        "slot_product": F.col("vehicles_timeslot")
        != F.col("vehicles").cast("bigint") * training_slot,
        **{
            f"range_{name}": ~F.col(name).between(lo, hi)
            for name, lo, hi, _ in model.inputs
            if name in COUNT_COLUMNS
        },
    }
    aggregations = [
        {
            "check_name": F.lit(name),
            "n_checked": F.count(condition),
            "n_mismatched": F.count_if(condition),
        }
        for name, condition in mismatch_conditions.items()
    ]
    return aggregate_to_rows(requests, aggregations).withColumn(
        "share", F.try_divide("n_mismatched", "n_checked")
    )


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate requests against the form's rules and write the ``accepted`` and ``refused`` (with reason) outputs."""
    output_dir = output_dir or scratch_path(spark, "validated")
    validated = validate(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "junction_locations"),
    )
    valid_requests = write_output(validated.filter("is_valid"), output_dir, "accepted")
    invalid_requests = write_output(
        validated.filter("NOT is_valid"), output_dir, "refused"
    )
    return valid_requests.union(invalid_requests).select(
        "request_id", "is_valid", "reason", "is_weekend", *COUNT_COLUMNS
    )


def request_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's eleven serving features in model input order, using the form's encoding."""
    return encode_form_features(read_table(spark, data_dir, "requests")).select(
        "request_id", *SERVING_FEATURES
    )


def request_training_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew between the form's inputs and the serving model's training data."""
    return check_training_serving_skew(
        read_table(spark, data_dir, "requests"), stored_model(spark, data_dir)
    )


def median_fill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null counts with each column's exact median over all requests."""
    requests = read_table(spark, data_dir, "requests").select(
        "request_id", *COUNT_COLUMNS
    )
    return MedianImputer.fit(requests, COUNT_COLUMNS).transform(requests)


def one_hot_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the time slot labels found in the requests, dropping the first category."""
    return one_hot_long(
        read_table(spark, data_dir, "requests"), "time_slot", ["request_id"]
    )
