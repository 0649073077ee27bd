"""Score requests and historical readings with saved models, and evaluate predictions against observations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import time
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import hour_start
from roadpulse.functions.grading import BANDS, density_band
from roadpulse.models.attribution import shapley_values
from roadpulse.models.ensemble import TreeModel
from roadpulse.models.importance import catalog_importance
from roadpulse.models.store import models_from_catalog
from roadpulse.operators.columns import require_columns
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.metrics import METRICS, regression_metrics
from roadpulse.plans.density import LABEL, density_ratio, peaks
from roadpulse.plans.features import build_raw_features, with_cyclic_hour
from roadpulse.plans.history import HISTORY_FEATURES, join_history_as_of
from roadpulse.plans.requests import (
    DEFAULT_REQUEST_TIME,
    SERVING_MODEL,
    encode_model_features,
    read_model_catalog,
    stored_model,
    validate,
)
from roadpulse.plans.routes import FALLBACK_DELAY, with_delay
from roadpulse.sources.outputs import write_output
from roadpulse.sources.scratch import materialize, scratch_path, scratch_scope
from roadpulse.sources.tables import read_readings, read_table, create_small_df

ALL_BANDS = "All"
NEGLIGIBLE_CONTRIBUTION = 1e-9


def predict_requests(
    validated_df: DataFrame, model: TreeModel, clock: time | None = DEFAULT_REQUEST_TIME
) -> DataFrame:
    """Add ``density`` and ``band`` to a batch or streaming DataFrame of requests.

    Fails before reading any rows if the requests lack a feature that the model requires.
    """
    return model.predict(encode_model_features(validated_df, clock), LABEL).withColumn(
        "band", density_band(F.col(LABEL))
    )


def answers(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``request_id``, ``is_valid`` and ``columns``, setting ``columns`` to null for invalid requests."""
    masked_columns = (
        F.when(F.col("is_valid"), F.col(name)).alias(name) for name in columns
    )
    return scored_df.select("request_id", "is_valid", *masked_columns)


def explain_requests(requests: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per request and ``feature``, with its ``value`` and exact Shapley ``contribution``.

    A request's contributions sum to its ``density`` minus ``base_density``, the prediction for a baseline
    request: junction J1 at noon with all other fields empty. Requires no shuffle.
    """
    baseline_df = create_small_df(
        requests.sparkSession, [("J1",)], "junction_code string"
    )
    baseline_df = baseline_df.unionByName(requests.limit(0), allowMissingColumns=True)
    baseline = predict_requests(baseline_df, model).first().asDict()
    attribution_columns = {
        "feature": F.lit(model.feature_names),
        "value": F.array(*(F.col(name).cast("double") for name in model.feature_names)),
        "contribution": shapley_values(model, baseline),
    }
    explained_df = predict_requests(requests, model).withColumns(attribution_columns)
    explained_df = explained_df.select(
        "request_id",
        F.inline(F.arrays_zip(*attribution_columns)),
        F.lit(baseline[LABEL]).alias("base_density"),
        LABEL,
    )
    is_negligible = F.abs("contribution") < NEGLIGIBLE_CONTRIBUTION
    return explained_df.withColumn(
        "contribution", F.when(is_negligible, 0.0).otherwise(F.col("contribution"))
    )


def predict_history(readings: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Return one row per reading and model, with the ``observed`` and ``predicted`` density.

    Features are built once for all models. Nulls are not imputed and follow each split's missing-value branch.
    """
    features_df = with_cyclic_hour(build_raw_features(readings))
    require_columns(
        features_df, {name for model in models.values() for name in model.feature_names}
    )
    prediction_structs = [
        F.struct(F.lit(name).alias("model_name"), model.prediction().alias("predicted"))
        for name, model in models.items()
    ]
    scored_df = features_df.select(
        "reading_id",
        F.col(LABEL).alias("observed"),
        F.inline(F.array(*prediction_structs)),
    )
    return scored_df.select("reading_id", "model_name", "observed", "predicted")


def join_observed_density(served_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``label``, the mean observed density for the request's junction and hour, and drop unlabelled requests.

    Readings are filtered to the requested junctions and hours before aggregation.
    """
    join_keys = ["junction", "hour_start"]
    served_df = served_df.withColumn(
        "hour_start", hour_start(F.col("request_ts"))
    ).dropna(subset=join_keys)
    served_df = materialize(served_df, "served")
    keyed_df = readings.withColumn("hour_start", hour_start(F.col("date_time")))
    filtered_df = lookup_join(
        keyed_df,
        materialize(served_df.select(join_keys).distinct(), "hours"),
        join_keys,
        "left_semi",
    )
    hourly_df = materialize(
        filtered_df.groupBy(join_keys).agg(F.avg("vehicles").alias("vehicles")),
        "hourly-counts",
    )
    matched_df = lookup_join(
        lookup_join(served_df, hourly_df, join_keys, "inner"),
        materialize(peaks(readings), "peaks"),
        ["junction"],
    )
    return matched_df.select(*served_df.columns, density_ratio().alias("label")).dropna(
        subset="label"
    )


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate(
        read_table(spark, data_dir, "requests"),
        read_table(spark, data_dir, "junction_locations"),
    )


@scratch_scope()
def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = SERVING_MODEL,
    model_dir: str | None = None,
    clock: time | None = DEFAULT_REQUEST_TIME,
    fallback_delay: float = FALLBACK_DELAY,
) -> DataFrame:
    """Return the location, route delay, predicted density and band for each request.

    Writes ``scored`` (one row per request) and ``refused`` (invalid requests with the rejection reason). Uses
    the model published at ``model_dir`` if given, otherwise ``model_name`` from the catalog.
    """
    output_dir = output_dir or scratch_path(spark, "scored")
    validated_df = _read_validated_requests(spark, data_dir)
    model = stored_model(spark, data_dir, model_name, model_dir)
    predictions_df = predict_requests(validated_df.filter("is_valid"), model, clock)
    enriched_df = with_delay(
        predictions_df, read_table(spark, data_dir, "route_responses")
    ).fillna(fallback_delay, "delay")
    rejected_df = write_output(
        validated_df.filter("NOT is_valid"), output_dir, "refused"
    ).select("request_id", "is_valid")
    scored_df = enriched_df.select(
        *rejected_df.columns, "lat", "lon", "delay", LABEL, "band"
    )
    return write_output(
        scored_df.unionByName(rejected_df, allowMissingColumns=True),
        output_dir,
        "scored",
    )


def score_requests_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request on both its user-entered counts and the counts recorded as of the request time.

    Differing bands mean the entered counts misled the model. ``age_seconds`` is the age of the latest reading;
    if there is none, the recorded prediction is null. Gaps in the history follow each split's missing-value branch.
    """
    model = stored_model(spark, data_dir)
    entered_df = materialize(
        predict_requests(
            _read_validated_requests(spark, data_dir).filter("is_valid"), model
        ),
        "entered",
    )
    recorded_df = (
        entered_df.drop("vehicles", *HISTORY_FEATURES)
        .join(
            join_history_as_of(entered_df, read_readings(spark, data_dir)), "request_id"
        )
        .withColumn(
            "vehicles_timeslot", F.col("vehicles").cast("double") * F.col("time_slot")
        )
        .withColumn(
            "recorded_density", F.when(F.isnotnull("reading_id"), model.prediction())
        )
    )
    return recorded_df.select(
        "request_id",
        "age_seconds",
        F.col(LABEL).alias("entered_density"),
        F.col("band").alias("entered_band"),
        "recorded_density",
        density_band(F.col("recorded_density")).alias("recorded_band"),
    )


def explain_request_scores(
    spark: SparkSession,
    data_dir: str,
    model_name: str = SERVING_MODEL,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each feature's contribution to each valid request's density, relative to the baseline request."""
    model = stored_model(spark, data_dir, model_name, model_dir)
    return explain_requests(
        _read_validated_requests(spark, data_dir).filter("is_valid"), model
    )


def served_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate served predictions against the densities observed in the same hour, overall and by band."""
    served_df = predict_requests(
        _read_validated_requests(spark, data_dir).filter("is_valid"),
        stored_model(spark, data_dir),
    )
    labelled_df = join_observed_density(
        served_df.select("junction", "request_ts", LABEL, "band"),
        read_table(spark, data_dir, "readings"),
    )
    exploded_df = labelled_df.withColumn(
        "scope", F.explode(F.array("band", F.lit(ALL_BANDS)))
    )
    scopes_df = create_small_df(spark, zip([*BANDS, ALL_BANDS]), "scope string")
    metrics_df = scopes_df.join(
        regression_metrics(exploded_df, ["scope"], prediction=LABEL), "scope", "left"
    )
    return metrics_df.fillna(0, "n").select("scope", "n", *METRICS)


def predict_readings_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each saved model's prediction and band for all historical readings."""
    predictions_df = predict_history(
        read_readings(spark, data_dir),
        models_from_catalog(*read_model_catalog(spark, data_dir)),
    )
    banded_df = predictions_df.withColumn("band", density_band(F.col("predicted")))
    return write_output(
        banded_df, output_dir or scratch_path(spark, "backtest"), "predictions"
    )


def saved_model_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's confusion matrix over density bands, with the count and MAE per cell."""
    models = models_from_catalog(*read_model_catalog(spark, data_dir))
    observed = F.col("observed")
    predicted = F.col("predicted")
    band_columns = {
        "observed_band": density_band(observed),
        "predicted_band": density_band(predicted),
    }
    confusion_df = (
        predict_history(read_readings(spark, data_dir), models)
        .filter(observed.isNotNull())
        .withColumns(band_columns)
        .groupBy("model_name", *band_columns)
        .agg(F.count("*").alias("n"), F.avg(F.abs(predicted - observed)).alias("mae"))
    )
    cells_df = create_small_df(
        spark,
        product(models, BANDS, BANDS),
        "model_name string, observed_band string, predicted_band string",
    )
    return cells_df.join(confusion_df, cells_df.columns, "left").fillna(0, "n")


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by split count and by mean gain."""
    return catalog_importance(*read_model_catalog(spark, data_dir))
