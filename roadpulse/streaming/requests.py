"""Streaming queries over requests. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Callable
from datetime import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.calendar import epoch_seconds, hour_start
from roadpulse.functions.grading import BANDS
from roadpulse.models.ensemble import TreeModel
from roadpulse.plans.density import LABEL
from roadpulse.plans.requests import DEFAULT_REQUEST_TIME, stored_model, validate
from roadpulse.plans.routes import (
    FALLBACK_DELAY,
    latest_duration,
    with_durations,
    with_fallback,
)
from roadpulse.plans.scoring import answers, predict_requests
from roadpulse.session import session_defaults
from roadpulse.sources.outputs import KeyedTable, OutputTable, bucket_by_id_range
from roadpulse.sources.tables import read_table
from roadpulse.streaming.runtime import StreamSite, replay

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


def answers_table(site: StreamSite) -> OutputTable:
    return site.table("answers")


def start_answers(
    site: StreamSite,
    locations: DataFrame,
    model: TreeModel,
    clock: time | None = DEFAULT_REQUEST_TIME,
) -> StreamingQuery:
    """Append one scoring result per request to ``answers``. Stateless, as requests include their history features."""
    scored_df = predict_requests(
        validate(site.read("requests"), locations), model, clock
    )
    return site.start_writing(
        answers(scored_df, ["lat", "lon", LABEL, "band"]), answers_table(site)
    )


def band_counts_table(site: StreamSite) -> KeyedTable:
    return site.keyed_table("band_counts", ["hour_start"])


def start_band_counts(
    site: StreamSite, locations: DataFrame, model: TreeModel
) -> StreamingQuery:
    """Upsert hourly invalid request counts, prediction counts per band and mean density into ``band_counts``."""
    scored_df = predict_requests(
        validate(site.read("requests").dropna(subset="request_ts"), locations), model
    )
    is_valid = F.col("is_valid")
    hourly_df = scored_df.groupBy(
        hour_start(F.col("request_ts")).alias("hour_start")
    ).agg(
        F.count_if(~is_valid).alias("n_invalid"),
        *(
            F.count_if(is_valid & (F.col("band") == band)).alias(f"n_{band.lower()}")
            for band in BANDS
        ),
        F.avg(F.when(is_valid, F.col(LABEL))).alias("mean_density"),
    )
    return site.start_writing(hourly_df, band_counts_table(site))


def delays_table(site: StreamSite) -> KeyedTable:
    return site.keyed_table("delays", ["request_id"], bucket_by_id_range("request_id"))


def start_delays(
    site: StreamSite, fallback_delay: float = FALLBACK_DELAY
) -> StreamingQuery:
    """Upsert each request's routing response count and current delay into ``delays``.

    A stream-stream outer join would require a time bound between the two sides and buffer every response.
    Instead, the streams are unioned and aggregated by request id, which keeps one small state row per request.
    The state grows with the number of requests, so it is stored on disk in RocksDB.
    """
    requests_df = site.read("requests").select(
        "request_id", "junction_code", F.lit(True).alias("is_request")
    )
    responses_df = with_durations(
        site.read("route_responses").dropna(subset="request_id")
    )
    aggregated_df = (
        requests_df.unionByName(responses_df, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(
            F.bool_or("is_request").alias("has_arrived"),
            F.max("junction_code").alias("junction_code"),
            F.count("response_id").alias("n_responses"),
            latest_duration().alias("delay"),
        )
    )
    delays_df = with_fallback(
        aggregated_df.filter("has_arrived").drop("has_arrived"), "delay", fallback_delay
    )
    with session_defaults(site.spark, _ROCKSDB_STATE_CONF):
        return site.start_writing(delays_df, delays_table(site))


def _replay_requests(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> StreamSite:
    locations = read_table(spark, data_dir, "junction_locations")
    start = partial(start, locations=locations, model=stored_model(spark, data_dir))
    return replay(spark, data_dir, {"requests": F.col("request_id")}, start)


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests through the serving model and return the results, each written exactly once."""
    return answers_table(_replay_requests(spark, data_dir, start_answers)).read()


def request_band_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and return the hourly prediction counts per band and mean density."""
    return band_counts_table(
        _replay_requests(spark, data_dir, start_band_counts)
    ).read()


def request_delay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all requests and routing responses and return each request's current delay."""
    arrival_order = {
        "requests": F.col("request_id"),
        "route_responses": epoch_seconds(F.col("fetched_at")),
    }
    return delays_table(replay(spark, data_dir, arrival_order, start_delays)).read()
