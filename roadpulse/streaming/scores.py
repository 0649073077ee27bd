"""Running error metrics over the stream of logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.operators.metrics import (
    METRICS,
    filter_finite_scores,
    regression_metrics,
)
from roadpulse.sources.outputs import KeyedTable
from roadpulse.streaming.runtime import StreamSite, replay

UNKNOWN_SPLIT = "unknown"
_GROUP_KEYS = ["run_name", "split"]


def error_metrics_table(site: StreamSite) -> KeyedTable:
    return site.keyed_table("error_metrics", _GROUP_KEYS)


def start_error_metrics(site: StreamSite) -> StreamingQuery:
    """Upsert cumulative error metrics per run and split into ``error_metrics``, using only finite scores."""
    scores_df = filter_finite_scores(site.read("score_log")).fillna(
        UNKNOWN_SPLIT, "split"
    )
    metrics_df = regression_metrics(scores_df, _GROUP_KEYS).select(
        *_GROUP_KEYS, "n", *METRICS
    )
    return site.start_writing(metrics_df, error_metrics_table(site))


def error_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full score log and return the cumulative error metrics for each run and split."""
    return error_metrics_table(
        replay(spark, data_dir, {"score_log": F.col("score_id")}, start_error_metrics)
    ).read()
