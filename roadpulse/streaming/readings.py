"""Streaming queries over readings. Neither uses a watermark, so late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.forms import junction_code
from roadpulse.functions.grading import density_band
from roadpulse.operators.series import get_last_n_rows
from roadpulse.plans.density import LABEL, PEAK, density_ratio
from roadpulse.plans.history import (
    HISTORY_LOOKBACK_ROWS,
    history_columns,
    junction_series,
)
from roadpulse.plans.requests import positions
from roadpulse.sources.outputs import KeyedTable
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import read_table
from roadpulse.streaming.runtime import StreamSite, replay


def live_density_table(site: StreamSite) -> KeyedTable:
    return site.keyed_table("live_density", ["junction"], "xxhash64(junction)")


def start_live_density(site: StreamSite, locations: DataFrame) -> StreamingQuery:
    """Upsert each junction's latest count, running peak, density, band and coordinates into ``live_density``.

    The state is two maxima per junction, and each batch is partially aggregated to those before the shuffle.
    """
    is_valid = F.isnotnull("date_time") & F.isnotnull("vehicles")
    latest = F.max(F.when(is_valid, F.struct("date_time", "reading_id", "vehicles")))
    by_junction = site.read("readings").dropna(subset="junction").groupBy("junction")
    state_df = by_junction.agg(
        latest.alias("latest"), F.max("vehicles").alias(PEAK)
    ).dropna(subset="latest")

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.select("junction", "latest.date_time", "latest.vehicles", PEAK)
            .withColumn(LABEL, density_ratio())
            .withColumns(
                {
                    "band": density_band(F.col(LABEL)),
                    "junction_code": junction_code(F.col("junction")),
                }
            )
            .join(positions(locations), "junction_code", "left")
            .drop("junction_code")
        )

    return site.start_writing(state_df, live_density_table(site), enrich_batch)


def latest_history_table(site: StreamSite) -> KeyedTable:
    return site.keyed_table("latest_history", ["junction"], "xxhash64(junction)")


def start_latest_history(site: StreamSite) -> StreamingQuery:
    """Upsert each junction's latest reading, with its lags and moving averages, into ``latest_history``.

    The output table also stores the state: ``recent`` holds each junction's seven latest readings, and older
    readings are never needed again. Each batch is limited to seven rows per junction before the shuffle. A
    stateful function could not do this, since it receives all of a junction's rows.
    """
    table = latest_history_table(site)
    readings_df = site.read("readings").dropna(subset=["junction", "date_time"])
    series = junction_series(readings_df)
    window_size = HISTORY_LOOKBACK_ROWS + 1
    window = Window.partitionBy(*series.keys).orderBy(*series.order)
    reading_columns = ("reading_id", "date_time", "vehicles")

    def compute_latest_history(batch_df: DataFrame) -> DataFrame:
        recent_df = get_last_n_rows(batch_df, series, window_size)
        if table.exists():
            recent_df = materialize(recent_df, "tails")
            stored_df = table.newest(
                table.versions(near=recent_df).join(recent_df, "junction", "left_semi")
            )
            recent_df = recent_df.unionByName(
                stored_df.select("junction", F.inline("recent"))
            )
        history_df = recent_df.select(
            "junction",
            *reading_columns,
            *(
                column.over(window).alias(name)
                for name, column in history_columns().items()
            ),
            F.collect_list(F.struct(*reading_columns))
            .over(window.rowsBetween(1 - window_size, 0))
            .alias("recent"),
            F.lead("junction").over(window).isNull().alias("is_last"),
        )
        return history_df.filter("is_last").drop("is_last")

    return site.start_writing(readings_df, table, compute_latest_history)


def live_junction_density_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return each junction's latest count, peak, density, band and coordinates."""
    start_query = partial(
        start_live_density, locations=read_table(spark, data_dir, "junction_locations")
    )
    return live_density_table(
        replay(spark, data_dir, {"readings": F.col("reading_id")}, start_query)
    ).read()


def latest_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all readings and return each junction's latest lag and moving average features for scoring."""
    site = replay(
        spark, data_dir, {"readings": F.col("reading_id")}, start_latest_history
    )
    return latest_history_table(site).read().drop("recent")
