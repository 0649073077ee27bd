"""Per-junction time series: hourly resampling and congestion episode detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import (
    SECONDS_PER_HOUR,
    hour_start,
    hours,
    whole_seconds,
)
from roadpulse.functions.grading import BANDS, classify_ratio
from roadpulse.operators.grouping import aggregate_in_parts
from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.profile import with_group_max
from roadpulse.operators.series import with_series_columns, earlier, running_sum
from roadpulse.plans.density import LABEL, PEAK, density_ratio
from roadpulse.plans.history import junction_series
from roadpulse.session import MIN_CHUNK_ROWS, shuffle_partitions
from roadpulse.sources.outputs import write_output
from roadpulse.sources.scratch import (
    materialize,
    materialized,
    scratch_path,
    scratch_scope,
)
from roadpulse.sources.tables import READING_COLUMNS, read_readings, read_table

_JUNCTION_HOUR_KEYS = ("junction", "hour_start")


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Return one row per junction and hour, from the junction's first complete reading to its last.

    ``vehicles`` is the mean of the hour's ``n_readings`` deduplicated readings. Hours without readings are
    forward-filled from the last observed hour, ``age_hours`` earlier. Long gaps are filled in chunks
    distributed across the cluster.
    """
    complete_df = readings.select(*READING_COLUMNS).dropna(
        subset=["junction", "date_time", "vehicles"]
    )
    keyed_df = complete_df.withColumn("hour_start", hour_start(F.col("date_time")))
    hourly_df = materialize(
        aggregate_in_parts(keyed_df, _JUNCTION_HOUR_KEYS, _hourly_means), "hours"
    )

    lag_columns = {"since": earlier("hour_start", 1), "carried": earlier("vehicles", 1)}
    gap_hours = (
        whole_seconds(F.col("hour_start") - F.col("since")) / SECONDS_PER_HOUR
    ).cast("bigint") - 1
    gaps_df = with_series_columns(
        hourly_df, SeriesSpec(("junction",), ("hour_start",)), lag_columns
    ).withColumn("missing", gap_hours)
    spark = readings.sparkSession
    chunk_size = MIN_CHUNK_ROWS.of(spark)
    filled_df = (
        gaps_df.filter("missing > 0")
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "missing", F.lit(chunk_size)))
        )
        .repartition(shuffle_partitions(spark), "junction", "since", "first")
        .withColumn(
            "age_hours",
            F.explode(
                F.sequence("first", F.least(F.col("first") + chunk_size - 1, "missing"))
            ),
        )
        .select(
            "junction",
            F.col("since") + hours(F.col("age_hours")),
            F.lit(0),
            "carried",
            "age_hours",
        )
    )
    return hourly_df.withColumn("age_hours", F.lit(0)).union(filled_df)


def _hourly_means(timed: DataFrame) -> DataFrame:
    by_hour = timed.distinct().groupBy(*_JUNCTION_HOUR_KEYS)
    return by_hour.agg(
        F.count("*").alias("n_readings"), F.avg("vehicles").alias("vehicles")
    )


@materialized
def high_spells(readings: DataFrame) -> DataFrame:
    """Sessionize each junction's consecutive High readings, at most an hour apart, into congestion episodes.

    Episodes are numbered chronologically from 1. Readings with a null timestamp or density are skipped, although
    one with a null timestamp may still set the junction's peak.
    """
    density_df = with_group_max(readings, ["junction"], "vehicles", PEAK).withColumns(
        {
            LABEL: density_ratio(),
            "is_high": classify_ratio(F.col("vehicles"), F.col(PEAK)) == BANDS[-1],
        }
    )
    density_df = density_df.dropna(subset=[LABEL, "date_time"]).drop("vehicles", PEAK)
    lag_columns = {
        "was_high": earlier("is_high", 1),
        "last_time": earlier("date_time", 1),
    }
    continues_episode = F.col("was_high") & (
        F.col("date_time") - F.col("last_time") <= hours(F.lit(1))
    )
    starts_episode = (F.col("is_high") & ~continues_episode.eqNullSafe(True)).cast(
        "int"
    )
    output_columns = ["junction", "episode", "date_time", LABEL, "is_high"]
    sessionized_df = with_series_columns(
        density_df,
        junction_series(density_df),
        lag_columns,
        {"episode": running_sum(starts_episode)},
        output_columns,
    )
    return (
        sessionized_df.filter("is_high")
        .groupBy("junction", "episode")
        .agg(
            F.min("date_time").alias("start_time"),
            F.max("date_time").alias("end_time"),
            F.count("*").alias("n_readings"),
            F.avg(LABEL).alias("mean_density"),
            F.max(LABEL).alias("peak_density"),
            F.min_by("date_time", F.struct(-F.col(LABEL), "date_time")).alias(
                "peak_time"
            ),
        )
    )


@scratch_scope()
def hourly_junction_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each junction's gap-filled hourly series, in which a lag of N rows equals N hours."""
    hourly_df = resample_hourly(read_table(spark, data_dir, "readings"))
    return write_output(
        hourly_df, output_dir or scratch_path(spark, "hourly"), "hourly"
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's High traffic episodes with their start, peak and end times and density statistics."""
    return high_spells(read_readings(spark, data_dir))
