"""Per-junction history features: lags, moving averages, forward and backward fills, and related reports.

Readings are ordered within each junction by timestamp (nulls last), then by id. Lags and moving averages are
row-based despite their "h" suffix; :func:`series_gap_report` reports how often N rows span exactly N hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import whole_seconds
from roadpulse.functions.forms import junction_code
from roadpulse.operators.asof import recent_events
from roadpulse.operators.moments import pearson
from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.profile import aggregate_to_rows
from roadpulse.operators.series import (
    TrailingWindow,
    with_series_columns,
    backward_fill,
    earlier,
    forward_fill,
    with_lags,
    with_rolling_means,
    trailing_mean,
)
from roadpulse.sources.tables import (
    COPY_TAG,
    READING_COLUMNS,
    read_readings,
    read_table,
)

READING_KEYS = ("reading_id",)

# History feature names mapped to their lag offset or window size, in rows.
LAGS = {"lag_vehicles_1h": 1, "lag_vehicles_3h": 3, "lag_vehicles_6h": 6}
MOVING_AVERAGES = {"moving_avg_2h": 2, "moving_avg_6h": 6}
HISTORY_FEATURES = (*LAGS, *MOVING_AVERAGES)
HISTORY_LOOKBACK_ROWS = max(LAGS.values())

NEGLIGIBLE_CORRELATION = 1e-9


def junction_series(
    readings: DataFrame, keys: Sequence[str] = READING_KEYS
) -> SeriesSpec:
    """Return a series spec partitioned by junction and ordered by timestamp, ``keys`` and copy tag (if present)."""
    tag_columns = [COPY_TAG] if COPY_TAG in readings.columns else []
    return SeriesSpec(("junction",), ("date_time", *keys, *tag_columns))


def history_columns() -> dict[str, TrailingWindow]:
    return {name: earlier("vehicles", offset) for name, offset in LAGS.items()} | {
        name: trailing_mean("vehicles", window_size)
        for name, window_size in MOVING_AVERAGES.items()
    }


def with_history(readings: DataFrame) -> DataFrame:
    """Add the lag and moving average columns without filling nulls."""
    return with_series_columns(readings, junction_series(readings), history_columns())


def join_history_as_of(requests: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each request to its junction's latest reading and history features as of the request time."""
    valid_readings = readings.dropna(subset=["junction", "date_time"])
    series = junction_series(valid_readings)
    # Only canonical junction codes match: the parsed number must format back to the same code.
    junction_id = F.substr("junction_code", F.lit(2)).try_cast("bigint")
    request_keys = requests.select(
        "request_id",
        F.when(junction_code(junction_id) == F.col("junction_code"), junction_id).alias(
            "junction"
        ),
        F.col("request_ts").alias("date_time"),
    )
    counts = [
        F.get("recent", offset)["vehicles"]
        for offset in range(HISTORY_LOOKBACK_ROWS + 1)
    ]
    matched = recent_events(
        request_keys,
        valid_readings,
        "junction",
        "date_time",
        "request_id",
        series.order[1:],
        len(counts),
    )
    return matched.select(
        "request_id",
        F.get("recent", 0)["reading_id"].alias("reading_id"),
        whole_seconds(F.col("date_time") - F.get("recent", 0)["date_time"]).alias(
            "age_seconds"
        ),
        counts[0].alias("vehicles"),
        *(counts[offset].alias(name) for name, offset in LAGS.items()),
        *(
            (sum(counts[1:n], counts[0].cast("double")) / n).alias(name)
            for name, n in MOVING_AVERAGES.items()
        ),
    )


def vehicle_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with vehicle counts lagged by 1, 3 and 6 rows within each junction."""
    readings = read_readings(spark, data_dir)
    return with_lags(readings, junction_series(readings), "vehicles", LAGS).select(
        *READING_COLUMNS, *LAGS
    )


def vehicle_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with 2-row and 6-row moving averages of the vehicle count within each junction."""
    readings = read_readings(spark, data_dir)
    averaged = with_rolling_means(
        readings, junction_series(readings), "vehicles", MOVING_AVERAGES
    )
    return averaged.select(*READING_COLUMNS, *MOVING_AVERAGES)


def forward_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill null vehicle counts within each junction, with no limit on gap length."""
    readings = read_readings(spark, data_dir).withColumn("filled", F.col("vehicles"))
    return forward_fill(readings, junction_series(readings), ["filled"]).select(
        *READING_COLUMNS, "filled"
    )


def backward_fill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill null vehicle counts within each junction."""
    readings = read_readings(spark, data_dir).withColumn("filled", F.col("vehicles"))
    return backward_fill(readings, junction_series(readings), ["filled"]).select(
        *READING_COLUMNS, "filled"
    )


def junction_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of vehicle counts per junction and lag, to help select lag features."""
    readings = read_readings(spark, data_dir).dropna(subset="junction")
    aggregations = [
        {
            "lag_rows": F.lit(offset),
            "pairs": F.regr_count("vehicles", name),
            "corr": pearson(F.col("vehicles"), F.col(name)),
        }
        for name, offset in LAGS.items()
    ]
    report = aggregate_to_rows(
        with_lags(readings, junction_series(readings), "vehicles", LAGS),
        aggregations,
        ["junction"],
    )
    return report.withColumn(
        "corr",
        F.when(F.abs("corr") < NEGLIGIBLE_CORRELATION, 0.0).otherwise(F.col("corr")),
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per junction how often an N-row lag spans exactly N hours, given gaps and duplicate timestamps."""
    readings = read_readings(spark, data_dir).dropna(subset=["junction", "date_time"])
    offsets = {f"time_{offset}_before": offset for offset in LAGS.values()}
    aggregations = []
    for name, offset in offsets.items():
        span = F.col("date_time") - F.col(name)
        expected_span = F.make_dt_interval(hours=F.lit(offset))
        aggregations.append(
            {
                "lag_rows": F.lit(offset),
                "on_time": F.count_if(span == expected_span),
                "shorter": F.count_if(span < expected_span),
                "longer": F.count_if(span > expected_span),
                "max_span_seconds": whole_seconds(F.max(span)),
            }
        )
    return aggregate_to_rows(
        with_lags(readings, junction_series(readings, ()), "date_time", offsets),
        aggregations,
        ["junction"],
    )


def requests_with_recorded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its junction's recorded counts as of the request time, instead of user-entered ones."""
    return join_history_as_of(
        read_table(spark, data_dir, "requests"), read_readings(spark, data_dir)
    )
