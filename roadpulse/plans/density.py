"""Traffic density and distribution reports for vehicle counts and densities.

A reading's density is its vehicle count divided by its junction's all-time maximum. It is the label for
every model. Sensor fault values such as -1 and 999 are not filtered out, and re-sent rows are not deduplicated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.calendar import (
    day_of_week,
    hour_of_day,
    is_weekend,
    month_of_year,
    time_slot,
)
from roadpulse.functions.grading import classify_ratio
from roadpulse.operators.distribution import histogram, kde
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.profile import group_max, head, with_group_max, schema_info
from roadpulse.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    summarize_counts,
    value_counts,
)
from roadpulse.operators.transforms import MedianImputer
from roadpulse.sources.scratch import materialize
from roadpulse.sources.tables import read_table, table_path

LABEL = "density"
PEAK = "peak_vehicles"
PROFILED_TABLES = ("readings", "requests", "score_log")


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return the five calendar features of a timestamp, keyed by column name."""
    hour = hour_of_day(timestamp)
    day = day_of_week(timestamp)
    return {
        "hour": hour,
        "day_of_week": day,
        "month": month_of_year(timestamp),
        "is_weekend": is_weekend(day),
        "time_slot": time_slot(hour),
    }


def with_calendar(readings: DataFrame) -> DataFrame:
    return readings.withColumns(calendar_columns(F.col("date_time")))


def density_ratio() -> Column:
    """Return ``vehicles / peak_vehicles``, or null if either is null or the peak is 0."""
    return F.try_divide("vehicles", PEAK)


def peaks(readings: DataFrame) -> DataFrame:
    return group_max(readings, ["junction"], "vehicles", PEAK)


def with_density(readings: DataFrame) -> DataFrame:
    """Add the density label. Only the peaks are shuffled, provided they are small enough to broadcast."""
    return (
        with_group_max(readings, ["junction"], "vehicles", PEAK)
        .withColumn(LABEL, density_ratio())
        .drop(PEAK)
    )


def density_counts(readings: DataFrame) -> DataFrame:
    """Compute the label's value counts in one scan by pre-aggregating on junction and vehicle count."""
    counts = value_counts(readings, ["junction"], "vehicles").withColumnRenamed(
        "value", "vehicles"
    )
    densities = (
        with_density(counts)
        .groupBy(F.col(LABEL).alias("value"))
        .agg(F.sum("weight").alias("weight"))
    )
    return materialize(
        densities.withColumn("column_name", F.lit(LABEL)), "density-counts"
    )


def summarize_density(counts: DataFrame) -> DataFrame:
    """Return exactly one row of summary statistics from :func:`density_counts`, even for empty input."""
    summary = summarize_counts(counts, ["column_name"]).drop("column_name", "missing")
    summary = summary.withColumnsRenamed(
        {name: f"{name}_density" for name in ("mean", "min", "max")}
    )
    return summary.agg(*(F.max(name).alias(name) for name in summary.columns)).fillna(
        0, "n"
    )


def aggregate_slot_density(readings: DataFrame) -> DataFrame:
    """Compute the mean density and band per junction, time slot and weekend flag.

    All readings of a junction share one peak, so mean density is sum(vehicles) / (n * peak). This needs only
    one aggregation, and the band is classified from the exact fraction. The window that computes the peak has
    at most fourteen rows per junction.
    """
    slot_stats = (
        with_calendar(readings.dropna(subset="junction"))
        .groupBy("junction", "time_slot", "is_weekend")
        .agg(
            F.count("vehicles").alias("n"),
            F.sum(F.col("vehicles").cast("decimal(19, 0)")).alias("total"),
            F.max("vehicles").alias("slot_peak"),
        )
        .withColumn(PEAK, F.max("slot_peak").over(Window.partitionBy("junction")))
    )
    total = F.col("total")
    capacity = F.col(PEAK).cast("decimal(19, 0)") * F.col("n")
    return slot_stats.select(
        "junction",
        "time_slot",
        "is_weekend",
        F.when(F.col(PEAK) != 0, F.col("n")).otherwise(0).alias("n"),
        F.try_divide(total.cast("double"), capacity.cast("double")).alias(
            "mean_density"
        ),
        classify_ratio(total, capacity).alias("band"),
    )


def junction_slot_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean density per junction and time slot, separately for weekdays and weekends."""
    return aggregate_slot_density(read_table(spark, data_dir, "readings"))


def junction_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's maximum vehicle count, the denominator of its densities."""
    return peaks(read_table(spark, data_dir, "readings"))


def junction_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of ``vehicles`` per junction."""
    counts = value_counts(
        read_table(spark, data_dir, "readings"), ["junction"], "vehicles"
    )
    summary = summarize_counts(counts, ["junction"])
    return summary.withColumnsRenamed(
        {name: f"{name}_vehicles" for name in ("mean", "min", "max")}
    )


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five readings with the lowest IDs, each with its junction's overall peak and its density."""
    readings = read_table(spark, data_dir, "readings").drop("date_time")
    preview = materialize(head(readings, ["reading_id"]), "preview")
    peaks_df = peaks(
        lookup_join(readings, preview.select("junction"), ["junction"], "left_semi")
    )
    return preview.join(peaks_df, "junction", "left").select(
        *preview.columns, PEAK, density_ratio().alias(LABEL)
    )


def density_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of all densities."""
    return summarize_density(density_counts(read_table(spark, data_dir, "readings")))


def density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of densities with twenty equal-width bins."""
    return histogram(density_counts(read_table(spark, data_dir, "readings")))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a Gaussian kernel density estimate (KDE) at 200 points to overlay on the density histogram."""
    return kde(density_counts(read_table(spark, data_dir, "readings")))


def density_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the KDE curve to within 1% of its height, for tables with high-cardinality densities."""
    return kde(
        density_counts(read_table(spark, data_dir, "readings")), approx=True
    ).drop("scaled")


def feature_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of ``vehicles``, ``vehicles_timeslot`` and density to within 0.1% rank error."""
    df = with_calendar(with_density(read_table(spark, data_dir, "readings")))
    df = df.withColumn(
        "vehicles_timeslot", F.col("vehicles").cast("double") * F.col("time_slot")
    )
    quartiles = approx_quantiles(
        df, ["vehicles", "vehicles_timeslot", LABEL], list(QUARTILES.values())
    )
    return quartiles.select(
        "column_name",
        (F.col("quantile") * 100).cast("int").alias("percent"),
        "n",
        "estimate",
    )


def median_fill_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's density before and after imputing nulls with the approximate global median."""
    df = with_density(read_table(spark, data_dir, "readings"))
    df = df.select("reading_id", LABEL, F.col(LABEL).alias("filled"))
    return MedianImputer.fit(df, ["filled"], approx=True).transform(df)


def table_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored schemas of the large input tables, with missing and non-missing counts per column."""
    reports = (
        schema_info(spark.read.parquet(table_path(data_dir, name))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
    return reduce(DataFrame.union, reports)
