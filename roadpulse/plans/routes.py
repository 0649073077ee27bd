"""Route delays and map positions for requests, from stored routing service responses. No API calls are made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.grading import format_report
from roadpulse.functions.routing import route_duration, route_endpoints
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.quantiles import summarize_counts, value_counts
from roadpulse.plans.requests import join_junction_locations, positions
from roadpulse.sources.outputs import write_output
from roadpulse.sources.scratch import scratch_path
from roadpulse.sources.tables import read_table

FALLBACK_DELAY = 17.0
# Caption shown on each map marker.
CAPTION_TEMPLATE = "Traffic at {junction_code}\nDelay: {delay:1} min"


def latest_duration() -> Column:
    """Return an aggregate expression for the latest response's ``duration``, even if that value is null."""
    return F.max(F.struct("fetched_at", "response_id", "duration")).getField("duration")


def with_durations(responses: DataFrame) -> DataFrame:
    """Extract ``duration`` from each response and drop the raw payload to avoid shuffling it."""
    return responses.withColumn("duration", route_duration(F.col("response"))).drop(
        "response"
    )


def with_delay(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``delay``: the duration in the request's latest response, or null.

    Responses are deduplicated to one per request first, so the join cannot fan out.
    """
    durations = with_durations(responses.dropna(subset="request_id"))
    return requests.join(
        durations.groupBy("request_id").agg(latest_duration().alias("delay")),
        "request_id",
        "left",
    )


def with_fallback(rows: DataFrame, column: str, fallback: float) -> DataFrame:
    """Fill nulls in ``column`` with ``fallback`` and flag those rows with ``is_fallback``."""
    return rows.withColumn("is_fallback", F.isnull(column)).fillna(
        float(fallback), column
    )


def build_map_markers(
    requests: DataFrame,
    locations: DataFrame,
    responses: DataFrame,
    fallback_delay: float = FALLBACK_DELAY,
) -> DataFrame:
    """Return the coordinates, delay and caption for each request with a known junction."""
    joined = lookup_join(
        requests.select("request_id", "junction_code"),
        positions(locations),
        ["junction_code"],
        "inner",
    )
    markers = with_fallback(with_delay(joined, responses), "delay", fallback_delay)
    return markers.withColumn("caption", format_report(CAPTION_TEMPLATE))


def route_durations(
    spark: SparkSession, data_dir: str, fallback_delay: float = FALLBACK_DELAY
) -> DataFrame:
    """Return the route duration from each stored response, or ``fallback_delay`` if it cannot be parsed."""
    durations = with_durations(read_table(spark, data_dir, "route_responses")).drop(
        "fetched_at"
    )
    return with_fallback(durations, "duration", fallback_delay)


def request_route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's origin (point 1) and destination (point 2) for the routing service, longitude first."""
    requests = read_table(spark, data_dir, "requests").select(
        "request_id", "junction_code"
    )
    joined = join_junction_locations(
        requests, read_table(spark, data_dir, "junction_locations")
    )
    points = joined.select(
        "request_id", "is_known", F.posexplode(route_endpoints(F.col("coords")))
    )
    return points.selectExpr(
        "request_id", "pos + 1 AS point", "is_known", "col[0] AS x", "col[1] AS y"
    )


def request_map_markers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fallback_delay: float = FALLBACK_DELAY,
) -> DataFrame:
    """Write each request's map marker: coordinates, route delay and caption."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("requests", "junction_locations", "route_responses")
    )
    return write_output(
        build_map_markers(*tables, fallback_delay),
        output_dir or scratch_path(spark, "map"),
        "markers",
    )


def junction_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each known junction: coordinates, request and fallback counts, and non-fallback delay statistics."""
    requests = read_table(spark, data_dir, "requests").select(
        "request_id", "junction_code"
    )
    delays = with_delay(requests, read_table(spark, data_dir, "route_responses"))
    summary = summarize_counts(
        value_counts(delays, ["junction_code"], "delay"), ["junction_code"]
    ).selectExpr(
        "junction_code",
        "n + missing AS n_requests",
        "missing AS n_fallbacks",
        "mean AS mean_delay",
        "median AS median_delay",
        "max AS max_delay",
    )
    junctions = positions(read_table(spark, data_dir, "junction_locations"))
    return junctions.join(summary, "junction_code", "left").fillna(
        0, ["n_requests", "n_fallbacks"]
    )
