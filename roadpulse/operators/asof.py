"""As-of joins: match each row to the latest events with the same key at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.operators.pieces import CHUNK, SeriesSpec, split_into_chunks
from roadpulse.operators.series import get_last_n_rows


def asof_join(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    probe_id: str,
    event_order: tuple[str, ...],
) -> DataFrame:
    """Add a ``match`` column to ``probes_df`` with the latest event from :func:`recent_events`, or null if none."""
    matched_df = recent_events(
        probes_df, events_df, key, time_col, probe_id, event_order, 1
    )
    return matched_df.withColumn("match", F.get("recent", 0)).drop("recent")


def recent_events(
    probes_df: DataFrame,
    events_df: DataFrame,
    key: str,
    time_col: str,
    probe_id: str,
    event_order: tuple[str, ...],
    n: int,
) -> DataFrame:
    """Add a ``recent`` column with the last ``n`` events for each probe's ``key`` at or before its ``time_col``.

    Events are returned as structs, newest first. A probe with a null key or timestamp has no matches.
    ``event_order`` breaks ties between events with the same timestamp. ``probe_id`` uniquely identifies a probe,
    so any number of probes with the same key and timestamp can be distributed across tasks.

    To avoid a range join, both sides are unioned into one series per key and sorted once, with events before probes
    at equal timestamps. For hot keys, the events carried across chunks are derived from each chunk's last ``n`` rows.
    """
    event_columns = {
        name: name if name == time_col else f"_event_{name}"
        for name in events_df.columns
        if name != key
    }
    valid_events_df = (
        events_df.dropna(subset=[key, time_col])
        .withColumnsRenamed(event_columns)
        .withColumn("_is_probe", F.lit(False))
    )
    merged_df = probes_df.withColumn("_is_probe", F.lit(True)).unionByName(
        valid_events_df, allowMissingColumns=True
    )
    series = SeriesSpec(
        (key,),
        (
            time_col,
            "_is_probe",
            *(event_columns[name] for name in event_order),
            probe_id,
        ),
    )
    chunks = split_into_chunks(merged_df, series)

    def get_preceding_events(window: WindowSpec) -> Column:
        fields_sql = ", ".join(
            f"`{column}` AS `{name}`" for name, column in event_columns.items()
        )
        lags = (
            F.expr(
                f"lag(if(_is_probe, NULL, struct({fields_sql})), {offset + 1}) IGNORE NULLS"
            )
            for offset in range(n)
        )
        return F.array(*(column.over(window) for column in lags))

    matched_df = chunks.rows.withColumn(
        "recent", get_preceding_events(series.piece_window())
    ).filter("_is_probe")
    if chunks.is_cut is not None:
        tails_df = get_last_n_rows(
            chunks.rows.filter(chunks.is_cut),
            SeriesSpec((key, CHUNK, "_is_probe"), series.order),
            n,
        )
        series_window = Window.partitionBy(key).orderBy(
            *map(F.asc_nulls_last, series.order)
        )
        carryover = F.min_by("recent", series.sort_key()).alias("_inherited")
        carryover_df = (
            tails_df.withColumn("recent", get_preceding_events(series_window))
            .groupBy(key, CHUNK)
            .agg(carryover)
        )
        matched_df = matched_df.join(F.broadcast(carryover_df), [key, CHUNK], "left")
        matched_df = matched_df.withColumn(
            "recent", F.coalesce(F.concat("recent", "_inherited"), "recent")
        )
    max_events = F.when(F.isnotnull(time_col), n).otherwise(0)
    return matched_df.select(
        *probes_df.columns,
        F.slice(F.array_compact("recent"), 1, max_events).alias("recent"),
    )
