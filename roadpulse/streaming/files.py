"""Exactly-once streaming ingestion of vehicle count CSV files from a landing directory."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions.calendar import epoch_seconds
from roadpulse.plans.ingest import OK, judged_lines, loaded_lines, rejected_lines
from roadpulse.sources.csv_files import (
    files_without_lines,
    number_lines,
    scan_text,
    write_files,
)
from roadpulse.sources.outputs import OutputTable
from roadpulse.sources.tables import create_small_df
from roadpulse.streaming.runtime import StreamSite, replay

LOAD_RECORD_SCHEMA = (
    "file_name string, loaded bigint, rejected bigint, total_vehicles bigint, "
    "first_time timestamp_ntz, last_time timestamp_ntz"
)


def load_records_table(site: StreamSite) -> OutputTable:
    return site.table("load_records")


def start_file_loading(
    site: StreamSite, search_seconds: float = 3_600
) -> StreamingQuery:
    """Start a query that ingests ``reading_files`` into ``readings``, ``quarantine`` and ``load_records``.

    Each table's batch write is idempotent, so a failure between the three writes cannot lose or duplicate lines.
    Empty files produce no rows in any batch but still need a load record. The inbox is scanned for them on the first
    batch of a run, then on later batches at most once every ``search_seconds``.
    """
    readings, quarantine, audit = (
        site.table("readings"),
        site.table("quarantine"),
        load_records_table(site),
    )
    inbox, next_scan_at = site.inbox("reading_files"), time.monotonic()

    def ingest_batch(text_df: DataFrame, batch_id: int) -> None:
        nonlocal next_scan_at
        if audit.has_batch(batch_id):
            return
        lines_df = number_lines(text_df)
        validated_df, files = judged_lines(lines_df), lines_df.filter(
            "line_no = 1"
        ).select("file_name")
        if time.monotonic() >= next_scan_at:
            empty, next_scan_at = (
                files_without_lines(site.spark, inbox),
                time.monotonic() + search_seconds,
            )
            files = files.union(
                empty.join(audit.read(), "file_name", "left_anti")
                if audit.exists()
                else empty
            )
        readings.apply_batch(loaded_lines(validated_df), batch_id)
        quarantine.apply_batch(rejected_lines(validated_df), batch_id)
        audit.apply_batch(load_records(files, validated_df), batch_id)

    return site.start(scan_text(site.reader(), inbox), ingest_batch)


def load_records(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the loaded and rejected line counts, total vehicles and timestamp range for each ``file_name``.

    The total is null if no loaded line has a vehicle count, or if faulty counts make it overflow 64 bits.
    """
    totals_df = validated_df.groupBy("file_name").agg(
        F.count_if(F.col("status") == OK).alias("loaded"),
        F.count_if(F.col("status") != OK).alias("rejected"),
        F.sum(F.col("vehicles").cast("decimal(19, 0)"))
        .try_cast("bigint")
        .alias("total_vehicles"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )
    return files_df.join(totals_df, "file_name", "left").fillna(
        0, ["loaded", "rejected"]
    )


def ingest_reading_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored CSV files through the ingestion stream in batches and return each file's load record."""
    arrival_order = {"reading_files": epoch_seconds(F.col("received_at"))}
    audit = load_records_table(
        replay(spark, data_dir, arrival_order, start_file_loading, write_files)
    )
    return (
        audit.read()
        if audit.exists()
        else create_small_df(spark, [], LOAD_RECORD_SCHEMA)
    )
