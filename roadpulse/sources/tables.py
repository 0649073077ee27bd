"""Schemas and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.sources.folders import join_path

SCHEMAS = {
    "readings": "reading_id bigint, date_time timestamp_ntz, junction bigint, vehicles bigint",
    "reading_files": "file_name string, received_at timestamp_ntz, content string",
    "junction_locations": "junction_code string, coords array<double>",
    "requests": (
        "request_id bigint, request_ts timestamp_ntz, junction_code string, is_weekend boolean, "
        "time_slot string, lag_vehicles_3h int, lag_vehicles_6h int, vehicles_timeslot int, vehicles int, "
        "lag_vehicles_1h int, moving_avg_2h int, moving_avg_6h int"
    ),
    "route_responses": "response_id bigint, request_id bigint, fetched_at timestamp_ntz, response string",
    "score_log": (
        "score_id bigint, run_name string, junction bigint, split string, fold int, label double, "
        "prediction double"
    ),
    "saved_models": (
        "model_name string, base_score double, label_min double, label_max double, "
        "features array<struct<name: string, lo: double, hi: double>>"
    ),
    "model_nodes": (
        "node_id bigint, model_name string, tree int, node int, feature string, threshold double, "
        "left_node int, right_node int, missing_node int, leaf_value double, gain double"
    ),
}

READING_COLUMNS = ("reading_id", "date_time", "junction", "vehicles")
COPY_TAG = "copy_tag"
# Hash bits do not compress in a shuffle, so keep the tag short. 24 bits still give 512 tags per chunk when a series
# is split into the maximum number of chunks.
_TAG_BITS = 24


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def with_copy_tag(source_df: DataFrame) -> DataFrame:
    """Tag each row of a Parquet scan with a hash of its file path and row index.

    Redelivered rows are exact duplicates, so their order cannot affect results. The tag acts as a tiebreaker
    that is stable across task retries, which lets heavily duplicated rows be spread across tasks to avoid skew.
    """
    position_hash = F.xxhash64("_metadata.row_index", "_metadata.file_path")
    return source_df.withColumn(
        COPY_TAG, F.shiftright(position_hash, 64 - _TAG_BITS) + 2 ** (_TAG_BITS - 1)
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings table with a ``copy_tag`` column. The tag is pruned in jobs that never order rows."""
    return with_copy_tag(read_table(spark, data_dir, "readings"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as one statistic per feature, as a local relation embedded in the query plan."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
