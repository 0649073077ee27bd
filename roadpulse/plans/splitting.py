"""Train/test splits and cross-validation folds for readings. Duplicate readings count as separate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.splits import (
    exact_split,
    kfold_contiguous,
    kfold_shuffled,
    split_random_value,
    split_label,
)
from roadpulse.plans.features import BASE_TEST_SHARE, TEST_SHARE
from roadpulse.plans.history import READING_KEYS
from roadpulse.sources.tables import COPY_TAG, read_readings, read_table

TEST_SHARES = {"split_20": TEST_SHARE, "split_30": BASE_TEST_SHARE}


def train_test_split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% and about 30% of the readings, with assignments that stay stable as the table grows."""
    draws_df = read_table(spark, data_dir, "readings").select(
        "reading_id", split_random_value(READING_KEYS).alias("draw")
    )
    return draws_df.withColumns(
        {
            name: split_label(F.col("draw") < fraction)
            for name, fraction in TEST_SHARES.items()
        }
    )


def train_test_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 20% and exactly 30% of the readings, rounding the row counts up."""
    return exact_split(
        read_table(spark, data_dir, "readings").drop("vehicles"), TEST_SHARES
    )


def folds_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings chronologically into five contiguous folds of balanced size."""
    readings = read_readings(spark, data_dir).select(
        "reading_id", "date_time", COPY_TAG
    )
    return kfold_contiguous(readings, ["date_time", "reading_id", COPY_TAG]).drop(
        COPY_TAG
    )


def folds_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign the readings to five folds of balanced size."""
    return kfold_shuffled(read_table(spark, data_dir, "readings").drop("vehicles"))
