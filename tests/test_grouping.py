from __future__ import annotations

from roadpulse.operators.grouping import aggregate_in_parts
from roadpulse.plans.timeline import resample_hourly
from roadpulse.session import GROUPED_ROWS
from roadpulse.sources.tables import read_table
from tests.support import assert_same_rows, settings


def test_groups_per_task_stay_bounded_and_hot_key_is_not_shuffled(stressed):
    max_partition_sizes = []

    def count_by_key(subset_df):
        max_partition_sizes.append(subset_df.rdd.glom().map(len).max())
        return subset_df.groupBy("x").count()

    for n in (2_000, 4_000):
        df = stressed.range(0, n, numPartitions=2).selectExpr(
            "if(id % 2 = 0, id, NULL) AS x"
        )
        with settings(stressed, {GROUPED_ROWS.key: 100}):
            assert_same_rows(
                aggregate_in_parts(df, ["x"], count_by_key), df.groupBy("x").count()
            )
    assert max(max_partition_sizes[::2]) < 150 and max_partition_sizes[1::2] == [
        500,
        1_000,
    ]


def test_partitioned_hourly_resampling_matches_single_aggregation(
    stressed, awkward_dir
):
    readings_df = read_table(stressed, awkward_dir, "readings")
    expected = resample_hourly(readings_df).toArrow()
    with settings(stressed, {GROUPED_ROWS.key: 50}):
        assert_same_rows(resample_hourly(readings_df), expected)
