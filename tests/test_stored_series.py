from __future__ import annotations

from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.series import with_series_columns, earlier, next_non_null
from roadpulse.session import SORTED_ROWS
from roadpulse.sources.folders import folder_bytes
from roadpulse.sources.tables import COPY_TAG, read_readings
from tests.support import assert_same_rows, get_executed_plan, settings, write_table


def test_summary_only_columns_are_stored_only_for_chunked_series(stressed):
    df = stressed.range(600).selectExpr(
        "if(id < 400, 0, id div 4) AS key", "id AS at", "nullif(id % 3, 0) AS x"
    )
    args = (
        df,
        SeriesSpec(("key",), ("at",)),
        {"before": earlier("x", 1)},
        {"before": next_non_null("before")},
    )
    stored_df = with_series_columns(*args, stored=["key", "x", "before"])
    assert_same_rows(stored_df, with_series_columns(*args).drop("at"))
    assert (
        stressed.read.parquet(*stored_df.inputFiles()).dropna(subset="at").count()
        == 400
    )


def test_evenly_spaced_timestamps_compress_to_under_one_byte_per_row(spark):
    df = spark.range(40_000).selectExpr("id div 10000 AS key", "id * 3600000000 AS at")
    stored_df = with_series_columns(
        df,
        SeriesSpec(("key",), ("at",)),
        {"before": earlier("at", 1)},
        stored=["at", "before"],
    )
    assert stored_df.where("at - before = 3600000000").count() == 39_996
    assert folder_bytes(spark, stored_df.inputFiles()[0].rpartition("/")[0]) < 40_000
    assert spark.conf.get("parquet.writer.version", None) is None


def test_three_byte_salt_is_nearly_unique_across_duplicates(spark, tmp_path):
    write_table(tmp_path, "readings", [(1, None, 1, 5)] * 3_000)
    salts = read_readings(spark, str(tmp_path)).toPandas()[COPY_TAG]
    assert (
        len(salts) == 3_000
        and salts.nunique() > 2_990
        and salts.between(0, 2**24 - 1).all()
    )


def test_rows_sorted_per_task_do_not_grow_with_table_size(spark):
    for n in (2_000, 4_000):
        df = spark.range(n).selectExpr("id div 4 AS key", "id AS at")
        args = df, SeriesSpec(("key",), ("at",)), {"before": earlier("at", 1)}
        with settings(spark, {SORTED_ROWS.key: 200}):
            partitioned_df = with_series_columns(*args)
        assert (
            get_executed_plan(partitioned_df).count("Exchange") == 1
            and partitioned_df.rdd.glom().map(len).max() < 320
        )
        assert_same_rows(partitioned_df, with_series_columns(*args))
