"""Tests for output tables: atomic writes, idempotent batches, and table maintenance jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.batches import split_into_batches
from roadpulse.plans import maintenance_sql
from roadpulse.plans.maintenance import HistoryStore, ReadingStore
from roadpulse.sources import commits, outputs
from roadpulse.sources.folders import exists, list_names
from roadpulse.sources.outputs import KeyedTable, OutputTable, read_output
from roadpulse.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_path,
    scratch_scope,
)
from roadpulse.sources.tables import SCHEMAS, read_table, create_small_df
from tests import awkward
from tests.support import assert_same_rows, run_sql, collect_tuples


def get_input_folders(df) -> set[Path]:
    return {Path(name.removeprefix("file:")).parent for name in df.inputFiles()}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = OutputTable(spark, tmp_path)
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="interrupted"):
        table.apply_batch(
            spark.range(9).filter(
                F.assert_true(F.col("id") < 8, "interrupted").isNull()
            ),
            1,
        )
    assert table.read().count() == 2 and not table.has_batch(1)
    for _ in range(2):
        OutputTable(spark, tmp_path).apply_batch(spark.range(9), 1)
    assert table.read().count() == 11


def test_replace_does_not_affect_existing_readers_or_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    table = OutputTable(spark, tmp_path)
    previous_df = table.replace(spark.range(2))
    table.replace(spark.range(5))
    assert (
        previous_df.count(),
        table.read().count(),
        (tmp_path / "notes.txt").read_text(),
    ) == (2, 5, "keep")


def test_upserts_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], max_changes=3)
    expected = {}
    for batch_id in [0, 1, 2, 3, 4, 5, 1]:
        if not table.has_batch(batch_id):
            expected |= dict.fromkeys(range(batch_id, 2 * batch_id + 2), batch_id)
        table.apply_batch(
            spark.range(batch_id, 2 * batch_id + 2).withColumn(
                "version", F.lit(batch_id)
            ),
            batch_id,
        )
        assert collect_tuples(table.read(), "id") == sorted(expected.items())
        assert_same_rows(
            read_output(spark, str(tmp_path.parent), tmp_path.name), table.read()
        )
    assert (
        len(list(tmp_path.glob("0*"))) > 6
        and len(get_input_folders(table.versions())) <= 3
    )


def test_small_upserts_do_not_rewrite_large_base(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], "id div 50000", max_changes=2)
    table.replace(spark.range(100_000).withColumn("version", F.lit(0)))
    for version in range(1, 6):
        table.apply_batch(spark.range(version).withColumn("version", F.lit(version)))
    assert all(
        spark.read.parquet(str(write_dir)).count() <= 5
        for write_dir in sorted(tmp_path.glob("0*"))[1:]
    )
    assert collect_tuples(table.read().groupBy("version").count(), "version") == [
        (0, 99_995),
        (5, 5),
    ]


@pytest.mark.parametrize("key", [[], ["id"]], ids=["appended", "keyed"])
def test_metadata_lookups_per_batch_are_bounded(spark, tmp_path, monkeypatch, key):
    lookup_counts = []

    def count_lookups(func):
        def wrapper(*args):
            result = func(*args)
            lookup_counts[-1] += len(result) if isinstance(result, list) else 1
            return result

        return wrapper

    for module, name in (
        (outputs, "list_names"),
        (outputs, "exists"),
        (outputs, "folder_bytes"),
        (commits, "exists"),
    ):
        monkeypatch.setattr(module, name, count_lookups(getattr(module, name)))
    table = (
        KeyedTable(spark, tmp_path, key, max_changes=4)
        if key
        else OutputTable(spark, tmp_path)
    )
    for batch_id in range(24):
        lookup_counts.append(0)
        table.apply_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert max(lookup_counts[12:]) <= max(lookup_counts[:6])
    sizes = [
        commit_file.stat().st_size
        for commit_file in sorted(tmp_path.glob("_commits/*.json"))
    ]
    assert len(sizes) == 24 and sizes[-1] < sizes[0] + 30
    assert OutputTable.open(spark, tmp_path).read().count() == 24


def test_single_junction_batch_does_not_read_or_write_other_buckets(spark, tmp_path):
    def make_readings(ids):
        rows = [(n, datetime(2024, 1, 1) + timedelta(hours=n), n % 40, n) for n in ids]
        return create_small_df(spark, rows, SCHEMAS["readings"])

    store = HistoryStore(spark, tmp_path)
    store.table.max_changes = 1
    store.add(make_readings(range(400)), 0)
    (target_bucket,) = get_input_folders(
        store.table.versions(near=make_readings([407]))
    )
    other_files = {
        file: file.read_bytes()
        for file in tmp_path.glob("0*/*/*.parquet")
        if file.parent != target_bucket
    }
    assert len(other_files) > 5
    for file in other_files:
        file.write_bytes(b"unreadable for the time being")
    store.add(make_readings([407]), 1)
    assert {bucket.name for bucket in tmp_path.glob("0*[2-9]/_bucket=*")} == {
        target_bucket.name
    }

    for file, content in other_files.items():
        file.write_bytes(content)
    assert store.read().count() == 401
    assert collect_tuples(store.read().filter("reading_id = 7").select("density")) == [
        (7 / 407,)
    ]


def test_list_names_handles_special_characters_and_path_formats(spark, tmp_path):
    folder = tmp_path / "a {b}, 100%"
    names = ["x,y}", "z"]
    assert list_names(spark, str(folder)) == []
    folder.mkdir()
    assert list_names(spark, str(folder)) == []
    for name in names:
        (folder / name).mkdir()
    for path in (
        str(folder),
        f"{folder}/",
        f"file://{folder}",
        os.path.relpath(folder),
    ):
        assert list_names(spark, path) == names


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or tempfile.gettempdir()
    assert files and all(checkpoint_dir in name for name in files)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def is_stored(df):
        return exists(spark, df.inputFiles()[0])

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(unscoped_df)
        with pytest.raises(InterruptedError), scratch_scope():
            inner_df = materialize(outer_df)
            raise InterruptedError
        assert is_stored(outer_df) and not is_stored(inner_df)
    assert is_stored(unscoped_df) and not is_stored(outer_df)


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")


def test_each_row_is_in_exactly_one_batch(spark):
    df = spark.range(10).selectExpr("nullif(id, 4) AS arrival")
    batches = [
        [row[0] for row in batch.collect()]
        for batch in split_into_batches(df, F.col("arrival"))
    ]
    assert batches == [[0, 1, 2, 3], [5, 6], [None, 7, 8, 9]]


def test_file_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    files = sorted(
        awkward.reading_files(), key=lambda file: (file[1], file[0]), reverse=True
    )
    for batch in (files[:6], files[6:9], files[4:], files[:1]):
        store = ReadingStore(spark, tmp_path)
        store.create(read_table(spark, awkward_dir, "readings"))
        store.merge(create_small_df(spark, batch, SCHEMAS["reading_files"]))
    assert_same_rows(
        store.read(), run_sql(maintenance_sql.MERGE_READING_FILES, awkward_dir)
    )
    assert not list(max(tmp_path.glob("0*")).rglob("*.parquet"))


def test_incremental_history_matches_full_refresh(stressed, awkward_dir, tmp_path):
    # The readings are in random order, so most arrive late and duplicates are spread across batches.
    readings = awkward.readings()
    batches = {
        3: readings[:150],
        1: readings[150:152],
        7: readings[152:500],
        2: readings[500:],
    }
    for batch_id in (3, 1, 7, 1, 2):
        HistoryStore(stressed, tmp_path).add(
            create_small_df(stressed, batches[batch_id], SCHEMAS["readings"]), batch_id
        )
    expected = run_sql(maintenance_sql.REFRESH_HISTORY_FEATURES, awkward_dir)
    assert_same_rows(HistoryStore(stressed, tmp_path).read(), expected)


def test_late_reading_rewrites_only_affected_rows(spark, tmp_path):
    def make_reading(reading_id, hours, junction, vehicles):
        return (
            reading_id,
            datetime(2024, 1, 1) + timedelta(hours=hours),
            junction,
            vehicles,
        )

    store = HistoryStore(spark, tmp_path)
    late_reading = make_reading(900, 20.5, 1, 0)
    new_peak = make_reading(901, 500, 0, 999)
    batches = [
        [make_reading(i, i // 2, i % 2, i) for i in range(200)],
        [late_reading],
        [new_peak],
    ]
    written_counts = []
    for batch_id, batch in enumerate(batches):
        store.add(create_small_df(spark, batch, SCHEMAS["readings"]), batch_id)
        written_counts.append(spark.read.parquet(str(max(tmp_path.glob("0*")))).count())
    assert written_counts == [200, 1 + 6, 1 + 100]
