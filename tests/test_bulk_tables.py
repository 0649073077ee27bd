from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from roadpulse.plans.maintenance import HistoryStore
from roadpulse.sources.outputs import BulkKeyedTable
from roadpulse.sources.tables import SCHEMAS, create_small_df
from tests.support import get_executed_plan, collect_tuples


@pytest.mark.parametrize("max_changes", [2, 16])
def test_bulk_table_upsert_keeps_latest_row_per_key(spark, tmp_path, max_changes):
    table = BulkKeyedTable(spark, str(tmp_path), ["id"], "id % 3", max_changes)
    expected = {}
    for batch_id, ids in enumerate(
        [range(12), range(6, 18), range(0, 21, 3), [1, 6, 7, 30]]
    ):
        batch = {key: None if key == 7 else batch_id for key in ids}
        table.apply_batch(
            create_small_df(spark, batch.items(), "id int, value int"), batch_id
        )
        expected |= batch
        assert collect_tuples(table.read(), "id") == sorted(expected.items())


def test_history_write_shuffles_once(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    plans = []

    def record_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    readings_df = create_small_df(
        spark, [(n, None, n % 3, n) for n in range(20)], SCHEMAS["readings"]
    )
    HistoryStore(spark, str(tmp_path)).add(readings_df, 0)
    assert plans[-1].count("Exchange") == 1
