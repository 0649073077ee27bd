"""Tests for exactly-once stream processing under worst-case interruptions and out-of-order input."""

from __future__ import annotations

import os
from inspect import signature

import pytest

from roadpulse.plans.requests import stored_model
from roadpulse.sources.tables import SCHEMAS, create_small_df
from roadpulse.streaming import files, readings, requests, scores
from roadpulse.streaming.runtime import StreamSite
from tests import awkward
from tests.support import settings, collect_tuples

# Maps each stream's reference SQL name to (start function, output table accessor, input table names).
STREAMS = {
    "INGEST_READING_FILES_STREAM": (
        files.start_file_loading,
        files.load_records_table,
        ["reading_files"],
    ),
    "LIVE_JUNCTION_DENSITY_STREAM": (
        readings.start_live_density,
        readings.live_density_table,
        ["readings"],
    ),
    "LATEST_HISTORY_STREAM": (
        readings.start_latest_history,
        readings.latest_history_table,
        ["readings"],
    ),
    "SCORE_REQUEST_STREAM": (
        requests.start_answers,
        requests.answers_table,
        ["requests"],
    ),
    "REQUEST_BAND_COUNTS_STREAM": (
        requests.start_band_counts,
        requests.band_counts_table,
        ["requests"],
    ),
    "REQUEST_DELAY_STREAM": (
        requests.start_delays,
        requests.delays_table,
        ["requests", "route_responses"],
    ),
    "ERROR_METRICS_STREAM": (
        scores.start_error_metrics,
        scores.error_metrics_table,
        ["score_log"],
    ),
}


@pytest.fixture
def site(spark, tmp_path):
    return StreamSite(spark, str(tmp_path / "inbox"), str(tmp_path / "output"))


def test_empty_and_old_files_get_load_records(site, tmp_path):
    input_dir = tmp_path / "inbox" / "reading_files"
    input_dir.mkdir(parents=True)
    contents = {
        "a.csv": "",
        "b.csv": f"{awkward.HEADER}\n,1,5,1\n",
        "c.csv": "",
        "d.csv": f"{awkward.HEADER}\nx\n",
    }
    with settings(
        site.spark, {"spark.sql.streaming.fileSource.log.compactInterval": 3}
    ):
        for age_years, (name, content) in enumerate(contents.items()):
            (input_dir / name).write_text(content)
            mtime = (input_dir / name).stat().st_mtime - age_years * 365 * 86_400
            os.utime(input_dir / name, (mtime, mtime))
            files.start_file_loading(site).awaitTermination()
    records = (
        files.load_records_table(site).read().select("file_name", "loaded", "rejected")
    )
    assert collect_tuples(records, "file_name") == [
        ("a.csv", 0, 0),
        ("b.csv", 1, 0),
        ("c.csv", 0, 0),
        ("d.csv", 0, 1),
    ]


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    paths = StreamSite(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "output"),
        interval="100 milliseconds",
    )
    (tmp_path / "inbox" / "score_log").mkdir(parents=True)
    query = scores.start_error_metrics(paths)
    published = []
    try:
        for prediction in (0.5, 2.0):
            score_df = create_small_df(
                spark,
                [(1, "run", 1, None, None, 1.0, prediction)],
                SCHEMAS["score_log"],
            )
            score_df.write.mode("append").parquet(paths.inbox("score_log"))
            query.processAllAvailable()
            published += collect_tuples(
                scores.error_metrics_table(paths).read().select("split", "n", "mae")
            )
    finally:
        query.stop()
    assert published == [("unknown", 1, 0.5), ("unknown", 2, 0.75)]
