"""Incremental maintenance of stored tables. Each batch writes only new or changed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.calendar import epoch_seconds
from roadpulse.operators.batches import split_into_batches
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.pieces import SeriesSpec
from roadpulse.operators.series import with_series_columns, get_last_n_rows, series_max
from roadpulse.plans.density import LABEL, PEAK, density_ratio
from roadpulse.plans.history import (
    HISTORY_FEATURES,
    HISTORY_LOOKBACK_ROWS,
    history_columns,
)
from roadpulse.plans.ingest import judged_lines, loaded_lines
from roadpulse.sources.csv_files import content_lines
from roadpulse.sources.folders import join_path
from roadpulse.sources.outputs import BulkKeyedTable, KeyedTable, bucket_by_id_range
from roadpulse.sources.scratch import materialize, scratch_path, scratch_scope
from roadpulse.sources.tables import READING_COLUMNS, read_table


class ReadingStore:
    """A readings table maintained by upserting incoming files.

    A line with an id replaces all stored rows with that id; a line without one is always inserted. Each row
    records its ``source``: the file's arrival time, the file name and the line number. A line only overwrites
    a row from an earlier source, so merges are idempotent and independent of file order and batching.
    """

    VALUES = ("date_time", "junction", "vehicles")
    BUCKET_BY = f"coalesce({bucket_by_id_range('identity.reading_id')}, xxhash64(identity.line.file_name))"

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["identity"], self.BUCKET_BY)

    def create(self, readings: DataFrame) -> None:
        """Initialize the table from ``readings`` if it does not exist."""
        if not self.table.exists():
            null_source = F.lit(None).cast(
                "struct<received_at: timestamp_ntz, file_name: string, line_no: bigint>"
            )
            self.table.replace(self._identified(readings, null_source))

    def merge(self, files: DataFrame) -> None:
        """Upsert the valid lines from ``files`` (``file_name``, ``received_at``, ``content``)."""
        self.merge_lines(content_lines(files))

    @scratch_scope()
    def merge_lines(self, numbered_lines: DataFrame) -> None:
        """Parse numbered lines and upsert the valid ones. Each line must include its file's ``received_at``."""
        valid_lines = loaded_lines(judged_lines(numbered_lines))
        keyed_lines = self._identified(
            valid_lines, F.struct("received_at", "file_name", "line_no")
        )
        latest_lines = keyed_lines.groupBy("identity").agg(
            F.max(F.struct("source", *self.VALUES)).alias("last")
        )
        # Filter on a field rather than the struct so Parquet predicate pushdown skips rows with no source file.
        ingested_versions = self.table.versions(near=keyed_lines).filter(
            "source.line_no IS NOT NULL"
        )
        applied = self.table.newest(ingested_versions).selectExpr(
            "identity", "source AS applied"
        )
        upserts = latest_lines.join(applied, "identity", "left").filter(
            "applied IS NULL OR last.source > applied"
        )
        self.table.apply_batch(
            upserts.select("identity", "last.*").select(keyed_lines.columns)
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "identity.reading_id", *self.VALUES, "source.file_name AS source_file"
        )

    def _identified(self, rows: DataFrame, source: Column) -> DataFrame:
        """Build the ``identity`` merge key from the reading id, or the file name and line number if the id is null."""
        fallback_key = F.when(F.isnull("reading_id"), source.dropFields("received_at"))
        merge_key = F.struct("reading_id", fallback_key.alias("line"))
        return rows.select(
            merge_key.alias("identity"), *self.VALUES, source.alias("source")
        )


class HistoryStore:
    """An incremental table of readings with density, lags and moving averages that always matches a full recompute.

    A batch affects only the junctions it contains. For each, rows from the batch's earliest reading onwards
    are recomputed, using the preceding lookback rows as input to the lags. Earlier rows are not rewritten
    unless a new peak rescales their density.
    """

    # Readings may be duplicated, so rows are keyed by batch id and a serial number within the batch.
    KEY = ("batch_id", "serial")
    SERIES = SeriesSpec(("junction",), ("date_time", "reading_id", *KEY))
    DERIVED = (PEAK, *HISTORY_FEATURES)

    def __init__(self, spark: SparkSession, path: str):
        self.table = BulkKeyedTable(spark, path, list(self.KEY), "xxhash64(junction)")

    @scratch_scope()
    def add(self, readings: DataFrame, batch_id: int) -> None:
        """Add a batch of readings, including late-arriving ones. Skip it if ``batch_id`` was already applied."""
        if self.table.has_batch(batch_id):
            return
        key_columns = (
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.monotonically_increasing_id().alias("serial"),
        )
        batch = materialize(readings.select(*key_columns, *READING_COLUMNS), "batch")
        changes = (
            self._changes(batch)
            if self.table.exists()
            else self._with_history(batch, F.col("vehicles"))
        )
        upserts = changes.select(
            *self.KEY, *READING_COLUMNS, *self.DERIVED, density_ratio().alias(LABEL)
        )
        self.table.apply_batch(upserts, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().select(*READING_COLUMNS, LABEL, *HISTORY_FEATURES)

    def _with_history(self, rows: DataFrame, known_peak: Column) -> DataFrame:
        return with_series_columns(
            rows, self.SERIES, history_columns(), {PEAK: series_max(known_peak)}
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Return the batch's rows and all stored rows whose derived values change as a result."""
        batch_stats = batch.groupBy("junction").agg(
            F.min(self.SERIES.sort_key()).alias("first_new"),
            F.max("vehicles").alias("new_peak"),
        )
        stored = self._versions_at(batch_stats)
        lookback_rows = get_last_n_rows(
            stored.filter("is_earlier"),
            self.SERIES,
            HISTORY_LOOKBACK_ROWS,
            ties_count_once=True,
        )
        derived = F.struct(*self.DERIVED)
        has_stale_peak = F.col("is_earlier") & ~F.greatest(PEAK, "new_peak").eqNullSafe(
            F.col(PEAK)
        )
        existing_rows = self.table.newest(
            lookback_rows.union(stored.filter("NOT is_earlier"))
        ).select(
            *batch.columns,
            "is_earlier",
            derived.alias("old"),
            F.when(has_stale_peak, F.struct(*batch_stats.columns)).alias("outgrown_by"),
        )
        affected = materialize(existing_rows, "neighbours").unionByName(
            batch, allowMissingColumns=True
        )

        recomputed = self._with_history(
            affected.drop("outgrown_by"), F.greatest("vehicles", f"old.{PEAK}")
        )
        is_new_or_changed = F.isnull("old") | (
            ~F.col("is_earlier") & (F.col("old") != derived)
        )

        new_peaks = (
            affected.dropna(subset="outgrown_by").select("outgrown_by.*").distinct()
        )
        stale_peak_rows = self.table.newest(
            self._versions_at(new_peaks).filter("is_earlier")
        )
        rescaled = stale_peak_rows.withColumn(PEAK, F.col("new_peak"))
        return recomputed.filter(is_new_or_changed).unionByName(
            rescaled, allowMissingColumns=True
        )

    def _versions_at(self, batch_stats: DataFrame) -> DataFrame:
        """Return all stored row versions for the given junctions, flagging those before the first new reading.

        A row's sort key never changes, so rows can be filtered before their versions are deduplicated. Other
        buckets are pruned, and other junctions are filtered out before any shuffle.
        """
        batch_stats = materialize(batch_stats, "arrivals")
        stored = lookup_join(
            self.table.versions(near=batch_stats), batch_stats, ["junction"], "inner"
        )
        return stored.withColumn(
            "is_earlier", self.SERIES.sort_key() < F.col("first_new")
        )


def merge_reading_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming files into a stored copy of the readings, one batch at a time."""
    store = ReadingStore(
        spark, join_path(output_dir or scratch_path(spark, "merged"), "readings")
    )
    store.create(read_table(spark, data_dir, "readings"))
    for files in split_into_batches(
        read_table(spark, data_dir, "reading_files"),
        epoch_seconds(F.col("received_at")),
        2,
    ):
        store.merge(files)
    return store.read()


def refresh_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the readings into a history table in batches by ascending id, and return its final state."""
    store = HistoryStore(
        spark, join_path(output_dir or scratch_path(spark, "refreshed"), "history")
    )
    for batch_id, readings in enumerate(
        split_into_batches(read_table(spark, data_dir, "readings"), F.col("reading_id"))
    ):
        store.add(readings, batch_id)
    return store.read()
