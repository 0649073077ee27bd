"""Shared streaming utilities: file sources, exactly-once batch writes and table replay."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from roadpulse.operators.batches import split_into_batches
from roadpulse.session import SMALL_FILES_CONF, session_defaults
from roadpulse.sources.folders import join_path
from roadpulse.sources.outputs import KeyedTable, OutputTable
from roadpulse.sources.scratch import scratch_path, scratch_scope
from roadpulse.sources.tables import SCHEMAS, read_table

# By default Spark ignores files over a week older than the newest it has seen. Process all files regardless of age.
_UNLIMITED_FILE_AGE = "36500d"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class StreamSite:
    """Directories and trigger settings for a streaming job.

    New files for each input table land in ``inbox_dir/<table>``. ``output_dir`` holds the job's tables and
    checkpoint, so jobs may share an inbox but not an output directory.

    With an ``interval`` such as "1 minute", the job runs on a processing-time trigger. Without one, it processes
    all available data and stops. In both cases a restart resumes from the checkpoint.
    """

    spark: SparkSession
    inbox_dir: str
    output_dir: str
    interval: str | None = None
    files_per_batch: int = 10_000

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> StreamSite:
        return cls(spark, scratch_path(spark, "inbox"), scratch_path(spark, "stream"))

    def inbox(self, table_name: str) -> str:
        return join_path(self.inbox_dir, table_name)

    def reader(self) -> DataStreamReader:
        return self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table's Parquet files as a stream, using its declared schema."""
        return self.reader().schema(SCHEMAS[table_name]).parquet(self.inbox(table_name))

    def table(self, name: str) -> OutputTable:
        return OutputTable(self.spark, join_path(self.output_dir, name))

    def keyed_table(
        self, name: str, key: list[str], bucket_by: str = "0"
    ) -> KeyedTable:
        return KeyedTable(self.spark, join_path(self.output_dir, name), key, bucket_by)

    def start(
        self, stream_df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch's new or updated rows and its batch id."""

        @scratch_scope()
        def handle_batch(rows: DataFrame, batch_id: int) -> None:
            batch_handler(rows, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(handle_batch)
            .trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", join_path(self.output_dir, "checkpoint")
        ).start()

    def start_writing(
        self,
        stream_df: DataFrame,
        table: OutputTable,
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StreamingQuery:
        """Start a query that applies ``transform`` to each micro-batch and writes it to ``table`` exactly once."""

        def write_batch(rows: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # The job stopped between the write and the checkpoint. Run the batch to a noop sink to rebuild state.
                rows.write.format("noop").mode("append").save()
            else:
                table.apply_batch(transform(rows), batch_id)

        return self.start(stream_df, write_batch)

    def run(self, start_query: Callable[[StreamSite], StreamingQuery]) -> None:
        """Start a query with these settings and block until it terminates."""
        # Limit listing parallelism: by default Spark lists each file in its own task, which is slower than loading it.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism
        }
        with session_defaults(self.spark, listing_conf | SMALL_FILES_CONF):
            start_query(self).awaitTermination()


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


def replay(
    spark: SparkSession,
    data_dir: str,
    arrival_order: Mapping[str, Column],
    start_query: Callable[[StreamSite], StreamingQuery],
    write_input: Callable[[DataFrame, str], None] = _append_parquet,
) -> StreamSite:
    """Backfill a streaming job from stored tables and return the scratch :class:`StreamSite` holding its output.

    Each table is written to the inbox in batches ordered by its ``arrival_order`` column. The query is started and
    run to completion for each batch, so every batch after the first is a restart from the checkpoint.
    """
    site = StreamSite.in_scratch(spark)
    batches = [
        split_into_batches(read_table(spark, data_dir, name), column)
        for name, column in arrival_order.items()
    ]
    for batch_dfs in zip(*batches):
        for name, batch_df in zip(arrival_order, batch_dfs):
            write_input(batch_df, site.inbox(name))
        site.run(start_query)
    return site
