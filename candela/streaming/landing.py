"""Incremental landing of raw feed files with Structured Streaming.

Vendors drop new fetch files into a landing folder. A file stream source with
the feed's declared schema picks up each new file exactly once (the stream's
checkpoint records which files are done), and every micro-batch is landed into
the bars table with the same quarantine and versioned upsert as a batch run.
Landing is idempotent, so a micro-batch that is replayed after a failure merges
the same fetches again and leaves the same bars.

Run it continuously with a processing-time trigger, or as a catch-up job with
``availableNow``, which lands every file not yet seen and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candela.sources.feeds import SCHEMAS
from candela.sources.landing import land_domestic_bars, land_global_bars, land_into_table, read_bars_table

FEED_TABLES = {"domestic": "domestic_quotes", "global": "global_quotes"}
FEED_LANDERS = {"domestic": land_domestic_bars, "global": land_global_bars}


def feed_stream(spark: SparkSession, files: str, feed: str = "domestic", base_path: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet fetch files matching ``files`` (a folder or glob)."""
    reader = spark.readStream.schema(SCHEMAS[FEED_TABLES[feed]])
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(files)


def start_landing(spark: SparkSession, files: str, table_dir: str, checkpoint: str, feed: str = "domestic",
                  base_path: str | None = None, available_now: bool = False,
                  interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start landing new fetch files of ``feed`` into the bars table at ``table_dir``.

    ``checkpoint`` must be a folder every executor and the driver can reach; it
    holds the stream's progress, so a restart resumes where the last finished
    micro-batch ended.
    """
    def land_batch(batch: DataFrame, _batch_id: int) -> None:
        land_into_table(batch.sparkSession, batch, table_dir, feed)

    stream = feed_stream(spark, files, feed, base_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(land_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def catch_up(spark: SparkSession, files: str, table_dir: str, checkpoint: str, feed: str = "domestic",
             base_path: str | None = None) -> DataFrame:
    """Land every fetch file not landed yet, wait for it, and return the bars table."""
    query = start_landing(spark, files, table_dir, checkpoint, feed, base_path, available_now=True)
    query.awaitTermination()
    table = read_bars_table(spark, table_dir)
    if table is None:
        table = spark.createDataFrame([], feed_stream(spark, files, feed, base_path).schema).transform(
            FEED_LANDERS[feed])
    return table
