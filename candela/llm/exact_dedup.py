"""Exact deduplication of texts with a stateful stream.

A streaming aggregation keyed by the text's digest is the memory of everything
seen so far: per digest it holds the row to keep (its id and where its text lies)
and how many rows came. The state has no expiry and lives on disk (RocksDB, backed
up to the stream's checkpoint), so a later run with the same checkpoint reads only
new files. Rows are summed up in each task before they are shuffled, so a text that
makes up a third of the corpus sends one row per task.

A digest only proposes. Rows that share one are compared with the kept row's whole
text, and any that differ are grouped by the text itself.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.tables import stored
from candela.session import scratch_path

# State on disk; without preallocated files, as a small state is spread over many stores.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# The kept row's text is copied once for so many rows that are compared with it.
_ROWS_PER_COPY = 1000


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _rows(source: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = normalised(F.col(text_col))
    return source.select(F.col(id_col).alias("doc_id"), text.alias("text"), digest(text).alias("digest"),
                         F.struct(F.col("_metadata.file_path").alias("file"),
                                  F.col("_metadata.row_index").alias("row")).alias("locator"))


def remember(spark: SparkSession, path: str, schema: T.StructType, checkpoint: str, id_col: str = "doc_id",
             text_col: str = "text", digest: Callable[[Column], Column] = sha256,
             files_per_batch: int | None = None) -> DataFrame:
    """Stream every Parquet file at ``path`` not seen yet into the keyed state; return the state as a table.

    One row per digest: digest, keep (struct of doc_id and locator, the largest) and rows.
    """
    reader = spark.readStream.schema(schema).option("basePath", os.path.dirname(path.rstrip("/")))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A stream takes a plain path for a folder; as a pattern, it may also be a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    rows = _rows(reader.parquet(pattern), id_col, text_col, digest)
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keep"),
                                        F.count(F.lit(1)).alias("rows"))
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        query = (groups.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = spark.read.format("statestore").load(checkpoint)
    keep, count = (f.name for f in state.schema["value"].dataType.fields)
    return state.select(F.col("key.digest").alias("digest"), F.col("value")[keep].alias("keep"),
                        F.col("value")[count].alias("rows"))


def exact_dedup(spark: SparkSession, path: str, schema: T.StructType, checkpoint: str | None = None,
                id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> DataFrame:
    """Group the rows of the Parquet table at ``path`` by equal text; the largest id of each group stays.

    Texts are equal when identical after :func:`normalised`. One row per input row:
    doc_id, keep_id, group_size, kept, text_digest. Of rows that repeat an id with
    the same text one stays; null ids sort below all others. Other columns of the
    table are not read. An empty table gives no rows.
    """
    columns = "doc_id, keep_id, group_size, kept, text_digest"
    state = remember(spark, path, schema, checkpoint or scratch_path(spark, "seen-texts"), id_col, text_col, digest,
                     files_per_batch)
    rows = _rows(spark.read.schema(schema).parquet(path), id_col, text_col, digest)
    found = rows.join(state.withColumnRenamed("rows", "group_size"), "digest")
    is_kept = F.col("locator") == F.col("keep.locator")

    # Texts travel once, to meet the state; those that share a digest are then compared whole.
    shared = F.col("group_size") > 1
    found = stored(found.select("doc_id", "keep", "locator", "group_size", "digest",
                                F.when(shared, F.col("text")).alias("text")), "found")
    # The kept text is copied for large groups, so that no task gets a group whole.
    copies = F.ceil(F.col("group_size") / _ROWS_PER_COPY).cast("int")
    kept = found.where(shared & is_kept).select(
        "digest", F.col("text").alias("kept_text"), F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"))
    compared = found.where(shared).withColumn("copy", F.pmod(F.xxhash64("locator"), copies).cast("int")).join(
        kept, ["digest", "copy"])
    plain = ["doc_id", "keep", "locator", "group_size", "digest"]
    checked = stored(found.where(~shared).select(*plain, F.lit(True).alias("same")).unionByName(
        compared.select(*plain, (F.col("text") == F.col("kept_text")).alias("same"))), "compared")
    result = checked.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", is_kept.alias("kept"),
                            F.col("digest").alias("text_digest"), "same")
    if checked.where("not same").isEmpty():
        return result.drop("same")

    # Different texts under one digest: these few groups are formed again by the text itself.
    clashing = checked.where("not same").select("digest").distinct()
    again = rows.join(clashing, "digest", "left_semi")
    by_text = again.groupBy("text").agg(F.max(F.struct("doc_id", "locator")).alias("keep"),
                                        F.count(F.lit(1)).alias("group_size"))
    regrouped = again.join(by_text, "text").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", is_kept.alias("kept"),
        F.col("digest").alias("text_digest"))
    rest = result.join(clashing.withColumnRenamed("digest", "text_digest"), "text_digest", "left_anti")
    return rest.drop("same").select(*columns.split(", ")).unionByName(regrouped)
