"""Tables a job writes for later runs: fitted parameters, scalers, snapshots.

Stored tables live in a folder the caller names, by default a fresh folder under
the session's shared checkpoint folder. Writing a table and reading it back also
cuts the lineage of what follows, so a lost executor recomputes from the stored
files rather than from the raw feeds.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from candela.session import checkpoint_dir, scratch_path


def store_folder(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """``folder`` when given, else a fresh folder for ``name`` under the checkpoint folder."""
    return folder if folder else scratch_path(spark, name)


def kept_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint folder where what ``name`` derives from ``source`` is kept between runs."""
    return f"{checkpoint_dir(spark)}/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def load_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that an earlier run finished writing at ``path``, or None."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.parquet(path) if files.exists(done) else None


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it, and return it read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
