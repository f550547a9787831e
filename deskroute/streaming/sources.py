"""Tables read as streams of files, and idempotent micro-batch commits into a table store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from deskroute.sources.store import TableStore
from deskroute.sources.tables import table_path

# What a micro-batch reads. Each one also reads what earlier ones left and starts a number of jobs, so a backlog
# of many small files is taken in few batches that keep all tasks busy.
BATCH_BYTES = 1 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files: int | None = 1, max_bytes: int | None = None) -> DataFrame:
    """Parquet files under `path` read as a stream under `schema`, oldest first, `max_files` per micro-batch
    or, if given, about `max_bytes` of them. A single file is read through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    elif max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType,
                 max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table read as a stream in micro-batches of about `max_bytes`, however many files hold it."""
    return stream_files(spark, table_path(root, name), schema, max_bytes=max_bytes)


def committed_batch(store: TableStore, query: str) -> int:
    """The last micro-batch id of `query` that the store has published; -1 when none."""
    return int(store.meta().get(f"batch:{query}", -1))


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Run `handler(batch_df, batch_id)` over everything available now, then stop.

    The checkpoint records which input files each batch read, so a restarted run replays only
    the unfinished batch; handlers commit with their batch id and skip a batch already
    published, which makes that replay harmless.
    """
    q = (stream.writeStream.queryName(name).foreachBatch(handler)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
