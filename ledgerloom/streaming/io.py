"""Stream sources over the table folders and an exactly-once batch sink.

Sink layout: ``<sink>/batch_id=<n>/attempt=<uuid>/``.  A micro-batch is
written at most once: if a complete attempt (one with ``_SUCCESS``) exists
for the batch id -- because the job stopped after writing but before the
checkpoint recorded the batch -- the replay skips the write.  Nothing is
overwritten or deleted; readers take one complete attempt per batch id.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS, table_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir`` as a file stream, oldest files first.

    A table stored as a folder of part files streams file by file; a table
    stored as one file streams from its folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    fs, p, _ = _fs(spark, path)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _batch_dir(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id:012d}"


def _complete_attempts(spark: SparkSession, sink_dir: str) -> dict[int, str]:
    fs, root, jvm = _fs(spark, sink_dir)
    out: dict[int, str] = {}
    if not fs.exists(root):
        return out
    for b in fs.listStatus(root):
        name = b.getPath().getName()
        if not (b.isDirectory() and name.startswith("batch_id=")):
            continue
        batch = int(name.split("=", 1)[1])
        done = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                      if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if done:
            out[batch] = done[0]
    return out


def batch_written(spark: SparkSession, sink_dir: str, batch_id: int) -> bool:
    fs, _, jvm = _fs(spark, sink_dir)
    d = jvm.org.apache.hadoop.fs.Path(_batch_dir(sink_dir, batch_id))
    if not fs.exists(d):
        return False
    return any(a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
               for a in fs.listStatus(d))


def write_batch_once(df: DataFrame, sink_dir: str, batch_id: int,
                     partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows, tagged with ``batch_id``, unless already written."""
    spark = df.sparkSession
    if batch_written(spark, sink_dir, batch_id):
        return
    w = df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{_batch_dir(sink_dir, batch_id)}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All written micro-batches (one complete attempt each) with their ``batch_id``."""
    paths = [p for _, p in sorted(_complete_attempts(spark, sink_dir).items())]
    full = f"{schema}, batch_id bigint"
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


def run_available(stream_df: DataFrame, process_batch, checkpoint_dir: str,
                  output_mode: str = "append", listen_s: float = 0) -> None:
    """Process everything available now, in micro-batches, then stop; or run for ``listen_s`` seconds.

    Progress is kept in ``checkpoint_dir``: a rerun after a stop resumes
    where the committed batches end.
    """
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
              .option("checkpointLocation", checkpoint_dir))
    if listen_s:
        q = writer.trigger(processingTime="1 second").start()
        q.awaitTermination(listen_s)
        q.stop()
    else:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def latest_batch(spark: SparkSession, sink_dir: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest written micro-batch (optionally older than ``before``), or None."""
    done = {b: p for b, p in _complete_attempts(spark, sink_dir).items() if before is None or b < before}
    if not done:
        return None
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(done[max(done)])


def read_batch(spark: SparkSession, sink_dir: str, batch_id: int, schema: str) -> DataFrame | None:
    path = _complete_attempts(spark, sink_dir).get(batch_id)
    return None if path is None else spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
