import math
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.streaming import jobs as streams

from .compare import spark_rows
from .conftest import sf_dir

STATIC = ("users", "payments")


def staged(spark, src, streamed, chunks=3, keep=None):
    """A folder with the static tables copied and each streamed table split into
    ``chunks`` files, written one after another so that file order is row order.
    Only the first ``keep`` chunks are written (all when None); returns a function
    writing the rest."""
    dst = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    parts = {}
    for name in streamed:
        df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_pos", F.monotonically_increasing_id())
        n = df.count()
        df = df.withColumn("_chunk", F.floor(F.col("_pos") * chunks / F.lit(max(n, 1))))
        parts[name] = df

    def write(lo, hi):
        for i in range(lo, hi):
            for name, df in parts.items():
                chunk = df.where(F.col("_chunk") == i).orderBy("_pos").drop("_pos", "_chunk")
                chunk.coalesce(1).write.mode("append").parquet(f"{dst}/{name}.parquet")

    write(0, keep if keep is not None else chunks)
    return dst, (lambda: write(keep, chunks))


def same(a, b):
    return spark_rows(a) == spark_rows(b)


def test_request_metrics_stream_equals_batch(spark):
    base = sf_dir()
    assert same(streams.request_metrics_stream(spark, base), jobs.request_counts(spark, base))


def test_request_metrics_stream_restart(spark):
    src = sf_dir("sf0.001")
    dst, rest = staged(spark, src, ["request_log"], chunks=4, keep=2)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.request_metrics_stream(spark, dst, run, max_files_per_trigger=1)
    rest()
    got = streams.request_metrics_stream(spark, dst, run, max_files_per_trigger=1)
    assert same(got, jobs.request_counts(spark, src))


def _rates_close(a, b):
    ra, rb = dict((r.t, r.value) for r in a.collect()), dict((r.t, r.value) for r in b.collect())
    return ra.keys() == rb.keys() and all(math.isclose(ra[k], rb[k], rel_tol=1e-9) for k in ra)


def test_error_rate_stream_equals_batch(spark):
    base = sf_dir("sf0.001")
    assert _rates_close(streams.error_rate_stream(spark, base), jobs.http_error_rate(spark, base))
    dst, rest = staged(spark, base, ["metric_samples"], chunks=4, keep=2)
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    streams.error_rate_stream(spark, dst, run, max_files_per_trigger=1)
    rest()
    assert _rates_close(streams.error_rate_stream(spark, dst, run, max_files_per_trigger=1),
                        jobs.http_error_rate(spark, base))
