"""Writing job outputs so that readers only ever see complete versions.

Every write goes to a new version folder ``<table>/version=<n>``; Spark's
commit protocol writes ``_SUCCESS`` only after all tasks committed, so a
version without it is ignored.  A rerun writes a new version with the same
rows, and nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def new_version() -> str:
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """The complete version folders of a published table, oldest first."""
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(root)
             if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))]
    return [f"{table_dir.rstrip('/')}/{name}" for name in sorted(names) if name.startswith("version=")]


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest complete version folder of a published table, or None."""
    versions = complete_versions(spark, table_dir)
    return versions[-1] if versions else None


def publish_parquet(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    path = f"{table_dir.rstrip('/')}/version={new_version()}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish_json_lines(docs: DataFrame, table_dir: str, column: str = "doc") -> str:
    """Write one JSON document per line, compressed: the lines repeat their field names.

    ``spark.read.text`` and ``spark.read.json`` decompress the files by their names.
    """
    path = f"{table_dir.rstrip('/')}/version={new_version()}"
    docs.select(column).write.mode("errorifexists").text(path, compression="gzip")
    return path


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    if path is None:
        return None
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.parquet(path)


def publish_and_read(df: DataFrame, table_dir: str) -> DataFrame:
    """Publish ``df`` as the table's next version and return what was written."""
    return df.sparkSession.read.schema(df.schema).parquet(publish_parquet(df, table_dir))


def publish_together(tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], root: str) -> str:
    """Publish several tables as one version of ``root``: readers see all of them or none.

    The version counts only once its own ``_SUCCESS`` exists, which is made
    after the last table is complete.  A function gets the tables written
    before it, so that shared work is done once.
    """
    path = f"{root.rstrip('/')}/version={new_version()}"
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table if isinstance(table, DataFrame) else table(written)
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        written[name] = df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")
    fs, record, _ = _fs(next(iter(written.values())).sparkSession, f"{path}/_SUCCESS")
    fs.create(record, False).close()
    return path


def read_added(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows that all complete versions of ``root`` hold in table ``name``."""
    versions = complete_versions(spark, root)
    return spark.read.schema(schema).parquet(*[f"{v}/{name}" for v in versions]) if versions \
        else spark.createDataFrame([], schema)


def read_together(spark: SparkSession, root: str, schemas: dict[str, str]) -> dict[str, DataFrame]:
    """The tables of the newest version of ``root``, or empty ones before the first."""
    path = latest_version(spark, root)
    return {name: spark.read.schema(schema).parquet(f"{path}/{name}") if path else spark.createDataFrame([], schema)
            for name, schema in schemas.items()}
