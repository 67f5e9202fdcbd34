"""Cutting lineage at reused, expensive intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from ..session import checkpoint_root, run_folder

# Folders that ``stored`` made in this process and that still exist.
_folders: list[str] = []


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    Used where rows decoded by a Python helper feed several branches of a
    plan: without it every branch would decode again, and a ranking over
    them could see two different samplings of the same exchange.  The
    checkpoint is a reliable one (written to ``spark.checkpoint.dir``), so
    it survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{checkpoint_root(df.sparkSession)}/ledgerloom/checkpoints")
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage as a checkpoint does, but the optimiser then knows the
    table's real size, which loops need: estimates multiply with every join.
    """
    path = run_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    _folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(build: Callable[[], DataFrame]) -> DataFrame:
    """``stored(build())``; then what ``build`` itself stored on the way is deleted.

    For steps with large intermediate tables.  ``build`` must not hand any of
    its tables to others, since they are gone afterwards.
    """
    return stored_in_turn(None, [lambda _: build()])


def stored_in_turn(df: DataFrame | None, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """``df`` after all steps.  Each result is stored, and then all that was stored for it is deleted."""
    before = set(_folders)
    for step in steps:
        df = stored(step(df))
        jvm = df.sparkSession.sparkContext._jvm
        conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
        for folder in [f for f in _folders[:-1] if f not in before]:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
            _folders.remove(folder)
        jvm.System.gc()  # Spark deletes shuffle files once nothing refers to them
    return df
