"""Adding computed columns to rows, an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def quoted(name: str):
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that ``names`` would clash with."""
    taken = {n.lower() for n in names}
    return df.select(*[quoted(c) for c in df.columns if c.lower() not in taken])


def compressed(data: bytes) -> bytes:
    """``data`` made smaller than Spark's own compression makes it, for large columns that are shuffled."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    return pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def compress_texts(df: DataFrame, text: str) -> DataFrame:
    """``df`` with the UTF-8 bytes of ``text`` compressed, row by row; nulls stay."""
    return append_columns(df, [text], f"{text} binary", lambda: lambda texts: [
        (None if t is None else compressed(t.encode()),) for t in texts])


def append_columns(df: DataFrame, inputs: list[str], ddl: str,
                   start: Callable[[], Callable[..., list[tuple]]]) -> DataFrame:
    """``df`` with the columns of ``ddl``, replacing any of the same name.

    ``start()`` runs once per task and returns a function that takes one
    Python list per input column and returns one tuple per row.  The other
    columns pass through untouched.
    """
    added = T.StructType.fromDDL(ddl)
    named = [quoted(c).alias(f"_in_{i}") for i, c in enumerate(inputs)]
    kept = without(df, added.names)
    rows = df.select(*[quoted(c) for c in kept.columns], *named)
    schema = T.StructType([*kept.schema.fields, *added.fields])
    new = to_arrow_schema(added)
    width = len(kept.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = compute(*[part.column(width + i).to_pylist() for i in range(len(inputs))])
                values = list(zip(*out, strict=True)) or [()] * len(new)
                arrays = [*part.columns[:width],
                          *[pa.array(v, type=f.type) for v, f in zip(values, new, strict=True)]]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return rows.mapInArrow(run, schema)
