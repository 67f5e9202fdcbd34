"""Binary files that tasks write to and read from shared folders."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark import TaskContext


def attempt_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses; only files named by a committed index count."""
    return f"{folder.rstrip('/')}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def open_output(path: str):
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name, compression=None)  # else the name decides


def open_input(path: str):
    """A seekable file; any file system that Arrow knows by its scheme."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)
