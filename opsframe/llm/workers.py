"""Caching across tasks and shared file I/O for Python workers."""

import hashlib
import os
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from typing import Any, TypeVar
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from opsframe.llm.arrays import BLOCK_BYTES

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark sets this variable for its Python workers.
_LOCAL_DIRS_ENV_VAR = "SPARK_LOCAL_DIRS"

Built = TypeVar("Built")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to `BLOCK_BYTES`, unless a limit is already configured.

    Several copies of each batch are held off-heap, and the workers split batches into blocks anyway.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)


def cache_per_worker(
    spark: SparkSession, build: Callable[[Any], Built], source: Any = None
) -> Callable[[], Built]:
    """Return a getter that computes `build(source)` once per worker. `source` must be plain data of fixed size."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["source"])
        return cache["built"]

    return get_or_build


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    system, name = _locate(path)
    return system.open_input_file(name)


def folder_bytes(path: str) -> int:
    """Return the total size in bytes of the files directly inside a directory."""
    system, name = _locate(path)
    return sum(
        info.size
        for info in system.get_file_info(fs.FileSelector(name))
        if info.is_file
    )


def atomic_write(path: str) -> AbstractContextManager[pa.NativeFile]:
    """Write a file atomically, so that a task can safely fail or run twice."""
    return _write_and_rename(*_locate(path))


@contextmanager
def _write_and_rename(system: fs.FileSystem, name: str) -> Iterator[pa.NativeFile]:
    system.create_dir(name.rpartition("/")[0])
    temp_path = f"{name}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, name)


def save_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays as a single row in an uncompressed Arrow file."""
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(a)], a)
            for name, a in arrays.items()
        }
    )
    with atomic_write(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)


def map_arrays(path: str, is_shared: bool = False) -> dict[str, np.ndarray]:
    """Memory-map arrays written by `save_arrays`, without keeping a file descriptor open.

    All workers on a host share the pages of a locally mounted file. A remote file is downloaded first: once per
    executor if `is_shared` is set, and otherwise to a temporary file that is freed with the mapping.
    """
    system, name = _locate(path)
    if isinstance(system, fs.LocalFileSystem):
        buffer = _mapped(name)
    elif is_shared and _LOCAL_DIRS_ENV_VAR in os.environ:
        buffer = _mapped(_cache_on_executor(path))
    else:
        with system.open_input_file(
            name
        ) as remote, tempfile.NamedTemporaryFile() as local:
            shutil.copyfileobj(remote, local)
            local.flush()
            buffer = _mapped(local.name)
    batch = pa.ipc.open_file(buffer).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _mapped(name: str) -> pa.Buffer:
    with pa.memory_map(name) as mapped:
        return mapped.read_buffer()


def _cache_on_executor(path: str) -> str:
    """Cache a remote file in the executor's spill directory and return its path. Spark removes it on executor exit."""
    system, name = _locate(path)
    info = system.get_file_info(name)
    cache_key = hashlib.sha256(
        f"{path} {info.size} {info.mtime_ns}".encode()
    ).hexdigest()
    cache_path = Path(
        os.environ[_LOCAL_DIRS_ENV_VAR].split(",")[0], "mapped-arrays", cache_key
    )
    if not cache_path.exists():
        with system.open_input_file(name) as remote, _write_and_rename(
            fs.LocalFileSystem(), str(cache_path)
        ) as local:
            shutil.copyfileobj(remote, local)
    return str(cache_path)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to (filesystem, path). Local paths are not percent-encoded; s3a/s3n map to s3."""
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), str(Path(path.removeprefix("file:")).absolute())
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
