"""Helpers for running Python on Arrow batches in Spark tasks, and for reading and writing files from those tasks."""

import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from hailway.llm.arrays import run_starts
from hailway.session import new_scratch_path
from hailway.sources.files import qualify_path

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 512
_contexts_with_package = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, first making this package available on the executors."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def distribute_package(spark: SparkSession) -> None:
    """Make Hailway importable on the executors. This is a no-op if the package was submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    archive_path = f"{new_shared_path(spark)}.zip"
    with created(archive_path) as sink, zipfile.ZipFile(sink, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark.sparkContext.addPyFile(quote(archive_path, safe=":/@"))
    _contexts_with_package.add(spark.sparkContext)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches into slices with about ``target_bytes`` of ``column``, to bound the size of derived arrays."""
    for batch in batches:
        row_bytes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = run_starts((np.cumsum(row_bytes) - row_bytes) // target_bytes)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def new_shared_path(spark: SparkSession) -> str:
    """Return a new path in the shared scratch directory, including the URI scheme that tasks need to open it."""
    return qualify_path(spark, new_scratch_path(spark))


@contextmanager
def created(location: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, even if two task attempts write it concurrently."""
    file_system, path = _resolve_filesystem(location)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as sink:
        yield sink
    file_system.move(temp_path, path)


def open_input_file(location: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on a mounted file system and range reads otherwise."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
