"""File utilities for any Hadoop-compatible file system or object store. Access settings come from the session."""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hailway.session import new_scratch_path

_UNLIMITED_FILE_AGE = f"{2**62}ms"


def file_stream(spark: SparkSession, small_files: bool = False) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch by bytes, or by file count if ``small_files`` is set.

    The file age limit is disabled because Spark would silently skip files over a week older than the newest one.
    """
    rate_limit = (
        {"maxFilesPerTrigger": 200_000}
        if small_files
        else {"maxBytesPerTrigger": 256 * 2**30}
    )
    return spark.readStream.options(maxFileAge=_UNLIMITED_FILE_AGE, **rate_limit)


def read_small_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run a batch or streaming ``read_fn`` with thousands of files per task, regardless of the session's config.

    By default Spark lists each file in a separate task, up to 10,000 tasks, and then reads 32 files per task.
    A source keeps the config of the session that created it, so ``read_fn`` is given a tuned copy of ``spark``.
    """
    tuned_spark = spark.newSession()
    settings = dict(spark.conf.getAll.items() - tuned_spark.conf.getAll.items()) | {
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    for key, value in settings.items():
        # The config can include static, application-level settings, which Spark refuses to set on a session.
        with suppress(AnalysisException):
            tuned_spark.conf.set(key, value)
    view = f"files_{uuid.uuid4().hex}"
    read_fn(tuned_spark).createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the URL-encoded ``path`` and ``modified`` time of each file in a micro-batch.

    The stream must have a single file source. Scans skip zero-byte files, but the source's metadata log lists
    them, so the log is read with a regular distributed JSON scan.
    """
    first = _read_log_offset(spark, checkpoint, batch_id - 1) + 1
    last = _read_log_offset(spark, checkpoint, batch_id)
    # Spark periodically writes a log entry as a .compact file, which also contains all earlier entries.
    patterns = [
        f"{checkpoint}/sources/0/{{{offset},{offset}.compact}}"
        for offset in range(first, last + 1)
    ]
    log_files = [log_file for pattern in patterns for log_file in find(spark, pattern)]
    entries = spark.read.json(log_files, "path STRING, timestamp LONG, batchId LONG")
    return entries.filter(F.col("batchId").between(first, last)).select(
        "path", F.timestamp_millis("timestamp").alias("modified")
    )


def list_files(spark: SparkSession, directory: str, glob_filter: str) -> DataFrame:
    """Return ``path`` and ``modified`` for files under ``directory`` matching ``glob_filter``, without opening them."""
    checkpoint = new_scratch_path(spark)
    options = {
        "maxFileAge": _UNLIMITED_FILE_AGE,
        "recursiveFileLookup": True,
        "pathGlobFilter": glob_filter,
    }
    stream_df = read_small_files(
        spark, lambda session: session.readStream.options(**options).text(directory)
    )
    noop_writer = stream_df.writeStream.foreachBatch(lambda df, batch_id: None).option(
        "checkpointLocation", checkpoint
    )
    noop_writer.trigger(availableNow=True).start().awaitTermination()
    return list_batch_files(spark, checkpoint, 0)


def parquet_layout(spark: SparkSession, file: str) -> str:
    """Return the schema in a Parquet file's footer as a string."""
    file_system, path = _get_filesystem_and_path(spark, file)
    footer = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).readFooter(file_system.getConf(), path)
    return footer.getFileMetaData().getSchema().toString()


def find(
    spark: SparkSession, pattern: str, older_than: timedelta | None = None
) -> list[str]:
    """Return full paths matching a path or glob, oldest first, excluding any modified within ``older_than``."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    matches = [
        (stat.getModificationTime(), stat.getPath().toString())
        for stat in file_system.globStatus(path) or []
    ]
    cutoff_millis = (
        math.inf
        if older_than is None
        else (time.time() - older_than.total_seconds()) * 1000
    )
    return [
        full_path
        for modified_millis, full_path in sorted(matches)
        if modified_millis <= cutoff_millis
    ]


def path_has_data(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches a non-empty file or directory."""
    file_system, path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(path) or []
    return any(
        file_system.getContentSummary(status.getPath()).getLength() > 0
        for status in matches
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory accessible to all executors, and delete only that directory on exit."""
    temp_dir = new_scratch_path(spark)
    file_system, path = _get_filesystem_and_path(spark, temp_dir)
    file_system.mkdirs(path)
    try:
        yield temp_dir
    finally:
        file_system.delete(path, True)


def _read_log_offset(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return the batch's end offset in the file source log, or -1 if the batch doesn't exist."""
    offset_files = find(spark, f"{checkpoint}/offsets/{batch_id}")
    return (
        json.loads(spark.read.text(offset_files).collect()[-1].value)["logOffset"]
        if offset_files
        else -1
    )


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
