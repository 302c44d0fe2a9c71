"""Spark session defaults and shared scratch storage for intermediate results."""

import os
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SCRATCH_DIR_ENV_VAR = "HAILWAY_SCRATCH_DIR"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Weather files are tiny. The default 4 MB open cost would create one task and output file per 32 input files.
    "spark.sql.files.openCostInBytes": "256k",
    # Likewise, file listing would otherwise launch one task per landed file, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    # Sketches cover a few hundred zones or days at a time; above this many keys Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one class loader and a larger cache, micro-batches and iterations reuse each other's compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Maps each overridden (session, setting) to its original value followed by its active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. Results don't depend on the defaults."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("hailway")
        .config(map=merged_settings)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, setting: str, value: int | str) -> Iterator[None]:
    """Override a tuning setting within a ``with`` block. The override is visible to all threads using the session.

    Blocks in different threads may overlap; the last one to exit restores the original value.
    """
    with _overrides_lock:
        previous_value = spark.conf.get(setting, None)
        spark.conf.set(setting, str(value))
        value_stack = _overrides.setdefault((spark, setting), [previous_value])
        value_stack.append(str(value))
    try:
        yield
    finally:
        with _overrides_lock:
            del value_stack[value_stack.index(str(value), 1)]
            if len(value_stack) == 1:
                del _overrides[spark, setting]
            if value_stack[-1] is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, value_stack[-1])


def new_scratch_path(spark: SparkSession) -> str:
    """A new path inside the folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a session that runs on one machine may leave the setting out. It then uses the folder that the variable
    HAILWAY_SCRATCH_DIR names, or one in its warehouse.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = (
            os.environ.get(SCRATCH_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/scratch"
        )
    return f"{scratch_dir.rstrip('/')}/hailway-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read it back to avoid recomputation.

    The result has no lineage, survives executor loss and gives the planner accurate size statistics.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
