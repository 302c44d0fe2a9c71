"""Parquet tables in Spark's catalog, updated by writing new files and then swapping them in."""

import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from hailway.schemas import SchemaError
from hailway.session import overridden, new_scratch_path
from hailway.sources import files
from hailway.sources.catalog import (
    ExternalTable,
    Partition,
    parse_partition,
    sql_literal,
)

_INCOMING, _OUTGOING = "__incoming", "__outgoing"

# By default a task sorts all its rows by partition, even if there is only one. Concurrent writers avoid the sort by
# keeping a file open per partition; Spark only sorts the remaining rows once this limit is reached.
_OPEN_FILES_PER_TASK = 32


class MissingTableError(LookupError):
    """Raised when a required table doesn't exist."""


class Lake:
    """A catalog database whose tables are stored under one root location.

    Spark's built-in overwrite deletes the old files before writing the new ones. Here every write goes to a new
    directory, and the catalog is updated only after the write completes. A failed job therefore leaves the
    existing data readable, and a job can read the table it overwrites.

    A partitioned table is replaced by fully registering a staging table and swapping it in by rename, so readers
    see either all old rows or all new ones. ``exchange_partitions`` does the same for a subset of partitions.
    ``replace_partitions`` swaps partitions one at a time, so unchanged partitions add no cost.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = "hailway"
    ) -> None:
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.database = database
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_literal(self.location)}"
        )
        catalog_location = files.qualify_path(
            spark, unquote(spark.catalog.getDatabase(database).locationUri)
        )
        if catalog_location != self.location:
            raise ValueError(
                f"database {database} lies at {catalog_location}; name another one for {self.location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark), f"hailway_{uuid.uuid4().hex}")

    def identifier(self, table: str) -> str:
        """Return the quoted, database-qualified SQL identifier of ``table``."""
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self._stored(table) is not None

    def read(self, table: str) -> DataFrame:
        """Refresh and read a table or view. Partition columns come last."""
        entry = self._stored(table)
        if entry is None:
            raise MissingTableError(
                f"table {table} doesn't exist in database {self.database}"
            )
        self.spark.catalog.refreshTable(entry.identifier)
        return self.spark.table(entry.identifier)

    def partitions(self, table: str) -> set[Partition]:
        """Return the table's partitions, or an empty set if the table doesn't exist."""
        entry = self._stored(table)
        return entry.partitions() if entry else set()

    def data_folders(self, table: str) -> set[str]:
        """Return the directories that contain the table's data files."""
        directories = {
            posixpath.dirname(file) for file in self.read(table).inputFiles()
        }
        return {
            files.qualify_path(self.spark, unquote(directory))
            for directory in directories
        }

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``table`` with ``df``, regardless of its previous schema or partitioning, and read it back."""
        self._switch(table, df, partition_by, self._write(table, df, partition_by))
        return self.read(table).select(df.columns)

    def split(
        self,
        df: DataFrame,
        destination: Column,
        table_columns: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in a single pass over ``df``.

        ``table_columns`` maps each table to its columns, and ``destination`` gives each row's target table.
        """
        output_dir = self._write(
            "-".join(table_columns),
            df.withColumn("destination", destination),
            ["destination"],
        )
        for table, columns in table_columns.items():
            self._switch(
                table, df.select(*columns), (), f"{output_dir}/destination={table}"
            )

    def exchange_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions_to_drop: Iterable[Partition] = (),
    ) -> None:
        """Add or overwrite the partitions in ``df`` and drop any others in ``partitions_to_drop``, in a single swap.

        The remaining partitions keep their files. The table is created if it doesn't exist.
        """
        data_dirs = (
            self.data_folders(table)
            if self._fitting_entry(table, df, partition_by).exists()
            else ()
        )
        retained_partitions = {
            _parse_partition_path(path, partition_by): path for path in data_dirs
        }
        for partition in partitions_to_drop:
            retained_partitions.pop(partition, None)
        self._switch(
            table,
            df,
            partition_by,
            self._write(table, df, partition_by),
            retained_partitions,
        )

    def add_partitions(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Add the partitions in ``df``, creating the table if it doesn't exist.

        Existing partitions are left unchanged, so the call is idempotent.
        """
        entry = self._fitting_entry(table, df, partition_by)
        existing = entry.partitions() if entry.exists() else set()
        output_dir = self._write(table, df, partition_by)
        entry.create(df, output_dir)
        written = _list_partition_paths(entry, output_dir)
        entry.add_partitions(
            {
                partition: path
                for partition, path in written.items()
                if partition not in existing
            }
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        covering: Iterable[Partition] = (),
        write_id: str | None = None,
    ) -> None:
        """Add or overwrite the partitions in ``df``, creating the table if it doesn't exist.

        Partitions listed in ``covering`` are dropped if ``df`` has no rows for them. A retry with the same
        ``write_id`` reuses the earlier call's files, if they are complete, and only finishes the swap. This makes
        the write idempotent even if ``df`` is derived from the table itself.
        """
        entry = self._fitting_entry(table, df, partition_by)
        previous_writes = (
            self.complete_writes(f"{table}/{write_id}-*") if write_id else []
        )
        output_dir = (
            previous_writes[0]
            if previous_writes
            else self._write(table, df, partition_by, write_id)
        )
        entry.create(df, output_dir)
        _swap_partitions(entry, output_dir, covering)

    def drop(self, table: str) -> None:
        """Drop ``table`` from the catalog if it exists, without deleting its data files."""
        self._entry(table + _OUTGOING).drop()
        self._entry(table).drop()

    def create_view(self, view: str, table: str, columns: Sequence[str]) -> None:
        """Create or replace a view over the given columns of ``table``."""
        select_list = ", ".join(f"`{column}`" for column in columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier(view)} AS SELECT {select_list} FROM {self.identifier(table)}"
        )

    def complete_writes(
        self, pattern: str, older_than: timedelta | None = None
    ) -> list[str]:
        """Return the directories of completed writes that match a glob such as ``weather/*``, oldest first."""
        markers = files.find(
            self.spark, f"{self.location}/{pattern}/_SUCCESS", older_than
        )
        return [posixpath.dirname(marker) for marker in markers]

    def _entry(self, table: str, partition_by: Sequence[str] = ()) -> ExternalTable:
        return ExternalTable(self.spark, self.identifier(table), partition_by)

    def _fitting_entry(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> ExternalTable:
        entry = self._stored(table, partition_by)
        if entry and not entry.fits(df):
            raise SchemaError(
                f"the rows don't have the columns and partitioning of table {table}"
            )
        return entry or self._entry(table, partition_by)

    def _stored(
        self, table: str, partition_by: Sequence[str] = ()
    ) -> ExternalTable | None:
        """Look up the table's catalog entry, falling back to its backup if a swap failed between its two renames."""
        entries = (
            self._entry(name, partition_by) for name in (table, table + _OUTGOING)
        )
        return next((entry for entry in entries if entry.exists()), None)

    def _switch(
        self,
        table: str,
        schema_df: DataFrame,
        partition_by: Sequence[str],
        output_dir: str,
        retained_partitions: Mapping[Partition, str] | None = None,
    ) -> None:
        """Update the catalog so that the table consists of ``output_dir`` and ``retained_partitions``."""
        target = self._entry(table, partition_by)
        existing = self._stored(table, partition_by)
        if existing == target and not partition_by and target.fits(schema_df):
            target.point_to(output_dir)
            return
        if existing is None and not partition_by:
            target.create(schema_df, output_dir)
            return
        staging, backup = (
            self._entry(table + suffix, partition_by)
            for suffix in (_INCOMING, _OUTGOING)
        )
        staging.drop()
        staging.create(schema_df, output_dir)
        if partition_by:
            staging.add_partitions(
                {
                    **(retained_partitions or {}),
                    **_list_partition_paths(staging, output_dir),
                }
            )
        if existing == target:
            backup.drop()
            target.rename_to(backup)
        try:
            staging.rename_to(target)
        except Exception:
            if existing and not target.exists():
                backup.rename_to(target)
            raise
        if existing:
            backup.drop()

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str],
        write_id: str | None = None,
    ) -> str:
        output_dir = f"{self.location}/{table}/{write_id or 'write'}-{uuid.uuid4().hex}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        with overridden(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            _OPEN_FILES_PER_TASK,
        ):
            writer.partitionBy(*partition_by).parquet(output_dir, compression="zstd")
        return output_dir


def _swap_partitions(
    entry: ExternalTable, output_dir: str, covering: Iterable[Partition]
) -> None:
    written = _list_partition_paths(entry, output_dir)
    existing = entry.partitions()
    entry.add_partitions(
        {partition: written[partition] for partition in written.keys() - existing}
    )
    for partition in written.keys() & existing:
        entry.point_partition_to(partition, written[partition])
    entry.drop_partitions(existing.intersection(covering) - written.keys())


def _list_partition_paths(
    entry: ExternalTable, output_dir: str
) -> dict[Partition, str]:
    paths = files.find(entry.spark, output_dir + "/*=*" * len(entry.partition_by))
    return {_parse_partition_path(path, entry.partition_by): path for path in paths}


def _parse_partition_path(path: str, partition_by: Sequence[str]) -> Partition:
    return parse_partition(path.split("/")[-len(partition_by) :])
