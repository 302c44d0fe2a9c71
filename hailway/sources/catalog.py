"""DDL helpers for registering Parquet directories as external tables in the Spark catalog."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# The values of a table's partition columns, as strings.
Partition = tuple[str, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class ExternalTable:
    """An external table in the catalog. Altering or dropping it never modifies data files."""

    spark: SparkSession
    identifier: str
    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def fits(self, df: DataFrame) -> bool:
        """Return whether the table has the columns and types of ``df`` and is partitioned by ``partition_by``."""
        # DESCRIBE lists all columns, then repeats the partition columns under headers that start with #.
        describe_rows = self.spark.sql(f"DESCRIBE {self.identifier}").collect()
        table_columns = [
            (row.col_name, row.data_type)
            for row in describe_rows
            if not row.col_name.startswith("#")
        ]
        partition_columns = [
            (name, dtype) for name, dtype in df.dtypes if name in self.partition_by
        ]
        return sorted(table_columns) == sorted(df.dtypes + partition_columns)

    def partitions(self) -> set[Partition]:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {parse_partition(row.partition.split("/")) for row in partition_rows}

    def create(self, df: DataFrame, location: str) -> None:
        """Create the table with the schema of ``df`` unless it exists. No partitions are registered initially."""
        columns = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {sql_literal(location)}"
        )

    def point_to(self, location: str) -> None:
        self._alter(f"SET LOCATION {sql_literal(location)}")

    def rename_to(self, target: "ExternalTable") -> None:
        self._alter(f"RENAME TO {target.identifier}")

    def add_partitions(self, locations: Mapping[Partition, str]) -> None:
        if clauses := [
            f"{self._spec(partition)} LOCATION {sql_literal(path)}"
            for partition, path in locations.items()
        ]:
            self._alter(f"ADD {' '.join(clauses)}")

    def point_partition_to(self, partition: Partition, location: str) -> None:
        self._alter(f"{self._spec(partition)} SET LOCATION {sql_literal(location)}")

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        if specs := ", ".join(map(self._spec, partitions)):
            self._alter(f"DROP {specs}")

    def drop(self) -> None:
        """Drop the table from the catalog if it exists."""
        if self.exists():
            self._require_external()
            self.spark.sql(f"DROP TABLE {self.identifier}")

    def _alter(self, clause: str) -> None:
        self._require_external()
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _require_external(self) -> None:
        # Dropping a managed table or its partitions would also delete the data files.
        if self.spark.catalog.getTable(self.identifier).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.identifier} isn't an external table and is left alone"
            )

    def _spec(self, partition: Partition) -> str:
        values = [
            "NULL" if value == _NULL_PARTITION_VALUE else sql_literal(value)
            for value in partition
        ]
        return f"PARTITION ({', '.join(f'{column} = {value}' for column, value in zip(self.partition_by, values))})"


def parse_partition(dir_names: Iterable[str]) -> Partition:
    """Parse partition values from Hive-style directory names such as ``month=2026-01-01``."""
    return tuple(unquote(name.partition("=")[2]) for name in dir_names)


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
