"""JDBC access to tables in a relational warehouse."""

import logging
import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailway.session import materialize

SCRATCH_URL_SETTING = "spark.hailway.scratchWarehouseUrl"

# Indexed JDBC partition column added to every written table. Small blocks of consecutive rows are hashed into
# slices, so the slices are evenly sized regardless of data skew.
SLICE_COLUMN = "load_slice"
_SLICES, _STRETCH_BITS = 1024, 7

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when the row count in the warehouse doesn't match the number of rows sent."""


@dataclass(frozen=True)
class Warehouse:
    """A database with transactional DDL, such as PostgreSQL. ``properties`` holds the caller's credentials.

    Spark commits each partition separately, so a failed job leaves a partial write and a retried task can insert
    duplicates. Each write therefore goes to its own staging table, where the row count is verified, and is then
    published to the target table in a single transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    rows_per_insert: int = 10_000

    def __post_init__(self) -> None:
        if (
            not self.spark._jvm.java.time.ZoneId.systemDefault()
            .getRules()
            .isFixedOffset()
        ):
            log.warning(
                "JDBC shifts times around this machine's clock changes; run Spark with -Duser.timezone=UTC"
            )

    @classmethod
    def from_environment(cls, spark: SparkSession) -> "Warehouse":
        """Configure a warehouse from HAILWAY_JDBC_URL, with at most HAILWAY_JDBC_CONNECTIONS connections.

        Any other HAILWAY_JDBC_<NAME> environment variable, such as USER, becomes a connection property.
        """
        prefix = "HAILWAY_JDBC_"
        names = [name for name in os.environ if name.startswith(prefix)]
        settings = {
            name.removeprefix(prefix).lower(): os.environ[name] for name in names
        }
        if "url" not in settings:
            raise KeyError(f"set {prefix}URL to the JDBC address of the warehouse")
        url = settings.pop("url")
        max_connections = int(settings.pop("connections", cls.max_connections))
        return cls(spark, url, settings, max_connections)

    def read(self, table: str, prefer_timestamp_ntz: bool = False) -> DataFrame:
        """Read ``table``, split evenly across parallel connections if it was written by this class.

        ``prefer_timestamp_ntz`` reads timestamps as TIMESTAMP_NTZ, the type used to write trip times.
        """
        reader = self.spark.read.options(
            preferTimestampNTZ=prefer_timestamp_ntz, fetchsize=self.rows_per_insert
        )
        if (
            SLICE_COLUMN
            in reader.jdbc(self.url, table, properties=dict(self.properties)).columns
        ):
            reader = reader.options(
                partitionColumn=SLICE_COLUMN,
                lowerBound=0,
                upperBound=_SLICES,
                numPartitions=self.max_connections,
            )
        return reader.jdbc(self.url, table, properties=dict(self.properties)).drop(
            SLICE_COLUMN
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite ``table`` with ``df``. The existing data is preserved on failure."""
        with self._staged(table, df) as staging_table, self._transaction() as txn:
            txn.execute(_index(staging_table, "slices", [SLICE_COLUMN]))
            txn.drop_table(table)
            txn.execute(self._rename(staging_table, table))

    def append(self, table: str, df: DataFrame, batch_key: Mapping[str, int]) -> None:
        """Append ``df`` to ``table``, creating the table if it doesn't exist.

        The ``batch_key`` columns are stored with each row and act as an idempotency key: appending again with the
        same values replaces the earlier rows.
        """
        keyed_df = df.withColumns(
            {name: F.lit(value).cast("long") for name, value in batch_key.items()}
        )
        with self._staged(table, keyed_df) as staging_table, self._transaction() as txn:
            if txn.has_table(table):
                batch_predicate = " AND ".join(
                    f'"{name}" = {int(value)}' for name, value in batch_key.items()
                )
                columns = _column_list([*keyed_df.columns, SLICE_COLUMN])
                txn.execute(f"DELETE FROM {table} WHERE {batch_predicate}")
                txn.execute(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
                )
            else:
                txn.execute(_index(staging_table, "slices", [SLICE_COLUMN]))
                txn.execute(_index(staging_table, "delivery", batch_key))
                txn.execute(self._rename(staging_table, table))

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table and yield its name. The table is dropped on exit unless renamed."""
        # Materialize first so that the connection limit restricts only the write's parallelism, not the computation's.
        block_id = F.shiftright(F.monotonically_increasing_id(), _STRETCH_BITS)
        sliced_df = materialize(
            df.withColumn(
                SLICE_COLUMN, F.pmod(F.xxhash64(block_id), F.lit(_SLICES)).cast("int")
            )
        )
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        try:
            self._send(sliced_df, staging_table)
            yield staging_table
        finally:
            with self._transaction() as txn:
                txn.drop_table(staging_table)

    def _send(self, df: DataFrame, staging_table: str, max_attempts: int = 2) -> None:
        writer = df.write.options(
            numPartitions=self.max_connections, batchsize=self.rows_per_insert
        )
        expected_count = df.count()
        for _ in range(max_attempts):
            writer.jdbc(self.url, staging_table, "overwrite", dict(self.properties))
            with self._transaction() as txn:
                actual_count = txn.count_rows(staging_table)
            if actual_count == expected_count:
                return
        raise ReconciliationError(
            f"{expected_count} rows were sent to {staging_table}, but {actual_count} arrived"
        )

    def _rename(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {_unqualified_table_name(new_name)}"
        return f"ALTER TABLE {old_name} RENAME TO {_unqualified_table_name(new_name)}"

    @contextmanager
    def _transaction(self) -> Iterator["_Transaction"]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        try:
            connection.setAutoCommit(False)
            yield _Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a warehouse for test runs, using the empty database at ``spark.hailway.scratchWarehouseUrl`` if set.

    Otherwise an in-memory Derby database is created and then dropped on exit. It is embedded in this JVM, so it
    only works for sessions whose executors run in the same process.
    """
    if url := spark.conf.get(SCRATCH_URL_SETTING, None):
        yield Warehouse(spark, url)
        return
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:warehouse_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Warehouse(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


class _Transaction:
    """A connection wrapper for SQL statements that Spark's JDBC source can't issue."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, statement: str) -> None:
        self._connection.createStatement().executeUpdate(statement)

    def count_rows(self, table: str) -> int:
        result = self._connection.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM {table}"
        )
        result.next()
        return result.getLong(1)

    def drop_table(self, table: str) -> None:
        if self.has_table(table):
            self.execute(f"DROP TABLE {table}")

    def has_table(self, table: str) -> bool:
        metadata = self._connection.getMetaData()
        normalized_name = (
            table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
        )
        schema, _, name = normalized_name.rpartition(".")
        return metadata.getTables(
            None, schema or self._connection.getSchema(), name, None
        ).next()


def _index(table: str, suffix: str, columns) -> str:
    return f"CREATE INDEX {_unqualified_table_name(table)}_{suffix} ON {table} ({_column_list(columns)})"


def _column_list(names) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _unqualified_table_name(table: str) -> str:
    return table.rpartition(".")[2]
