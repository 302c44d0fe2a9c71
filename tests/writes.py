"""Capture physical write plans, which the DataFrame API does not expose."""

from pyspark.sql import DataFrameWriter


def capture_partitioned_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects each subsequent partitioned write's plan, using the config active at write time."""
    original, plans = DataFrameWriter.partitionBy, []

    def capture_plan(writer, *columns):
        if columns:
            df, spark = writer._df, writer._df.sparkSession
            table_ddl = f"({df.schema.toNullable().toDDL()}) USING parquet PARTITIONED BY ({', '.join(columns)})"
            spark.sql(f"CREATE TABLE explained {table_ddl}")
            plan = spark.sql(
                "EXPLAIN INSERT INTO explained BY NAME SELECT * FROM {rows}", rows=df
            ).first()[0]
            spark.sql("DROP TABLE explained")
            assert "WriteFiles" in plan
            plans.append(plan)
        return original(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    return plans
