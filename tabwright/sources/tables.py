"""Read and write file-based and catalog tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.functions.scalars import quoted
from tabwright.runtime import parallel_map
from tabwright.sources.schemas import TABLES
from tabwright.sources.text_files import read_csv, read_text_lines
from tabwright.storage import claim_output, exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from ``data_dir`` using its schema in ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Read a job input with an explicit schema, failing if a declared column is missing.

    ``table:NAME`` reads a catalog table, ``csv:PATH`` reads CSV files with headers, ``text:PATH``
    reads text files as numbered lines, and anything else is read as Parquet. A path may be a
    file, a folder, or a glob such as ``events_*`` that reads many shards as one table.
    """
    source_type, _, location = source.partition(":")
    struct = StructType.fromDDL(schema)
    if source_type == "csv":
        return read_csv(spark, location, struct)
    if source_type == "text":
        return read_text_lines(spark, location).select(struct.names)
    df = spark.table(location) if source_type == "table" else spark.read.parquet(source)
    if missing_cols := set(struct.names) - {name.lower() for name in df.columns}:
        raise ValueError(f"{source} lacks the columns {sorted(missing_cols)}.")
    return (
        df.to(struct)
        if source_type == "table"
        else spark.read.schema(struct).parquet(source)
    )


def run_sql(
    spark: SparkSession,
    sql: str,
    data_dir: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the known tables in ``data_dir`` as temporary views and run a SQL query.

    ``parameters`` are bound to named markers like ``:first_day``, never interpolated as SQL text.
    """
    for name in TABLES:
        if exists(spark, table_path(data_dir, name)):
            load_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous run's output, and read it back."""
    df.write.mode("overwrite").parquet(claim_output(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, each to ``<folder>/<name>``."""
    written = parallel_map(
        spark, lambda n: write_table(tables[n](), f"{folder}/{n}"), tables
    )
    return dict(zip(tables, written))


class Namespace:
    """A catalog namespace, created if missing, whose tables are overwritten on each job run."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self._spark, self._name = spark, quoted(name)
        if location is None:
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._name}")
        else:
            statement = (
                f"CREATE NAMESPACE IF NOT EXISTS {self._name} LOCATION :location"
            )
            spark.sql(statement, args={"location": location})
        self._location = unquote(spark.catalog.getDatabase(name).locationUri)

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Create or overwrite ``table`` with ``df`` and return the saved table.

        The explicit path lets a rerun overwrite files that an interrupted run wrote but never
        registered in the catalog.
        """
        path = claim_output(self._spark, f"{self._location}/{table}")
        df.write.saveAsTable(self._qualified(table), "parquet", "overwrite", path=path)
        return self._spark.table(self._qualified(table))

    def replace_view(self, view: str, table: str) -> None:
        """Create or replace a view over ``table`` to give readers a stable name."""
        view = self._qualified(view)
        table = self._qualified(table)
        self._spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")

    def _qualified(self, name: str) -> str:
        return f"{self._name}.{quoted(name)}"
