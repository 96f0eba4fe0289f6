"""Curated folders and star-schema tables: writing, creating, appending, viewing."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_parquet_overwrite(df: DataFrame, path: str) -> None:
    """Replace a folder with unpartitioned Parquet.

    Spark's committer publishes task files only when the job commits, so a
    failed or stopped write never leaves a ``_SUCCESS`` marker; callers that
    must survive a stop record their progress after this call returns.
    """
    df.write.mode("overwrite").parquet(path)


def schema_ddl(schema: StructType) -> str:
    """Column list of a ``CREATE TABLE`` statement for ``schema``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def replace_table(
    spark: SparkSession,
    qualified: str,
    schema: StructType,
    bucket_by: tuple[str, ...] = (),
    buckets: int | None = None,
) -> None:
    """Create an empty Parquet table with a fixed schema, discarding any earlier one.

    Spark's session catalog has no ``CREATE OR REPLACE`` for file tables, so
    the table is dropped and created again; only this table is touched. With
    ``bucket_by`` and ``buckets`` the table is hash-bucketed on those columns:
    tables bucketed alike on a join key are joined and grouped on it without
    a shuffle.
    """
    clustered = ""
    if bucket_by and buckets:
        clustered = f" CLUSTERED BY ({', '.join(f'`{c}`' for c in bucket_by)}) INTO {int(buckets)} BUCKETS"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} ({schema_ddl(schema)}) USING parquet{clustered}")


def append_rows(df: DataFrame, qualified: str) -> None:
    """Append rows whose columns already are the table's, in the table's order."""
    df.write.insertInto(qualified, overwrite=False)


def replace_view(spark: SparkSession, qualified: str, query: str) -> None:
    """Name a query over catalog tables; reading it always reflects the tables' current rows."""
    spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {query}")


def preview_table(spark: SparkSession, qualified: str) -> DataFrame:
    """A loaded table read back unchanged, for inspection."""
    return spark.table(qualified)


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder's rows, or None if nothing has been written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
