"""Reading raw extracts.

An extract is read by column name with every column as text: nothing is
inferred, trimmed or typed here. Extracts arrive as CSV with a header row or
as Parquet; both bind columns by name, so a reordered export still lands in
the right columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.schemas import ENTITIES, RAW_COLUMNS, raw_table_name
from cartwright.sources.tables import write_parquet_overwrite


def as_text(df: DataFrame) -> DataFrame:
    """Cast every column to string, keeping names and order."""
    return df.select([F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_csv_text(spark: SparkSession, path: str, *, multiline: bool = False, keep_empty: bool = False) -> DataFrame:
    """Read a CSV extract with a header row, every column as text.

    No schema is passed, so columns bind by header name and never by position.
    Quotes inside quoted fields are doubled; backslashes are plain characters.
    ``multiline`` reads quoted fields with embedded newlines; such files
    cannot be split across tasks, so leave it off for extracts that do not need it.
    An empty field is NULL. So is a quoted empty one, unless ``keep_empty`` makes it an empty text.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    if keep_empty:
        # Spark reads any text equal to its NULL marker as NULL, the default marker being the empty text.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.option("multiLine", multiline).csv(path)


def read_parquet_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet extract, every column as text."""
    return as_text(spark.read.parquet(path))


def raw_extract_path(raw_dir: str, entity: str, fmt: str = "parquet") -> str:
    """Where an entity's extract lives under ``raw_dir``: ``raw_<entity>.<fmt>``."""
    return f"{raw_dir.rstrip('/')}/{raw_table_name(entity)}.{fmt}"


def read_raw(spark: SparkSession, raw_dir: str, entity: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract by column name, every column as text.

    ``fmt`` is ``parquet`` or ``csv``. Columns the entity does not know pass
    through untouched; a missing column is an error, because every job needs
    all of its raw columns.
    """
    path = raw_extract_path(raw_dir, entity, fmt)
    if fmt == "csv":
        df = read_csv_text(spark, path, multiline=entity == "reviews")
    else:
        df = read_parquet_text(spark, path)
    missing = [c for c in RAW_COLUMNS[entity] if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df


def ingest_csv_extracts(spark: SparkSession, csv_dir: str, raw_dir: str) -> None:
    """Store the CSV export of every entity as Parquet text columns in the raw zone ``raw_dir``.

    An export is the file or folder ``raw_<entity>.csv``. Any of its quoted fields may hold line breaks,
    so a file is read by one task; exports of many files are read in parallel. No value is changed.
    """
    for entity in ENTITIES:
        rows = read_csv_text(spark, raw_extract_path(csv_dir, entity, "csv"), multiline=True, keep_empty=True)
        write_parquet_overwrite(rows.select(*RAW_COLUMNS[entity]), raw_extract_path(raw_dir, entity))
