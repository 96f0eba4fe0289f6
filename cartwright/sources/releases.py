"""Stored data that changes in one step: new files are written beside the old, then a log names them.

A log is a folder of Parquet files, each of which is one release. It lists the parts of the data, such
as the months of a table, with the folders that hold them. A release becomes visible when its only
file does. A write that stops at any point before leaves the last release as it was, and readers that
have already opened one keep its files, since no release changes or removes those of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.sources.tables import read_if_present

_ENTRY = "release int, part string, folder string"


def release_log(root: str) -> str:
    return f"{root}/published"


def newest_release(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """Number and folders by part of the newest release; 0 and none before the first."""
    log = read_if_present(spark, release_log(root))
    number = log.agg(F.max("release")).first()[0] if log is not None else None
    if number is None:
        return 0, {}
    rows = log.where(F.col("release") == number).collect()
    return number, {r["part"]: r["folder"] for r in rows if r["part"] is not None}


def publish(spark: SparkSession, root: str, number: int, folders: dict[str, str]) -> None:
    """Make release ``number`` the newest, in one file; a release without parts is an empty table."""
    rows = [(number, part, folder) for part, folder in folders.items()] or [(number, None, None)]
    spark.createDataFrame(rows, _ENTRY).coalesce(1).write.mode("append").parquet(release_log(root))


def new_folder(root: str) -> str:
    """A folder for files that no release names yet."""
    return f"{root}/files/{uuid.uuid4().hex}"


def read_whole(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest release of data that ``replace_whole`` keeps; None before the first."""
    number, folders = newest_release(spark, root)
    return spark.read.parquet(folders["all"]) if number else None


def replace_whole(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Store ``df``, which may read the newest release, as the next one, and read it back."""
    number, folder = newest_release(spark, root)[0], new_folder(root)
    df.write.parquet(folder)
    publish(spark, root, number + 1, {"all": folder})
    return spark.read.parquet(folder)
