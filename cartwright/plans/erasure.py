"""Erasing customers on request, while orders and sessions keep counting.

The rows of a requested customer go. Orders and sessions get a new id in place of the requested one, the
same in extracts, curated folders and tables. It is a digest of the old id under a secret that exists only
while the job runs, so no list from old to new ids is ever written and nobody can compute one later.

Cleaned data are written beside the old first. Then they replace the lake's curated folders, tables and
rejects; this step can be repeated after a stop. The raw extracts belong to whoever exports them: cleaned
ones are written to a new folder, and their owner puts them in the place of the old.
"""

from __future__ import annotations

import hmac
import secrets
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.plans.loads import replace_star_table
from cartwright.plans.refresh import table_row_counts
from cartwright.schemas import ENTITY_OF_TABLE, RAW_COLUMNS, TABLES
from cartwright.sources.lake import Lake
from cartwright.sources.raw import raw_extract_path, read_raw
from cartwright.sources.releases import new_folder, newest_release, publish
from cartwright.sources.tables import append_rows, read_if_present, write_parquet_overwrite

#: The tables with a customer's id, and the entity that each is loaded from.
HOLDERS = {table: entity for table, entity in ENTITY_OF_TABLE.items() if "customer_id" in RAW_COLUMNS[entity]}


@dataclass(frozen=True)
class Erasure:
    """Folder of the cleaned extracts, and rows per table before and after with those that got a new id."""

    extracts: str
    report: DataFrame


def replacement_ids(requests: DataFrame) -> DataFrame:
    """Each requested ``customer_id`` once, with its ``replacement``; NULL asks for nothing.

    Some fifteen joins take them side by side, so they are shuffled: the driver would hold a copy for each broadcast.
    """
    secret = secrets.token_bytes(32)

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hmac.digest(secret, i.encode(), "sha256").hex() for i in ids.to_pylist()], pa.string())

    return requests.where("customer_id IS NOT NULL").select("customer_id").distinct().select("customer_id", digest("customer_id").alias("replacement")).hint("merge")


def cleaned(rows: DataFrame, entity: str, ids: DataFrame) -> DataFrame:
    """Rows of an entity without the requested ids; their order is not kept."""
    if entity == "customers":
        return rows.join(ids, "customer_id", "left_anti").select(rows.columns)
    found = rows.join(ids, "customer_id", "left")
    return found.withColumn("customer_id", F.coalesce("replacement", "customer_id")).select(rows.columns)


def _side_by_side(tasks: Iterable[Callable[[], None]]) -> None:
    with ThreadPoolExecutor(max_workers=6) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def _log(lake: Lake) -> str:
    return f"{lake.root}/erasures"


def prepare_erasure(spark: SparkSession, raw_dir: str, lake: Lake, requests: DataFrame) -> None:
    """Write cleaned extracts, curated folders, tables and rejects beside the old ones, which stay as they are."""
    number, folder, ids = newest_release(spark, _log(lake))[0], new_folder(_log(lake)), replacement_ids(requests)
    sources = {}
    for table, entity in HOLDERS.items():
        sources[raw_extract_path(f"{folder}/extracts", entity)] = entity, read_raw(spark, raw_dir, entity)
        sources[f"{folder}/curated/{entity}"] = entity, spark.read.parquet(lake.curated(entity))
        sources[f"{folder}/tables/{table}"] = entity, spark.table(lake.table(table))
        rejects = read_if_present(spark, lake.rejects(table))
        if rejects is not None:
            sources[f"{folder}/rejects/{table}"] = entity, rejects

    def reassigned(table: str) -> DataFrame:
        held = spark.table(lake.table(table))
        held = held.join(ids, "customer_id", "left_semi") if table in HOLDERS and HOLDERS[table] != "customers" else held.where("false")
        return held.agg(F.count("*").alias("reassigned_rows")).select(F.lit(table).alias("table_name"), "reassigned_rows")

    counts = table_row_counts(spark, lake).withColumnRenamed("row_count", "rows_before")
    counts = counts.join(reduce(DataFrame.unionByName, map(reassigned, TABLES)), "table_name")
    writes = [lambda p=path, e=entity, r=rows: cleaned(r, e, ids).write.parquet(p) for path, (entity, rows) in sources.items()]
    _side_by_side([*writes, lambda: counts.coalesce(1).write.parquet(f"{folder}/counts")])
    publish(spark, _log(lake), number + 1, {"prepared": folder})


def finish_erasure(spark: SparkSession, lake: Lake) -> Erasure:
    """Put the prepared data in the place of the lake's own; after a stop, call it again."""
    number, folders = newest_release(spark, _log(lake))
    folder = folders["prepared"]

    def replace(table: str, entity: str) -> None:
        write_parquet_overwrite(spark.read.parquet(f"{folder}/curated/{entity}"), lake.curated(entity))
        replace_star_table(spark, lake, table)
        append_rows(spark.read.parquet(f"{folder}/tables/{table}"), lake.table(table))
        rejects = read_if_present(spark, f"{folder}/rejects/{table}")
        if rejects is not None:
            write_parquet_overwrite(rejects, lake.rejects(table))

    _side_by_side([lambda t=table, e=entity: replace(t, e) for table, entity in HOLDERS.items()])
    publish(spark, _log(lake), number + 1, {})
    after = table_row_counts(spark, lake).withColumnRenamed("row_count", "rows_after")
    report = spark.read.parquet(f"{folder}/counts").join(after, "table_name")
    return Erasure(f"{folder}/extracts", report.select("table_name", "rows_before", "rows_after", "reassigned_rows"))


def erase_customers(spark: SparkSession, raw_dir: str, lake: Lake, requests: DataFrame) -> Erasure:
    """Erase every ``customer_id`` in ``requests`` from a refreshed lake and, as a cleaned copy, from its extracts.

    An erasure that was stopped after its preparation is finished instead, with the requests it was
    prepared for; call again for new ones.
    """
    if not newest_release(spark, _log(lake))[1]:
        prepare_erasure(spark, raw_dir, lake, requests)
    return finish_erasure(spark, lake)
