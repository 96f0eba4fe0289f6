"""A star schema that readers see change in one step.

Under fixed names, readers find seven tables and two revenue views. All nine are views over Parquet
folders that hold every release's rows apart, and show those of the newest published release. A refresh
curates and loads beside them; appending one row to the log of releases then switches all readers at
once. A refresh that stops anywhere before leaves them with the release that they had, and goes on from
its last finished step when it is started again over the same extracts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cartwright.plans.curation import run_curation
from cartwright.plans.loads import fit_table, prepare_database
from cartwright.plans.refresh import DAILY_REVENUE_VIEW, TOP_PRODUCTS_REVENUE_VIEW, Attempt, RefreshStopped, latest_attempt, record_step
from cartwright.schemas import ENTITY_OF_TABLE, TABLES
from cartwright.sources.lake import Lake
from cartwright.sources.releases import newest_release, publish, release_log
from cartwright.sources.tables import replace_view, write_parquet_overwrite

RUN, PUBLISH_STEP = "publication", "publish"


def _table_folder(lake: Lake, table: str) -> str:
    return f"{lake.root}/releases/{table}"


def define_readers(spark: SparkSession, lake: Lake) -> None:
    """Define the fixed names; they need defining once, after the first release."""
    prepare_database(spark, lake)
    newest = f"(SELECT max(release) FROM parquet.`{release_log(lake.root)}`)"
    for table in TABLES:
        columns = ", ".join(c for c in spark.read.parquet(_table_folder(lake, table)).columns if c != "release")
        replace_view(spark, lake.table(table), f"SELECT {columns} FROM parquet.`{_table_folder(lake, table)}` WHERE release = {newest}")
    replace_view(spark, lake.table("daily_revenue"), DAILY_REVENUE_VIEW.format(db=lake.database))
    replace_view(spark, lake.table("top_products_revenue"), TOP_PRODUCTS_REVENUE_VIEW.format(db=lake.database))


def refresh_and_publish(spark: SparkSession, raw_dir: str, lake: Lake, stop_before_publishing: bool = False, parallel: int = 7) -> int:
    """Rebuild all tables from the extracts in ``raw_dir`` as a new release and publish it; returns its number.

    Entities are curated and loaded side by side, each into folders of the new release alone.
    ``stop_before_publishing`` ends the run after the last load, as an interruption would.
    """
    number = newest_release(spark, lake.root)[0] + 1
    attempt = latest_attempt(spark, lake, RUN)
    if attempt is None or attempt.source != raw_dir or PUBLISH_STEP in attempt.done:
        attempt = Attempt(attempt.number + 1 if attempt else 1, raw_dir, frozenset())
    release = Lake(f"{lake.root}/attempts/{attempt.number:06d}", lake.database)

    def load(table: str) -> None:
        curated = run_curation(spark, raw_dir, release, ENTITY_OF_TABLE[table])
        fitted = fit_table(curated, table)
        write_parquet_overwrite(fitted.rows, f"{_table_folder(lake, table)}/release={number}")
        write_parquet_overwrite(fitted.rejects, release.rejects(table))
        record_step(spark, lake, RUN, attempt, table)

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(load, [t for t in TABLES if t not in attempt.done]))
    if stop_before_publishing:
        raise RefreshStopped(PUBLISH_STEP)
    publish(spark, lake.root, number, {t: f"{_table_folder(lake, t)}/release={number}" for t in TABLES})
    record_step(spark, lake, RUN, attempt, PUBLISH_STEP)
    if number == 1:
        define_readers(spark, lake)
    return number


def published_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A table or revenue view under its fixed name."""
    return spark.table(lake.table(name))
