"""The full refresh: rebuild the star schema from the seven raw extracts.

Steps, in order: curate every entity into its curated folder; replace the
seven tables with empty ones of the fixed schemas; load each table once from
its folder; run the two checks and keep their rows; define the two revenue
views over the loaded tables.

Every finished step is recorded in the lake's progress log under the number of
its attempt. A refresh started after one that was stopped goes on with that
attempt: it skips the recorded steps and redoes the rest whole. A curation
rewrites its folder and a load replaces its table before appending, so a step
stopped half way never leaves doubled or partial rows behind. After a finished
attempt, or for extracts in another folder, a refresh starts a new one and redoes
everything.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwright.plans import checks
from cartwright.plans.curation import run_curation
from cartwright.plans.loads import prepare_database, replace_star_table, run_load
from cartwright.schemas import ENTITIES, ENTITY_OF_TABLE, TABLES
from cartwright.sources.lake import Lake
from cartwright.sources.tables import read_if_present, replace_view, write_parquet_overwrite

CHECKS_STEP = "checks"
VIEWS_STEP = "views"


def refresh_phases() -> list[list[str]]:
    """Step names by phase; steps of one phase are independent of each other."""
    return [
        [f"curate:{e}" for e in ENTITIES],
        [f"replace:{t}" for t in TABLES],
        [f"load:{t}" for t in TABLES],
        [CHECKS_STEP],
        [VIEWS_STEP],
    ]


def refresh_steps() -> list[str]:
    """Step names in execution order."""
    return [step for phase in refresh_phases() for step in phase]


class RefreshStopped(RuntimeError):
    """Raised when a refresh is told to stop after a given step."""


@dataclass(frozen=True)
class RefreshResult:
    row_counts: DataFrame
    null_customer_key: DataFrame
    order_totals: DataFrame


@dataclass(frozen=True)
class Attempt:
    """One pass over all steps: its number, the extracts it reads and the steps it has finished."""

    number: int
    source: str
    done: frozenset[str]


def latest_attempt(spark: SparkSession, lake: Lake, run: str) -> Attempt | None:
    """The newest recorded attempt of ``run``; its records are bounded by the number of steps."""
    records = read_if_present(spark, f"{lake.progress(run)}/*")
    if records is None:
        return None
    newest = records.agg(F.max("attempt")).first()[0]
    rows = records.filter(F.col("attempt") == newest).select("source", "step").distinct().collect()
    return Attempt(newest, rows[0]["source"], frozenset(r["step"] for r in rows))


def record_step(spark: SparkSession, lake: Lake, run: str, attempt: Attempt, step: str) -> None:
    """Record ``step`` as finished once its work is committed.

    Each step gets its own marker folder, so steps finishing at the same time
    never share a write in progress.
    """
    marker = f"{lake.progress(run)}/{attempt.number:06d}-{step.replace(':', '-')}"
    row = spark.createDataFrame([(attempt.number, attempt.source, step)], "attempt int, source string, step string")
    row.coalesce(1).write.mode("overwrite").parquet(marker)


DAILY_REVENUE_VIEW = "SELECT CAST(order_time AS DATE) AS order_date, SUM(total_usd) AS revenue FROM {db}.fact_orders GROUP BY 1"
TOP_PRODUCTS_REVENUE_VIEW = (
    "SELECT product_id, name, revenue FROM {db}.dim_products JOIN "
    "(SELECT product_id, SUM(line_total_usd) AS revenue FROM {db}.fact_order_items GROUP BY product_id) USING (product_id)"
)


def _run_checks(spark: SparkSession, lake: Lake) -> None:
    write_parquet_overwrite(
        checks.check_null_key(spark.table(lake.table("dim_customers"))), lake.output("check_null_customer_key")
    )
    write_parquet_overwrite(
        checks.check_order_totals(spark.table(lake.table("fact_orders")), spark.table(lake.table("fact_order_items"))),
        lake.output("check_order_totals"),
    )


def _define_views(spark: SparkSession, lake: Lake) -> None:
    replace_view(spark, lake.table("daily_revenue"), DAILY_REVENUE_VIEW.format(db=lake.database))
    replace_view(spark, lake.table("top_products_revenue"), TOP_PRODUCTS_REVENUE_VIEW.format(db=lake.database))


def _run_step(spark: SparkSession, raw_dir: str, lake: Lake, step: str, fmt: str) -> None:
    kind, _, name = step.partition(":")
    if kind == "curate":
        run_curation(spark, raw_dir, lake, name, fmt)
    elif kind == "replace":
        replace_star_table(spark, lake, name)
    elif kind == "load":
        # Replacing first makes a repeated load idempotent after a stop.
        run_load(spark, lake, name)
    elif step == CHECKS_STEP:
        _run_checks(spark, lake)
    elif step == VIEWS_STEP:
        _define_views(spark, lake)
    else:
        raise ValueError(f"unknown step {step}")


def table_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per star-schema table: its name and current row count."""
    return reduce(
        DataFrame.unionByName,
        [spark.table(lake.table(t)).agg(F.count(F.lit(1)).alias("row_count"))
         .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES],
    )


def entity_row_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per entity: the rows of its curated folder and of the table loaded from it."""
    return reduce(
        DataFrame.unionByName,
        [spark.read.parquet(lake.curated(e)).agg(F.count(F.lit(1)).alias("curated_rows"))
         .crossJoin(spark.table(lake.table(t)).agg(F.count(F.lit(1)).alias("loaded_rows")))
         .select(F.lit(e).alias("entity"), "curated_rows", "loaded_rows") for t, e in ENTITY_OF_TABLE.items()],
    )


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    lake: Lake,
    run: str = "refresh",
    resume: bool = True,
    stop_after: str | None = None,
    parallel: int = 8,
    fmt: str = "parquet",
) -> RefreshResult:
    """Run (or resume) a refresh of ``lake`` from the extracts in ``raw_dir``.

    Extracts are ``raw_<entity>.<fmt>`` with ``fmt`` ``parquet`` or ``csv``.
    ``resume`` goes on with an unfinished attempt of ``run`` over the same
    extracts; ``stop_after`` stops the run once the named step is recorded, as
    an interruption would. The independent steps of a phase (the seven
    curations, replacements or loads) are submitted as concurrent Spark jobs,
    up to ``parallel`` at a time, so small tables do not leave the cluster
    idle while large ones run.
    """
    prepare_database(spark, lake)
    attempt, source = latest_attempt(spark, lake, run), f"{raw_dir}/*.{fmt}"
    unfinished = attempt is not None and attempt.source == source and attempt.done != set(refresh_steps())
    if not (resume and unfinished):
        attempt = Attempt(attempt.number + 1 if attempt else 1, source, frozenset())

    def run_one(step: str) -> None:
        _run_step(spark, raw_dir, lake, step, fmt)
        record_step(spark, lake, run, attempt, step)

    for phase in refresh_phases():
        if stop_after in phase:  # what comes after it in its phase stays undone
            phase = phase[: phase.index(stop_after) + 1]
        todo = [s for s in phase if s not in attempt.done]
        if len(todo) > 1 and parallel > 1:
            with ThreadPoolExecutor(max_workers=min(parallel, len(todo))) as pool:
                for future in [pool.submit(run_one, s) for s in todo]:
                    future.result()
        else:
            for step in todo:
                run_one(step)
        if stop_after in phase:
            raise RefreshStopped(stop_after)
    return RefreshResult(
        row_counts=table_row_counts(spark, lake),
        null_customer_key=spark.read.parquet(lake.output("check_null_customer_key")),
        order_totals=spark.read.parquet(lake.output("check_order_totals")),
    )


# DuckDB statement for the row counts a refresh reports, over views named like the loaded tables.
REFRESH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in TABLES
)
