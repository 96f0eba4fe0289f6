"""Exactly-once loading of curated event files into fact_events.

The curated folder is read as a file stream. Spark's checkpoint records every
file already taken, so files offered again are not loaded twice, and a load
stopped half way resumes with the files it had not finished. Rows are
written by Spark's file sink, whose commit log lists only files of finished
batches: readers of the table never see a half-written attempt.
Deduplication on event_id in the stream's state also keeps rows single when a
curation rewrites the same events under new file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwright.operators.load import fit_to_schema
from cartwright.schemas import CURATED_SCHEMAS, TABLE_SCHEMAS
from cartwright.sources.lake import Lake


def _start(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def events_table_path(lake: Lake) -> str:
    return lake.output("fact_events_once")


def load_events_once(spark: SparkSession, lake: Lake) -> None:
    """Load every not-yet-loaded curated event file into fact_events; misfits go to the reject folder."""
    curated = spark.readStream.schema(CURATED_SCHEMAS["events"]).parquet(lake.curated("events"))
    fitted = fit_to_schema(curated.dropDuplicates(["event_id"]), TABLE_SCHEMAS["fact_events"])
    rows = _start(fitted.rows, events_table_path(lake), lake.checkpoint("fact_events_once"))
    rejects = _start(fitted.rejects, lake.rejects("fact_events_once"), lake.checkpoint("fact_events_once_rejects"))
    rows.awaitTermination()
    rejects.awaitTermination()


def loaded_events(spark: SparkSession, lake: Lake) -> DataFrame:
    """The committed rows of fact_events."""
    return spark.read.schema(TABLE_SCHEMAS["fact_events"]).parquet(events_table_path(lake))
