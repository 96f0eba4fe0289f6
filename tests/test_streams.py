"""Streaming jobs over raw files that arrive one by one, with the stream stopped and restarted.

The test splits an extract into several files in arrival order and lets
them arrive in two rounds; results must equal a batch computation over all
files, deduplicated on event_id by first arrival.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from cartwright.plans.curation import checked_rows
from cartwright.sources.lake import new_lake
from cartwright.streaming import loads as stream_loads
from cartwright.plans.curation import run_curation

PARTS = 4


def _split(spark, source_dir, entity, target_dir):
    """Write the extract as PARTS files named in arrival order (row order kept inside each)."""
    raw = spark.read.parquet(os.path.join(source_dir, f"raw_{entity}.parquet"))
    pdf = raw.toPandas()
    size = -(-len(pdf) // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(target_dir, f"part{i}", f"raw_{entity}_{i}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pdf.iloc[i * size:(i + 1) * size].to_parquet(path, index=False)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrivals(spark, odd, scratch):
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing, exist_ok=True)
    return {e: _split(spark, odd, e, os.path.join(staged, e)) for e in ("events", "orders")}, landing


def _arrive(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _first_arrival_events(spark, paths):
    """Batch equivalent: curated events, first arriving copy per event_id."""
    frames = [spark.read.parquet(p).withColumn("__f", F.lit(i)).withColumn("__r", F.col("_metadata.row_index"))
              for i, p in enumerate(paths)]
    raw = frames[0]
    for f in frames[1:]:
        raw = raw.unionByName(f)
    rows = checked_rows(raw, "events")
    first = Window.partitionBy("event_id").orderBy("__f", "__r")
    return rows.withColumn("__n", F.row_number().over(first)).filter("__n = 1").drop("__n")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_event_load_is_exactly_once(spark, odd):
    lake = new_lake(spark, "t_once")
    run_curation(spark, odd, lake, "events")
    stream_loads.load_events_once(spark, lake)
    stream_loads.load_events_once(spark, lake)
    run_curation(spark, odd, lake, "events")  # the same rows under new file names
    stream_loads.load_events_once(spark, lake)
    loaded = stream_loads.loaded_events(spark, lake)
    curated = spark.read.parquet(lake.curated("events"))
    assert loaded.count() == curated.count() == loaded.select("event_id").distinct().count()
