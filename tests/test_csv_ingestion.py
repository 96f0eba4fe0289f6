"""CSV exports reach the raw zone with every value unchanged."""

from __future__ import annotations

import os

from cartwright.schemas import ENTITIES, RAW_COLUMNS
from cartwright.sources.raw import ingest_csv_extracts, read_raw

# Made-up values that CSV readers tend to change.
VALUES = ['plain', None, '', ' padded\t', 'a,b', 'say "so"', '"', 'back\\slash\\', '\\"', 'two\nlines', 'two\r\nlines', 'é 漢字 🙂', '#', "'", 'NULL']


def field(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_values_survive_in_any_column_order(spark, scratch):
    folder, raw_zone = os.path.join(scratch, "exports"), os.path.join(scratch, "raw_zone")
    os.makedirs(folder)
    for entity in ENTITIES:
        columns = RAW_COLUMNS[entity][::-1]
        rows = [[VALUES[(k + n) % len(VALUES)] for n in range(len(columns))] for k in range(len(VALUES))]
        with open(os.path.join(folder, f"raw_{entity}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("".join(",".join(r) + "\n" for r in [columns, *[map(field, r) for r in rows]]))
    ingest_csv_extracts(spark, folder, raw_zone)
    for entity in ENTITIES:
        n = len(RAW_COLUMNS[entity])
        want = [tuple(VALUES[(k + i) % len(VALUES)] for i in reversed(range(n))) for k in range(len(VALUES))]
        got = [tuple(r) for r in read_raw(spark, raw_zone, entity).collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
