"""Access to curated rows and loaded star-schema tables for reports and checks.

Reports take DataFrames, so they run the same over any source of the tables:

* ``Star.from_raw`` derives curated rows and table rows lazily from the raw
  extracts. Nothing is written; Spark plans the curation and the report as one
  job. Name the columns that a report needs, since deduplication otherwise reads all.
* ``Star.from_lake`` reads a lake a full refresh has built: curated folders
  and catalog tables. This is the form to use on a production cluster, where
  the star schema is loaded once and queried many times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwright.plans.curation import CURATED_SQL, curate_extract
from cartwright.plans.loads import loaded_table_sql, table_rows
from cartwright.schemas import ENTITY_OF_TABLE
from cartwright.sources.lake import Lake


class Star:
    """Curated entities and loaded tables. A source takes a name and the columns wanted (None: all)."""

    def __init__(
        self,
        curated: Callable[[str, tuple[str, ...] | None], DataFrame],
        table: Callable[[str, tuple[str, ...] | None], DataFrame],
    ):
        self._curated_source = curated
        self._table_source = table

    @classmethod
    def from_raw(cls, spark: SparkSession, raw_dir: str) -> Star:
        def curated(entity: str, columns: tuple[str, ...] | None) -> DataFrame:
            return curate_extract(spark, raw_dir, entity, columns=columns)

        def table(name: str, columns: tuple[str, ...] | None) -> DataFrame:
            return table_rows(curated(ENTITY_OF_TABLE[name], columns), name)

        return cls(curated, table)

    @classmethod
    def from_lake(cls, spark: SparkSession, lake: Lake) -> Star:
        return cls(lambda e, _: spark.read.parquet(lake.curated(e)), lambda t, _: spark.table(lake.table(t)))

    def curated(self, entity: str, *columns: str) -> DataFrame:
        """Curated rows of ``entity`` (money as double), with all columns or only those named."""
        rows = self._curated_source(entity, columns or None)
        return rows.select(*columns) if columns else rows

    def table(self, name: str, *columns: str) -> DataFrame:
        """Rows of the loaded table ``name`` (money as exact decimals), with all columns or only those named."""
        rows = self._table_source(name, columns or None)
        return rows.select(*columns) if columns else rows


def over_raw_extracts(query: str) -> str:
    """A DuckDB statement answering ``query`` from views of the raw extracts alone.

    ``query`` may read ``curated_<entity>`` and the seven loaded tables; both
    are defined in front of it from the curation and load statements.
    """
    ctes = [f"curated_{e} AS ({sql})" for e, sql in CURATED_SQL.items()]
    tables = loaded_table_sql({e: f"SELECT * FROM curated_{e}" for e in CURATED_SQL})
    ctes += [f"{t} AS ({sql})" for t, sql in tables.items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM ({query})"
