"""Where a pipeline run keeps its files and tables.

A ``Lake`` is one shared folder plus one Spark database. Curated Parquet,
reject and quarantine folders, progress markers, checkpoints and the
database's tables all live under the folder, so every executor of a cluster
sees the same files. The folder comes from the session: the cluster's
``spark.checkpoint.dir``. On a single machine that may be unset; the library
then registers a folder under the warehouse directory.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; on one machine, registering a default when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        # On one machine any folder is shared; the warehouse's is the natural one.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        # The context appends a unique sub-folder; use that one.
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


@dataclass(frozen=True)
class Lake:
    """Folder layout and database name of one pipeline deployment.

    ``buckets``, when set, buckets the fact tables on their join keys into
    that many buckets (choose it from the data volume, e.g. one bucket per
    few hundred megabytes of the largest bucketed table).
    """

    root: str
    database: str
    buckets: int | None = None

    def curated(self, entity: str) -> str:
        return f"{self.root}/curated/{entity}"

    def rejects(self, table: str) -> str:
        return f"{self.root}/rejects/{table}"

    def quarantine(self, entity: str) -> str:
        return f"{self.root}/quarantine/{entity}"

    def progress(self, run: str = "refresh") -> str:
        return f"{self.root}/progress/{run}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse/{self.database}.db"

    def table(self, name: str) -> str:
        """Qualified name of a table or view in this lake's database."""
        return f"{self.database}.{name}"


def new_lake(spark: SparkSession, label: str = "run", buckets: int | None = None) -> Lake:
    """A fresh, empty lake under the session's shared folder with its own database."""
    token = uuid.uuid4().hex[:12]
    return Lake(root=f"{shared_root(spark)}/{label}-{token}", database=f"{label}_{token}", buckets=buckets)
