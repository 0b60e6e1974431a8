"""Published state of a star: snapshot folders named by a small run manifest.

Plain Parquet has no transactions, and Spark refuses (by table name) or
destroys (by path) a table that a plan both reads and overwrites.  So every
run writes each changed table to a new folder and then commits one small
manifest naming the current folder of every table together with the load
watermark.  A run that fails before its manifest is committed leaves the
previous manifest in force, and a retry of the same run number replaces its
own partial folders.  This assumes one writer per lake.

Layout under the lake root::

    bronze/batch=<run>/        raw extracted rows of one run
    silver/                    refined rows of the latest run (overwritten)
    gold/<table>/v=<run>/      snapshot of a dimension
    gold/<table>/v=<run>/<column>=<value>/
                               partitions of a partitioned table rewritten by that run
    _runs/run=<run>/           manifest rows (entry, value) of a committed run

A partitioned table (the fact) is published partition by partition: the
manifest names the current folder of each partition, so a run that touches
a few partitions rewrites only those and keeps pointing at the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WATERMARK = "watermark"
# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class LakeState:
    """The manifest of the last committed run (run 0: nothing committed yet)."""

    run: int = 0
    entries: dict[str, str] = field(default_factory=dict)

    @property
    def watermark(self) -> str | None:
        return self.entries.get(WATERMARK)

    def bronze_batches(self) -> list[str]:
        return [v for k, v in sorted(self.entries.items()) if k.startswith("bronze/")]


class Lake:
    """One star's folders and its run manifest."""

    def __init__(self, spark: SparkSession, root: str, catalog_schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_schema = catalog_schema
        self._known: LakeState | None = None

    # ---- paths -----------------------------------------------------------
    def bronze_path(self, run: int) -> str:
        return f"{self.root}/bronze/batch={run:06d}"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver"

    def snapshot_path(self, table: str, run: int) -> str:
        return f"{self.root}/gold/{table}/v={run:06d}"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/_runs"

    # ---- manifest ----------------------------------------------------------
    def state(self, refresh: bool = False) -> LakeState:
        """The manifest of the last committed run.

        This object remembers what it last read or committed (one writer per
        lake); ``refresh`` reads the manifest from storage again.
        """
        if self._known is not None and not refresh:
            return self._known
        try:
            runs = self.spark.read.parquet(self.runs_path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            self._known = LakeState()
            return self._known
        # Only the partition column is read to find the last run, and only
        # that run's folder is read for its entries, so the driver receives
        # one manifest however many runs the lake has seen.
        last = runs.agg(F.max("run")).first()[0]
        if last is None:
            self._known = LakeState()
            return self._known
        rows = runs.where(F.col("run") == F.lit(last)).select("entry", "value").collect()
        self._known = LakeState(int(last), {r["entry"]: r["value"] for r in rows})
        return self._known

    def commit(self, run: int, entries: dict[str, str | None]) -> LakeState:
        """Commit run ``run``'s manifest; it must follow the last committed run."""
        current = self.state()
        if run != current.run + 1:
            raise RuntimeError(f"run {run} does not follow committed run {current.run}")
        merged = dict(current.entries)
        for key, value in entries.items():
            if value is None:
                merged.pop(key, None)
            else:
                merged[key] = value
        rows = sorted(merged.items())
        (
            self.spark.createDataFrame(rows, "entry string, value string")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.runs_path}/run={run:06d}")
        )
        self._known = LakeState(run, merged)
        for key, value in rows:
            if key.startswith("gold/"):
                self.publish_table(key.split("/", 1)[1], value)
        for name in sorted({key.split("/")[1] for key in entries if key.startswith("parts/")}):
            changed = {key.split("/", 2)[2] for key in entries if key.startswith(f"parts/{name}/")}
            self.publish_partitions(name, changed)
        return self._known

    def adopt(self, tables: dict[str, str], watermark: str | None) -> LakeState:
        """Start a lake from tables that already exist elsewhere (no copy is made)."""
        entries: dict[str, str | None] = {f"gold/{name}": path for name, path in tables.items()}
        entries[WATERMARK] = watermark
        return self.commit(self.state().run + 1, entries)

    # ---- tables ------------------------------------------------------------
    def publish_table(self, name: str, path: str) -> None:
        """Register or re-point a catalog table at a snapshot folder."""
        if not self.catalog_schema:
            return
        qualified = f"{self.catalog_schema}.{name}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.catalog_schema}")
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.catalog.createTable(qualified, path=path, source="parquet")

    def publish_partitions(self, name: str, changed: set[str]) -> None:
        """Register a partitioned table, or add and re-point its ``changed`` partitions.

        The catalog names each partition's own folder, as the manifest does, so
        partitions that a run leaves alone keep their folders.
        """
        parts = self.partitions(name)
        if not self.catalog_schema or not parts:
            return
        qualified = f"{self.catalog_schema}.{name}"
        base, folder = next(iter(parts.values())).rsplit("/", 1)
        column = folder.split("=", 1)[0]

        def clause(value: str) -> str:
            return f"PARTITION ({column} = {'null' if value == NULL_PARTITION else repr(value)})"

        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.catalog_schema}")
        known: set[str] = set()
        if self.spark.catalog.tableExists(qualified):
            known = {row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
        else:
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(base).schema)
            self.spark.sql(
                f"CREATE TABLE {qualified} ({fields}) USING parquet PARTITIONED BY ({column}) "
                f"LOCATION '{self.root}/gold/{name}'"
            )
        added = [f"{clause(value)} LOCATION '{path}'" for value, path in parts.items() if value not in known]
        if added:
            self.spark.sql(f"ALTER TABLE {qualified} ADD {' '.join(added)}")
        for value in sorted(changed & known & parts.keys()):
            self.spark.sql(f"ALTER TABLE {qualified} {clause(value)} SET LOCATION '{parts[value]}'")
        self.spark.sql(f"REFRESH TABLE {qualified}")

    def table(self, name: str, state: LakeState | None = None) -> DataFrame | None:
        """The published snapshot of ``name``, or None before its first load."""
        state = state or self.state()
        path = state.entries.get(f"gold/{name}")
        if path:
            return self.spark.read.parquet(path)
        parts = self.partitions(name, state)
        return self.spark.read.parquet(*parts.values()) if parts else None

    def partitions(self, name: str, state: LakeState | None = None) -> dict[str, str]:
        """Partition value (as a folder name) -> current folder, for a partitioned table."""
        state = state or self.state()
        prefix = f"parts/{name}/"
        return {k[len(prefix):]: v for k, v in state.entries.items() if k.startswith(prefix)}

    def write_partitions(
        self,
        name: str,
        run: int,
        df: DataFrame,
        column: str,
        values: list[str],
        cluster_by: list[str] | None = None,
        dealt: bool = False,
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``column`` as run ``run``'s folders of the given partition values.

        The rows are first range-partitioned on ``column`` (then
        ``cluster_by``), so each task writes a few neighbouring partitions
        and a large partition is split over several tasks: about one file
        per task, instead of one per task and partition.  Rows that are
        ``dealt`` in such a way already stay where they are.  Returns the
        manifest entries that publish them.
        """
        base = self.snapshot_path(name, run)
        clustered = df if dealt else df.repartitionByRange(column, *(cluster_by or []))
        clustered.write.mode("overwrite").option("compression", "snappy").partitionBy(column).parquet(base)
        return {f"parts/{name}/{v}": f"{base}/{column}={v}" for v in values}

    def table_or_empty(self, name: str, schema: StructType, state: LakeState | None = None) -> DataFrame:
        """The published table, or a typed empty relation before its first load."""
        df = self.table(name, state)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def write_snapshot(self, name: str, run: int, df: DataFrame) -> str:
        """Write a new snapshot folder for ``name`` (not yet published)."""
        path = self.snapshot_path(name, run)
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        return path


def table_publish(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """First load: write ``df`` to an explicit location and register it as ``name``."""
    schema = name.rsplit(".", 1)[0] if "." in name else None
    if schema:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    df.write.mode("errorifexists").option("path", path).format("parquet").saveAsTable(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table."""
    return spark.table(name)


def table_or_empty(spark: SparkSession, name: str, like: DataFrame) -> DataFrame:
    """The registered table, or an empty relation with ``like``'s schema."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return like.limit(0)
