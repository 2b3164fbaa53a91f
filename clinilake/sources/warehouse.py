"""Per-target table storage with versioned, atomically published writes.

A target (``dev`` or ``prod``) is a folder ``{root}/{target}`` holding one
sub-folder per schema (raw, bronze, gold, snapshots, ...).  Every write of
a table goes to a fresh version folder; only after Spark has committed it
is the version recorded in the target's manifest (a small Parquet table).
Readers always take the latest recorded version, so

* a table can be rebuilt from itself (the new version never overwrites the
  files being read),
* a job stopped in the middle of a write leaves an unrecorded folder that
  nobody reads, and the rerun simply writes another version,
* the two targets never share a file.

Every table and view can also be queried by name: a target is a database of Spark's catalog, and
so is each custom database. ``dev.gold_region_revenue`` is the current version of that mart, in
every session of the catalog. The catalog is only a copy of the manifest; :meth:`Warehouse.open`
restores it in a session that has none, or an outdated one.

A single writer per target is assumed.  The root should be a shared folder
on a cluster; :func:`default_root` takes it from the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("schema_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("statement", T.StringType()),
        T.StructField("bucket_column", T.StringType()),
        T.StructField("buckets", T.IntegerType()),
    ]
)
_RUNLOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("finished_at", T.TimestampNTZType()),
    ]
)
TARGETS = ("dev", "prod")
# Rows that a bucket of a table should hold, and the least number of buckets.
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 8


class Entry(NamedTuple):
    """The current version of a table (at ``path``) or of a view (a ``statement``)."""

    version: int
    path: str | None
    written_at: datetime
    statement: str | None = None
    bucket_column: str | None = None
    buckets: int | None = None


def default_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, plus a sub-folder."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass a storage root explicitly")
    return base.rstrip("/") + "/clinilake"


def _read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


class Warehouse:
    """Versioned Parquet tables for one target under ``root``, in the target's own database or a named one."""

    def __init__(self, spark: SparkSession, root: str, target: str = "dev", database: str | None = None) -> None:
        if target not in TARGETS:
            raise ValueError(f"target must be one of {TARGETS}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.target = target
        self.database = database
        self._current: dict[tuple[str, str], Entry] | None = None

    @property
    def base(self) -> str:
        return f"{self.root}/{self.database}/{self.target}" if self.database else f"{self.root}/{self.target}"

    @property
    def manifest_path(self) -> str:
        return f"{self.base}/_manifest"

    @property
    def catalog_database(self) -> str:
        """The database of Spark's catalog that lists the tables and views."""
        return self.database or self.target

    def view_name(self, schema: str, name: str) -> str:
        """The name that queries use: the database, and the model or, where that lacks its schema, both."""
        return f"`{self.catalog_database}`.`{name if name.startswith(f'{schema}_') else f'{schema}_{name}'}`"

    # -- manifest ---------------------------------------------------------
    def entries(self) -> dict[tuple[str, str], Entry]:
        """The current version of every table and view, by schema and name."""
        if self._current is None:
            current: dict[tuple[str, str], Entry] = {}
            m = _read_parquet_or_none(self.spark, f"{self.manifest_path}/*", _MANIFEST_SCHEMA)
            if m is not None:
                latest = m.groupBy("schema_name", "table_name").agg(F.max_by(F.struct(*Entry._fields), "version").alias("v"))
                # One row per table ever written: a small, bounded metadata read.
                for row in latest.collect():
                    current[(row.schema_name, row.table_name)] = Entry(*row.v)
            self._current = current
        return self._current

    def _record(self, schema: str, name: str, entry: Entry) -> None:
        row = (schema, name, entry.version, entry.path, entry.written_at, entry.statement, entry.bucket_column, entry.buckets)
        # Each entry is its own small folder: creating a new folder is cheaper
        # than appending to a growing one, and a failed write publishes nothing.
        self.spark.createDataFrame([row], _MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.manifest_path}/{schema}.{name}.v{entry.version:06d}-{uuid.uuid4().hex[:8]}"
        )
        self.entries()[(schema, name)] = entry
        self._publish(schema, name, entry)

    def _next_version(self, schema: str, name: str) -> int:
        entry = self.entries().get((schema, name))
        return entry.version + 1 if entry else 1

    def current_path(self, schema: str, name: str) -> str | None:
        entry = self.entries().get((schema, name))
        return entry.path if entry else None

    def exists(self, schema: str, name: str) -> bool:
        return (schema, name) in self.entries()

    # -- catalog ----------------------------------------------------------
    def _create_database(self, name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{self.base}/_catalog/{name}'")

    def _bucketed_name(self, schema: str, name: str, path: str) -> str:
        """The catalog name of one version of a bucketed table; buckets are known to Spark only through its catalog."""
        return f"`{self.catalog_database}_versions`.`{schema}_{name}_{path.rsplit('/', 1)[1].replace('-', '_')}`"

    def _load(self, schema: str, name: str, entry: Entry) -> DataFrame:
        if not entry.bucket_column:
            return self.spark.read.parquet(entry.path)
        table = self._bucketed_name(schema, name, entry.path)
        if not self.spark.catalog.tableExists(table):
            self._create_database(f"{self.catalog_database}_versions")
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in self.spark.read.parquet(entry.path).schema)
            by = f"`{entry.bucket_column}`"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {entry.buckets} BUCKETS LOCATION '{entry.path}'"
            )
        return self.spark.table(table)

    def _publish(self, schema: str, name: str, entry: Entry) -> None:
        """Let the name stand for this version in all sessions of the catalog, in one step."""
        self._create_database(self.catalog_database)
        if entry.bucket_column:
            self._load(schema, name, entry)
            source = self._bucketed_name(schema, name, entry.path)
        else:
            source = f"parquet.`{entry.path}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(schema, name)} AS {entry.statement or f'SELECT * FROM {source}'}")

    def open(self) -> Warehouse:
        """List the current tables and views in the session's catalog, as the manifest has them now."""
        self._current = None
        # Views may name tables, and views published before them.
        for (schema, name), entry in sorted(self.entries().items(), key=lambda item: (item[1].statement is not None, item[1].written_at)):
            self._publish(schema, name, entry)
        return self

    # -- tables -----------------------------------------------------------
    def write(
        self, df: DataFrame, schema: str, name: str, partition_by: list[str] | None = None, bucket_by: tuple[str, int] | None = None
    ) -> DataFrame:
        """Store ``df`` as the next version of ``schema.name`` and publish it.

        ``bucket_by`` (a column and a number of buckets) lets tables that are bucketed alike be
        joined and grouped by that column without a shuffle. Returns the stored table read
        back, which also cuts the lineage.
        """
        version = self._next_version(schema, name)
        path = f"{self.base}/{schema}/{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        column, buckets = bucket_by or (None, None)
        if bucket_by:
            self._create_database(f"{self.catalog_database}_versions")
            # Dealt out first, so that each bucket is one file.
            writer = df.repartition(buckets, column).write.bucketBy(buckets, column).sortBy(column)
            writer.mode("errorifexists").option("path", path).saveAsTable(self._bucketed_name(schema, name, path))
        else:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        self._record(schema, name, Entry(version, path, datetime.now(), None, column, buckets))
        return self.read(schema, name)

    def append(self, df: DataFrame, schema: str, name: str) -> DataFrame:
        """Add the rows of ``df`` to a table without buckets; only they are written."""
        entry = self.entries()[(schema, name)]
        part = f"v{entry.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        folder, parts = entry.path.rsplit("/", 1)
        df.write.mode("errorifexists").parquet(f"{folder}/{part}")
        # The path of a table in parts is a pattern that matches exactly these.
        self._record(schema, name, Entry(entry.version + 1, f"{folder}/{{{parts.strip('{}')},{part}}}", datetime.now()))
        return self.read(schema, name)

    def parts(self, schema: str, name: str) -> int:
        """How many writes the current version of a table consists of."""
        return self.entries()[(schema, name)].path.count(",") + 1

    def read(self, schema: str, name: str) -> DataFrame:
        entry = self.entries().get((schema, name))
        if entry is None:
            raise KeyError(f"{self.target}: no table {schema}.{name}")
        return self.spark.table(self.view_name(schema, name)) if entry.statement else self._load(schema, name, entry)

    def publish_view(self, statement: str, schema: str, name: str) -> str:
        """Publish a SELECT statement under the name of ``schema.name`` without storing rows."""
        self._record(schema, name, Entry(self._next_version(schema, name), None, datetime.now(), statement))
        return self.view_name(schema, name)

    def progress_path(self, purpose: str) -> str:
        """Where the stream of this purpose keeps its progress, the same for every run on the target."""
        return f"{self.base}/work/progress-{purpose}"

    def scratch_path(self, purpose: str) -> str:
        """A fresh folder for a stream checkpoint or a staged table."""
        return f"{self.base}/_work/{purpose}/{uuid.uuid4().hex}"


class RunLog:
    """Steps finished by a named run, so that a restarted run skips them."""

    def __init__(self, warehouse: Warehouse, run_id: str) -> None:
        self.wh = warehouse
        self.run_id = run_id
        self.path = f"{warehouse.base}/_runs"
        self._done: set[str] | None = None

    def done(self) -> set[str]:
        if self._done is None:
            log = _read_parquet_or_none(self.wh.spark, f"{self.path}/*", _RUNLOG_SCHEMA)
            steps: set[str] = set()
            if log is not None:
                rows = log.where(F.col("run_id") == self.run_id).select("step").distinct().collect()
                steps = {r.step for r in rows}
            self._done = steps
        return self._done

    def is_done(self, step: str) -> bool:
        return step in self.done()

    def mark(self, *steps: str) -> None:
        """Record ``steps`` as finished, in one small append."""
        now = datetime.now().replace(microsecond=0)
        rows = self.wh.spark.createDataFrame([(self.run_id, s, now) for s in steps], _RUNLOG_SCHEMA)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/{uuid.uuid4().hex}")
        self.done().update(steps)


def open_run(warehouse: Warehouse, name: str, last_step: str) -> str:
    """The id of the unfinished run called ``name``, or of a new one if all of them have done ``last_step``."""
    log = _read_parquet_or_none(warehouse.spark, f"{warehouse.base}/_runs/*", _RUNLOG_SCHEMA)
    if log is None:
        return name
    own = (F.col("run_id") == name) | F.col("run_id").startswith(f"{name}#")
    finished = log.where(own & (F.col("step") == last_step)).select("run_id").distinct().count()
    return f"{name}#{finished + 1}" if finished else name


# -- table operations of a target -------------------------------------------------
def source_scan(warehouse: Warehouse, name: str) -> DataFrame:
    """The current version of the raw table ``name`` in the warehouse's target."""
    return warehouse.read("raw", name)


def raw_land(df: DataFrame, warehouse: Warehouse, name: str, schema: T.StructType) -> DataFrame:
    """Replace the raw table ``name`` with ``df``, the columns that ``schema`` declares cast to its types."""
    typed = df.select(*[F.col(n).cast(schema[n].dataType).alias(n) if n in schema.names else F.col(n) for n in df.columns])
    return warehouse.write(typed, "raw", name)


def bucket_count(rows: int) -> int:
    """Buckets for a table of so many rows: a power of two, so that a table with more of them still fits one with fewer."""
    return max(LEAST_BUCKETS, 1 << math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)) if rows > BUCKET_ROWS else 1)


def materialize_table(
    df: DataFrame, warehouse: Warehouse, name: str, schema: str, database: str | None = None, bucket_by: tuple[str, int] | None = None
) -> DataFrame:
    """Full refresh of ``schema.name`` (bronze, gold, ...) in the warehouse's target, or in another ``database``."""
    if database is not None:
        warehouse = Warehouse(warehouse.spark, warehouse.root, warehouse.target, database)
    return warehouse.write(df, schema, name, bucket_by=bucket_by)


def materialize_view(statement: str, warehouse: Warehouse, name: str, schema: str = "silver") -> str:
    """Publish a SELECT statement in the target's database under the name of ``schema.name``, without storing rows.

    The view looks up the tables that it names whenever it is queried, so their refreshes show through.
    """
    return warehouse.publish_view(statement, schema, name)


def load_row_counts(tables: list[tuple[str, DataFrame]], name_column: str = "table_name") -> DataFrame:
    """One (name, row_count) row per table, as a lazy union of global counts."""
    out = None
    for name, df in tables:
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_column), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def describe_columns(warehouse: Warehouse, schema: str, name: str) -> DataFrame:
    """``(schema_name, model, kind, position, column_name, data_type, null_count)`` for each column of a table or view, read by its name."""
    df = warehouse.spark.table(warehouse.view_name(schema, name))
    kind = "view" if warehouse.entries()[(schema, name)].statement else "table"
    columns = F.array(*[
        F.struct(
            F.lit(place).alias("position"), F.lit(column).alias("column_name"), F.lit(data_type).alias("data_type"),
            F.count_if(F.col(f"`{column}`").isNull()).alias("null_count"),
        )
        for place, (column, data_type) in enumerate(df.dtypes, 1)
    ])
    return df.agg(F.explode(columns).alias("c")).select(F.lit(schema).alias("schema_name"), F.lit(name).alias("model"), F.lit(kind).alias("kind"), "c.*")
