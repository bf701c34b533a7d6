"""Written stage tables, in one workspace folder per job.

The workspace lives in the shared folder the cluster names in
``spark.checkpoint.dir``, so written tables double as lineage cuts that survive the
loss of executors. Tables are Parquet folders; a stage replaces its table whole, and
the period history replaces whole quarter partitions, so every write is repeatable.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import tempfile
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

log = logging.getLogger(__name__)

# Session settings of streams that keep state. Left to itself, RocksDB sets aside 4 MB of disk for each partition, however little lies in it.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir``, else from the checkpoint folder set on the
    SparkContext. Only a local session without either gets a private temporary
    folder; on a cluster a missing setting is an error, because a machine-local
    folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stage tables")
    d = tempfile.mkdtemp(prefix="dutytrace-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]+", "_", text.strip("/")).strip("_") or "default"


class Workspace:
    """Folder of stage tables: ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_root: str, root: str | None = None) -> "Workspace":
        """Workspace of a job over the tables in ``source_root``.

        Each run gets a folder of its own, so runs never touch each other's tables. Give
        ``root`` to keep histories between runs, or to go on after a stop.
        """
        if root is None:
            root = f"{shared_dir(spark)}/dutytrace/{slug(source_root)}-{uuid4().hex}"
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name``, replacing any earlier one; return it read back."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema).select(*df.columns)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))


def with_partition(schema: StructType, name: str, dtype=DateType()) -> StructType:
    return StructType(list(schema.fields) + [StructField(name, dtype, True)])


class PartitionedTable:
    """A Parquet table partitioned by the quarter of a date column.

    ``replace_period`` swaps the rows of a ``[start, end)`` period and keeps every
    other row: quarters wholly inside the period are overwritten in place; a quarter
    the period cuts through is rebuilt through a staging copy. Rerunning the same
    refresh, or restarting one that stopped, leaves the same rows. One writer at a
    time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 date_col: str, part_col: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.date_col = date_col
        self.part_col = part_col
        self.full_schema = with_partition(schema, part_col)

    def quarter_of(self, c) -> "F.Column":
        return F.trunc(c, "quarter")

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.full_schema).parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self) -> None:
        if not self.exists():
            empty = self.spark.createDataFrame([], self.full_schema)
            empty.write.mode("overwrite").partitionBy(self.part_col).parquet(self.path)

    def read(self) -> DataFrame:
        """All rows, without the partition column."""
        return self.read_partitioned().select(*[f.name for f in self.schema.fields])

    def read_partitioned(self) -> DataFrame:
        return self.spark.read.schema(self.full_schema).parquet(self.path)

    def _part_path(self, q: dt.date) -> str:
        return f"{self.path}/{self.part_col}={q.isoformat()}"

    def write_all(self, df: DataFrame, quarters: list[dt.date]) -> None:
        """Replace ``quarters`` whole with the rows of ``df`` (which must lie in them)."""
        self.create_if_absent()
        rows = df.select(*[f.name for f in self.schema.fields]).withColumn(
            self.part_col, self.quarter_of(F.col(self.date_col)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.part_col).parquet(self.path))
        present = {r[0] for r in rows.select(self.part_col).distinct().collect()}
        for q in quarters:
            if q not in present:
                self._write_quarter(df.limit(0), q)

    def _write_quarter(self, rows: DataFrame, q: dt.date) -> None:
        cols = [f.name for f in self.schema.fields]
        rows.select(*cols).write.mode("overwrite").parquet(self._part_path(q))

    def replace_period(self, batch: DataFrame, start: dt.date, end: dt.date) -> None:
        """Replace the rows with ``start <= date_col < end`` by ``batch``."""
        from ..config import Period

        self.create_if_absent()
        period = Period(start, end)
        d = F.col(self.date_col)
        in_period = (d >= F.lit(start)) & (d < F.lit(end))
        for q in period.quarters():
            new_rows = batch.where(in_period & (self.quarter_of(d) == F.lit(q)))
            if period.covers_quarter(q):
                self._write_quarter(new_rows, q)
            else:
                self._replace_part_of_quarter(new_rows, q, period, in_period)

    def _replace_part_of_quarter(self, new_rows: DataFrame, q: dt.date, period, in_period) -> None:
        cols = [f.name for f in self.schema.fields]
        stage = f"{self.path}/_staging/{period.key}/{self.part_col}={q.isoformat()}"
        state_path = f"{self.path}/_staging/{period.key}/state_{q.isoformat()}"
        if self._state(state_path) == "staged":
            # An earlier refresh stopped while it swapped the quarter in: finish that before reading what to keep.
            self._swap_in(stage, state_path, q)
        kept = (self.read_partitioned()
                .where((F.col(self.part_col) == F.lit(q)) & ~F.coalesce(in_period, F.lit(False)))
                .select(*cols))
        kept.unionByName(new_rows.select(*cols)).write.mode("overwrite").parquet(stage)
        self._set_state(state_path, "staged")
        self._swap_in(stage, state_path, q)

    def _swap_in(self, stage: str, state_path: str, q: dt.date) -> None:
        self._write_quarter(self.spark.read.schema(self.schema).parquet(stage), q)
        self._set_state(state_path, "done")

    def _state(self, path: str) -> str | None:
        try:
            rows = self.spark.read.schema("state STRING").parquet(path).collect()
        except AnalysisException:
            return None
        return rows[0][0] if rows else None

    def _set_state(self, path: str, state: str) -> None:
        self.spark.createDataFrame([(state,)], "state STRING").coalesce(1) \
            .write.mode("overwrite").parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where one result feeds several branches of a plan and must be identical in
    each (floating-point sums can differ between recomputations), and to keep a
    lost executor from recomputing a long lineage.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/rdd")
    return df.checkpoint(eager=True)


class BucketedTable:
    """A Parquet table spread over hash buckets of a key, for merges by key.

    ``upsert`` replaces every row whose key occurs in a batch and keeps the rest,
    rewriting only the buckets the batch touches. Each touched bucket is rebuilt in
    a staging folder first, so a merge that stops half way is finished by running it
    again, and running the same batch twice leaves the same rows as running it once.
    One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str,
                 buckets: int = 64, bucket_col: str = "key_bucket"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.buckets = buckets
        self.bucket_col = bucket_col
        self.full_schema = with_partition(schema, bucket_col, dtype=IntegerType())

    def bucket_of(self, c) -> "F.Column":
        return F.pmod(F.xxhash64(c), F.lit(self.buckets)).cast("int")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def exists(self) -> bool:
        try:
            self.spark.read.schema(self.full_schema).parquet(self.path).schema
            return True
        except AnalysisException:
            return False

    def read_partitioned(self) -> DataFrame:
        return self.spark.read.schema(self.full_schema).parquet(self.path)

    def read(self) -> DataFrame:
        return self.read_partitioned().select(*self.columns)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        (df.select(*self.columns).withColumn(self.bucket_col, self.bucket_of(F.col(self.key)))
         .write.mode("overwrite").partitionBy(self.bucket_col).parquet(self.path))

    def upsert(self, batch: DataFrame, batch_id: str, keys: DataFrame | None = None) -> None:
        """Replace the rows of every key in ``batch`` (or in ``keys``) by the batch's rows.

        With ``keys``, a key without batch rows loses its stored rows: a delete. NULL
        counts as a key like any other.
        """
        if not self.exists():
            self.overwrite(batch.limit(0))
        rows = batch.select(*self.columns).withColumn(self.bucket_col, self.bucket_of(F.col(self.key)))
        replaced = rows.select(F.col(self.key).alias("_key"))
        if keys is not None:
            replaced = replaced.union(keys.select(self.key))
        replaced = replaced.distinct()
        touched = sorted(r[0] for r in replaced.select(self.bucket_of(F.col("_key"))).distinct().collect())
        stage_root = f"{self.path}/_staging/{slug(batch_id)}"
        state_path = f"{stage_root}/state"
        if _read_state(self.spark, state_path) != "staged":
            current = self.read_partitioned().where(F.col(self.bucket_col).isin(touched))
            kept = current.join(replaced, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
            (kept.select(*self.columns, self.bucket_col)
             .unionByName(rows)
             .write.mode("overwrite").partitionBy(self.bucket_col).parquet(f"{stage_root}/data"))
            _write_state(self.spark, state_path, "staged")
        # A dynamic overwrite replaces the buckets present in the staged rows in one
        # job; a touched bucket left without rows is emptied on its own.
        staged = self.spark.read.schema(self.full_schema).parquet(f"{stage_root}/data")
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.bucket_col).parquet(self.path))
        present = {r[0] for r in staged.select(self.bucket_col).distinct().collect()}
        for b in touched:
            if b not in present:
                staged.limit(0).select(*self.columns).write.mode("overwrite").parquet(
                    f"{self.path}/{self.bucket_col}={b}")
        _write_state(self.spark, state_path, "done")


def _read_state(spark: SparkSession, path: str) -> str | None:
    try:
        rows = spark.read.schema("state STRING").parquet(path).collect()
    except AnalysisException:
        return None
    return rows[0][0] if rows else None


def _write_state(spark: SparkSession, path: str, state: str) -> None:
    spark.createDataFrame([(state,)], "state STRING").coalesce(1).write.mode("overwrite").parquet(path)
