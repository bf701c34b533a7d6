"""Entry reports arriving as files, merged into the stored entry lines.

Each file carries whole entries. A refiled entry replaces every stored line of that
entry; when one batch holds several filings of an entry, the last file to arrive
(modification time, then path) wins. Rows without an entry number cannot be
merged and are set aside in a quarantine table. Both writes are keyed by the batch
id, so a replayed batch leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..sources.store import BucketedTable, cut_lineage
from .shipments import StreamPaths, _run, _with_batch


def entry_ingest(spark: SparkSession, paths: StreamPaths, quarantine: str,
                 files_per_batch: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(schemas.ENTRY_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(paths.incoming).select(
        "*", F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.file_path").alias("_file"))
    store = BucketedTable(spark, paths.output, schemas.ENTRY_LINES, "entry_no")
    cols = schemas.names(schemas.ENTRY_LINES)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = cut_lineage(batch)
        batch.where(F.col("entry_no").isNull()).select(*cols).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}")
        keyed = batch.where(F.col("entry_no").isNotNull())
        last = keyed.groupBy("entry_no").agg(F.max(F.struct("_mtime", "_file")).alias("_last"))
        rows = keyed.join(last, "entry_no").where(
            (F.col("_mtime") == F.col("_last._mtime")) & (F.col("_file") == F.col("_last._file")))
        store.upsert(rows.select(*cols), batch_id=f"batch_{batch_id}")

    return _run(stream.writeStream.foreachBatch(apply), paths.checkpoint, available_now)


def read_entries(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return BucketedTable(spark, paths.output, schemas.ENTRY_LINES, "entry_no").read()


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return spark.read.schema(_with_batch(schemas.ENTRY_LINES)).parquet(quarantine)
