"""Exact copies found by a stream that never forgets a text.

New files are read once. Each row leaves a digest of its text and a locator, the file and
the row it stands in. A second stream counts rows per digest and remembers which row is
kept; this state lies in RocksDB on the executors' disks, is backed up in the stream's
checkpoint and has no expiry, so a copy is found however late it arrives. Where a digest
was seen before, the texts are fetched by their locators and compared in full, so two
different texts with the same digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import STATE_ON_DISK
from .frames import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GROUPS = "digest binary, n long, kept struct<id: {id}, file: string, row: long>, batch long"


def lower_ascii(text: str) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; empty for null."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value else spark.conf.unset(key)


class CopyIndex:
    """The texts seen so far under ``folder``, which outlives the session; one writer at a time.

    ``source`` is a folder of Parquet files (or one file) that may grow between calls of
    ``update``. ``digest`` gives the binary key of a text.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str, id: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256):
        self.spark, self.source, self.folder = spark, source.rstrip("/"), folder.rstrip("/")
        self.schema = spark.read.parquet(source).schema
        self.id, self.text, self.digest = id, text, digest
        self.kind = self.schema[id].dataType.simpleString()

    def _rows(self, files: DataFrame, *columns: Column) -> DataFrame:
        return files.select(F.col(self.id).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), *columns)

    def _run(self, writer, name: str) -> None:
        writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()

    def update(self) -> None:
        """Take in all files that arrived since the last call. A stopped call is finished by the next one."""
        # Streams take a single file only by a pattern, here one that matches nothing else.
        files = self.spark.readStream.schema(self.schema).parquet(f"{self.source[:-1]}[{self.source[-1]}]")
        rows = self._rows(files, self.digest(lower_ascii(self.text)).alias("digest"))
        self._run(rows.writeStream.format("parquet").option("path", f"{self.folder}/rows"), "rows")

        def keep(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/groups/batch={batch}")

        seen = self.spark.readStream.schema(rows.schema).parquet(f"{self.folder}/rows")
        groups = seen.groupBy("digest").agg(F.count("*").alias("n"), F.max(F.struct("id", "file", "row")).alias("kept"))
        with _state_on_disk(self.spark):
            self._run(groups.writeStream.outputMode("update").foreachBatch(keep), "groups")

    def _texts(self, wanted: DataFrame) -> DataFrame:
        """The ``wanted`` rows (file, row, digest) with their whole texts, read again by their locators."""
        files = self._rows(self.spark.read.schema(self.schema).parquet(self.source), lower_ascii(self.text).alias("text"))
        return files.join(wanted.select("file", "row", "digest"), ["file", "row"])

    def decisions(self) -> DataFrame:
        """Per row seen: its id, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Texts are equal when identical but for the case of A-Z; a null text is empty. Of
        equal texts the row with the largest id is kept, of repeated ids the last by file
        and row. A null id counts as the smallest.
        """
        rows = self.spark.read.parquet(f"{self.folder}/rows")
        changes = self.spark.read.schema(_GROUPS.format(id=self.kind)).parquet(f"{self.folder}/groups")
        groups = changes.groupBy("digest").agg(F.max(F.struct("n", "kept")).alias("g")).select("digest", "g.*")
        found = stored(rows.join(groups, "digest"), "copies", self.folder)
        texts = self._texts(found.where("n > 1"))
        mixed = stored(texts.select("digest", "text").distinct().groupBy("digest").count().where("count > 1").select("digest"), "mixed", self.folder)
        if not mixed.isEmpty():
            texts = self._texts(found.join(mixed, "digest", "left_semi"))
            apart = texts.groupBy("digest", "text").agg(F.count("*").alias("n"), F.max(F.struct("id", "file", "row")).alias("kept"))
            found = found.join(mixed, "digest", "left_anti").unionByName(texts.join(apart, ["digest", "text"]).select(*found.columns))
        return found.select(
            F.col("id").alias(self.id), F.col("kept.id").alias("keep_id"), F.col("n").alias("group_size"),
            ((F.col("kept.file") == F.col("file")) & (F.col("kept.row") == F.col("row"))).alias("kept"), "digest")
