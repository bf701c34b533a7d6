"""Typed access to the source tables.

Tables are read with their declared schemas (never inferred), so a column that
changes type upstream fails the read instead of silently shifting results.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from .. import schemas

log = logging.getLogger(__name__)

# CSV options for the delivered files: quoted fields may span lines, and NULL is
# written as \N so that an empty string survives a round trip.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema. ``fmt`` is ``parquet`` or ``csv``."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS).csv(path)
    return reader.format(fmt).load(path)


def read_delivered_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A delivered text file with a header, in which an empty field may be unquoted.

    Such a file can't tell an empty text from a missing one: text columns get ``''``, numbers
    and dates NULL. All other values arrive as they were written, outer spaces and line
    breaks in quoted fields included.
    """
    options = {**CSV_OPTIONS, "nullValue": "", "lineSep": "\n"}
    rows = spark.read.schema(schema).options(**options).csv(path)
    return rows.fillna("", [f.name for f in schema.fields if isinstance(f.dataType, StringType)])


@dataclass(frozen=True)
class SourceTables:
    """The eleven source tables under one folder, as ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str
    suffix: str = ".parquet"
    fmt: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}{self.suffix}"

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.SOURCES:
            raise AttributeError(name)
        return read_table(self.spark, self.path(name), schemas.SOURCES[name], self.fmt)

    def table(self, name: str) -> DataFrame:
        return self.__getattr__(name)


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique surrogate ``BIGINT`` id.

    The values depend on how the input is split into tasks, so they are only stable
    once written; ``stage`` writes them before any later stage reads them. Identical
    input rows get different ids, which keeps them apart under later DISTINCTs.
    """
    return df.withColumn(name, F.monotonically_increasing_id())
