"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ..sources.store import shared_dir

WHITE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE}]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new shared folder for the tables an operator needs on its way; it is removed when the operator is done."""
    folder = f"{shared_dir(spark)}/llm/scratch-{uuid4().hex}"
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to ``folder``, by default the shared one, and return the written table.

    It cuts the lineage for good (a lost executor rereads files), fixes the rows for
    every later reader, and tells Spark the table's size before it plans a join.
    """
    spark = df.sparkSession
    path = f"{folder or f'{shared_dir(spark)}/llm'}/{label}-{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``most`` bytes, so that a worker's memory doesn't depend on how long texts are."""
    for batch in batches:
        rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def map_columns(df: DataFrame, inputs: list[str], keep: list[str], added: list[StructField],
                task: Callable[[], Callable[..., list]]) -> DataFrame:
    """``keep`` columns of ``df`` plus columns computed from ``inputs`` in Arrow batches.

    ``task()`` runs once per Spark task and returns a function that takes one Arrow
    array per input column and returns one list (or Arrow array) per added column.
    """
    columns = list(dict.fromkeys([*keep, *inputs]))
    schema = StructType([df.schema[c] for c in keep] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = task()
        for batch in pieces(batches):
            got = work(*[batch.column(columns.index(c)) for c in inputs])
            made = [batch.column(columns.index(c)) for c in keep] + [
                x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x, arrow_type(f)) for x, f in zip(got, added)]
            yield pa.RecordBatch.from_arrays(made, names=[f.name for f in schema.fields])

    return df.select(*columns).mapInArrow(run, schema)


def arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)
