"""What several text operators share: ASCII lower case, stored steps and table reads."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labourlake.session import fresh_output


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


# The list that takes the folders now written, if anyone asked for them.
_noted: ContextVar[list[str] | None] = ContextVar("noted", default=None)


@contextmanager
def written_steps() -> Iterator[list[str]]:
    """Lists the folders that :func:`stored` writes within the block, in order."""
    folders: list[str] = []
    token = _noted.set(folders)
    try:
        yield folders
    finally:
        _noted.reset(token)


def remove_steps(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete folders listed by :func:`written_steps` once nothing reads them any more."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work behind it nor depend on the
    executors that did it.
    The folder stays until a caller that listed it removes it.
    """
    path = fresh_output(df.sparkSession, name)
    df.write.parquet(path)
    if (folders := _noted.get()) is not None:
        folders.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a tables folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of few rows, which bounds the memory that long texts take in Python."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class Kept:
    """A function that keeps its results in the process that made them.

    Sent to a task, it takes the function along but none of its results.
    """

    def __init__(self, make: Callable):
        self.make, self.results = make, {}

    def __call__(self, *args):
        if args not in self.results:
            self.results[args] = self.make(*args)
        return self.results[args]

    def __reduce__(self):
        return Kept, (self.make,)
