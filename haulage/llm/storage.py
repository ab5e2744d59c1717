"""Binary files in the shared folder, written and range-read from inside tasks.

Spark has no writer for custom binary formats, so tasks write such files
through Arrow's file systems (local, HDFS, S3, ...). Every attempt of a task
takes a name of its own; the rows that a task returns name the files it
finished, and only files named in the committed rows count. A retried or
speculative task therefore never damages a file that another one wrote.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from haulage.session import filesystem, ship_package, table_path, work_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, in the folder all executors share."""
    ship_package(spark)
    return work_path(spark, "llm", job, unique=True)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at once to Python, as a row's text can be very long."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, which ends its lineage there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now; it does once their plans are collected."""
    spark.range(1).count()  # Spark holds on to its last job until the next one
    spark.sparkContext._jvm.System.gc()


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``stored`` wrote in this run and that no later step reads."""
    files, place = filesystem(spark, path)
    files.delete(place, True)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """(Arrow file system, path in it) of a URI or an absolute path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, suffix: str):
    """(URI, output stream) of a new file, named so that no other attempt takes it."""
    files, path = resolve(folder)
    files.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", files.open_output_stream(f"{path}/{name}")


def open_file(uri: str):
    """A seekable input, for reading ranges of the file."""
    files, path = resolve(uri)
    return files.open_input_file(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal the rows of a small table that names files over as many tasks."""
    return files.repartition(max(1, files.count()))


class SharedFile:
    """A small file that the driver reads and every worker gets, such as a vocabulary."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as source:
            data = source.read()
        self.id = hashlib.sha1(data).hexdigest()
        self.data = spark.sparkContext.broadcast(data)


_BUILT: dict[tuple[str, str], object] = {}


def built(make: Callable[[bytes], object], shared: SharedFile):
    """``make`` of the file's bytes, built once in each worker."""
    key = (make.__qualname__, shared.id)
    if key not in _BUILT:
        _BUILT[key] = make(shared.data.value)
    return _BUILT[key]
