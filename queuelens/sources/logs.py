"""Readers for the service logs, as tables or as streams.

Each log is a Parquet dataset named ``<name>.parquet`` inside a data folder
(a single file or a folder of part files). Readers always declare the schema;
Parquet scans then prune columns and push filters down on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from queuelens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of log ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one log as a batch DataFrame with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def check_partitions(num_partitions: int | None) -> None:
    """Refuse a partition count that is not a whole number above 0 (None means the default)."""
    if num_partitions is not None and (
        not isinstance(num_partitions, int) or isinstance(num_partitions, bool) or num_partitions <= 0
    ):
        raise ValueError(f"num_partitions must be a whole number above 0, got {num_partitions!r}")


def read_requests(
    spark: SparkSession,
    path: str,
    schema: T.StructType = schemas.REQUESTS,
    streaming: bool = False,
    num_partitions: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a request log as a table or a stream with a declared schema.

    ``num_partitions`` (when given) must be above 0 and is checked before any
    read; the table is then hash-spread into exactly that many partitions. A
    stream is read in file order (oldest first), ``max_files_per_trigger``
    files per micro-batch.
    """
    check_partitions(num_partitions)
    if streaming:
        df = read_stream(spark, path, schema, max_files_per_trigger)
    else:
        df = spark.read.schema(schema).parquet(path)
    if num_partitions is not None:
        df = df.repartition(num_partitions)
    return df


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a Parquet folder as a stream, oldest file first.

    A path that names one local Parquet file is read through its folder with
    a file name filter, since file streams watch folders; other paths,
    including cluster storage, are read as folders.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        folder, name = os.path.split(path.removeprefix("file://"))
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def _is_local_file(path: str) -> bool:
    """True for a single file on the local file system (cluster paths are folders)."""
    if "://" in path and not path.startswith("file://"):
        return False
    return os.path.isfile(path.removeprefix("file://"))


def read_log_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream one of the service logs from ``path`` with its declared schema."""
    return read_stream(spark, path, schemas.BY_NAME[name], max_files_per_trigger)
