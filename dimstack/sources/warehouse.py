"""Where jobs write their tables, and the file-system steps around writing.

Tables live under a shared folder taken from the session: the cluster's
``spark.checkpoint.dir``. Only when that is unset on a local master (a laptop or
a test) does the library pick a local folder of its own and register it as the
checkpoint folder, so that lineage cuts and tables land in the same place.

All file-system calls go through Hadoop's ``FileSystem`` so paths may be HDFS,
object stores or local folders alike.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROOT_FOLDER = "dimstack"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder "
                               "for their tables and lineage cuts")
        root = tempfile.mkdtemp(prefix="dimstack-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{root.rstrip('/')}/{ROOT_FOLDER}/_checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{ROOT_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------- file system

def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).getFileStatus(_jvm_path(spark, path)).isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty marker file."""
    out = _fs(spark, path).create(_jvm_path(spark, path), True)
    out.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when absent)."""
    fs = _fs(spark, folder)
    p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


# ------------------------------------------------------------------ partitions

def partition_text(value) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return str(value)


def partition_dir(table: str, column: str, value) -> str:
    return f"{table.rstrip('/')}/{column}={partition_text(value)}"


def overwrite_partition(df: DataFrame, table: str, column: str, value) -> str:
    """Replace exactly one partition ``column=value`` of a Parquet table.

    The rows must all carry ``value`` in ``column``; the column itself is stored
    in the folder name, as Spark's partitioned writer does. Other partitions are
    never touched, so rerunning a period changes nothing but that period.
    """
    target = partition_dir(table, column, value)
    df.drop(column).write.mode("overwrite").parquet(target)
    return target


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet table with its full schema, partition columns included.

    Filters on partition columns prune folders before any file is opened.
    """
    return (spark.read.schema(schema).option("basePath", table).parquet(table)
            .select(*[f.name for f in schema.fields]))


def write_partitioned(df: DataFrame, path: str, columns: list[str] | tuple[str, ...] | str,
                      dynamic: bool = False) -> None:
    """Write a Parquet table partitioned by ``columns``, replacing it (or, with
    ``dynamic``, only the partitions present in ``df``).

    A rebalance on the partition columns first gathers each partition's rows
    into few tasks, so a partition gets a few large files rather than one small
    file per task; adaptive execution splits a partition that is too large.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    writer = df.hint("rebalance", *cols).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*cols).parquet(path)


def stage(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Used to materialise an intermediate result once (a lineage cut that
    survives lost executors) before many jobs read slices of it.
    """
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.mode("overwrite").parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def stage_once(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """As ``stage``, but a table that is complete at ``path`` is read instead of written again."""
    if path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return read_table(df.sparkSession, path, df.schema)
    return stage(df, path, partition_by)


def read_partition(spark: SparkSession, table: str, schema: T.StructType, column: str, value) -> DataFrame:
    """Rows of one partition, with the partition column restored."""
    field = next(f for f in schema.fields if f.name == column)
    data_schema = T.StructType([f for f in schema.fields if f.name != column])
    path = partition_dir(table, column, value)
    return (spark.read.schema(data_schema).parquet(path)
            .withColumn(column, F.lit(partition_text(value)).cast(field.dataType))
            .select(*[f.name for f in schema.fields]))


def read_slice(rows: DataFrame, table: str, column: str, value) -> DataFrame:
    """The rows of one value of ``column`` from ``rows``, which are stored by it at ``table``; none if it has no folder.

    Unlike a filter on the whole table, this tells Spark how small the slice is, so that
    a join with it can do without a shuffle.
    """
    if not path_exists(rows.sparkSession, partition_dir(table, column, value)):
        return rows.where(F.lit(False))
    return read_partition(rows.sparkSession, table, rows.schema, column, value)


def folder_bytes(spark: SparkSession, folder: str) -> int:
    return _fs(spark, folder).getContentSummary(_jvm_path(spark, folder)).getLength()


# ------------------------------------------------------------------ small files

def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file."""
    out = _fs(spark, path).create(_jvm_path(spark, path), True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    source = _fs(spark, path).open(_jvm_path(spark, path))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def put_in_place(spark: SparkSession, path: str, target: str) -> bool:
    """Give a finished file its final name; False if that name is taken."""
    if path_exists(spark, target):
        return False
    return bool(_fs(spark, path).rename(_jvm_path(spark, path), _jvm_path(spark, target)))


def source_stamp(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever one of the tables is written anew."""
    stamps = []
    for path in paths:
        fs, p = _fs(spark, path), _jvm_path(spark, path)
        held = fs.getContentSummary(p)
        stamps.append(f"{path} {held.getLength()} {held.getFileCount()} {fs.getFileStatus(p).getModificationTime()}")
    return "\n".join(stamps)
