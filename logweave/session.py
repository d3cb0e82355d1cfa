"""Session settings the jobs rely on.

All jobs compute in UTC, so the session time zone is pinned before any timestamp is parsed or
shown. Lineage is cut by writing Parquet tables in the shared folder named by
``spark.checkpoint.dir``, or beside the tables of the warehouse when the session names none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Folders and catalog tables that the running ``build_table`` made for its own use; None outside of one.
_own_scratch: ContextVar[list[tuple[str, str]] | None] = ContextVar("own_scratch", default=None)


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: request times are UTC and local time is a fixed offset."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The value comes from ``spark.checkpoint.dir``. When that is unset, a folder in the warehouse
    is used, which all executors share too.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF)
        except Exception:
            root = None
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, which may be any that Spark reads, and the path in it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    store, found = _file_system(spark, path)
    return store.exists(found)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    store, found = _file_system(spark, path)
    return [f.getPath().getName() for f in store.listStatus(found)] if store.exists(found) else []


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/logweave/{name}/{uuid.uuid4().hex}"
    _note_scratch("folder", path)
    return path


def _note_scratch(kind: str, name: str) -> None:
    made = _own_scratch.get()
    if made is not None:
        made.append((kind, name))


def note_scratch_table(table: str) -> None:
    """Have the catalog table ``table``, just named by the caller, dropped together with its scratch folder."""
    _note_scratch("table", table)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared checkpoint root and
    return a DataFrame reading it: the lineage is cut, and reads are columnar."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def build_table(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the DataFrame that ``build`` returns as ``materialize`` does, then delete the scratch
    folders and tables that ``build`` made on the way, also when it fails.

    Only what this call made is deleted. DataFrames that ``build`` passes out by other ways than its
    result can't be read afterwards. Calls may be nested and may run in several threads.
    """
    path = scratch_dir(spark, name)
    made: list[tuple[str, str]] = []
    token = _own_scratch.set(made)
    try:
        df = build()
        df.write.parquet(path)
    finally:
        _own_scratch.reset(token)
        for kind, scratch in made:
            if kind == "table":
                spark.sql(f"DROP TABLE IF EXISTS {scratch}")
            else:
                store, found = _file_system(spark, scratch)
                store.delete(found, True)
    return spark.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few rows of the driver as a DataFrame with the DDL ``columns``, planned as local data: quicker to write than parallelized rows."""
    if not rows:
        return spark.createDataFrame([], columns)
    names = [c.split()[0] for c in columns.split(",")]
    return spark.createDataFrame(pa.table({n: list(values) for n, values in zip(names, zip(*rows))}), columns)
