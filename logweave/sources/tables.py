"""Catalog tables: full-refresh loads, keyed tables and reads of their current rows.

Tables live in the session catalog as Parquet tables, so on a cluster they sit in the shared
warehouse and any Spark SQL user can query them. A full refresh is ``CREATE DATABASE IF NOT
EXISTS``, ``CREATE TABLE IF NOT EXISTS`` and ``INSERT OVERWRITE``; inputs are never moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_DATABASE = "logweave"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")


def qualified(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def table_location(spark: SparkSession, database: str, table: str) -> str:
    """Folder of a table: ``<database location>/<table>``."""
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{table}"


def ensure_table(spark: SparkSession, df: DataFrame, table: str, database: str = DEFAULT_DATABASE,
                 partition_by: tuple[str, ...] = ()) -> str:
    """Create the database and the table with ``df``'s schema when missing; return its name.

    The table is placed at an explicit folder inside the database, so that a catalog that has
    forgotten the table (a session-local catalog) finds its files again instead of failing.
    """
    ensure_database(spark, database)
    name = qualified(database, table)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    loc = table_location(spark, database, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(df)}) USING parquet{part} LOCATION '{loc}'")
    return name


def table_reload(df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Full refresh: create the database and table if missing, empty the table, load ``df``."""
    spark = df.sparkSession
    name = ensure_table(spark, df, table, database)
    existing = [f.name for f in spark.table(name).schema.fields]
    if existing != df.columns:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        name = ensure_table(spark, df, table, database)
    df.write.insertInto(name, overwrite=True)
    return spark.table(name)


def reset_table(spark: SparkSession, df: DataFrame, table: str, database: str = DEFAULT_DATABASE) -> str:
    """Create the table when missing and empty it, as before the first run of a job."""
    name = ensure_table(spark, df, table, database)
    spark.createDataFrame([], df.schema).write.insertInto(name, overwrite=True)
    return name


def current_cells(rows: DataFrame, key: str, version: str, cells: Iterable[str]) -> DataFrame:
    """One row per key: each cell from the newest version where it is not NULL, and the newest ``version``.

    Of cells with the same version, the greatest counts.
    """
    # max_by skips rows whose ordering is NULL, so NULL cells never win.
    newest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(version, c))).alias(c) for c in cells]
    return rows.groupBy(key).agg(*newest, F.max(version).alias(version))


def keyed_table_scan(spark: SparkSession, table: str, mapping: Mapping[str, str], database: str = DEFAULT_DATABASE,
                     key: str = "row_key", version: str | None = None) -> DataFrame:
    """Read a keyed table with chosen cells renamed: ``mapping`` is {stored column: new name}.

    A table that keeps several versions of a row names the column that orders them as ``version``; its
    current rows are read.
    """
    t = spark.table(qualified(database, table))
    if version is not None:
        t = current_cells(t, key, version, mapping)
    return t.select(t[key], *[t[c].alias(n) for c, n in mapping.items()])


def append_batch(df: DataFrame, table: str, database: str = DEFAULT_DATABASE, partition: str = "batch_id",
                 batch: int | None = None) -> DataFrame:
    """Append ``df`` to a table partitioned by ``partition``, replacing only the partitions it holds.

    With ``batch``, ``df`` is all of that batch, and replaces it also when ``df`` has no rows.

    Results accumulate over batches, and writing a batch again replaces its own rows instead of
    adding them twice.
    """
    spark = df.sparkSession
    cols = [c for c in df.columns if c != partition] + [partition]
    ordered = df.select(*cols)
    name = ensure_table(spark, ordered, table, database, partition_by=(partition,))
    if batch is not None:
        kept = ", ".join(f"`{c}`" for c in cols[:-1])
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition} = {int(batch)}) SELECT {kept} FROM {{rows}}", rows=ordered)
        return spark.table(name)
    # Catalog inserts take the overwrite mode from the session, not from write options.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        ordered.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
    return spark.table(name)
