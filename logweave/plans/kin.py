"""Batch jobs over child/parent text lines (``kin_lines``): loads, two-hop self-joins and closure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import kinship as K
from logweave.session import materialize
from logweave.sources.exports import delimited_export
from logweave.sources.lines import read_table
from logweave.sources.tables import DEFAULT_DATABASE, ensure_database, keyed_table_scan, reset_table, table_reload

KIN_TABLE = "kin_lines"


def kin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(child, parent) of every line by position, header and repeats kept."""
    return K.edge_table(read_table(spark, data_dir, KIN_TABLE))


def kin_table_load(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Full refresh of the edge table: create database and table if missing, empty it, load every line."""
    return table_reload(kin_edges(spark, data_dir), "kin_edges", database)


def _export_dir(spark: SparkSession, database: str, name: str) -> str:
    ensure_database(spark, database)
    return f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/exports/{name}"


def selfjoin_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reload the edge table, join it with itself and replace ``out_dir`` with
    ``grandchild grandparent`` lines (NULL as \\N); return the exported pairs.

    They are written as a table of this run first, so the result can be read after later runs."""
    edges = kin_table_load(spark, data_dir, database)
    paths = materialize(K.two_hop_paths(edges), "two-hop-paths")
    delimited_export(paths, out_dir or _export_dir(spark, database, "selfjoin"))
    return paths


def kin_keyed_load(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reset the keyed edge table and load it: row key child:parent, NULL keys rejected."""
    keyed = K.keyed_edges(kin_edges(spark, data_dir))
    reset_table(spark, keyed, "kin_keyed_edges", database)
    return table_reload(keyed, "kin_keyed_edges", database)


def selfjoin_keyed_store(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Reset both keyed tables, load the edges and store the distinct two-hop pairs in the result."""
    keyed = kin_keyed_load(spark, data_dir, database)
    return table_reload(K.two_hop_keyed(keyed), "kin_keyed_pairs", database)


def two_hop_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.two_hop_path_counts(kin_edges(spark, data_dir))


def grandchildren_per_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.grandchildren_per_ancestor(K.two_hop_keyed(K.keyed_edges(kin_edges(spark, data_dir))))


def children_per_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.children_per_parent(kin_edges(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.ancestor_closure(kin_edges(spark, data_dir))


def kin_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.key_collisions(kin_edges(spark, data_dir))


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bag of two-hop paths, without the table load and export."""
    return K.two_hop_paths(kin_edges(spark, data_dir)).select(
        F.col("grandchild"), F.col("grandparent"))


def keyed_edges_scan(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the keyed edge table, then read it back with its cells renamed to columns."""
    kin_keyed_load(spark, data_dir, database)
    return keyed_table_scan(spark, "kin_keyed_edges", {"child": "childname", "parent": "parentname"}, database)


def kin_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone's family: all people linked by any chain of parent and child records."""
    return K.families(kin_edges(spark, data_dir))


def kin_related_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Couples with children who are related by blood, with their nearest common ancestor."""
    return K.related_parents(kin_edges(spark, data_dir))
