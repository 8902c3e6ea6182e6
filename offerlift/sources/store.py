"""Sinks for derived tables: versioned Parquet folders, and catalog tables that point at them.

A write never touches what earlier ones left. It makes a new folder ``v=<number>`` beside them, which counts
from the moment it is complete. Results read before a rewrite therefore keep their rows, and a
write that stops midway leaves the last complete version in force. Old versions stay until the
storage's own clean-up removes them.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMPLETE = "_SUCCESS"


def _file_system(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all complete versions at ``path`` in ascending order."""
    folder, system = _file_system(spark, path)
    if not system.exists(folder):
        return []
    names = [s.getPath().getName() for s in system.listStatus(folder) if s.isDirectory()]
    numbers = sorted(int(n[2:]) for n in names if n.startswith("v=") and n[2:].isdigit())
    return [n for n in numbers if system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/v={n}/{COMPLETE}"))]


def new_version(path: str) -> str:
    """Folder for a version newer than any before it."""
    return f"{path.rstrip('/')}/v={time.time_ns()}"


def mark_complete(spark: SparkSession, version: str) -> None:
    """Put a version in force that was not written by one Spark job, which would do so itself."""
    mark, system = _file_system(spark, f"{version}/{COMPLETE}")
    system.create(mark, True).close()


def newest(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version at ``path``, or None."""
    found = complete_versions(spark, path)
    return f"{path.rstrip('/')}/v={found[-1]}" if found else None


def save_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the newest version at ``path`` and return that version's folder."""
    version = new_version(path)
    df.write.partitionBy(*partition_by).parquet(version) if partition_by else df.write.parquet(version)
    return version


def load_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version at ``path``."""
    version = newest(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(version)


def save_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` as the newest version at ``path`` and let the catalog table ``name`` point at it.

    The table is made if there is none. A table whose files the catalog owns is left alone and the call
    fails, since replacing it would delete them.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and was not made by save_table")
    version = save_parquet(df, path)
    if exists and spark.table(name).schema == spark.read.parquet(version).schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        return
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, version, "parquet")


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """Read the catalog table ``name``."""
    return spark.table(name)
