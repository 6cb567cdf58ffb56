"""Snapshots of whole tables and restore by insert-if-absent.

A snapshot is one folder holding one folder per table and a small JSON record of the
save time. Tables are saved as Parquet, or as JSON text for tools that read nothing else.
Both keep types, NULLs, ``''`` and repeated rows, so reading a snapshot back gives the
saved rows exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sources.json_rows import read_json, write_json


def snapshot_path(root: str, stamp: str) -> str:
    return f"{root.rstrip('/')}/snapshot={stamp}"


def _stamp(as_of: str) -> str:
    return "".join(ch for ch in as_of if ch.isalnum())


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str, as_of: str, kind: str = "parquet") -> str:
    """Write every table whole under a new snapshot folder, with the save time beside them.

    The folder is named by the save time plus a unique suffix and must not exist yet;
    nothing already under ``root`` is touched.
    """
    path = snapshot_path(root, f"{_stamp(as_of)}-{uuid.uuid4().hex[:12]}")
    for name, df in tables.items():
        if kind == "json":
            write_json(df, f"{path}/{name}")
        else:
            df.write.mode("errorifexists").parquet(f"{path}/{name}")
    spark.createDataFrame([(as_of, sorted(tables), kind)], "saved_at string, tables array<string>, kind string").select(
        F.to_timestamp("saved_at").alias("saved_at"), "tables", "kind"
    ).coalesce(1).write.mode("errorifexists").json(f"{path}/_saved_at")
    return path


def read_snapshot(spark: SparkSession, path: str, schemas: dict) -> dict[str, DataFrame]:
    """The tables of a snapshot, each with its declared schema."""
    meta = spark.read.schema("tables array<string>, kind string").json(f"{path}/_saved_at").first()
    if meta["kind"] == "json":
        return {name: read_json(spark, f"{path}/{name}", schemas[name]) for name in meta["tables"]}
    return {name: spark.read.schema(schemas[name]).parquet(f"{path}/{name}") for name in meta["tables"]}


def saved_at(spark: SparkSession, path: str):
    return spark.read.schema("saved_at timestamp, tables array<string>").json(f"{path}/_saved_at").first()["saved_at"]


def absent_rows(live: DataFrame, saved: DataFrame) -> DataFrame:
    """The saved rows whose first column has no equal in the live table."""
    key = live.columns[0]
    return saved.join(live.select(F.col(key).alias("__live")), F.col(key).eqNullSafe(F.col("__live")), "left_anti")


def restore_absent(live: DataFrame, saved: DataFrame) -> DataFrame:
    """Live rows plus the saved rows whose first column is absent from the live table."""
    return live.unionByName(absent_rows(live, saved).select(*[c for c in live.columns if c in saved.columns]), True)
