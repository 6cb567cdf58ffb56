"""Typed reads of the raw tables.

``load_table`` checks a table's Parquet footer against its declared schema before
reading, so a missing or retyped column stops the job instead of turning into
NULLs. Only the footer is consulted on the driver; the rows are read by executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.sources.json_rows import read_json
from campusflow.sources.schemas import SCHEMAS, SIDE_SCHEMAS
from campusflow.sources.store import TableStore


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def table_path(base: str, table: str, kind: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{table}.{kind}"


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    # Parquet may mark nested children as required; only names and types matter here.
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        have = {f.name: f.dataType for f in stored.fields}
        return all(f.name in have and _same_type(f.dataType, have[f.name]) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(declared.elementType, stored.elementType)
    if isinstance(declared, T.MapType) and isinstance(stored, T.MapType):
        return _same_type(declared.keyType, stored.keyType) and _same_type(
            declared.valueType, stored.valueType
        )
    return declared == stored


def check_schema(table: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif not _same_type(field.dataType, have[field.name]):
            problems.append(
                f"{field.name}: stored {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def load_table(spark: SparkSession, base: str, table: str, kind: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema, failing on a mismatch.

    ``kind`` is ``parquet``, or ``json`` for files with one object a line. JSON has no types in a
    footer, so there a mismatch stops the job once the row is read.
    """
    declared = (SCHEMAS | SIDE_SCHEMAS)[table]
    path = table_path(base, table, kind)
    if kind == "json":
        return read_json(spark, path, declared)
    check_schema(table, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def load_published(spark: SparkSession, paths: list[str], table: str) -> DataFrame:
    """Read a published table version; columns that jobs added come after the declared ones."""
    declared = (SCHEMAS | SIDE_SCHEMAS)[table]
    stored = spark.read.option("mergeSchema", "true").parquet(*paths).schema
    check_schema(table, stored, declared)
    added = [f for f in stored.fields if f.name not in declared.fieldNames()]
    return spark.read.schema(T.StructType([*declared.fields, *added])).parquet(*paths)


class Tables:
    """The tables under one base folder, loaded lazily and at most once.

    With a store, a table that jobs have published there is read in its current version,
    so each job sees what earlier ones wrote.

    Timestamps are UTC instants, and every day or hour derived from them is a UTC
    one, so the session time zone is pinned to UTC.
    """

    def __init__(self, spark: SparkSession, base: str, store: TableStore | None = None):
        self.spark = spark
        self.base = base
        self.store = store
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SCHEMAS | SIDE_SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            parts = self.parts(table)
            raw = parts == [table_path(self.base, table)]
            self._cache[table] = load_table(self.spark, self.base, table) if raw else load_published(self.spark, parts, table)
        return self._cache[table]

    def parts(self, table: str) -> list[str]:
        """The folders or files whose union is the table."""
        published = self.store is not None and self.store.current_version(table) is not None
        return self.store.parts(table) if published else [table_path(self.base, table)]

    def __getitem__(self, table: str) -> DataFrame:
        return getattr(self, table)

    def register(self) -> list[str]:
        """Register every table as a temporary view under its own name, typed.

        Later SQL in the same session (``spark.sql("... FROM registrations")``)
        then reads the declared schemas, never inferred ones.
        """
        for name in SCHEMAS:
            self[name].createOrReplaceTempView(name)
        return list(SCHEMAS)


def null_cells(df: DataFrame) -> Column:
    """Total NULL cells over all top-level columns; a NULL list or map counts once.

    Each row's NULLs are added up first, so the aggregate keeps one running sum
    however wide the table is.
    """
    per_row = reduce(lambda a, b: a + b, [F.col(f"`{c}`").isNull().cast("int") for c in df.columns])
    return F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint")


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row describing a table: its size, width and NULL cells, in one pass."""
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        null_cells(df).alias("null_cells"),
    )
