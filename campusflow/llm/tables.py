"""Tables of the text corpus, and tables that a job writes for its own later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.session import work_dir

# ASCII white space: what separates words.
WHITE = " \t\n\x0b\x0c\r"
# A side of a join is broadcast only after it was counted and has at most so many rows.
BROADCAST_ROWS = 50_000
# Texts go to Python workers in batches of about this size, as Spark's usual 10,000 rows may take any.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def bound_batches(spark: SparkSession) -> None:
    """Bound the bytes of Arrow batches in this session, unless it has a bound of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(df: DataFrame) -> DataFrame:
    """Write the rows to the shared work folder and read them from there.

    What follows no longer depends on the executors that made the rows, and reads only the
    columns it needs.
    """
    bound_batches(df.sparkSession)
    path = f"{work_dir(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of a staged table, if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def word_list(text: Column) -> Column:
    """The words of a text: runs without ASCII white space. Null gives none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), WHITE, " " * len(WHITE))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(word_list(text)).cast("long")


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on the keys alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") + 0.5) / float(1 << 53)
