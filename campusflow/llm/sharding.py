"""Sharding a table into parts of equal size by sampled splitters.

Keys are sampled in proportion to the size of their rows, so that quantiles of the sample
split the rows into ranges of about equal size. A range that turns out too full is sampled
and split again. Sizes summed over the ranges then say where each shard starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import broadcast_if_small, corpus, staged, uniform

SPLITS = 64
SAMPLES_PER_SPLIT = 16
RANGE_ROWS = 1_000_000


def split_ranges(rows: DataFrame, range_rows: int = RANGE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Deal rows with a unique ``key`` and a ``size`` into ordered ranges that one task can sort.

    No range with several rows holds over 1/32 of all sizes or ``range_rows`` rows. Returns the
    rows with a column ``range``, and each range's size and number of rows.
    """
    level, rows = 0, rows.withColumn("range", F.lit(0).cast("long"))
    while True:
        ranges = staged(rows.groupBy("range").agg(F.sum("size").alias("total"), F.count("*").alias("n")))
        everything = ranges.agg(F.sum("total")).first()[0] or 0
        full = staged(ranges.filter(
            (F.col("n") > 1) & ((F.col("total") > everything / 32) | (F.col("n") > range_rows))))
        if full.isEmpty():
            return rows, ranges
        chance = F.col("size") * (SPLITS * SAMPLES_PER_SPLIT) / F.col("total")
        sample = rows.join(broadcast_if_small(full), "range").filter(uniform(F.lit(level), F.col("key")) < chance)
        found = sample.groupBy("range").agg(F.sort_array(F.collect_list("key")).alias("keys"))
        step = F.greatest(F.floor(F.size("keys") / SPLITS), F.lit(1)).cast("int")
        splitters = staged(found.select("range", F.filter("keys", lambda k, i: i % step == step - 1).alias("splitters")))
        below = F.size(F.filter("splitters", lambda s: s <= F.col("key")))
        # A sample has under twice as many splitters as asked for, so ranges keep their order.
        rows = rows.join(broadcast_if_small(splitters), "range", "left").withColumn(
            "range", F.col("range") * 4096 + F.when(F.col("splitters").isNull(), 0).otherwise(below)).drop("splitters")
        level += 1


def shard_by_size(rows: DataFrame, shards: int) -> DataFrame:
    """Put rows with a unique ``key`` and a positive ``size`` into ``shards`` shards of near equal size.

    Shards are ranges of the key. Adds shard (from 0) and slot (the row's place in it, from 0).
    """
    rows, ranges = split_ranges(rows)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("size_before"),
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                           F.sum("total").over(Window.partitionBy()).alias("everything"))
    inside = Window.partitionBy("range").orderBy("key")
    placed = rows.withColumns({
        "start": F.sum("size").over(inside) - F.col("size"), "place": F.row_number().over(inside) - 1,
    }).join(broadcast_if_small(staged(starts)), "range")
    middle = F.col("size_before") + F.col("start") + F.col("size") / 2
    placed = staged(placed.withColumns({
        "shard": F.least(F.floor(middle * shards / F.col("everything")), F.lit(shards - 1)).cast("int"),
        "place": F.col("rows_before") + F.col("place"),
    }).drop("range", "start", "size_before", "rows_before", "everything"))
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("place") - F.col("first")).drop("place", "first")


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard of every document, by bytes of text; equal texts lie next to each other.

    Needs doc_id and text. The size is the text's bytes plus 1, so an empty or null text has
    size 1. Repeated rows are sharded like others. Returns doc_id, size, text_crc32, shard, slot.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.struct(F.xxhash64(text).alias("text"), F.monotonically_increasing_id().alias("row")).alias("key")))
    return shard_by_size(rows, shards).drop("key")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    return shard_documents(corpus(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
