"""Packing tokenized documents into full training sequences with a controlled mixture.

Sources are queues that a deficit round-robin serves: each round credits every queue with its
share of the round's tokens, and a document leaves once its queue's credit covers it. Unused
credit stays with the queue. Credits grow steadily within a round as well, and documents leave in
the order in which their credit is reached, so the mixture holds in each sequence as far as whole
documents allow. When a document leaves follows from the tokens queued up to it; no task has to
walk through the queues. A block of consecutive rounds is then cut into
sequences, which all are full but the block's last one.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from campusflow.llm.tables import broadcast_if_small, corpus, staged

SEQUENCE_TOKENS = 2048
ROUND_TOKENS = 1 << 16
ROUNDS_PER_BLOCK = 16
END_OF_TEXT = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary has a token of its own for this string, also where a text holds it.
END_MARK = "<|endoftext|>"

# How the vocabulary's tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks, with END_MARK as one more token after them."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_MARK: max(ranks.values()) + 1})


@cache
def load_patient_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(text: str | None, vocabulary: str) -> list[int]:
    """The ids of a text; null gives none.

    The fast tokenizer gives up on very long runs of white space. Such texts go to a slower one
    with the same vocabulary, whose file lies beside the ranks.
    """
    try:
        return load_tokenizer(vocabulary).encode(text or "", allowed_special="all")
    except ValueError:
        return load_patient_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def tokenize(documents: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """Rows doc_id, source, tokens (their number) and ids: compressed 16-bit token ids, ``end`` last."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, packed = [], []
                for text in part.column("text"):
                    ids = np.array(token_ids(text.as_py(), vocabulary) + [end], "<u2")
                    counts.append(len(ids))
                    packed.append(pack.compress(ids.tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                    ["doc_id", "source", "tokens", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("source").cast("string"), "text").mapInArrow(
        encode, f"doc_id {kind}, source string, tokens bigint, ids binary")


def queue_positions(rows: DataFrame) -> DataFrame:
    """Add ``queued``: the tokens in a row's source up to and with the row, in stored order.

    Rows have source, tokens, part and row (unique, ascending inside a part).
    """
    parts = rows.groupBy("source", "part").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part")) - F.col("n")
    offsets = staged(parts.select("source", "part", before.alias("offset")))
    inside = F.sum("tokens").over(Window.partitionBy("source", "part").orderBy("row"))
    counted = rows.withColumn("inside", inside).alias("r")
    return counted.join(
        broadcast_if_small(offsets).alias("o"), F.expr("r.source <=> o.source and r.part = o.part")
    ).select("r.*", (F.col("offset") + F.col("inside")).alias("queued")).drop("inside")


def deficit_rounds(rows: DataFrame, targets: dict[str | None, float] | None, round_tokens: int) -> DataFrame:
    """Add ``due``: after how many rounds, with fractions, the credit of a row's source covers it (with ``queued``).

    ``targets`` gives each source's weight; without it each source weighs as many tokens as it
    has, so that all queues end together. Sources without a weight follow at the weight of the
    smallest one.
    """
    totals = rows.groupBy("source").agg(F.sum("tokens").alias("weight"))
    if targets:
        weights = rows.sparkSession.createDataFrame([(k, float(v)) for k, v in targets.items()], "source string, weight double")
        totals = totals.alias("t").join(F.broadcast(weights).alias("w"), F.expr("t.source <=> w.source"), "left").select(
            "t.source", F.coalesce("w.weight", F.lit(float(min(targets.values())))).alias("weight"))
    credit = F.col("weight") / F.sum("weight").over(Window.partitionBy()) * float(round_tokens)
    credits = staged(totals.select("source", credit.alias("credit")))
    return rows.alias("r").join(broadcast_if_small(credits).alias("c"), F.expr("r.source <=> c.source")).select(
        "r.*", (F.col("queued") / F.col("credit")).alias("due"))


def cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Cut each row's ids where sequences of ``size`` tokens end."""
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            rows, columns, ids = [], ([], [], [], []), []
            for row, (packed, block, first) in enumerate(zip(*(part.column(c).to_pylist() for c in ("ids", "block", "first")), strict=True)):
                tokens = np.frombuffer(unpack.decompress(packed), "<u2").astype("<u4")
                start = 0
                while start < len(tokens):
                    sequence, offset = divmod(first + start, size)
                    length = min(size - offset, len(tokens) - start)
                    for column, value in zip(columns, (start, length, (block << 32) + sequence, offset), strict=True):
                        column.append(value)
                    ids.append(tokens[start:start + length].tobytes())
                    rows.append(row)
                    start += length
            taken = part.select(["doc_id", "source", "tokens"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, *(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                ["doc_id", "source", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])


def pack_documents(documents: DataFrame, vocabulary: str | None = None, targets: dict[str | None, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens`` tokens.

    Needs doc_id, text and source. A null or empty text is its end token alone; a null source is
    a queue of its own; each repeated row is packed. ``vocabulary`` is a file of token ranks that
    every executor can open (default: the 50k byte-level vocabulary in ``TOKENIZER_DIR``).
    Returns one row per piece: doc_id, source, doc_tokens, start (tokens of the document before
    it), length, sequence_id, offset (tokens of the sequence before it) and ids (32-bit little-endian).
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    stored = staged(tokenize(documents, vocabulary, end).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))
    queued = queue_positions(stored.select("source", "tokens", "part", "row"))
    ordered = deficit_rounds(queued, targets, ROUND_TOKENS).withColumn("block", F.ceil(F.col("due") / ROUNDS_PER_BLOCK - 1e-9))
    served = Window.partitionBy("block").orderBy("due", "source", "row")
    places = ordered.select("row", "block", (F.sum("tokens").over(served) - F.col("tokens")).alias("first"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored.join(places, "row").select("doc_id", "source", "tokens", "ids", "block", "first").mapInArrow(
        lambda batches: cut(batches, sequence_tokens),
        f"doc_id {kind}, source string, doc_tokens bigint, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary")


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(corpus(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
