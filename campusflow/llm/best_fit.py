"""Best-fit packing: whole documents into as few training sequences as possible.

Documents arrive in any order and are placed as they come, a few hundred at a time with the
longest pieces first. A fixed number of sequences is open at a time, kept in a bitset by their free space: the lowest bit at or above a document's length is the
sequence it fits best. When none has room, the fullest one closes and a new one opens. So memory
does not grow with the input, documents are read once and nothing is shuffled: each task packs the
documents it reads, and wastes at most what its last open sequences leave free.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm.packing import VOCABULARY, token_ids
from campusflow.llm.tables import corpus

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 4096
END_OF_TEXT = 2
# Documents that are placed and written out together.
ROWS_AT_ONCE = 500


class OpenSequences:
    """At most ``limit`` sequences with room left, by their free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.with_space = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit s is set while a sequence has s tokens free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        sequence = self.with_space[space].pop()
        if not self.with_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length`` tokens, and the tokens before it there."""
        roomy = self.spaces >> length
        if roomy:
            space = length + (roomy & -roomy).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.size, self.made
            self.made += 1
        if left := space - length:
            self.with_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def piece_lengths(tokens: int, size: int) -> list[int]:
    """A document as one piece, or a longer one as full pieces after a first one with the rest."""
    full, rest = divmod(tokens, size)
    return [rest] * (rest > 0) + [size] * full


def pack_whole_documents(documents: DataFrame, vocabulary: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                         open_sequences: int = OPEN_SEQUENCES, end: int = END_OF_TEXT) -> DataFrame:
    """Pack all documents into sequences of at most ``sequence_tokens`` tokens, cutting only longer ones.

    Needs doc_id and text; other columns are ignored. A null or empty text is its end token alone;
    each repeated row is packed; a text of any length is cut into full sequences and one rest.
    ``vocabulary`` is a file of token ranks that every executor can open (default: the 50k byte-level
    vocabulary in ``TOKENIZER_DIR``). Returns one row per piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, sequence_id, offset (tokens of the sequence before it) and ids
    (32-bit little-endian).
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(sequence_tokens, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                tokens = [np.array([*token_ids(text.as_py(), vocabulary), end], "<u4") for text in part.column("text")]
                pieces = []
                for row, ids in enumerate(tokens):
                    lengths = piece_lengths(len(ids), sequence_tokens)
                    pieces += zip(lengths, [row] * len(lengths), range(len(lengths)), accumulate(lengths, initial=0))
                pieces.sort(key=lambda piece: -piece[0])
                rows, places, ids = [], [], []
                for length, row, piece, start in pieces:
                    sequence, offset = sequences.place(length)
                    rows.append(row)
                    places.append((piece, start, length, first + sequence, offset))
                    ids.append(tokens[row][start:start + length].tobytes())
                columns = np.array(places, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)),
                     *map(pa.array, columns[1:]), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, piece int, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary")


def pack_corpus_whole(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with documents kept whole where they fit a sequence."""
    return pack_whole_documents(corpus(spark, folder)).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
