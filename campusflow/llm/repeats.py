"""Removing long byte strings that an earlier document holds as well.

Every position of a text has a rank that names the string starting there. Ranks are compared at
growing lengths, and positions whose rank is unique drop out before the next length is ranked:

1. Texts are cut where their own content says so, and each piece is ranked with the bytes that
   the strings starting in it reach. A piece that an earlier document has too is settled whole.
2. What is left is ranked by 18-byte strings, at positions chosen so that every string of the full
   length holds one. Strings around unique ones are unique.
3. Only positions near the others are ranked at the full length. Neighbouring strings with the same
   seed travel together as one run of bytes, and are ranked where all runs of that seed meet.

Ranks are hashes of the strings, so they agree across tasks without sorting all positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm import flat
from campusflow.llm.tables import corpus, staged

LENGTH = 50
SEED_BYTES = 18
CUT_BYTES = 12
PIECE_MASK = np.uint64(63)
LAST = (1 << 63) - 1
NONE = np.uint32(0xFFFFFFFF)
# Strings around a seed that occurs more often meet by their own rank, as they may differ in too many ways.
COMMON_SEED = 100_000
# Longest run of string starts that travels as one row.
RUN = 1024


def sliding(how: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``how`` (minimum or maximum) of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = how(values[:-step], values[step:])
        done += step
    return values


def pieces(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Content-defined pieces of the string starts of each row: row, first, end, and rank of the bytes they reach."""
    strings, ends = flat.Strings(raw), starts[1:]
    cuts = np.flatnonzero((strings.grams(CUT_BYTES) & PIECE_MASK) == 0)
    # The last string of a row starts length - 1 bytes before its end.
    cuts = np.unique(np.concatenate([cuts, starts[:-1][np.diff(starts) >= length]]))
    of = np.searchsorted(starts, cuts, "right") - 1
    inside = cuts <= ends[of] - length
    cuts, of = cuts[inside], of[inside]
    until = np.append(cuts[1:], len(raw))
    until = np.minimum(until, ends[of] - length + 1)
    return of, cuts - starts[of], until - starts[of], strings.hashes(cuts, until + length - 1)


def seed_order(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order in which short strings are preferred as seeds; those that cross rows come last."""
    order = (grams >> np.uint64(33)).astype(np.uint32)
    crossing = (starts[1:-1, None] - np.arange(1, SEED_BYTES)).ravel()
    order[crossing[(crossing >= 0) & (crossing < len(order))]] = NONE
    return order


def seeds(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position and rank of the first short string, in a fixed order, of every string of ``length`` bytes."""
    grams, window = flat.Strings(raw).grams(SEED_BYTES), length - SEED_BYTES + 1
    order = seed_order(grams, starts)
    if len(order) < window:
        return (np.zeros(0, np.int64),) * 3
    least = sliding(np.minimum, order, window)
    padded = np.concatenate([np.zeros(window - 1, np.uint32), least, np.zeros(window - 1, np.uint32)])
    at = np.flatnonzero((sliding(np.maximum, padded, window) == order) & (order != NONE))
    of = np.searchsorted(starts, at, "right") - 1
    return of, at - starts[of], grams[at].view(np.int64)


def in_ranges(at: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether each position lies in one of the sorted ranges [first, end)."""
    place = np.searchsorted(first, at, "right") - 1
    return (place >= 0) & (at < np.append(end, 0)[place])


def merged(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ranges with those that touch or overlap joined."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.append(True, first[1:] > end[:-1])[:len(first)]
    return first[new], end[np.append(new[1:], True)[:len(end)]]


def spread(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The row of every entry in a column of struct lists, and the fields of the entries. Null is empty."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), counts), [f.to_numpy(zero_copy_only=False) for f in lists.flatten().flatten()]


def unsettled_seeds(batches: Iterator[pa.RecordBatch], back: int) -> Iterator[pa.RecordBatch]:
    """Seeds with a string around them, starting up to ``back`` bytes earlier, that isn't settled."""
    for batch in batches:
        (of, (at, rank)), (by, (first, end)) = spread(batch.column("seeds")), spread(batch.column("settled"))
        # Rows lie far apart on one line, so that ranges of all rows are looked up at once.
        first, end = merged((by << 32) + first, (by << 32) + end)
        place = np.searchsorted(first, (of << 32) + np.maximum(at - back, 0), "right") - 1
        open_ = (place < 0) | (np.append(end, 0)[place] <= (of << 32) + at)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(of[open_])), pa.array(at[open_], pa.int32()), pa.array(rank[open_])], ["row", "at", "rank"])


def runs(raw: np.ndarray, at: np.ndarray, key: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, pa.Array]:
    """Join neighbouring string starts of one row and key: the place in ``at`` of each run's first, and the run's bytes."""
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (key[1:] != key[:-1]) | (row[1:] != row[:-1]) | (at[1:] % RUN == 0)
    begin = np.flatnonzero(new)
    sizes = np.diff(np.append(begin, len(at))) + length - 1
    offsets = np.append(0, np.cumsum(sizes))
    data = raw[np.repeat(at[begin] - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return begin, pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def least_ids(rank: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ranks, the smallest id of each, and the place of every entry's rank among them."""
    distinct, place = np.unique(rank, return_inverse=True)
    least = np.full(len(distinct), LAST)
    np.minimum.at(least, place, ids)
    return distinct, least, place


def repeated_in_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of string starts in runs, sorted by key and id, whose string also starts under a smaller id."""
    # Strings of the last key so far, which may go on in the next batch.
    last, seen, seen_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in filter(len, batches):
        raw, starts = flat.buffers(batch.column("run"))
        counts = np.diff(starts) - length + 1
        of = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = starts[of] + within
        rank, ids = flat.Strings(raw).hashes(begin, begin + length), batch.column("id").to_numpy()[of]
        keys = batch.column("key").to_numpy()
        if keys[0] != last:
            seen, seen_ids = seen[:0], seen_ids[:0]
        distinct, least, place = least_ids(np.append(rank, seen), np.append(ids, seen_ids))
        found = np.flatnonzero(ids > least[place[:len(ids)]])
        tail = place[:len(ids)][keys[of] == keys[-1]]
        kept = np.unique(np.append(tail, place[len(ids):]) if keys[-1] == last else tail)
        last, seen, seen_ids = keys[-1], distinct[kept], least[kept]
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) != 1) | (np.diff(of[found]) != 0)
        one, size = found[new], np.diff(np.append(np.flatnonzero(new), len(found)))
        first = batch.column("at").to_numpy()[of[one]] + within[one]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(of[one])), pa.array(first, pa.int32()), pa.array(first + size, pa.int32())], ["row", "first", "end"])


def shared(rows: DataFrame, value: str, later: bool = False) -> DataFrame:
    """Rows whose rank occurs with several values; with ``later``, only those above its smallest value.

    A window shuffles the rows once and spills a rank that many rows have.
    """
    same = Window.partitionBy("rank")
    marked = rows.withColumn("least", F.min(value).over(same)).withColumn("most", F.max(value).over(same))
    return marked.filter(F.col("least") < F.col(value if later else "most")).drop("least", "most")


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of the strings of ``length`` bytes that also start in a row with a smaller id.

    ``texts`` has row (equal for equal rows only), id and text. Returns row and ranges: an array of structs first, end.
    """

    def piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, raw, starts in flat.chunks(batch.column("text")):
                of, first, end, rank = pieces(raw, starts, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).slice(low, high - low).take(pa.array(of)) for c in ("row", "id")]
                    + [pa.array(first, pa.int32()), pa.array(end, pa.int32()), pa.array(rank.view(np.int64))], ["row", "id", "first", "end", "rank"])

    cut = texts.mapInArrow(piece_rows, "row bigint, id bigint, first int, end int, rank bigint")
    settled = staged(shared(cut, "id", later=True).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("settled")))

    def seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, raw, starts in flat.chunks(batch.column("text")):
                of, at, rank = seeds(raw, starts, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(low, high - low).take(pa.array(of)), pa.array(at, pa.int32()), pa.array(rank)], ["row", "at", "rank"])

    # Seeds are unsettled if a string around them is; settled ones no longer make others candidates.
    by_row = shared(texts.select("row", "text").mapInArrow(seed_rows, "row bigint, at int, rank bigint"), "row").groupBy("row").agg(
        F.collect_list(F.struct("at", "rank")).alias("seeds")).join(settled, "row", "left")
    back = length - SEED_BYTES
    open_ = staged(by_row.mapInArrow(lambda batches: unsettled_seeds(batches, back), "row bigint, at int, rank bigint"))
    order = F.shiftrightunsigned("rank", 33).alias("order")
    common = open_.groupBy(order).count().filter(F.col("count") > COMMON_SEED).select("order", F.lit(True).alias("common"))
    left = shared(open_, "row").select("row", "at", order).join(common, "order", "left").groupBy("row").agg(
        F.collect_list(F.struct("at", F.col("common").isNotNull().cast("int").alias("common"))).alias("seeds"))

    def full_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, raw, starts in flat.chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                (of, (near, common)), (by, (first, end)) = spread(part.column("seeds")), spread(part.column("settled"))
                done = merged(starts[by] + first, starts[by] + end)
                # A string is only found elsewhere if its own seed is.
                strings = flat.Strings(raw)
                order = seed_order(strings.grams(SEED_BYTES), starts)
                shared_only = np.full(len(order), NONE)
                shared_only[starts[of] + near] = order[starts[of] + near]
                least, found = (sliding(np.minimum, values, back + 1) for values in (order, shared_only))
                at = np.flatnonzero((least == found) & (found != NONE)) if len(order) > back else near[:0]
                at = at[~in_ranges(at, *done)]
                at = at[at <= starts[np.searchsorted(starts, at, "right")] - length]
                key, row = least[at].astype(np.int64), np.searchsorted(starts, at, "right") - 1
                own = np.isin(key, order[starts[of] + near][common > 0])
                key[own] = strings.hashes(at[own], at[own] + length).view(np.int64)
                begin, run = runs(raw, at, key, row, length)
                at, key, row = at[begin], key[begin], row[begin]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c).take(pa.array(row)) for c in ("row", "id")] + [pa.array(at - starts[row], pa.int32()), pa.array(key), run],
                    ["row", "id", "at", "key", "run"])

    near = texts.join(left, "row").join(settled, "row", "left").select("row", "id", "text", "seeds", "settled")
    met = near.mapInArrow(full_rows, "row bigint, id bigint, at int, key bigint, run binary").repartition("key").sortWithinPartitions("key", "id")
    found = met.mapInArrow(lambda batches: repeated_in_runs(batches, length), "row bigint, first int, end int").select(
        "row", F.struct("first", "end").alias("range"))
    whole = settled.select("row", F.explode("settled").alias("range"))
    return found.unionByName(whole).groupBy("row").agg(F.collect_list("range").alias("ranges"))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a document with a smaller doc_id.

    Needs doc_id and text. Texts are compared as UTF-8 bytes; a null text is empty. Rows with one
    doc_id don't take from each other; a null doc_id counts as the largest. Returns doc_id, n_bytes,
    n_removed, n_spans (runs of removed bytes) and kept (the other bytes, joined).
    """
    # Equal rows share a number, and so do their ranges; it must not depend on how rows are dealt to tasks.
    row: Column = F.xxhash64("doc_id", "text")
    texts = documents.select(row.alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("id"), "doc_id", "text")
    ranges = staged(find_repeats(texts.select("row", "id", "text"), length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, kept = ([], [], []), []
                raw, starts = flat.buffers(part.column("text"))
                offsets = part.column("ranges")
                for i in range(part.num_rows):
                    text, first, end = raw[starts[i]:starts[i + 1]], np.zeros(0, np.int64), np.zeros(0, np.int64)
                    if offsets[i].is_valid:
                        first, end = (offsets[i].values.field(k).to_numpy().astype(np.int64) for k in (0, 1))
                        first, end = merged(first, end + length - 1)
                    gone = np.zeros(len(text) + 1, np.int8)
                    gone[first] += 1
                    gone[end] -= 1
                    stay = np.cumsum(gone[:-1]) == 0
                    kept.append(text[stay].tobytes())
                    for column, value in zip(counts, (len(text), int((end - first).sum()), len(first)), strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_corpus_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document, as a digest."""
    return remove_repeats(corpus(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
