"""Hard negatives: for an anchor and each of its positives, rows of other labels that score almost as high.

Rows lie in column-wise blocks. For each anchor, a block's dimensions are added up in the order of
the anchor's largest components. The least and greatest values of the dimensions that are still
to come bound every candidate's score, so most candidates drop out after a few dimensions; those that
remain have been added up exactly. Scores are integer inner products, so nothing is rounded.

The first pass finds each anchor's positives, the second one the negatives in each positive's window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import bound_batches, staged

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least so many percent of its positive, and no more than it.
LEAST_PERCENT = 80
# Components are multiplied by this and rounded down.
SCALE = 256
BLOCK_ROWS = 1 << 13
GROUP_ANCHORS = 512
DIMENSIONS_AT_ONCE = 8

BLOCK = "ids binary, labels binary, counts binary, positives binary, tops binary, components binary, width int"


class Block(NamedTuple):
    """Rows of one width. ``components`` has a line for each dimension; anchors may bring their positives and those scores."""

    ids: np.ndarray
    labels: np.ndarray
    counts: np.ndarray
    positives: np.ndarray
    tops: np.ndarray
    components: np.ndarray


def usable(vector: Column, label: Column) -> Column:
    """Neither label nor vector nor any component is missing, and all components are finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return label.isNotNull() & F.coalesce(fine, F.lit(False))


def packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows (id, label, vector, positives, tops) in blocks of about ``size``, each with vectors of one width.

    Components are whole multiples of 1 / SCALE, stored in 16 bits if all of a block fit.
    """

    def blocks(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        widths = pc.list_value_length(table["vector"])
        for width in pc.unique(widths).to_pylist():
            part = table.filter(pc.equal(widths, width)).combine_chunks()
            vectors = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            numbers = [part["id"], part["label"], pc.list_value_length(part["tops"]), pc.list_flatten(part["positives"]), pc.list_flatten(part["tops"])]
            data = [column.to_numpy().astype("<i8").tobytes() for column in numbers]
            components = np.floor(SCALE * vectors)
            small = np.abs(components).max(initial=0) < 1 << 15
            data.append(np.ascontiguousarray(components.astype("<i2" if small else "<i8").T).tobytes())
            yield pa.RecordBatch.from_arrays([*(pa.array([x], pa.binary()) for x in data), pa.array([width], pa.int32())], [*Block._fields, "width"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                waiting.append(batch.slice(at, size))
                if sum(part.num_rows for part in waiting) >= size:
                    yield from blocks(waiting)
                    waiting = []
        if waiting:
            yield from blocks(waiting)

    # Small tables may lie in many small files; few full blocks are quicker than many small ones.
    return staged(rows.coalesce(max(-(-rows.count() // size), 1)).mapInArrow(pack, BLOCK))


def compared(anchors: DataFrame, blocks: DataFrame, best: Callable[[Block, Block], Iterator[tuple]]) -> DataFrame:
    """What ``best`` finds for a block of anchors in a block of rows, for each pair of them.

    Every anchor has to meet every row; they do so in blocks, of which only one pair at a time is in a task.
    """
    pairs = blocks.select(F.struct("*").alias("rows")).crossJoin(anchors.select(F.struct("*").alias("anchors"))).filter("rows.width = anchors.width")

    def unpacked(row: dict) -> Block:
        lines = [np.frombuffer(row[name], "<i8") for name in Block._fields[:-1]]
        numbers = row["width"] * len(lines[0])
        kind = "<i2" if len(row["components"]) == 2 * numbers else "<i8"
        return Block(*lines, np.frombuffer(row["components"], kind).reshape(row["width"], -1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                some = batch.slice(row, 1)
                found = best(unpacked(some.column("anchors")[0].as_py()), unpacked(some.column("rows")[0].as_py()))
                lines = np.array(list(found), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, lines.T.copy())), ["anchor_id", "positive_id", "positive_score", "id", "score"])

    return pairs.mapInArrow(search, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")


def scan(anchor: np.ndarray, components: np.ndarray, least: np.ndarray, greatest: np.ndarray, candidates: np.ndarray,
         hopeful: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that stay hopeful to the last dimension, and their scores.

    ``hopeful`` says which candidates may still count, given the least and the greatest score of each.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * least, anchor * greatest])[:, order]
    # What the dimensions from each place on can add.
    low, high = (np.append(part[::-1].cumsum()[::-1], 0) for part in (ends.min(0), ends.max(0)))
    scores = np.zeros(len(candidates), np.int64)
    for at in range(0, len(order), DIMENSIONS_AT_ONCE):
        for dimension in order[at:at + DIMENSIONS_AT_ONCE]:
            scores += anchor[dimension] * components[dimension, candidates]
        done = min(at + DIMENSIONS_AT_ONCE, len(order))
        keep = hopeful(scores + low[done], scores + high[done])
        candidates, scores = candidates[keep], scores[keep]
    return candidates, scores


def among_best(count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hopeful are all that may score as high as the ``count``-th best surely does."""
    return lambda low, high: high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), bool)


def in_windows(floors: np.ndarray, tops: np.ndarray, count: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Hopeful are all that may be among the ``count`` highest scores inside some window."""

    def hopeful(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(low), bool)
        for floor, top in zip(floors, tops, strict=True):
            sure = low[(low >= floor) & (high <= top)]
            if len(sure) > count:
                floor = np.partition(sure, -count)[-count]
            keep |= (high >= floor) & (low <= top)
        return keep

    return hopeful


def first_best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores; ties go to smaller ids."""
    return np.lexsort((ids, -scores))[:count]


def bounds(rows: Block) -> tuple[np.ndarray, np.ndarray]:
    return rows.components.min(1, initial=0).astype(np.int64), rows.components.max(1, initial=0).astype(np.int64)


def positives_in(anchors: Block, rows: Block, count: int) -> Iterator[tuple]:
    """Each anchor's ``count`` best rows of its own label, as its positives."""
    least, greatest = bounds(rows)
    members = {label: np.flatnonzero(rows.labels == label) for label in np.unique(anchors.labels)}
    for anchor_id, label, vector in zip(anchors.ids, anchors.labels, anchors.components.T.astype(np.int64), strict=True):
        others = members[label][rows.ids[members[label]] != anchor_id]
        found, scores = scan(vector, rows.components, least, greatest, others, among_best(count))
        for place in first_best(rows.ids[found], scores, count):
            yield anchor_id, rows.ids[found[place]], scores[place], rows.ids[found[place]], scores[place]


def negatives_in(anchors: Block, rows: Block, count: int, least_percent: int) -> Iterator[tuple]:
    """The ``count`` best rows of other labels in the window below each positive of each anchor."""
    least, greatest = bounds(rows)
    strangers = {label: np.flatnonzero(rows.labels != label) for label in np.unique(anchors.labels)}
    ends = np.cumsum(anchors.counts)
    for anchor_id, label, vector, end, number in zip(anchors.ids, anchors.labels, anchors.components.T.astype(np.int64), ends, anchors.counts, strict=True):
        positives, tops = anchors.positives[end - number:end], anchors.tops[end - number:end]
        floors = -(-least_percent * tops // 100)
        found, scores = scan(vector, rows.components, least, greatest, strangers[label], in_windows(floors, tops, count))
        for positive, floor, top in zip(positives, floors, tops, strict=True):
            inside = np.flatnonzero((scores >= floor) & (scores <= top))
            for place in inside[first_best(rows.ids[found[inside]], scores[inside], count)]:
                yield anchor_id, positive, top, rows.ids[found[place]], scores[place]


def ranked(found: DataFrame, count: int, *group: str) -> DataFrame:
    """The ``count`` best finds of each group over all blocks, with their rank from 1."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least_percent: int = LEAST_PERCENT) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score at most as high.

    Both tables need id, label (whole numbers) and vector; other columns are ignored. Components become whole
    multiples of 1 / SCALE, rounded down, and a score is the inner product of these whole numbers (which has to fit 64
    bits). Positives are the anchor's best rows of its own label, without rows that have its id. A negative scores at
    least ``least_percent`` of its positive. Higher scores come first, ties by smaller id. Rows without label or vector,
    or with a component that is null or not finite, take no part; vectors only meet vectors of their width. Repeated
    rows each count, but anchors with one id are one anchor. An anchor without positives or negatives gives no rows.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    none = F.array().cast("array<bigint>")
    bound_batches(rows.sparkSession)

    def clean(table: DataFrame) -> DataFrame:
        whole = table.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), F.col("vector").cast("array<double>"))
        return whole.filter(usable(F.col("vector"), F.col("label")))

    chosen = staged(clean(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    blocks = packed(clean(rows).select("*", none.alias("positives"), none.alias("tops")), BLOCK_ROWS)
    searching = packed(chosen.select("*", none.alias("positives"), none.alias("tops")), GROUP_ANCHORS)
    near = ranked(compared(searching, blocks, lambda a, b: positives_in(a, b, positives)), positives, "anchor_id")
    known = near.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("p")).select(
        F.col("anchor_id").alias("id"), F.col("p.id").alias("positives"), F.col("p.score").alias("tops"))
    windows = packed(staged(chosen.join(known, "id")), GROUP_ANCHORS)
    found = compared(windows, blocks, lambda a, b: negatives_in(a, b, negatives, least_percent))
    return ranked(found, negatives, "anchor_id", "positive_id", "positive_score").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
