"""Periodic runs: passages that say the same words over and over, at any period.

Words of a text are cut into blocks at dyadic scales. At each scale, an exact integer convolution
(a number-theoretic transform) gives the sum of squared differences between a block and every
place of the window that follows it. Where the sum is zero the block comes again, and its distance
is a possible period. Each such seed is extended word by word to the longest run with that period.

A run with period q repeats at least max(q, 12 - q) words at distance q, and so holds a whole
block of the largest scale B with 2B - 1 <= max(q, 12 - q): no run is missed. Blocks that hold a word
which does not come again inside the window can't recur and are left out of the convolution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.flat import chunks, words

SHORTEST = 12
PRIME = 998_244_353  # 119 * 2**23 + 1, so there are roots of unity for all lengths up to 2**23
ROOT = 3
# Longer blocks are compared by their first words: a transform has at most four times as many numbers.
WIDEST_BLOCK = 1 << 20
# Numbers transformed at once.
SLAB = 1 << 18

Run = tuple[int, int, int]  # first word, word after the last, period


@cache
def twiddles(size: int, inverse: bool) -> np.ndarray:
    """The first ``size / 2`` powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    count, size = rows.shape
    while size > 1:
        pairs = rows.reshape(count, -1, 2, size // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME * twiddles(size, False) % PRIME], 2).reshape(count, -1)
        size //= 2
    return rows


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, length = rows.shape
    size = 2
    while size <= length:
        pairs = rows.reshape(count, -1, 2, size // 2)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * twiddles(size, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], 2).reshape(count, -1)
        size *= 2
    return rows * np.uint64(pow(length, -1, PRIME)) % PRIME


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """For each row, the sum of squared differences between its block and every place in its window, modulo PRIME."""
    width, places = blocks.shape[1], windows.shape[1] - blocks.shape[1] + 1
    size = 1 << (windows.shape[1] + width - 2).bit_length()
    padded = np.zeros((2, len(blocks), size), np.uint64)
    padded[0, :, :width] = blocks[:, ::-1]
    padded[1, :, :windows.shape[1]] = windows
    product = transform_back(transform(padded[0]) * transform(padded[1]) % PRIME)[:, width - 1:width - 1 + places]
    squares = np.zeros((len(windows), windows.shape[1] + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, 1, out=squares[:, 1:])
    own = (blocks * blocks % PRIME).sum(1, keepdims=True)
    return (own + squares[:, width:] - squares[:, :places] + 2 * (PRIME - product)) % PRIME


def next_same(hashed: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many words on each word comes again in its row; far beyond any window if it doesn't."""
    far = np.full(len(hashed), np.iinfo(np.int64).max)
    of = np.repeat(np.arange(len(rows) - 1), np.diff(rows)).astype(np.uint64)
    key = hashed ^ (of * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    far[order[:-1][same]] = np.diff(order)[same]
    return far


def recurring_blocks(hashed: np.ndarray, again: np.ndarray, known: np.ndarray, first: np.ndarray, end: np.ndarray,
                     scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where blocks of ``scale`` words come again, and how many words on.

    Distances are from 2 * scale - 1 to 4 * scale - 2, at the smallest scale from 1. ``first`` and ``end``
    bound the texts in ``hashed``; ``again`` is their ``next_same``. A block is left out when its whole window
    lies in a run of a shorter period, which reaches up to ``known``: there, every period is a multiple of that one.
    """
    low, high, width = 1 if scale == 2 else 2 * scale - 1, 4 * scale - 2, min(scale, WIDEST_BLOCK)
    counts = np.maximum((end - first - low) // scale, 0)
    starts = np.repeat(first - (np.cumsum(counts) - counts) * scale, counts) + np.arange(counts.sum()) * scale
    if not len(starts):
        return
    ends = np.repeat(end, counts)
    edges = np.stack([starts, starts + width], 1).ravel()
    hopeful = np.maximum.reduceat(np.append(again, 0), edges)[::2] <= high
    hopeful &= known[starts] < np.minimum(starts + high + width, ends)
    starts, ends = starts[hopeful], ends[hopeful]
    residues = hashed % np.uint64(PRIME)
    at_once, places = max(SLAB // (4 * width), 1), high - low + 1 if width == scale else 2 * width
    for at in range(0, len(starts), at_once):
        some, last = starts[at:at + at_once, None], ends[at:at + at_once, None]
        for nearest in range(low, high + 1, places):
            window = some + nearest + np.arange(places + width - 1)
            found = squared_differences(residues[some + np.arange(width)], residues[np.minimum(window, last - 1)]) == 0
            # A place must end inside the text.
            found &= window[:, :places] + width <= last
            block, distance = np.nonzero(found)
            yield some[block, 0], distance + nearest


def reach(same: np.ndarray) -> int:
    """How many leading entries are true."""
    stop = int(same.argmin()) if len(same) else 0
    return len(same) if not len(same) or same[stop] else stop


def extended(text: np.ndarray, start: int, period: int) -> Run:
    """The longest stretch around ``start`` whose words equal those ``period`` words on."""
    low, high = start, start
    for step in (1 << k for k in range(4, 64)):
        part = text[max(low - step, 0):low] == text[max(low - step, 0) + period:low + period]
        gained = reach(part[::-1])
        low -= gained
        if gained < step:
            break
    for step in (1 << k for k in range(4, 64)):
        ahead = text[high + period:high + period + step]
        gained = reach(text[high:high + len(ahead)] == ahead)
        high += gained
        if gained < step:
            break
    return low, high + period, period


def outside_multiples(starts: np.ndarray, ends: np.ndarray, period: int, runs: list[Run]) -> np.ndarray:
    """Which stretches with a period lie in no run whose period divides it, where it is no smallest period."""
    low, high, short = np.array(runs, np.int64).reshape(-1, 3).T
    divides = period % short == 0
    if not divides.any():
        return np.ones(len(starts), bool)
    order = np.argsort(low[divides])
    furthest = np.append(np.maximum.accumulate(high[divides][order]), -1)
    return furthest[np.searchsorted(low[divides][order], starts, "right") - 1] < ends


def settle_seeds(text: np.ndarray, starts: np.ndarray, periods: np.ndarray, width: int, runs: list[Run]) -> None:
    """Add the runs that grow from the seeds (``width`` words each) of one text, whose runs of shorter periods are known."""
    order = np.lexsort((starts, periods))
    starts, periods = starts[order], periods[order]
    groups = np.flatnonzero(np.diff(periods, prepend=-1, append=-1))
    for a, b in zip(groups[:-1], groups[1:], strict=True):
        period, some = int(periods[a]), starts[a:b]
        some = some[outside_multiples(some, some + period + width, period, runs)]
        at = 0
        while at < len(some):
            low, high, _ = run = extended(text, int(some[at]), period)
            if high - low >= max(SHORTEST, 2 * period):
                runs.append(run)
            # The other seeds on this stretch lead to the same run.
            at = int(np.searchsorted(some, high - period))


def find_runs(hashed: np.ndarray, rows: np.ndarray) -> dict[int, list[Run]]:
    """All runs of each text that has any. ``rows`` holds each text's first word in ``hashed``, and the end."""
    again, lengths = next_same(hashed, rows), np.diff(rows)
    runs: dict[int, list[Run]] = {}
    # How far the runs reach whose period is known at each word and no longer than a block.
    known = np.zeros(len(hashed), np.int64)
    scale, longest = 2, int(lengths.max(initial=0))
    while (shortest := max(SHORTEST, 4 * scale - 2 if scale > 2 else 0)) <= longest:
        for row, found in runs.items():
            for low, high, period in found:
                if scale // 2 < period <= scale or scale == 4 and period <= 2:
                    part = known[rows[row] + low:rows[row] + high]
                    np.maximum(part, rows[row] + high, out=part)
        texts = np.flatnonzero(lengths >= shortest)
        seeds = list(recurring_blocks(hashed, again, known, rows[texts], rows[texts + 1], scale))
        if seeds:
            starts, periods = (np.concatenate(part) for part in zip(*seeds, strict=True))
            of = np.searchsorted(rows, starts, "right") - 1
            edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                row = int(of[a])
                settle_seeds(hashed[rows[row]:rows[row + 1]], starts[a:b] - rows[row], periods[a:b], min(scale, WIDEST_BLOCK), runs.setdefault(row, []))
        scale *= 2
    return {row: sorted(found, key=lambda run: (run[0], run[2])) for row, found in runs.items() if found}


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Needs doc_id and text; other columns are ignored. Words are runs without ASCII white space. A run
    is a stretch of at least 12 words and two periods in which words one period apart are the same, which no
    neighbouring word continues; its period is the smallest one. Returns one row per row: doc_id, runs (start,
    length and period in words, by start and period) and collapsed, the words outside all runs and each run's
    first period, joined by one blank. A null or empty text has no runs and an empty collapsed text. A text of any
    length is searched whole, by one task.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end, raw, starts in chunks(texts):
                hashed, rows = words(raw, starts, lower=False)
                found = find_runs(hashed, rows)
                listed, collapsed = [], []
                for row in range(end - first):
                    split = raw[starts[row]:starts[row + 1]].tobytes().split()
                    runs = found.get(row, [])
                    if runs:
                        kept = np.ones(len(split), bool)
                        for low, high, period in runs:
                            kept[low + period:high] = False
                        split = [word for word, keep in zip(split, kept, strict=True) if keep]
                    listed.append([{"start": low, "length": high - low, "period": period} for low, high, period in runs])
                    collapsed.append(b" ".join(split))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def summarize_runs(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and hashes of all runs and of the collapsed text.

    The longest run is the first of the longest ones; its exponent says how often the period fits, in thousandths.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))")
    return find_periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
