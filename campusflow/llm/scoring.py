"""Scoring documents by cross-entropy difference between two n-gram models.

A target model is counted over texts of the wanted kind and a background model over the whole
corpus. Both are bigram models over one vocabulary, every word that the corpus has LEAST_COUNT
times and one class for the others, and the background's counts are scaled to the target's size,
so that they differ in what they have seen and in nothing else. A document scores the mean loss
per word under the target model less that under the background model: the lower, the more it
reads like the target.

The models grow with the corpus and are never in one place. Documents are put on shelves of a few
million words. A shelf asks for the counts of its distinct words, then of its distinct pairs, by
sending its own counts to buckets of the key space; a bucket adds up what all shelves sent and
answers each with the totals of the keys that it asked for.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import flat
from campusflow.llm.tables import broadcast_if_small, corpus, staged

LEAST_COUNT = 3
PRIOR_WORDS = 50.0
SHELF_WORDS = 2_000_000
LEAST_BUCKETS = 64
# Ids of target documents are broadcast up to so many.
BROADCAST_IDS = 1_000_000
# Stand for the words below LEAST_COUNT and for the start of a text.
RARE, START = np.uint64(0), np.uint64(1)

MESSAGE = "shelf bigint, bucket bigint, keys binary, every binary, target binary"
ANSWER = "shelf bigint, bucket bigint, every binary, target binary, common bigint, common_every bigint, common_target bigint"


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), kind)


def shelve(documents: DataFrame) -> DataFrame:
    """Documents by the shelf: doc_ids, and packed their numbers of words, target marks, distinct words and texts.

    A text is a place in the distinct words for each of its words.
    """

    def put(held: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, marks, counts, hashed = zip(*held, strict=True)
        ids, counts, marks = pa.concat_arrays(ids), np.concatenate(counts), np.concatenate(marks)
        words, places = np.unique(np.concatenate(hashed), return_inverse=True)
        packed = [pack(x) for x in (counts.astype(np.int64), marks, words, places.astype(np.uint32))]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([x], pa.binary()) for x in packed),
             pa.array([len(places)]), pa.array([int(counts[marks].sum())]), pa.array([int((counts > 0).sum())]), pa.array([int((counts[marks] > 0).sum())])],
            ["doc_ids", "counts", "marks", "words", "places", "every_words", "target_words", "every_texts", "target_texts"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            marked = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for low, high, raw, starts in flat.chunks(batch.column("text")):
                hashed, rows = flat.words(raw, starts)
                held.append((batch.column("doc_id").slice(low, high - low), marked[low:high], np.diff(rows), hashed))
                size += len(hashed) + high - low
                if size >= SHELF_WORDS:
                    yield put(held)
                    held, size = [], 0
        if held:
            yield put(held)

    kind = documents.schema["doc_id"].dataType.simpleString()
    shelves = documents.select("doc_id", "text", "target").mapInArrow(
        collect, f"doc_ids array<{kind}>, counts binary, marks binary, words binary, places binary, "
        "every_words bigint, target_words bigint, every_texts bigint, target_texts bigint")
    return staged(shelves.withColumn("shelf", F.monotonically_increasing_id()))


def ask(shelf: int, keys: np.ndarray, every: np.ndarray, target: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Messages with a shelf's counts of its sorted distinct keys, one for each bucket that has some."""
    limits = np.arange(buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)
    bounds = np.append(np.searchsorted(keys, limits), len(keys))
    used = np.flatnonzero(np.diff(bounds))
    parts = [pa.array([pack(x[bounds[b]:bounds[b + 1]]) for b in used], pa.binary()) for x in (keys, every.astype(np.int64), target.astype(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(used), shelf)), pa.array(used), *parts], ["shelf", "bucket", "keys", "every", "target"])


def answer(messages: pa.Table) -> pa.Table:
    """Totals for each message of a bucket, in the order of its keys, and what the bucket has of common keys."""
    keys = [unpack(k, np.uint64) for k in messages["keys"].to_pylist()]
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    every, target = (np.bincount(of, np.concatenate([unpack(x, np.int64) for x in messages[c].to_pylist()]), len(distinct)).astype(np.int64)
                     for c in ("every", "target"))
    common, ends = every >= LEAST_COUNT, np.cumsum([len(k) for k in keys])[:-1]
    totals = [pa.array([pack(x) for x in np.split(sums[of], ends)], pa.binary()) for sums in (every, target)]
    known = [pa.array(np.full(len(keys), int(x))) for x in (common.sum(), every[common].sum(), target[common].sum())]
    return pa.table([messages["shelf"], messages["bucket"], *totals, *known],
                    ["shelf", "bucket", "every", "target", "common", "common_every", "common_target"])


def exchange(shelves: DataFrame, send: Callable[[dict], pa.RecordBatch]) -> DataFrame:
    """Answers to the messages that ``send`` makes of each shelf."""

    def messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield send(batch.slice(row, 1).to_pylist()[0])

    return staged(shelves.mapInArrow(messages, MESSAGE).groupBy("bucket").applyInArrow(answer, ANSWER))


def with_answers(shelves: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Add a shelf's answers in the order of its keys; a shelf without words has none."""
    own = answers.groupBy("shelf").agg(F.sort_array(F.collect_list(F.struct("bucket", "every", "target"))).alias(name))
    return shelves.join(own, "shelf", "left")


def totals(answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    every, target = ([unpack(a[c], np.int64) for a in answers or ()] for c in ("every", "target"))
    return np.concatenate([np.zeros(0, np.int64), *every]), np.concatenate([np.zeros(0, np.int64), *target])


def pairs(shelf: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A shelf's distinct pairs, where each first stands, each word's pair, and places of the words and of those before.

    Words below LEAST_COUNT are one word; the place before a text's first word is -1.
    """
    counts, places = unpack(shelf["counts"], np.int64), unpack(shelf["places"], np.uint32).astype(np.int64)
    words = np.where(totals(shelf["word_answers"])[0] >= LEAST_COUNT, unpack(shelf["words"], np.uint64), RARE)
    before = np.append(-1, places[:-1])[:len(places)]
    before[(np.cumsum(counts) - counts)[counts > 0]] = -1
    coded = flat.mix(np.append(words, START)[before] * np.uint64(0x9E3779B97F4A7C15) + np.append(words, START)[places])
    keys, first, of = np.unique(coded, return_index=True, return_inverse=True)
    return keys, first, of, places, before


def score_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """Score every document against those whose doc_id is in ``target``.

    Needs doc_id and text. Null and empty texts have no words and null losses and score; repeated
    rows are counted and scored each. Without target documents the target model knows only that
    all words are alike. Returns doc_id, n_words, target_loss, background_loss, score (bits per word).
    """
    wanted = target.select(F.col("doc_id").alias("wanted")).filter("wanted is not null").distinct()
    marked = documents.select("doc_id", "text").join(
        broadcast_if_small(wanted, BROADCAST_IDS), F.expr("doc_id = wanted"), "left").withColumn("target", F.col("wanted").isNotNull())
    shelves = shelve(marked)
    sizes = shelves.agg(F.count("*").alias("shelves"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (
        "every_words", "target_words", "every_texts", "target_texts")]).first()
    # A bucket gets about as many keys as a shelf has.
    buckets = max(LEAST_BUCKETS, sizes.shelves)

    def send_words(shelf: dict) -> pa.RecordBatch:
        words, places = unpack(shelf["words"], np.uint64), unpack(shelf["places"], np.uint32)
        chosen = places[np.repeat(unpack(shelf["marks"], np.bool_), unpack(shelf["counts"], np.int64))]
        return ask(shelf["shelf"], words, np.bincount(places, minlength=len(words)), np.bincount(chosen, minlength=len(words)), buckets)

    def send_pairs(shelf: dict) -> pa.RecordBatch:
        keys, _, of, _, _ = pairs(shelf)
        chosen = of[np.repeat(unpack(shelf["marks"], np.bool_), unpack(shelf["counts"], np.int64))]
        return ask(shelf["shelf"], keys, np.bincount(of, minlength=len(keys)), np.bincount(chosen, minlength=len(keys)), buckets)

    text = ["shelf", "counts", "marks", "words", "places"]
    word_answers = exchange(shelves.select(text), send_words)
    common = word_answers.select("bucket", "common", "common_every", "common_target").distinct().agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("common", "common_every", "common_target")]).first()
    pair_answers = exchange(with_answers(shelves.select(text), word_answers, "word_answers"), send_pairs)

    def losses(shelf: dict) -> Iterator[np.ndarray]:
        """Loss in bits of each word after the one before, smoothed by the word's own frequency, under both models.

        A word is followed as often as it occurs, as the end of a text counts as well.
        """
        _, first, of, places, before = pairs(shelf)
        rare = totals(shelf["word_answers"])[0] < LEAST_COUNT
        scale = sizes.target_words / max(sizes.every_words, 1)
        for k, (name, factor) in enumerate((("target", 1.0), ("every", scale))):
            n = sizes[f"{name}_words"]
            single = totals(shelf["word_answers"])[1 - k].astype(float)
            single[rare] = n - common[f"common_{name}"]
            after = np.append(single, sizes[f"{name}_texts"])[before[first]] * factor
            alone = (single[places[first]] * factor + 1) / (n * factor + common.common + 1)
            pair = totals(shelf["pair_answers"])[1 - k] * factor
            yield -np.log2((pair + PRIOR_WORDS * alone) / (after + PRIOR_WORDS))[of]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("doc_ids").slice(row, 1).flatten()
                shelf = batch.select([c for c in batch.schema.names if c != "doc_ids"]).slice(row, 1).to_pylist()[0]
                n = unpack(shelf["counts"], np.int64)
                of = np.repeat(np.arange(len(n)), n)
                means = [pa.array(np.bincount(of, loss, len(n)) / np.maximum(n, 1), mask=n == 0) for loss in losses(shelf)]
                yield pa.RecordBatch.from_arrays([ids, pa.array(n), *means], ["doc_id", "n_words", "target_loss", "background_loss"])

    answered = with_answers(with_answers(shelves.select("doc_ids", *text), word_answers, "word_answers"), pair_answers, "pair_answers")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return answered.mapInArrow(
        score, f"doc_id {kind}, n_words bigint, target_loss double, background_loss double").withColumn(
        "score", F.col("target_loss") - F.col("background_loss"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the documents that were labelled good and not toxic."""
    good = corpus(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    return score_documents(corpus(spark, folder), good)
