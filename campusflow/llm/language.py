"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

Texts are vectors of hashed n-grams of one to three bytes, weighted by inverse document
frequency and scaled to length one. Each language has several centroids, found by clustering
its training texts, as a language holds more than one kind of text. A text gets the language of
the centroid with the largest cosine, and is rejected where even that one is far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import flat
from campusflow.llm.tables import corpus, staged, uniform

FEATURES = 4096
CENTROIDS = 4
# The model is fitted on about so many different texts of each language; more change it very little.
TRAINING_TEXTS = 1500
# A text is rejected below this share of the similarity that all but 1% of the training texts reach.
REJECTION = 0.25
UNKNOWN = "und"
ROWS_AT_ONCE = 512


@dataclass
class LanguageModel:
    """Languages, each centroid's language (by place), weights of features, and least similarities."""

    languages: list[str]
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


# ASCII letters in lower case, other ASCII characters as a space, bytes of other letters as they are.
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[:128] = 32
_FOLDED[97:123] = _FOLDED[65:91] = np.arange(97, 123)


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams of the letters in every whole text; one row for each text, null like empty."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for low, high, raw, starts in flat.chunks(texts.slice(start, ROWS_AT_ONCE)):
            rows, byte = high - low, _FOLDED[raw]
            of = np.repeat(np.arange(rows), np.diff(starts))
            single = np.ones(len(byte), bool)
            single[1:] = (byte[1:] != 32) | (byte[:-1] != 32) | (of[1:] != of[:-1])
            byte, of = byte[single], of[single]
            code, total = byte + np.uint32(1), np.zeros(rows * FEATURES, np.int64)
            for size in (1, 2, 3):
                if size > 1:
                    code = code[:-1] * np.uint32(0x01000193) + byte[size - 1:] + np.uint32(1)
                first, last = of[:len(code)], of[size - 1:]
                cell = first * FEATURES + ((code * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
                total += np.bincount(cell[first == last], minlength=len(total))
                if len(code) < 2:
                    break
            out[start + low:start + high] = total.reshape(rows, FEATURES)
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    chosen = [unit(vectors.mean(0, keepdims=True))[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(1))])
    centroids, before = np.array(chosen), np.full(len(vectors), -1)
    while True:
        nearest = (vectors @ centroids.T).argmax(1)
        if (nearest == before).all():
            break
        centroids = unit(np.array([vectors[nearest == j].mean(0) if (nearest == j).any() else old for j, old in enumerate(centroids)]))
        before = nearest
    return centroids


def fit_languages(examples: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on rows (text, lang), of which about ``texts`` different texts per language are drawn.

    Copies of a text count once. Rows without text or language are left out. Without any rows the model
    knows no language.
    """
    usable = examples.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("key"))
    counts = {r["lang"]: r["count"] for r in usable.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros(0))
    rate = F.create_map(*[x for k, n in counts.items() for x in (F.lit(k), F.lit(min(1.0, texts / n)))])
    drawn = staged(usable.filter(uniform(F.col("key")) < rate[F.col("lang")]).dropDuplicates(["lang", "key"]).select("lang", "text"))

    def frequencies(batches):
        for batch in filter(len, batches):
            texts = batch.column("text")
            seen = sum((gram_counts(texts.slice(start, ROWS_AT_ONCE)) > 0).sum(0) for start in range(0, len(texts), ROWS_AT_ONCE))
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([seen.tolist()])], ["n", "seen"])

    parts = drawn.select("text").mapInArrow(frequencies, "n bigint, seen array<bigint>").collect()
    total, seen = sum(r["n"] for r in parts), np.sum([r["seen"] for r in parts], axis=0)
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + np.float32(0.05)

    def centroids(group: pa.Table) -> pa.Table:
        vectors = unit(gram_counts(group.column("text").combine_chunks()) * idf)
        found = cluster(vectors, CENTROIDS)
        least = float(np.quantile((vectors @ found.T).max(1), 0.01)) * REJECTION
        n = len(found)
        return pa.table({"lang": [group.column("lang")[0].as_py()] * n, "least": [least] * n, "centroid": pa.array(found.tolist(), pa.list_(pa.float32()))})

    found = drawn.groupBy("lang").applyInArrow(centroids, "lang string, least double, centroid array<float>").collect()
    languages = sorted({r["lang"] for r in found})
    return LanguageModel(
        languages, np.array([languages.index(r["lang"]) for r in found]),
        np.array([r["centroid"] for r in found], np.float32), idf, np.array([r["least"] for r in found]))


def identified(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct lang_pred, score (cosine, 0 to 1) and rejected for a text column.

    A null text or one without a letter is ``und``, with score 0, and rejected.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<place: int, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        known = shared.value
        places, scores, far = [], [], []
        for start in range(0, len(texts), ROWS_AT_ONCE):
            cosines = unit(gram_counts(texts.slice(start, ROWS_AT_ONCE)) * known.idf) @ known.centroids.T
            best = cosines.argmax(1)
            score = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
            places.append(known.owner[best])
            scores.append(score)
            far.append(score < known.least[best])
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.StructArray.from_arrays(
            [join(places, pa.int32()), join(scores, pa.float64()), join(far, pa.bool_())], ["place", "score", "rejected"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return unknown
    found, names = nearest(text), F.array(*[F.lit(name) for name in model.languages])
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.struct(
        F.get(names, found["place"]).alias("lang_pred"), found["score"].alias("score"),
        found["rejected"].alias("rejected"))).otherwise(unknown)


def identify_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of the training."""
    documents = corpus(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = fit_languages(documents.filter(~held_out).select("text", "lang"))
    return documents.select("doc_id", held_out.alias("held_out"), identified(spark, model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*")
