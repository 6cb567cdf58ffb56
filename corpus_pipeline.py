"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the stage before kept, and returns documents again; the
last one returns the pieces of the packed sequences. Documents have doc_id, text, lang, source
and n_chars; further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import boilerplate, language, mixing, near_duplicates, packing
from campusflow.llm.tables import corpus, staged

# Documents that share so much of their shingles are near duplicates.
SIMILARITY = 0.8


def measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date after texts changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in one of the languages the corpus is labelled with.

    Texts without a letter are in none. A missing language is filled in. When no document has a
    language label there is nothing to tell languages by, and all documents stay as they are.
    """
    model = language.fit_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), language.identified(spark, model, F.col("text")).alias("found"))
    return found.filter(~F.col("found.rejected")).select(
        *[F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that a source repeats, and documents that had no others."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    cleaned = boilerplate.drop_boilerplate(docs.select("source", "text", others), "source")
    emptied = (F.col("lines_removed") > 0) & (F.btrim("text") == "")
    return measured(cleaned.filter(~F.coalesce(emptied, F.lit(False))).select(
        *["text" if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows count each, whatever their doc_id."""
    # Written once, as rows get other numbers when their files are split in another way.
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")))
    found = near_duplicates.find_near_duplicates(numbered.select(F.col("row").alias("doc_id"), "doc.text"), SIMILARITY)
    dropped = found.filter(~F.col("kept")).select(F.col("doc_id").alias("row"))
    return numbered.join(dropped, "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return measured(mixing.mixed_corpus(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify),
    ("line deduplication", clean_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next reads it."""
    docs = corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
