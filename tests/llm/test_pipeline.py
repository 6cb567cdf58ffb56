"""Each stage of the corpus pipeline on made-up documents, and the whole run."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import boilerplate, language, mixing, packing

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, lines_removed string"


def made_up_documents():
    """Two invented languages; a footer on every page of one source; copies; rows without text or language."""
    rng = np.random.default_rng(6)
    sounds = {"xa": ["ka", "lo", "mi", "tu"], "yb": ["sch", "ein", "ung", "äu"]}
    rows = []
    for i in range(80):
        lang = "xa" if i % 2 else "yb"
        words = ["".join(rng.choice(sounds[lang], rng.integers(1, 5))) for _ in range(80)]
        text = " ".join(words[:40]) + "\n" + " ".join(words[40:]) + ("\n all rights reserved " if i % 4 == 0 else "")
        rows.append([i, text, lang if i % 5 else None, f"s{i % 4}"])
    rows += [[100, rows[1][1], "xa", "s1"], [101, None, "xa", "s1"], [102, "12345 678", None, None], [103, "all rights reserved", "yb", "s0"]]
    return [(i, text, lang, source, len(text or ""), "seen before", "none") for i, text, lang, source in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), COLUMNS).repartition(3)


def test_identify_keeps_texts_in_known_languages(spark, docs):
    kept = corpus_pipeline.identify(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert set(range(80)) <= set(rows) and not {101, 102} & set(rows)
    assert all(rows[i]["lang"] == ("xa" if i % 2 else "yb") for i in range(80))
    assert {r["found"] for r in rows.values()} == {"seen before"}


def test_identify_without_any_label_keeps_everything(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify(spark, unlabelled, "").count() == docs.count()


def test_clean_lines_keeps_columns_of_the_same_name(spark, docs):
    rows = {r["doc_id"]: r for r in corpus_pipeline.clean_lines(spark, docs, "").collect()}
    assert set(rows) == {r[0] for r in made_up_documents()} - {103}
    assert {r["lines_removed"] for r in rows.values()} == {"none"}
    assert not any("rights" in (r["text"] or "") for r in rows.values())
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values() if r["text"] is not None)


def test_mix_and_pack(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", r"\s+"))).alias("n")).collect()}
    assert words["s0"] > words["s1"] > words["s2"]
    pieces = corpus_pipeline.pack(spark, mixed, "")
    assert pieces.select("doc_id").distinct().count() == mixed.select("doc_id").distinct().count()


def test_whole_run(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({1, 100} & {r["doc_id"] for r in pieces}) == 1  # copies of one text
    assert not {101, 102, 103} & {r["doc_id"] for r in pieces}
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        assert sum(length for _, length in places) == max(offset + length for offset, length in places) <= packing.SEQUENCE_TOKENS


def test_copies_of_a_text_are_learnt_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "staged", lambda df: seen.append(df.count()) or df)
    rows = spark.range(60_000).select(F.lit("the same text again").alias("text"), F.lit("xa").alias("lang")).union(
        spark.range(3000).select(F.concat(F.lit("text "), F.col("id")), F.lit("xa")))
    language.fit_languages(rows, texts=500)
    assert 400 < seen[0] < 600


def test_page_text_takes_long_white_space(spark):
    # Made-up page: a run of blanks that would keep a backtracking pattern busy for hours.
    html = "<p> one </p>" + " " * 1_000_000 + "\n\n\t<div>two<br>three</div>"
    assert spark.createDataFrame([(html,)], "html string").select(boilerplate.page_text(F.col("html"))).first()[0] == "one\ntwo\nthree"


def test_a_quality_column_decides_what_is_drawn(spark):
    rows = [(i, "w " * 10, "a" if i < 200 else "b", None if i == 7 else float(i % 2)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, score double")
    got = mixing.mix_documents(documents, weights=(1.0, 3.0), share=0.5, quality=F.col("score")).collect()
    taken = defaultdict(int)
    for r in got:
        taken[r["source"], r["doc_id"] % 2] += r["taken"]
    # Source a gives a quarter of its size, b three quarters: good documents go first.
    assert taken["a", 0] == 0 and taken["a", 1] == 500 and taken["b", 1] == 1000 and taken["b", 0] == 500
