"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from campusflow.llm import boilerplate, language, mixing, near_duplicates, neighbours, packing, quality, repeats, scoring, sharding
from campusflow.llm.tables import staged

SCHEMA = "doc_id bigint, text string, lang string, source string, kept boolean, size string"
WORDS = re.compile("[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words from two invented languages, with copies, edits, shared passages and odd cases."""
    rng = np.random.default_rng(5)
    sounds = {"xa": ["ka", "lo", "mi", "tu", "re", "zo"], "yb": ["sch", "ein", "ung", "fr", "äu", "ber"]}

    def words(lang: str, n: int) -> list[str]:
        return ["".join(rng.choice(sounds[lang], rng.integers(1, 5))) for _ in range(n)]

    texts = [" ".join(words("xa" if i % 2 else "yb", int(rng.integers(60, 300)))) for i in range(60)]
    passage = " ".join(words("xa", 30))
    edited = [t.split(" ") for t in texts[:10]]
    for t in edited:
        t[30] = "changed"
    return (texts + [" ".join(t) for t in edited] + texts[:5] + [t[:200] + "\n" + passage + "\n" + t[200:] for t in texts[20:30]]
            + [None, "", " \n\t ", "one", "one two\x0bthree", "A a A a A a A a", texts[3].upper(), "x" * 300, "x" * 320, "1234 5678", " ".join(texts)])


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    lang = lambda i: None if i % 11 == 0 else "xa" if i % 2 else "yb"
    return [(i * 3, t, lang(i), None if i % 7 == 0 else f"s{i % 4}", None, "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(spark, nothing):
    for made in (
        mixing.mix_documents(nothing), mixing.mixed_corpus(nothing), sharding.shard_documents(nothing), packing.pack_documents(nothing),
        quality.judge_documents(nothing), repeats.remove_repeats(nothing), near_duplicates.find_near_duplicates(nothing),
        boilerplate.drop_boilerplate(nothing, "source"), scoring.score_documents(nothing, nothing),
        nothing.select(language.identified(spark, language.fit_languages(nothing), F.col("text")).alias("found")),
    ):
        assert made.count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, vectors).count() == 0


@pytest.mark.parametrize("common", [repeats.COMMON_SEED, 1])
def test_repeated_strings_are_removed_from_later_documents(documents, rows, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON_SEED", common)
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        starts = [raw[i:i + 50] for i in range(len(raw) - 49)]
        for i, string in enumerate(starts):
            if string in seen:
                gone[i:i + 50] = b"\x01" * 50
        seen.update(starts)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        want[doc_id] = (len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g))
    got = repeats.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


@pytest.mark.parametrize("rows_at_once", [1, 2, 3, 100])
def test_runs_of_one_key_are_compared_across_batches(rows_at_once):
    made = [(1, 10, 1, 0, b"abcdef"), (1, 20, 2, 5, b"xbcdez"), (1, 21, 2, 9, b"xbcd"), (1, 30, 3, 0, b"bcdez"), (2, 40, 4, 0, b"qqqqq"), (2, 50, 5, 7, b"qqqq")]
    table = pa.table({c: pa.array(v, t) for c, v, t in zip(
        ("key", "row", "id", "at", "run"), zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)})
    got = [tuple(r.values()) for b in repeats.repeated_in_runs(iter(table.to_batches(rows_at_once)), 4) for r in b.to_pylist()]
    assert got == [(20, 6, 7), (30, 0, 2), (50, 7, 8)]


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates_match_comparing_all_pairs(documents, rows, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = [w.encode().lower() for w in WORDS.findall(text or "")]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, two in sets.items():
                if group[a] < group[b] and one and 100 * len(one & two) >= percent * len(one | two):
                    group[b], changed = group[a], True
    got = near_duplicates.find_near_duplicates(documents, percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_pipeline_drops_copies_with_a_few_edits(spark):
    words = [f"w{i}" for i in range(100)]
    edited = ["new" if i in (30, 60) else w for i, w in enumerate(words)]  # 86 of 106 shingles are common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id bigint, text string")
    assert near_duplicates.least_matches(0.85) == 28
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2


def test_duplicates_go_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    texts = [f"text {i % 20} " + " ".join(f"w{i % 20}_{k}" for k in range(20)) for i in range(40)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(12).write.parquet(str(tmp_path / "docs"))
    find, setting = near_duplicates.find_near_duplicates, "spark.sql.files.maxPartitionBytes"

    def find_and_split(*args):
        found = staged(find(*args))
        spark.conf.set(setting, "1k")
        return found

    monkeypatch.setattr(near_duplicates, "find_near_duplicates", find_and_split)
    try:
        left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "docs")), "").collect()
    finally:
        spark.conf.unset(setting)
    assert sorted(r.text for r in left) == sorted(set(texts))


def test_packing_keeps_every_token_once(spark, documents, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    marked = (9999, "made up for the test <|endoftext|> and<|endoftext|>more", None, "s0", None, "")
    texts, found, filled = {r[0]: r[1] for r in [*rows, marked]}, {}, {}
    pieces = packing.pack_documents(documents.unionByName(spark.createDataFrame([marked], SCHEMA)), sequence_tokens=256).collect()
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(found.setdefault(p.doc_id, []))
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert found == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in texts.items()}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.setdefault(p.sequence_id, 0)
        filled[p.sequence_id] += p.length
    assert sum(n != 256 for n in filled.values()) <= 1 and max(filled.values()) <= 256


def test_every_sequence_has_the_mixture(spark):
    shares = {"a": 0.5, "b": 0.3, "c": 0.2}
    made = [(i, "one two three", "aaaaabbbcc"[i % 10]) for i in range(3000)]
    pieces = packing.pack_documents(spark.createDataFrame(made, "doc_id bigint, text string, source string"), sequence_tokens=256).toPandas()
    held = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = held[held.sum(axis=1) == 256]
    assert len(full) > 20
    assert all(((full[source] / 256 - share).abs() < 0.08).all() for source, share in shares.items())


def test_counts_match_plain_python_and_symbols_are_rejected(spark, documents, rows):
    got = {r.doc_id: r for r in quality.judge_documents(documents).collect()}
    for doc_id, text, *_ in rows:
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
    junk = spark.createDataFrame([(9999, " ".join(w + "%%%" for w in rows[4][1].split()), "yb", "s0", None, "")], SCHEMA)
    judged = {r.doc_id: r.kept for r in quality.judge_documents(documents.unionByName(junk)).collect()}
    assert not judged[9999]
    assert all(judged[i * 3] for i in range(60))


def test_mix_reaches_its_targets(documents):
    got = mixing.mix_documents(documents).toPandas()
    assert (got.taken <= 3 * got["size"]).all()
    sources = got.groupby("source", dropna=False).agg(size=("size", "sum"), known=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources.known).all()
    assert ((sources.taken - sources.target).abs() <= 1).all()
    assert abs(sources.target.sum() - sources["size"].sum()) < 1e-6
    mixed = mixing.mixed_corpus(documents)
    assert mixed.columns == documents.columns
    assert sum(len(WORDS.findall(r.text)) for r in mixed.collect()) == got.taken.sum()


def test_shards_have_equal_bytes_and_gapless_slots(documents, rows):
    got = sharding.shard_documents(documents, 4).toPandas()
    sizes = {r[0]: (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got.itertuples()} == sizes
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert np.ptp(got.groupby("shard")["size"].sum()) <= 2 * got["size"].max()


def test_languages_are_told_apart(spark, documents):
    model = language.fit_languages(documents.filter("doc_id % 5 != 0 and doc_id < 180"))
    got = documents.filter("doc_id < 180").select("doc_id", language.identified(spark, model, F.col("text")).alias("f")).collect()
    assert all(r.f.lang_pred == ("xa" if r.doc_id // 3 % 2 else "yb") and not r.f.rejected for r in got)
    odd = documents.filter("text is null or text in ('', '1234 5678')").select(language.identified(spark, model, F.col("text")).alias("f"))
    assert {tuple(r.f) for r in odd.collect()} == {("und", 0.0, True)}


def test_lines_of_a_site_go_and_others_stay(spark):
    # Made-up pages: a footer on all of them, one page copied ten times.
    pages = [("a", f"own {i}\n footer \n\nmore {i}") for i in range(20)] + [("a", "copied\nfooter")] * 10 + [(None, "own 1\nfooter"), ("b", None)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "site string, text string"), "site").collect()
    want = [("a", f"own {i}\n\nmore {i}", 1) for i in range(20)] + [("a", "copied", 1)] * 10 + [(None, "own 1\nfooter", 0), ("b", None, 0)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_lines_of_small_sites_go_above_the_ratio(spark):
    # Made-up pages of sites with 3, 15 and 30 pages; two pages of each share a line.
    pages = [(f"s{n}", f"own {n} {i}" + "\nshared" * (i < 2)) for n in (3, 15, 30) for i in range(n)]
    got = boilerplate.drop_boilerplate(spark.createDataFrame(pages, "site string, text string"), "site")
    assert {r.site: r.n for r in got.groupBy("site").agg(F.sum("lines_removed").alias("n")).collect()} == {"s3": 2, "s15": 2, "s30": 0}


def test_scores_prefer_texts_like_the_target(documents):
    target = documents.filter("lang = 'xa' and doc_id < 90")
    got = {r.doc_id: r.score for r in scoring.score_documents(documents, target).collect()}
    assert max(got[i * 3] for i in range(31, 60, 2)) < min(got[i * 3] for i in range(30, 60, 2))
    assert len(got) == documents.count()
    assert got[[r.doc_id for r in documents.filter("text = ''").collect()][0]] is None


def test_scores_count_every_word_that_is_not_rare(spark, monkeypatch):
    # Made-up texts: more different words than a short list of frequent ones would hold.
    monkeypatch.setattr(scoring, "SHELF_WORDS", 3000)
    rng = np.random.default_rng(8)
    texts = {i: " ".join(f"w{n}" for n in (rng.pareto(0.5, 200) * 40).astype(int) % 5000) for i in range(120)} | {120: "", 121: None, 122: "W1 w1 unseen"}
    good = set(range(0, 120, 3))
    split = {i: WORDS.findall((t or "").lower()) for i, t in texts.items()}
    counts = Counter(w for words in split.values() for w in words)
    assert sum(n >= 3 for n in counts.values()) > 1200
    coded = {i: ["<start>", *(w if counts[w] >= 3 else "<rare>" for w in words), "<end>"] for i, words in split.items() if words}

    def model(ids):
        rows = [coded[i] for i in ids if i in coded]
        return (Counter(w for r in rows for w in r[1:-1]), Counter(w for r in rows for w in r[:-1]), Counter(p for r in rows for p in zip(r, r[1:])))

    near, every = model(good), model(texts)
    scale, size = near[0].total() / every[0].total(), sum(n >= 3 for n in counts.values()) + 1

    def loss(row, model, factor):
        single, before, pairs = model
        alone = lambda w: (single[w] * factor + 1) / (near[0].total() + size)
        return np.mean([-np.log2((pairs[a, b] * factor + 50 * alone(b)) / (before[a] * factor + 50)) for a, b in zip(row, row[1:-1])])

    table = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r for r in scoring.score_documents(table, table.filter(F.col("doc_id").isin(good))).collect()}
    assert {i: r.n_words for i, r in got.items()} == {i: len(words) for i, words in split.items()}
    for i, row in coded.items():
        assert np.allclose([got[i].target_loss, got[i].background_loss], [loss(row, near, 1), loss(row, every, scale)])


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 12)).astype(np.float32)
    vectors[100:140] = vectors[7]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] + [1.0] * 11), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), 10).toPandas()
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        best = [i for i in np.lexsort((np.arange(900), -np.round(scores, 9))) if i != query][:10]
        hits += len(set(best) & set(found.vec_id))
        assert found.sort_values("rank")["rank"].tolist() == list(range(1, 11))
        assert np.allclose(found.score, scores[found.vec_id])
    assert got.query_id.nunique() == 45
    assert hits >= 0.9 * 450


def test_digest_matches_kept_bytes(documents):
    row = repeats.remove_repeats(documents).select("kept", F.sha2("kept", 256).alias("digest")).first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == row.digest
