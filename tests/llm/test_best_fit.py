"""Whole documents packed into few sequences: exact round trip, no gaps, no needless cuts."""

import os
from collections import defaultdict

import numpy as np

from campusflow.llm import best_fit
from campusflow.llm.packing import VOCABULARY, token_ids


def test_round_trip(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"word{k}" for k in rng.integers(0, 900, rng.integers(1, 700))) for _ in range(120)]
    texts += [None, "", "x", "same", "same", " " * 1_000_000, "long <|endoftext|> text " * 2000]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, length int").repartition(2)
    pieces = best_fit.pack_whole_documents(documents).collect()
    documents_seen, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"]
        documents_seen[r["doc_id"]].append((r["piece"], r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    for i, text in enumerate(texts):
        want = [*token_ids(text, vocabulary), 2]
        parts = sorted(documents_seen[i], key=lambda part: part[0])
        assert [p[0] for p in parts] == list(range(-(-len(want) // 1024)))
        assert np.concatenate([p[2] for p in parts]).tolist() == want
        assert [p[1] for p in parts] == np.cumsum([0, *(len(p[2]) for p in parts[:-1])]).tolist()
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r["length"] for r in pieces)
    assert len(sequences) <= total / 1024 * 1.03 + 2
    assert best_fit.pack_whole_documents(documents.limit(0)).count() == 0


def test_best_fit_and_bounded_space():
    sequences = best_fit.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 3, 5)] == [(0, 0), (0, 6), (1, 0)]
    # One token is free in sequence 0 and five in 1. Neither has room for six, so the fullest closes.
    assert sequences.place(6) == (2, 0)
    assert sequences.place(1) == (2, 6) and sequences.place(5) == (1, 5)
    assert sequences.open == 1 and sequences.made == 3


def test_only_long_documents_are_cut():
    assert best_fit.piece_lengths(10, 10) == [10] and best_fit.piece_lengths(23, 10) == [3, 10, 10]
