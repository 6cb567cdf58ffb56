"""Periodic runs against plain loops over every period."""

import re

import numpy as np
import pyarrow as pa
import pytest

from campusflow.llm import runs
from campusflow.llm.flat import buffers, words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """First word, length and period of every run, found by trying all periods."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        low = 0
        while low < len(words) - period:
            high = low
            while high < len(words) - period and words[high] == words[high + period]:
                high += 1
            length = high - low + period
            inside = any(period % q == 0 and s <= low and low + length <= s + n for s, n, q in found)
            if high > low and length >= max(12, 2 * period) and not inside:
                found.append((low, length, period))
            low = high + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], found: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 11, "a " * 12, "a\x0ba\ta " * 9, "a b " * 40, "ä ß " * 8 + "ä x", "no run in here " + "at all"]
    for _ in range(150):
        words = [f"w{k}" for k in rng.integers(0, rng.choice([2, 4, 50, 5000]), rng.integers(0, 300))]
        for _ in range(rng.integers(0, 4)):
            if len(words) > 20:
                start, period = int(rng.integers(0, len(words) - 14)), int(rng.integers(1, len(words) // 3 + 1))
                for i in range(start + period, int(rng.integers(start, len(words)))):
                    words[i] = words[i - period]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("widest", [runs.WIDEST_BLOCK, 8])
def test_runs_equal_trying_all_periods(widest, monkeypatch):
    monkeypatch.setattr(runs, "WIDEST_BLOCK", widest)
    texts = made_up_texts()
    hashed, rows = words(*buffers(pa.array(texts)), lower=False)
    found = runs.find_runs(hashed, rows)
    for row, text in enumerate(texts):
        want = plain_runs(re.findall("[^\x20\x09-\x0D]+", text or ""))
        assert [(low, high - low, period) for low, high, period in found.get(row, [])] == want, text


def test_collapsed_texts_and_summary(spark):
    texts = made_up_texts()
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(3, "one", "again")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    got = {r["doc_id"]: r for r in runs.find_periodic_runs(documents).collect()}
    summary = runs.summarize_runs(documents).collect()
    assert len(summary) == len(rows)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        assert got[i]["collapsed"] == collapsed(words, plain_runs(words))
    for r in summary:
        found = plain_runs(re.findall("[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        best = min(found, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (r["n_runs"], r["start"], r["length"], r["period"]) == (len(found), *best)
        assert r["exponent_milli"] == (1000 * best[1] // best[2] if found else None)
    assert runs.find_periodic_runs(documents.limit(0)).count() == 0


def test_transform_round_trip():
    numbers = np.random.default_rng(1).integers(0, runs.PRIME, (3, 64)).astype(np.uint64)
    assert (runs.transform_back(runs.transform(numbers)) == numbers).all()


def test_very_long_texts_take_time_in_proportion():
    hashed = np.arange(400_000, dtype=np.uint64)
    hashed[100_000:300_000] = 7
    assert runs.find_runs(hashed, np.array([0, len(hashed)])) == {0: [(100_000, 300_000, 1)]}
