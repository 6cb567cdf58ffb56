"""Long lists of near copies, on made-up texts."""

import numpy as np
import pytest

from campusflow.llm import near_duplicates


def edited_copies(n: int) -> list[str]:
    """Copies of one text with a word changed in each, so any two are similar."""
    words = [f"w{i}" for i in range(300)]
    return [" ".join([*words[:i % 290], f"new{i}", *words[i % 290 + 1:]]) for i in range(n)]


@pytest.fixture
def copied(monkeypatch):
    """How often members of lists are copied by in_blocks, call by call."""
    counts, split = [], near_duplicates.in_blocks

    def counted(postings):
        rows = split(postings)
        counts.append(rows.count() / max(postings.select("id").distinct().count(), 1))
        return rows

    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    monkeypatch.setattr(near_duplicates, "in_blocks", counted)
    return counts


def test_near_copies_are_copied_no_more_often_in_larger_groups(spark, copied):
    for n in (60, 240):
        docs = spark.createDataFrame(list(enumerate(edited_copies(n))), "doc_id bigint, text string")
        assert {r.component_id for r in near_duplicates.find_near_duplicates(docs).collect()} == {0}
    assert copied[1] <= copied[0] + 1


def test_long_lists_lose_no_link_away_from_their_centre(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    # Each text differs from the one before in one more stretch: neighbours are similar, ends are not.
    rng = np.random.default_rng(4)
    words, texts = [f"w{i}" for i in range(400)], []
    for i in range(40):
        words[i * 10] = f"new{i}"
        texts.append(" ".join(words))
    texts += [" ".join(f"x{n}" for n in rng.integers(0, 9999, 100)) for _ in range(5)]
    got = near_duplicates.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 40 else i for i in range(45)}
