"""Hard negatives against comparing every anchor with every row."""

import numpy as np
import pytest

from campusflow.llm import hard_negatives


def plain(anchors, rows, least_percent=80):
    whole = [(i, l, np.floor(256 * np.array(v, float)).astype(int)) for i, l, v in rows]
    out = []
    for i, l, v in anchors:
        anchor = np.floor(256 * np.array(v, float)).astype(int)
        scored = sorted((-int(anchor @ w), j, m) for j, m, w in whole if len(w) == len(anchor))
        for top, positive, _ in [s for s in scored if s[2] == l and s[1] != i][:5]:
            window = [s for s in scored if s[2] != l and -least_percent * top <= -100 * s[0] <= -100 * top]
            out += [(i, positive, rank, s[1], -top, -s[0]) for rank, s in enumerate(window[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ROWS, 37])
def test_equals_comparing_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7 if block == 37 else 512)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 20))
    fine = [(i, int(rng.integers(0, 4)), (centres[i % 6] + rng.normal(size=20) * 0.4).tolist()) for i in range(300)]
    fine += [(300 + i, i % 4, fine[5][2]) for i in range(12)]  # ties
    fine += [(400 + i, i % 2, [1.0, float(i)]) for i in range(8)]  # another width
    odd = [(500, None, fine[0][2]), (501, 1, None), (502, 1, [None] * 20), (503, 1, [float("nan")] * 20), (504, 1, [float("inf")] * 20)]
    rows = spark.createDataFrame([(*row, "extra") for row in fine + odd], "id bigint, label int, vector array<double>, score string").repartition(3)
    got = hard_negatives.mine_hard_negatives(rows.filter("id % 20 = 0"), rows)
    want = plain([row for row in fine if row[0] % 20 == 0], fine)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 50


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "id bigint, label int, vector array<float>")
    assert hard_negatives.mine_hard_negatives(nothing, nothing).count() == 0
