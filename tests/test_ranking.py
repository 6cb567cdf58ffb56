"""Positions and running counts over range partitions equal a plain sort."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from campusflow.functions.ranking import count_before, with_position


def _data(spark, seed):
    rnd = random.Random(seed)
    # One group holds about a third of the rows, as a popular event would.
    rows = [("hot" if rnd.random() < 0.35 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 50), i, rnd.random() < 0.4)
            for i in range(3000)]
    return rows, spark.createDataFrame(rows, "g string, t int, id int, flag boolean")


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_with_position_by_group(spark, parts):
    rows, df = _data(spark, parts)
    got = with_position(df, [F.col("t").desc(), "id"], by=["g"], partitions=parts).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "t", "id", "flag"]).sort_values(["g", "t", "id"], ascending=[True, False, True])
    pdf["position"] = pdf.groupby("g").cumcount() + 1
    merged = got.merge(pdf, on=["g", "t", "id", "flag"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["position"] == merged["position_want"]).all()


@pytest.mark.parametrize("parts", [1, 5])
def test_with_position_global(spark, parts):
    rows, df = _data(spark, 9)
    got = with_position(df, ["t", "id"], partitions=parts).orderBy("position").select("id").collect()
    want = [r[2] for r in sorted(rows, key=lambda r: (r[1], r[2]))]
    assert [r["id"] for r in got] == want


@pytest.mark.parametrize("parts", [2, 7])
def test_count_before(spark, parts):
    rows, df = _data(spark, 5)
    got = {r["id"]: r["before"] for r in count_before(df, "flag", ["t", "id"], ["g"], "before", partitions=parts).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "t", "id", "flag"]).sort_values(["g", "t", "id"])
    pdf["before"] = pdf.groupby("g")["flag"].cumsum() - pdf["flag"].astype(int)
    assert got == dict(zip(pdf["id"], pdf["before"]))


@pytest.mark.parametrize("parts", [1, 6])
def test_last_before(spark, parts):
    from campusflow.functions.ranking import last_before

    rows, df = _data(spark, 12)
    value = F.when(F.col("flag"), F.col("id"))
    got = {r["id"]: r["prev"] for r in last_before(df, value, ["t", "id"], ["g"], "prev", partitions=parts).collect()}
    want = {}
    last = {}
    for g, t, i, flag in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[i] = last.get(g)
        if flag:
            last[g] = i
    assert got == want
