"""Numbers and search texts are read strictly, and long chains stay one component."""

from pyspark.sql import functions as F

from campusflow.functions.graph import connected_components
from campusflow.functions.text import like_contains, number


def test_numbers_are_whole_texts(spark):
    texts = ["30", " 2.5 ", "-1e2", "30d", "NaN", "", "Infinity", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(number("t").alias("n")).collect()
    assert [r.n for r in got] == [30.0, 2.5, -100.0, None, None, None, None, None]


def test_search_text_with_a_backslash(spark):
    rows = spark.createDataFrame([("xaby",), ("xa\\by",), ("a%b",), ("a1b",)], "t string")
    found = lambda needle: [r.t for r in rows.filter(like_contains("t", needle)).collect()]
    assert found("a\\b") == ["xaby"]
    assert found("a\\%b") == ["a%b"]
    assert found("a\\") == ["xa\\by"]


def test_a_chain_of_200_nodes_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).unionByName(
        spark.createDataFrame([(900, 901), (905, 905), (None, 3)], "a bigint, b bigint"))
    got = {r.node: r.component for r in connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900}
