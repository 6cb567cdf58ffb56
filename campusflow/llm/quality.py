"""Quality filter: documents whose text statistics lie far from those of their language and source.

Each group's centre and covariance are minimum-covariance-determinant estimates: they come from
the three quarters of its documents that lie closest together, found by concentration steps, so
junk in a group does not move them. A document is rejected by its Mahalanobis distance. All of it
runs as DataFrame expressions; groups only leave sums, so a very large one needs no special care.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import WHITE, broadcast_if_small, corpus, staged, word_list

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Statistics per word, each with a spread below which differences mean nothing.
RATES = {"length": 0.15, "capitals": 0.05, "symbols": 0.012, "repeats": 0.04}
# Rates are averaged with so many words at the group's typical rate: short texts vary by chance.
PRIOR_WORDS = 100
SUPPORT = 0.75
REJECTED_SHARE = 1e-7
GROUP_DOCUMENTS = 100
BINS_PER_DOUBLING = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a 3-word window found twice or more in the text, the first time included."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, j: F.coalesce(F.least(F.get(starts, j + 1) - at, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = let(ordered, lambda all_: F.filter(all_, lambda x, j: F.coalesce(
            x["hash"] == F.get(all_, j - 1)["hash"], F.lit(False)) | F.coalesce(x["hash"] == F.get(all_, j + 1)["hash"], F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda x: x["at"])), covered)

    return let(windows, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(count(found)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over every whole text: doc_id, lang, source and one column for each count."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    texts = documents.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    listed = texts.withColumns({"words": word_list(F.col("text")), "lines": lines})
    return listed.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", WHITE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
    )


def chi_square_share(x: float, pairs: int) -> float:
    """Share of a chi-square distribution with twice ``pairs`` degrees of freedom that lies below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(pairs))


def chi_square_quantile(share: float, pairs: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, pairs) < share else (low, middle)
    return high


def squared_distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance, with centre m_* and Cholesky factor l_*_* of the group at hand."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * solved[k]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved[1:]), solved[0] * solved[0])


def factored(groups: DataFrame, names: list[str]) -> DataFrame:
    """Replace covariances c_*_* by their Cholesky factor; add log_det."""
    for i, name in enumerate(names):
        for k in range(i):
            inner = sum((F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}") for j in range(k)), F.lit(0.0))
            groups = groups.withColumn(f"l_{i}_{k}", (F.col(f"c_{i}_{k}") - inner) / F.col(f"l_{k}_{k}"))
        own = sum((F.col(f"l_{i}_{j}") * F.col(f"l_{i}_{j}") for j in range(i)), F.lit(0.0))
        # The least spread keeps the factor real where a statistic hardly varies.
        left = F.greatest(F.col(f"c_{i}_{i}") + RATES[name] ** 2 - own, F.lit(RATES[name] ** 2))
        groups = groups.withColumn(f"l_{i}_{i}", F.sqrt(left))
    size = sum((F.log(F.col(f"l_{i}_{i}")) for i in range(len(names))), F.lit(0.0))
    return groups.select("group", "typical", *[c for c in groups.columns if c[:2] in ("m_", "l_")], size.alias("log_det"))


def concentrate(rows: DataFrame, groups: DataFrame, names: list[str]) -> DataFrame:
    """One concentration step: estimates from the closest documents under the present estimates."""
    joined = rows.join(groups.drop("typical"), "group")
    bins = F.floor(F.log2(squared_distance(names) + 1e-9) * BINS_PER_DOUBLING)
    pairs = [(i, k) for i in range(len(names)) for k in range(i + 1)]
    shifted = [F.col(name) - F.col(f"m_{i}") for i, name in enumerate(names)]
    sums = joined.groupBy("group", bins.alias("bin")).agg(
        F.count("*").alias("n"),
        *[F.sum(x).alias(f"s_{i}") for i, x in enumerate(shifted)],
        *[F.sum(shifted[i] * shifted[k]).alias(f"s_{i}_{k}") for i, k in pairs])
    upward, whole = Window.partitionBy("group").orderBy("bin"), Window.partitionBy("group")
    near = sums.withColumns({"below": F.sum("n").over(upward) - F.col("n"), "all": F.sum("n").over(whole)}).filter(
        F.col("below") < F.col("all") * SUPPORT)
    means = near.groupBy("group").agg(
        F.sum("n").alias("n"), *[(F.sum(c) / F.sum("n")).alias(c) for c in sums.columns if c.startswith("s_")])
    # The covariance of the closest share of a normal sample is too small by a known factor.
    grown = SUPPORT / chi_square_share(chi_square_quantile(SUPPORT, len(names) // 2), len(names) // 2 + 1)
    moved = means.join(groups, "group").select(
        "group", "typical", *[(F.col(f"m_{i}") + F.col(f"s_{i}")).alias(f"m_{i}") for i in range(len(names))],
        *[((F.col(f"s_{i}_{k}") - F.col(f"s_{i}") * F.col(f"s_{k}")) * grown).alias(f"c_{i}_{k}") for i, k in pairs])
    return factored(moved, names)


def judge_documents(documents: DataFrame) -> DataFrame:
    """Judge every document by its own counts and by its distance from its group.

    Needs doc_id, text, lang and source. A null text has no words; null languages and sources
    are values of their own; each repeated row is judged. Sources with few documents of a
    language are judged together. Returns the counts of each text, base_failed (too short, or
    mostly repeated), distance (null where base_failed) and kept.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = staged(text_statistics(documents).withColumn("base_failed", failed))
    names = list(RATES)
    counts = {"length": "word_chars", "capitals": "n_capitals", "symbols": "n_symbols", "repeats": "n_repeat_words"}
    sizes = counted.filter("not base_failed").groupBy("lang", "source").count()
    language = Window.partitionBy("lang")
    named = F.when(F.col("count") >= GROUP_DOCUMENTS, F.to_json(F.struct("lang", "source"))).otherwise(
        F.when(F.sum(F.when(F.col("count") < GROUP_DOCUMENTS, F.col("count"))).over(language) >= GROUP_DOCUMENTS,
               F.to_json(F.struct("lang"))).otherwise("others"))
    groups = broadcast_if_small(staged(sizes.select("lang", "source", named.alias("group"))))
    grouped = counted.alias("d").join(groups.alias("g"), F.expr("d.lang <=> g.lang and d.source <=> g.source"), "left")
    grouped = grouped.select("d.*", "group")
    judged = grouped.filter("not base_failed")
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    start = judged.groupBy("group").agg(*[
        F.percentile_approx(F.col(counts[name]) / F.col("n_words"), quartiles, 1000).alias(name) for name in names])
    start = factored(start.select(
        "group", F.array(*[F.col(name)[1] for name in names]).alias("typical"),
        *[F.col(name)[1].alias(f"m_{i}") for i, name in enumerate(names)],
        *[(F.pow((F.col(name)[2] - F.col(name)[0]) / 1.349, 2) if i == k else F.lit(0.0)).alias(f"c_{i}_{k}")
          for i, name in enumerate(names) for k in range(i + 1)]), names)
    start = staged(start)
    typical = broadcast_if_small(start.select("group", "typical"))
    smoothed = [((F.col(counts[name]) + PRIOR_WORDS * F.col("typical")[i]) / (F.col("n_words") + PRIOR_WORDS)).alias(name)
                for i, name in enumerate(names)]
    rows = staged(grouped.join(typical, "group", "left").select(*counted.columns, "group", *smoothed))
    inner = rows.filter("not base_failed").select("group", *names)
    estimates, spread = start, math.inf
    while True:
        moved = staged(concentrate(inner, broadcast_if_small(estimates), names))
        size = moved.agg(F.sum("log_det")).first()[0]
        if size is None or size > spread - 1e-3:
            break
        estimates, spread = moved, size
    far = chi_square_quantile(1 - REJECTED_SHARE, len(names) // 2)
    judged = rows.join(broadcast_if_small(estimates.drop("typical", "log_det")), "group", "left")
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance(names)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"), (~F.col("base_failed") & (distance * distance <= far)).alias("kept"))


def judge_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_documents(corpus(spark, folder))
