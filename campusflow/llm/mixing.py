"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a budget of words. As many complete passes over a source as fit its budget
come first; the rest is filled with documents drawn by exponential keys scaled by document
quality (Efraimidis and Spirakis), in key order, until the budget is used up.

The draw is decided by one small row per source: complete passes, the key at which the budget
ends, and the words left there. Documents only look their source up, so no source is sorted as
a whole and the texts never move: sizes are summed by key range first, and only the rows of the
range in which the budget ends are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import broadcast_if_small, corpus, staged, uniform, word_count, word_list

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
KEY_RANGES = 4096
SYMBOLS = "#*$%&|<>{}[]\\^~=_@!"


def tidiness(text: Column) -> Column:
    """Quality weight of a text, in (0, 1]: lower, the more of its characters are symbols."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return 1 / (1 + 20.0 * symbols / F.greatest(F.length(text), F.lit(1)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                   most: float = MOST_PASSES) -> DataFrame:
    """The words each source should give, from rows (source, size).

    Sources in order of their names, null last, weigh ``weights``, repeating, and share
    ``share`` of all words. A source gives at most ``most`` times its size; what it can't give
    goes to the others by weight. Returns source, source_size, target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.select(
        "source", "source_size", F.get(cycle, (place % len(weights)).cast("int")).alias("weight"),
        (F.col("source_size") * float(most)).alias("limit"),
    )
    # Raise one common level: sources whose limit lies lowest for their weight stop first.
    upward = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("limit").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rising = F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - stopped) / rising
    levels = weighed.withColumn("level", level)
    final = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.col("level").alias("level"))))
    return levels.withColumn("final", final.over(everything)["level"]).select(
        "source", "source_size",
        F.when(F.col("final").isNull(), F.col("limit"))
        .otherwise(F.least("limit", F.col("final") * F.col("weight"))).alias("target"),
    )


def draw(doc_id: Column, text: Column, quality: Column, seed: int) -> Column:
    """Sampling key in (0, 1); low keys are drawn first."""
    return 1 - F.pow(uniform(F.lit(seed), F.coalesce(doc_id.cast("string"), F.sha2(text, 256), F.lit(""))), 1 / quality)


def plan_mix(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per source: how its documents are taken.

    ``rows`` has source, size and key of all documents. Returns the columns of ``targets``
    and passes, last_key, left (words taken from the documents at last_key) and tied (their size).
    """
    plan = targets.select(
        "*", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("passes"),
    ).withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    plan = broadcast_if_small(staged(plan))
    ranged = rows.filter("size > 0").withColumn("range", F.floor(F.col("key") * KEY_RANGES))

    def ends(sums: DataFrame, by: str) -> DataFrame:
        """The row of each source in which its budget ends, with the words before it."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
        found = sums.withColumn("before", before).alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source"))
        return found.filter("before < rest and before + size >= rest").select(
            F.col("s.source").alias("source"), F.col(f"s.{by}").alias(by), "before", F.col("size").alias("tied"), "rest")

    last = staged(ends(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")), "range"))
    # The budget goes on inside that range, in key order; rows with equal keys count together.
    inside = ranged.alias("r").join(
        broadcast_if_small(last).alias("l"), F.expr("r.source <=> l.source and r.range = l.range"))
    inside = inside.groupBy(F.col("r.source").alias("source"), "key").agg(
        F.sum("size").alias("size"), F.first("before").alias("start"), F.first("rest").alias("rest"))
    running = F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size")
    cut = inside.withColumn("before", running).filter("before < rest and before + size >= rest").select(
        "source", F.col("key").alias("last_key"), (F.col("rest") - F.col("before")).alias("left"), F.col("size").alias("tied"))
    joined = plan.alias("p").join(cut.alias("c"), F.expr("p.source <=> c.source"), "left")
    return staged(joined.select("p.source", "source_size", "target", "passes", "last_key", "left", "tied"))


def taken_words(size: Column, key: Column) -> Column:
    """Words taken from a document, once its row was joined with its source's plan."""
    part = F.when(key < F.col("last_key"), size).when(
        key == F.col("last_key"), F.floor(F.col("left") * size / F.col("tied"))).otherwise(0)
    return (F.col("passes") * size + part).cast("long")


def document_key(quality: Column | None, seed: int) -> Column:
    """The place of a document in its source: better ones tend to come first.

    A missing weight, or one that isn't above 0, puts a document behind practically all others.
    """
    weight = tidiness(F.col("text")) if quality is None else F.greatest(F.coalesce(quality.cast("double"), F.lit(0.0)), F.lit(1e-9))
    return draw(F.col("doc_id"), F.col("text"), weight, seed)


def mix_documents(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                  most: float = MOST_PASSES, seed: int = 17, quality: Column | None = None) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Needs doc_id, text and source; other columns are left out. A null text has no words and is
    never taken; a null source is a source of its own; repeated rows are drawn together. ``quality`` is a
    column of weights, such as a score of another operator; without it, texts full of symbols weigh less. Returns
    doc_id, size, source, source_size, target, taken.
    """
    rows = staged(documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        document_key(quality, seed).alias("key")))
    plan = plan_mix(rows, source_targets(rows, weights, share, most))
    joined = rows.alias("r").join(broadcast_if_small(plan).alias("p"), F.expr("r.source <=> p.source"))
    return joined.select("doc_id", "size", "r.source", "source_size", "target",
                         taken_words(F.col("size"), F.col("key")).alias("taken"))


def mixed_corpus(documents: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.0,
                 most: float = MOST_PASSES, seed: int = 17, quality: Column | None = None) -> DataFrame:
    """The documents of the mix with all their columns, a document once for each pass that takes it.

    Arguments are those of ``mix_documents``. The document at which a source's budget ends is cut after the words that are left.
    """
    size, key = word_count(F.col("text")), document_key(quality, seed)
    rows = staged(documents.select("source", size.alias("size"), key.alias("key")))
    plan = plan_mix(rows, source_targets(rows, weights, share, most))
    plan = broadcast_if_small(plan)
    kept = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("kept")
    joined = documents.select(kept, size.alias("size"), key.alias("key")).alias("d").join(
        plan.alias("p"), F.expr("d.kept.source <=> p.source"))
    taken = joined.withColumn("taken", taken_words(F.col("size"), F.col("key"))).filter("taken > 0")
    copies = F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1),
        lambda i: F.least(F.col("size"), F.col("taken") - i * F.col("size")))
    each = taken.select("kept", "size", F.explode(copies).alias("words"))
    text = F.when(F.col("words") == F.col("size"), F.col("kept.text")).otherwise(
        F.array_join(F.slice(word_list(F.col("kept.text")), 1, F.col("words").cast("int")), " "))
    return each.select(*[text.alias(c) if c == "text" else F.col(f"kept.`{c}`") for c in documents.columns])


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to their targets."""
    return mix_documents(corpus(spark, folder)).drop("source")
