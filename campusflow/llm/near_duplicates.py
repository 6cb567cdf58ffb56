"""Near-duplicate documents, found by an inverted join over MinHash signatures.

A document is posted under each (coordinate, value) pair of its signature. Documents as similar
as asked for agree in at least ``matches`` coordinates, so each may leave out its ``matches`` - 1 most
frequent postings and still meets every partner in one of the rest. That skips the long lists
which common passages cause. Partners met in a list are kept when enough of all coordinates
collide, and links are confirmed on the full sets of shingles.

Documents with equal sets are one class from the start, and a list hands on no more links than
it has members, as links only serve to connect. Members of a long list first meet its centre,
one of them; those linked to it are connected, and only the others meet all, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.graph import connected_components
from campusflow.llm import flat
from campusflow.llm.tables import broadcast_if_small, corpus, staged

SHINGLE_WORDS = 5
SIMILARITY = 0.85
COORDINATES = 48
# Share of the pairs just similar enough that may agree in too few coordinates to be found.
MISSED = 5e-6
BLOCK = 512
# Rows of whole lists that a task compares at once.
ROWS_AT_ONCE = 20_000
# Ids of documents with partners are broadcast up to so many.
BROADCAST_IDS = 1_000_000

_FACTORS = flat.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(similarity: float) -> int:
    """In how many coordinates two sets of this similarity agree, but for a share of MISSED at most."""
    matches, fewer = 0, 0.0
    while matches < COORDINATES:
        fewer += math.comb(COORDINATES, matches) * similarity**matches * (1 - similarity) ** (COORDINATES - matches)
        if fewer > MISSED:
            break
        matches += 1
    return matches


def row_shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each chunk's first row, row after the last, sorted distinct shingles, and where each row's start."""
    for low, high, raw, starts in flat.chunks(texts):
        hashed, of = flat.shingles(*flat.words(raw, starts), SHINGLE_WORDS)
        order = np.lexsort([hashed, of])
        hashed, of = hashed[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (hashed[1:] != hashed[:-1]) | (of[1:] != of[:-1])
        hashed, of = hashed[new], of[new]
        yield low, high, hashed, np.searchsorted(of, np.arange(high - low + 1))


def fingerprints(hashed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two numbers for each row's set, equal for equal sets."""
    sums = np.zeros((2, len(starts)), np.uint64)
    sums[0, 1:], sums[1, 1:] = (np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64))[starts[1:]] for x in (hashed, flat.mix(hashed)))
    return np.diff(sums, axis=1).view(np.int64)


def sign(documents: DataFrame) -> DataFrame:
    """Rows doc_id, n_shingles, set_1 and set_2 (equal for equal sets) and signature, for each document."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashed, starts in row_shingles(batch.column("text")):
                n, full = np.diff(starts), np.flatnonzero(np.diff(starts))
                least = np.zeros((high - low, COORDINATES), np.uint32)
                for k, factor in enumerate(_FACTORS if len(full) else ()):
                    least[full, k] = np.minimum.reduceat(((hashed * factor) >> np.uint64(32)).astype(np.uint32), starts[full])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(n), *map(pa.array, fingerprints(hashed, starts)),
                     pa.array([row.tobytes() for row in least], pa.binary())],
                    ["doc_id", "n_shingles", "set_1", "set_2", "signature"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signatures, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, signature binary")


def post(classes: DataFrame, matches: int) -> DataFrame:
    """Postings (key, id) by which every pair with ``matches`` common coordinates meets at least once."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coordinate = np.arange(COORDINATES, dtype=np.int64) << 32
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [pa.array((values + coordinate).ravel()), pa.array(np.repeat(batch.column("id").to_numpy(), COORDINATES))], ["key", "id"])

    postings = staged(classes.select("id", "signature").mapInArrow(explode, "key bigint, id bigint"))
    shared = postings.groupBy("key").count().filter("count > 1")
    met = postings.join(shared, "key").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("lists"))
    # Postings that nobody shares are the rarest; they come first and need no list.
    room = COORDINATES - matches + 1 - (COORDINATES - F.size("lists"))
    return met.filter(room > 0).select("id", F.explode(F.slice("lists", F.lit(1), room)).alias("list")).select("id", "list.key", "list.count")


def around_centres(postings: DataFrame, centres: DataFrame) -> DataFrame:
    """Lists in which the members of a long list meet nobody but its centre; columns as in_blocks adds them."""
    met = staged(postings.join(centres, "key").filter("id != centre").select("centre", "id").distinct())
    sizes = met.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    place = F.struct(F.col("centre").alias("key"), "one", F.lit(-1).alias("two")).alias("list")
    members = met.join(sizes, "centre").withColumn("one", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    repeated = sizes.withColumn("one", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return members.select("id", place, F.lit(1).alias("side"), F.lit(True).alias("across")).unionByName(
        repeated.select(F.col("centre").alias("id"), place, F.lit(0).alias("side"), F.lit(True).alias("across")))


def mark_near(postings: DataFrame, centres: DataFrame, links: DataFrame) -> DataFrame:
    """Add near, whether a member is linked to its list's centre or is it, and how many blocks such members and others need."""
    ends = links.select(F.inline(F.array(F.struct(F.col("one").alias("centre"), F.col("two").alias("id")),
                                         F.struct(F.col("two").alias("centre"), F.col("one").alias("id"))))).distinct()
    marked = postings.join(centres, "key").join(ends.withColumn("found", F.lit(True)), ["centre", "id"], "left").select(
        "id", "key", (F.col("found").isNotNull() | (F.col("id") == F.col("centre"))).alias("near"))
    needed = lambda members: F.ceil(F.count_if(members) / BLOCK).cast("int")
    return marked.join(marked.groupBy("key").agg(needed(F.col("near")).alias("near_blocks"), needed(~F.col("near")).alias("blocks")), "key")


def in_blocks(postings: DataFrame) -> DataFrame:
    """Split long lists into blocks; each block meets itself and, in a list of its own, every other one.

    Members near their list's centre are connected already: their blocks only meet those of the others.
    Adds list (to group by), side (0 or 1; in a list of two blocks only sides are compared).
    """
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.greatest(blocks, F.lit(1)))
    own = F.when(F.col("near"), F.col("blocks") + block("near_blocks")).otherwise(block("blocks")).cast("int")
    met = F.when(F.col("near"), F.col("blocks")).otherwise(F.col("blocks") + F.col("near_blocks"))
    return postings.filter("blocks > 0").select("id", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other")).select(
        "id", F.struct("key", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")).alias("list"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), (F.col("own") != F.col("other")).alias("across"))


def whole_lists(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in pieces of at least ``rows`` rows that end with a list, and a number for each row's list."""
    held: list[pa.RecordBatch] = []

    def numbered() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = np.stack([part.to_numpy() for part in table.column("list").chunk(0).flatten()])
        return table, np.append(0, np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0)))

    for batch in batches:
        held += [batch] * (batch.num_rows > 0)
        if sum(b.num_rows for b in held) >= rows:
            table, of = numbered()
            end = int(np.searchsorted(of, of[-1]))
            held = table.slice(end).to_batches()
            if end:
                yield table.slice(0, end).combine_chunks(), of[:end]
    if held:
        yield numbered()


def similar_sizes(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    return np.minimum(a, b) >= similarity * np.maximum(a, b) - 1e-9


def colliding(batches: Iterator[pa.RecordBatch], similarity: float, matches: int) -> Iterator[pa.RecordBatch]:
    """Members of each list that have a partner there with ``matches`` common coordinates."""
    for table, of in whole_lists(batches, ROWS_AT_ONCE):
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint32).reshape(-1, COORDINATES)
        sizes, side, across = (table.column(c).to_numpy() for c in ("n_shingles", "side", "across"))
        found, step = np.zeros(len(of), bool), 1
        at = np.arange(len(of) - 1)
        while len(at := at[at + step < len(of)]) and len(at := at[of[at] == of[at + step]]):
            pairs = at[similar_sizes(sizes[at], sizes[at + step], similarity) & (~across[at] | (side[at] != side[at + step]))]
            pairs = pairs[(values[pairs] == values[pairs + step]).sum(1) >= matches]
            found[pairs] = found[pairs + step] = True
            step += 1
        yield from table.select(["id", "list", "side", "across"]).filter(pa.array(found)).to_batches()


def linked(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links that connect the members of each list whose full sets are similar enough."""
    part, whole = Fraction(str(similarity)).as_integer_ratio()
    for table, of in whole_lists(batches, BLOCK):
        ids, side, across = (table.column(c).to_numpy() for c in ("id", "side", "across"))
        packed, (one, two) = table.column("shingles"), ([], [])
        bounds = np.append(np.flatnonzero(np.diff(of, prepend=-1)), len(of))
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            sets = [np.frombuffer(packed[int(i)].as_py(), np.uint64) for i in range(low, high)]
            sizes = np.array([len(s) for s in sets])
            common = intersections(sets)
            enough = whole * common >= part * (sizes[:, None] + sizes[None] - common)
            if across[low]:
                enough &= side[low:high, None] != side[None, low:high]
            left = np.ones(high - low, bool)
            while left.any():
                # Walk through one connected part; each member is linked to the one that reached it.
                ahead = [int(left.argmax())]
                left[ahead[0]] = False
                while ahead:
                    member = ahead.pop()
                    reached = np.flatnonzero(enough[member] & left)
                    left[reached] = False
                    ahead.extend(reached.tolist())
                    one.extend([ids[low + member]] * len(reached))
                    two.extend(ids[low + reached])
        yield pa.RecordBatch.from_arrays([pa.array(one, pa.int64()), pa.array(two, pa.int64())], ["one", "two"])


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, by products of 0/1 matrices over the shingles that several sets hold."""
    n, common = len(sets), np.zeros((len(sets), len(sets)))
    if n == 2:
        common[0, 1] = common[1, 0] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        owner = np.repeat(np.arange(n), [len(s) for s in sets])
        _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        several = held[column] > 1
        place = np.cumsum(held > 1) - 1
        owner, column = owner[several], place[column[several]]
        for low in range(0, int((held > 1).sum()), 8192):
            part = (column >= low) & (column < low + 8192)
            matrix = np.zeros((n, 8192), np.float32)
            matrix[owner[part], column[part] - low] = 1
            common += matrix @ matrix.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def link_members(lists: DataFrame, classes: DataFrame, named: DataFrame, similarity: float) -> DataFrame:
    """Links (one, two) that connect the members of each list that are similar enough."""
    matches, by = least_matches(similarity), ["n_shingles", "set_1", "set_2"]
    lists = lists.join(classes.select("id", "n_shingles", "signature"), "id")
    member = "id bigint, list struct<key: bigint, one: int, two: int>, side int, across boolean"
    members = staged(lists.repartition("list").sortWithinPartitions("list").mapInArrow(
        lambda batches: colliding(batches, similarity, matches), member))
    # Close copies meet in many lists with the same members; one of those lists is enough.
    same = members.groupBy("list").agg(
        F.count("*").alias("n"), *[F.sum(F.xxhash64(F.lit(k), "id", "side", "across") % (1 << 40)).alias(f"sum_{k}") for k in (1, 2)])
    once = same.groupBy("n", "sum_1", "sum_2").agg(F.min("list").alias("list")).select("list")
    members = staged(members.join(once, "list", "left_semi"))
    wanted = classes.select("id", "doc_id", *by).join(members.select("id").distinct(), "id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, hashed, starts in row_shingles(batch.column("text")):
                packed = [hashed[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), pa.array(np.diff(starts)), *map(pa.array, fingerprints(hashed, starts)), pa.array(packed, pa.binary())],
                    ["doc_id", *by, "shingles"])

    texts = named.select(F.col("doc_id").cast("long"), "text").join(
        broadcast_if_small(staged(wanted.select("doc_id").distinct()), BROADCAST_IDS), "doc_id", "left_semi")
    full = staged(texts.mapInArrow(sets, "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, shingles binary").join(
        wanted, ["doc_id", *by]).select("id", "shingles").dropDuplicates(["id"]))
    return staged(members.join(full, "id").repartition("list").sortWithinPartitions("list").mapInArrow(
        lambda batches: linked(batches, similarity), "one bigint, two bigint"))


def find_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose sets of 5-word shingles are linked by a Jaccard similarity of ``similarity`` or more.

    Needs doc_id and text. Words are compared without regard to the case of A-Z; a text with fewer
    words is one shingle; null and empty texts are linked with nothing. Rows that repeat a doc_id
    count as different documents with one name; rows without doc_id are left out. Returns doc_id,
    n_shingles, component_id (smallest doc_id of the group) and kept (whether the row is that one).
    """
    matches = least_matches(similarity)
    named = documents.filter("doc_id is not null")
    signed = staged(sign(named))
    by = ["n_shingles", "set_1", "set_2"]
    classes = staged(signed.filter("n_shingles > 0").groupBy(*by).agg(
        F.min("doc_id").alias("id"), F.min("signature").alias("signature")))
    # A doc_id may stand for several texts; each class gets a number of its own.
    classes = staged(classes.withColumn("doc_id", F.col("id")).withColumn("id", F.monotonically_increasing_id()))
    postings = staged(post(classes, matches))
    short, long = postings.filter(F.col("count") <= BLOCK), postings.filter(F.col("count") > BLOCK)
    lists = short.select("id", "key", F.lit(False).alias("near"), F.lit(0).alias("near_blocks"), F.lit(1).alias("blocks"))
    links = None
    if not long.isEmpty():
        # Chosen by hash, lists with much the same members have one centre.
        centres = staged(long.groupBy("key").agg(F.min_by("id", F.xxhash64("id")).alias("centre")))
        links = link_members(around_centres(long, centres), classes, named, similarity)
        lists = lists.unionByName(staged(mark_near(long, centres, links)))
    others = link_members(in_blocks(lists), classes, named, similarity)
    links = others if links is None else links.unionByName(others)
    # Groups are found among names: classes with one smallest doc_id belong together as well.
    name = classes.select(F.col("id"), F.col("doc_id").alias("name"))
    edges = links.join(name.withColumnsRenamed({"id": "one", "name": "a"}), "one").join(
        name.withColumnsRenamed({"id": "two", "name": "b"}), "two").select("a", "b")
    groups = connected_components(edges, "a", "b")
    grouped = signed.drop("signature").join(classes.select(*by, F.col("doc_id").alias("name")), by, "left").join(
        groups.select(F.col("node").alias("name"), "component"), "name", "left")
    component = F.coalesce("component", "name", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def find_corpus_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return find_near_duplicates(corpus(spark, folder))
