"""Approximate nearest neighbours by inner product, on a robust-pruned graph for each shard.

Vectors are dealt to shards at random. Each shard links its distinct vectors in a directed
graph: a greedy search for a vector proposes its neighbours, and relaxed distance pruning keeps
those that no closer neighbour already leads to, so that edges point in diverse directions.
Queries go through every shard's graph by beam search, and their best finds are merged.

Inner products are turned into distances by one more coordinate that gives all vectors the same
length. Scores are computed again on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import corpus, staged

SHARDS = 8
SHARD_VECTORS = 100_000
DEGREE = 32
BEAM = 64
SEARCH_BEAM = 128
EXPANDED = 4
SLACK = 1.2
POINTS_AT_ONCE = 512


def beam_search(points: np.ndarray, edges: np.ndarray, entry: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for each query, nearest first, and their squared distances.

    Unused places hold -1 and infinity. ``edges`` has -1 where a point has fewer neighbours.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((n, beam), -1)
    found[:, :len(entry)] = entry
    far = np.full((n, beam), np.inf, np.float32)
    far[:, :len(entry)] = ((points[entry][None] - queries[:, None]) ** 2).sum(2)
    done = found < 0
    while not done.all():
        open_ = np.where(done, np.inf, far)
        nearest = np.argpartition(open_, EXPANDED - 1, 1)[:, :EXPANDED]
        use = np.isfinite(open_[rows, nearest])
        done[rows, nearest] = True
        next_ = np.where(use[:, :, None], edges[found[rows, nearest]], -1).reshape(n, -1)
        next_.sort(1)
        next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
        next_[(next_[:, :, None] == found[:, None, :]).any(2)] = -1
        step = ((points[next_] - queries[:, None]) ** 2).sum(2)
        step[next_ < 0] = np.inf
        found, far = np.concatenate([found, next_], 1), np.concatenate([far, step], 1)
        done = np.concatenate([done, next_ < 0], 1)
        best = np.argpartition(far, beam - 1, 1)[:, :beam]
        found, far, done = found[rows, best], far[rows, best], done[rows, best]
        done |= ~np.isfinite(far)
        found[~np.isfinite(far)] = -1
    order = np.argsort(far, 1, kind="stable")
    return found[rows, order], far[rows, order]


def robust_prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` neighbours for each owner: the nearest candidate again and again, each
    time without those that lie closer to it, with some slack, than to the owner."""
    candidates = np.sort(np.where(candidates == owners[:, None], -1, candidates), 1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    near = points[candidates]
    own = ((near - points[owners][:, None]) ** 2).sum(2)
    own[candidates < 0] = np.inf
    lengths = (near ** 2).sum(2)
    between = lengths[:, :, None] + lengths[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    out, rows = np.full((len(owners), degree), -1), np.arange(len(owners))
    for place in range(degree):
        pick = own.argmin(1)
        alive = np.isfinite(own[rows, pick])
        if not alive.any():
            break
        out[alive, place] = candidates[rows, pick][alive]
        own[(SLACK * between[rows, pick] <= own)] = np.inf
        own[rows, pick] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Edges of every point and the points at which searches enter; batches grow as the graph does."""
    n = len(points)
    edges = np.full((n, degree), -1)
    order = np.random.default_rng(7).permutation(n)
    entry = order[:1]
    at = 1
    while at < n:
        batch = order[at:at + max(1, min(at, POINTS_AT_ONCE))]
        at += len(batch)
        proposed, _ = beam_search(points, edges, entry, points[batch], beam)
        edges[batch] = robust_prune(points, batch, proposed, degree)
        # Link back; a point with too many neighbours is pruned again.
        to, source = edges[batch].ravel(), np.repeat(batch, degree)
        source, to = source[to >= 0], to[to >= 0]
        by = np.argsort(to, kind="stable")
        owners, first, counts = np.unique(to[by], return_index=True, return_counts=True)
        incoming = np.full((len(owners), counts.max(initial=0)), -1)
        incoming[np.repeat(np.arange(len(owners)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source[by]
        for low in range(0, len(owners), POINTS_AT_ONCE):
            some = owners[low:low + POINTS_AT_ONCE]
            edges[some] = robust_prune(points, some, np.concatenate([edges[some], incoming[low:low + POINTS_AT_ONCE]], 1), degree)
    return edges, entry


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    starts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(starts), pa.array(matrix.ravel()))


def index_shard(group: pa.Table) -> pa.Table:
    """Graph over the distinct vectors of a shard: a row each, with all ids that have the vector."""
    vectors, ids = as_matrix(group.column("embedding")) + 0.0, group.column("vec_id").to_numpy()
    order = np.lexsort([ids, *vectors.T])
    vectors, ids = vectors[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (vectors[1:] != vectors[:-1]).any(1)
    distinct, starts = vectors[new], np.append(np.flatnonzero(new), len(ids))
    lengths = (distinct.astype(np.float64) ** 2).sum(1)
    extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
    edges, entry = build_graph(np.column_stack([distinct, extra]).astype(np.float32))
    n = len(distinct)
    return pa.table({
        "dims": pa.array([vectors.shape[1]] * n, pa.int32()), "shard": pa.array([group.column("shard")[0].as_py()] * n, pa.int32()),
        "place": np.arange(n), "entry": np.isin(np.arange(n), entry), "extra": extra, "embedding": as_lists(distinct), "edges": as_lists(edges),
        "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))})


class Shard:
    """The graph of one shard, ready for queries."""

    def __init__(self, index: pa.Table):
        index = index.sort_by("place")
        self.vectors, self.edges = as_matrix(index.column("embedding")), as_matrix(index.column("edges"))
        self.points = np.column_stack([self.vectors, index.column("extra").to_numpy()]).astype(np.float32)
        self.ids, self.entry = index.column("ids").to_pylist(), np.flatnonzero(index.column("entry").to_numpy(zero_copy_only=False))

    def search(self, queries: pa.Table, k: int) -> pa.RecordBatch:
        """The ``k`` best rows of the shard for each query, without the query's own."""
        out: tuple[list, list, list] = ([], [], [])
        asked, own = as_matrix(queries.column("embedding")), queries.column("place").to_numpy()
        for low in range(0, len(asked), POINTS_AT_ONCE):
            some = asked[low:low + POINTS_AT_ONCE].astype(np.float64)
            # Only a query's direction matters; at the points' length, distances stay comparable.
            scale = np.linalg.norm(self.points[0]) / np.linalg.norm(some, axis=1, keepdims=True)
            found, _ = beam_search(self.points, self.edges, self.entry, np.column_stack([some * scale, np.zeros(len(some))]).astype(np.float32),
                                   max(SEARCH_BEAM, 2 * k))
            scores = (self.vectors[found].astype(np.float64) * some[:, None]).sum(2)
            for query, places, score in zip(own[low:low + POINTS_AT_ONCE].tolist(), found.tolist(), scores.tolist(), strict=True):
                hits = [(-s, i) for p, s in zip(places, score, strict=True) if p >= 0 for i in self.ids[p][:k + 1] if i != query]
                for s, i in sorted(hits)[:k]:
                    out[0].append(query), out[1].append(i), out[2].append(-s)
        return pa.RecordBatch.from_arrays(
            [pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.float64())], ["query_id", "vec_id", "score"])


def search_shards(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Answer queries shard by shard: a shard's graph comes first, then all queries, a batch at a time."""
    name, graph, shard = None, [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(*(table.column(c).to_pylist() for c in ("dims", "shard", "asked")), strict=True))
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        for low, high in zip(starts, [*starts[1:], len(keys)], strict=True):
            *own, asked = keys[low]
            if own != name:
                name, graph, shard = own, [], None
            part = table.slice(low, high - low)
            if not asked:
                graph.append(part)
            elif graph or shard:
                shard = shard or Shard(pa.concat_tables(graph))
                graph = []
                yield shard.search(part, k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shards: int = SHARDS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and embedding. A row is no neighbour of a query with its own vec_id; rows
    with equal vectors are neighbours like others; ties go to smaller ids. Rows without id, and
    vectors that are null, zero, or hold null or non-finite components take no part; vectors are
    compared with those of the same length. Returns query_id, rank (from 1), vec_id, score.
    """
    def usable(rows: DataFrame) -> DataFrame:
        number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        return rows.select(F.col("vec_id").cast("long"), "embedding").filter(
            F.col("vec_id").isNotNull() & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))

    vectors, queries = usable(vectors), usable(queries)
    shards = max(shards, -(-vectors.count() // SHARD_VECTORS))
    kind = vectors.schema["embedding"].dataType.simpleString()
    dealt = vectors.withColumns({"dims": F.size("embedding"), "shard": F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")})
    index = staged(dealt.groupBy("dims", "shard").applyInArrow(
        index_shard, f"dims int, shard int, place bigint, entry boolean, extra double, embedding {kind}, edges array<bigint>, ids array<bigint>"))
    # Queries go to every shard; a shard's graph travels once, however many queries there are.
    asked = queries.select(F.size("embedding").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.col("vec_id").alias("place"), F.col("embedding").cast(kind).alias("embedding"), F.lit(True).alias("asked"))
    met = index.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    found = met.repartition(shards, "dims", "shard").sortWithinPartitions("dims", "shard", "asked").mapInArrow(
        lambda batches: search_shards(batches, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every twentieth embedding."""
    vectors = corpus(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
