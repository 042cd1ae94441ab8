"""Nearest vectors by cosine, from a hierarchical small-world graph for each shard.

Vectors are dealt to shards of bounded size.  A shard's graph has layers: the lowest
holds all its vectors, each higher one about a sixteenth of the one below.  A layer is a
flat array with the neighbours of each member.  A search goes down the layers to the
nearest member it can reach, widens to a list of near vectors in the lowest layer, and
the lists of all shards are merged.  Each graph stays in one task, and the queries pass by.  Since a shard is small, the neighbours come from an
exact block-wise comparison inside it instead of from one insertion after another.

Equal vectors are stored once, with the smallest of their ids, so that a vector which is
very common fills neither a shard nor a neighbourhood.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.session import work_path

SHARD_VECTORS, QUERY_BLOCK = 16_384, 1_024
#: Neighbours in the lowest and the higher layers, share of members that go up, vectors kept in a search.
NEIGHBOURS, UPPER_NEIGHBOURS, UP_SHARE, SEARCH_WIDTH = 32, 16, 16, 64
_BLOCK = 256


def _diverse(vectors: np.ndarray, base: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
    """Of each row's near vectors those that are nearer to it than to one already kept, then the nearest others."""
    among = np.einsum("bid,bjd->bij", vectors[near], vectors[near])
    to_base = np.einsum("bid,bd->bi", vectors[near], base)
    kept = np.zeros(near.shape, bool)
    for i in range(near.shape[1]):
        kept[:, i] = (kept.sum(axis=1) < keep) & ~((among[:, i] > to_base[:, i, None]) & kept).any(axis=1)
    order = np.argsort(~kept, axis=1, kind="stable")[:, :keep]
    return np.take_along_axis(near, order, axis=1)


def build_layer(vectors: np.ndarray, members: np.ndarray, keep: int) -> np.ndarray:
    """Neighbours of each member (-1: none), half of them its own choice and half members that chose it."""
    own = min(keep // 2, len(members) - 1)
    if own <= 0:
        return np.full((len(members), 1), -1, np.int32)
    wide, inside = min(2 * keep, len(members) - 1), vectors[members]
    chosen = np.empty((len(members), own), np.int64)
    for start in range(0, len(members), _BLOCK):
        rows = np.arange(start, min(start + _BLOCK, len(members)))
        score = inside[rows] @ inside.T
        score[np.arange(len(rows)), rows] = -np.inf
        near = np.argpartition(-score, wide - 1, axis=1)[:, :wide]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(score, near, axis=1), axis=1), axis=1)
        chosen[rows] = _diverse(inside, inside[rows], near, own)
    by, to = np.repeat(np.arange(len(members)), own), chosen.ravel()
    order = np.lexsort((-np.einsum("id,id->i", inside[by], inside[to]), to))
    by, to = by[order], to[order]
    nth = np.arange(len(to)) - np.searchsorted(to, to)
    neighbours = np.full((len(members), own + keep // 2), -1, np.int32)
    neighbours[:, :own] = members[chosen]
    neighbours[to[nth < keep // 2], own + nth[nth < keep // 2]] = members[by[nth < keep // 2]]
    twice = (neighbours[:, own:, None] == neighbours[:, None, :own]).any(axis=2)
    neighbours[:, own:][twice] = -1
    return neighbours


def build_layers(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Members and neighbours of each layer, lowest first; ``vectors`` have length 1."""
    rank = np.random.default_rng(7).permutation(len(vectors))
    layers, size = [], len(vectors)
    while True:
        members = np.flatnonzero(rank < size)
        layers.append((members, build_layer(vectors, members, UPPER_NEIGHBOURS if layers else NEIGHBOURS)))
        if size <= UP_SHARE:
            return layers
        size = -(-size // UP_SHARE)


def search_layers(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, count: int) -> np.ndarray:
    """For each query the places of about the ``count`` nearest vectors (-1: none); all queries take each step together."""
    rows = np.arange(len(queries))[:, None]
    found = np.repeat(layers[-1][0][:1][None], len(queries), axis=0)
    for depth, (members, neighbours) in reversed(list(enumerate(layers))):
        width = max(SEARCH_WIDTH, count) if depth == 0 else 4
        place = np.full(len(vectors) + 1, -1)
        place[members] = np.arange(len(members))
        near = np.full((len(queries), width), -1)
        near[:, : found.shape[1]] = found[:, :width]
        score = np.where(near >= 0, np.einsum("qwd,qd->qw", vectors[near], queries), -np.inf)
        done = near < 0
        seen = np.zeros((len(queries), len(vectors) + 1), bool)
        seen[rows, near] = True
        while True:
            active = np.flatnonzero(~done.all(axis=1))
            if not len(active):
                break
            best = np.where(done[active], -np.inf, score[active]).argmax(axis=1)
            done[active, best] = True
            new = neighbours[place[near[active, best]]].astype(np.int64)
            fresh = (new >= 0) & ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            new_score = np.where(fresh, np.einsum("qwd,qd->qw", vectors[new], queries[active]), -np.inf)
            all_score = np.concatenate([score[active], new_score], axis=1)
            order = np.argpartition(-all_score, width - 1, axis=1)[:, :width]
            score[active] = np.take_along_axis(all_score, order, axis=1)
            near[active] = np.take_along_axis(np.concatenate([near[active], np.where(fresh, new, -1)], axis=1), order, axis=1)
            done[active] = np.take_along_axis(np.concatenate([done[active], ~fresh], axis=1), order, axis=1)
        order = np.argsort(-score, axis=1)
        found = np.take_along_axis(near, order, axis=1)
    return found[:, :count]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _index(group: pd.DataFrame) -> pd.DataFrame:
    """One row with a shard's vectors, their ids and its layers."""
    group = group.sort_values("vec_id")
    layers = build_layers(_unit(np.stack(group["embedding"])))
    ids = np.concatenate(list(group["ids"])).astype("<i8")
    row = {"size": group["size"].iloc[0], "shard": group["shard"].iloc[0], "ids": ids.tobytes(), "id_counts": group["ids"].map(len).to_numpy("<i4").tobytes()}
    row |= {"vectors": np.stack(group["embedding"]).astype("<f8").tobytes(), "members": [m.astype("<i4").tobytes() for m, _ in layers], "neighbours": [n.astype("<i4").tobytes() for _, n in layers]}
    return pd.DataFrame([row])


class _Shard:
    """A shard's graph as it was stored, and the search in it."""

    def __init__(self, row: pd.Series):
        self.vectors = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["size"])
        self.units = _unit(self.vectors)
        self.ids, self.id_ends = np.frombuffer(row["ids"], "<i8"), np.cumsum(np.frombuffer(row["id_counts"], "<i4"))
        self.layers = [(np.frombuffer(m, "<i4"), np.frombuffer(n, "<i4").reshape(len(m) // 4, -1)) for m, n in zip(row["members"], row["neighbours"])]

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, count: int) -> pd.DataFrame:
        """The ``count`` nearest of the shard's vectors for each query, all ids of equal vectors included."""
        found = search_layers(self.units, self.layers, _unit(queries), count + 1)
        query, nth = np.nonzero(found >= 0)
        place = found[query, nth]
        a, b = queries[query], self.vectors[place]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        sizes = np.diff(np.concatenate([[0], self.id_ends]))[place]
        each = np.repeat(np.arange(len(place)), sizes)
        vec_id = self.ids[np.arange(len(each)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + (self.id_ends[place] - sizes)[each]]
        result = pd.DataFrame({"query_id": query_ids[query[each]], "vec_id": vec_id, "score": score[each]})
        result = result[result["query_id"] != result["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return result.groupby("query_id").head(count)


def _search(count: int):
    """Rows come by shard: first its graph, which is loaded once, then all queries, in as many batches as they take."""

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        loaded, shard = None, None
        for frame in frames:
            for key, rows in frame.groupby(["size", "shard"], sort=False):
                if not rows["is_query"].iloc[0]:
                    loaded, shard = key, _Shard(rows.iloc[0])
                    rows = rows.iloc[1:]
                # A shard without vectors of the queries' length has no graph.
                for start in range(0, len(rows) if key == loaded else 0, QUERY_BLOCK):
                    block = rows.iloc[start : start + QUERY_BLOCK]
                    yield shard.nearest(block["vec_id"].to_numpy(), np.stack(block["embedding"]), count)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 5) -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries`` (vec_id, embedding): query_id, rank, vec_id, score.

    The score is the cosine in double precision, ties go to the smaller vec_id, and a
    vector is not its own neighbour.  Vectors that are null, zero or empty, or hold a null
    or non-finite component, take no part; only vectors of the same length are compared.
    """
    spark = vectors.sparkSession
    usable = "embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    columns = [F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")]
    vectors, queries = (x.select(*columns).where(usable).withColumn("size", F.size("embedding")) for x in (vectors, queries))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = vectors.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= count + 1)
    path = work_path(spark, "distinct-vectors")
    few.groupBy("embedding", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).write.parquet(path)
    distinct = spark.read.parquet(path).withColumn("vec_id", F.col("ids")[0])
    shards = -(-distinct.count() // SHARD_VECTORS)
    if not shards:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sharded = distinct.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    index_path = work_path(spark, "vector-graphs")
    index_schema = "size int, shard long, ids binary, id_counts binary, vectors binary, members array<binary>, neighbours array<binary>"
    sharded.groupBy("size", "shard").applyInPandas(_index, index_schema).write.parquet(index_path)
    graphs = spark.read.parquet(index_path).withColumns({"is_query": F.lit(False), "vec_id": F.lit(0).cast("long")})
    asked = queries.withColumns({"is_query": F.lit(True), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    together = graphs.unionByName(asked, allowMissingColumns=True).repartition(2 * shards, "size", "shard").sortWithinPartitions("size", "shard", "is_query")
    found = together.mapInPandas(_search(count), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
