"""Nearest vectors by inner product, found with pruned neighbour graphs.

Vectors are dealt into shards, and each shard links its vectors in a directed
graph.  A greedy search for a new vector proposes its neighbours.  Of these, a
neighbour is kept only if no kept one is much closer to it than the new vector
is; this leaves links in all directions, so that a search from one entry point
gets near any target in a few steps.  A query searches the graph of every
shard with a beam, and its best finds are merged.

Each graph is tested with a sample of its own vectors against a full
comparison.  If it finds too few of their neighbours, as with vectors of very
uneven length, it gets more links and then a wider beam until it finds them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged
from tidemark.session import ship_package

#: Vectors of a shard, about; searches that go on side by side.
SHARD_SIZE, SEARCHES_AT_ONCE = 10_000, 256
#: Vectors of a shard that test its graph, and the part of their neighbours that it has to find.
TESTED, RECALL = 200, 0.95
FOUND = "query_id long, vec_id long, score double"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", beam: int = 96) -> DataFrame:
    """Each query's ``k`` nearest of all other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``is_query`` says which rows of ``vectors`` are queries.  The score is the
    inner product in double precision; ties go to the smaller id.  The search
    is approximate: a wider ``beam`` finds more of the true neighbours.  It is
    widened by itself in shards where it finds less than ``RECALL`` of them.

    Rows without an id, and vectors that are null, zero, or hold a null or a
    non-finite number take no part.  Of several rows with one id, the smallest
    vector counts.  Only vectors of one length are compared.  Equal vectors are
    one node of a graph, with their ``k + 1`` smallest ids; no other of them
    can be among the ``k`` nearest.
    """
    ship_package(vectors.sparkSession)
    value = F.col(f"`{vector_col}`").cast("array<double>")
    usable = (F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = staged(vectors.where(usable & F.col(f"`{id_col}`").isNotNull())
                  .groupBy(F.col(f"`{id_col}`").cast("long").alias("id"))
                  .agg(F.min(value).alias("vector"), F.max(is_query).alias("is_query")), "vectors")
    shards = max(1, -(-rows.count() // SHARD_SIZE))
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = (rows.select("id", "vector", nth.alias("nth")).where(F.col("nth") <= k + 1)
             .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "ids", "vector"))
    queries = rows.where("is_query").select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "is_query", F.array("id").alias("ids"), "vector")
    found = (
        nodes.union(queries).withColumn("size", F.size("vector"))
        .repartition(4 * shards, "size", "shard").sortWithinPartitions("size", "shard", "is_query")
        .mapInPandas(lambda batches: _search_shards(batches, k, beam), FOUND))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_shards(batches: Iterable[pd.DataFrame], k: int, beam: int) -> Iterator[pd.DataFrame]:
    """Build each shard's graph from its vectors, which come first, and then let its queries search it."""
    parts: list[pd.DataFrame] = []
    own, graph = None, None
    for batch in batches:
        for (size, shard, is_query), rows in batch.groupby(["size", "shard", "is_query"]):
            if (size, shard) != own:
                own, parts, graph = (size, shard), [], None
            if not is_query:
                parts.append(rows)
            elif parts:
                if graph is None:
                    nodes = pd.concat(parts)
                    graph = Graph(np.stack(nodes["vector"].to_numpy()), beam=beam)
                    graph.improve(k + 1)
                    ids = nodes["ids"].to_numpy()
                yield _best(graph, ids, np.concatenate(rows["ids"].to_numpy()), np.stack(rows["vector"].to_numpy()), k)


def _best(graph: Graph, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    found = []
    for query_id, query, nodes in zip(query_ids, queries, graph.search(queries)):
        scores = np.einsum("ij,j->i", graph.vectors[nodes], query)
        order = np.argsort(-scores, kind="stable")[:k + 1]
        if len(order) < len(scores):  # those equal to the last one may have smaller ids
            order = np.flatnonzero(scores >= scores[order[-1]])
        hits = pd.DataFrame({"vec_id": np.concatenate(ids[nodes[order]]),
                             "score": np.repeat(scores[order], [len(i) for i in ids[nodes[order]]])})
        hits = hits[hits["vec_id"] != query_id].sort_values(["score", "vec_id"], ascending=[False, True])[:k]
        found.append(hits.assign(query_id=query_id))
    return pd.concat(found)[["query_id", "vec_id", "score"]]


class Graph:
    """A directed graph over vectors in which a greedy search finds large inner products."""

    def __init__(self, vectors: np.ndarray, degree: int = 32, beam: int = 96, slack: float = 1.2):
        """``slack``: how many times closer a kept neighbour must be to rule another one out."""
        self.vectors, self.degree, self.beam, self.slack = vectors, degree, beam, slack
        # One more dimension gives all vectors the same length; the nearest are then those of largest product.
        squares = (vectors ** 2).sum(1)
        self.square = squares.max()
        self.points = np.column_stack([vectors, np.sqrt(self.square - squares)]).astype(np.float32)
        self.links = np.full((len(vectors), degree), -1, np.int64)
        self.entry = int(np.argmax(self.points @ self.points.mean(0)))
        order = np.random.default_rng(5).permutation(len(vectors))
        order = np.concatenate([[self.entry], order[order != self.entry]])
        at = 1
        while at < len(order):  # each batch searches the graph of those before it
            new = order[at:at + min(at, SEARCHES_AT_ONCE)]
            self._link(new, self._walk(self.points[new]), self.links, self.points)
            at += len(new)

    def improve(self, k: int) -> None:
        """Add links, then widen the beam, until a sample of nodes finds enough of its ``k`` largest products.

        A beam as wide as the graph meets every node that can be reached.
        """
        sample = self.vectors[np.linspace(0, len(self.vectors) - 1, min(TESTED, len(self.vectors))).astype(int)]
        k = min(k, len(self.vectors))
        least = np.array([np.partition(self.vectors @ v, -k)[-k] for v in sample])
        linked = False
        while self.beam < len(self.vectors) and self._recall(sample, least, k) < RECALL:
            if linked:
                self.beam = min(2 * self.beam, len(self.vectors))
            else:
                self._link_as_queries()
                linked = True

    def _recall(self, sample: np.ndarray, least: np.ndarray, k: int) -> float:
        """The part of the products from ``least`` up that the search finds; rounding may not hide any."""
        margin = 1e-9 * self.square
        found = [min(k, np.count_nonzero(self.vectors[nodes] @ v >= low - margin))
                 for v, low, nodes in zip(sample, least, self.search(sample))]
        return sum(found) / (k * len(sample))

    def _link_as_queries(self) -> None:
        """Link each node also to those that a query equal to it looks for.

        A query has no length in the added dimension.  Where lengths are
        uneven, it so looks from another place than the node of its vector.
        """
        lengths = np.sqrt((self.vectors ** 2).sum(1))
        views = np.column_stack([self.vectors * (np.sqrt(self.square) / lengths)[:, None], np.zeros(len(lengths))])
        views = views.astype(np.float32)
        more = np.full((len(views), self.degree), -1, np.int64)
        self.links = np.concatenate([self.links, more], axis=1)
        for at in range(0, len(views), SEARCHES_AT_ONCE):
            nodes = np.arange(at, min(at + SEARCHES_AT_ONCE, len(views)))
            self._link(nodes, self._walk(views[nodes]), self.links[:, self.degree:], views)

    def search(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query the nodes in its beam."""
        points = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        for at in range(0, len(points), SEARCHES_AT_ONCE):
            for nodes in self._walk(points[at:at + SEARCHES_AT_ONCE]):
                yield nodes[nodes >= 0]

    def _walk(self, targets: np.ndarray, steps: int = 4) -> np.ndarray:
        """The best nodes that a greedy search for each target meets, nearest first; -1 fills up.

        Each round follows the links of the ``steps`` nearest nodes in the beam
        that were not followed yet, until there are none.
        """
        n = len(targets)
        row = np.arange(n)[:, None]
        nodes = np.full((n, self.beam), -1)
        nodes[:, 0] = self.entry
        near = np.full((n, self.beam), -np.inf, np.float32)
        near[:, 0] = targets @ self.points[self.entry]
        followed = nodes < 0
        seen = np.zeros((n, len(self.points) + 1), bool)  # the last column stands for -1
        seen[:, [self.entry, -1]] = True
        active = np.arange(n)
        while len(active):
            own = row[:len(active)]
            first = np.argsort(followed[active], axis=1, kind="stable")[:, :steps]
            via = np.where(followed[active[:, None], first], -1, nodes[active[:, None], first])
            followed[active[:, None], first] = True
            new = np.where(via[:, :, None] >= 0, self.links[via], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[active[:, None], new]] = -1
            seen[active[:, None], new] = True
            score = np.einsum("ijk,ik->ij", self.points[new], targets[active])
            score[new < 0] = -np.inf
            all_near = np.concatenate([near[active], score], axis=1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :self.beam]
            near[active] = all_near[own, best]
            nodes[active] = np.concatenate([nodes[active], new], axis=1)[own, best]
            followed[active] = np.concatenate([followed[active], new < 0], axis=1)[own, best]
            active = active[~followed[active].all(axis=1)]
        return nodes

    def _link(self, new: np.ndarray, near: np.ndarray, links: np.ndarray, places: np.ndarray) -> None:
        """Give new nodes their neighbours among those near to their ``places``, and these a link back."""
        links[new] = self._prune(new, near, places)
        source = np.repeat(new, self.degree)
        target = links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max()), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for at in range(0, len(nodes), SEARCHES_AT_ONCE):
            own = nodes[at:at + SEARCHES_AT_ONCE]
            near = np.concatenate([links[own], back[at:at + SEARCHES_AT_ONCE]], axis=1)
            near.sort(axis=1)
            near = near[:, ::-1]
            full = near[:, self.degree:self.degree + 1].max(axis=1, initial=-1) >= 0
            links[own] = near[:, :self.degree]
            if full.any():  # only then do some have to go
                links[own[full]] = self._prune(own[full], near[full], places)

    def _prune(self, nodes: np.ndarray, near: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the candidates ``near`` each node's place, a few that are near to it but not to each other."""
        row = np.arange(len(nodes))
        distance = self._distance(np.einsum("ijk,ik->ij", self.points[near], places[nodes]))
        distance[(near < 0) | (near == nodes[:, None])] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :self.beam]
        near, distance = near[row[:, None], order], distance[row[:, None], order]
        points = self.points[near]
        between = self._distance(points @ points.transpose(0, 2, 1)) * self.slack ** 2
        kept = np.full((len(nodes), self.degree), -1)
        left = distance < np.inf
        for i in range(self.degree):
            pick = left.argmax(axis=1)
            some = left[row, pick]
            if not some.any():
                break
            kept[some, i] = near[row, pick][some]
            left &= between[row, pick] > distance
            left[row, pick] = False
        return kept

    def _distance(self, product: np.ndarray) -> np.ndarray:
        """Squared distance of points, which all have the same length."""
        return np.maximum(2 * np.float32(self.square) - 2 * product, 0)
