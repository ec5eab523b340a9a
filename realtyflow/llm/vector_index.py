"""Approximate nearest neighbours by a pruned graph in each shard of the vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from realtyflow.llm.vectors import Heaps, blocks, matrix, one_row_each, usable
from realtyflow.session import run_folder
from realtyflow.sources.tables import stored

#: Vectors in a shard, about: a task holds one shard and its graph.
SHARD_ROWS = 32_768

#: Queries that every task searches at once, some 300 bytes each.
QUERIES_PER_BLOCK = 20_000

#: Searches that a task advances together.
TOGETHER = 256

#: Links of a node, at most; when there would be more, they are pruned to so many.
MOST_LINKS, DEGREE = 56, 32

#: How much nearer a kept neighbour must be to a candidate than the node itself to make it needless.
RELAXED = 1.1

#: Nodes that a search keeps in view: while building, and while answering.
BUILD_BEAM, QUERY_BEAM = 48, 160

#: Nodes of the view that are followed at a time.
WIDTH = 8

INDEX_SCHEMA = "ids array<long>, firsts array<int>, vectors array<double>, links array<int>, entry int"


class Graph:
    """A directed graph over distinct vectors, along which greedy searches find the largest inner products.

    Links follow the vectors' directions alone, so that short vectors don't draw
    all links to themselves; searches then also take the lengths into account.
    """

    def __init__(self, vectors: np.ndarray, links: np.ndarray | None = None, entry: int = 0):
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        self.links, self.entry = links, entry
        if links is None:
            self.vectors = (vectors / lengths[:, None]).astype(np.float32)
            self._build()
        # Single precision is enough to find the way, and no length overflows it.
        self.vectors = (vectors / lengths.max(initial=0)).astype(np.float32)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` best nodes that each query meets, best first, and their products; -1 where there are fewer.

        Each query follows the links of the best nodes in its view until all of them were followed.
        """
        count = len(queries)
        rows = np.arange(count)[:, None]
        nodes = np.full((count, beam), -1, np.int32)
        scores = np.full((count, beam), -np.inf, np.float32)
        followed = np.ones((count, beam), bool)
        met = np.full((count, len(self.vectors)), -1, np.int32)
        nodes[:, 0], followed[:, 0], met[:, self.entry] = self.entry, False, 0
        scores[:, 0] = queries @ self.vectors[self.entry]
        active = np.arange(count)
        while len(active):
            # The best nodes not yet followed; views are sorted, so these come first.
            waiting = ~followed[active]
            turn = waiting & (np.cumsum(waiting, 1) <= WIDTH)
            followed[active] |= turn
            at, place = np.nonzero(turn)
            query = np.repeat(active[at], self.links.shape[1])
            node = self.links[nodes[active[at], place]].ravel()
            new = node >= 0
            query, node = query[new], node[new]
            new = met[query, node] < 0
            query, node = query[new], node[new]
            mark = np.arange(len(node), dtype=np.int32)
            met[query, node] = mark
            new = met[query, node] == mark  # once per query
            query, node = query[new], node[new]
            score = np.einsum("ij,ij->i", self.vectors[node], queries[query])
            better = score > scores[query, -1]
            query, node, score = query[better], node[better], score[better]

            place = np.arange(len(query)) - np.searchsorted(query, query)
            width = int(place.max(initial=-1)) + 1
            if width:
                changed, line = np.unique(query, return_inverse=True)
                fresh = np.full((len(changed), width), -np.inf, np.float32)
                fresh_nodes = np.full((len(changed), width), -1, np.int32)
                fresh[line, place], fresh_nodes[line, place] = score, node
                merged = np.concatenate([scores[changed], fresh], 1)
                order = np.argsort(-merged, 1, kind="stable")[:, :beam]
                scores[changed] = np.take_along_axis(merged, order, 1)
                nodes[changed] = np.take_along_axis(np.concatenate([nodes[changed], fresh_nodes], 1), order, 1)
                seen = np.concatenate([followed[changed], fresh_nodes < 0], 1)
                followed[changed] = np.take_along_axis(seen, order, 1)
            active = active[~followed[active].all(1)]
        return nodes, scores

    def _prune(self, origins: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` links for each origin out of its ``candidates`` (-1 for none).

        The nearest candidate is kept, and those that are much nearer to it than to the origin are
        dropped; so are its copies.  This repeats with what is left, so links lead in all directions.
        """
        vectors = self.vectors[candidates]
        nearness = np.einsum("ijk,ik->ij", vectors, self.vectors[origins])
        nearness[(candidates < 0) | (candidates == origins[:, None])] = -np.inf
        order = np.argsort(-nearness, 1, kind="stable")
        candidates, nearness = np.take_along_axis(candidates, order, 1), np.take_along_axis(nearness, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        # Half the squared distances of vectors of length 1.
        among, own = 1 - vectors @ vectors.transpose(0, 2, 1), 1 - nearness
        links = np.full((len(origins), DEGREE), -1, np.int32)
        open_, rows = np.isfinite(nearness), np.arange(len(origins))
        for i in range(DEGREE):
            nearest = open_.argmax(1)
            left = open_[rows, nearest]
            if not left.any():
                break
            links[left, i] = candidates[left, nearest[left]]
            open_ &= RELAXED**2 * among[rows, nearest] > own
            open_[rows, nearest] = False
            open_ &= candidates != candidates[rows, nearest][:, None]
        return links

    def _build(self) -> None:
        """Add the nodes in growing batches: each is linked to what a search for it meets, and back."""
        count = len(self.vectors)
        self.links = np.full((count, MOST_LINKS), -1, np.int32)
        self.entry = int((self.vectors @ self.vectors.mean(0)).argmax()) if count else 0
        order = np.random.default_rng(count).permutation(count)
        order = np.concatenate([[self.entry], order[order != self.entry]]).astype(np.int64)
        done = 1
        while done < count:
            batch = order[done : done + min(done, TOGETHER)]
            met, _ = self.search(self.vectors[batch], BUILD_BEAM)
            self.links[batch, :DEGREE] = self._prune(batch, met)
            origins, place = np.nonzero(self.links[batch] >= 0)
            self._link_back(self.links[batch][origins, place].astype(np.int64), batch[origins])
            done += len(batch)

    def _link_back(self, nodes: np.ndarray, origins: np.ndarray) -> None:
        """Link each of ``nodes`` to its new neighbour in ``origins``; where it has too many, prune them."""
        order = np.argsort(nodes, kind="stable")
        nodes, origins = nodes[order], origins[order]
        distinct, starts, counts = np.unique(nodes, return_index=True, return_counts=True)
        used = (self.links[distinct] >= 0).sum(1)
        place = np.arange(len(nodes)) - np.repeat(starts - used, counts)
        wide = np.full((len(distinct), max(MOST_LINKS, int(place.max(initial=0)) + 1)), -1, np.int32)
        wide[:, :MOST_LINKS] = self.links[distinct]
        wide[np.repeat(np.arange(len(distinct)), counts), place] = origins
        full = used + counts > MOST_LINKS
        self.links[distinct[~full]] = wide[~full, :MOST_LINKS]
        for part in np.array_split(np.flatnonzero(full), -(-int(full.sum()) // TOGETHER) or 1):
            if len(part):
                self.links[distinct[part]] = -1
                self.links[distinct[part], :DEGREE] = self._prune(distinct[part], wide[part])


def build_index(rows: DataFrame) -> DataFrame:
    """One row per shard: its ids, distinct vectors and graph.  ``rows`` has ``vec_id`` once each and ``vector``."""
    shards = -(-rows.count() // SHARD_ROWS) or 1

    def build(table: pa.Table) -> pa.Table:
        vectors = matrix(table["vector"].combine_chunks())
        order = np.argsort(table["vec_id"].to_numpy(), kind="stable")
        ids, vectors = table["vec_id"].to_numpy()[order], vectors[order]
        distinct, copy_of = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(copy_of, kind="stable")
        firsts = np.searchsorted(copy_of[order], np.arange(len(distinct) + 1)).astype(np.int32)
        graph = Graph(distinct)
        columns = [ids[order], firsts, distinct.ravel(), graph.links.ravel()]
        return pa.table([*(pa.array([c]) for c in columns), pa.array([graph.entry], pa.int32())], names=["ids", "firsts", "vectors", "links", "entry"])

    placed = rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    return stored(placed.repartitionByRange(shards, "shard").groupBy("shard").applyInArrow(build, INDEX_SCHEMA), "vector-index")


def nearest_vectors(rows: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query, out of all others.

    ``rows`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on them.
    Columns: ``query_id, rank, vec_id, score``.  Scores are computed in double
    precision, and ties go to the smaller ``vec_id``.  The search is
    approximate: it may miss a row, never misstate one.

    Rows take no part if the id or vector is null, all components are zero, or
    one is null or not finite.  Of rows with one ``vec_id`` the smallest vector
    counts.  Equal vectors share a node, so copies are all found.  Shorter vectors are filled up
    with zeros.  An empty table gives no rows; other columns are ignored.

    Rows are dealt into shards of bounded size.  Every query searches the graph
    of every shard, in blocks of queries, and the shards' answers are merged.
    """
    spark = rows.sparkSession
    known = F.col("vec_id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    rows = one_row_each(rows.select("vec_id", "vector").filter(known), "vectors")
    index = build_index(rows)
    schema = "query_id long, rank int, vec_id long, score double"
    folder = run_folder(spark, "nearest-vectors")
    spark.createDataFrame([], schema).write.parquet(folder)
    for block in blocks(rows.filter(is_query), QUERIES_PER_BLOCK):
        shared = spark.sparkContext.broadcast((block["vec_id"].to_numpy(), matrix(block["vector"].combine_chunks())))
        found = index.mapInArrow(_answers(shared, count), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    return spark.read.schema(schema).parquet(folder)


def _answers(shared, count: int):
    """Task that searches its shards for every query of the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = shared.value
        for batch in batches:
            for shard in range(batch.num_rows):
                ids, firsts, vectors, links = (batch.column(i)[shard].values.to_numpy() for i in range(4))
                vectors = vectors.reshape(len(firsts) - 1, -1)
                graph = Graph(vectors, links.reshape(len(vectors), -1), batch.column(4)[shard].as_py())
                for start in range(0, len(queries), TOGETHER):
                    yield _answer(graph, vectors, ids, firsts, query_ids[start : start + TOGETHER], queries[start : start + TOGETHER], count)

    return run


def _answer(graph, vectors, ids, firsts, query_ids, queries, count: int) -> pa.RecordBatch:
    width = vectors.shape[1]
    queries = np.pad(queries, ((0, 0), (0, max(0, width - queries.shape[1]))))[:, :width]
    lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
    nodes, _ = graph.search((queries / np.where(lengths > 0, lengths, 1)[:, None]).astype(np.float32), QUERY_BEAM)
    query, place = np.nonzero(nodes >= 0)
    node = nodes[query, place]
    scores = np.einsum("ij,ij->i", vectors[node], queries[query])
    # A node stands for all copies of its vector; the query itself may be one.
    copies = np.minimum(firsts[node + 1] - firsts[node], count + 1)
    row = np.repeat(np.arange(len(node)), copies)
    found = ids[np.repeat(firsts[node], copies) + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)]
    query, scores = query[row], scores[row]
    other = found != query_ids[query]
    best = Heaps(len(queries), count, np.float64)
    best.add(query[other], found[other], scores[other])
    return pa.RecordBatch.from_arrays(
        [pa.array(query_ids[best.keys]), pa.array(best.ids), pa.array(best.scores)], names=["query_id", "vec_id", "score"]
    )
