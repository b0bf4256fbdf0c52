"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

NN-descent (Dong et al., 2011) starts from random links and refines them on the principle that a
neighbour of a neighbour is likely to be a neighbour. Each pass joins every node to its neighbours,
compares all nodes that share a neighbour, and keeps each node's best links so far.

Vectors are hash-partitioned into shards of bounded size, each with its own graph. A task can then
traverse a graph in memory, and recall does not drop as the table grows. Queries are batched into
blocks, every block searches every shard, and the per-shard results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.batches import positions_within_runs
from hirelens.storage.scratch import release, materialise_as_parquet

# A link is packed into an int64 that sorts by similarity: the score's high bits, then the node id.
_NODE_MASK = (1 << 24) - 1
_NO_LINK = np.iinfo(np.int64).min
_NODE_KEY = ["shard", "node"]


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction settings.

    A shard has about ``shard_size`` distinct vectors, and a task compares the neighbours of
    ``block_size`` nodes. NN-descent stops when a pass changes at most ``tolerance`` of the links,
    or after ``most_passes``. A search can request up to ``most_results`` neighbours.
    """

    degree: int = 20
    shard_size: int = 8192
    block_size: int = 2048
    tolerance: float = 0.05
    most_passes: int = 8
    most_results: int = 100
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded k-NN graph storing each node's ``vector``, smallest ``ids`` and ``links``."""

    nodes: DataFrame
    shards: int
    settings: GraphSettings


def build_graph(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Build a nearest-neighbour index from the ``vec_id`` and ``embedding`` columns.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite
    component. Duplicate rows are dropped, and identical vectors share one node.
    """
    # Ties are broken by smaller id, so a search can only return the first few ids of each vector.
    id_rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct_vectors = materialise_as_parquet(
        _select_valid_vectors(vectors)
        .withColumn("place", id_rank)
        .filter(F.col("place") <= settings.most_results + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    n_nodes = distinct_vectors.count()
    n_shards = max(1, math.ceil(n_nodes / settings.shard_size))
    vector_hash = F.xxhash64("vector", F.lit(settings.seed))
    shard_window = Window.partitionBy("shard")
    sharded = distinct_vectors.withColumn(
        "shard", _shard_key(F.pmod(vector_hash, F.lit(n_shards)), n_shards)
    ).withColumns(
        {
            "node": F.row_number()
            .over(shard_window.orderBy(vector_hash, "vector"))
            .cast("long")
            - 1,
            "shard_nodes": F.count("*").over(shard_window),
            "scale": F.array_max(
                F.transform("vector", lambda component: F.abs(component))
            ),
        }
    )
    # NN-descent uses int8-quantised vectors: cheap to shuffle, and their dot products are exact.
    quantised = F.transform(
        "vector", lambda component: F.rint(component / F.col("scale") * 127)
    )
    nodes = materialise_as_parquet(
        sharded.withColumn("code", quantised.cast("array<tinyint>"))
    )

    def random_link(link_index: Column) -> Column:
        return (
            F.pmod(F.xxhash64("node", link_index, F.lit(settings.seed)), "shard_nodes")
            + _NO_LINK
        )

    initial_links = F.transform(
        F.sequence(F.lit(1), F.lit(settings.degree)), random_link
    )
    graph = nodes.select(*_NODE_KEY, "scale", "code", initial_links.alias("links"))
    for _ in range(settings.most_passes):
        previous_graph = graph
        graph = materialise_as_parquet(_run_nn_descent_pass(graph, settings))
        release(previous_graph)
        n_changed = graph.agg(F.sum("changed")).first()[0] or 0
        if n_changed <= settings.tolerance * settings.degree * n_nodes:
            break
    linked_nodes = materialise_as_parquet(
        nodes.join(graph, _NODE_KEY).select(*_NODE_KEY, "vector", "ids", "links")
    )
    release(distinct_vectors, nodes, graph)
    return NeighbourGraph(linked_nodes, n_shards, settings)


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    patience: int = 1200,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` rows found.

    Queries are filtered and deduplicated as in :func:`build_graph`. A query matches only vectors of
    the same dimension, and never its own id; ties are broken by smaller id. Different vectors with
    the same id are ranked separately. The search of a shard stops early after ``patience``
    consecutive nodes fail to improve the result, so higher values increase recall. Each task
    handles about ``block_size`` queries.
    """
    if not 0 < k <= graph.settings.most_results:
        raise ValueError(
            f"This graph gives from 1 to {graph.settings.most_results} neighbours"
        )
    valid_queries = _select_valid_vectors(queries).select(
        F.col("vec_id").alias("query_id"),
        F.xxhash64("vector").alias("version"),
        "vector",
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / block_size))
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.hash("query_id", "version"), F.lit(n_blocks))
    )
    valid_queries = valid_queries.withColumn("shard", _explode_range(graph.shards))
    valid_queries = valid_queries.withColumn(
        "shard", _shard_key(F.col("shard"), graph.shards)
    )
    nodes = graph.nodes.withColumn("block", _explode_range(n_blocks))

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx = np.empty(0, np.int64)
        neighbour_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        if len(query_block) and len(shard):
            vectors = _to_matrix(query_block["vector"])
            query_ids = query_block["query_id"].to_numpy()
            query_idx, neighbour_ids, scores = GraphSearcher(
                shard.sort_by("node")
            ).find(vectors, query_ids, k, patience)
        results = query_block.select(["query_id", "version"]).take(query_idx)
        return results.append_column("vec_id", [neighbour_ids]).append_column(
            "score", [scores]
        )

    shard_results = (
        valid_queries.groupBy("shard", "block")
        .cogroup(nodes.groupBy("shard", "block"))
        .applyInArrow(
            search_shard, "query_id bigint, version bigint, vec_id bigint, score double"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "version").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists(vector, lambda component: component != 0)
    valid_rows = rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    ).distinct()


def _shard_key(shard_index: Column, n_shards: int) -> Column:
    """Return a shard key that keeps vectors of different dimensions in separate shards."""
    return F.size("vector").cast("long") * n_shards + shard_index


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _run_nn_descent_pass(graph: DataFrame, settings: GraphSettings) -> DataFrame:
    """Run one NN-descent pass, recording each node's number of updated links in ``changed``."""
    empty_array = F.array().cast("array<bigint>")
    out_neighbours = F.transform("links", lambda link: link.bitwiseAND(_NODE_MASK))
    in_neighbours = (
        graph.select(
            "shard",
            F.col("node").alias("source"),
            F.explode(out_neighbours).alias("node"),
        )
        .groupBy(_NODE_KEY)
        .agg(F.collect_list("source").alias("inward"))
    )
    adjacency = graph.join(in_neighbours, _NODE_KEY, "left").select(
        *_NODE_KEY,
        "scale",
        "code",
        F.coalesce(F.get("links", settings.degree - 1), F.lit(_NO_LINK)).alias(
            "weakest"
        ),
        F.array_union(out_neighbours, F.coalesce("inward", empty_array)).alias("hosts"),
    )

    def block_of(neighbour: Column) -> Column:
        return F.floor(neighbour / settings.block_size)

    def join_block(block_nodes: pa.Table) -> pa.Table:
        return _local_join(block_nodes, settings.degree)

    # Shuffle each node once per block containing its neighbours, rather than once per neighbour.
    replicated = adjacency.withColumn(
        "block", F.explode(F.array_distinct(F.transform("hosts", block_of)))
    )
    block_neighbours = F.filter(
        "hosts", lambda neighbour: block_of(neighbour) == F.col("block")
    )
    replicated = replicated.withColumn("hosts", block_neighbours)
    candidates = (
        replicated.groupBy("shard", "block")
        .applyInArrow(join_block, "shard bigint, node bigint, offers array<bigint>")
        .groupBy(_NODE_KEY)
        .agg(F.flatten(F.collect_list("offers")).alias("offers"))
    )
    scored_links = F.filter("links", lambda link: link > _NO_LINK + _NODE_MASK)
    merged_links = F.sort_array(
        F.array_union(scored_links, F.coalesce("offers", empty_array)), asc=False
    )
    top_links = F.slice(merged_links, 1, settings.degree)
    updated = graph.join(candidates, _NODE_KEY, "left").withColumn("best", top_links)
    n_changed = F.size(F.array_except("best", "links")).alias("changed")
    return updated.select(
        *_NODE_KEY, "scale", "code", F.col("best").alias("links"), n_changed
    )


def _local_join(nodes: pa.Table, degree: int) -> pa.Table:
    """Compare nodes that share a neighbour and return candidate links that beat each one's worst."""
    nodes = nodes.sort_by("node")
    node_ids, scales, worst_links = (
        nodes[name].to_numpy() for name in ("node", "scale", "weakest")
    )
    codes = _to_matrix(nodes["code"]).astype(np.float32)
    worst_scores = np.where(
        worst_links > _NO_LINK + _NODE_MASK,
        _to_sortable_bits(worst_links).view(float),
        np.nan,
    )

    row_idx, neighbour_ids = _flatten_lists(nodes["hosts"])
    # Oversized neighbourhoods are randomly subsampled, with a different sample in each pass.
    order = np.random.default_rng(worst_links.view(np.uint64).sum()).permutation(
        len(row_idx)
    )
    neighbourhoods = _to_padded_matrix(
        np.unique(neighbour_ids, return_inverse=True)[1][order],
        row_idx[order],
        2 * degree,
    )
    sources, links = [], []
    for batch in np.array_split(neighbourhoods, -(-len(neighbourhoods) // 128)):
        batch_codes = codes[batch]
        scores = (batch_codes @ batch_codes.transpose(0, 2, 1)) * scales[batch][
            :, None, :
        ]
        left, right = batch[:, :, None], batch[:, None, :]
        scores[(left < 0) | (right < 0) | (left == right)] = -np.inf
        thresholds = worst_scores[batch]
        # A node without a full link list would accept every candidate, so limit it to the top few.
        thresholds[np.isnan(thresholds)] = np.sort(scores[np.isnan(thresholds)])[
            :, -2 - degree // 4
        ]
        group_idx, source_idx, target_idx = np.nonzero(scores > thresholds[..., None])
        sources.append(node_ids[batch[group_idx, source_idx]])
        score_bits = (
            _to_sortable_bits(scores[group_idx, source_idx, target_idx].view(np.int64))
            & ~_NODE_MASK
        )
        links.append(score_bits | node_ids[batch[group_idx, target_idx]])

    candidates = pa.table(
        {"node": np.concatenate(sources), "link": np.concatenate(links)}
    )
    candidates = candidates.group_by("node", use_threads=False).aggregate(
        [("link", "distinct")]
    )
    shard = pa.repeat(nodes["shard"][0], len(candidates))
    return pa.table(
        {
            "shard": shard,
            "node": candidates["node"],
            "offers": candidates["link_distinct"],
        }
    )


class GraphSearcher:
    """Best-first search over one shard, vectorised across batches of queries."""

    _EXPANDED_AT_ONCE, _FRONTIER, _ENTRIES, _QUERIES_AT_ONCE = 8, 512, 64, 64

    def __init__(self, nodes: pa.Table) -> None:
        self._vectors = _to_matrix(nodes["vector"])
        self._ids = nodes["ids"].combine_chunks()
        self._first_id = pc.list_element(self._ids, 0).to_numpy()
        self._one_id = pc.list_value_length(self._ids).to_numpy() == 1
        n_nodes = len(nodes)
        all_nodes = np.arange(len(nodes))
        source, links = _flatten_lists(nodes["links"])
        best_first = np.argsort(links)[::-1]
        source = source[best_first]
        target = links[best_first] & _NODE_MASK
        # Links are traversed in both directions. Nodes are numbered at random, so a link to the
        # next node is a long-range edge that keeps dense clusters connected to the rest.
        self._around = _to_padded_matrix(
            np.concatenate([all_nodes, source, target]),
            np.concatenate([(all_nodes + 1) % n_nodes, target, source]),
            1 + 2 * np.bincount(source, minlength=1).max(),
        )

    def find(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, patience: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each query's top ``k`` nodes, including ties."""
        batch_results = []
        for start in range(0, len(queries), self._QUERIES_AT_ONCE):
            batch = slice(start, start + self._QUERIES_AT_ONCE)
            query_idx, node_idx, scores = self._walk(
                queries[batch], query_ids[batch], k, patience
            )
            batch_results.append((query_idx + start, node_idx, scores))
        query_idx, node_idx, scores = map(np.concatenate, zip(*batch_results))
        result_idx, ids = _flatten_lists(self._ids.take(node_idx))
        not_self = ids != query_ids[query_idx[result_idx]]
        return (
            query_idx[result_idx[not_self]],
            ids[not_self],
            scores[result_idx[not_self]],
        )

    def _walk(
        self, queries: np.ndarray, query_ids: np.ndarray, k: int, patience: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_nodes, active = len(self._vectors), np.arange(len(queries))
        # The extra last column is a sentinel, so the -1 padding always counts as visited.
        unvisited = np.tile(np.arange(n_nodes + 1) < n_nodes, (len(queries), 1))
        top_scores = np.full((len(queries), k), -np.inf)
        n_since_improvement = np.zeros(len(queries), np.int64)
        frontier = np.full((len(queries), self._FRONTIER), -1)
        priorities = np.full(frontier.shape, -np.inf)
        candidates = np.tile(np.arange(min(n_nodes, self._ENTRIES)), (len(queries), 1))
        results = []

        while len(active):
            candidates = np.sort(candidates)
            is_new = unvisited[active[:, None], candidates] & (
                np.diff(candidates, prepend=-1) > 0
            )
            query_idx = np.repeat(active, is_new.sum(axis=1))
            node_idx = candidates[is_new]
            unvisited[query_idx, node_idx] = False
            nodes_by_query = np.split(node_idx, np.cumsum(is_new.sum(axis=1))[:-1])
            flat_scores = np.concatenate(
                [
                    np.einsum("nd,d->n", self._vectors.take(nodes, axis=0), queries[i])
                    for i, nodes in zip(active, nodes_by_query)
                ]
            )
            scores = np.full(candidates.shape, -np.inf)
            scores[is_new] = flat_scores

            in_top_k = flat_scores >= top_scores[query_idx, 0]
            results.append(
                (query_idx[in_top_k], node_idx[in_top_k], flat_scores[in_top_k])
            )
            is_self = self._one_id[candidates] & (
                self._first_id[candidates] == query_ids[active, None]
            )
            eligible_scores = np.where(is_self, -np.inf, scores)
            improved = eligible_scores.max(axis=1) > top_scores[active, 0]
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], eligible_scores]), -k
            )[:, -k:]
            n_since_improvement[active] = np.where(
                improved, 0, n_since_improvement[active] + is_new.sum(axis=1)
            )

            frontier = np.hstack([frontier, np.where(is_new, candidates, -1)])
            priorities = np.hstack([priorities, scores])
            order = np.argsort(-priorities)[
                :, : self._EXPANDED_AT_ONCE + self._FRONTIER
            ]
            frontier, priorities = (
                np.take_along_axis(array, order, 1) for array in (frontier, priorities)
            )
            still_active = (n_since_improvement[active] < patience) & (
                frontier[:, 0] >= 0
            )
            expanded, frontier = np.hsplit(
                frontier[still_active], [self._EXPANDED_AT_ONCE]
            )
            active, priorities = (
                active[still_active],
                priorities[still_active, self._EXPANDED_AT_ONCE :],
            )
            candidates = np.hstack([self._around[column] for column in expanded.T])

        query_idx, node_idx, flat_scores = map(np.concatenate, zip(*results))
        in_top_k = flat_scores >= top_scores[query_idx, 0]
        return query_idx[in_top_k], node_idx[in_top_k], flat_scores[in_top_k]


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists).to_numpy()


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _to_padded_matrix(
    row_idx: np.ndarray, values: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix of the first ``width`` values for each row index, padded with -1."""
    order = np.argsort(row_idx, kind="stable")
    sizes = np.bincount(row_idx)
    col_idx = positions_within_runs(sizes)
    selected = order[col_idx < width]
    matrix = np.full((len(sizes), width), -1)
    matrix[row_idx[selected], col_idx[col_idx < width]] = values[selected]
    return matrix


def _to_sortable_bits(bits: np.ndarray) -> np.ndarray:
    """Map float64 bit patterns to order-preserving integers. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)
