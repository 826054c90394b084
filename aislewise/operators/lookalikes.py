"""Approximate nearest neighbours by cosine similarity for all customers, in near-linear time.

A few random pivot trees partition customers into fixed-size leaves, and a search within each leaf
builds the initial k-NN graph. The graph is then refined by comparing customers who share a neighbour
(NN-descent; Dong, Charikar and Li, 2011). Each tree and each refinement pass costs a bounded number
of comparisons per customer. The number of passes depends on recall, which is measured against an
exact search for a sample of customers.

Shuffling a vector costs far more than comparing it, so leaves are large, and for large datasets the
trees are rooted in overlapping cells. Cell centroids are fitted on a bounded sample and sent to the
executors, and each customer is shuffled once to each of their nearest few cells. The initial graph
is then usually accurate enough to skip NN-descent, which shuffles every vector dozens of times.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.dense import (
    top_n_by_dot_product,
    sparse_to_dense,
    split_batches,
    to_list_array,
    to_matrix,
    rebatch_by_key,
)
from aislewise.functions.neighbours import (
    FANOUT,
    find_nearest_neighbours,
    fit_centroids,
    partition_into_leaves,
    find_nearest_pivot,
    find_neighbours_in_groups,
)
from aislewise.functions.ranking import TIE_DECIMALS, order_by_score_desc, top_n
from aislewise.functions.sql import aggregate
from aislewise.operators.points import sample_customers
from aislewise.operators.similarity import l2_normalize
from aislewise.scaling.joins import lookup_join
from aislewise.scaling.limits import shuffle_partitions
from aislewise.scaling.sized import SizedFrame, measured, spread
from aislewise.storage.scratch import materialize

_PAIR_COLUMNS = ("customer_id", "neighbour_id", "similarity")
_PAIR_SCHEMA = "customer_id long, neighbour_id long, similarity double"
_POINT_COLUMNS = ("customer_id", "dims", "weights")
_POINT_SCHEMA = "customer_id long, dims array<int>, weights array<double>"
# Keep more neighbours than requested, because distant neighbours help to find closer ones.
_EXTRA_NEIGHBOURS = 7
# Target a slightly higher recall for cells, as splitting an oversized one separates some neighbours.
_RECALL_MARGIN = 0.02

# Maps customer_id -> neighbour_id -> similarity.
Neighbours = dict[int, dict[int, float]]


def find_lookalikes(
    vectors: DataFrame,
    width: int,
    n: int = 5,
    recall: float = 0.9,
    seed: int = 1,
    block_rows: int = 16_384,
    trees: int = 6,
    leaf_rows: int = 8192,
    recall_sample_size: int = 256,
) -> DataFrame:
    """Return each customer's nearest neighbours as ``(customer_id, neighbour_id, rank, similarity)``.

    ``vectors`` has rows ``(customer_id, dim_id, weight)``, with ``width`` dimensions numbered from
    -1. Similarities are exact. The search starts from ``trees`` trees with about ``leaf_rows``
    customers per leaf, and continues until recall@n on ``recall_sample_size`` sampled customers
    reaches ``recall``. It stops with a warning if a pass brings no improvement.

    A task holds up to about ``block_rows`` customers, and cells are fitted on twice as many.
    Vectors are stored and shuffled in sparse form, and densified only for comparison.
    """
    entries = "sort_array(collect_list((int(dim_id) as dim, weight))) as entries"
    packed = aggregate(l2_normalize(vectors, "customer_id"), ["customer_id"], entries)
    packed = packed.select("customer_id", "entries.dim", "entries.weight").toDF(
        *_POINT_COLUMNS
    )
    vector_hash = "xxhash64(dims, transform(weights, x -> rint(x * 1e12))) as shape"
    all_points = measured(packed.selectExpr("*", vector_hash), compact=True)
    # Among customers with identical vectors, only the first n + 1 can appear in any top n.
    representatives = top_n(all_points.frame, ["shape"], ["customer_id"], n + 1)
    points = measured(representatives.drop("rank"), compact=True)
    duplicates = lookup_join(
        all_points.frame,
        points.select("shape", "customer_id as neighbour_id"),
        ["shape"],
    )
    pairs = duplicates.where("neighbour_id != customer_id").withColumn(
        "similarity", F.lit(1.0)
    )
    pairs = pairs.select(*_PAIR_COLUMNS)

    if points.rows > 1:
        degree = n + _EXTRA_NEIGHBOURS
        sample = sample_customers(points.frame, points.rows, recall_sample_size, seed)
        exact = _exact_neighbours(points.frame, sample, width, n)
        previous_recall = -1.0
        if points.rows > block_rows:
            centroids = _fit_cell_centroids(points, width, trees, block_rows, seed)
            trees = _estimate_probe_count(points.frame, centroids, exact, trees, recall)
            roots = _assign_cells(points.frame, centroids, trees)
        else:
            # Single-leaf trees would all be identical, so one is enough.
            trees = trees if points.rows > 2 * leaf_rows else 1
            roots = points.frame.selectExpr(
                *_POINT_COLUMNS, f"sequence(1, {trees}) as roots"
            )
        candidates = _find_leaf_neighbours(
            _build_pivot_trees(roots, width, block_rows, seed), width, leaf_rows, degree
        )
        graph = materialize(
            _top_neighbours(candidates, degree, points.rows * trees * degree),
            compact=True,
        )
        while (
            previous_recall
            < (current_recall := _estimate_recall(graph, exact, n))
            < recall
        ):
            candidates = _introductions(graph, points, width, degree).union(
                graph.select(*_PAIR_COLUMNS)
            )
            graph = materialize(
                _top_neighbours(candidates, degree, points.rows * trees * degree),
                compact=True,
            )
            previous_recall = current_recall
        if current_recall < recall:
            warnings.warn(
                f"the look-alike search stalled at recall {current_recall:.2f}",
                stacklevel=2,
            )
        pairs = pairs.union(graph.where(f"rank <= {n}").select(*_PAIR_COLUMNS))
    neighbours = _top_neighbours(pairs, n, all_points.rows * (2 * n + 1))
    return neighbours.select("customer_id", "neighbour_id", "rank", "similarity")


def _top_neighbours(pairs: DataFrame, n: int, estimated_rows: int) -> DataFrame:
    """Deduplicate ``pairs`` and keep each customer's ``n`` most similar neighbours."""
    pairs = spread(pairs, ["customer_id"], estimated_rows)
    distinct = aggregate(
        pairs, ["customer_id", "neighbour_id"], "max(similarity) as similarity"
    )
    return top_n(
        distinct, ["customer_id"], order_by_score_desc("similarity", "neighbour_id"), n
    )


def _fit_cell_centroids(
    points: SizedFrame, width: int, num_probes: int, block_rows: int, seed: int
) -> np.ndarray:
    """Fit centroids for cells of about ``block_rows / 4`` rows, given ``num_probes`` cells per point.

    The sample size caps the number of cells. Cells too large for a task are split like other nodes.
    """
    sample = sparse_to_dense(
        sample_customers(points.frame, points.rows, 2 * block_rows, seed + 1), width
    )
    target_cells = -(-4 * num_probes * points.rows // block_rows)
    return fit_centroids(sample, min(target_cells, len(sample) // 4 + 1))


def _estimate_probe_count(
    points: DataFrame,
    centroids: np.ndarray,
    exact: Neighbours,
    min_probes: int,
    recall: float,
) -> int:
    """Estimate the cells per point needed to reach ``recall``, capped at ``2 * min_probes``."""
    pairs = [
        (customer, neighbour)
        for customer, neighbours in exact.items()
        for neighbour in neighbours
    ]
    if not pairs:
        return min_probes
    pair_points = points.where(F.col("customer_id").isin(list(set(chain(*pairs)))))
    pair_points = pair_points.toArrow().sort_by("customer_id")
    nearest = find_nearest_neighbours(
        sparse_to_dense(pair_points, centroids.shape[1]), centroids, 2 * min_probes
    ).tolist()
    cells = dict(zip(pair_points["customer_id"].to_pylist(), nearest))
    for num_probes in range(min_probes, 2 * min_probes):
        colocated = sum(
            not set(cells[a][:num_probes]).isdisjoint(cells[b][:num_probes])
            for a, b in pairs
        )
        if colocated >= (recall + _RECALL_MARGIN) * len(pairs):
            return num_probes
    return 2 * min_probes


def _assign_cells(
    points: DataFrame, centroids: np.ndarray, num_probes: int
) -> DataFrame:
    """Add each point's ``num_probes`` nearest cells as ``roots``, without a shuffle."""
    width = centroids.shape[1]

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, width):
            nearest = find_nearest_neighbours(
                sparse_to_dense(batch, width), centroids, num_probes
            )
            yield batch.append_column("roots", to_list_array(nearest))

    assigned = points.select(*_POINT_COLUMNS).mapInArrow(
        add_nearest_cells, f"{_POINT_SCHEMA}, roots array<long>"
    )
    return materialize(assigned, compact=True)


def _build_pivot_trees(
    points: DataFrame, width: int, block_rows: int, seed: int
) -> DataFrame:
    """Assign each point to the shallowest ``node`` that fits in a task, under each of its ``roots``."""
    roots = f"explode(transform(roots, tree -> xxhash64({seed}L, tree))) as node"
    pending = points.selectExpr(*_POINT_COLUMNS, roots)
    blocks = []
    while True:
        sizes = aggregate(pending, ["node"], f"ceil(count(*) / {block_rows}) as parts")
        oversized = measured(sizes.where("parts > 1"))
        if not oversized.rows:
            return reduce(DataFrame.unionByName, blocks, pending)
        joined = lookup_join(pending, oversized, ["node"], "left")
        blocks.append(joined.where("parts is null").drop("parts"))
        pending = materialize(_descend(joined.where("parts is not null"), width))


def _descend(points: DataFrame, width: int) -> DataFrame:
    """Assign points to child nodes. Each node is salted into ``parts`` groups with the same pivots."""
    hash_expr = "xxhash64(node, customer_id)"
    pivots = top_n(points, ["node"], [F.expr(hash_expr), "customer_id"], FANOUT)
    pivots = pivots.selectExpr(
        *_POINT_COLUMNS, "node", "explode(sequence(0, parts - 1)) as part"
    )
    members = points.selectExpr(
        *_POINT_COLUMNS, "node", f"pmod({hash_expr}, parts) as part"
    )

    def assign_children(group: pa.Table, node_pivots: pa.Table) -> pa.Table:
        group = group.sort_by("customer_id")
        node_pivots = node_pivots.sort_by("customer_id")
        child = find_nearest_pivot(
            sparse_to_dense(group, width),
            sparse_to_dense(node_pivots, width),
            node_pivots["node"][0].as_py(),
        )
        return group.drop_columns("part").append_column("child", pa.array(child))

    cogrouped = members.groupBy("node", "part").cogroup(
        materialize(pivots).groupBy("node", "part")
    )
    assigned = cogrouped.applyInArrow(
        assign_children, f"{_POINT_SCHEMA}, node long, child long"
    )
    return assigned.selectExpr(*_POINT_COLUMNS, "xxhash64(node, child) as node")


def _find_leaf_neighbours(
    blocks: DataFrame, width: int, leaf_rows: int, n: int
) -> DataFrame:
    """Split each node into leaves and find each point's ``n`` nearest neighbours within its leaf."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("customer_id")
        ids = block["customer_id"].to_numpy()
        vectors = sparse_to_dense(block, width)
        groups = partition_into_leaves(vectors, leaf_rows, block["node"][0].as_py())
        return pa.Table.from_batches(
            [find_neighbours_in_groups(groups, ids, vectors, n)]
        )

    return blocks.groupBy("node").applyInArrow(search_block, _PAIR_SCHEMA)


def _introductions(
    graph: DataFrame, points: SizedFrame, width: int, n: int
) -> DataFrame:
    """Run one NN-descent pass: find pairs that share a neighbour and qualify for a top ``n``."""
    adjacency = aggregate(
        graph,
        ["customer_id"],
        f"max(similarity) filter (where rank = {n}) as bar",
        "collect_list(neighbour_id) as known",
    )
    padded = f"slice(concat(nvl(known, array()), array_repeat(customer_id, {n})), 1, {n}) as known"
    enriched = points.frame.join(adjacency, "customer_id", "left")
    enriched = measured(
        enriched.selectExpr(*_POINT_COLUMNS, "nvl(bar, 0D) as bar", padded)
    )
    members = lookup_join(
        _build_neighbourhoods(graph, 2 * n), enriched, ["customer_id"]
    )

    def local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "circle", 3 * n * width):
            ids = batch["customer_id"].to_numpy()
            group_ids = batch["circle"].to_numpy()
            # Deduplicate mutual neighbours, which appear twice in each other's neighbourhood.
            rows = np.flatnonzero(
                np.r_[True, (np.diff(ids) != 0) | (np.diff(group_ids) != 0)]
            )
            groups = np.split(rows, np.flatnonzero(np.diff(group_ids[rows])) + 1)
            thresholds = batch["bar"].to_numpy()
            known_ids = to_matrix(batch["known"], n)
            yield find_neighbours_in_groups(
                groups, ids, sparse_to_dense(batch, width), n, thresholds, known_ids
            )

    partitioned = members.repartition(shuffle_partitions(graph.sparkSession), "circle")
    return partitioned.sortWithinPartitions("circle", "customer_id").mapInArrow(
        local_join, _PAIR_SCHEMA
    )


def _build_neighbourhoods(graph: DataFrame, group_size: int) -> DataFrame:
    """Group each customer's forward and reverse neighbours as ``(circle, customer_id)`` rows.

    ``circle`` is the group id. A customer with more than ``group_size`` reverse neighbours gets
    several groups, each containing all of their forward neighbours.
    """
    reverse = graph.selectExpr("neighbour_id as centre", "customer_id")
    forward = graph.selectExpr("customer_id as centre", "neighbour_id as customer_id")
    group_counts = aggregate(
        reverse, ["centre"], f"ceil(count(*) / {group_size}) as parts"
    )
    edges = reverse.selectExpr("*", "false as everywhere").union(
        forward.selectExpr("*", "true")
    )
    edges = lookup_join(
        edges, measured(group_counts.where("parts > 1")), ["centre"], "left"
    ).fillna(1)
    salts_expr = "if(everywhere, sequence(0, parts - 1), array(pmod(xxhash64(customer_id), parts)))"
    salted = edges.selectExpr("centre", "customer_id", f"explode({salts_expr}) as part")
    return salted.selectExpr("xxhash64(centre, part) as circle", "customer_id")


def _exact_neighbours(
    points: DataFrame, sample: pa.Table, width: int, n: int
) -> Neighbours:
    """Find the exact ``n`` nearest neighbours of each sampled customer by brute force."""
    ids = sample["customer_id"].to_numpy()
    vectors = sparse_to_dense(sample, width)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, width):
            indices, similarities = top_n_by_dot_product(
                vectors, sparse_to_dense(batch, width), n + 1
            )
            pairs = [
                np.repeat(ids, indices.shape[1]),
                batch["customer_id"].take(indices.ravel()),
            ]
            yield pa.record_batch(
                [*pairs, similarities.ravel()], names=list(_PAIR_COLUMNS)
            )

    pairs = points.select(*_POINT_COLUMNS).mapInArrow(search_partition, _PAIR_SCHEMA)
    pairs = pairs.where("similarity > 0 and neighbour_id != customer_id")
    exact = top_n(
        pairs, ["customer_id"], order_by_score_desc("similarity", "neighbour_id"), n
    )
    by_neighbour = "map_from_entries(collect_list((neighbour_id, similarity)))"
    return dict(aggregate(exact, ["customer_id"], by_neighbour).collect())


def _estimate_recall(graph: DataFrame, exact: Neighbours, n: int) -> float:
    """Estimate the graph's recall@n against ``exact``, counting ties in similarity as hits."""
    if not exact:
        return 1.0
    retrieved = (
        graph.where(f"rank <= {n}")
        .where(F.col("customer_id").isin(list(exact)))
        .collect()
    )
    thresholds = {
        customer: min(neighbours.values()) for customer, neighbours in exact.items()
    }
    hits = sum(
        row.similarity >= thresholds[row.customer_id] - 10**-TIE_DECIMALS
        for row in retrieved
    )
    return hits / sum(map(len, exact.values()))
