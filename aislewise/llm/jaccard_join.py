"""Self-join on the Jaccard similarity of word shingles, returning duplicate classes and link counts.

1. Deduplicate identical texts, weighting each by its row count.
2. Generate candidate pairs with the LSH forest, at the depth that reaches the target recall.
3. Group texts that have a candidate into buckets of neighbours, and split those into cells of
   bounded size. Replicate each text once per cell in which it has a candidate, keyed by the cell
   pair, so every candidate pair is compared in exactly one task, however many trees generate it.
4. Verify each task's pairs exactly with a matrix product, and emit a link count and a spanning edge
   per text. Pairs are never materialized as rows.
5. Compute the connected components of the edges to get the classes.

Exact duplicates cost nothing beyond their own rows. To handle skew, large buckets (the ``home``
column) are pre-clustered, and texts in the same cluster (the ``clan`` column) are never paired. When
links are counted, a bucket's cluster is the texts so close to its centroid that the triangle
inequality guarantees every pair is linked. When only classes are needed, it is the texts connected
by comparing against a single cell. Either takes one pass over the bucket. Only a bucket's m
unclustered texts, some of whose pairs may miss the threshold, take about (m / 512)^2 / 2 tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    distinct_pairs,
    flatten_lists,
    to_list_array,
    offsets_to_run_ids,
    run_start_mask,
)
from aislewise.llm.components import connected_components
from aislewise.llm.frames import (
    MAX_DOC_ID,
    left_join_results,
    doc_id_sort_key,
    prepare_join_side,
    filter_by_keys,
    text_digest,
)
from aislewise.llm.lsh_forest import (
    FULL_DEPTH,
    LSHForest,
    prefix_shift,
    collision_matrix,
)
from aislewise.llm.tasks import (
    sum_over_partitions,
    sanitized_text,
    with_computed_columns,
)
from aislewise.llm.words import shingles
from aislewise.scaling.sized import measured
from aislewise.storage.scratch import materialize

# When sizing cells, a text takes one unit of capacity (``seats``) per this many shingles.
_SHINGLES_PER_SEAT = 2048
_MATRIX_CELLS = 1 << 22
# Up to this many cells, verifying all cell pairs costs no more than pre-clustering.
_FEW_CELLS = 8
_NO_CLAN = -1


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_texts: int = 512
) -> DataFrame:
    """Add each row's duplicate count (``n_links``) and duplicate class (``class_id``).

    Two rows are linked if their texts are equal, or if the Jaccard similarity of their shingle sets,
    compared by 64-bit hash, reaches the forest's threshold. Words are split on ASCII whitespace,
    with A to Z lowercased. A text shorter than a shingle counts as one shingle, and a text without
    words is linked only to equal texts. Duplicate rows are linked to each other. A class is a
    connected component of the links, and its id is its minimum ``doc_id``, or null if it has none.
    ``cell_texts`` does not affect the result.
    """
    texts = _cluster_texts(docs, forest, cell_texts, all_links=True)
    class_id = F.nullif(F.col("first.doc"), F.lit(MAX_DOC_ID)).alias("class_id")
    linked = texts.where("n_links > 0").select("digest", class_id, "n_links")
    defaults = {"class_id": F.col("doc_id").cast("long"), "n_links": F.lit(0)}
    joined = left_join_results(docs, linked, {"digest": text_digest()}, sparse=True)
    return joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), cell_texts: int = 512
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``jaccard_join`` class, unchanged."""
    texts = _cluster_texts(docs, forest, cell_texts, all_links=False)
    duplicates = texts.where("copies > 1 or digest != first.digest")
    duplicates = duplicates.selectExpr(
        "digest", "doc as least", "digest = first.digest as leads"
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        doc_id_sort_key().alias("doc"),
        text_digest().alias("digest"),
    )
    joined = left_join_results(
        rows, duplicates, {"digest": F.col("digest")}, sparse=True
    )
    # Only texts with duplicates can have repeated rows, so only those need the shuffle.
    representatives = joined.where("leads and doc = least").dropDuplicates(["digest"])
    return joined.where("leads is null").unionByName(representatives).select("row.*")


def _cluster_texts(
    docs: DataFrame, forest: LSHForest, cell_texts: int, all_links: bool
) -> DataFrame:
    """Return ``(digest, doc, copies, n_links, first)`` for each distinct text.

    ``doc`` is the text's minimum document id, and ``first`` is the representative of its class.
    ``n_links`` is exact only when ``all_links`` is set.
    """
    rows = docs.select(
        doc_id_sort_key().alias("doc"), text_digest().alias("digest"), "text"
    )
    texts = _compute_signatures(rows, forest)
    leaves = texts.where("shingles > 0")
    depth = forest.shorten(_measure_match_depths(leaves, forest))

    def fetch_texts(members: DataFrame) -> DataFrame:
        matched = filter_by_keys(rows, members.select("digest"))
        return matched.select("digest", sanitized_text().alias("text")).dropDuplicates(
            ["digest"]
        )

    def verify(cells: DataFrame, probes: DataFrame) -> DataFrame:
        """Compare each text against its ``other`` cells and return ``(id, links, root)``."""
        replicated = probes.selectExpr(
            "id", "cell", "least(cell, other) as low", "greatest(cell, other) as high"
        )
        replicated = replicated.join(
            texts.select("id", "digest", "copies", "labels"), "id"
        )
        replicated = replicated.join(fetch_texts(cells), "digest").drop("digest")
        return materialize(
            replicated.groupBy("low", "high").applyInArrow(
                lambda cell_pair: _verify_cell_pair(cell_pair, forest, depth),
                "id long, links long, root long",
            )
        )

    collisions = _find_collision_nodes(leaves, depth)
    buckets = _assign_buckets(collisions, leaves)
    if all_links:
        buckets = _cluster_around_centroids(buckets, cell_texts, fetch_texts, forest)
    else:
        buckets = _cluster_large_buckets(buckets, cell_texts, verify)
    cells = materialize(_split_into_cells(buckets, cell_texts))
    clustered = cells.where(f"clan != {_NO_CLAN}")
    clustered = clustered.join(
        clustered.groupBy("clan").agg(F.sum("copies").alias("rows")), "clan"
    )
    clustered = clustered.selectExpr("id", "rows - copies as links", "clan as root")
    verified = verify(cells, _visits(collisions, cells)).unionByName(clustered)

    components = connected_components(verified.selectExpr("id as a", "root as b"))
    members = components.toDF("id", "component").join(
        texts.select("id", "doc", "digest"), "id"
    )
    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    members = materialize(members.join(link_counts, "id"))
    representatives = members.groupBy("component").agg(
        F.min(F.struct("doc", "digest")).alias("first")
    )
    linked = members.join(representatives, "component").select("id", "first", "links")
    return texts.join(linked, "id", "left").selectExpr(
        "digest",
        "doc",
        "copies",
        "coalesce(links, 0) + copies - 1 as n_links",
        "coalesce(first, struct(doc, digest)) as first",
    )


def _compute_signatures(rows: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the distinct texts with their LSH labels, materialized to keep the generated ``id`` stable."""

    def compute_labels(block: pa.Array) -> dict:
        labels, shingle_counts = forest.labels(block)
        offsets = np.arange(len(block) + 1) * forest.trees
        return {
            "labels": to_list_array(labels.ravel(), offsets),
            "shingles": shingle_counts,
        }

    signatures = with_computed_columns(
        rows,
        sanitized_text(),
        compute_labels,
        "labels array<long>, shingles long",
        1 << 19,
    )
    texts = signatures.groupBy("digest", "labels", "shingles").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    return materialize(texts.withColumn("id", F.monotonically_increasing_id()))


def _measure_match_depths(leaves: DataFrame, forest: LSHForest) -> np.ndarray:
    """Find near-duplicates by sorting the first trie, and count their match depths in the others."""

    def count_depths(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        histograms = (
            forest.neighbour_depths(flatten_lists(batch["labels"])[0])
            for batch in batches
        )
        return sum(histograms, np.zeros(FULL_DEPTH + 1))

    sort_keys = [F.col("labels")[0], F.col("digest")]
    trie = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sum_over_partitions(trie.select("labels"), count_depths, FULL_DEPTH + 1)


def _find_collision_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    """Return ``(node, id, leader)`` for nodes with multiple texts; ``leader`` is their minimum id."""
    node = F.xxhash64("tree", F.shiftrightunsigned("label", prefix_shift(depth))).alias(
        "node"
    )
    text_nodes = leaves.select(
        "id", F.posexplode("labels").alias("tree", "label")
    ).select("id", node)
    nodes = text_nodes.groupBy("node").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return materialize(
        text_nodes.join(
            prepare_join_side(nodes.where("leader < last").drop("last")), "node"
        )
    )


def _assign_buckets(crowded: DataFrame, leaves: DataFrame) -> DataFrame:
    """Assign each text a bucket (``home``) by following the minimum candidate id for two hops."""
    leaders = crowded.groupBy("id").agg(F.min("leader").alias("leader"))
    buckets = leaders.join(leaders.toDF("leader", "home"), "leader").join(leaves, "id")
    weight = F.ceil(F.col("shingles") / _SHINGLES_PER_SEAT).alias("seats")
    cluster_id = F.lit(_NO_CLAN).cast("long").alias("clan")
    return materialize(
        buckets.select("id", "digest", "copies", "home", weight, cluster_id)
    )


def _split_into_cells(buckets: DataFrame, cell_texts: int) -> DataFrame:
    """Split buckets into cells, adding the cell count (``cells``), salt (``number``) and key (``cell``)."""
    cell_counts = buckets.groupBy("home", "clan").agg(
        F.ceil(F.sum("seats") / cell_texts).alias("cells")
    )
    salted = buckets.join(cell_counts, ["home", "clan"]).selectExpr(
        "*", "pmod(xxhash64(id), cells) number"
    )
    return salted.withColumn("cell", F.xxhash64("home", "clan", "number"))


def _cluster_large_buckets(
    buckets: DataFrame,
    cell_texts: int,
    verify: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Pre-cluster each large bucket by verifying its other cells against its first cell.

    A connected component of more than ``cell_texts`` texts becomes a cluster with its own cells.
    """
    large_buckets = measured(
        _split_into_cells(buckets, cell_texts).where(f"cells > {_FEW_CELLS}")
    )
    if not large_buckets.rows:
        return buckets
    other_salt_expr = (
        "explode(if(number = 0, sequence(1, cells - 1), array(0L))) as met"
    )
    probes = large_buckets.frame.selectExpr("*", other_salt_expr).withColumn(
        "other", F.xxhash64("home", "clan", "met")
    )
    edges = verify(large_buckets.frame, probes).selectExpr("id as a", "root as b")
    members = connected_components(edges).toDF("id", "joined")
    clusters = members.groupBy("joined").count().where(f"count > {cell_texts}")
    return _reassign_buckets(buckets, members.join(clusters, "joined", "left_semi"))


def _cluster_around_centroids(
    buckets: DataFrame,
    cell_texts: int,
    fetch_texts: Callable[[DataFrame], DataFrame],
    forest: LSHForest,
) -> DataFrame:
    """Cluster the texts that are within half the threshold distance of their bucket's centroid.

    The centroid is the set of shingles found in most texts of the bucket's first cell. Jaccard
    distance is a metric, so the choice of centroid affects only how many pairs are left to verify,
    not the resulting links.
    """
    large_buckets = measured(_split_into_cells(buckets, cell_texts).where("cells > 1"))
    if not large_buckets.rows:
        return buckets

    def index_shingles(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, offsets = shingles(cell["text"].combine_chunks(), forest.shingle_words)
        unique_hashes, shingle_ids = np.unique(
            hashes.view(np.int64), return_inverse=True
        )
        return unique_hashes, *distinct_pairs(shingle_ids, offsets_to_run_ids(offsets))

    def compute_centroid(cell: pa.Table) -> pa.Table:
        unique_hashes, shingle_ids, _ = index_shingles(cell)
        centroid = unique_hashes[2 * np.bincount(shingle_ids) > len(cell)]
        return pa.table(
            {
                "home": cell["home"][:1],
                "centre": to_list_array(centroid, [0, len(centroid)]),
            }
        )

    def filter_near_centroid(cell: pa.Table, centroid_table: pa.Table) -> pa.Table:
        (unique_hashes, shingle_ids, text_ids), (centroid, _) = index_shingles(
            cell
        ), flatten_lists(centroid_table["centre"])
        intersections = np.bincount(
            text_ids, np.isin(unique_hashes, centroid)[shingle_ids]
        )
        similarity = intersections / (
            np.bincount(text_ids) + len(centroid) - intersections
        )
        return cell.select(["id", "home"]).filter(
            similarity > (1 + forest.threshold) / 2
        )

    members = large_buckets.frame.join(fetch_texts(large_buckets.frame), "digest")
    members = materialize(members.select("id", "home", "cell", "number", "text"))
    first_cells = members.where("number = 0").groupBy("home")
    centroids = first_cells.applyInArrow(
        compute_centroid, "home long, centre array<long>"
    )
    centroids = (
        large_buckets.frame.select("home", "cell")
        .distinct()
        .join(centroids, "home", "left")
    )
    cells = members.groupBy("cell").cogroup(materialize(centroids).groupBy("cell"))
    clustered = materialize(
        cells.applyInArrow(filter_near_centroid, "id long, home long")
    )
    cluster_ids = clustered.groupBy("home").agg(F.min("id").alias("joined"))
    return _reassign_buckets(buckets, clustered.join(cluster_ids, "home").drop("home"))


def _reassign_buckets(buckets: DataFrame, members: DataFrame) -> DataFrame:
    """Set the bucket and cluster of each text in ``members`` to its cluster id (``joined``)."""
    updated = buckets.join(members, "id", "left")
    updated = updated.withColumns(
        {name: F.coalesce("joined", name) for name in ("home", "clan")}
    )
    return materialize(updated.drop("joined"))


def _visits(crowded: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``(id, cell, other)`` for each cell where a text has a candidate outside its cluster."""
    assignments = cells.select("id", "cell", "clan")
    node_cells = materialize(
        crowded.join(assignments, "id").select("node", "cell", "clan").distinct()
    )
    # A group's nodes span the same cells in every tree, so process each set of cells only once.
    cell_set_keys = node_cells.groupBy("node").agg(F.bit_xor("cell").alias("circle"))
    cell_sets = (
        node_cells.join(cell_set_keys, "node")
        .select("circle", "cell", "clan")
        .distinct()
    )
    targets = cell_sets.select("circle", "clan").distinct()
    targets = targets.join(cell_sets.toDF("circle", "other", "other_clan"), "circle")
    targets = targets.where(f"clan = {_NO_CLAN} or clan != other_clan")
    sources = (
        crowded.join(cell_set_keys, "node")
        .select("id", "circle")
        .distinct()
        .join(assignments, "id")
    )
    return (
        sources.join(targets, ["circle", "clan"])
        .select("id", "cell", "other")
        .distinct()
    )


def _verify_cell_pair(cell_pair: pa.Table, forest: LSHForest, depth: int) -> pa.Table:
    """Return the link count and minimum reachable id of each linked text in a pair of cells."""
    ids = cell_pair["id"].to_numpy()
    cells = cell_pair["cell"].to_numpy()
    adjacency = collision_matrix(
        flatten_lists(cell_pair["labels"])[0].reshape(len(ids), -1), depth
    )
    sides = ids if cell_pair["low"][0] == cell_pair["high"][0] else cells
    adjacency &= sides[:, None] != sides
    intersections, sizes = _count_shared_shingles(
        *shingles(cell_pair["text"].combine_chunks(), forest.shingle_words)
    )
    adjacency &= (
        intersections / (sizes[:, None] + sizes - intersections) >= forest.threshold
    )

    link_counts = adjacency @ cell_pair["copies"].to_numpy()
    roots = ids
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    has_links = link_counts > 0
    return pa.table(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "root": roots[has_links],
        }
    )


def _count_shared_shingles(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle intersection size for each pair of different texts, and each text's set size."""
    num_texts = len(offsets) - 1
    shingle_ids, text_ids = distinct_pairs(
        np.unique(hashes, return_inverse=True)[1], offsets_to_run_ids(offsets)
    )
    sizes = np.bincount(text_ids, minlength=num_texts)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    row_ids = np.cumsum(run_start_mask(shingle_ids[is_shared])) - 1
    text_ids = text_ids[is_shared]

    intersections = np.zeros((num_texts, num_texts))
    block_rows = max(1, _MATRIX_CELLS // num_texts)
    for first_row in range(0, row_ids[-1] + 1 if len(row_ids) else 0, block_rows):
        start, end = np.searchsorted(row_ids, [first_row, first_row + block_rows])
        incidence = np.zeros((row_ids[end - 1] - first_row + 1, num_texts), np.float32)
        incidence[row_ids[start:end] - first_row, text_ids[start:end]] = 1
        intersections += incidence.T @ incidence
    return intersections, sizes
