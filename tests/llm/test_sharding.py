import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from aislewise.llm.queries import document_shards
from aislewise.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import get_query_plan


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        ids = [math.inf if row.doc_id is None else row.doc_id for row in shard_rows]
        assert ids == sorted(ids)
    return shards


def test_grid_is_sharded_into_quadrants_and_written_in_order(spark, tmp_path):
    rows = [(n, f"{n:09}", n % 20, 1000.0 * (n // 20)) for n in range(400)]
    docs_df = create_documents_df(spark, rows, "x int, y double")
    sharded_df = assign_shards(docs_df, ["x", "y"], target_bytes=1000)
    assert "Python" not in get_query_plan(sharded_df)
    shards = group_by_shard(collect_and_validate(sharded_df, rows))
    for shard, shard_rows in shards.items():
        assert {(row.x // 10, row.y // 10_000) for row in shard_rows} == {
            divmod(shard, 2)
        }

    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards/shard=2")).collect()
    assert [row.doc_id for row in stored_rows] == [row.doc_id for row in shards[2]]


def test_byte_weighted_medians_split_skewed_source_and_oversized_group(large_scale):
    rows = [
        (n, f"{n:0{5 + n // 10}}", "hot" if n % 2 else f"s{n % 7}") for n in range(900)
    ]
    rows += [(1000 + n, "copied", "s1") for n in range(30)] + [
        (2000, "c" * 49, "hot")
    ] * 600
    sharded_df = assign_shards(
        create_documents_df(large_scale, rows, "source string"), ["source"], shards=3
    )
    shards = group_by_shard(collect_and_validate(sharded_df, rows))
    sizes = [sum(len(row.text) + 1 for row in shards[shard]) for shard in range(3)]
    assert max(sizes) - min(sizes) <= 0.02 * max(sizes)
    assert (
        sum(
            any(row.text == "copied" for row in shard_rows)
            for shard_rows in shards.values()
        )
        == 1
    )


def build_reference_kd_tree(points, num_leaves, root_widths):
    """Return the sorted ids in each leaf of a k-d tree over ``(id, size, x, y)`` points."""
    if num_leaves == 1:
        return [sorted(point[0] for point in points)]
    axis = 2 + max(
        (0, 1), key=lambda n: compute_axis_widths(points)[n] / root_widths[n]
    )
    points = sorted(points, key=lambda point: point[axis])
    end_offsets = list(accumulate(point[1] for point in points))
    target_size = end_offsets[-1] * (num_leaves // 2) / num_leaves
    split_index = sum(
        end - point[1] / 2 < target_size for end, point in zip(end_offsets, points)
    )
    left = build_reference_kd_tree(points[:split_index], num_leaves // 2, root_widths)
    return left + build_reference_kd_tree(
        points[split_index:], num_leaves - num_leaves // 2, root_widths
    )


def compute_axis_widths(points):
    return [max(values) - min(values) for values in list(zip(*points))[2:]]


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(1)
    points = [
        (n, rng.randint(5, 60), rng.gauss(), 50 * rng.random() ** 3) for n in range(500)
    ]
    rows = [(n, f"{n:0{size - 1}}", x, y) for n, size, x, y in points]
    sharded_df = assign_shards(
        create_documents_df(spark, rows, "x double, y double"), ["x", "y"], shards=3
    )
    shards = group_by_shard(sharded_df.collect())
    actual = [[row.doc_id for row in shards[shard]] for shard in range(3)]
    assert actual == build_reference_kd_tree(points, 3, compute_axis_widths(points))


@pytest.mark.parametrize(("copies", "holders"), [(120, 1), (130, 2)])
def test_shards_stay_balanced_with_duplicate_group_near_shard_size(
    spark, copies, holders
):
    rows = [(n, f"{max(n, copies - 1):099}", n * 37 % 1000) for n in range(1000)]
    rows = [(n, text, 480 if n < copies else x) for n, text, x in rows]
    shards = group_by_shard(
        assign_shards(
            create_documents_df(spark, rows, "x int"), ["x"], shards=8
        ).collect()
    )
    assert [len(shards[shard]) for shard in range(8)] == [125] * 8
    assert (
        sum(shard_rows[0].doc_id < copies for shard_rows in shards.values()) == holders
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_values = [None, math.nan, math.inf, -1e308, 1e308]
    rows = [
        (*row, edge_values[n % 5], None, "stale")
        for n, row in enumerate(make_edge_case_rows())
    ]
    docs_df = create_documents_df(spark, rows, "mark double, day date, shard string")
    assert set(
        group_by_shard(
            collect_and_validate(
                assign_shards(docs_df, ["mark", "day"], shards=2), rows
            )
        )
    ) == {0, 1}
    assert assign_shards(docs_df.limit(0), ["mark"], shards=2).collect() == []


def test_report_has_eight_balanced_shards_and_colocates_duplicates(spark):
    rows = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    texts = {n: text.encode() for n, text in rows}
    report = document_shards(spark, get_sample_dir("sf0.01")).collect()
    assert sorted(
        (r.doc_id, r.size, r.text_crc32, r.law, r.grown_shard) for r in report
    ) == [
        (n, len(text) + 1, zlib.crc32(text), "bytes", None)
        for n, text in sorted(texts.items())
    ]
    group_sizes = Counter()
    for row in report:
        group_sizes[texts[row.doc_id], row.shard] += row.size
    assert len(group_sizes) == len(set(texts.values()))
    shards = group_by_shard(report)
    for shard in range(8):
        assert abs(sum(r.size for r in shards[shard]) - group_sizes.total() / 8) < max(
            group_sizes.values()
        )
