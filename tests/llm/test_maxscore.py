import math
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.maxscore import IndexSegment, quantize, search_shard, top_k
from aislewise.llm.queries import nearest_vectors
from aislewise.llm.queries_sql import NEAREST_VECTORS
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import get_sample_dir
from tests.support import assert_frames_equal, rows

VECTORS_SCHEMA = "id long, terms array<long>, weights array<long>"


def generate_sparse_vectors(count, num_terms, min_weight, max_weight, seed=0):
    rng = random.Random(seed)
    term_lists = [
        rng.choices(range(num_terms), k=rng.randrange(7)) for _ in range(count)
    ]
    return [
        (n, terms, [rng.randint(min_weight, max_weight) for _ in terms])
        for n, terms in enumerate(term_lists)
    ]


def inner_product(left, right):
    weights = Counter()
    for term, weight in zip(*left[1:]):
        weights[term] += weight
    return sum(weights[term] * weight for term, weight in zip(*right[1:]))


def brute_force_top_k(queries, candidates, k):
    results = []
    for query in queries:
        ranked = sorted(
            (-inner_product(query, c), c[0]) for c in candidates if c[0] != query[0]
        )
        results += [
            (query[0], rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


def build_segment(vectors):
    return IndexSegment(
        pa.table(list(map(list, zip(*vectors))), ["id", "terms", "weights"])
    )


@pytest.mark.parametrize("threshold", [-math.inf, -5, -1, 0, 3, 30, 10_000])
def test_segment_returns_exactly_the_rows_above_threshold(threshold):
    vectors = generate_sparse_vectors(200, 12, -6, 6)
    segment = build_segment(vectors)
    for query in generate_sparse_vectors(15, 14, -6, 6, seed=1):
        ids, scores = segment.above(
            *(np.array(values, np.int64) for values in query[1:]), threshold
        )
        expected = [(c[0], inner_product(query, c)) for c in vectors]
        assert list(zip(ids, scores)) == [hit for hit in expected if hit[1] > threshold]


def test_posting_list_of_frequent_low_weight_term_is_probed_not_scanned():
    segment = build_segment(
        [(n, [0, 1 + n % 100], [1 + n % 3, 50]) for n in range(5000)]
    )
    ids, _ = segment.above(np.array([0, 8]), np.array([1, 1]), 10)
    assert len(ids) == 50 and segment.postings_read == 100


def test_top_k_is_exact_across_shards_and_blocks_with_ties_and_duplicates(spark):
    candidates = (
        generate_sparse_vectors(2000, 30, -3, 3) + [(5000, [1, 2], [3, 3])] * 1000
    )
    queries = candidates[::100][:21]
    result_df = top_k(
        local_frame(spark, queries + queries[:3], VECTORS_SCHEMA),
        local_frame(spark, candidates, VECTORS_SCHEMA),
        k=7,
        shard_bytes=50_000,
        block_bytes=700,
    )
    assert rows(result_df) == brute_force_top_k(queries, candidates, 7)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    embeddings = [
        (0, [0.5, -0.0001], "kept"),
        (1, [1.0], "kept"),
        (2, [], "kept"),
        (3, None, None),
        (4, [1.0, None], None),
        (5, [math.nan, 1.0], None),
        (6, [-math.inf, 1.0], None),
        (None, [1.0, 1.0], None),
    ]
    schema = "vec_id long, embedding array<float>, id string"
    vectors_df = quantize(local_frame(spark, embeddings, schema))
    assert rows(
        top_k(vectors_df.where("id = 0"), vectors_df, exclude_own_id=False)
    ) == [
        (0, 1, 1, 512 * 1024),
        (0, 2, 0, 512 * 512 + 1),
        (0, 3, 2, 0),
    ]
    assert rows(top_k(vectors_df.where("id = 0"), vectors_df.where("id = 2"))) == [
        (0, 1, 2, 0)
    ]
    assert (
        rows(top_k(vectors_df, vectors_df.limit(0)))
        == rows(top_k(vectors_df.limit(0), vectors_df))
        == []
    )


def test_large_magnitude_vectors_raise_only_on_actual_overflow(spark):
    embeddings = [
        [1.0, 0.0],
        [0.5, 0.0],
        [3e6, 0.0],
        [3e6, 3e6],
        [3e6, -3e6],
        [3e38, 1.0],
    ]
    embeddings_df = local_frame(
        spark, list(enumerate(embeddings)), "vec_id long, embedding array<float>"
    )

    def search(query_id, *candidate_ids):
        input_dfs = (
            quantize(embeddings_df.where(embeddings_df.vec_id.isin(*ids)))
            for ids in ([query_id], candidate_ids)
        )
        return rows(top_k(*input_dfs), "rank", "id", "score")

    assert search(0, 1, 2) == [(1, 2, 3_000_000 << 20), (2, 1, 1 << 19)]
    assert search(3, 3, 4) == [(1, 4, 0)]
    for query_id, candidate_id in [(2, 3), (0, 5)]:
        with pytest.raises(Exception, match="does not fit 64 bits"):
            search(query_id, candidate_id)


def test_threshold_from_other_shards_reduces_postings_read():
    vectors = [(n, [0, 1 + n % 100], [1 + n % 3, n // 100]) for n in range(5000)]
    shard = pa.table(list(map(list, zip(*vectors))), ["id", "terms", "weights"])

    def search(min_score):
        query = {
            "serial": 0,
            "id": -1,
            "terms": [0, 8],
            "weights": [1, 1],
            "floor": min_score,
        }
        hits, postings_read = search_shard(
            pa.Table.from_pylist([query]), shard, 10, True
        )
        return hits["score"].to_pylist(), postings_read

    (baseline_scores, baseline_reads), (pruned_scores, pruned_reads) = search(
        None
    ), search(48)
    assert (
        pruned_scores == [score for score in baseline_scores if score >= 48]
        and pruned_reads < baseline_reads / 10
    )


def test_report_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").to_view("embeddings")
        expected = connection.sql(NEAREST_VECTORS).to_arrow_table().to_pandas()
    assert_frames_equal(nearest_vectors(spark, data_dir), expected)
