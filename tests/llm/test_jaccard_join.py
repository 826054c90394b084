import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm import jaccard_join as join_module
from aislewise.llm.components import connected_components
from aislewise.llm.jaccard_join import drop_near_duplicates, jaccard_join
from aislewise.llm.lsh_forest import LSHForest, prefix_shift
from aislewise.llm.queries import near_duplicate_classes
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)


def brute_force_jaccard_join(rows):
    """Return the expected count of each ``(doc_id, class_id, n_links)`` by comparing all pairs."""
    texts = [text or "" for _, text in rows]
    words = [text.encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    link_counts = Counter()
    components = [{n} for n in range(len(rows))]
    for a in range(len(rows)):
        for b in range(a):
            overlap = len(shingles[a] & shingles[b])
            if (
                texts[a] == texts[b]
                or 5 * overlap
                >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
                > 0
            ):
                link_counts.update((a, b))
                for member in (merged := components[a] | components[b]):
                    components[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    class_ids = [
        min((doc_ids[m] for m in c if doc_ids[m] is not None), default=None)
        for c in components
    ]
    return Counter((doc_ids[n], class_ids[n], link_counts[n]) for n in range(len(rows)))


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_corpus_with_duplicates():
    base_text = generate_random_text(1, 150)
    chain_words = generate_random_text(2, 400).split()
    texts = [apply_random_edits(base_text, n % 4, n) for n in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_random_text(3, 60)} {generate_random_text(100 + n, 15)}"
        for n in range(40)
    ]
    texts += [
        generate_random_text(4, 44),
        generate_random_text(4, 54),
        generate_random_text(5, 43),
        generate_random_text(5, 54),
    ]
    texts += ["Few words", "few\nWORDS", "few"]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (9500, apply_random_edits(dict(make_edge_case_rows())[9005], 500, 0)),
    ]


def count_result_rows(result_rows):
    return Counter((row.doc_id, row.class_id, row.n_links) for row in result_rows)


def test_classes_and_links_match_brute_force_across_cell_sizes(spark, large_scale):
    rows = make_corpus_with_duplicates()
    expected = brute_force_jaccard_join(rows)
    assert (
        count_result_rows(
            collect_and_validate(jaccard_join(create_documents_df(spark, rows)), rows)
        )
        == expected
    )
    assert (
        count_result_rows(
            jaccard_join(create_documents_df(large_scale, rows), cell_texts=9).collect()
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_class(spark):
    rows = make_corpus_with_duplicates()
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = Counter({class_id for _, class_id, _ in brute_force_jaccard_join(rows)})
    # Ids 9007 and null appear twice because each is shared by two distinct texts.
    assert Counter(
        row.doc_id for row in collect_and_validate(deduplicated_df)
    ) == expected + Counter([9007, None])


def test_deduplicates_large_cluster_without_verifying_all_cell_pairs(spark):
    base_text = generate_random_text(7, 150)
    rows = [
        (n, apply_random_edits(base_text, 1 if n % 50 else 2 + n // 50 % 4, n))
        for n in range(1, 601)
    ]
    captured_dfs = []
    original_visits = join_module._visits

    def capture_visits(*dfs):
        captured_dfs.append(original_visits(*dfs))
        return captured_dfs[-1]

    with patch.object(join_module, "_visits", capture_visits):
        result_rows = collect_and_validate(
            drop_near_duplicates(create_documents_df(spark, rows), cell_texts=20)
        )
    expected = {class_id for _, class_id, _ in brute_force_jaccard_join(rows)}
    assert (
        sorted(row.doc_id for row in result_rows) == sorted(expected)
        and len(expected) > 1
    )
    # The cluster spans 30 cells. Without pre-grouping, nearly every text would probe all of them.
    assert captured_dfs[0].count() < 3 * len(rows)


def test_counts_links_in_cluster_core_without_pairwise_comparison(spark):
    base_text = generate_random_text(8, 200)
    rows = [
        (n, apply_random_edits(base_text, 1 if n % 150 else 4, n % 590))
        for n in range(1, 601)
    ]
    with patch.object(join_module, "_visits", wraps=join_module._visits) as visits_spy:
        result_rows = collect_and_validate(
            jaccard_join(create_documents_df(spark, rows), cell_texts=20), rows
        )
    assert count_result_rows(result_rows) == brute_force_jaccard_join(rows)
    assert join_module._visits(*visits_spy.call_args.args).count() < 3 * len(rows)


def test_handles_no_matches_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, None)])
    assert count_result_rows(jaccard_join(docs_df).collect()) == Counter(
        [(1, 1, 0), (2, 2, 0)]
    )
    assert jaccard_join(docs_df.limit(0)).collect() == []


def test_recall_at_threshold_increases_as_expected_with_shorter_prefixes():
    forest = LSHForest()
    short_text_labels, long_text_labels = (
        forest.labels(
            pa.array([generate_random_text(n, num_words) for n in range(1500)])
        )[0]
        for num_words in (44, 54)
    )
    for depth in (8, 6, 3):
        collisions = short_text_labels >> prefix_shift(
            depth
        ) == long_text_labels >> prefix_shift(depth)
        assert collisions.mean() == pytest.approx(0.8**depth, abs=0.01)
        assert collisions.any(axis=1).mean() >= forest.expected_recall(depth) - 0.004


def test_prefixes_shorten_until_expected_and_measured_recall_meet_target():
    deep_histogram = np.bincount([8] * 100)
    mixed_histogram = np.bincount([8] * 100 + [4])
    assert (
        LSHForest().shorten(deep_histogram)
        == LSHForest().shorten(0 * deep_histogram)
        == 6
    )
    assert LSHForest().shorten(mixed_histogram) == 4
    assert LSHForest(target_recall=0.99).shorten(mixed_histogram) == 8
    assert LSHForest(threshold=0.6).shorten(deep_histogram) == 2
    with pytest.raises(ValueError, match="recall"):
        LSHForest(threshold=0.1)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(30), 30)
    edges = [*zip(path, path[1:]), *((200, leaf) for leaf in range(100, 200))]
    components = dict(
        connected_components(local_frame(spark, edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(30), 0) | dict.fromkeys(
        range(100, 201), 100
    )


def test_report_matches_brute_force(spark):
    expected = brute_force_jaccard_join(read_sample_rows("documents", "doc_id", "text"))
    assert (
        count_result_rows(near_duplicate_classes(spark, get_sample_dir()).collect())
        == expected
    )
