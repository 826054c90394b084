import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from aislewise.llm.fm_index import FMIndex, suffix_array
from aislewise.llm.queries import benchmark_contamination
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, ngram_size=13):
    """Yield each text's words, matched word positions, and matching benchmark item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield words, hit_positions, sorted(
            str(item) for item in item_ids if item is not None
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([1, 1, 2, 70_000]), max_size=200), st.integers(1, 9))
def test_fm_index_locates_all_occurrences(sequence, sampling):
    terminated = [*sequence, 0]
    suffixes = sorted(range(len(terminated)), key=lambda n: terminated[n:])
    assert suffix_array(np.array(terminated)).tolist() == suffixes

    index = FMIndex(np.array(sequence, np.int64), sampling)
    patterns = [
        [-1],
        *filter(None, (sequence[:1], sequence[3:7], sequence[::-1][:5], sequence)),
    ]
    lengths = np.array(list(map(len, patterns)))
    match_ranges = index.search(
        np.array(sum(patterns, [])), lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, start, end in zip(patterns, *match_ranges):
        expected = [
            n for n in range(len(sequence)) if sequence[n : n + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(start, end))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "benchmark_bytes": 400}])
def test_hits_match_brute_force_across_shard_and_chunk_sizes(spark, sizes):
    rng = random.Random(0)

    def generate_text(num_words):
        separators = rng.choices([" ", ", ", "\n", "_"], k=num_words)
        return "".join(rng.choice("aAbcé") + separator for separator in separators)

    items = [(n, generate_text(rng.randint(3, 12))) for n in range(12)]
    items += [
        (3, generate_text(9)),
        items[4],
        (None, "züRICH"),
        (20, None),
        (21, " ?! "),
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(rng.randrange(70))) for n in range(80)),
    ]
    result = find_contamination(
        create_documents_df(spark, rows),
        local_frame(spark, items, ITEMS_SCHEMA),
        5,
        **sizes,
    )
    result = collect_and_validate(
        result.withColumn("cleaned", remove_contaminated_spans()), rows
    )
    for row, (words, hit_positions, item_ids) in zip(
        result, brute_force_contamination([row.text for row in result], items, 5)
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [n for span in row.word_spans for n in range(*span)] == sorted(
            hit_positions
        )
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))
        assert words_of(row.cleaned) == [
            word for n, word in enumerate(words) if n not in hit_positions
        ]
        assert hit_positions or row.cleaned == row.text
    assert sum(row.n_hit > 0 for row in result) > 20


def test_drops_at_five_percent_overlap_and_ngrams_do_not_span_documents(spark):
    passage = generate_random_text(1, 13)
    words = passage.split()
    rows = [
        (1, f"{generate_random_text(2, 247)} {passage}"),
        (2, f"{generate_random_text(2, 248)} {passage}"),
        (3, " ".join(words[:12])),
        (4, words[12]),
        (5, None),
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    benchmark_df = local_frame(spark, [(7, passage)], ITEMS_SCHEMA)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [(row.doc_id, row.text) for row in collect_and_validate(clean_df)] == rows[
        1:
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert drop_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_report_matches_brute_force(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text"))
    report = benchmark_contamination(spark, get_sample_dir()).collect()
    items = read_sample_rows("benchmark", "item_id", "text")
    assert len(report) == len(texts) and any(row.contaminated for row in report)
    expected = brute_force_contamination([texts[row.doc_id] for row in report], items)
    for row, (words, hit_positions, item_ids) in zip(report, expected):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        assert row[1:6] == (
            len(words),
            len(hit_positions),
            len(item_ids),
            digest,
            is_contaminated,
        )
