import random
from itertools import groupby

import numpy as np
import pytest

from aislewise.llm.periodic_runs import (
    find_periodic_runs,
    repeated_word_ratio,
    text_without_repeats,
)
from aislewise.llm.tiles import z_function
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
)


def brute_force_periodic_runs(words, min_length=12):
    """Check every possible period and return the periodic runs and the collapsed text."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(word_ids[period:] == word_ids[:-period], prepend=0, append=0)
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end - start + period >= max(min_length, 2 * period):
                periods.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )
    removed_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return runs, " ".join(
        word for n, word in enumerate(words) if n not in removed_indices
    )


def generate_repetitive_texts():
    rng, fibonacci, thue_morse = random.Random(1), "a", "a"
    for _ in range(13):
        fibonacci = "".join("ab" if letter == "a" else "a" for letter in fibonacci)
    for _ in range(10):
        thue_morse += thue_morse.swapcase()
    increasing_runs = "".join("a" * n + "b" for n in [*range(30, 50), *[70] * 9])
    texts = [
        fibonacci,
        thue_morse,
        increasing_runs,
        "a" * 11,
        "a" * 12,
        "ab" * 700,
        "a" * 300 + "b" + "a" * 299,
    ]
    for _ in range(60):
        patterns = [
            rng.choices("abcé", k=rng.choice([1, 2, 5, 7, 16, 31, 90]))
            for _ in range(4)
        ]
        texts.append(
            [x for pattern in patterns for x in (pattern * 40)[: rng.randint(1, 200)]]
        )
    return [rng.choice([" ", "\n", " \t\x0b"]).join(["", *text, ""]) for text in texts]


@pytest.mark.parametrize(
    "options",
    [{}, {"tile_words": 1, "spread_words": 400}, {"min_length": 3, "tile_words": 20}],
)
def test_runs_match_brute_force_for_any_tile_size(spark, options):
    rows = list(enumerate(generate_repetitive_texts()))
    for row in collect_and_validate(
        find_periodic_runs(create_documents_df(spark, rows), **options), rows
    ):
        expected = brute_force_periodic_runs(
            row.text.split(), options.get("min_length", 12)
        )
        assert ([tuple(run) for run in row.runs], row.collapsed) == expected


def test_long_runs_are_merged_across_tiles(spark):
    passage = generate_random_text(1, 30_000)
    rows = [(1, "la " * 50_000), (2, f"intro {passage} {passage} {passage} outro")]
    actual = collect_and_validate(
        find_periodic_runs(create_documents_df(spark, rows), spread_words=60_000), rows
    )
    assert sorted((row.doc_id, row.runs, row.collapsed) for row in actual) == [
        (1, [(0, 50_000, 1)], "la"),
        (2, [(1, 90_000, 30_000)], f"intro {passage} outro"),
    ]


def test_handles_million_word_run_and_many_short_runs(spark):
    rows = [(1, "a " * 1_000_000), (2, "".join(f"w{n} " * 13 for n in range(20_000)))]
    single_run_row, multi_run_row = sorted(
        find_periodic_runs(create_documents_df(spark, rows)).collect()
    )
    assert (single_run_row.runs, single_run_row.collapsed) == ([(0, 1_000_000, 1)], "a")
    assert multi_run_row.runs == [(13 * n, 13, 1) for n in range(20_000)]
    assert multi_run_row.collapsed.split() == [f"w{n}" for n in range(20_000)]


def test_removing_repeats_preserves_surrounding_whitespace(spark):
    texts = [
        "\n  Title\n\n" + "ha " * 12 + "\n\n\tThe  very end\n",
        "intro:\n" + "\n".join(["so é on"] * 5),
        " no\tloop  here\n",
        "",
        None,
    ]
    result_df = find_periodic_runs(create_documents_df(spark, list(enumerate(texts))))
    assert sorted(
        result_df.select(
            "doc_id", text_without_repeats(), repeated_word_ratio()
        ).collect()
    ) == [
        (0, "\n  Title\n\nha \n\n\tThe  very end\n", 11 / 16),
        (1, "intro:\nso é on", 12 / 16),
        *((doc_id, texts[doc_id], 0) for doc_id in (2, 3, 4)),
    ]


def test_z_function_returns_prefix_match_lengths():
    assert z_function(list("aabxaabaa")).tolist() == [0, 1, 0, 0, 3, 1, 0, 2, 1]


def test_handles_edge_case_rows_and_empty_input(any_scale):
    periodic_rows = [(9007, "ha " * 20), (9007, "ha " * 20), (None, "ho\u00a0ho " * 13)]
    rows = [(*row, "replaced") for row in make_edge_case_rows() + periodic_rows]
    docs_df = create_documents_df(any_scale, rows, "runs string")
    for row in collect_and_validate(find_periodic_runs(docs_df), rows):
        words = [word.decode() for word in (row.text or "").encode().split()]
        is_periodic = (row.doc_id, row.text) in periodic_rows
        assert row.runs == [(0, len(words), 1)] * is_periodic
        assert row.collapsed == " ".join(
            [x for x, _ in groupby(words)] if is_periodic else words
        )
    assert find_periodic_runs(docs_df.limit(0)).collect() == []
