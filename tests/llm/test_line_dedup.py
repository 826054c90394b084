import random

import pytest

from aislewise.llm.line_dedup import remove_repeated_lines, winnow
from aislewise.llm.lsh_forest import LSHForest
from aislewise.llm.queries import deduplicated_lines
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import get_query_plan


def brute_force_line_dedup(rows, min_lines=3, min_words=8):
    """Track every run of lines and remove repeats that reach min_lines or min_words."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (n, line.strip()) for n, line in enumerate(lines) if line.strip()
        ]
        for start in range(len(non_blank_lines)):
            run, word_count = (), 0
            for line_index, line in non_blank_lines[start:]:
                run = (*run, line)
                word_count = word_count + len(line.split())
                if run in seen and (len(run) >= min_lines or word_count >= min_words):
                    removed_indices.update(
                        range(non_blank_lines[start][0], line_index + 1)
                    )
                seen.add(run)
        cleaned[doc_id] = [
            line for n, line in enumerate(lines) if n not in removed_indices
        ]
    return cleaned


def drop_blank_lines(lines):
    return [line for line in lines if line.strip()]


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 6), (1, 50), (5, 1000)])
def test_winnowing_finds_every_repeated_run(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = ["a", "b", " b\r", "c c c", "d d d d d d", "", "  "]
    rows = [
        (n, "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(25))))
        for n in range(120)
    ]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows[::-1]), min_lines, min_words
    )
    assert "Python" not in get_query_plan(result_df)
    expected = brute_force_line_dedup(rows, min_lines, min_words)
    for row in collect_and_validate(result_df, rows):
        original_lines = rows[row.doc_id][1].split("\n")
        removed_indices = [n for run in row.removed_runs for n in range(*run)]
        assert drop_blank_lines(row.text.split("\n")) == drop_blank_lines(
            expected[row.doc_id]
        )
        assert row.text == "\n".join(
            line for n, line in enumerate(original_lines) if n not in removed_indices
        )
        assert row.n_removed_lines == len(removed_indices)


def test_only_window_minima_become_fingerprints(spark):
    (row,) = winnow(
        create_documents_df(spark, [(1, generate_random_text(1, 4000, 4))]), 7, 1000
    ).collect()
    hashes = [line.hash for line in row.lines]
    assert {x.hash for x in row.fingerprints} == {
        min(hashes[n : n + 7]) for n in range(994)
    }
    assert len(row.fingerprints) < 300


def test_keeps_only_first_occurrence_of_passage_and_preserves_edge_case_rows(any_scale):
    passage = generate_random_text(1, 51)
    footer = "Share this page"
    rows = [
        (n, f"{generate_random_text(100 + n, 20)}\n{passage}\nPage {n}\n{footer}")
        for n in range(300)
    ]
    long_near_duplicate = (
        9500,
        "\n".join(
            line + "!" * (n % 5 == 0)
            for n, line in enumerate(get_long_document_lines())
        ),
    )
    rows += [
        *make_edge_case_rows(),
        long_near_duplicate,
        (9501, generate_random_text(9007, 90, 30)),
        (None, passage),
    ]
    actual = collect_and_validate(
        remove_repeated_lines(create_documents_df(any_scale, rows)), rows
    )

    expected = [
        (n, text.replace(f"{passage}\n", "") if n else text) for n, text in rows[:300]
    ]
    remaining_text = "\n".join(line + "!" for line in get_long_document_lines()[::5])
    expected += [*make_edge_case_rows(), (9500, remaining_text), (9501, ""), (None, "")]
    assert sorted(map(repr, (row[:2] for row in actual))) == sorted(map(repr, expected))


def get_long_document_lines():
    return dict(make_edge_case_rows())[9005].split("\n")


def test_before_join_leaves_near_duplicates_either_intact_or_empty(any_scale):
    first = generate_random_text(1, 600, 20)
    second = generate_random_text(2, 200, 20)
    footer = generate_random_text(3, 100, 20)
    texts = [first, footer, f"{second}\n{footer}"]
    texts += [
        f"new {first}",
        f"new {second}\n{footer}",
        f"{generate_random_text(4, 300, 20)}\n{second}",
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_lines(
        create_documents_df(any_scale, rows), before_join=LSHForest()
    )
    actual = [
        text
        for _, text in sorted(row[:2] for row in collect_and_validate(cleaned_df, rows))
    ]
    assert actual == [
        first,
        footer,
        second,
        f"new {first}",
        "",
        generate_random_text(4, 300, 20),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    actual = {
        row.doc_id: row.text
        for row in deduplicated_lines(spark, get_sample_dir()).collect()
    }
    assert (
        actual
        == {n: "\n".join(lines) for n, lines in brute_force_line_dedup(rows).items()}
        != dict(rows)
    )
