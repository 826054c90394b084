import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aislewise.llm.tokenization import vocabulary_file
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
)

PASSAGE = generate_random_text(1, 60)
QUESTION = generate_random_text(2, 30)


def write_corpus(spark, output_dir, texts, labels):
    tables = {
        "documents": (
            [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()],
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, QUESTION)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        local_frame(spark, rows, schema).coalesce(2).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_pipeline_removes_each_defect_type_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_random_text(100 + n, 150, 30) for n in range(100)}
    clean_texts |= {
        200: f"{generate_random_text(3, 80)}\n{PASSAGE}",
        201: generate_random_text(4, 200),
    }
    # These texts are deliberately corrupted to simulate low-quality documents.
    low_quality_texts = {
        n: generate_random_text(n, 100).upper().replace(" ", "!! ")
        for n in range(300, 360)
    }
    overlapping_texts = {
        400: f"{PASSAGE}\n{generate_random_text(5, 80)}",
        401: clean_texts[7],
        402: f"{clean_texts[201]} again",
        403: f"{generate_random_text(6, 100)} {QUESTION}",
        **{500 + n: f"New {clean_texts[n]} again" for n in range(20, 40)},
    }
    labels = [(n, 1) for n in range(70)] + [(n, 0) for n in range(300, 345)]
    data_dir = write_corpus(
        spark, tmp_path, clean_texts | low_quality_texts | overlapping_texts, labels
    )

    actual = corpus_pipeline.run(spark, data_dir).collect()
    reference_tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    expected = clean_texts | {400: generate_random_text(5, 80)}
    decoded = sorted(
        (row.doc_id, reference_tokenizer.decode(row.token_ids)) for row in actual
    )
    assert decoded == list(expected.items())
    assert all(
        row.round_trip and row.n_chars == len(expected[row.doc_id]) for row in actual
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), {}, [])


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, empty_corpus, name
):
    rows = [(*row, None, *["kept"] * 4) for row in make_edge_case_rows()]
    extra_schema = "n_chars long, score string, n_removed_lines string, n_hit string, decoded string"
    docs_df = create_documents_df(spark, rows, extra_schema)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, empty_corpus)
    actual = collect_and_validate(result_df)
    assert all(
        r.score == r.n_removed_lines == r.n_hit == r.decoded == "kept" for r in actual
    )
    # The Jaccard join drops the duplicate row and two of the three null or empty texts.
    assert len(actual) == len(rows) - 3 * (name == "ngram_jaccard_join")
    assert result_df.dtypes == docs_df.dtypes or name == "bpe_encoding"
