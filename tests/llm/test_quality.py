import zlib

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.quality import (
    classify_quality,
    drop_low_quality,
    dual_coordinate_descent,
    log_count_ratios,
    ngram_indicators,
    train_quality_model,
)
from aislewise.llm.queries import quality_scores
from aislewise.llm.tables import read_quality_training_labels
from aislewise.scaling.sized import local_frame
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

LABELS_SCHEMA = "doc_id long, label int"


def generate_synthetic_text(seed):
    """Return clean text for even seeds, or one of three deliberately corrupted variants for odd seeds."""
    text = generate_random_text(seed, 30 + seed % 90)
    repetitive_text = f"{generate_random_text(seed, 9)} " * 12
    corrupted_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        repetitive_text,
    ]
    return corrupted_texts[seed % 3] if seed % 2 else text


def test_solver_maximizes_margin_and_tolerates_an_outlier():
    points = [(2, 1), (3, 1), (-2, -1), (-4, -1), (6, -1)]
    examples = [(np.array([0]), np.array([float(x)])) for x, _ in points]
    signs = [sign for _, sign in points]
    weights, bias = dual_coordinate_descent(examples[:4], signs[:4], 10, tolerance=1e-9)
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=1e-6)

    def objective(weight, bias):
        hinge_loss = sum(
            np.maximum(0, 1 - sign * (weight * x + bias)) for x, sign in points
        )
        return (weight**2 + bias**2) / 2 + 0.5 * hinge_loss

    weights, bias = dual_coordinate_descent(
        examples, signs, 0.5, tolerance=1e-9, max_epochs=5000
    )
    grid = np.meshgrid(*[np.linspace(-1, 1, 401)] * 2)
    assert objective(weights[0], bias) <= objective(*grid).min() + 1e-6


def test_solver_warns_when_not_converged():
    with pytest.warns(UserWarning, match="not converged"):
        dual_coordinate_descent(
            [(np.array([0]), np.array([1.0]))], [1], 1, max_epochs=1
        )


def test_margins_match_dense_svm_solved_by_projected_gradient_descent(spark):
    texts = [generate_synthetic_text(n) for n in range(90)]
    labels = 1 - np.arange(60) % 2
    features, offsets = ngram_indicators(pa.array(texts))
    columns = np.unique(features, return_inverse=True)[1]
    indicators = np.zeros((len(texts), columns.max() + 1))
    indicators[np.repeat(np.arange(len(texts)), np.diff(offsets)), columns] = 1
    unit_vectors = indicators / np.linalg.norm(indicators, axis=1, keepdims=True)

    counts = np.eye(2)[labels].T @ indicators[:60]
    signs = 2 * labels - 1
    leave_one_out_ratios = [
        log_count_ratios((counts - np.eye(2)[:, [label]]).clip(0), 4.0)
        for label in labels
    ]
    signed_features = signs[:, None] * np.column_stack(
        [unit_vectors[:60] * leave_one_out_ratios, np.ones(60)]
    )
    gram_matrix = signed_features @ signed_features.T
    duals = np.zeros(60)
    for _ in range(20_000):
        duals = (duals - (gram_matrix @ duals - 1) / np.trace(gram_matrix)).clip(0, 0.3)
    *weights, bias = duals @ signed_features

    labels_df = local_frame(spark, list(enumerate(labels.tolist())), LABELS_SCHEMA)
    model = train_quality_model(
        create_documents_df(spark, list(enumerate(texts))), labels_df
    )
    expected = unit_vectors[60:] * log_count_ratios(counts, 4.0) @ weights + bias
    assert model.margins(pa.array(texts[60:])) == pytest.approx(expected, abs=0.1)


def test_log_count_ratios_use_relative_frequencies_and_are_zero_for_unseen_features():
    ratios = log_count_ratios(np.array([[80.0, 19, 0], [100, 899, 0]]), 1e-9)
    assert ratios == pytest.approx([np.log(0.1 / 0.8), np.log(0.899 / 0.19), 0])


@pytest.mark.parametrize("sample_features", [16_000_000, 30_000])
def test_drops_only_low_quality_held_out_documents(spark, sample_features):
    docs_df = create_documents_df(
        spark, [(n, generate_synthetic_text(n)) for n in range(500)]
    )
    labels_df = local_frame(spark, [(n, 1 - n % 2) for n in range(300)], LABELS_SCHEMA)
    model = train_quality_model(docs_df, labels_df, sample_features=sample_features)
    filtered_df = drop_low_quality(docs_df.where("doc_id >= 300"), model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in collect_and_validate(filtered_df)) == list(
        range(300, 500, 2)
    )

    retrained_model = train_quality_model(
        docs_df.repartition(5), labels_df, sample_features=sample_features
    )
    assert (retrained_model.weights == model.weights).all()


def test_handles_edge_case_documents_and_labels(spark):
    labels = [(9001, 0), (9005, 1), (9007, 1), (9007, 1), (9006, 0)]
    labels += [(None, 1), (9004, None), (1, 1)]
    docs_df = create_documents_df(spark, make_edge_case_rows())
    model = train_quality_model(docs_df, local_frame(spark, labels, LABELS_SCHEMA))
    actual = collect_and_validate(
        classify_quality(docs_df, model), make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert len({row.score for row in actual if not (row.text or "").strip()}) == 1
    assert classify_quality(docs_df.limit(0), model).collect() == []


def test_accepts_all_documents_when_no_labels_are_valid(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    model = train_quality_model(
        docs_df, local_frame(spark, [(9004, 0), (9004, 1), (9005, 7)], LABELS_SCHEMA)
    )
    actual = classify_quality(docs_df, model).collect()
    assert {(row.score, row.predicted) for row in actual} == {(0.5, 1)}


def test_report_is_accurate_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    labels = dict(read_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    report = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    held_out_predictions = {
        r.doc_id: r.predicted for r in report if r.held_out and r.doc_id in labels
    }
    assert not any(
        r.doc_id in held_out_predictions
        for r in read_quality_training_labels(spark, data_dir).collect()
    )
    accuracy = np.mean(
        [
            labels[doc_id] == predicted
            for doc_id, predicted in held_out_predictions.items()
        ]
    )
    assert accuracy > max(
        0.92, np.mean([labels[doc_id] for doc_id in held_out_predictions]) + 0.05
    )
