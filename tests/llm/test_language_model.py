import math
import tracemalloc
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from aislewise.llm.arrays import lengths_to_offsets
from aislewise.llm.attention import Adam, Architecture, AttentionModel
from aislewise.llm.attention_layer import AttentionLayer
from aislewise.llm.frames import left_join_results, document_key
from aislewise.llm.language_model import (
    EncodedCorpus,
    score_documents,
    train_language_model,
)
from aislewise.llm.queries import language_model_scores
from aislewise.llm.tokenization import load_codec
from aislewise.llm.word_scores import count_words, unigram_scores
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

TINY_ARCHITECTURE = Architecture(
    width=4, window=6, classes=4, embeddings=8, contexts=5, batch_tokens=12
)


@pytest.fixture(params=["frequency classes", "context classes"])
def model(request):
    pair_counts = np.random.default_rng(1).integers(6, size=40) ** 3.0
    pair_counts *= request.param == "context classes"
    untrained = AttentionModel.untrained(
        np.arange(11.0), TINY_ARCHITECTURE, pairs=pair_counts
    )
    parameters = np.random.default_rng(0).normal(0, 0.7, len(untrained.parameters))
    return replace(untrained, parameters=parameters)


def flatten_with_offsets(*texts):
    return np.array(sum(map(list, texts), []), np.int64), lengths_to_offsets(
        list(map(len, texts))
    )


def score_tokens_sequentially(model, token_ids):
    weights = model.weights
    stride = model.shape.stride
    boundary_token = len(model.slot_of) - 1
    inputs = [boundary_token, *token_ids]
    log_probs = []
    for pos, target in enumerate([*token_ids, boundary_token]):
        window_start = max(0, (pos // stride - 1) * stride)
        embeddings = weights.embedding[model.slot_of[inputs[window_start : pos + 1]]]
        bias = weights.distance_bias[pos - np.arange(window_start, pos + 1)]
        attention = np.exp(embeddings @ (embeddings[-1] @ weights.query_key) + bias)
        context = attention @ embeddings / attention.sum()
        logits = embeddings[-1] @ weights.direct_output + context @ weights.value_output
        exp_logits = np.exp(logits + weights.class_bias)
        context_id = model.slot_of[inputs[pos]] % model.shape.contexts
        log_lift = model.log_lift[context_id, model.slot_of[target]]
        class_log_prob = np.log(exp_logits[model.class_of[target]] / exp_logits.sum())
        log_probs.append(class_log_prob + model.log_share_of[target] + log_lift)
    return log_probs


def test_overlapping_windows_score_each_token_once_within_document_boundaries(model):
    texts = [
        np.random.default_rng(n).integers(10, size=n).tolist()
        for n in (0, 1, 2, 3, 40, 0, 6)
    ]
    expected = [score_tokens_sequentially(model, text) for text in texts]
    assert model.token_log_probabilities(
        *flatten_with_offsets(*texts)
    ) == pytest.approx(sum(expected, []))
    totals = [sum(log_probs) / math.log(10) for log_probs in expected]
    assert model.log10_probabilities(*flatten_with_offsets(*texts)) == pytest.approx(
        totals
    )


def test_next_token_probabilities_sum_to_one_regardless_of_later_tokens(model):
    prefix = [3, 1, 4, 1, 5, 9, 2]
    suffixes = [[], *([token, 7, token] for token in range(10))]
    log_probs = [
        model.token_log_probabilities(*flatten_with_offsets(prefix + suffix))[
            len(prefix)
        ]
        for suffix in suffixes
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    texts = flatten_with_offsets(
        [1, 2, 3, 4, 5, 6, 7, 8, 9, 0, 1, 2, 3, 5], [], [9, 9, 4, 2]
    )

    def loss(delta):
        perturbed = replace(model, parameters=model.parameters + delta)
        return -perturbed.token_log_probabilities(*texts).sum()

    deltas = 1e-6 * np.eye(len(model.parameters))
    expected = [(loss(delta) - loss(-delta)) / 2e-6 for delta in deltas]
    assert sum(map(model.gradient, model.batches(*texts))) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("width", [3, 4])
@pytest.mark.parametrize("tile_tokens", [1, 24, 2048])
def test_scores_and_gradients_are_independent_of_tile_size(
    monkeypatch, width, tile_tokens
):
    monkeypatch.setattr("aislewise.llm.attention_layer._TILE_TOKENS", tile_tokens)
    rng = np.random.default_rng(width)
    untrained = AttentionModel.untrained(
        np.arange(11.0), replace(TINY_ARCHITECTURE, width=width, batch_tokens=45)
    )
    model = replace(untrained, parameters=rng.normal(0, 0.7, len(untrained.parameters)))
    texts = [rng.integers(10, size=n).tolist() for n in (5, 0, 11, 40, 0, 7)]

    def compute_reference_log_probs(delta):
        perturbed = replace(model, parameters=model.parameters + delta)
        return sum((score_tokens_sequentially(perturbed, text) for text in texts), [])

    assert model.token_log_probabilities(
        *flatten_with_offsets(*texts)
    ) == pytest.approx(compute_reference_log_probs(0))
    layer = AttentionLayer(model.weights, training=True)
    gradient = sum(
        model.gradient(batch, layer)
        for batch in model.batches(*flatten_with_offsets(*texts))
    )
    for direction in rng.normal(size=(5, len(gradient))):
        slope = (
            sum(compute_reference_log_probs(-1e-6 * direction))
            - sum(compute_reference_log_probs(1e-6 * direction))
        ) / 2e-6
        assert gradient @ direction == pytest.approx(slope, abs=1e-6)


def test_optimizer_matches_reference_adam_updates(model):
    texts = flatten_with_offsets(np.arange(60) % 7)
    optimizer = Adam(model, 0.02)
    optimizer.learn(*texts)
    first_moment = second_moment = 0
    for step, batch in enumerate(model.batches(*texts), 1):
        gradient = model.gradient(batch)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = 0.02 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        model = replace(
            model,
            parameters=model.parameters
            - step_size * first_moment / (second_moment**0.5 + 1e-3),
        )
    assert optimizer.model.parameters == pytest.approx(model.parameters)


def test_training_allocates_buffers_only_once():
    texts = flatten_with_offsets(np.random.default_rng(0).integers(99, size=10_000))
    optimizer = Adam(AttentionModel.untrained(np.ones(100), Architecture()), 0.02)
    optimizer.learn(*texts)
    tracemalloc.start()
    try:
        optimizer.learn(*texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1 << 20


def test_attention_learns_dependency_on_non_adjacent_token():
    keys = np.random.default_rng(1).integers(4, size=3000).tolist()
    texts = flatten_with_offsets(*[[key, 4, 4, 4, 5 + key] for key in keys])
    counts = np.append(np.bincount(texts[0]), len(keys))
    architecture = Architecture(
        width=8, window=8, classes=64, embeddings=16, batch_tokens=64
    )
    optimizer = Adam(AttentionModel.untrained(counts, architecture), 0.03)
    optimizer.learn(*texts)
    matched_log_prob, mismatched_log_prob = (
        optimizer.model.token_log_probabilities(
            *flatten_with_offsets([key, 4, 4, 4, 7])
        )[4]
        for key in (2, 0)
    )
    assert matched_log_prob - mismatched_log_prob > math.log(10)


def test_pairs_are_counted_within_documents_including_boundary_tokens(model):
    texts = [[], [3, 1, 4, 1, 4], [], [], [9]]
    expected = np.zeros(model.log_lift.shape)
    for text in texts:
        for prev_slot, slot in zip(
            model.slot_of[[10, *text]], model.slot_of[[*text, 10]]
        ):
            expected[prev_slot % TINY_ARCHITECTURE.contexts, slot] += 1
    assert (
        model.count_pairs(*flatten_with_offsets(*texts)).tolist()
        == expected.ravel().tolist()
    )


def test_tokens_with_same_contexts_share_a_class():
    # Even and odd tokens alternate and are equally frequent.
    tokens = 2 * np.random.default_rng(2).integers(5, size=4000) + np.arange(4000) % 2
    counts = np.append(np.bincount(tokens), 1)
    architecture = Architecture(classes=2, embeddings=16, contexts=16)
    pair_counts = AttentionModel.untrained(counts, architecture).count_pairs(
        *flatten_with_offsets(tokens)
    )
    classes = AttentionModel.untrained(counts, architecture, pairs=pair_counts).class_of
    assert classes[:10].tolist() in ([0, 1] * 5, [1, 0] * 5)


def compute_expected_unigram_scores(texts, train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            pytest.approx(
                math.fsum(
                    math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens
                ),
                abs=1e-6,
            ),
        )
        for tokens in map(tokenize, texts)
    ]


def extract_unigram_columns(rows):
    return [
        (row.n_tokens, row.n_known, row.train_tokens, row.base_score) for row in rows
    ]


@pytest.mark.parametrize("frequent_words", [0, 300, 500_000])
def test_unigram_scores_are_exact_for_any_broadcast_vocabulary_size(
    spark, frequent_words
):
    rows = [
        *make_edge_case_rows(),
        (1, generate_random_text(1, 3000)),
        (2, "ONE été " + "x" * 30_000),
        (2, None),
    ]
    docs_df = create_documents_df(spark, rows)
    scores_df = unigram_scores(
        docs_df, docs_df.where("doc_id < 9005"), frequent_words=frequent_words
    )
    actual = collect_and_validate(
        left_join_results(docs_df, scores_df, document_key()), rows
    )
    train_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id < 9005
    ]
    assert extract_unigram_columns(actual) == compute_expected_unigram_scores(
        [row.text for row in actual], train_texts
    )


def test_word_counts_are_exact_when_a_task_fills_multiple_tables(spark, monkeypatch):
    monkeypatch.setattr("aislewise.llm.word_scores._LOOKUP_BYTES", 500)
    monkeypatch.setattr("aislewise.llm.word_table._FULL_BYTES", 4000)
    texts = [
        "",
        *(f"{generate_random_text(n % 25, 60)} {'long' * n}" for n in range(60)),
        " ",
    ]
    expected = Counter(word for text in texts for word in [*text.encode().split(), b""])
    actual = count_words(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_edge_case_scores_are_finite_and_empty_corpus_yields_uniform_model(spark):
    corpus = EncodedCorpus.of(
        create_documents_df(spark, make_edge_case_rows()), load_codec()
    )
    actual = collect_and_validate(
        score_documents(corpus, train_language_model(corpus)), make_edge_case_rows()
    )
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in actual)
    assert len({round(row.score, 5) for row in actual if not row.n_tokens}) == 1

    empty_corpus = corpus.where("false")
    uniform_model = train_language_model(empty_corpus, phases=1)
    assert score_documents(empty_corpus, uniform_model).collect() == []
    for row in score_documents(corpus, uniform_model).collect():
        assert row.perplexity == pytest.approx(load_codec().size + 1, rel=1e-4)


def test_unigram_scores_handle_empty_training_set_or_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    assert extract_unigram_columns(
        unigram_scores(docs_df, docs_df.limit(0)).collect()
    ) == [(3, 0, 0, 0)]
    assert unigram_scores(docs_df.limit(0), docs_df).collect() == []


def test_report_score_equals_sum_of_token_log_probabilities(
    spark, tmp_path, monkeypatch
):
    texts = dict(
        enumerate(
            [
                None,
                "",
                "été\t ONE",
                *(generate_random_text(n, 40 * n) for n in range(1, 25)),
            ]
        )
    )
    create_documents_df(spark, list(texts.items())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    captured = []

    def train_and_capture(corpus):
        captured[:] = train_language_model(corpus), {
            row.doc_id for row in corpus.rows.collect()
        }
        return captured[0]

    monkeypatch.setattr("aislewise.llm.queries.train_language_model", train_and_capture)
    report = language_model_scores(spark, str(tmp_path)).collect()
    model, train_ids = captured
    assert len(report) == len(texts) > len(train_ids)
    assert train_ids == {row.doc_id for row in report if not row.held_out}
    for row in report:
        token_ids, _ = load_codec().encode(pa.array([texts[row.doc_id] or ""]))
        expected = math.fsum(
            score_tokens_sequentially(model, token_ids.tolist())
        ) / math.log(10)
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_report_matches_reference_and_training_improves_held_out_scores(spark):
    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    report = language_model_scores(spark, get_sample_dir("sf0.01")).collect()
    assert (
        len(report) == len(texts)
        and {row.doc_id for row in report if row.held_out} == held_out_ids
    )
    assert extract_unigram_columns(report) == compute_expected_unigram_scores(
        [texts[r.doc_id] for r in report], train_texts
    )

    codec = load_codec()
    train_encoded = codec.encode(pa.array(train_texts))
    held_out_encoded = codec.encode(pa.array([texts[n] for n in held_out_ids]))
    counts = np.append(
        np.bincount(train_encoded[0], minlength=codec.size), len(train_texts)
    )
    unigram = AttentionModel.untrained(counts, Architecture())
    untrained = AttentionModel.untrained(
        counts, Architecture(), pairs=unigram.count_pairs(*train_encoded)
    )
    score = sum(row.score for row in report if row.held_out)
    assert score > 0.72 * unigram.log10_probabilities(*held_out_encoded).sum()
    assert score > 0.8 * untrained.log10_probabilities(*held_out_encoded).sum()
