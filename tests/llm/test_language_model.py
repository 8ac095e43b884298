import math
from collections import Counter

import numpy as np
import pytest

from hopboard.llm import gru, language_model
from hopboard.llm.language_model import score, train
from hopboard.llm.queries import language_model_scores
from tests.expected import collect_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    edge_case_rows,
    random_text,
    spaced_words,
)


@pytest.fixture
def parameters():
    return np.random.default_rng(1).normal(
        0, 0.4, len(gru.init_parameters(np.ones(1), 1))
    )


def test_gradients_match_finite_differences(parameters):
    rng = np.random.default_rng(2)
    inputs = rng.choice([1, 70, gru.RARE_TOKEN, gru.START_TOKEN], (6, 3))
    targets = rng.choice([1, 2, 70, gru.RARE_TOKEN], (6, 3))
    state = rng.normal(size=(gru.HIDDEN_SIZE, 3))
    gradient = gru.compute_window_gradient(parameters, inputs, targets, state)[1]
    for name in gru.Weights._fields:
        direction = np.zeros_like(parameters)
        matrix = getattr(gru.Weights.over(direction), name)
        matrix[:] = rng.normal(0, 1e-6, matrix.shape)
        perturbed = parameters + direction, parameters - direction
        loss_plus, loss_minus = (
            gru.compute_window_gradient(vector, inputs, targets, state)[0]
            for vector in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


def test_vectorized_exp_is_accurate_to_single_precision():
    values = np.linspace(-60, 80, 100_001, dtype=np.float32)
    errors = gru.exp_in_place(values.copy()) / np.exp(values.astype(float)) - 1
    assert (np.abs(errors) < 1e-6 + 1e-7 * np.abs(values)).all()
    assert gru.exp_in_place(np.array([0, -1e30], np.float32)).tolist() == [1, 2.0**-100]


@pytest.mark.parametrize(
    "tokens",
    [
        [1, 2, 70, gru.RARE_TOKEN - 1, gru.RARE_TOKEN],
        [gru.RARE_TOKEN],
        [5],
        [gru.CLASS_SIZE],
    ],
)
def test_single_and_double_precision_agree(parameters, tokens):
    rng = np.random.default_rng(4)
    (inputs, targets), state = rng.choice(tokens, (2, 32, 40)), rng.normal(
        size=(gru.HIDDEN_SIZE, 40)
    )
    result_fp64 = gru.compute_window_gradient(parameters, inputs, targets, state)
    result_fp32 = gru.compute_window_gradient(
        parameters.astype(np.float32), inputs, targets, state.astype(np.float32)
    )
    assert result_fp32[0] == pytest.approx(result_fp64[0], rel=1e-5)
    assert np.linalg.norm(result_fp32[1] - result_fp64[1]) < 1e-3 * np.linalg.norm(
        result_fp64[1]
    )


def test_factored_softmax_sums_to_one(parameters):
    tokens = np.arange(gru.RARE_TOKEN + 1)
    assert np.exp(
        gru.log_likelihoods(parameters, tokens, np.ones_like(tokens))
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_texts(
    parameters, monkeypatch
):
    monkeypatch.setattr(gru, "TOKENS_SCORED_AT_ONCE", 7)
    texts = [
        np.random.default_rng(length).integers(gru.RARE_TOKEN + 1, size=length)
        for length in (3, 200, 1, 45)
    ]
    initial_state = np.zeros((gru.HIDDEN_SIZE, 1))
    expected_losses = [
        gru.compute_window_gradient(
            parameters,
            np.r_[gru.START_TOKEN, t[:-1]][:, None],
            t[:, None],
            initial_state,
        )[0]
        for t in texts
    ]
    lengths = np.array([len(text) for text in texts])
    assert -gru.log_likelihoods(
        parameters, np.concatenate(texts), lengths
    ) == pytest.approx(expected_losses)


def test_rare_word_counts_are_exact_and_untrained_model_matches_unigram_baseline(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(language_model, "TALLY_ENTRIES", 100)
    training_rows = [
        (n, random_text(n, 40, vocabulary=10 + 9 * n)) for n in range(30)
    ] + edge_case_rows(5000)
    rows = [*training_rows, (50, "W1 unseen unseen w2")]
    tokens = {text: [*spaced_words(ascii_lower(text)), None] for _, text in rows}
    counts = Counter(token for _, text in training_rows for token in tokens[text])
    model = train(
        make_documents_df(spark, training_rows), averagings=0, common_words=20
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert 0 < len(model.common.hashes) <= 20

    def build_expected_row(doc_id, text):
        base_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens[text]
        )
        return (
            doc_id,
            len(tokens[text]),
            sum(token in counts for token in tokens[text]),
            base_score,
            base_score,
        )

    actual, expected = collect_rows(score(make_documents_df(spark, rows), model)), [
        build_expected_row(*row) for row in rows
    ]
    actual, expected = (
        sorted(result, key=lambda row: (str(row[0]), row[3]))
        for result in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-6) for row in expected
    ]


def test_model_learns_dependency_two_tokens_back(spark):
    rng = np.random.default_rng(3)
    rows = [
        (n, " ".join(rng.choice(["open x shut", "up x down"], 10))) for n in range(900)
    ]
    model = train(make_documents_df(spark, rows).coalesce(1))
    eval_docs = make_documents_df(
        spark, [(1, "open x shut up x down " * 5), (2, "open x down up x shut " * 5)]
    )
    (_, valid_baseline, valid_score), (_, swapped_baseline, swapped_score) = sorted(
        collect_rows(score(eval_docs, model), "doc_id", "base_score", "score")
    )
    assert valid_baseline == pytest.approx(swapped_baseline)
    assert valid_score > max(valid_baseline, swapped_score) + 5


def test_handles_empty_input(spark):
    model = train(make_documents_df(spark, []))
    assert collect_rows(score(make_documents_df(spark, [(1, "a b")]), model)) == [
        pytest.approx((1, 3, 0, 0, 0))
    ]
    assert score(make_documents_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, larger_sample_dir
):
    scores = collect_rows(
        language_model_scores(spark, larger_sample_dir).filter("held_out"),
        "base_score",
        "score",
    )
    assert (
        sum(base_score < model_score < 0 for base_score, model_score in scores)
        >= 0.85 * len(scores)
        > 100
    )
