import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from starsift.llm import attention, language_model, queries, word_counts
from starsift.llm.attention import CONTEXT_LENGTH, PAD_ID, AttentionNetwork
from starsift.llm.language_model import STRIDE, build_vocabulary, log10_probabilities
from tests import plain
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, generate_text

VOCABULARY = build_vocabulary(np.arange(120.0))


@pytest.fixture(scope="module")
def weights():
    rng = np.random.default_rng(0)
    initial = attention.init_weights(
        VOCABULARY.inputs.max() + 1, VOCABULARY.class_shares, 0
    )
    return {
        name: values + rng.normal(0, 0.2, values.shape)
        for name, values in initial.items()
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    windows = rng.integers(1, 100, (3, CONTEXT_LENGTH))
    windows[0, 20:] = PAD_ID
    targets = rng.integers(0, len(VOCABULARY.class_shares), windows.shape)

    def loss(perturbed):
        log_probs = AttentionNetwork(weights | perturbed).log10_chances(
            windows, targets
        )
        return -math.log(10) * log_probs[windows != PAD_ID].mean()

    for name, gradient in attention.compute_gradients(
        weights, windows, targets
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == approx(np.vdot(gradient, step), rel=1e-4, abs=0), name


def test_attention_masks_future_tokens_and_padding(weights):
    window = np.r_[[PAD_ID] * 5, 1 : CONTEXT_LENGTH - 4][None]
    modified_window = np.where(np.arange(CONTEXT_LENGTH) > 20, 77, window)
    modified_weights = weights | {
        "embedding": np.r_[np.ones((1, 16)), weights["embedding"][1:]]
    }
    targets = np.zeros_like(window)
    before = AttentionNetwork(weights).log10_chances(window, targets)[0]
    after = AttentionNetwork(modified_weights).log10_chances(modified_window, targets)[
        0
    ]
    assert after[5:21] == approx(before[5:21])
    assert after[21] != approx(before[21])


def test_next_token_probabilities_sum_to_one(weights):
    windows = np.tile(np.arange(1, CONTEXT_LENGTH + 1), (VOCABULARY.end + 1, 1))
    class_log_probs = AttentionNetwork(weights).log10_chances(
        windows, VOCABULARY.classes[:-1, None]
    )
    assert np.sum(10 ** (class_log_probs[:, 0] + VOCABULARY.log_shares[:-1])) == approx(
        1
    )


def test_overlapping_windows_score_each_token_once(weights):
    network = AttentionNetwork(weights)

    def reference_score(ids):
        tokens = [VOCABULARY.end, *ids, VOCABULARY.end]
        total = 0
        for pos, target in enumerate(tokens[1:]):
            context = VOCABULARY.inputs[
                tokens[max(0, pos // STRIDE - 1) * STRIDE : pos + 1]
            ]
            window = np.pad(context, (CONTEXT_LENGTH - len(context), 0))[None]
            class_log_prob = network.log10_chances(
                window, VOCABULARY.classes[[[target]]]
            )
            total += class_log_prob.item() + VOCABULARY.log_shares[target]
        return total

    lengths = [
        0,
        1,
        STRIDE - 2,
        STRIDE - 1,
        STRIDE,
        0,
        CONTEXT_LENGTH,
        2500,
        STRIDE - 1,
    ]
    texts = [np.random.default_rng(n).integers(0, VOCABULARY.end, n) for n in lengths]
    offsets = np.cumsum([0, *lengths])
    actual = log10_probabilities(np.concatenate(texts), offsets, VOCABULARY, network)
    assert actual == approx([reference_score(text) for text in texts])


def test_training_windows_use_each_token_as_target_once():
    lengths = [0, 1, CONTEXT_LENGTH - 2, CONTEXT_LENGTH - 1, CONTEXT_LENGTH, 0, 0, 2500]
    texts = [np.random.default_rng(n).integers(0, VOCABULARY.end, n) for n in lengths]
    inputs, targets = language_model.build_training_windows(
        np.concatenate(texts), np.cumsum([0, *lengths]), VOCABULARY
    )
    expected = []
    for text in texts:
        tokens = [VOCABULARY.end, *text, VOCABULARY.end]
        pairs = list(zip(VOCABULARY.inputs[tokens], VOCABULARY.classes[tokens[1:]]))
        expected += pairs + [(PAD_ID, 0)] * (-len(pairs) % CONTEXT_LENGTH)
    assert list(zip(inputs.ravel(), targets.ravel())) == expected


def test_each_observed_subword_trains_its_own_embedding():
    vocabulary = build_vocabulary(np.arange(50_000.0, 0, -1))
    assert len(set(vocabulary.inputs[:-1]) - {PAD_ID}) == 50_000
    ids = np.array([3, 5000, 49_990, 49_991])
    initial = attention.init_weights(
        vocabulary.inputs.max() + 1, vocabulary.class_shares, 0
    )
    optimizer = attention.Adam(initial, 0.01)
    for _ in range(2):
        optimizer.learn(
            *language_model.build_training_windows(ids, np.array([0, 4]), vocabulary)
        )
    is_updated = (optimizer.weights["embedding"] != initial["embedding"]).any(axis=1)
    assert list(np.flatnonzero(is_updated)) == list(
        vocabulary.inputs[[*ids, vocabulary.end]]
    )


def test_network_trains_on_every_token(spark):
    corpus_df = documents(
        spark,
        [
            None,
            "",
            generate_text("long", 50_000),
            *(generate_text(n, 40) for n in range(50)),
        ],
    )
    model = language_model.train(corpus_df)
    scores = language_model.score(corpus_df, model).collect()
    assert model.n_learned == sum(row.n_subwords for row in scores)


def test_attention_learns_non_adjacent_word_dependencies(spark, monkeypatch):
    monkeypatch.setattr(language_model, "WINDOWS_PER_TASK", 2000)
    phrases = np.array(["cat says meow", "dog says woof"])
    texts = map(" ".join, np.random.default_rng(2).choice(phrases, (6000, 21)))
    model = language_model.train(documents(spark, texts))
    eval_df = documents(
        spark, ["cat says meow dog says woof", "cat says woof dog says meow"]
    )
    correct, swapped = sorted(language_model.score(eval_df, model).collect())
    assert correct.base_score == approx(swapped.base_score)
    assert correct.score > swapped.score + 2


def test_word_counts_are_exact_whether_broadcast_or_joined(
    spark, odd_corpus, monkeypatch
):
    monkeypatch.setattr(word_counts, "MAX_FREQUENT_BYTES", 5000)
    rows = plain.read(odd_corpus, "documents")
    doc_tokens = {
        row["doc_id"]: [*(row["text"] or "").encode().lower().split(), None]
        for row in rows
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_tokens
    }
    counts = Counter(
        t
        for doc_id, tokens in doc_tokens.items()
        if not held_out[doc_id]
        for t in tokens
    )
    n_tokens = counts.total()
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            n_tokens,
            sum(
                math.log10((counts[token] + 1) / (n_tokens + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in doc_tokens.items()
    ]
    scores = queries.language_model_scores(spark, odd_corpus).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)
    assert np.median([row.perplexity for row in scores if row.held_out]) < 300


def test_untrained_model_scores_duplicate_rows_once(spark, repeated_rows):
    model = language_model.train(repeated_rows.limit(0))
    scores_df = language_model.score(repeated_rows, model).select(
        "doc_id", "n_known", "perplexity"
    )
    assert_same_rows(scores_df, [(1, 0, 50257.0), (2, 0, 50257.0)], tolerance=1e-4)


def test_scoring_skips_masked_exponentials_and_windows_between_texts(
    weights, monkeypatch
):
    network = AttentionNetwork(weights)
    batch_sizes = []
    forward = network.forward
    monkeypatch.setattr(
        network, "forward", lambda w, n: batch_sizes.append(len(w)) or forward(w, n)
    )
    with np.errstate(under="raise"):
        log10_probabilities(np.arange(30), np.arange(0, 31, 3), VOCABULARY, network)
    assert sum(batch_sizes) == 10
