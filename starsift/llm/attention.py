"""A one-layer causal self-attention network in NumPy that predicts the next subword's class.

Positions are encoded as a learned relative position bias, so a token is treated the same in every
window. With a single head, the query and key projections are fused into one matrix, as are the
value and output projections.
"""

from typing import NamedTuple

import numpy as np

CONTEXT_LENGTH = 32
EMBEDDING_DIM = 16
HIDDEN_DIM = 32

# Padding token for window positions outside the text. It is masked out of attention.
PAD_ID = 0
# Clip logits to prevent overflow in exp.
MAX_LOGIT = np.float32(60)
# Small enough for a forward pass to fit in the CPU cache.
FORWARD_BATCH_SIZE = 128

DECAY_START_STEP = 50
INITIAL_BATCH_SIZE = 64
MAX_BATCH_SIZE = 256

Weights = dict[str, np.ndarray]

_RELATIVE_POSITIONS = np.arange(CONTEXT_LENGTH)[:, None] - np.arange(CONTEXT_LENGTH)
_CAUSAL_MASK = _RELATIVE_POSITIONS >= 0


class Activations(NamedTuple):
    """Forward pass activations. Both softmaxes are stored unnormalised, with their denominators."""

    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    attention_total: np.ndarray
    attended: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    odds_total: np.ndarray


def init_weights(vocab_size: int, class_priors: np.ndarray, seed: int) -> Weights:
    """Initialise random weights that predict the class priors regardless of context."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (vocab_size, EMBEDDING_DIM)),
        "query": rng.normal(0, 1 / EMBEDDING_DIM, (EMBEDDING_DIM, EMBEDDING_DIM)),
        "distance_bias": -np.log1p(np.arange(CONTEXT_LENGTH)),
        "direct": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, HIDDEN_DIM)),
        "value": rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, HIDDEN_DIM)),
        "hidden_bias": np.full(HIDDEN_DIM, 0.1),
        "output": np.zeros((HIDDEN_DIM, len(class_priors))),
        "output_bias": np.log(class_priors),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _exponentiate(logits: np.ndarray, where: np.ndarray | bool = True) -> np.ndarray:
    if logits.max() > MAX_LOGIT:
        np.minimum(logits, MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits, where=where)


def _sum_rows_by_group(
    rows: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows by group, viewing them as complex numbers to process two columns at a time."""
    pairs = rows.view(np.result_type(rows, np.complex64))
    sums = np.zeros((pairs.shape[1], n_groups), pairs.dtype)
    for column_sums, column in zip(sums, pairs.T):
        np.add.at(column_sums, group_ids, column)
    return sums.T.copy().view(rows.dtype)


def _as_row_view(matrix: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so indexing copies each row as a single block."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel()


class AttentionNetwork:
    """Runs forward passes, with per-token projections precomputed as lookup tables."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._queries = weights["embedding"] @ weights["query"]
        self._direct = weights["embedding"] @ weights["direct"] + weights["hidden_bias"]
        self._nearness = (
            np.exp(weights["distance_bias"])[_RELATIVE_POSITIONS] * _CAUSAL_MASK
        )
        self._ones = np.ones((CONTEXT_LENGTH, 1), self._nearness.dtype)
        self.prior_odds = np.exp(weights["output_bias"])

    def forward(
        self, windows: np.ndarray, n_queries: int = CONTEXT_LENGTH
    ) -> Activations:
        """Predict the next class for each of the last ``n_queries`` tokens of every window.

        Class probabilities are given by ``odds * prior_odds / odds_total``.
        """
        query_ids = windows[:, -n_queries:]
        keys = self._weights["embedding"].take(windows, axis=0)
        queries = self._queries.take(query_ids, axis=0)

        # Mask by multiplying, as exp is slow on underflow. Full windows need only the causal half.
        exp_mask = _CAUSAL_MASK if n_queries == CONTEXT_LENGTH else True
        attention = _exponentiate(queries @ keys.transpose(0, 2, 1), exp_mask)
        attention *= self._nearness[-n_queries:]
        if len(padded_rows := np.flatnonzero(windows[:, 0] == PAD_ID)):
            attention[padded_rows] *= (windows[padded_rows, None] != PAD_ID) | (
                _RELATIVE_POSITIONS[-n_queries:] == 0
            )
        attention_total = attention.reshape(-1, CONTEXT_LENGTH) @ self._ones
        attended = (attention @ keys).reshape(-1, EMBEDDING_DIM)
        attended /= attention_total

        hidden = attended @ self._weights["value"]
        hidden += self._direct.take(query_ids.ravel(), axis=0)
        np.maximum(hidden, np.zeros_like(hidden), out=hidden)
        odds = _exponentiate(hidden @ self._weights["output"])
        odds_total = odds @ self.prior_odds
        return Activations(
            keys,
            queries,
            attention,
            attention_total,
            attended,
            hidden,
            odds,
            odds_total,
        )

    def log10_chances(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log10 probabilities of the target classes for each window's last tokens."""
        probs = self.prior_odds.take(targets)
        n_classes = len(self.prior_odds)
        row_offsets = np.arange(targets[:FORWARD_BATCH_SIZE].size) * n_classes
        for start in range(0, len(windows), FORWARD_BATCH_SIZE):
            batch = slice(start, start + FORWARD_BATCH_SIZE)
            activations = self.forward(windows[batch], targets.shape[1])
            batch_targets = targets[batch]
            target_odds = activations.odds.take(
                row_offsets[: batch_targets.size] + batch_targets.ravel()
            )
            probs[batch] *= (target_odds / activations.odds_total).reshape(
                batch_targets.shape
            )
        return np.log10(np.maximum(probs, np.finfo(probs.dtype).tiny))


def compute_gradients(
    weights: Weights, windows: np.ndarray, targets: np.ndarray
) -> Weights:
    """Compute gradients of the mean cross-entropy, in nats, over all non-padding tokens.

    Neither softmax is explicitly normalised: the division is applied to the smaller side of a
    matrix product instead.
    """
    network = AttentionNetwork(weights)
    activations = network.forward(windows)
    prior = network.prior_odds
    targets = targets.ravel()
    loss_mask = (windows != PAD_ID).ravel().astype(prior.dtype)
    loss_weights = loss_mask / loss_mask.sum()
    # The gradient with respect to the logits is d_odds * prior.
    d_odds = activations.odds
    d_odds *= (loss_weights / activations.odds_total)[:, None]
    d_odds.ravel()[np.arange(0, d_odds.size, len(prior)) + targets] -= (
        loss_weights / prior[targets]
    )
    d_hidden = d_odds @ (weights["output"] * prior).T
    d_hidden *= activations.hidden > 0

    d_attended = d_hidden @ weights["value"].T
    d_attended /= activations.attention_total
    weighted_mean = np.einsum("tw,tw->t", d_attended, activations.attended)
    d_attended = d_attended.reshape(activations.keys.shape)
    d_scores = d_attended @ activations.keys.transpose(0, 2, 1)
    d_scores -= weighted_mean.reshape(-1, CONTEXT_LENGTH, 1)
    d_scores *= activations.attention
    d_queries = (d_scores @ activations.keys).reshape(-1, EMBEDDING_DIM)
    d_keys = activations.attention.transpose(0, 2, 1) @ d_attended
    d_keys += d_scores.transpose(0, 2, 1) @ activations.queries

    # Sum gradients by token id first, so each projection is applied once per distinct token.
    embedding = weights["embedding"]
    d_embedding, d_queries, d_direct = (
        _sum_rows_by_group(token_grads, windows.ravel(), len(embedding))
        for token_grads in (d_keys.reshape(-1, EMBEDDING_DIM), d_queries, d_hidden)
    )
    d_embedding += d_queries @ weights["query"].T
    d_embedding += d_direct @ weights["direct"].T
    return {
        "embedding": d_embedding,
        "query": embedding.T @ d_queries,
        "distance_bias": np.bincount(
            _RELATIVE_POSITIONS[_CAUSAL_MASK], d_scores.sum(axis=0)[_CAUSAL_MASK]
        ),
        "direct": embedding.T @ d_direct,
        "value": activations.attended.T @ d_hidden,
        "hidden_bias": loss_mask @ d_hidden,
        "output": (d_odds.T @ activations.hidden).T * prior,
        "output_bias": (loss_mask @ d_odds) * prior,
    }


class Adam:
    """The Adam optimiser, operating on its own copy of the weights.

    After ``DECAY_START_STEP``, the batch size grows and the learning rate decays. This keeps
    replicas trained in parallel close enough to be averaged, even over long runs. Embedding updates
    are sparse: each step updates only the tokens in its batch.
    """

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._rate = rate
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def learn(self, windows: np.ndarray, targets: np.ndarray) -> None:
        """Train for one pass over the windows, in mini-batches."""
        while len(windows):
            batch_size = min(
                INITIAL_BATCH_SIZE * (1 + self._steps // DECAY_START_STEP),
                MAX_BATCH_SIZE,
            )
            self._step(
                windows[:batch_size].astype(np.intp),
                targets[:batch_size].astype(np.intp),
            )
            windows = windows[batch_size:]
            targets = targets[batch_size:]

    def _step(self, windows: np.ndarray, targets: np.ndarray) -> None:
        self._steps += 1
        rate = self._rate * min(1, DECAY_START_STEP / self._steps) ** 0.5
        rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        is_used = np.zeros(len(self.weights["embedding"]), np.bool_)
        # Always include the padding token so that it keeps its id after remapping.
        is_used[windows] = is_used[PAD_ID] = True
        used_ids = np.flatnonzero(is_used)
        local_ids = np.empty(len(is_used), np.intp)
        local_ids[used_ids] = np.arange(len(used_ids))
        states = self.weights, self._means, self._squares
        batch_states = [
            state | {"embedding": state["embedding"].take(used_ids, axis=0)}
            for state in states
        ]
        weights, first_moments, second_moments = batch_states
        for name, gradient in compute_gradients(
            weights, local_ids.take(windows), targets
        ).items():
            first_moment = first_moments[name]
            second_moment = second_moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights[name] -= rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        for state, batch_state in zip(states, batch_states):
            _as_row_view(state["embedding"]).put(
                used_ids, _as_row_view(batch_state["embedding"])
            )
