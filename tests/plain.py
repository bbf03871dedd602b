"""Brute-force reference implementations in Python and NumPy, used to verify the library."""

import hashlib
import math
import re
import string
from collections import Counter
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from tests.plain_stemmer import stem

N_SLOTS = 262_144


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def number(text: str | None) -> float | None:
    if not text or not set(text.strip(" ")) <= set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def clean(text: str | None) -> str | None:
    chars = (
        c
        for c in text or ""
        if c.isascii() and (c == "`" or c not in string.punctuation)
    )
    return "".join(chars).lower() if text else None


def draw(salt: str, key: str) -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


@cache
def slot(term: str) -> int:
    """Return the term's hash bucket: MurmurHash3 (x86, 32-bit, seed 42) modulo ``N_SLOTS``."""

    def rotate_left(word: int, bits: int) -> int:
        word %= 2**32
        return (word << bits | word >> (32 - bits)) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state % N_SLOTS


def split_line(line: str) -> list[str]:
    """Split a TSV export line into fields with a sequential, quote-aware scan."""
    fields = []
    while True:
        quote_end = line.find('"', 1) if line.startswith('"') else 0
        if quote_end < 0:
            return [*fields, line[1:]]
        end = line.find("\t", quote_end)
        field = line if end < 0 else line[:end]
        fields.append(
            field[1:-1] if quote_end and quote_end == len(field) - 1 else field
        )
        if end < 0:
            return fields
        line = line[end + 1 :]


def brute_force_auc(labels, scores) -> float | None:
    """Compute ROC AUC as the fraction of all positive-negative pairs ranked correctly."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    differences = np.subtract.outer(scores[labels], scores[~labels])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


@dataclass
class Document:
    row: dict
    rating: float | None
    tokens: list[str]

    @property
    def label(self) -> bool:
        return self.rating > 3

    @property
    def is_training(self) -> bool:
        return draw("split42", self.row["review_id"]) < 0.7

    @property
    def fold(self) -> int:
        return int(3 * draw("fold42", self.row["review_id"]))

    @cached_property
    def slots(self) -> Counter:
        return Counter(slot(stem(token)) for token in self.tokens)

    @cached_property
    def values(self) -> dict:
        body = clean(self.row["review_body"])
        return {
            "category": self.row["product_category"],
            "verified": self.row["verified_purchase"],
            "votes": self.row["helpful_votes"],
            "words": None if body is None else body.count(" ") + 1,
        }


def documents(data_dir: str, table: str = "reviews") -> list[Document]:
    """Load and tokenize the rows that have a non-null review body."""
    stop_words = {
        row["word"].lower()
        for row in read(data_dir, "stop_words")
        if row["word"].isascii()
    }
    return [
        Document(
            row,
            number(row["star_rating"]),
            [
                t
                for t in re.findall("[a-z0-9]+", clean(row["review_body"]) or "")
                if t not in stop_words
            ],
        )
        for row in read(data_dir, table)
        if row["review_body"] is not None
    ]


def usable(data_dir: str) -> list[Document]:
    return [
        d for d in documents(data_dir) if d.rating is not None and d.row["review_date"]
    ]


class Encoder:
    """Feature encoder with four one-hot blocks and a TF-IDF block, fitted on given documents."""

    def __init__(self, train_docs: list[Document]) -> None:
        self.positions, self.spans, start = {}, {}, 0
        for block in ("category", "verified", "votes", "words"):
            counts = Counter(
                d.values[block] for d in train_docs if d.values[block] is not None
            )
            if block in ("votes", "words"):
                levels = range(max(counts, default=0))
            else:
                levels = [
                    value for _, value in sorted((-n, v) for v, n in counts.items())
                ][:-1]
            self.spans[block] = range(start, start + len(levels))
            self.positions[block] = dict(zip(levels, self.spans[block]))
            start += len(levels)
        self.spans["text"] = range(start, start + N_SLOTS)
        self.n_features = start + N_SLOTS
        doc_freqs = Counter(s for d in train_docs for s in d.slots)
        self.idf = {
            s: math.log((len(train_docs) + 1) / (n + 1)) for s, n in doc_freqs.items()
        }

    def vector(self, document: Document) -> dict[int, float]:
        one_hot_indices = [
            self.positions[block].get(value) for block, value in document.values.items()
        ]
        tfidf = {
            self.spans["text"][s]: n * self.idf.get(s, 0)
            for s, n in document.slots.items()
        }
        return dict.fromkeys(set(one_hot_indices) - {None}, 1.0) | tfidf


def _to_dense_matrix(vectors: list[dict], features: list[int]) -> np.ndarray:
    column_index = {feature: j for j, feature in enumerate(features)}
    matrix = np.zeros((len(vectors), len(features)))
    for i, vector in enumerate(vectors):
        for feature in vector.keys() & column_index.keys():
            matrix[i, column_index[feature]] = vector[feature]
    return matrix


def _margins_to_probabilities(margins: np.ndarray) -> np.ndarray:
    if margins.shape[1] == 1:
        return 1 / (1 + np.exp(-margins))
    return np.exp(margins) / np.exp(margins).sum(axis=1, keepdims=True)


class ReferenceLogisticModel:
    """Regularized logistic regression, fitted by accelerated proximal gradient descent.

    ``targets`` holds a 0/1 label per row, or a one-hot vector per row for multiclass models.
    """

    def __init__(
        self, vectors: list[dict], targets, reg: float = 0.2, l1_ratio: float = 0
    ) -> None:
        all_features = sorted(set().union(*vectors))
        has_variance = np.ptp(_to_dense_matrix(vectors, all_features), axis=0) > 0
        self.features = [
            feature for feature, keep in zip(all_features, has_variance) if keep
        ]
        self._x = _to_dense_matrix(vectors, self.features)
        self._y = np.asarray(targets, float).reshape(len(vectors), -1)
        self._l1 = reg * l1_ratio
        self._l2 = reg * (1 - l1_ratio)
        self.stddev = self._x.std(axis=0, ddof=1)
        mean = self._x.mean(axis=0)
        solution = self._descend(
            np.c_[(self._x - mean) / self.stddev, np.ones(len(vectors))]
        )
        self.coefficients = solution[:-1] / self.stddev[:, None]
        self.intercepts = solution[-1] - mean @ self.coefficients

    def _descend(self, x: np.ndarray) -> np.ndarray:
        step = 1 / (np.linalg.eigvalsh(x @ x.T)[-1] / (2 * len(x)) + self._l2)
        penalty_mask = np.r_[np.ones(x.shape[1] - 1), 0][:, None]
        weights = lookahead = np.zeros((x.shape[1], self._y.shape[1]))
        momentum_steps = 0
        for _ in range(20_000):
            gradient = (
                x.T @ (_margins_to_probabilities(x @ lookahead) - self._y) / len(x)
                + self._l2 * penalty_mask * lookahead
            )
            updated = lookahead - step * gradient
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step * self._l1 * penalty_mask, 0
            )
            if np.abs(updated - lookahead).max() < 1e-7 * step:
                return updated
            momentum_steps = (
                0
                if np.vdot(lookahead - updated, updated - weights) > 0
                else momentum_steps + 1
            )
            weights, lookahead = updated, updated + momentum_steps / (
                momentum_steps + 3
            ) * (updated - weights)
        raise AssertionError("the plain solver did not converge")

    def margins(self, vectors: list[dict]) -> np.ndarray:
        return (
            _to_dense_matrix(vectors, self.features) @ self.coefficients
            + self.intercepts
        )

    def probabilities(self, vectors: list[dict]) -> np.ndarray:
        return _margins_to_probabilities(self.margins(vectors)).squeeze()

    def objective(self, coefficients=None, intercept=None) -> float:
        """Evaluate the binary objective at the given parameters, defaulting to the optimum."""
        if coefficients is None:
            coefficients = self.coefficients[:, 0]
            intercept = self.intercepts[0]
        margins = self._x @ coefficients + intercept
        scaled = self.stddev * coefficients
        loss = np.mean(np.logaddexp(0, margins) - self._y[:, 0] * margins)
        return loss + self._l1 * np.abs(scaled).sum() + self._l2 / 2 * scaled @ scaled
