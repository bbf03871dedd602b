"""Logistic fits side by side: each pass over one cached copy of the examples serves them all."""

import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.models.blocks import (
    broadcast,
    cached_blocks,
    to_coo_arrays,
    batches_to_tables,
    sum_per_key,
)
from starsift.models.descent import LbfgsOptimizer
from starsift.models.examples import FeatureProfile, merge_moments
from starsift.models.linear import INTERCEPT
from starsift.models.resident_descents import OptimizerGroup, descend_on_executors
from starsift.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 40_000

# Blocks are cached in bundles, as a pass may read all the fits' points once per cached record.
BYTES_PER_BUNDLE = 16 * 2**20

# A running fit keeps some 130 bytes per feature, so wide fits take turns.
MAX_COEFFICIENTS_PER_PASS = 2_000_000

# If one gradient of every fit comes to more than this, the fits are kept on the executors.
MAX_GRADIENT_BYTES_FOR_DRIVER = 2**20

MAX_FULL_PRECISION_WIDTH = 2**15


class Block(NamedTuple):
    """Examples that lie in the same ``subsets``, with their entries in runs.

    A run is a feature, one of its values, and the rows that have it. Counts and weighted counts
    take few values, so an entry mostly costs just the two bytes of its row.
    """

    subsets: frozenset[int]
    labels: np.ndarray
    features: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, subsets: frozenset[int], table: pa.Table) -> "Block":
        """Pack the ``label`` and ``features`` of a table."""
        rows, features, values = to_coo_arrays(table["features"].combine_chunks())
        numbers, distinct = pd.factorize(values, use_na_sentinel=False)
        runs, pairs = pd.factorize(
            features.astype(np.int64) * len(distinct) + numbers, sort=True
        )
        features, numbers = np.divmod(pairs, len(distinct))
        return cls(
            subsets,
            table["label"].to_numpy() > 0,
            _downcast(features),
            distinct[numbers],
            _downcast(np.bincount(runs)),
            _downcast(np.sort(runs << 32 | rows).astype(np.uint32)),
        )

    def moments(self) -> pd.DataFrame:
        """The ``feature_moments`` of the block, with each run as a part."""
        lengths = self.lengths.astype(np.intp)
        n_positive = np.append(0, self.labels.take(self.rows).cumsum())[
            lengths.cumsum()
        ]
        n_positive = np.append(np.diff(n_positive, prepend=0), self.labels.sum())
        n_set = np.append(lengths, len(self.labels))
        values = np.append(self.values, 1)
        columns = {
            "n_set": n_set,
            "variance_when_set": 0.0,
            "sum_when_positive": values * n_positive,
            "sum_of_sizes": np.abs(values) * n_set,
            **dict.fromkeys(["mean_when_set", "smallest", "largest"], values),
        }
        features = np.append(self.features.astype(np.int64), INTERCEPT)
        return pd.DataFrame(columns, pd.Index(features, name="feature_index"))[
            values != 0
        ]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for table in batches_to_tables(batches, ROWS_PER_BLOCK):
        kinds = table["flags"].combine_chunks().dictionary_encode()
        for kind, flags in enumerate(kinds.dictionary.to_pylist()):
            subsets = frozenset(
                number for number, flag in enumerate(flags) if flag == "1"
            )
            yield Block.of(subsets, table.filter(kinds.indices.to_numpy() == kind))


def _pack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Block]]:
    bundle, n_bytes = [], 0
    for block in _pack_blocks(batches):
        bundle.append(block)
        n_bytes += sum(array.nbytes for array in block[1:])
        if n_bytes >= BYTES_PER_BUNDLE:
            yield bundle
            bundle, n_bytes = [], 0
    if bundle:
        yield bundle


def cache_example_blocks(
    examples: DataFrame, conditions: Sequence[Column]
) -> AbstractContextManager[RDD]:
    """The examples as bundles of blocks. Rows that meet the n-th condition are the n-th subset."""
    flags = F.concat(
        *(F.when(condition, "1").otherwise("0") for condition in conditions)
    )
    return cached_blocks(
        examples.select("label", "features", flags.alias("flags")), _pack_bundles
    )


def compute_block_profile(blocks: RDD) -> FeatureProfile:
    """The profile of all the examples in some blocks."""

    def moments(
        some: Iterable[list[Block]], shards: range
    ) -> Iterator[tuple[int, pd.DataFrame]]:
        merged = []
        for block in chain.from_iterable(some):
            merged = [merge_moments(*merged, block.moments())]
        for table in merged:
            yield from table.groupby(table.index.to_numpy() % len(shards))

    shards = range(blocks.context.defaultParallelism)
    parts = sum_per_key(blocks, shards, moments, merge_moments, pd.DataFrame).values()
    if not parts:
        return FeatureProfile(0, 0, pd.DataFrame())
    return FeatureProfile.merging(pd.concat(parts))


class FitProblem(NamedTuple):
    """The number of a subset, its profile, and the strengths of both parts of a penalty."""

    subset: int
    profile: FeatureProfile
    l1: float
    l2: float


def _compute_losses_and_gradients(
    blocks: Iterable[Block],
    features: pd.Index,
    wanted: Mapping[int, tuple[int, np.ndarray]],
) -> Iterator[tuple[int, int, float, np.ndarray]]:
    """Per subset and weights, whose last is the intercept: the rows, their loss and gradient."""
    n_rows = dict.fromkeys(wanted, 0)
    losses = dict.fromkeys(wanted, 0.0)
    gradients = {number: np.zeros(len(features) + 1) for number in wanted}
    for block in blocks:
        places = features.get_indexer(block.features.astype(np.int64))
        values = np.where(places < 0, 0, block.values)
        rows = block.rows.astype(np.intp)
        lengths = block.lengths.astype(np.intp)
        starts = lengths.cumsum() - lengths
        signs = np.where(block.labels, -1.0, 1.0)
        per_entry = np.empty(len(rows))
        for number, (subset, weights) in wanted.items():
            if subset not in block.subsets:
                continue
            margins = np.full(len(signs), float(weights[-1]))
            np.add.at(
                margins,
                rows,
                (weights.take(places) * values).view(float).repeat(lengths),
            )
            against = signs * margins
            each = np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against)))
            residuals = signs * np.exp(against - each)
            per_run = np.add.reduceat(
                residuals.take(rows, out=per_entry, mode="clip"), starts
            )
            per_run *= values
            np.add.at(gradients[number], places, per_run)
            gradients[number][-1] += residuals.sum()
            losses[number] += each.sum()
            n_rows[number] += len(each)
    return (
        (number, n_rows[number], losses[number], gradients[number]) for number in wanted
    )


class _Scaling(NamedTuple):
    """How a subset's features are standardized. Those that are constant in it have scale 0."""

    n_rows: int
    means: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, profile: "FeatureProfile", features: np.ndarray) -> "_Scaling":
        columns = profile.varying["mean"], 1 / profile.varying.stddev
        return cls(
            profile.n_rows,
            *(c.reindex(features, fill_value=0).to_numpy() for c in columns),
        )

    def weights(self, point: np.ndarray) -> np.ndarray:
        """What weights of the standardized features come to on the features as they are."""
        slopes = point[:-1] * self.scales
        return np.append(slopes, point[-1] - (slopes * self.means).sum())

    def gradient(self, sums: np.ndarray) -> np.ndarray:
        """What gradients summed over some rows add to that of the mean loss, once standardized."""
        return (
            np.append((sums[:-1] - self.means * sums[-1]) * self.scales, sums[-1])
            / self.n_rows
        )


def _penalty_gradient(l1: float, l2: float, point: np.ndarray) -> np.ndarray:
    return np.append(l1 * np.sign(point[:-1]) + l2 * point[:-1], 0)


def _add_elementwise(one: tuple, other: tuple) -> tuple:
    return tuple(map(operator.add, one, other))


def _quantize_gradient(
    sums: tuple[float, np.ndarray],
) -> tuple[float, float, np.ndarray]:
    """The loss, and the objective's gradient as a unit and multiples of it.

    A wide gradient travels in half precision. It shrinks to zero at the optimum and its rounding
    error with it, so the fit ends no less accurate. Fits on the executors round it too, so that a
    model does not depend on where it was fitted.
    """
    loss, gradient = sums
    if len(gradient) <= MAX_FULL_PRECISION_WIDTH:
        return loss, 1.0, gradient
    unit = float(np.abs(gradient).max()) / 2**15 or 1.0
    return loss, unit, (gradient / unit).astype(np.float16)


def _optimize_on_driver(blocks: RDD, descents: OptimizerGroup) -> dict[int, np.ndarray]:
    """Where each descent ends. A pass takes a stage less than on the executors."""
    waiting, running, ended = iter(range(descents.n_descents)), {}, {}
    while len(ended) < descents.n_descents:
        running |= {
            n: descents.begin(n)
            for n in islice(waiting, descents.at_once - len(running))
        }
        points = {number: descent.point for number, descent in running.items()}
        found = sum_per_key(
            blocks, points, descents.shares, descents.add, descents.finish
        )
        for number in points:
            descents.advance(number, running[number], found[number])
            if running[number].done:
                ended[number] = running.pop(number).point
    return ended


def solve_batched(
    blocks: RDD,
    features: np.ndarray,
    problems: Sequence[FitProblem],
    max_iter: int,
    tolerance: float,
) -> list[np.ndarray]:
    """For each problem, the coefficients of the ``features`` and then the intercept."""
    profiles = {problem.subset: problem.profile for problem in problems}
    scalings = {
        subset: _Scaling.of(profile, features) for subset, profile in profiles.items()
    }
    log_odds = {
        s: math.log(p.n_positive / (p.n_rows - p.n_positive))
        for s, p in profiles.items()
    }
    subsets = [p.subset for p in problems]
    penalties = [(p.l1, p.l2) for p in problems]
    fixed = broadcast(blocks.context, (pd.Index(features), scalings))
    width = len(features) + 1
    narrow = width <= MAX_FULL_PRECISION_WIDTH
    shuffled_as = np.float64 if narrow else np.float32

    def begin(number: int) -> LbfgsOptimizer:
        start = np.append(np.zeros(width - 1), log_odds[subsets[number]])
        return LbfgsOptimizer(start, *penalties[number], max_iter, tolerance)

    def shares(
        some: Iterable[list[Block]], points: Mapping[int, np.ndarray]
    ) -> Iterator[tuple]:
        """A task's share of each mean loss, and of the gradient of each whole objective."""
        index, by_subset = fixed.value
        wanted = {
            n: (subsets[n], by_subset[subsets[n]].weights(at))
            for n, at in points.items()
        }
        for number, n_rows, loss, sums in _compute_losses_and_gradients(
            chain.from_iterable(some), index, wanted
        ):
            scaling = by_subset[subsets[number]]
            penalty = _penalty_gradient(*penalties[number], points[number])
            gradient = scaling.gradient(sums) + penalty * (n_rows / scaling.n_rows)
            yield number, (loss / scaling.n_rows, gradient.astype(shuffled_as))

    def advance(
        number: int, descent: LbfgsOptimizer, total: tuple[float, float, np.ndarray]
    ) -> None:
        loss, unit, multiples = total
        penalty = _penalty_gradient(*penalties[number], descent.point)
        descent.advance(loss, unit * multiples.astype(np.float64) - penalty)

    at_once = max(1, MAX_COEFFICIENTS_PER_PASS // width)
    descents = OptimizerGroup(
        len(problems),
        at_once,
        width,
        begin,
        shares,
        _add_elementwise,
        _quantize_gradient,
        advance,
    )
    small = (
        len(problems) * width * (8 if narrow else 2) <= MAX_GRADIENT_BYTES_FOR_DRIVER
    )
    ended = (_optimize_on_driver if small else descend_on_executors)(blocks, descents)
    fixed.destroy()
    return [
        scalings[subset].weights(ended[number]) for number, subset in enumerate(subsets)
    ]
