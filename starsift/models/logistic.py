"""Elastic-net logistic regression. Single fits use MLlib; multiple fits share their data passes.

Training minimizes the mean log loss plus a penalty on the standardized coefficients. The intercept
is not regularized. Coefficients are returned on the original feature scale.
"""

import math
from collections.abc import Sequence
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.models.blocks import SUMS_PER_MERGE
from starsift.models.examples import FeatureProfile, stage_for_mllib
from starsift.models.linear import LinearModel
from starsift.models.shared_passes import (
    FitProblem,
    cache_example_blocks,
    compute_block_profile,
    solve_batched,
)
from starsift.plans.staging import Workspace

MAX_ITERATIONS = 100
TOLERANCE = 1e-6

# Each task returns a full gradient per iteration, so prefer large tasks. Use smaller ones only to
# keep all cores busy, and cap their size so that retrying a failed task stays cheap.
MIN_ENTRIES_PER_TASK = 2_000_000
MAX_ENTRIES_PER_TASK = 20_000_000
TASKS_PER_CORE = 2


class Penalty(NamedTuple):
    """Elastic-net regularization strength and L1/L2 mixing ratio."""

    reg: float
    l1_ratio: float = 0.0

    @property
    def l1(self) -> float:
        """The L1 regularization strength."""
        return self.reg * self.l1_ratio

    def of(self, coefficients: np.ndarray) -> float:
        """Compute the objective's regularization term for standardized coefficients."""
        l1_norm = np.abs(coefficients).sum()
        squared_l2_norm = np.square(coefficients).sum()
        return float(self.l1 * l1_norm + (self.reg - self.l1) * squared_l2_norm / 2)


RIDGE = Penalty(0.2, 0.0)


def build_estimator(
    penalty: Penalty, max_iter: int = MAX_ITERATIONS, family: str = "binomial"
) -> LogisticRegression:
    """Build an MLlib logistic regression estimator with the given penalty."""
    return LogisticRegression(
        regParam=penalty.reg,
        elasticNetParam=penalty.l1_ratio,
        family=family,
        maxIter=max_iter,
        tol=TOLERANCE,
    )


def tasks_for(n_entries: int, n_cores: int) -> int:
    """Return the number of tasks to use for training on ``n_entries`` non-zero entries."""
    tasks_to_fill_cores = min(
        math.ceil(n_entries / MIN_ENTRIES_PER_TASK), TASKS_PER_CORE * n_cores
    )
    return max(1, tasks_to_fill_cores, math.ceil(n_entries / MAX_ENTRIES_PER_TASK))


class Subset(NamedTuple):
    """A filter condition and the feature profile of the examples that match it."""

    condition: Column
    profile: FeatureProfile


def _extract_params(source: Params) -> dict[str, object]:
    return {param.name: value for param, value in source.extractParamMap().items()}


def _try_intercept_only_model(
    penalty: Penalty, profile: FeatureProfile, max_iter: int
) -> LinearModel | None:
    """Return an intercept-only model, or None if any feature's signal exceeds the L1 strength."""
    if penalty.l1 < profile.varying.signal.to_numpy().max(initial=0):
        return None
    log_odds = math.log(profile.n_positive / (profile.n_rows - profile.n_positive))
    return LinearModel.constant(
        log_odds,
        regParam=penalty.reg,
        elasticNetParam=penalty.l1_ratio,
        maxIter=max_iter,
    )


def _fit_on_blocks(
    blocks: RDD,
    features: np.ndarray,
    fit_specs: Sequence[tuple[Penalty, int]],
    profiles: Sequence[FeatureProfile],
    max_iter: int,
) -> list[LinearModel]:
    """Fit one model for each (penalty, subset index) pair."""
    problems = [FitProblem(i, profiles[i], p.l1, p.reg - p.l1) for p, i in fit_specs]
    solutions = solve_batched(blocks, features, problems, max_iter, TOLERANCE)
    return [
        LinearModel(
            features,
            w[:-1],
            float(w[-1]),
            _extract_params(build_estimator(penalty, max_iter)),
        )
        for (penalty, _), w in zip(fit_specs, solutions)
    ]


class Solver:
    """Fits models on a profile's features, using all examples or subsets of them."""

    def __init__(
        self,
        examples: DataFrame,
        profile: FeatureProfile,
        workspace: Workspace,
        keep: Sequence[str] = (),
    ) -> None:
        self.everything = Subset(F.lit(True), profile)
        self._examples = examples
        self._features = profile.features
        self._work, self._keep = workspace, keep
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        self._n_tasks = tasks_for(profile.varying.n_set.sum() + profile.n_rows, n_cores)

    @cached_property
    def _rows(self) -> DataFrame:
        return stage_for_mllib(
            self._examples, self._features, self._keep, self._work.stage
        )

    def solve(self, estimator: LogisticRegression, subset: Subset) -> list[LinearModel]:
        """Fit an MLlib estimator. Return one model if binomial, or one per class if multinomial."""
        depth = max(2, math.ceil(math.log(self._n_tasks, SUMS_PER_MERGE)))
        train_df = self._rows.filter(subset.condition).coalesce(self._n_tasks)
        mllib_model = estimator.setAggregationDepth(depth).fit(train_df)
        parameters = _extract_params(mllib_model)
        per_class = zip(
            mllib_model.coefficientMatrix.toArray(),
            mllib_model.interceptVector.toArray(),
        )
        return [
            LinearModel(self._features, w, float(bias), parameters)
            for w, bias in per_class
        ]

    def fit_each(
        self,
        penalties: Sequence[Penalty],
        subsets: Sequence[Subset],
        max_iter: int = MAX_ITERATIONS,
    ) -> list[dict[Penalty, LinearModel]]:
        """Fit one model per penalty on each subset. Subsets missing a class get an empty dict.

        Two cases need no separate fit. Penalties of strength 0 are equivalent and are deduplicated.
        An L1 strength at or above every feature's signal always yields the intercept-only model.
        The remaining fits are batched to share passes over the examples.
        """
        canonical_penalties = {
            penalty: penalty if penalty.reg else Penalty(0.0) for penalty in penalties
        }
        profiles = [subset.profile for subset in subsets]
        trainable_ids = [
            i for i, profile in enumerate(profiles) if profile.has_both_labels
        ]
        # Schedule the weakest penalties first, since they take the most iterations.
        models_by_spec = {
            (canonical, i): _try_intercept_only_model(canonical, profiles[i], max_iter)
            for canonical, i in sorted(
                product(set(canonical_penalties.values()), trainable_ids)
            )
        }
        pending_specs = [
            spec for spec, model in models_by_spec.items() if model is None
        ]
        if len(pending_specs) > 1:
            train_df = self._examples.coalesce(self._n_tasks)
            with cache_example_blocks(
                train_df, [subset.condition for subset in subsets]
            ) as blocks:
                models = _fit_on_blocks(
                    blocks, self._features, pending_specs, profiles, max_iter
                )
        else:
            models = [
                self.solve(build_estimator(p, max_iter), subsets[i])[0]
                for p, i in pending_specs
            ]
        models_by_spec.update(zip(pending_specs, models))
        return [
            {
                penalty: models_by_spec[canonical, i]
                for penalty, canonical in canonical_penalties.items()
                if i in trainable_ids
            }
            for i in range(len(subsets))
        ]


def fit_each(
    examples: DataFrame,
    penalties: Sequence[Penalty],
    profile: FeatureProfile | None = None,
    max_iter: int = MAX_ITERATIONS,
) -> dict[Penalty, LinearModel]:
    """Fit one model per penalty on the profile's features, or none if a class is missing.

    Features that even the smallest L1 strength would zero out are pruned before solving, which
    removes many rare features.
    """
    profile = profile or FeatureProfile.of(examples)
    if not profile.has_both_labels:
        return {}
    pruned_profile = profile.viable_under(min(penalty.l1 for penalty in penalties))
    with Workspace(examples.sparkSession) as workspace:
        solver = Solver(examples, pruned_profile, workspace)
        return solver.fit_each(penalties, [solver.everything], max_iter)[0]


def fit(
    examples: DataFrame,
    penalty: Penalty = RIDGE,
    profile: FeatureProfile | None = None,
    max_iter: int = MAX_ITERATIONS,
    *,
    read_once: bool = False,
) -> LinearModel | None:
    """Fit a model with the given penalty, or return None if a class is missing.

    Use ``read_once`` for examples that are not materialized: they are cached once and reused for
    both profiling and training.
    """
    if not read_once:
        return fit_each(examples, [penalty], profile, max_iter).get(penalty)
    with cache_example_blocks(examples, [F.lit(True)]) as blocks:
        profile = profile or compute_block_profile(blocks)
        if not profile.has_both_labels:
            return None
        if model := _try_intercept_only_model(penalty, profile, max_iter):
            return model
        return _fit_on_blocks(
            blocks, profile.features, [(penalty, 0)], [profile], max_iter
        )[0]


def fit_multinomial(
    examples: DataFrame,
    label_col: str,
    classes: Sequence[int],
    penalty: Penalty = RIDGE,
) -> dict[int, LinearModel]:
    """Fit a multinomial regression and return one model per class present in ``label_col``.

    The result is empty if fewer than two classes are present. The softmax of the models' margins
    gives the class probabilities.
    """
    examples = examples.filter(F.col(label_col).isin(*classes))
    class_counts = {
        int(value): n
        for value, n in sorted(examples.groupBy(label_col).count().collect())
    }
    if len(class_counts) < 2:
        return {}
    profile = FeatureProfile.of(examples)
    if profile.varying.empty:
        return {
            value: LinearModel.constant(math.log(n))
            for value, n in class_counts.items()
        }
    class_index = (
        F.array_position(F.lit(list(class_counts)), F.col(label_col).cast("int")) - 1
    )
    indexed_df = examples.withColumn("label", class_index.cast("double"))
    with Workspace(examples.sparkSession) as workspace:
        solver = Solver(indexed_df, profile, workspace)
        class_models = solver.solve(
            build_estimator(penalty, family="multinomial"), solver.everything
        )
    return dict(zip(class_counts, class_models))
