"""Executor-side optimization that collects only the final solutions to the driver.

Optimizer state is held in an RDD keyed by optimizer ID. Each pass takes the Cartesian product of
the examples and the points to evaluate, then shuffles the per-task partial sums to the partitions
that hold the optimizers.
"""

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import reduce
from itertools import chain, count, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD
from pyspark.sql import SparkSession

from starsift.models.blocks import SUMS_PER_MERGE
from starsift.models.descent import LbfgsOptimizer
from starsift.plans.shipping import register_pickle_by_value
from starsift.plans.staging import Iterates

register_pickle_by_value(__name__)

# At most this many passes are recomputed if an executor is lost.
PASSES_PER_CHECKPOINT = 10

# Partial sums are buffered so they can be added in order, so wide vectors use a smaller fan-in.
MAX_NUMBERS_PER_MERGE = 2**25


class OptimizerGroup(NamedTuple):
    """A group of optimizers over ``width`` dimensions, of which up to ``at_once`` share a pass.

    ``begin(optimizer_id)`` creates an optimizer. ``shares(records, points)`` yields a task's
    partial sums by optimizer ID, ``add`` merges two partial sums, and ``finish`` finalizes their
    total. ``advance(optimizer_id, optimizer, total)`` updates the optimizer with that result.
    """

    n_descents: int
    at_once: int
    width: int
    begin: Callable[[int], LbfgsOptimizer]
    shares: Callable
    add: Callable
    finish: Callable
    advance: Callable


def descend_on_executors(
    records: RDD, descents: OptimizerGroup
) -> dict[int, np.ndarray]:
    """Run the optimizers on the executors and return their solutions by optimizer ID.

    The points are read once per cached record, so the number of records must be small.
    """
    sc = records.context
    n_partitions = min(descents.n_descents, descents.at_once, sc.defaultParallelism)
    states = sc.emptyRDD()
    points = sc.parallelize([[]], 1)
    pending_ids = iter(range(descents.n_descents))
    active_ids = frozenset()
    solutions = {}
    with Iterates(SparkSession.active()) as rdd_cache:
        for n_passes in count(1):
            new_ids = frozenset(islice(pending_ids, descents.at_once - len(active_ids)))
            if not (active_ids or new_ids):
                return solutions
            partial_sums = _compute_partial_sums(
                records.cartesian(points), descents, active_ids, new_ids
            )
            totals = _merge_partial_sums(partial_sums, descents, n_partitions)
            states = rdd_cache.cache(
                _step_optimizers(states, totals, descents, active_ids),
                durable=n_passes % PASSES_PER_CHECKPOINT == 0,
            )
            points = rdd_cache.cache(
                states.mapValues(lambda opt: (opt.done, opt.point))
                .partitionBy(1)
                .glom()
            )
            finished = points.flatMap(
                lambda entries: ((i, point) for i, (done, point) in entries if done)
            )
            solutions |= finished.collectAsMap()
            totals.cleanShuffleDependencies()
            points.cleanShuffleDependencies()
            rdd_cache.free_earlier()
            active_ids = (active_ids | new_ids).difference(solutions)


def _compute_partial_sums(
    records_with_points: RDD,
    descents: OptimizerGroup,
    active_ids: Collection[int],
    new_ids: Collection[int],
) -> RDD:
    """Compute each task's partial sums, keyed by (optimizer ID, partition ID)."""
    create_optimizer = descents.begin
    compute_sums = descents.shares

    def sum_partition(partition_id: int, pairs: Iterator[tuple]) -> Iterator[tuple]:
        for first_record, points in islice(pairs, 1):
            eval_points = {i: point for i, (_, point) in points if i in active_ids}
            eval_points |= {i: create_optimizer(i).point for i in new_ids}
            for optimizer_id, partial_sum in compute_sums(
                chain([first_record], map(itemgetter(0), pairs)), eval_points
            ):
                yield (optimizer_id, partition_id), partial_sum

    return records_with_points.mapPartitionsWithIndex(sum_partition)


def _merge_partial_sums(
    partial_sums: RDD, descents: OptimizerGroup, n_partitions: int
) -> RDD:
    """Tree-reduce each optimizer's partial sums in partition order so retries are deterministic."""
    add = descents.add
    fan_in = min(SUMS_PER_MERGE, max(2, MAX_NUMBERS_PER_MERGE // descents.width))

    def sum_in_order(items: Iterable[tuple]) -> object:
        return reduce(
            add, (partial_sum for _, partial_sum in sorted(items, key=itemgetter(0)))
        )

    n_partials = partial_sums.getNumPartitions()
    while n_partials > fan_in:
        n_partials = -(-n_partials // fan_in)
        partial_sums = partial_sums.groupBy(
            lambda item: (item[0][0], item[0][1] // fan_in), n_partials * n_partitions
        ).mapValues(sum_in_order)
    totals = partial_sums.groupBy(lambda item: item[0][0], n_partitions).mapValues(
        sum_in_order
    )
    return totals.mapValues(descents.finish)


def _step_optimizers(
    states: RDD, totals: RDD, descents: OptimizerGroup, active_ids: Collection[int]
) -> RDD:
    """Advance the optimizers by one pass.

    The states are co-partitioned with ``totals``, so they are not shuffled.
    """
    create_optimizer = descents.begin
    step_optimizer = descents.advance

    def step_partition(items: Iterable[tuple]) -> Iterable[tuple[int, LbfgsOptimizer]]:
        optimizers, totals_by_id = {}, {}
        for optimizer_id, item in items:
            if not isinstance(item, LbfgsOptimizer):
                totals_by_id[optimizer_id] = item
            elif optimizer_id in active_ids:
                optimizers[optimizer_id] = item
        for optimizer_id, total in totals_by_id.items():
            if optimizer_id not in active_ids:
                optimizers[optimizer_id] = create_optimizer(optimizer_id)
            if not optimizers[optimizer_id].done:
                step_optimizer(optimizer_id, optimizers[optimizer_id], total)
        return optimizers.items()

    states_and_totals = states.union(totals).partitionBy(totals.getNumPartitions())
    return states_and_totals.mapPartitions(step_partition, preservesPartitioning=True)
