"""Training examples cached as blocks of arrays for iterative algorithms."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from starsift.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

BYTES_PER_BLOCK = 32 * 2**20

# Tree aggregation fan-in: the tree is deep enough that no task merges more partial sums than this.
SUMS_PER_MERGE = 100


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the original value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(sc: SparkContext, value: object) -> Broadcast:
    """Broadcast a value whose classes may not be importable on the executors."""
    return sc.broadcast(_PickleByValue(value))


def batches_to_tables(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield a table each time they reach ``n_rows`` or ``BYTES_PER_BLOCK``."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= n_rows
            or sum(b.nbytes for b in buffer) >= BYTES_PER_BLOCK
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def to_coo_arrays(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to COO (row, feature index, value) arrays in row-major order."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    rows = pc.list_parent_indices(indices)
    return rows.to_numpy(), indices.flatten().to_numpy(), values.flatten().to_numpy()


@contextmanager
def cached_blocks(
    rows: DataFrame, pack: Callable[[Iterable[pa.RecordBatch]], Iterable]
) -> Iterator[RDD]:
    """Apply ``pack`` to each partition and persist the resulting blocks until the context exits."""

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack(batches):
            yield pa.record_batch({"block": [cloudpickle.dumps(block)]})

    blocks = rows.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    finally:
        blocks.unpersist()


def sum_per_key(
    blocks: RDD, state: object, partial_sums: Callable, add: Callable, finish: Callable
) -> dict:
    """Tree-aggregate each partition's ``partial_sums(blocks, state)`` by key in a single pass.

    Aggregation runs on the executors. Only each key's ``finish`` result is collected to the driver.
    """
    broadcast_state = broadcast(blocks.context, state)
    sums = blocks.mapPartitionsWithIndex(
        lambda index, partition: (
            ((key, index), partial)
            for key, partial in partial_sums(partition, broadcast_state.value)
        )
    )
    n_partials = blocks.getNumPartitions()
    while n_partials > 1:
        n_merged = -(-n_partials // SUMS_PER_MERGE)
        grouped = sums.map(
            lambda item: ((item[0][0], item[0][1] // SUMS_PER_MERGE), item[1])
        )
        sums = grouped.reduceByKey(add, min(n_partials, n_merged * len(state)))
        n_partials = n_merged
    results = sums.map(lambda item: (item[0][0], finish(item[1])))
    try:
        return results.collectAsMap()
    finally:
        results.cleanShuffleDependencies()
        broadcast_state.destroy()
