"""Sparse feature vectors as plain ``struct<size, indices, values>`` columns.

Spark SQL can build, shift and explode these structs, unlike MLlib's opaque vector type. They also
avoid the schema metadata that ``VectorAssembler`` stores for each of several hundred thousand
features. Use ``to_ml`` and ``from_ml`` to convert to and from MLlib vectors. Vectors are never
densified.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Type tag for sparse vectors in MLlib's VectorUDT.
_SPARSE_TAG = 0


def sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build a sparse vector from its size, ascending indices and values."""
    return F.struct(
        size.cast("long").alias("size"),
        indices.cast("array<long>").alias("indices"),
        values.cast("array<double>").alias("values"),
    )


def one_hot(position: Column, width: int) -> Column:
    """Build a one-hot vector with a 1 at ``position``, or all zeros if ``position`` is null."""
    n_ones = position.isNotNull().cast("int")
    return sparse_vector(
        F.lit(width),
        F.array_repeat(position, n_ones),
        F.array_repeat(F.lit(1.0), n_ones),
    )


def scalar_vector(value: Column) -> Column:
    """Wrap a scalar in a vector of size 1 so it can be concatenated with other vectors."""
    return sparse_vector(F.lit(1), F.array(F.lit(0)), F.array(value))


def concatenate(vectors: Sequence[Column]) -> Column:
    """Concatenate sparse vectors in order."""
    offset = F.lit(0)
    indices = []
    for vector in vectors:
        indices.append(_shift_indices(vector["indices"], offset))
        offset = offset + vector["size"]
    values = F.concat(*(vector["values"] for vector in vectors))
    return sparse_vector(offset, F.concat(*indices), values)


def _shift_indices(indices: Column, offset: Column) -> Column:
    return F.transform(indices, lambda index: index + offset)


def explode_entries(vector: Column) -> Column:
    """Explode a vector into one (index, value) row per stored entry, including explicit zeros."""
    return F.inline(F.arrays_zip(vector["indices"], vector["values"]))


def from_ml(vector: Column) -> Column:
    """Convert a sparse or dense MLlib vector to a sparse vector struct."""
    ml_struct = F.unwrap_udt(vector)
    values = ml_struct["values"]
    return sparse_vector(
        F.coalesce(ml_struct["size"], F.array_size(values)),
        F.coalesce(ml_struct["indices"], _array_indices(values)),
        values,
    )


def _array_indices(values: Column) -> Column:
    length = F.array_size(values)
    return F.slice(F.sequence(F.lit(0), length), 1, length)


def to_ml_struct(vector: Column) -> Column:
    """Convert to VectorUDT's storage struct, which can be written and read back as a vector."""
    return F.struct(
        F.lit(_SPARSE_TAG).cast("byte").alias("type"),
        vector["size"].cast("int").alias("size"),
        vector["indices"].cast("array<int>").alias("indices"),
        vector["values"].alias("values"),
    )


def to_ml(**vectors: Column) -> Column:
    """Convert the named vectors to a struct of sparse MLlib vectors.

    Spark has no cast for this, so it uses one JSON round trip, which is lossless and cheap for a
    few entries. For many entries, write ``to_ml_struct`` output and read it back as a vector.
    """
    ml_structs = F.struct(
        *(to_ml_struct(vector).alias(name) for name, vector in vectors.items())
    )
    schema = StructType([StructField(name, VectorUDT()) for name in vectors])
    return F.from_json(F.to_json(ml_structs), schema)


def lookup_feature_positions(indices: Column, features: np.ndarray) -> Column:
    """Return each index's position in the ascending ``features`` array, or null if it is absent.

    The features are embedded in the plan as a bitmap with a prefix count for each 64-bit word.
    Lookups take constant time, whereas ``VectorSlicer`` scans all features for every row.
    """
    is_feature = np.zeros((features.max(initial=0) // 64 + 1, 64), bool)
    is_feature.flat[features] = True
    bitmap = array_literal(
        np.packbits(is_feature, bitorder="little").view("<i8"), "long"
    )
    rank_offsets = array_literal(
        np.append(0, is_feature.sum(axis=1).cumsum()) - 1, "int"
    )

    def lookup_position(index: Column) -> Column:
        # Shifts are modulo 64, so shifting left by ~index drops the higher bits and moves this
        # index's bit into the sign bit.
        word_index = F.shiftright(index, 6)
        prefix_bits = F.call_function(
            "shiftleft", F.get(bitmap, word_index), F.bitwise_not(index)
        )
        return F.when(
            prefix_bits < 0, F.get(rank_offsets, word_index) + F.bit_count(prefix_bits)
        )

    return F.transform(indices.try_cast("array<int>"), lookup_position)


def reindex_vector(vector: Column, new_indices: Column, size: int) -> Column:
    """Move each entry to its new index, dropping entries whose new index is null."""
    values = F.filter(vector["values"], lambda _, i: F.get(new_indices, i).isNotNull())
    return sparse_vector(F.lit(size), F.array_compact(new_indices), values)


def array_literal(values: np.ndarray, element_type: str) -> Column:
    """Build an array literal sent to the JVM as one string; ``F.lit`` makes a call per element."""
    return F.split(F.lit(" ".join(map(str, values.tolist()))), " ").cast(
        f"array<{element_type}>"
    )


def dot_products(
    vector: Column, features: np.ndarray, weights: np.ndarray, intercepts: np.ndarray
) -> Column:
    """Return an array of the vector's dot product with each ``weights`` row, plus its intercept.

    ``weights`` has one column per index in ``features``; all other features have zero weight.
    """

    @F.arrow_udf("array<double>")
    def multiply_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        n_rows = len(indices)
        positions = pc.index_in(indices.flatten(), pa.array(features, pa.int64()))
        match_mask = positions.is_valid()
        row_indices = pc.list_parent_indices(indices).filter(match_mask).to_numpy()
        col_indices = positions.filter(match_mask).to_numpy()
        entries = values.flatten().filter(match_mask).to_numpy()
        sums = [
            np.bincount(row_indices, entries * row[col_indices], n_rows)
            for row in weights
        ]
        offsets = pa.array(np.arange(n_rows + 1) * len(weights), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, (np.column_stack(sums) + intercepts).ravel()
        )

    return multiply_batch(vector["indices"], vector["values"])
