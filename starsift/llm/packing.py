"""Pack documents into full-length training sequences with balanced compute cost.

Attention is restricted to each document piece, so a sequence with one long piece costs more than a
sequence with many short ones. Balancing the cost avoids stragglers across accelerators.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starsift.llm.batches import iter_chunks
from starsift.llm.subwords import (
    BroadcastTokenizer,
    HuggingFaceEncoder,
    resolve_tokenizer_path,
)
from starsift.llm.tables import select_id_and_text, limit_arrow_batch_size

DEFAULT_TOKENIZER = "word_bpe_49k.json"

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "cost double, token_ids binary"
)
SEQUENCE_IDS_PER_TASK = 2**32
PIECES_PER_BATCH = 2048


class Placement(NamedTuple):
    """A document piece of ``length`` tokens from ``start``, placed at ``offset`` in a sequence."""

    sequence: int
    offset: int
    document: int
    start: int
    length: int


def piece_cost(length: int | np.ndarray, model_width: int) -> float | np.ndarray:
    """Estimate a piece's training cost, in units of one token's pass through the dense layers.

    A transformer layer of width d takes about 24 d^2 operations per token in its dense layers and
    4 d per token pair in attention.
    """
    return length + length**2 / (6 * model_width)


def pack_balanced(
    lengths: Sequence[int], capacity: int, model_width: int
) -> list[Placement]:
    """Greedily assign documents, longest first, to the lowest-cost sequence with enough free space.

    Uses the minimum number of sequences and fills all but the last. A document that fits in no
    sequence is split: it fills the one with the most free space and the remainder is requeued.
    """
    n_full, remainder = divmod(sum(lengths), capacity)
    sizes = [capacity] * n_full + [remainder] * (remainder > 0)
    free_space = list(sizes)
    costs = [0.0] * len(sizes)
    queue = sorted(
        (-length, document, 0) for document, length in enumerate(lengths) if length
    )
    # A sequence moves from `space_heap` to `cost_heap` once the longest queued document fits in it.
    space_heap = [(-size, sequence) for sequence, size in enumerate(sizes)]
    cost_heap: list[tuple[float, int]] = []
    placements = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        remaining_tokens = -neg_length
        while space_heap and free_space[space_heap[0][1]] >= remaining_tokens:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)

        length = min(remaining_tokens, free_space[sequence])
        offset = sizes[sequence] - free_space[sequence]
        placements.append(Placement(sequence, offset, document, start, length))
        free_space[sequence] -= length
        costs[sequence] += piece_cost(length, model_width)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if length < remaining_tokens:
            heapq.heappush(queue, (length - remaining_tokens, document, start + length))
    return sorted(placements)


def _iter_document_pools(
    batches: Iterable[pa.RecordBatch],
    encoder: HuggingFaceEncoder,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield pools of ``(doc_id, token_ids)``, flushing each once it reaches ``pool_tokens``."""
    pool, n_tokens = [], 0
    for chunk in iter_chunks(batches):
        ids, offsets = encoder.encode(chunk["text"])
        ids_with_eos = np.insert(ids, offsets[1:], end_id)
        tokens_per_doc = np.split(
            ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]
        )
        for doc_id, tokens in zip(chunk["doc_id"].to_pylist(), tokens_per_doc):
            pool.append((doc_id, tokens))
            n_tokens += len(tokens)
            if n_tokens >= pool_tokens:
                yield pool
                pool, n_tokens = [], 0
    if pool:
        yield pool


def _pack_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer[HuggingFaceEncoder],
    capacity: int,
    end_id: int,
    model_width: int,
    pool_tokens: int,
) -> Iterator[pa.RecordBatch]:
    base_sequence_id = TaskContext.get().partitionId() * SEQUENCE_IDS_PER_TASK
    for pool in _iter_document_pools(batches, tokenizer.encoder, end_id, pool_tokens):
        doc_ids, tokens = zip(*sorted(pool, key=lambda entry: entry[0]))
        lengths = [len(ids) for ids in tokens]
        placements = pack_balanced(lengths, capacity, model_width)
        for batch_start in range(0, len(placements), PIECES_PER_BATCH):
            pieces = placements[batch_start : batch_start + PIECES_PER_BATCH]
            sequence, offset, document, start, length = np.array(pieces, np.int64).T
            ids = [
                tokens[p.document][p.start : p.start + p.length].tobytes()
                for p in pieces
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.take(doc_ids, document),
                    "start": start,
                    "length": length,
                    "doc_tokens": np.take(lengths, document),
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "cost": piece_cost(length, model_width),
                    "token_ids": pa.array(ids, pa.binary()),
                }
            )
        base_sequence_id += placements[-1].sequence + 1


def pack(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    model_width: int = 1024,
    pool_tokens: int = 2**22,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens`` tokens.
    A piece holds ``length`` of them from ``start``, encoded as little-endian 32-bit ``token_ids``,
    and is placed at ``offset`` in its sequence. Sequence ids are unique but not consecutive.

    Each task packs its own partition in pools of about ``pool_tokens``, so there is no shuffle.
    Only the last sequence of a pool needs padding. Pools depend on row order, so pack a stored
    table if the sequences must be reproducible across runs.

    A null or empty text yields only ``end_id``. Long texts are split into as many pieces as needed.
    Ties in length are broken by document id, and duplicate rows are packed separately. Rows with a
    null id and extra columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER)
    pack_partition = partial(
        _pack_partition,
        tokenizer=BroadcastTokenizer(documents.sparkSession, path, HuggingFaceEncoder),
        capacity=capacity,
        end_id=end_id,
        model_width=model_width,
        pool_tokens=pool_tokens,
    )
    texts = limit_arrow_batch_size(select_id_and_text(documents, id_col, text_col))
    return texts.mapInArrow(pack_partition, PIECE_SCHEMA)
