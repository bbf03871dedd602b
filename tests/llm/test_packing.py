import zlib
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm import batches, queries, subwords
from starsift.llm.packing import DEFAULT_TOKENIZER, pack_balanced, pack, piece_cost
from starsift.llm.subwords import resolve_tokenizer_path
from starsift.sources.tables import read_table
from tests import plain


def token_ids(data_dir: str, tokenizer_path: str) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        row["doc_id"]: np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for row in plain.read(data_dir, "documents")
    }


def check_contiguous_lengths(
    pieces, group_field: str, offset_field: str
) -> dict[int, int]:
    """Assert that pieces are contiguous from offset 0 and return the total length per group."""
    totals = {}
    ordered = sorted(
        (getattr(p, group_field), getattr(p, offset_field), p.length) for p in pieces
    )
    for key, group in groupby(ordered, lambda piece: piece[0]):
        _, offsets, lengths = zip(*group)
        *expected_offsets, totals[key] = accumulate(lengths, initial=0)
        assert list(offsets) == expected_offsets
    return totals


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50)), st.integers(1, 20))
def test_packs_each_token_once_and_fills_all_but_last_sequence(lengths, capacity):
    placements = pack_balanced(lengths, capacity, model_width=1)
    assert check_contiguous_lengths(placements, "document", "start") == dict(
        enumerate(lengths)
    )
    sizes = list(check_contiguous_lengths(placements, "sequence", "offset").values())
    assert set(sizes[:-1]) <= {capacity} and max(sizes, default=0) <= capacity


def test_assigns_document_to_lowest_cost_sequence_not_shortest():
    """Sequence 0 holds 6 tokens at a cost of 12, and sequence 1 holds 7 at a cost of 11.2."""
    sequences = {
        p.document: p.sequence
        for p in pack_balanced([6, 4, 3, 2, 2, 2, 1], 10, model_width=1)
    }
    assert [sequences[document] for document in range(4)] == [0, 1, 1, 1]


def test_balanced_packing_has_lower_cost_variance_than_sequential_packing():
    lengths = np.random.default_rng(0).integers(1, 900, 3000)
    placements = np.array(pack_balanced(lengths.tolist(), 2048, 256))
    balanced_costs = np.bincount(placements[:, 0], piece_cost(placements[:, 4], 256))
    boundaries = np.union1d(lengths.cumsum(), np.arange(0, lengths.sum(), 2048))
    sequential_costs = np.bincount(
        boundaries[:-1] // 2048, piece_cost(np.diff(boundaries), 256)
    )
    assert balanced_costs[:-1].std() < sequential_costs[:-1].std() / 2


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_reassembled_pieces_match_tokenizer_output(
    spark, odd_corpus, monkeypatch, name
):
    monkeypatch.setattr(subwords, "MAX_CACHE_BYTES", 100_000)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 20_000)
    docs_df = read_table(spark, odd_corpus, "documents").repartition(3)
    pieces = pack(
        docs_df, resolve_tokenizer_path(name), capacity=512, pool_tokens=20_000
    ).collect()
    assert (
        max(check_contiguous_lengths(pieces, "sequence_id", "offset").values()) == 512
    )
    reassembled = {
        doc_id: b"".join(piece.token_ids for piece in doc_pieces)
        for doc_id, doc_pieces in groupby(sorted(pieces), lambda piece: piece.doc_id)
    }
    expected = token_ids(odd_corpus, resolve_tokenizer_path(name))
    assert reassembled == {doc_id: ids.tobytes() for doc_id, ids in expected.items()}


def test_query_checksums_each_piece_and_pads_one_sequence(spark, odd_corpus):
    ids_by_doc = token_ids(odd_corpus, resolve_tokenizer_path(DEFAULT_TOKENIZER))
    pieces = queries.packed_sequences(spark, odd_corpus).collect()
    assert check_contiguous_lengths(pieces, "doc_id", "start") == {
        d: len(ids) for d, ids in ids_by_doc.items()
    }
    for piece in pieces:
        ids = ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
    assert set(
        sorted(check_contiguous_lengths(pieces, "sequence_id", "offset").values())[1:]
    ) == {2048}


def test_packing_preserves_duplicate_rows(repeated_rows):
    pieces = sorted(pack(repeated_rows).collect(), key=lambda piece: piece.offset)
    assert [piece.doc_id for piece in pieces] == [1, 1, 1, 2]
