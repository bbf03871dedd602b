import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import batches

PATTERNS = {
    batches.WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    batches.NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aZÉ9_ \n\v\x00\x1c😀"), min_size=1),
    st.sampled_from(list(PATTERNS)),
)
def test_split_words_matches_regex_tokenization(texts, separators):
    vocabulary, codes, offsets = batches.split_words(
        pa.array(["skipped", *texts])[1:], separators
    )
    tokens = [
        vocabulary.take(codes[start:end]).to_pylist()
        for start, end in pairwise(offsets)
    ]
    assert tokens == [
        re.findall(PATTERNS[separators], text.encode().lower()) for text in texts
    ]


def test_slice_by_size_covers_all_items_including_oversized_ones():
    bounds = [
        (part.start, part.stop)
        for part in batches.slice_by_size(np.array([4, 4, 4, 50, 0, 1]), 10)
    ]
    assert bounds == [(0, 3), (3, 4), (4, 6)]
    assert list(batches.slice_by_size(np.array([], int), 10)) == []
