"""Subword token IDs from pretrained tokenizers, computed per distinct word, not per occurrence.

Encoders take a batch of texts and return a flat array of token IDs with per-text offsets.
"""

import base64
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm.batches import (
    TokenizedTexts,
    to_utf8_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

ID_TYPE = np.dtype("<u4")

MAX_TOKENIZER_BYTES = 64 * 2**20
MAX_CACHE_BYTES = 40 * 2**20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_MARKS = ("", ".", ",")
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")

EncodedTexts = tuple[np.ndarray, np.ndarray]
Encoder = TypeVar("Encoder")


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a file in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer(Generic[Encoder]):
    """A broadcast tokenizer file. Each worker builds one encoder and reuses it across tasks."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[str], Encoder]):
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        self._sent = spark.sparkContext.broadcast(
            {"file": Path(path).read_text(encoding="utf-8")}
        )
        self._build = build

    @property
    def encoder(self) -> Encoder:
        worker_cache = self._sent.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = self._build(worker_cache["file"])
        return worker_cache["encoder"]


def gather_token_ids(
    encoded_words: EncodedTexts, codes: np.ndarray, text_offsets: np.ndarray
) -> EncodedTexts:
    """Gather the token IDs of texts whose words are given as indices into ``encoded_words``."""
    ids, offsets = encoded_words
    starts = offsets[codes]
    lengths = offsets[codes + 1] - starts
    return (
        ids[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths)[text_offsets],
    )


class TiktokenEncoder:
    """Byte-pair encoder built from a ``tiktoken`` ranks file. Prefixes each word with a space."""

    # BPE merging takes quadratic time, so very long words are encoded in chunks.
    _PIECE = " ?[^ ]{1,64}"

    def __init__(self, file: str):
        entries = map(str.split, file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=self._PIECE, mergeable_ranks=ranks, special_tokens={}
        )
        self.n_ids = self._encoding.n_vocab
        self._starts_word = np.zeros(self.n_ids, np.bool_)
        self._starts_word[
            [rank for token, rank in ranks.items() if token.startswith(b" ")]
        ] = True

    def encode_each(self, words: pa.Array) -> EncodedTexts:
        """Encode individual words, returning token IDs and per-word offsets."""
        joined_text = b" ".join([b"", *to_utf8_bytes(words)]).decode(errors="replace")
        ids = np.array(self._encoding.encode_ordinary(joined_text), ID_TYPE)
        return ids, np.append(np.flatnonzero(self._starts_word[ids]), len(ids))

    def encode_words(self, words: TokenizedTexts) -> EncodedTexts:
        """Encode texts that are already split into words."""
        return gather_token_ids(
            self.encode_each(words.distinct), words.codes, words.bounds
        )


class HuggingFaceEncoder:
    """Encoder that exactly matches a ``tokenizers`` JSON file, without adding special tokens.

    If the tokenizer drops whitespace, a text's token IDs are the concatenated IDs of its words.
    Most words repeat, so in that case their IDs are served from a size-limited cache.
    """

    def __init__(self, file: str):
        self._tokenizer = Tokenizer.from_str(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in ("So", "it,", "is", "7") for token in self._ids_of(word)
        ]
        self._drops_white_space = self._ids_of(" So it,\n\tis  7 ") == per_word_ids
        self._words = pa.chunked_array([], pa.large_binary())
        self._ids = array("I")
        self._bounds = array("q", [0])
        self._ids_of_word = self._shortcut() or self._ids_of

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _shortcut(self) -> Callable[[str], list[int]] | None:
        """Return a fast-path word encoder if probes show that letters are normalized independently.

        Normalization and pre-tokenization dominate encoding time. For a plain word, they reduce
        to a per-character translation table.
        """
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if not (self._drops_white_space and normalizer and splitter):
            return None
        normalized = (
            splitter.pre_tokenize_str(normalizer.normalize_str(c))
            for c in _LATIN_LETTERS
        )
        char_map = {
            ord(letter): "".join(piece for piece, _ in pieces)
            for letter, pieces in zip(_LATIN_LETTERS, normalized)
        }
        tokenize = self._tokenizer.model.tokenize
        punct_ids = {m: self._ids_of(m) for m in _MARKS}

        def encode_word(word: str) -> list[int]:
            if match := _PLAIN_WORD.fullmatch(word):
                return [
                    t.id for t in tokenize(match[1].translate(char_map))
                ] + punct_ids[match[2]]
            return self._ids_of(word)

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [
            f"xq{part}Zz{punct}"
            for part in [_LATIN_LETTERS, *added_tokens]
            for punct in _MARKS
        ]
        return (
            encode_word
            if all(encode_word(p) == self._ids_of(p) for p in probes)
            else None
        )

    def _cached(self, words: pa.Array) -> np.ndarray:
        """Cache any missing words and return each word's cache index. Words must be distinct."""
        cache_indices = np.full(len(words), -1)
        n_cached = len(self._words)
        input_indices = pc.index_in(self._words, words)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = n_cached + np.arange(len(misses))
        self._words = pa.chunked_array([*self._words.chunks, words.take(misses)])
        for word in to_utf8_bytes(self._words.chunks[-1]):
            self._ids.extend(self._ids_of_word(word.decode(errors="replace")))
            self._bounds.append(len(self._ids))
        return cache_indices

    def _trim_cache(self) -> None:
        """Evict the newest words if the cache is full; earlier words tend to be more frequent."""
        if (
            self._words.nbytes + 4 * len(self._ids) + 8 * len(self._bounds)
            > MAX_CACHE_BYTES
        ):
            self._words = pa.chunked_array(self._words.chunks[:-1], self._words.type)
            del self._bounds[len(self._words) + 1 :]
            del self._ids[self._bounds[-1] :]

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode full texts, returning token IDs and per-text offsets."""
        if not self._drops_white_space:
            ids_per_text = [
                np.array(self._ids_of(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), lengths_to_offsets(
                [len(ids) for ids in ids_per_text]
            )
        words = split_words(texts, lower=False)
        cache_indices = self._cached(words.distinct)
        encoded = gather_token_ids(
            (np.asarray(self._ids), np.asarray(self._bounds)),
            cache_indices[words.codes],
            words.bounds,
        )
        self._trim_cache()
        return encoded
