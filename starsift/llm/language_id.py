"""Identify languages with a string kernel and kernel ridge regression.

The kernel is a binary blended spectrum kernel: it counts the character n-grams of length one to
four that two texts share, normalised so that self-similarity is 1. The Nystrom approximation
compares texts with only a small set of landmarks. A one-vs-rest regression is fitted for each
language.

A long text contains nearly every n-gram, so texts are split into segments whose kernel values are
averaged, weighted by length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.batches import to_utf8_bytes, iter_chunks
from starsift.llm.tables import select_id_and_text, limit_arrow_batch_size
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
HASH_BITS = 13
SEGMENT_CHARS = 2000
SEGMENT_BATCH_SIZE = 256
MAX_LANGUAGES = 1000

# Fibonacci hashing: an odd multiplier near 2**32 / golden ratio distributes n-grams across buckets.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageClassifier(NamedTuple):
    """``kernel(text, landmarks) @ coefficients`` is near 1 for a text's language, else near 0."""

    languages: list[str]
    landmarks: list[str]
    coefficients: np.ndarray


def compute_ngram_spectra(segments: Sequence[str]) -> np.ndarray:
    """Return an L2-normalised n-gram presence vector per segment. Dot products are kernel values."""
    spectra = np.zeros((len(segments), 2**HASH_BITS), np.float32)
    for row, segment in zip(spectra, segments):
        code_points = np.frombuffer(
            f" {segment.lower()} ".encode("utf-32-le"), np.uint32
        )
        ngram_hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            ngram_hashes = (ngram_hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            row[(ngram_hashes >> np.uint32(32 - HASH_BITS)).astype(np.intp)] = 1
        row /= math.sqrt(row.sum())
    return spectra


def _split_into_segments(text: str) -> list[str]:
    """Split text into segments of roughly equal length, or return [] if it has no letters."""
    if not any(map(str.isalpha, text)):
        return []
    size = math.ceil(len(text) / math.ceil(len(text) / SEGMENT_CHARS))
    return [text[start : start + size] for start in range(0, len(text), size)]


def compute_kernel_matrix(texts: pa.Array, landmark_spectra: np.ndarray) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix as a length-weighted mean over segments."""
    row_indices, weights, segments = [], [], []
    for row_index, encoded in enumerate(to_utf8_bytes(texts)):
        text = encoded.decode(errors="replace")
        for segment in _split_into_segments(text):
            row_indices.append(row_index)
            weights.append([len(segment) / len(text)])
            segments.append(segment)
    kernel = np.zeros((len(texts), len(landmark_spectra)))
    for start in range(0, len(segments), SEGMENT_BATCH_SIZE):
        batch = slice(start, start + SEGMENT_BATCH_SIZE)
        weighted = (
            compute_ngram_spectra(segments[batch]) @ landmark_spectra.T
        ) * weights[batch]
        unique_rows, row_starts = np.unique(row_indices[batch], return_index=True)
        kernel[unique_rows] += np.add.reduceat(weighted, row_starts)
    return kernel


def _sum_moments(
    batches: Iterable[pa.RecordBatch], landmarks: list[str], n_languages: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's partial sum of [K'K | K'Y], where Y holds one-hot language labels."""
    landmark_spectra = compute_ngram_spectra(landmarks)
    moments = np.zeros((len(landmarks), len(landmarks) + n_languages))
    for chunk in iter_chunks(batches):
        kernel = compute_kernel_matrix(chunk["text"], landmark_spectra)
        moments += kernel.T @ np.hstack(
            [kernel, np.eye(n_languages)[chunk["label"].to_numpy()]]
        )
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def _solve_ridge(moments: np.ndarray, landmarks: list[str], ridge: float) -> np.ndarray:
    """Solve ridge regression on the Nystrom features and return the kernel coefficients."""
    landmark_spectra = compute_ngram_spectra(landmarks).astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_spectra @ landmark_spectra.T)
    nonzero_mask = eigenvalues > 1e-6
    projection = eigenvectors[:, nonzero_mask] / np.sqrt(eigenvalues[nonzero_mask])
    gram, targets = np.hsplit(projection.T @ moments, [len(landmarks)])
    regularised_gram = gram @ projection + ridge * np.eye(nonzero_mask.sum())
    return projection @ np.linalg.solve(regularised_gram, targets)


def _select_landmarks(sample: DataFrame, per_language: int) -> list[str]:
    """Take a segment at a hash-based offset from each language's first documents by ``draw``."""
    n_starts = F.greatest(F.length("text") - SEGMENT_CHARS + 1, F.lit(1))
    start = F.pmod(F.hash("doc_id"), n_starts) + 1
    segment = F.col("text").substr(start, F.lit(SEGMENT_CHARS)).alias("segment")
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw", "segment"))
    ranked = sample.select("label", "draw", segment).withColumn("turn", rank)
    return sorted(
        row.segment for row in ranked.filter(F.col("turn") <= per_language).collect()
    )


def train(
    documents: DataFrame,
    *,
    documents_per_language: int = 5000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
) -> LanguageClassifier:
    """Fit a classifier on the documents that have a language label.

    Stratified sampling by id hash selects about ``documents_per_language`` documents per language,
    or all of them if there are fewer. Landmarks are allocated equally, with at least one per
    language. Texts with no letters are excluded, and duplicate rows are counted each time.
    """
    language = F.col(language_col).cast("string").alias("language")
    labelled = select_id_and_text(documents, id_col, text_col, language).dropna(
        subset="language"
    )
    language_counts = dict(labelled.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_col} has more than {MAX_LANGUAGES} values")
    languages = sorted(language_counts)

    label = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("language")) - 1
    )
    fractions = F.lit(
        [documents_per_language / language_counts[name] for name in languages]
    )
    candidates = labelled.withColumns(
        {
            "label": label.cast("int"),
            "draw": F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53,
        }
    ).filter(F.col("draw") < F.get(fractions.cast("array<double>"), F.col("label")))
    with Workspace(documents.sparkSession) as workspace:
        sample = workspace.stage(candidates.filter(F.col("text").rlike(r"\p{L}")))
        landmarks = _select_landmarks(
            sample, max(1, n_landmarks // max(1, len(languages)))
        )
        if not landmarks:
            return LanguageClassifier([], [], np.zeros((0, 0)))
        sum_moments = partial(
            _sum_moments, landmarks=landmarks, n_languages=len(languages)
        )
        partial_sums = limit_arrow_batch_size(spread(sample)).mapInArrow(
            sum_moments, "cell long, value double"
        )
        cells = (
            partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
    moments = cells.sort_by("cell")["value"].to_numpy().reshape(len(landmarks), -1)
    return LanguageClassifier(
        languages, landmarks, _solve_ridge(moments, landmarks, ridge)
    )


def _predict_partition(
    batches: Iterable[pa.RecordBatch], classifier: LanguageClassifier
) -> Iterator[pa.RecordBatch]:
    landmark_spectra = compute_ngram_spectra(classifier.landmarks)
    languages = pa.array([*classifier.languages, UNDETERMINED])
    for chunk in iter_chunks(batches):
        scores = (
            compute_kernel_matrix(chunk["text"], landmark_spectra)
            @ classifier.coefficients
        )
        has_letter = chunk["has_letter"].to_numpy(zero_copy_only=False)
        predictions = np.where(
            has_letter, scores.argmax(axis=1), len(classifier.languages)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "language": languages.take(predictions),
                "score": np.clip(scores.max(axis=1), 0, 1) * has_letter,
            }
        )


def identify_languages(
    documents: DataFrame,
    classifier: LanguageClassifier,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Predict each document's ``language`` from its text, with the regression output as ``score``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    classifier had no training data. Ties resolve to the language that sorts first. Every segment of
    a long text contributes to the prediction. Duplicate rows are preserved. Rows with a null id and
    extra columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(documents, id_col, text_col)
    if not classifier.languages:
        defaults = {"language": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return texts.select("doc_id").withColumns(defaults)
    predict = partial(_predict_partition, classifier=classifier)
    flagged_texts = limit_arrow_batch_size(spread(texts)).withColumn(
        "has_letter", F.col("text").rlike(r"\p{L}")
    )
    return flagged_texts.mapInArrow(
        predict, "doc_id long, language string, score double"
    )
