"""Score documents with a causal self-attention model trained on the corpus itself.

A softmax over all subwords would cost a thousand times as much as the rest of the network, so the
model uses a class-factored softmax. The network predicts the next subword's class from the context,
and the subword's within-class probability comes from counts over all training text. The product
sums to one over the vocabulary.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.attention import (
    CONTEXT_LENGTH,
    PAD_ID,
    Adam,
    AttentionNetwork,
    Weights,
    init_weights,
)
from starsift.llm.batches import (
    lengths_to_offsets,
    iter_chunks,
    offsets_to_segment_ids,
    concat_ranges,
    split_words,
)
from starsift.llm.subwords import (
    TiktokenEncoder,
    BroadcastTokenizer,
    resolve_tokenizer_path,
)
from starsift.llm.tables import select_id_and_text
from starsift.llm.word_counts import (
    FREQUENT_PART_SCHEMA,
    WordCounts,
    count_words,
    finalize_unigram_scores,
    score_frequent_words,
)
from starsift.plans.parallelism import spread
from starsift.plans.staging import Workspace, stage

DEFAULT_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

N_CLASSES = 48
STRIDE = CONTEXT_LENGTH // 2
NO_TOKEN = -1

# Partitions with fewer windows are coalesced, since averaging many short runs converges slowly.
WINDOWS_PER_TASK = 20_000
WINDOWS_AT_ONCE = 2048
# One rate per training pass, in which tasks train independently before their weights are averaged.
LEARNING_RATES = (0.02, 0.015, 0.01, 0.004)


class Vocabulary(NamedTuple):
    """Per-token lookup arrays for the input id, class and log10 within-class probability.

    The tokenizer's ids are followed by a shared BOS/EOS token and ``NO_TOKEN``.
    """

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_shares: np.ndarray

    @property
    def end(self) -> int:
        return len(self.inputs) - 2


class LanguageModel(NamedTuple):
    """A network trained on ``n_learned`` tokens, with everything needed for inference."""

    tokenizer: BroadcastTokenizer[TiktokenEncoder]
    vocabulary: Vocabulary
    weights: Weights
    word_counts: WordCounts
    n_learned: int


def build_vocabulary(counts: np.ndarray) -> Vocabulary:
    """Bin tokens by descending frequency into classes of roughly equal probability mass.

    Each observed token gets its own embedding. Unseen tokens share one untrained embedding.
    """
    probs = (counts + 0.1) / (counts + 0.1).sum()
    order = np.argsort(-probs, kind="stable")
    rank = np.argsort(order)
    exclusive_cdf = (np.cumsum(probs[order]) - probs[order])[rank]
    _, classes = np.unique((exclusive_cdf * N_CLASSES).astype(int), return_inverse=True)
    class_probs = np.bincount(classes, probs)
    input_ids = PAD_ID + 1 + np.minimum(rank, np.count_nonzero(counts))
    return Vocabulary(
        np.append(input_ids, PAD_ID),
        np.append(classes, 0),
        np.append(np.log10(probs / class_probs[classes]), 0),
        class_probs,
    )


def _count_subwords(
    batches: Iterable[pa.RecordBatch], tokenizer: BroadcastTokenizer[TiktokenEncoder]
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder
    counts = np.zeros(encoder.n_ids)
    for chunk in iter_chunks(batches, "word"):
        ids, offsets = encoder.encode_each(chunk["word"])
        counts += np.bincount(
            ids, chunk["n"].to_numpy()[offsets_to_segment_ids(offsets)], encoder.n_ids
        )
    yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})


def _compute_token_counts(
    words: WordCounts, tokenizer: BroadcastTokenizer[TiktokenEncoder]
) -> np.ndarray:
    """Compute subword counts from the word counts, with the EOS count as the last element."""
    count_subwords = partial(_count_subwords, tokenizer=tokenizer)
    partial_counts = spread(words.table).mapInArrow(count_subwords, "id long, n double")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(tokenizer.encoder.n_ids)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.append(counts, words.n_texts)


def build_training_windows(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Build input windows and next-token class targets, covering each subword and EOS once."""
    lengths = np.diff(offsets) + 1
    padded_offsets = CONTEXT_LENGTH * lengths_to_offsets(-(-lengths // CONTEXT_LENGTH))
    positions = concat_ranges(padded_offsets[:-1], lengths)
    inputs, targets = np.full((2, padded_offsets[-1]), PAD_ID, np.int32)
    inputs[positions] = vocabulary.inputs.take(
        np.insert(ids, offsets[:-1], vocabulary.end)
    )
    targets[positions] = vocabulary.classes.take(
        np.insert(ids, offsets[1:], vocabulary.end)
    )
    return inputs.reshape(-1, CONTEXT_LENGTH), targets.reshape(-1, CONTEXT_LENGTH)


def _train_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer[TiktokenEncoder],
    vocabulary: Vocabulary,
    weights: Weights,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    """Train on a partition and yield its target count and weight deltas scaled by that count."""
    encoder = tokenizer.encoder
    optimiser = Adam(weights, rate)
    n_targets = 0
    for chunk in iter_chunks(batches):
        encoded = encoder.encode_words(split_words(chunk["text"]))
        inputs, targets = build_training_windows(*encoded, vocabulary)
        order = np.random.default_rng(n_targets).permutation(len(inputs))
        optimiser.learn(inputs[order], targets[order])
        n_targets += int(np.count_nonzero(inputs != PAD_ID))
    deltas = [
        (optimiser.weights[name] - initial).ravel() for name, initial in weights.items()
    ]
    scaled_delta = n_targets * np.concatenate(deltas)
    yield pa.record_batch({"n": [n_targets], "move": [scaled_delta.tobytes()]})


def _run_training_pass(
    texts: DataFrame, model: LanguageModel, rate: float
) -> LanguageModel:
    """Train on each partition independently and average the weight deltas via tree aggregation."""
    weights = model.weights
    train_partition = partial(
        _train_partition,
        tokenizer=model.tokenizer,
        vocabulary=model.vocabulary,
        weights=weights,
        rate=rate,
    )

    def sum_updates(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1]

    n_targets, delta_sum = (
        texts.mapInArrow(train_partition, "n long, move binary")
        .rdd.map(lambda row: (row.n, np.frombuffer(row.move, np.float32)))
        .treeAggregate((0, 0), sum_updates, sum_updates, depth=3)
    )
    if not n_targets:
        return model
    deltas = np.split(
        delta_sum / n_targets, np.cumsum([w.size for w in weights.values()])[:-1]
    )
    new_weights = {
        name: w + delta.reshape(w.shape)
        for (name, w), delta in zip(weights.items(), deltas)
    }
    return model._replace(weights=new_weights, n_learned=model.n_learned + n_targets)


def train(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Compute word and subword counts and train the attention network on the full corpus.

    Training runs for one epoch, in which every subword is the target of one gradient step.
    Documents are assigned to training passes by id hash. Tasks train on their own partitions, so
    only weights are sent over the network.

    A null or empty text contributes only its EOS token, and duplicate rows are counted each time.
    With no documents, all subwords are equally likely.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents, id_col, text_col)
    tokenizer = BroadcastTokenizer(
        spark,
        tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER),
        TiktokenEncoder,
    )
    word_counts = count_words(spread(texts))
    token_counts = _compute_token_counts(word_counts, tokenizer)
    vocabulary = build_vocabulary(token_counts)
    weights = init_weights(vocabulary.inputs.max() + 1, vocabulary.class_shares, seed)
    model = LanguageModel(tokenizer, vocabulary, weights, word_counts, n_learned=0)

    n_passes = len(LEARNING_RATES)
    assigned_pass = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_passes))
    max_partitions = max(
        1,
        math.ceil(token_counts.sum() / (n_passes * WINDOWS_PER_TASK * CONTEXT_LENGTH)),
    )
    for pass_index, rate in enumerate(LEARNING_RATES):
        pass_texts = (
            texts.filter(assigned_pass == pass_index)
            .select("text")
            .coalesce(max_partitions)
        )
        model = _run_training_pass(pass_texts, model, rate)
    return model


def log10_probabilities(
    ids: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
    network: AttentionNetwork,
) -> np.ndarray:
    """Return the total log10 probability of each text's subwords and EOS token.

    Sliding windows overlap by half, and only the second half of each is scored. Every token is
    therefore scored once, with at least half a window of context where available.
    """
    lengths = np.diff(offsets)
    # Each text takes one stride of padding, then BOS, its ids and EOS, padded to whole strides.
    padded_offsets = STRIDE * lengths_to_offsets((lengths + 1) // STRIDE + 2)
    bos_positions = padded_offsets[:-1] + STRIDE
    tokens = np.full(padded_offsets[-1] + STRIDE + 1, NO_TOKEN, np.int32)
    tokens[bos_positions] = tokens[bos_positions + lengths + 1] = vocabulary.end
    tokens[concat_ranges(bos_positions + 1, lengths)] = ids

    windows = sliding_window_view(tokens, CONTEXT_LENGTH + 1)[::STRIDE]
    window_log_probs = np.zeros(len(windows))
    # Skip the window between two texts, which has no targets to score.
    valid_indices = np.flatnonzero(windows[:, -STRIDE] != NO_TOKEN)
    for start in range(0, len(valid_indices), WINDOWS_AT_ONCE):
        batch_indices = valid_indices[start : start + WINDOWS_AT_ONCE]
        batch = windows[batch_indices].astype(np.intp)
        inputs = batch[:, :-1]
        targets = batch[:, -STRIDE:]
        classes = vocabulary.classes.take(targets)
        class_log_probs = network.log10_chances(vocabulary.inputs.take(inputs), classes)
        target_mask = (inputs[:, -STRIDE:] != NO_TOKEN) & (targets != NO_TOKEN)
        token_log_probs = (
            class_log_probs + vocabulary.log_shares.take(targets)
        ) * target_mask
        window_log_probs[batch_indices] = token_log_probs.sum(axis=1)
    return np.add.reduceat(window_log_probs, padded_offsets[:-1] // STRIDE)


def _score_partition(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer[TiktokenEncoder],
    vocabulary: Vocabulary,
    weights: Weights,
    frequent: Broadcast,
) -> Iterator[pa.RecordBatch]:
    encoder = tokenizer.encoder
    network = AttentionNetwork(weights)
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        ids, offsets = encoder.encode_words(words)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_subwords": np.diff(offsets) + 1,
                "score": log10_probabilities(ids, offsets, vocabulary, network),
                **score_frequent_words(words, frequent.value),
            }
        )


def score(
    documents: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its log10 probability under the network and a baseline.

    ``score`` is the network's total over ``n_subwords``, and ``perplexity`` is per subword.
    ``base_score`` is an add-one smoothed unigram model's total over ``n_tokens``, of which
    ``n_known`` occur among the ``train_tokens``. Both models lowercase ASCII letters and count EOS
    as a token.

    A null or empty text is scored as EOS alone. Long texts are scored with a sliding window.
    Duplicate rows produce one output row. Rows with a null id and extra columns are ignored, and
    empty input returns no rows.
    """
    score_partition = partial(
        _score_partition,
        tokenizer=model.tokenizer,
        vocabulary=model.vocabulary,
        weights=model.weights,
        frequent=model.word_counts.frequent,
    )
    schema = f"doc_id long, n_subwords long, score double, {FREQUENT_PART_SCHEMA}"
    texts = spread(select_id_and_text(documents, id_col, text_col))
    partial_scores = stage(texts.mapInArrow(score_partition, schema))
    scores = finalize_unigram_scores(
        partial_scores, model.word_counts, "n_subwords", "score"
    )
    perplexity = F.pow(F.lit(10.0), -F.col("score") / F.col("n_subwords"))
    return scores.withColumn("perplexity", perplexity)
