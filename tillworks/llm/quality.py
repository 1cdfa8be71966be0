"""A weakly supervised quality classifier that needs no labelled documents.

Overlapping heuristic labelling functions vote on every document. A label model estimates their
accuracies from their agreement, and its posterior probabilities are used to train a linear scorer
over hashed features. The scorer also covers documents on which the labelling functions abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_binary_array,
    byte_view,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    sum_segments,
)
from tillworks.llm.tables import (
    doc_id,
    drop_rows,
    row_key,
    store,
    ensure_materialized,
    text_bytes,
)
from tillworks.llm.text_signals import FEATURE_BITS, LABELLERS, Words
from tillworks.llm.weak_labels import LabelModel, fit_label_model, logistic

_SLICE_BYTES = 1 << 17
_WORDS_PER_EXAMPLE = 256
_MINIBATCH_SIZE = 64
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class QualityModel:
    """A label model, and the weights and bias of the linear scorer trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def labeller_accuracies(self) -> dict[str, float]:
        """Return each labelling function's estimated accuracy when it does not abstain."""
        return dict(zip(LABELLERS, self.labels.accuracies.tolist()))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, from its mean word weight."""
        words = Words(texts)
        totals = sum_segments(self.weights.take(words.features()), words.bounds).sum(
            axis=1
        )
        return logistic(totals / np.maximum(words.counts, 1) + self.bias) * (
            words.counts > 0
        )


def train_quality_model(
    docs: DataFrame, max_examples: int = 10_000, steps: int = 600, seed: int = 0
) -> QualityModel:
    """Fit the label model on the votes for all ``docs``, and the scorer on a bounded sample.

    Up to ``max_examples`` distinct texts are sampled by hash, each represented by at most 256
    evenly spaced words. If there are no words to train on, every non-blank text scores 0.5.
    """
    texts = docs.select(text_bytes())
    votes = map_texts(texts, _compute_votes, "votes binary", _SLICE_BYTES)
    # Safe to collect: there are at most 3 ** len(LABELLERS) distinct vote patterns.
    patterns = store(votes.groupBy("votes").count(), "votes").toArrow().sort_by("votes")
    counts = patterns["count"].to_numpy()
    label_model = fit_label_model(_unpack_votes(patterns["votes"]), counts)

    hashed = texts.withColumn("lot", F.xxhash64(F.lit(seed), "text"))
    sampled = hashed.filter(
        F.col("lot") / 2.0**64 + 0.5 <= max_examples / max(int(counts.sum()), 1)
    )
    schema = "lot long, votes binary, features array<int>"
    examples = store(
        map_texts(sampled, _build_training_examples, schema, _SLICE_BYTES), "examples"
    )
    examples = examples.filter("size(features) > 0").dropDuplicates(["lot"])
    examples = examples.orderBy("lot").limit(max_examples).toArrow()
    targets = label_model.posterior(_unpack_votes(examples["votes"]))
    weights, bias = _fit_scorer(
        examples["features"].combine_chunks(), targets, steps, seed
    )
    return QualityModel(label_model, weights, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1), ``keep`` (``score >= threshold``) and row_key per row.

    Null or blank text scores 0. The score depends only on the text.
    """
    docs = ensure_materialized(docs)
    scores = map_texts(
        docs.select(doc_id(), row_key(docs), text_bytes()),
        lambda batch: (batch["doc_id"], model.score(batch["text"]), batch["row_key"]),
        "doc_id long, score double, row_key long",
        _SLICE_BYTES,
    )
    meets_threshold = (F.col("score") >= threshold).alias("keep")
    return store(scores, "quality").select(
        "doc_id", "score", meets_threshold, "row_key"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    docs = ensure_materialized(docs)
    low_quality = score_quality(docs, model, threshold).filter("NOT keep")
    return drop_rows(docs, row_key(docs), low_quality.select("row_key"))


def _pack_votes(words: Words) -> pa.Array:
    """Encode each text's votes as binary, one byte per labelling function."""
    return to_binary_array(words.votes(), np.arange(len(words.bounds)) * len(LABELLERS))


def _unpack_votes(votes: pa.ChunkedArray) -> np.ndarray:
    return byte_view(votes.combine_chunks())[0].reshape(-1, len(LABELLERS))


def _compute_votes(batch: pa.RecordBatch) -> Columns:
    return [_pack_votes(Words(batch["text"]))]


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    sample_sizes = np.minimum(words.counts, _WORDS_PER_EXAMPLE)
    doc_indices = np.repeat(np.arange(len(sample_sizes)), sample_sizes)
    word_indices = (
        words.bounds[doc_indices]
        + concat_ranges(0, sample_sizes)
        * words.counts[doc_indices]
        // sample_sizes[doc_indices]
    )
    features = words.features()[word_indices]
    offsets = lengths_to_offsets(sample_sizes * features.shape[1])
    return (
        batch["lot"],
        _pack_votes(words),
        pa.ListArray.from_arrays(offsets, features.ravel()),
    )


def _fit_scorer(
    examples: pa.ListArray, targets: np.ndarray, steps: int, seed: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft ``targets`` with AdaGrad. The last weight is the bias."""
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    squared_grad_sums = np.full(len(weights), 1e-6)
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(examples) else 0):
        batch_indices = rng.integers(len(examples), size=_MINIBATCH_SIZE)
        batch = examples.take(batch_indices)
        features = batch.flatten().to_numpy()
        example_indices = batch.value_parent_indices().to_numpy()
        # Average over the words in each text; each word contributes two features.
        values = 2 / batch.value_lengths().to_numpy()[example_indices]
        log_odds = (
            np.bincount(example_indices, weights[features] * values) + weights[-1]
        )
        errors = (logistic(log_odds) - targets[batch_indices]) / _MINIBATCH_SIZE
        active_features, inverse = np.unique(
            np.append(features, len(weights) - 1), return_inverse=True
        )
        gradient = np.bincount(
            inverse, np.append(errors[example_indices] * values, errors.sum())
        )
        squared_grad_sums[active_features] += gradient**2
        weights[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_features])
        )
    return weights[:-1].astype(np.float32), float(weights[-1])
