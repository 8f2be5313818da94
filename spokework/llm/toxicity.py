"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No negative labels are needed. Unlabelled text is a mixture with a known fraction of toxic text
(the class prior), so the loss on non-toxic text is the loss on the mixture minus the prior-weighted
loss on confirmed toxic text. A flexible model can overfit and drive this estimate below zero, so it
is kept non-negative (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator",
2017). The sigmoid loss is bounded, which limits the effect of a chance excess of confirmed texts.

The model is linear in its features (``cues``): hashed words and word prefixes that are
significantly more frequent in the confirmed texts than in the corpus. Each document is reduced to
a sparse feature set, and documents with the same set are aggregated into one weighted row, so every
training step can cover the whole corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.logistic import sigmoid
from spokework.llm.scratch import (
    select_id_and_text,
    scratch,
    ensure_materialized,
    repartition_small_input,
)
from spokework.llm.words import TokenizedTexts, hash_combine
from spokework.plans.sizing import estimate_input_bytes

# Terms are hashed to this many bits, which bounds every term table regardless of corpus size.
_TERM_HASH_BITS = 24

# Lengths, in bytes, of the word prefixes used as terms. Prefixes generalize to unseen inflections.
_STEM_BYTES = (4, 5, 6, 7, 8)

_SEPARATORS = bytes(
    set(range(0x80)) - set((string.ascii_letters + string.digits).encode())
)

# Sums use integer multiples of this unit, so that they do not depend on row order.
_FIXED_POINT_UNIT = 2.0**-20

# Target bytes of materialized feature sets per task in a training step.
_STEP_TASK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and training.

    A term is selected as a feature if the log-likelihood ratio of its overrepresentation in the
    confirmed texts is at least ``evidence``, and the estimated toxic fraction of the texts that
    contain it is at least ``purity``. The ``ridge`` (L2) penalty is scaled relative to the loss of
    one confirmed text.
    """

    evidence: float = 5.0
    purity: float = 0.5
    steps: int = 30
    learning_rate: float = 0.7
    ridge: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model made up of sorted feature hashes (``cues``), their weights and a bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5) per row.

        The full text is scored, and each feature counts once regardless of text length. Null or
        empty text scores the same as text with no features. Other columns are ignored.
        """
        features = self.cues
        weights = self.weights
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, rows, indices in _find_terms(batches, features):
                scores = sigmoid(bias + np.bincount(rows, weights[indices], len(batch)))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored = repartition_small_input(select_id_and_text(docs)).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on all confirmed toxic and unlabelled rows, each with ``doc_id`` and ``text``.

    ``prior`` is the toxic fraction of ``unlabelled``, which may include the positives. Duplicate
    rows count once per occurrence, and null text is treated as empty. If either DataFrame is empty
    or the prior is 0 or 1, training is skipped and every score equals the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    clipped_prior = min(max(prior, 1e-9), 1 - 1e-9)
    bias = math.log(clipped_prior / (1 - clipped_prior))
    unlabelled = repartition_small_input(
        ensure_materialized(select_id_and_text(unlabelled))
    )
    with scratch(positives.sparkSession) as materialize:
        positives = materialize(select_id_and_text(positives))
        row_counts = positives.count(), unlabelled.count()
        if not all(row_counts) or prior in (0, 1):
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)
        features = _select_features(positives, unlabelled, row_counts, prior, config)
        feature_sets = materialize(
            _count_feature_sets(positives, features, True).union(
                _count_feature_sets(unlabelled, features, False)
            )
        )
        initial_weights = np.append(np.zeros(len(features)), bias)
        weights = _minimise_risk(
            feature_sets, initial_weights, row_counts, prior, config
        )
    return ToxicityModel(features, weights[:-1], float(weights[-1]))


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_confirmed: int = 200_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Run ``fit_toxicity`` with all ``docs`` as unlabelled and those with ``toxic`` 1 as positives.

    At most ``max_confirmed`` positives are used, sampled by a hash of ``doc_id``. Labels of 0 are
    used only to estimate the prior, and other values are ignored. A document with conflicting
    labels is treated as toxic.
    """
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    with scratch(docs.sparkSession) as materialize:
        doc_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        prior = doc_labels.agg(F.avg("toxic")).first()[0] or 0.0
        toxic_ids = doc_labels.where("toxic = 1").select("doc_id")
        sampled_ids = toxic_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_confirmed
        )
        positives = docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
        return fit_toxicity(positives, docs, prior, config)


def risk_gradient(
    positive_stats: np.ndarray, unlabelled_stats: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient used to minimise the non-negative PU risk.

    Each array holds the gradient of a dataset's mean score, followed by the mean itself. If the
    estimated loss on non-toxic text is below zero, the step only pushes that estimate back up.
    """
    negative_risk = unlabelled_stats - prior * positive_stats
    positive_risk = -prior * positive_stats
    return (
        positive_risk + negative_risk if negative_risk[-1] >= 0 else -negative_risk
    )[:-1]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every term occurrence."""
    words = TokenizedTexts(pc.ascii_lower(texts), _SEPARATORS)
    lengths = words.ends - words.starts
    prefixes = words.read(words.starts, lengths)
    rows, hashes = [words.rows], [words.hashes()]
    for length in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= length)
        rows.append(words.rows[eligible])
        hashes.append(hash_combine(prefixes[eligible] << 64 - 8 * length, length))
    return np.concatenate(rows), (np.concatenate(hashes) >> 64 - _TERM_HASH_BITS).view(
        np.int64
    )


def _find_terms(
    batches: Iterator[pa.RecordBatch], vocab: np.ndarray | None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with the row and ``vocab`` index of each distinct match per row.

    If ``vocab`` is None, every term matches and its hash is used as the index.
    """
    in_vocab = np.zeros(1 << _TERM_HASH_BITS, bool)
    in_vocab[slice(None) if vocab is None else vocab] = True
    for batch in ragged.slice_text_batches(batches):
        rows, terms = _terms(batch["text"])
        is_match = in_vocab[terms]
        pairs = np.sort(terms[is_match] << 32 | rows[is_match])
        pairs = pairs[ragged.run_offsets(pairs)[:-1]]
        terms = pairs >> 32
        yield batch, pairs & 0xFFFFFFFF, (
            terms if vocab is None else np.searchsorted(vocab, terms)
        )


def _compute_document_frequencies(
    texts: DataFrame, vocab: np.ndarray | None, min_doc_freq: int
) -> list[np.ndarray]:
    """Return sorted indices and document frequencies of terms in ``min_doc_freq`` or more texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(
            1 << _TERM_HASH_BITS if vocab is None else len(vocab), np.int32
        )
        for _, _, indices in _find_terms(batches, vocab):
            offsets = ragged.run_offsets(indices)
            counts[indices[offsets[:-1]]] += np.diff(offsets)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "count": counts[indices]})

    counts = texts.mapInArrow(count_terms, "place long, count int").groupBy("place")
    frequent_terms = counts.agg(F.sum("count").alias("count")).where(
        F.col("count") >= min_doc_freq
    )
    return [
        column.to_numpy()
        for column in frequent_terms.toArrow().sort_by("place").columns
    ]


def _select_features(
    positives: DataFrame,
    unlabelled: DataFrame,
    row_counts: tuple[int, int],
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    terms, observed = _compute_document_frequencies(positives, None, 3)
    indices, counts = _compute_document_frequencies(unlabelled, terms, 1)
    corpus_counts = np.ones(len(terms))
    corpus_counts[indices] = counts
    expected = corpus_counts * row_counts[0] / row_counts[1]
    log_likelihood_ratio = observed * np.log(observed / expected) - (
        observed - expected
    )
    meets_purity = (observed > expected) & (
        prior * observed >= config.purity * expected
    )
    return terms[meets_purity & (log_likelihood_ratio >= config.evidence)]


def _count_feature_sets(
    texts: DataFrame, features: np.ndarray, is_positive: bool
) -> DataFrame:
    """Count the texts with each distinct set of ``features``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, indices in _find_terms(batches, features):
            offsets = ragged.counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            indices_by_row = indices[np.argsort(rows, kind="stable")].astype(np.int32)
            yield pa.record_batch({"cues": ragged.to_lists(indices_by_row, offsets)})

    counts = (
        texts.mapInArrow(extract_features, "cues array<int>").groupBy("cues").count()
    )
    return counts.withColumn("confirmed", F.lit(is_positive))


def _minimise_risk(
    feature_sets: DataFrame,
    weights: np.ndarray,
    row_counts: tuple[int, int],
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Run full-batch Adam starting from ``weights``, whose last element is the bias."""
    # Each task emits up to two sums per feature per step, however few rows it reads, so base the
    # number of tasks on data size rather than file count.
    feature_sets = feature_sets.coalesce(
        1 + estimate_input_bytes(feature_sets) // _STEP_TASK_BYTES
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        positive_sums, unlabelled_sums = _aggregate_scores(feature_sets, weights)
        gradient = risk_gradient(
            positive_sums / row_counts[0], unlabelled_sums / row_counts[1], prior
        )
        gradient[:-1] += config.ridge * prior / row_counts[0] * weights[:-1]
        first_moment += (gradient - first_moment) * 0.5
        second_moment += (gradient**2 - second_moment) * 0.2
        direction = (
            first_moment
            / (1 - 0.5**step)
            / (np.sqrt(second_moment / (1 - 0.8**step)) + 1e-12)
        )
        weights = (
            weights - config.learning_rate * (1 - (step - 1) / config.steps) * direction
        )
        # Keep feature weights non-negative so that padding a text cannot mask its toxic features.
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _aggregate_scores(feature_sets: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the two input arrays for ``risk_gradient``, as sums over all texts, not means."""
    width = len(weights) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, width), np.int64)
        for batch in batches:
            feature_indices, offsets = ragged.from_lists(batch["cues"])
            rows = ragged.parent_indices(np.diff(offsets))
            scores = sigmoid(
                weights[-1] + np.bincount(rows, weights[feature_indices], len(batch))
            )
            is_positive = batch["confirmed"].to_numpy(zero_copy_only=False)
            for total, mask in zip(totals, (is_positive, ~is_positive)):
                counts = batch["count"].to_numpy() * mask
                gradients = counts * _to_fixed_point(scores * (1 - scores))
                np.add.at(total, feature_indices, gradients[rows])
                total[-2:] += gradients.sum(), counts @ _to_fixed_point(scores)
        indices = np.flatnonzero(totals)
        yield pa.record_batch({"place": indices, "total": totals.ravel()[indices]})

    aggregated = (
        feature_sets.mapInArrow(sum_partition, "place long, total long")
        .groupBy("place")
        .sum("total")
    )
    indices, totals = (column.to_numpy() for column in aggregated.toArrow().columns)
    return np.bincount(indices, totals * _FIXED_POINT_UNIT, 2 * width).reshape(2, width)


def _to_fixed_point(values: np.ndarray) -> np.ndarray:
    return np.rint(values / _FIXED_POINT_UNIT).astype(np.int64)
