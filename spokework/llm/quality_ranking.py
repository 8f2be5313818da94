"""A quality classifier trained on pairwise document preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(difference of strengths)``. Preferences do not define a boundary
between good and bad, so the decision threshold is set at a quantile of all strengths.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.llm import ragged
from spokework.llm.logistic import sigmoid, softplus
from spokework.llm.scratch import (
    select_id_and_text,
    scratch,
    repartition_small_input,
    stored,
)
from spokework.llm.words import (
    TokenizedTexts,
    byte_lookup_table,
    hash_combine,
    window_hashes,
)

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#$%&*+<=>@\\^_`|~",
    "brackets": b"()[]{}/",
    "exclamations": b"!?",
    "punctuation": b".,:;",
    "line_feeds": b"\n",
}
_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_NGRAM_SIZES = (1, 2, 5)

_RATIO_FEATURES = (
    *_BYTE_CLASSES,
    "letterless_words",
    "long_words",
    "stuttered_words",
    *(f"repeated_{n}_grams" for n in _NGRAM_SIZES),
    "brevity",
)
FEATURES = (*_RATIO_FEATURES, *(f"root_of_{name}" for name in _RATIO_FEATURES))

# Strengths are quantised and clipped, so their histogram is exact and bounded in size.
_STEP, _LIMIT = 1 / 1024, 128.0


def extract_text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``: the ``FEATURES`` of the full text, each in [0, 1]."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ragged.slice_text_batches(batches):
            ratios = _compute_ratio_features(TokenizedTexts(batch["text"]))
            values = np.hstack([ratios, np.sqrt(ratios)]).astype(np.float32).ravel()
            features = ragged.to_lists(
                values, np.arange(len(batch) + 1) * len(FEATURES)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return repartition_small_input(select_id_and_text(docs)).mapInArrow(
        featurize, "doc_id long, features array<float>"
    )


def preferences_from_labels(labels: DataFrame, draws: int = 8) -> DataFrame:
    """Sample pairs of a ``winner_id`` with ``quality`` 1 and a ``loser_id`` with ``quality`` 0.

    Each draw hashes the documents into as many buckets as the minority class has documents, and
    each bucket yields at most one pair, so the pair count grows linearly with the label count.
    """
    doc_labels = _aggregate_labels(labels)
    class_counts = dict(doc_labels.groupBy("good").count().collect())
    num_buckets = min(class_counts.values(), default=1)
    draw_hash = F.xxhash64("doc_id", "draw")

    def sample_doc_id(condition: Column) -> Column:
        return F.min_by("doc_id", F.when(condition, draw_hash))

    return (
        doc_labels.withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(draws))))
        .groupBy("draw", F.pmod(draw_hash, F.lit(num_buckets)))
        .agg(
            sample_doc_id(F.col("good")).alias("winner_id"),
            sample_doc_id(~F.col("good")).alias("loser_id"),
        )
        .select("winner_id", "loser_id")
        .dropna()
    )


def fit_bradley_terry(
    features: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit the weights that minimise the logistic loss on pairwise feature differences.

    At most ``max_pairs`` labelled pairs are used, sampled by hash. Duplicate pairs count each time,
    and pairs with an unknown or null id are ignored. With no pairs, all weights are 0.
    """
    pair_cols = ["winner_id", "loser_id"]
    sample = (
        preferences.select(*pair_cols)
        .dropna()
        .orderBy(F.xxhash64(*pair_cols), *pair_cols)
        .limit(max_pairs)
    )
    features_by_id = features.groupBy("doc_id").agg(F.min("features")).hint("merge")
    winners = features_by_id.toDF("winner_id", "winner")
    losers = features_by_id.toDF("loser_id", "loser")
    joined = sample.join(winners, "winner_id").join(losers, "loser_id")
    column = (
        joined.select(F.zip_with("winner", "loser", lambda a, b: a - b))
        .toArrow()
        .column(0)
    )
    differences = (
        ragged.from_lists(column)[0].reshape(-1, len(FEATURES)).astype(np.float64)
    )
    # Sort the rows so the floating-point sums, and therefore the weights, are deterministic.
    return _fit_newton(differences[np.lexsort(differences.T)], l2_penalty)


def with_strength(features: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``strength``, the clipped and quantised weighted sum of the features."""
    weighted_sum = sum(
        F.col("features")[i].cast("double") * float(w) for i, w in enumerate(weights)
    )
    clipped = F.greatest(F.least(weighted_sum, F.lit(_LIMIT)), F.lit(-_LIMIT))
    return features.select(
        "doc_id", (F.floor(clipped / _STEP) * _STEP).alias("strength")
    )


def find_best_quantile(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents to reject that misclassifies the fewest labelled ones.

    Ties go to the threshold in the widest gap between strengths. Returns 0 if no threshold does
    better than keeping every document.
    """
    gain = F.when(F.col("good"), -1).when(~F.col("good"), 1).otherwise(0)
    labelled = strengths.join(_aggregate_labels(labels), "doc_id", "left")
    values, counts, gains = _collect_histogram(labelled, F.count("*"), F.sum(gain))
    cumulative_gains = np.cumsum(gains)
    if cumulative_gains.max(initial=0) <= 0:
        return 0.0
    best_index = np.lexsort([np.diff(values, append=values[-1]), cumulative_gains])[-1]
    return counts[: best_index + 1].sum() / counts.sum()


def threshold_at_quantile(strengths: DataFrame, quantile: float) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 0 for the bottom ``quantile`` of documents.

    The score is the probability of being preferred to a document exactly at the threshold. The
    quantile is exact over all documents; tied strengths that straddle the threshold are all kept.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("quantile must be from 0 to 1")
    values, counts = _collect_histogram(strengths, F.count("*"))
    split_index = np.searchsorted(
        np.cumsum(counts), round(quantile * counts.sum()), "right"
    )
    bounds = np.concatenate([values[:1] - 1, values, values[-1:] + 1])[
        split_index : split_index + 2
    ]
    score = 1 / (1 + F.exp(float(bounds.sum() / 2) - F.col("strength")))
    return strengths.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def classify_quality(
    docs: DataFrame, labels: DataFrame, quantile: float | None = None
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality``) and classify every row by its text alone.

    Returns ``doc_id``, ``strength``, ``score`` and ``predicted``. The bottom ``quantile`` is
    rejected, by default the one from ``find_best_quantile``. Null text is scored as empty, and
    identical texts get the same score regardless of id. Extra columns and labels other than 0 and 1
    are ignored, and conflicting labels for a document resolve to good. Unless both classes are
    labelled, nothing is learned and every document is kept.
    """
    with scratch(docs.sparkSession) as materialize:
        features = materialize(extract_text_features(docs))
        labels = materialize(
            labels.select("doc_id", "quality").join(features, "doc_id", "left_semi")
        )
        weights = fit_bradley_terry(features, preferences_from_labels(labels))
        strengths = stored(with_strength(features, weights))
        if quantile is None:
            quantile = find_best_quantile(strengths, labels) if weights.any() else 0.0
    return threshold_at_quantile(strengths, quantile)


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))


def _collect_histogram(df: DataFrame, *aggregates: Column) -> list[np.ndarray]:
    table = df.groupBy("strength").agg(*aggregates).toArrow().sort_by("strength")
    return [column.to_numpy() for column in table.columns]


def _compute_ratio_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row of ``_RATIO_FEATURES`` per text."""
    n_bytes = np.diff(words.byte_offsets)
    n_words = np.maximum(words.counts, 1)
    hashes = words.hashes()

    def byte_ratio(byte_class: bytes) -> np.ndarray:
        positions = np.flatnonzero(byte_lookup_table(byte_class)[words.data])
        return np.diff(np.searchsorted(positions, words.byte_offsets)) / n_bytes

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return ragged.segment_sums(mask, words.offsets) / n_words

    def repeated_ngram_ratio(n: int) -> np.ndarray:
        starts = words.window_starts(n)
        rows = words.rows[starts]
        # With the row index in the upper bits, one sort groups each text's identical n-grams.
        keys = np.sort(
            rows.astype(np.uint64) << 40 | window_hashes(hashes, n)[starts] >> 24
        )
        return (
            np.bincount(rows[1:][keys[1:] == keys[:-1]], minlength=len(n_words))
            / n_words
        )

    has_letter = np.logical_or.reduceat(
        byte_lookup_table(_LETTERS)[words.data], words.starts
    )
    row_word_hashes = hash_combine(words.rows, hashes)
    return np.column_stack(
        [
            *map(byte_ratio, _BYTE_CLASSES.values()),
            word_ratio(~has_letter),
            word_ratio(words.ends - words.starts > 30),
            word_ratio(np.append(False, row_word_hashes[1:] == row_word_hashes[:-1])),
            *map(repeated_ngram_ratio, _NGRAM_SIZES),
            1 / n_words,
        ]
    )


def _fit_newton(differences: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Minimise mean ``softplus(-differences @ weights)`` plus an L2 term by damped Newton steps."""
    n_pairs = max(len(differences), 1)
    weights = np.zeros(differences.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            softplus(-differences @ candidate).sum() / n_pairs
            + l2_penalty * candidate @ candidate / 2
        )

    for _ in range(100):
        error_prob = sigmoid(-differences @ weights)
        gradient = l2_penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(weights)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights
