"""Train the classifier that decides which candidate matches are PII."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, exists, explode, lit, xxhash64

from gustline.llm.columns import sanitize_text
from gustline.llm.pii.boosting import BoostedTrees
from gustline.llm.pii.examples import generate_synthetic_sentences
from gustline.llm.pii.patterns import PII_KINDS, find_candidate_matches, features

SAMPLE_CANDIDATES = 20_000

# Decision thresholds to try, ordered by distance from 0.5.
_THRESHOLDS = sorted(
    (step / 20 for step in range(2, 20)), key=lambda threshold: abs(threshold - 0.5)
)
# One in this many texts is held out from training for calibration.
_FOLDS = 3


@dataclass(frozen=True)
class SpanModel:
    """Calibrated boosted trees, plus the minimum probability for accepting a candidate of each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII of its kind."""
        return self.trees.probability(features(candidate))

    def threshold(self, kind: Column) -> Column:
        """Look up the decision threshold for a PII kind."""
        return create_map(
            *(lit(value) for entry in self.thresholds.items() for value in entry)
        )[kind]


def _best_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    def compute_cost(threshold: float) -> float:
        predictions = probabilities >= threshold
        return false_negative_cost * np.sum(labels & ~predictions) + np.sum(
            predictions & ~labels
        )

    return min(_THRESHOLDS, key=compute_cost)


def fit_span_model(
    annotated_docs: DataFrame,
    max_candidates: int = SAMPLE_CANDIDATES,
    n_trees: int = 24,
    depth: int = 4,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Fit a model on `text` and its ground-truth `spans` (`kind`, `start`, `end`). Null `spans` are treated as empty.

    A candidate is labeled positive if it overlaps a span of the same kind. Up to `max_candidates` are sampled by hash:
    two thirds train the trees, and the rest calibrate them and select the lowest-cost threshold per kind, where a
    false negative costs as much as `false_negative_cost` false positives. Raises `ValueError` on too few candidates.
    """
    candidate = col("candidate")
    is_positive = exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] < candidate["end"])
        & (candidate["start"] < span["end"]),
    )
    sample = (
        annotated_docs.select(sanitize_text().alias("text"), "spans")
        .select(
            "spans",
            xxhash64("text").alias("lot"),
            explode(find_candidate_matches(col("text"))).alias("candidate"),
        )
        .select(
            "lot",
            features(candidate).alias("features"),
            is_positive.eqNullSafe(True).alias("label"),
        )
        .orderBy("lot", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    is_held_out = np.array([row.lot % _FOLDS == 0 for row in sample])
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("the annotated texts hold too few candidates to learn from")
    feature_matrix, labels = np.array([row.features for row in sample]), np.array(
        [row.label for row in sample]
    )
    trees = BoostedTrees.fit(
        feature_matrix[~is_held_out], labels[~is_held_out], n_trees, depth
    )
    feature_matrix, labels = feature_matrix[is_held_out], labels[is_held_out]
    trees = trees.calibrated(feature_matrix, labels)
    probabilities = trees.probabilities(feature_matrix)
    # The feature vector starts with a one-hot encoding of the kind.
    kind_masks = {kind: feature_matrix[:, i] == 1 for i, kind in enumerate(PII_KINDS)}
    thresholds = {
        kind: _best_threshold(probabilities[mask], labels[mask], false_negative_cost)
        for kind, mask in kind_masks.items()
    }
    return SpanModel(trees, thresholds)


@lru_cache(maxsize=1)
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model fitted on synthetic sentences. Fitting on annotated documents from the corpus is more accurate."""
    return fit_span_model(generate_synthetic_sentences(spark))
