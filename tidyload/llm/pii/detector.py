"""Boosted-tree classifier for candidate spans, with probability calibration per PII kind."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from tidyload.llm.boosting import BoostedTrees, sigmoid
from tidyload.llm.columns import bounded_sample
from tidyload.llm.pii.examples import generate_synthetic_examples
from tidyload.llm.pii.features import extract_span_features
from tidyload.llm.pii.spans import KINDS, Span, find_candidate_spans

_N_TREES = 60
_DEPTH = 5
_HOLDOUT_INTERVAL = 4
_DEFAULT_N_TEXTS = 8000
_CALIBRATION_STEPS = 50

Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class Detector:
    """Boosted trees with a slope and intercept per PII kind to calibrate their log odds."""

    trees: BoostedTrees
    calibrations: Mapping[str, np.ndarray]

    @classmethod
    def fit(cls, examples: Iterable[Example]) -> "Detector":
        """Fit the trees, holding out every fourth text for calibration.

        A candidate is positive if its offsets exactly match a labelled span of any kind.
        """
        features, labels, kinds, holdout_mask = [], [], [], []
        for i, (text, true_spans) in enumerate(examples):
            true_offsets = {(span.start, span.end) for span in true_spans}
            for span in find_candidate_spans(text):
                features.append(extract_span_features(text, span))
                labels.append((span.start, span.end) in true_offsets)
                kinds.append(span.kind)
                holdout_mask.append(i % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1)
        if not features:
            raise ValueError("the examples hold nothing that looks like personal data")
        features, labels = np.array(features, np.float64), np.array(labels)
        kinds, holdout_mask = np.array(kinds), np.array(holdout_mask)
        trees = BoostedTrees.fit(
            features[~holdout_mask], labels[~holdout_mask], _N_TREES, _DEPTH
        )
        scores = trees.log_odds(features)
        masks_by_kind = {kind: holdout_mask & (kinds == kind) for kind in KINDS}
        return cls(
            trees,
            {
                kind: _fit_platt_scaling(scores[mask], labels[mask])
                for kind, mask in masks_by_kind.items()
            },
        )

    def probabilities(self, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
        """Return the calibrated probability that each ``(text, span)`` candidate is PII."""
        features = np.array(
            [extract_span_features(text, span) for text, span in candidates], np.float64
        )
        slopes, intercepts = np.array(
            [self.calibrations[span.kind] for _, span in candidates]
        ).T
        return sigmoid(slopes * self.trees.log_odds(features) + intercepts)


def train_detector(labelled: DataFrame, max_training_texts: int = 10_000) -> Detector:
    """Train a detector on at most ``max_training_texts`` rows of ``text`` and annotated ``spans``.

    Spans are structs of ``kind``, ``start`` and ``end``. Null texts are skipped, and null ``spans``
    are treated as empty. Raises ``ValueError`` if the texts contain no candidate spans.
    """
    texts = labelled.select("text", "spans").dropna(subset=["text"])
    sample = bounded_sample(texts, max_training_texts, "text").collect()
    return Detector.fit((row.text, row.spans or ()) for row in sample)


@cache
def default_detector() -> Detector:
    """Return the default detector, trained deterministically on synthetic examples."""
    return Detector.fit(generate_synthetic_examples(_DEFAULT_N_TEXTS))


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling to held-out scores, regularized so small samples barely change them."""
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    identity_weights = np.array([1.0, 0.0])
    weights = identity_weights.copy()
    for _ in range(_CALIBRATION_STEPS):
        probs = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (probs - labels) + weights - identity_weights
        hessian = (design_matrix.T * probs * (1 - probs)) @ design_matrix + np.eye(2)
        weights -= np.linalg.solve(hessian, gradient).clip(-0.2, 0.2)
    return weights
