"""A multiple-instance model in which a document is positive if any of its sentences is.

A sentence's probability of being positive is a logistic function of its cues. A document's is the
noisy-OR ``1 - prod(1 - p)`` over its sentences (Viola, Platt and Zhang, NIPS 2005). Only documents
are labelled. The gradient attributes each positive label to the sentences that best explain it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kithstars.llm.descent import Adam, sigmoid

N_STEPS = 600
LEARNING_RATE = 0.3

# Regularisation strengths, in units of one document's log-likelihood. The L1 penalty drops cues
# that only co-occur with predictive ones. The L2 penalty shrinks coefficients towards their priors.
CUE_PENALTY = 0.1
PRIOR_PENALTY = 0.05

PRIOR_BASE = (-4.0, -1.0)


class Bags(NamedTuple):
    """Documents represented as bags of sentences. Only sentences containing a cue are listed."""

    n_sentences: np.ndarray
    n_words: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_hit: np.ndarray
    cue_of_hit: np.ndarray


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model with non-negative cue weights and a ``base`` logit (intercept and slope).

    The base logit decreases with the log of the document's word count. Otherwise any sufficiently
    long document would be classified as positive.
    """

    weights: np.ndarray
    base: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, priors: np.ndarray) -> "NoisyOr":
        """Fit the model by maximising the penalised likelihood of the boolean document labels.

        With few labels, a predictive cue may never appear alone in a document. Its weight then
        stays close to its value in ``priors``.
        """
        model = cls(np.zeros(len(priors)), np.array(PRIOR_BASE))
        optimiser = Adam([model.weights, model.base])
        for step in range(N_STEPS):
            base_logits, sentence_logits = model._logits(bags)
            hazards = np.clip(
                _compute_hazards(bags, base_logits, sentence_logits), 1e-9, 50
            )
            hazard_grad = np.where(labels, -1 / np.expm1(hazards), 1)
            sentence_grad = hazard_grad[bags.document_of_sentence] * sigmoid(
                sentence_logits
            )
            document_grad = hazard_grad * _count_sentences_without_cues(bags) * sigmoid(
                base_logits
            ) + _sum_per_document(bags, sentence_grad)
            cue_grad = np.bincount(
                bags.cue_of_hit, sentence_grad[bags.sentence_of_hit], len(priors)
            )
            gradients = [
                cue_grad + CUE_PENALTY + PRIOR_PENALTY * (model.weights - priors),
                _build_length_features(bags) @ document_grad
                + PRIOR_PENALTY * (model.base - PRIOR_BASE),
            ]
            optimiser.step(gradients, LEARNING_RATE * (1 - step / N_STEPS))
            np.maximum(model.weights, 0, out=model.weights)
        return model

    def probabilities(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probability of each document and each sentence with a cue."""
        base_logits, sentence_logits = self._logits(bags)
        return -np.expm1(
            -_compute_hazards(bags, base_logits, sentence_logits)
        ), sigmoid(sentence_logits)

    def _logits(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return logits for sentences without cues (per document) and with cues (per sentence)."""
        base_logits = self.base @ _build_length_features(bags)
        cue_weight_sums = np.bincount(
            bags.sentence_of_hit, self.weights[bags.cue_of_hit]
        )
        return base_logits, base_logits[bags.document_of_sentence] + cue_weight_sums


def _build_length_features(bags: Bags) -> np.ndarray:
    return np.stack([np.ones(len(bags.n_words)), np.log1p(bags.n_words / 100)])


def _sum_per_document(bags: Bags, values: np.ndarray | None) -> np.ndarray:
    return np.bincount(bags.document_of_sentence, values, len(bags.n_sentences))


def _count_sentences_without_cues(bags: Bags) -> np.ndarray:
    return bags.n_sentences - _sum_per_document(bags, None)


def _compute_hazards(
    bags: Bags, base_logits: np.ndarray, sentence_logits: np.ndarray
) -> np.ndarray:
    """Return each document's negative log-probability of having no positive sentence."""
    return _count_sentences_without_cues(bags) * np.logaddexp(
        0, base_logits
    ) + _sum_per_document(bags, np.logaddexp(0, sentence_logits))
