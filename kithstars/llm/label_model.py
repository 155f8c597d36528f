"""Label model that aggregates votes from noisy labelers without ground truth.

Each labeler votes 1 or -1, or abstains with 0, and has its own reliability (accuracy).
Expectation-maximisation alternates between estimating label posteriors and reliabilities
(Dawid and Skene, 1979). Items with identical votes are interchangeable, so the model is fitted on
counts of vote patterns.
"""

import numpy as np

from kithstars.llm.descent import sigmoid

# Prior reliability of each labeler, and the weight of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20

# Labelers are assumed better than chance, which makes the classes identifiable, but never perfect.
RELIABILITY_RANGE = (0.55, 0.99)


def fit_reliabilities(
    votes: np.ndarray, counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Estimate the reliability of labelers (columns) from vote patterns (rows) and their counts."""
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    while True:
        posteriors = compute_posteriors(votes, reliabilities, base_rate)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posteriors + (votes < 0) * (1 - posteriors)
        )
        updated = (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(updated, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-7:
            return reliabilities


def compute_posteriors(
    votes: np.ndarray, reliabilities: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the posterior probability that each item is positive, given its votes."""
    return sigmoid(_log_odds(base_rate) + votes @ _log_odds(reliabilities))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
