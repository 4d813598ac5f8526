"""Train a span classifier from labeler votes, without ground-truth labels."""

from typing import NamedTuple

import numpy as np

from flowlens.llm.numerics import minimise, sigmoid

# Prior accuracy and its weight in pseudo-counts, which stabilise the estimates for labelers that rarely vote.
_PRIOR_ACCURACY = 0.85
_PRIOR_VOTES = 20
_L2_PENALTY = 5.0


def estimate_accuracies(
    patterns: np.ndarray, counts: np.ndarray, max_steps: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation on distinct vote patterns.

    The model assumes a uniform class prior and independent labeler errors. Patterns with a single vote are ignored
    because they carry no information about accuracy.
    """
    has_multiple_votes = np.count_nonzero(patterns, axis=1) > 1
    patterns = patterns[has_multiple_votes]
    counts = counts[has_multiple_votes]
    accuracies = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(max_steps):
        pii_probs = sigmoid(patterns @ _log_odds(accuracies))
        expected_correct = (counts * pii_probs) @ (patterns > 0) + (
            counts * (1 - pii_probs)
        ) @ (patterns < 0)
        updated = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (patterns != 0) + _PRIOR_VOTES
        )
        if np.allclose(updated, accuracies, rtol=0, atol=1e-7):
            break
        accuracies = updated
    return accuracies


class SpanClassifier(NamedTuple):
    """Logistic regression over a span's labeler votes and hashed features."""

    vote_weights: np.ndarray
    trait_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        features: np.ndarray,
        accuracies: np.ndarray,
        n_traits: int,
    ) -> "SpanClassifier":
        """Fit to probabilistic labels from the weighted vote. With no examples, fall back to the weighted vote.

        Each example is duplicated with its votes zeroed out, so the model learns to classify from the hashed
        features alone when the labelers abstain.
        """
        n_labelers = len(accuracies)
        initial_weights = np.append(_log_odds(accuracies), np.zeros(n_traits))
        targets = np.tile(sigmoid(votes @ initial_weights[:n_labelers]), 2)
        votes, features = np.vstack([votes, np.zeros(votes.shape)]), np.vstack(
            [features, features]
        )

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = cls(*np.split(weights, [n_labelers])).log_odds(votes, features)
            delta = weights - initial_weights
            residuals = sigmoid(logits) - targets
            feature_grad = np.bincount(
                features.ravel(), np.repeat(residuals, features.shape[1]), n_traits
            )
            loss = np.logaddexp(0, logits).sum() - targets @ logits
            return (
                loss + _L2_PENALTY * (delta @ delta) / 2,
                np.append(residuals @ votes, feature_grad) + _L2_PENALTY * delta,
            )

        return cls(*np.split(minimise(objective, initial_weights), [n_labelers]))

    def log_odds(self, votes: np.ndarray, features: np.ndarray) -> np.ndarray:
        return votes @ self.vote_weights + self.trait_weights[features].sum(axis=-1)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
