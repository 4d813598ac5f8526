"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

A label sequence's score is the sum of the emission scores at positions labelled 1, plus a transition weight
(``coupling``) for each adjacent pair with equal labels. Emission scores are linear in the features of a position and
its two neighbours. Because labels are binary, each forward or backward message is a single log-odds value.
"""

from typing import NamedTuple

import numpy as np

from flowlens.llm.numerics import minimise, sigmoid


class SequenceBatch:
    """Concatenated sequences with one row of ``features`` per position. Each run of equal ``owners`` is a sequence."""

    def __init__(self, features: np.ndarray, owners: np.ndarray):
        self.features = features
        is_first = np.diff(owners, prepend=-1) != 0
        self.followers = np.flatnonzero(~is_first)
        self.firsts = np.flatnonzero(is_first)
        self.lasts = np.append(self.firsts, len(owners))[1:] - 1

    def sweep(self, emissions: np.ndarray, coupling: float, step: int) -> np.ndarray:
        """Run the forward (``step=1``) or backward (``step=-1``) pass.

        Return the log odds of label 1 at each position, given that position and all earlier ones in the pass.
        """
        log_odds = emissions.copy()
        positions, stops = (
            (self.firsts, self.lasts) if step > 0 else (self.lasts, self.firsts)
        )
        while (is_active := positions != stops).any():
            positions = positions[is_active] + step
            stops = stops[is_active]
            prev_log_odds = log_odds[positions - step]
            log_odds[positions] += np.logaddexp(
                prev_log_odds + coupling, 0
            ) - np.logaddexp(prev_log_odds, coupling)
        return log_odds


class Field(NamedTuple):
    """CRF parameters: current and neighbour feature weights, global and boundary biases, and the transition weight."""

    own: np.ndarray
    previous: np.ndarray
    following: np.ndarray
    bias: float
    first: float
    last: float
    coupling: float

    @classmethod
    def fit(cls, batch: SequenceBatch, labels: np.ndarray, penalty: float) -> "Field":
        """Maximise the conditional log-likelihood with an L2 term of ``penalty`` times half the squared weight norm."""

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = cls.from_vector(weights).loss(batch, labels)
            return (
                loss + penalty * (weights @ weights) / 2,
                gradient + penalty * weights,
            )

        return cls.from_vector(
            minimise(objective, np.zeros(3 * batch.features.shape[1] + 4))
        )

    @classmethod
    def from_vector(cls, weights: np.ndarray) -> "Field":
        return cls(*np.split(weights[:-4], 3), *weights[-4:])

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return the marginal probability of label 1 at each position."""
        emissions, forward, backward = self._messages(batch)
        return sigmoid(forward + backward - emissions)

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``labels`` and its gradient (expected minus observed statistics)."""
        emissions, forward, backward = self._messages(batch)
        right_idx = batch.followers
        left_idx = batch.followers - 1
        left = forward[left_idx]
        right = backward[right_idx]
        log_partition = (
            np.logaddexp(left, self.coupling).sum()
            + np.logaddexp(forward[batch.lasts], 0).sum()
        )
        agreements = np.count_nonzero(labels[left_idx] == labels[right_idx])
        expected_agreements = sigmoid(
            self.coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        ).sum()

        aligned_residuals = np.zeros((3, len(labels)))
        aligned_residuals[0] = residuals = (
            sigmoid(forward + backward - emissions) - labels
        )
        aligned_residuals[1, left_idx], aligned_residuals[2, right_idx] = (
            residuals[right_idx],
            residuals[left_idx],
        )
        scalar_grads = [
            residuals.sum(),
            residuals[batch.firsts].sum(),
            residuals[batch.lasts].sum(),
            expected_agreements - agreements,
        ]
        loss = log_partition - emissions @ labels - self.coupling * agreements
        return loss, np.append(aligned_residuals @ batch.features, scalar_grads)

    def emissions(self, batch: SequenceBatch) -> np.ndarray:
        emissions = batch.features @ self.own + self.bias
        emissions[batch.followers] += (batch.features @ self.previous)[
            batch.followers - 1
        ]
        emissions[batch.followers - 1] += (batch.features @ self.following)[
            batch.followers
        ]
        emissions[batch.firsts] += self.first
        emissions[batch.lasts] += self.last
        return emissions

    def _messages(
        self, batch: SequenceBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = self.emissions(batch)
        return (
            emissions,
            batch.sweep(emissions, self.coupling, 1),
            batch.sweep(emissions, self.coupling, -1),
        )
