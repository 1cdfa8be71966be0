"""Estimate probabilistic labels from noisy labeller votes, without ground truth.

Implements the Dawid and Skene (1979) model. Given a document's latent class, each labeller has its
own probabilities of voting bad, abstaining or voting good. Expectation-maximisation estimates
these from the agreement between labellers that vote on the same documents.
"""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = 0, 1, 2

# Pseudocounts per class (bad, good) and vote. They keep a labeller better than chance when the
# corpus gives no evidence otherwise, for example when it contains no bad documents.
_PRIOR_VOTE_COUNTS = np.array([[2.0, 1.0, 0.5], [0.5, 1.0, 2.0]])


@dataclass(frozen=True)
class LabelModel:
    """Class priors and the conditional probability of each vote by labeller and class."""

    class_shares: np.ndarray
    vote_chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of ``votes``."""
        log_likelihood_ratios = np.log(
            self.vote_chances[:, 1] / self.vote_chances[:, 0]
        )
        log_odds = log_likelihood_ratios[
            np.arange(len(log_likelihood_ratios)), votes
        ].sum(axis=1)
        return logistic(log_odds + np.log(self.class_shares[1] / self.class_shares[0]))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.vote_chances * self.class_shares[:, None]
        p_correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        return p_correct / (p_correct + joint[:, 0, GOOD] + joint[:, 1, BAD])


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the model to distinct vote patterns and their document counts."""
    one_hot_votes = patterns[:, :, None] == np.arange(3)
    # Low-quality text still passes some checks, so let bad votes dominate the initial estimate.
    p_good = 0.5 ** (patterns == BAD).sum(axis=1) ** 2
    for _ in range(max_iterations):
        expected_counts = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
        class_counts = expected_counts.sum(axis=0) + 1
        vote_counts = (
            np.einsum("pc,plv->lcv", expected_counts, one_hot_votes)
            + _PRIOR_VOTE_COUNTS
        )
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        p_good, previous_p_good = model.posterior(patterns), p_good
        if np.abs(p_good - previous_p_good).max(initial=0) < tolerance:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))
