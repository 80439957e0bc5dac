"""Vectorized forward-backward inference over a batch of linear chains.

The chains are concatenated into one array and split into equal-length lanes that are processed in
lockstep. A batch therefore takes the same number of steps whether it holds many short texts or one
very long one.
"""

from dataclasses import dataclass

import numpy as np

STEPS_PER_LANE = 128


@dataclass(frozen=True)
class Posterior:
    """Label posterior for a batch of chains. Potentials and messages have shape (labels, words)."""

    potentials: np.ndarray
    transitions: np.ndarray
    opens: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray

    @classmethod
    def infer(
        cls, scores: np.ndarray, transition_scores: np.ndarray, is_start: np.ndarray
    ):
        """Run forward-backward on log-domain scores. ``is_start`` marks each chain's first word."""
        potentials = np.exp(scores - scores.max(axis=0))
        transitions = np.exp(transition_scores)
        is_end = np.roll(is_start, -1)
        forward = _compute_forward_messages(potentials, transitions, is_start)
        backward = _compute_forward_messages(
            potentials[:, ::-1], transitions.T, is_end[::-1]
        )[:, ::-1]
        return cls(potentials, transitions, is_start, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word."""
        beliefs = self.from_left * self.potentials * self.from_right
        return beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all chains."""
        target_indices = np.flatnonzero(~self.opens)
        forward = (self.from_left * self.potentials)[:, target_indices - 1]
        backward = (self.potentials * self.from_right)[:, target_indices]
        normalizers = (forward * (self.transitions @ backward)).sum(axis=0)
        return self.transitions * ((forward / normalizers) @ backward.T)


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message that each word receives from the preceding words.

    Each lane starts from the previous lane's outgoing message from the last iteration. Every
    iteration makes at least one more lane exact, and because the influence of the initial message
    decays quickly, two iterations are almost always enough to converge.
    """
    num_labels, num_words = potentials.shape
    padding = -num_words % STEPS_PER_LANE
    lane_potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1)
    lane_potentials = np.ascontiguousarray(
        lane_potentials.reshape(num_labels, -1, STEPS_PER_LANE).transpose(2, 0, 1)
    )
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True)
        .reshape(-1, STEPS_PER_LANE)
        .T
    )
    messages = np.empty_like(lane_potentials)
    incoming = np.ones_like(lane_potentials[0])
    while True:
        message = incoming
        for step in range(STEPS_PER_LANE):
            messages[step] = np.where(reset_mask[step], 1.0, message)
            message = transitions.T @ (messages[step] * lane_potentials[step])
            message /= message.sum(axis=0)
        next_incoming = np.roll(message, 1, axis=1)
        if np.allclose(next_incoming, incoming, rtol=1e-12, atol=0, equal_nan=True):
            return messages.transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
        incoming = next_incoming
