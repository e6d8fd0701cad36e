"""Forward-backward algorithm for a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

import numpy as np

from postings_mart.llm.common.ragged import Ragged, lengths_to_offsets


def forward_backward(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts.

    `scores` has one list per sequence, with a row of emission scores per position. Sequences are batched in a
    packed, time-major layout, longest first, so those still active at each time step form a contiguous slice.
    """
    length_rank = np.argsort(np.argsort(-scores.lengths, kind="stable"))
    steps = np.arange(len(scores.values)) - scores.offsets[scores.owners]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + length_rank[scores.owners]
    transition_steps = range(1, len(step_offsets) - 1)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the previous and current row slices for the sequences active at `step`."""
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    emission_weights = np.empty_like(scores.values)
    emission_weights[packed_indices] = np.exp(
        np.maximum(scores.values - scores.values.max(axis=1, keepdims=True), -30)
    )
    transition_weights = np.exp(transitions - transitions.max()).astype(
        emission_weights.dtype
    )
    ones = np.ones((len(transition_weights), 1), emission_weights.dtype)

    forward = emission_weights / (emission_weights @ ones)
    for prev_rows, curr_rows in map(get_step_slices, transition_steps):
        predicted = forward[prev_rows] @ transition_weights
        emission_weights[curr_rows] /= (predicted * emission_weights[curr_rows]) @ ones
        np.multiply(predicted, emission_weights[curr_rows], out=forward[curr_rows])

    backward = np.ones_like(emission_weights)
    transition_counts = np.zeros(transition_weights.shape)
    for prev_rows, curr_rows in map(get_step_slices, reversed(transition_steps)):
        weighted_backward = emission_weights[curr_rows] * backward[curr_rows]
        np.matmul(weighted_backward, transition_weights.T, out=backward[prev_rows])
        transition_counts += forward[prev_rows].T @ weighted_backward

    forward *= backward
    forward /= forward @ ones
    return forward[packed_indices], transition_counts * transition_weights
